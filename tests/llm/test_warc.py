"""Test the WARC file format and lossless round trips. All URLs are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest

from callboard.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from callboard.llm.warc_format import gzip_member, parse_records
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from tests.support.sessions import NO_BROADCAST_CONF, configured
from tests.support.tables import assert_rows_equal

# A payload that looks like a record boundary followed by a new record header.
FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def make_pages_df(spark, *rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def read_resolved_archives(spark, archive_dir):
    return resolve_revisits(read_archives(spark, str(archive_dir)))


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def iter_gzip_members(archive_dir):
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_payloads_round_trip_and_duplicates_refer_to_lowest_id(
    spark, tmp_path, settings
):
    texts = [
        *EDGE_CASE_TEXTS,
        FAKE_WARC_RECORD,
        generate_prose(1, 200_000),
        "x",
        FAKE_WARC_RECORD,
        "x",
    ]
    with configured(spark, settings):
        pages_df = make_pages_df(
            spark,
            *((n, f"http://example.org/{n}", text) for n, text in enumerate(texts)),
        )
        write_archives(pages_df, f"{tmp_path}/out", records_per_file=4)
    texts = [text or "" for text in texts]
    original_ids = [
        None if texts.index(text) == n else str(texts.index(text))
        for n, text in enumerate(texts)
    ]
    expected = (
        (str(n), text.encode(), digest(text), original_ids[n])
        for n, text in enumerate(texts)
    )
    assert_rows_equal(
        read_resolved_archives(spark, tmp_path / "out").select(
            "page_id", "payload", "payload_digest", "refers_to"
        ),
        *expected,
    )


def test_each_record_is_a_gzip_member_and_revisits_store_only_a_reference(
    spark, tmp_path
):
    pages_df = make_pages_df(
        spark, (2, "http://example.org/b\r\nWARC-Type: x", "héllo"), (1, None, "héllo")
    )
    write_archives(
        pages_df,
        f"{tmp_path}/out",
        written_at=datetime(2024, 1, 15, 12, tzinfo=timezone.utc),
    )
    records = sorted(iter_gzip_members(tmp_path / "out"))
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    (response, response_payload), (revisit, revisit_payload) = (
        next(parse_records(record)) for record in records
    )
    assert (response_payload, revisit_payload, revisit["warc-type"]) == (
        "héllo".encode(),
        b"",
        "revisit",
    )
    assert (
        revisit["warc-refers-to"]
        == response["warc-record-id"]
        != revisit["warc-record-id"]
    )
    assert (
        revisit["warc-payload-digest"]
        == response["warc-payload-digest"]
        == f"sha1:{digest('héllo')}"
    )
    assert (revisit["warc-refers-to-target-uri"], revisit["warc-date"]) == (
        "about:blank",
        "2024-01-15T12:00:00Z",
    )


def test_handles_small_payloads_null_ids_and_duplicate_rows(spark, tmp_path):
    pages_df = make_pages_df(
        spark,
        (1, "u", "ab"),
        (2, "u", "ab"),
        (None, "u", "abc"),
        *[(5, "u", "abc"), (6, "u", "abc")] * 2,
    )
    write_archives(pages_df, f"{tmp_path}/out", min_bytes=3)
    references_df = read_resolved_archives(spark, tmp_path / "out").select(
        "page_id", "refers_to"
    )
    assert_rows_equal(
        references_df,
        ("1", None),
        ("2", None),
        (None, "5"),
        *[("5", None), ("6", "5")] * 2,
    )


def test_deduplicates_external_archives_and_reports_orphan_revisits(spark, tmp_path):
    def build_record(record_type, url_path, body, extra_headers=""):
        block = f"HTTP/1.1 200 OK\r\nServer: made-up\r\n\r\n{body}"
        headers = f"WARC-Type: {record_type}\r\nWARC-Target-URI: http://example.org/{url_path}\r\n{extra_headers}"
        headers += f"content-type: application/http\r\nContent-Length: {len(block)}\r\n"
        return f"WARC/1.0\r\n{headers}\r\n{block}\r\n\r\n"

    known_digest, unknown_digest = (
        f"WARC-Payload-Digest: sha1:{digest(text)}\r\n" for text in ("same", "lost")
    )
    (tmp_path / "one.warc").write_bytes(
        (
            build_record("response", "a", "same") + build_record("request", "a", "")
        ).encode()
    )
    second_archive = (
        build_record("response", "b", "same")
        + build_record("revisit", "c", "", known_digest)
        + build_record("revisit", "d", "", unknown_digest)
    )
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(second_archive.encode()))
    orphans_df = deduplicate_archives(spark, str(tmp_path), f"{tmp_path}/out")
    assert_rows_equal(orphans_df.select("url"), ("http://example.org/d",))
    deduplicated_df = read_resolved_archives(spark, tmp_path / "out").select(
        "record_type", "payload"
    )
    assert_rows_equal(
        deduplicated_df,
        ("response", b"same"),
        ("revisit", b"same"),
        ("revisit", b"same"),
    )


@pytest.mark.parametrize("size", [0, 100, 1 << 24])
def test_gzip_member_of_any_size_decompresses_with_separator_appended(size):
    assert gzip.decompress(gzip_member(b"x" * size) + b"\0") == b"x" * size


# Both archives are intentionally malformed.
@pytest.mark.parametrize(
    "archive", [b"junk\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"]
)
def test_malformed_archive_raises(archive):
    with pytest.raises(ValueError):
        list(parse_records(archive))

"""Read and write WARC archives with payload deduplication.

Only headers are shuffled, by payload digest, to choose the original of each payload. Duplicate
captures are joined to it and become revisit records, which hold a reference instead of the payload.
On read, revisits are joined back to their originals. A heavily duplicated payload is pre-aggregated to
one header per task before the shuffle, and its revisits are split across tasks in the join.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.warc_format import GZIP_MEMBER_TERMINATOR, gzip_member, parse_records
from callboard.operators.joins import broadcast_if_small, join_on, semi_join_large
from callboard.sources.storage import list_dir, materialize_as_table, rename

# Maps output columns to WARC header fields. WARC-Page-ID is an extension field that stores the page ID.
_HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "original_record_id": "WARC-Refers-To",
    "page_id": "WARC-Page-ID",
}
# The standard WARC profile for a revisit whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_DIGITS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)
_BATCH_BYTES, _HEADER_BYTES = 4 << 20, 512


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_bytes: int = 0,
    written_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    records_per_file: int = 20_000,
) -> None:
    """Write one record per row to ``.warc.gz`` files in a new directory, with new record IDs and dates.

    Identical payloads of at least ``min_bytes`` are deduplicated: the row with the lowest ID (nulls last)
    becomes the response and the others become revisits. Ties on ID are broken by a hash, and a row with
    the same ID and URL as the response is written as a copy of that record. A null payload is written as
    empty, a null URL as ``about:blank``, and whitespace in a URL or ID is percent-encoded. Text is stored
    as UTF-8.
    """
    date = (
        (written_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    url = _sanitize_header_value(F.coalesce(url_col, F.lit("about:blank")))
    captures = pages.select(
        F.col(id_col).alias("id"), url.alias("url"), payload.alias("payload")
    )
    captures = captures.withColumns(
        {"sha1": F.sha1("payload"), "payload_bytes": F.octet_length("payload")}
    )
    captures = captures.withColumn(
        "capture", F.md5(F.to_json(F.struct("id", "url", "sha1")))
    )
    revisits = materialize_as_table(
        _find_revisits(materialize_as_table(captures.drop("payload")), min_bytes)
    )
    responses = join_on(
        captures,
        broadcast_if_small(revisits.select("capture")).distinct(),
        ["capture"],
        "left_anti",
    )

    @F.arrow_udf("binary")
    def compress(records: pa.Array) -> pa.Array:
        return pa.array(
            (gzip_member(record.as_py()) for record in records), pa.binary()
        )

    members = responses.unionByName(revisits, allowMissingColumns=True).select(
        compress(_record(date)).cast("string")
    )
    members.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", GZIP_MEMBER_TERMINATOR
    )
    for name in list_dir(pages.sparkSession, output_dir):
        if name.startswith("part-"):
            rename(
                pages.sparkSession,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def _find_revisits(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Return the headers of duplicate captures, each with the ``original`` capture of its payload."""
    eligible = headers.where(F.col("payload_bytes") >= min_bytes)
    original = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "capture", "url"))
    originals = eligible.groupBy("sha1").agg(
        original.alias("original"), F.count("*").alias("copies")
    )
    return join_on(
        eligible, originals.where("copies > 1").drop("copies"), ["sha1"]
    ).where("capture != original.capture")


def _record(date: str) -> Column:
    """Serialize a capture as a binary WARC record, omitting null header fields."""
    is_revisit = F.col("original").isNotNull()
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n", "payload_bytes"
    )
    payload = F.coalesce("payload", F.lit(b""))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("capture"), date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": _sanitize_header_value(F.col("id").cast("string")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(F.col("original.capture"), date),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http_header) + F.octet_length(payload)).cast(
            "string"
        ),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    )
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *header_lines, F.lit(""), http_header
    )
    return F.concat(header.cast("binary"), payload, F.lit(b"\r\n\r\n"))


def _record_id(capture: Column, date: str) -> Column:
    """Build a deterministic name-based UUID, so that a retried task writes the same references."""
    digest = F.md5(F.concat(capture, F.lit(date)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    chunks = (
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*chunks), *_BASE32_DIGITS)


def _sanitize_header_value(value: Column) -> Column:
    for char in " \t\r\n":
        value = F.replace(value, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return value


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files in a directory.

    Each task holds one compressed file in memory at a time. ``payload_digest`` is an unprefixed base32
    SHA-1, computed from the payload or, for a revisit, taken from its header. If ``payloads`` is false,
    only headers are returned. A corrupt file fails the job.
    """
    columns = [
        *(f"{name} string" for name in _HEADER_FIELDS),
        "payload_digest string",
        "payload_bytes long",
    ]
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    schema = ", ".join([*columns, "payload binary"] if payloads else columns)
    return files.select("content").mapInArrow(
        partial(_parse_archive_batches, payloads), schema
    )


def _parse_archive_batches(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    types = {
        **dict.fromkeys([*_HEADER_FIELDS, "payload_digest"], pa.string()),
        "payload_bytes": pa.int64(),
    }
    schema = pa.schema({**types, "payload": pa.binary()} if payloads else types)
    rows = []
    buffered_bytes = 0
    for archive in (
        content.as_py() for batch in batches for content in batch["content"]
    ):
        for fields, payload in parse_records(archive):
            row = {
                column: fields.get(field.lower())
                for column, field in _HEADER_FIELDS.items()
            }
            if row["record_type"] == "revisit":
                row["payload_digest"] = (
                    fields.get("warc-payload-digest", "").rpartition(":")[2].upper()
                )
            else:
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                row |= {
                    "payload_digest": digest,
                    "payload_bytes": len(payload),
                    "payload": payload,
                }
            rows.append(row)
            buffered_bytes += _HEADER_BYTES + len(payload)
            if buffered_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return responses and revisits, filling in each revisit from the response with the same digest.

    A revisit gets that response's payload size, its payload if it was read, and its ``page_id`` as
    ``refers_to``. If several responses match, the earliest is used; if none does, these columns are
    null. Other record types are dropped.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    earliest = F.min(
        F.struct(
            "date", "record_id", F.col("page_id").alias("refers_to"), *payload_cols
        )
    ).alias("original")
    originals = (
        semi_join_large(responses, revisits, ["payload_digest"])
        .groupBy("payload_digest")
        .agg(earliest)
    )
    originals = originals.select(
        "payload_digest", *(f"original.{name}" for name in ("refers_to", *payload_cols))
    )
    resolved = join_on(
        revisits.drop(*payload_cols), originals, ["payload_digest"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, input_dir: str, output_dir: str, min_bytes: int = 0
) -> DataFrame:
    """Rewrite a directory of archives, e.g. from several crawls, so that each payload is stored once.

    Returns the unresolved revisits, which are dropped because no input file contains their original.
    """
    captures = materialize_as_table(resolve_revisits(read_archives(spark, input_dir)))
    write_archives(
        captures.where("payload IS NOT NULL"),
        output_dir,
        min_bytes,
        payload_col="payload",
    )
    return captures.where("payload IS NULL")

"""Tests for the predefined queries and the pipeline on a sample corpus, edge-case rows and empty tables."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from callboard.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from tests.support.sessions import compute_concurrently
from tests.support.tables import collect_dicts

DOCUMENT_QUERIES = (
    "score_toxicity count_tokens encode_and_decode score_quality group_near_duplicates find_benchmark_leaks"
    " identify_languages"
).split()
PAGE_QUERIES = ["extract_main_text", "archive_pages"]
STAGES = dict(corpus_pipeline.STAGES)
# Extra input columns whose names collide with intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id key row label score fingerprint ids payload document count contaminated".split()
)

EDGE_CASE_IDS = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 50, None, None, -1]
EDGE_CASE_ROWS = list(
    zip(
        EDGE_CASE_IDS,
        [
            *EDGE_CASE_TEXTS,
            generate_prose(1),
            generate_prose(1),
            generate_prose(2),
            generate_prose(3),
            None,
            generate_prose(4, 20_000),
        ],
    )
)


def write_corpus(corpus_dir, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    names = pa.array(
        [("north", None, "south")[n % 3] for n in range(len(rows))], pa.string()
    )
    flags = pa.array([(1, 0, None, 1)[n % 4] for n in range(len(rows))], pa.int32())
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": names,
            "source": names,
            "n_chars": ids,
        },
        "labels": {"doc_id": ids, "quality": flags, "toxic": flags, "text": names},
        "pages": {"page_id": ids, "url": names, "html": texts, "text": names},
        "benchmark": {"item_id": ids, "text": names},
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, names)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="module", params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def odd_results(request, spark, tmp_path_factory):
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), request.param)
    docs = queries.read_table(spark, corpus_dir, "documents")

    def compute(name):
        return collect_dicts(
            STAGES[name](spark, docs, corpus_dir)
            if name in STAGES
            else getattr(queries, name)(spark, corpus_dir)
        )

    return collect_dicts(docs), compute_concurrently(request, compute)


@pytest.mark.parametrize("name", [*DOCUMENT_QUERIES, *PAGE_QUERIES, "byte_bpe"])
def test_returns_one_result_per_input_row(odd_results, name):
    docs, futures = odd_results
    ids = [
        row["page_id" if name in PAGE_QUERIES else "doc_id"]
        for row in futures[name].result()
    ]
    assert Counter(ids) == Counter(doc["doc_id"] for doc in docs)
    assert all(
        0 <= row.get("score", 0) <= 1 and row.get("round_trips", True)
        for row in futures[name].result()
    )


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_filter_stage_returns_rows_unchanged(odd_results, name):
    docs, futures = odd_results
    output_rows = futures[name].result()
    assert all(
        list(row.items()) in [list(doc.items()) for doc in docs] for row in output_rows
    )
    assert bool(output_rows) == bool(docs)


@pytest.mark.parametrize(
    ("query", "is_right", "least_share"),
    [
        (queries.score_toxicity, "predicted = toxic", 0.97),
        (queries.score_quality, "predicted = quality", 0.98),
        (queries.identify_languages, "lang_pred = lang", 0.99),
    ],
)
def test_held_out_accuracy(spark, sample_root, query, is_right, least_share):
    corpus_dir = str(sample_root / "sf0.1")
    ground_truth_df = queries.read_table(spark, corpus_dir, "documents").join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    predictions_df = (
        query(spark, corpus_dir).where("held_out").join(ground_truth_df, "doc_id")
    )
    assert predictions_df.selectExpr(f"avg(int({is_right}))").first()[0] >= least_share


def test_pipeline_keeps_clean_documents_and_drops_the_rest(
    spark, sample_root, tmp_path
):
    corpus_dir = sample_root / "sf0.01"
    encoded_rows = collect_dicts(
        corpus_pipeline.run(spark, str(corpus_dir), str(tmp_path))
    )
    table_names = ("documents", "labels", "benchmark")
    docs, labels, benchmark_items = (
        pq.read_table(corpus_dir / f"{name}.parquet").to_pylist()
        for name in table_names
    )
    output_ids = {row["doc_id"] for row in encoded_rows}
    text_by_id = {doc["doc_id"]: doc["text"] for doc in docs}
    contaminated_ids = {
        doc_id
        for doc_id, text in text_by_id.items()
        if any(item["text"] in text for item in benchmark_items)
    }
    high_quality_ids, low_quality_ids = (
        {row["doc_id"] for row in labels if row["quality"] == quality}
        for quality in (1, 0)
    )
    text_counts = Counter(text_by_id.values())
    clean_ids = {
        doc_id
        for doc_id in high_quality_ids - contaminated_ids
        if text_counts[text_by_id[doc_id]] == 1
    }
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in encoded_rows
    )
    assert len({text_by_id[doc_id] for doc_id in output_ids}) == len(encoded_rows)
    assert contaminated_ids and not output_ids & contaminated_ids
    assert len(output_ids & low_quality_ids) <= 0.1 * len(low_quality_ids) and len(
        output_ids & clean_ids
    ) >= 0.97 * len(clean_ids)

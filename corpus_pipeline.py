"""Corpus preprocessing pipeline: language ID, quality filtering, deduplication, decontamination, tokenization.

Each stage processes the full output of the previous one and is written to shared storage and read back, so
losing an executor only recomputes part of one stage. Filter stages return rows unchanged, including extra
columns. Null and empty texts are dropped in the first stage, and duplicate rows are reduced to one in the third.

Run it as ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard import build_session
from callboard.llm.decontamination import drop_contaminated
from callboard.llm.queries import (
    QUALITY_THRESHOLD,
    fit_language_model,
    fit_quality_model,
    load_multilingual_codec,
    read_table,
)
from callboard.llm.simhash import drop_near_duplicates
from callboard.sources.storage import resolve_output_root


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no clear best match under compression-based language ID."""
    return docs.where(~fit_language_model(docs).predict("text")["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, including those with no words."""
    return docs.where(
        fit_quality_model(docs, read_table(spark, sf_dir, "labels")).judge("text")[
            "score"
        ]
        >= QUALITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and round-trip check, treating null text as empty."""
    round_trip_col = load_multilingual_codec().round_trip("text")
    encoded_df = docs.select(
        "doc_id",
        F.expr("binary(coalesce(text, '')) AS bytes"),
        round_trip_col.alias("trip"),
    )
    return encoded_df.selectExpr(
        "doc_id",
        "trip.ids AS token_ids",
        "bigint(size(trip.ids)) AS n_tokens",
        "trip.decoded = bytes AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing one new table per stage under ``output_dir``."""
    output_root = resolve_output_root(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the stages' tables")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus, arguments.output)

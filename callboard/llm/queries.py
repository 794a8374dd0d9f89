"""Ready-made corpus queries over a directory with ``documents``, ``labels``, ``pages`` and ``benchmark`` tables.

Queries that train a model hold out a fixed fold of the documents, assigned by a checksum of the id, and flag
it in the output. Documents with a null id are never held out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm import decontamination, simhash, token_counts, warc
from callboard.llm.byte_bpe import BytePairCodec
from callboard.llm.html_text import main_text
from callboard.llm.language_id import LanguageModel, train_language_model
from callboard.llm.pretokens import resolve_tokenizer_file
from callboard.llm.quality import (
    QualityModel,
    QualityTrainingConfig,
    train_quality_model,
)
from callboard.llm.sampling import sample_labelled_texts
from callboard.llm.toxicity import label_sentences, train_toxicity_model
from callboard.sources.storage import materialize_as_table, resolve_output_root

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def score_toxicity(
    spark: SparkSession, data_dir: str, max_labelled_rows: int = 20_000
) -> DataFrame:
    """Score every document for toxicity, training on at most ``max_labelled_rows`` labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    train_df = sample_labelled_texts(
        docs,
        read_table(spark, data_dir, "labels").where(~held_out),
        "toxic",
        max_labelled_rows,
    )
    score = train_toxicity_model(label_sentences(train_df)).score("text")
    return docs.select("doc_id", held_out, score.alias("score")).withColumn(
        "predicted", _score_to_label(TOXICITY_THRESHOLD)
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    articles = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents longer than ``limit`` tokens."""
    tokenizer_path = resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and SHA-256 digests of the ids and decoded text."""
    round_trip = load_multilingual_codec(tokenizer_dir).round_trip("text", packed=True)
    round_trip_df = read_table(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("trip")
    )
    return round_trip_df.selectExpr(
        "doc_id",
        "octet_length(trip.ids) DIV 4 AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and return the passage that contributed most to the score."""
    docs = read_table(spark, data_dir, "documents")
    prediction = fit_quality_model(docs, read_table(spark, data_dir, "labels")).judge(
        "text"
    )
    predictions_df = docs.select(
        "doc_id", _in_fold(0, of=5), prediction.alias("judgement")
    )
    scores = predictions_df.select("doc_id", "held_out", "judgement.*")
    return scores.select(
        "doc_id",
        "held_out",
        "score",
        _score_to_label(QUALITY_THRESHOLD).alias("predicted"),
        "key_passage",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and near-duplicate group (Hamming distance of at most 4)."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the best-matching benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag predictions whose margin is too small to be reliable."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = docs.select(
        "doc_id",
        _in_fold(1, of=3),
        fit_language_model(docs).predict("text").alias("guess"),
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score", "guess.rejected"
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_bytes: int = 0,
) -> DataFrame:
    """Write the pages to deduplicated WARC files, then read them back and return the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = f"{resolve_output_root(spark, output_dir)}/archives"
    warc.write_archives(pages, archive_dir, min_bytes)
    records = warc.resolve_revisits(
        materialize_as_table(warc.read_archives(spark, archive_dir, payloads=False))
    )
    page_id, refers_to = (
        F.col(name).cast(pages.schema["page_id"].dataType)
        for name in ("page_id", "refers_to")
    )
    return records.select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to
    )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model, holding out one of three folds."""
    return train_language_model(docs.where(~_in_fold(1, of=3)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train the quality model on labelled documents, holding out one of five folds."""
    return train_quality_model(
        sample_labelled_texts(
            docs, labels.where(~_in_fold(0, of=5)), "quality", config.max_rows
        ),
        config,
    )


def load_multilingual_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual byte-level BPE codec."""
    return BytePairCodec.load(
        resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def _in_fold(fold: int, of: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _score_to_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int")

"""Synthetic documents and helpers for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "south": "bro dre flo gle pro sle vro zle ol er".split(),
    "east": "жа ши чу ко ла ми ну ро да ве".split(),
}

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n",
    "!!! 123 ???",
    "x",
    "It's   they'll WE'RE  don't\x1c\x85 \n",
    "İstanbul ΟΔΟΣ Straße é \U0001f468‍\U0001f469 \x00 ՘\U00031350",
    "漢字だけで空白のない長い文" * 40,
    "a" * 5000,
    "before<|endoftext|> after <|endoftext|><|endoftext|>",
]


def generate_prose(seed: int, num_words: int = 60, language: str = "north") -> str:
    """Generate seeded random words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and at most three partitions."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def evaluate_on_texts(spark: SparkSession, texts: Iterable[str | None], column) -> list:
    """Evaluate a column expression on each text and return the results in input order."""
    return collect_by_doc_id(
        documents(spark, texts).select("doc_id", column.alias("value")), "value"
    )

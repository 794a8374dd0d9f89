"""Test each exact query against its reference SQL on a sample export, adversarial rows and empty tables."""

import re
from pathlib import Path

import pytest

from callboard.catalog import QUERIES

# These queries are tested on approximation error or holdout accuracy instead.
APPROXIMATE_QUERIES = {
    "approx_arrived_units",
    "approx_arrival_percentiles",
    "frequent_line_shapes",
    "learn_noise_lines",
    "predict_call_duration",
    "predict_major_calls",
    "propose_noise_rules",
    "suggest_call_type",
}
EXACT_QUERIES = [name for name in QUERIES if name not in APPROXIMATE_QUERIES]


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []

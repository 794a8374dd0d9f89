"""Evaluate the models on held-out data and test them on adversarial and empty inputs."""

import math
import re
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from callboard import TableFolder
from callboard.catalog import QUERIES
from callboard.learning import major_calls, noise_lines, queries, rule_proposals
from callboard.learning.early_words import CallTexts
from callboard.plain_sql import build_plain_sql
from callboard.plans.calls import accepted_calls
from callboard.schemas import CALL_KEY
from tests.support.rows import make_call, line
from tests.support.sessions import compute_concurrently
from tests.support.tables import (
    assert_rows_equal,
    assert_results_equal,
    datetime_at,
    to_row_multiset,
    run_reference_sql,
    collect_dicts,
    run_sql,
    timestamp_str_at,
    make_table_df,
    write_tables,
)

# Maps each model's query name to its prediction column and a validity check.
PREDICTIONS = {
    "predict_major_calls": ("score", lambda score: 0 <= score <= 1),
    "learn_noise_lines": ("score", lambda score: 0 <= score <= 1),
    "predict_call_duration": (
        "predicted_seconds",
        lambda seconds: 0 <= seconds < math.inf,
    ),
    "suggest_call_type": (
        "suggested_tycod",
        lambda call_type: call_type in ("FIRE", "fire", "FALL"),
    ),
    "propose_noise_rules": ("pattern", re.compile),
}

# Reference SQL for the rows each model should score, with the columns returned alongside the prediction.
SCORED_ROWS_DEPENDENCIES = (
    "accepted_calls",
    "stream_unit_counts",
    "narrative_lines",
    "usable_lines",
)
SCORED_ROWS_SQL = {
    "predict_major_calls": """
        SELECT eid, num_1, ad_ts, coalesce(unit_count, 0) >= 3 AS is_major
        FROM accepted_calls LEFT JOIN stream_unit_counts USING (eid, num_1, ad_ts)
        WHERE created_at >= '2024-01-15 10:00'""",
    "learn_noise_lines": """
        SELECT comm, count(*) AS line_count, len(hits) > 0 AS rule_noise FROM narrative_lines GROUP BY ALL""",
    "predict_call_duration": """
        SELECT eid, num_1, ad_ts,
            if(closed_at >= created_at, date_diff('second', created_at, closed_at), NULL) AS actual_seconds
        FROM accepted_calls WHERE created_at >= '2024-01-13'""",
    "suggest_call_type": """
        SELECT DISTINCT eid, num_1, ad_ts, tycod FROM accepted_calls JOIN usable_lines USING (eid)
        WHERE created_at >= '2024-01-15 10:00' AND visible_at <= created_at + INTERVAL 2 MINUTE""",
}


@pytest.fixture(scope="module")
def sample_dir(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="module")
def odd_results(request, spark, hostile_dir, empty_dir):
    data_dirs = hostile_dir, empty_dir
    return compute_concurrently(
        request,
        lambda name: [
            collect_dicts(QUERIES[name](spark, data_dir)) for data_dir in data_dirs
        ],
    )


def compute_f1(y_true, y_pred):
    return 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())


def make_reviews(*labelled_texts):
    return [
        {
            "review_id": review_id,
            "comm": comm,
            "is_noise": is_noise,
            "reviewed_at": datetime_at("12:00:00"),
        }
        for review_id, (comm, is_noise) in enumerate(labelled_texts)
    ]


@pytest.mark.parametrize("name", PREDICTIONS)
def test_predictions_are_valid_on_adversarial_and_empty_tables(odd_results, name):
    (column, is_valid), (adversarial_result, empty_result) = (
        PREDICTIONS[name],
        odd_results[name].result(),
    )
    assert all(is_valid(row[column]) for row in adversarial_result)
    assert empty_result == []


@pytest.mark.parametrize("name", SCORED_ROWS_SQL)
def test_scored_rows_match_reference_sql(odd_results, hostile_dir, name):
    ctes = ", ".join(
        f"{cte_name} AS ({build_plain_sql(cte_name)})"
        for cte_name in SCORED_ROWS_DEPENDENCIES
    )
    expected = run_sql(hostile_dir, f"WITH {ctes} {SCORED_ROWS_SQL[name]}")
    actual = Counter(
        tuple(row[column] for column in expected.column_names)
        for row in odd_results[name].result()[0]
    )
    assert actual == to_row_multiset(expected) and actual


def test_major_call_model_meets_auc_threshold_and_scores_match_after_reload(
    spark, sample_dir, tmp_path
):
    predictions_df = queries.predict_major_calls(
        spark, sample_dir, model_path=f"{tmp_path}/model"
    )
    eval_pdf = (
        predictions_df.where(F.col("ad_ts") < timestamp_str_at("11:35:01"))
        .toArrow()
        .to_pandas()
    )
    num_major = eval_pdf.is_major.sum()
    roc_auc = (
        eval_pdf.score.rank()[eval_pdf.is_major].mean() - (num_major + 1) / 2
    ) / (len(eval_pdf) - num_major)
    assert roc_auc >= 0.75

    agency_event, evcom = TableFolder(spark, sample_dir).read_all(
        "agency_event", "evcom"
    )
    is_recent = F.col("ad_ts") > timestamp_str_at("11:52:00")
    recent_features = major_calls.describe(
        major_calls.get_call_features(agency_event.where(is_recent)), evcom
    )
    rescored_df = major_calls.score_calls(
        PipelineModel.load(f"{tmp_path}/model"), recent_features
    )
    assert_results_equal(
        rescored_df.select(*CALL_KEY, "score"),
        predictions_df.where(is_recent).drop("is_major"),
    )


def test_noise_model_outperforms_rules_on_held_out_labels(spark, sample_dir, tmp_path):
    scores_pdf = (
        queries.learn_noise_lines(spark, sample_dir, model_path=f"{tmp_path}/model")
        .toArrow()
        .to_pandas()
    )
    held_out_sql = "SELECT comm, is_noise FROM comment_review WHERE reviewed_at >= '2024-01-15 13:00' AND is_noise IS NOT NULL"
    eval_pdf = (
        run_sql(sample_dir, held_out_sql).to_pandas().merge(scores_pdf, on="comm")
    )
    assert compute_f1(eval_pdf.is_noise, eval_pdf.score >= 0.5) > max(
        0.8, compute_f1(eval_pdf.is_noise, eval_pdf.rule_noise)
    )

    unseen_df = make_table_df(
        spark, "evcom", line("*** never seen ***"), line("caller is waiting outside")
    )
    scored_df = noise_lines.score_texts(
        PipelineModel.load(f"{tmp_path}/model"), unseen_df
    )
    assert_rows_equal(
        scored_df.selectExpr("rule_noise", "score >= 0.5"), (True, True), (False, False)
    )


def test_call_type_suggestions_meet_accuracy_threshold(spark, sample_dir):
    labelled_df = queries.suggest_call_type(spark, sample_dir).where(
        "tycod IS NOT NULL"
    )
    assert (
        labelled_df.selectExpr("avg(int(tycod = suggested_tycod))").first()[0] >= 0.55
    )


def test_duration_model_outperforms_median_baseline(spark, sample_dir):
    train_durations = [
        (row["closed_at"] - row["created_at"]).total_seconds()
        for row in collect_dicts(run_reference_sql(sample_dir, "accepted_calls"))
        if row["closed_at"]
        and row["closed_at"] >= row["created_at"] < queries.DURATIONS_TRAIN_CUTOFF
    ]
    eval_df = queries.predict_call_duration(spark, sample_dir).where(
        F.col("ad_ts") < timestamp_str_at("10:00:00")
    )
    mae_exprs = (
        f"avg(abs(actual_seconds - {prediction}))"
        for prediction in (
            "predicted_seconds",
            f"{statistics.median(train_durations)}D",
        )
    )
    model_mae, baseline_mae = eval_df.selectExpr(*mae_exprs).first()
    assert model_mae <= 0.9 * baseline_mae


def test_call_texts_are_shared_and_include_only_lines_visible_by_cutoff(spark):
    calls_df = make_table_df(
        spark,
        "agency_event",
        *(
            make_call(ad_ts=timestamp_str_at(f"11:{minute}:00"))
            for minute in (50, 55, 56, 57)
        ),
    )
    lines = [
        line("Smoke, smoke", visible_at=datetime_at("11:57:00")),
        line("flames showing", visible_at=datetime_at("11:57:00.000001")),
    ]
    call_texts = CallTexts.of(
        accepted_calls(calls_df),
        make_table_df(spark, "evcom", *lines),
        timedelta(minutes=2),
    )
    assert_rows_equal(
        call_texts.calls.selectExpr("minute(created_at)", "term_count"),
        (50, 0),
        (55, 1),
        (56, 3),
        (57, 3),
    )
    assert_rows_equal(call_texts.texts().selectExpr("size(terms)"), (1,), (3,))


def test_calls_after_cutoff_are_excluded_from_training(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        agency_event=[make_call(xdts=timestamp_str_at("11:59:00"))],
        evcom=[line("smoke")],
    )
    assert_rows_equal(
        queries.suggest_call_type(spark, data_dir).select("tycod", "suggested_tycod"),
        ("SMOKE", None),
    )
    assert_rows_equal(
        queries.predict_call_duration(spark, data_dir).select(
            "actual_seconds", "predicted_seconds"
        ),
        (240, 0),
    )


def test_proposes_one_rule_for_automated_notices_and_none_for_real_notes(spark):
    # The notices and notes are synthetic.
    notices = [(f"Unit {i} logged on (auto) at desk {i % 7}", True) for i in range(12)]
    notes = [(f"gate code is {i}", i == 0) for i in range(12)]
    labels_df = make_table_df(
        spark,
        "comment_review",
        *make_reviews(*notices, *notes, ("*** known", True), (None, True), ("x", None)),
    )
    rules = rule_proposals.propose_rules(labels_df)
    log_df = make_table_df(
        spark,
        "evcom",
        line("Unit 412 logged on (auto) at desk 30"),
        line("gate code is 5"),
        line(None),
    )
    metrics_df = rule_proposals.evaluate_rules(rules, labels_df, log_df)
    assert_rows_equal(
        metrics_df.select(
            "rule_id", "log_lines", "held_out_lines", "held_out_precision"
        ),
        ("new-1", 1, 12, 1.0),
    )


def test_proposed_rules_meet_precision_threshold_on_held_out_labels(spark, sample_dir):
    proposals = collect_dicts(queries.propose_noise_rules(spark, sample_dir))
    assert proposals
    for row in proposals:
        assert re.search(row["pattern"], row["example"]) and row["log_lines"] > 0
        assert row["held_out_precision"] >= 0.8

"""Test the noise filtering rules. All lines are synthetic."""

from dataclasses import replace

from callboard import NOISE_RULES, NoiseRule, PollSettings, TableFolder
from callboard.functions.noise import matching_rule_ids
from callboard.plans.logs import usable_lines
from tests.support.rows import line
from tests.support.tables import assert_rows_equal, assert_results_equal, make_table_df

# Maps each rule ID to a line that matches only that rule and a near miss that matches no rule.
RULE_EXAMPLES = {
    "N1": ("VEH REG INFO: blue van", "Caller: blue van"),
    "N2": ("bp 120/80", "open 24/7"),
    "N3": ("END OF KDOR RESPONSE", "end of dor response"),
    "N4": ("part one --- part two", "part one -- part two"),
    "N5": ("10-32 ** caution", "10-32 reported"),
    "N6": ("owner LICENSE: valid", "owner license: valid"),
    "N7": ("*** notice", "** notice"),
    "N8": ("Field Event opened", "field event opened"),
    "N9": ("** Event held for 15 minutes", "** Event held for 5 minutes"),
}


def make_comment_log_df(spark, *texts):
    return make_table_df(spark, "evcom", *map(line, texts))


def test_each_rule_matches_its_example_but_not_the_near_miss(spark):
    matches_df = make_comment_log_df(spark, *sum(RULE_EXAMPLES.values(), ())).select(
        "comm", matching_rule_ids("comm").cast("string")
    )
    expected = [
        row
        for rule_id, (example, near_miss) in RULE_EXAMPLES.items()
        for row in ((example, f"[{rule_id}]"), (near_miss, "[]"))
    ]
    assert_rows_equal(matches_df, *expected)


def test_label_rule_matches_only_at_start_of_text_with_ascii_whitespace(spark):
    usable_df = usable_lines(
        make_comment_log_df(
            spark, "NOTE\tTO CREW: ice", "x\nNOTE: ice", "NOTE\xa0TO: ice"
        )
    )
    assert_rows_equal(usable_df.select("comm"), ("x\nNOTE: ice",), ("NOTE\xa0TO: ice",))


def test_drops_system_null_and_empty_lines_but_keeps_whitespace(spark):
    lines_df = make_table_df(
        spark,
        "evcom",
        line(None),
        line(""),
        line(" "),
        line("a", comm_key=1),
        line("b", comm_key=None),
    )
    assert_rows_equal(usable_lines(lines_df).select("comm"), (" ",))


def test_noise_rules_are_configurable(spark):
    lines_df = make_comment_log_df(spark, "bp 120/80", "auto notice 7")
    custom_settings = PollSettings(noise_rules=(NoiseRule("auto", r"^auto notice \d"),))
    assert_rows_equal(
        usable_lines(lines_df, custom_settings).select("comm"), ("bp 120/80",)
    )
    assert usable_lines(lines_df, PollSettings(noise_rules=())).count() == 2


def test_results_do_not_depend_on_markers_or_rule_order(spark, sample_root):
    evcom = TableFolder(spark, str(sample_root / "sf0.01")).read("evcom")
    no_marker_settings = PollSettings(
        noise_rules=tuple(replace(rule, marker="") for rule in reversed(NOISE_RULES))
    )
    assert_results_equal(usable_lines(evcom), usable_lines(evcom, no_marker_settings))

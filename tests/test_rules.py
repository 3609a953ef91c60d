"""Tests for data quality rules, expectations, report datasets and their config files."""

import json

import pytest

from perilbook.config import load_dataset, load_rules
from perilbook.operators.expectations import filter_invalid_rows, filter_valid_rows
from perilbook.operators.rules import (
    ERROR,
    WARN,
    Rule,
    filter_flagged_rows,
    valid_rows,
    with_flags,
)
from perilbook.plans.storms.quality import (
    list_failed_checks,
    find_rule_failures,
    dry_run_rules,
)
from tests.builders import make_df, line
from tests.comparison import collect_tuples


@pytest.fixture
def lines(spark):
    overrides = [
        {},
        {"state_fips": 99, "magnitude": 500.0, "deaths_direct": None, "state": " "},
        {"magnitude": 500.5},
        {"state": "", "state_fips": 0, "cz_fips": None},
    ]
    return make_df(
        spark,
        "storm_rows",
        [line(n, n, **fields) for n, fields in enumerate(overrides)],
    )


def test_row_with_only_warnings_is_both_valid_and_flagged(lines):
    assert collect_tuples(valid_rows(lines, load_rules()), "line_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_tuples(filter_flagged_rows(lines, load_rules()), "line_id") == [
        (2,),
        (3,),
    ]


def test_every_failed_check_is_listed_with_its_criticality(lines):
    failures_df = list_failed_checks(filter_flagged_rows(lines, load_rules()))
    assert collect_tuples(failures_df, "line_id", "check_name", "criticality") == [
        (2, "magnitude_range", WARN),
        (3, "cz_fips_missing", WARN),
        (3, "state_fips_range", ERROR),
        (3, "state_missing", ERROR),
    ]


def test_flags_include_messages_and_are_empty_for_passing_rows(lines):
    messages = dict(
        collect_tuples(with_flags(lines, load_rules()), "line_id", "_warnings.message")
    )
    assert messages[0] == []
    assert messages[2] == ["magnitude fails is_in_range, min 0, max 500"]


def test_rule_skips_rows_where_filter_is_null(lines):
    rule = Rule(
        "no_end", ERROR, "is_not_null", "end_date_time", where="magnitude > 500"
    )
    assert collect_tuples(valid_rows(lines, [rule]), "line_id") == [(0,), (1,), (3,)]


def test_validation_raises_for_rule_on_unknown_column(lines):
    with pytest.raises(ValueError, match="unknown_column"):
        valid_rows(lines, [Rule("typo", ERROR, "is_not_null", "sate")])


def test_dry_run_logs_and_skips_rule_on_unknown_column(lines, caplog):
    assert find_rule_failures(
        lines, [Rule("typo", ERROR, "is_not_null", "sate")]
    ).isEmpty()
    assert "typo was not applied: unknown_column" in caplog.text


def test_large_rule_sets_are_supported(spark):
    lines_df = make_df(
        spark,
        "storm_rows",
        [line(1, 1, deaths_direct=0), line(2, 2, deaths_direct=2000)],
    )
    rules = [
        Rule(f"at least {n}", WARN, "is_in_range", "deaths_direct", min_limit=n)
        for n in range(1, 2002)
    ]
    assert collect_tuples(
        find_rule_failures(lines_df, rules).groupBy("line_id").count()
    ) == [(1, 2001), (2, 1)]
    assert collect_tuples(dry_run_rules(lines_df, rules).groupBy("failed").count()) == [
        (1, 2000),
        (2, 1),
    ]


def test_yaml_rules_support_nested_checks_and_uppercase_columns(lines, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "rules.yaml").write_text("""
        - criticality: warn
          filter: EVENT_TYPE = 'Hail'
          check: {function: is_in_range, arguments: {column: MAGNITUDE, max_limit: 8}}
        """)
    failures_df = list_failed_checks(
        filter_flagged_rows(lines, load_rules(tmp_path / "rules.yaml"))
    )
    assert collect_tuples(failures_df, "line_id", "check_name") == [
        (n, "magnitude_is_in_range") for n in (1, 2)
    ]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"check": "is_odd"}, "check must be"),
        ({"criticality": "mild"}, "criticality must be"),
        ({}, "same"),
    ],
)
def test_load_rules_rejects_invalid_file(tmp_path, change, complaint):
    rule = {"criticality": "error", "check": "is_not_null", "column": "state"}
    (tmp_path / "rules.json").write_text(json.dumps([rule, rule | change]))
    with pytest.raises(ValueError, match=complaint):
        load_rules(tmp_path / "rules.json")


def test_expectation_evaluating_to_null_fails(spark):
    df = spark.createDataFrame([(1,), (20,), (None,)], "n int")
    expectations = {"small": "n < 10", "positive": "n > 0"}
    assert collect_tuples(filter_valid_rows(df, expectations)) == [(1,)]
    assert collect_tuples(filter_invalid_rows(df, expectations)) == [
        (None, ["positive", "small"]),
        (20, ["small"]),
    ]


def test_dataset_accepts_parameters_and_groups_only_by_declared_dimensions(spark):
    facts_df = spark.createDataFrame(
        [("a", 30.0, 2), ("a", None, 1)], ["sku_name", "cost_usd", "records"]
    )
    dataset = load_dataset("cost", cap_usd=60)
    assert collect_tuples(dataset.by(facts_df, ["sku_name"])) == [("a", 30.0, 50.0, 3)]
    with pytest.raises(ValueError, match="records"):
        dataset.by(facts_df, ["records"])

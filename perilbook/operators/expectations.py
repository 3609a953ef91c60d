"""Data quality expectations: named SQL conditions that every row of a batch or stream should meet."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from perilbook.functions.columns import all_of, any_of, true_condition_names

Expectations = Mapping[str, str]


def _violation_flags(expectations: Expectations) -> dict[str, Column]:
    """Map each expectation name to a flag that is true when its condition is false or null."""
    return {name: expr(f"({sql}) IS NOT TRUE") for name, sql in expectations.items()}


def filter_valid_rows(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Return the rows that meet all expectations."""
    return df.filter(all_of(expr(sql) for sql in expectations.values()))


def filter_invalid_rows(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Return the rows that violate any expectation, with the sorted rule names in ``failed_rules``."""
    violations = _violation_flags(expectations)
    return df.filter(any_of(violations.values())).withColumn(
        "failed_rules", true_condition_names(violations)
    )


def summarize_expectations(
    df: DataFrame, expectations: Expectations, group_cols: Sequence[str]
) -> DataFrame:
    """Count passed and failed rows per group and expectation, plus rows ``dropped`` for any violation."""
    violations = _violation_flags(expectations)
    failure_counts = [
        struct(lit(name).alias("rule_name"), count_if(is_violated).alias("failed"))
        for name, is_violated in violations.items()
    ]
    counts = df.groupBy(*group_cols).agg(
        count("*").alias("tested"),
        count_if(any_of(violations.values())).alias("dropped"),
        array(*failure_counts).alias("failures"),
    )
    passed = (col("tested") - col("failed")).alias("passed")
    return counts.select("*", inline("failures")).select(
        *group_cols, "rule_name", passed, "failed", "dropped"
    )

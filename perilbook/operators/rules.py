"""Declarative data quality rules, and routing of rows by the rules they fail.

A row that fails an ``error`` rule is invalid. A row that fails any rule is flagged, so one with
only warnings is both valid and flagged.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from perilbook.functions.columns import all_of, any_of

ERROR, WARN = "error", "warn"

# Maps each criticality to the column that lists a flagged row's failures.
FLAG_COLUMNS = {ERROR: "_errors", WARN: "_warnings"}


@dataclass(frozen=True, eq=False)
class Rule:
    """A check on a single column, optionally restricted to the rows that match ``where``."""

    name: str
    criticality: str
    check: str
    column: str
    min_limit: float | None = None
    max_limit: float | None = None
    allowed: Sequence[str | None] | None = None
    where: str | Column | None = None

    def obstacle(self, schema: StructType) -> str | None:
        """Return the reason the rule cannot be applied to the schema, or None if it can."""
        if self.check not in CHECKS:
            return "unknown_check"
        if self.column not in schema.names:
            return "unknown_column"
        return None

    def applies(self) -> Column:
        """Return whether the rule applies to a row. Never null."""
        if self.where is None:
            return lit(True)
        return (
            expr(self.where) if isinstance(self.where, str) else self.where
        ).eqNullSafe(True)

    def fails(self, schema: StructType) -> Column:
        """Return whether a row fails the rule. Never null."""
        if reason := self.obstacle(schema):
            raise ValueError(f"rule {self.name} cannot be applied: {reason}")
        failure = CHECKS[self.check](
            self, col(f"`{self.column}`"), schema[self.column].dataType
        )
        return failure if self.where is None else self.applies() & failure

    def describe(self) -> str:
        """Return a human-readable failure message for quarantined rows."""
        arguments = {
            "min": self.min_limit,
            "max": self.max_limit,
            "allowed": self.allowed,
        }
        details = [
            f"{name} {value}" for name, value in arguments.items() if value is not None
        ]
        return ", ".join([f"{self.column} fails {self.check}", *details])


def _is_null(rule: Rule, value: Column, kind: DataType) -> Column:
    return value.isNull()


def _is_null_or_empty(rule: Rule, value: Column, kind: DataType) -> Column:
    return (
        value.isNull() | (value == "")
        if isinstance(kind, StringType)
        else value.isNull()
    )


def _is_out_of_range(rule: Rule, value: Column, kind: DataType) -> Column:
    if not isinstance(kind, NumericType):
        return lit(False)
    too_low = [] if rule.min_limit is None else [value < rule.min_limit]
    too_high = [] if rule.max_limit is None else [value > rule.max_limit]
    return value.isNotNull() & any_of(too_low + too_high)


def _is_not_in_list(rule: Rule, value: Column, kind: DataType) -> Column:
    if rule.allowed is None or not isinstance(kind, StringType):
        return lit(False)
    return value.isNotNull() & ~value.isin(
        [item for item in rule.allowed if item is not None]
    )


# Maps each check name to its failure predicate. Nulls and unsupported types pass range and list checks.
CHECKS: dict[str, Callable[[Rule, Column, DataType], Column]] = {
    "is_not_null": _is_null,
    "is_not_null_and_not_empty": _is_null_or_empty,
    "is_in_range": _is_out_of_range,
    "is_in_list": _is_not_in_list,
}


def fails_any(rules: Iterable[Rule], schema: StructType, criticality: str) -> Column:
    """Return whether a row fails any rule of the given criticality."""
    return any_of(
        rule.fails(schema) for rule in rules if rule.criticality == criticality
    )


def valid_rows(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Return the rows that pass every ``error`` rule, unchanged."""
    schema = df.schema
    return df.filter(
        all_of(~rule.fails(schema) for rule in rules if rule.criticality == ERROR)
    )


def filter_flagged_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail any rule, with the columns added by ``with_flags``."""
    schema = df.schema
    return with_flags(df.filter(any_of(rule.fails(schema) for rule in rules)), rules)


def with_flags(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``_errors`` and ``_warnings`` arrays with a ``(name, message)`` struct per failed rule."""
    schema = df.schema

    def build_failure_array(criticality: str) -> Column:
        entries = [
            when(rule.fails(schema), struct(lit(rule.name), lit(rule.describe())))
            for rule in rules
            if rule.criticality == criticality
        ]
        return array_compact(array(*entries)).cast(
            "array<struct<name: string, message: string>>"
        )

    return df.withColumns(
        {name: build_failure_array(level) for level, name in FLAG_COLUMNS.items()}
    )


def explode_flags(flagged: DataFrame) -> DataFrame:
    """Explode flagged rows into one row per failed rule, with its ``check_name`` and ``criticality``."""
    errors, warnings = (col(f"{FLAG_COLUMNS[level]}.name") for level in (ERROR, WARN))
    with_names = flagged.withColumns(
        {"_names": concat(errors, warnings), "_fatal": size(errors)}
    )
    exploded = with_names.select(
        "*", posexplode("_names").alias("_index", "check_name")
    )
    criticality = when(col("_index") < col("_fatal"), ERROR).otherwise(WARN)
    return exploded.withColumn("criticality", criticality).drop(
        "_names", "_fatal", "_index", *FLAG_COLUMNS.values()
    )

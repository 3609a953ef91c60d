"""General-purpose column expressions shared across plans."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zeroifnull(F.sum(column))


def sum_columns(*names: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions as a sorted array."""
    names = [when(conditions[name], name) for name in sorted(conditions)]
    return array_compact(array(*names)).cast("array<string>")


def to_comma_separated(names: Column) -> Column:
    """Sort an array of names and join it with commas; null if the array is empty."""
    return when(size(names) > 0, array_join(sort_array(names), ","))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute expensive columns.

    Spark pushes a filter through a plain projection by inlining the projected expressions. It cannot
    push one through a generator, and a single-row generator adds negligible overhead.
    """
    return inline(array(struct(*(expr.alias(name) for name, expr in columns.items()))))

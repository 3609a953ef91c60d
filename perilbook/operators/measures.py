"""Report datasets: named measures that can be aggregated over any of their dimensions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, grouping, lit, when

from perilbook.operators.keyed import union_by_name


@dataclass(frozen=True)
class ReportDataset:
    """A report's dimensions (allowed grouping columns) and measures (SQL aggregate expressions)."""

    dimensions: Sequence[str]
    measures: Mapping[str, str]

    def _aggregates(self, names: Sequence[str] | None = None) -> list[Column]:
        return [
            expr(self.measures[name]).alias(name) for name in names or self.measures
        ]

    def by(
        self,
        df: DataFrame,
        dimensions: Sequence[str] = (),
        measures: Sequence[str] | None = None,
    ) -> DataFrame:
        """Aggregate ``measures`` (default: all) by ``dimensions``, or into one row if there are none."""
        if unknown_dimensions := set(dimensions) - set(self.dimensions):
            raise ValueError(
                f"not dimensions of this dataset: {sorted(unknown_dimensions)}"
            )
        return df.groupBy(*dimensions).agg(*self._aggregates(measures))

    def by_every_subset(self, df: DataFrame) -> DataFrame:
        """Aggregate all measures over every grouping set, identified by the ``dimensions`` column.

        The grand total row is labeled ``all``. Unlike with ``cube``, it is present even for empty input.
        """
        sizes = range(1, len(self.dimensions) + 1)
        grouping_sets = [
            list(subset)
            for size in sizes
            for subset in combinations(self.dimensions, size)
        ]
        label = concat_ws(
            ",", *(when(grouping(name) == 0, name) for name in self.dimensions)
        )
        subtotals = df.groupingSets(grouping_sets, *self.dimensions).agg(
            label.alias("dimensions"), *self._aggregates()
        )
        grand_total = self.by(df).withColumn("dimensions", lit("all"))
        return union_by_name([subtotals, grand_total]).select(
            "dimensions", *self.dimensions, *self.measures
        )

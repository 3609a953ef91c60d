"""List price validity periods and usage cost calculation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, max_by, struct, when

from perilbook.functions.columns import total
from perilbook.operators.keyed import materialize_lookup

CURRENCY = "USD"


def get_price_periods(prices: DataFrame) -> DataFrame:
    """Return the USD list prices as product, ``valid_from``, ``valid_to`` and unit price."""
    return prices.filter(col("currency_code") == CURRENCY).select(
        col("sku_name").alias("product"),
        col("price_start_time").alias("valid_from"),
        col("price_end_time").alias("valid_to"),
        col("pricing.default").alias("unit_price_usd"),
    )


def build_price_timeline(prices: DataFrame) -> DataFrame:
    """Split the output of ``get_price_periods`` into non-overlapping intervals for joining with usage.

    Each interval uses the non-null price with the latest start, breaking ties by highest price.
    ``list_rows`` counts all rows in effect, and ``listed_usd`` sums their prices.
    """
    periods = get_price_periods(prices)
    price = col("unit_price_usd")
    boundaries = periods.selectExpr(
        "product AS sku", "explode(array(valid_from, valid_to)) AS start"
    )
    next_start = lead("start").over(Window.partitionBy("sku").orderBy("start"))
    intervals = (
        boundaries.dropna().repartition("sku").distinct().withColumn("end", next_start)
    )
    precedence = when(price.isNotNull(), struct("valid_from", price))
    timeline = (
        intervals.join(periods, _in_period("sku", "start"))
        .groupBy("sku", "start", "end")
        .agg(max_by(price, precedence), count("*"), F.sum(price))
        .toDF(*periods.columns, "list_rows", "listed_usd")
    )
    return materialize_lookup(timeline)


def with_cost(usage: DataFrame, periods: DataFrame) -> DataFrame:
    """Left join usage to each period containing its start time, adding ``unit_price_usd`` and ``cost_usd``."""
    priced = usage.join(periods, _in_period("sku_name", "usage_start_time"), "left")
    cost = col("usage_quantity") * col("unit_price_usd")
    return priced.withColumn("cost_usd", cost).drop("product", "valid_from", "valid_to")


def spend_aggregates() -> list[Column]:
    """Return aggregate expressions for priced usage: record count, null-cost count and total cost."""
    return [
        count("*").alias("records"),
        count_if(col("cost_usd").isNull()).alias("uncosted_records"),
        total("cost_usd").alias("cost_usd"),
    ]


def audit_pricing(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Summarize usage by product and finding: priced once, no price period, overlapping periods or null price."""
    records = usage.select(
        "record_id", "sku_name", "usage_start_time", "usage_quantity"
    ).distinct()
    finding = (
        when(col("list_rows").isNull(), "no_period")
        .when(col("list_rows") > 1, "overlap")
        .when(col("unit_price_usd").isNull(), "no_amount")
        .otherwise("priced")
    )
    return (
        with_cost(records, build_price_timeline(prices))
        .groupBy("sku_name", finding.alias("finding"))
        .agg(
            count("*").alias("records"),
            total("usage_quantity").alias("usage_quantity"),
            F.min("usage_start_time").alias("first_usage"),
            F.max("usage_start_time").alias("last_usage"),
        )
    )


def _in_period(product_column: str, time_column: str) -> Column:
    has_ended = (col(time_column) >= col("valid_to")).eqNullSafe(True)
    return (
        (col(product_column) == col("product"))
        & (col(time_column) >= col("valid_from"))
        & ~has_ended
    )

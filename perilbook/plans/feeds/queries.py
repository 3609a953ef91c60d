"""Named queries on feed health."""

from pyspark.sql import DataFrame, SparkSession

from perilbook.plans.feeds import health
from perilbook.plans.feeds.cleaning import EARTHQUAKES
from perilbook.plans.views import Views, union_feeds


def feed_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily passes and failures of each cleaning rule to detect feed degradation."""
    views = Views(spark, data_dir)
    return union_feeds(
        lambda feed: health.compute_expectation_metrics(feed, views.documents(feed))
    )


def feed_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quake properties that do not match their declared type and would be lost in a typed read."""
    return health.find_type_conflicts(Views(spark, data_dir).polls(EARTHQUAKES))


def feed_poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize polls by outcome, including the failures that the landing step silently skips."""
    return health.summarize_poll_outcomes(union_feeds(Views(spark, data_dir).polls))


def feed_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collector outages, during which quakes or alerts may have been missed."""
    return health.find_poll_gaps(union_feeds(Views(spark, data_dir).polls))

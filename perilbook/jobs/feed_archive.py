"""Compact small snapshot files from completed days into an archive, and restore tables from it.

Like the other jobs, this one never deletes files. It lists the archived landing files so they can be
removed with the storage system's tools. Until then, their snapshots are counted once, as archived.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unix_date,
    xxhash64,
)

from perilbook.functions.columns import sum_columns
from perilbook.functions.times import utc_date
from perilbook.jobs.feed_ingest import ingest_feeds
from perilbook.operators.keyed import union_by_name
from perilbook.plans.feeds.cleaning import Feed, with_features
from perilbook.sources.landing import SNAPSHOT_KEYS, read_snapshots
from perilbook.sources.scratch import cached
from perilbook.sources.tables import create_empty_df
from perilbook.warehouse import Warehouse

_ARCHIVE_SCHEMA = "_name string, _fetched_at timestamp, _poll_id bigint, payload string"


def archive_snapshots(warehouse: Warehouse, feed: Feed) -> None:
    """Archive all but the latest day's snapshots. Late arrivals are upserted into their day, regardless of age."""
    table = warehouse.archive(feed)
    with cached(
        _read_unarchived(warehouse, feed, _read_archived(warehouse, feed))
    ) as unarchived_df:
        fetch_day = unix_date(_fetch_date())
        latest_day = unarchived_df.agg(F.max(fetch_day)).first()[0]
        if latest_day is not None:
            # A day is archived only once a later one has begun.
            cutoff_day = max(
                [
                    latest_day,
                    *(
                        day + 1
                        for day in (table.partitions() if table.version() else ())
                    ),
                ]
            )
            table.upsert(
                unarchived_df.filter(fetch_day < cutoff_day).drop("_ingest_file")
            )


def removable_files(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the ``path`` of each landing file whose snapshot is already archived."""
    files_df = _join_landed_with_archive(
        warehouse, feed, _read_archived(warehouse, feed), "left_semi"
    )
    return files_df.select(col("_ingest_file").alias("path"))


def read_all_snapshots(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read each snapshot once, preferring the archive over its landing file, and add ``is_archived``.

    Both locations are listed and compared eagerly, so later actions only read the files already found.
    """
    archived_df = _read_archived(warehouse, feed)
    dfs_by_status = {
        True: archived_df,
        False: _read_unarchived(warehouse, feed, archived_df),
    }
    return union_by_name(
        df.withColumn("is_archived", lit(is_archived))
        for is_archived, df in dfs_by_status.items()
    )


def restore_feeds(warehouse: Warehouse, target: Warehouse) -> dict[Feed, DataFrame]:
    """Rebuild the feed tables in ``target`` using only the archive and the unarchived landing files.

    Files landed by other tools get a poll id hashed from their name. Returns the ``read_all_snapshots``
    result that each feed was built from.
    """
    snapshots_by_feed = {}

    def read_polls(feed: Feed) -> DataFrame:
        snapshots_df = snapshots_by_feed[feed] = read_all_snapshots(warehouse, feed)
        poll_id = coalesce("_poll_id", xxhash64("_name"))
        return snapshots_df.select(
            poll_id.alias("poll_id"), col("_fetched_at").alias("fetched_at"), "payload"
        )

    ingest_feeds(target, read_polls, keep_rejects=True)
    return snapshots_by_feed


def reconcile_archive(
    snapshots_df: DataFrame, restored: Warehouse, feed: Feed
) -> DataFrame:
    """Count archived and unarchived snapshots, their features and the restored rows per fetch date.

    ``snapshots_df`` is the output of ``read_all_snapshots``.
    """
    feature_counts_df = with_features(snapshots_df).withColumn(
        "features", array_size("features")
    )
    cleaned_df = (
        restored.sightings(feed)
        .read()
        .select("id", col("fetched_at").alias("_fetched_at"))
    )
    return (
        union_by_name([feature_counts_df, cleaned_df])
        .groupBy(_fetch_date().alias("fetch_date"))
        .agg(
            count_if("is_archived").alias("archived_snapshots"),
            count_if(~col("is_archived")).alias("landed_files"),
            *sum_columns("features"),
            count("id").alias("cleaned_rows"),
            count_distinct("id").alias("distinct_ids"),
        )
    )


def _read_archived(warehouse: Warehouse, feed: Feed) -> DataFrame:
    table = warehouse.archive(feed)
    return (
        table.read()
        if table.version()
        else create_empty_df(warehouse.spark, _ARCHIVE_SCHEMA)
    )


def _read_unarchived(
    warehouse: Warehouse, feed: Feed, archived_df: DataFrame
) -> DataFrame:
    return _join_landed_with_archive(warehouse, feed, archived_df, "left_anti")


def _join_landed_with_archive(
    warehouse: Warehouse, feed: Feed, archived_df: DataFrame, how: str
) -> DataFrame:
    """Filter landed snapshots by joining them to the archived snapshot keys with join type ``how``."""
    # Use a sort-merge join; a broadcast would collect the archived keys on the driver.
    keys_df = archived_df.select(SNAPSHOT_KEYS).hint("merge")
    return read_snapshots(
        warehouse.landing(),
        feed.source,
        lambda df: df.join(keys_df, SNAPSHOT_KEYS, how),
    )


def _fetch_date() -> Column:
    return utc_date(col("_fetched_at"))

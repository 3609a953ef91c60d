"""Tests that streaming results do not depend on input order, batch boundaries or restarts.

The edge-case tables arrive in random order over three batches, each with files dated 400 days before
the previous batch. After the second batch, its checkpoint commit is deleted to simulate a crash, so the
next run reprocesses that batch.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from perilbook.config import load_rules
from perilbook.plans.feeds.cleaning import ALERTS, EARTHQUAKES, FEEDS
from perilbook.plans.views import Views
from perilbook.sources.extracts import stage_extracts
from perilbook.sources.inputs import stream_table
from perilbook.sources.tables import VersionedTable, load_folder_name
from perilbook.streaming import alerts, daily, quakes, storms
from perilbook.warehouse import Warehouse
from tests.builders import (
    JUNE,
    MARCH,
    SEPTEMBER,
    make_alert,
    make_arrow_table,
    at,
    backdate,
    make_df,
    make_poll,
    make_quake,
)
from tests.comparison import assert_same_rows, run_sql_file, collect_tuples
from tests.odd_tables import generate_edge_case_tables
from tests.stages import stages_run

STREAMED_TABLES = ("quake_polls", "alert_polls", "compute_usage")


class StreamingEnvironment:
    """A test warehouse plus the source directories that receive streaming input one file at a time."""

    def __init__(self, static_views: Views, root: Path):
        self.fixed, self.root = static_views, root
        self.warehouse = Warehouse(static_views.spark, str(root / "warehouse"))
        for table_name in STREAMED_TABLES:
            (root / f"{table_name}.parquet").mkdir()

    def deliver(self, table_name, batch_id, rows):
        pq.write_table(
            make_arrow_table(table_name, rows),
            self.root / f"{table_name}.parquet" / f"{batch_id}.parquet",
        )

    def stream(self, table_name):
        return stream_table(self.fixed.spark, str(self.root), table_name)

    def sightings(self, feed):
        return feed.sightings(feed.documents(self.stream(feed.polls_table)))

    def update(self, query):
        warehouse = self.warehouse
        states_df = self.fixed.states()
        match query:
            case "stream_quake_upsert":
                return quakes.update_catalog(warehouse, self.sightings(EARTHQUAKES))
            case "stream_quake_sliding_windows":
                return quakes.update_sliding_windows(
                    warehouse, self.sightings(EARTHQUAKES), states_df
                )
            case "stream_quake_swarms":
                return quakes.update_swarms(
                    warehouse, self.sightings(EARTHQUAKES), states_df
                )
            case "stream_new_severe_alerts":
                return alerts.emit_severe_notices(
                    warehouse, self.sightings(ALERTS), states_df
                )
            case "stream_quakes_near_alerts":
                return alerts.emit_quakes_after_alerts(
                    warehouse, *map(self.sightings, FEEDS), states_df
                )
            case "stream_state_daily_activity":
                sightings_by_source = {
                    feed.source: self.sightings(feed) for feed in FEEDS
                }
                return daily.update_state_activity(
                    warehouse, sightings_by_source, states_df
                )
            case "stream_cost_monitor":
                prices_df = self.fixed.table("list_prices")
                return daily.update_spend(
                    warehouse, self.stream("compute_usage"), prices_df
                )
            case "stream_storm_extracts":
                return storms.update_yearly_totals(
                    warehouse, load_rules(), states_df, self.fixed.as_of
                )

    def lose_commit(self, batch_id):
        (commits_dir,) = self.root.glob("warehouse/checkpoints/live/*/commits")
        for file_name in (f"{batch_id}", f".{batch_id}.crc"):
            (commits_dir / file_name).unlink()


def replay(site, query):
    assert site.update(query).isEmpty()
    tables = {
        name: Random(8).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables().items()
    }
    for batch_id, published in enumerate([JUNE, SEPTEMBER, MARCH]):
        for name in STREAMED_TABLES:
            site.deliver(name, batch_id, tables[name][batch_id::3])
        lines = [
            row for row in tables["storm_rows"] if row["file_created"] == published
        ]
        stage_extracts(
            make_df(site.fixed.spark, "storm_rows", lines), site.warehouse.staging()
        )
        for pattern in (
            f"*.parquet/{batch_id}.parquet",
            f"warehouse/staging/{load_folder_name(batch_id + 1)}/*/part-*",
        ):
            backdate(site.root.glob(pattern), days=400 * batch_id)
        result_df = site.update(query)
        if batch_id == 1:
            site.lose_commit(batch_id)
    expected = run_sql_file(query, site.fixed.data_dir)
    assert expected.num_rows
    assert_same_rows(result_df.select(expected.column_names), expected)


QUERIES = [
    "stream_quake_upsert",
    "stream_quake_sliding_windows",
    "stream_quake_swarms",
    "stream_new_severe_alerts",
    "stream_quakes_near_alerts",
    "stream_state_daily_activity",
    "stream_cost_monitor",
    "stream_storm_extracts",
]


@pytest.fixture(scope="module")
def replays(spark, odd_dir, tmp_path_factory):
    """Run all replays concurrently, since each spends most of its time starting streams."""
    envs = {
        query: StreamingEnvironment(
            Views(spark, odd_dir), tmp_path_factory.mktemp(query)
        )
        for query in QUERIES
    }
    with ThreadPoolExecutor() as pool:
        return {query: pool.submit(replay, env, query) for query, env in envs.items()}


@pytest.mark.parametrize("query", QUERIES)
def test_result_is_independent_of_batching_and_restarts(replays, query):
    replays[query].result()


def test_late_quake_merges_two_sessions_across_month_boundary(
    spark, empty_dir, tmp_path
):
    env = StreamingEnvironment(Views(spark, empty_dir), tmp_path)
    minutes_by_batch = [[100, 110, 120, 1390, 1410, 1470, 1480, 1490], [1440]]
    swarm_sizes = []
    for batch_id, minutes in enumerate(minutes_by_batch):
        env.deliver(
            "quake_polls",
            batch_id,
            [make_poll(batch_id, 2000, [make_quake(f"q{n}", n) for n in minutes])],
        )
        swarm_sizes.append(collect_tuples(env.update("stream_quake_swarms"), "quakes"))
    assert swarm_sizes == [[(3,), (3,)], [(3,), (6,)]]


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        ("stream_quake_upsert", ["quakes"]),
        ("stream_quake_swarms", ["quake_shocks", "quake_sessions"]),
    ],
)
def test_new_quake_rewrites_only_its_daily_partition(
    spark, empty_dir, tmp_path, query, tables
):
    env = StreamingEnvironment(Views(spark, empty_dir), tmp_path)
    noon_minutes = [720 + 1440 * day for day in (1, 2, 3)]
    env.deliver(
        "quake_polls",
        0,
        [
            make_poll(noon, noon, [make_quake(f"q{noon}", noon)])
            for noon in noon_minutes
        ],
    )
    env.update(query)
    env.deliver(
        "quake_polls",
        1,
        [make_poll(1, noon_minutes[1], [make_quake("new", noon_minutes[1])])],
    )
    env.update(query)
    for name in tables:
        table = VersionedTable(env.warehouse.folder(f"live/{name}"))
        assert table.partitions_changed(table.version(1)) == table.partitions()[1:2]


def test_magnitude_is_shuffled_once_not_per_window(spark, empty_dir, tmp_path):
    env = StreamingEnvironment(Views(spark, empty_dir), tmp_path)
    num_polls = 200
    env.deliver(
        "quake_polls",
        0,
        [make_poll(n, 60, [make_quake("again", 50)]) for n in range(num_polls)],
    )
    with stages_run(spark) as stages:
        windows_df = env.update("stream_quake_sliding_windows")
    assert collect_tuples(windows_df, "quakes", "max_magnitude") == [(1, 2.5)] * 4
    assert max(stage.shuffleWriteRecords() for stage in stages) == (4 + 1) * num_polls


def test_window_duration_need_not_be_multiple_of_slide_duration(
    spark, empty_dir, tmp_path
):
    env = StreamingEnvironment(Views(spark, empty_dir), tmp_path)
    env.deliver(
        "quake_polls",
        0,
        [
            make_poll(
                1,
                90,
                [make_quake("early", 60, mag=1.0), make_quake("late", 70, mag=5.0)],
            )
        ],
    )
    sightings_df = env.sightings(EARTHQUAKES)
    states_df = env.fixed.states()
    windows_df = quakes.update_sliding_windows(
        env.warehouse, sightings_df, states_df, "40 minutes", "30 minutes"
    )
    metrics_df = windows_df.selectExpr(
        "unix_seconds(window_start) AS start", "quakes", "max_magnitude"
    )
    assert collect_tuples(metrics_df) == [
        (at(30).timestamp(), 1, 1.0),
        (at(60).timestamp(), 2, 5.0),
    ]


def test_windows_are_written_to_one_file_per_daily_partition(
    spark, empty_dir, tmp_path
):
    env = StreamingEnvironment(Views(spark, empty_dir), tmp_path)
    env.deliver(
        "quake_polls",
        0,
        [make_poll(1, 2880, [make_quake(f"q{n}", n) for n in range(60, 2880, 60)])],
    )
    env.update("stream_quake_sliding_windows")
    partition_dirs = tmp_path.glob("warehouse/live/quake_windows/_write=*/_partition=*")
    assert [
        len(list(partition_dir.glob("*.parquet"))) for partition_dir in partition_dirs
    ] == [1, 1]


def test_windows_count_revised_quakes_once_and_exclude_incomplete_ones(
    spark, empty_dir, tmp_path
):
    env = StreamingEnvironment(Views(spark, empty_dir), tmp_path)
    original = make_quake("q", 59, mag=3.0)
    incomplete = [
        make_quake(None, 59, mag=9),
        make_quake("a", 59, mag=None),
        make_quake("b", 59, place=None),
    ]
    env.deliver(
        "quake_polls",
        0,
        [make_poll(1, 60, [original, original, *incomplete]), make_poll(2, 60, None)],
    )
    env.update("stream_quake_sliding_windows")
    env.deliver(
        "quake_polls",
        1,
        [
            make_poll(
                3,
                75,
                [original, make_quake("q", 59, mag=4.0), make_quake("q", 60, mag=2.0)],
            )
        ],
    )
    windows = collect_tuples(
        env.update("stream_quake_sliding_windows"),
        "window_start",
        "quakes",
        "max_magnitude",
    )
    assert [window[1:] for window in sorted(windows)] == [(1, 4.0)] * 4 + [(1, 2.0)]


def test_join_spreads_quakes_from_same_state_and_time_bucket_across_partitions(
    spark, empty_dir, tmp_path
):
    env = StreamingEnvironment(Views(spark, empty_dir), tmp_path)
    env.deliver(
        "quake_polls",
        0,
        [make_poll(1, 10, [make_quake(f"q{n}", 5) for n in range(100)])],
    )
    env.deliver("alert_polls", 0, [make_poll(1, 10, [make_alert("a")])])
    assert env.update("stream_quakes_near_alerts").count() == 100

    checkpoint = env.warehouse.checkpoint("live/quakes_after_alerts")
    join_metadata = (
        spark.read.load(checkpoint, "state-metadata")
        .filter("operatorName LIKE '%Join'")
        .first()
    )
    left_state_df = spark.read.load(
        checkpoint, "statestore", operatorId=join_metadata.operatorId, joinSide="left"
    )
    assert (
        left_state_df.select("partition_id").distinct().count()
        == join_metadata.numPartitions
    )

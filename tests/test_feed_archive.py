"""Test archiving landed snapshots and restoring the feed tables from them. Payloads are synthetic."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit
from perilbook.jobs.feed_archive import (
    archive_snapshots,
    removable_files,
    restore_feeds,
)
from perilbook.plans.feeds.cleaning import EARTHQUAKES
from perilbook.sources import landing
from perilbook.sources.landing import land_snapshots
from perilbook.warehouse import Warehouse
from tests.builders import make_df, make_poll, make_quake
from tests.comparison import collect_tuples
from tests.stages import stages_run

MINUTES_PER_DAY = 1440


def land_and_archive(warehouse, *polls):
    polls_df = make_df(warehouse.spark, "quake_polls", polls).withColumn(
        "source", lit(EARTHQUAKES.source)
    )
    land_snapshots(polls_df, warehouse.landing())
    archive_snapshots(warehouse, EARTHQUAKES)
    return collect_tuples(warehouse.archive(EARTHQUAKES).read(), "_poll_id")


def test_archives_completed_days_once_and_adds_late_snapshots(warehouse):
    payload = {"features": [make_quake("a")], "unknown": {"member": 1.50}}
    initial_polls = [
        make_poll(1, 0, payload),
        make_poll(2, 0, payload),
        make_poll(3, MINUTES_PER_DAY, payload),
    ]
    assert (
        land_and_archive(warehouse, *initial_polls)
        == land_and_archive(warehouse)
        == [(1,), (2,)]
    )
    assert warehouse.archive(EARTHQUAKES).current().number == 1

    late_polls = [
        make_poll(4, 5, payload),
        make_poll(5, -400 * MINUTES_PER_DAY, payload),
    ]
    assert land_and_archive(warehouse, *late_polls) == [(1,), (2,), (4,), (5,)]
    assert (
        collect_tuples(warehouse.archive(EARTHQUAKES).read(), "payload")
        == [(json.dumps(payload),)] * 4
    )
    assert len(list(Path(warehouse.landing().path).rglob("*.json"))) == 5


def test_restore_is_complete_after_partial_landing_cleanup(spark, warehouse, tmp_path):
    land_and_archive(
        warehouse,
        *(make_poll(n, n * MINUTES_PER_DAY, [make_quake(f"q{n}")]) for n in range(3)),
    )
    (file_uri,), _ = collect_tuples(removable_files(warehouse, EARTHQUAKES))
    Path(file_uri.removeprefix("file:")).unlink()

    restored = Warehouse(spark, str(tmp_path / "restored"))
    restore_feeds(warehouse, restored)
    assert collect_tuples(restored.sightings(EARTHQUAKES).read(), "poll_id", "id") == [
        (n, f"q{n}") for n in range(3)
    ]


def test_selected_files_are_counted_during_listing(spark, warehouse, monkeypatch):
    polls_df = make_df(spark, "quake_polls", [make_poll(n, n, []) for n in range(50)])
    land_snapshots(
        polls_df.withColumn("source", lit(EARTHQUAKES.source)), warehouse.landing()
    )
    monkeypatch.setattr(
        landing, "in_parts", partition_spy := Mock(wraps=landing.in_parts)
    )
    with stages_run(spark) as stages:
        snapshots_df = landing.read_snapshots(
            warehouse.landing(), EARTHQUAKES.source, lambda df: df
        )
    # One stage lists the daily partition directories, and the other lists their files.
    assert sum(stage.numCompleteTasks() > 0 for stage in stages) == 2
    assert partition_spy.call_args.args[1] == snapshots_df.count() == 50


def test_archiving_does_not_collect_file_paths_to_driver(spark, tmp_path):
    def measure_driver_result_bytes(file_count):
        warehouse = Warehouse(spark, str(tmp_path / str(file_count)))
        # Spark lists files on the executors once a directory has more than 32 subdirectories.
        for n in range(file_count):
            partition_dir = Path(
                warehouse.landing().path,
                f"earthquakes/raw/year={1970 + n % 40}/month=01/day=01",
            )
            partition_dir.mkdir(parents=True, exist_ok=True)
            (
                partition_dir / f"poll_{n}_at_{n % 40 * 31_557_600 * 10**6}.json"
            ).write_text("{}")
        with stages_run(spark) as stages:
            archive_snapshots(warehouse, EARTHQUAKES)
        assert (
            warehouse.archive(EARTHQUAKES).read().count()
            == file_count - file_count // 40
        )
        return sum(stage.resultSize() for stage in stages)

    assert (
        measure_driver_result_bytes(8200) - measure_driver_result_bytes(200) < 8000 * 25
    )

"""Tests for staging and loading storm extracts and their corrections. All reports are synthetic."""

import gzip
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import broadcast

from perilbook import session
from perilbook.config import apply_rule_overrides, load_rules
from perilbook.jobs import dashboards, storm_load, storm_repair
from perilbook.operators.keyed import drop_metadata_columns
from perilbook.sources import extracts, tables
from tests.builders import JUNE, MARCH, SEPTEMBER, make_df, line
from tests.comparison import assert_same_rows, collect_tuples
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.stages import stages_run

AS_OF = datetime(2025, 1, 1, tzinfo=UTC)


@pytest.fixture
def load(spark, warehouse):
    """Return a function that stages the given extract lines and runs the storm job."""

    def stage_and_run(*lines, as_of=AS_OF, century_split=None):
        extracts.stage_extracts(
            make_df(spark, "storm_rows", lines), warehouse.staging()
        )
        storm_load.run_storm_job(warehouse, load_rules(), as_of, century_split)

    return stage_and_run


def test_staging_round_trips_edge_case_text_across_files_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(extracts, "LINES_PER_FILE", 5)
    texts = enumerate([*EDGE_CASE_TEXTS, "\0", "\ufeffmark", '\\"\\', None])
    rows = [
        line(n, n, state=text, event_narrative=text, magnitude=n / 7)
        for n, text in texts
    ]
    lines_df = make_df(spark, "storm_rows", rows)
    for _ in range(2):
        extracts.stage_extracts(lines_df, warehouse.staging())

    files = list(Path(warehouse.staging().path).rglob("part-*.csv.gz"))
    assert len(files) > 1
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"line_id,") for file in files
    )
    assert_same_rows(extracts.read_extracts(warehouse.staging()), lines_df)


def test_interrupted_staging_is_not_visible_and_can_be_retried(
    spark, warehouse, monkeypatch
):
    lines_df = make_df(spark, "storm_rows", [line(1, 1), line(2, 2, JUNE)])
    write_csv = DataFrameWriter.csv

    def write_then_fail(writer, path):
        write_csv(writer, path)
        raise ConnectionError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DataFrameWriter, "csv", write_then_fail)
        extracts.stage_extracts(lines_df, warehouse.staging())
    assert extracts.read_extracts(warehouse.staging()).isEmpty()
    extracts.stage_extracts(lines_df, warehouse.staging())
    assert_same_rows(extracts.read_extracts(warehouse.staging()), lines_df)


def test_corrections_replace_events_unless_they_are_invalid_or_older(warehouse, load):
    load(*(line(n, n, JUNE, deaths_direct=5) for n in (1, 2, 3, 4)))
    load(
        line(11, 1, SEPTEMBER, deaths_direct=None),
        line(12, 2, SEPTEMBER, state=None),
        line(13, 3, MARCH),
        line(15, 5, SEPTEMBER),
    )
    events = collect_tuples(
        warehouse.storm_events().read(), "event_id", "line_id", "deaths_direct"
    )
    assert events == [(1, 11, None), (2, 2, 5), (3, 3, 5), (4, 4, 5), (5, 15, 0)]


def test_republished_year_rewrites_only_its_partition(warehouse, load):
    load(line(1, 1, year=2022), line(2, 2, year=2023))
    initial_version = warehouse.storm_events().current()
    load(line(3, 2, JUNE, year=2023))
    assert warehouse.storm_events().partitions_changed(initial_version) == [2023]


@pytest.mark.parametrize("step", ["merge_lines", "quarantine_lines", "update_cleaned"])
def test_next_run_recovers_from_failure_at_any_step(warehouse, load, monkeypatch, step):
    load(line(1, 1, cz_fips=None))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            storm_load, step, Mock(side_effect=ConnectionError("made-up outage"))
        )
        load(line(2, 2, JUNE, cz_fips=None))
    assert collect_tuples(warehouse.storms().read(), "event_id") == [(1,)]

    load()
    assert collect_tuples(warehouse.storms().read(), "event_id") == [(1,), (2,)]
    assert collect_tuples(warehouse.storm_quarantine().read(), "line_id") == [
        (1,),
        (1,),
        (2,),
    ]
    assert collect_tuples(dashboards.quarantine_rate(warehouse)) == [(2, 3, 60.0)]
    assert collect_tuples(dashboards.last_run_quarantine_rate(warehouse)) == [
        (2, 2, 50.0)
    ]


@pytest.mark.parametrize("step", ["merge_lines", "quarantine_lines", "update_cleaned"])
def test_file_staged_before_restart_is_processed_in_separate_run(
    warehouse, load, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            storm_load, step, Mock(side_effect=ConnectionError("made-up outage"))
        )
        load(line(1, 1), line(2, 2, state=None))
    load(line(3, 3, JUNE), line(4, 4, JUNE, state=None))

    assert collect_tuples(warehouse.storms().read(), "event_id") == [(1,), (3,)]
    quarantined_by_run = [
        collect_tuples(warehouse.storm_quarantine().read(run - 1, run), "line_id")
        for run in (1, 2, 3)
    ]
    assert quarantined_by_run == [[(2,)], [(2,), (4,)], []]


def test_incremental_load_merges_only_new_lines_and_cleans_only_affected_years(
    warehouse, load, monkeypatch
):
    mismatched_year = {"begin_date_time": "01-JAN-19 00:00:00"}
    load(
        line(1, 1, year=2021),
        line(2, 2, year=2022),
        line(3, 3, year=2023, **mismatched_year),
        line(4, 4, year=2024),
    )
    table = warehouse.storms()
    initial_version = warehouse.storms().current()
    monkeypatch.setattr(
        storm_load, "merge_lines", merge_spy := Mock(wraps=storm_load.merge_lines)
    )
    load(line(5, 3, JUNE, year=2023, begin_date_time="01-JAN-22 00:00:00"))

    assert collect_tuples(merge_spy.call_args.args[1], "line_id") == [(5,)]
    assert table.partitions_changed(initial_version) == [2019, 2022]
    incremental_df = drop_metadata_columns(table.read())
    storm_load.rebuild_cleaned(warehouse, AS_OF)
    assert_same_rows(incremental_df, drop_metadata_columns(table.read()))


def test_rule_changes_apply_to_previously_loaded_lines(warehouse, load):
    load(line(1, 1, state_fips=0))
    storm_load.run_storm_job(warehouse, apply_rule_overrides(load_rules()), AS_OF)
    assert collect_tuples(warehouse.storms().read(), "event_id") == [(1,)]


def test_future_events_enter_cleaned_table_when_as_of_passes_them(warehouse, load):
    load(
        *(line(year, year, year=year) for year in (2020, 2022, 2024)),
        as_of=AS_OF.replace(year=2021),
    )
    load(as_of=AS_OF.replace(year=2023))
    assert warehouse.storms().partitions() == [2020, 2022]


def test_repair_recovers_from_failure_and_is_idempotent(warehouse, load, monkeypatch):
    def repair_and_list_files():
        storm_repair.replay_quarantine(warehouse, apply_rule_overrides(load_rules()))
        storm_repair.purge_withdrawn(warehouse, warehouse.storm_lines().read(), AS_OF)
        return sorted(Path(warehouse.root).rglob("*"))

    load(
        line(1, 1, begin_date_time="01-JAN-19 00:00:00"), line(2, 2, JUNE, state_fips=0)
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            storm_repair,
            "update_cleaned",
            Mock(side_effect=ConnectionError("made-up outage")),
        )
        repair_and_list_files()
    assert collect_tuples(warehouse.storms().read(), "event_id") == [(1,)]
    assert repair_and_list_files() == repair_and_list_files()
    assert collect_tuples(warehouse.storms().read(), "event_id", "event_year") == [
        (2, 2024)
    ]
    assert collect_tuples(warehouse.storm_events("audit").read(), "line_id") == [(1,)]
    assert collect_tuples(warehouse.storm_releases().read(), "line_id") == [(2,)]
    assert collect_tuples(warehouse.storm_quarantine().read(), "_errors.name") == [
        (["state_fips_range"],)
    ]


def test_as_of_and_century_split_determine_which_events_are_cleaned(warehouse, load):
    load(*(line(year, year, year=year) for year in (1998, 2020, 2024)))
    assert warehouse.storms().partitions() == [2020, 2024]
    load(as_of=datetime(2021, 1, 1, tzinfo=UTC), century_split=50)
    assert warehouse.storms().partitions() == [1998, 2020]
    assert warehouse.storms().read().filter("_processed_at IS NULL").isEmpty()


def test_initial_load_needs_no_extra_scan_to_count_lines_or_find_years(
    spark, warehouse
):
    # Every line triggers a warning, so the quarantine scan cannot skip any.
    lines_df = make_df(
        spark, "storm_rows", [line(n, n, cz_fips=None) for n in range(500)]
    )
    extracts.stage_extracts(lines_df, warehouse.staging())
    with stages_run(spark) as stages:
        storm_load.run_storm_job(warehouse, load_rules(), AS_OF)
    # One scan per output table: lines, events, quarantine and cleaned storms.
    assert [stage.inputRecords() for stage in stages].count(500) == 4
    assert warehouse.storms().read().count() == 500


def test_merge_sizing_includes_lines_ingested_by_interrupted_run(
    spark, warehouse, load, monkeypatch
):
    monkeypatch.setattr(
        storm_load,
        "tuned_for_sorting",
        tuning_spy := Mock(wraps=session.tuned_for_sorting),
    )
    load(line(1, 1), line(2, 1), line(3, None))
    extracts.stage_extracts(
        make_df(spark, "storm_rows", [line(4, 4, JUNE)]), warehouse.staging()
    )
    storm_load.ingest_extracts(warehouse)
    load(line(5, 5, SEPTEMBER))
    assert [call.args[1] for call in tuning_spy.call_args_list] == [3, 2]


def test_initial_load_records_future_years_and_skips_unparseable_timestamps(warehouse):
    # The second and third timestamps are intentionally malformed.
    begin_times = [
        (2020, "01-JAN-19 00:00:00"),
        (2020, "31-FEB-18 00:00:00"),
        (2021, "soon"),
        (2021, None),
    ]
    rows = [
        line(n, n, year=year, begin_date_time=text)
        for n, (year, text) in enumerate(begin_times)
    ]
    rows += [line(8, 8, year=2030), line(9, 9, year=2030)]
    storm_load.merge_lines(warehouse, make_df(warehouse.spark, "storm_rows", rows), [])
    storm_load.update_cleaned(warehouse, AS_OF)
    assert warehouse.storms().notes()["years"] == {
        "2020": [2019],
        "2021": [],
        "2030": [2030],
    }
    assert warehouse.storms().partitions() == [2019]


def test_incremental_load_succeeds_after_empty_initial_load(warehouse, load):
    load()
    assert warehouse.storms().notes()["years"] == {}
    load(line(1, 1))
    assert collect_tuples(warehouse.storms().read(), "event_id") == [(1,)]


def test_sort_task_count_scales_with_line_count(spark, warehouse, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_SORT", 1000)
    monkeypatch.setattr(tables, "ROWS_PER_GROUP", 250)
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    unique_values_df = spark.range(1000 * num_tasks).selectExpr(
        "id AS line_id", "id AS event_id", "sha2(string(id), 512) AS event_narrative"
    )
    lines_df = unique_values_df.crossJoin(
        broadcast(
            make_df(spark, "storm_rows", [line(0, 0)]).drop(*unique_values_df.columns)
        )
    )

    extracts.stage_extracts(lines_df, warehouse.staging())
    assert len(list(Path(warehouse.staging().path).rglob("part-*.csv.gz"))) >= num_tasks
    storm_load.ingest_extracts(warehouse)
    with stages_run(spark) as stages:
        storm_load.merge_new_lines(warehouse, load_rules(), up_to=0)
    (sort_stage,) = [
        stage for stage in stages if stage.shuffleWriteRecords() == 1000 * num_tasks
    ]
    assert sort_stage.numTasks() >= 0.75 * num_tasks
    assert warehouse.storm_events().read().count() == 1000 * num_tasks

"""Test the daily rollup table's aggregates and incremental refresh."""

from datetime import UTC, date, datetime
from unittest.mock import Mock

from perilbook.jobs import daily_rollup
from perilbook.operators.keyed import drop_metadata_columns
from perilbook.plans.activity.rollup import daily_activity
from perilbook.plans.feeds.cleaning import ALERTS, EARTHQUAKES
from perilbook.plans.storms.cleaning import clean_storms
from perilbook.sources.extracts import stage_state_list
from tests.builders import STATES, make_alert, make_df, line, make_poll, make_quake
from tests.comparison import assert_same_rows, collect_tuples

DAY = date(2024, 6, 30)


def append_observations(warehouse, feed, *features):
    documents_df = feed.documents(
        make_df(warehouse.spark, feed.polls_table, [make_poll(1, 0, list(features))])
    )
    table = warehouse.sightings(feed)
    table.append(feed.sightings(documents_df), table.last_load() + 1)


def overwrite_storms(warehouse, *rows):
    events_df = make_df(warehouse.spark, "storm_rows", rows)
    warehouse.storms().replace(
        clean_storms(events_df, datetime(2025, 1, 1, tzinfo=UTC))
    )


def run_and_verify_job(warehouse, states=STATES):
    """Run the daily job, assert that the stored rollup matches a full recompute, and return it."""
    daily_rollup.run_daily_job(
        warehouse, stage_state_list(make_df(warehouse.spark, "state_codes", states))
    )
    rollup_df = drop_metadata_columns(warehouse.rollup().read())
    assert_same_rows(
        rollup_df, daily_activity(warehouse.cleaned(), warehouse.states().read())
    )
    return rollup_df


def test_missing_sources_count_as_zero_and_unmatched_states_are_dropped(warehouse):
    append_observations(
        warehouse,
        EARTHQUAKES,
        make_quake("a", mag=1),
        make_quake("a", mag=1.01),
        make_quake("b", place="X, XX"),
    )
    append_observations(
        warehouse,
        ALERTS,
        make_alert("a", zones=["elz1", "TVZ1"]),
        make_alert("b", zones=["GMZ1"]),
    )
    overwrite_storms(
        warehouse,
        line(1, 1, deaths_direct=1, damage_crops="K"),
        line(2, 2, state="Tavira"),
    )
    assert collect_tuples(run_and_verify_job(warehouse)) == [
        ("EL", DAY, 0, None, None, 1, 1, 0, 0.0, 0, 0.0, "Élan Côte"),
        ("TV", DAY, 2, 1.01, 1.01, 0, 0, 1, 0.0, 1, 100.0, "Tavira"),
    ]
    for layer in ("silver", "gold"):
        assert collect_tuples(warehouse.states(layer).read(), "state_fips") == [
            (7,),
            (12,),
            (72,),
        ]


def test_late_arriving_observations_update_only_their_event_date(warehouse):
    append_observations(
        warehouse, EARTHQUAKES, make_quake("a", mag=1), make_quake("b", minute=1440)
    )
    overwrite_storms(warehouse, line(1, 1, year=2020))
    run_and_verify_job(warehouse)
    table = warehouse.rollup()
    initial_version = warehouse.rollup().current()

    append_observations(warehouse, EARTHQUAKES, make_quake("late", mag=1.01))
    append_observations(warehouse, ALERTS, make_alert("late"))
    run_and_verify_job(warehouse)
    assert table.partitions_changed(initial_version) == [2024]
    changed_df = table.read().exceptAll(table.read(initial_version))
    assert collect_tuples(
        changed_df, "activity_date", "avg_magnitude", "alert_count"
    ) == [(DAY, 1.01, 1)]


def test_correction_removes_storm_from_previous_state_and_date(warehouse):
    append_observations(warehouse, ALERTS, make_alert("a"))
    overwrite_storms(warehouse, line(1, 1, year=2020), line(2, 2))
    run_and_verify_job(warehouse)
    overwrite_storms(warehouse, line(3, 1, year=2021), line(4, 2, state="ÉLAN CÔTE"))
    daily_counts = collect_tuples(
        run_and_verify_job(warehouse),
        "state_abbr",
        "activity_date",
        "storm_event_count",
    )
    assert daily_counts == [
        ("EL", DAY, 1),
        ("TV", DAY.replace(year=2021), 1),
        ("TV", DAY, 0),
    ]


def test_refresh_reads_only_changed_storm_partitions(warehouse, monkeypatch):
    overwrite_storms(warehouse, line(1, 1, year=2020), line(2, 2), line(3, 3))
    run_and_verify_job(warehouse)
    storms = warehouse.storms()
    storms.replace_partitions(
        storms.read(partitions=[2024]).filter("event_id = 2"), [2024]
    )
    monkeypatch.setattr(
        daily_rollup, "changed_days", spy := Mock(wraps=daily_rollup.changed_days)
    )
    assert collect_tuples(run_and_verify_job(warehouse), "storm_event_count") == [
        (1,),
        (1,),
    ]
    files = spy.call_args.args[1]["storms"].inputFiles()
    assert {file.split("/")[-2] for file in files} == {"event_year=2024"}


def test_rerun_is_noop_unless_states_change(warehouse):
    overwrite_storms(warehouse, line(1, 1), line(2, 2, state="ÉLAN CÔTE"))
    for _ in range(2):
        run_and_verify_job(warehouse, STATES[:1])
    assert warehouse.rollup().current().number == 1
    assert run_and_verify_job(warehouse).count() == 2


def test_observations_appended_during_refresh_are_counted_once(warehouse, monkeypatch):
    overwrite_storms(warehouse)
    run_and_verify_job(warehouse)
    append_observations(warehouse, ALERTS, make_alert("before"))
    get_watermarks = daily_rollup._current_marks

    def get_watermarks_then_append(warehouse):
        watermarks = get_watermarks(warehouse)
        append_observations(warehouse, ALERTS, make_alert("meanwhile"))
        return watermarks

    with monkeypatch.context() as patch:
        patch.setattr(daily_rollup, "_current_marks", get_watermarks_then_append)
        daily_rollup.refresh_rollup(warehouse)
    assert collect_tuples(run_and_verify_job(warehouse), "alert_count") == [(2,)]

"""Tests for reading and loading the publisher's raw CSV files. All reports are synthetic."""

import gzip
from datetime import UTC, datetime

import pytest

from perilbook.config import load_rules
from perilbook.jobs import extract_types, storm_load
from perilbook.sources.folders import Folder
from perilbook.sources.published import list_published_files, read_published_extracts
from perilbook.sources.tables import VersionedTable
from perilbook.streaming.storms import update_yearly_totals
from tests.builders import JUNE, MARCH
from tests.comparison import collect_tuples

AS_OF = datetime(2025, 1, 1, tzinfo=UTC)
HEADER = "EVENT_ID,STATE,EVENT_TYPE,BEGIN_DATE_TIME,CZ_FIPS"
VALID = "TAVIRA,Hail,01-JAN-24 00:00:00,13"


@pytest.fixture
def folder(spark, tmp_path):
    (tmp_path / "as published [1]").mkdir()
    return Folder(spark, tmp_path / "as published [1]")


@pytest.fixture
def publish(folder):
    def write_csv(stem, created, *lines, end="\n"):
        with gzip.open(
            f"{folder.path}/{stem}_d2024_c{created:%Y%m%d}.csv.gz", "wb"
        ) as file:
            file.write("".join(line + end for line in lines).encode())

    return write_csv


@pytest.fixture
def load(warehouse, folder):
    return lambda: storm_load.run_storm_job(
        warehouse, load_rules(), AS_OF, published=folder.path
    )


def test_load_maps_columns_by_header_and_preserves_all_columns(
    warehouse, publish, load
):
    publish(
        "a", MARCH, f"{HEADER},MAGNITUDE", f"1,{VALID},1.5", f"2,{VALID},2", end="\r\n"
    )
    publish(
        "a",
        JUNE,
        f"EPISODE_NARRATIVE,TOR_F_SCALE,{HEADER}",
        f'"A ""rope"",\r\nrain",EF2,1,{VALID}',
    )
    load()
    columns = (
        "event_id",
        "file_created",
        "magnitude",
        "tor_f_scale",
        "episode_narrative",
    )
    assert collect_tuples(warehouse.storm_events().read(), *columns) == [
        (1, JUNE, None, "EF2", 'A "rope",\r\nrain'),
        (2, MARCH, 2.0, None, None),
    ]


def test_integral_decimals_are_parsed_and_invalid_numbers_are_quarantined(
    warehouse, publish, load
):
    values = ["7,3.0", "abc,3.0", "7,3.5", "1e1,99999999999", ","]
    records = [f"{event_id},{VALID},{pair}" for event_id, pair in enumerate(values)]
    publish("a", MARCH, f"{HEADER},STATE_FIPS,DEATHS_DIRECT", *records)
    load()
    assert collect_tuples(
        warehouse.storm_events().read(), "event_id", "deaths_direct"
    ) == [(0, 3), (4, None)]
    assert collect_tuples(
        warehouse.storm_quarantine().read(), "event_id", "deaths_direct", "unreadable"
    ) == [
        (1, 3, "state_fips=abc"),
        (2, None, "deaths_direct=3.5"),
        (3, None, "state_fips=1e1,deaths_direct=99999999999"),
    ]


def test_line_ids_are_stable_when_file_is_added(spark, folder, publish):
    def read_line_ids():
        lines_df = read_published_extracts(spark, list_published_files(folder))
        return collect_tuples(
            lines_df.filter("source_file LIKE 'b%'"), "line_no", "event_id", "line_id"
        )

    publish("b", MARCH, HEADER, f"5,{VALID}", f"4,{VALID}")
    before = read_line_ids()
    publish("a", MARCH, HEADER, *(f"{n},{VALID}" for n in range(50)))
    assert read_line_ids() == before and [row[:2] for row in before] == [(1, 5), (2, 4)]


def test_load_keeps_last_record_in_filename_order_and_is_idempotent(
    warehouse, publish, load
):
    for stem in "c +%", "a", "b":
        publish(stem, MARCH, HEADER, f"1,{VALID}", f"1,{VALID}", "1,,,,")
        load()
    versions = warehouse.storm_lines().loads(), warehouse.storm_events().current()
    load()
    assert (
        warehouse.storm_lines().loads(),
        warehouse.storm_events().current(),
    ) == versions
    outcomes_df = storm_load.get_line_outcomes(warehouse).selectExpr(
        "left(source_file, 1)", "line_no", "outcome"
    )
    assert [row for row in collect_tuples(outcomes_df) if row[2] != "superseded"] == [
        ("a", 3, "rejected"),
        ("b", 3, "rejected"),
        ("c", 2, "stored"),
        ("c", 3, "rejected"),
    ]


def test_streaming_totals_update_from_published_files(
    warehouse, folder, publish, states
):
    def refresh_totals():
        return collect_tuples(
            update_yearly_totals(warehouse, load_rules(), states, AS_OF, folder)
        )

    assert refresh_totals() == []
    publish("a", MARCH, f"{HEADER},DEATHS_DIRECT", f"1,{VALID},1", f"2,{VALID},2.0")
    assert refresh_totals() == [("TV", 2024, 2, 3, 0.0)]
    publish("a", JUNE, f"DEATHS_DIRECT,{HEADER}", f"5,1,{VALID}", f"many,2,{VALID}")
    assert refresh_totals() == refresh_totals() == [("TV", 2024, 2, 7, 0.0)]
    quarantine = warehouse.storm_quarantine("live_published_storm_lines")
    assert collect_tuples(quarantine.read(), "unreadable") == [("deaths_direct=many",)]


def test_schema_inference_selects_narrowest_type_across_files(
    warehouse, folder, publish
):
    publish(
        "a",
        MARCH,
        "SMALL,LARGE,DECIMAL,MIXED,EMPTY",
        "-1,1,1,1,",
        "2,2147483648,3.0,2,",
    )
    publish("a", JUNE, "MIXED,SMALL,YEAR", "abc,,2024")
    table = VersionedTable(warehouse.folder("records"))
    extract_types.write_with_inferred_schema(folder, table)
    assert collect_tuples(extract_types.profile_columns(table)) == [
        ("DECIMAL", "double", 1, 2, 1.0, 3.0),
        ("EMPTY", "string", 1, 0, None, None),
        ("LARGE", "bigint", 1, 2, None, None),
        ("MIXED", "string", 2, 3, None, None),
        ("SMALL", "int", 2, 2, -1.0, 2.0),
        ("YEAR", "int", 1, 1, 2024.0, 2024.0),
    ]

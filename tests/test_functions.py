"""Unit tests for the column expressions. Malformed input strings are synthetic."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from perilbook.functions import documents, impact, places, sphere, times
from perilbook.operators.proximity import point
from tests.comparison import records
from tests.odd_tables import MALFORMED_PAYLOADS


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``(*args, expected)`` cases."""

    def assert_cases(func, arg_types, cases):
        schema = ", ".join(
            f"argument{n} {data_type}" for n, data_type in enumerate(arg_types)
        )
        df = spark.createDataFrame([case[:-1] for case in cases], schema)
        actual = records(df.select(func(*map(col, df.columns)).alias("value")))
        for (*args, expected), row in zip(cases, actual, strict=True):
            expected_value = (
                pytest.approx(expected) if isinstance(expected, float) else expected
            )
            assert row["value"] == expected_value, args

    return assert_cases


def test_damage_dollars_scales_leading_number_by_suffix(check):
    valid = [
        ("10.00K", 1e4),
        ("1.5M", 1.5e6),
        ("2B", 2e9),
        ("0.00K", 0.0),
        (".5k", 500.0),
        ("250", 250.0),
    ]
    nonstandard = [("3T", 3.0), ("1,500K", 1000.0), ("5K ", 5.0), ("1e3K", 1000.0)]
    missing = [(None, 0.0), ("", 0.0)]
    invalid = [("K", None), ("-5K", None), (" 5K", None)]
    check(impact.damage_dollars, ["string"], valid + nonstandard + missing + invalid)


def test_severity_score_weights_deaths_over_injuries_over_damage(check):
    cases = [
        (1, 0, 0.0, 100.0),
        (0, 1, 0.0, 10.0),
        (0, 0, 1e6, 1.0),
        (None, None, None, 0.0),
    ]
    cases += [(1, 2, None, 120.0), (2**31 - 1, 0, 0.0, (2**31 - 1) * 100.0)]
    check(impact.severity_score, ["int", "int", "double"], cases)


def test_is_severe_requires_exact_match(check):
    cases = [
        ("Extreme", True),
        ("Severe", True),
        ("SEVERE", False),
        ("Severe ", False),
        ("Minor", False),
    ]
    check(impact.is_severe, ["string"], cases)


def test_state_of_zone_extracts_prefix(check):
    check(
        places.state_of_zone,
        ["string"],
        [("DCZ001", "DC"), ("vaz028", "VA"), ("x", "X"), (None, None)],
    )


def test_state_of_place_extracts_suffix(check):
    matched = [("5 km N of Town, CA", "CA"), ("Town,ca", "CA"), ("A, TV, MX", "MX")]
    unmatched = [
        (place, "")
        for place in ("Town, Alaska", "Town, CA ", "Town, CA\n", "Town CA", "Town, ÉL")
    ]
    check(places.state_of_place, ["string"], [*matched, *unmatched, (None, None)])


def test_zone_code_is_null_for_invalid_components(check):
    cases = [("TV", "C", 13, "TVC013"), ("TV", "Z", 0, "TVZ000"), ("TV", "M", 1, None)]
    cases += [("TV", "C", 1000, None), ("TV", "C", -1, None), (None, "C", 1, None)]
    check(places.zone_code, ["string", "string", "int"], cases)


def test_distinct_zones_are_uppercased_and_sorted(check):
    cases = [(["tvz2", "TVZ2", None, "", " A"], [" A", "TVZ2"]), ([], []), (None, [])]
    check(places.distinct_zones, ["array<string>"], cases)


def test_iso_timestamps_honour_offsets_and_default_to_utc(check):
    cases = [
        ("2024-01-01T22:00:00-05:00", datetime(2024, 1, 2, 3)),
        ("2024-01-01T22:00:00Z", datetime(2024, 1, 1, 22)),
        ("2024-01-01T22:00:00", datetime(2024, 1, 1, 22)),
        ("2024-01-01T22:00:00.25", datetime(2024, 1, 1, 22, 0, 0, 250_000)),
        ("2024-01-01T22:30+0530", datetime(2024, 1, 1, 17)),
        ("2024-01-01", datetime(2024, 1, 1)),
    ]
    invalid = ["2024-06-31T10:00:00Z", "2024", "10:00:00", "now", "", None]
    check(times.from_iso_text, ["string"], cases + [(text, None) for text in invalid])


def test_storm_timestamps_require_exact_format_and_default_to_21st_century(check):
    cases = [("30-APR-24 20:33:00", datetime(2024, 4, 30, 20, 33))]
    cases += [("05-jUn-96 01:02:03", datetime(2096, 6, 5, 1, 2, 3))]
    invalid = [
        "31-APR-24 00:00:00",
        "01-APR-24 24:00:00",
        "1-APR-24 00:00:00",
        "01-APR-24",
        "junk",
        None,
    ]
    check(times.from_storm_text, ["string"], cases + [(text, None) for text in invalid])


def test_years_at_or_above_century_split_map_to_previous_century(check):
    cases = [
        ("01-JAN-50 00:00:00", datetime(1950, 1, 1)),
        ("01-JAN-49 00:00:00", datetime(2049, 1, 1)),
    ]
    check(lambda text: times.from_storm_text(text, century_split=50), ["string"], cases)


def test_from_epoch_millis_preserves_precision_and_returns_null_on_overflow(check):
    cases = [
        (1_700_000_000_123, datetime(2023, 11, 14, 22, 13, 20, 123_000)),
        (2**62, None),
        (None, None),
    ]
    check(times.from_epoch_millis, ["bigint"], cases)


def test_dates_are_extracted_in_utc(check):
    timestamps = [
        datetime(2024, 1, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    check(
        times.utc_date,
        ["timestamp"],
        list(zip(timestamps, [date(2024, 1, 2), date(1969, 12, 31)])),
    )


def test_great_circle_distance_handles_antimeridian_and_pole(check):
    km_per_degree = math.radians(sphere.EARTH_RADIUS_KM)
    cases = [
        (0.0, 179.5, 0.0, -179.5, km_per_degree),
        (89.5, 0.0, 89.5, 180.0, km_per_degree),
    ]
    cases += [
        (10.0, 20.0, -10.0, -160.0, 180 * km_per_degree),
        (10.0, 20.0, None, None, None),
    ]
    check(
        lambda *coords: sphere.great_circle_km(point(*coords[:2]), point(*coords[2:])),
        ["double"] * 4,
        cases,
    )


def test_is_whole_object_accepts_only_a_single_valid_json_object(check):
    valid = ["{}", ' {\n"a": [1, {"b": null}]\n}\n', '{"end_of_frame": 3}']
    cases = [(text, True) for text in valid] + [
        (text, False) for text in [*MALFORMED_PAYLOADS, '{"a": NaN}']
    ]
    check(documents.is_whole_object, ["string"], cases)


def test_json_array_type_mismatch_does_not_affect_other_elements(spark):
    json_df = spark.createDataFrame(
        [('{"items": [{"n": 1}, 7, {"n": "x"}, {"n": 4}]}',)], "text string"
    )
    (row,) = records(
        documents.with_json_array_field(json_df, "text", "items", "struct<n: int>")
    )
    assert row["is_whole"]
    assert [item["n"] for item in row["items"]] == [1, None, None, 4]

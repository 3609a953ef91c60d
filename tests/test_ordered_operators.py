"""Tests for block-wise windows, sessionization and interval sweeps against plain Python implementations."""

from datetime import timedelta
from itertools import accumulate, groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, expr, floor, lit, unix_seconds

from perilbook.operators import intervals, ordered, sessions
from tests.builders import at
from tests.comparison import collect_tuples

KEYS = ["hot", "hot", "hot", "mild", "rare"]
GAP_MINUTES = 90


def timestamps_to_minutes(df, *columns):
    """Convert timestamp columns back to the minute offsets accepted by ``at``."""
    return df.withColumns(
        {column: (unix_seconds(column) - at(0).timestamp()) / 60 for column in columns}
    )


@pytest.fixture
def numbers():
    """Return (key, unique number, amount) rows."""
    rng = Random(1)
    return [
        (rng.choice(KEYS), n, rng.randrange(-5, 20))
        for n in rng.sample(range(1000), 300)
    ]


@pytest.fixture
def spans():
    """Return (key, id, group, start minute, end minute) intervals; some span days and many share endpoints."""
    rng = Random(2)
    starts = [60 * rng.randrange(400) for _ in range(120)]
    return [
        (
            rng.choice(KEYS),
            n,
            n % 3,
            start,
            start + rng.choice([60, 60, 120, 240, 240, 240, 3000]),
        )
        for n, start in enumerate(starts + starts[:30])
    ]


@pytest.fixture
def moments():
    """Return (key, minute, success flag) rows."""
    rng = Random(3)
    return [
        (rng.choice(KEYS), 30 * rng.randrange(100, 700), rng.random() < 0.6)
        for _ in range(500)
    ]


@pytest.fixture
def span_rows(spark, spans):
    rows = [
        (key, interval_id, group, at(start), at(end))
        for key, interval_id, group, start, end in spans
    ]
    return spark.createDataFrame(
        rows, "key string, id int, group int, start timestamp, end timestamp"
    )


@pytest.fixture
def moment_rows(spark, moments):
    rows = [(key, at(minute), succeeded) for key, minute, succeeded in moments]
    return spark.createDataFrame(rows, "key string, time timestamp, good boolean")


def test_running_totals_accumulate_across_blocks(spark, numbers):
    blocks_df = ordered.split_into_blocks(
        spark.createDataFrame(numbers, ["key", "n", "amount"]), ["n"]
    )
    small_blocks_df = blocks_df.withColumn("_block", expr("n div 70"))
    sorted_rows = sorted((n, amount) for _, n, amount in numbers)
    running_totals = list(accumulate(amount for _, amount in sorted_rows))
    expected = [
        (n, total, running_totals[-1])
        for (n, _), total in zip(sorted_rows, running_totals)
    ]
    for df in (blocks_df, small_blocks_df):
        result_df = ordered.running_totals(df, ["n"], {"sum": col("amount")})
        assert collect_tuples(result_df, "n", "sum", "sum_total") == expected


def test_lag_and_lead_cross_block_boundaries(spark, numbers):
    blocks_df = spark.createDataFrame(numbers, ["key", "n", "amount"]).withColumn(
        "_block", expr("n div 30")
    )
    expected = []
    for key, rows in groupby(sorted(numbers), lambda row: row[0]):
        padded = [None, *(amount for *_, amount in rows), None]
        size = len(padded) - 2
        expected += [
            (key, pos, size, padded[pos - 1], padded[pos + 1])
            for pos in range(1, size + 1)
        ]
    result_df = ordered.with_lag_and_lead(blocks_df, ["key"], ["n"], col("amount"))
    assert (
        collect_tuples(result_df, "key", "position", "group_rows", "previous", "next")
        == expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_row_per_key(spark, numbers, forward):
    right_rows = [(key, n, n) for key, n, _ in numbers[:25]] + [(None, 500, 500)]
    left_rows = [(key, n) for key, n, _ in numbers] + [
        (None, 1001),
        (None, -1),
        ("unknown", 1002),
    ]

    def find_nearest(key, n):
        values = [
            value for right_key, value, _ in right_rows if key and right_key == key
        ]
        candidates = [
            value for value in values if (value >= n if forward else value <= n)
        ]
        return (min if forward else max)(candidates, default=None)

    left_df = spark.createDataFrame(left_rows, ["key", "n"])
    right_df = spark.createDataFrame(right_rows, ["key", "n", "mark"])
    result_df = ordered.as_of_join(
        left_df, right_df, ["key"], "n", lambda n: floor(n / 40), forward
    )
    assert collect_tuples(result_df, "n", "mark") == sorted(
        (n, find_nearest(key, n)) for key, n in left_rows
    )


def test_new_session_starts_only_when_gap_is_exceeded(moments, moment_rows):
    def find_session_start(key, minute):
        for earlier in sorted(
            (m for other_key, m, _ in moments if other_key == key), reverse=True
        ):
            if minute - GAP_MINUTES <= earlier < minute:
                minute = earlier
        return minute

    result_df = sessions.with_session_start(
        moment_rows, ["key"], "time", timedelta(minutes=GAP_MINUTES)
    )
    expected = sorted(
        (key, minute, find_session_start(key, minute)) for key, minute, _ in moments
    )
    assert (
        collect_tuples(
            timestamps_to_minutes(result_df, "time", "session_start"),
            "key",
            "time",
            "session_start",
        )
        == expected
    )


def test_success_gaps_count_failures_excluding_boundaries(moments, moment_rows):
    successes = sorted(
        {(key, minute) for key, minute, succeeded in moments if succeeded}
    )
    expected = [
        (
            key,
            start,
            end,
            sum(
                other_key == key and start < minute < end
                for other_key, minute, _ in moments
            ),
        )
        for (key, start), (next_key, end) in pairwise(successes)
        if key == next_key and end - start > GAP_MINUTES
    ]
    result_df = sessions.find_success_gaps(
        moment_rows, ["key"], "time", "good", timedelta(minutes=GAP_MINUTES)
    )
    assert (
        collect_tuples(timestamps_to_minutes(result_df, "gap_start", "gap_end"))
        == expected
    )


def test_overlapping_and_adjacent_intervals_are_merged_across_days(spans, span_rows):
    expected = []
    for key, start, end in sorted((key, start, end) for key, _, _, start, end in spans):
        if expected and expected[-1][0] == key and start <= expected[-1][2]:
            _, prev_start, prev_end, count = expected.pop()
            expected.append((key, prev_start, max(prev_end, end), count + 1))
        else:
            expected.append((key, start, end, 1))
    result_df = intervals.merge_intervals(
        span_rows.withColumn("count", lit(1)), ["key"], ["count"]
    )
    assert collect_tuples(timestamps_to_minutes(result_df, "start", "end")) == expected


def test_peak_overlap_returns_earliest_time_of_max_overlap(spans, span_rows):
    expected = []
    for key in sorted(set(KEYS)):
        bounds = [
            (start, end) for other_key, _, _, start, end in spans if other_key == key
        ]
        overlap_counts = {
            minute: sum(start <= minute < end for start, end in bounds)
            for minute, _ in sorted(bounds)
        }
        expected.append(
            (
                key,
                len(bounds),
                max(overlap_counts.values()),
                max(overlap_counts, key=overlap_counts.get),
            )
        )
    assert (
        collect_tuples(
            timestamps_to_minutes(intervals.peak_overlap(span_rows, ["key"]), "peak_at")
        )
        == expected
    )


def test_points_are_matched_to_covering_intervals(
    spans, span_rows, moments, moment_rows
):
    expected = []
    for key, minute, _ in sorted(moments):
        covering = [
            (start, n)
            for other_key, n, _, start, end in spans
            if other_key == key and start <= minute < end
        ]
        expected.append(
            (key, minute, len(covering), min(covering)[1] if covering else None)
        )
    result_df = intervals.with_covering_intervals(
        moment_rows, span_rows, ["key"], "time"
    )
    assert (
        collect_tuples(
            timestamps_to_minutes(result_df, "time"),
            "key",
            "time",
            "covering",
            "earliest.id",
        )
        == expected
    )


def test_coverage_counts_each_point_once_per_group(
    spans, span_rows, moments, moment_rows
):
    matches = [
        (group, interval_id, point_id)
        for key, interval_id, group, start, end in spans
        for point_id, (other_key, minute, _) in enumerate(moments)
        if other_key == key and start <= minute < end
    ]
    expected = []
    for group, group_matches in groupby(sorted(matches), lambda row: row[0]):
        _, interval_ids, point_ids = zip(*group_matches)
        expected.append((group, len(set(interval_ids)), len(set(point_ids))))
    assert (
        collect_tuples(
            intervals.coverage_by_group(
                span_rows, moment_rows, ["key"], "time", ["group"]
            )
        )
        == expected
    )

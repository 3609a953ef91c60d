"""Test sketches, approximate quantiles and samples against exact results."""

import math
from collections import Counter, defaultdict
from itertools import product

import pytest

from perilbook.config import load_rules
from perilbook.jobs.queries import approx_distinct_hazards
from perilbook.operators.rules import filter_flagged_rows
from perilbook.plans.storms.quality import sample_for_review
from perilbook.plans.storms.queries import (
    approx_damage_quantiles,
    quarantine_review_sample,
)
from perilbook.plans.views import Views
from tests.builders import make_df, line
from tests.comparison import records, run_sql_file, collect_tuples


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    states = {
        state
        for (state,) in collect_tuples(Views(spark, data_dir).states(), "state_abbr")
    }
    sources = [
        ("earthquakes", "quake_sightings", "event_time"),
        ("alerts", "alert_sightings", "effective"),
    ]
    ids_by_group = defaultdict(list)
    for source, query_name, time_column in sources:
        for row in records(run_sql_file(query_name, data_dir)):
            if row["state_abbr"] in states:
                for key in product(
                    [source],
                    [row["state_abbr"], "all"],
                    [f"{row[time_column]:%Y-%m}", "all"],
                ):
                    ids_by_group[key].append(row["id"])

    actual = collect_tuples(approx_distinct_hazards(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(ids_by_group)
    for *key, observation_count, estimate in actual:
        group_ids = ids_by_group[tuple(key)]
        assert observation_count == len(group_ids)
        assert estimate == pytest.approx(len(set(group_ids)), rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    damages_by_type = defaultdict(list)
    for storm in records(run_sql_file("cleaned_storms", data_dir)):
        if storm["damage_total_usd"]:
            damages_by_type[storm["event_type"]].append(storm["damage_total_usd"])

    actual = collect_tuples(approx_damage_quantiles(spark, data_dir))
    assert [row[0] for row in actual] == sorted(damages_by_type)
    for event_type, event_count, *estimates, max_damage in actual:
        amounts = sorted(damages_by_type[event_type])
        assert (event_count, max_damage) == (len(amounts), amounts[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * event_count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * event_count) + 1, event_count)
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def test_sample_has_up_to_twenty_distinct_failures_per_check(spark, data_dir):
    failures = defaultdict(set)
    samples = defaultdict(list)
    for flag in records(run_sql_file("storm_flags", data_dir)):
        failures[flag["check_name"]].add((flag["line_id"], flag["event_id"]))
    for check, sample_rank, flagged_count, *row_key in collect_tuples(
        quarantine_review_sample(spark, data_dir)
    ):
        samples[check].append(tuple(row_key))
        assert (sample_rank, flagged_count) == (
            len(samples[check]),
            len(failures[check]),
        )

    for check, failed_keys in failures.items():
        assert (
            len(samples[check])
            == len(failed_keys.intersection(samples[check]))
            == min(20, len(failed_keys))
        )


def test_sample_is_uniform_and_independent_of_row_order(spark):
    storm_rows = [line(n, n, cz_fips=None) for n in range(4000)]
    forward_sample, reversed_sample = (
        collect_tuples(
            sample_for_review(
                filter_flagged_rows(make_df(spark, "storm_rows", rows), load_rules()),
                800,
            ),
            "line_id",
        )
        for rows in (storm_rows, storm_rows[::-1])
    )
    assert forward_sample == reversed_sample
    bucket_counts = Counter(line_id // 1000 for (line_id,) in forward_sample)
    assert all(160 < bucket_counts[bucket] < 240 for bucket in range(4))

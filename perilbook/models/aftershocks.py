"""Forecast aftershock counts with a ``TriggerModel`` fitted to the earthquake catalog.

The model is fitted by expectation maximization, which attributes each quake probabilistically to its candidate
causes (Marsan and Lengliné 2008). The neighbour join runs once; each iteration is then a single aggregation.

The feed covers only the past hour and polling has outages. Quakes and exposure are therefore counted
only in *observed* time slots, so that gaps in the feed are not mistaken for a lack of seismic activity.
"""

import json
import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    cos,
    count,
    count_if,
    exp,
    explode,
    expm1,
    floor,
    from_json,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    radians,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from perilbook.functions.sphere import AXES, EARTH_RADIUS_KM
from perilbook.functions.times import HOUR, time_slot_index
from perilbook.models.triggering import (
    BACKGROUND_INDEX,
    DELAY_EDGES,
    HORIZON,
    MAGNITUDES,
    SLOT_DURATION,
    STEP_WIDTHS,
    STEPS,
    TriggerModel,
)
from perilbook.operators.keyed import materialize_lookup, union_by_name
from perilbook.operators.predecessors import aggregate_stronger_predecessors
from perilbook.operators.proximity import join_earlier_neighbours, point
from perilbook.plans.feeds.health import with_success
from perilbook.sources.scratch import materialize

# Quakes in the same time slot, magnitude bin and grid cell of this size are aggregated into one *group*.
# This bounds the number of neighbours per group, even in a dense swarm.
GROUP_DEGREES = 0.05

# The fit has converged once the attributed counts change by at most this fraction of their total.
TOLERANCE = 0.01

_GROUP_KEYS = ["row", "column", "slot", "size"]


def get_observed_slots(polls_df: DataFrame) -> DataFrame:
    """Return each ``slot`` that falls entirely within the hour before a successful poll."""
    poll_slot = time_slot_index(col("fetched_at"), SLOT_DURATION)
    covered_slots = sequence(poll_slot - (HOUR // SLOT_DURATION - 1), poll_slot - 1)
    return (
        with_success(polls_df)
        .filter("succeeded")
        .select(explode(covered_slots).alias("slot"))
        .distinct()
    )


def forecast_aftershocks(
    quakes_df: DataFrame,
    observed_slots_df: DataFrame,
    min_magnitude: float = 4.0,
    radius_km: float = 25.0,
    training_fraction: float = 0.8,
    max_iterations: int = 200,
) -> DataFrame:
    """Forecast aftershocks within ``radius_km`` in the day after each quake of at least ``min_magnitude``.

    ``observed_slots_df`` comes from ``get_observed_slots``. The model is trained on the first
    ``training_fraction`` of those slots; later quakes have the role ``test``. ``expected_aftershocks``
    includes all generations triggered by the quake. ``expected_nearby`` adds background activity and
    aftershocks of earlier quakes, and covers only the ``watched_hours``, so it is comparable to the exact
    count in ``observed_nearby``. ``converged`` indicates whether the fit converged within ``max_iterations``.
    """
    observed_slots_df = materialize(observed_slots_df)
    last_training_slot = observed_slots_df.agg(
        percentile_approx("slot", training_fraction)
    ).first()[0]
    is_training = (col("slot") <= lit(last_training_slot)).eqNullSafe(True)

    columns = ["id", "mag", "event_time", "latitude", "longitude"]
    keyed_df = materialize(_with_group_keys(quakes_df.select(*columns)))
    groups_df = materialize(_aggregate_groups(keyed_df, observed_slots_df, is_training))
    background_df = _compute_background_rate(
        groups_df, is_training, observed_slots_df.filter(is_training).count(), radius_km
    )
    group_causes_df = materialize(
        groups_df.join(
            _find_candidate_causes(groups_df, background_df, radius_km), "group"
        )
    )
    model, converged = _fit_em(group_causes_df.filter(is_training), max_iterations)

    mainshocks_df = keyed_df.filter(col("mag") >= min_magnitude)
    return (
        _with_follower_counts(
            mainshocks_df,
            keyed_df.join(observed_slots_df, "slot", "left_semi"),
            radius_km,
        )
        .join(group_causes_df, _GROUP_KEYS)
        .select(
            *columns,
            when(is_training, "train").otherwise("test").alias("role"),
            *_prediction_columns(model),
            zeroifnull("followers").alias("observed_nearby"),
            lit(model.exponent).alias("productivity_exponent"),
            lit(model.branching_ratio()).alias("branching_ratio"),
            lit(converged).alias("converged"),
        )
    )


def _with_group_keys(quakes_df: DataFrame) -> DataFrame:
    return quakes_df.withColumns(
        {
            "row": floor(col("latitude") / GROUP_DEGREES),
            "column": floor(col("longitude") / GROUP_DEGREES),
            "slot": time_slot_index(col("event_time"), SLOT_DURATION),
            "size": floor((col("mag") + 2) * 2).cast("int"),
        }
    )


def _aggregate_groups(
    keyed_df: DataFrame, observed_slots_df: DataFrame, is_training: Column
) -> DataFrame:
    """Return each group's id, quake count, mean ``point``, one-degree grid cell and subsequent exposure."""
    latitude = avg("latitude")
    longitude = avg("longitude")
    mean_time = timestamp_micros(floor(avg(unix_micros("event_time"))))
    groups_df = keyed_df.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("quakes"),
        point(latitude, longitude, mean_time).alias("point"),
        (least(floor(latitude), lit(89)) + 0.5).alias("north"),
        floor(longitude).alias("east"),
    )
    with_exposure_df = groups_df.join(
        _compute_exposure(keyed_df.select("slot"), observed_slots_df, is_training),
        "slot",
    )
    return with_exposure_df.withColumn("group", monotonically_increasing_id())


def _compute_exposure(
    slots_df: DataFrame, observed_slots_df: DataFrame, is_training: Column
) -> DataFrame:
    """Flag observed slots, and count the observed and training slots in each delay bin after every slot."""
    flagged_df = union_by_name(
        [slots_df, observed_slots_df.withColumn("is_watched", lit(True))]
    )
    calendar_df = flagged_df.groupBy("slot").agg(
        (count("is_watched") > 0).alias("is_watched")
    )
    # Partition the window by day, including a copy of the next day's rows for the lookahead.
    slot_day = floor(col("slot") / HORIZON)
    day_window = Window.partitionBy("day").orderBy("slot")

    def count_per_delay_bin(condition: Column) -> Column:
        cumulative_counts = [
            count_if(condition).over(
                day_window.rangeBetween(Window.unboundedPreceding, int(edge))
            )
            for edge in DELAY_EDGES
        ]
        return array(*(upper - lower for lower, upper in pairwise(cumulative_counts)))

    is_observed = col("is_watched")
    exposure_columns = {
        "watched_after": count_per_delay_bin(is_observed),
        "training_after": count_per_delay_bin(is_observed & is_training),
    }
    exploded_df = calendar_df.withColumn("day", explode(array(slot_day - 1, slot_day)))
    return (
        exploded_df.withColumns(exposure_columns)
        .filter(col("day") == slot_day)
        .drop("day")
    )


def _compute_background_rate(
    groups_df: DataFrame, is_training: Column, num_training_slots: int, radius_km: float
) -> DataFrame:
    """Return each group's background cause: the training rate of its one-degree cell, scaled to the radius."""
    cell_keys = ["north", "east"]
    cell_area_km2 = math.radians(EARTH_RADIUS_KM) ** 2 * cos(radians("north"))
    rate = (
        F.sum("quakes")
        / max(1, num_training_slots)
        * math.pi
        * radius_km**2
        / cell_area_km2
    )
    rates_df = (
        groups_df.filter(is_training & col("is_watched"))
        .groupBy(*cell_keys)
        .agg(rate.alias("rate"))
    )
    return groups_df.join(materialize_lookup(rates_df), cell_keys, "left").select(
        "group",
        lit(BACKGROUND_INDEX).alias("cause"),
        zeroifnull("rate").alias("amount"),
    )


def _find_candidate_causes(
    groups_df: DataFrame, background_df: DataFrame, radius_km: float
) -> DataFrame:
    """Collect each group's candidate ``causes`` and amounts, at most one per magnitude bin and delay bin."""
    parents_df = groups_df.selectExpr(
        "point AS other", "slot AS parent_slot", "size", "quakes AS amount"
    )
    children_df = groups_df.select("group", "point", "slot")
    pairs_df = join_earlier_neighbours(
        children_df, parents_df, radius_km, SLOT_DURATION * (HORIZON + 1)
    )
    # On average, a quake is preceded by half of the other quakes in its group.
    self_pairs_df = groups_df.selectExpr(
        "group", "slot", "slot AS parent_slot", "size", "(quakes - 1) / 2 AS amount"
    )
    delay = col("slot") - col("parent_slot")
    delay_bin = sum((delay > int(edge)).cast("int") for edge in DELAY_EDGES[1:-1])
    triggers_df = (
        union_by_name(
            [pairs_df.filter(delay <= HORIZON), self_pairs_df.filter("amount > 0")]
        )
        .groupBy("group", (col("size") * STEPS + delay_bin).alias("cause"))
        .agg(F.sum("amount").alias("amount"))
    )
    causes = collect_list(struct("cause", "amount")).alias("causes")
    return union_by_name([background_df, triggers_df]).groupBy("group").agg(causes)


def _with_follower_counts(
    mainshocks_df: DataFrame, quakes_df: DataFrame, radius_km: float
) -> DataFrame:
    """Add ``followers``, the count of subsequent nearby quakes, using a predecessor search on negated time."""
    reversed_point = point(
        col("latitude"), col("longitude"), timestamp_micros(-unix_micros("event_time"))
    )
    mainshocks_df = mainshocks_df.withColumn("spot", reversed_point)
    point_counts_df = quakes_df.groupBy(reversed_point.alias("point")).agg(
        count("*").alias("weight")
    )
    # Give every event a higher strength than the query points so that all magnitudes are counted.
    events_df = materialize(
        point_counts_df.selectExpr("*", "1d AS strength", "0L AS rank")
    )
    queries_df = mainshocks_df.selectExpr("spot AS point", "0d AS strength").distinct()
    predecessors_df = aggregate_stronger_predecessors(
        events_df, radius_km, SLOT_DURATION * HORIZON, asking=queries_df
    )
    follower_counts_df = predecessors_df.select(
        struct(*AXES, "t").alias("spot"), col("weight").alias("followers")
    )
    return mainshocks_df.join(follower_counts_df, "spot", "left")


def _fit_em(training_df: DataFrame, max_iterations: int) -> tuple[TriggerModel, bool]:
    """Fit the model by expectation maximization and return it with a convergence flag."""
    exposure = np.zeros((len(MAGNITUDES), STEPS))
    magnitude_counts = np.zeros(len(MAGNITUDES))
    delay_bins_df = training_df.select(
        "size", "quakes", posexplode("training_after").alias("step", "slots")
    )
    totals_df = delay_bins_df.groupBy("size", "step").agg(
        F.sum(col("quakes") * col("slots")), F.sum("quakes")
    )
    for magnitude_bin, delay_bin, exposure_slots, num_quakes in totals_df.collect():
        exposure[magnitude_bin, delay_bin], magnitude_counts[magnitude_bin] = (
            exposure_slots,
            num_quakes,
        )

    model = TriggerModel.first_guess(magnitude_counts / max(1, magnitude_counts.sum()))
    observed_df = training_df.filter("is_watched")
    expected_counts = np.zeros(BACKGROUND_INDEX + 1)
    for _ in range(max_iterations):
        previous_counts = expected_counts
        expected_counts = _e_step(observed_df, model)
        model = model.refitted(expected_counts, exposure)
        if (
            np.abs(expected_counts - previous_counts).sum()
            <= TOLERANCE * expected_counts.sum()
        ):
            return model, True
    return model, False


def _e_step(observed_df: DataFrame, model: TriggerModel) -> np.ndarray:
    """Compute the expected number of observed quakes attributed to each cause under the model."""
    rates = _array_literal(model.rates())
    total_rate = _array_sum(col("causes"), lambda c: c["amount"] * rates[c["cause"]])
    causes_df = observed_df.withColumn(
        "weight", try_divide("quakes", total_rate)
    ).select("weight", inline("causes"))
    weighted_sum = zeroifnull(F.sum(col("weight") * col("amount")))
    weighted_amounts = np.zeros(BACKGROUND_INDEX + 1)
    for cause, amount in causes_df.groupBy("cause").agg(weighted_sum).collect():
        weighted_amounts[cause] = amount
    return weighted_amounts * model.rates()


def _prediction_columns(model: TriggerModel) -> list[Column]:
    """Build the forecast columns from a quake's ``mag``, ``causes`` and ``watched_after``."""
    productivity = exp(col("mag") * model.exponent)
    exposure = col("watched_after")
    direct_offspring = model.remaining(0)
    total_offspring = model.with_offspring(direct_offspring)
    forecast_rates = _array_literal(model.outlook() / STEP_WIDTHS)
    expected_from_quake = productivity * _dot(
        _array_literal(total_offspring / STEP_WIDTHS), exposure
    )
    expected_from_others = _array_sum(
        col("causes"),
        lambda c: c["amount"] * _dot(forecast_rates[c["cause"]], exposure),
    )
    exposure_slots = _array_sum(exposure, lambda slots: slots) - exposure[0] / 2
    return [
        (productivity * float(total_offspring.sum())).alias("expected_aftershocks"),
        (-expm1(-productivity * float(direct_offspring.sum()))).alias(
            "aftershock_probability"
        ),
        (exposure_slots * (SLOT_DURATION / HOUR)).alias("watched_hours"),
        (expected_from_quake + expected_from_others).alias("expected_nearby"),
    ]


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a single JSON string instead of one literal per element."""
    schema = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), schema)


def _array_sum(elements: Column, transform: Callable[[Column], Column]) -> Column:
    return aggregate(elements, lit(0.0), lambda acc, x: acc + transform(x))


def _dot(left: Column, right: Column) -> Column:
    return sum(left[i] * right[i] for i in range(STEPS))

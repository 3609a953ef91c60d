"""Notices generated from the live alert feed. Each function returns all notices it has emitted so far."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, unix_micros

from perilbook.functions.impact import is_severe
from perilbook.functions.places import zones_to_areas, state_of_place
from perilbook.functions.times import to_micros, time_slot_index
from perilbook.plans.states import filter_known_states, with_state_name
from perilbook.streaming.sinks import append_to_log
from perilbook.warehouse import Warehouse


def emit_severe_notices(
    warehouse: Warehouse, alerts: DataFrame, states: DataFrame
) -> DataFrame:
    """Emit one notice per severe alert, affected state, severity and event type."""
    keys = ["id", "state_abbr", "severity", "event"]
    state_alerts = filter_known_states(
        _filter_severe(alerts), states, explode(zones_to_areas(col("zones")))
    )
    notices = with_state_name(state_alerts.select(*keys).dropDuplicates(), states)
    return _emit(warehouse, "live/severe_notices", notices.select(*keys, "state_name"))


def emit_quakes_after_alerts(
    warehouse: Warehouse,
    quakes: DataFrame,
    alerts: DataFrame,
    states: DataFrame,
    within: timedelta = timedelta(hours=3),
    min_magnitude: float = 2.0,
    salts: int = 16,
) -> DataFrame:
    """Emit distinct quake-alert pairs where the quake occurs soon after a severe alert takes effect in its state.

    Both streams are deduplicated before the join. The join key includes a time slot, so each quake is
    compared only with alerts close to it in time. To reduce skew, the quakes in each state and slot are salted
    into ``salts`` buckets and the alerts are replicated to each. ``salts`` must not change after the first run.
    """
    event_time = col("event_time")
    effective = col("effective")
    strong_quakes = quakes.filter(col("mag") >= min_magnitude).withColumnRenamed(
        "id", "quake_id"
    )
    state_quakes = filter_known_states(
        strong_quakes, states, state_of_place(col("place"))
    )
    state_alerts = filter_known_states(
        _filter_severe(alerts).withColumnRenamed("id", "alert_id"),
        states,
        col("state_abbr"),
    )

    keyed_quakes = state_quakes.select(
        "state_abbr", "quake_id", event_time
    ).dropDuplicates()
    slot = time_slot_index(event_time, within)
    salt = pmod(F.hash("quake_id"), lit(salts))
    keyed_quakes = keyed_quakes.withColumns({"slot": slot, "salt": salt})
    first_slot = time_slot_index(effective, within)
    keyed_alerts = (
        state_alerts.select("state_abbr", "alert_id", effective)
        .dropDuplicates()
        .withColumn("slot", explode(array(first_slot, first_slot + 1)))
        .withColumn("salt", explode(lit(list(range(salts)))))
    )
    candidate_pairs = keyed_quakes.join(keyed_alerts, ["state_abbr", "slot", "salt"])
    delay_micros = unix_micros(event_time) - unix_micros(effective)
    matches = candidate_pairs.filter(delay_micros.between(0, to_micros(within))).select(
        "quake_id", "alert_id", "state_abbr"
    )
    return _emit(warehouse, "live/quakes_after_alerts", matches.dropDuplicates())


def _filter_severe(alerts: DataFrame) -> DataFrame:
    return alerts.filter(is_severe(col("severity")))


def _emit(warehouse: Warehouse, table_name: str, notices: DataFrame) -> DataFrame:
    return append_to_log(
        notices, warehouse.folder(table_name), warehouse.checkpoint(table_name)
    )

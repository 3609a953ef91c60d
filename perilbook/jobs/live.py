"""Live job: stream new cleaned feed observations into the live tables. Schedule it after each ingestion."""

from functools import partial

from perilbook.jobs.parallel import side_by_side
from perilbook.plans.feeds.cleaning import ALERTS, EARTHQUAKES, FEEDS
from perilbook.streaming.alerts import emit_quakes_after_alerts, emit_severe_notices
from perilbook.streaming.daily import update_state_activity
from perilbook.streaming.quakes import (
    update_catalog,
    update_sliding_windows,
    update_swarms,
)
from perilbook.warehouse import Warehouse


def update_live_tables(warehouse: Warehouse) -> None:
    """Update all tables and notices downstream of the two feeds. Requires the state dimension."""
    states = warehouse.states("silver").read()
    feed_streams = {feed.source: warehouse.sightings(feed).stream() for feed in FEEDS}
    quakes = feed_streams[EARTHQUAKES.source]
    alerts = feed_streams[ALERTS.source]
    updates = [
        partial(update_catalog, warehouse, quakes),
        partial(update_sliding_windows, warehouse, quakes, states),
        partial(update_swarms, warehouse, quakes, states),
        partial(emit_severe_notices, warehouse, alerts, states),
        partial(emit_quakes_after_alerts, warehouse, quakes, alerts, states),
        partial(update_state_activity, warehouse, feed_streams, states),
    ]
    side_by_side(warehouse.spark, updates)

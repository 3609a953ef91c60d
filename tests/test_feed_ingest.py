"""Test landing snapshots and streaming them into the raw and cleaned tables. Payloads are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from perilbook.sources import landing
from perilbook.sources.landing import land_snapshots
from tests.builders import make_df, make_poll, make_quake
from tests.comparison import collect_tuples
from tests.odd_tables import MALFORMED_PAYLOADS


@pytest.fixture
def polls(spark):
    return lambda *rows: make_df(spark, "quake_polls", rows)


def test_valid_payloads_land_once_in_utc_date_partition(warehouse, polls):
    multiline_json = json.dumps(
        {"features": [make_quake("q", place="Élan")]}, indent=2, ensure_ascii=False
    )
    valid_polls = [
        make_poll(1, 1439.9, multiline_json),
        make_poll(2, 1439.9, multiline_json),
        make_poll(3, 1440, {"error": "busy"}),
    ]
    malformed_polls = [
        make_poll(10 + n, 0, payload) for n, payload in enumerate(MALFORMED_PAYLOADS)
    ]
    polls_df = polls(*valid_polls, *malformed_polls).withColumn("source", lit("quakes"))
    for _ in range(2):
        status_df = land_snapshots(polls_df, warehouse.landing())

    root = Path(warehouse.landing().path)
    files = [file for file in root.rglob("*") if file.is_file()]
    assert sorted(
        (str(file.parent.relative_to(root)), file.read_text("utf-8")) for file in files
    ) == [
        ("quakes/raw/year=2024/month=06/day=30", multiline_json),
        ("quakes/raw/year=2024/month=06/day=30", multiline_json),
        ("quakes/raw/year=2024/month=07/day=01", '{"error": "busy"}'),
    ]
    assert collect_tuples(status_df.filter("landed"), "poll_id", "feature_count") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_rejects_malformed_payloads_that_spoof_json_framing(warehouse, polls):
    # These payloads deliberately mimic the framing used to validate the JSON.
    spoofed = [
        '{},{"end_of_frame":true}',
        '{}],"values":[{}',
        '{},{"end_of_frame":true}]}',
        "{},{}",
    ]
    polls_df = polls(
        *(
            make_poll(n, 0, payload)
            for n, payload in enumerate([*spoofed, '{"end_of_frame": 1}'])
        )
    )
    status_df = land_snapshots(
        polls_df.withColumn("source", lit("quakes")), warehouse.landing()
    )
    assert collect_tuples(status_df.filter("landed"), "poll_id") == [(4,)]

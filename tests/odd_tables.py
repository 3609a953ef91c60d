"""Generate small input tables covering edge cases, ties and skewed keys.

All data is synthetic, and the malformed payloads and strings are intentional. Values have low
cardinality so that rows collide on IDs, timestamps and period boundaries.
"""

import json
from random import Random

from tests.builders import (
    JUNE,
    MARCH,
    SEPTEMBER,
    make_alert,
    at,
    line,
    make_poll,
    make_price,
    make_quake,
    format_storm_time,
    usage,
)

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "<html><body>Try again</body></html>",
    '{"features": [{"id": "cut", "properties": {"mag": 1',
    '{"features": [{"id": "cut"}',
    '{"features": []} and more',
    '{"features": []}{"features": []}',
    '{"features": []}, {"features": []}',
    '[{"features": []}]',
    "{'features': []}",
]

EDGE_CASE_TEXTS = [
    'He said "run", and ran',
    '""',
    "ends in a backslash\\",
    'a\\"b',
    "two\nlines",
    "three\r\nmore\rlines",
    " padded ",
    " ",
    "#not a comment",
    "grêle à Élan 🌪",
    "null",
    "long, " * 6000,
]

_EPICENTRES = [
    (10.0, 20.0),
    (10.0, 20.0),
    (179.98, -17.0),
    (-179.98, -17.0),
    (45.0, 89.97),
    (-135.0, 89.97),
]
_PLACES = [
    "1 km N of A, TV",
    "1 km N of A, TV",
    "B,el",
    "C,  TV ",
    "D, Tavira",
    "E, XX",
    "At sea",
    "",
    None,
]
_ZONES = [
    ["TVC013"],
    ["TVC013"],
    ["tvc013", "TVC013", "ELZ002"],
    ["GMZ001", "TVZ001"],
    [None, ""],
    [],
    None,
]
_DAMAGE_VALUES = [
    "1.00K",
    "1.00K",
    "2.5M",
    "0.00K",
    ".5k",
    "K",
    "-5K",
    "1,500K",
    "3T",
    "5K ",
    " 5K",
    "",
    None,
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic rows for each input table, keyed by table name."""
    rng = Random(7)
    return {
        "quake_polls": _generate_polls(rng, [_generate_quake(rng) for _ in range(260)]),
        "alert_polls": _generate_polls(rng, [_generate_alert(rng) for _ in range(200)]),
        "storm_rows": [_generate_storm_line(rng, line_id) for line_id in range(700)],
        "zone_points": _build_zone_points(),
        "quality_rules": _build_quality_rules(),
        **_generate_billing_tables(rng),
    }


def _name(rng: Random, prefix: str, num_suffixes: int) -> str:
    """Return a skewed random ID: a third of calls return the bare prefix as a hot key."""
    return prefix if rng.random() < 1 / 3 else f"{prefix}{rng.randrange(num_suffixes)}"


def _sample_invalid_fields(rng: Random, overrides: list[dict]) -> dict:
    return rng.choice(overrides) if rng.random() < 0.3 else {}


def _generate_quake(rng: Random) -> dict:
    longitude, latitude = rng.choice(_EPICENTRES)
    fields = {
        "name": _name(rng, "q", 120),
        "minute": 30 * rng.randrange(30, 90),
        "where": (longitude, latitude - rng.choice([0, 0, 0.03, 0.07, 0.14]), 5),
        "mag": rng.choice([-2, -1.005, 1, 1.005, 1.01, 2, 2, 2.5, 4.5, 10]),
        "place": rng.choice(_PLACES),
    }
    overrides = [
        {"name": None},
        {"name": ""},
        {"mag": None},
        {"mag": 10.01},
        {"time": None},
        {"tsunami": None},
    ]
    overrides += [
        {"where": coords}
        for coords in (None, (), (180, 90), (180.1, 0, 0), (0, None, 1))
    ]
    overrides += [
        {"nst": "12"},
        {"felt": 1.5},
        {"rms": [1]},
        {"net": 7},
        {"magType": {}},
        {"updated": True},
    ]
    return make_quake(
        **fields
        | _sample_invalid_fields(rng, [*overrides, {"type": "blast", "tsunami": 2}])
    )


def _generate_alert(rng: Random) -> dict:
    start = 30 * rng.randrange(30, 90)
    fields = {
        "name": _name(rng, "a", 80),
        "start": start,
        "end": start + rng.choice([-30, 0, 30, 60, 60, 180, 3000]),
        "zones": rng.choice(_ZONES),
        "updates": [_name(rng, "a", 160) for _ in range(rng.choice([0, 0, 1, 2]))],
        "severity": rng.choice(
            ["Extreme", "Severe", "Severe", "SEVERE", "Severe ", "Minor"]
        ),
        "event": rng.choice(["Flood Warning", "Gale Warning"]),
        "senderName": rng.choice(["Office North", "Office South", None]),
    }
    timestamps = [
        "",
        "pending",
        "2024-06-31T10:00:00Z",
        "2024-06-30T23:30:00",
        "2024-06-30T20:00:00-07:00",
        None,
    ]
    overrides = [
        {field: timestamp}
        for field in ("effective", "expires")
        for timestamp in timestamps
    ]
    overrides += [
        {"name": None},
        {"event": None},
        {"severity": None},
        {"updates": [None]},
    ]
    return make_alert(**fields | _sample_invalid_fields(rng, overrides))


def _generate_polls(rng: Random, features: list[dict]) -> list[dict]:
    """Generate polls with duplicate features, spanning the June 30 to July 1 boundary."""
    payloads = [rng.choices(features, k=12) for _ in range(40)]
    payloads += [
        *MALFORMED_PAYLOADS,
        [],
        {"error": "busy"},
        {"features": None},
        [None, {}, 3, *features[:3]],
    ]
    payloads += [
        payloads[0],
        json.dumps({"features": features[:3]}, indent=2, ensure_ascii=False) + "\n",
    ]
    payloads += [
        {"features": features[3:6], "paging": paging}
        for paging in (1, "one", {"next": 2}, [], None)
    ]
    payloads += [{"features": [], "a.b c": {}, "_rescued": "taken", "Paging": 0}]
    return [
        make_poll(
            -poll_id,
            10 * rng.randrange(120, 170),
            payload,
            rng.choice(["north", "south"]),
        )
        for poll_id, payload in enumerate(payloads)
    ]


def _generate_storm_line(rng: Random, line_id: int) -> dict:
    year = rng.choice([1998, 2021, 2022, 2024, 2024, 2024])
    begin = at(30 * rng.randrange(30, 90)).replace(year=year)
    longitude, latitude = rng.choice(_EPICENTRES)
    fields = {
        "event_id": 0 if rng.random() < 1 / 3 else rng.randrange(-5, 300),
        "created": rng.choice([MARCH, JUNE, SEPTEMBER]),
        "year": year,
        "episode_id": rng.choice([1, 1, 2, 3, None]),
        "state": rng.choice(
            ["TAVIRA"] * 5 + ["ÉLAN CÔTE", 'PORT "Q", OUTER', "Tavira", " tv ", "GULF"]
        ),
        "event_type": rng.choice(["Hail", "Hail", "Flood", "hail"]),
        "begin_date_time": format_storm_time(begin),
        "end_date_time": rng.choice(
            [format_storm_time(begin), format_storm_time(begin).lower(), "soon", None]
        ),
        "magnitude": rng.choice([None, 0.0, 1.75, 500.0]),
        "deaths_direct": rng.choice([0, 0, 1, None]),
        "injuries_direct": rng.choice([0, 10, -1, None]),
        "damage_property": rng.choice(_DAMAGE_VALUES),
        "damage_crops": rng.choice(_DAMAGE_VALUES),
        "begin_lat": latitude - rng.choice([0, 0.3, 0.6, 1.5]),
        "begin_lon": longitude,
        "episode_narrative": rng.choice([*EDGE_CASE_TEXTS, "", None]),
        "event_narrative": rng.choice(
            ["Stones of ice fell.", "The river rose.", "", None]
        ),
    }
    overrides = [
        {field: None}
        for field in (
            "event_id",
            "state",
            "state_fips",
            "cz_fips",
            "cz_type",
            "begin_lat",
        )
    ]
    overrides += [
        {"state": ""},
        {"state": " "},
        {"event_type": ""},
        {"cz_fips": 1000},
        {"begin_lon": -999.0},
    ]
    overrides += [
        {"state_fips": 0, "magnitude": 500.5, "deaths_direct": -1},
        {"deaths_direct": 2**31 - 1},
    ]
    overrides += [
        {"begin_date_time": timestamp}
        for timestamp in (None, "31-APR-21 10:00:00", "01-JAN-25 00:00:00")
    ]
    overrides += [
        {"end_date_time": "01-JAN-20 00:00:00"},
        {"end_date_time": "01-JAN-60 00:00:00"},
    ]
    return line(line_id, **fields | _sample_invalid_fields(rng, overrides))


def _build_zone_points() -> list[dict]:
    zones = [
        ("TVC013", "TV", 20.1, 10.0),
        ("TVZ001", "TV", 20.1, 10.0),
        ("ELZ002", "EL", -17.0, 179.5),
        ("ELC003", "EL", None, None),
        ("GMZ001", None, 20.0, 10.0),
        ("XXC001", "XX", 89.9, 45.0),
    ]
    return [
        dict(zip(("ugc", "state_abbr", "latitude", "longitude"), zone))
        for zone in zones
    ]


def _build_quality_rules() -> list[dict]:
    rules = [
        ("is_not_null", "state", {}),
        ("is_not_null_and_not_empty", "event_type", {}),
        ("is_not_null_and_not_empty", "cz_fips", {}),
        (
            "is_in_range",
            "magnitude",
            {"min_limit": 0.25, "max_limit": 8.0, "only_event_type": "Hail"},
        ),
        ("is_in_range", "injuries_direct", {"min_limit": 0.0}),
        ("is_in_range", "state_fips", {}),
        ("is_in_range", "damage_crops", {"max_limit": 1.0}),
        ("is_in_list", "event_type", {"allowed": ["Hail", None]}),
        ("is_in_list", "cz_type", {"allowed": []}),
        ("is_in_list", "state", {}),
        ("is_in_list", "cz_fips", {"allowed": ["1"]}),
        ("is_not_null", "no_such_column", {}),
        ("no_such_check", "state", {}),
    ]
    return [
        {"rule_name": f"rule {n}", "criticality": ("warn", "error")[n % 2]}
        | {"check_function": check, "column_name": column, **arguments}
        for n, (check, column, arguments) in enumerate(rules)
    ]


def _generate_billing_tables(rng: Random) -> dict[str, list[dict]]:
    usage_records = [
        usage(
            record_id,
            720 * rng.randrange(-2, 8),
            job=rng.choice(["1", "1", "2", "3", "unnamed", None]),
            flow=rng.choice(["1", "2", None, None]),
            sku_name=rng.choice(["BATCH", "BATCH", "QUERY", "EURO_ONLY", None]),
            usage_quantity=rng.choice([0.5, 2.0, 64.0, -8.0, None]),
            **_sample_invalid_fields(rng, [{}, {"usage_metadata": None}]),
        )
        for record_id in range(150)
    ]

    def generate_name_history(id_column: str, names: list[str | None]) -> list[dict]:
        changes = (
            (rng.choice("123"), rng.choice(names), 1440 * rng.randrange(3))
            for _ in range(12)
        )
        return [
            {id_column: resource_id, "name": name, "change_time": at(minute)}
            for resource_id, name, minute in changes
        ]

    return {
        "compute_usage": usage_records + usage_records[:20] + usage_records[3:4] * 80,
        "job_names": generate_name_history(
            "job_id", ["gold_etl", "[dev] storm_events_etl", "Gold_ETL", "other", None]
        ),
        "flow_names": generate_name_history(
            "pipeline_id", ["dlt_gold_pipeline", "gold_etl", "élan", None]
        ),
        "list_prices": [
            make_price("BATCH", 0, 1440, 0.25),
            make_price("BATCH", 1440, None, 0.5),
            make_price("BATCH", 1440, 2880, 0.75),
            make_price("BATCH", 2160, 3600, None),
            make_price("BATCH", 4320, 720, 9.0),
            make_price("QUERY", 720, 1440, 2.0),
            make_price("QUERY", 720, 1440, 2.0),
            make_price("QUERY", 2880, None, None, pricing=None),
            make_price("EURO_ONLY", 0, None, 1.0, currency_code="EUR"),
        ],
    }

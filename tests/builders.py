"""Builders for test input rows. All places, reports and payloads are synthetic."""

import json
import os
import time
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perilbook.sources.inputs import SCHEMAS

START = datetime(2024, 6, 30, tzinfo=UTC)
MARCH = date(2024, 3, 15)
JUNE = date(2024, 6, 17)
SEPTEMBER = date(2024, 9, 16)

STATES = [
    {"state_fips": "07", "state_abbr": "TV", "state_name": "Tavira"},
    {"state_fips": "12", "state_abbr": "EL", "state_name": "Élan Côte"},
    {"state_fips": "72", "state_abbr": "PQ", "state_name": 'Port "Q", Outer'},
]


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``START`` (2024-06-30 00:00 UTC)."""
    return START + timedelta(minutes=minutes)


def format_storm_time(timestamp: datetime) -> str:
    return timestamp.strftime("%d-%b-%y %H:%M:%S").upper()


def make_quake(
    name: str | None,
    minute: float = 0,
    where: Iterable | None = (10.0, 20.0, 5.0),
    **overrides,
) -> dict:
    properties = {
        "mag": 2.5,
        "place": "5 km N of Town, TV",
        "type": "earthquake",
        "status": "automatic",
    }
    properties |= {"tsunami": 0, "time": round(at(minute).timestamp() * 1000)}
    geometry = None if where is None else {"coordinates": list(where)}
    return {"id": name, "geometry": geometry, "properties": properties | overrides}


def make_alert(
    name: str | None,
    start: float = 0,
    end: float = 60,
    zones: Iterable | None = ("TVC013",),
    updates: Iterable = (),
    **overrides,
) -> dict:
    properties = {
        "id": name,
        "event": "Flood Warning",
        "severity": "Severe",
        "senderName": "Office North",
        "effective": at(start).isoformat(),
        "expires": at(end).isoformat(),
        "geocode": None if zones is None else {"UGC": list(zones)},
        "references": [{"identifier": referenced_id} for referenced_id in updates],
    }
    return {"properties": properties | overrides}


def make_poll(
    poll_id: int,
    minute: float,
    content: list | dict | str | None,
    collector: str = "north",
) -> dict:
    """Build a poll row for either feed. ``content`` is a feature list, a full document or a raw response."""
    document = {"features": content} if isinstance(content, list) else content
    payload = json.dumps(document) if isinstance(document, dict) else document
    metadata = {
        "poll_id": poll_id,
        "collector": collector,
        "feed": "all_hour",
        "fetched_at": at(minute),
    }
    return metadata | {"payload": payload}


def line(
    line_id: int,
    event_id: int | None,
    created: date = MARCH,
    year: int = 2024,
    **overrides,
) -> dict:
    return {
        "line_id": line_id,
        "source_file": f"storm_details_v00_d{year}_c{created:%Y%m%d}.csv.gz",
        "file_year": year,
        "file_created": created,
        "event_id": event_id,
        "episode_id": 1,
        "state": "TAVIRA",
        "state_fips": 7,
        "cz_type": "C",
        "cz_fips": 13,
        "event_type": "Hail",
        "begin_date_time": format_storm_time(at(30).replace(year=year)),
        "deaths_direct": 0,
        "damage_property": "1.00K",
    } | overrides


def usage(
    record_id: int,
    minute: float,
    job: str | None = "1",
    flow: str | None = None,
    **overrides,
) -> dict:
    return {
        "record_id": record_id,
        "usage_date": at(minute).date(),
        "usage_start_time": at(minute),
        "sku_name": "BATCH",
        "usage_quantity": 2.0,
        "usage_metadata": {"job_id": job, "pipeline_id": flow},
    } | overrides


def make_price(
    sku: str, start: float, end: float | None, amount: float | None, **overrides
) -> dict:
    period = {
        "price_start_time": at(start),
        "price_end_time": None if end is None else at(end),
    }
    return (
        {"sku_name": sku, "currency_code": "USD", "pricing": {"default": amount}}
        | period
        | overrides
    )


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema; omitted fields are null. Requires an active session."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def backdate(files: Iterable[Path], days: float) -> None:
    """Set file timestamps to ``days`` days ago, simulating a restore that preserves modification times."""
    for file in files:
        os.utime(file, (time.time() - days * 86_400,) * 2)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except ``state_codes``, which gets ``STATES``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in (
        dict.fromkeys(SCHEMAS, []) | {"state_codes": STATES} | dict(tables)
    ).items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)

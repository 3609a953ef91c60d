"""The state dimension, and helpers for joining each source to it.

No source identifies states reliably: places may be abroad, zones may be offshore, and the storm
publisher uses its own state numbering. Storms are therefore joined on state name.

The dimension is read from a file of a few kilobytes, so Spark broadcasts it in all these joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, upper

from perilbook.functions.places import zone_code


def build_state_dimension(state_codes: DataFrame) -> DataFrame:
    """Build the typed state dimension from the source file's string columns."""
    return state_codes.select(
        "state_abbr", col("state_fips").try_cast("int"), "state_name"
    )


def filter_known_states(
    df: DataFrame, states: DataFrame, state_code: Column
) -> DataFrame:
    """Set ``state_abbr`` to ``state_code`` and keep only the rows that match a known state."""
    return df.withColumn("state_abbr", state_code).join(
        states, "state_abbr", "left_semi"
    )


def with_state_by_code(
    df: DataFrame, states: DataFrame, state_code: Column
) -> DataFrame:
    """Add ``state_abbr``, set to ``state_code`` if it matches a known state and null otherwise."""
    return df.join(states.select("state_abbr"), state_code == col("state_abbr"), "left")


def with_state_by_name(
    storms: DataFrame, states: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``state_abbr`` by matching ``state_name`` exactly against the upper-cased state names."""
    state_lookup = states.select("state_abbr", upper("state_name").alias("state_name"))
    return storms.join(state_lookup, "state_name", how)


def with_state_name(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add the ``state_name`` for each row's ``state_abbr``."""
    return df.join(states.select("state_abbr", "state_name"), "state_abbr", "left")


def map_storms_to_zones(storms: DataFrame, states: DataFrame, *keep: str) -> DataFrame:
    """Return the id, zone code and begin time of cleaned storms in a state's zone. Requires ``cz_type``."""
    ugc = zone_code(col("state_abbr"), col("cz_type"), col("cz_fips"))
    with_zone = with_state_by_name(storms, states).select(
        "event_id", ugc.alias("ugc"), "begin_time", *keep
    )
    return with_zone.filter("ugc IS NOT NULL")

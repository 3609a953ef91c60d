"""Cleaned records that match no state and are therefore excluded from the rollup."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    substring_index,
    trim,
    upper,
)

from perilbook.functions.places import state_of_place
from perilbook.operators.keyed import union_by_name
from perilbook.plans.activity.rollup import CleanedSources
from perilbook.plans.states import with_state_by_name


def summarize_unlocated_records(
    sources: CleanedSources, states: DataFrame
) -> DataFrame:
    """Count unmatched records per source and location text, suggesting a state by case-insensitive match."""
    quakes = sources["earthquakes"].withColumn(
        "state_abbr", state_of_place(col("place"))
    )
    unmatched = {
        "earthquakes": (
            quakes.join(states, "state_abbr", "anti"),
            substring_index("place", ",", -1),
        ),
        "alerts": (
            sources["alerts"].join(states, "state_abbr", "anti"),
            col("state_abbr"),
        ),
        "storms": (
            with_state_by_name(sources["storms"], states, "anti"),
            col("state_name"),
        ),
    }
    locations = union_by_name(
        df.select(
            lit(source).alias("source"),
            coalesce(trim(location), lit("")).alias("location_text"),
        )
        for source, (df, location) in unmatched.items()
    )
    counts = locations.groupBy("source", "location_text").agg(
        count("*").alias("records")
    )

    normalized_location = upper("location_text")
    state_codes = states.select(col("state_abbr").alias("code"))
    return (
        counts.join(state_codes, normalized_location == upper("code"), "left")
        .join(states, normalized_location == upper("state_name"), "left")
        .select(*counts.columns, coalesce("code", "state_abbr").alias("suggested_abbr"))
    )

"""Feed health metrics: polling outages, expectation failures and type drift."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    left,
    lit,
    regexp_replace,
    substr,
    when,
)

from perilbook.functions.columns import with_pushdown_barrier, total
from perilbook.functions.documents import is_whole_object
from perilbook.functions.times import utc_date, whole_seconds_between
from perilbook.operators.expectations import summarize_expectations
from perilbook.operators.sessions import find_success_gaps
from perilbook.plans.feeds.cleaning import Feed, explode_features, with_features

# Polls run every 15 minutes, so a gap longer than this means that one was missed.
MAX_POLL_GAP = timedelta(minutes=20)

# The declared JSON type of each quake property.
QUAKE_PROPERTY_TYPES = {
    **dict.fromkeys(("time", "updated", "tsunami", "nst", "felt"), "integer"),
    **dict.fromkeys(("mag", "rms"), "number"),
    **dict.fromkeys(("place", "status", "net", "magType", "type"), "text"),
}

# The regex that a value of each declared type must match after ``_tag_values`` has tagged it.
_TYPE_TAG_PATTERNS = {"integer": r"^n-?\d+\z", "number": "^n", "text": "^s"}


def compute_expectation_metrics(feed: Feed, documents: DataFrame) -> DataFrame:
    """Count the features that passed, failed, or were dropped by any rule, per fetch date and rule."""
    dated = documents.withColumn("fetch_date", utc_date(col("fetched_at")))
    return summarize_expectations(
        feed.features(dated), feed.expectations, ["fetch_date"]
    )


def with_success(polls: DataFrame) -> DataFrame:
    """Add ``succeeded``: true if the poll returned a complete document with a features array, even empty."""
    succeeded = with_pushdown_barrier(succeeded=col("features").isNotNull())
    return with_features(polls).select(*polls.columns, succeeded)


def summarize_poll_outcomes(polls: DataFrame) -> DataFrame:
    """Count polls and features by ``source``, collector, date and outcome, with an example poll id."""
    payload = col("payload")
    is_whole = col("is_whole")
    outcome = (
        when(col("features").isNotNull(), "delivered")
        .when(is_whole, "no_features")
        .when(payload.rlike(r"^\s*\{"), "broken_document")
        .when(payload != "", "other_answer")
        .otherwise("no_answer")
    )
    fetch_date = utc_date(col("fetched_at"))
    return (
        with_features(polls)
        .groupBy(
            "source",
            "collector",
            fetch_date.alias("fetch_date"),
            outcome.alias("outcome"),
        )
        .agg(
            count("*").alias("polls"),
            total(array_size("features")).alias("features"),
            F.min("poll_id").alias("example_poll_id"),
        )
    )


def find_poll_gaps(polls: DataFrame, max_gap: timedelta = MAX_POLL_GAP) -> DataFrame:
    """Find outages per ``source`` and collector, and count the failed polls in each."""
    keys = ["source", "collector"]
    return find_success_gaps(
        with_success(polls), keys, "fetched_at", "succeeded", max_gap
    ).select(
        *keys,
        "gap_start",
        "gap_end",
        whole_seconds_between(col("gap_start"), col("gap_end")).alias("gap_seconds"),
        col("failures").alias("failed_polls"),
    )


def find_type_conflicts(
    polls: DataFrame, schema: Mapping[str, str] = QUAKE_PROPERTY_TYPES
) -> DataFrame:
    """Find property values whose JSON type differs from the declared type, preserving their raw text."""
    fields = ", ".join(f"`{name}`: string" for name in schema)
    # Tagging could accidentally repair malformed JSON, so validate the original payload first.
    valid_polls = polls.filter(is_whole_object(col("payload")))
    tagged = valid_polls.withColumn(
        "payload", _tag_values(col("payload"), list(schema))
    )
    documents = with_features(tagged, f"struct<properties: struct<{fields}>>").select(
        "poll_id", "features"
    )

    def mismatched_value(name: str) -> Column:
        value = col("feature.properties")[name]
        return when(~value.rlike(_TYPE_TAG_PATTERNS[schema[name]]), value).alias(name)

    checked = explode_features(documents).select(
        "poll_id", "pos", *map(mismatched_value, schema)
    )
    conflicts = checked.unpivot(
        ["poll_id", "pos"], list(schema), "field", "tagged"
    ).dropna()
    tag = left("tagged", lit(1))
    type_by_tag = {
        "s": "text",
        "n": "number",
        "t": "boolean",
        "f": "boolean",
        "[": "array",
        "{": "object",
    }
    raw_value = when(tag.isin("s", "n"), substr("tagged", lit(2)))
    return conflicts.select(
        "poll_id",
        "pos",
        "field",
        tag.alias("found_type"),
        raw_value.when(tag.isin("t", "f"), col("tagged")).alias("found_value"),
    ).replace(type_by_tag, subset="found_type")


def _tag_values(payload: Column, names: Sequence[str]) -> Column:
    """Tag the named JSON fields by type: prefix strings with ``s``; quote numbers and prefix them with ``n``.

    Parsing alone would hide type conflicts: the parser reformats numbers, and with a string schema it reads
    ``12`` and ``"12"`` identically. The regex cannot match inside a string, where quotes are escaped.
    """
    key_patterns = (
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in names
    )
    key_regex = rf'("(?:{"|".join(key_patterns)})"\s*:\s*)'
    strings_tagged = regexp_replace(payload, f'{key_regex}"', '$1"s')
    return regexp_replace(strings_tagged, rf"{key_regex}(-?\d[\d.eE+-]*)", '$1"n$2"')

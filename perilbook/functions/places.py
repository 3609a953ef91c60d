"""Parse and normalize the state and zone codes used by each source."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    concat,
    left,
    lit,
    lpad,
    regexp_extract,
    sort_array,
    transform,
    upper,
    when,
)

_TRAILING_STATE_CODE = r",\s*([A-Za-z]{2})\z"


def state_of_place(place: Column) -> Column:
    """The upper-cased code that ends ``5 km N of Town, TV``; empty text if there is none."""
    return upper(regexp_extract(place, _TRAILING_STATE_CODE, 1))


def state_of_zone(zone: Column) -> Column:
    """Extract the uppercased state or marine area prefix from a zone code such as ``TVC013``."""
    return upper(left(zone, lit(2)))


def zones_to_areas(zones: Column) -> Column:
    """Map an array of zone codes to its distinct state and marine area codes."""
    return array_distinct(transform(zones, state_of_zone))


def zone_code(state_abbr: Column, kind: Column, number: Column) -> Column:
    """Build a county (kind ``C``) or forecast zone (``Z``) code; null if the components are invalid."""
    code = concat(state_abbr, kind, lpad(number.cast("string"), 3, "0"))
    return when(kind.isin("C", "Z") & number.between(0, 999), code)


def distinct_zones(zones: Column) -> Column:
    """Uppercase, deduplicate and sort zone codes, dropping nulls and empty strings. Never returns null."""
    codes = transform(zones, lambda zone: coalesce(upper(zone), lit("")))
    return coalesce(sort_array(array_except(codes, array(lit("")))), array())

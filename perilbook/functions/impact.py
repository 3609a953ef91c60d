"""Hazard impact metrics: damage in dollars, severity score and severe alert levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    substring,
    when,
    zeroifnull,
)

# Dollar multiplier for each damage amount suffix.
DAMAGE_MULTIPLIERS = {"K": 1e3, "M": 1e6, "B": 1e9}

# Severity score weights.
POINTS_PER_DEATH = 100.0
POINTS_PER_INJURY = 10.0
DOLLARS_PER_POINT = 1e6

# Alert levels that count as severe, exactly as they appear in the feed.
SEVERE_LEVELS = ("Extreme", "Severe")

_LEADING_DECIMAL = r"^(\d+(\.\d+)?|\.\d+)"


def damage_dollars(text: Column) -> Column:
    """Parse a string such as ``1.50M`` into dollars: the leading number times the suffix multiplier.

    Returns 0 for unreported damage (null or empty), and null if the string does not start with a number.
    """
    amount = regexp_extract(text, _LEADING_DECIMAL, 1).try_cast("double")
    suffix = substring(text, -1, 1)
    multipliers = [
        when(suffix.isin(unit, unit.lower()), usd)
        for unit, usd in DAMAGE_MULTIPLIERS.items()
    ]
    return when(text != "", amount * coalesce(*multipliers, lit(1.0))).otherwise(0.0)


def severity_score(deaths: Column, injuries: Column, damage_usd: Column) -> Column:
    """Compute a weighted sum of deaths, injuries and damage for ranking storms. Nulls count as 0."""
    components = (
        deaths * POINTS_PER_DEATH,
        injuries * POINTS_PER_INJURY,
        damage_usd / DOLLARS_PER_POINT,
    )
    death_points, injury_points, damage_points = map(zeroifnull, components)
    return death_points + injury_points + damage_points


def round_score(score: Column) -> Column:
    """Round a severity score so that floating-point error does not break ties."""
    return F.round(score, 6)


def is_severe(severity: Column) -> Column:
    """Check whether an alert level exactly matches one of ``SEVERE_LEVELS``."""
    return severity.isin(*SEVERE_LEVELS)

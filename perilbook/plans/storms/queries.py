"""Named queries on storm events and their extracts."""

from pyspark.sql import DataFrame, SparkSession

from perilbook.config import load_rules
from perilbook.operators.rules import valid_rows
from perilbook.plans.storms import cleaning, editions, impact, plausibility, quality
from perilbook.plans.views import Views


def quarantine_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of quarantined storm lines and their percentage of all stored rows."""
    views = Views(spark, data_dir)
    events = valid_rows(views.storm_lines(), load_rules()).select("event_id").distinct()
    return quality.quarantine_rate(events, views.storm_quarantine())


def flags_by_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the storm lines flagged by each quality check."""
    return quality.flags_by_check(Views(spark, data_dir).storm_quarantine())


def storm_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failed checks of each quarantined line, as a drill-down for ``flags_by_check``."""
    return quality.list_failed_checks(Views(spark, data_dir).storm_quarantine())


def quarantine_rate_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rate of flagged lines between consecutive editions of each year's extract."""
    return quality.compute_flag_rate_by_edition(
        Views(spark, data_dir).storm_lines(), load_rules()
    )


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected lines the publisher has corrected and which remain unresolved."""
    return quality.classify_quarantine_resolution(
        Views(spark, data_dir).storm_lines(), load_rules()
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of up to 20 quarantined lines per check for manual review."""
    return quality.sample_for_review(Views(spark, data_dir).storm_quarantine())


def storm_rules_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate storm lines against the ``quality_rules`` table and return every failure."""
    views = Views(spark, data_dir)
    rules = quality.rules_from_table(views.table("quality_rules"))
    return quality.find_rule_failures(views.table("storm_rows"), rules)


def storm_rule_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``quality_rules``, reporting failure counts and any rules that cannot be applied."""
    views = Views(spark, data_dir)
    rules = quality.rules_from_table(views.table("quality_rules"))
    return quality.dry_run_rules(views.table("storm_rows"), rules)


def damage_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of damage strings and the dollar total parsed from each."""
    return quality.profile_damage_formats(Views(spark, data_dir).storm_events())


def storm_temporal_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events dropped during cleaning for unparseable, future or reversed timestamps."""
    views = Views(spark, data_dir)
    return cleaning.get_temporal_rejects(views.storm_events(), views.as_of)


def storm_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find storms possibly reported under multiple IDs, and the impact this would double-count."""
    return plausibility.find_duplicate_reports(Views(spark, data_dir).storms("cz_type"))


def storm_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find storms whose coordinates are invalid or more than 100 km from their reported zone."""
    views = Views(spark, data_dir)
    storms = views.storms("cz_type", "begin_lat", "begin_lon")
    return plausibility.find_misplaced_events(
        storms, views.table("zone_points"), views.states()
    )


def storm_history_with_century(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storm history with two-digit years 50 to 99 parsed as 1950 to 1999."""
    views = Views(spark, data_dir)
    return cleaning.build_history_with_century(views.storm_events(), views.as_of)


def storm_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column statistics per edition, for choosing rule thresholds and detecting drift."""
    return editions.profile_editions(Views(spark, data_dir).storm_lines())


def storm_extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each edition's state and event type distributions to detect faulty exports."""
    return editions.drift(Views(spark, data_dir).storm_lines())


def storm_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events added, removed or changed in each republished extract."""
    return editions.diff_editions(Views(spark, data_dir).storm_lines())


def storm_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of corrected events, with each version's validity period."""
    return editions.build_revision_history(
        Views(spark, data_dir).storm_lines(), load_rules()
    )


def storm_loss_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each year's reported losses change between publications."""
    views = Views(spark, data_dir)
    return editions.compute_loss_development(
        views.storm_lines(), load_rules(), views.as_of
    )


def storm_impact_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate casualties and damage by year and storm type."""
    return impact.aggregate_impact_by_type(Views(spark, data_dir).storms())


def storm_episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate storm events by episode (weather system)."""
    return impact.summarize_episodes(Views(spark, data_dir).storms("episode_id"))


def top_storms_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most severe storm events per state and year."""
    views = Views(spark, data_dir)
    return impact.get_most_severe_by_state_and_year(views.storms(), views.states())


def storm_loss_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss exceedance curve and the share of losses caused by the worst events."""
    return impact.compute_loss_exceedance(Views(spark, data_dir).storms())


def approx_damage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile loss per storm type."""
    return impact.estimate_loss_quantiles(Views(spark, data_dir).storms())


def storm_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outbreaks: clusters of three or more reports linked by gaps of at most one hour and 50 km."""
    return impact.find_outbreaks(
        Views(spark, data_dir).storms("begin_lat", "begin_lon")
    )

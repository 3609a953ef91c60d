"""Data quality and quarantine reports for the storm extracts."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    lag,
    lit,
    regexp_replace,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from perilbook.config import load_dataset
from perilbook.functions.columns import any_of, to_comma_separated, true_condition_names
from perilbook.functions.impact import damage_dollars
from perilbook.operators.keyed import materialize_lookup, union_by_name, top_per_key
from perilbook.operators.ordered import as_of_join
from perilbook.operators.rules import ERROR, WARN, Rule, fails_any, explode_flags
from perilbook.plans.storms.cleaning import EDITION_KEYS, LINE_ORDER
from perilbook.sources.scratch import materialize

log = logging.getLogger(__name__)

# Larger rule sets are split across scans to keep the generated expressions small enough to compile.
RULES_PER_SCAN = 200


def list_quarantined_lines(quarantine: DataFrame) -> DataFrame:
    """Return each quarantined line with the names of its errors and warnings."""
    return quarantine.select(
        "line_id",
        "source_file",
        "event_id",
        to_comma_separated(col("_errors.name")).alias("errors"),
        to_comma_separated(col("_warnings.name")).alias("warnings"),
    )


def list_failed_checks(quarantine: DataFrame) -> DataFrame:
    """Return one row per quarantined line and failed check."""
    flags = explode_flags(quarantine)
    return flags.select(
        "line_id", "source_file", "event_id", "check_name", "criticality"
    )


def quarantine_rate(events: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return one row with the event count, quarantine count and quarantined percentage of their total."""
    is_quarantined = col("held")
    combined = union_by_name(
        [
            events.select(lit(False).alias("held")),
            quarantine.select(lit(True).alias("held")),
        ]
    )
    return combined.agg(
        count_if(~is_quarantined).alias("bronze_count"),
        count_if(is_quarantined).alias("quarantine_count"),
        try_divide(count_if(is_quarantined) * 100.0, count("*")).alias(
            "quarantine_rate_pct"
        ),
    )


def flags_by_check(quarantine: DataFrame) -> DataFrame:
    """Count the lines flagged by each check."""
    dataset = load_dataset("quality_flags")
    return dataset.by(explode_flags(quarantine), dataset.dimensions)


def compute_flag_rate_by_edition(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute the percentage of flagged lines for each edition and the previous edition of the same year."""
    has_error, has_warning = (
        fails_any(rules, lines.schema, level) for level in (ERROR, WARN)
    )
    editions = lines.groupBy(*EDITION_KEYS).agg(
        count("*").alias("lines"),
        count_if(has_error).alias("error_lines"),
        count_if(has_warning & ~has_error).alias("warning_lines"),
    )
    flagged_pct = (col("error_lines") + col("warning_lines")) * 100.0 / col("lines")
    previous_pct = lag(flagged_pct).over(
        Window.partitionBy("file_year").orderBy("file_created")
    )
    return editions.withColumns(
        {"flagged_pct": flagged_pct, "previous_flagged_pct": previous_pct}
    )


def classify_quarantine_resolution(
    lines: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Classify each rejected line by whether its event was corrected, is stale, never loaded or has no ID."""
    validated = lines.select(
        "event_id",
        struct(*LINE_ORDER).alias("line"),
        fails_any(rules, lines.schema, ERROR).alias("rejected"),
    )
    rejected = col("rejected")
    affected_events = (
        validated.groupBy(col("event_id").alias("troubled_id"))
        .agg(
            bool_or(rejected).alias("any_rejected"), bool_or(~rejected).alias("loaded")
        )
        .filter("any_rejected")
    )
    affected_lines = materialize(
        validated.join(
            materialize_lookup(affected_events), expr("event_id <=> troubled_id")
        )
    )

    def line_bucket(line: Column) -> Column:
        return struct(line["file_created"], shiftright(line["line_id"], 18))

    corrections = affected_lines.filter(~rejected).select(
        "event_id", "line", col("line").alias("correction")
    )
    errors = affected_lines.filter(rejected).select("event_id", "line", "loaded")
    joined = as_of_join(
        errors, corrections, ["event_id"], "line", line_bucket, forward=True
    )
    outcome = (
        when(col("event_id").isNull(), "no_id")
        .when(col("correction").isNotNull(), "corrected")
        .when(col("loaded"), "stale")
        .otherwise("missing")
    )
    return joined.select(
        "line.line_id",
        "event_id",
        outcome.alias("outcome"),
        col("correction.line_id").alias("corrected_line_id"),
        datediff("correction.file_created", "line.file_created").alias("days_open"),
    )


def sample_for_review(
    quarantine: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` lines per failed check, ordering by a hash so the sample is deterministic."""
    flags = explode_flags(quarantine)
    sample_hash = xxhash64(lit(seed), "check_name", "line_id")
    sampled_flags = top_per_key(
        flags, ["check_name"], [sample_hash, "line_id"], size, "draw"
    )
    flag_counts = flags.groupBy("check_name").agg(count("*").alias("flagged_lines"))
    sample = sampled_flags.join(flag_counts, "check_name")
    return sample.select("check_name", "draw", "flagged_lines", "line_id", "event_id")


def profile_damage_formats(events: DataFrame) -> DataFrame:
    """Group damage strings by format, such as ``9.9K``, and total the parsed dollar amounts."""
    columns = [col(f"damage_{field}").alias(field) for field in ("property", "crops")]
    value_counts = (
        events.select(*columns)
        .unpivot([], None, "field", "text")
        .groupBy("field", "text")
        .count()
    )
    format_pattern = coalesce(regexp_replace("text", "[0-9]+", "9"), lit(""))
    return value_counts.groupBy("field", format_pattern.alias("shape")).agg(
        F.sum("count").alias("events"),
        F.sum(damage_dollars(col("text")) * col("count")).alias("total_usd"),
        F.min("text").alias("example"),
    )


def rules_from_table(table: DataFrame) -> list[Rule]:
    """Load rules from a table. It is small, hand-written configuration, so collecting it is safe."""
    return [
        Rule(
            name=row.rule_name,
            criticality=row.criticality,
            check=row.check_function,
            column=row.column_name,
            min_limit=row.min_limit,
            max_limit=row.max_limit,
            allowed=row.allowed,
            where=(
                None
                if row.only_event_type is None
                else col("event_type") == row.only_event_type
            ),
        )
        for row in table.collect()
    ]


def find_rule_failures(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per line and failed rule. Rules that cannot be applied are logged and skipped."""
    return union_by_name(
        _find_batch_failures(lines, batch) for batch in _batch_rules(rules)
    )


def dry_run_rules(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Report whether each rule can be applied and how many lines it would test and flag."""
    return union_by_name(_dry_run_batch(lines, batch) for batch in _batch_rules(rules))


def _batch_rules(rules: Sequence[Rule]) -> list[Sequence[Rule]]:
    return [
        rules[start : start + RULES_PER_SCAN]
        for start in range(0, len(rules) or 1, RULES_PER_SCAN)
    ]


def _find_batch_failures(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    schema, failure_conditions = lines.schema, {}
    for rule in rules:
        if skip_reason := rule.obstacle(schema):
            log.warning("rule %s was not applied: %s", rule.name, skip_reason)
        else:
            failure_conditions[rule.name] = rule.fails(schema)
    rule_name = col("rule_name")
    levels = [when(rule_name == rule.name, rule.criticality) for rule in rules]
    criticality = coalesce(*levels, lit(None).cast("string"))
    return (
        lines.filter(any_of(failure_conditions.values()))
        .withColumn("rule_name", explode(true_condition_names(failure_conditions)))
        .select("line_id", rule_name, criticality.alias("criticality"), "event_id")
    )


def _dry_run_batch(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    schema = lines.schema

    def summarize_rule(rule: Rule) -> Column:
        skip_reason = rule.obstacle(schema)
        tested, failed = (
            (lit(False),) * 2 if skip_reason else (rule.applies(), rule.fails(schema))
        )
        labels = map(lit, (rule.name, rule.criticality, skip_reason or "applied"))
        return struct(*labels, count_if(tested), count_if(failed))

    summaries = array(*map(summarize_rule, rules)).cast("""array<struct<
            rule_name: string, criticality: string, status: string, tested: bigint, failed: bigint
        >>""")
    failed_pct = try_divide(col("failed") * 100.0, "tested")
    return (
        lines.agg(summaries.alias("rules"))
        .select(inline("rules"))
        .withColumn("failed_pct", failed_pct)
    )

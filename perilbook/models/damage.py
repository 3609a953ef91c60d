"""Predict the probability and amount of property damage from a storm event's first report.

Both models are ridge regressions on event type, state, month, magnitude and duration. They are
trained only on years up to ``last_training_year``, so later years form a holdout set.
"""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    nvl2,
    stddev,
    trim,
    when,
    zeroifnull,
)

from perilbook.functions.times import whole_seconds_between
from perilbook.operators.keyed import materialize_lookup
from perilbook.sources.scratch import cached, materialize

LAST_TRAINING_YEAR = 2022

# Number of hash buckets for categorical features, regardless of cardinality. Each category is hashed
# twice, so a single collision does not make two categories indistinguishable.
HASHED_FEATURES = 1024

# L2 penalty that shrinks rare categories' coefficients to zero, weighted like about this many average events.
SHRINKAGE = 1.0

_SIZE_FEATURES = ("strength", "duration")


def predict_damage_risk(
    storms: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return each holdout event's ``damaged`` label (null if unknown) and predicted ``probability``."""
    events = _with_features(storms, last_training_year).withColumn(
        "damaged", col("reported_usd") > 0
    )
    labeled_df = events.filter("is_past AND damaged IS NOT NULL")
    test_df = events.filter("NOT is_past")
    with cached(
        labeled_df.selectExpr("features", "double(damaged) AS label")
    ) as train_df:
        train_count, positive_rate = train_df.agg(count("*"), avg("label")).first()
        if positive_rate in (None, 0, 1):
            test_df = test_df.withColumn(
                "probability", lit(0.5 if positive_rate is None else positive_rate)
            )
        else:
            logistic = GeneralizedLinearRegression(
                family="binomial",
                regParam=SHRINKAGE / train_count,
                tol=0.01,
                predictionCol="probability",
            )
            test_df = logistic.fit(train_df).transform(test_df)
    return test_df.select("event_id", "damaged", "probability")


def estimate_damage(
    storms: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Estimate the loss, conditional on damage, for ``missing`` values and holdout ``test`` events."""
    events = _with_features(storms, last_training_year)
    reported_usd = col("reported_usd")
    train_df = events.filter("is_past AND reported_usd > 0").withColumn(
        "label", log(reported_usd)
    )
    role = when(reported_usd.isNull(), "missing").when(
        ~col("is_past") & (reported_usd > 0), "test"
    )
    scoring_df = events.withColumn("role", role).filter("role IS NOT NULL")

    train_count, min_label, max_label = train_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        log_damage = lit(min_label or 0.0)
    else:
        ridge = LinearRegression(
            regParam=SHRINKAGE / train_count, standardization=False, solver="normal"
        )
        scoring_df = ridge.fit(train_df).transform(scoring_df)
        log_damage = _clip(col("prediction"), min_label, max_label)
    return scoring_df.select(
        "event_id", "role", reported_usd, exp(log_damage).alias("estimated_usd")
    )


def _with_features(storms: DataFrame, last_training_year: int) -> DataFrame:
    """Build ``features``, ``reported_usd`` (if parseable) and the training-period flag ``is_past``."""
    magnitude = col("magnitude")
    duration_minutes = whole_seconds_between(col("begin_time"), col("end_time")) / 60
    events = materialize(
        storms.select(
            "event_id",
            (col("event_year") <= last_training_year).alias("is_past"),
            nvl2("damage_property_raw", "damage_property_usd", lit(None)).alias(
                "reported_usd"
            ),
            F.upper(trim("event_type")).alias("kind"),
            F.upper(trim("state_name")).alias("state"),
            "event_month",
            # Values at or beyond the bounds of the magnitude rule are sentinels, not measurements.
            when((magnitude > 0) & (magnitude < 500), log(magnitude)).alias("strength"),
            log1p(duration_minutes).alias("duration"),
        )
    )
    # Units and typical durations vary by event type, so standardize with per-type training statistics.
    type_stats = (
        events.filter("is_past")
        .groupBy("kind")
        .agg(
            *(avg(feature).alias(f"usual_{feature}") for feature in _SIZE_FEATURES),
            *(
                stddev(feature).alias(f"spread_of_{feature}")
                for feature in _SIZE_FEATURES
            ),
        )
    )

    def standardize(feature: str) -> Column:
        z_score = (col(feature) - col(f"usual_{feature}")) / (
            col(f"spread_of_{feature}") + 1e-3
        )
        return _clip(zeroifnull(z_score), -4.0, 4.0)

    scaled_df = events.join(materialize_lookup(type_stats), "kind", "left").withColumns(
        {c: standardize(c) for c in _SIZE_FEATURES}
    )
    categorical_cols = ("kind", "state", "event_month")
    tokens = [
        concat_ws("=", lit(f"{name} {i}"), name)
        for name in categorical_cols
        for i in (1, 2)
    ]
    tokenized_df = scaled_df.withColumn("categories", array(*tokens))
    assembler = VectorAssembler(
        inputCols=["indicators", *_SIZE_FEATURES], outputCol="features"
    )
    hasher = HashingTF(
        numFeatures=HASHED_FEATURES, inputCol="categories", outputCol="indicators"
    )
    return assembler.transform(hasher.transform(tokenized_df))


def _clip(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))

"""Classify storm event types from narrative text."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, regexp_extract_all, when

from perilbook.models.damage import LAST_TRAINING_YEAR
from perilbook.operators.keyed import union_by_name
from perilbook.sources.scratch import materialize

# Feature hashing keeps the model size fixed regardless of vocabulary size.
HASHED_WORDS = 2**14


def predict_event_types(
    events: DataFrame, lines: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return a ``predicted_type`` for lines with a ``missing`` type and for holdout ``test`` events.

    The prediction is null if there are no narratives to train on.
    """
    is_test = col("file_year") > last_training_year
    labeled_df = materialize(
        _select_narratives(events, when(is_test, "test").otherwise("train"))
    )
    unlabeled_df = _select_narratives(
        lines.filter("event_type IS NULL"), lit("missing")
    )
    train_df = labeled_df.filter("role = 'train'")
    scoring_df = union_by_name([labeled_df.filter("role = 'test'"), unlabeled_df])

    indexer = StringIndexer(inputCol="event_type", outputCol="label").fit(train_df)
    if len(indexer.labels) < 2:
        constant_label = lit(next(iter(indexer.labels), None)).cast("string")
        predictions = scoring_df.withColumn("predicted_type", constant_label)
    else:
        model = NaiveBayes(modelType="complement").fit(
            indexer.transform(_with_word_features(train_df))
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
        )
        predictions = label_decoder.transform(
            model.transform(_with_word_features(scoring_df))
        )
    return predictions.select("line_id", "role", "event_type", "predicted_type")


def _select_narratives(lines: DataFrame, role: Column) -> DataFrame:
    narratives = lines.filter("event_narrative IS NOT NULL")
    return narratives.select(
        "line_id", role.alias("role"), "event_type", "event_narrative"
    )


def _with_word_features(df: DataFrame) -> DataFrame:
    """Add ``features``, a hashed binary bag-of-words vector of the narrative."""
    words = regexp_extract_all(lower("event_narrative"), lit(r"\p{L}+"), 0)
    hasher = HashingTF(
        numFeatures=HASHED_WORDS, binary=True, inputCol="words", outputCol="features"
    )
    return hasher.transform(df.withColumn("words", words))

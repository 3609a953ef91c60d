"""Quality filtering with weak supervision: rules vote or abstain, and a label model combines the votes.

Unlike a filter that requires every rule to pass, no single rule rejects a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct, try_divide, when

from perilbook.llm.label_model import ABSTAIN, GOOD, JUNK, fit_label_model
from perilbook.llm.quality_signals import with_quality_signals
from perilbook.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class RatioRule:
    """A labeling function based on the ratio of two signals.

    Votes junk outside the ``tolerable`` range and good inside the ``typical`` range. Abstains otherwise,
    or when the denominator is zero. Both ranges are inclusive.
    """

    part: str
    whole: str
    tolerable: tuple[float, float]
    typical: tuple[float, float] | None = None

    def vote(self) -> Column:
        """Return an expression that evaluates to ``JUNK``, ``ABSTAIN`` or ``GOOD``."""
        ratio = try_divide(self.part, self.whole)
        is_typical = ratio.between(*self.typical) if self.typical else lit(False)
        return (
            when(~ratio.between(*self.tolerable), JUNK)
            .when(is_typical, GOOD)
            .otherwise(ABSTAIN)
        )


PROSE_RULES = (
    RatioRule("n_symbols", "word_chars", tolerable=(0, 0.04), typical=(0, 0.01)),
    RatioRule("n_non_letters", "word_chars", tolerable=(0, 0.2), typical=(0, 0.08)),
    RatioRule("n_irregular_words", "n_words", tolerable=(0, 0.25), typical=(0, 0.1)),
    RatioRule("n_letterless_words", "n_words", tolerable=(0, 0.2)),
    RatioRule("word_chars", "n_words", tolerable=(3, 10), typical=(4, 6.5)),
    RatioRule("n_capitals", "word_chars", tolerable=(0, 0.3)),
    RatioRule("n_punctuation_runs", "n_words", tolerable=(0, 0.1)),
    RatioRule(
        "n_sentence_ends", "n_words", tolerable=(0.005, 0.4), typical=(0.02, 0.2)
    ),
    RatioRule("n_dup_lines", "n_lines", tolerable=(0, 0.3)),
    RatioRule("n_repeat_words", "n_words", tolerable=(0, 0.35), typical=(0, 0.1)),
)


def with_quality_verdicts(
    signals: DataFrame,
    rules: Sequence[RatioRule] = PROSE_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Classify the output of ``with_quality_signals``, adding or replacing these columns.

    - ``votes`` (one per rule) and ``quality_probability``, from a label model fitted to the votes of all rows
    - ``base_failed``: fewer than 50 words, or over half of them in repeated trigrams. Null and empty texts fail.
    - ``kept``: not ``base_failed``, and a probability of at least ``min_probability``

    Ids are ignored; duplicate rows each contribute to the fit and get the same result. Empty input
    produces empty output. The rows are checkpointed, so drop any unneeded wide columns first.
    """
    with_votes = materialize(signals).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    probability = fit_label_model(
        with_votes, col("votes"), len(rules)
    ).probability_good(col("votes"))
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    passed = ~base_failed & (probability >= min_probability)
    return with_votes.withColumns(
        {"quality_probability": probability, "base_failed": base_failed, "kept": passed}
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[RatioRule] = PROSE_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``with_quality_verdicts`` marks as ``kept``, unchanged and without a shuffle."""
    signals = with_quality_signals(docs.select("text", struct("*").alias("row"))).drop(
        "text"
    )
    return (
        with_quality_verdicts(signals, rules, min_probability)
        .filter("kept")
        .select("row.*")
    )

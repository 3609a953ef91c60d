"""Weak supervision label model that estimates rule accuracies from the agreement between rules alone.

Each document has a latent class, good or junk. Conditional on that class, each rule votes junk, abstains or
votes good with its own probabilities, estimated by expectation-maximisation (Dawid and Skene, 1979). Spark
counts the documents per vote pattern, and those counts are sufficient statistics for the fit.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

JUNK, ABSTAIN, GOOD = -1, 0, 1

# Prior probabilities of a rule's three possible votes, given junk and given good text.
# The prior keeps the classes identifiable, even in a corpus that contains only one of them.
_PRIOR_VOTE_PROBS = np.array([[0.45, 0.4, 0.15], [0.05, 0.4, 0.55]])
_PRIOR_DOCUMENT_COUNT = 10
_PRIOR_FRACTION = 0.02

# Thirteen rules produce at most 1.6 million vote patterns, regardless of corpus size.
MAX_RULES = 13


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``shares[c]`` is the prior of class ``c`` (0 for junk, 1 for good), and ``chances[r, c, vote + 1]`` is the
    probability that rule ``r`` casts ``vote`` given that class.
    """

    shares: np.ndarray
    chances: np.ndarray

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        joint = self.chances * self.shares[:, None]
        correct = joint[:, 0, JUNK + 1] + joint[:, 1, GOOD + 1]
        return correct / (correct + joint[:, 1, JUNK + 1] + joint[:, 0, GOOD + 1])

    def probability_good(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior, weights = self.log_odds()
        logit = (
            sum(lit(row.tolist())[votes[rule] + 1] for rule, row in enumerate(weights))
            + prior
        )
        return 1 / (1 + exp(-logit))

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of the good class and the log-likelihood ratio for each rule and vote."""
        return float(np.log(self.shares[1] / self.shares[0])), np.log(
            self.chances[:, 1] / self.chances[:, 0]
        )


def fit_label_model(df: DataFrame, votes: Column, n_rules: int) -> LabelModel:
    """Fit the model to the vote arrays of all rows. An empty DataFrame returns the prior."""
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"a label model takes 1 to {MAX_RULES} rules")
    pattern_counts = sorted(df.groupBy(votes).count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts], np.int64).reshape(
        -1, n_rules
    )
    return estimate(patterns, np.array([count for _, count in pattern_counts], float))


def estimate(
    patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9
) -> LabelModel:
    """Run expectation-maximisation until the mean absolute change in the posteriors is within ``tolerance``."""
    rules = np.arange(patterns.shape[1])
    pseudocount = _PRIOR_DOCUMENT_COUNT + _PRIOR_FRACTION * counts.sum()
    # Initialize with hard labels: a document is good if no rule votes junk.
    prob_good = np.all(patterns != JUNK, axis=1).astype(float)
    delta = np.inf
    while delta > tolerance * counts.sum():
        expected_counts = np.array([counts * (1 - prob_good), counts * prob_good])
        vote_counts = [
            [
                np.bincount(patterns[:, rule] + 1, weights, 3)
                for weights in expected_counts
            ]
            for rule in rules
        ]
        class_totals = expected_counts.sum(axis=1)
        vote_probs = (vote_counts + pseudocount * _PRIOR_VOTE_PROBS) / (
            class_totals[:, None] + pseudocount
        )
        model = LabelModel((class_totals + 1) / (class_totals.sum() + 2), vote_probs)

        prior, weights = model.log_odds()
        prev_prob_good = prob_good
        prob_good = 1 / (1 + np.exp(-prior - weights[rules, patterns + 1].sum(axis=1)))
        delta = counts @ np.abs(prob_good - prev_prob_good)
    return model

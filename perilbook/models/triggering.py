"""Fitting and forecasting for the epidemic-type aftershock sequence (ETAS) model (Ogata 1988).

Quakes occur at a local background rate, and each raises the nearby rate for one day by an amount
that grows exponentially with its magnitude. The decay over that day is a step function. This module
operates on a few hundred aggregates, which ``aftershocks`` computes from the catalog.
"""

from dataclasses import dataclass
from datetime import timedelta

import numpy as np

# Time is discretized into slots. A forecast covers the rest of the quake's slot plus one day.
SLOT_DURATION = timedelta(minutes=5)

# Bin edges of the decay steps, in slots. Each step covers delays in (lower, upper]. The first step is
# the quake's own slot.
DELAY_EDGES = np.array([-1, 0, 1, 3, 6, 12, 24, 48, 96, 288])
STEP_WIDTHS = np.diff(DELAY_EDGES)
STEPS = len(STEP_WIDTHS)
HORIZON = int(DELAY_EDGES[-1])

# Midpoints of the magnitude classes, each 0.5 units wide.
MAGNITUDES = np.arange(-1.75, 10.5, 0.5)

# A *cause* is either an earlier quake, indexed by ``class * STEPS + step``, or the background.
BACKGROUND_INDEX = len(MAGNITUDES) * STEPS

_EXPONENT_GRID = np.linspace(0, 2.5, 251)


@dataclass(frozen=True)
class TriggerModel:
    """ETAS parameters: a magnitude m quake triggers ``exp(exponent * m) * decay[step]`` quakes per slot."""

    exponent: float
    decay: np.ndarray
    background_share: float
    class_shares: np.ndarray

    @classmethod
    def first_guess(cls, class_shares: np.ndarray) -> "TriggerModel":
        """Return an initial model with Omori's law decay and a 50% background share."""
        return cls(0.5, 0.02 / np.maximum(DELAY_EDGES[1:], 1), 0.5, class_shares)

    def refitted(
        self, cause_counts: np.ndarray, exposure: np.ndarray
    ) -> "TriggerModel":
        """Return the maximum-likelihood model given the number of quakes attributed to each cause.

        ``exposure`` counts the observed slots after all quakes, by class and step. The decay has a
        closed form for a fixed exponent, so the exponent is found by grid search.
        """
        triggered = cause_counts[:BACKGROUND_INDEX].reshape(exposure.shape)
        per_class = triggered.sum(axis=1)
        per_step = triggered.sum(axis=0)
        decays = per_step / (
            np.exp(np.outer(_EXPONENT_GRID, MAGNITUDES)) @ exposure + 1e-9
        )
        best_idx = np.argmax(
            _EXPONENT_GRID * (MAGNITUDES @ per_class)
            + np.log(decays + 1e-300) @ per_step
        )
        background_share = (
            float(cause_counts[BACKGROUND_INDEX] / cause_counts.sum())
            if cause_counts.any()
            else 1.0
        )
        return TriggerModel(
            float(_EXPONENT_GRID[best_idx]),
            decays[best_idx],
            background_share,
            self.class_shares,
        )

    def productivity(self) -> np.ndarray:
        """Return the aftershock productivity factor of each magnitude class."""
        return np.exp(self.exponent * MAGNITUDES)

    def branching_ratio(self) -> float:
        """Return the mean number of direct aftershocks per quake."""
        return float(
            (self.class_shares @ self.productivity()) * self.remaining(0).sum()
        )

    def rates(self) -> np.ndarray:
        """Return the rate contributed by one unit of each cause."""
        return np.append(
            np.outer(self.productivity(), self.decay), self.background_share
        )

    def remaining(self, age: int) -> np.ndarray:
        """Return the decay over the current and future slots for a quake that is ``age`` slots old."""
        return np.pad(np.repeat(self.decay, STEP_WIDTHS)[age:], (0, age))

    def with_offspring(self, direct_counts: np.ndarray) -> np.ndarray:
        """Return expected quakes per step, adding all later generations to the per-slot direct counts."""
        offspring = self.remaining(0) * (self.class_shares @ self.productivity())
        counts = direct_counts.astype(float)
        for slot in range(HORIZON + 1):
            # Slots are short enough to assume only one extra generation within a slot.
            counts[slot] *= 1 + offspring[0]
            counts[slot + 1 :] += counts[slot] * offspring[1 : HORIZON - slot + 1]
        return np.add.reduceat(counts, DELAY_EDGES[:-1] + 1)

    def outlook(self) -> np.ndarray:
        """Return the expected future quakes per unit of each cause, indexed by cause and step."""
        ages = (DELAY_EDGES[:-1] + DELAY_EDGES[1:] + 1) // 2
        counts_by_age = np.array(
            [self.with_offspring(self.remaining(age)) for age in ages]
        )
        background = self.with_offspring(
            np.append(0.5, np.ones(HORIZON)) * self.background_share
        )
        return np.vstack(
            [np.kron(self.productivity()[:, None], counts_by_age), background]
        )

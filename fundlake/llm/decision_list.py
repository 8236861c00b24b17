"""Learn an ordered list of threshold rules by sequential covering.

Implements incremental reduced-error pruning (IREP) with the metrics from Cohen, "Fast Effective Rule Induction"
(ICML 1995). Each rule is grown on two thirds of the rows until it covers no good rows, then pruned
on the held-out third. The rows it covers are removed before the next rule is learned.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]

# Accept a rule only if, on the pruning set, its bad rows outnumber its good rows by this many standard deviations.
_SIGNIFICANCE = 2.0


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray:
        return (features[self.feature] > self.threshold) == self.above

    def sql(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects a row. `bad` and `good` count the training rows it matched first."""

    conditions: tuple[Condition, ...]
    bad: int
    good: int

    def sql(self) -> str:
        return " AND ".join(condition.sql() for condition in self.conditions)


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules where the first match rejects a row. Unmatched rows are kept if `keeps_rest` is true."""

    rules: tuple[Rule, ...]
    keeps_rest: bool

    def sql(self) -> str:
        """Return the keep predicate as a single Spark SQL expression that can be inspected, edited or reused."""
        return self._case(["false"] * len(self.rules), str(self.keeps_rest).lower())

    def keeps(self) -> Column:
        return F.expr(self.sql())

    def reason(self) -> Column:
        """Return the SQL text of the first matching rule, or null if no rule matches."""
        return F.expr(
            self._case([f"'{rule.sql()}'" for rule in self.rules], "string(NULL)")
        )

    def _case(self, outcomes: list[str], otherwise: str) -> str:
        branches = "".join(
            f"\n  WHEN {rule.sql()} THEN {outcome}"
            for rule, outcome in zip(self.rules, outcomes)
        )
        return f"CASE{branches}\n  ELSE {otherwise}\nEND" if branches else otherwise


def learn_decision_list(features: Features, is_good: np.ndarray) -> DecisionList:
    """Fit rules to randomly ordered rows. Ties favour the earlier feature, the shorter rule, and keeping rows."""
    rules = []
    remaining = np.ones(len(is_good), bool)
    in_prune_set = np.arange(len(is_good)) % 3 == 2
    while unpruned := _grow_rule(features, is_good, remaining & ~in_prune_set):
        conditions = _prune_rule(unpruned, features, is_good, remaining & in_prune_set)
        covered = remaining & np.all(
            [condition.holds(features) for condition in conditions], axis=0
        )
        n_bad, n_good = _tally(is_good, covered & in_prune_set)
        if n_bad - n_good <= _SIGNIFICANCE * math.sqrt(n_bad + n_good):
            break
        rules.append(Rule(conditions, *_tally(is_good, covered)))
        remaining &= ~covered
    n_bad_remaining, n_good_remaining = _tally(is_good, remaining)
    return DecisionList(tuple(rules), n_good_remaining >= n_bad_remaining)


def _grow_rule(
    features: Features, is_good: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    conditions = []
    while all(_tally(is_good, covered)):
        splits = (
            _find_best_split(name, values[covered], ~is_good[covered])
            for name, values in features.items()
        )
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_split(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition | None]:
    """Find the threshold on one feature that maximises FOIL information gain, and return (gain, condition)."""
    levels, level_indices = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return 0.0, None
    rows_below, bad_below = (
        np.cumsum(np.bincount(level_indices, weights))[:-1]
        for weights in (None, is_bad)
    )
    n_rows = np.stack([rows_below, len(is_bad) - rows_below])
    n_bad = np.stack([bad_below, is_bad.sum() - bad_below])
    gains = n_bad * np.log2(
        np.maximum(n_bad, 1) * len(is_bad) / (n_rows * is_bad.sum())
    )
    above, idx = np.unravel_index(gains.argmax(), gains.shape)
    return float(gains[above, idx]), Condition(
        feature, bool(above), _choose_round_threshold(*levels[idx : idx + 2].tolist())
    )


def _choose_round_threshold(low: float, high: float) -> float:
    """Choose a threshold with few significant digits from the middle half of the interval from `low` to `high`."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    is_good: np.ndarray,
    covered: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the prefix that scores best on the pruning set, dropping conditions made redundant by later ones."""
    scores = []
    for condition in conditions:
        covered = covered & condition.holds(features)
        n_bad, n_good = _tally(is_good, covered)
        scores.append((n_bad - n_good) / (n_bad + n_good + 2))
    best_prefix = conditions[: int(np.argmax(scores)) + 1]
    return tuple(
        {
            (condition.feature, condition.above): condition for condition in best_prefix
        }.values()
    )


def _tally(is_good: np.ndarray, covered: np.ndarray) -> tuple[int, int]:
    """Return the (bad, good) counts of the covered rows."""
    return int((covered & ~is_good).sum()), int((covered & is_good).sum())

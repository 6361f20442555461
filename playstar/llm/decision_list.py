"""Ordered threshold rules, learned by sequential covering and run as one Spark CASE expression.

Each rule is grown by information gain on two thirds of the uncovered examples and pruned on the
other third. See Cohen, "Fast Effective Rule Induction", ICML 1995.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Statistics = Mapping[str, np.ndarray]

_COMPARISONS = {"<=": operator.le, ">": operator.gt}


@dataclass(frozen=True)
class Condition:
    """A comparison of one statistic with a threshold."""

    statistic: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def fires[Values: (np.ndarray, Column)](
        self, get_values: Callable[[str], Values]
    ) -> Values:
        """Evaluate the rule on the NumPy arrays or Spark columns returned by ``get_values``."""
        predicates = (
            _COMPARISONS[condition.comparison](
                get_values(condition.statistic), condition.threshold
            )
            for condition in self.conditions
        )
        return reduce(operator.and_, predicates)


@dataclass(frozen=True)
class DecisionList:
    """A list of rules in evaluation order."""

    rules: tuple[Rule, ...]

    def first_match(self, get_values: Callable[[str], Column] = col) -> Column:
        """Return a column with the text of the first matching rule, or null if none matches."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(rule.fires(get_values), str(rule))
        return case_expr


def learn_decision_list(
    statistics: Statistics,
    is_target: np.ndarray,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that identify the target class. Examples should be in random order.

    Learning stops when the next rule covers fewer than ``min_support`` targets, or its precision
    is below ``min_precision`` on either all remaining examples or the holdout set.
    """
    rules: list[Rule] = []
    while len(rules) < max_rules:
        is_holdout = _stratified_holdout_mask(is_target)
        conditions = _grow_rule(
            _subset(statistics, ~is_holdout), is_target[~is_holdout], max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _subset(statistics, is_holdout), is_target[is_holdout]
        )
        is_covered = rule.fires(statistics.get)
        covered_labels, holdout_labels = (
            is_target[is_covered],
            is_target[is_covered & is_holdout],
        )
        is_precise = all(
            labels.sum() >= min_precision * len(labels)
            for labels in (covered_labels, holdout_labels)
        )
        if covered_labels.sum() < min_support or not is_precise:
            break
        rules.append(rule)
        statistics = _subset(statistics, ~is_covered)
        is_target = is_target[~is_covered]
    return DecisionList(tuple(rules))


def _grow_rule(
    statistics: Statistics, is_target: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and is_target.any() and not is_target.all():
        splits = [
            _best_split(name, comparison, values, is_target)
            for name, values in statistics.items()
            for comparison in _COMPARISONS
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        is_covered = Rule((condition,)).fires(statistics.get)
        statistics, is_target = _subset(statistics, is_covered), is_target[is_covered]
    return conditions


def _best_split(
    name: str, comparison: str, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the best split's information gain, normalized margin (a tiebreaker) and condition."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, None
    n_covered = np.cumsum(np.bincount(value_indices))[:-1]
    n_targets = np.cumsum(np.bincount(value_indices, is_target))[:-1]
    if comparison == ">":
        n_covered = len(values) - n_covered
        n_targets = is_target.sum() - n_targets
    gains = n_targets * np.log2(np.maximum(n_targets, 1) / n_covered / is_target.mean())
    best = gains.argmax()
    low = unique_values[best]
    high = unique_values[best + 1]
    condition = Condition(name, comparison, _rounded_midpoint(low, high))
    return gains[best], (high - low) / values.std(), condition


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to as few significant digits as keep it near the middle of the range."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4),
        float(low),
    )


def _prune_rule(
    conditions: list[Condition], statistics: Statistics, is_target: np.ndarray
) -> Rule:
    """Keep the shortest best-scoring prefix of conditions, or all if the holdout has no targets."""
    if not is_target.any():
        return Rule(tuple(conditions))

    def score_rule(rule: Rule) -> int:
        covered_labels = is_target[rule.fires(statistics.get)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))),
        key=score_rule,
    )


def _stratified_holdout_mask(is_target: np.ndarray) -> np.ndarray:
    """Return a mask that selects every third example of each class."""
    return np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target)) % 3 == 0


def _subset(statistics: Statistics, mask: np.ndarray) -> Statistics:
    return {name: values[mask] for name, values in statistics.items()}

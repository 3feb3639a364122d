"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

MAX_CONDITIONS = 4
MIN_SUPPORT = 2
MIN_PRECISION = 0.7


@dataclass(frozen=True)
class Condition:
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a Column or a Series."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules, in which the first rule whose conditions all hold fires."""

    rules: tuple[Rule, ...] = ()

    def fired_rule(self) -> Column:
        """Build a CASE expression that returns the first matching rule as SQL text, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            matches = reduce(
                and_, (condition.holds(col(condition.statistic)) for condition in rule)
            )
            case_expr = case_expr.when(matches, " AND ".join(map(str, rule)))
        return case_expr


def learn_decision_list(
    statistics: pd.DataFrame, is_target: np.ndarray
) -> DecisionList:
    """Learn rules that cover the target rows, one at a time, until no further rule is precise enough.

    Each rule is grown on two thirds of the uncovered rows, then pruned to the prefix of conditions
    that performs best on the held-out third. Ties between conditions are broken by the wider margin
    between the classes, then by column order.
    """
    rules = []
    std_devs = statistics.std().fillna(1).replace(0, 1)
    while is_target.sum() >= MIN_SUPPORT:
        # With few target rows the choice of held-out fold matters, so try all three before stopping.
        candidates = (
            _learn_next_rule(statistics, is_target, std_devs, fold) for fold in range(3)
        )
        if not (rule := next(filter(None, candidates), None)):
            break
        rules.append(rule)
        uncovered = ~_coverage_mask(rule, statistics)
        statistics, is_target = statistics[uncovered], is_target[uncovered]
    return DecisionList(tuple(rules))


def _learn_next_rule(
    statistics: pd.DataFrame, is_target: np.ndarray, std_devs: pd.Series, fold: int
) -> Rule:
    is_held_out = (
        np.where(is_target, is_target.cumsum(), (~is_target).cumsum()) % 3 == fold
    )
    unpruned_rule = _grow_rule(
        statistics[~is_held_out], is_target[~is_held_out], std_devs
    )
    if not unpruned_rule:
        return ()
    rule = _prune_rule(unpruned_rule, statistics[is_held_out], is_target[is_held_out])
    covered_labels = is_target[_coverage_mask(rule, statistics)]
    # Require more support for longer rules, which could otherwise overfit a few mislabelled rows.
    has_min_support = (
        covered_labels.sum() >= MIN_SUPPORT * len(rule) ** 2 + len(is_target) // 2000
    )
    return (
        rule
        if has_min_support and _smoothed_precision(covered_labels) >= MIN_PRECISION
        else ()
    )


def _grow_rule(
    statistics: pd.DataFrame, is_target: np.ndarray, std_devs: pd.Series
) -> Rule:
    rule = ()
    while is_target.any() and not is_target.all() and len(rule) < MAX_CONDITIONS:
        candidates = [
            _find_best_condition(
                name, statistics[name].to_numpy(float), is_target, above, std_devs[name]
            )
            for name in statistics
            for above in (True, False)
        ]
        (gain, _), condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule += (condition,)
        covered = _coverage_mask((condition,), statistics)
        statistics, is_target = statistics[covered], is_target[covered]
    return rule


def _find_best_condition(
    name: str, values: np.ndarray, is_target: np.ndarray, above: bool, std_dev: float
) -> tuple[tuple[float, float], Condition | None]:
    """Return ``((gain, normalised margin), condition)`` for the threshold with the highest information gain."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    split_indices = np.flatnonzero(values[1:] != values[:-1])
    if not len(split_indices):
        return (0.0, 0.0), None
    true_positives = is_target[order].cumsum()[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / is_target.mean()
    )
    low, high = sorted(values[split_indices[gains.argmax()] :][:2].tolist())
    return (round(gains.max(), 9), (high - low) / std_dev), Condition(
        name, above, _pick_round_threshold(low, high)
    )


def _pick_round_threshold(low: float, high: float) -> float:
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            threshold
            for threshold in candidates
            if abs(threshold - midpoint) < (high - low) / 4
        ),
        low,
    )


def _prune_rule(rule: Rule, statistics: pd.DataFrame, is_target: np.ndarray) -> Rule:
    def compute_error_reduction(conditions: Rule) -> int:
        covered_labels = is_target[_coverage_mask(conditions, statistics)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=compute_error_reduction,
    )


def _coverage_mask(rule: Rule, statistics: pd.DataFrame) -> np.ndarray:
    return reduce(
        and_,
        (
            condition.holds(statistics[condition.statistic].to_numpy())
            for condition in rule
        ),
    )


def _smoothed_precision(covered_labels: np.ndarray) -> float:
    return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

"""Learn an ordered list of threshold rules by sequential covering (Cohen, 1995).

Each rule is grown on two thirds of the examples, one threshold at a time, then pruned to the
prefix that performs best on the held-out third. The examples it covers are removed and the next
rule is learned from the rest. The list compiles to a single ``CASE WHEN`` expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """A condition of the form ``statistic > value`` or ``statistic <= value``."""

    statistic: str
    above: bool
    value: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on an array or column of the statistic's values."""
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. Rows that match no rule are accepted."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return a column describing the first matching rule, or null if none matches."""
        cases = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            is_match = reduce(
                and_, (cond.holds(F.col(cond.statistic)) for cond in rule)
            )
            cases = cases.when(is_match, " and ".join(map(str, rule)))
        return cases


def learn_decision_list(
    statistics: Statistics,
    is_bad: np.ndarray,
    min_support: int = 2,
    min_precision: float = 0.75,
) -> DecisionList:
    """Learn rules that reject bad examples, stopping when support or precision is too low."""
    grow_mask = np.empty(len(is_bad), bool)
    for class_mask in (is_bad, ~is_bad):
        grow_mask[class_mask] = np.arange(class_mask.sum()) % 3 != 2

    rules, uncovered = [], np.ones(len(is_bad), bool)
    while unpruned_rule := _grow_rule(statistics, is_bad, uncovered & grow_mask):
        rule = _prune_rule(unpruned_rule, statistics, is_bad, uncovered & ~grow_mask)
        covered = uncovered & _coverage_mask(rule, statistics)
        if (
            is_bad[covered].sum() < min_support
            or is_bad[covered].mean() < min_precision
        ):
            break
        # Keep only the last condition per statistic and direction; it implies the earlier ones.
        rules.append(
            tuple({(cond.statistic, cond.above): cond for cond in rule}.values())
        )
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _coverage_mask(rule: Rule, statistics: Statistics) -> np.ndarray:
    return reduce(and_, (cond.holds(statistics[cond.statistic]) for cond in rule))


def _grow_rule(statistics: Statistics, is_bad: np.ndarray, covered: np.ndarray) -> Rule:
    """Greedily add the highest-gain threshold until only bad examples are covered."""
    rule: Rule = ()
    while is_bad[covered].any() and not is_bad[covered].all():
        candidates = [
            candidate
            for name, values in statistics.items()
            for candidate in _find_best_thresholds(
                name, values[covered], is_bad[covered]
            )
        ]
        if not candidates:
            break
        *_, cond = max(candidates, key=lambda candidate: candidate[:2])
        rule += (cond,)
        covered = covered & cond.holds(statistics[cond.statistic])
    return rule


def _find_best_thresholds(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """Return ``(gain, margin, threshold)`` for the best split by FOIL gain in each direction."""
    levels, level_indices = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    total_below = np.cumsum(np.bincount(level_indices))[:-1]
    bad_below = np.cumsum(np.bincount(level_indices, is_bad))[:-1]
    counts_by_direction = {
        False: (bad_below, total_below),
        True: (is_bad.sum() - bad_below, len(is_bad) - total_below),
    }
    candidates = []
    for above, (true_positives, total) in counts_by_direction.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / total / is_bad.mean()
        )
        split = int(np.argmax(gains))
        if gains[split] > 1e-9:
            low, high = levels[split : split + 2]
            margin = (high - low) / (levels[-1] - levels[0])
            candidates.append(
                (gains[split], margin, Threshold(name, above, _split_point(low, high)))
            )
    return candidates


def _split_point(low: float, high: float) -> float:
    midpoint = (low + high) / 2
    return float(midpoint if midpoint < high else low)


def _prune_rule(
    rule: Rule, statistics: Statistics, is_bad: np.ndarray, held_out: np.ndarray
) -> Rule:
    """Return the prefix that maximises bad minus good examples rejected in the held-out set.

    Ties go to the shortest prefix. If no prefix has a positive score, the rule is left unpruned.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    scores = [
        (2 * is_bad[held_out & _coverage_mask(prefix, statistics)] - 1).sum()
        for prefix in prefixes
    ]
    return prefixes[int(np.argmax(scores))] if max(scores) > 0 else rule

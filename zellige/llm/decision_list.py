"""Decision lists learned by sequential covering, based on Cohen, "Fast Effective Rule Induction" (1995).

Each rule is a conjunction of thresholds. It is grown on two thirds of the examples that no earlier rule
covers, then pruned to the prefix that scores best on the held-out third.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Threshold:
    """The predicate `statistic > value` if `above`, otherwise `statistic <= value`."""

    statistic: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value!r}"

    def test[Values: (Column, pd.Series)](self, values: Values) -> Values:
        return values > self.value if self.above else values <= self.value


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A row is rejected by the first rule whose thresholds all match."""

    rules: tuple[tuple[Threshold, ...], ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
        no_match = F.when(F.lit(False), F.lit(None).cast("string"))
        return reduce(
            lambda acc, rule: acc.when(_rule_to_condition(rule), _format_rule(rule)),
            self.rules,
            no_match,
        )

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"reject if {_format_rule(rule)}" for rule in self.rules),
                "otherwise keep",
            ]
        )


def learn_decision_list(
    examples: pd.DataFrame,
    is_bad: np.ndarray,
    min_precision: float = 0.7,
    min_coverage: int = 2,
    seed: int = 0,
) -> DecisionList:
    """Learn threshold rules that cover the bad `examples`. Feature columns must not contain nulls.

    Training stops when the next rule would cover fewer than `min_coverage` bad examples or have precision
    below `min_precision`. Returns an empty decision list if there are no bad examples.
    """
    rng, rules = np.random.default_rng(seed), []
    while is_bad.sum() >= max(min_coverage, 1):
        is_holdout = np.zeros(len(is_bad), bool)
        for class_indices in (np.flatnonzero(is_bad), np.flatnonzero(~is_bad)):
            is_holdout[rng.permutation(class_indices)[: len(class_indices) // 3]] = True
        rule = _prune_rule(
            _grow_rule(examples[~is_holdout], is_bad[~is_holdout]),
            examples[is_holdout],
            is_bad[is_holdout],
        )
        covered = _compute_coverage_mask(rule, examples)
        if not rule or is_bad[covered].sum() < max(
            min_coverage, min_precision * covered.sum()
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        is_bad = is_bad[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(examples: pd.DataFrame, is_bad: np.ndarray) -> tuple[Threshold, ...]:
    """Greedily add thresholds by information gain until only bad examples are covered or no gain remains."""
    rule = []
    while not is_bad.all():
        splits = (
            _find_best_threshold(examples[name], is_bad, above)
            for name in examples
            for above in (True, False)
        )
        gain, threshold = max(splits, key=lambda split: split[0])
        if gain <= 1e-9:
            break
        rule.append(threshold)
        covered = _compute_coverage_mask([threshold], examples)
        examples, is_bad = examples[covered], is_bad[covered]
    return tuple(rule)


def _find_best_threshold(
    feature: pd.Series, is_bad: np.ndarray, above: bool
) -> tuple[float, Threshold | None]:
    order = np.argsort(feature.to_numpy())[:: -1 if above else 1]
    values = feature.to_numpy()[order]
    split_indices = np.flatnonzero(values[1:] != values[:-1])
    if not len(split_indices):
        return 0.0, None
    bad_counts = np.cumsum(is_bad[order])[split_indices]
    gains = bad_counts * np.log2(
        np.maximum(bad_counts, 1) / (split_indices + 1) / is_bad.mean()
    )
    best_split = split_indices[gains.argmax()]
    return gains.max(), Threshold(
        feature.name,
        above,
        _round_between(*sorted(values[best_split : best_split + 2])),
    )


def _round_between(low: float, high: float) -> float:
    """Return a value near the midpoint with few significant digits, to keep rules readable."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        float(low),
    )


def _prune_rule(
    rule: tuple[Threshold, ...], examples: pd.DataFrame, is_bad: np.ndarray
) -> tuple[Threshold, ...]:
    """Return the shortest prefix of `rule` that maximises true positives minus false positives on `examples`."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: np.where(is_bad, 1, -1)[
            _compute_coverage_mask(prefix, examples)
        ].sum(),
        default=(),
    )


def _compute_coverage_mask(
    rule: Sequence[Threshold], examples: pd.DataFrame
) -> np.ndarray:
    masks = (
        threshold.test(examples[threshold.statistic]).to_numpy() for threshold in rule
    )
    return reduce(np.logical_and, masks, np.ones(len(examples), bool))


def _rule_to_condition(rule: Sequence[Threshold]) -> Column:
    return reduce(
        lambda left, right: left & right,
        (threshold.test(F.col(threshold.statistic)) for threshold in rule),
    )


def _format_rule(rule: Sequence[Threshold]) -> str:
    return " AND ".join(map(str, rule))

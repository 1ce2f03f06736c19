"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995).

Each rule is grown on two thirds of the examples until it covers no negatives (documents to keep), then
pruned to the prefix that performs best on the other third. The examples it covers are removed, and
the next rule is learned from the rest.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RULES = 16
MAX_CONDITIONS = 4
# A rule must cover at least this many positives (documents to reject) with at least this precision.
MIN_SUPPORT = 2
MIN_PRECISION = 0.8
# A false rejection counts as this many errors, since later rules cannot undo it.
FALSE_REJECTION_COST = 10
# Every third example goes to the pruning set instead of the growing set.
PRUNING_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test: ``statistic > threshold`` if ``above``, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a NumPy array or Spark column of the statistic."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]
Examples = dict[str, np.ndarray]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first rule a row matches, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        matches = reduce(
            and_, (condition.holds(F.col(condition.statistic)) for condition in rule)
        )
        case_expr = case_expr.when(matches, " AND ".join(map(str, rule)))
    return case_expr


def _pick_round_threshold(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        candidate
        for candidate in candidates
        if abs(candidate - midpoint) <= (high - low) / 4
    )


def _coverage_mask(rule: Rule, examples: Examples, mask: np.ndarray) -> np.ndarray:
    return reduce(
        and_,
        (condition.holds(examples[condition.statistic]) for condition in rule),
        mask,
    )


def _weighted_precision(n_positive, n_covered):
    return n_positive / (n_positive + FALSE_REJECTION_COST * (n_covered - n_positive))


def _find_best_condition(
    examples: Examples, labels: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Find the condition with the highest FOIL gain, breaking ties by the widest relative margin."""
    best_condition, best_score = None, (1e-9, 0.0)
    n_total = mask.sum()
    n_positive = labels[mask].sum()
    for statistic, column in examples.items():
        values, inverse, counts = np.unique(
            column[mask], return_inverse=True, return_counts=True
        )
        if len(values) < 2 or not n_positive:
            continue
        n_below = counts.cumsum()[:-1]
        tp_below = np.bincount(inverse, labels[mask]).cumsum()[:-1]
        for above, n_covered, tp in (
            (False, n_below, tp_below),
            (True, n_total - n_below, n_positive - tp_below),
        ):
            gains = tp * np.log(
                _weighted_precision(np.maximum(tp, 1), n_covered)
                / _weighted_precision(n_positive, n_total)
            )
            low, high = values[gains.argmax() :][:2]
            if (score := (gains.max(), (high - low) / np.ptp(values))) > best_score:
                best_condition = Condition(
                    statistic, above, _pick_round_threshold(low, high)
                )
                best_score = score
    return best_condition


def _grow(examples: Examples, labels: np.ndarray, mask: np.ndarray) -> Rule:
    rule = ()
    while len(rule) < MAX_CONDITIONS:
        condition = _find_best_condition(
            examples, labels, _coverage_mask(rule, examples, mask)
        )
        if condition is None:
            break
        rule += (condition,)
    return rule


def _prune_rule(
    rule: Rule, examples: Examples, labels: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest prefix of a rule that minimizes the weighted error."""

    def weighted_error(prefix: Rule) -> int:
        covered = _coverage_mask(prefix, examples, mask)
        return (
            FALSE_REJECTION_COST * (covered & ~labels).sum()
            + (mask & ~covered & labels).sum()
        )

    return min(
        (rule[:length] for length in range(1, len(rule) + 1)), key=weighted_error
    )


def _is_reliable(covered_labels: np.ndarray) -> bool:
    return (
        covered_labels.sum() >= MIN_SUPPORT and covered_labels.mean() >= MIN_PRECISION
    )


def learn_decision_list(examples: Examples, labels: np.ndarray) -> list[Rule]:
    """Learn rules that reject the examples where ``labels`` is true. Examples must be in random order."""
    rules = []
    remaining = np.ones(len(labels), dtype=bool)
    pruning_mask = np.arange(len(labels)) % PRUNING_STRIDE == 0
    while len(rules) < MAX_RULES and (
        grown_rule := _grow(examples, labels, remaining & ~pruning_mask)
    ):
        rule = _prune_rule(grown_rule, examples, labels, remaining & pruning_mask)
        covered = _coverage_mask(rule, examples, remaining)
        holdout_labels = labels[covered & pruning_mask]
        # A conjunction can overfit a few noisy labels, so it must be validated on held-out examples.
        is_validated = (
            holdout_labels.mean() > 0.5 if len(holdout_labels) else len(rule) == 1
        )
        if not (is_validated and _is_reliable(labels[covered])):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules

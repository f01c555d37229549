"""Learn interpretable quality rules from labelled statistics by sequential covering.

Each rule is grown on two thirds of the examples, one threshold at a time, and pruned on the other
third. The examples it covers are removed and the next rule is learned from the rest
(Fürnkranz and Widmer, "Incremental reduced error pruning", 1994; Cohen, "Fast effective rule
induction", 1995). The resulting decision list compiles to a single CASE expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when, xxhash64

from kerbline.llm.text_statistics import RATIOS

FEATURES = ("n_words", *RATIOS)
# Thresholds for the fixed base rules, which take precedence over learned rules.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, examples: pd.DataFrame) -> np.ndarray:
        values = examples[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"`{self.feature}` {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that predicts the value of `keep` when all of them hold."""

    conditions: tuple[Condition, ...]
    keep: bool

    def covers(self, examples: pd.DataFrame) -> np.ndarray:
        return np.logical_and.reduce(
            [condition.holds(examples) for condition in self.conditions]
        )

    def record(self, examples: pd.DataFrame) -> tuple[int, int]:
        """Return the number of correct and incorrect predictions on the covered examples."""
        is_correct = examples["keep"].to_numpy()[self.covers(examples)] == self.keep
        return int(is_correct.sum()), int((~is_correct).sum())

    def sql(self) -> str:
        return " AND ".join(condition.sql() for condition in self.conditions)


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules where the first match applies. A null statistic satisfies no condition."""

    rules: tuple[Rule, ...] = ()
    otherwise: bool = True

    def sql(self) -> str:
        """Return the prediction as a Spark SQL expression."""
        when_clauses = "".join(
            f"  WHEN {rule.sql()} THEN {rule.keep}\n" for rule in self.rules
        )
        return (
            f"CASE\n{when_clauses}  ELSE {self.otherwise}\nEND"
            if when_clauses
            else str(self.otherwise)
        )

    def deciding_rule(self) -> Column:
        """Return the SQL text of the first rule that matches each row, or null if none does."""
        matches = [when(expr(rule.sql()), rule.sql()) for rule in self.rules]
        return coalesce(*matches, lit(None).cast("string"))


def base_failed() -> Column:
    """Return whether a text is too short or too repetitive, regardless of the learned rules."""
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    features: Sequence[str] = FEATURES,
    max_rows: int = 200_000,
    max_rules: int = 20,
) -> DecisionList:
    """Learn rules that keep documents with `label` 1, training on those that pass the base rules.

    Samples at most `max_rows` labelled rows by a hash of `doc_id`. Rows with a null id, label or
    feature are excluded. With no training examples, the decision list keeps everything.
    """
    sample = (
        statistics.where(~base_failed())
        .select("doc_id", *[col(name).cast("double") for name in features])
        .join(labels.select("doc_id", (col("label") == 1).alias("keep")), "doc_id")
        .dropna()
        .orderBy(xxhash64("doc_id"), "keep", *features)
        .limit(max_rows)
    )
    return fit_sequential_covering(sample.toArrow().to_pandas(), features, max_rules)


def apply_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `base_failed`, the `kept` prediction, and the learned `rule` that applied, if any.

    Null or empty text has no words, so it fails the base rules. Rows are processed independently:
    duplicates get identical results, and empty input gives empty output. Existing columns with the
    same names are overwritten, and all others pass through.
    """
    return statistics.withColumns(
        {
            "base_failed": base_failed(),
            "kept": ~base_failed() & expr(rules.sql()),
            "rule": when(~base_failed(), rules.deciding_rule()),
        }
    )


def fit_sequential_covering(
    examples: pd.DataFrame, features: Sequence[str], max_rules: int
) -> DecisionList:
    """Fit rules for the minority `keep` class on shuffled examples, defaulting to the majority."""
    majority_class = bool(2 * examples["keep"].sum() >= len(examples))
    rules: list[Rule] = []
    while len(rules) < max_rules:
        prune_mask = examples.groupby("keep").cumcount().to_numpy() % 3 == 1
        grown_rule = _grow_rule(examples[~prune_mask], features, not majority_class)
        rule = _prune_rule(grown_rule, examples[prune_mask])
        if rule is None:
            break
        rules.append(rule)
        examples = examples[~rule.covers(examples)]
    return DecisionList(tuple(rules), majority_class)


def _grow_rule(
    examples: pd.DataFrame, features: Sequence[str], target_class: bool
) -> Rule:
    """Greedily add the highest-gain condition until the rule has no errors or no gain remains."""
    conditions = []
    while condition := _find_best_condition(examples, features, target_class):
        conditions.append(condition)
        examples = examples[condition.holds(examples)]
    return Rule(tuple(conditions), target_class)


def _find_best_condition(
    examples: pd.DataFrame, features: Sequence[str], target_class: bool
) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest relative gap."""
    is_positive = examples["keep"].to_numpy() == target_class
    if is_positive.all() or not is_positive.any():
        return None
    best_condition, best_score = None, (0.0, np.inf)
    for feature in features:
        values, ranks = np.unique(examples[feature].to_numpy(), return_inverse=True)
        if len(values) < 2:
            continue
        rows_below = np.cumsum(np.bincount(ranks))[:-1]
        positives_below = np.cumsum(np.bincount(ranks, is_positive))[:-1]
        for above in (True, False):
            coverage = len(is_positive) - rows_below if above else rows_below
            positives = (
                is_positive.sum() - positives_below if above else positives_below
            )
            gains = positives * np.log2(
                np.maximum(positives, 1) / coverage / is_positive.mean()
            )
            split_index = int(np.argmax(gains))
            low, high = values[split_index : split_index + 2]
            score = (
                round(gains[split_index], 9),
                (high - low) / (abs(high) + abs(low)),
            )
            if score > best_score:
                best_condition = Condition(feature, above, _rounded_midpoint(low, high))
                best_score = score
    return best_condition


def _prune_rule(rule: Rule, examples: pd.DataFrame) -> Rule | None:
    """Prune a rule to the prefix of its conditions that scores best on the pruning set.

    Returns None if no prefix makes more correct than incorrect predictions.
    """
    best_rule, best_score = None, 0
    for length in range(1, len(rule.conditions) + 1):
        candidate = Rule(rule.conditions[:length], rule.keep)
        num_correct, num_incorrect = candidate.record(examples)
        if num_correct - num_incorrect > best_score:
            best_rule = candidate
            best_score = num_correct - num_incorrect
    return best_rule


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits within the interval's middle half."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in candidates if x < high and abs(x - midpoint) <= tolerance),
        float(low),
    )

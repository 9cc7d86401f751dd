"""A quality classifier made of rules, compiled into Spark expressions.

Boosted shallow trees over a few statistics of a text are taken apart into their paths; each path is a rule, a
conjunction of thresholds. A logistic regression with a lasso penalty weighs the rules and drops most of them.
The score is then a sum of weights over the rules that hold, which Spark computes itself without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhours.llm.expressions import let, text_or_empty, words

SAMPLE_ROWS = 20_000  # labelled rows that are learned from, at most
TREES = 40
DEPTH = 3
CUTS = 24  # thresholds per statistic
PENALTY = 0.002
THRESHOLD = 0.3

# Statistics of a text, in the order in which rules refer to them.
STATISTICS = (
    "n_words",
    "word_length",
    "marks_per_word",
    "shouts_per_word",
    "upper_share",
    "digits_per_word",
    "distinct_words",
    "repeats_in_row",
    "distinct_lines",
    "words_per_line",
)


def statistics(text: Column) -> Column:
    """The statistics as an array of doubles. All are finite; a null or empty text has zeros."""
    text = text_or_empty(text)
    hits = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")

    def of(w: Column, lines: Column) -> Column:
        n = F.greatest(F.size(w), F.lit(1)).cast("double")
        chars = F.length(F.array_join(w, "")).cast("double")
        in_row = F.size(F.filter(F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: a == b), lambda same: same))
        return F.array(
            F.size(w).cast("double"),
            chars / n,
            hits(r"[#*$%&|<>]") / n,
            hits("!") / n,
            hits("[A-Z]") / F.greatest(chars, F.lit(1.0)),
            hits("[0-9]") / n,
            # Long texts repeat words by nature; the square root of the length keeps this comparable.
            F.size(F.array_distinct(w)) / F.sqrt(n),
            in_row / n,
            F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)).cast("double"),
            F.size(w) / F.greatest(F.size(lines), F.lit(1)).cast("double"),
        )

    return let(words(text), lambda w: let(F.array_remove(F.split(text, "\n"), ""), lambda lines: of(w, lines)))


# A condition is (statistic, threshold, above): the statistic is above the threshold, or not.
Condition = tuple[int, float, bool]
Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and a base weight; the score is the logistic function of their sum."""

    base: float
    rules: tuple[tuple[float, Rule], ...]

    def column(self, text: Column) -> Column:
        """The score of a text, between 0 and 1."""

        def total(s: Column) -> Column:
            terms = F.lit(self.base)
            for weight, rule in self.rules:
                holds = F.lit(True)
                for k, threshold, above in rule:
                    value = F.get(s, F.lit(k))
                    holds = holds & (value > threshold if above else value <= threshold)
                terms = terms + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-terms))

        return let(statistics(text), total)

    def describe(self) -> list[str]:
        """The rules in words, the weightiest first."""
        show = lambda c: f"{STATISTICS[c[0]]} {'>' if c[2] else '<='} {c[1]:.4g}"
        return [f"{w:+.3f} if " + " and ".join(map(show, r)) for w, r in sorted(self.rules, key=lambda x: -abs(x[0]))]


def holding(x: np.ndarray, rule: Rule) -> np.ndarray:
    """Which rows of statistics a rule holds for."""
    found = np.ones(len(x), bool)
    for k, threshold, above in rule:
        found &= (x[:, k] > threshold) == above
    return found


def _grow(x: np.ndarray, target: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray], path: Rule, leaves: list) -> None:
    """Split by the threshold that gains most, down to ``DEPTH``; a leaf is (path, value)."""
    value = target.sum() / (weight.sum() + 1.0)
    best, choice = 1e-6, None
    if len(path) < DEPTH and len(x) >= 20:
        for k, own in enumerate(cuts):
            place = np.searchsorted(own, x[:, k], side="left")
            t = np.cumsum(np.bincount(place, target, len(own) + 1))
            w = np.cumsum(np.bincount(place, weight, len(own) + 1))
            gain = t[:-1] ** 2 / (w[:-1] + 1) + (t[-1] - t[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - t[-1] ** 2 / (w[-1] + 1)
            if len(gain) and gain.max() > best:
                best, choice = gain.max(), (k, float(own[gain.argmax()]))
    if choice is None:
        leaves.append((path, value))
        return
    k, threshold = choice
    above = x[:, k] > threshold
    for side in (False, True):
        m = above == side
        _grow(x[m], target[m], weight[m], cuts, (*path, (k, threshold, side)), leaves)


def tree_rules(x: np.ndarray, y: np.ndarray, trees: int = TREES) -> list[Rule]:
    """All paths, and the paths' beginnings, of trees boosted on the logistic loss."""
    seen = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, CUTS + 1))) for k in range(x.shape[1])]
    cuts = [(v[1:] + v[:-1]) / 2 for v in seen]  # halfway between values, so that near misses stay on their side
    rules: dict[Rule, None] = {}
    score = np.zeros(len(y))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        leaves: list[tuple[Rule, float]] = []
        _grow(x, y - p, p * (1 - p), cuts, (), leaves)
        for path, value in leaves:
            score += 0.3 * value * holding(x, path)
            rules.update((tuple(sorted(path[:k])), None) for k in range(1, len(path) + 1))
    return list(rules)


def lasso_weights(hits: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = 2000) -> tuple[float, np.ndarray]:
    """Base and rule weights of a logistic regression with a lasso penalty, by accelerated proximal gradient."""
    a = np.column_stack([np.ones(len(y)), hits])
    pace = 4 * len(y) / max(1e-9, np.linalg.norm(a, 2) ** 2)
    w = ahead = np.zeros(a.shape[1])
    speed = 1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ ahead, -30, 30)))
        new = ahead - pace * (a.T @ (p - y)) / len(y)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - pace * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead = new + (speed - 1) / faster * (new - w)
        w, speed = new, faster
    return float(w[0]), w[1:]


def train(x: np.ndarray, y: np.ndarray) -> RuleEnsemble:
    """Fit the ensemble to rows of statistics and labels 0 or 1."""
    rules = tree_rules(x, y)
    if not rules:
        share = (y.sum() + 1) / (len(y) + 2)
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    base, weights = lasso_weights(np.column_stack([holding(x, r) for r in rules]).astype(float), y)
    return RuleEnsemble(base, tuple((float(w), r) for w, r in zip(weights, rules) if w))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> RuleEnsemble:
    """Learn from at most ``sample_rows`` labelled documents, the same ones on every run.

    Rows without a label or a matching document don't count. Without any, every text scores one half.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = known.select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("labelled_id", F.lit("sample")), "labelled_id", "label").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    joined = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    rows = joined.select("doc_id", "label", statistics(F.col("text")).alias("x")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["x"]))
    if not rows:
        return RuleEnsemble(0.0, ())
    return train(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows]))


def score(docs: DataFrame, model: RuleEnsemble, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: doc_id, score, and predicted, 1 from ``threshold`` on. Null counts as empty."""
    scored = docs.select(F.col(id_col).alias("doc_id"), model.column(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: RuleEnsemble, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    return docs.where(model.column(F.col(text_col)) >= threshold)

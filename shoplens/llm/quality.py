"""Scoring text quality with a sparse ensemble of readable rules.

Every text gets a few statistics (how many of its words repeat, how many capitals and
odd signs it has, ...).  Small trees learn from labelled texts, and each path from a
tree's root to any of its nodes becomes a rule: a conjunction of limits on statistics.
A logistic regression with an L1 penalty weighs the rules and drops most of them.
What is left is one Spark column expression, so scoring needs no model at run time.

A null text counts as empty.  An empty text has statistics of zero and is scored like
any other.  With labels of one kind only, or none, there are no rules, and every text
gets the labels' smoothed share (one half without labels).
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.checkpoints import materialize

PREFIX = "_stat_"
STATISTICS = [
    "words", "word_length", "distinct_words", "repeats_in_a_row", "capitals", "digits", "odd_signs", "exclamations", "sentence_ends",
    "distinct_lines",
]
CONDITION = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds one column for each of ``STATISTICS``, named with ``PREFIX``."""
    body = F.coalesce(F.col(text), F.lit(""))

    def without(c: Column | str, pattern: str) -> Column:
        return F.regexp_replace(c, pattern, "")

    def array(parts: Column) -> Column:
        return F.filter(parts, lambda part: part != "")

    # Each step adds columns that the next one reads more than once.
    steps = [
        {
            "chars": F.length(body),
            "others": without(body, r"[\p{L}\p{M}\s]+"),
            "in_words": array(F.split(F.replace(body, F.lit("\n"), F.lit(" ")), " ")),
            "in_lines": array(F.split(body, "\n")),
        },
        {"signs": without(PREFIX + "others", r"\p{N}+")},
    ]
    for step in steps:
        df = df.withColumns({PREFIX + name: value for name, value in step.items()})
    chars, others, words, lines, signs = (F.col(PREFIX + name) for step in steps for name in step)
    n_words, n_lines, n_chars = (F.greatest(n, F.lit(1)) for n in (F.size(words), F.size(lines), chars))
    next_words = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    values = [
        F.log2(F.size(words) + 1.0),
        chars / n_words,
        F.size(F.array_distinct(words)) / n_words,
        F.size(F.filter(F.zip_with(words, next_words, lambda a, b: a == b), lambda same: same)) / n_words,
        F.length(without(body, r"[^\p{Lu}]+")) / n_chars,
        (F.length(others) - F.length(signs)) / n_chars,
        F.length(without(signs, r"[.,;:!?'\"()-]+")) / n_chars,
        F.length(without(signs, "[^!]+")) / n_words,
        F.length(without(signs, "[^.?]+")) / n_words,
        F.size(F.array_distinct(lines)) / n_lines,
    ]
    wanted = df.withColumns({PREFIX + name: value.cast("double") for name, value in zip(STATISTICS, values)})
    return wanted.drop(*[PREFIX + name for step in steps for name in step])


@dataclass(frozen=True)
class Rule:
    """Holds where every named statistic lies above ``low`` and not above ``high``."""

    limits: tuple[tuple[str, float, float], ...]

    def __str__(self) -> str:
        """The rule as an SQL condition."""
        tests = []
        for name, low, high in self.limits:
            tests += [f"{PREFIX}{name} > {low!r}D"] * (low > -math.inf) + [f"{PREFIX}{name} <= {high!r}D"] * (high < math.inf)
        return " AND ".join(tests)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the weights of those that hold."""

    weights: dict[Rule, float]
    intercept: float

    def score(self) -> Column:
        total = " + ".join([f"{self.intercept!r}D", *(f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items())])
        return F.expr(f"1D / (1D + exp(-({total})))")


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """One rule for each node below a root, from the printed form of one or more fitted trees."""
    rules, path = {}, []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path = []
        if not (found := CONDITION.match(line)):
            continue
        indent, _, feature, sign, value = found.groups()
        path = [step for step in path if step[0] < len(indent)]
        path.append((len(indent), names[int(feature)], sign, float(value)))
        limits: dict[str, tuple[float, float]] = {}
        for _, name, sign, value in path:
            low, high = limits.get(name, (-math.inf, math.inf))
            limits[name] = (low, min(high, value)) if sign == "<=" else (max(low, value), high)
        rules[Rule(tuple((name, *limits[name]) for name in sorted(limits)))] = None
    return [*rules]


def fit_rules(labelled: DataFrame, label: str, trees: int = 30, depth: int = 3, penalty: float = 0.002, seed: int = 11) -> RuleEnsemble:
    """Fits trees and rule weights on rows with statistics and a label of 0 or 1."""
    columns = [PREFIX + name for name in STATISTICS]
    # The sample is small by now, and each of the many short passes over it runs as one task.
    rows = materialize(labelled.select(F.col(label).cast("double").alias("label"), *columns)).coalesce(1)
    n, good = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleEnsemble({}, math.log((good + 1) / (n - good + 1)))
    ready = VectorAssembler(inputCols=columns, outputCol="_features").transform(rows)
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", seed=seed
    ).fit(ready)
    rules = tree_rules(forest.toDebugString, STATISTICS)
    if not rules:
        return RuleEnsemble({}, math.log((good + 1) / (n - good + 1)))
    held = array_to_vector(F.expr(f"array({', '.join(f'IF({rule}, 1D, 0D)' for rule in rules)})"))
    lasso = LogisticRegression(featuresCol="_held", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=50, tol=1e-4)
    fitted = lasso.fit(rows.select("label", held.alias("_held")))
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients) if w}
    return RuleEnsemble(weights, float(fitted.intercept))


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", max_rows: int = 20_000
) -> RuleEnsemble:
    """Fits the ensemble on about ``max_rows`` labelled documents, chosen by a hash of their key.

    The sample of labels, a few numbers each, goes to all tasks, so documents are
    neither moved nor measured unless they are in it.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).alias("_label"))
    parts = 1 << 30
    chosen = F.pmod(F.xxhash64(key), F.lit(parts)) < int(parts * min(1.0, max_rows / max(known.count(), 1)))
    sample = docs.select(key, text).join(F.broadcast(known.where(chosen)), key)
    return fit_rules(with_statistics(sample, text), "_label")


def score_quality(docs: DataFrame, model: RuleEnsemble, text: str = "text", name: str = "score") -> DataFrame:
    """Adds the score, 0 to 1 and higher for better texts, to every row; other columns pass through."""
    measured = with_statistics(docs, text).withColumn(name, model.score())
    return measured.drop(*[PREFIX + c for c in STATISTICS])

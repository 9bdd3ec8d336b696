"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents.  Every path from a root to a
node below it is a rule, a conjunction of bounds on statistics.  A logistic
regression with a lasso penalty keeps few of the rules and weighs them, and
the result is compiled into one Spark column expression, so scoring runs
wherever the statistics are and needs no model on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.llm.columns import sample_rows, written
from facetry.llm.line_rules import text_statistics

#: Rules are fitted on about so many labelled documents at most, a fixed random sample of all.
MAX_TRAINING_ROWS = 50_000
TREES, DEPTH, PENALTY = 20, 3, 0.001

#: (statistic, True if above the bound, bound); a rule holds if all its conditions do.
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and the log-odds of a document that fits none."""

    base: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """Probability of the positive label, from columns named like the statistics."""
        odds = reduce(lambda a, b: a + b, (F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.rules), F.lit(self.base))
        return 1 / (1 + F.exp(-odds))


def holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(lambda a, b: a & b, (F.col(n) > t if above else F.col(n) <= t for n, above, t in rule))


def quality_features(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``doc_id`` and statistics of each text that do not grow with its length, except ``log_words``.

    A null text counts as empty; all its statistics are 0.
    """
    body = F.coalesce("text", F.lit(""))
    counted = text_statistics(
        docs.select(
            F.col(key).alias("doc_id"), "text",
            F.regexp_count(body, F.lit(r"\p{Lu}")).alias("n_upper"), F.regexp_count(body, F.lit("[!?]")).alias("n_marks"), F.regexp_count(body, F.lit("[0-9]")).alias("n_digits"),
        )
    )
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return counted.select(
        "doc_id",
        F.log1p("n_words").alias("log_words"),
        (F.col("word_chars") / words).alias("word_length"),
        (F.col("n_symbols") / words).alias("symbols"),
        (F.col("n_marks") / words).alias("marks"),
        (F.col("n_repeat_words") / words).alias("repeated"),
        (F.col("n_dup_lines") / words).alias("repeated_lines"),
        (F.col("n_upper") / chars).alias("upper"),
        (F.col("n_digits") / chars).alias("digits"),
    )


def _paths(node, names: list[str], above: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """All rules of a tree: the conditions on the way to each node but the root."""
    found = [above] if above else []
    if node.subtreeDepth() > 0:
        split = node.split()
        name, bound = names[split.featureIndex()], split.threshold()
        found += _paths(node.leftChild(), names, (*above, (name, False, bound))) + _paths(node.rightChild(), names, (*above, (name, True, bound)))
    return found


def fit_rules(examples: DataFrame, label: str = "label", max_rows: int = MAX_TRAINING_ROWS, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> RuleModel:
    """Fit rules to ``examples``: statistics (all other columns but ``doc_id``) and a 0/1 label.

    Rows without a label are ignored.  With fewer than two classes, or no
    statistic that tells them apart, the model has no rules and gives the smoothed share of label 1 to every document.
    """
    names = [c for c in examples.columns if c not in ("doc_id", label)]
    sample = sample_rows(examples.filter(F.col(label).isin(0, 1)), max_rows)
    sample = written(sample.select(F.col(label).cast("double").alias("label"), *names, array_to_vector(F.array(*[F.col(n).cast("double") for n in names])).alias("features")), "labelled-statistics")
    count, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    base = log((ones + 1) / (count - ones + 1))
    if ones in (0, count):
        return RuleModel(base, ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(sample)
    rules = sorted({path for tree in forest.trees for path in _paths(tree._call_java("rootNode"), names)})
    if not rules:
        return RuleModel(base, ())
    fired = sample.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(written(fired, "fired-rules"))
    weights = lasso.coefficients.toArray().tolist()
    return RuleModel(float(lasso.intercept), tuple((r, w) for r, w in zip(rules, weights) if w))


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", threshold: float = 0.7, **options: float) -> DataFrame:
    """Score every document: ``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    ``labels`` has the key and a 0/1 label for some documents; only these rows
    are learned from.  Repeated rows all stay, null and empty texts are scored
    like others, and other columns are neither used nor returned.
    """
    features = written(quality_features(docs, key), "text-statistics")
    known = labels.select(F.col(key).alias("of_key"), F.col(label).alias("label"))
    model = fit_rules(features.join(known, F.col("doc_id") == F.col("of_key")).drop("of_key"), **options)
    return features.select("doc_id", model.score().alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))

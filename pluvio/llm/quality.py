"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents; every path from a root is a rule, such as
``upper <= 0.2 and distinct > 0.4``. A logistic regression with an L1 penalty keeps the few
rules that matter, and the weighted rules become one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.language_id import held_out
from pluvio.llm.tables import materialize, read

#: Most labelled rows, about, that a model is fitted on.
TRAINING_ROWS = 50_000
TREES, DEPTH, PENALTY = 24, 3, 0.001

#: A rule: (statistic, is "at most", threshold) conditions that all hold.
Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """What the rules look at, over the whole text; all are 0 for null or empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))

    return {
        "chars": F.length(text).cast("double"),
        "words": F.size(words).cast("double"),
        "distinct": share(F.size(F.array_distinct(words)), F.size(words)),
        "word_chars": share(F.length(text), F.size(words)),
        "upper": share(F.regexp_count(text, F.lit(r"\p{Lu}")), F.length(text)),
        "digits": share(F.regexp_count(text, F.lit(r"\p{N}")), F.length(text)),
        "marks": share(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")), F.length(text)),
        "lines": share(F.regexp_count(text, F.lit("\n")) + 1, F.size(words)),
    }


STATISTICS = ("chars", "words", "distinct", "word_chars", "upper", "digits", "marks", "lines")


def tree_rules(description: str) -> set[Rule]:
    """All paths from the root in the printed form of a decision tree."""
    rules, path = set(), []
    for indent, feature, sign, value in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", description, re.M):
        path = [*path[: len(indent) - 2], (STATISTICS[int(feature)], sign == "<=", float(value))]
        rules.add(tuple(sorted(set(path))))
    return rules


def holds(rule: Rule) -> Column:
    """1.0 where all conditions of ``rule`` hold, else 0.0."""
    condition = F.lit(True)
    for name, at_most, value in rule:
        condition &= (F.col(name) <= value) if at_most else (F.col(name) > value)
    return condition.cast("double")


@dataclass
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum and ``offset``."""

    rules: dict[Rule, float]
    offset: float

    def score(self) -> Column:
        total = F.lit(self.offset)
        for rule, weight in self.rules.items():
            total += holds(rule) * weight
        return 1 / (1 + F.exp(-total))


def label_counts(labelled: DataFrame) -> dict[int, int]:
    """Number of rows by ``label``, for the labels 0 and 1."""
    return {int(r.label): r["count"] for r in labelled.where("label in (0, 1)").groupBy("label").count().collect()}


def share_alone(counts: dict[int, int]) -> RuleEnsemble:
    """A model without rules: the share of label 1, smoothed by one row of each label."""
    ones, total = counts.get(1, 0) + 1, sum(counts.values()) + 2
    return RuleEnsemble({}, math.log(ones / (total - ones)))


def fit_rules(labelled: DataFrame, rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit on the statistics columns and ``label`` (0 or 1) of about ``rows`` rows at most, drawn by their place in the table.

    Copies of a text are drawn independently of each other. Where only one label occurs or no
    statistic tells rows apart, every score is the smoothed share of label 1; without labelled
    rows it is one half.
    """
    counts = label_counts(labelled)
    if len(counts) < 2:
        return share_alone(counts)
    share = min(1.0, rows / sum(counts.values()))
    drawn = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1_000_000)) < share * 1_000_000
    chosen = labelled.where("label in (0, 1)").select(*STATISTICS, F.col("label").cast("double").alias("label")).where(drawn)
    sample = materialize(chosen, "quality-sample").coalesce(8)
    if len(label_counts(sample)) < 2:
        return share_alone(counts)
    table = sample.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="sqrt", seed=5).fit(table)
    rules = sorted(set().union(*[tree_rules(tree.toDebugString) for tree in forest.trees]))
    if not rules:
        return share_alone(counts)
    judged = sample.select("label", array_to_vector(F.array(*[holds(rule) for rule in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(judged)
    return RuleEnsemble({r: float(w) for r, w in zip(rules, lasso.coefficients, strict=True) if w}, float(lasso.intercept))


def score_quality(stats: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score`` and ``predicted`` to rows that have the statistics columns."""
    return stats.withColumn("score", model.score()).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of the two thirds that are not held out.

    Texts are read once: their statistics serve both training and scoring.
    """
    docs = read(spark, tables_dir, "documents")
    stats = materialize(docs.select("doc_id", held_out().alias("held_out"), *[c.alias(n) for n, c in text_statistics(F.col("text")).items()]), "text-statistics")
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_rules(stats.where("not held_out").join(labels, "doc_id"))
    return score_quality(stats, model).select("doc_id", "held_out", "score", "predicted")

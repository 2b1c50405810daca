"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on the labelled texts; every path of a tree is a
rule, a conjunction of comparisons.  A logistic regression with an L1
penalty weighs the rules and drops most of them.  What is left is compiled
into one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.storage import stored

#: (statistic, is it above the threshold, threshold)
Comparison = tuple[str, bool, float]

STATISTICS = {
    "words": "ln(1 + n_words)",
    "word_length": "length(text) / greatest(n_words, 1)",
    "distinct_words": "size(distinct) / greatest(n_words, 1)",
    "upper_case": "(length(text) - length(regexp_replace(text, '[A-Z]+', ''))) / greatest(length(text), 1)",
    "digits": "(length(text) - length(regexp_replace(text, '[0-9]+', ''))) / greatest(length(text), 1)",
    "symbols": r"(length(text) - length(regexp_replace(text, '[^\\p{L}\\p{N}\\s.,]+', ''))) / greatest(length(text), 1)",
    "stops": r"(length(text) - length(replace(text, '.', ''))) / greatest(n_words, 1)",
    "lines": r"(length(text) - length(replace(text, '\n', ''))) / greatest(n_words, 1)",
    "short_words": "size(filter(distinct, x -> length(x) < 4)) / greatest(size(distinct), 1)",
}


def with_statistics(docs: DataFrame, text_col: str) -> DataFrame:
    """(row, s): the whole row, and the statistics of its whole text; a null text counts as empty."""
    texts = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = texts.select("*", F.filter(F.split("text", r"\s+"), lambda x: x != "").alias("split"))
    counted = split.select("row", "text", F.size("split").alias("n_words"), F.array_distinct("split").alias("distinct"))
    return counted.select("row", F.struct(*[F.expr(e).cast("double").alias(k) for k, e in STATISTICS.items()]).alias("s"))


def _holds(rule: tuple[Comparison, ...]) -> Column:
    tests = [F.col(f"s.{name}") > at if above else F.col(f"s.{name}") <= at for name, above, at in rule]
    result = tests[0]
    for test in tests[1:]:
        result = result & test
    return result.cast("double")


def tree_paths(node, path: tuple[Comparison, ...] = ()) -> set[tuple[Comparison, ...]]:
    """The path to each node under a root, which has none itself."""
    found = {tuple(sorted(path))} if path else set()
    if node.subtreeDepth() == 0:
        return found
    name, at = list(STATISTICS)[node.split().featureIndex()], node.split().threshold()
    return found | tree_paths(node.leftChild(), (*path, (name, False, at))) | tree_paths(node.rightChild(), (*path, (name, True, at)))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the intercept and the weights of the rules that hold."""

    rules: tuple[tuple[tuple[Comparison, ...], float], ...]
    intercept: float

    def value(self) -> Column:
        """The score from the statistics in a column s."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.lit(weight) * _holds(rule)
        return 1 / (1 + F.exp(-total))

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """All rows and columns of docs, with a score from 0 to 1 in place of any column named score_col."""
        scored = with_statistics(docs, text_col).select("row", self.value().alias("value"))
        return scored.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != score_col], F.col("value").alias(score_col))


def fit_rules(labelled: DataFrame, label_col: str = "quality", trees: int = 10, depth: int = 3,
              penalty: float = 0.001, seed: int = 7) -> RuleEnsemble:
    """Learn from all rows whose label is 0 or 1.

    labelled: a label, and the statistics of `with_statistics` in a column s.
    With no such rows the score is 0.5 for every text, and with one label
    only it is close to that label.
    """
    rows = stored(labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("double").alias("label"), "s"), "labelled")
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleEnsemble((), {0.0: -5.0, 1.0: 5.0}.get(next(iter(seen), None), 0.0))
    vectors = rows.select("label", array_to_vector(F.array(*[f"s.{k}" for k in STATISTICS])).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted(set().union(*(tree_paths(tree._call_java("rootNode")) for tree in forest.trees)))
    if not rules:
        return RuleEnsemble((), 0.0)
    held = rows.select("label", array_to_vector(F.array(*[_holds(rule) for rule in rules])).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40).fit(held)
    weights = model.coefficients.toArray().tolist()
    return RuleEnsemble(tuple((rule, w) for rule, w in zip(rules, weights) if w), float(model.intercept))

"""Text quality by a sparse ensemble of rules over simple statistics.

Shallow trees are grown on the statistics of labelled texts.  Every path from a
root is a rule, a conjunction of thresholds.  A lasso logistic regression keeps
the few rules that matter, and these become one Spark column expression: scoring
is arithmetic on columns, and the model can be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from logtide.llm.quality_rules import measures
from logtide.llm.shared import documents_of, free_name, labelled_texts, ready, remainder, slices, work_table
from logtide.llm.words import owners, span_hashes, text_buffer, word_spans

#: Labelled documents to learn from.
SAMPLE = 20_000
TREES, DEPTH, LASSO = 20, 3, 0.001
ACCEPTED = 0.7
#: Shares are of words or of characters in words, so they do not grow with the text.
STATISTICS = ("words", "word_length", "symbols", "capitals", "marks", "digits",
              "repeated_lines", "repeated_windows", "echoes")

Rule = tuple[tuple[str, bool, float], ...]


def statistics(column: pa.Array) -> list[np.ndarray]:
    """The ``STATISTICS`` of each text; zeros for a text without words."""
    words, chars, symbols, same_lines, repeats, lines = (x.astype(float) for x in measures(column))
    buffer, offsets = text_buffer(column)
    starts, ends, firsts = word_spans(buffer, offsets)
    hashes, text = span_hashes(buffer, starts, ends), owners(firsts)
    echo = np.zeros(len(hashes), bool)  # a word equal to the one before it
    echo[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])

    def share(marked: np.ndarray, edges: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marked)))[edges]) / np.maximum(whole, 1)

    return [words, chars / np.maximum(words, 1), symbols / np.maximum(chars, 1),
            share((buffer >= 65) & (buffer <= 90), offsets, chars), share((buffer == 33) | (buffer == 63), offsets, words),
            share((buffer >= 48) & (buffer <= 57), offsets, chars), same_lines / np.maximum(lines, 1),
            repeats / np.maximum(words, 1), share(echo, firsts, words)]


def _describe(keep: list[str], found: str):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in keep), pa.StructArray.from_arrays(
                    list(map(pa.array, statistics(batch["text"]))), list(STATISTICS))], [*keep, found])
    return describe


def with_statistics(docs: DataFrame, *keep: str, found: str = "found") -> DataFrame:
    """Columns ``keep`` and, in the struct named ``found``, the statistics of
    ``text``; one row per row."""
    columns = list(dict.fromkeys((*keep, "text")))
    schema = StructType([docs.schema[name] for name in keep] + [StructField(found, StructType(
        [StructField(name, DoubleType()) for name in STATISTICS]))])
    return docs.select(*columns).mapInArrow(_describe(list(keep), found), schema)


def tree_rules(node, path: Rule = ()) -> Iterator[Rule]:
    """Every path from the root of a fitted tree to one of its other nodes."""
    if path:
        yield path
    if node.subtreeDepth():
        split = node.split()
        name, limit = STATISTICS[split.featureIndex()], split.threshold()
        yield from tree_rules(node.leftChild(), (*path, (name, True, limit)))
        yield from tree_rules(node.rightChild(), (*path, (name, False, limit)))


def rule_column(rule: Rule, found: str = "found") -> Column:
    """1 where all of the rule's conditions on the struct ``found`` hold, else 0."""
    return reduce(Column.__and__, [F.col(found)[name] <= limit if below else F.col(found)[name] > limit
                                   for name, below, limit in rule]).cast("double")


def fit_rules(sample: DataFrame) -> tuple[float, dict[Rule, float]]:
    """An intercept, and the weights of the rules that the lasso keeps, from
    ``label`` and the statistics of a bounded sample."""
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:  # nothing to tell apart: the share of good texts, or even odds
        share = min(max(counts.get(1, 0) / sum(counts.values()), 1e-6), 1 - 1e-6) if counts else 0.5
        return float(np.log(share / (1 - share))), {}
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=1).fit(
        VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample.select("label", "found.*")))
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree._java_obj.rootNode())})
    columns = [f"r{i}" for i in range(len(rules))]
    held = sample.select("label", *(rule_column(rule).alias(name) for rule, name in zip(rules, columns)))
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=LASSO, maxIter=100).fit(
        VectorAssembler(inputCols=columns, outputCol="features").transform(held))
    return lasso.intercept, {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w}


def score_column(intercept: float, weights: dict[Rule, float], found: str = "found") -> Column:
    total = reduce(Column.__add__, [rule_column(rule, found) * weight for rule, weight in weights.items()], F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def fitted_score(docs: DataFrame, labels: DataFrame, found: str = "found") -> Column:
    """The score as an expression on the struct ``found``, learned from ``labels`` alone."""
    ready(docs)
    sample = with_statistics(labelled_texts(docs, labels, "quality", SAMPLE), "label")
    return score_column(*fit_rules(work_table(sample, "quality-sample")), found)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text; ``labels`` (``doc_id``, ``quality``) are all it learns from.

    Returns per row: ``doc_id``, ``score`` (0 to 1, higher is better),
    ``predicted`` (1 from ``ACCEPTED`` on) and the statistics.  A null or empty
    text scores by its statistics, which are all zero.
    """
    score = fitted_score(docs, labels)
    return with_statistics(docs, "doc_id").withColumn("score", score).select(
        "doc_id", "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"), "found.*")


def filter_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores ``ACCEPTED`` or more, unchanged.
    Repeated rows and rows without an id are judged like any other."""
    found = free_name(docs, "found")
    score = fitted_score(docs, labels, found)
    return with_statistics(docs, *docs.columns, found=found).where(score >= ACCEPTED).select(docs.columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    held_out = remainder("doc_id", 4) == 2
    labels = documents_of(spark, folder, "labels").where(~held_out)
    return score_quality(documents_of(spark, folder), labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")

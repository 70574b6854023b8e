"""Toxicity by comparing two Kneser-Ney models, of toxic and of ordinary texts.

A word counts as two expressions: itself and its first bytes, which it shares
with its other forms.  Each class has its own discounted counts of expressions,
from labelled texts; what the discount frees is spread by a backoff that both
classes share: in how many contexts (documents) of the whole corpus an
expression occurs.  A rare expression thus weighs little in either direction.

The difference of both log-likelihoods, divided by the number of expressions, is
taken over the whole text and over its most telling words; a logistic curve,
fitted on labelled texts that the counts leave out, turns them into a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.shared import documents_of, labelled_texts, ready, remainder, slices, work_table
from logtide.llm.words import (
    LOWER, NOT_LETTER, U64, distinct_per_text, owners, span_hashes, text_buffer, word_spans)

#: Labelled documents to learn from; one in four of them fits the curve.
SAMPLE, CALIBRATION = 20_000, 4
DISCOUNT = 0.75
STEM_BYTES = 6
#: Most telling words whose evidence counts separately.
TOP = 3


def expressions(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of its stem: an array with two rows.  Also each
    text's first word."""
    buffer, offsets = text_buffer(column)
    buffer = LOWER[buffer]
    starts, ends, firsts = word_spans(buffer, offsets, NOT_LETTER)
    words = span_hashes(buffer, starts, ends)
    return np.stack([words, span_hashes(buffer, starts, np.minimum(ends, starts + STEM_BYTES))]), firsts


def _rows(stem: int, hashes: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """How often each hash occurs, in the first of the named columns."""
    keys, counts = np.unique(hashes, return_counts=True)
    columns = [pa.array(counts)] + [pa.array(np.zeros(len(keys), np.int64))] * (len(names) - 1)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(keys), stem, np.int32)), pa.array(keys.view(np.int64)), *columns], ["stem", "key", *names])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each expression occurs."""
    for batch in slices(batches):
        found, firsts = expressions(batch["text"])
        for stem, row in enumerate(found):
            yield _rows(stem, distinct_per_text(row, firsts)[0], ["contexts"])


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each expression occurs in the texts of either label."""
    for batch in slices(batches):
        found, firsts = expressions(batch["text"])
        label = batch["label"].to_numpy()[owners(firsts)]
        for stem, row in enumerate(found):
            yield _rows(stem, row[label == 0], ["ordinary", "toxic"])
            yield _rows(stem, row[label == 1], ["toxic", "ordinary"]).select(["stem", "key", "ordinary", "toxic"])


#: For words and for stems: rising hashes, their ratios, and the ratio of all other expressions.
Ratios = list[tuple[np.ndarray, np.ndarray, float]]


def likelihood_ratios(docs: DataFrame, sample: DataFrame) -> Ratios:
    """The logarithm of each expression's probability in toxic texts over that in
    ordinary ones.

    The corpus's counts stay a table that grows with its vocabulary.  Only the
    expressions of the sample, which is bounded, have ratios of their own: the
    backoff cancels out for all others.
    """
    contexts = work_table(docs.select("text").mapInArrow(_contexts, "stem int, key long, contexts long")
                          .groupBy("stem", "key").agg(F.sum("contexts").alias("contexts")), "toxicity-contexts")
    totals = {row.stem: row.n for row in contexts.groupBy("stem").agg(F.sum("contexts").alias("n")).collect()}
    counts = sample.select("text", "label").mapInArrow(
        _class_counts, "stem int, key long, ordinary long, toxic long").groupBy("stem", "key").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    table = counts.join(contexts, ["stem", "key"]).toArrow()
    stems, keys = table["stem"].to_numpy(), table["key"].to_numpy().view(U64)
    out = []
    for stem in (0, 1):
        own = np.flatnonzero(stems == stem)
        own = own[np.argsort(keys[own])]
        shared = table["contexts"].to_numpy()[own] / totals.get(stem, 1)
        models, freed = [], []
        for name in ("ordinary", "toxic"):
            seen = table[name].to_numpy()[own]
            total = seen.sum()
            freed.append(DISCOUNT * np.count_nonzero(seen) / total if total else 1.0)
            models.append(np.maximum(seen - DISCOUNT, 0) / max(total, 1) + freed[-1] * shared)
        out.append((keys[own], np.log(models[1] / models[0]).astype(np.float32), float(np.log(freed[1] / freed[0]))))
    return out


def _ratio_of(hashes: np.ndarray, keys: np.ndarray, ratios: np.ndarray, other: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(hashes), other)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where(keys[at] == hashes, ratios[at], other)


def evidence(column: pa.Array, ratios: Ratios) -> np.ndarray:
    """Per text: the mean ratio of its expressions, and those of its ``TOP`` most
    telling words (0 where it has fewer)."""
    found, firsts = expressions(column)
    each = np.mean([_ratio_of(row, *own) for row, own in zip(found, ratios)], axis=0)
    sizes = np.diff(firsts)
    out = np.zeros((len(sizes), TOP + 1))
    np.add.at(out[:, 0], owners(firsts), each)
    out[:, 0] /= np.maximum(sizes, 1)
    for i in np.flatnonzero(sizes):
        best = each[firsts[i]:firsts[i + 1]]
        if len(best) > TOP:
            best = np.partition(best, -TOP)[-TOP:]
        out[i, 1:1 + len(best)] = np.sort(best)[::-1]
    return out


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression (Newton's method)."""
    middle, spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-9
    x = np.column_stack(((inputs - middle) / spread, np.ones(len(inputs))))
    penalty = np.diag([*np.full(inputs.shape[1], ridge), 1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - labels) + penalty @ weights
        weights -= np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + penalty, slope)
    return weights[:-1] / spread, float(weights[-1] - (weights[:-1] * middle / spread).sum())


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text; ``labels`` (``doc_id``, ``toxic``) are all it learns from.

    Returns per row: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5
    on).  A text without words, null included, scores as one without evidence.
    If the labels do not name both classes, every score is their share of toxic
    texts, or 0 if there are none.
    """
    ready(docs)
    sample = labelled_texts(docs, labels, "toxic", SAMPLE)
    apart = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(CALIBRATION)) == 0
    ratios = likelihood_ratios(docs, sample.where(~apart))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = evidence(batch["text"], ratios)
            yield pa.RecordBatch.from_arrays([batch["label"], *map(pa.array, found.T)], ["label", *names])

    names = [f"e{i}" for i in range(TOP + 1)]
    held = sample.where(apart).select("text", "label").mapInArrow(
        weigh, "label int, " + ", ".join(f"{n} double" for n in names)).toPandas()
    if held["label"].nunique() == 2:
        weights, intercept = fit_logistic(held[names].to_numpy(), held["label"].to_numpy())
    else:
        share = min(max(held["label"].mean() if len(held) else 0.0, 1e-9), 1 - 1e-9)
        weights, intercept = np.zeros(TOP + 1), float(np.log(share / (1 - share)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            value = np.clip(evidence(batch["text"], ratios) @ weights + intercept, -30, 30)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-value)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    held_out = remainder("doc_id", 5) == 0
    labels = documents_of(spark, folder, "labels").where(~held_out)
    return score_toxicity(documents_of(spark, folder), labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")

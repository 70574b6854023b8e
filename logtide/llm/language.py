"""Languages of documents as mixtures inferred by expectation-maximisation.

Each language is a distribution over four-byte grams, learned from labelled
texts.  A document's words each have a likelihood under every language;
expectation-maximisation finds the proportions in which the languages make the
document most likely.  The set of languages starts with the most prominent one and
takes in the next as long as the likelihood, after a penalty for each, still rises.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.shared import documents_of, labelled_sample, ready, remainder, slices
from logtide.llm.words import LOWER, text_buffer, word_spans

BUCKETS = 1 << 16
#: Labelled documents to learn from, and the most languages told apart.
SAMPLE, MOST_LANGUAGES = 20_000, 200
STEPS = 6
#: Added to every count, so that an unseen gram is unlikely but possible.
SMOOTHING = 0.5
UNKNOWN = "und"


def grams(buffer: np.ndarray) -> np.ndarray:
    """The bucket of the four lower-case bytes that end at each place."""
    padded = np.concatenate((np.full(3, 32, np.uint8), LOWER[buffer])).astype(np.uint32)
    whole = padded[3:] | padded[2:-1] << 8 | padded[1:-2] << 16 | padded[:-3] << 24
    return (whole * np.uint32(2654435761)) >> np.uint32(16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        languages = np.array(batch["lang"].to_pylist())
        for language in set(languages.tolist()):
            buffer, _ = text_buffer(batch["text"].filter(pa.array(languages == language)))
            found = np.bincount(grams(buffer), minlength=BUCKETS)
            counts[language] = counts.get(language, 0) + found
    for language, found in counts.items():
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(at), pa.array(found[at])],
                                         ["lang", "bucket", "n"])


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities of grams (a row per bucket), from
    ``text`` and ``lang`` of a sample of the given documents."""
    ready(docs)
    labelled = docs.where("lang is not null and text is not null")
    sample = labelled_sample(labelled, SAMPLE).select(F.col("lang").cast("string").alias("lang"), "text")
    rows = sample.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n"))
    common = sample.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    names = sorted(r.lang for r in common.collect())
    # At most BUCKETS rows for each of MOST_LANGUAGES languages.
    table = rows.where(F.col("lang").isin(names)).toArrow() if names else None
    counts = np.full((BUCKETS, len(names)), SMOOTHING)
    if table is not None:
        number = {name: i for i, name in enumerate(names)}
        counts[table["bucket"].to_numpy(), [number[x] for x in table["lang"].to_pylist()]] += table["n"].to_numpy()
    return names, np.log(counts / counts.sum(axis=0, keepdims=True)).astype(np.float32)


def mixtures(likely: np.ndarray, firsts: np.ndarray, allowed: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the ``allowed`` languages in each text, and the
    log-likelihood they reach.  ``likely`` holds each word's likelihood under
    every language; every text has a word."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    sizes = np.diff(firsts)
    for _ in range(steps):
        parts = likely * np.repeat(shares, sizes, axis=0)
        parts /= parts.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(parts, firsts[:-1], axis=0) / sizes[:, None]
    reached = np.log((likely * np.repeat(shares, sizes, axis=0)).sum(axis=1))
    return shares, np.add.reduceat(reached, firsts[:-1])


def proportions(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """Each text's language proportions (zeros for a text without words)."""
    buffer, offsets = text_buffer(column)
    starts, _, firsts = word_spans(buffer, offsets)
    out = np.zeros((len(column), table.shape[1]), np.float32)
    if not len(starts):
        return out
    with_words = np.flatnonzero(np.diff(firsts))
    firsts = np.append(firsts[with_words], len(starts))
    scores = np.add.reduceat(table[grams(buffer)], starts, axis=0)
    likely = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -60))
    sizes = np.diff(firsts)
    shares, _ = mixtures(likely, firsts, np.ones((len(sizes), table.shape[1]), np.float32), STEPS)
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1, kind="stable")
    best, better = np.full(len(sizes), -np.inf), np.ones(len(sizes), bool)
    for count in range(1, table.shape[1] + 1):
        found, reached = mixtures(likely, firsts, (rank < count).astype(np.float32), STEPS // 2 if count > 1 else 0)
        # Half the logarithm of the number of words for each further language.
        reached = reached - (count - 1) * np.log(sizes + 1) / 2
        better &= reached > best
        if not better.any():
            break
        best[better] = reached[better]
        out[with_words[better]] = found[better]
    return out


def predict_languages(docs: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """Predict each whole text's language.

    Returns per row: ``doc_id``, ``lang_pred`` (the language with the largest
    share), ``score`` (that share, 0 to 1) and ``languages`` (all in the text, by
    share).  A text that is null or has no letter is ``und`` with score 0, as are
    all texts if no language was learned.
    """
    ready(docs)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shares = proportions(batch["text"], table)
            known = batch["letters"].to_numpy(zero_copy_only=False).astype(bool) & (shares.sum(axis=1) > 0)
            top = shares.argmax(axis=1)
            mixed = [[languages[i] for i in np.argsort(-row, kind="stable") if row[i] > 0] if k else []
                     for k, row in zip(known, shares)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([languages[i] if k else UNKNOWN for k, i in zip(known, top)], pa.string()),
                 pa.array(np.where(known, np.minimum(shares.max(axis=1), 1), 0).astype(np.float64)),
                 pa.array(mixed, pa.list_(pa.string()))], ["doc_id", "lang_pred", "score", "languages"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    schema = "doc_id long, lang_pred string, score double, languages array<string>"
    if not languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast("array<string>").alias("languages"))
    return rows.mapInArrow(predict, schema)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = documents_of(spark, folder)
    held_out = remainder("doc_id", 3) == 1
    languages, table = learn_languages(docs.where(~held_out))
    return predict_languages(docs, languages, table).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")

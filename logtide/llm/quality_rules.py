"""Text quality rules, and verdicts on whole hosts from how often theirs fail.

Each document is measured and judged by simple rules.  Failures are counted by
host; a host's failure rate is shrunk towards that of all hosts by a beta prior
fitted to the hosts themselves, so that a host with few documents needs more
evidence.  Documents of a host whose shrunk rate passes ``HOST_LIMIT`` go too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.shared import documents_of, ready, slices, work_table
from logtide.llm.words import (
    SPACE, U64, distinct_per_text, mix, owners, shingle_hashes, span_hashes, text_buffer, word_spans)

LEAST_WORDS = 20
#: Hundredths of the words that may lie in repeated eight-word windows.
MOST_REPEATED = 30
#: Hundredths of the characters that may be symbols, and of the lines repeats:
#: further rules, which count for a document's host only.
MOST_SYMBOLS, MOST_DUPLICATE_LINES = 10, 30
WINDOW = 8
#: Shrunk share of failing documents from which a host is rejected.
HOST_LIMIT = 0.5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[offsets])


def repeated_words(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window found there at least twice."""
    windows, window_firsts = shingle_hashes(words, firsts, WINDOW)
    text = owners(window_firsts)
    start = np.arange(len(windows)) - (window_firsts[:-1] - firsts[:-1])[text]
    order = np.argsort(key := mix(windows + mix(text.astype(U64), 5)), kind="stable")
    key = key[order]
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[1:] == key[:-1]
    again = start[order[same[1:] | same[:-1]]]
    edge = np.zeros(len(words) + WINDOW + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + WINDOW, -1)
    return _per_text(np.cumsum(edge)[:len(words)] > 0, firsts)


def measures(column: pa.Array) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for a batch of texts."""
    buffer, offsets = text_buffer(column)
    starts, ends, firsts = word_spans(buffer, offsets)
    inside = ~SPACE[buffer]
    # Lines: spans between line feeds; each text begins one.
    feeds = np.flatnonzero(buffer == 10)
    line_starts = np.union1d(offsets[:-1], feeds + 1)
    line_starts = line_starts[line_starts < len(buffer)]
    line_ends = np.minimum(np.append(feeds, len(buffer))[np.searchsorted(feeds, line_starts)],
                           offsets[np.minimum(np.searchsorted(offsets, line_starts, side="right"), len(offsets) - 1)])
    written = np.concatenate(([0], np.cumsum(inside)))
    keep = written[line_ends] > written[line_starts]
    line_starts, line_ends = line_starts[keep], line_ends[keep]
    line_firsts = np.searchsorted(line_starts, offsets)
    _, distinct = distinct_per_text(span_hashes(buffer, line_starts, line_ends), line_firsts)
    return [np.diff(firsts), _per_text(inside & ((buffer & 0xC0) != 0x80), offsets), _per_text(_SYMBOL[buffer], offsets),
            np.diff(line_firsts) - np.diff(distinct), repeated_words(span_hashes(buffer, starts, ends), firsts),
            np.diff(line_firsts)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in MEASURES.split(", ")]
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["host"], *map(pa.array, measures(batch["text"]))], ["doc_id", "host", *names])


def host_rates(judged: DataFrame) -> DataFrame:
    """``host``, ``documents``, ``failures`` and ``rate``: the failure rate shrunk
    by a beta prior.  The prior's mean is the share of all failures; its weight
    follows from how much the hosts' rates vary beyond chance."""
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures"))
    n, k = F.col("documents"), F.col("failures")
    total, failures, squares, spread, count = hosts.agg(
        F.sum(n), F.sum(k), F.sum(n * n), F.sum(k * k / n), F.count("*")).first()
    if not total:
        return hosts.withColumn("rate", F.lit(0.0))
    mean = failures / total
    # Moments of the beta-binomial: variance between hosts over variance within.
    between = spread - total * mean * mean - (count - 1) * mean * (1 - mean)
    scale = (total - squares / total - (count - 1)) * mean * (1 - mean)
    likeness = min(max(between / scale, 1e-3), 0.999) if scale > 0 else 1e-3
    weight = 1 / likeness - 1
    return hosts.withColumn("rate", (k + F.lit(mean * weight)) / (n + F.lit(weight)))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure every whole text and judge it by its own rules and its host's.

    Returns per row: ``doc_id``, ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (in eight-word windows that occur again), ``base_failed``
    and ``kept``.  A null text has no words and fails.  Documents without a host
    are judged by their own rules alone.
    """
    ready(docs)
    measured = work_table(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"), "text",
    ).mapInArrow(_measure, f"doc_id long, host string, {MEASURES}"), "rule-measures")
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    failed = (base | (100 * F.col("n_symbols") > MOST_SYMBOLS * F.col("word_chars"))
              | (100 * F.col("n_dup_lines") > MOST_DUPLICATE_LINES * F.col("n_lines")))
    judged = measured.withColumn("base_failed", base).withColumn("failed", failed)
    rejected = host_rates(judged).where(F.col("rate") > HOST_LIMIT).select("host", F.lit(True).alias("rejected"))
    return judged.join(rejected, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rejected").isNull()).alias("kept"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and verdicts for every document, with its source as host."""
    return judge_documents(documents_of(spark, folder))

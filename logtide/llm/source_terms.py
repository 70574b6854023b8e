"""How the sources of a language differ in the terms they use.

1. Terms are counted in numpy, batch by batch.  A term of up to 8 bytes becomes one
   64-bit word and one of up to 16 bytes two; these are radix-sorted, and equal
   neighbours counted.  Longer terms lie in buckets of like length, sorted as bytes.
2. Spark adds up the counts by language, source and term, and keeps the terms that
   enough documents of the language use.
3. Each source's smoothed term shares are compared with those of every other source
   of the language, in blocks of terms, and with the language as a whole.

Shares are whole billionths, so all results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.shared import documents_of, ready, slices, work_table
from logtide.llm.words import LOWER, NOT_LETTER, U64, owners, text_buffer, word_spans

#: Documents of a language that must use a term, and terms listed for a source.
LEAST_DOCUMENTS, LISTED = 30, 50
#: Occurrences added to each term's count before shares are taken.
SMOOTHING = 5
#: Bytes of text counted at once, and shares compared at once.
BATCH_BYTES, CELLS = 8 << 20, 1 << 21

COUNTS = "lang string, source string, term string, n long, docs long"


def radix_order(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``order`` rearranged so that ``words`` rise; equal words keep their order.
    Sorts by 16 bits at a time, lowest first."""
    for shift in range(0, 64, 16):
        digit = (words[order] >> U64(shift)).astype(np.uint16)
        if len(digit) and (digit != digit[0]).any():
            order = order[np.argsort(digit, kind="stable")]
    return order


def _word_at(padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first ``lengths`` (1 to 8) bytes from each start as a number whose order is theirs."""
    every = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    return every[starts].astype(U64) >> (U64(64) - U64(8) * lengths.astype(U64)) << (U64(64) - U64(8) * lengths.astype(U64))


def sorted_runs(buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Terms in an order that puts equal ones side by side, bucket by bucket, and
    whether each differs from the one before.  Equal terms keep their order."""
    padded = np.concatenate((buffer, np.zeros(16, np.uint8)))
    short = np.flatnonzero(lengths <= 8)
    if len(short):
        word = np.zeros(len(starts), U64)
        word[short] = _word_at(padded, starts[short], lengths[short])
        order = radix_order(word, short)
        yield order, np.append(True, word[order[1:]] != word[order[:-1]])
    middle = np.flatnonzero((lengths > 8) & (lengths <= 16))
    if len(middle):
        high, low = np.zeros(len(starts), U64), np.zeros(len(starts), U64)
        high[middle] = _word_at(padded, starts[middle], np.full(len(middle), 8))
        low[middle] = _word_at(padded, starts[middle] + 8, lengths[middle] - 8)
        order = radix_order(high, radix_order(low, middle))
        a, b = order[1:], order[:-1]
        yield order, np.append(True, (high[a] != high[b]) | (low[a] != low[b]))
    # A bucket's terms are padded to its width, at most twice their length.
    width = np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    for bits in np.unique(width[lengths > 16]).tolist():
        members = np.flatnonzero((width == bits) & (lengths > 16))
        data = memoryview(buffer)
        terms = np.array([bytes(data[a:a + n]) for a, n in zip(
            starts[members].tolist(), lengths[members].tolist())], f"S{1 << bits}")
        order = np.argsort(terms, kind="stable")
        yield members[order], np.append(True, terms[order[1:]] != terms[order[:-1]])


def _texts(buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum(lengths)))
    data = buffer[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data)).cast(pa.string())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source."""
    for batch in slices(batches, most=BATCH_BYTES):
        names = [batch[name].fill_null("").dictionary_encode() for name in ("lang", "source")]
        lang, source = (x.indices.to_numpy() for x in names)
        # Documents of one source side by side: then so are the equal terms of a source.
        by_source = np.lexsort((source, lang))
        group = (lang.astype(np.int64) * len(names[1].dictionary) + source)[by_source]
        buffer, offsets = text_buffer(batch["text"].take(pa.array(by_source)))
        buffer = LOWER[buffer]
        starts, ends, firsts = word_spans(buffer, offsets, NOT_LETTER)
        doc = owners(firsts)
        lengths = ends - starts
        for order, new in sorted_runs(buffer, starts, lengths):
            own = doc[order]
            new_doc = new | np.append(True, own[1:] != own[:-1])
            new_run = np.flatnonzero(new | np.append(True, group[own[1:]] != group[own[:-1]]))
            first = order[new_run]
            place = pa.array(by_source[own[new_run]])
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].fill_null("").take(place), batch["source"].fill_null("").take(place),
                 _texts(buffer, starts[first], lengths[first]),
                 pa.array(np.diff(np.append(new_run, len(order)))),
                 pa.array(np.add.reduceat(new_doc.astype(np.int64), new_run))],
                ["lang", "source", "term", "n", "docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) of each term by ``lang`` and
    ``source``.  Terms are runs of letters and non-ASCII characters, with A to Z in
    lower case; null texts, languages and sources count as empty."""
    ready(docs)
    return (docs.select("text", "lang", "source").mapInArrow(_count_terms, COUNTS)
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: str, total: str) -> Column:
    """The smoothed share of a count in billionths, plus one, rounded down."""
    return F.expr(f"1 + (1000000000BD * ({count} + {SMOOTHING})) div greatest({total} + {SMOOTHING} * terms, 1)")


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the absolute differences between the shares of each two sources,
    over one block of a language's terms.  A row without a term holds the share that
    a source gives to terms it lacks."""
    rows = pa.Table.from_batches(batches)
    given = pa.compute.is_valid(rows["term"])
    sources = rows.filter(pa.compute.invert(given)).sort_by("source")
    rows = rows.filter(given)
    names = sources["source"].combine_chunks()
    terms = rows["term"].combine_chunks().dictionary_encode()
    shares = np.tile(sources["share"].to_numpy(), (len(terms.dictionary), 1))
    shares[terms.indices.to_numpy(), pa.compute.index_in(rows["source"], names).to_numpy()] = rows["share"].to_numpy()
    lang = sources["lang"].combine_chunks()
    for one in range(len(names)):
        others = pa.array(np.delete(np.arange(len(names)), one))
        value = np.abs(shares - shares[:, one:one + 1]).sum(axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [lang.take(others), names.take(pa.array(np.full(len(others), one))), names.take(others),
             pa.array(value).take(others)], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare the term shares of the sources of each language.

    Takes ``text``, ``lang`` and ``source``; other columns are ignored and nulls
    count as empty.  Terms in fewer than ``LEAST_DOCUMENTS`` documents of a language
    are left out there.  Repeated rows count as often as they occur.  Returns per
    ``lang`` and ``source``, ranked by falling ``value``:

    * part ``pair``: every other source of the language, with the sum of the absolute
      differences of their shares (0 if the language keeps no term);
    * part ``term``: up to ``LISTED`` terms that the source uses more than the language does,
      with the difference.

    A source without terms is compared too.  An empty table gives no rows.
    """
    same_term = Window.partitionBy("lang", "term")
    counts = work_table(
        count_terms(docs).select(
            "lang", "source", "term", "n", F.sum("docs").over(same_term).alias("docs"),
            F.sum("n").over(same_term).alias("lang_n"), (F.min("source").over(same_term) == F.col("source")).alias("first"))
        .where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), "source-terms")

    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("firsts"))
    empty = F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")
    whole = Window.partitionBy("lang")
    sources = work_table(
        docs.select(*empty).distinct().join(used, ["lang", "source"], "left").select(
            "lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
            F.coalesce(F.sum("total").over(whole), F.lit(0)).alias("lang_total"),
            F.coalesce(F.sum("firsts").over(whole), F.lit(0)).alias("terms"), F.count("*").over(whole).alias("sources"))
        .withColumn("blocks", F.ceil(F.greatest(F.col("terms") * F.col("sources"), F.lit(1)) / CELLS)), "source-totals")

    known = counts.join(sources, ["lang", "source"]).withColumn("share", _share("n", "total"))
    lacking = sources.select("lang", "source", F.lit(None).cast("string").alias("term"), _share("0", "total").alias("share"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    blocks = known.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), "blocks").alias("block"))
    pairs = (blocks.unionByName(lacking).groupBy("lang", "block")
             .applyInArrow(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    more = known.withColumn("value", F.col("share") - _share("lang_n", "lang_total")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
              for part, rows in (("pair", pairs), ("term", more.withColumnRenamed("term", "item")))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= LISTED))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The differences between all sources of ``documents``."""
    return source_divergence(documents_of(spark, folder))

"""Near-duplicate documents by SuperMinHash, banding, exact checks and components.

1. Every whole text becomes its set of distinct five-word shingles (64-bit
   hashes), a digest of that set and the band keys of its SuperMinHash signature.
2. Texts with equal sets collapse into one representative, so copies cost
   nothing later, however many there are.
3. Representatives that share a band key fall into one cluster.  Each bucket
   only ties its members to its smallest one; pairs are never listed.
4. Within a cluster every pair is compared on full sets, as block products of
   a 0/1 matrix.  A large cluster is cut into blocks and each two blocks meet in
   a task of their own; a task returns a spanning forest of the links it found.
5. Connected components of the links give each document its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.shared import components, documents_of, free_name, ready, slices, work_table
from logtide.llm.superminhash import signatures
from logtide.llm.words import (
    LOWER, U64, distinct_per_text, mix, shingle_hashes, span_hashes, text_buffer, word_spans)

SHINGLE = 5
#: Rows of a band, and how often at most a pair of the least similarity shares no band.
ROWS, MISSES = 8, 1 / 13_000
#: Representatives and shingles in one block of a large cluster, on average.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1 << 20


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, and each text's first."""
    buffer, offsets = text_buffer(column)
    buffer = LOWER[buffer]
    starts, ends, firsts = word_spans(buffer, offsets)
    return distinct_per_text(*shingle_hashes(span_hashes(buffer, starts, ends), firsts, SHINGLE))


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([U64(0)], np.cumsum(values, dtype=U64)))[firsts])


def bands_for(percent: int) -> int:
    """Bands that a pair with a similarity of ``percent`` hundredths needs."""
    return max(1, math.ceil(math.log(MISSES) / math.log1p(-min(percent / 100, 0.99) ** ROWS)))


def _describe(bands: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, firsts = shingle_sets(batch["text"])
            digest = np.stack([_sums(mix(hashes, 1), firsts), _sums(mix(hashes, 2), firsts)], axis=1)
            signs = signatures(hashes, firsts, bands * ROWS).reshape(-1, bands, ROWS).astype(U64)
            keys = np.zeros(signs.shape[:2], U64) + np.arange(bands, dtype=U64)
            for row in range(ROWS):
                keys = mix(keys * U64(31) + signs[:, :, row])
            keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).reshape(-1)), bands)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(firsts)),
                 pa.array([x.tobytes() for x in digest], pa.binary()), keys.cast(pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"])
    return describe


def linked_forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links of a spanning forest over the sets whose intersection is at least
    ``percent`` hundredths of their union."""
    count = len(sets)
    sizes = np.array([len(x) for x in sets])
    member = np.repeat(np.arange(count), sizes)
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    hashes, member = hashes[order], member[order]
    cuts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    # Shingles held by the same texts form one column, weighted by their number.
    column = np.add.reduceat(mix(member.astype(U64), 3), cuts)
    _, first, weight = np.unique(column, return_index=True, return_counts=True)
    length = np.diff(np.append(cuts, len(hashes)))[first]
    first, weight = cuts[first[length > 1]], weight[length > 1]
    length = length[length > 1]
    common = np.zeros((count, count))
    for a in range(0, len(first), 4096):
        run, at = length[a:a + 4096], first[a:a + 4096]
        inside = np.arange(run.sum()) - np.repeat(np.cumsum(run) - run, run)
        held = np.zeros((len(run), count), np.float32)
        held[np.repeat(np.arange(len(run)), run), member[np.repeat(at, run) + inside]] = 1
        common += (held * weight[a:a + 4096, None].astype(np.float32)).T @ held
    union = sizes[:, None] + sizes[None, :] - common
    left, right = np.nonzero(np.triu(100 * common >= percent * union, 1))
    parent = list(range(count))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    forest = []
    for a, b in zip(left.tolist(), right.tolist()):
        x, y = root(a), root(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            forest.append((a, b))
    return forest


def _link(percent: int):
    def link(block: pa.Table) -> pa.Table:
        hashes, firsts = shingle_sets(block["text"])
        ids = block["node"].to_numpy()
        forest = linked_forest([hashes[a:b] for a, b in zip(firsts[:-1], firsts[1:])], percent)
        pairs = np.array(forest, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})
    return link


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` hundredths.

    Takes ``doc_id`` (long) and ``text`` (other columns are ignored) and returns
    per row: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (it is that id).  Texts
    that are null, empty or blank have no set, link with nothing and are kept.
    Rows that repeat an id count as the same document.  A row without an id is
    never linked: its ``component_id`` is null and it is kept.
    """
    ready(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = work_table(docs.mapInArrow(
        _describe(bands_for(percent)), "doc_id long, n_shingles long, digest binary, bands array<long>"), "near-described")
    groups = work_table(
        described.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
        .select("digest", F.col("first.doc_id").alias("node"), "first.n_shingles", "first.bands"), "near-groups")

    bands = groups.select("node", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("size")).where("size > 1")
    ties = bands.join(buckets, "band").select(F.col("node").alias("a"), "b").where("a <> b")
    clusters = components(ties, "near-clusters")

    sized = clusters.join(groups.select("node", "n_shingles"), "node")
    parts = sized.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    members = clusters.join(parts, "component").select("node", "component", "parts", own.alias("own"))
    meetings = docs.join(members, docs.doc_id == members.node).select(
        "node", "text", "component", F.explode(F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
            lambda other: F.struct(F.least("own", other).alias("x"), F.greatest("own", other).alias("y")))).alias("pair"))
    links = meetings.groupBy("component", "pair").applyInArrow(_link(percent), "a long, b long")

    found = components(links, "near-components")
    named = groups.join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return described.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of each near-duplicate group, with all its columns.

    Rows are told apart by themselves and not by ``doc_id``: of rows that repeat, and
    of copies without an id, one stays as well, and different texts under one id are
    judged each on its own.  Texts without words all stay.
    """
    row = free_name(docs, "row_number")
    # Written once, so that every later step sees the same numbers.
    rows = work_table(docs.withColumn(row, F.monotonically_increasing_id()), "near-rows")
    repeats = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), percent).where(~F.col("kept"))
    return rows.join(repeats.select(F.col("doc_id").alias(row)), row, "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group at a similarity of 0.85."""
    return near_duplicates(documents_of(spark, folder), 85)

"""Steps shared by the text operators: batches of bounded size, work tables,
samples of labelled rows and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import ship_package, work_dir

#: Bytes of text that a Python task works on at once (a longer text comes alone).
SLICE_BYTES = 1 << 20


def documents_of(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """One of the corpus tables in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most`` bytes of text."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def work_table(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back, so
    that later steps neither repeat it nor depend on the executors that made it.

    Parquet gathers a group of rows in memory to write it, and may read it back at once.
    It first looks at a group's size after 100 rows, so tables with rows of some
    megabytes need ``group_rows``, the most rows in a group."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    writer = df.write if group_rows is None else df.write.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


@contextmanager
def rows_at_once(spark: SparkSession, most: int) -> Iterator[None]:
    """Read and hand over at most ``most`` rows at a time in the jobs run inside, for
    tables whose rows are large."""
    names = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, str(most))
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def ready(df: DataFrame) -> SparkSession:
    """The frame's session, with this package importable in Python workers."""
    ship_package(df.sparkSession)
    return df.sparkSession


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of undirected links ``(a, b)``: one row ``(node,
    component)`` per node, where ``component`` is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  The links of
    a node are only aggregated to a minimum and joined, never gathered, so a
    node may hold any share of the links.
    """
    edges = work_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a <> b").distinct(), name)
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.union(edges.groupBy("a").agg(F.min("b").alias("b"))).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a")
        edges = work_table(
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
            .union(low.select("a", F.col("low").alias("b"))).distinct(), name)
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a") % 1_000_003)).first())


def labelled_sample(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of the key:
    the bounded sample on which a model is fitted.  Needs no shuffle."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < round(share * 1_000_000))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of about ``most`` labelled
    documents, as a work table.  The chosen labels are few enough to broadcast."""
    chosen = labelled_sample(labels.where(F.col(label).isin(0, 1)), most).select(
        "doc_id", F.col(label).cast("int").alias("label")).distinct()
    return work_table(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), f"labelled-{label}")


def remainder(key: str, divisor: int) -> Column:
    """The CRC-32 of the key written as text, modulo ``divisor``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor

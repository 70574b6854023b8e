"""Running streams to completion and idempotent per-batch outputs.

Outputs are written once and never overwritten or deleted: every write goes
to a fresh attempt folder, and an empty marker file named after the attempt
then commits it.  Readers take one committed attempt per slot, the newest.  A
batch replayed after a failure holds the same rows, so each batch counts exactly
once; a job run again on new data shows the new rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logtide import storage
from logtide.session import ship_package, work_dir

MARKER = "_COMMITTED"


def drain(writer) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` on everything available now and
    wait for it to finish; raises if the query failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an append-only output folder back; no files yet means empty."""
    if not storage.has_parquet(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append_to_table(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink's log and the
    checkpoint make a restart neither lose nor repeat rows."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return drain(writer)


def stream_to_table(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    """Run an append stream into a fresh work table and read it back."""
    ship_package(spark)
    base = work_dir(spark, name)
    append_to_table(stream, f"{base}/out", f"{base}/checkpoint")
    return read_parquet_or_empty(spark, f"{base}/out", stream.schema)


def write_once(df: DataFrame, slot: str) -> str:
    """Write ``df`` into a new attempt folder of ``slot``, then commit it with
    a new marker file.  Returns the attempt folder."""
    name = f"attempt={time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{slot}/{name}")
    storage.create_mark(f"{slot}/{MARKER}.{name}")
    return f"{slot}/{name}"


def committed(slot: str) -> str | None:
    """The newest committed attempt folder of ``slot``, if any."""
    marks = [n for n in storage.names(slot) if n.startswith(f"{MARKER}.")]
    return f"{slot}/{marks[-1][len(MARKER) + 1:]}" if marks else None


def read_once(spark: SparkSession, slot: str, schema: StructType) -> DataFrame:
    """Read the committed attempt of ``slot`` (empty when none)."""
    attempt = committed(slot)
    if attempt is None:
        return spark.createDataFrame([], schema)
    return read_parquet_or_empty(spark, attempt, schema)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as slot ``batch_id=<id>``; a replayed batch
    writes a new attempt and the marker then names it, so each batch is read
    exactly once."""
    write_once(df, f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All committed batches written by ``write_batch`` under a folder."""
    attempts = [committed(f"{path}/{name}") for name in storage.names(path)
                if name.startswith("batch_id=")]
    attempts = [a for a in attempts if a is not None and storage.has_parquet(a)]
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*attempts)


class VersionedTable:
    """A keyed table kept as one complete Parquet version per micro-batch.

    ``fold(batch_id, update)`` builds version ``batch_id`` from the newest
    committed version before it, so a re-run batch rebuilds the same version.
    Versions are written once (see ``write_once``).  Each version rewrites the
    whole table, which suits tables sized by the key set (symbols,
    industries), not by the event volume.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _versions(self) -> list[int]:
        return sorted(int(name[2:]) for name in storage.names(self.path)
                      if name.startswith("v=") and committed(f"{self.path}/{name}") is not None)

    def _read(self, version: int) -> DataFrame:
        return read_once(self.spark, f"{self.path}/v={version}", self.schema)

    def latest_before(self, batch_id: int) -> DataFrame:
        older = [v for v in self._versions() if v < batch_id]
        return self._read(older[-1]) if older else self.spark.createDataFrame([], self.schema)

    def current(self) -> DataFrame:
        versions = self._versions()
        return self._read(versions[-1]) if versions else self.spark.createDataFrame([], self.schema)

    def fold(self, batch_id: int, update: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write ``update(previous)`` as version ``batch_id`` and return it."""
        slot = f"{self.path}/v={batch_id}"
        if committed(slot) is None:
            write_once(update(self.latest_before(batch_id)).select(*self.schema.fieldNames()), slot)
        return self._read(batch_id)

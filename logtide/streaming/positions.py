"""Which log positions a stream has taken in, kept as ranges of offsets.

A log has few gaps, so its positions make few ranges, however long it grows.  Ranges end
at block borders: a batch meets only the ranges of the blocks it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.schemas import ddl_schema
from logtide.sources.tables import POSITION
from logtide.streaming import runner

RANGES = ddl_schema("log_partition INT, block BIGINT, start BIGINT, stop BIGINT")
BLOCK_OFFSETS = 1 << 20


def merged(ranges: DataFrame) -> DataFrame:
    """Join ranges of a block that overlap or adjoin."""
    block = Window.partitionBy("log_partition", "block")
    earlier = block.orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    upto = block.orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("start") > F.max("stop").over(earlier) + 1, F.lit(True)).cast("int")
    return (ranges.withColumn("_apart", apart).withColumn("_run", F.sum("_apart").over(upto))
            .groupBy("log_partition", "block", "_run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .drop("_run"))


def longest_runs(ranges: DataFrame, most: int = 32) -> list[tuple[int, int]]:
    """The longest runs of offsets of a log with one partition, at most ``most``: what
    a reader can skip by a few predicates.  Runs join across blocks."""
    length = F.col("stop") - F.col("start")
    longest = ranges.orderBy(length.desc(), "start").limit(100 * most).withColumn("block", F.lit(0))
    return [(r["start"], r["stop"]) for r in merged(longest).orderBy(length.desc(), "start").limit(most).collect()]


class SeenPositions:
    """Lets each log record through once, across micro-batches and restarts,
    however late a copy comes."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = runner.VersionedTable(spark, path, RANGES)

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records that no earlier batch held, each once."""
        return self._unseen(batch.dropDuplicates(POSITION), batch_id)

    def _unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        seen = self.table.latest_before(batch_id).alias("seen")
        at = F.col("new.log_offset")
        known = ((F.col("new.log_partition") == F.col("seen.log_partition"))
                 & (F.floor(at / BLOCK_OFFSETS) == F.col("seen.block")) & at.between(F.col("seen.start"), F.col("seen.stop")))
        return rows.alias("new").join(seen, known, "left_anti")

    def remember(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.select("log_partition", F.floor(F.col("log_offset") / BLOCK_OFFSETS).alias("block"),
                           F.col("log_offset").alias("start"), F.col("log_offset").alias("stop"))
        self.table.fold(batch_id, lambda previous: merged(previous.unionByName(new)))

    def each_once(self, work: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that hands ``work`` only new records.  They are
        remembered after the work, so a batch that fails is done again in full.

        Copies of a log record are identical in every column, so whole rows are hashed
        to drop them; telling them by position alone would sort the wide rows."""
        def run(batch: DataFrame, batch_id: int) -> None:
            rows = self._unseen(batch.distinct(), batch_id).persist()
            work(rows, batch_id)
            self.remember(rows, batch_id)
            rows.unpersist()
        return run


def drain_once(stream: DataFrame, work: Callable[[DataFrame, int], None], seen: str, checkpoint: str) -> None:
    """Hand everything available now to ``work`` in micro-batches, each record once.
    ``seen`` is the folder that remembers the records, and belongs to the checkpoint."""
    positions = SeenPositions(stream.sparkSession, seen)
    runner.drain(stream.writeStream.foreachBatch(positions.each_once(work)).option("checkpointLocation", checkpoint))

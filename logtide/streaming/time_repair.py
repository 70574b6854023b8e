"""Record times repaired over a stream whose records may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtide.operators.beer import repair_record_time
from logtide.schemas import ddl_schema
from logtide.sources.tables import POSITION
from logtide.streaming import runner

PEAKS = ddl_schema("log_partition INT, block BIGINT, peak BIGINT")
REPAIRS = ddl_schema("log_partition INT, log_offset BIGINT, event_ms BIGINT")
BLOCK_OFFSETS = 100_000


class TimeRepair:
    """Gives an invalid record time the highest valid time at a lower offset of
    its log partition, whatever the split into micro-batches.

    Each batch's records are kept, with the highest valid time of every block of
    offsets.  A batch repairs again from the block of its lowest offset: the peaks
    of earlier blocks stand for all records before.  More records can only raise a
    repaired time, so the highest one written for a record is its time.
    """

    def __init__(self, spark: SparkSession, base: str, schema: StructType):
        self.spark, self.base, self.schema = spark, base, schema
        self.peaks = runner.VersionedTable(spark, f"{base}/peaks", PEAKS)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(batch, f"{self.base}/records", batch_id)
        new = runner.read_once(self.spark, f"{self.base}/records/batch_id={batch_id}", self.schema)
        block = F.floor(F.col("log_offset") / BLOCK_OFFSETS)
        starts = new.groupBy("log_partition").agg((F.min(block) * BLOCK_OFFSETS).alias("start"))
        before = (self.peaks.latest_before(batch_id).join(starts, "log_partition")
                  .where(F.col("block") * BLOCK_OFFSETS < F.col("start")).groupBy("log_partition", "start")
                  .agg(F.max("peak").alias("record_ms")).withColumn("log_offset", F.col("start") - 1))
        rows = (self.records().select(*POSITION, "record_ms").join(starts, "log_partition")
                .where(F.col("log_offset") >= F.col("start")))
        repaired = repair_record_time(rows.unionByName(before)).where(
            (F.col("log_offset") >= F.col("start")) & ~_valid() & F.col("event_ms").isNotNull())
        runner.write_batch(repaired.select(*REPAIRS.fieldNames()), f"{self.base}/repairs", batch_id)
        tops = new.where(_valid()).select("log_partition", block.alias("block"), F.col("record_ms").alias("peak"))
        self.peaks.fold(batch_id, lambda previous: previous.unionByName(tops)
                        .groupBy("log_partition", "block").agg(F.max("peak").alias("peak")))

    def records(self) -> DataFrame:
        return runner.read_batches(self.spark, f"{self.base}/records", self.schema)

    def repaired(self) -> DataFrame:
        """Every record once with its ``event_ms``, null where no valid time comes before."""
        records = self.records().distinct()
        times = (runner.read_batches(self.spark, f"{self.base}/repairs", REPAIRS)
                 .groupBy(*POSITION).agg(F.max("event_ms").alias("event_ms")))
        valid = records.where(_valid()).withColumn("event_ms", F.col("record_ms"))
        return valid.unionByName(records.where(~_valid()).join(times, POSITION, "left"))


def _valid():
    return F.coalesce(F.col("record_ms") >= 0, F.lit(False))


def repair_stream(spark: SparkSession, sales: DataFrame, base: str, checkpoint: str) -> DataFrame:
    """Take in all sales available now and return every record so far, repaired."""
    repair = TimeRepair(spark, base, sales.schema)
    runner.drain(sales.writeStream.foreachBatch(repair.add).option("checkpointLocation", checkpoint))
    return repair.repaired()

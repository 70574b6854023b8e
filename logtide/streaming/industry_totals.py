"""Share totals by industry, kept current while symbols change industry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.schemas import ddl_schema
from logtide.streaming import runner
from logtide.streaming.queries import SYMBOL_STATE, fold_symbol_state

INDUSTRIES = ddl_schema("industry STRING, symbols BIGINT, shares BIGINT")
CHANGES = ddl_schema("industry STRING, symbols BIGINT, shares BIGINT, deleted BOOLEAN")


def industry_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed symbols take out of their old industries and add to their new ones."""
    columns = ["symbol", "industry", "shares"]
    same = [before[c].eqNullSafe(after[c]) for c in columns]
    gone = before.join(after, same[0] & same[1] & same[2], "left_anti").select("industry", F.lit(-1).alias("n"), (-F.col("shares")).alias("shares"))
    new = after.join(before, same[0] & same[1] & same[2], "left_anti").select("industry", F.lit(1).alias("n"), "shares")
    return (gone.unionByName(new).where(F.col("industry").isNotNull()).groupBy("industry")
            .agg(F.sum("n").alias("symbols"), F.sum("shares").alias("shares"))
            .where((F.col("symbols") != 0) | (F.col("shares") != 0)))


class IndustryTotals:
    """Symbols and their totals are one table, industries another.  A batch moves only
    the totals of symbols that it changed; an industry left without symbols is deleted."""

    def __init__(self, spark: SparkSession, base: str):
        self.symbols = runner.VersionedTable(spark, f"{base}/symbols", SYMBOL_STATE)
        self.industries = runner.VersionedTable(spark, f"{base}/industries", INDUSTRIES)
        self.changes = f"{base}/changes"

    def add(self, batch: DataFrame, batch_id: int) -> None:
        before = self.symbols.latest_before(batch_id)
        after = self.symbols.fold(batch_id, lambda previous: fold_symbol_state(previous, batch))
        moves = industry_moves(before.alias("before"), after.alias("after")).persist()
        totals = self.industries.fold(batch_id, lambda previous: previous.unionByName(moves).groupBy("industry").agg(
            F.sum("symbols").alias("symbols"), F.sum("shares").alias("shares")).where("symbols > 0"))
        changed = moves.select("industry").join(totals, "industry", "left").withColumn("deleted", F.col("symbols").isNull())
        runner.write_batch(changed, self.changes, batch_id)
        moves.unpersist()

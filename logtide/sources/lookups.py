"""Latest-value tables built from keyed logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_order(df: DataFrame) -> list[Column]:
    """Record order of a log: send time, then partition (when present), offset."""
    cols = ["record_ts", "log_partition", "log_offset"]
    return [F.col(c) for c in cols if c in df.columns]


def latest_per_key(log: DataFrame, values: Sequence[str], key: str = "record_key") -> DataFrame:
    """The latest record per non-null key, as ``key`` plus the value columns.

    A partial aggregate (max of an ordered struct) runs before the shuffle, so
    a key with many records costs one row per task.  Copies change nothing.
    """
    agg = (log.where(F.col(key).isNotNull()).groupBy(key)
           .agg(F.max(F.struct(*log_order(log), *[F.col(v) for v in values])).alias("_last")))
    return agg.select(key, *[F.col(f"_last.{v}").alias(v) for v in values])


def latest_values(log: DataFrame) -> DataFrame:
    """Current key -> value table of a lookup feed; a null latest value deletes."""
    latest = latest_per_key(log, ["value"])
    return latest.where(F.col("value").isNotNull()).select(F.col("record_key").alias("key"), "value")


def latest_tickers(ticks: DataFrame, flag_deletes: bool = False) -> DataFrame:
    """Latest price per ticker key; a record with null price and symbol is a
    tombstone.  Tombstoned keys are absent, or flagged with ``deleted``."""
    latest = latest_per_key(ticks, ["price", "symbol"])
    tomb = F.col("price").isNull() & F.col("symbol").isNull()
    if flag_deletes:
        return latest.withColumn("deleted", tomb)
    return latest.where(~tomb)


def lookup_left(df: DataFrame, table: DataFrame, on: str, out: str) -> DataFrame:
    """Left lookup of ``on`` against a key -> value table into column ``out``.

    No broadcast is forced: the planner broadcasts the table when its measured
    size is under the broadcast threshold (also at run time, with adaptive
    execution), and otherwise shuffles, splitting skewed keys.
    """
    t = table.select(F.col("key").alias("_lk"), F.col("value").alias(out))
    return df.join(t, df[on] == t["_lk"], "left").drop("_lk")

"""Clicks and trades of each symbol gathered over fixed intervals of a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.schemas import CLICK_COLUMNS, TRADE_COLUMNS
from logtide.sources.tables import POSITION


def _side(log: DataFrame, name: str, time: str, columns: list[str], delay: str) -> DataFrame:
    rows = log.where(F.col("record_key").isNotNull() & F.col(time).isNotNull())
    item = F.struct(F.col(time).alias("at"), *POSITION, F.struct(*columns).alias("value"))
    return rows.select(F.col("record_key").alias("symbol"), F.col(time).alias("event_time"),
                       item.alias(name)).withWatermark("event_time", delay)


def _in_order(name: str) -> Column:
    """The interval's records of one side in event order; copies are equal and count once."""
    return F.transform(F.sort_array(F.collect_set(name)), lambda x: x["value"]).alias(name)


def stream_cogroup_flush(clicks: DataFrame, trades: DataFrame, interval_seconds: int = 15,
                         delay: str = "15 minutes") -> DataFrame:
    """Each symbol's clicks and trades per interval, emitted once the interval is complete.

    An interval is complete when the watermarks of both streams have passed its end (the
    later input holds the other back), and its rows then leave the state.  Records
    without a key or time are dropped.
    """
    c = _side(clicks, "clicks", "timestamp", CLICK_COLUMNS, delay)
    t = _side(trades, "trades", "transactionTimestamp", TRADE_COLUMNS, delay)
    both = c.unionByName(t, allowMissingColumns=True)
    return (both.groupBy("symbol", F.window("event_time", f"{interval_seconds} seconds").alias("interval"))
            .agg(_in_order("clicks"), _in_order("trades"))
            .select("symbol", F.col("interval.end").alias("interval_end"), "clicks", "trades"))

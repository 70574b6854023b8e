"""Running values over a stream, worked out in event-time order a micro-batch at a time.

Rows are released once the watermark (the highest event time seen, less a delay) has
passed them, so the result doesn't depend on how the input was split.  A table versioned
per micro-batch holds the rows that still wait and what each key carries on from released
ones.  Released rows go through the same ordered scans as a stored table, which spread a
busy key over many tasks and never hold its rows in one process.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.operators.retail import purchase_amount, reward_key, running_points
from logtide.operators.trading import (
    AVERAGE_WINDOW, LATE_DELAY_SECONDS, MICROS, share_changelog, trade_order, trade_performance)
from logtide.schemas import ddl_schema
from logtide.sources.tables import POSITION
from logtide.streaming import runner

Deliver = Callable[[DataFrame, int], None]

TRADES = ddl_schema("symbol STRING, log_partition INT, log_offset BIGINT, transactionTimestamp TIMESTAMP, "
                    "sharePrice DOUBLE, shares INT")
AVERAGES = ddl_schema(
    "symbol STRING, log_partition INT, log_offset BIGINT, currentPrice DOUBLE, currentShareVolume INT, "
    "currentAveragePrice DOUBLE, currentAverageVolume DOUBLE, sharePriceLookback ARRAY<DOUBLE>, "
    "shareVolumeLookback ARRAY<DOUBLE>")
SHARES = ddl_schema("symbol STRING, log_partition INT, log_offset BIGINT, transactionTimestamp TIMESTAMP, "
                    "shares BIGINT")
CHANGES = ddl_schema("symbol STRING, log_partition INT, log_offset BIGINT, shares_total BIGINT")
POINTS = ddl_schema("customerId STRING, log_partition INT, log_offset BIGINT, purchaseDate TIMESTAMP, "
                    "purchaseTotal DOUBLE, currentRewardPoints BIGINT")
REWARDS = ddl_schema("log_partition INT, log_offset BIGINT, customerId STRING, purchaseTotal DOUBLE, "
                     "totalRewardPoints BIGINT, currentRewardPoints BIGINT, daysFromLastPurchase INT")


def release_in_batches(spark: SparkSession, rows: DataFrame, time: str,
                       work: Callable[[DataFrame, int | None], DataFrame],
                       carry: Callable[[DataFrame], DataFrame], deliver: Deliver, path: str, checkpoint: str,
                       delay_seconds: int = LATE_DELAY_SECONDS) -> None:
    """Drain a stream, handing the results for newly released rows to ``deliver``.

    ``work`` gets the released rows together with those carried on, and the watermark up
    to which rows had been released before.  ``carry`` gives the rows of the same columns
    that later results depend on.  Rows at or behind the watermark on arrival are late
    and not accepted.
    """
    held = runner.VersionedTable(spark, f"{path}/held", rows.schema)
    at = F.unix_micros(time)

    def watermark(seen: DataFrame) -> int | None:
        top = seen.agg(F.max(at)).first()[0]
        return None if top is None else top // 1000 * 1000 - delay_seconds * MICROS

    def add(batch: DataFrame, batch_id: int) -> None:
        before = held.latest_before(batch_id)
        # The newest row always waits, so the held rows tell how far the last batch came.
        since = watermark(before)
        known = before.unionByName(batch if since is None else batch.where(at > since))
        now = watermark(known)
        if now is None:
            return
        # Totals carried on have no time.
        due = known.where(F.col(time).isNull() | (at <= now))
        deliver(work(due, since), batch_id)
        held.fold(batch_id, lambda _: carry(due).unionByName(known.where(at > now)))

    runner.drain(rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint))


def _total(key: str, value: str, columns: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Carry each key's total on, as one row without a position that comes first."""
    def carry(due: DataFrame) -> DataFrame:
        totals = due.distinct().groupBy(key).agg(F.sum(value).alias(value))
        return totals.select(*[F.col(c) if c in (key, value) else F.lit(None).cast(due.schema[c].dataType).alias(c)
                               for c in columns])
    return carry


def last_trades(due: DataFrame, most: int = AVERAGE_WINDOW) -> DataFrame:
    """Each symbol's last trades in event order; copies share a rank."""
    newest = Window.partitionBy("symbol").orderBy(*[c.desc() for c in trade_order()])
    return due.withColumn("_rank", F.dense_rank().over(newest)).where(F.col("_rank") <= most).drop("_rank").distinct()


def moving_averages(spark: SparkSession, trades: DataFrame, deliver: Deliver, path: str, checkpoint: str) -> None:
    """Per trade, the averages and lists of the symbol's last 20 trades.  Trades without
    a time, symbol, price or shares are dropped."""
    rows = trades.where(F.col("transactionTimestamp").isNotNull() & F.col("symbol").isNotNull()
                        & F.col("sharePrice").isNotNull() & F.col("shares").isNotNull()).select(*TRADES.fieldNames())

    def work(due: DataFrame, since: int | None) -> DataFrame:
        found = trade_performance(due)
        if since is not None:
            found = found.where(F.unix_micros("transactionTimestamp") > since)
        return found.select(*AVERAGES.fieldNames())

    release_in_batches(spark, rows, "transactionTimestamp", work, last_trades, deliver, path, checkpoint)


def share_changes(spark: SparkSession, trades: DataFrame, deliver: Deliver, path: str, checkpoint: str) -> None:
    """Each symbol's running share total after every trade; trades without a symbol or a
    time are left out."""
    rows = trades.where(F.col("symbol").isNotNull() & F.col("transactionTimestamp").isNotNull()).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SHARES])
    release_in_batches(
        spark, rows, "transactionTimestamp", lambda due, _: share_changelog(due).where(F.col("log_offset").isNotNull()),
        _total("symbol", "shares", rows.columns), deliver, path, checkpoint)


def running_rewards(spark: SparkSession, purchases: DataFrame, deliver: Deliver, path: str, checkpoint: str,
                    key: Column | None = None) -> None:
    """Running reward points per customer key (last and first name unless another ``key``
    is given); purchases without a date are dropped."""
    rows = purchases.where(F.col("purchaseDate").isNotNull()).select(
        (reward_key() if key is None else key).alias("customerId"), *POSITION, "purchaseDate",
        purchase_amount().alias("purchaseTotal"),
        purchase_amount().try_cast("bigint").alias("currentRewardPoints"))
    release_in_batches(
        spark, rows, "purchaseDate", lambda due, _: running_points(due).where(F.col("log_offset").isNotNull()),
        _total("customerId", "currentRewardPoints", rows.columns), deliver, path, checkpoint)

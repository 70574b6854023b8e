"""Streaming forms against their batch queries.

A stream that releases rows by event time must, after the whole table and a
final watermark, equal the batch result restricted to what the watermark has
passed.  Runs on the odd tables (copies, nulls, late rows).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtide.operators import trading
from logtide.plans import ingest, retail
from logtide.plans import trading as tplans
from logtide.streaming import queries as Q
from tests.compare import assert_same_rows

DELAY = dt.timedelta(minutes=15)


@pytest.fixture(scope="module")
def folder(odd):
    return odd


def _watermark(df, col):
    top = df.agg(F.max(col)).first()[0]
    top = top.replace(microsecond=(top.microsecond // 1000) * 1000)
    return top - DELAY


def _same(a, b):
    assert_same_rows(a.toPandas(), b.select(*a.columns).toPandas())


def test_plain_streams_keep_every_row(spark, folder):
    table = tplans.raw_trades(spark, folder)
    for fn in (Q.source_stream, Q.sink_topic, Q.peek):
        _same(fn(spark, folder), table)


def test_latest_start_delivers_nothing_present(spark, folder):
    assert Q.source_stream(spark, folder, start="latest").count() == 0


def test_moving_average_stream(spark, folder):
    trades = tplans.raw_trades(spark, folder).where(F.col("transactionTimestamp").isNotNull())
    wm = _watermark(trades, "transactionTimestamp")
    perf = trading.trade_performance(trades).where(F.col("transactionTimestamp") <= F.lit(wm))
    want = perf.select("symbol", "log_partition", "log_offset", "currentPrice", "currentShareVolume",
                       "currentAveragePrice", "currentAverageVolume", "sharePriceLookback",
                       "shareVolumeLookback")
    _same(Q.moving_average_stream(spark, folder), want)


def test_table_changelog_stream(spark, folder):
    trades = tplans.raw_trades(spark, folder).where(F.col("transactionTimestamp").isNotNull())
    wm = _watermark(trades, "transactionTimestamp")
    stamped = trades.select("symbol", "log_partition", "log_offset", "transactionTimestamp").distinct()
    want = (trading.share_changelog(trades)
            .join(stamped, ["symbol", "log_partition", "log_offset"])
            .where(F.col("transactionTimestamp") <= F.lit(wm))
            .select("symbol", "log_partition", "log_offset", "shares_total"))
    _same(Q.table_changelog_stream(spark, folder), want)


def test_running_rewards_stream(spark, folder):
    from logtide.operators.retail import running_rewards
    from logtide.sources.tables import read_table
    purchases = read_table(spark, folder, "purchase_records").where(F.col("purchaseDate").isNotNull())
    wm = _watermark(purchases, "purchaseDate")
    dates = purchases.select("log_partition", "log_offset", "purchaseDate").dropDuplicates(
        ["log_partition", "log_offset"])
    want = running_rewards(purchases).join(dates, ["log_partition", "log_offset"]).where(
        F.col("purchaseDate") <= F.lit(wm)).drop("purchaseDate")
    _same(Q.running_rewards_stream(spark, folder), want)


def test_session_and_tumbling_streams(spark, folder):
    trades = tplans.trades(spark, folder)
    wm = _watermark(trades.where(F.col("transactionTimestamp").isNotNull()), "transactionTimestamp")
    sessions = tplans.session_count(spark, folder).where(
        F.col("session_end") + F.expr("INTERVAL 20 SECONDS") <= F.lit(wm))
    _same(Q.session_count_stream(spark, folder), sessions)
    windows = tplans.tumbling_count(spark, folder).where(F.col("window_end") <= F.lit(wm))
    _same(Q.tumbling_count_stream(spark, folder), windows)


def test_interval_join_streams(spark, folder):
    _same(Q.interval_join_stream(spark, folder), retail.interval_join_inner(spark, folder))
    purchases = retail.purchases(spark, folder).where(F.col("purchaseDate").isNotNull())
    wm = _watermark(purchases, "purchaseDate")
    outer = retail.interval_join_outer(spark, folder)
    matched = outer.where(F.col("coffee_log_offset").isNotNull() & F.col("electronics_log_offset").isNotNull())
    lone_time = F.coalesce("coffee_time", "electronics_time")
    lone = outer.where(F.col("coffee_log_offset").isNull() | F.col("electronics_log_offset").isNull()).where(
        lone_time + F.expr("INTERVAL 5 SECONDS") < F.lit(wm))
    _same(Q.interval_join_outer_stream(spark, folder), matched.unionByName(lone))


def test_folded_streams(spark, folder):
    _same(Q.share_volume_stream(spark, folder), tplans.reduce_share_volume(spark, folder).drop("industry"))
    _same(Q.buy_sell_totals_stream(spark, folder), tplans.buy_sell_totals(spark, folder))
    _same(Q.top_k_by_industry_stream(spark, folder), tplans.top_k_by_industry(spark, folder))
    latest = Q.table_latest_stream(spark, folder)
    _same(latest.where(~F.col("deleted")).drop("deleted"), tplans.table_latest(spark, folder))
    _same(Q.lookup_join_stream(spark, folder), tplans.lookup_join(spark, folder))


def test_repaired_times_stream(spark, folder):
    _same(Q.event_time_fallback_stream(spark, folder), ingest.event_time_fallback(spark, folder))


def test_fanout_writes_each_record_once_per_output(spark, folder):
    out = Q.sink_fanout(spark, folder)
    n = retail.purchases(spark, folder).count()
    counts = {r["output"]: r["count"] for r in out.groupBy("output").count().collect()}
    assert counts == {"purchases": n, "patterns": n, "rewards": n}
    assert out.dropDuplicates().count() == 3 * n


def test_repaired_times_when_newer_records_come_first(spark, folder, monkeypatch):
    """The newest third arrives first, the others after restarts; small blocks
    make later batches rely on the peaks of earlier ones."""
    import tempfile

    from logtide.jobs.ingest import beer_routing_stream
    from logtide.sources.tables import read_table
    from logtide.streaming import time_repair

    monkeypatch.setattr(time_repair, "BLOCK_OFFSETS", 50)
    sales = read_table(spark, folder, "beer_records")
    root = tempfile.mkdtemp(prefix="logtide-split-", dir="/tmp")
    for part in (2, 0, 1):
        rows = sales.where(F.floor(F.col("log_offset") / 40) % 3 == part)
        rows.coalesce(1).write.mode("append").parquet(f"{root}/in/beer_records.parquet")
        got = beer_routing_stream(spark, f"{root}/in", f"{root}/out", f"{root}/ck")
    _same(got, ingest.beer_sales(spark, folder))

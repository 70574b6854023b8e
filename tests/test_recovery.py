"""Restarts from checkpoints and saved marks: no row lost, none repeated."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from logtide.jobs import ingest as ingest_jobs
from logtide.sources.tables import read_table, read_table_stream
from logtide.streaming import runner


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="logtide-test-", dir="/tmp")


def test_append_stream_restarts_without_loss_or_repeat(spark, odd):
    trades = read_table(spark, odd, "trade_records")
    first, second = trades.where(F.col("log_offset") % 2 == 0), trades.where(F.col("log_offset") % 2 == 1)
    root = _scratch()
    table_dir = f"{root}/input/trade_records.parquet"
    first.write.parquet(table_dir)
    stream = read_table_stream(spark, f"{root}/input", "trade_records")
    runner.append_to_table(stream, f"{root}/out", f"{root}/ck")
    assert spark.read.parquet(f"{root}/out").count() == first.count()
    second.write.mode("append").parquet(table_dir)
    runner.append_to_table(stream, f"{root}/out", f"{root}/ck")
    runner.append_to_table(stream, f"{root}/out", f"{root}/ck")
    out = spark.read.parquet(f"{root}/out")
    assert out.count() == trades.count()
    assert out.exceptAll(trades).count() == 0 and trades.exceptAll(out).count() == 0


def test_incremental_counts_equal_one_full_run(spark, odd):
    rows = read_table(spark, odd, "txn_rows")
    cut = rows.approxQuantile("TXN_ID", [0.5], 0.0)[0]
    root = _scratch()
    early = f"{root}/early"
    rows.where(F.col("TXN_ID") <= cut).write.parquet(f"{early}/txn_rows.parquet")
    ingest_jobs.db_stock_counts(spark, early, f"{root}/out", f"{root}/ck")
    ingest_jobs.db_stock_counts(spark, odd, f"{root}/out", f"{root}/ck")
    again = ingest_jobs.db_stock_counts(spark, odd, f"{root}/out", f"{root}/ck")
    full_root = _scratch()
    full = ingest_jobs.db_stock_counts(spark, odd, f"{full_root}/out", f"{full_root}/ck")
    assert sorted(again.collect()) == sorted(full.collect())
    top = int(rows.agg(F.max("TXN_ID")).first()[0])
    assert os.path.exists(f"{root}/ck/db_stock_counts/marks/mark={top}.json")
    assert os.path.isdir(f"{root}/out/stock_counts")


def test_fetch_increment_writes_then_advances_the_mark(spark, odd):
    from logtide.sources import incremental
    rows = read_table(spark, odd, "txn_rows")
    cut = int(rows.approxQuantile("TXN_ID", [0.5], 0.0)[0])
    root = _scratch()
    marks = incremental.MarkStore(f"{root}/marks")
    first, mark1 = incremental.fetch_increment(rows.where(F.col("TXN_ID") <= cut), f"{root}/out", marks)
    second, mark2 = incremental.fetch_increment(rows, f"{root}/out", marks)
    third, mark3 = incremental.fetch_increment(rows, f"{root}/out", marks)
    assert mark1 == cut and mark2 == mark3 == int(rows.agg(F.max("TXN_ID")).first()[0])
    assert first.count() + second.count() == rows.count() and third.count() == 0
    assert first.join(second, "TXN_ID").count() == 0


def test_peek_reports_metrics_per_batch(spark, odd):
    from logtide.streaming import queries
    root = _scratch()
    stream = read_table_stream(spark, odd, "trade_records")
    metrics = []
    queries.pass_through(stream, f"{root}/out", f"{root}/ck", lambda batch, counts: metrics.append(counts))
    table = read_table(spark, odd, "trade_records")
    assert sum(m["rows"] for m in metrics) == table.count()
    assert sum(m["null_keys"] for m in metrics) == table.where(F.col("record_key").isNull()).count()


def test_replayed_batch_folds_into_buy_sell_totals_once(spark):
    from logtide.streaming.queries import BUY_SELL_TOTALS, fold_buy_sell_totals
    schema = "symbol string, sharePrice double, shares int, purchase boolean"
    first = spark.createDataFrame([("AAA", 10.0, 5, True), ("AAA", 2.5, 3, False),
                                   (None, 1.0, 1, True)], schema)
    second = spark.createDataFrame([("AAA", 1.0, None, True), ("BBB", 4.0, 7, None),
                                    ("BBB", 6.0, 2, False)], schema)
    table = runner.VersionedTable(spark, f"{_scratch()}/totals", BUY_SELL_TOTALS)
    table.fold(0, lambda prev: fold_buy_sell_totals(prev, first))
    table.fold(1, lambda prev: fold_buy_sell_totals(prev, second))
    table.fold(1, lambda prev: fold_buy_sell_totals(prev, second))
    got = {r.tickerSymbol: (r.amount, r.sharesPurchased, r.sharesSold) for r in table.current().collect()}
    assert got == {"AAA": (13.5, 5, 3), "BBB": (10.0, 0, 2)}

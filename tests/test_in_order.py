"""Running values over streams whose rows arrive in several parts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from logtide.operators import trading
from logtide.sources.tables import read_table_stream
from logtide.streaming import in_order, runner
from tests.compare import assert_same_rows

# Trades made up for the test: three symbols, one with most trades, and copies.
TRADES = ["'A' || int(least(id % 10, 2)) AS symbol", "0 AS log_partition", "id AS log_offset",
          "timestamp_seconds(1772400000 + id * 40) AS transactionTimestamp", "double(id % 17 + 1) AS sharePrice",
          "int(id % 23 + 1) AS shares"]


@pytest.mark.parametrize("run, batch, schema", [
    (in_order.moving_averages, trading.trade_performance, in_order.AVERAGES),
    (in_order.share_changes, trading.share_changelog, in_order.CHANGES)])
def test_restarts_carry_running_values_on(spark, run, batch, schema):
    trades = spark.range(300).selectExpr(*TRADES)
    root = tempfile.mkdtemp(prefix="logtide-test-", dir="/tmp")
    for low, high in ((0, 90), (80, 200), (190, 300)):
        part = trades.where((F.col("log_offset") >= low) & (F.col("log_offset") < high))
        part.coalesce(1).write.mode("append").parquet(f"{root}/in/trade_records.parquet")
        run(spark, read_table_stream(spark, f"{root}/in", "trade_records"),
            lambda rows, batch_id: runner.write_batch(rows, f"{root}/out", batch_id), root, f"{root}/ck")
    # The last trade is 15 minutes ahead of the one at offset 276.
    want = batch(trades).where("log_offset <= 276").select(*schema.fieldNames())
    got = runner.read_batches(spark, f"{root}/out", schema)
    assert_same_rows(got.toPandas(), want.toPandas())


def test_no_python_process_holds_a_symbol(spark):
    """Running values come from plain scans, which spread a busy symbol over tasks."""
    seen = []
    trades = spark.range(100).selectExpr(*TRADES)
    root = tempfile.mkdtemp(prefix="logtide-test-", dir="/tmp")
    trades.write.parquet(f"{root}/in/trade_records.parquet")
    in_order.moving_averages(spark, read_table_stream(spark, f"{root}/in", "trade_records"),
                             lambda rows, _: seen.append(rows._jdf.queryExecution().toString()), root, f"{root}/ck")
    assert seen and not any("Python" in plan or "Pandas" in plan for plan in seen)

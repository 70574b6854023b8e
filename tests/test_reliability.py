"""Outputs and streams that must stay whole across restarts, reruns and odd input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logtide.jobs.common import write_table
from logtide.jobs.trading import top5
from logtide.sources import incremental
from logtide.sources.json_codec import decode_purchases, decode_trades
from logtide.sources.tables import read_table
from logtide.streaming import runner


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="logtide-reliable-", dir="/tmp")


def test_a_second_run_returns_its_own_rows(spark):
    path = f"file://{_scratch()}/table"
    for run in range(5):
        rows = write_table(spark.range(run, run + 1), path)
        assert [r.id for r in rows.collect()] == [run]
        assert [r.id for r in runner.read_once(spark, path, rows.schema).collect()] == [run]


def test_rows_inserted_after_a_crash_are_read(spark, monkeypatch):
    root = f"file://{_scratch()}"
    table = spark.range(1, 11).withColumnRenamed("id", "TXN_ID")
    marks = incremental.MarkStore(f"{root}/marks")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        def crash(self, mark):
            raise RuntimeError("stopped before the mark was saved")
        patch.setattr(incremental.MarkStore, "save", crash)
        incremental.fetch_increment(table, f"{root}/out", marks)
    grown = spark.range(1, 16).withColumnRenamed("id", "TXN_ID")
    rows, mark = incremental.fetch_increment(grown, f"{root}/out", marks)
    assert sorted(r.TXN_ID for r in rows.collect()) == list(range(1, 16)) and mark == marks.load() == 15
    assert incremental.fetch_increment(grown, f"{root}/out", marks)[0].count() == 0


# Corrupted payloads made up for the test.
@pytest.mark.parametrize("value", ['{"symbol":"A"} junk', '{"symbol":"A"}}', "{'symbol':'A'}", "   ", "[]", "42",
                                   '{"symbol":"A"},{"symbol":"B"}', "{bad"])
def test_malformed_json_is_no_object(spark, value):
    rows = spark.createDataFrame([(value,), ('{"symbol":"A","customerId":"c"}',)], "value string")
    kept, rejects = decode_trades(rows)
    assert [r.symbol for r in kept.collect()] == ["A"] and [r.value for r in rejects.collect()] == [value]
    assert sorted(str(r.customerId) for r in decode_purchases(rows).collect()) == ["None", "c"]


def test_older_records_count_after_a_restart(spark, sf001):
    """The newer half of the trades first, then the older half after a restart."""
    folder, out, whole = _scratch(), _scratch(), _scratch()
    trades = read_table(spark, sf001, "trade_records")
    middle = trades.agg(F.percentile_approx("record_ts", 0.5)).first()[0]
    os.makedirs(f"{folder}/trade_records.parquet")
    for newer in (True, False):
        part = trades.where((F.col("record_ts") > F.lit(middle)) == newer)
        part.coalesce(1).write.mode("append").parquet(f"{folder}/trade_records.parquet")
        last = top5(spark, folder, f"{out}/out", f"{out}/ck")
    expected = top5(spark, sf001, f"{whole}/out", f"{whole}/ck")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, expected.collect()))


def _rate(spark, time: str, *texts: str):
    rows = spark.readStream.format("rate").load()
    return rows.select(F.col("timestamp").alias(time), F.lit(0).alias("log_partition"), F.col("value").alias("log_offset"),
                       *(F.col("value").cast("string").alias(name) for name in texts))

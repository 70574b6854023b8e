"""Rows that arrive late: below a saved id, or behind the sessions already counted."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pytest

from logtide.jobs import queries, trading, wire
from logtide.plans import trading as plans
from logtide.plans.sql import reference_sql
from logtide.schemas import schema_of
from logtide.sources.incremental import CatchUp
from logtide.streaming import runner
from tests.compare import assert_same_rows, duckdb_result

VALUES = ("AB", None, None, 1, 1.0, None, None)


def _folder(spark, **tables):
    root = tempfile.mkdtemp(prefix="logtide-late-", dir="/tmp")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schema_of(name)).write.parquet(f"{root}/{name}.parquet")
    return root


def _later(*rows):
    return [(row_id, poll, *VALUES) for row_id, poll in rows]


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["txn_catchup_job", "session_corrections_job"])
def test_job_matches_reference_sql(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(getattr(queries, name)(spark, folder).toPandas(), duckdb_result(reference_sql(name), folder))


def test_late_commits_are_read_once(spark):
    folder = _folder(spark, txn_rows=[(i, *VALUES) for i in (1, 2, 5)],
                     txn_later=_later((6, 2), (3, 3), (4, 4), (9, 4)))
    root = tempfile.mkdtemp(prefix="logtide-late-", dir="/tmp")
    for _ in range(2):  # the second run finds every poll done
        got = wire.catch_up(spark, folder, f"{root}/out", f"{root}/ck")
        assert {(r.TXN_ID, r.status, r.polls_missed) for r in got.collect()} == {
            (6, "new", 0), (3, "late", 2), (4, "late", 3), (9, "new", 0)}
        taken = spark.read.parquet(f"{root}/out/ingested/*/attempt=*")
        assert sorted(r.TXN_ID for r in taken.collect()) == [1, 2, 3, 4, 5, 6, 9]


def test_missing_ids_are_given_up(spark):
    folder = _folder(spark, txn_rows=[(i, *VALUES) for i in (1, 2, 5)], txn_later=_later((6, 2), (3, 3), (4, 4)))
    root = tempfile.mkdtemp(prefix="logtide-late-", dir="/tmp")
    got = wire.catch_up(spark, folder, f"{root}/out", f"{root}/ck", give_up_after=2)
    assert {(r.TXN_ID, r.status) for r in got.collect()} == {(6, "new"), (3, "late"), (4, "given up")}
    taken = spark.read.parquet(f"{root}/out/ingested/*/attempt=*")
    assert sorted(r.TXN_ID for r in taken.collect()) == [1, 2, 3, 5, 6]


def test_poll_that_broke_off_is_done_again(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="logtide-late-", dir="/tmp")
    schema = schema_of("txn_rows")
    reader = CatchUp(spark, f"{root}/ck")
    reader.poll(spark.createDataFrame([(i, *VALUES) for i in (1, 4)], schema), 1, f"{root}/out")

    def fail(*_):
        raise OSError("made-up failure after the rows were written")

    table = spark.createDataFrame([(i, *VALUES) for i in (1, 2, 4)], schema)
    with monkeypatch.context() as broken:
        broken.setattr(reader.seen, "remember", fail)
        with pytest.raises(OSError):
            reader.poll(table, 2, f"{root}/out")
    reader.poll(table, 2, f"{root}/out")
    reader.poll(table, 3, f"{root}/out")
    assert sorted(r.TXN_ID for r in runner.read_batches(spark, f"{root}/out", schema).collect()) == [1, 2, 4]


def test_only_unread_ids_reach_the_scan(spark):
    root = tempfile.mkdtemp(prefix="logtide-late-", dir="/tmp")
    table = spark.createDataFrame([(i, *VALUES) for i in (1, 2, 3, 7)], schema_of("txn_rows"))
    reader = CatchUp(spark, f"{root}/ck")
    reader.poll(table, 1, f"{root}/out")
    table.write.parquet(f"{root}/table")
    plan = reader.unread(spark.read.parquet(f"{root}/table"), 2)._jdf.queryExecution().toString()
    assert "Or(LessThan(TXN_ID,1),GreaterThan(TXN_ID,3))" in plan


def test_late_trade_joins_two_sessions(spark):
    start = datetime(2026, 3, 2)

    def trade(offset, sent, at):
        row = {"log_partition": 0, "log_offset": offset, "record_ts": start + timedelta(seconds=sent), "symbol": "AB",
               "industry": "I", "customerId": "C", "transactionTimestamp": start + timedelta(seconds=at)}
        return tuple(row.get(name) for name in schema_of("trade_records").fieldNames())

    folder = _folder(spark, trade_records=[trade(0, 0, 0), trade(1, 30, 30), trade(2, 2000, 2000), trade(3, 2001, 15)])
    out = tempfile.mkdtemp(prefix="logtide-late-", dir="/tmp")
    got = trading.session_corrections(spark, folder, out, out).collect()
    assert {((r.session_start - start).seconds, r.change, r["count"], r.live_count) for r in got} == {
        (0, "changed", 3, 1), (30, "withdrawn", None, 1)}


def test_corrected_sessions_equal_a_full_count(spark, odd):
    out = tempfile.mkdtemp(prefix="logtide-late-", dir="/tmp")
    trading.session_corrections(spark, odd, out, out)
    want = plans.session_count(spark, odd)
    stored = runner.read_once(spark, f"{out}/sessions", want.schema)
    assert stored.exceptAll(want).isEmpty() and want.exceptAll(stored).isEmpty()
    late = runner.read_once(spark, f"{out}/late", schema_of("trade_records"))
    assert late.count() == plans.late_data(spark, odd).where("late").count()

"""Live jobs against their batch queries, over a table that arrives in parts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from logtide.jobs import live
from logtide.operators import retail
from logtide.plans import retail as retail_plans
from logtide.plans import trading as plans
from logtide.schemas import TABLE_DDL
from logtide.sources.tables import distinct_records, read_table
from logtide.streaming import queries as streams
from logtide.streaming import runner
from logtide.streaming.industry_totals import CHANGES
from logtide.streaming.live_sessions import NEWS, needed_news
from logtide.streaming.positions import SeenPositions
from logtide.streaming.store import StoreRules
from tests.compare import assert_same_rows

DELAY = dt.timedelta(minutes=15)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="logtide-test-", dir="/tmp")


def _same(a, b):
    assert_same_rows(a.toPandas(), b.select(*a.columns).toPandas())


def _run(spark, folder, job, **options):
    root = _scratch()
    return job(spark, folder, f"{root}/out", f"{root}/ck", **options)


def _top(df, column):
    return df.agg(F.max(column)).first()[0]


def test_cogroup_emits_complete_intervals(spark, odd):
    clicks, trades = (read_table(spark, odd, t).where(F.col("record_key").isNotNull())
                      for t in ("click_records", "trade_records"))
    watermark = min(_top(clicks, "timestamp"), _top(trades, "transactionTimestamp")) - DELAY
    want = plans.cogroup_flush(spark, odd).where(F.col("interval_end") <= F.lit(watermark))
    assert want.count() > 0
    _same(_run(spark, odd, live.cogroup), want)


def _arrive(spark, folder, table, rows):
    """Append rows, made up for the test, to a table that a stream reads."""
    spark.createDataFrame(rows, TABLE_DDL[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _at(seconds):
    return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=seconds)


def _trade(offset, seconds, symbol="A", industry="tech", shares=5, customer="c"):
    return (0, offset, _at(seconds), symbol, symbol, "s", industry, shares, 1.5, customer, _at(seconds), True)


def test_cogroup_restarts_with_open_intervals(spark):
    folder, root = _scratch(), _scratch()
    click = lambda offset, seconds: (0, offset, _at(seconds), "A", "A", "link", _at(seconds))
    found = []
    for part in range(3):
        _arrive(spark, folder, "click_records", [click(part * 10 + i, 2000 * part + i) for i in (0, 1, 1)])
        _arrive(spark, folder, "trade_records", [_trade(part, 2000 * part + 3)])
        found.append(live.cogroup(spark, folder, f"{root}/out", f"{root}/ck").collect())
    assert [len(x) for x in found] == [0, 1, 2]
    assert [(r.interval_end, len(r.clicks), len(r.trades)) for r in sorted(found[-1])] == [
        (_at(15), 2, 1), (_at(2010), 2, 1)]


def _closed(spark, odd, sessions, end):
    top = _top(read_table(spark, odd, "trade_records"), "transactionTimestamp")
    return sessions.where(F.col(end) + F.expr("INTERVAL 20 SECONDS") <= F.lit(top - DELAY))


def test_sessions_with_news(spark, odd):
    want = _closed(spark, odd, plans.session_news(spark, odd), "session_end")
    assert want.where("news is not null").count() > 0
    _same(_run(spark, odd, live.session_news, echo=False), want)


def test_news_after_a_sessions_end_never_shows(spark):
    folder, root = _scratch(), _scratch()
    news = lambda offset, seconds, value: (0, offset, _at(seconds), "tech", value)
    _arrive(spark, folder, "news_feed", [news(0, 0, "first"), news(1, 50, "second"), news(2, 3000, "third")])
    _arrive(spark, folder, "trade_records", [_trade(0, 10), _trade(1, 100), _trade(2, 2000)])
    assert {r.session_start: r.news for r in live.session_news(spark, folder, f"{root}/out", f"{root}/ck").collect()} == {
        _at(10): "first", _at(100): "second"}
    # The session at 2000 s is still open; its news came before the restart.
    _arrive(spark, folder, "trade_records", [_trade(3, 6000)])
    after = {r.session_start: r.message for r in live.session_news(spark, folder, f"{root}/out", f"{root}/ck").collect()}
    assert after[_at(2000)] == "1 shares purchased 1 related news second" and len(after) == 3


def test_superseded_news_is_dropped(spark):
    rows = spark.createDataFrame([("a", _at(t), 0, t, str(t)) for t in (1, 2, 5, 9)] + [("b", _at(1), 0, 7, None)], NEWS)
    assert sorted(r.log_offset for r in needed_news(rows, _at(5)).collect()) == [5, 7, 9]


def test_sessions_with_names(spark, odd):
    _same(_run(spark, odd, live.session_enrich, echo=False), _closed(spark, odd, plans.session_enrich(spark, odd), "window_end"))


def test_changed_names_show_in_later_sessions_only(spark):
    folder, root = _scratch(), _scratch()
    _arrive(spark, folder, "client_feed", [(0, 0, _at(0), "c", "Client, A")])
    names = []
    for part in range(3):
        _arrive(spark, folder, "company_feed", [(part, _at(part), "A", f"name {part}")])
        _arrive(spark, folder, "trade_records", [_trade(part, 2000 * part)])
        names.append({r.window_start: r.companyName for r in live.session_enrich(
            spark, folder, f"{root}/out", f"{root}/ck").collect()})
    assert names == [{}, {_at(0): "name 1"}, {_at(0): "name 1", _at(2000): "name 2"}]


def test_purchase_join(spark, odd):
    found = _run(spark, odd, live.purchase_join, echo=False)
    positions = [c for c in found.columns if "log_" in c]
    _same(found.select(*positions), streams.interval_join_outer_stream(spark, odd))
    key = F.concat_ws(" ", *(F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in positions)).alias("key")
    _same(found, retail_plans.retail_join(spark, odd).withColumn("key", key).join(found.select(key), "key", "left_semi"))


def test_store_outputs(spark, odd):
    found = _run(spark, odd, live.store, echo=False)
    purchases = distinct_records(read_table(spark, odd, "purchase_records"))
    counts = {r.output: r["count"] for r in found.groupBy("output").count().collect()}
    assert counts["patterns"] == purchases.count()
    assert counts["purchases"] == purchases.where("price > 5").count()
    branches = retail_plans.branch_department(spark, odd)
    for branch in ("coffee", "electronics"):
        _same(found.where(F.col("output") == branch).select("log_partition", "log_offset", F.col("out_key").alias("customerId")),
              branches.where(F.col("branch") == branch))
    rewards = streams.running_rewards_stream(spark, odd)
    _same(found.where("output = 'rewards'").select("log_partition", "log_offset", F.col("out_key").alias("customerId"),
                                                   "totalRewardPoints"), rewards)


def test_store_follows_the_callers_rules(spark, odd):
    rules = StoreRules(branches=[("large", F.col("quantity") > 2), ("other", F.lit(True))],
                       purchase_filter=F.col("storeId").isNotNull(), reward_key=F.col("zipCode"))
    found = _run(spark, odd, live.store, rules=rules, echo=False)
    purchases = distinct_records(read_table(spark, odd, "purchase_records"))
    counts = {r.output: r["count"] for r in found.groupBy("output").count().collect()}
    large = purchases.where("quantity > 2").count()
    assert (counts["large"], counts["other"]) == (large, purchases.count() - large)
    assert counts["purchases"] == purchases.where("storeId is not null").count()
    zips = {r.zipCode for r in purchases.select("zipCode").distinct().collect()}
    assert {r.out_key for r in found.where("output = 'rewards'").collect()} <= zips


def test_industry_totals(spark, odd):
    _same(_run(spark, odd, live.industry_totals), plans.regroup_table(spark, odd))


def test_a_symbol_moves_with_its_whole_total(spark):
    folder, root = _scratch(), _scratch()
    job = lambda: {tuple(r) for r in live.industry_totals(spark, folder, f"{root}/out", f"{root}/ck").collect()}
    _arrive(spark, folder, "trade_records", [_trade(5, 5, industry="X", shares=10), _trade(6, 6, "B", "Z", 1)])
    assert job() == {("X", 1, 10), ("Z", 1, 1)}
    _arrive(spark, folder, "trade_records", [_trade(2, 2, industry="Y", shares=4), _trade(5, 5, industry="X", shares=10)])
    assert job() == {("Y", 1, 14), ("Z", 1, 1)}
    changes = runner.read_once(spark, f"{root}/out/industry_totals/changes/batch_id=1", CHANGES)
    assert {(r.industry, r.deleted) for r in changes.collect()} == {("X", True), ("Y", False)}


@pytest.mark.parametrize("parts", [[[0, 1, 2], [3, 4], [1, 5]], [[9, 5], [7, 5], [6, 8], [5, 6, 7, 8, 9]]])
def test_positions_are_kept_as_ranges(spark, parts):
    seen, known = SeenPositions(spark, f"{_scratch()}/seen"), set()
    for batch_id, offsets in enumerate(parts):
        batch = spark.createDataFrame([(p, (1 << 20) - 5 + o) for o in offsets for p in (0, 1, 1)], "log_partition int, log_offset long")
        fresh = {tuple(r) for r in seen.fresh(batch, batch_id).collect()}
        assert fresh == {tuple(r) for r in batch.collect()} - known
        seen.remember(batch, batch_id)
        known |= fresh
    # Both partitions hold one unbroken run, cut at a block's border if it crosses one.
    first, last = min(o for _, o in known), max(o for _, o in known)
    assert seen.table.current().count() == 2 * (1 + (first < 1 << 20 <= last))


def test_copies_of_records_are_dropped_without_a_sort(spark, capsys):
    batch = spark.createDataFrame([(0, 1, "a"), (0, 1, "a"), (0, 2, "b"), (1, 1, None), (1, 1, None)],
                                  "log_partition int, log_offset long, value string")
    found = []

    def work(rows, _):
        rows.explain()
        found.extend(tuple(r) for r in rows.collect())

    SeenPositions(spark, f"{_scratch()}/seen").each_once(work)(batch, 0)
    assert sorted(found, key=str) == [(0, 1, "a"), (0, 2, "b"), (1, 1, None)]
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan

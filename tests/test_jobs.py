"""Applications write every side output they promise."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from logtide.jobs import ingest as ingest_jobs
from logtide.jobs import retail as retail_jobs
from logtide.plans import ingest as ingest_plans
from logtide.plans import retail as retail_plans
from logtide.streaming.runner import read_once, write_once


def _dirs():
    root = tempfile.mkdtemp(prefix="logtide-job-", dir="/tmp")
    return f"{root}/out", f"{root}/ck"


def test_store_job_outputs(spark, odd):
    out, ck = _dirs()
    rewards = retail_jobs.store(spark, odd, out, ck, echo=False)
    assert rewards.count() == retail_plans.purchases(spark, odd).count()
    branches = retail_plans.branch_department(spark, odd)
    for branch in ("coffee", "electronics"):
        written = spark.read.parquet(f"{out}/{branch}/attempt=*")
        assert written.count() == branches.where(F.col("branch") == branch).count()
        assert written.where(~F.col("creditCardNumber").rlike("^(xxxx|xxxx-xxxx-xxxx-.*)$")).count() == 0
    pairs = spark.read.parquet(f"{out}/correlated/attempt=*")
    assert pairs.count() == retail_plans.correlate_purchases(spark, odd).count()
    purchases = spark.read.parquet(f"{out}/purchases/attempt=*")
    assert purchases.where(F.col("price") <= 5.0).count() == 0


def test_beer_job_routes_and_rejects(spark, odd):
    out, ck = _dirs()
    kept = ingest_jobs.beer_routing(spark, odd, out, ck)
    want = ingest_plans.beer_sales(spark, odd)
    assert kept.count() == want.count()
    domestic = spark.read.parquet(f"{out}/domestic/attempt=*")
    assert domestic.where(F.col("route") != "domestic").count() == 0
    rejects = spark.read.parquet(f"{out}/rejects/attempt=*")
    total = ingest_plans.currency_route(spark, odd).count()
    assert kept.count() + rejects.count() == total


def test_fanout_job_restart_keeps_outputs_whole(spark, odd):
    out, ck = _dirs()
    first = retail_jobs.fanout(spark, odd, out, ck)
    again = retail_jobs.fanout(spark, odd, out, ck)
    want = retail_plans.filter_price(spark, odd).count()
    assert first.count() == want and again.count() == want


def test_write_once_keeps_every_attempt_and_reads_one(spark):
    out, _ = _dirs()
    df = spark.createDataFrame([(1,), (2,)], "x int")
    first = write_once(df, f"{out}/t")
    second = write_once(df, f"{out}/t")
    assert os.path.isdir(first) and os.path.isdir(second)
    assert sorted(r.x for r in read_once(spark, f"{out}/t", df.schema).collect()) == [1, 2]


def test_top5_job_resumes_from_its_checkpoint(spark, odd):
    from logtide.jobs import trading as trading_jobs
    from logtide.plans import trading as trading_plans
    out, ck = _dirs()
    first = trading_jobs.top5(spark, odd, out, ck)
    again = trading_jobs.top5(spark, odd, out, ck)
    want = trading_plans.leaderboard(spark, odd)
    assert sorted(first.collect()) == sorted(want.collect()) == sorted(again.collect())
    assert os.path.isdir(f"{ck}/top5")


def test_ticker_table_job_keeps_latest(spark, odd):
    from logtide.jobs import trading as trading_jobs
    from logtide.plans import trading as trading_plans
    out, ck = _dirs()
    got = trading_jobs.ticker_table(spark, odd, out, ck)
    assert sorted(got.collect()) == sorted(trading_plans.table_latest(spark, odd).collect())


def test_side_outputs_of_split_queries(spark, odd):
    from logtide.jobs import queries as job_queries
    from logtide.session import work_root
    for name, parts in [("branch_department", ("coffee", "electronics")),
                        ("currency_route", ("domestic", "international"))]:
        before = set(os.listdir(work_root(spark)))
        rows = getattr(job_queries, name)(spark, odd)
        bases = [p for p in set(os.listdir(work_root(spark))) - before if p.startswith(f"{name}-")]
        assert len(bases) == 1
        written = sum(read_once(spark, f"{work_root(spark)}/{bases[0]}/{p}", rows.schema).count()
                      for p in parts)
        assert written == rows.count()
    kept = job_queries.event_time_fallback(spark, odd)
    assert kept.where("event_ms IS NULL").count() == 0
    good = job_queries.json_skip_corrupt(spark, odd)
    assert good.count() > 0

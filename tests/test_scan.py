"""The chunked ordered scan against a direct pandas computation."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logtide.operators import scan
from logtide.operators.scan import CHUNK, Lookback, Running, chunk_width, ordered_scan


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        pos = None if rnd.random() < 0.05 else rnd.randrange(0, 5000)
        val = None if rnd.random() < 0.1 else rnd.randrange(-50, 100)
        out.append((key, pos, i, val))
    return out


def _brute(rows, size):
    df = pd.DataFrame(rows, columns=["k", "pos", "seq", "v"])
    df["pos_sort"] = df["pos"].fillna(-1)
    df = df.sort_values(["k", "pos_sort", "seq"])
    res = {}
    for _, g in df.groupby("k"):
        total, best, hist = 0, None, []
        for idx, r in enumerate(g.itertuples(), start=1):
            v = None if pd.isna(r.v) else int(r.v)
            if v is not None:
                total += v
                best = v if best is None else max(best, v)
            hist.append(float(v) if v is not None else None)
            res[r.seq] = (total, best, idx, hist[-size:])
    return res


@pytest.mark.parametrize("chunk_rows", [7, 1_000_000])
def test_scan_matches_brute_force_across_chunks(spark, chunk_rows):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, pos long, seq long, v long")
    out = ordered_scan(
        df, ["k"], [F.col("pos"), F.col("seq")], F.col("pos"),
        running=[Running("total", "sum", F.col("v")), Running("best", "max", F.col("v"))],
        lookback=Lookback(4, {"hist": F.col("v").cast("double")}, index="idx"),
        chunk_rows=chunk_rows)
    got = {r.seq: (r.total, r.best, r.idx, list(r.hist)) for r in out.collect()}
    want = _brute(rows, 4)
    assert got == want


@pytest.mark.parametrize("chunk_rows", [1, 1_000_000])
def test_scan_last_value_and_exclusive_max(spark, chunk_rows):
    rows = [("x", 1, 0, "a", True), ("x", 2, 1, None, False), ("x", 3, 2, None, True),
            ("x", 3, 3, "b", False), ("y", 5, 4, "c", True)]
    df = spark.createDataFrame(rows, "k string, pos long, seq long, v string, sets boolean")
    out = ordered_scan(
        df, ["k"], [F.col("pos"), F.col("seq")], F.col("pos"),
        running=[Running("latest", "last", F.col("v"), when=F.col("sets")),
                 Running("prev_max", "max", F.col("pos"), inclusive=False)],
        chunk_rows=chunk_rows)
    got = {r.seq: (r.latest, r.prev_max) for r in out.collect()}
    assert got == {0: ("a", None), 1: ("a", 1), 2: (None, 2), 3: (None, 3), 4: ("c", None)}


def test_scan_drops_copies(spark):
    rows = [("k", 1, 1, 5), ("k", 1, 1, 5), ("k", 2, 2, 7)]
    df = spark.createDataFrame(rows, "k string, pos long, seq long, v long")
    out = ordered_scan(df, ["k"], [F.col("pos"), F.col("seq")], F.col("pos"),
                       running=[Running("total", "sum", F.col("v"))], distinct_on=["seq"])
    assert sorted((r.seq, r.total) for r in out.collect()) == [(1, 5), (2, 12)]


def test_hot_key_in_a_narrow_range_is_still_split(spark):
    # The hot key is active only in positions 1000-1099; a light key spans a
    # much wider range.  Chunks must follow the hot key's own range.
    rows = [("hot", 1000 + i, i, 1) for i in range(100)]
    rows += [("light", 0, 100, 1), ("light", 10 ** 9, 101, 1)]
    df = spark.createDataFrame(rows, "k string, pos long, seq long, v long")
    width = chunk_width(df, ["k"], F.col("pos"), 10)
    assert width == 10
    chunks = df.where("k = 'hot'").select(F.floor(F.col("pos") / F.lit(width)).alias(CHUNK)).distinct().count()
    assert chunks == 10
    out = ordered_scan(df, ["k"], [F.col("pos"), F.col("seq")], F.col("pos"),
                       running=[Running("total", "sum", F.col("v"))], chunk_rows=10)
    got = {r.seq: r.total for r in out.collect()}
    assert got == {**{i: i + 1 for i in range(100)}, 100: 1, 101: 2}


def test_burst_inside_a_key_range_is_split(spark):
    # Most of the hot key's rows fall in a short burst inside its long range.
    rows = [("hot", 1000 + i, i, 1) for i in range(90)]
    rows += [("hot", 100_000 * (j + 1), 90 + j, 1) for j in range(10)]
    df = spark.createDataFrame(rows, "k string, pos long, seq long, v long")
    width = chunk_width(df, ["k"], F.col("pos"), 10)
    per_chunk = (df.groupBy(F.floor(F.col("pos") / F.lit(width))).count()
                 .agg(F.max("count")).first()[0])
    assert per_chunk <= 20
    out = ordered_scan(df, ["k"], [F.col("pos"), F.col("seq")], F.col("pos"),
                       running=[Running("total", "sum", F.col("v"))], chunk_rows=10)
    assert {r.seq: r.total for r in out.collect()} == {i: i + 1 for i in range(100)}


@pytest.mark.parametrize("chunk_rows", [7, 1_000_000])
def test_scan_returns_the_last_row_of_each_run(spark, chunk_rows):
    rows = [("k", i, i, i) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, pos long, seq long, v long")
    out = ordered_scan(df, ["k"], [F.col("pos")], F.col("pos"), lookback=Lookback(4, {"hist": F.col("v")}),
                       chunk_rows=chunk_rows, ends=F.floor(F.col("pos") / 10)).collect()
    found = {r.seq: list(r.hist) for r in out}
    assert {9, 19, 29} <= set(found) and len(found) <= 9
    assert all(hist == list(range(max(0, i - 3), i + 1)) for i, hist in found.items())


def test_no_sort_after_the_look_back(spark):
    """Rows grow wide by their look-back lists, so they are sorted before."""
    df = spark.createDataFrame(_rows(), "k string, pos long, seq long, v long")
    out = ordered_scan(df, ["k"], [F.col("pos"), F.col("seq")], F.col("pos"),
                       lookback=Lookback(4, {"hist": F.col("v")}), chunk_rows=7)
    plan = out._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(plan) if "Join" in line)
    assert not any("Window" in line for line in plan[:join])


def test_tasks_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 20)
    df = spark.range(400).selectExpr("id % 100 AS k", "id AS pos")
    out = ordered_scan(df, ["k"], [F.col("pos")], F.col("pos"), running=[Running("n", "count", F.col("pos"))])
    tasks = out.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 10 and max(r["count"] for r in tasks) < 100

"""Alerts on the wall clock: ticks fire, the stream ends, and a restart keeps its state."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from logtide.jobs import trading as jobs
from logtide.operators import trading
from logtide.plans import trading as plans
from tests.compare import assert_same_rows


def test_two_ticks_then_the_stream_ends(spark, odd):
    root = tempfile.mkdtemp(prefix="logtide-test-", dir="/tmp")
    run = lambda: jobs.wallclock(spark, odd, f"{root}/out", f"{root}/ck", interval_seconds=2, ticks=2)
    alerts = run().cache()
    state = trading.performance_snapshot(plans.performance(spark, odd))
    passing = state.where("priceDifferential >= 0.02 or shareDifferential >= 0.02").select("symbol")
    ticks = [r.tick for r in alerts.select("tick").distinct().orderBy("tick").collect()]
    assert len(ticks) >= 2 and not spark.streams.active
    assert all((b - a).total_seconds() % 2 == 0 for a, b in zip(ticks, ticks[1:]))
    for tick in ticks[:2]:
        assert_same_rows(alerts.where(F.col("tick") == tick).select("symbol").toPandas(), passing.toPandas())
    # Started again without new trades, it ends too and repeats nothing.
    again = run()
    assert again.count() == again.select("tick", "symbol").distinct().count() >= alerts.count()

"""Trading applications: top-five leaderboards, the ticker table, enriched
sessions, stock-performance alerts and the click/trade cogroup."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.jobs.common import job_arguments, job_session, print_labelled, write_table
from logtide.operators import trading as operators
from logtide.plans import trading as plans
from logtide.sources.tables import read_table_stream
from logtide.streaming import queries as streams
from logtide.streaming import runner
from logtide.streaming.ticks import run_ticks
from logtide.streaming.wallclock import stream_wallclock_alerts


def top5(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Keep per-symbol totals over the trade stream and publish each industry's
    top-five leaderboard line, versioned per micro-batch."""
    _, boards = streams.top_k_stream_run(spark, input_folder, "top5", output=f"{output}/top5",
                                         checkpoint=checkpoint)
    return boards.current()


def ticker_table(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Print every tick (stream label) and every table change (table label),
    and keep the latest price per symbol with tombstoned keys deleted."""
    table = streams.table_latest_run(spark, input_folder, "ticker_table", ("stream", "table"),
                                     output=f"{output}/ticker_table", checkpoint=checkpoint)
    return table.current().where(~F.col("deleted")).select("record_key", "price", "symbol")


def _batch_job(result: DataFrame, spark: SparkSession, output: str, name: str, echo: bool) -> DataFrame:
    out = write_table(result, f"{output}/{name}")
    if echo:
        print_labelled(out, name)
    return out


def session_news(spark: SparkSession, input_folder: str, output: str, checkpoint: str,
                 echo: bool = True) -> DataFrame:
    """Trade sessions with the industry's news as it stood at session end."""
    return _batch_job(plans.session_news(spark, input_folder), spark, output, "session_news", echo)


def session_enrich(spark: SparkSession, input_folder: str, output: str, checkpoint: str,
                   echo: bool = True) -> DataFrame:
    """Trade sessions with current company and customer names."""
    return _batch_job(plans.session_enrich(spark, input_folder), spark, output, "session_enrich", echo)


def alerts(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Event-time alerts every 15 seconds with the symbol's full state."""
    return _batch_job(plans.stock_performance_alerts(spark, input_folder), spark, output, "alerts", False)


def alerts_stream(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """The same alerts over the trade stream, each tick fired when the
    watermark passes it; per-symbol state lives in the checkpoint."""
    from logtide.streaming.stateful import stream_alert_ticks
    ticks = stream_alert_ticks(read_table_stream(spark, input_folder, "trade_records"))
    runner.append_to_table(ticks, f"{output}/alerts", f"{checkpoint}/alerts")
    return runner.read_parquet_or_empty(spark, f"{output}/alerts", ticks.schema)


def cogroup(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Each symbol's clicks and trades per 15 seconds of event time, two lists
    per non-empty group; a key's lists start empty in every interval."""
    return _batch_job(plans.cogroup_flush(spark, input_folder), spark, output, "cogrouped", False)


def price_bars(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """One-minute price bars per symbol."""
    return _batch_job(plans.price_bars(spark, input_folder), spark, output, "price_bars", False)


def holdings(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Each client's holdings at the latest prices."""
    return _batch_job(plans.client_holdings(spark, input_folder), spark, output, "holdings", False)


def gains(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Each sale's realised profit, oldest shares sold first."""
    return _batch_job(plans.realised_gains(spark, input_folder), spark, output, "gains", False)


def news_impact(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Shares and prices of an industry before and after each headline."""
    return _batch_job(plans.news_impact(spark, input_folder), spark, output, "news_impact", False)


def click_lead(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """How clicks on a symbol go with its trades up to a minute later."""
    return _batch_job(plans.click_trade_lead(spark, input_folder), spark, output, "click_lead", False)


def session_corrections(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Count sessions of the trades that came in time, set late trades aside, and
    correct the stored sessions by them.  Returns the corrections."""
    raw = plans.raw_trades(spark, input_folder)
    flagged = write_table(operators.late_flags(raw, keep=raw.columns), f"{output}/flagged")
    late = write_table(flagged.where("late").drop("late"), f"{output}/late")
    on_time = flagged.where(~F.col("late")).drop("late")
    live = write_table(operators.session_counts(on_time), f"{output}/sessions")
    corrections = write_table(operators.session_corrections(live, on_time, late), f"{output}/corrections")
    write_table(operators.corrected_sessions(live, corrections), f"{output}/sessions")
    return corrections


def wallclock(spark: SparkSession, input_folder: str, output: str, checkpoint: str,
              interval_seconds: int = 10, threshold_pct: float = 0.02,
              stamp_wall_clock: bool = False, ticks: int = 2) -> DataFrame:
    """Alerts on the wall clock: every ``interval_seconds`` each symbol whose
    latest differential reaches the threshold is emitted (10 s at 0.02 %, or
    the metrics variant, 5 s at 0.05 % with trades stamped on arrival).  Ends
    after ``ticks`` intervals; state stays in the checkpoint for the next run."""
    stream = read_table_stream(spark, input_folder, "trade_records")
    alerts_df = stream_wallclock_alerts(stream, interval_seconds, threshold_pct, stamp_wall_clock)
    run_ticks(alerts_df.writeStream.format("parquet").option("path", f"{output}/wallclock_alerts")
              .option("checkpointLocation", f"{checkpoint}/wallclock"), interval_seconds, ticks)
    return runner.read_parquet_or_empty(spark, f"{output}/wallclock_alerts", alerts_df.schema)


JOBS = {"top5": top5, "ticker-table": ticker_table, "session-news": session_news,
        "session-enrich": session_enrich, "alerts": alerts, "alerts-stream": alerts_stream,
        "cogroup": cogroup, "price-bars": price_bars, "holdings": holdings,
        "gains": gains, "news-impact": news_impact, "click-lead": click_lead,
        "session-corrections": session_corrections, "wallclock": wallclock}


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    job = argv.pop(0)
    args = job_arguments(f"trading job {job}", argv)
    spark = job_session(f"trading-{job}", args.master, args.checkpoint)
    JOBS[job](spark, args.input, args.output, args.checkpoint)


if __name__ == "__main__":
    main()

"""The retail and trading applications on live streams.

Every job takes in what its input holds now and keeps its state below the checkpoint and
output locations, so the next run goes on where the last one ended.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.jobs.common import job_arguments, job_session, print_labelled
from logtide.operators import joins, retail, trading
from logtide.plans.retail import CORRELATION_WINDOW_SECONDS, OUTER_WINDOW_SECONDS
from logtide.plans.trading import sessions_with_names, sessions_with_news
from logtide.schemas import ddl_schema
from logtide.sources.tables import POSITION, read_table_stream
from logtide.streaming import in_order, runner
from logtide.streaming.cogroup_flush import stream_cogroup_flush
from logtide.streaming.industry_totals import IndustryTotals
from logtide.streaming.live_sessions import NEWS, SESSIONS, SessionNews
from logtide.streaming.positions import drain_once
from logtide.streaming.queries import deduplicated, no_action, purchase_sides, stream_pairs
from logtide.streaming.store import StoreRules, write_routes

ROUTED = ddl_schema("output STRING, log_partition INT, log_offset BIGINT, out_key STRING, totalRewardPoints BIGINT")


def _write(rows: DataFrame, path: str, batch_id: int, label: str | None) -> None:
    """Write a batch once, and print it from where it was written if it has a label."""
    runner.write_batch(rows, path, batch_id)
    if label:
        print_labelled(runner.read_once(rows.sparkSession, f"{path}/batch_id={batch_id}", rows.schema), label)


def _deliver(stream: DataFrame, path: str, checkpoint: str, label: str | None) -> DataFrame:
    """Write (and print) every batch of a stream, and read all of them back."""
    runner.drain(stream.writeStream.foreachBatch(lambda rows, batch_id: _write(rows, path, batch_id, label))
                 .option("checkpointLocation", checkpoint))
    return runner.read_batches(stream.sparkSession, path, stream.schema)


def _trades(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicated(read_table_stream(spark, folder, "trade_records"), time_col="transactionTimestamp")


def cogroup(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Each symbol's clicks and trades of every complete 15-second interval."""
    groups = stream_cogroup_flush(*(read_table_stream(spark, input_folder, t) for t in ("click_records", "trade_records")))
    runner.append_to_table(groups, f"{output}/cogrouped", f"{checkpoint}/cogrouped")
    return runner.read_parquet_or_empty(spark, f"{output}/cogrouped", groups.schema)


def session_news(spark: SparkSession, input_folder: str, output: str, checkpoint: str,
                 echo: bool = True) -> DataFrame:
    """Closed trade sessions with the industry's news as it stood at each one's end."""
    path, label = f"{output}/session_news", "session_news" if echo else None
    news = SessionNews(spark, f"{output}/news_history", lambda rows, batch_id: _write(rows, path, batch_id, label))
    merged = news.merge(_trades(spark, input_folder), read_table_stream(spark, input_folder, "news_feed"))
    runner.drain(merged.writeStream.foreachBatch(news.add).option("checkpointLocation", f"{checkpoint}/session_news"))
    schema = sessions_with_news(spark.createDataFrame([], SESSIONS), spark.createDataFrame([], NEWS)).schema
    return runner.read_batches(spark, path, schema)


def session_enrich(spark: SparkSession, input_folder: str, output: str, checkpoint: str,
                   echo: bool = True) -> DataFrame:
    """Closed trade sessions with the names that the lookups hold when each is emitted."""
    path, label = f"{output}/session_enrich", "session_enrich" if echo else None

    def enrich(sessions: DataFrame, batch_id: int) -> None:
        _write(sessions_with_names(sessions, spark, input_folder), path, batch_id, label)

    runner.drain(trading.session_counts(_trades(spark, input_folder)).writeStream.foreachBatch(enrich)
                 .option("checkpointLocation", f"{checkpoint}/session_enrich"))
    schema = sessions_with_names(spark.createDataFrame([], SESSIONS), spark, input_folder).schema
    return runner.read_batches(spark, path, schema)


def purchase_join(spark: SparkSession, input_folder: str, output: str, checkpoint: str,
                  window_seconds: int = int(OUTER_WINDOW_SECONDS), echo: bool = True) -> DataFrame:
    """Coffee and electronics purchases of a customer merged if the window holds both;
    one without a partner follows once none can come any more."""
    masked = retail.mask_cards(read_table_stream(spark, input_folder, "purchase_records"))
    pairs = joins.correlate(stream_pairs(*purchase_sides(masked), window_seconds, "full_outer"))
    return _deliver(pairs, f"{output}/correlated", f"{checkpoint}/correlated", "correlated" if echo else None)


def store(spark: SparkSession, input_folder: str, output: str, checkpoint: str,
          rules: StoreRules | None = None, echo: bool = True) -> DataFrame:
    """Masked purchases sent to every output, running rewards, and correlated pairs.

    Returns each written record's position with its output and key; pairs lie in an
    output of their own.  ``rules`` hold the caller's branches, filter and reward key.
    """
    rules = rules or StoreRules()
    masked = retail.mask_cards(read_table_stream(spark, input_folder, "purchase_records"))
    printed = {"patterns", "purchases"} if echo else set()
    drain_once(masked, write_routes(
        rules, lambda rows, name, batch_id: _write(rows, f"{output}/{name}", batch_id, name if name in printed else None),
        lambda rows: rows.foreachPartition(no_action)), f"{output}/seen", f"{checkpoint}/routes")
    in_order.running_rewards(
        spark, masked, lambda rows, batch_id: _write(rows, f"{output}/rewards", batch_id, "rewards" if echo else None),
        f"{output}/reward_totals", f"{checkpoint}/rewards", rules.reward_key)
    rewards = runner.read_batches(spark, f"{output}/rewards", in_order.REWARDS)
    pairs = stream_pairs(*purchase_sides(masked), int(CORRELATION_WINDOW_SECONDS), "inner")
    _deliver(joins.correlate(pairs), f"{output}/pairs", f"{checkpoint}/pairs", "pairs" if echo else None)

    written = rewards.select(F.lit("rewards").alias("output"), *POSITION, F.col("customerId").alias("out_key"),
                             "totalRewardPoints")
    keyed = ddl_schema("log_partition INT, log_offset BIGINT, out_key STRING")
    for name in rules.outputs():
        written = written.unionByName(runner.read_batches(spark, f"{output}/{name}", keyed).withColumns(
            {"output": F.lit(name), "totalRewardPoints": F.lit(None).cast("bigint")}))
    return written.select(*ROUTED.fieldNames())


def industry_totals(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Symbols and shares by industry, kept current over the trade stream."""
    totals = IndustryTotals(spark, f"{output}/industry_totals")
    drain_once(read_table_stream(spark, input_folder, "trade_records"), totals.add,
               f"{output}/industry_totals/seen", f"{checkpoint}/industry_totals")
    return totals.industries.current()


JOBS = {"cogroup": cogroup, "session-news": session_news, "session-enrich": session_enrich,
        "join": purchase_join, "store": store, "industry-totals": industry_totals}


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    job = argv.pop(0)
    args = job_arguments(f"live job {job}", argv)
    spark = job_session(f"live-{job}", args.master, args.checkpoint)
    JOBS[job](spark, args.input, args.output, args.checkpoint)


if __name__ == "__main__":
    main()

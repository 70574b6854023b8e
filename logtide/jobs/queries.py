"""The applications as queries over a folder: each runs the job with outputs
and checkpoints in a fresh folder of the shared work root and returns the
job's main output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.jobs import ingest, live, retail, trading, wire
from logtide.operators import beer as beer_ops
from logtide.operators import retail as retail_ops
from logtide.plans import ingest as ingest_plans
from logtide.plans import retail as retail_plans
from logtide.schemas import TRADE_COLUMNS
from logtide.sources import incremental, json_codec
from logtide.session import ship_package, use_stream_settings, use_utc, work_dir
from logtide.sources.tables import read_table
from logtide.streaming.runner import write_once

# Interval seconds and threshold percent of the alerts that stamp trades on arrival.
METRICS = (5, 0.05)


def _run(spark: SparkSession, folder: str, name: str, job) -> DataFrame:
    use_stream_settings(spark)
    ship_package(spark)
    base = work_dir(spark, name)
    return job(spark, folder, f"{base}/output", f"{base}/checkpoint")


def yelling_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "yelling_job", ingest.yelling)


def retail_fanout_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "retail_fanout_job", retail.fanout)


def retail_rewards_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "retail_rewards_job", retail.store)


def retail_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "retail_join_job", retail.join)


def retail_json_fanout_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "retail_json_fanout_job", retail.json_fanout)


def beer_currency_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "beer_currency_job", ingest.beer_routing)


def db_stock_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "db_stock_counts_job", ingest.db_stock_counts)


def share_volume_top5_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "share_volume_top5_job", trading.top5)


def ticker_table_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "ticker_table_stream_job", trading.ticker_table)


def session_news_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "session_news_job", trading.session_news)


def session_enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "session_enrich_job", trading.session_enrich)


def stock_performance_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "stock_performance_alerts_job", trading.alerts)


def click_trade_cogroup_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "click_trade_cogroup_job", trading.cogroup)


def beer_currency_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "beer_currency_stream_job", ingest.beer_routing_stream)


def price_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "price_bars_job", trading.price_bars)


def client_portfolio_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "client_portfolio_job", trading.holdings)


def department_affinity_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "department_affinity_job", retail.affinity)


def topic_bytes_decode(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "topic_bytes_decode", wire.decode)


def share_counts_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "share_counts_topic_job", wire.share_counts)


def txn_topic_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "txn_topic_audit_job", wire.audit)


def txn_polls_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "txn_polls_job", wire.polls)


def txn_catchup_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "txn_catchup_job", wire.catch_up)


def session_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "session_corrections_job", trading.session_corrections)


def card_misuse_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "card_misuse_job", retail.card_misuse)


def purchase_offers_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "purchase_offers_job", retail.offers)


def realised_gains_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "realised_gains_job", trading.gains)


def news_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "news_impact_job", trading.news_impact)


def click_trade_lead_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "click_trade_lead_job", trading.click_lead)


def payload_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "payload_schema_job", wire.payload_schema)


def cogroup_flush_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "cogroup_flush_stream", live.cogroup)


def session_news_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "session_news_stream_job", live.session_news)


def session_enrich_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "session_enrich_stream_job", live.session_enrich)


def retail_join_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "retail_join_stream_job", live.purchase_join)


def retail_rewards_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "retail_rewards_stream_job", live.store)


def regroup_table_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "regroup_table_stream", live.industry_totals)


def processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Trades with the record time replaced by the wall clock at processing."""
    use_utc(spark)
    trades = read_table(spark, folder, "trade_records")
    return trades.withColumn("record_ts", F.current_timestamp())


def alerts_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of two wall-clock ticks, ten seconds apart."""
    return _run(spark, folder, "alerts_processing_time", trading.wallclock)


def stock_performance_wallclock_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "stock_performance_wallclock_job", trading.wallclock)


def stock_performance_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of two ticks five seconds apart, with trades stamped on arrival."""
    return _run(spark, folder, "stock_performance_metrics_job", partial(
        trading.wallclock, interval_seconds=METRICS[0], threshold_pct=METRICS[1], stamp_wall_clock=True))


def _split_outputs(spark: SparkSession, name: str, df: DataFrame, column: str) -> str:
    """Write one output per distinct value of ``column`` (values known in
    advance) under a fresh work folder; returns the folder."""
    base = work_dir(spark, name)
    values = {"branch": ("coffee", "electronics"), "route": ("domestic", "international")}[column]
    for value in values:
        write_once(df.where(F.col(column) == F.lit(value)), f"{base}/{value}")
    return base


def branch_department(spark: SparkSession, folder: str) -> DataFrame:
    """Department branches, each also written to its own output keyed by
    customer id."""
    rows = retail_plans.branch_department(spark, folder)
    keyed = retail_ops.branch_departments(retail_plans.purchases(spark, folder)).withColumn(
        "out_key", F.col("customerId"))
    _split_outputs(spark, "branch_department", keyed, "branch")
    return rows


def currency_route(spark: SparkSession, folder: str) -> DataFrame:
    """Routes of beer sales, each route also written to its own output."""
    rows = ingest_plans.currency_route(spark, folder)
    _split_outputs(spark, "currency_route", rows, "route")
    return rows


def event_time_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired record times; records with no valid earlier time are written
    to a rejects output and left out of the result."""
    use_utc(spark)
    repaired = beer_ops.repair_record_time(read_table(spark, folder, "beer_records"))
    write_once(repaired.where(F.col("event_ms").isNull()), f"{work_dir(spark, 'event_time_fallback')}/rejects")
    return repaired.where(F.col("event_ms").isNotNull()).select(
        "log_partition", "log_offset", "record_ms", "event_ms")


def json_skip_corrupt(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded trade payloads; undecodable records are written with their
    position and raw value to a rejects table, and decoding goes on."""
    rows, rejects = json_codec.decode_trades(ingest_plans.payloads(spark, folder, ingest_plans.DB_TRADE_TOPIC))
    write_once(rejects.select("topic", "log_partition", "log_offset", "record_key", "value"),
               f"{work_dir(spark, 'json_skip_corrupt')}/rejects")
    return rows.select("log_partition", "log_offset", "record_key", *TRADE_COLUMNS)


def source_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Database rows above the saved mark (none saved yet: every row), written
    to an output before the new mark is saved."""
    use_utc(spark)
    base = work_dir(spark, "source_incremental")
    rows, _ = incremental.fetch_increment(read_table(spark, folder, "txn_rows"), f"{base}/output",
                                          incremental.MarkStore(f"{base}/marks"))
    return rows

"""Stock-trade queries over ``trade_records`` and its lookup and news feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import joins, market, trading
from logtide.operators.scan import spread
from logtide.session import use_utc
from logtide.sources import lookups
from logtide.schemas import TRADE_COLUMNS
from logtide.sources.tables import POSITION, distinct_columns, read_table


def trades(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Trade records with re-delivered copies collapsed, keeping the position
    and the named columns (all when none are named)."""
    use_utc(spark)
    return distinct_columns(read_table(spark, folder, "trade_records"), columns)


TOTAL_COLUMNS = ("symbol", "shares", "industry", "transactionTimestamp")
COUNT_COLUMNS = ("customerId", "symbol", "industry", "transactionTimestamp")


def raw_trades(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "trade_records")


def share_volume(spark: SparkSession, folder: str) -> DataFrame:
    return trading.share_volume(trades(spark, folder, "symbol", "shares", "industry"))


def transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trading.transaction_summary(trades(spark, folder, "customerId", "symbol", "industry"))


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    return trading.drop_null_keys(trades(spark, folder))


def reduce_share_volume(spark: SparkSession, folder: str) -> DataFrame:
    return trading.share_totals(trades(spark, folder, *TOTAL_COLUMNS))


def aggregate_shares(spark: SparkSession, folder: str) -> DataFrame:
    return trading.shares_by_key(trades(spark, folder, "record_key", "shares"))


def regroup_table(spark: SparkSession, folder: str) -> DataFrame:
    return trading.industry_totals(trading.share_totals(trades(spark, folder, *TOTAL_COLUMNS)))


def reduce_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return trading.first_trade_with_total(trades(spark, folder, *TRADE_COLUMNS))


def buy_sell_totals(spark: SparkSession, folder: str) -> DataFrame:
    return trading.buy_sell_totals(trades(spark, folder, "symbol", "sharePrice", "shares", "purchase"))


def table_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return trading.share_changelog(raw_trades(spark, folder))


def top_k_by_industry(spark: SparkSession, folder: str, k: int = trading.TOP_K) -> DataFrame:
    return trading.top_k_by_industry(trading.share_totals(trades(spark, folder, *TOTAL_COLUMNS)), k)


def leaderboard(spark: SparkSession, folder: str, k: int = trading.TOP_K) -> DataFrame:
    return trading.leaderboard(top_k_by_industry(spark, folder, k))


def performance(spark: SparkSession, folder: str, ends: Column | None = None) -> DataFrame:
    return trading.trade_performance(raw_trades(spark, folder), ends=ends)


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return performance(spark, folder).select(
        "symbol", *POSITION, "currentPrice", "currentShareVolume", "currentAveragePrice",
        "currentAverageVolume", "sharePriceLookback", "shareVolumeLookback")


def differential(spark: SparkSession, folder: str) -> DataFrame:
    return performance(spark, folder).select("symbol", *POSITION, "priceDifferential",
                                             "shareDifferential")


def performance_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return trading.performance_snapshot(performance(spark, folder, F.lit(0)))


def alerts_event_time(spark: SparkSession, folder: str) -> DataFrame:
    fields = ["priceDifferential", "shareDifferential"]
    return stock_performance_alerts(spark, folder, fields).select("tick", "symbol", *fields)


def stock_performance_alerts(spark: SparkSession, folder: str,
                             fields: Sequence[str] = trading.STATE_FIELDS) -> DataFrame:
    """Alerts carrying the symbol's performance state at each tick."""
    return trading.event_time_alerts(performance(spark, folder, trading.tick_after()), fields=fields,
                                     rows=raw_trades(spark, folder).count())


def session_count(spark: SparkSession, folder: str) -> DataFrame:
    return trading.session_counts(trades(spark, folder, *COUNT_COLUMNS))


def tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    return trading.window_counts(trades(spark, folder, *COUNT_COLUMNS))


def hopping_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade counts in several windows, so a task gets whole keys and few rows."""
    raw = raw_trades(spark, folder)
    rows = spread(raw.select(*POSITION, *COUNT_COLUMNS), raw.count(), *trading.SESSION_KEY).distinct()
    return trading.window_counts(rows, advance_seconds=trading.WINDOW_ADVANCE_SECONDS)


def late_data(spark: SparkSession, folder: str) -> DataFrame:
    return trading.late_flags(raw_trades(spark, folder))


def tagged_union(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return trading.tagged_union(read_table(spark, folder, "click_records"),
                                read_table(spark, folder, "trade_records"))


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return distinct_columns(read_table(spark, folder, "click_records"), ("record_key", "symbol", "link", "timestamp"))


def cogroup(spark: SparkSession, folder: str) -> DataFrame:
    return trading.cogroup(clicks(spark, folder), trades(spark, folder, "record_key", *TRADE_COLUMNS))


def cogroup_flush(spark: SparkSession, folder: str,
                  flush_seconds: int = trading.FLUSH_SECONDS) -> DataFrame:
    return trading.cogroup(clicks(spark, folder), trades(spark, folder, "record_key", *TRADE_COLUMNS),
                           flush_seconds)


def company_lookup(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return lookups.latest_values(read_table(spark, folder, "company_feed"))


def client_lookup(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return lookups.latest_values(read_table(spark, folder, "client_feed"))


def table_global(spark: SparkSession, folder: str) -> DataFrame:
    return (company_lookup(spark, folder).select(F.lit("companies").alias("lookup"), "key", "value")
            .unionByName(client_lookup(spark, folder).select(F.lit("clients").alias("lookup"),
                                                             "key", "value")))


def table_latest(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return lookups.latest_tickers(read_table(spark, folder, "ticker_records")).select(
        "record_key", "price", "symbol")


def enrich_names(df: DataFrame, spark: SparkSession, folder: str, symbol: str,
                 customer: str) -> DataFrame:
    """Attach the current company name and customer name; misses stay null."""
    with_company = lookups.lookup_left(df, company_lookup(spark, folder), symbol, "companyName")
    return lookups.lookup_left(with_company, client_lookup(spark, folder), customer, "customerName")


def lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    t = trades(spark, folder, "symbol", "customerId")
    return enrich_names(t, spark, folder, "symbol", "customerId").select(
        *POSITION, "symbol", "customerId", "companyName", "customerName")


def news(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "news_feed")


def asof_join_news(spark: SparkSession, folder: str) -> DataFrame:
    t = raw_trades(spark, folder).select(*POSITION, "symbol", "industry", "transactionTimestamp")
    return joins.asof_latest(
        t, news(spark, folder), left_key="industry", left_time="transactionTimestamp",
        right_key="record_key", right_time="record_ts", right_value="value",
        left_tiebreak=POSITION, right_tiebreak=POSITION, out="news")


def sessions_with_news(sessions: DataFrame, feed: DataFrame) -> DataFrame:
    """Each session with its industry's news as it stood at the session's end, and a
    message that states both."""
    keys = ["customerId", "symbol", "industry", "session_start"]
    with_news = joins.asof_latest(
        sessions, feed, left_key="industry", left_time="session_end",
        right_key="record_key", right_time="record_ts", right_value="value",
        left_tiebreak=keys, right_tiebreak=POSITION, out="news")
    count = F.col("count").cast("string")
    message = F.concat(count, F.lit(" shares purchased "), count, F.lit(" related news "),
                       F.coalesce(F.col("news"), F.lit("null")))
    return with_news.withColumn("message", message).select(
        *keys, "session_end", "count", "news", "message")


def session_news(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with the industry's news as it stood at the session's end."""
    return sessions_with_news(session_count(spark, folder), news(spark, folder))


def sessions_with_names(sessions: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Each session with the company and customer names that the lookups hold now."""
    s = sessions.select(
        "customerId", F.col("symbol").alias("stockTicker"), "industry",
        F.col("session_start").alias("window_start"), F.col("session_end").alias("window_end"),
        F.col("count").alias("summaryCount"))
    return enrich_names(s, spark, folder, "stockTicker", "customerId").select(
        "customerId", "stockTicker", "industry", "window_start", "window_end", "summaryCount",
        "customerName", "companyName")


def session_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with current company and customer names."""
    return sessions_with_names(session_count(spark, folder), spark, folder)


def price_bars(spark: SparkSession, folder: str, interval: str = market.BAR_INTERVAL) -> DataFrame:
    return market.price_bars(trades(spark, folder, "symbol", "sharePrice", "shares", "transactionTimestamp"),
                             interval)


def client_holdings(spark: SparkSession, folder: str) -> DataFrame:
    rows = trades(spark, folder, "customerId", "symbol", "shares", "sharePrice", "purchase")
    return market.client_holdings(rows, table_latest(spark, folder), client_lookup(spark, folder))


def realised_gains(spark: SparkSession, folder: str) -> DataFrame:
    return market.realised_gains(raw_trades(spark, folder).select(
        *POSITION, "customerId", "symbol", "shares", "sharePrice", "purchase", "transactionTimestamp"))


def news_impact(spark: SparkSession, folder: str, span_seconds: int = market.NEWS_SPAN_SECONDS) -> DataFrame:
    rows = trades(spark, folder, "symbol", "industry", "shares", "sharePrice", "transactionTimestamp")
    return market.news_impact(distinct_columns(read_table(spark, folder, "news_feed")), rows, span_seconds,
                              raw_trades(spark, folder).count())


def click_trade_lead(spark: SparkSession, folder: str) -> DataFrame:
    clicks = distinct_columns(read_table(spark, folder, "click_records"), ["record_key", "timestamp"])
    return market.click_trade_lead(clicks, trades(spark, folder, "record_key", "transactionTimestamp"))

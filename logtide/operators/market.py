"""Prices, holdings, gains and the effect of news and clicks over stock trades
(copies already removed)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.operators.moments import around_moments
from logtide.operators.scan import DEFAULT_CHUNK_ROWS, Running, ordered_scan, spread
from logtide.sources.lookups import lookup_left

POSITION = ["log_partition", "log_offset"]
BAR_INTERVAL = "1 minute"
MICROS = 1_000_000
NEWS_SPAN_SECONDS = 15 * 60
# Length of time, in spans, whose headlines are worked out together.
STRETCH_SPANS = 8
# Trades in all for which an industry's symbols are split once more.
PART_ROWS = 10_000_000
IMPACT = "industry string, at bigint, before bigint, after bigint, symbols bigint, ratios double"
LEAD_INTERVAL_SECONDS = 15
LEAD_LAGS = 4
SALE = "struct<log_partition:int,log_offset:bigint>"


def _finite(value: Column) -> Column:
    return F.abs(value) < F.lit(float("inf"))


def price_bars(trades: DataFrame, interval: str = BAR_INTERVAL) -> DataFrame:
    """Opening, highest, lowest and closing price, volume and volume-weighted
    price of each symbol per interval of trade time.

    Bars are aligned to the epoch and half-open.  Trades without a symbol, a time
    or a finite price are ignored; null shares count 0.  Partial aggregates run
    before the shuffle, so a hot symbol sends one row per bar and task.
    """
    order = [F.col("transactionTimestamp"), *[F.col(c) for c in POSITION]]
    first = F.min(F.struct(*order, "sharePrice"))
    last = F.max(F.struct(*order, "sharePrice"))
    shares = F.coalesce("shares", F.lit(0)).cast("bigint")
    bars = (trades.where(F.col("symbol").isNotNull() & F.col("transactionTimestamp").isNotNull()
                         & _finite(F.col("sharePrice")))
            .groupBy("symbol", F.window("transactionTimestamp", interval).alias("w"))
            .agg(first.alias("f"), F.max("sharePrice").alias("high"), F.min("sharePrice").alias("low"),
                 last.alias("l"), F.sum(shares).alias("volume"),
                 F.sum(F.col("sharePrice") * shares).alias("traded"), F.count(F.lit(1)).alias("trades")))
    return bars.select("symbol", F.col("w.start").alias("bar_start"), F.col("f.sharePrice").alias("open"),
                       "high", "low", F.col("l.sharePrice").alias("close"), "volume",
                       F.try_divide("traded", "volume").alias("vwap"), "trades")


def client_holdings(trades: DataFrame, tickers: DataFrame, clients: DataFrame) -> DataFrame:
    """Each client's net shares per symbol, money spent and earned, and the value
    at the symbol's latest price.

    ``tickers`` holds ``record_key`` and ``price``, ``clients`` a ``key`` and
    ``value`` (the name); a miss in either leaves nulls.  Trades with a null among
    customer, symbol, shares, price and side, or without a finite price, are ignored.
    """
    known = trades.where(
        F.col("customerId").isNotNull() & F.col("symbol").isNotNull() & F.col("shares").isNotNull()
        & F.col("purchase").isNotNull() & _finite(F.col("sharePrice")))
    shares, amount = F.col("shares").cast("bigint"), F.col("shares") * F.col("sharePrice")
    held = known.groupBy("customerId", "symbol").agg(
        F.sum(F.when(F.col("purchase"), shares).otherwise(-shares)).alias("netShares"),
        F.sum(F.when(F.col("purchase"), amount).otherwise(0.0)).alias("spent"),
        F.sum(F.when(F.col("purchase"), 0.0).otherwise(amount)).alias("earned"))
    priced = lookup_left(held, tickers.select(F.col("record_key").alias("key"), F.col("price").alias("value")),
                         "symbol", "price")
    valued = priced.withColumn("marketValue", F.col("netShares") * F.col("price"))
    return lookup_left(valued, clients, "customerId", "customerName")


def realised_gains(trades: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each sale's profit, its shares taken from the client's oldest ones of the symbol.

    Shares of a client and symbol are numbered in the order bought.  A sale takes the
    next numbers not yet taken, so buys and sales are ranges of one number line, and
    the cost sums the prices of the pieces between their borders.  Shares sold beyond
    those held stay unmatched.  All steps are ordered scans, so a busy client's trades
    spread over many tasks.  Trades with a null or unusable value are ignored.
    """
    key = ["customerId", "symbol"]
    known = trades.where(
        F.col("customerId").isNotNull() & F.col("symbol").isNotNull() & (F.col("shares") > 0)
        & _finite(F.col("sharePrice")) & F.col("purchase").isNotNull() & F.col("transactionTimestamp").isNotNull())
    order = [F.col("transactionTimestamp"), *[F.col(c) for c in POSITION]]
    time, shares, buys = F.unix_micros("transactionTimestamp"), F.col("shares").cast("bigint"), F.col("purchase")
    summed = ordered_scan(
        known, key, order, time, distinct_on=POSITION, chunk_rows=chunk_rows,
        running=[Running("_bought", "sum", F.when(buys, shares)), Running("_sold", "sum", F.when(~buys, shares))])
    # Shares sold so far without being held: the furthest that sales ever ran ahead of buys.
    ahead = F.col("_sold") - F.col("_bought")
    short = ordered_scan(summed, key, order, time, chunk_rows=chunk_rows, running=[
        Running("_short", "max", ahead), Running("_short_before", "max", ahead, inclusive=False)])
    lacking, before = (F.greatest(F.col(c), F.lit(0)) for c in ("_short", "_short_before"))
    taken_to = F.col("_sold") - lacking
    placed = short.withColumns({"_matched": F.when(~buys, shares - lacking + before), "_to": taken_to})

    sale = F.struct(*POSITION)
    borders = F.when(buys, F.array(F.struct(
        (F.col("_bought") - shares).alias("at"), F.lit(1).alias("kind"), F.lit(None).cast(SALE).alias("sale")))).when(
        F.col("_matched") > 0, F.array(
            F.struct((F.col("_to") - F.col("_matched")).alias("at"), F.lit(2).alias("kind"), sale.alias("sale")),
            F.struct(F.col("_to").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast(SALE).alias("sale"))))
    lines = placed.select(*key, F.col("sharePrice").alias("_price"), F.explode(borders).alias("b")).select(
        *key, "_price", "b.*")
    at, kind = F.col("at"), F.col("kind")
    pieces = ordered_scan(lines, key, [at, kind], at, chunk_rows=chunk_rows, running=[
        Running("_from", "max", at, inclusive=False),
        Running("_cost", "last", F.col("_price"), when=kind == 1, inclusive=False),
        Running("_sale", "last", F.col("sale"), when=kind != 1, inclusive=False)])
    costs = (pieces.where(F.col("_sale").isNotNull() & (at > F.col("_from"))).groupBy("_sale")
             .agg(F.sum((at - F.col("_from")) * F.col("_cost")).alias("cost"))
             .select("_sale.*", "cost"))
    proceeds = F.col("_matched") * F.col("sharePrice")
    cost = F.coalesce("cost", F.lit(0.0))
    return placed.where(~buys).join(costs, POSITION, "left").select(
        *POSITION, *key, shares.alias("sharesSold"), F.col("_matched").alias("sharesMatched"), cost.alias("cost"),
        proceeds.alias("proceeds"), (proceeds - cost).alias("profit"))


def news_impact(news: DataFrame, trades: DataFrame, span_seconds: int = NEWS_SPAN_SECONDS,
                rows: int = 0) -> DataFrame:
    """Shares traded and the change of prices in an industry before and after each headline.

    Trades and headlines meet in groups of an industry, some of its symbols and a stretch
    of several spans; trades near a border go to both stretches.  In a group the work grows
    with trades plus headlines, not with their pairs.  ``rows`` is the most trades there
    can be; with it, groups and tasks grow in number with the input, not in size.
    """
    span = span_seconds * MICROS
    stretch = F.lit(STRETCH_SPANS * span)
    known = trades.where(
        F.col("symbol").isNotNull() & F.col("industry").isNotNull() & F.col("shares").isNotNull()
        & (F.col("sharePrice") > 0) & _finite(F.col("sharePrice")) & F.col("transactionTimestamp").isNotNull())
    parts = 1 + rows // PART_ROWS
    time = F.col("time")
    placed = known.select(
        "industry", "symbol", F.unix_micros("transactionTimestamp").alias("time"),
        F.col("shares").cast("bigint").alias("shares"), F.col("sharePrice").alias("price"),
        F.pmod(F.xxhash64("symbol"), F.lit(parts)).cast("int").alias("part")).withColumn(
        "stretch", F.explode(F.sequence(F.floor((time - span) / stretch), F.floor((time + span) / stretch))))
    heads = news.where(F.col("record_key").isNotNull() & F.col("value").isNotNull()).select(
        *POSITION, F.col("record_key").alias("industry"), F.col("value").alias("news"),
        F.unix_micros("record_ts").alias("at"))
    moments = heads.where(F.col("at").isNotNull()).select("industry", "at").distinct().select(
        "industry", "at", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.floor(F.col("at") / stretch).alias("stretch"))
    group = ["industry", "stretch", "part"]
    sums = (spread(placed, rows, *group).groupBy(*group).cogroup(spread(moments, rows, *group).groupBy(*group))
            .applyInArrow(around_moments(span), IMPACT)
            .groupBy("industry", "at").agg(*[F.sum(c).alias(c) for c in ("before", "after", "symbols", "ratios")]))
    none = F.lit(0).cast("bigint")
    return heads.join(sums, ["industry", "at"], "left").select(
        *POSITION, "industry", "news", F.coalesce("before", none).alias("sharesBefore"),
        F.coalesce("after", none).alias("sharesAfter"), F.coalesce("symbols", none).alias("symbols"),
        F.try_divide("ratios", "symbols").alias("priceRatio"))


def click_trade_lead(clicks: DataFrame, trades: DataFrame, interval_seconds: int = LEAD_INTERVAL_SECONDS,
                     lags: int = LEAD_LAGS) -> DataFrame:
    """How each symbol's clicks go with its trades up to ``lags`` intervals later.

    Pearson correlation over all intervals from the earliest to the latest event of any
    symbol.  Only intervals with events are stored: the empty ones add nothing to the
    sums, which are whole numbers, so a constant side is told exactly.
    """
    step = interval_seconds * MICROS

    def events(rows: DataFrame, time: str, clicked: int) -> DataFrame:
        return rows.where(F.col("record_key").isNotNull() & F.col(time).isNotNull()).select(
            F.col("record_key").alias("symbol"), F.floor(F.unix_micros(time) / F.lit(step)).alias("i"),
            F.lit(clicked).alias("click"))

    counts = (events(clicks, "timestamp", 1).unionByName(events(trades, "transactionTimestamp", 0))
              .groupBy("symbol", "i").agg(F.sum("click").alias("x"), F.sum(1 - F.col("click")).alias("y")))
    span = counts.agg(F.min("i"), F.max("i")).first()
    first, last = span if span[0] is not None else (0, 0)
    lag, i = F.col("lag"), F.col("i")
    # An interval's clicks stay in place; its trades move back by the lag to meet them.
    spread = counts.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lags))))
    x = spread.select("symbol", "lag", "i", F.when(i + lag <= last, F.col("x")).otherwise(0).alias("x"), F.lit(0).alias("y"))
    y = spread.select("symbol", "lag", (i - lag).alias("i"), F.lit(0).alias("x"),
                      F.when(i - lag >= first, F.col("y")).otherwise(0).alias("y"))
    met = x.unionByName(y).groupBy("symbol", "lag", "i").agg(F.sum("x").alias("x"), F.sum("y").alias("y"))
    sums = met.groupBy("symbol", "lag").agg(*[
        F.sum(value).cast("decimal(38,0)").alias(name) for name, value in {
            "sx": F.col("x"), "sy": F.col("y"), "sxx": F.col("x") * F.col("x"), "syy": F.col("y") * F.col("y"),
            "sxy": F.col("x") * F.col("y")}.items()])
    n = (F.lit(last - first + 1) - lag).cast("decimal(38,0)")
    spread_x = n * F.col("sxx") - F.col("sx") * F.col("sx")
    spread_y = n * F.col("syy") - F.col("sy") * F.col("sy")
    shared = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    correlation = F.when((n > 0) & (spread_x > 0) & (spread_y > 0),
                         shared / F.sqrt(spread_x.cast("double")) / F.sqrt(spread_y.cast("double")))
    totals = counts.groupBy("symbol").agg(F.sum("x").alias("clicks"), F.sum("y").alias("trades")).where(
        (F.col("clicks") > 0) & (F.col("trades") > 0))
    return totals.join(sums, "symbol").select("symbol", "lag", "clicks", "trades", correlation.alias("correlation"))

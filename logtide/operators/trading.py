"""Stock-trade operators: projections, share totals, rankings, moving
averages, alerts, windowed counts and click/trade grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import format_grouped
from logtide.operators.scan import DEFAULT_CHUNK_ROWS, Lookback, Running, ordered_scan, spread
from logtide.schemas import CLICK_COLUMNS, TRADE_COLUMNS

POSITION = ["log_partition", "log_offset"]
# Length of the moving-average window, in trades.
AVERAGE_WINDOW = 20
# Leaderboard size per industry.
TOP_K = 5
# Alert defaults: tick interval (event-time seconds) and threshold in percent.
ALERT_INTERVAL_SECONDS = 15
ALERT_THRESHOLD_PCT = 0.02
# Session gap and fixed-window sizes for trade counts, in seconds.
SESSION_GAP_SECONDS = 20
WINDOW_SIZE_SECONDS = 20
WINDOW_ADVANCE_SECONDS = 5
SESSION_KEY = ["customerId", "symbol", "industry"]
# Lateness allowed behind the highest event time seen, in seconds.
LATE_DELAY_SECONDS = 15 * 60
# Cogroup flush interval, in event-time seconds.
FLUSH_SECONDS = 15
MICROS = 1_000_000


def trade_order() -> list[Column]:
    """Event order of a symbol's trades: time (nulls first), then position."""
    return [F.col("transactionTimestamp"), F.col("log_partition"), F.col("log_offset")]


def first_trade(*values: str) -> Column:
    """Struct of the given fields (prefixed ``v_``) from the earliest trade in
    event order."""
    return F.min(F.struct(*trade_order(), *[F.col(v).alias(f"v_{v}") for v in values]))


# ---------------------------------------------------------------- projections

def share_volume(trades: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    return trades.select(*keep, "symbol", "shares", "industry")


def transaction_summary(trades: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    return trades.select(*keep, "customerId", F.col("symbol").alias("stockTicker"), "industry")


def drop_null_keys(df: DataFrame, key: str = "record_key") -> DataFrame:
    """Records with no key cannot reach keyed state; only null is dropped."""
    return df.where(F.col(key).isNotNull())


def tagged_union(clicks: DataFrame, trades: DataFrame) -> DataFrame:
    """Clicks and trades as one stream: exactly one of ``click``/``trade`` set."""
    click = F.struct(*CLICK_COLUMNS, *POSITION)
    trade = F.struct(*TRADE_COLUMNS, *POSITION)
    left = clicks.select(F.col("record_key").alias("key"), click.alias("click"),
                         F.lit(None).cast(trades.select(trade).schema[0].dataType).alias("trade"))
    right = trades.select(F.col("record_key").alias("key"),
                          F.lit(None).cast(clicks.select(click).schema[0].dataType).alias("click"),
                          trade.alias("trade"))
    return left.unionByName(right)


# ---------------------------------------------------------------- aggregates

def share_totals(trades: DataFrame) -> DataFrame:
    """Per symbol: shares summed (0 when all null) and the industry of its first
    trade in event order.  Partial aggregation happens before the shuffle."""
    agg = (trades.where(F.col("symbol").isNotNull()).groupBy("symbol")
           .agg(F.coalesce(F.sum("shares"), F.lit(0)).cast("bigint").alias("shares"),
                first_trade("industry").alias("_first")))
    return agg.select("symbol", "shares", F.col("_first.v_industry").alias("industry"))


def shares_by_key(trades: DataFrame, key: str = "record_key") -> DataFrame:
    """Shares per record key from zero as a 64-bit total; null keys dropped."""
    return (trades.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
            .agg(F.coalesce(F.sum("shares"), F.lit(0)).cast("bigint").alias("shares")))


def industry_totals(totals: DataFrame) -> DataFrame:
    """Regroup per-symbol totals by industry; every symbol counts once."""
    return (totals.where(F.col("industry").isNotNull()).groupBy("industry")
            .agg(F.count(F.lit(1)).alias("symbols"), F.sum("shares").cast("bigint").alias("shares")))


def first_trade_with_total(trades: DataFrame) -> DataFrame:
    """Every field of a symbol's first trade, with shares summed over all trades."""
    fields = ["sector", "industry", "sharePrice", "customerId", "transactionTimestamp", "purchase"]
    agg = (trades.where(F.col("symbol").isNotNull()).groupBy("symbol")
           .agg(first_trade(*fields).alias("_first"),
                F.coalesce(F.sum("shares"), F.lit(0)).cast("bigint").alias("shares")))
    first = {f: F.col(f"_first.v_{f}").alias(f) for f in fields}
    return agg.select("symbol", first["sector"], first["industry"], "shares", first["sharePrice"],
                      first["customerId"], first["transactionTimestamp"], first["purchase"])


def buy_sell_totals(trades: DataFrame) -> DataFrame:
    """Per ticker: sum of unit prices, shares bought, shares sold."""
    shares = F.col("shares").cast("bigint")
    return (trades.where(F.col("symbol").isNotNull()).groupBy(F.col("symbol").alias("tickerSymbol"))
            .agg(F.coalesce(F.sum("sharePrice"), F.lit(0.0)).alias("amount"),
                 F.coalesce(F.sum(F.when(F.col("purchase"), shares)), F.lit(0)).cast("bigint")
                 .alias("sharesPurchased"),
                 F.coalesce(F.sum(F.when(~F.col("purchase"), shares)), F.lit(0)).cast("bigint")
                 .alias("sharesSold")))


def share_changelog(trades: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The running share total of each symbol after every trade, in event order."""
    rows = trades.where(F.col("symbol").isNotNull()).select("symbol", *POSITION,
                                                            "transactionTimestamp", "shares")
    scanned = ordered_scan(rows, ["symbol"], trade_order(), F.unix_micros(F.col("transactionTimestamp")),
                           running=[Running("shares_total", "sum", F.col("shares").cast("bigint"))],
                           distinct_on=POSITION, chunk_rows=chunk_rows)
    return scanned.select("symbol", *POSITION, F.col("shares_total").cast("bigint").alias("shares_total"))


def top_k_by_industry(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k symbols with most shares per industry; ties by symbol.

    The rank filter becomes a per-partition limit before the shuffle
    (``WindowGroupLimit``), so only k rows per industry and task move.
    """
    w = Window.partitionBy("industry").orderBy(F.desc("shares"), F.asc("symbol"))
    return (totals.where(F.col("industry").isNotNull())
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("industry", F.col("rank").cast("int").alias("rank"), "symbol", "shares"))


def leaderboard(ranked: DataFrame) -> DataFrame:
    """Render each industry's ranks as ``1)AAA:12,345 2)BBB:900 ``."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "symbol", "shares")))
    text = F.transform(entries, lambda e: F.concat(
        e["rank"].cast("string"), F.lit(")"), e["symbol"], F.lit(":"),
        format_grouped(e["shares"]), F.lit(" ")))
    return ranked.groupBy("industry").agg(F.array_join(text, "").alias("leaderboard"))


# ------------------------------------------------------- moving averages

def _mean(values: Column, n: int) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(n))


def trade_performance(trades: DataFrame, window: int = AVERAGE_WINDOW,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS, ends: Column | None = None) -> DataFrame:
    """Per trade: the symbol's mean price and volume over its last ``window``
    trades (null before trade ``window``), look-back lists, and the percent
    differentials against the averages before this trade (0.0 while those are
    undefined, null when an average is 0).

    Trades with null symbol, price or shares are ignored; copies count once.
    The look-back is a chunked scan, so a hot symbol is spread over many tasks.
    ``ends`` limits the result to trades that may be the last with its value (see
    ``ordered_scan``), so that a search for these moves few of the wide rows.
    """
    rows = trades.where(F.col("symbol").isNotNull() & F.col("sharePrice").isNotNull()
                        & F.col("shares").isNotNull())
    scanned = ordered_scan(
        rows, ["symbol"], trade_order(), F.unix_micros(F.col("transactionTimestamp")),
        lookback=Lookback(window + 1, {"_p": F.col("sharePrice").cast("double"),
                                       "_v": F.col("shares").cast("double")}, index="_idx"),
        distinct_on=POSITION, chunk_rows=chunk_rows, ends=ends)
    idx = F.col("_idx")

    def last_n(arr: str) -> Column:
        return F.slice(F.col(arr), F.greatest(F.size(F.col(arr)) - F.lit(window - 1), F.lit(1)), window)

    def before(arr: str) -> Column:
        return F.slice(F.col(arr), 1, window)

    out = scanned.withColumns({
        "sharePriceLookback": last_n("_p"), "shareVolumeLookback": last_n("_v"),
        "currentAveragePrice": F.when(idx >= window, _mean(last_n("_p"), window)),
        "currentAverageVolume": F.when(idx >= window, _mean(last_n("_v"), window)),
        "_prevPrice": F.when(idx > window, _mean(before("_p"), window)),
        "_prevVolume": F.when(idx > window, _mean(before("_v"), window)),
    })

    def differential(x: Column, prev: str) -> Column:
        return F.when(F.col(prev).isNull(), F.lit(0.0)).otherwise(
            (F.try_divide(x.cast("double"), F.col(prev)) - F.lit(1.0)) * F.lit(100.0))

    return out.select(
        "symbol", *POSITION, "transactionTimestamp",
        F.col("sharePrice").alias("currentPrice"), F.col("shares").alias("currentShareVolume"),
        "currentAveragePrice", "currentAverageVolume", "sharePriceLookback", "shareVolumeLookback",
        differential(F.col("sharePrice"), "_prevPrice").alias("priceDifferential"),
        differential(F.col("shares"), "_prevVolume").alias("shareDifferential"),
        F.col("_idx").alias("trade_number"))


STATE_FIELDS = ["currentPrice", "priceDifferential", "shareDifferential", "currentShareVolume",
                "currentAveragePrice", "currentAverageVolume", "shareVolumeLookback",
                "sharePriceLookback"]


def performance_snapshot(performance: DataFrame) -> DataFrame:
    """Each symbol's state after its last trade in event order."""
    last = performance.groupBy("symbol").agg(
        F.max(F.struct(*trade_order(), *[F.col(c) for c in STATE_FIELDS])).alias("_s"))
    return last.select("symbol", F.col("_s.transactionTimestamp").alias("lastUpdateSent"),
                       *[F.col(f"_s.{c}").alias(c) for c in STATE_FIELDS])


def tick_after(interval_seconds: int = ALERT_INTERVAL_SECONDS) -> Column:
    """The first tick after a trade, in microseconds."""
    step = F.lit(interval_seconds * MICROS)
    return ((F.floor(F.unix_micros("transactionTimestamp") / step) + F.lit(1)) * step).cast("long")


def event_time_alerts(performance: DataFrame, interval_seconds: int = ALERT_INTERVAL_SECONDS,
                      threshold_pct: float = ALERT_THRESHOLD_PCT, repeat: bool = True,
                      fields: Sequence[str] = STATE_FIELDS, rows: int = 0) -> DataFrame:
    """At every tick (a multiple of the interval since the epoch), each symbol
    judged on its last trade before the tick: emitted when its price or volume
    differential is at least the threshold.  State is kept, so an idle passing
    symbol alerts again at every later tick, up to the first tick after the
    latest trade; ``repeat=False`` emits only ticks whose interval had trades.

    One row per (symbol, tick interval with trades) is aggregated first; ticks
    of idle intervals are then generated from the small per-symbol sequence.

    ``fields`` names what to return of the state.  ``rows`` is the most trades there can
    be; with it, tasks grow in number with the input, not in size.
    """
    step = interval_seconds * MICROS
    timed = performance.where(F.col("transactionTimestamp").isNotNull())
    micros = F.unix_micros(F.col("transactionTimestamp"))
    last_tick = timed.select(
        ((F.floor(F.max(micros) / F.lit(step)) + F.lit(1)) * F.lit(step)).cast("long")).scalar()
    judged = [*fields, *[c for c in ("priceDifferential", "shareDifferential") if c not in fields]]
    state = F.struct(*trade_order(), *[F.col(c) for c in judged])
    if rows:
        timed = spread(timed, rows, "symbol")
    per_tick = (timed.withColumn("_tick", tick_after(interval_seconds)).groupBy("symbol", "_tick")
                .agg(F.max(state).alias("_s")))
    nxt = F.lead("_tick").over(Window.partitionBy("symbol").orderBy("_tick"))
    until = F.coalesce(nxt - F.lit(step), last_tick) if repeat else F.col("_tick")
    passing = ((F.col("_s.priceDifferential") >= F.lit(threshold_pct))
               | (F.col("_s.shareDifferential") >= F.lit(threshold_pct)))
    alerts = (per_tick.withColumn("_until", until).where(passing)
              .withColumn("_t", F.explode(F.sequence("_tick", "_until", F.lit(step)))))
    return alerts.select(F.timestamp_micros("_t").alias("tick"), "symbol",
                         F.col("_s.transactionTimestamp").alias("lastUpdateSent"),
                         *[F.col(f"_s.{c}").alias(c) for c in fields])


# ------------------------------------------------------- windowed counts

def _countable(trades: DataFrame) -> DataFrame:
    return trades.where(F.col("customerId").isNotNull() & F.col("symbol").isNotNull()
                        & F.col("industry").isNotNull() & F.col("transactionTimestamp").isNotNull())


def session_counts(trades: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Trades per (customer, symbol, industry) session; a gap of more than
    ``gap_seconds`` starts a new session.  The end is the last trade's time."""
    return (_countable(trades)
            .groupBy(*SESSION_KEY, F.session_window("transactionTimestamp", f"{gap_seconds} seconds"))
            .agg(F.min("transactionTimestamp").alias("session_start"),
                 F.max("transactionTimestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("count"))
            .select(*SESSION_KEY, "session_start", "session_end", "count"))


def window_counts(trades: DataFrame, size_seconds: int = WINDOW_SIZE_SECONDS,
                  advance_seconds: int | None = None) -> DataFrame:
    """Trades per key in epoch-aligned half-open windows; tumbling unless an
    advance is given (hopping)."""
    rows = _countable(trades)
    if advance_seconds is None:
        win = F.window("transactionTimestamp", f"{size_seconds} seconds")
    else:
        # Rows laid out by key stay so when exploded, unlike by ``F.window``.
        at, step, size = F.unix_micros("transactionTimestamp"), advance_seconds * MICROS, size_seconds * MICROS
        last = F.floor(at / F.lit(step)) * F.lit(step)
        starts = F.sequence(last - F.lit((size - 1) // step * step), last, F.lit(step).cast("bigint"))
        rows = rows.withColumn("_start", F.explode(F.filter(starts, lambda start: start > at - F.lit(size))))
        win = F.struct(F.timestamp_micros("_start").alias("start"), F.timestamp_micros(F.col("_start") + F.lit(size)).alias("end"))
    return (rows.groupBy(*SESSION_KEY, win.alias("w"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(*SESSION_KEY, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "count"))


# ------------------------------------------------------- late data

def late_flags(trades: DataFrame, delay_seconds: int = LATE_DELAY_SECONDS,
               chunk_rows: int = DEFAULT_CHUNK_ROWS, keep: Sequence[str] = ()) -> DataFrame:
    """Flag records whose event time is more than ``delay`` behind the highest
    event time of the records that arrived before them (arrival order:
    record_ts, then position).  Null event times are late.  ``keep`` names
    further columns to return."""
    needed = [*POSITION, "record_ts", "transactionTimestamp"]
    rows = trades.select(*needed, *[c for c in keep if c not in needed]).withColumn("_all", F.lit(0))
    scanned = ordered_scan(
        rows, ["_all"], [F.col("record_ts"), F.col("log_partition"), F.col("log_offset")],
        F.unix_micros(F.col("record_ts")),
        running=[Running("_seen", "max", F.unix_micros(F.col("transactionTimestamp")), inclusive=False)],
        distinct_on=POSITION, chunk_rows=chunk_rows)
    ts = F.unix_micros(F.col("transactionTimestamp"))
    late = F.when(ts.isNull(), F.lit(True)).otherwise(
        F.coalesce(ts < F.col("_seen") - F.lit(delay_seconds * MICROS), F.lit(False)))
    kept = [c for c in keep if c not in (*POSITION, "transactionTimestamp")]
    return scanned.select(*POSITION, "transactionTimestamp", *kept, late.alias("late"))


def session_corrections(live: DataFrame, on_time: DataFrame, late: DataFrame,
                        gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The sessions that late trades add, change or withdraw.

    ``live`` holds the sessions of the trades that came ``on_time``.  Only sessions
    of a (customer, symbol, industry) with a late trade can differ, so only those
    are counted again.
    """
    touched = _countable(late).select(*SESSION_KEY).distinct()
    trades = on_time.join(touched, SESSION_KEY, "left_semi").unionByName(late)
    key = [*SESSION_KEY, "session_start"]
    true = session_counts(trades, gap_seconds).withColumn("_true", F.lit(True))
    before = live.join(touched, SESSION_KEY, "left_semi").select(
        *key, F.col("session_end").alias("live_session_end"), F.col("count").alias("live_count"))
    change = (F.when(F.col("live_count").isNull(), "added").when(F.col("_true").isNull(), "withdrawn")
              .when((F.col("session_end") != F.col("live_session_end")) | (F.col("count") != F.col("live_count")),
                    "changed"))
    return (true.join(before, key, "full_outer").withColumn("change", change).where(F.col("change").isNotNull())
            .select(*key, "change", "session_end", "count", "live_session_end", "live_count"))


def corrected_sessions(live: DataFrame, corrections: DataFrame) -> DataFrame:
    """The live sessions with the corrections applied."""
    key = [*SESSION_KEY, "session_start"]
    right = corrections.where(F.col("change") != "withdrawn").select(*live.columns)
    return live.join(corrections, key, "left_anti").unionByName(right)


# ------------------------------------------------------- cogroup

def _sorted_payloads(flag: Column, order: list[Column], payload: Column) -> Column:
    items = F.sort_array(F.collect_list(F.when(flag, F.struct(*order, payload.alias("_v")))))
    return F.transform(items, lambda x: x["_v"])


def cogroup(clicks: DataFrame, trades: DataFrame, flush_seconds: int | None = None) -> DataFrame:
    """Per key (and per flush interval when given): the key's clicks and trades
    as two lists in event order, an empty list for a missing side.

    Without an interval the lists cover the whole input, so one row holds all of
    a key's records; with one, each row holds one interval's records.
    """
    c = clicks.where(F.col("record_key").isNotNull()).select(
        "record_key", F.lit(True).alias("_click"), F.col("timestamp").alias("_t"), *POSITION,
        F.struct(*CLICK_COLUMNS).alias("_payload_c"))
    t = trades.where(F.col("record_key").isNotNull()).select(
        "record_key", F.lit(False).alias("_click"), F.col("transactionTimestamp").alias("_t"),
        *POSITION, F.struct(*TRADE_COLUMNS).alias("_payload_t"))
    rows = c.unionByName(t, allowMissingColumns=True)
    keys = [F.col("record_key").alias("symbol")]
    if flush_seconds is not None:
        step = flush_seconds * MICROS
        rows = rows.where(F.col("_t").isNotNull())
        end = (F.floor(F.unix_micros("_t") / F.lit(step)) + F.lit(1)) * F.lit(step)
        keys.append(F.timestamp_micros(end.cast("long")).alias("interval_end"))
    order = [F.col("_t"), F.col("log_partition"), F.col("log_offset")]
    return rows.groupBy(*keys).agg(
        _sorted_payloads(F.col("_click"), order, F.col("_payload_c")).alias("clicks"),
        _sorted_payloads(~F.col("_click"), order, F.col("_payload_t")).alias("trades"))

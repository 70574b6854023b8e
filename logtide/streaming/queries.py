"""Streaming forms over a folder of log tables.

Each function builds a stream over the folder's tables, drains everything
available into outputs under a fresh folder of the shared work root, and reads
the final result back.  The same building blocks run unbounded in the jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtide.operators import joins, retail, text, trading
from logtide.schemas import ddl_schema
from logtide.session import ship_package, use_stream_settings, work_dir
from logtide.sources import lookups
from logtide.sources.tables import POSITION, read_table, read_table_stream
from logtide.streaming import in_order, runner
from logtide.streaming.positions import drain_once
from logtide.streaming.time_repair import repair_stream

# Watermark delay of event-time operators (late rows beyond it are not accepted).
EVENT_DELAY = "15 minutes"


def _start(spark: SparkSession) -> None:
    use_stream_settings(spark)
    ship_package(spark)


def deduplicated(stream: DataFrame, *extra: str, time_col: str | None = None,
                 delay: str = EVENT_DELAY) -> DataFrame:
    """Drop re-delivered copies, which share the original's position.

    Without a time column every position is remembered in the state store; where
    micro-batches are handed to a function, ``drain_once`` needs less.  With one,
    state is bounded by the watermark, for streams that do not accept later rows anyway.
    """
    if time_col is None:
        return stream.dropDuplicates([*extra, *POSITION])
    return stream.withWatermark(time_col, delay).dropDuplicatesWithinWatermark([*extra, *POSITION])


# ---------------------------------------------------------------- plain log streams

def source_stream(spark: SparkSession, folder: str, start: str = "earliest") -> DataFrame:
    """Every trade record as stored, through a checkpointed file stream.  With
    ``start='latest'`` the files present at start are marked as seen first."""
    _start(spark)
    base = work_dir(spark, "source_stream")
    stream = read_table_stream(spark, folder, "trade_records")
    if start == "latest":
        runner.append_to_table(stream.where(F.lit(False)), f"{base}/out", f"{base}/checkpoint")
    runner.append_to_table(stream, f"{base}/out", f"{base}/checkpoint")
    return runner.read_parquet_or_empty(spark, f"{base}/out", stream.schema)


def sink_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Trade records appended to a named output table with a checkpoint."""
    _start(spark)
    stream = read_table_stream(spark, folder, "trade_records")
    return runner.stream_to_table(spark, stream, "sink_topic")


def source_pattern(spark: SparkSession, folder: str, pattern: str = text.YELL_PATTERN) -> DataFrame:
    _start(spark)
    stream = read_table_stream(spark, folder, "text_records").where(text.topic_matches(pattern))
    return runner.stream_to_table(spark, stream, "source_pattern")


def print_partition_lines(rows) -> None:
    """Print labelled lines where the rows are (each executor's stdout)."""
    for row in rows:
        print(row[0])


def sink_print(spark: SparkSession, folder: str, label: str = "text") -> DataFrame:
    """Every text record printed as ``[label]: key, value``; the printed lines
    are also written out and returned."""
    _start(spark)
    base = work_dir(spark, "sink_print")
    stream = read_table_stream(spark, folder, "text_records").select(
        text.labelled_line(label).alias("line"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(batch, f"{base}/out", batch_id)
        batch.foreachPartition(print_partition_lines)

    runner.drain(stream.writeStream.foreachBatch(emit).option("checkpointLocation", f"{base}/ck"))
    return runner.read_batches(spark, f"{base}/out", stream.schema)


def peek(spark: SparkSession, folder: str) -> DataFrame:
    """Trades passed through unchanged while the named metrics ``rows`` and
    ``null_keys`` are observed and reported for every micro-batch."""
    _start(spark)
    base = work_dir(spark, "peek")
    stream = read_table_stream(spark, folder, "trade_records")
    pass_through(stream, f"{base}/out", f"{base}/checkpoint", report_counts)
    return runner.read_batches(spark, f"{base}/out", stream.schema)


def report_counts(batch_id: int, counts: dict[str, int]) -> None:
    print(f"[peek] batch {batch_id}: rows={counts['rows']} null_keys={counts['null_keys']}")


def pass_through(stream: DataFrame, out: str, checkpoint: str,
                 report: Callable[[int, dict[str, int]], None]) -> None:
    """Write a stream unchanged, handing each micro-batch's row count and null
    keys, observed during its write, to ``report``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = Observation("traffic")
        observed = batch.observe(seen, F.count(F.lit(1)).alias("rows"),
                                 F.count_if(F.col("record_key").isNull()).alias("null_keys"))
        runner.write_batch(observed, out, batch_id)
        report(batch_id, seen.get)

    runner.drain(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- windowed counts

def _trade_stream(spark: SparkSession, folder: str, event_time: bool = True) -> DataFrame:
    stream = read_table_stream(spark, folder, "trade_records")
    if event_time:
        return deduplicated(stream, time_col="transactionTimestamp", delay=EVENT_DELAY)
    return stream


def session_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions emitted once final: when the watermark passes the last trade
    plus the gap (append mode)."""
    _start(spark)
    counts = trading.session_counts(_trade_stream(spark, folder))
    return runner.stream_to_table(spark, counts, "session_count_stream")


def tumbling_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    counts = trading.window_counts(_trade_stream(spark, folder))
    return runner.stream_to_table(spark, counts, "tumbling_count_stream")


# ---------------------------------------------------------------- stream-stream joins

def _purchase_sides(spark: SparkSession, folder: str):
    return purchase_sides(read_table_stream(spark, folder, "purchase_records"))


def purchase_sides(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Coffee and electronics purchases of a stream, without copies."""
    return joins.branch_sides(deduplicated(purchases, time_col="purchaseDate", delay=EVENT_DELAY))


def stream_pairs(coffee: DataFrame, elec: DataFrame, window_seconds: int, how: str) -> DataFrame:
    """Purchases of one customer on both sides at most the window apart."""
    window = F.expr(f"INTERVAL {int(window_seconds)} SECONDS")
    cond = ((coffee["coffee_customerId"] == elec["electronics_customerId"])
            & (elec["electronics_time"] >= coffee["coffee_time"] - window)
            & (elec["electronics_time"] <= coffee["coffee_time"] + window))
    return coffee.join(elec, cond, how)


def interval_join_stream(spark: SparkSession, folder: str, window_seconds: int = 20 * 60) -> DataFrame:
    """Inner stream-stream join; pairs are emitted as soon as both rows are seen
    and join state is dropped once the watermark rules out partners."""
    _start(spark)
    coffee, elec = _purchase_sides(spark, folder)
    return runner.stream_to_table(spark, joins.pair_columns(stream_pairs(coffee, elec, window_seconds, "inner")),
                                  "interval_join_stream")


def interval_join_outer_stream(spark: SparkSession, folder: str, window_seconds: int = 5) -> DataFrame:
    """Full outer stream-stream join; an unmatched row is emitted once the
    watermark rules out any partner, never before."""
    _start(spark)
    coffee, elec = _purchase_sides(spark, folder)
    return runner.stream_to_table(spark, joins.pair_columns(stream_pairs(coffee, elec, window_seconds, "full_outer")),
                                  "interval_join_outer_stream")


# ---------------------------------------------------------------- ordered state

def _in_order(spark: SparkSession, folder: str, table: str, name: str, run: Callable, schema: StructType) -> DataFrame:
    """Run one of the ``in_order`` streams over a table and read its results back."""
    _start(spark)
    base = work_dir(spark, name)
    run(spark, read_table_stream(spark, folder, table),
        lambda rows, batch_id: runner.write_batch(rows, f"{base}/out", batch_id), base, f"{base}/ck")
    return runner.read_batches(spark, f"{base}/out", schema)


def moving_average_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _in_order(spark, folder, "trade_records", "moving_average_stream", in_order.moving_averages, in_order.AVERAGES)


def table_changelog_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The running share total of each symbol after every trade, as an update
    stream in event order."""
    return _in_order(spark, folder, "trade_records", "table_changelog_stream", in_order.share_changes, in_order.CHANGES)


def running_rewards_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _in_order(spark, folder, "purchase_records", "running_rewards_stream", in_order.running_rewards,
                     in_order.REWARDS)


def event_time_fallback_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired record times, in whatever order the records arrive; records with
    no valid earlier time go to a rejects output instead of the result."""
    _start(spark)
    base = work_dir(spark, "event_time_fallback_stream")
    repaired = repair_stream(spark, read_table_stream(spark, folder, "beer_records"), base, f"{base}/ck")
    runner.write_once(repaired.where(F.col("event_ms").isNull()), f"{base}/rejects")
    return repaired.where(F.col("event_ms").isNotNull()).select(*POSITION, "record_ms", "event_ms")


# ---------------------------------------------------------------- folded tables

SHARE_TOTALS = ddl_schema("symbol STRING, shares BIGINT")
SYMBOL_STATE = ddl_schema("symbol STRING, shares BIGINT, first_ts TIMESTAMP, first_partition INT, "
                          "first_offset BIGINT, industry STRING")
TICKER_STATE = ddl_schema("record_key STRING, record_ts TIMESTAMP, log_partition INT, log_offset BIGINT, "
                          "price DOUBLE, symbol STRING, deleted BOOLEAN")
RANKED = ddl_schema("industry STRING, rank INT, symbol STRING, shares BIGINT")
LEADERBOARD = ddl_schema("industry STRING, leaderboard STRING")


def fold_share_totals(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Add one batch's per-symbol shares to the totals."""
    delta = (batch.where(F.col("symbol").isNotNull()).groupBy("symbol")
             .agg(F.coalesce(F.sum("shares"), F.lit(0)).cast("bigint").alias("d")))
    return previous.join(delta, "symbol", "full_outer").select(
        "symbol", (F.coalesce("shares", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("shares"))


def share_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol totals kept current; each batch emits only changed symbols
    and upserts them into a versioned output table."""
    _start(spark)
    base = work_dir(spark, "share_volume_stream")
    table = runner.VersionedTable(spark, f"{base}/table", SHARE_TOTALS)
    stream = read_table_stream(spark, folder, "trade_records")

    def fold(batch: DataFrame, batch_id: int) -> None:
        totals = table.fold(batch_id, lambda previous: fold_share_totals(previous, batch))
        # Compared with the version before, so a replayed batch gives the same changes.
        changed = totals.exceptAll(table.latest_before(batch_id))
        runner.write_batch(changed, f"{base}/changes", batch_id)

    drain_once(stream, fold, f"{base}/seen", f"{base}/ck")
    return table.current()


BUY_SELL_TOTALS = ddl_schema("tickerSymbol STRING, amount DOUBLE, sharesPurchased BIGINT, sharesSold BIGINT")


def fold_buy_sell_totals(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Add one batch's per-ticker price sum, shares bought and shares sold to
    the running totals."""
    delta = trading.buy_sell_totals(batch)
    both = previous.unionByName(delta)
    return both.groupBy("tickerSymbol").agg(
        F.sum("amount").alias("amount"),
        F.sum("sharesPurchased").cast("bigint").alias("sharesPurchased"),
        F.sum("sharesSold").cast("bigint").alias("sharesSold"))


def buy_sell_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ticker buy and sell totals kept current over the trade stream.

    Re-delivered copies are dropped within the watermark delay; each batch
    folds into a versioned table built from the previous committed version,
    so a batch replayed after a restart adds its trades once.
    """
    _start(spark)
    base = work_dir(spark, "buy_sell_totals_stream")
    table = runner.VersionedTable(spark, f"{base}/table", BUY_SELL_TOTALS)
    stream = read_table_stream(spark, folder, "trade_records")

    def fold(batch: DataFrame, batch_id: int) -> None:
        table.fold(batch_id, lambda prev: fold_buy_sell_totals(prev, batch))

    drain_once(stream, fold, f"{base}/seen", f"{base}/ck")
    return table.current()


def fold_symbol_state(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one batch into per-symbol state: shares added, and the industry of
    the earliest trade in event order kept."""
    first = F.min(F.struct(F.col("transactionTimestamp").alias("t"), F.col("log_partition").alias("p"),
                           F.col("log_offset").alias("o"), F.col("industry").alias("i")))
    delta = (batch.where(F.col("symbol").isNotNull()).groupBy("symbol")
             .agg(F.coalesce(F.sum("shares"), F.lit(0)).cast("bigint").alias("shares"), first.alias("f"))
             .select("symbol", "shares", F.col("f.t").alias("first_ts"), F.col("f.p").alias("first_partition"),
                     F.col("f.o").alias("first_offset"), F.col("f.i").alias("industry")))
    both = previous.unionByName(delta)
    first_all = F.min(F.struct("first_ts", "first_partition", "first_offset", "industry"))
    return both.groupBy("symbol").agg(F.sum("shares").cast("bigint").alias("shares"),
                                      first_all.alias("f")).select(
        "symbol", "shares", "f.first_ts", "f.first_partition", "f.first_offset", "f.industry")


def _ranked(symbols: DataFrame, k: int) -> DataFrame:
    return trading.top_k_by_industry(symbols.select("symbol", "shares", "industry"), k)


def _roots(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Output and checkpoint roots: the given ones, or a fresh work folder."""
    if output is not None and checkpoint is not None:
        return output.rstrip("/"), f"{checkpoint.rstrip('/')}/{name}"
    base = work_dir(spark, name)
    return base, f"{base}/ck"


def top_k_stream_run(spark: SparkSession, folder: str, name: str, k: int = trading.TOP_K,
                     output: str | None = None, checkpoint: str | None = None):
    """Fold trades into per-symbol state each batch (every symbol's total is
    kept, not only the top k) and rebuild the rankings and leaderboards; the
    industries whose leaderboard changed are written per batch.  With output
    and checkpoint roots, a restart resumes from the checkpoint."""
    _start(spark)
    base, ck = _roots(spark, name, output, checkpoint)
    state = runner.VersionedTable(spark, f"{base}/symbols", SYMBOL_STATE)
    ranks = runner.VersionedTable(spark, f"{base}/ranks", RANKED)
    boards = runner.VersionedTable(spark, f"{base}/leaderboard", LEADERBOARD)
    stream = read_table_stream(spark, folder, "trade_records")

    def fold(batch: DataFrame, batch_id: int) -> None:
        symbols = state.fold(batch_id, lambda prev: fold_symbol_state(prev, batch))
        ranked = ranks.fold(batch_id, lambda prev: _ranked(symbols, k))
        before = boards.latest_before(batch_id)
        board = boards.fold(batch_id, lambda prev: trading.leaderboard(ranked))
        changed = board.join(before, ["industry", "leaderboard"], "left_anti")
        runner.write_batch(changed, f"{base}/changes", batch_id)

    drain_once(stream, fold, f"{base}/seen", ck)
    return ranks, boards


def top_k_by_industry_stream(spark: SparkSession, folder: str) -> DataFrame:
    ranks, _ = top_k_stream_run(spark, folder, "top_k_by_industry_stream")
    return ranks.current()


def fold_latest_tickers(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep each key's latest record; tombstones stay as flagged deletes."""
    rows = batch.where(F.col("record_key").isNotNull()).select(
        "record_key", "record_ts", "log_partition", "log_offset", "price", "symbol",
        (F.col("price").isNull() & F.col("symbol").isNull()).alias("deleted"))
    both = previous.unionByName(rows)
    latest = F.max(F.struct("record_ts", "log_partition", "log_offset", "price", "symbol", "deleted"))
    return both.groupBy("record_key").agg(latest.alias("l")).select(
        "record_key", "l.record_ts", "l.log_partition", "l.log_offset", "l.price", "l.symbol", "l.deleted")


def table_latest_run(spark: SparkSession, folder: str, name: str, print_labels: tuple[str, str] | None = None,
                     output: str | None = None, checkpoint: str | None = None):
    """Keep each ticker key's latest record (tombstones flagged) in a versioned
    table, writing the changed keys per batch and optionally printing every
    record and every change with labels."""
    _start(spark)
    base, ck = _roots(spark, name, output, checkpoint)
    table = runner.VersionedTable(spark, f"{base}/table", TICKER_STATE)
    stream = read_table_stream(spark, folder, "ticker_records")

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        before = table.latest_before(batch_id)
        new = table.fold(batch_id, lambda prev: fold_latest_tickers(prev, batch))
        changed = new.join(before, ["record_key", "record_ts", "log_partition", "log_offset"], "left_anti")
        runner.write_batch(changed.select("record_key", "price", "symbol", "deleted"),
                           f"{base}/changes", batch_id)
        if print_labels:
            stream_label, table_label = print_labels
            batch.select(text.labelled_line(stream_label, "record_key", "price")).foreachPartition(
                print_partition_lines)
            changed.select(text.labelled_line(table_label, "record_key", "price")).foreachPartition(
                print_partition_lines)
        batch.unpersist()

    runner.drain(stream.writeStream.foreachBatch(fold).option("checkpointLocation", ck))
    return table


def table_latest_stream(spark: SparkSession, folder: str) -> DataFrame:
    table = table_latest_run(spark, folder, "table_latest_stream")
    return table.current().select("record_key", "price", "symbol", "deleted")


def lookup_join_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Trades joined to the company and client lookups, which are re-read from
    their feeds for every micro-batch."""
    _start(spark)
    base = work_dir(spark, "lookup_join_stream")
    stream = read_table_stream(spark, folder, "trade_records")
    out_schema = ddl_schema("log_partition INT, log_offset BIGINT, symbol STRING, customerId STRING, "
                            "companyName STRING, customerName STRING")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        companies = lookups.latest_values(read_table(spark, folder, "company_feed"))
        clients = lookups.latest_values(read_table(spark, folder, "client_feed"))
        rows = batch.select(*POSITION, "symbol", "customerId")
        rows = lookups.lookup_left(rows, companies, "symbol", "companyName")
        rows = lookups.lookup_left(rows, clients, "customerId", "customerName")
        runner.write_batch(rows.select(*out_schema.fieldNames()), f"{base}/out", batch_id)

    drain_once(stream, enrich, f"{base}/seen", f"{base}/ck")
    return runner.read_batches(spark, f"{base}/out", out_schema)


def sink_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Each micro-batch of masked purchases is computed once and written to
    the purchases, patterns and rewards outputs, each idempotently by batch id."""
    _start(spark)
    base = work_dir(spark, "sink_fanout")
    stream = retail.mask_cards(read_table_stream(spark, folder, "purchase_records"))

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(batch, f"{base}/purchases", batch_id)
        runner.write_batch(retail.purchase_patterns(batch), f"{base}/patterns", batch_id)
        runner.write_batch(retail.purchase_rewards(batch), f"{base}/rewards", batch_id)

    drain_once(stream, fan_out, f"{base}/seen", f"{base}/ck")
    position = ddl_schema("log_partition INT, log_offset BIGINT")
    outs = [runner.read_batches(spark, f"{base}/{name}", position).select(
        F.lit(name).alias("output"), *POSITION) for name in ("purchases", "patterns", "rewards")]
    return outs[0].unionByName(outs[1]).unionByName(outs[2])


def no_action(rows) -> None:
    """The per-row action on flagged purchases: intentionally does nothing."""
    for _ in rows:
        pass


def sink_foreach(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases by the security-check employee handed to a per-row action on
    the executors; the rows handed over are also written out and returned."""
    _start(spark)
    base = work_dir(spark, "sink_foreach")
    stream = retail.filter_employee(read_table_stream(spark, folder, "purchase_records"))

    def act(batch: DataFrame, batch_id: int) -> None:
        batch.foreachPartition(no_action)
        runner.write_batch(batch, f"{base}/out", batch_id)

    drain_once(stream, act, f"{base}/seen", f"{base}/ck")
    return runner.read_batches(spark, f"{base}/out", stream.schema)


"""Beer-sale operators: record-time repair, currency conversion and routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import round_cents_half_even
from logtide.operators.scan import DEFAULT_CHUNK_ROWS, Running, ordered_scan

POSITION = ["log_partition", "log_offset"]
# Conversion rates to dollars: a foreign sale is divided by its rate.
DOLLAR_RATES = {"EURO": 1.09, "POUNDS": 1.2929}
DOLLARS = "DOLLARS"


def repair_record_time(sales: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``event_ms``: the record time when valid (>= 0), else the highest
    valid time among earlier records of the same log partition (offset order);
    null when there is none.  Copies (equal position) count once.

    Log partitions are few and large, so the running maximum is a chunked
    scan over offset ranges rather than one task per partition.
    """
    valid = F.when(F.col("record_ms") >= 0, F.col("record_ms"))
    scanned = ordered_scan(sales, ["log_partition"], [F.col("log_offset")], F.col("log_offset"),
                           running=[Running("_best", "max", valid)], distinct_on=["log_offset"],
                           chunk_rows=chunk_rows)
    return scanned.withColumn("event_ms", F.coalesce(valid, F.col("_best"))).drop("_best")


def _rate(currency: Column, rates: dict[str, float]) -> Column:
    expr = None
    for name, rate in rates.items():
        cond = currency == F.lit(name)
        expr = F.when(cond, F.lit(rate)) if expr is None else expr.when(cond, F.lit(rate))
    return expr


def convert_to_dollars(sales: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Foreign sales divided by their rate, rounded to cents (half-even on the
    exact quotient) and relabelled dollars; dollar sales unchanged; a currency
    with no rate keeps its text and gets a null sale."""
    rate = _rate(F.col("currency"), rates or DOLLAR_RATES)
    sale = (F.when(F.col("currency") == F.lit(DOLLARS), F.col("totalSale"))
            .when(rate.isNotNull(), round_cents_half_even(F.col("totalSale") / rate)))
    currency = F.when(rate.isNotNull(), F.lit(DOLLARS)).otherwise(F.col("currency"))
    return sales.withColumns({"currency": currency, "totalSale": sale})


def currency_route(currency: str = "currency") -> Column:
    """``domestic`` for sales originally in dollars, else ``international``."""
    return F.when(F.col(currency) == F.lit(DOLLARS), F.lit("domestic")).otherwise(F.lit("international"))

"""Database trade rows reshaped into trade records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions import format_with_literal_offset

# Database column -> trade field.
DB_TO_TRADE = {"SMBL": "symbol", "SCTR": "sector", "INDSTY": "industry", "SHRS": "shares",
               "SHRPRC": "sharePrice", "CSTMRID": "customerId"}
# Offset text the database appends to its local times.
DB_OFFSET = "-0400"


def rename_db_rows(rows: DataFrame, offset: str = DB_OFFSET) -> DataFrame:
    """Rename the database columns to trade fields and write ``TXNTS`` as
    ``yyyy-MM-ddTHH:mm:ss.SSS`` plus the literal offset (no zone conversion)."""
    return rows.select("TXN_ID", *[F.col(k).alias(v) for k, v in DB_TO_TRADE.items()],
                       format_with_literal_offset(F.col("TXNTS"), offset).alias("transactionTimestamp"))


def key_by_symbol(rows: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Key each row by its symbol as plain text."""
    return rows.withColumn("key", F.col(symbol))

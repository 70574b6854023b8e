"""Declared schemas of the log tables; nothing is inferred.

Every log table keeps its envelope (``log_partition``, ``log_offset``,
``record_ts``, ``record_key``) ahead of the producer's value fields, which keep
their camelCase names.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SIMPLE_TYPES = {"STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(),
                 "DOUBLE": DoubleType(), "BOOLEAN": BooleanType(), "TIMESTAMP": TimestampType(),
                 "BINARY": BinaryType()}


def _type_of(text: str) -> DataType:
    text = text.strip().upper()
    if text.startswith("ARRAY<") and text.endswith(">"):
        return ArrayType(_type_of(text[6:-1]))
    return _SIMPLE_TYPES[text]


def ddl_schema(ddl: str) -> StructType:
    """``a STRING, b ARRAY<DOUBLE>`` as a StructType, without a live session
    (flat columns and arrays of the plain types used by the log records)."""
    fields = []
    for part in ddl.split(","):
        name, type_text = part.strip().split(None, 1)
        fields.append(StructField(name, _type_of(type_text), True))
    return StructType(fields)

ENVELOPE = "log_partition INT, log_offset BIGINT, record_ts TIMESTAMP, record_key STRING"

PURCHASE_FIELDS = (
    "firstName STRING, lastName STRING, customerId STRING, creditCardNumber STRING, "
    "itemPurchased STRING, department STRING, employeeId STRING, quantity INT, "
    "price DOUBLE, purchaseDate TIMESTAMP, zipCode STRING, storeId STRING")
TRADE_FIELDS = (
    "symbol STRING, sector STRING, industry STRING, shares INT, sharePrice DOUBLE, "
    "customerId STRING, transactionTimestamp TIMESTAMP, purchase BOOLEAN")
CLICK_FIELDS = "symbol STRING, link STRING, timestamp TIMESTAMP"
TICKER_FIELDS = "price DOUBLE, symbol STRING"

TABLE_DDL = {
    "trade_records": f"{ENVELOPE}, {TRADE_FIELDS}",
    "purchase_records": f"{ENVELOPE}, {PURCHASE_FIELDS}",
    "click_records": f"{ENVELOPE}, {CLICK_FIELDS}",
    "ticker_records": f"{ENVELOPE}, {TICKER_FIELDS}",
    "beer_records": ("log_partition INT, log_offset BIGINT, record_ms BIGINT, currency STRING, "
                     "totalSale DOUBLE, numberCases INT, beerType STRING"),
    "company_feed": "log_offset BIGINT, record_ts TIMESTAMP, record_key STRING, value STRING",
    "client_feed": f"{ENVELOPE}, value STRING",
    "news_feed": f"{ENVELOPE}, value STRING",
    "txn_rows": ("TXN_ID BIGINT, SMBL STRING, SCTR STRING, INDSTY STRING, SHRS INT, "
                 "SHRPRC DOUBLE, CSTMRID STRING, TXNTS TIMESTAMP"),
    "txn_later": ("TXN_ID BIGINT, poll_no INT, SMBL STRING, SCTR STRING, INDSTY STRING, SHRS INT, "
                  "SHRPRC DOUBLE, CSTMRID STRING, TXNTS TIMESTAMP"),
    "wire_records": ("topic STRING, log_partition INT, log_offset BIGINT, record_ts TIMESTAMP, "
                     "key BINARY, value BINARY"),
    "payload_records": f"topic STRING, {ENVELOPE}, value STRING",
    "text_records": f"topic STRING, {ENVELOPE}, value STRING",
}

PURCHASE_COLUMNS = [f.split()[0] for f in PURCHASE_FIELDS.split(", ")]
TRADE_COLUMNS = [f.split()[0] for f in TRADE_FIELDS.split(", ")]
CLICK_COLUMNS = [f.split()[0] for f in CLICK_FIELDS.split(", ")]


def schema_of(table: str) -> StructType:
    return ddl_schema(TABLE_DDL[table])

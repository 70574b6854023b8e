"""Queries over beer sales, database rows, JSON payloads and text records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import beer, ingest, text
from logtide.operators.retail import mask_cards, purchase_patterns, purchase_rewards
from logtide.schemas import PURCHASE_COLUMNS
from logtide.session import use_utc
from logtide.sources import incremental, json_codec
from logtide.sources.tables import POSITION, distinct_records, read_table

PURCHASE_TOPIC = "retail-purchases"
DB_TRADE_TOPIC = "db-trades"
SOURCE_TEXT_TOPIC = "src-text"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- beer

def event_time_fallback(spark: SparkSession, folder: str) -> DataFrame:
    repaired = beer.repair_record_time(_table(spark, folder, "beer_records"))
    return repaired.where(F.col("event_ms").isNotNull()).select(*POSITION, "record_ms", "event_ms")


def currency_convert(spark: SparkSession, folder: str) -> DataFrame:
    sales = distinct_records(_table(spark, folder, "beer_records"))
    return beer.convert_to_dollars(sales).select(*POSITION, "currency", "totalSale", "numberCases",
                                                 "beerType")


def currency_route(spark: SparkSession, folder: str) -> DataFrame:
    sales = distinct_records(_table(spark, folder, "beer_records"))
    return sales.select(*POSITION, beer.currency_route().alias("route"), "currency")


def beer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired times, route by original currency, converted sales; records
    with no valid time are left out (they are the rejects)."""
    return routed_sales(beer.repair_record_time(_table(spark, folder, "beer_records")))


def routed_sales(repaired: DataFrame) -> DataFrame:
    """Sales with a repaired time, routed and converted to dollars."""
    routed = repaired.withColumn("route", beer.currency_route())
    converted = beer.convert_to_dollars(routed)
    return converted.where(F.col("event_ms").isNotNull()).select(
        *POSITION, "event_ms", "route", "currency", "totalSale", "numberCases", "beerType")


# ---------------------------------------------------------------- database rows

def source_incremental(spark: SparkSession, folder: str, mark: int | None = None) -> DataFrame:
    """Database rows above the mark (every row when the mark is None)."""
    return incremental.rows_above(_table(spark, folder, "txn_rows"), mark)


def ingest_rename(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.rename_db_rows(_table(spark, folder, "txn_rows"))


def ingest_key(spark: SparkSession, folder: str) -> DataFrame:
    rows = ingest.key_by_symbol(_table(spark, folder, "txn_rows"), "SMBL")
    return rows.select("TXN_ID", "key", F.col("SMBL").alias("symbol"))


def db_stock_counts(spark: SparkSession, folder: str, mark: int | None = None) -> DataFrame:
    """Share totals per symbol over database rows above the mark."""
    rows = ingest.key_by_symbol(ingest.rename_db_rows(source_incremental(spark, folder, mark)))
    rows = rows.where(F.col("key").isNotNull())
    return rows.groupBy(F.col("key").alias("symbol")).agg(
        F.coalesce(F.sum("shares"), F.lit(0)).cast("bigint").alias("shares"))


# ---------------------------------------------------------------- JSON payloads

def payloads(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    p = _table(spark, folder, "payload_records")
    return distinct_records(p.where(F.col("topic") == F.lit(topic)))


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    decoded = json_codec.decode_purchases(payloads(spark, folder, PURCHASE_TOPIC))
    return decoded.select(*POSITION, *PURCHASE_COLUMNS)


def json_skip_corrupt(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = json_codec.decode_trades(payloads(spark, folder, DB_TRADE_TOPIC))
    from logtide.schemas import TRADE_COLUMNS
    return rows.select(*POSITION, "record_key", *TRADE_COLUMNS)


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    p = distinct_records(_table(spark, folder, "purchase_records"))
    encoded = json_codec.encode_json(p, PURCHASE_COLUMNS)
    return encoded.select(*POSITION, F.col("record_key").alias("key"), "value")


PATTERN_FIELDS = ["zipCode", "item", "date", "amount"]
REWARD_FIELDS = ["customerId", "purchaseTotal", "totalRewardPoints", "currentRewardPoints",
                 "daysFromLastPurchase"]


def json_fanout(decoded: DataFrame) -> DataFrame:
    """Purchases (masked), patterns and rewards of decoded purchases, each as
    a JSON payload tagged with its output name."""
    masked = mask_cards(decoded)
    outs = [
        json_codec.encode_json(masked, PURCHASE_COLUMNS).select(F.lit("purchases").alias("output"),
                                                                *POSITION, "value"),
        json_codec.encode_json(purchase_patterns(masked), PATTERN_FIELDS).select(
            F.lit("patterns").alias("output"), *POSITION, "value"),
        json_codec.encode_json(purchase_rewards(masked), REWARD_FIELDS).select(
            F.lit("rewards").alias("output"), *POSITION, "value"),
    ]
    return outs[0].unionByName(outs[1]).unionByName(outs[2])


def retail_json_fanout(spark: SparkSession, folder: str) -> DataFrame:
    p = payloads(spark, folder, PURCHASE_TOPIC)
    decoded = json_codec.decode_purchases(p.where(json_codec.is_json_object(F.col("value"))))
    return json_fanout(decoded)


def traffic_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: deliveries, distinct offsets, offset and time range."""
    p = _table(spark, folder, "payload_records")
    return p.groupBy("topic", "log_partition").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("log_offset").alias("distinct_offsets"),
        F.min("log_offset").alias("min_offset"), F.max("log_offset").alias("max_offset"),
        F.min("record_ts").alias("first_record_ts"), F.max("record_ts").alias("last_record_ts"))


# ---------------------------------------------------------------- text

def map_values_upper(spark: SparkSession, folder: str) -> DataFrame:
    records = distinct_records(_table(spark, folder, "text_records"), "topic")
    return text.upper_values(records).select("topic", *POSITION, "record_key", "value")


def yelling(spark: SparkSession, folder: str) -> DataFrame:
    records = _table(spark, folder, "text_records").where(F.col("topic") == F.lit(SOURCE_TEXT_TOPIC))
    return text.upper_values(distinct_records(records)).select(*POSITION, "record_key", "value")


def source_pattern(spark: SparkSession, folder: str, pattern: str = text.YELL_PATTERN) -> DataFrame:
    return _table(spark, folder, "text_records").where(text.topic_matches(pattern))

"""Retail purchase queries over ``purchase_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import joins, retail
from logtide.schemas import PURCHASE_COLUMNS
from logtide.session import use_utc
from logtide.sources.tables import POSITION, distinct_columns, read_table

# Interval-join windows, in seconds: purchases correlated within 20 minutes,
# and the 5-second outer join of the joins application.
CORRELATION_WINDOW_SECONDS = 20 * 60
OUTER_WINDOW_SECONDS = 5
# Output partitions when laying purchases out by customer.
CUSTOMER_PARTITIONS = 8


def purchases(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Purchase records with re-delivered copies collapsed, keeping the
    position and the named columns (all when none are named)."""
    use_utc(spark)
    return distinct_columns(read_table(spark, folder, "purchase_records"), columns)


PAIR_INPUT = ("customerId", "purchaseDate", "department", "itemPurchased", "price")


def mask_card(spark: SparkSession, folder: str) -> DataFrame:
    return retail.mask_cards(purchases(spark, folder, "creditCardNumber"))


def purchase_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return retail.purchase_patterns(purchases(spark, folder, "zipCode", "itemPurchased", "purchaseDate",
                                                       "price", "quantity"))


def purchase_reward(spark: SparkSession, folder: str) -> DataFrame:
    return retail.purchase_rewards(purchases(spark, folder, "firstName", "lastName", "price", "quantity"))


def filter_price(spark: SparkSession, folder: str) -> DataFrame:
    return retail.filter_price(purchases(spark, folder))


def filter_employee(spark: SparkSession, folder: str) -> DataFrame:
    return retail.filter_employee(purchases(spark, folder))


def select_key(spark: SparkSession, folder: str) -> DataFrame:
    return retail.key_by_purchase_time(purchases(spark, folder, "purchaseDate")).select(*POSITION, "out_key")


def map_key_value(spark: SparkSession, folder: str) -> DataFrame:
    return retail.key_by_customer_masked(purchases(spark, folder))


def branch_department(spark: SparkSession, folder: str) -> DataFrame:
    return retail.branch_departments(purchases(spark, folder, "customerId", "department")).select(
        *POSITION, "branch", "customerId", "department")


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time from the payload's purchaseDate next to the send time."""
    from pyspark.sql import functions as F
    return purchases(spark, folder, "purchaseDate", "record_ts").select(
        *POSITION, F.col("purchaseDate").alias("event_time"), F.col("record_ts").alias("send_time"))


def repartition_by_key(spark: SparkSession, folder: str, n: int = CUSTOMER_PARTITIONS) -> DataFrame:
    return retail.repartition_by_customer(purchases(spark, folder), n)


def running_rewards(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return retail.running_rewards(read_table(spark, folder, "purchase_records"))


def interval_join_inner(spark: SparkSession, folder: str,
                        window_seconds: float = CORRELATION_WINDOW_SECONDS) -> DataFrame:
    coffee, elec = joins.branch_sides(purchases(spark, folder, *PAIR_INPUT))
    return joins.pair_columns(joins.interval_pairs(coffee, elec, window_seconds))


def interval_join_outer(spark: SparkSession, folder: str,
                        window_seconds: float = OUTER_WINDOW_SECONDS) -> DataFrame:
    coffee, elec = joins.branch_sides(purchases(spark, folder, *PAIR_INPUT))
    return joins.pair_columns(joins.interval_outer(coffee, elec, window_seconds))


def correlate_purchases(spark: SparkSession, folder: str,
                        window_seconds: float = CORRELATION_WINDOW_SECONDS) -> DataFrame:
    coffee, elec = joins.branch_sides(purchases(spark, folder, *PAIR_INPUT))
    return joins.correlate(joins.interval_pairs(coffee, elec, window_seconds))


def retail_join(spark: SparkSession, folder: str,
                window_seconds: float = OUTER_WINDOW_SECONDS) -> DataFrame:
    """Masked purchases, coffee and electronics outer-joined within the window,
    each merged into a correlated purchase."""
    masked = retail.mask_cards(purchases(spark, folder, *PAIR_INPUT, "creditCardNumber"))
    coffee, elec = joins.branch_sides(masked)
    return joins.correlate(joins.interval_outer(coffee, elec, window_seconds))


def purchases_over_floor(masked: DataFrame) -> DataFrame:
    """The purchases output: masked purchases above the price floor, keyed by
    purchase time in epoch milliseconds."""
    keyed = retail.key_by_purchase_time(retail.filter_price(masked))
    return keyed.select(*POSITION, "out_key", *PURCHASE_COLUMNS)


def department_affinity(spark: SparkSession, folder: str,
                        window_seconds: float = CORRELATION_WINDOW_SECONDS) -> DataFrame:
    return joins.department_affinity(purchases(spark, folder), window_seconds)


def card_misuse(spark: SparkSession, folder: str, window_seconds: int = retail.CARD_WINDOW_SECONDS) -> DataFrame:
    use_utc(spark)
    rows = read_table(spark, folder, "purchase_records").select(
        *POSITION, "creditCardNumber", "employeeId", "storeId", "purchaseDate")
    return retail.cards_used_elsewhere(rows, window_seconds)


def purchase_offers(spark: SparkSession, folder: str, offers: int = retail.OFFERS) -> DataFrame:
    return retail.purchase_offers(read_table(spark, folder, "purchase_records"), offers)

"""Retail purchase operators: masking, projections, routing and rewards."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import (
    epoch_millis,
    equals_ignore_case,
    mask_card,
    text_or_null,
    truncate_to_long,
)
from logtide.operators.offers import best_offers
from logtide.operators.scan import DEFAULT_CHUNK_ROWS, Lookback, Running, ordered_scan
from logtide.schemas import PURCHASE_COLUMNS

POSITION = ["log_partition", "log_offset"]
# Unit price a purchase must exceed to go to the purchases output.
PRICE_FLOOR = 5.00
# Employee id whose purchases are passed to the security check.
SECURITY_EMPLOYEE = "000000"
# Seconds within which a card used in two stores is suspicious, and offers a customer gets.
CARD_WINDOW_SECONDS = 20 * 60
OFFERS = 5
# Ranges of up to this many items have their likeness (a million rows of 16 bytes) broadcast.
BROADCAST_ITEMS = 1000
# Department branches in match order: (branch name, department word).
DEPARTMENT_BRANCHES = (("coffee", "coffee"), ("electronics", "electronics"))


def mask_cards(purchases: DataFrame) -> DataFrame:
    """Replace ``creditCardNumber`` by its masked form; all else unchanged."""
    return purchases.withColumn("creditCardNumber", mask_card(F.col("creditCardNumber")))


def purchase_amount() -> Column:
    """``price * quantity`` as a double; null when either is null."""
    return (F.col("price") * F.col("quantity")).cast("double")


def purchase_patterns(purchases: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Zip code, item, date and amount spent of each purchase."""
    return purchases.select(*keep, "zipCode", F.col("itemPurchased").alias("item"),
                            F.col("purchaseDate").alias("date"), purchase_amount().alias("amount"))


def reward_key() -> Column:
    """``last,first`` — the reward key; a null part reads ``null``, so
    namesakes share one key."""
    return F.concat(text_or_null(F.col("lastName")), F.lit(","), text_or_null(F.col("firstName")))


def purchase_rewards(purchases: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """One reward row per purchase; points are the purchase total truncated
    toward zero, per purchase (not running)."""
    total = purchase_amount()
    points = truncate_to_long(total)
    return purchases.select(*keep, reward_key().alias("customerId"), total.alias("purchaseTotal"),
                            points.alias("totalRewardPoints"), points.alias("currentRewardPoints"),
                            F.lit(0).alias("daysFromLastPurchase"))


def running_rewards(purchases: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Reward points each customer key has earned so far, per purchase.

    Points are truncated per purchase, then summed in order
    ``(purchaseDate, log_partition, log_offset)`` with null dates first.
    Copies (equal position) count once.  The sum runs as a chunked scan, so
    one heavy customer is spread over many tasks.
    """
    rows = purchases.select(*POSITION, reward_key().alias("customerId"),
                            purchase_amount().alias("purchaseTotal"), "purchaseDate")
    rows = rows.withColumn("currentRewardPoints", truncate_to_long(F.col("purchaseTotal")))
    return running_points(rows, chunk_rows)


def running_points(rows: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Purchases with their key, total and points, and the points of the key so far.
    Those without a key add up together."""
    keyed = rows.withColumns({"_key": F.coalesce("customerId", F.lit("")), "_keyless": F.col("customerId").isNull()})
    scanned = ordered_scan(
        keyed, ["_key", "_keyless"],
        [F.col("purchaseDate"), F.col("log_partition"), F.col("log_offset")],
        F.unix_micros(F.col("purchaseDate")),
        running=[Running("totalRewardPoints", "sum", F.col("currentRewardPoints"))],
        distinct_on=POSITION, chunk_rows=chunk_rows)
    return scanned.select(*POSITION, "customerId", "purchaseTotal",
                          F.col("totalRewardPoints").cast("bigint").alias("totalRewardPoints"),
                          "currentRewardPoints", F.lit(0).alias("daysFromLastPurchase"))


def filter_price(purchases: DataFrame, floor: float = PRICE_FLOOR) -> DataFrame:
    """Purchases whose unit price is strictly above ``floor``."""
    return purchases.where(F.col("price") > F.lit(floor))


def filter_employee(purchases: DataFrame, employee_id: str = SECURITY_EMPLOYEE) -> DataFrame:
    """Purchases rung up by exactly this employee id."""
    return purchases.where(F.col("employeeId") == F.lit(employee_id))


def key_by_purchase_time(purchases: DataFrame) -> DataFrame:
    """Add ``out_key``: the purchase time in whole epoch milliseconds."""
    return purchases.withColumn("out_key", epoch_millis(F.col("purchaseDate")))


def key_by_customer_masked(purchases: DataFrame) -> DataFrame:
    """Key and value replaced together: the masked purchase keyed by customer."""
    masked = mask_cards(purchases)
    return masked.select(*POSITION, F.col("customerId").alias("out_key"), *PURCHASE_COLUMNS)


def first_match(branches: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first branch whose condition holds; null when none does."""
    return F.coalesce(*(F.when(condition, F.lit(name)) for name, condition in branches), F.lit(None).cast("string"))


def department_conditions(department: str = "department") -> list[tuple[str, Column]]:
    """The department branches, each with its condition (ignoring case)."""
    return [(branch, equals_ignore_case(F.col(department), word)) for branch, word in DEPARTMENT_BRANCHES]


def department_branch(department: str = "department") -> Column:
    """First matching branch for a department, ignoring case; null when none."""
    return first_match(department_conditions(department))


def branch_departments(purchases: DataFrame) -> DataFrame:
    """Tag each purchase with its branch; purchases matching none are dropped."""
    return purchases.withColumn("branch", department_branch()).where(F.col("branch").isNotNull())


def repartition_by_customer(purchases: DataFrame, n: int) -> DataFrame:
    """Lay rows out so one customer's rows share an output partition, and say
    which partition each row is in."""
    return purchases.repartition(n, "customerId").withColumn("partition_id", F.spark_partition_id())


def cards_used_elsewhere(purchases: DataFrame, window_seconds: int = CARD_WINDOW_SECONDS,
                         chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Purchases whose card was used in another store at most the window before.

    Cards are compared by their digits and returned masked.  The latest use in another
    store is the one before the card's current run of purchases in one store, so two
    ordered scans find it, also for a card that is used very often.  Purchases without
    a store, a time or a digit in the card number are ignored.
    """
    digits = F.regexp_replace("creditCardNumber", "[^0-9]", "")
    known = mask_cards(purchases.withColumn("_card", digits)).where(
        F.col("storeId").isNotNull() & F.col("purchaseDate").isNotNull() & (F.col("_card") != ""))
    order = [F.col("purchaseDate"), *[F.col(c) for c in POSITION]]
    time = F.unix_micros("purchaseDate")
    steps = ordered_scan(known, ["_card"], order, time, distinct_on=POSITION, chunk_rows=chunk_rows, lookback=Lookback(
        2, {"_stores": F.col("storeId"), "_dates": F.col("purchaseDate")}, index="_n"))
    store, date = F.get("_stores", F.lit(0)), F.get("_dates", F.lit(0))
    moved = (F.col("_n") > 1) & (store != F.col("storeId"))
    found = ordered_scan(steps, ["_card"], order, time, chunk_rows=chunk_rows, running=[
        Running("_previous", "last", F.struct(store.alias("store"), date.alias("date")), when=moved)])
    near = time - F.unix_micros("_previous.date") <= window_seconds * 1_000_000
    return found.where(near).select(
        *POSITION, "creditCardNumber", "employeeId", "storeId", "purchaseDate",
        F.col("_previous.store").alias("previousStoreId"), F.col("_previous.date").alias("previousPurchaseDate"))


def purchase_offers(purchases: DataFrame, offers: int = OFFERS,
                    broadcast_items: int = BROADCAST_ITEMS) -> DataFrame:
    """For each customer the items that best go with what they have bought.

    Two items are as alike as their buyers overlap: common buyers over the root of the
    product of both numbers of buyers.  An item scores the sum of its likeness to each
    item bought; bought items are never offered.  A customer's pairs of items are bounded
    by the range of items sold, however much they buy.
    """
    known = purchases.where(F.col("customerId").isNotNull() & F.col("itemPurchased").isNotNull()).select(
        "customerId", F.col("itemPurchased").alias("name")).distinct()
    # Items are numbered in the order of their names: pairs stay small, and ties keep that order.
    items = known.groupBy("name").agg(F.count(F.lit(1)).alias("buyers")).withColumn(
        "item", F.row_number().over(Window.orderBy("name")))
    bought = known.join(items, "name").select("customerId", "item", "buyers")
    other = bought.select("customerId", F.col("item").alias("other"), F.col("buyers").alias("other_buyers"))
    common = (bought.join(other, "customerId").where(F.col("item") < F.col("other"))
              .groupBy("item", "other", "buyers", "other_buyers").agg(F.count(F.lit(1)).alias("common")))
    likeness = F.col("common") / F.sqrt(F.col("buyers") * F.col("other_buyers"))
    both_ways = F.explode(F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other"))))
    alike = common.select(both_ways.alias("p"), likeness.alias("likeness")).select("p.*", "likeness")
    sold = items.count()
    if sold <= broadcast_items:  # at most the square of this many small rows
        matrix = np.zeros((sold, sold))
        for item, other_item, value in alike.collect():
            matrix[item - 1, other_item - 1] = value
        baskets = bought.groupBy("customerId").agg(F.collect_list("item").alias("items"))
        top = baskets.mapInArrow(best_offers(matrix, offers), "customerId string, other int, score double, rank int")
    else:
        top = _best_by_join(bought, items, alike, offers)
    return top.join(items.select(F.col("item").alias("other"), F.col("name").alias("item")), "other").select(
        "customerId", "rank", "item", "score")


def _best_by_join(bought: DataFrame, items: DataFrame, alike: DataFrame, offers: int) -> DataFrame:
    """The best offers where there are too many items for a matrix of their likeness."""
    # An item bought already can't reach a score above 0.
    itself = items.select("item", F.col("item").alias("other"), F.lit(float("-inf")).alias("likeness"))
    # Each purchase meets hundreds of items, so few rows here are much work: spread them.
    spark = bought.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    scores = (bought.select("customerId", "item").repartition(tasks, "customerId")
              .join(alike.unionByName(itself), "item").groupBy("customerId", "other")
              .agg(F.sum("likeness").alias("score")).where(F.col("score") > 0))
    # Sums in another order differ in their last digits, which must not decide a tie.
    best = Window.partitionBy("customerId").orderBy(F.round("score", 9).desc(), "other")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= offers)

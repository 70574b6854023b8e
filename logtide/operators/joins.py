"""Time-bounded joins, merges and as-of lookups.

Interval joins bucket time by the window width, so an equi-join on
``(key, bucket)`` replaces comparing all pairs of a key: rows of one side are
copied to the neighbouring buckets, and every pair is still found exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.operators.retail import department_branch
from logtide.operators.scan import DEFAULT_CHUNK_ROWS, Running, ordered_scan

POSITION = ["log_partition", "log_offset"]
SIDES = ("coffee", "electronics")


def branch_sides(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Coffee and electronics purchases with a customer and a time, each side's
    columns prefixed by its branch name."""
    rows = (purchases.where(F.col("customerId").isNotNull() & F.col("purchaseDate").isNotNull())
            .withColumn("_branch", department_branch()))
    out = []
    for side in SIDES:
        out.append(rows.where(F.col("_branch") == side).select(
            F.col("log_partition").alias(f"{side}_log_partition"),
            F.col("log_offset").alias(f"{side}_log_offset"),
            F.col("customerId").alias(f"{side}_customerId"),
            F.col("purchaseDate").alias(f"{side}_time"),
            F.col("itemPurchased").alias(f"{side}_item"),
            F.col("price").alias(f"{side}_price")))
    return out[0], out[1]


def _bucket(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("long")


def interval_pairs(coffee: DataFrame, electronics: DataFrame, window_seconds: float) -> DataFrame:
    """Every (coffee, electronics) pair of one customer at most the window apart,
    either order, both bounds inclusive."""
    width = max(1, int(round(window_seconds * 1_000_000)))
    c = coffee.withColumn("_b", F.explode(F.sequence(
        _bucket(F.col("coffee_time"), width) - 1, _bucket(F.col("coffee_time"), width) + 1)))
    e = electronics.withColumn("_b", _bucket(F.col("electronics_time"), width))
    cond = ((c["coffee_customerId"] == e["electronics_customerId"]) & (c["_b"] == e["_b"])
            & (F.abs(F.unix_micros(c["coffee_time"]) - F.unix_micros(e["electronics_time"])) <= width))
    return c.join(e, cond, "inner").drop("_b")


def interval_outer(coffee: DataFrame, electronics: DataFrame, window_seconds: float) -> DataFrame:
    """Matched pairs plus each unmatched row of either side, with the other
    side null.  Unmatched rows are found with anti-joins on position."""
    pairs = interval_pairs(coffee, electronics, window_seconds)
    lone_coffee = coffee.join(pairs.select("coffee_log_partition", "coffee_log_offset"),
                              ["coffee_log_partition", "coffee_log_offset"], "left_anti")
    lone_elec = electronics.join(pairs.select("electronics_log_partition", "electronics_log_offset"),
                                 ["electronics_log_partition", "electronics_log_offset"], "left_anti")
    return pairs.unionByName(lone_coffee, allowMissingColumns=True).unionByName(
        lone_elec, allowMissingColumns=True)


def pair_columns(pairs: DataFrame) -> DataFrame:
    """The positions, customer, times and items of both sides."""
    return pairs.select(
        "coffee_log_partition", "coffee_log_offset", "electronics_log_partition",
        "electronics_log_offset",
        F.coalesce("coffee_customerId", "electronics_customerId").alias("customerId"),
        "coffee_time", "electronics_time", "coffee_item", "electronics_item")


def correlate(pairs: DataFrame) -> DataFrame:
    """Merge a pair into one correlated purchase.

    customerId: the coffee side's, else the electronics side's; items: both
    items, coffee first, nulls left out; totalAmount: the two unit prices, a
    missing one counting 0; first/second time: coffee/electronics time.
    """
    return pairs.select(
        "coffee_log_partition", "coffee_log_offset", "electronics_log_partition",
        "electronics_log_offset",
        F.coalesce("coffee_customerId", "electronics_customerId").alias("customerId"),
        F.array_compact(F.array("coffee_item", "electronics_item")).alias("itemsPurchased"),
        (F.coalesce("coffee_price", F.lit(0.0)) + F.coalesce("electronics_price", F.lit(0.0)))
        .alias("totalAmount"),
        F.col("coffee_time").alias("firstPurchaseTime"),
        F.col("electronics_time").alias("secondPurchaseTime"))


def asof_latest(left: DataFrame, right: DataFrame, *, left_key: str, left_time: str,
                right_key: str, right_time: str, right_value: str,
                left_tiebreak: Sequence[str], right_tiebreak: Sequence[str],
                out: str, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                left_distinct: Sequence[str] | None = None) -> DataFrame:
    """For each left row, the right value of its key as it stood at the row's
    time: the latest right record with time at or before the left time (right
    records apply first on equal times).  A null right value is a delete.

    Both sides are merged into one ordered scan per key, chunked by time, so a
    key with many rows is spread over many tasks.  Left rows with a null key or
    time get null.  Left rows are read once.
    """
    lt = [f"_lt{i}" for i in range(len(left_tiebreak))]
    rt = [f"_rt{i}" for i in range(len(right_tiebreak))]
    # Left rows without a key share one flagged key that no right record has,
    # so they stay in the same single pass and find no value.
    lrows = left.withColumns({"_k": F.coalesce(F.col(left_key), F.lit("")),
                              "_nokey": F.col(left_key).isNull(),
                              "_t": F.col(left_time), "_side": F.lit(1)})
    lrows = lrows.withColumns({n: F.col(c) for n, c in zip(lt, left_tiebreak)})
    rrows = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(right_key).alias("_k"), F.lit(False).alias("_nokey"), F.col(right_time).alias("_t"),
        F.lit(0).alias("_side"), F.col(right_value).alias("_rv"),
        *[F.col(c).alias(n) for n, c in zip(rt, right_tiebreak)])
    merged = lrows.unionByName(rrows, allowMissingColumns=True)
    # Right records first on equal times; each side's own columns break ties.
    # A left row without a time sorts first and so sees no right record.
    order = [F.col("_t"), F.col("_side"), *[F.col(n) for n in rt], *[F.col(n) for n in lt]]
    scanned = ordered_scan(
        merged, ["_k", "_nokey"], order, F.unix_micros(F.col("_t")),
        running=[Running(out, "last", F.col("_rv"), when=F.col("_side") == 0)],
        distinct_on=["_side", *rt, *lt] if left_distinct is None else ["_side", *rt, *left_distinct],
        chunk_rows=chunk_rows)
    tb = [*lt, *rt]
    return scanned.where(F.col("_side") == 1).drop("_k", "_nokey", "_t", "_side", "_rv", *tb)


def department_affinity(purchases: DataFrame, window_seconds: float) -> DataFrame:
    """How often customers buy from two departments within the window.

    One row per two departments (lower case, first name first in code-point order)
    with the number of purchase pairs at most the window apart, bounds inclusive,
    and of customers having one.  Purchases without customer, department or time
    are ignored.  Purchases of one moment are counted together before the join,
    and only neighbouring time buckets of a customer meet.
    """
    width = max(1, int(round(window_seconds * 1_000_000)))
    moments = (purchases.where(F.col("customerId").isNotNull() & F.col("department").isNotNull()
                               & F.col("purchaseDate").isNotNull())
               .groupBy("customerId", F.lower("department").alias("department"), "purchaseDate")
               .agg(F.count(F.lit(1)).alias("n")))
    at = _bucket(F.col("purchaseDate"), width)
    a = moments.select("customerId", F.explode(F.sequence(at - 1, at + 1)).alias("bucket"),
                       F.col("department").alias("department_a"), F.unix_micros("purchaseDate").alias("time_a"),
                       F.col("n").alias("n_a"))
    b = moments.select("customerId", at.alias("bucket"), F.col("department").alias("department_b"),
                       F.unix_micros("purchaseDate").alias("time_b"), F.col("n").alias("n_b"))
    near = a.join(b, ["customerId", "bucket"]).where(
        (F.col("department_a") < F.col("department_b")) & (F.abs(F.col("time_a") - F.col("time_b")) <= width))
    return (near.groupBy("department_a", "department_b", "customerId")
            .agg(F.sum(F.col("n_a") * F.col("n_b")).alias("pairs"))
            .groupBy("department_a", "department_b")
            .agg(F.sum("pairs").alias("pairs"), F.count(F.lit(1)).alias("customers")))

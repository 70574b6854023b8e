"""Purchases of a live stream sent to every output that wants them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import epoch_millis
from logtide.operators import retail
from logtide.sources.tables import POSITION


@dataclass
class StoreRules:
    """What the store job does with purchases; each part may be the caller's own.

    A purchase goes to the first of ``branches`` (name and condition) that it meets, and
    to ``purchases`` if it meets ``purchase_filter``.  Rewards add up by ``reward_key``.
    """

    branches: Sequence[tuple[str, Column]] = field(default_factory=retail.department_conditions)
    purchase_filter: Column = field(default_factory=lambda: F.col("price") > F.lit(retail.PRICE_FLOOR))
    reward_key: Column = field(default_factory=retail.reward_key)

    def outputs(self) -> list[str]:
        return ["patterns", "purchases", *(name for name, _ in self.branches)]

    def routed(self, purchases: DataFrame) -> DataFrame:
        """Each purchase with ``routes``: the outputs it goes to, each with its key."""
        kept = F.when(self.purchase_filter, F.struct(
            F.lit("purchases").alias("output"), epoch_millis(F.col("purchaseDate")).cast("string").alias("out_key")))
        branch = retail.first_match(self.branches)
        return purchases.withColumn("routes", F.array_compact(F.array(
            F.struct(F.lit("patterns").alias("output"), F.col("record_key").alias("out_key")), kept,
            F.when(branch.isNotNull(), F.struct(branch.alias("output"), F.col("customerId").alias("out_key"))))))


def rows_of(routed: DataFrame, output: str) -> DataFrame:
    """The rows of one output: purchases with their key, or their patterns."""
    own = F.filter("routes", lambda route: route["output"] == output)
    rows = routed.where(F.size(own) > 0).withColumn("out_key", own[0]["out_key"]).drop("routes")
    return retail.purchase_patterns(rows, [*POSITION, "out_key"]) if output == "patterns" else rows


def write_routes(rules: StoreRules, write: Callable[[DataFrame, str, int], None],
                 act: Callable[[DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """A batch function that routes purchases, hands each output's rows to ``write`` and
    those of the security check to ``act``.  It reads the batch once for each, so the
    caller keeps the batch at hand (``drain_once`` does)."""
    def run(batch: DataFrame, batch_id: int) -> None:
        routed = rules.routed(batch)
        for output in rules.outputs():
            write(rows_of(routed, output), output, batch_id)
        act(retail.filter_employee(batch))
    return run

"""Retail applications: masked fan-out, the full store job, the purchase
join, and the JSON fan-out."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.jobs.common import job_arguments, job_session, print_labelled, write_table
from logtide.operators import joins, retail
from logtide.plans import ingest as ingest_plans
from logtide.plans import retail as plans
from logtide.plans.retail import CORRELATION_WINDOW_SECONDS, OUTER_WINDOW_SECONDS, department_affinity, purchases_over_floor
from logtide.sources.tables import POSITION, distinct_records, read_table, read_table_stream
from logtide.streaming import runner
from logtide.streaming.positions import drain_once
from logtide.streaming.queries import no_action


def fanout(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Stream purchases; mask cards first; per micro-batch write purchases above
    5.00 keyed by purchase time, patterns and rewards, and pass purchases by the
    security-check employee to the per-row action.  Outputs are written by
    batch id, so a restart from the checkpoint neither loses nor repeats rows."""
    stream = retail.mask_cards(read_table_stream(spark, input_folder, "purchase_records"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(purchases_over_floor(batch), f"{output}/purchases", batch_id)
        runner.write_batch(retail.purchase_patterns(batch), f"{output}/patterns", batch_id)
        runner.write_batch(retail.purchase_rewards(batch), f"{output}/rewards", batch_id)
        retail.filter_employee(batch).foreachPartition(no_action)

    drain_once(stream, per_batch, f"{output}/seen", f"{checkpoint}/fanout")
    schema = purchases_over_floor(stream).schema
    return runner.read_batches(spark, f"{output}/purchases", schema)


def store(spark: SparkSession, input_folder: str, output: str, checkpoint: str,
          echo: bool = True) -> DataFrame:
    """The full store job over the purchase log: masked purchases, running
    reward points, department branches keyed by customer, correlated pairs
    within 20 minutes, and the security-check action.  Returns the rewards."""
    raw = read_table(spark, input_folder, "purchase_records")
    masked = retail.mask_cards(distinct_records(raw))
    rewards = retail.running_rewards(retail.mask_cards(raw))
    patterns = retail.purchase_patterns(masked)
    over = purchases_over_floor(masked)
    branches = retail.branch_departments(masked).withColumn("out_key", F.col("customerId"))
    coffee, elec = joins.branch_sides(masked)
    pairs = joins.correlate(joins.interval_pairs(coffee, elec, CORRELATION_WINDOW_SECONDS))
    written = {
        "patterns": write_table(patterns, f"{output}/patterns"),
        "purchases": write_table(over, f"{output}/purchases"),
        "rewards": write_table(rewards, f"{output}/rewards"),
        "pairs": write_table(pairs, f"{output}/correlated"),
    }
    for branch in ("coffee", "electronics"):
        write_table(branches.where(F.col("branch") == branch), f"{output}/{branch}")
    retail.filter_employee(masked).foreachPartition(no_action)
    if echo:
        for name, df in written.items():
            print_labelled(df, name)
    return written["rewards"]


def join(spark: SparkSession, input_folder: str, output: str, checkpoint: str,
         window_seconds: float = OUTER_WINDOW_SECONDS, echo: bool = True) -> DataFrame:
    """Masked purchases, coffee and electronics outer-joined within the window
    and merged; each correlated purchase is printed with a label."""
    masked = retail.mask_cards(distinct_records(read_table(spark, input_folder, "purchase_records")))
    coffee, elec = joins.branch_sides(masked)
    merged = joins.correlate(joins.interval_outer(coffee, elec, window_seconds))
    result = write_table(merged, f"{output}/correlated")
    if echo:
        print_labelled(result, "correlated")
    return result


def json_fanout(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Decode purchase payloads, mask cards, and write purchases, patterns and
    rewards back out as JSON payloads, one output each."""
    folder_rows = ingest_plans.retail_json_fanout(spark, input_folder)
    parts = [write_table(folder_rows.where(F.col("output") == n).drop("output"), f"{output}/{n}")
             .select(F.lit(n).alias("output"), *POSITION, "value") for n in ("purchases", "patterns", "rewards")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def affinity(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Departments that the same customers buy from within 20 minutes."""
    return write_table(department_affinity(spark, input_folder), f"{output}/affinity")


def card_misuse(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Purchases whose card was used in another store shortly before, cards masked."""
    return write_table(plans.card_misuse(spark, input_folder), f"{output}/card-misuse")


def offers(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Items to offer each customer."""
    return write_table(plans.purchase_offers(spark, input_folder), f"{output}/offers")


JOBS = {"fanout": fanout, "store": store, "join": join, "affinity": affinity,
        "json-fanout": json_fanout, "card-misuse": card_misuse, "offers": offers}


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    job = argv.pop(0)
    args = job_arguments(f"retail job {job}", argv)
    spark = job_session(f"retail-{job}", args.master, args.checkpoint)
    JOBS[job](spark, args.input, args.output, args.checkpoint)


if __name__ == "__main__":
    main()

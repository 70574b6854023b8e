"""Ingest applications: the yelling stream, beer-sale routing and the
incremental database share counts."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide import storage
from logtide.jobs.common import job_arguments, job_session, print_lines, write_table
from logtide.operators import beer, ingest, text
from logtide.plans.ingest import SOURCE_TEXT_TOPIC, beer_sales, routed_sales
from logtide.schemas import ddl_schema
from logtide.sources import incremental
from logtide.sources.tables import POSITION, read_table, read_table_stream
from logtide.streaming import runner
from logtide.streaming.queries import deduplicated
from logtide.streaming.time_repair import repair_stream

YELL_LABEL = "yelling"


def yelling(spark: SparkSession, input_folder: str, output: str, checkpoint: str,
            label: str = YELL_LABEL) -> DataFrame:
    """Stream the source text topic from the earliest offset, upper-case each
    value, append to the output table by batch id and print each row."""
    stream = read_table_stream(spark, input_folder, "text_records").where(
        F.col("topic") == F.lit(SOURCE_TEXT_TOPIC))
    upper = text.upper_values(deduplicated(stream)).select(*POSITION, "record_key", "value")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(batch, f"{output}/yelling", batch_id)
        batch.select(text.labelled_line(label)).foreachPartition(print_lines)

    runner.drain(upper.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{checkpoint}/yelling"))
    return runner.read_batches(spark, f"{output}/yelling", upper.schema)


def beer_routing(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Repair record times, convert foreign sales to dollars, and write the
    domestic, international and rejects outputs."""
    sales = read_table(spark, input_folder, "beer_records")
    repaired = beer.repair_record_time(sales)
    write_table(repaired.where(F.col("event_ms").isNull()).drop("event_ms"), f"{output}/rejects")
    kept = beer_sales(spark, input_folder)
    routed = [write_table(kept.where(F.col("route") == route), f"{output}/{route}")
              for route in ("domestic", "international")]
    return routed[0].unionByName(routed[1])


def beer_routing_stream(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """The same outputs kept from the live stream, in whatever order records
    arrive.  Each run takes in what is new and publishes the three outputs anew,
    since a late record can give an earlier reject its time."""
    sales = read_table_stream(spark, input_folder, "beer_records")
    repaired = repair_stream(spark, sales, f"{output}/repair", f"{checkpoint}/beer")
    write_table(repaired.where(F.col("event_ms").isNull()).drop("event_ms"), f"{output}/rejects")
    kept = routed_sales(repaired)
    domestic, international = [write_table(kept.where(F.col("route") == route), f"{output}/{route}")
                               for route in ("domestic", "international")]
    return domestic.unionByName(international)


TOTALS = ddl_schema("symbol STRING, shares BIGINT")


def db_stock_counts(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Read database rows above the saved mark, reshape and key them by symbol,
    add their shares to the running totals, then save the new mark.

    Totals are written as a version named by the new mark; the mark is saved
    afterwards.  On restart the newest complete version wins, so a failure
    between the two steps neither loses nor double counts rows.
    """
    marks = incremental.MarkStore(f"{checkpoint}/db_stock_counts/marks")
    totals_root = f"{output}/stock_counts"
    versions = sorted(int(n[2:]) for n in storage.names(totals_root)
                      if n.startswith("v=") and runner.committed(f"{totals_root}/{n}") is not None)
    saved = marks.load()
    mark = max([m for m in [saved, versions[-1] if versions else None] if m is not None], default=None)
    source = read_table(spark, input_folder, "txn_rows")
    new_mark = incremental.new_mark(incremental.rows_above(source, mark), mark)
    rows = incremental.rows_above(source, mark, upto=new_mark)
    shaped = ingest.key_by_symbol(ingest.rename_db_rows(rows))
    undecodable = shaped.where(F.col("key").isNull())
    undecodable.select(F.concat(F.lit("skipped row without a key: "), F.col("TXN_ID").cast("string"))) \
        .foreachPartition(print_lines)
    delta = (shaped.where(F.col("key").isNotNull()).groupBy(F.col("key").alias("symbol"))
             .agg(F.coalesce(F.sum("shares"), F.lit(0)).cast("bigint").alias("d")))
    if versions and new_mark == mark:
        return runner.read_once(spark, f"{totals_root}/v={versions[-1]}", TOTALS)
    previous = (runner.read_once(spark, f"{totals_root}/v={versions[-1]}", TOTALS) if versions
                else spark.createDataFrame([], TOTALS))
    merged = previous.join(delta, "symbol", "full_outer").select(
        "symbol", (F.coalesce("shares", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("bigint").alias("shares"))
    slot = f"{totals_root}/v={new_mark if new_mark is not None else 0}"
    if runner.committed(slot) is None:
        runner.write_once(merged, slot)
    marks.save(new_mark)
    return runner.read_once(spark, slot, TOTALS)


JOBS = {"yelling": yelling, "beer": beer_routing, "beer-stream": beer_routing_stream,
        "db-stock-counts": db_stock_counts}


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    job = argv.pop(0)
    args = job_arguments(f"ingest job {job}", argv)
    spark = job_session(f"ingest-{job}", args.master, args.checkpoint)
    JOBS[job](spark, args.input, args.output, args.checkpoint)


if __name__ == "__main__":
    main()

"""Applications over binary topics and the database table behind them: decoding,
share totals, an audit of the copied topic, and repeated polls of a growing table."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide import storage
from logtide.jobs.common import job_arguments, job_session, write_table
from logtide.operators.ingest import rename_db_rows
from logtide.schemas import PURCHASE_COLUMNS, TRADE_COLUMNS, ddl_schema
from logtide.sources.incremental import CatchUp, new_mark, rows_above
from logtide.sources.json_fields import field_types, json_fields
from logtide.sources.tables import POSITION, read_table, read_table_stream
from logtide.sources.wire import decode_messages, json_text, number_bytes, whole_number
from logtide.streaming import runner
from logtide.streaming.queries import deduplicated

DB_TOPIC = "db-txn"
COUNTS = ddl_schema("key BINARY, shares BIGINT")
DECLARED = {"retail-purchases": PURCHASE_COLUMNS, "db-trades": TRADE_COLUMNS}
INT_RANGE = (-2**31, 2**31 - 1)


def decode(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Messages with their keys and values decoded by topic; the ones that do not
    decode go to a rejects output with their raw bytes."""
    rows, rejects = decode_messages(read_table(spark, input_folder, "wire_records").distinct())
    write_table(rejects, f"{output}/rejects")
    return write_table(rows, f"{output}/decoded")


def share_counts(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Total the shares per key over the topic of database trades; each batch
    publishes the changed totals as 8-byte numbers.  Messages that hold no whole
    number of shares go to a rejects output and add nothing."""
    totals = runner.VersionedTable(spark, f"{output}/totals", COUNTS)
    stream = deduplicated(read_table_stream(spark, input_folder, "wire_records").where(
        (F.col("topic") == DB_TOPIC) & F.col("key").isNotNull() & F.col("value").isNotNull()))
    text = json_text(F.col("value"))
    sent = F.from_json(text, "shares STRING")["shares"]
    number = sent.try_cast("decimal(38,9)")
    counted = text.isNotNull() & (sent.isNull() | F.coalesce(
        (number == F.floor(number)) & number.between(*INT_RANGE), F.lit(False)))

    def fold(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(batch.where(~counted), f"{output}/rejects", batch_id)
        added = batch.where(counted).select("key", F.coalesce(number.cast("bigint"), F.lit(0)).alias("shares"))
        new = totals.fold(batch_id, lambda previous: previous.unionByName(added).groupBy("key").agg(
            F.sum("shares").alias("shares")))
        changed = new.join(totals.latest_before(batch_id), ["key", "shares"], "left_anti")
        runner.write_batch(published(changed), f"{output}/share-counts", batch_id)

    runner.drain(stream.writeStream.foreachBatch(fold).option("checkpointLocation", f"{checkpoint}/share_counts"))
    return published(totals.current())


def published(totals: DataFrame) -> DataFrame:
    return totals.select("key", number_bytes(F.col("shares")).alias("value"))


def audit(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Each transaction of the database table or its topic: whether its latest
    message is the same as the row, changed, missing, or extra."""
    messages = read_table(spark, input_folder, "wire_records").where(F.col("topic") == DB_TOPIC).distinct()
    read = messages.withColumn("text", json_text(F.col("value"))).withColumn(
        "TXN_ID", whole_number(F.col("text"), "TXN_ID", "bigint"))
    write_table(read.where(F.col("TXN_ID").isNull()).select(*messages.columns), f"{output}/rejects")
    latest = (read.where(F.col("TXN_ID").isNotNull()).groupBy("TXN_ID")
              .agg(F.count(F.lit(1)).alias("messages"), F.max(F.struct("record_ts", *POSITION, "text")).alias("m")))
    rows = rename_db_rows(read_table(spark, input_folder, "txn_rows"))
    fields = [c for c in rows.columns if c != "TXN_ID"]
    rows = rows.select("TXN_ID", F.struct(*fields).alias("row"))
    sent = F.from_json(F.col("m.text"), ", ".join(f"{c} STRING" for c in fields))
    same = F.lit(True)
    for name in fields:
        stored, value = F.col("row")[name], sent[name]
        if name in ("shares", "sharePrice"):
            same &= (stored.isNull() == value.isNull()) & stored.cast("double").eqNullSafe(value.try_cast("double"))
        else:
            same &= stored.eqNullSafe(value)
    status = (F.when(F.col("messages").isNull(), "missing").when(F.col("row").isNull(), "extra")
              .when(same, "same").otherwise("changed"))
    found = rows.join(latest, "TXN_ID", "full_outer").select(
        "TXN_ID", status.alias("status"), F.coalesce("messages", F.lit(0)).alias("messages"))
    return write_table(found, f"{output}/audit")


def polls(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Poll a growing table for rows above the saved id, once per poll number, and
    tell for each later row whether its poll took it in.

    A poll writes its ingested and missed rows, then saves its number with the mark
    it leaves.  A restart goes on after the last saved poll; one that broke off is
    written again in full, and readers take its newest attempt.
    """
    first = read_table(spark, input_folder, "txn_rows")
    later = read_table(spark, input_folder, "txn_later")
    numbers = [r[0] for r in later.select("poll_no").distinct().orderBy("poll_no").collect()]
    folder = f"{checkpoint}/polls"
    saved = {int(n.split("=")[1]): n.split("=")[2] for n in storage.names(folder) if n.startswith("poll=")}
    mark, began = None, []
    for number in [min(numbers, default=2) - 1, *numbers]:
        began.append((number, mark))
        if number not in saved:
            arrived = later.where(F.col("poll_no") <= number)
            visible = first.unionByName(arrived.drop("poll_no"))
            reached = new_mark(rows_above(visible, mark), mark)
            runner.write_once(rows_above(visible, mark), f"{output}/ingested/batch_id={number}")
            missed = later.where((F.col("poll_no") == number) & (F.col("TXN_ID") <= F.lit(mark).cast("bigint")))
            runner.write_once(missed, f"{output}/missed/batch_id={number}")
            storage.create_mark(f"{folder}/poll={number}={'none' if reached is None else reached}")
            mark = reached
        else:
            mark = None if saved[number] == "none" else int(saved[number])
    marks = spark.createDataFrame(began, "poll_no INT, mark BIGINT")
    return later.join(marks, "poll_no").select(
        "TXN_ID", "poll_no", F.col("SMBL").alias("symbol"), F.col("SHRS").alias("shares"), "mark",
        (F.col("mark").isNull() | (F.col("TXN_ID") > F.col("mark"))).alias("ingested"))


def catch_up(spark: SparkSession, input_folder: str, output: str, checkpoint: str,
             give_up_after: int | None = None) -> DataFrame:
    """Poll a growing table once per poll number and take in every row exactly once,
    those committed late below the saved id too.

    Tells for each later row whether it was ``known`` already, ``new``, or ``late`` and
    after how many polls (``given up`` beyond ``give_up_after``).
    """
    first = read_table(spark, input_folder, "txn_rows")
    later = read_table(spark, input_folder, "txn_later")
    numbers = [r[0] for r in later.select("poll_no").distinct().orderBy("poll_no").collect()]
    reader = CatchUp(spark, f"{checkpoint}/catch-up", give_up_after)
    for number in [min(numbers, default=2) - 1, *numbers]:
        arrived = later.where(F.col("poll_no") <= number).drop("poll_no")
        reader.poll(first.unionByName(arrived), number, f"{output}/ingested")
    marks = [(poll, mark) for poll, mark in sorted(reader.marks().items()) if mark is not None]
    earlier = spark.createDataFrame([(n, sum(poll < n for poll, _ in marks)) for n in numbers], "poll_no INT, polls INT")
    # Marks only rise, so those at or below an id come first.
    tops = F.lit([mark for _, mark in marks]) if marks else F.array().cast("array<bigint>")
    above = F.greatest(F.col("polls") - F.size(F.filter(tops, lambda mark: mark <= F.col("TXN_ID"))), F.lit(0))
    known = first.select("TXN_ID", F.lit(True).alias("known"))
    status = F.when(F.col("known"), "known").when(F.col("above") == 0, "new")
    if give_up_after is not None:
        status = status.when(F.col("above") > give_up_after, "given up")
    rows = (later.join(earlier, "poll_no").join(known, "TXN_ID", "left").withColumn("above", above)
            .withColumn("status", status.otherwise("late")))
    return write_table(rows.select(
        "TXN_ID", "poll_no", F.col("SMBL").alias("symbol"), F.col("SHRS").alias("shares"), "status",
        F.when(F.col("known"), 0).otherwise(F.col("above")).cast("bigint").alias("polls_missed")), f"{output}/arrivals")


def payload_schema(spark: SparkSession, input_folder: str, output: str, checkpoint: str) -> DataFrame:
    """The fields and types that the JSON topics carry, beside the declared ones.  Values
    that are no JSON objects go to a rejects output; records without a value don't."""
    records = read_table(spark, input_folder, "payload_records").distinct().where(F.col("value").isNotNull())
    read = records.withColumn("fields", json_fields("value")).persist()
    write_table(read.where(F.col("fields").isNull()).drop("fields"), f"{output}/rejects")
    found = write_table(field_types(read, DECLARED), f"{output}/fields")
    read.unpersist()
    return found


JOBS = {"decode": decode, "share-counts": share_counts, "audit": audit, "polls": polls, "catch-up": catch_up,
        "payload-schema": payload_schema}


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    job = argv.pop(0)
    args = job_arguments(f"wire job {job}", argv)
    spark = job_session(f"wire-{job}", args.master, args.checkpoint)
    JOBS[job](spark, args.input, args.output, args.checkpoint)


if __name__ == "__main__":
    main()

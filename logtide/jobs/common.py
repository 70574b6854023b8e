"""Shared pieces of the job entry points."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from logtide.session import build_session, ship_package, use_stream_settings


def job_arguments(description: str, argv: list[str] | None = None, extra=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=description)
    parser.add_argument("--input", required=True, help="folder of log tables (one Parquet table each)")
    parser.add_argument("--output", required=True, help="folder receiving the job's output tables")
    parser.add_argument("--checkpoint", required=True, help="folder for stream checkpoints and marks")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    if extra:
        extra(parser)
    return parser.parse_args(argv)


def job_session(name: str, master: str | None, checkpoint: str) -> SparkSession:
    """Session for a job.  The job's checkpoint location doubles as the shared
    work root when the cluster names none."""
    spark = build_session(name, master)
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint.rstrip('/')}/spark")
    ship_package(spark)
    return use_stream_settings(spark)


def print_lines(rows) -> None:
    """Print already-rendered lines where the rows are (executor stdout)."""
    for row in rows:
        print(row[0])


def print_labelled(df: DataFrame, label: str) -> None:
    """Print each row as ``[label]: <row as JSON>`` on the executors."""
    from pyspark.sql import functions as F
    df.select(F.concat(F.lit(f"[{label}]: "), F.to_json(F.struct(*df.columns))).alias("line")) \
        .foreachPartition(print_lines)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write an output table once (a new committed attempt; nothing is
    overwritten) and return it as read back."""
    from logtide.streaming.runner import read_parquet_or_empty, write_once
    return read_parquet_or_empty(df.sparkSession, write_once(df, path), df.schema)

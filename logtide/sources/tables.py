"""Reading the log tables of a folder, batch or streaming, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide import storage
from logtide.schemas import schema_of

POSITION = ["log_partition", "log_offset"]


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Batch read of one log table by its declared schema."""
    return spark.read.schema(schema_of(table)).parquet(table_path(folder, table))


def read_table_stream(spark: SparkSession, folder: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one log table, from the earliest file.

    A table is either a folder of Parquet files or a single ``<table>.parquet``
    file; a single file is streamed through its parent folder with a file-name
    filter, since the file source needs a folder as its base.
    """
    path = table_path(folder, table)
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_file(path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def distinct_records(df: DataFrame, *extra: str) -> DataFrame:
    """Collapse re-delivered copies: rows equal in position are identical copies."""
    return df.dropDuplicates([*extra, *POSITION])


def distinct_columns(df: DataFrame, columns: list[str] | tuple[str, ...] = (), *extra: str) -> DataFrame:
    """Collapse copies keeping only the named columns (plus the position).

    Copies are identical in every column, so ``distinct`` over the position
    and the needed columns equals dropping copies by position.  Projecting
    first keeps the scan pruned, and grouping on all kept columns runs as a
    hash aggregate rather than the sort aggregate that ``first`` over text
    columns needs.  No columns given keeps them all.
    """
    cols = [*extra, *POSITION, *[c for c in columns if c not in (*extra, *POSITION)]]
    return (df.select(*cols) if columns else df).distinct()

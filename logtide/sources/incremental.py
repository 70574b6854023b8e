"""Incremental reads of a database table by a rising id, with a saved mark.

The new mark is measured first, and only rows up to it are read, so rows that
arrive meanwhile wait for the next run.  Each run's output is written under a
folder named by the old and the new mark, and the mark is saved after it: no row
is lost or read twice, also if a run ends in between.

Transactions that commit late leave rows below the mark.  ``CatchUp`` also remembers
which ids it has read and takes in the others as they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide import storage
from logtide.streaming.positions import SeenPositions, longest_runs
from logtide.streaming.runner import committed, read_once, write_once

ID_COLUMN = "TXN_ID"


def rows_above(table: DataFrame, mark: int | None, id_column: str = ID_COLUMN,
               upto: int | None = None) -> DataFrame:
    """Rows whose id exceeds the mark (all rows when the mark is None), up to
    ``upto`` if given; the predicates reach the source (Parquet or JDBC)."""
    rows = table if mark is None else table.where(F.col(id_column) > F.lit(mark))
    return rows if upto is None else rows.where(F.col(id_column) <= F.lit(upto))


def read_jdbc_above(spark: SparkSession, url: str, table: str, mark: int | None,
                    upper: int, partitions: int, properties: dict[str, str] | None = None,
                    id_column: str = ID_COLUMN) -> DataFrame:
    """Partitioned JDBC read of the rows above the mark, split on the id column."""
    lower = (mark or 0) + 1
    df = spark.read.jdbc(url, table, column=id_column, lowerBound=lower, upperBound=max(upper, lower + 1),
                         numPartitions=partitions, properties=properties or {})
    return rows_above(df, mark, id_column)


class MarkStore:
    """The saved id marks of one incremental reader: one small file per saved
    mark in a folder, never rewritten; the current mark is the largest.

    The folder must be on storage every process of the job can reach.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def load(self) -> int | None:
        marks = [int(n[len("mark="):-len(".json")]) for n in storage.names(self.folder)
                 if n.startswith("mark=") and n.endswith(".json")]
        return max(marks) if marks else None

    def save(self, mark: int | None) -> None:
        if mark is None:
            return
        path = f"{self.folder}/mark={mark}.json"
        if not storage.exists(path):
            storage.create_mark(path)


def new_mark(rows: DataFrame, old: int | None, id_column: str = ID_COLUMN) -> int | None:
    """The largest id read, or the old mark when nothing is new."""
    top = rows.agg(F.max(id_column)).first()[0]
    return old if top is None else int(top)


def fetch_increment(table: DataFrame, output: str, marks: MarkStore,
                    id_column: str = ID_COLUMN) -> tuple[DataFrame, int | None]:
    """Write the rows above the saved mark to ``output`` (a new committed
    attempt), then save the new mark; returns the rows written and the mark.
    After a crash before the mark is saved, the next run reads from the old mark
    again, into a slot of its own if new rows have come."""
    old = marks.load()
    mark = new_mark(rows_above(table, old, id_column), old, id_column)
    rows = rows_above(table, old, id_column, mark)
    slot = f"{output}/above={old if old is not None else 'none'}-upto={mark}"
    write_once(rows, slot)
    marks.save(mark)
    return read_once(table.sparkSession, slot, table.schema), mark


class CatchUp:
    """Polls a growing table and reads every row once, however late it is committed.

    The ids read so far are kept as ranges, one version per poll.  A version is
    written after the poll's rows and holds the mark (its highest id) and the gaps
    below it, so a poll that broke off is done again in full and a finished one
    never.  An id that is still missing ``give_up_after`` polls after the one that
    passed over it is no longer looked for; by default it always is.  Rows without
    an id are never read.
    """

    def __init__(self, spark: SparkSession, folder: str, give_up_after: int | None = None,
                 id_column: str = ID_COLUMN):
        self.folder, self.give_up_after, self.id_column = folder, give_up_after, id_column
        self.seen = SeenPositions(spark, f"{folder}/ids")

    def marks(self) -> dict[int, int | None]:
        """The highest id read by the end of each finished poll."""
        parts = [n.split("=") for n in storage.names(self.folder) if n.startswith("poll=")]
        return {int(p[1]): None if p[2] == "none" else int(p[2]) for p in parts}

    def unread(self, table: DataFrame, number: int) -> DataFrame:
        """Rows above the mark and those whose ids are missing below it.  The longest
        runs of ids already read are left out by predicates that reach the source."""
        row_id = F.col(self.id_column)
        marks = [m for poll, m in sorted(self.marks().items()) if poll < number and m is not None]
        rows = table.where(row_id.isNotNull())
        if not marks:
            return rows
        if self.give_up_after is not None and len(marks) > self.give_up_after:
            rows = rows.where(row_id > marks[-1 - self.give_up_after])
        seen = self.seen.table.latest_before(number)
        for start, stop in longest_runs(seen):
            rows = rows.where((row_id < start) | (row_id > stop))
        return self.seen.fresh(self._placed(rows), number).select(*table.columns)

    def poll(self, table: DataFrame, number: int, output: str) -> None:
        """Write the rows that poll ``number`` takes in as a batch of ``output``."""
        if number in self.marks():
            return
        slot = f"{output}/batch_id={number}"
        if committed(f"{self.seen.table.path}/v={number}") is None:
            write_once(self.unread(table, number), slot)
            self.seen.remember(self._placed(read_once(table.sparkSession, slot, table.schema)), number)
        top = self.seen.table.latest_before(number + 1).agg(F.max("stop")).first()[0]
        storage.create_mark(f"{self.folder}/poll={number}={'none' if top is None else top}")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({"log_partition": F.lit(0), "log_offset": F.col(self.id_column).cast("bigint")})

"""Ordered per-key scans that stay balanced when one key is hot.

Running totals, running maxima, "latest value so far" and fixed-length
look-back windows all need each key's rows in a total order.  A plain
``Window.partitionBy(key)`` puts a whole key into one task, and one symbol may
carry a large share of all rows.  Here every key is cut into *chunks*:
consecutive ranges of a numeric ``position`` that is non-decreasing in the
order (a time in microseconds, or an offset).  The chunk width is derived from
the data so that every heavy key gets about ``chunk_rows`` rows per chunk.
When even the busiest key fits in one chunk, the scan is a plain window per
key (one shuffle, no summary); the choice is made from one small aggregate of
per-key counts, measured before the plan is built.

Plan shape, with one wide shuffle of the rows:

1. rows are hash-partitioned by ``(key, chunk)``; copies are dropped there;
2. one small row per ``(key, chunk)`` carries the chunk's totals and its last
   rows; a window over those small rows (per key, by chunk) gives what every
   chunk inherits from earlier chunks;
3. windows run inside each chunk, and the inherited values are joined to their
   results on ``(key, chunk)``.  The rows stay sorted from the windows on, so the
   join sorts none of the wider rows again.

Keys must be non-null; callers drop or set aside rows with null keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_LONG = -(2 ** 63)
DEFAULT_CHUNK_ROWS = 200_000
# Rows that one task sorts, on average.
TASK_ROWS = 250_000
# Narrowing passes allowed when a burst overfills a chunk.
REFINE_STEPS = 6
CHUNK = "_chunk"


@dataclass(frozen=True)
class Running:
    """A running aggregate over a key's rows in order.

    kind: ``sum`` (0 when nothing to add), ``count``, ``max``, or ``last`` —
    the value of the latest row in order for which ``when`` holds (the value
    itself may be null, e.g. a delete).  ``inclusive`` includes the current row.
    """

    name: str
    kind: str
    value: Column
    when: Column | None = None
    inclusive: bool = True


@dataclass(frozen=True)
class Lookback:
    """The last ``size`` values of some columns, current row included, oldest
    first, plus the row's 1-based index within its key (column ``index``)."""

    size: int
    values: dict[str, Column] = field(default_factory=dict)
    index: str = "_index"


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Partition by ``keys`` so that a task gets about ``TASK_ROWS`` of the ``rows``.

    Adaptive execution sizes tasks by compressed bytes and never makes more of them than
    the session's number of partitions, so what a task sorts would grow with the input.
    A stated number of partitions is kept.
    """
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > 1 else df.repartition(*keys)


def chunk_width(df: DataFrame, keys: Sequence[str], position: Column, chunk_rows: int) -> int | None:
    """The width of ``measure``."""
    return measure(df, keys, position, chunk_rows)[0]


def measure(df: DataFrame, keys: Sequence[str], position: Column, chunk_rows: int) -> tuple[int | None, int]:
    """The number of rows, and before it the chunk width giving every key with more than ``chunk_rows`` rows about
    ``chunk_rows`` rows per chunk, assuming its rows spread over its own
    position range; ``None`` when every key fits in one chunk.

    Each heavy key's width is its own range over its own chunk count, so a hot
    key active in a narrow part of a long log is still split; the smallest of
    these widths is used for all keys.  When a burst still puts more than
    twice ``chunk_rows`` rows into one chunk, the width is narrowed in
    proportion (one small aggregate per pass, at most ``REFINE_STEPS``).  Rows
    at one equal position always share a chunk.  A light key may then get more chunks,
    but never more than it has rows.  This runs one small aggregate (partial
    counts per key, then one row), the way adaptive execution measures a stage
    before planning the next.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.count(position).alias("n"),
                                    F.min(position).alias("lo"), F.max(position).alias("hi"))
    chunks = F.ceil(F.col("n") / F.lit(chunk_rows))
    own = F.ceil((F.col("hi") - F.col("lo") + F.lit(1)) / chunks)
    stats = per_key.agg(F.min(F.when(F.col("n") > F.lit(chunk_rows), own)).alias("width"),
                        F.sum("rows").alias("rows")).first()
    rows = stats["rows"] or 0
    if stats["width"] is None:
        return None, rows
    width = max(1, int(stats["width"]))
    # A burst inside a key's range overfills its chunk: measure the busiest
    # chunk and narrow the width in proportion, a bounded number of times.
    for _ in range(REFINE_STEPS):
        if width == 1:
            break
        busiest = (df.where(position.isNotNull())
                   .groupBy(*keys, F.floor(position / F.lit(width)))
                   .count().agg(F.max("count")).first()[0])
        if busiest is None or busiest <= 2 * chunk_rows:
            break
        width = max(1, min(width // 2, width * chunk_rows // busiest))
    return width, rows


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column], position: Column,
                 running: Sequence[Running] = (), lookback: Lookback | None = None,
                 distinct_on: Sequence[str] | None = None,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS, ends: Column | None = None) -> DataFrame:
    """Add running aggregates and look-back arrays to every row.

    ``order`` is a total order within a key (ascending, nulls first) and
    ``position`` a long that never decreases along it; rows with a null
    position come first.  ``distinct_on`` names the columns that identify
    re-delivered copies, which are collapsed before anything is counted.
    With ``ends``, only rows that end a run of equal values of it are returned (or
    a chunk), for callers that need the last row of each run.
    """
    keys = list(keys)
    ord_names = [f"_o{i}" for i in range(len(order))]
    width, total = measure(df, keys, position, chunk_rows)
    rows = df.withColumns({n: o for n, o in zip(ord_names, order)})
    if width is None:
        return _single_chunk(spread(rows, total, *keys), keys, ord_names, running, lookback, distinct_on, ends)
    rows = rows.withColumn(
        CHUNK, F.when(position.isNull(), F.lit(MIN_LONG))
        .otherwise(F.floor(position / F.lit(width))).cast("long"))
    rows = spread(rows, total, *keys, CHUNK)
    if distinct_on:
        rows = rows.dropDuplicates([*keys, CHUNK, *distinct_on])

    value_cols = {}
    for spec in running:
        value_cols[f"_v_{spec.name}"] = spec.value
        if spec.when is not None:
            value_cols[f"_w_{spec.name}"] = spec.when
    if lookback:
        value_cols.update({f"_lb_{n}": c for n, c in lookback.values.items()})
    rows = rows.withColumns(value_cols) if value_cols else rows

    asc = [F.col(n).asc_nulls_first() for n in ord_names]
    desc = [F.col(n).desc_nulls_last() for n in ord_names]
    in_chunk = Window.partitionBy(*keys, CHUNK).orderBy(*asc)
    ord_struct = [F.col(n) for n in ord_names]

    def last_struct(spec: Running) -> Column:
        cond = F.col(f"_w_{spec.name}") if spec.when is not None else F.lit(True)
        return F.when(cond, F.struct(*ord_struct, F.col(f"_v_{spec.name}").alias("v")))

    # Per-chunk summaries.
    aggs = [F.count(F.lit(1)).alias("_n")]
    for spec in running:
        v = F.col(f"_v_{spec.name}")
        if spec.kind == "sum":
            aggs.append(F.sum(v).alias(f"_c_{spec.name}"))
        elif spec.kind == "count":
            aggs.append(F.count(v).alias(f"_c_{spec.name}"))
        elif spec.kind == "max":
            aggs.append(F.max(v).alias(f"_c_{spec.name}"))
        elif spec.kind == "last":
            aggs.append(F.max(last_struct(spec)).alias(f"_c_{spec.name}"))
        else:
            raise ValueError(f"unknown running kind {spec.kind!r}")
    halo = (lookback.size - 1) if lookback else 0
    lb_names = [f"_lb_{n}" for n in (lookback.values if lookback else {})]
    summary_src = rows
    if halo > 0:
        summary_src = rows.withColumn(
            "_rd", F.row_number().over(Window.partitionBy(*keys, CHUNK).orderBy(*desc)))
        tail = F.collect_list(F.when(F.col("_rd") <= halo,
                                     F.struct(*ord_struct, *[F.col(n) for n in lb_names])))
        aggs.append(F.sort_array(tail).alias("_tail"))
    summary = summary_src.groupBy(*keys, CHUNK).agg(*aggs)

    # What each chunk inherits from the key's earlier chunks.
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    inherited = [F.sum("_n").over(before).alias("_p_n")]
    for spec in running:
        c = F.col(f"_c_{spec.name}")
        if spec.kind in ("sum", "count"):
            inherited.append(F.sum(c).over(before).alias(f"_p_{spec.name}"))
        else:
            inherited.append(F.max(c).over(before).alias(f"_p_{spec.name}"))
    if halo > 0:
        prev_chunks = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(-halo, -1)
        strip = F.transform(F.flatten(F.collect_list("_tail").over(prev_chunks)),
                            lambda x: F.struct(*[x[n].alias(n) for n in lb_names]))
        inherited.append(F.slice(strip, F.greatest(F.size(strip) - F.lit(halo - 1), F.lit(1)),
                                 halo).alias("_halo"))
    prefix = summary.select(*keys, CHUNK, *inherited)

    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    strictly_before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    local = {}
    for spec in running:
        value = last_struct(spec) if spec.kind == "last" else F.col(f"_v_{spec.name}")
        combine = {"sum": F.sum, "count": F.count}.get(spec.kind, F.max)
        local[f"_l_{spec.name}"] = combine(value).over(upto if spec.inclusive else strictly_before)
    if lookback:
        local["_l_n"] = F.row_number().over(in_chunk)
        local["_l_lookback"] = F.collect_list(F.struct(*[F.col(n) for n in lb_names])).over(
            in_chunk.rowsBetween(-(lookback.size - 1), 0))
    joined = _run_ends(rows, local, in_chunk, ends).join(prefix, [*keys, CHUNK], "left")
    out = {}
    for spec in running:
        here, p = F.col(f"_l_{spec.name}"), F.col(f"_p_{spec.name}")
        if spec.kind in ("sum", "count"):
            out[spec.name] = F.coalesce(here, F.lit(0)) + F.coalesce(p, F.lit(0))
        elif spec.kind == "max":
            out[spec.name] = F.greatest(here, p)
        else:
            out[spec.name] = F.greatest(here, p)["v"]
    if lookback:
        out[lookback.index] = F.col("_l_n") + F.coalesce(F.col("_p_n"), F.lit(0))
        full = F.concat(F.col("_halo"), F.col("_l_lookback")) if halo > 0 else F.col("_l_lookback")
        last_n = F.slice(full, F.greatest(F.size(full) - F.lit(lookback.size - 1), F.lit(1)), lookback.size)
        out["_lookback"] = last_n
    result = joined.withColumns(out)
    if lookback:
        result = result.withColumns(
            {n: F.transform(F.col("_lookback"), _field_getter(f"_lb_{n}")) for n in lookback.values})
    drop = [CHUNK, *ord_names, *value_cols, *local, "_p_n", "_halo", "_lookback",
            *[f"_p_{s.name}" for s in running]]
    return result.drop(*[c for c in drop if c in result.columns])


def _field_getter(name: str):
    """One-argument lambda for ``F.transform`` picking a struct field."""
    return lambda x: x[name]


def _run_ends(rows: DataFrame, values: dict[str, Column], order: Window, ends: Column | None) -> DataFrame:
    """Add window columns, then keep the rows that end a run of ``ends``, if given."""
    if ends is None:
        return rows.withColumns(values)
    following = F.lead(F.struct(ends.alias("v"))).over(order)
    marked = rows.withColumns({**values, "_ends": following.isNull() | ~following["v"].eqNullSafe(ends)})
    return marked.where("_ends").drop("_ends")


def _single_chunk(rows: DataFrame, keys: list[str], ord_names: list[str], running: Sequence[Running],
                  lookback: Lookback | None, distinct_on: Sequence[str] | None,
                  ends: Column | None) -> DataFrame:
    """Every key fits in one chunk: one shuffle by key and plain windows."""
    if distinct_on:
        rows = rows.dropDuplicates([*keys, *distinct_on])
    w = Window.partitionBy(*keys).orderBy(*[F.col(n).asc_nulls_first() for n in ord_names])
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    strictly_before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = {}
    for spec in running:
        frame = upto if spec.inclusive else strictly_before
        if spec.kind == "sum":
            out[spec.name] = F.coalesce(F.sum(spec.value).over(frame), F.lit(0))
        elif spec.kind == "count":
            out[spec.name] = F.count(spec.value).over(frame)
        elif spec.kind == "max":
            out[spec.name] = F.max(spec.value).over(frame)
        elif spec.kind == "last":
            cond = spec.when if spec.when is not None else F.lit(True)
            latest = F.max(F.when(cond, F.struct(*[F.col(n) for n in ord_names], spec.value.alias("v"))))
            out[spec.name] = latest.over(frame)["v"]
        else:
            raise ValueError(f"unknown running kind {spec.kind!r}")
    if lookback:
        out[lookback.index] = F.row_number().over(w)
        frame = w.rowsBetween(-(lookback.size - 1), 0)
        for name, value in lookback.values.items():
            kept = F.collect_list(F.struct(value.alias("v"))).over(frame)
            out[name] = F.transform(kept, _field_getter("v"))
    return _run_ends(rows, out, w, ends).drop(*ord_names)

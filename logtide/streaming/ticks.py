"""Streams that run on the wall clock for a given number of ticks."""

from __future__ import annotations

import time

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_ticks(writer: DataStreamWriter, interval_seconds: float, ticks: int) -> StreamingQuery:
    """Start a micro-batch every ``interval_seconds`` and stop after ``ticks`` of them
    have followed the first one, which reads what is there at the start.

    A micro-batch that has begun by then is done again when the query is next started
    from its checkpoint.  A query started again makes no ticks before new rows come; it
    ends after as many idle intervals.  Raises if the query failed.
    """
    query = writer.trigger(processingTime=f"{interval_seconds} seconds").start()
    first, busy = None, time.monotonic()
    try:
        while query.isActive:
            progress = query.lastProgress
            if progress is not None:
                first = progress["batchId"] if first is None else first
                if progress["batchId"] >= first + ticks:
                    break
            if query.status["isTriggerActive"]:
                busy = time.monotonic()
            elif time.monotonic() - busy > (ticks + 1) * interval_seconds:
                break
            time.sleep(min(0.2, interval_seconds / 10))
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query

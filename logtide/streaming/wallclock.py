"""Alerts on the wall clock: per symbol, the 20-trade state is updated as
trades arrive and a processing-time timer checks it every interval."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from logtide.operators.trading import AVERAGE_WINDOW
from logtide.schemas import ddl_schema
from logtide.streaming.ordered import to_tuples
from logtide.streaming.performance import HISTORY, TRADE_INPUT, performance_step
from logtide.streaming.stateful import ALERT_OUTPUT, ALERT_STATE_DDL, POSITION

STATE_SCHEMA = ddl_schema(ALERT_STATE_DDL)


def latest_trades(frames: Iterator[pd.DataFrame], most: int = AVERAGE_WINDOW + 1) -> pd.DataFrame | None:
    """The last ``most`` trades in event order, copies removed: all that the state after
    them depends on.  Holds one frame at a time, however many trades a symbol has."""
    latest = None
    for frame in frames:
        if len(frame):
            latest = frame if latest is None else pd.concat([latest, frame], ignore_index=True)
            latest = latest.drop_duplicates(subset=POSITION).sort_values(
                ["transactionTimestamp", *POSITION], kind="stable", na_position="first").tail(most)
    return latest


class WallClockAlerts(StatefulProcessor):
    """Fold arriving trades into the symbol's state; every ``interval`` of
    processing time, emit the state when a differential reaches the threshold."""

    def __init__(self, interval_seconds: int, threshold_pct: float, stamp_wall_clock: bool):
        self.step_ms = interval_seconds * 1000
        self.threshold = threshold_pct
        self.stamp = stamp_wall_clock
        self.fold = performance_step()

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.history = handle.getValueState("history", HISTORY)
        self.state = handle.getValueState("state", STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = latest_trades(rows)
        if batch is None:
            return
        history = self.history.get() if self.history.exists() else None
        history, perf = self.fold(key, history, batch[TRADE_INPUT.fieldNames()].reset_index(drop=True))
        self.history.update(history)
        last = perf.iloc[-1]
        now = pd.Timestamp(timerValues.getCurrentProcessingTimeInMs() * 1000, unit="us")
        stamp = now if self.stamp else last["transactionTimestamp"]
        state = (stamp, *[last[c] for c in STATE_SCHEMA.fieldNames()[1:]])
        self.state.update(to_tuples(pd.DataFrame([state], columns=STATE_SCHEMA.fieldNames()), STATE_SCHEMA)[0])
        if not list(self.handle.listTimers()):
            now_ms = timerValues.getCurrentProcessingTimeInMs()
            self.handle.registerTimer((now_ms // self.step_ms + 1) * self.step_ms)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fired = expiredTimerInfo.getExpiryTimeInMs()
        self.handle.registerTimer(fired + self.step_ms)
        if not self.state.exists():
            return
        state = self.state.get()
        if any(v is not None and v == v and v >= self.threshold for v in (state[2], state[3])):
            yield pd.DataFrame([(pd.Timestamp(fired * 1000, unit="us"), key[0], *state)],
                               columns=ALERT_OUTPUT.fieldNames())

    def close(self) -> None:
        pass


def stream_wallclock_alerts(trades: DataFrame, interval_seconds: int = 10, threshold_pct: float = 0.02,
                            stamp_wall_clock: bool = False) -> DataFrame:
    """Wall-clock alert stream over trades (trades without symbol, price or
    shares are ignored); ``tick`` is the processing time of the check."""
    rows = trades.where(F.col("symbol").isNotNull() & F.col("sharePrice").isNotNull()
                        & F.col("shares").isNotNull()).select(*TRADE_INPUT.fieldNames())
    return rows.groupBy("symbol").transformWithStateInPandas(
        statefulProcessor=WallClockAlerts(interval_seconds, threshold_pct, stamp_wall_clock),
        outputStructType=ALERT_OUTPUT, outputMode="Append", timeMode="ProcessingTime")

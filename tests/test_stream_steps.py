"""Streaming steps against direct loops, under uneven batch splits."""

from __future__ import annotations

import random

import pandas as pd
from logtide.streaming.wallclock import latest_trades


def _loop(prices, volumes, window=20):
    out, hp, hv = [], [], []
    for p, v in zip(prices, volumes):
        prev = sum(hp[-window:]) / window if len(hp) >= window else None
        hp.append(p)
        hv.append(v)
        avg = sum(hp[-window:]) / window if len(hp) >= window else None
        diff = 0.0 if prev is None else (None if prev == 0 else (p / prev - 1) * 100)
        out.append((hp[-window:], avg, diff))
    return out


class _Stored:
    """State of one key, kept in memory for the test."""

    def __init__(self, rows=()):
        self.rows = list(rows)

    def get(self):
        return iter(self.rows)

    def clear(self):
        self.rows = []

    def appendList(self, rows):
        self.rows += rows


def test_only_the_latest_trades_are_held():
    times = pd.date_range("2026-03-02", periods=500, freq="s")
    trades = pd.DataFrame({"log_partition": 0, "log_offset": range(500), "transactionTimestamp": times})
    mixed = pd.concat([trades, trades.tail(30)]).sample(frac=1, random_state=1)
    kept = latest_trades(mixed.iloc[i:i + 50] for i in range(0, len(mixed), 50))
    assert kept["log_offset"].tolist() == list(range(479, 500))
    assert latest_trades(iter([])) is None

"""Gains, headlines, clicks, cards, offers and payload fields, against reference SQL,
step-by-step versions and small examples."""

from __future__ import annotations

import math
import tempfile
from collections import defaultdict, deque
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtide.jobs import queries, wire
from logtide.operators import market, retail
from logtide.operators.moments import around_moments
from logtide.operators.offers import best_offers
from logtide.plans import trading as plans
from logtide.plans.sql import reference_sql
from logtide.schemas import schema_of
from logtide.sources.json_fields import fields_of
from tests.compare import assert_same_rows, duckdb_result

START = datetime(2026, 3, 2)


def _rows(spark, table, *rows):
    """Rows of a log table from dicts; the position counts up."""
    names = schema_of(table).fieldNames()
    filled = [{"log_partition": 0, "log_offset": i, "record_ts": START, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in filled], schema_of(table))


def _minute(n):
    return START + timedelta(minutes=n)


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["card_misuse_job", "news_impact_job", "purchase_offers_job", "click_trade_lead_job"])
def test_job_matches_reference_sql(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(getattr(queries, name)(spark, folder).toPandas(), duckdb_result(reference_sql(name), folder))


def _gains_one_by_one(trades):
    held, out = defaultdict(deque), {}
    for t in sorted(trades, key=lambda t: (t.transactionTimestamp, t.log_partition, t.log_offset)):
        lots = held[t.customerId, t.symbol]
        if t.purchase:
            lots.append([t.shares, t.sharePrice])
            continue
        left, cost = t.shares, 0.0
        while left and lots:
            taken = min(left, lots[0][0])
            cost, left = cost + taken * lots[0][1], left - taken
            lots[0][0] -= taken
            if not lots[0][0]:
                lots.popleft()
        matched = t.shares - left
        out[t.log_partition, t.log_offset] = (t.shares, matched, cost, matched * t.sharePrice)
    return out


@pytest.mark.parametrize("chunk_rows", [50, 200_000])
def test_gains_match_one_by_one(spark, odd, chunk_rows):
    usable = plans.trades(spark, odd).where(
        "customerId is not null and symbol is not null and shares > 0 and abs(sharePrice) < double('inf') "
        "and purchase is not null and transactionTimestamp is not null")
    # One-letter customers and symbols, so that each has many trades and chunks.
    trades = usable.withColumns({"customerId": F.right("customerId", F.lit(1)), "symbol": F.left("symbol", F.lit(1))})
    want = _gains_one_by_one(trades.collect())
    got = market.realised_gains(trades, chunk_rows).collect()
    assert len(got) == len(want) and any(r.sharesMatched for r in got)
    for r in got:
        sold, matched, cost, proceeds = want[r.log_partition, r.log_offset]
        assert (r.sharesSold, r.sharesMatched) == (sold, matched)
        assert math.isclose(r.cost, cost, abs_tol=1e-6) and math.isclose(r.proceeds, proceeds, abs_tol=1e-6)
        assert math.isclose(r.profit, proceeds - cost, abs_tol=1e-6)


def test_shares_sold_short_are_never_matched_later(spark):
    def trade(minute, shares, price, buy):
        return {"customerId": "C", "symbol": "AB", "shares": shares, "sharePrice": price, "purchase": buy,
                "transactionTimestamp": _minute(minute)}
    trades = _rows(spark, "trade_records", trade(0, 7, 1.0, False), trade(1, 10, 5.0, True), trade(2, 10, 6.0, True),
                   trade(3, 15, 8.0, False), trade(4, 9, 8.0, False))
    got = market.realised_gains(trades).orderBy("log_offset").collect()
    assert [(r.sharesMatched, r.cost, r.proceeds, r.profit) for r in got] == [
        (0, 0.0, 0.0, 0.0), (15, 80.0, 120.0, 40.0), (5, 30.0, 40.0, 10.0)]


def test_card_used_in_another_store(spark):
    # Made-up card numbers, one card written in two ways.
    cards = ["1111-2222-3333-4444", "1111 2222 3333 4444"]
    uses = [("A", 0), ("B", 10), ("B", 15), ("A", 40)]
    purchases = _rows(spark, "purchase_records", *[
        {"creditCardNumber": cards[i % 2], "storeId": s, "purchaseDate": _minute(m)} for i, (s, m) in enumerate(uses)],
        {"creditCardNumber": "none", "storeId": "A", "purchaseDate": _minute(1)})
    for chunk_rows in (2, 200_000):
        got = retail.cards_used_elsewhere(purchases, chunk_rows=chunk_rows).orderBy("log_offset").collect()
        assert [(r.log_offset, r.previousStoreId, r.previousPurchaseDate) for r in got] == [(1, "A", START), (2, "A", START)]
        assert [r.creditCardNumber for r in got] == ["xxxx", "xxxx-xxxx-xxxx-4444"]


def test_clicks_ahead_of_trades(spark):
    at = [START + timedelta(seconds=15 * i) for i in range(4)]
    clicks = _rows(spark, "click_records", *[{"record_key": "AB", "timestamp": t} for t in (at[0], at[2])])
    trades = _rows(spark, "trade_records", *[{"record_key": "AB", "transactionTimestamp": t} for t in (at[1], at[3])])
    got = market.click_trade_lead(clicks, trades).orderBy("lag").collect()
    assert [None if r.correlation is None else round(r.correlation, 9) for r in got] == [-1, 1, -1, None, None]


def test_offers_and_headline_examples(spark):
    bought = _rows(spark, "purchase_records", *[{"customerId": c, "itemPurchased": i} for c, i in ("Ax", "Ay", "Bx")])
    for broadcast_items in (0, 1000):
        got = retail.purchase_offers(bought, broadcast_items=broadcast_items).collect()
        assert [(r.customerId, r["rank"], r.item, round(r.score, 4)) for r in got] == [("B", 1, "y", 0.7071)]
    news = _rows(spark, "news_feed", {"record_key": "I", "value": "up", "record_ts": _minute(20)},
                 {"record_key": "J", "value": "quiet", "record_ts": _minute(20)})
    trades = _rows(spark, "trade_records", *[
        {"symbol": "AB", "industry": "I", "shares": 1, "sharePrice": p, "transactionTimestamp": _minute(m)}
        for m, p in ((4.9, 99.0), (5, 10.0), (20, 11.0), (34.9, 13.0), (35, 99.0))])
    got = market.news_impact(news, trades).orderBy("log_offset").collect()
    assert [(r.sharesBefore, r.sharesAfter, r.symbols, r.priceRatio) for r in got] == [(1, 2, 1, 1.2), (0, 0, 0, None)]


def test_offers_of_many_customers_at_once():
    rng = np.random.default_rng(3)
    likeness = np.triu(rng.integers(0, 3, (8, 8)) / 4, 1)
    likeness += likeness.T
    baskets = [sorted(rng.choice(8, rng.integers(1, 9), replace=False) + 1) for _ in range(2_500)]
    batch = pa.RecordBatch.from_pydict({"customerId": [str(i) for i in range(2_500)], "items": pa.array(baskets, pa.list_(pa.int32()))})
    got = defaultdict(list)
    for offer in pa.Table.from_batches(best_offers(likeness, 3)(iter([batch]))).to_pylist():
        got[int(offer["customerId"])].append((offer["rank"], offer["other"], offer["score"]))
    for i, basket in enumerate(baskets):
        scores = [(-sum(likeness[b - 1, o - 1] for b in basket), o) for o in range(1, 9) if o not in basket]
        best = sorted(s for s in scores if s[0] < 0)[:3]
        assert got[i] == [(rank, o, -s) for rank, (s, o) in enumerate(best, 1)]


def test_headline_sums_equal_one_by_one_sums():
    rng, span = np.random.default_rng(7), 100
    at = np.sort(rng.choice(2_000, 60, replace=False)) + 10_000
    times, shares = rng.integers(9_800, 12_300, 900), rng.integers(1, 50, 900)
    # One symbol's huge price leaves the others' sums exact.
    symbols, prices = rng.integers(0, 12, 900), np.where(np.arange(900) == 5, 1e18, rng.uniform(0.5, 2, 900))
    got = around_moments(span)(
        pa.table({"symbol": symbols.astype(str), "time": times, "shares": shares, "price": prices}),
        pa.table({"industry": ["I"] * 60, "at": at})).to_pylist()
    for row, moment in zip(got, at, strict=True):
        before, after = (times >= moment - span) & (times < moment), (times >= moment) & (times < moment + span)
        ratios = [prices[after & mine].mean() / prices[before & mine].mean()
                  for mine in (symbols == s for s in range(12)) if (after & mine).any() and (before & mine).any()]
        assert (row["before"], row["after"], row["symbols"]) == (shares[before].sum(), shares[after].sum(), len(ratios))
        assert math.isclose(row["ratios"], sum(ratios), rel_tol=1e-12)


def test_headlines_are_not_paired_with_trades(spark):
    news = _rows(spark, "news_feed", *[{"record_key": "I", "value": "n", "record_ts": _minute(i / 100)} for i in range(200)])
    trades = _rows(spark, "trade_records", *[
        {"symbol": f"S{i}", "industry": "I", "shares": 1, "sharePrice": 1.0, "transactionTimestamp": _minute(1)}
        for i in range(300)])
    impact = market.news_impact(news, trades)
    assert impact.where("sharesBefore + sharesAfter = 300").count() == 200
    # The one join gives headlines their sums.
    assert impact._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_fields_of_json_text():
    assert fields_of('{"a":1,"a":"1","b":{"c":1,"c":2},"\\u0064":[],"e":null,"f":true}') == [
        ("a", "number"), ("a", "string"), ("b", "object"), ("d", "array"), ("e", "null"), ("f", "boolean")]
    assert fields_of("{}") == [] and fields_of('{"n":' + "9" * 10_000 + "}") == [("n", "number")]
    # Made-up text that is no JSON object.
    for text in (None, "", "null", "[]", "1", "{'a':1}", '{"a":NaN}', '{"a":1} x', '{"a":01}', '{"a":1,}', "[" * 100_000):
        assert fields_of(text) is None


def test_payload_fields_by_topic(spark):
    root = tempfile.mkdtemp(prefix="logtide-fields-", dir="/tmp")
    values = ['{"price": 1, "extra": "x"}', '{"extra":"y","price":"2"}', "broken", None]
    _rows(spark, "payload_records", *[{"topic": "retail-purchases", "value": v} for v in values]).write.parquet(
        f"{root}/in/payload_records.parquet")
    got = wire.payload_schema(spark, f"{root}/in", f"{root}/out", f"{root}/ck").collect()
    assert {(r.field, r.type, r.records, r.objects, r.declared) for r in got} == {
        ("price", "number", 1, 2, True), ("price", "string", 1, 2, True), ("extra", "string", 2, 2, False)}
    assert [r.value for r in spark.read.parquet(f"{root}/out/rejects/attempt=*").collect()] == ["broken"]

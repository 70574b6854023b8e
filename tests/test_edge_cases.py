"""Worked examples on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from logtide.functions import mask_card
from logtide.operators import beer, joins, retail, scan, trading
from logtide.plans import trading as trading_plans
from logtide.sources import json_codec, lookups

T0 = dt.datetime(2026, 3, 2)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def epoch(seconds: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def test_mask_card_forms(spark):
    # Card numbers made up for the test.
    cards = ["1111-2222-3333-4444", "1-2-3-4-5", "1-2-3", "1-2-3-", "", None, "1111222233334444",
             "1111 2222 3333 4444", "1-2-3-4--"]
    df = spark.createDataFrame([(c,) for c in cards], "c string")
    got = [r[0] for r in df.select(mask_card(F.col("c"))).collect()]
    assert got == ["xxxx-xxxx-xxxx-4444", "xxxx-xxxx-xxxx-4", "xxxx", "xxxx", "xxxx", None, "xxxx",
                   "xxxx", "xxxx-xxxx-xxxx-4"]


def _purchases(spark, rows):
    schema = ("log_partition int, log_offset bigint, firstName string, lastName string, customerId string, "
              "itemPurchased string, department string, employeeId string, quantity int, price double, "
              "purchaseDate timestamp, creditCardNumber string, zipCode string, storeId string")
    return spark.createDataFrame(rows, schema)


def test_rewards_truncate_per_purchase_then_sum(spark):
    rows = [(0, 1, "Ann", "Lee", "c1", "tea", "Coffee", "1", 2, 3.75, ts(0), None, None, None),
            (0, 2, "Ann", "Lee", "c1", "mug", "Coffee", "1", 1, 2.50, ts(10), None, None, None),
            (0, 2, "Ann", "Lee", "c1", "mug", "Coffee", "1", 1, 2.50, ts(10), None, None, None),
            (0, 3, None, "Lee", "c9", "x", "Books", "1", None, 9.0, None, None, None, None)]
    df = _purchases(spark, rows)
    single = {r.log_offset: (r.customerId, r.totalRewardPoints) for r in retail.purchase_rewards(df).collect()}
    assert single[1] == ("Lee,Ann", 7) and single[3] == ("Lee,null", None)
    running = {r.log_offset: r.totalRewardPoints for r in retail.running_rewards(df, chunk_rows=1).collect()}
    assert running == {1: 7, 2: 9, 3: 0}


def test_price_filter_and_branches(spark):
    depts = ["COFFEE", "Electronics", "Electronics & Toys", None, "Coffee ", "Café", "coffee"]
    rows = [(0, i, "a", "b", "c", "i", d, "000000" if i == 0 else "0", 1, p, ts(i), None, None, None)
            for i, (d, p) in enumerate(zip(depts, [5.0, 5.01, 4.99, 6.0, 7.0, 8.0, 9.0]))]
    df = _purchases(spark, rows)
    assert sorted(r.log_offset for r in retail.filter_price(df).collect()) == [1, 3, 4, 5, 6]
    got = {r.log_offset: r.branch for r in retail.branch_departments(df).collect()}
    assert got == {0: "coffee", 1: "electronics", 6: "coffee"}
    assert [r.log_offset for r in retail.filter_employee(df).collect()] == [0]


def test_interval_pairs_inclusive_either_order(spark):
    rows = [(0, 1, "a", "b", "c1", "latte", "coffee", "1", 1, 4.0, epoch(2000), None, None, None)]
    rows += [(0, 10 + i, "a", "b", "c1", f"tv{i}", "electronics", "1", 1, 100.0, epoch(t), None, None, None)
             for i, t in enumerate([800, 3200, 3201])]
    coffee, elec = joins.branch_sides(_purchases(spark, rows))
    pairs = joins.interval_pairs(coffee, elec, 1200)
    assert sorted(r.electronics_time for r in pairs.collect()) == [epoch(800), epoch(3200)]
    lone = [(0, 1, "a", "b", "c2", "Mocha", "coffee", "1", 3, 4.0, epoch(10), None, None, None)]
    c2, e2 = joins.branch_sides(_purchases(spark, lone))
    merged = joins.correlate(joins.interval_outer(c2, e2, 5)).collect()[0]
    assert merged.itemsPurchased == ["Mocha"] and merged.totalAmount == 4.0
    assert merged.secondPurchaseTime is None


def test_currency_examples_and_route(spark):
    df = spark.createDataFrame([("EURO", 100.0), ("POUNDS", 100.0), ("DOLLARS", 100.0), ("euro", 5.0),
                                (None, 1.0), ("YEN", 2.0)], "currency string, totalSale double")
    got = [(r.currency, r.totalSale) for r in beer.convert_to_dollars(df).collect()]
    assert got == [("DOLLARS", 91.74), ("DOLLARS", 77.35), ("DOLLARS", 100.0), ("euro", None),
                   (None, None), ("YEN", None)]
    routes = [r[0] for r in df.select(beer.currency_route()).collect()]
    assert routes == ["international", "international", "domestic", "international", "international",
                      "international"]


def test_record_time_repair(spark):
    rows = [(0, 1, 10), (0, 2, 30), (0, 3, 20), (0, 4, -1), (1, 1, -1), (1, 2, 5), (1, 2, 5)]
    df = spark.createDataFrame(rows, "log_partition int, log_offset bigint, record_ms bigint")
    got = {(r.log_partition, r.log_offset): r.event_ms for r in beer.repair_record_time(df, chunk_rows=1).collect()}
    assert got == {(0, 1): 10, (0, 2): 30, (0, 3): 20, (0, 4): 30, (1, 1): None, (1, 2): 5}


def _trades(spark, rows):
    schema = ("log_partition int, log_offset bigint, record_ts timestamp, record_key string, symbol string, "
              "sector string, industry string, shares int, sharePrice double, customerId string, "
              "transactionTimestamp timestamp, purchase boolean")
    return spark.createDataFrame(rows, schema)


def _trade(offset, t, symbol="S", industry="X", shares=10, price=100.0, customer="c", purchase=True):
    return (0, offset, t, symbol, symbol, "sec", industry, shares, price, customer, t, purchase)


def test_first_trade_industry_and_totals(spark):
    df = _trades(spark, [_trade(1, ts(0), shares=10, industry="X"), _trade(2, ts(5), shares=5, industry="Y"),
                         _trade(3, None, shares=None, industry=None)])
    row = trading.share_totals(df).collect()[0]
    assert (row.shares, row.industry) == (15, None)
    df = _trades(spark, [_trade(1, ts(0), shares=10, industry="X"), _trade(2, ts(5), shares=5, industry="Y")])
    row = trading.share_totals(df).collect()[0]
    assert (row.shares, row.industry) == (15, "X")


def test_leaderboard_ties_by_symbol(spark):
    totals = spark.createDataFrame([("A", 12345, "I"), ("B", 900, "I"), ("C", 900, "I")],
                                   "symbol string, shares bigint, industry string")
    board = trading.leaderboard(trading.top_k_by_industry(totals, 2)).collect()[0]
    assert board.leaderboard == "1)A:12,345 2)B:900 "


def test_moving_average_warm_up(spark):
    rows = [_trade(i, ts(i), price=100.0, shares=100) for i in range(1, 21)]
    rows.append(_trade(21, ts(21), price=110.0, shares=100))
    perf = {r.log_offset: r for r in trading.trade_performance(_trades(spark, rows), chunk_rows=3).collect()}
    assert perf[19].currentAveragePrice is None and perf[19].priceDifferential == 0.0
    assert perf[20].currentAveragePrice == 100.0 and perf[20].priceDifferential == 0.0
    assert abs(perf[21].currentAveragePrice - 100.5) < 1e-12
    assert abs(perf[21].priceDifferential - 10.0) < 1e-9
    assert len(perf[21].sharePriceLookback) == 20 and perf[21].sharePriceLookback[-1] == 110.0


def test_alert_ticks_repeat_for_idle_symbol(spark):
    rows = [_trade(i, epoch(i * 0.1), symbol="Q", price=100.0) for i in range(1, 21)]
    rows.append(_trade(50, epoch(14), symbol="Q", price=120.0))
    rows.append(_trade(51, epoch(40), symbol="Z", price=1.0))
    perf = trading.trade_performance(_trades(spark, rows))
    got = sorted((r.tick, r.symbol) for r in trading.event_time_alerts(perf).collect() if r.symbol == "Q")
    assert got == [(epoch(15), "Q"), (epoch(30), "Q"), (epoch(45), "Q")]
    once = trading.event_time_alerts(perf, repeat=False).collect()
    assert [(r.tick, r.symbol) for r in once if r.symbol == "Q"] == [(epoch(15), "Q")]


def test_session_gap_and_windows(spark):
    df = _trades(spark, [_trade(1, epoch(0)), _trade(2, epoch(20)), _trade(3, epoch(41))])
    got = sorted((r.session_start, r.session_end, r["count"]) for r in trading.session_counts(df).collect())
    assert got == [(epoch(0), epoch(20), 2), (epoch(41), epoch(41), 1)]
    one = _trades(spark, [_trade(1, epoch(20))])
    assert [r.window_start for r in trading.window_counts(one).collect()] == [epoch(20)]
    hops = sorted(r.window_start for r in trading.window_counts(one, advance_seconds=5).collect())
    assert hops == [epoch(5), epoch(10), epoch(15), epoch(20)]


def test_asof_news_example(spark):
    news = spark.createDataFrame(
        [(0, 1, epoch(10), "X", "a"), (0, 2, epoch(20), "X", "b"), (0, 3, epoch(30), "X", None)],
        "log_partition int, log_offset bigint, record_ts timestamp, record_key string, value string")
    trades = spark.createDataFrame([(0, i, "S", "X", epoch(t)) for i, t in enumerate([5, 10, 25, 35])] +
                                   [(0, 9, "S", None, epoch(12))],
                                   "log_partition int, log_offset bigint, symbol string, industry string, "
                                   "transactionTimestamp timestamp")
    out = joins.asof_latest(trades, news, left_key="industry", left_time="transactionTimestamp",
                            right_key="record_key", right_time="record_ts", right_value="value",
                            left_tiebreak=["log_partition", "log_offset"],
                            right_tiebreak=["log_partition", "log_offset"], out="news", chunk_rows=1)
    got = {r.log_offset: r.news for r in out.collect()}
    assert got == {0: None, 1: "a", 2: "b", 3: None, 9: None}


def test_cogroup_flush_example_and_whole(spark):
    clicks = spark.createDataFrame([(0, 1, "ABC", "ABC", "http://x", epoch(1)),
                                    (0, 2, None, "ABC", "http://y", epoch(2))],
                                   "log_partition int, log_offset bigint, record_key string, symbol string, "
                                   "link string, timestamp timestamp")
    trades = _trades(spark, [_trade(5, epoch(2), symbol="ABC"), _trade(6, epoch(15), symbol="ABC")])
    flushed = {r.interval_end: (len(r.clicks), len(r.trades)) for r in trading.cogroup(clicks, trades, 15).collect()}
    assert flushed == {epoch(15): (1, 1), epoch(30): (0, 1)}
    whole = trading.cogroup(clicks, trades).collect()[0]
    assert [c.link for c in whole.clicks] == ["http://x"]
    assert [t.transactionTimestamp for t in whole.trades] == [epoch(2), epoch(15)]


def test_latest_values_with_deletes(spark):
    ticks = spark.createDataFrame(
        [(0, 1, ts(1), "A", 1.0, "A"), (0, 2, ts(2), "B", 2.0, "B"), (0, 3, ts(3), "A", 3.0, "A"),
         (0, 4, ts(4), "B", None, None), (0, 5, ts(5), None, 9.0, "N")],
        "log_partition int, log_offset bigint, record_ts timestamp, record_key string, price double, symbol string")
    assert [(r.record_key, r.price) for r in lookups.latest_tickers(ticks).collect()] == [("A", 3.0)]
    flagged = {r.record_key: r.deleted for r in lookups.latest_tickers(ticks, flag_deletes=True).collect()}
    assert flagged == {"A": False, "B": True}


def test_json_decode_defaults_and_junk(spark):
    # Payloads made up for the test: valid, quoted numbers, missing fields, junk.
    values = ['{"firstName":"Ann","quantity":"2","price":3.5,"purchaseDate":"Mar 4, 2026, 4:26:52 PM","extra":1}',
              '{"firstName":"Bo","purchaseDate":"Mar 4, 2026 4:26:52 PM"}',
              '{bad', '[]', '42', 'null', '', None, '{}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "log_offset bigint, value string")
    rows = {r.log_offset: r for r in json_codec.decode_purchases(df).collect()}
    assert (rows[0].quantity, rows[0].price, rows[0].purchaseDate) == (2, 3.5, dt.datetime(2026, 3, 4, 16, 26, 52))
    assert (rows[1].quantity, rows[1].price, rows[1].purchaseDate) == (0, 0.0, dt.datetime(2026, 3, 4, 16, 26, 52))
    for i in range(2, 8):
        assert rows[i].firstName is None and rows[i].quantity is None and rows[i].price is None
    assert (rows[8].quantity, rows[8].firstName) == (0, None)


def test_json_trade_rejects(spark):
    # Payloads made up for the test.
    values = ['{"symbol":"AB","shares":"7","transactionTimestamp":"2026-03-02T12:00:00.000-0400"}',
              '{bad', '[]', '42', None, '', 'null', '{"sharePrice":1.5,"purchase":true}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "log_offset bigint, value string")
    rows, rejects = json_codec.decode_trades(df)
    got = {r.log_offset: r for r in rows.collect()}
    assert sorted(got) == [0, 4, 5, 6, 7]
    assert sorted(r.log_offset for r in rejects.collect()) == [1, 2, 3]
    assert (got[0].shares, got[0].purchase, got[0].transactionTimestamp) == (
        7, False, dt.datetime(2026, 3, 2, 16, 0))
    assert got[4].symbol is None and got[4].shares is None
    assert (got[7].sharePrice, got[7].purchase, got[7].shares) == (1.5, True, 0)


def test_json_objects_may_repeat_a_name(spark):
    df = spark.createDataFrame([('{"symbol":"AB","symbol":"CD","shares":3}',)], "value string")
    rows, rejects = json_codec.decode_trades(df)
    assert [(r.symbol, r.shares) for r in rows.collect()] == [("CD", 3)] and rejects.isEmpty()


def test_json_encode_round_trip(spark):
    rows = [(0, 1, "Zoë \"Q\"", None, "c1", "1-2-3-4", "tea", "coffee", "7", 2, 3.5,
             dt.datetime(2026, 3, 4, 16, 26, 52, 123456), "000", "s1")]
    df = _purchases(spark, [(r[0], r[1], r[2], r[3], r[4], r[6], r[7], r[8], r[9], r[10], r[11], r[5], r[12], r[13])
                            for r in rows])
    from logtide.schemas import PURCHASE_COLUMNS
    encoded = json_codec.encode_json(df, PURCHASE_COLUMNS)
    payload = json.loads(encoded.collect()[0].value)
    assert "lastName" not in payload and payload["firstName"] == "Zoë \"Q\""
    back = json_codec.decode_purchases(encoded).collect()[0]
    assert back.firstName == "Zoë \"Q\"" and back.purchaseDate == dt.datetime(2026, 3, 4, 16, 26, 52)
    assert back.quantity == 2 and back.price == 3.5 and back.lastName is None


@pytest.mark.parametrize("name", ["hopping_count", "alerts_event_time"])
def test_large_groupings_get_more_tasks(spark, sf001, monkeypatch, name):
    monkeypatch.setattr(scan, "TASK_ROWS", 100)
    plan = getattr(trading_plans, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    tasks = [int(n) for n in re.findall(r"RepartitionByExpression \[[^\]]*\], (\d+)", plan)]
    assert tasks and min(tasks) > 4

"""Binary topics: decoding, share totals, the audit, and polls of a growing table."""

from __future__ import annotations

import json
import struct
import tempfile
from datetime import datetime

from logtide.jobs import wire as jobs
from logtide.schemas import schema_of
from logtide.sources.wire import decode_messages, number_bytes
from pyspark.sql import functions as F

AT = datetime(2026, 3, 2)


def _folder(spark, **tables):
    root = tempfile.mkdtemp(prefix="logtide-wire-", dir="/tmp")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schema_of(name)).write.parquet(f"{root}/{name}.parquet")
    return root


def _messages(topic, *pairs):
    return [(topic, 0, i, AT, key, value) for i, (key, value) in enumerate(pairs)]


def test_numbers_and_texts_decode_and_encode_back(spark):
    numbers = [0, 300, -1, 2**63 - 1, -2**63]
    good = [(b"A", struct.pack(">q", n)) for n in numbers] + [(None, None), (b"", None)]
    bad = [(b"A", b"300"), (b"\xff\xfe", struct.pack(">q", 1)), (b"A", b"")]  # made-up corrupt bytes
    table = spark.createDataFrame(_messages("share-counts", *good, *bad), schema_of("wire_records"))
    rows, rejects = decode_messages(table)
    got = rows.orderBy("log_offset").withColumn("again", number_bytes(F.col("value_number"))).collect()
    assert [r.value_number for r in got] == [*numbers, None, None]
    assert [r.again and bytes(r.again) for r in got] == [v for _, v in good]
    assert [r.key_text for r in got] == ["A"] * 5 + [None, ""]
    assert [(bytes(r.key), bytes(r.value)) for r in rejects.orderBy("log_offset").collect()] == bad


def test_share_totals_skip_messages_without_a_number(spark):
    # Made-up messages; the last four hold no usable number of shares.
    values = [b'{"shares":100}', b'{"shares":"200"}', b'{"shares":null}', b"{}", b'{"shares":1.5}',
              b'{"shares":3000000000}', b'{"shares":1', b"[]"]
    folder = _folder(spark, wire_records=_messages("db-txn", *[(b"AB", v) for v in values], (None, values[0])))
    root = tempfile.mkdtemp(prefix="logtide-wire-", dir="/tmp")
    for _ in range(2):  # the second run finds nothing new
        got = jobs.share_counts(spark, folder, f"{root}/out", f"{root}/ck").collect()
        assert [(bytes(r.key), bytes(r.value)) for r in got] == [(b"AB", struct.pack(">q", 300))]
    assert spark.read.parquet(f"{root}/out/rejects/batch_id=0/attempt=*").count() == 4


def test_audit_tells_missing_extra_and_changed(spark):
    row = {"symbol": "AB", "sector": None, "industry": "I", "shares": 5, "sharePrice": 2.0, "customerId": "C",
           "transactionTimestamp": "2026-03-02T00:00:00.000-0400"}
    sent = [{"TXN_ID": 1, **row}, {"TXN_ID": 2, **row, "shares": 6}, {"TXN_ID": 2, **row},
            {"TXN_ID": 3, **row, "symbol": "ab"}, {"TXN_ID": 9, **row}, {"TXN_ID": "1", **row}]
    folder = _folder(spark, txn_rows=[(i, "AB", None, "I", 5, 2.0, "C", AT) for i in (1, 2, 3, 4)],
                     wire_records=_messages("db-txn", *[(b"AB", json.dumps(m).encode()) for m in sent]))
    out = tempfile.mkdtemp(prefix="logtide-wire-", dir="/tmp")
    got = jobs.audit(spark, folder, out, out)
    assert {tuple(r) for r in got.collect()} == {
        (1, "same", 1), (2, "same", 2), (3, "changed", 1), (4, "missing", 0), (9, "extra", 1)}


def test_polls_miss_rows_below_the_mark(spark):
    values = ("AB", None, None, 1, 1.0, None, None)
    folder = _folder(spark, txn_rows=[(i, *values) for i in (1, 2, 5)],
                     txn_later=[(3, 2, *values), (6, 2, *values), (4, 3, *values), (7, 3, *values)])
    root = tempfile.mkdtemp(prefix="logtide-wire-", dir="/tmp")
    for _ in range(2):  # the second run resumes after the last poll
        got = jobs.polls(spark, folder, f"{root}/out", f"{root}/ck")
        assert {(r.TXN_ID, r.mark, r.ingested) for r in got.collect()} == {
            (3, 5, False), (6, 5, True), (4, 6, False), (7, 6, True)}
        taken = spark.read.parquet(f"{root}/out/ingested/*/attempt=*")
        assert sorted(r.TXN_ID for r in taken.collect()) == [1, 2, 5, 6, 7]

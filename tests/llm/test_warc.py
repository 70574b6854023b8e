"""Archives: every payload comes back with its digest, whatever it contains."""

import hashlib
import uuid

from pyspark.sql import functions as F

from logtide.llm import warc

BOUNDARY = "\r\n\r\nWARC/1.1\r\n"
# Payloads made up for the test: record boundaries, line ends and long texts.
PAYLOADS = [
    None, "", "short", "short", "x" * 100, "x" * 100, "é" * 50, "é" * 50, "\r\n", "\r\n\r\n" * 40,
    BOUNDARY, "a" + BOUNDARY * 3 + "WARC-Type: response\r\n\r\nfake", "\r\n" + BOUNDARY + "\r\n",
    "ñu " * 200_000, "ñu " * 200_000, "z" * warc.CHUNK_CHARS, ("q" * 999 + BOUNDARY) * 600, "tail\r\n\r\n", "\n\x00\x1f",
]


def archived(spark, tmp_path, payloads):
    rows = [(i, f"http://a.example/{i}\r\nX: y", p) for i, p in enumerate(payloads)]
    frame = spark.createDataFrame(rows, "record_id long, url string, payload string").repartition(3)
    path = f"file://{tmp_path}/{uuid.uuid4().hex}"
    warc.write_archive(frame.withColumn("chunks", F.lit("a clashing name")), path)
    return path


def test_round_trip(spark, tmp_path):
    path = archived(spark, tmp_path, PAYLOADS)
    found = {r.record_id: r for r in warc.read_records(spark, path).collect()}
    assert len(found) == len(PAYLOADS)
    for i, payload in enumerate(PAYLOADS):
        data = (payload or "").encode()
        first = next(j for j, other in enumerate(PAYLOADS) if (other or "") == (payload or ""))
        repeats = len(data) >= 100 and first != i
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (
            ("revisit", first) if repeats else ("response", None))
        assert found[i].url == f"http://a.example/{i}  X: y"


def test_chunks_rebuild_the_payload(spark, tmp_path):
    path = archived(spark, tmp_path, PAYLOADS)
    chunks = warc.read_chunks(spark, path).where("record_type <> 'revisit'").collect()
    assert max(len(c.block) for c in chunks) <= warc.CHUNK_CHARS
    for i in (11, 13, 16):
        own = sorted((c.chunk, c.block) for c in chunks if c.record_id == i)
        assert "".join(block for _, block in own) == PAYLOADS[i]


def test_empty_table(spark, tmp_path):
    path = archived(spark, tmp_path, [])
    assert warc.read_records(spark, path).count() == 0


def test_missing_ids_and_repeated_rows(spark, tmp_path):
    long, shared = "long " * 120_000, "shared " * 30
    rows = [(None, "u", "x"), (None, None, None), (1, "a", long), (1, "a", long), (2, "b", long), (None, "c", shared),
            (3, "d", shared), (3, "d", shared), (4, None, shared)]
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(rows, "record_id long, url string, payload string"), path)
    found = [(r.record_id, r.url, r.payload_digest, r.payload_bytes, r.refers_to) for r in warc.read_records(spark, path).collect()]
    due = [(i, u, hashlib.sha256((p or "").encode()).hexdigest(), len(p or ""), {2: 1, 4: 3}.get(i)) for i, u, p in rows]
    assert sorted(found, key=str) == sorted(due, key=str)
    heads = [r.archive_id for r in warc.read_chunks(spark, path).where("chunk = 0").collect()]
    assert len(set(heads)) == len(rows)

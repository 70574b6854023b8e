"""Web archives written and read as tables of payload chunks.

A payload longer than ``CHUNK_CHARS`` characters is written as several WARC
segments, so neither side ever builds a record larger than one chunk: writing
and reading both work on rows ``(archive_id, chunk, ...)``.  Records are plain
text written and read by Spark's own text source, on any file system it reaches.

A record ends with two line ends and the next begins with the version line, so
the reader splits files at that sequence.  The writer cuts payloads within any
version line of their own, which makes the split exact for every payload.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.shared import documents_of, ready, work_table
from logtide.session import work_dir

CHUNK_CHARS = 1 << 18
#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 100

END = "\r\n\r\n"
VERSION = "WARC/1.1\r\n"
#: Up to a chunk of characters before the next version line, or the first two of that line.
CHUNKS = rf"(?s)(?:(?!WARC/1\.1\r\n).){{1,{CHUNK_CHARS}}}+|WA"


def _archive_id(record_id: Column, url: Column, digest: Column) -> Column:
    """Names a row by all its values, absent ones included."""
    return F.md5(F.to_json(F.struct(record_id.alias("r"), url.alias("u"), digest.alias("d"))))


def duplicate_targets(records: DataFrame) -> DataFrame:
    """Add ``payload_digest``, ``payload_bytes``, ``archive_id`` (unlike for any two
    rows) and ``refers_to``: the smallest record id with the same payload, for the
    others that repeat it.  ``target`` is that record's ``archive_id``."""
    digest = F.sha2(F.col("payload").cast("binary"), 256)
    sized = records.select(
        "record_id", "url", "payload", digest.alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes")).withColumn(
        "name", _archive_id(F.col("record_id"), F.col("url"), F.col("payload_digest")))
    keys = work_table(sized.drop("payload"), "archive-keys")
    named = F.when(F.col("record_id").isNotNull(), F.struct("record_id", "name"))
    firsts = (keys.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy("payload_digest")
              .agg(F.min(named).alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").select("payload_digest", "first"))
    repeated = work_table(keys.groupBy("name").count().where("count > 1").select("name"), "archive-repeated")
    copy = F.lit(0)
    if not repeated.isEmpty():
        again = sized.join(repeated, "name", "left_semi").withColumn(
            "copy", F.row_number().over(Window.partitionBy("name").orderBy("name")) - 1)
        sized = sized.join(repeated, "name", "left_anti").withColumn("copy", copy).unionByName(again)
        copy = F.col("copy")
    other = F.col("first.record_id") != F.col("record_id")
    return sized.withColumn("archive_id", F.concat("name", F.lit("."), copy)).join(firsts, "payload_digest", "left").select(
        "record_id", "url", "payload", "payload_digest", "payload_bytes", "archive_id",
        F.when(other, F.col("first.record_id")).alias("refers_to"),
        F.when(other, F.concat("first.name", F.lit(".0"))).alias("target"))


def _field(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_archive(records: DataFrame, path: str) -> None:
    """Write ``record_id``, ``url`` and ``payload`` as WARC files in a new folder.
    Rows may repeat and lack any value; a null payload is written as an empty one."""
    records = duplicate_targets(records.select("record_id", "url", F.coalesce("payload", F.lit("")).alias("payload")))
    revisit = F.col("refers_to").isNotNull()
    chunks = F.when(revisit | (F.col("payload_bytes") == 0), F.array(F.lit(""))).otherwise(
        F.when(F.col("payload_bytes") <= CHUNK_CHARS, F.when(F.instr("payload", VERSION) == 0, F.array("payload")))
    )
    chunks = F.coalesce(chunks, F.regexp_extract_all("payload", F.lit(CHUNKS), F.lit(0)))
    rows = records.withColumn("chunks", F.size(chunks)).select("*", F.posexplode(chunks).alias("chunk", "block"))
    first, last = F.col("chunk") == 0, F.col("chunk") == F.col("chunks") - 1
    # Line ends cannot stand in a header field.
    url = F.regexp_replace("url", r"[\r\n]", " ")
    header = F.concat(
        F.lit(VERSION),
        _field("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:record:"), "archive_id", F.lit(":"), "chunk", F.lit(">"))),
        _field("Page-ID", F.col("record_id")),
        _field("WARC-Target-URI", F.when(first, url)),
        _field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:record:"), "target", F.lit(":0>")))),
        _field("Refers-To-Page-ID", F.col("refers_to")),
        _field("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), "payload_digest"))),
        _field("WARC-Payload-Length", F.when(first, F.col("payload_bytes"))),
        _field("WARC-Segment-Number", F.when(F.col("chunks") > 1, F.col("chunk") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit("<urn:record:"), "archive_id", F.lit(":0>")))),
        _field("WARC-Segment-Total-Length", F.when((F.col("chunks") > 1) & last, F.col("payload_bytes"))),
        _field("Content-Length", F.octet_length("block")), F.lit("\r\n"))
    rows.select(F.concat(header, "block")).write.option("lineSep", END).option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archive's chunk table: ``archive_id``, ``record_id``, ``chunk`` (from 0), ``chunks``
    (null but in the last of several), ``record_type``, ``refers_to``,
    ``stated_digest``, ``stated_bytes`` (of the whole payload) and ``block``."""
    lines = spark.read.option("lineSep", END + VERSION).text(path)
    header = F.substring_index("value", END, 1)
    # The first record of a file still has its version line, the last one its end.
    block = F.expr(f"substr(value, length(header) + {len(END) + 1})")

    def field(name: str, pattern: str = r"([^\r]*)") -> Column:
        found = F.regexp_extract("header", rf"(?:^|\n){name}: {pattern}", 1)
        return F.when(found != "", found)

    parsed = lines.withColumn("header", header).withColumn("rest", block)
    length = field("Content-Length").cast("int")
    return parsed.select(
        field("WARC-Record-ID", r"<urn:record:([^:]+):").alias("archive_id"),
        field("Page-ID").cast("long").alias("record_id"),
        field("WARC-Record-ID", r"<urn:record:[^:]+:(\d+)").cast("long").alias("chunk"),
        field("WARC-Segment-Number").cast("long").alias("segment"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"),
        field("Refers-To-Page-ID").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha256:([0-9a-f]+)").alias("stated_digest"),
        field("WARC-Payload-Length").cast("long").alias("stated_bytes"),
        F.when(F.octet_length("rest") == length, F.col("rest"))
        .otherwise(F.expr("left(rest, length(rest) - 4)")).alias("block"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run one SHA-256 over each record's chunks, which arrive in order."""
    record, state, size = None, hashlib.sha256(), 0
    for batch in batches:
        done = []
        for own, block in zip(batch["archive_id"].to_pylist(), batch["block"]):
            if own != record:
                if record is not None:
                    done.append((record, state.hexdigest(), size))
                record, state, size = own, hashlib.sha256(), 0
            data = block.as_buffer()
            state.update(data)
            size += data.size
        yield _digests(done)
    if record is not None:
        yield _digests([(record, state.hexdigest(), size)])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    ids, digests, sizes = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.string()), pa.array(digests, pa.string()), pa.array(sizes, pa.int64())],
        ["archive_id", "payload_digest", "payload_bytes"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record: ``record_id``, ``url``, ``payload_bytes``,
    ``payload_digest`` (both measured on the payload; for a revisit, as its
    header states them), ``record_type`` and ``refers_to``."""
    chunks = read_chunks(spark, path)
    heads = chunks.where("chunk = 0")
    whole = heads.where("segment is null").select(
        "record_id", "url",
        F.when(F.col("record_type") == "revisit", F.col("stated_bytes"))
        .otherwise(F.octet_length("block").cast("long")).alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("stated_digest"))
        .otherwise(F.sha2(F.col("block").cast("binary"), 256)).alias("payload_digest"), "record_type", "refers_to")
    pieces = chunks.where("segment is not null").select("archive_id", "chunk", F.col("block").cast("binary").alias("block"))
    digests = pieces.repartition("archive_id").sortWithinPartitions("archive_id", "chunk").mapInArrow(
        _digest, "archive_id string, payload_digest string, payload_bytes long")
    long = heads.where("segment is not null").select(
        "archive_id", "record_id", "url", "record_type", "refers_to").join(digests, "archive_id").drop("archive_id")
    return whole.unionByName(long)


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, then describe each from the archive.

    Pages with equal payloads of at least 100 bytes are stored once, under the
    smallest ``page_id``; the others become revisits of it.
    """
    pages = documents_of(spark, folder, "pages")
    ready(pages)
    path = work_dir(spark, "archive")
    write_archive(pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload")), path)
    return read_records(spark, path).withColumnRenamed("record_id", "page_id")

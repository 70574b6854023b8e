"""From raw documents to packed training sequences, stage by stage.

Every stage is a function of ``(spark, docs, folder)``.  ``folder`` holds the
``labels`` and ``benchmark`` tables.  All stages but the last return the columns
of ``documents``; each one's rows are written as Parquet before the next reads
them, so a stage can be run again on its own.

Stages judge each row by its own text: rows may repeat, lack any value or carry
further columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.decontamination import without_passages
from logtide.llm.near_dedup import without_near_duplicates
from logtide.llm.packing import pack_documents
from logtide.llm.quality import filter_quality
from logtide.llm.secrets import redact_secrets
from logtide.llm.shared import documents_of, work_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept; a null text is judged as an empty one."""
    return filter_quality(docs, documents_of(spark, folder, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group; of repeated rows one stays too."""
    return without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage; very short items don't count."""
    return without_passages(docs, documents_of(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of full length, mixed from all sources; a null text is its end token."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = documents_of(spark, folder)
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs

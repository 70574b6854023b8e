"""Text-record operators: upper-casing, topic patterns and labelled lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import text_or_null

# Default topic pattern for the yelling topics (matched against the whole name).
YELL_PATTERN = "yell.*"


def upper_values(records: DataFrame) -> DataFrame:
    """Upper-case ``value`` by the Unicode default full case mapping; the key
    and position are kept, null stays null."""
    return records.withColumn("value", F.upper(F.col("value")))


def topic_matches(pattern: str = YELL_PATTERN) -> Column:
    """The whole topic name matches the regular expression, case-sensitively."""
    return F.col("topic").rlike(f"^(?:{pattern})$")


def labelled_line(label: str, key: str = "record_key", value: str = "value") -> Column:
    """``[label]: key, value`` with null parts printed as ``null``."""
    return F.concat(F.lit(f"[{label}]: "), text_or_null(F.col(key)), F.lit(", "),
                    text_or_null(F.col(value)))

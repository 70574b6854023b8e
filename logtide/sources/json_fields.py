"""Which fields JSON payloads really carry, and of which types."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

FIELDS = ArrayType(StructType([StructField("field", StringType()), StructField("type", StringType())]))


class _Pairs(list):
    """The fields of an object in their order, repeated names kept."""


TYPES = {_Pairs: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): "null"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


# Of a number only its length is kept: its value doesn't matter, however large it is.
_DECODER = json.JSONDecoder(object_pairs_hook=_Pairs, parse_int=len, parse_float=len, parse_constant=_refuse)


def _well_formed(name: str) -> str:
    """A half of a surrogate pair on its own, which no text can hold, is replaced."""
    return name.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def fields_of(text: str | None) -> list[tuple[str, str]] | None:
    """Each (name, type) of an object's top-level fields once; None unless the text is
    one well-formed JSON object.  Names may repeat."""
    try:
        found = _DECODER.decode(text) if text else None
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, _Pairs):
        return None
    return sorted({(_well_formed(name), TYPES[type(value)]) for name, value in found})


@F.pandas_udf(FIELDS)
def json_fields(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: None if (found := fields_of(text)) is None
                     else [{"field": name, "type": kind} for name, kind in found])


def field_types(payloads: DataFrame, declared: dict[str, list[str]]) -> DataFrame:
    """Per topic, field and type: how many records carry it and since when.

    ``payloads`` has ``topic``, ``record_ts`` and ``fields`` as ``json_fields`` gives them;
    rows without fields are ignored.  ``declared`` names each topic's declared fields.
    """
    # One entry without a name stands for the record itself.
    entry = F.explode(F.concat("fields", F.array(F.struct(
        F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("type")))))
    counted = (payloads.where(F.col("fields").isNotNull()).select("topic", "record_ts", entry.alias("f"))
               .groupBy("topic", "f.field", "f.type")
               .agg(F.count(F.lit(1)).alias("records"), F.min("record_ts").alias("first_seen"),
                    F.max("record_ts").alias("last_seen")))
    objects = F.max(F.when(F.col("field").isNull(), F.col("records"))).over(Window.partitionBy("topic"))
    known = F.lit(False)
    for topic, names in declared.items():
        known |= (F.col("topic") == topic) & F.col("field").isin(list(names))
    return counted.withColumn("objects", objects).where(F.col("field").isNotNull()).select(
        "topic", "field", "type", "records", "objects", "first_seen", "last_seen", known.alias("declared"))

"""JSON payloads: decoding by a declared schema, rejects, and encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import format_purchase_date, parse_offset_timestamp, parse_purchase_date
from logtide.schemas import PURCHASE_COLUMNS, TRADE_COLUMNS

# Numeric and boolean fields are read as text first, so quoted numbers decode
# like plain ones; everything is cast afterwards.
_TEXT_PURCHASE = ", ".join(f"{c} STRING" for c in PURCHASE_COLUMNS)
_TEXT_TRADE = ", ".join(f"{c} STRING" for c in TRADE_COLUMNS)


def is_json_object(text: Column) -> Column:
    """True only for one well-formed JSON object: arrays, scalars, single quotes
    and anything after the object make it false."""
    return (F.json_object_keys(text).isNotNull() & F.try_parse_json(text).isNotNull()
            & F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False)))


def _int_from_text(text: Column) -> Column:
    d = text.try_cast("double")
    return F.when(d == F.floor(d), d.try_cast("int"))


def decode_purchases(payloads: DataFrame, value: str = "value") -> DataFrame:
    """Typed purchase fields from JSON text.

    Unknown fields are ignored, missing text fields are null, quantity and price
    accept numbers or quoted numbers and default to 0; the date is text like
    ``Mar 4, 2026, 4:26:52 PM`` in UTC.  Anything but a JSON object (null, empty,
    ``null``, arrays, junk) yields all-null fields.
    """
    ok = is_json_object(F.col(value))
    p = F.from_json(F.col(value), _TEXT_PURCHASE)
    fields = {}
    for name in PURCHASE_COLUMNS:
        raw = p[name]
        if name == "quantity":
            typed = F.coalesce(_int_from_text(raw), F.lit(0))
        elif name == "price":
            typed = F.coalesce(raw.try_cast("double"), F.lit(0.0))
        elif name == "purchaseDate":
            typed = parse_purchase_date(raw)
        else:
            typed = raw
        fields[name] = F.when(ok, typed)
    return payloads.withColumn("_p", p).withColumns(fields).drop("_p")


def decode_trades(payloads: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Decode trade JSON into (rows, rejects).

    An object decodes (shares and price default to 0, purchase to false; the
    time honours its numeric offset).  Null, empty or ``null`` payloads give
    all-null rows and are not rejects.  Anything else is a reject, kept with its
    raw value so the stream can go on past it.
    """
    raw = F.col(value)
    empty = raw.isNull() | (raw == "") | (F.trim(raw) == "null")
    ok = is_json_object(raw)
    p = F.from_json(raw, _TEXT_TRADE)
    fields = {}
    for name in TRADE_COLUMNS:
        v = p[name]
        if name == "shares":
            typed = F.coalesce(_int_from_text(v), F.lit(0))
        elif name == "sharePrice":
            typed = F.coalesce(v.try_cast("double"), F.lit(0.0))
        elif name == "purchase":
            typed = F.coalesce(v.try_cast("boolean"), F.lit(False))
        elif name == "transactionTimestamp":
            typed = parse_offset_timestamp(v)
        else:
            typed = v
        fields[name] = F.when(ok, typed)
    tagged = payloads.withColumn("_ok", ok | empty)
    rows = tagged.where("_ok").withColumn("_p", p).withColumns(fields).drop("_p", "_ok")
    rejects = tagged.where(~F.col("_ok")).drop("_ok")
    return rows, rejects


def encode_json(df: DataFrame, fields: list[str], value: str = "value") -> DataFrame:
    """Add ``value``: a JSON object of the fields, null fields left out;
    timestamps are written like ``Mar 4, 2026, 4:26:52 PM`` (UTC)."""
    cols = []
    for name in fields:
        dtype = df.schema[name].dataType.typeName()
        cols.append(format_purchase_date(F.col(name)).alias(name) if dtype == "timestamp" else F.col(name))
    return df.withColumn(value, F.to_json(F.struct(*cols)))

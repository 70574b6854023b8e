"""Messages as a broker stores them: binary keys and values, read by each
topic's declared format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.sources.json_codec import is_json_object

# Topic -> (key format, value format): text is UTF-8, a number is 8 bytes,
# signed, most significant first.
TOPIC_FORMATS = {"purchases": ("number", "text"), "share-counts": ("text", "number"),
                 "db-txn": ("text", "text")}


def text_of(data: Column) -> Column:
    """The bytes as text, unchanged; null if they are not valid UTF-8."""
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def number_of(data: Column) -> Column:
    """Exactly 8 bytes as a signed number; null for any other length."""
    return F.when(F.octet_length(data) == 8, F.conv(F.hex(data), 16, -10).cast("bigint"))


def number_bytes(number: Column) -> Column:
    """A number as 8 bytes, signed, most significant first."""
    return F.unhex(F.lpad(F.hex(number.cast("bigint")), 16, "0"))


def decode_messages(messages: DataFrame, formats: dict[str, tuple[str, str]] | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """Decode the topics named in ``formats`` into (rows, rejects).

    A null key or value decodes to null.  A message of which either part does
    not fit its format is a reject and keeps its raw bytes.
    """
    formats = formats or TOPIC_FORMATS
    columns = {}
    for place, part in enumerate(("key", "value")):
        for kind, decode in (("text", text_of), ("number", number_of)):
            topics = [t for t, parts in formats.items() if parts[place] == kind]
            columns[f"{part}_{kind}"] = F.when(F.col("topic").isin(topics), decode(F.col(part)))
    tagged = messages.where(F.col("topic").isin(list(formats))).withColumns(columns)
    fits = [F.col(part).isNull() | F.coalesce(f"{part}_text", F.col(f"{part}_number").cast("string")).isNotNull()
            for part in ("key", "value")]
    rows = tagged.where(fits[0] & fits[1]).select("topic", "log_partition", "log_offset", *columns)
    return rows, tagged.where(~(fits[0] & fits[1])).select(*messages.columns)


def json_text(data: Column) -> Column:
    """The bytes as text if they are one well-formed JSON object in UTF-8, else null."""
    text = text_of(data)
    return F.when(is_json_object(text), text)


def whole_number(text: Column, field: str, type_name: str) -> Column:
    """A field of a JSON object as a whole number of the given type; null when it
    is missing, quoted, fractional or too large."""
    found = F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant")
    exact = F.try_variant_get(found, "$", "decimal(38,9)")
    is_number = ~F.schema_of_variant(found).isin("STRING", "BOOLEAN", "VOID")
    return F.when(is_number & (exact == F.floor(exact)), F.try_variant_get(found, "$", type_name))

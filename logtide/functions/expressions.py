"""Column expressions for masking, text, numbers and dates.

Every function returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_SECOND = 1000

# Masked card forms: a card with fewer than four dash-separated groups is fully
# hidden; otherwise three hidden groups precede the fourth group.
CARD_HIDDEN = "xxxx"
CARD_PREFIX = "xxxx-xxxx-xxxx-"

# Text layout of dates in JSON payloads: English month, 12-hour clock.
PURCHASE_DATE_FORMAT = "MMM d, yyyy, h:mm:ss a"
PURCHASE_DATE_FORMAT_NO_COMMA = "MMM d, yyyy h:mm:ss a"
# Database timestamps: ISO local time with a numeric zone offset.
OFFSET_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
LOCAL_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def mask_card(card: Column) -> Column:
    """Hide a card number, keeping only its fourth dash-separated group.

    Trailing dashes are removed before splitting (empty trailing groups do not
    count).  Fewer than four groups gives ``xxxx``; otherwise the result is
    ``xxxx-xxxx-xxxx-`` plus the fourth group, not the last one.  Null stays null.
    """
    parts = F.split(F.regexp_replace(card, "-+$", ""), "-")
    return (F.when(card.isNull(), F.lit(None).cast("string"))
            .when(F.size(parts) < 4, F.lit(CARD_HIDDEN))
            .otherwise(F.concat(F.lit(CARD_PREFIX), F.get(parts, 3))))


def text_or_null(c: Column) -> Column:
    """Text as string concatenation prints it: a null part reads ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def equals_ignore_case(c: Column, word: str) -> Column:
    """Whole-text comparison ignoring letter case, letter by letter.

    Equal length is required, then either the lower-case or the upper-case forms
    must match; no locale is involved.  Null never matches.
    """
    return ((F.length(c) == len(word))
            & ((F.lower(c) == word.lower()) | (F.upper(c) == word.upper())))


def truncate_to_long(x: Column) -> Column:
    """Truncate a double toward zero into a 64-bit integer (null stays null)."""
    return x.try_cast("bigint")


def round_cents_half_even(x: Column) -> Column:
    """Round to two decimals, half to even on the exact binary value.

    ``format_number`` with a pattern rounds the double's exact binary expansion
    (2.675 is 2.67499999..., so it gives 2.67), which ``bround`` does not.
    """
    return F.call_function("format_number", x, F.lit("0.##")).cast("double")


def format_grouped(n: Column) -> Column:
    """Whole number with comma thousands separators: 12345 -> ``12,345``."""
    return F.format_number(n, 0)


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since the epoch, rounded toward negative infinity."""
    return F.unix_millis(ts)


def format_purchase_date(ts: Column) -> Column:
    """``Mar 4, 2026, 4:26:52 PM`` in UTC (the session zone must be UTC)."""
    return F.date_format(ts, PURCHASE_DATE_FORMAT)


def parse_purchase_date(text: Column) -> Column:
    """Parse ``Mar 4, 2026, 4:26:52 PM``; the comma after the year is optional
    and a narrow no-break space may stand before AM/PM.  Other text gives null."""
    clean = F.regexp_replace(text, " ", " ")
    return F.coalesce(F.try_to_timestamp(clean, F.lit(PURCHASE_DATE_FORMAT)),
                      F.try_to_timestamp(clean, F.lit(PURCHASE_DATE_FORMAT_NO_COMMA)))


def parse_offset_timestamp(text: Column) -> Column:
    """Parse ``2026-03-02T00:08:17.000-0400`` honouring the offset."""
    return F.try_to_timestamp(text, F.lit(OFFSET_TIMESTAMP_FORMAT))


def format_with_literal_offset(ts: Column, offset: str = "-0400") -> Column:
    """Write a UTC time as ``yyyy-MM-ddTHH:mm:ss.SSS`` followed by a fixed offset
    text, with no zone conversion (the database's convention)."""
    return F.concat(F.date_format(ts, LOCAL_MILLIS_FORMAT), F.lit(offset))

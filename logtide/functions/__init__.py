"""Column expressions shared by the operators; all run inside the JVM."""

from logtide.functions.expressions import (
    MILLIS_PER_SECOND,
    equals_ignore_case,
    epoch_millis,
    format_grouped,
    format_purchase_date,
    format_with_literal_offset,
    mask_card,
    parse_purchase_date,
    parse_offset_timestamp,
    round_cents_half_even,
    text_or_null,
    truncate_to_long,
)

__all__ = [
    "MILLIS_PER_SECOND", "equals_ignore_case", "epoch_millis", "format_grouped",
    "format_purchase_date", "format_with_literal_offset", "mask_card", "parse_purchase_date",
    "parse_offset_timestamp", "round_cents_half_even", "text_or_null", "truncate_to_long",
]

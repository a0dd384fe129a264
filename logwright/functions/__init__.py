"""Column expressions (all JVM-side built-ins unless stated otherwise)."""

from logwright.functions.text import (
    utf8_text,
    split_fields,
    field,
    first_field,
    text_or_null,
    labelled_line,
)
from logwright.functions.numbers import strict_integer, decimal_text
from logwright.functions.times import (
    parse_event_time,
    twelve_as_midnight,
    utc_date,
    epoch_floor,
)
from logwright.functions.masking import mask_id, maskable
from logwright.functions.binary import long_to_bytes, bytes_to_long

__all__ = [
    "utf8_text",
    "split_fields",
    "field",
    "first_field",
    "text_or_null",
    "labelled_line",
    "strict_integer",
    "decimal_text",
    "parse_event_time",
    "twelve_as_midnight",
    "utc_date",
    "epoch_floor",
    "mask_id",
    "maskable",
    "long_to_bytes",
    "bytes_to_long",
]

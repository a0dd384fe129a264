"""Fixed-width binary encodings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes(n: Column) -> Column:
    """A long as 8 bytes, two's complement, most significant byte first."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """Inverse of :func:`long_to_bytes`; null unless exactly 8 bytes."""
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).try_cast("bigint"))

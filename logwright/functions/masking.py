"""Member-id masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Masked ids drop this many leading characters (the store code) and are padded with MASK_PAD.
STORE_CODE_LENGTH = 5
MASK_PAD = "****"


def maskable(member_id: Column) -> Column:
    """An id can be masked when it has at least the store-code length."""
    return F.char_length(member_id) >= F.lit(STORE_CODE_LENGTH)


def mask_id(member_id: Column) -> Column:
    """``****`` + the id from its sixth character + ``****``, untrimmed, case kept.

    Masking happens before grouping, so ids that differ only in the store code share a total.
    """
    return F.concat(F.lit(MASK_PAD), F.substring(member_id, STORE_CODE_LENGTH + 1, 1 << 30), F.lit(MASK_PAD))

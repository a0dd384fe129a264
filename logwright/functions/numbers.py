"""Strict number parsing and number rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only: no spaces, no decimal point.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def strict_integer(text: Column, type_name: str = "bigint") -> Column:
    """Text to ``int``/``bigint``, null unless it is a sign and ASCII digits within range.

    A bare ``try_cast`` would accept surrounding white space; the pattern guard rejects it.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def decimal_text(amount: Column) -> Column:
    """Render a number as the shortest plain text that reads back to the same double.

    At least one digit follows the point: ``55`` gives ``55.0``, ``15.80`` gives ``15.8``.
    Numbers beyond 20 digits before the point or 18 after it keep their exponent (``1.0E30``).
    """
    number = amount.cast("double")
    exact = number.try_cast("decimal(38,18)")
    plain = F.regexp_replace(F.regexp_replace(exact.cast("string"), r"0+$", ""), r"\.$", ".0")
    return F.when(exact.cast("double") == number, plain).otherwise(number.cast("string"))

"""Text columns: UTF-8 decoding, comma splitting with trailing-empty-field rules, rendering."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8; invalid byte sequences become U+FFFD and null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def split_fields(text: Column | str, sep: str = ",") -> Column:
    """Split at every separator and drop trailing empty fields.

    ``"a,b,,"`` gives ``[a, b]``, ``","`` gives ``[]``, ``""`` gives ``[""]`` and
    ``"a,,b"`` gives ``[a, "", b]``.  Null stays null.
    """
    t = F.col(text) if isinstance(text, str) else text
    trimmed = F.rtrim(t, F.lit(sep))
    return (
        F.when(t.isNull(), F.lit(None))
        .when((trimmed == F.lit("")) & (t != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, re.escape(sep), -1))
    )


def field(fields: Column, index: int) -> Column:
    """Zero-based field of a split line, null when the line is shorter."""
    return F.get(fields, index)


def first_field(text: Column, sep: str = ",") -> Column:
    """Text before the first separator, or the whole text when there is none."""
    return F.substring_index(text, sep, 1)


def text_or_null(col: Column) -> Column:
    """Render a value as text, printing null as the word ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def labelled_line(label: str, key: Column, value: Column) -> Column:
    """``[label]: key, value`` with nulls printed as ``null``."""
    return F.concat(F.lit(f"[{label}]: "), text_or_null(key), F.lit(", "), text_or_null(value))


def object_text(name: str, fields: list[tuple[str, Column, bool]], record: Column | None = None) -> Column:
    """Render a record as ``Name{a=1, b='x'}``: text fields quoted, nulls printed as null.

    ``fields`` holds (label, value, quoted) triples in print order.  Where ``record`` is
    given and null, so is the text.
    """
    parts: list[Column] = [F.lit(name + "{")]
    for i, (label, value, quoted) in enumerate(fields):
        q = "'" if quoted else ""
        parts.append(F.lit(("" if i == 0 else ", ") + f"{label}={q}"))
        parts.append(text_or_null(value))
        if quoted:
            parts.append(F.lit("'"))
    parts.append(F.lit("}"))
    text = F.concat(*parts)
    return text if record is None else F.when(record.isNotNull(), text)

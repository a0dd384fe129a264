"""Strict JSON-object payloads read through Spark's variant type.

``parse_json`` stops after the first JSON value and ignores what follows it, so a payload
is parsed wrapped in ``[...]``: trailing text or a second value then either breaks the parse
or shows up as a second array element.  Fields are read from element 0 with their JSON type
checked, so a number is never mistaken for a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space is space, tab, line feed and carriage return.
_OPENS_OBJECT = r"^[ \t\r\n]*\{"
_CLOSES_OBJECT = r"\}[ \t\r\n]*\z"
# A decimal number held in a JSON string: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Only such text could close the bracket around a payload and go on behind it.
_CLOSES_BRACKET = r"\}[ \t\r\n]*\]"
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse_object(text: Column) -> Column:
    """Variant holding ``[payload]``; read fields at ``$[0]``.  Use :func:`is_single_object`."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def is_single_object(text: Column, parsed: Column) -> Column:
    """True when the text is exactly one JSON object, white space around it allowed.

    Most payloads start and end with a brace and hold no array, so the patterns are tried
    only on the rest.
    """
    in_braces = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return (
        parsed.isNotNull()
        & F.when(text.contains("]") & text.rlike(_CLOSES_BRACKET), in_braces).otherwise(F.lit(True))
        & (text.startswith("{") | text.rlike(_OPENS_OBJECT))
        & (text.endswith("}") | text.rlike(_CLOSES_OBJECT))
        & F.variant_get(parsed, "$[1]", "variant").isNull()
    )


def _path(name: str) -> str:
    return "$[0]['" + name.replace("'", "\\'") + "']"


def json_type(parsed: Column, name: str) -> Column:
    """JSON type of a field as reported by ``schema_of_variant`` (null when missing)."""
    return F.schema_of_variant(F.variant_get(parsed, _path(name), "variant"))


def string_field(parsed: Column, name: str) -> Column:
    """The field when it is a JSON string; null when missing, null or of another type."""
    return F.when(json_type(parsed, name) == F.lit("STRING"), F.try_variant_get(parsed, _path(name), "string"))


def number_field(parsed: Column, name: str, type_name: str) -> Column:
    """A JSON number, or a decimal number written inside a JSON string; else null."""
    t = json_type(parsed, name)
    raw_string = F.try_variant_get(parsed, _path(name), "string")
    is_number = t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")
    return (
        F.when(is_number, F.try_variant_get(parsed, _path(name), type_name))
        .when((t == F.lit("STRING")) & raw_string.rlike(DECIMAL_TEXT), raw_string.try_cast(type_name))
    )

"""A plain reader of framed Avro messages, one value after the other, to hold the library's results against."""

from __future__ import annotations

import json
from functools import lru_cache

MAGIC_BYTE = 0

class _Truncated(Exception):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf):
            raise _Truncated()
        b = buf[pos]
        pos += 1
        if shift > 63 or (shift == 63 and b > 1):
            raise ValueError("number beyond 64 bits")
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    return (acc >> 1) ^ -(acc & 1), pos


def _read(type_spec, buf: bytes, pos: int):
    if isinstance(type_spec, list):
        branch, pos = _read_long(buf, pos)
        if not 0 <= branch < len(type_spec):
            raise ValueError("bad union branch")
        return _read(type_spec[branch], buf, pos)
    if isinstance(type_spec, dict):
        if type_spec.get("type") == "record":
            out = {}
            for f in type_spec["fields"]:
                out[f["name"]], pos = _read(f["type"], buf, pos)
            return out, pos
        return _read(type_spec["type"], buf, pos)
    if type_spec == "null":
        return None, pos
    if type_spec in ("int", "long"):
        v, pos = _read_long(buf, pos)
        if type_spec == "int" and not -(1 << 31) <= v < (1 << 31):
            raise ValueError("int out of range")
        return v, pos
    if type_spec == "boolean":
        if pos >= len(buf):
            raise _Truncated()
        return buf[pos] == 1, pos + 1
    if type_spec in ("string", "bytes"):
        n, pos = _read_long(buf, pos)
        if n < 0:
            raise ValueError("negative length")
        if pos + n > len(buf):
            raise _Truncated()
        raw = buf[pos : pos + n]
        return (raw.decode("utf-8") if type_spec == "string" else raw), pos + n
    raise ValueError(f"unsupported Avro type {type_spec!r}")


@lru_cache(maxsize=64)
def _schema(text: str):
    return json.loads(text)


def decode_framed(message: bytes | None, writer_schema: str | None):
    """Decode one framed message.  Returns ``(value, reason)``; reason is None on success."""
    if message is None:
        return None, None
    if len(message) < 5:
        return None, "short_frame"
    if message[0] != MAGIC_BYTE:
        return None, "bad_magic"
    if writer_schema is None:
        return None, "unknown_schema"
    try:
        value, end = _read(_schema(writer_schema), message, 5)
    except _Truncated:
        return None, "truncated_body"
    except (ValueError, UnicodeDecodeError):
        return None, "bad_body"
    if end != len(message):
        return None, "overlong_body"
    return value, None

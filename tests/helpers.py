"""Building small envelope tables for tests."""

from __future__ import annotations

import datetime as dt

from logwright.schemas import ENVELOPE

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def envelope(spark, values, topic="t", keys=None, partitions=None, offsets=None, seconds=None):
    """Rows of the record envelope from lists of payload texts (None is a null value)."""
    n = len(values)
    keys = keys or [None] * n
    partitions = partitions or [0] * n
    offsets = offsets or list(range(n))
    seconds = seconds or list(range(n))
    rows = [
        (
            None if k is None else k.encode(),
            None if v is None else (v if isinstance(v, bytes) else v.encode()),
            topic,
            p,
            o,
            T0 + dt.timedelta(seconds=s),
        )
        for k, v, p, o, s in zip(keys, values, partitions, offsets, seconds)
    ]
    return spark.createDataFrame(rows, ENVELOPE)

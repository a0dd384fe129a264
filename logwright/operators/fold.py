"""Ordered fold: each key's records folded in arrival order with a caller's function.

A general step function is not associative, so a key's records must be visited in order
by one task.  The rows are clustered by key and sorted within each task; the fold then
streams through Arrow batches holding only one accumulator at a time, so memory stays
bounded whatever the size of a key.  When the step is associative, prefer the partial
aggregates of :mod:`logwright.operators.running`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ordered_fold(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    init: Callable[[], Any],
    step: Callable[[Any, dict], Any],
    finish: Callable[[Any], dict],
    schema: T.StructType,
    partitions: int | None = None,
) -> DataFrame:
    """One output row per key: ``finish(step(...step(init(), r1)..., rN))``.

    ``schema`` describes the columns of ``finish``'s dict; the key columns come first.
    """
    out_schema = T.StructType([df.schema[k] for k in keys] + list(schema.fields))
    clustered = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    ordered = clustered.sortWithinPartitions(*keys, *order)
    key_names = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = None
        acc = None
        out_rows: list[dict] = []
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                k = tuple(rec[c] for c in key_names)
                if k != current_key:
                    if current_key is not None:
                        out_rows.append({**dict(zip(key_names, current_key)), **finish(acc)})
                    current_key, acc = k, init()
                acc = step(acc, rec)
            if len(out_rows) >= 10_000:
                yield pd.DataFrame(out_rows, columns=out_schema.fieldNames(), dtype=object)
                out_rows = []
        if current_key is not None:
            out_rows.append({**dict(zip(key_names, current_key)), **finish(acc)})
        if out_rows:
            yield pd.DataFrame(out_rows, columns=out_schema.fieldNames(), dtype=object)

    return ordered.mapInPandas(run, out_schema)

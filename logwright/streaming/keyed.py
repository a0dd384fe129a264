"""A caller's function over each key's records of a live topic, with its value in Spark's state store.

Spark keeps the value between micro-batches and restores it after a stop.  Besides the
caller's value a key remembers the last offset it has seen of each topic partition, so
replayed records are recognised without a list of record ids.  That relies on what a
broker guarantees: the records of one partition arrive in offset order.

A key's records of one micro-batch are put in order in one task.  Limit the size of
micro-batches (``maxFilesPerTrigger``, or ``maxOffsetsPerTrigger`` on a broker) so that the
busiest key's share fits there, and pass only the columns that the function needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from logwright.streaming.versioned import KeyedTable

_SEEN = "seen_partitions array<int>, seen_offsets array<bigint>"

Advance = Callable[[tuple | None, pd.DataFrame], tuple[tuple, pd.DataFrame | None]]


def _fresh(records: pd.DataFrame, seen: dict[int, int], within: str | None) -> pd.DataFrame:
    """Records beyond those seen, each once, ordered by offset, then partition, then ``within``."""
    partition, offset = records["partition"].to_numpy(), records["offset"].to_numpy()
    inner = records[within].to_numpy() if within else np.zeros(len(records), dtype=np.int64)
    order = np.lexsort((inner, partition, offset))
    partition, offset, inner = partition[order], offset[order], inner[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (offset[1:] != offset[:-1]) | (partition[1:] != partition[:-1]) | (inner[1:] != inner[:-1])
    for p, last in seen.items():
        new &= (partition != p) | (offset > last)
    for p in set(partition[new].tolist()):
        seen[p] = int(offset[new & (partition == p)].max())
    return records.take(order[new])


def advance_keys(
    stream: DataFrame, keys: list[str], state: str, out: str, advance: Advance, within: str | None = None
) -> DataFrame:
    """Call ``advance(value, records)`` for each key with new records in a micro-batch.

    ``stream`` has ``keys``, ``partition``, ``offset`` and whatever ``advance`` reads.  ``value``
    is None for a new key, else the tuple that the last call returned, with the fields of
    the schema ``state``.  ``records`` are the key's new ones in order.  The call returns
    the new value, and rows with the columns of the schema ``out``, or None.  Where a record
    gives several rows, ``within`` is the column that numbers them.
    """
    schema = T.StructType.fromDDL(f"{state}, {_SEEN}")
    columns = T.StructType.fromDDL(out).fieldNames()

    def update(key: tuple, parts: Iterator[pd.DataFrame], held) -> Iterator[pd.DataFrame]:
        parts = list(parts)
        value, seen = None, {}
        if held.exists:
            *value, partitions, offsets = held.get
            value, seen = tuple(value), dict(zip(partitions, offsets))
        records = _fresh(parts[0] if len(parts) == 1 else pd.concat(parts), seen, within)
        if len(records):
            value, rows = advance(value, records)
            held.update((*value, list(seen), list(seen.values())))
            if rows is not None and len(rows):
                yield rows[columns]

    grouped = stream.groupBy(*keys)
    return grouped.applyInPandasWithState(update, out, schema, "append", GroupStateTimeout.NoTimeout)


def stepwise(init: Callable[[], tuple], step: Callable[[tuple, Any], tuple]) -> Advance:
    """An ``advance`` that folds records one by one: ``step(value, record)`` from ``init()`` on."""

    def advance(value: tuple | None, records: pd.DataFrame) -> tuple[tuple, None]:
        value = init() if value is None else value
        for record in records.itertuples(index=False):
            value = step(value, record)
        return value, None

    return advance


def once_each(stream: DataFrame) -> DataFrame:
    """Every record of a stream once, however often it is replayed; one offset is kept for each partition."""
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema)
    return advance_keys(stream, ["partition"], "records bigint", out, lambda value, records: (((value or (0,))[0] + len(records),), records))


def run_to_end(stream: DataFrame, checkpoint: str, path: str | None = None, fmt: str = "parquet", **options) -> None:
    """Process what has arrived since the last run, appending the rows to ``path``.

    Files are committed with their micro-batch, so each row is there once whatever stops
    and restarts.  Without a path only the state is kept.
    """
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer = writer.format(fmt).options(**options) if path else writer.format("noop")
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()


def folded_values(spark: SparkSession, checkpoint: str, schema: str) -> KeyedTable:
    """The table in which a fold over whole micro-batches keeps the value of each ``key``."""
    return KeyedTable(spark, f"{checkpoint}/values", ["key"], schema)


def read_values(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every key with its current value, from the table of a fold or else from the state store."""
    folded = folded_values(spark, checkpoint, "key string").stored()
    if folded is not None:
        return folded.read()
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.*", "value.groupState.*").drop("seen_partitions", "seen_offsets")

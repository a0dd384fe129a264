"""What a worker process keeps between its tasks."""

from __future__ import annotations

from functools import lru_cache


@lru_cache(maxsize=1)
def held(build, shared, *options):
    """``build(shared.value, *options)`` of a broadcast value, made once for all tasks in a row.

    There is one place for all operators, so that workers which Spark uses again do not
    gather the models of earlier stages.
    """
    return build(shared.value, *options)

"""Relational operators over keyed logs, built from DataFrame primitives."""

from logwright.operators.running import running_aggregate, DEFAULT_BLOCK
from logwright.operators.tables import latest_per_key
from logwright.operators.ranking import top_k
from logwright.operators.windows import (
    with_stream_time,
    tumbling_window,
    hopping_windows,
    closing_clock,
)
from logwright.operators.routing import first_match_branch
from logwright.operators.fold import ordered_fold

__all__ = [
    "running_aggregate",
    "DEFAULT_BLOCK",
    "latest_per_key",
    "top_k",
    "with_stream_time",
    "tumbling_window",
    "hopping_windows",
    "closing_clock",
    "first_match_branch",
    "ordered_fold",
]

"""Structured Streaming jobs: the batch jobs run continuously over live topics.

Every job reads a topic stream (a folder of envelope files, or Kafka), keeps its state
durably under a checkpoint folder, and survives stops and restarts.  Results that are
updated in place are written by ``foreachBatch`` as one version per micro-batch id, so a
replayed batch rewrites its own version and does no harm.
"""

from logwright.streaming.versioned import VersionedTable

__all__ = ["VersionedTable"]

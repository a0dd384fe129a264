"""logwright: keyed event-log processing on Spark.

Jobs over archives of message-log topics (or the live topics, through Structured
Streaming): parsing and validation with quarantine, masking and routing, running and
final aggregates per key, latest-value tables with deletes, event-time windows with
grace periods, and Avro/JSON codecs.  Every function takes and returns DataFrames so
the same plan runs over stored history and over a stream.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

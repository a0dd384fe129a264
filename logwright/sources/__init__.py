"""Reading and writing topics, archives, typed tables and Avro container files."""

from logwright.sources.topics import (
    read_log,
    read_log_stream,
    read_table,
    distinct_records,
    decode_text,
    write_topic,
    topic_partitioner,
)
from logwright.sources.avro_files import AVRO_FORMAT, write_avro, read_avro

__all__ = [
    "read_log",
    "read_log_stream",
    "read_table",
    "distinct_records",
    "decode_text",
    "write_topic",
    "topic_partitioner",
    "AVRO_FORMAT",
    "write_avro",
    "read_avro",
]

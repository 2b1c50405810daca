"""Sources and sinks: the ride topic, stored tables, and checkpointed writers."""

from tripline.sources.sinks import append_stream, materialize, partition_row_counts, write_partitioned
from tripline.sources.tables import load, read_partitioned, read_table, read_table_stream
from tripline.sources.topic import read_topic, read_topic_batch

__all__ = [
    "append_stream", "materialize", "partition_row_counts", "write_partitioned",
    "load", "read_partitioned", "read_table", "read_table_stream",
    "read_topic", "read_topic_batch",
]

"""Sources: message-queue topics (Kafka or landed copies) and configuration tables."""

from changeflow.sources.topics import (
    TOPIC_COLUMNS,
    current_commits,
    distinct_records,
    read_records,
    read_from_commits,
    read_kafka,
    read_table,
    stream_landed_topic,
    stream_table,
    table_path,
)

__all__ = [
    "TOPIC_COLUMNS",
    "current_commits",
    "distinct_records",
    "read_records",
    "read_from_commits",
    "read_kafka",
    "read_table",
    "stream_landed_topic",
    "stream_table",
    "table_path",
]

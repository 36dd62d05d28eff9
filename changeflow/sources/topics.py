"""Topics as DataFrames.

A topic record has Kafka's columns ``topic, partition, offset, timestamp,
key, value``. On a cluster a topic is read with Spark's Kafka source
(:func:`read_kafka`); landed copies of topics are Parquet tables with the same
columns (:func:`read_table`, :func:`stream_landed_topic`). Operators never
care which one they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.session import stored

TOPIC_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed Parquet table (topic copy or configuration table)."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per topic position.

    A landed copy can hold the same ``(topic, partition, offset)`` twice when a
    landing retry wrote it again; such rows are copies, so any one is kept.
    """
    return df.dropDuplicates(["topic", "partition", "offset"])


POSITION = ["topic", "partition", "offset"]

#: Repeated positions up to which their list is sent to every task; a row of it takes less than 100 bytes.
MOST_BROADCAST_ROWS = 1_000_000


def small_or_plain(rows: DataFrame) -> DataFrame:
    """``rows``, marked for a broadcast join if there are few of them."""
    return F.broadcast(rows) if rows.limit(MOST_BROADCAST_ROWS + 1).count() <= MOST_BROADCAST_ROWS else rows


def read_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed topic with each position once.

    A landing that was tried again leaves copies of some records. They are found by a scan
    of the positions alone, so records are neither shuffled nor parsed for it; of each
    record's copies the one with the smallest hashed place stays.
    """
    table = read_table(spark, data_dir, name)
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    copies = table.groupBy(*POSITION).agg(F.count("*").alias("n"), F.min(place).alias("__kept")).where("n > 1").drop("n")
    copies = stored(copies, "landed-copies")
    placed = table.select("*", place.alias("__place")).join(small_or_plain(copies), POSITION, "left")
    return placed.where("__kept is null or __kept = __place").select(*table.columns)


#: Bytes of landed files that one micro-batch takes.
BATCH_BYTES = 64 << 30


def stream_landed_topic(
    spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the landed topic files of ``folder`` matching ``file_glob`` as a stream of records.

    New files dropped into the folder are picked up as they arrive; the
    query's checkpoint remembers which files were processed. A backlog is read in
    micro-batches of ``max_files_per_trigger`` files or, by default, :data:`BATCH_BYTES`.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed topic table of ``data_dir`` read as a stream."""
    return stream_landed_topic(spark, data_dir, f"{name}.parquet")


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    streaming: bool = True,
    **options: str,
) -> DataFrame:
    """Read Kafka topics with Spark's Kafka source.

    ``starting_offsets`` is ``earliest``, ``latest`` or a JSON offset map; a
    streaming query resumes from its checkpoint, which replaces consumer-group
    offsets. ``topics`` may name several topics separated by commas.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*TOPIC_COLUMNS)


def current_commits(commits: DataFrame, group: str) -> DataFrame:
    """The current committed position per ``(topic, partition)`` of one consumer group.

    The current commit is the one with the latest ``committed_at``; among equal
    latest times the largest offset wins. Also returns the latest commit time.
    """
    latest = F.max(F.struct(F.col("committed_at"), F.col("committed_offset")))
    return (
        commits.where(F.col("group_id") == F.lit(group))
        .groupBy("topic", "partition")
        .agg(latest.alias("c"))
        .select(
            "topic",
            "partition",
            F.col("c.committed_offset").alias("committed"),
            F.col("c.committed_at").alias("committed_at"),
        )
    )


def read_from_commits(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Records at or after the committed position of their partition.

    ``commits`` holds ``(topic, partition, committed)``; partitions without a
    commit are read from the earliest offset.
    """
    positions = commits.select("topic", "partition", "committed")
    joined = records.join(positions, ["topic", "partition"], "left")
    return joined.where(F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))).drop(
        "committed"
    )

"""Run a time range of a landed topic through the split job again, opening only the files it needs.

An index table says which offsets and broker times of each partition every landed file
holds. It is extended by the files that landed since it was last used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import run_folder, stored
from changeflow.sources.topics import TOPIC_SCHEMA, table_path
from changeflow.streaming.jobs import ROUTED_SCHEMA, split_batch
from changeflow.streaming.sinks import batch_committed, read_table_or_empty, write_batch_once

INDEX_SCHEMA = (
    "file string, topic string, partition int, first_offset bigint, last_offset bigint, first_time timestamp, "
    "last_time timestamp, batch_id int"
)
PLACE = ["topic", "partition"]


def update_index(spark: SparkSession, folder: str, index_dir: str) -> DataFrame:
    """Add the files of ``folder`` that the index at ``index_dir`` lacks, and return the index.

    Only offsets and times are read, and only of new files.
    """
    index = read_table_or_empty(spark, index_dir, INDEX_SCHEMA)
    landed = spark.read.schema(TOPIC_SCHEMA).parquet(folder)
    files = spark.createDataFrame([(f,) for f in landed.inputFiles()], "file string")
    new = [r["file"] for r in files.join(index.select("file"), "file", "left_anti").collect()]
    if new:
        ranges = spark.read.schema(TOPIC_SCHEMA).parquet(*new).groupBy(F.col("_metadata.file_path").alias("path"), *PLACE).agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
            F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        )
        batch_id = index.agg(F.max("batch_id")).first()[0]
        batch_id = 0 if batch_id is None else batch_id + 1
        while batch_committed(spark, index_dir, batch_id):
            batch_id += 1
        write_batch_once(ranges.withColumnRenamed("path", "file"), index_dir, batch_id)
    return read_table_or_empty(spark, index_dir, INDEX_SCHEMA)


def _read(spark: SparkSession, places: DataFrame) -> DataFrame:
    """The records of the files that ``places`` names."""
    files = [r["file"] for r in places.select("file").distinct().collect()]
    return spark.read.schema(TOPIC_SCHEMA).parquet(*files) if files else spark.createDataFrame([], TOPIC_SCHEMA)


def first_offset_from(spark: SparkSession, index: DataFrame, time: str, name: str) -> DataFrame:
    """The lowest offset of each partition whose broker time is at or after ``time`` (UTC), as column ``name``.

    Times are not in order. A file that reaches ``time`` holds such an offset, so only files
    that begin before the earliest end of one can hold the lowest.
    """
    moment = F.to_timestamp(F.lit(f"{time} +0000"), "yyyy-MM-dd HH:mm:ss Z")
    reaching = index.where(F.col("last_time") >= moment)
    latest = reaching.groupBy(*PLACE).agg(F.min("last_offset").alias("latest"))
    records = _read(spark, reaching.join(latest, PLACE).where("first_offset <= latest"))
    return records.where(F.col("timestamp") >= moment).groupBy(*PLACE).agg(F.min("offset").alias(name))


def records_between(spark: SparkSession, index: DataFrame, start: str, end: str) -> DataFrame:
    """Records from the first at or after ``start`` up to the first at or after ``end``, per partition.

    Whatever lies between the two positions is read, whatever its own time.
    """
    bounds = first_offset_from(spark, index, start, "start").join(first_offset_from(spark, index, end, "end"), PLACE, "left")
    bounds = stored(bounds, "replay-bounds")
    wanted = index.join(bounds, PLACE).where("last_offset >= start and (end is null or first_offset < end)")
    return _read(spark, wanted).join(bounds, PLACE).where("offset >= start and (end is null or offset < end)").drop("start", "end")


def replay_range(spark: SparkSession, folder: str, index_dir: str, out_dir: str, start: str, end: str) -> DataFrame:
    """Split the records of a time range again, write each row to its topic under ``out_dir``, and return them.

    ``out_dir`` belongs to this replay: its rows are in ``routed`` and its rejects in ``quarantine``.
    """
    records = records_between(spark, update_index(spark, folder, index_dir), start, end)
    split_batch(records, 0, f"{out_dir}/routed", f"{out_dir}/quarantine")
    return read_table_or_empty(spark, f"{out_dir}/routed", ROUTED_SCHEMA)


def replay_query(
    spark: SparkSession, data_dir: str, start: str = "2026-03-20 00:00:00", end: str = "2026-03-21 00:00:00"
) -> DataFrame:
    """Replay a day of the landed raw topic."""
    base = run_folder(spark, "replay")
    rows = replay_range(spark, table_path(data_dir, "cdc_feed"), f"{base}/index", base, start, end)
    return rows.select("partition", "offset", "row_pos", "topic", "msg_key", "change_id", "op")

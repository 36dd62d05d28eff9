"""Idempotent micro-batch output and merge-on-read views."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.session import list_children, path_exists, read_text_file, rename, touch

BATCH_COLUMN = "batch_id"


def batch_folder(out_dir: str, batch_id: int) -> str:
    """Where a micro-batch's rows lie once they are committed."""
    return f"{out_dir}/{BATCH_COLUMN}={batch_id}"


def batch_committed(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    """Whether ``batch_id`` was already written to ``out_dir``."""
    return path_exists(spark, batch_folder(out_dir, batch_id))


def write_batch_once(
    df: DataFrame,
    out_dir: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
) -> bool:
    """Add one micro-batch to a Parquet table unless it was committed before.

    Rows are written to a folder that readers do not see, as its name begins
    with an underscore. Renaming it to the batch's own folder commits the batch,
    so a stop at any point leaves either all rows or none, and a replay never
    repeats them. Readers get the batch's number as the column ``batch_id``.
    Returns whether data was written.
    """
    spark = df.sparkSession
    if batch_committed(spark, out_dir, batch_id):
        return False
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    attempt = f"{out_dir}/_attempt-{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    rename(spark, attempt, batch_folder(out_dir, batch_id))
    return True


def publish_kafka(df: DataFrame, bootstrap_servers: str, topic: str | None = None, **options: str) -> None:
    """Write ``topic`` (unless fixed by ``topic``), ``key`` and ``value`` columns to Kafka.

    Spark's Kafka sink is at-least-once: a retried batch may publish again,
    so readers drop repeated messages within a window
    (:func:`changeflow.streaming.dedupe.dedupe_job`) or, for facts, keep one
    message per key.
    """
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def latest_rows(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge-on-read view of an upsert log: the row of the highest batch per key."""
    values = [c for c in table.columns if c not in keys and c != BATCH_COLUMN]
    last = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in values]))
    return table.groupBy(*keys).agg(last.alias("__last")).select(
        *keys, *[F.col(f"__last.{c}").alias(c) for c in values]
    )


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table written by a job; an empty frame when nothing was committed yet.

    The schema is stated, since a job that was stopped in its first batch leaves a folder
    without a committed file.
    """
    empty = spark.createDataFrame([], schema)
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*empty.columns)
    return empty


ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Set options of the session for a while; a streaming query keeps those that it started with."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_to_completion(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Run a streaming query over everything available now, then stop.

    The same query definition runs continuously with a processing-time
    trigger in production; ``availableNow`` processes the backlog in
    micro-batches and returns, which is what replays and checks need.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if handle_batch is not None:
        writer = writer.foreachBatch(handle_batch)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


SNAPSHOTS = "_snapshots"


def _latest_snapshot(spark: SparkSession, log_dir: str) -> tuple[int, str] | None:
    marks = [n for n in list_children(spark, f"{log_dir}/{SNAPSHOTS}/_current") if n.isdigit()]
    if not marks:
        return None
    upto = max(int(n) for n in marks)
    attempt = read_text_file(spark, f"{log_dir}/{SNAPSHOTS}/_current/{upto}").strip()
    return upto, f"{log_dir}/{SNAPSHOTS}/{attempt}"


def read_upsert_log(spark: SparkSession, log_dir: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """Latest row per key of an upsert log written by :func:`write_batch_once`.

    Reads the newest compacted snapshot (if any) plus only the batches written
    after it; the batch folders before it are pruned by partition. With ``schema`` (that of
    the log, ``batch_id`` included) a log without a committed batch reads as empty.
    """
    snap = _latest_snapshot(spark, log_dir)
    log = read_table_or_empty(spark, log_dir, schema) if schema else spark.read.parquet(log_dir)
    if snap is None:
        return latest_rows(log, keys)
    upto, path = snap
    newer = log.where(F.col(BATCH_COLUMN) > F.lit(upto))
    return latest_rows(spark.read.parquet(path).unionByName(newer), keys)


def compact_upsert_log(spark: SparkSession, log_dir: str, keys: Sequence[str]) -> int | None:
    """Write the latest row per key up to the last committed batch as a snapshot.

    The snapshot keeps each row's ``batch_id``; it is written to a folder of
    its own and becomes visible only when its marker is written, so readers
    never see a half-written snapshot. Returns the batch it covers.
    """
    prefix = f"{BATCH_COLUMN}="
    done = [int(n.removeprefix(prefix)) for n in list_children(spark, log_dir) if n.startswith(prefix)]
    if not done:
        return None
    upto = max(done)
    snap = _latest_snapshot(spark, log_dir)
    log = spark.read.parquet(log_dir).where(F.col(BATCH_COLUMN) <= F.lit(upto))
    if snap is not None:
        log = spark.read.parquet(snap[1]).unionByName(log.where(F.col(BATCH_COLUMN) > F.lit(snap[0])))
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    last = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in values])).alias("__last")
    latest = log.groupBy(*keys).agg(last).select(*keys, "__last.*")
    attempt = f"upto={upto}-{uuid.uuid4().hex[:12]}"
    latest.write.parquet(f"{log_dir}/{SNAPSHOTS}/{attempt}")
    touch(spark, f"{log_dir}/{SNAPSHOTS}/_current/{upto}", attempt)
    return upto

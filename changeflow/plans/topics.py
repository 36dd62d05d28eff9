"""Audits of the landed topics: positions, copies, redeliveries, broker clocks and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.ordered import running_max_before
from changeflow.sources.topics import current_commits, distinct_records, read_from_commits, read_table

TOPIC_TABLES = ("cdc_feed", "routed_changes", "access_log")
OFFSET_BLOCK = 1_000_000


def all_topics(spark: SparkSession, data_dir: str, tables=TOPIC_TABLES) -> DataFrame:
    """The landed topic tables stacked (each keeps its own ``topic`` column)."""
    frames = [read_table(spark, data_dir, t).select("topic", "partition", "offset", "timestamp", "key", "value")
              for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing positions, time range and NULL values."""
    position = ["topic", "partition", "offset", "timestamp"]
    recs = distinct_records(all_topics(spark, data_dir).select(*position, F.col("value").isNull().alias("no_value")))
    out = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_if("no_value").alias("null_values"),
    )
    gaps = F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")
    return out.select("topic", "partition", "records", "min_offset", "max_offset", gaps.alias("gaps"),
                      "first_time", "last_time", "null_values")


def landed_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic positions landed more than once, and whether the copies differ."""
    recs = all_topics(spark, data_dir)
    content = F.struct(F.sha2("key", 256), F.sha2("value", 256), "timestamp")
    grouped = recs.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min(content).alias("lo"), F.max(content).alias("hi")
    )
    return grouped.where(F.col("copies") > 1).select(
        "topic", "partition", "offset", "copies", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("differing")
    )


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent again at a later position (equal value bytes), with the number of sends.

    Values are grouped by their SHA-256 digest, so the shuffle carries 32-byte
    keys instead of whole messages.
    """
    recs = all_topics(spark, data_dir).where(F.col("value").isNotNull())
    hashed = recs.select("topic", "partition", "offset", F.sha2(F.col("value"), 256).alias("value_hash"))
    grouped = distinct_records(hashed).groupBy("topic", "value_hash").agg(
        F.count(F.lit(1)).alias("sends"), F.min(F.struct("partition", "offset")).alias("first")
    )
    return grouped.where(F.col("sends") >= 2).select(
        "topic", "value_hash", F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"), "sends",
    )


def broker_time_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose broker time is earlier than that of an earlier record of the partition."""
    recs = distinct_records(all_topics(spark, data_dir, ("cdc_feed", "access_log"))).select(
        "topic", "partition", "offset", "timestamp"
    )
    block = F.floor(F.col("offset") / F.lit(OFFSET_BLOCK))
    flagged = running_max_before(recs, ["topic", "partition"], ["offset"], block, "timestamp", "__max_before")
    behind = F.unix_micros("__max_before") - F.unix_micros("timestamp")
    return flagged.where(F.col("timestamp") < F.col("__max_before")).select(
        "topic", "partition", "offset", F.floor(behind / F.lit(1000)).cast("bigint").alias("behind_ms")
    )


def records_after_commit(spark: SparkSession, data_dir: str, group: str = "cdc_split") -> DataFrame:
    """Raw change records from each partition's current committed position of ``group``."""
    recs = read_table(spark, data_dir, "cdc_feed")
    commits = current_commits(read_table(spark, data_dir, "consumer_commits"), group)
    # The position filter runs before copies are removed (both depend only on
    # the position), so only the records after the commit are shuffled.
    return distinct_records(read_from_commits(recs, commits)).select(
        "partition", "offset", F.col("value").cast("string").alias("value")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, topic and partition: the current commit, the end of the partition and the lag."""
    commits_raw = read_table(spark, data_dir, "consumer_commits")
    latest = F.max(F.struct("committed_at", "committed_offset"))
    commits = commits_raw.groupBy("group_id", "topic", "partition").agg(
        latest.alias("c"), F.max("committed_at").alias("last_commit_at")
    ).select("group_id", "topic", "partition", F.col("c.committed_offset").alias("committed"), "last_commit_at")
    place = ["topic", "partition"]
    recs = distinct_records(all_topics(spark, data_dir).select(*place, "offset")).withColumn(
        "block", F.floor(F.col("offset") / OFFSET_BLOCK)
    )
    blocks = recs.groupBy(*place, "block").agg(F.count("*").alias("records"), F.max("offset").alias("last"))
    ends = blocks.groupBy(*place).agg((F.max("last") + 1).alias("end_offset"))
    # Whole blocks after the commit are summed; records are only read in the commit's own block.
    commit_block = F.floor(F.col("committed") / OFFSET_BLOCK)
    marks = commits.select("group_id", *place, "committed", commit_block.alias("block"))
    after = marks.withColumnRenamed("block", "from_block").join(blocks, place).where("block > from_block")
    inside = marks.join(recs, [*place, "block"]).where("offset >= committed")
    counts = after.select("group_id", *place, "records").unionByName(
        inside.select("group_id", *place, F.lit(1).cast("bigint").alias("records"))
    )
    pending = counts.groupBy("group_id", *place).agg(F.sum("records").alias("pending"))
    out = commits.join(ends, ["topic", "partition"], "left").join(
        pending, ["group_id", "topic", "partition"], "left"
    )
    lag = F.greatest(F.col("end_offset") - F.col("committed"), F.lit(0))
    return out.select(
        "group_id", "topic", "partition", "committed", "end_offset", lag.alias("lag"),
        F.coalesce(F.col("pending"), F.lit(0)).alias("pending"), "last_commit_at",
    )


def dedupe_redelivered_changes(spark: SparkSession, data_dir: str, window_minutes: int = 10) -> DataFrame:
    """Routed changes passed on once, dropping redelivered copies within ``window_minutes``.

    A record is dropped when an earlier record of the same topic (by broker
    time, partition, offset) has the same value bytes and a broker time at
    most the window earlier. Equal values are found through their SHA-256
    digest; the closest earlier copy is found per (topic, digest) in hourly
    blocks, so a message repeated very often is still spread over tasks.
    The streaming counterpart is
    :func:`changeflow.streaming.dedupe.dedupe_job`.
    """
    from changeflow.operators.ordered import neighbour

    recs = read_table(spark, data_dir, "routed_changes").select(
        "topic", "partition", "offset", "timestamp", "value", F.sha2(F.col("value"), 256).alias("digest")
    )
    block = F.floor(F.unix_micros("timestamp") / F.lit(3600 * 1_000_000))
    with_prev = neighbour(recs, ["topic", "digest"], ["timestamp", "partition", "offset"], block, [], "prev")
    gap = F.unix_micros("timestamp") - F.unix_micros(F.col("prev.timestamp"))
    dropped = F.col("prev").isNotNull() & F.col("value").isNotNull() & (gap <= F.lit(window_minutes * 60 * 1_000_000))
    return with_prev.where(~dropped).select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))


# Reference SQL (DuckDB, over the landed tables registered under their names):
# per topic partition, distinct positions, offset range, gaps, time range and NULL values.
PARTITION_OFFSET_SUMMARY_SQL = """
WITH t AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM (
    SELECT topic, "partition", "offset", "timestamp", value FROM cdc_feed
    UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM routed_changes
    UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM access_log
  )
)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM t GROUP BY topic, "partition"
"""

# Reference SQL: topic positions that occur in more than one landed row.
LANDED_DUPLICATE_RECORDS_SQL = """
WITH t AS (
  SELECT topic, "partition", "offset", "timestamp", key, value FROM cdc_feed
  UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value FROM routed_changes
  UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value FROM access_log
)
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT {'k': key, 'v': value, 't': "timestamp"}) > 1 AS differing
FROM t GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

# Reference SQL: raw records from the current commit of group cdc_split onwards.
RECORDS_AFTER_COMMIT_SQL = """
WITH c AS (
  SELECT topic, "partition", arg_max(committed_offset, {'at': committed_at, 'o': committed_offset}) AS committed
  FROM consumer_commits WHERE group_id = 'cdc_split' GROUP BY topic, "partition"
), r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM cdc_feed
)
SELECT r."partition", r."offset", decode(r.value) AS value
FROM r LEFT JOIN c ON r.topic = c.topic AND r."partition" = c."partition"
WHERE c.committed IS NULL OR r."offset" >= c.committed
"""

# Reference SQL: records whose broker time is below the largest broker time of lower offsets.
BROKER_TIME_REGRESSIONS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
  FROM (SELECT topic, "partition", "offset", "timestamp" FROM cdc_feed
        UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM access_log)
), w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM t
)
SELECT topic, "partition", "offset", CAST(floor((epoch_us(m) - epoch_us("timestamp")) / 1000) AS BIGINT) AS behind_ms
FROM w WHERE "timestamp" < m
"""

# Reference SQL: consumer position, end of partition, lag and pending records per group.
CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, {'at': committed_at, 'o': committed_offset}) AS committed,
         max(committed_at) AS last_commit_at
  FROM consumer_commits GROUP BY group_id, topic, "partition"
), r AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (
    SELECT topic, "partition", "offset" FROM cdc_feed
    UNION ALL SELECT topic, "partition", "offset" FROM routed_changes
    UNION ALL SELECT topic, "partition", "offset" FROM access_log)
), e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY topic, "partition")
SELECT c.group_id, c.topic, c."partition", c.committed, e.end_offset,
       greatest(e.end_offset - c.committed, 0) AS lag,
       (SELECT count(*) FROM r WHERE r.topic = c.topic AND r."partition" = c."partition" AND r."offset" >= c.committed)
         AS pending,
       c.last_commit_at
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition"
"""

# Reference SQL: messages sent at two or more positions of one topic (equal value bytes).
REDELIVERED_MESSAGES_SQL = """
WITH t AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
  FROM (SELECT topic, "partition", "offset", value FROM cdc_feed
        UNION ALL SELECT topic, "partition", "offset", value FROM routed_changes
        UNION ALL SELECT topic, "partition", "offset", value FROM access_log)
  WHERE value IS NOT NULL
)
SELECT topic, sha256(value) AS value_hash, min({'p': "partition", 'o': "offset"}).p AS first_partition,
       min({'p': "partition", 'o': "offset"}).o AS first_offset, count(*) AS sends
FROM t GROUP BY topic, value HAVING count(*) >= 2
"""

# Reference SQL: routed records kept after dropping copies seen within ten minutes before them.
DEDUPE_REDELIVERED_SQL = """
WITH t AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         lag("timestamp") OVER (PARTITION BY topic, value ORDER BY "timestamp", "partition", "offset") AS prev
  FROM routed_changes
)
SELECT topic, "partition", "offset", decode(value) AS value FROM t
WHERE value IS NULL OR prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 600000000
"""

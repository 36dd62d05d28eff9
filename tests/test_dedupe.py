"""Redelivered messages are passed on once; late records that are no copies are kept."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import functions as F

from changeflow.plans import topics
from changeflow.sources.topics import read_table, stream_landed_topic
from changeflow.streaming.dedupe import dedupe_job
from tests.conftest import T0, topic_frame


def test_late_records_stay_and_copies_go(spark, scratch):
    folder, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "ck"))

    def record(offset, minute, value, topic="t"):
        return (topic, 0, offset, T0 + timedelta(minutes=minute), None, value)

    files = [
        [record(9, 600, b"new"), record(10, 605, b"new"), record(11, 614, b"new"), record(12, 600, None), record(13, 600, None)],
        [record(1, 5, b"late"), record(2, 595, b"new"), record(3, 30, b"new"), record(4, 600, b"new", "other")],
        [record(14, 624, b"new"), record(15, 635, b"new"), record(5, 15, b"late")],
    ]
    for rows in files:
        topic_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        dedupe_job(stream_landed_topic(spark, folder, "*.parquet"), out, checkpoint)
    passed = spark.read.parquet(out).select("offset").collect()
    found = sorted(r["offset"] for r in passed)
    assert found in ([1, 3, 4, x, 12, 13, 15] if x < 12 else [] for x in (9, 10, 11))


def test_as_many_messages_pass_as_in_batch(spark, sf001, scratch):
    folder, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    df = read_table(spark, sf001, "routed_changes")
    middle = df.agg(F.timestamp_seconds(F.avg(F.unix_seconds("timestamp")))).first()[0]
    for half in (F.col("timestamp") >= F.lit(middle), F.col("timestamp") < F.lit(middle)):
        df.where(half).coalesce(1).write.mode("append").parquet(folder)
        dedupe_job(stream_landed_topic(spark, folder, "*.parquet"), out, checkpoint)
    batch = topics.dedupe_redelivered_changes(spark, sf001)

    def counts(table):
        return {tuple(r) for r in table.groupBy("topic", F.col("value").cast("string")).count().collect()}

    assert counts(spark.read.parquet(out)) == counts(batch)

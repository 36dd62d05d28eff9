"""Streaming jobs: equal to batch, and a restart neither loses nor repeats output."""

from __future__ import annotations

import os

import pytest
from changeflow.streaming.sinks import latest_rows
from changeflow.sources.topics import read_table
from tests.conftest import topic_frame


def _split_into_files(spark, src_dir, table, dest, parts=3):
    """Copy a landed topic into several files so a stream sees several arrivals."""
    df = read_table(spark, src_dir, table)
    os.makedirs(dest, exist_ok=True)
    for i in range(parts):
        df.where(f"offset % {parts} = {i}").coalesce(1).write.parquet(os.path.join(dest, f"part{i}"))
    return [os.path.join(dest, f"part{i}") for i in range(parts)]


def test_latest_rows_takes_highest_batch(spark):
    df = spark.createDataFrame([("a", 1, 0), ("a", 2, 1), ("b", 5, 0)], "k string, v int, batch_id bigint")
    assert sorted(map(tuple, latest_rows(df, ["k"]).collect())) == [("a", 2), ("b", 5)]


def _same_rows(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.select(*a.columns).collect()))


def test_compacted_upsert_log_reads_the_same(spark, scratch):
    from changeflow.streaming.sinks import compact_upsert_log, read_upsert_log, write_batch_once

    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("b", 3), ("c", 1)]]
    for i, rows in enumerate(batches):
        write_batch_once(spark.createDataFrame(rows, "k string, v int"), scratch, i)
        if i == 1:
            assert compact_upsert_log(spark, scratch, ["k"]) == 1
    got = read_upsert_log(spark, scratch, ["k"])
    assert sorted(map(tuple, got.select("k", "v").collect())) == [("a", 2), ("b", 3), ("c", 1)]


def test_a_stop_before_the_commit_leaves_nothing_behind(spark, scratch, monkeypatch):
    from changeflow.streaming import sinks

    rows = spark.createDataFrame([(1,), (2,)], "v int")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(sinks, "rename", stop)
        with pytest.raises(RuntimeError):
            sinks.write_batch_once(rows, scratch, 0)
    assert sinks.write_batch_once(rows, scratch, 0)
    assert not sinks.write_batch_once(rows, scratch, 0)
    assert spark.read.parquet(scratch).count() == 2


def _envelope(ums_id, status, names=("_ums_id_", "_ums_ts_", "_ums_op_", "_ums_uid_", "id", "status")):
    return {
        "header": {"schemaName": "lending", "tableName": "mt_loan"},
        "schema": {"ddl": False, "fields": [{"name": n, "type": "string", "updated": False} for n in names]},
        "payload": [{"tuple": [str(ums_id), "2026-03-01 00:00:00.000", "i", "x", "7", status]}],
        "beforeUpdated": [None],
    }


def _land(spark, folder, rows):
    topic_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _facts(df):
    return {r["ums_id"]: tuple(r) for r in df.collect()}

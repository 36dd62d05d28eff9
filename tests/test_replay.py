"""Replays of a time range, and reports from summaries of the log."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.plans import cdc
from changeflow.sources.topics import read_table
from changeflow.streaming import replay

DAY = ("2026-03-20 00:00:00", "2026-03-21 00:00:00")


def _moment(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp()


def _between(records, start, end):
    """Positions between the first records at or after two times, by looking at all records."""
    found = set()
    for partition in {r["partition"] for r in records}:
        rows = [(r["offset"], r["timestamp"].astimezone(timezone.utc).timestamp()) for r in records if r["partition"] == partition]
        first, stop = (min((o for o, t in rows if t >= _moment(bound)), default=None) for bound in (start, end))
        if first is not None:
            found |= {(partition, o) for o, _ in rows if o >= first and (stop is None or o < stop)}
    return found


def test_replayed_rows_equal_those_of_the_split_job(spark, sf001):
    records = read_table(spark, sf001, "cdc_feed").select("partition", "offset", "timestamp").collect()
    columns = ["partition", "offset", "row_pos", "topic", "msg_key", "change_id", "op"]
    every = {tuple(r) for r in cdc.split_rows(spark, sf001).select(*columns).collect()}
    for start, end in (DAY, ("2026-01-01 00:00:00", "2027-01-01 00:00:00"), ("2027-01-01 00:00:00", "2027-01-02 00:00:00")):
        got = [tuple(r) for r in replay.replay_query(spark, sf001, start, end).collect()]
        wanted = _between(records, start, end)
        assert len(got) == len(set(got)) and set(got) == {r for r in every if r[:2] in wanted}


def test_only_files_with_wanted_records_are_opened(spark, sf001, scratch):
    folder, index_dir = os.path.join(scratch, "in"), os.path.join(scratch, "index")
    df = read_table(spark, sf001, "cdc_feed").withColumn("part", F.ntile(8).over(Window.orderBy("timestamp")))
    for part in range(1, 9):
        df.where(f"part = {part}").drop("part").coalesce(1).write.mode("append").parquet(folder)
        if part == 4:
            assert replay.update_index(spark, folder, index_dir).select("file").distinct().count() == 4
    index = replay.update_index(spark, folder, index_dir)
    assert index.select("file").distinct().count() == 8
    records = replay.records_between(spark, index, *DAY)
    assert 0 < len(records.inputFiles()) < 8
    everything = df.select("partition", "offset", "timestamp").collect()
    assert {(r["partition"], r["offset"]) for r in records.collect()} == _between(everything, *DAY)


def _check_report(report, rows):
    for r in report:
        inside = [x for x in rows if r["range_start"] <= x["log_time"] < r["range_end"]]
        assert r["requests"] == len(inside)
        clients = len({x["client_ip"] for x in inside if x["client_ip"] is not None})
        assert abs(r["clients"] - clients) <= max(0.05 * clients, 2 if clients < 40 else 0)
        times = sorted(x["request_time"] for x in inside if x["request_time"] is not None)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            if not times:
                assert r[name] is None
                continue
            exact = -(-len(times) * q // 1)
            ranks = [i + 1 for i, t in enumerate(times) if t == r[name]]
            assert ranks and min(abs(rank - exact) for rank in ranks) <= max(0.01 * len(times), 1)

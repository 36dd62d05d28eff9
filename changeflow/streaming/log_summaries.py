"""Summaries of the access log per minute, from which reports on any time range are made.

A minute holds the number of its requests and two mergeable sketches: of its clients and
of its request times. Reports merge the minutes of their range and never read the log.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.timefmt import utc_date, utc_floor
from changeflow.operators import access_log as al
from changeflow.session import run_folder
from changeflow.sources.topics import stream_table
from changeflow.streaming.sinks import read_table_or_empty, run_to_completion, write_batch_once

#: Size of a client sketch (2 to this power counters): a standard error of 0.8 %.
CLIENT_BITS = 14
#: Size of a request-time sketch: ranks are off by less than 0.4 %.
TIME_ITEMS = 1000

SUMMARY_SCHEMA = "minute timestamp, requests bigint, clients binary, times binary"


def summary_job(records: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Add a summary per minute of log time for every micro-batch of log records.

    A minute whose lines arrive in several batches has a summary from each; reports merge
    them, so lines that are shipped late count in their minute.
    """

    def summarize(batch: DataFrame, batch_id: int) -> None:
        rows = al.parsed_lines(batch).where("parsed")
        write_batch_once(rows.groupBy(utc_floor(F.col("log_time"), 60).alias("minute")).agg(
            F.count("*").alias("requests"), F.hll_sketch_agg("client_ip", CLIENT_BITS).alias("clients"),
            F.kll_sketch_agg_double("request_time", TIME_ITEMS).alias("times"),
        ), out_dir, batch_id)

    return run_to_completion(records, checkpoint, summarize)


def weeks_ending_each_day(summaries: DataFrame) -> DataFrame:
    """A range for each UTC day from the first to the last with requests: the seven days ending with it."""
    days = summaries.agg(F.min(utc_date(F.col("minute"))).alias("first"), F.max(utc_date(F.col("minute"))).alias("last"))
    day = days.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    end = F.timestamp_seconds((F.unix_date("day") + 1) * 86_400)
    return day.select((end - F.expr("interval 7 days")).alias("range_start"), end.alias("range_end"))


def range_report(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Requests, distinct clients and request-time quantiles of each range, from the minutes in it.

    ``ranges`` has ``range_start`` (included) and ``range_end`` (not), in whole minutes. Repeated ranges
    count once. The number of clients is within a few percent, a quantile is a request
    time whose rank is within half a percent of the range's requests.
    """
    bounds = ["range_start", "range_end"]
    wanted = ranges.select(*bounds).distinct()
    last_minute = F.greatest("range_start", F.col("range_end") - F.expr("interval 1 minute"))
    by_day = wanted.select(*bounds, F.explode(F.sequence(utc_date(F.col("range_start")), utc_date(last_minute))).alias("day"))
    minutes = summaries.withColumn("day", utc_date(F.col("minute")))
    inside = (F.col("minute") >= F.col("range_start")) & (F.col("minute") < F.col("range_end"))
    merged = minutes.join(by_day, "day").where(inside).groupBy(*bounds).agg(
        F.sum("requests").alias("requests"), F.hll_union_agg("clients").alias("clients"), F.kll_merge_agg_double("times", TIME_ITEMS).alias("times")
    )
    has_times = F.kll_sketch_get_n_double("times") > 0
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return wanted.join(merged, bounds, "left").select(
        *bounds, F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce(F.hll_sketch_estimate("clients"), F.lit(0)).alias("clients"),
        *[F.when(has_times, F.kll_sketch_get_quantile_double("times", F.lit(q))).alias(name) for name, q in quantiles.items()],
    )


def range_report_query(
    spark: SparkSession, data_dir: str, ranges: Sequence[tuple[datetime, datetime]] | None = None
) -> DataFrame:
    """Summarize the landed log topic and report on ``ranges``, by default the week up to each day."""
    base = run_folder(spark, "log-summaries")
    summary_job(stream_table(spark, data_dir, "access_log"), f"{base}/minutes", f"{base}/checkpoint")
    summaries = read_table_or_empty(spark, f"{base}/minutes", SUMMARY_SCHEMA)
    if ranges is None:
        return range_report(summaries, weeks_ending_each_day(summaries))
    return range_report(summaries, spark.createDataFrame(list(ranges), "range_start timestamp, range_end timestamp"))

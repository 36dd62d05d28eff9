"""Bills marked paid, matched with the successful payment attempts around that time.

Either side may be missing, and either may arrive late. A payment or collection without a
match is published once a day of source time has passed; if its match arrives after all,
the published row is withdrawn and replaced. What a batch changes lies within a day of its
own rows, so only that stretch of time is joined again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.money import decimal_text
from changeflow.functions.timefmt import parse_utc
from changeflow.operators import typed_tables
from changeflow.session import run_folder, stored
from changeflow.sources.config import declared_columns_map
from changeflow.sources.topics import stream_table
from changeflow.streaming.changelog import version_changes
from changeflow.streaming.sinks import ROCKSDB_STATE, read_table_or_empty, run_to_completion, session_settings, write_batch_once

BILLS, ATTEMPTS = "mt_loan_billing", "mt_loan_billing_detail"
AMOUNTS = ("actual_principal", "actual_interest", "actual_penalty", "actual_late_fee")
MONEY = "decimal(28,2)"

#: Time within which a payment and a collection of the same bill belong together.
REACH = timedelta(days=1)

ROW_SCHEMA = f"kind string, ums_id bigint, bill_id string, at timestamp, amount {MONEY}, sign int, batch_id int"
CLOCK_SCHEMA = "clock timestamp, batch_id int"
RESULT = ["bill_id", "paid_ums_id", "paid_at", "repaid", "collected_ums_id", "collected_at", "collected"]
ENTRY_SCHEMA = (
    f"bill_id string, paid_ums_id bigint, paid_at timestamp, repaid {MONEY}, collected_ums_id bigint, "
    f"collected_at timestamp, collected {MONEY}, sign int"
)


def _events(records: DataFrame, declared: Mapping[str, Sequence[str]]) -> DataFrame:
    """Changes that mark a bill paid or an attempt successful, as texts."""
    sides = []
    for table, status, bill_id, amounts in (
        (BILLS, "PAID", typed_tables.member("id"), ("repaid_amount",)),
        (ATTEMPTS, "SUCCESS", typed_tables.cell_text("billing_id"), AMOUNTS),
    ):
        parsed = typed_tables.parse_routed(records.where(F.col("topic").endswith(f"_{table}")))
        now, before = typed_tables.cell_text("status"), typed_tables.cell_text("status", "beforeValue")
        amount = sum((F.coalesce(decimal_text(typed_tables.cell_text(a), 2, 28), F.lit(0)) for a in amounts), F.lit(0)).cast(MONEY)
        changed = parsed.where(typed_tables.passes_check(declared.get(table, [])) & (now == status) & ~before.eqNullSafe(status))
        sides.append(changed.select(
            F.lit(table).alias("kind"), typed_tables.cell_text("_ums_id_").try_cast("bigint").cast("string").alias("ums_id"),
            "topic", "partition", "offset", bill_id.alias("bill_id"),
            F.unix_micros(parse_utc(typed_tables.cell_text("_ums_ts_"))).cast("string").alias("at"), amount.cast("string").alias("amount"),
        ).where("ums_id is not null and at is not null"))
    return sides[0].unionByName(sides[1])


def match_bills(rows: DataFrame, clock: datetime | None = None, reach: timedelta = REACH) -> DataFrame:
    """Pairs of payments and collections of one bill within ``reach``, and the rows without any.

    ``rows`` has ``kind``, ``ums_id``, ``bill_id``, ``at`` and ``amount``. With ``clock`` a row without a match
    is left out until ``reach`` has passed since it.
    """
    paid = rows.where(F.col("kind") == BILLS).select(
        F.col("bill_id").alias("paid_bill"), F.col("ums_id").alias("paid_ums_id"), F.col("at").alias("paid_at"), F.col("amount").alias("repaid")
    )
    collected = rows.where(F.col("kind") == ATTEMPTS).select(
        F.col("bill_id").alias("collected_bill"), F.col("ums_id").alias("collected_ums_id"), F.col("at").alias("collected_at"),
        F.col("amount").alias("collected"),
    )
    apart = F.abs(F.unix_micros("paid_at") - F.unix_micros("collected_at"))
    near = (F.col("paid_bill") == F.col("collected_bill")) & (apart <= reach // timedelta(microseconds=1))
    found = paid.join(collected, near, "full").withColumn("bill_id", F.coalesce("paid_bill", "collected_bill")).select(*RESULT)
    if clock is None:
        return found
    alone = F.col("paid_at").isNull() | F.col("collected_at").isNull()
    return found.where(~alone | (F.coalesce("paid_at", "collected_at") + F.lit(reach) <= F.lit(clock)))


def _current(rows: DataFrame) -> DataFrame:
    columns = ["kind", "ums_id", "bill_id", "at", "amount"]
    return rows.groupBy(*columns).agg(F.sum("sign").alias("n")).where("n > 0").drop("n")


def match_job(
    records: DataFrame, declared: Mapping[str, Sequence[str]], out_dir: str, checkpoint: str, reach: timedelta = REACH
) -> StreamingQuery:
    """Publish matches of paid bills and collections as a changelog at ``out_dir``: rows with ``sign`` 1 or -1."""
    position = ["topic", "partition", "offset"]
    changes = version_changes(_events(records, declared), ["kind", "ums_id"], position, position, ["bill_id", "at", "amount"])
    rows_dir, clock_dir = f"{out_dir}/_rows", f"{out_dir}/_clock"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_once(batch.select(
            "kind", F.col("ums_id").cast("bigint").alias("ums_id"), "bill_id", F.timestamp_micros(F.col("at").cast("bigint")).alias("at"),
            F.col("amount").cast(MONEY).alias("amount"), F.when(F.col("is_add"), 1).otherwise(-1).alias("sign"),
        ), rows_dir, batch_id, sort_within=["at"])
        rows = read_table_or_empty(spark, rows_dir, ROW_SCHEMA).where(F.col("batch_id") <= batch_id)
        first, last = rows.where(F.col("batch_id") == batch_id).agg(F.min("at"), F.max("at")).first()
        if first is None:
            return
        was = read_table_or_empty(spark, clock_dir, CLOCK_SCHEMA).where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0]
        clock = max(last, was or last)
        low, high = min(first, (was or first) - reach), max(last, clock - reach)
        near = rows.where(F.col("at").between(low - 2 * reach, high + 2 * reach))
        before = match_bills(_current(near.where(F.col("batch_id") < batch_id)), was or first, reach)
        after = match_bills(_current(near), clock, reach)
        inside = [F.coalesce(F.col(c).between(low - reach, high + reach), F.lit(True)) for c in ("paid_at", "collected_at")]
        both = after.withColumn("sign", F.lit(1)).unionByName(before.withColumn("sign", F.lit(-1))).where(inside[0] & inside[1])
        entries = both.groupBy(*RESULT).agg(F.sum("sign").cast("int").alias("sign")).where("sign <> 0")
        write_batch_once(entries, out_dir, batch_id)
        write_batch_once(spark.createDataFrame([(clock,)], "clock timestamp"), clock_dir, batch_id)

    with session_settings(records.sparkSession, ROCKSDB_STATE):
        return run_to_completion(changes, checkpoint, publish)


def published_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the changelog adds up to: matches, and rows without one whose time has passed."""
    entries = read_table_or_empty(spark, out_dir, ENTRY_SCHEMA)
    return entries.groupBy(*RESULT).agg(F.sum("sign").alias("n")).where("n > 0").drop("n")


def final_matches(spark: SparkSession, out_dir: str, reach: timedelta = REACH) -> DataFrame:
    """The published rows, and those that still wait for a match, as if no more will come."""
    clock = read_table_or_empty(spark, f"{out_dir}/_clock", CLOCK_SCHEMA).agg(F.max("clock")).first()[0]
    published = published_matches(spark, out_dir)
    if clock is None:
        return published
    recent = read_table_or_empty(spark, f"{out_dir}/_rows", ROW_SCHEMA).where(F.col("at") > F.lit(clock - 2 * reach))
    alone = F.col("paid_at").isNull() | F.col("collected_at").isNull()
    waiting = match_bills(_current(recent), None, reach).where(alone & (F.coalesce("paid_at", "collected_at") + F.lit(reach) > F.lit(clock)))
    return published.unionByName(waiting)


def matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the landed routed topics and return the final matches."""
    base = run_folder(spark, "bill-matches")
    declared = declared_columns_map(spark, data_dir)
    match_job(stream_table(spark, data_dir, "routed_changes"), declared, f"{base}/matches", f"{base}/checkpoint")
    return stored(final_matches(spark, f"{base}/matches"), "final-matches")

"""Money collected per loan product, kept up to date while loans and payment attempts change.

The join of attempts with their loans is maintained by changes: a new or corrected attempt
is added to what its loan has collected, and a loan that moves to another product takes
its whole sum along. The base tables are never read again; only one small row per loan is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.money import decimal_text
from changeflow.operators import cdc
from changeflow.session import run_folder, stored
from changeflow.sources.topics import stream_table
from changeflow.streaming.changelog import COMPACT_EVERY, version_changes
from changeflow.streaming.sinks import (
    ROCKSDB_STATE,
    batch_committed,
    compact_upsert_log,
    read_upsert_log,
    run_to_completion,
    session_settings,
    write_batch_once,
)

LOANS, ATTEMPTS = "mt_loan", "mt_loan_billing_detail"
AMOUNTS = ("actual_principal", "actual_interest", "actual_penalty", "actual_late_fee")
MONEY = "decimal(28,2)"
ORDER = ["ums_id", "partition", "offset", "row_pos"]

LOAN_SCHEMA = f"loan_id string, product_type string, attempts bigint, collected {MONEY}, batch_id bigint"
PRODUCT_SCHEMA = f"product_type string, attempts bigint, loans bigint, collected {MONEY}, batch_id bigint"


def _versions(records: DataFrame) -> DataFrame:
    """What counts of each loan and attempt: product or, for successful attempts, loan and collected money."""
    rows = cdc.row_changes(cdc.normalize(records)).where(F.col("table_name").isin(LOANS, ATTEMPTS))
    is_loan = F.col("table_name") == LOANS
    deleted = F.col("op").eqNullSafe("d")
    counts = ~is_loan & ~deleted & (cdc.cell("status") == "SUCCESS")
    amount = sum((F.coalesce(decimal_text(cdc.cell(c), 2, 28), F.lit(0)) for c in AMOUNTS), F.lit(0)).cast(MONEY)
    return rows.select(
        "table_name", F.when(~is_loan, F.col("db_name")).alias("db_name"), "change_id",
        cdc.cell("_ums_id_").try_cast("bigint").alias("ums_id"), "partition", "offset", "row_pos",
        F.when(is_loan & ~deleted, cdc.cell("product_type")).alias("product_type"),
        F.when(counts, cdc.cell("loan_id")).alias("loan_id"), F.when(counts, amount.cast("string")).alias("collected"),
    ).where("ums_id is not null and change_id is not null")


def _or_zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def collections_job(records: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep attempts, loans and collected money per product at ``out_dir``, from the raw change stream.

    Each micro-batch publishes the new figures of the products it touched. Of each loan and
    attempt the change with the highest id counts, in whatever order they arrive.
    """
    changes = version_changes(
        _versions(records), ["table_name", "db_name", "change_id"], ORDER, ORDER, ["product_type", "loan_id", "collected"]
    )
    loans_dir = f"{out_dir}/_loans"

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, loans_dir, batch_id):
            return
        batch = stored(batch, "collection-changes")
        sign = F.when(F.col("is_add"), 1).otherwise(-1)
        paid = batch.where(f"table_name = '{ATTEMPTS}' and collected is not null").groupBy("loan_id").agg(
            F.sum(sign).alias("more_attempts"), F.sum(sign * F.col("collected").cast(MONEY)).alias("more_collected")
        )
        moved = batch.where(f"table_name = '{LOANS}' and is_add").groupBy(F.col("change_id").alias("loan_id")).agg(
            F.max_by(F.struct("product_type"), F.struct(*ORDER)).alias("move")
        )
        before = read_upsert_log(spark, loans_dir, ["loan_id"], LOAN_SCHEMA).withColumnRenamed("product_type", "old_product")
        sides = before.drop("batch_id").unionByName(paid, allowMissingColumns=True).unionByName(moved, allowMissingColumns=True)
        names = [c for c in sides.columns if c != "loan_id"]
        merged = sides.groupBy("loan_id").agg(*[F.max(c).alias(c) for c in names]).where("more_attempts is not null or move is not null")
        loans = stored(merged.select(
            "loan_id", "old_product", _or_zero("attempts").alias("old_attempts"), _or_zero("collected").alias("old_collected"),
            F.when(F.col("move").isNotNull(), F.col("move.product_type")).otherwise(F.col("old_product")).alias("product_type"),
            (_or_zero("attempts") + _or_zero("more_attempts")).cast("bigint").alias("attempts"),
            (_or_zero("collected") + _or_zero("more_collected")).cast(MONEY).alias("collected"),
        ), "collecting-loans")

        def share(product: str, attempts: str, collected: str, sign: int) -> DataFrame:
            has_loan = (F.col("loan_id").isNotNull() & (F.col(attempts) > 0)).cast("int")
            figures = {"attempts": F.col(attempts), "loans": has_loan, "collected": F.col(collected)}
            return loans.select(F.col(product).alias("product_type"), *[(c * sign).alias(f"more_{n}") for n, c in figures.items()])

        names = ["attempts", "loans", "collected"]
        moves = share("old_product", "old_attempts", "old_collected", -1).unionByName(share("product_type", "attempts", "collected", 1))
        sums = moves.groupBy("product_type").agg(*[F.sum(f"more_{n}").alias(f"more_{n}") for n in names])
        last = read_upsert_log(spark, out_dir, ["product_type"], PRODUCT_SCHEMA).withColumnRenamed("product_type", "known")
        totals = sums.join(last, F.col("product_type").eqNullSafe(F.col("known")), "left")
        types = {"collected": MONEY}
        write_batch_once(totals.select(
            "product_type", *[(_or_zero(n) + F.col(f"more_{n}")).cast(types.get(n, "bigint")).alias(n) for n in names]
        ), out_dir, batch_id)
        write_batch_once(loans.select("loan_id", "product_type", "attempts", "collected"), loans_dir, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact_upsert_log(spark, out_dir, ["product_type"])
            compact_upsert_log(spark, loans_dir, ["loan_id"])

    with session_settings(records.sparkSession, ROCKSDB_STATE):
        return run_to_completion(changes, checkpoint, update)


def collected_per_product(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last published figures of each product with successful attempts."""
    totals = read_upsert_log(spark, out_dir, ["product_type"], PRODUCT_SCHEMA)
    return totals.where("attempts > 0").select("product_type", "attempts", "loans", "collected")


def collections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the landed raw topic and return the figures per product."""
    base = run_folder(spark, "collections")
    collections_job(stream_table(spark, data_dir, "cdc_feed"), f"{base}/products", f"{base}/checkpoint")
    return collected_per_product(spark, f"{base}/products")

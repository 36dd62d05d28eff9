"""Exports of source tables against the change feed: seeding the current table, and finding lost changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.money import PLAIN_DECIMAL, decimal_text
from changeflow.operators import cdc
from changeflow.operators.state_table import live_rows, merge_changes, read_state
from changeflow.plans.cdc import changes_with_cells
from changeflow.session import run_folder
from changeflow.sources.topics import read_table

LOAN = ["db_name", "change_id"]
VALUES = ["status", "amount", "borrower", "product_type", "version", "update_time"]
ORDER = ["ums_id", "from_export", "partition", "offset", "row_pos"]


def _exported(export: DataFrame) -> DataFrame:
    """Each exported loan once, keyed like its changes."""
    return export.withColumn("change_id", F.col("id").cast("string")).dropDuplicates(LOAN)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan changes with an integer change id, their values and the names of the columns they carry."""
    return changes_with_cells(spark, data_dir, "mt_loan").select(
        *LOAN, cdc.cell("_ums_id_").try_cast("bigint").alias("ums_id"), "partition", "offset", "row_pos", "op",
        *[cdc.cell(v).alias(v) for v in VALUES], F.transform("cells", lambda c: c["column_name"]).alias("carried"),
    ).where("ums_id is not null and change_id is not null")


def loan_table_bootstrap(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Seed the current loan table with an export, update it from the feed, and return its live loans.

    An exported row counts as a change at the log position it was read at: it replaces all
    changes up to there, and later ones replace it. A table that exists at ``table_dir``
    only gets the changes it lacks, so the export is needed once. Without ``table_dir`` a new
    table under the checkpoint folder is used.
    """
    target = table_dir or run_folder(spark, "loan-table")
    if read_state(spark, target) is None:
        seeds = _exported(read_table(spark, data_dir, "loan_export")).select(
            *LOAN, F.col("log_pos").alias("ums_id"), F.lit(1).alias("from_export"), F.lit(0).alias("partition"),
            F.lit(0).cast("bigint").alias("offset"), F.lit(0).alias("row_pos"), F.lit("r").alias("op"), *VALUES,
        )
        merge_changes(spark, target, seeds, LOAN, ORDER, VALUES)
    changes = _changes(spark, data_dir).drop("carried").withColumn("from_export", F.lit(0))
    state = merge_changes(spark, target, changes, LOAN, ORDER, VALUES)
    return live_rows(state, LOAN, [*VALUES, "from_export"]).select(
        "db_name", F.col("change_id").alias("loan_id"), "status", decimal_text(F.col("amount"), 2, 28).alias("amount"), "borrower",
        "product_type", "version", "update_time", "last_ums_id", (F.col("from_export") == 1).alias("from_export"),
    )


def _same(a: Column, b: Column) -> Column:
    """Whether two texts are equal; plain decimals are if their values are."""
    numbers = a.rlike(PLAIN_DECIMAL) & b.rlike(PLAIN_DECIMAL) & (a.try_cast("decimal(38,10)") == b.try_cast("decimal(38,10)"))
    return a.eqNullSafe(b) | F.coalesce(numbers, F.lit(False))


def loan_export_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose captured changes do not lead to what an export of the source table holds.

    ``differs`` lists columns with other values than the loan's last change up to the position
    it was exported at. ``deleted`` loans were exported although that change deletes them.
    ``not_exported`` loans are missing although they existed during the whole export. Exported
    loans without an earlier change rest since before the feed and are not judged.
    """
    exported = _exported(read_table(spark, data_dir, "loan_export")).select(*LOAN, F.struct("log_pos", *VALUES).alias("exported"))
    first, last = exported.agg(F.min("exported.log_pos"), F.max("exported.log_pos")).first()
    key = F.struct(*LOAN)
    rows = _changes(spark, data_dir).withColumn("loan", key).join(exported.select(key.alias("loan"), "exported"), "loan", "left")
    until = F.coalesce("exported.log_pos", F.lit(first).cast("bigint"))
    version = F.struct("ums_id", "partition", "offset", "row_pos", "op", *VALUES, "carried")
    loans = rows.groupBy("loan").agg(
        F.max(F.when(F.col("ums_id") <= until, version)).alias("version"), F.max("exported").alias("exported"),
        F.max(F.coalesce((F.col("op") == "d") & (F.col("ums_id") <= F.lit(last).cast("bigint")), F.lit(False))).alias("was_deleted"),
    ).where("version is not null")
    differing = F.array_compact(F.array(*[
        F.when(F.array_contains("version.carried", v) & ~_same(F.col(f"version.{v}"), F.col(f"exported.{v}")), v) for v in sorted(VALUES)
    ]))
    is_exported, deleted = F.col("exported").isNotNull(), F.col("version.op").eqNullSafe("d")
    finding = (
        F.when(is_exported & deleted, "deleted").when(is_exported & (F.size("differing") > 0), "differs")
        .when(~is_exported & ~deleted & ~F.col("was_deleted"), "not_exported")
    )
    return loans.withColumn("differing", F.when(is_exported & ~deleted, differing).otherwise(F.array().cast("array<string>"))).select(
        "loan.db_name", F.col("loan.change_id").alias("loan_id"), finding.alias("finding"), "differing"
    ).where("finding is not null")

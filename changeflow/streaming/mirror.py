"""Mirror source tables in their current state while their schemas change.

Every row is kept as its last change wrote it, and every table with the columns of its last
change. What a reader sees follows from both: a dropped column disappears from all rows at once,
and an added one appears in all of them, without touching the stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators import cdc
from changeflow.operators.state_table import merge_changes, read_state
from changeflow.session import run_folder
from changeflow.sources.topics import stream_table
from changeflow.streaming.sinks import run_to_completion

TABLE = ["db_name", "table_name"]
ROW = [*TABLE, "row_id"]
ORDER = ["ums_id", "partition", "offset", "row_pos"]

#: Columns that describe the change, not the source row.
CHANGE_COLUMNS = ("_ums_id_", "_ums_ts_", "_ums_op_", "_ums_uid_")

MIRROR_SCHEMA = "db_name string, table_name string, row_id string, column_name string, value string, type string"


def _written(cell: Column, numbers: Column) -> Column:
    """A cell's new value; an unquoted number as a plain decimal without trailing zeros."""
    text = cell["now_value"]
    plain = F.regexp_replace(F.coalesce(text.try_cast("decimal(38,10)").cast("string"), text), r"([.][0-9]*?)0+$", "$1")
    return F.when(F.array_contains(numbers, cell["column_name"]), F.regexp_replace(plain, r"[.]$", "")).otherwise(text)


def mirror_job(records: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep the rows and the columns of every table of a raw change stream at ``out_dir``.

    The change with the highest id counts, for a row as for the columns of its table, so
    neither late nor repeated changes bring anything back.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = F.filter("cells", lambda c: ~c["column_name"].isin(*CHANGE_COLUMNS))
        changes = cdc.with_number_names(cdc.row_changes(cdc.normalize(batch))).select(
            *TABLE, F.col("change_id").alias("row_id"), cdc.cell("_ums_id_").try_cast("bigint").alias("ums_id"),
            "partition", "offset", "row_pos", "op",
            F.transform(kept, lambda c: F.struct(c["column_name"].alias("name"), _written(c, F.col("now_numbers")).alias("value"))).alias("cells"),
            F.transform(kept, lambda c: F.struct(c["column_name"].alias("name"), c["type"].alias("type"))).alias("columns"),
        ).where("ums_id is not null and row_id is not null").checkpoint(eager=True)
        merge_changes(spark, f"{out_dir}/rows", changes, ROW, ORDER, ["cells"])
        merge_changes(spark, f"{out_dir}/tables", changes, TABLE, ORDER, ["columns"])

    return run_to_completion(records, checkpoint, merge)


def mirrored_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per live source row and present column of its table, with value and type."""
    rows, tables = (read_state(spark, f"{out_dir}/{name}") for name in ("rows", "tables"))
    if rows is None or tables is None:
        return spark.createDataFrame([], MIRROR_SCHEMA)
    live = rows.where(~F.col("last.op").eqNullSafe("d")).select(F.struct(*TABLE).alias("source"), "row_id", "last.cells")
    columns = tables.select(F.struct(*TABLE).alias("source"), "last.columns")
    value = F.get(F.filter("cells", lambda c: c["name"] == F.col("name")), F.lit(0))["value"]
    return live.join(columns, "source").select("source", "row_id", "cells", F.inline("columns")).select(
        "source.*", "row_id", F.col("name").alias("column_name"), value.alias("value"), "type"
    )


def mirrored_table(spark: SparkSession, out_dir: str, db_name: str, table_name: str) -> DataFrame:
    """One source table as it stands: ``row_id`` and a text column per present column."""
    same = F.col("db_name").eqNullSafe(db_name) & F.col("table_name").eqNullSafe(table_name)
    cells = mirrored_cells(spark, out_dir).where(same)
    # The columns of one table: as many as its source has.
    names = sorted(r[0] for r in cells.select("column_name").distinct().collect())
    return cells.groupBy("row_id").pivot("column_name", names).agg(F.first("value"))


def mirror_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the tables of the landed branch topic."""
    base = run_folder(spark, "mirror")
    mirror_job(stream_table(spark, data_dir, "branch_feed"), f"{base}/tables", f"{base}/checkpoint")
    return mirrored_cells(spark, f"{base}/tables")

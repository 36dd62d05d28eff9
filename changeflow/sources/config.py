"""Configuration tables: declared column lists and the routing allow-list.

Column lists are needed when a plan is built, since they define the typed tables'
schemas. They are read on the driver, one row per declared table.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from changeflow.sources.topics import read_table


def declared_columns_map(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """``table_name -> [column_name, ...]`` in declared position order."""
    placed = F.sort_array(F.collect_set(F.struct("position", "column_name")))
    lists = read_table(spark, data_dir, "declared_columns").groupBy("table_name").agg(placed.alias("columns"))
    rows = lists.select("table_name", F.array_distinct("columns.column_name").alias("names")).orderBy("table_name")
    return {r["table_name"]: r["names"] for r in rows.collect()}


def declared_columns(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """The declared columns of one table (empty when the table is not declared)."""
    return declared_columns_map(spark, data_dir).get(table, [])

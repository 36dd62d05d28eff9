"""Check published topics against the raw feed they were made of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.text import fenced
from changeflow.operators import cdc
from changeflow.plans.cdc import IS_VALID, routed
from changeflow.sources.topics import read_table

SOURCE = ["topic", "source_partition", "source_offset", "source_row"]


#: Cells of a published change: their members by column name.
CELLS_TYPE = "map<string,map<string,variant>>"


def _is_filled(_: Column, json: Column) -> Column:
    return ~F.is_variant_null(json)


def _outside_cells(doc: Column, cells: Column) -> Column:
    """Members of a published change besides its cells that are not null."""
    top = F.map_filter(doc.try_cast("map<string,variant>"), lambda k, _: cells.isNull() | (k != "fields"))
    return F.map_filter(top, _is_filled)


def _text(doc: Column, cells: Column) -> Column:
    """A published change as text, without members that are null; JSON objects keep their members in the order of names."""
    opts = {"ignoreNullFields": "false"}
    filled = F.transform_values(cells, lambda _, members: F.map_filter(members, _is_filled))
    return F.concat(F.to_json(_outside_cells(doc, cells), opts), F.coalesce(F.to_json(filled, opts), F.lit("")))


def _members(doc: Column, cells: Column) -> Column:
    """Members of a published change that are not null, with those of its cells: ``(column, member, json)``."""

    def entries(members: Column, column: Column) -> Column:
        return F.transform(
            F.map_entries(members),
            lambda m: F.struct(column.alias("column"), m["key"].alias("member"), F.to_json(m["value"]).alias("json")),
        )

    top = entries(_outside_cells(doc, cells), F.lit(None).cast("string"))
    of_cells = F.flatten(F.transform(F.map_entries(cells), lambda c: entries(F.map_filter(c["value"], _is_filled), c["key"])))
    return F.when(cells.isNull(), top).otherwise(F.concat(top, of_cells))


def _by_value(json: Column) -> Column:
    """A number as text of its value, whether it is quoted or not; other JSON as it is."""
    return F.coalesce(F.trim(json, F.lit('"')).try_cast("decimal(38,10)").cast("string"), json)


def _comparable(members: Column) -> Column:
    """Members in a fixed order; those that were unquoted numbers in the raw record by value."""

    def is_number(m: Column) -> Column:
        return (
            F.when(m["column"].isNull(), F.array_contains("now_numbers", m["member"]))
            .when(m["member"] == "nowValue", F.array_contains("now_numbers", m["column"]))
            .when(m["member"] == "beforeValue", F.array_contains("before_numbers", m["column"]))
        )

    return F.array_sort(
        F.transform(
            members,
            lambda m: F.struct(m["column"], m["member"], F.when(is_number(m), _by_value(m["json"])).otherwise(m["json"])),
        )
    )


def routed_topic_consistency(
    spark: SparkSession, data_dir: str, feed: str = "branch_feed", topics: str = "branch_topics"
) -> DataFrame:
    """Changes that are missing from the published topics, differ there, or should not be there.

    Expected changes and published records meet by topic and source position, which are
    unique up to redelivered copies, so the join is even however hot a table or row is.
    Most pairs have equal texts; only the others are compared member by member.
    """
    valid = cdc.with_number_names(cdc.normalize(read_table(spark, data_dir, feed)).where(IS_VALID))
    rows = routed(valid)
    expected = rows.select(
        "topic", F.col("partition").cast("bigint").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("row_pos").cast("bigint").alias("source_row"), F.col("msg_key").alias("key"), cdc.change_json(rows).alias("value"),
        "now_numbers", "before_numbers", F.lit(True).alias("is_expected"),
    ).dropDuplicates(SOURCE)
    landed = read_table(spark, data_dir, topics).select(
        *SOURCE, F.coalesce(F.col("key").cast("string"), F.lit("")).alias("landed_key"),
        F.col("value").cast("string").alias("landed_value"), F.lit(True).alias("is_landed"),
    )
    both = fenced(
        expected.join(landed, SOURCE, "full"),
        [F.try_parse_json("value").alias("doc"), F.try_parse_json("landed_value").alias("landed_doc")],
    )
    pairs = fenced(
        both,
        [F.try_variant_get(doc, "$.fields", CELLS_TYPE).alias(cells) for doc, cells in (("doc", "cells"), ("landed_doc", "landed_cells"))],
    )
    expected_doc, landed_doc = (F.col("doc"), F.col("cells")), (F.col("landed_doc"), F.col("landed_cells"))
    same_members = _comparable(_members(*expected_doc)) == _comparable(_members(*landed_doc))
    same_value = F.when(_text(*expected_doc) == _text(*landed_doc), F.lit(True)).otherwise(same_members)
    number_key = F.array_contains("now_numbers", F.lit("id")) & (_by_value(F.col("key")) == _by_value(F.col("landed_key")))
    same_key = (F.col("key") == F.col("landed_key")) | F.coalesce(number_key, F.lit(False))
    checked = pairs.select(*SOURCE, "is_expected", "is_landed", F.coalesce(same_value & same_key, F.lit(False)).alias("same"))
    status = (
        F.when(F.count("is_landed") == 0, "missing").when(F.count("is_expected") == 0, "extra").when(~F.every("same"), "differs")
    )
    return checked.groupBy(*SOURCE).agg(status.alias("status"), F.count("is_landed").alias("copies")).where("status is not null")

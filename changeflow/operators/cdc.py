"""Normalization of raw change-capture envelopes.

An envelope carries one source transaction of one table:

* ``header {schemaName, tableName, ts}`` names the database, table and commit time,
* ``schema {ddl, ddlSql, fields[{name, type, updated}]}`` describes columns,
* ``payload[{tuple[...]}]`` holds one positional tuple per changed row,
* ``beforeUpdated[i]`` maps the changed columns of ``payload[i]`` to their
  old values (for updates).

Normalization turns each payload row into a *row change* whose columns are
*cells* with a new and an old value, and each DDL envelope into one *DDL
event*. Everything that cannot be normalized gets a reason instead and is
routed to quarantine. The whole operator is built-in Spark expressions: one
JSON parse per record (to a variant, which keeps unquoted numbers exact),
one generator for the payload rows and higher-order functions for cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.text import fenced, json_text

# Shape read from every envelope. Casting the parsed variant to it is
# field-wise: a member of the wrong type becomes NULL, not an error.
ENVELOPE_TYPE = (
    "struct<header: struct<schemaName: string, tableName: string, ts: string>, "
    "schema: struct<ddl: boolean, ddlSql: string, "
    "fields: array<struct<name: string, type: string, updated: boolean>>>, "
    "payload: array<struct<tuple: array<string>>>, "
    "beforeUpdated: array<map<string, string>>>"
)

# Reasons a record or payload row is quarantined, in the order they are tested.
RECORD_REASONS = ["invalid_json", "missing_schema", "missing_header", "empty_payload", "missing_fields"]
ROW_REASONS = ["missing_op", "missing_before", "short_tuple"]
REASONS = RECORD_REASONS + ROW_REASONS

# Tuple position of the operation code (zero-based); the before image is
# derived from it.
OP_POSITION = 2


def may_name_table(value: Column, *tables: str) -> Column:
    """False where a record cannot be a change of ``tables``, since its text has none of their names as a string.

    This spares such records the JSON parse. A text with escapes may spell a name in another way and always passes.
    """
    text = json_text(value)
    possible = text.contains("\\")
    for table in tables:
        possible = possible | text.contains(f'"{table}"')
    return possible


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Add the parsed envelope ``env`` and the record-level quarantine reason.

    ``records`` has topic columns; ``value`` holds UTF-8 JSON bytes.
    """
    env = F.try_parse_json(json_text(F.col("value"))).try_cast(ENVELOPE_TYPE)
    return fenced(records, [env.alias("env")]).withColumn("record_reason", _record_reason(F.col("env")))


def _record_reason(e: Column) -> Column:
    ddl = e["schema"]["ddl"]
    payload = e["payload"]
    return (
        F.when(e.isNull(), F.lit("invalid_json"))
        .when(e["schema"].isNull() | ddl.isNull(), F.lit("missing_schema"))
        .when(e["header"].isNull(), F.lit("missing_header"))
        .when(~ddl & (payload.isNull() | (F.size(payload) == 0)), F.lit("empty_payload"))
        .when(~ddl & e["schema"]["fields"].isNull(), F.lit("missing_fields"))
    )


def normalize(records: DataFrame, first_row_only: bool = False) -> DataFrame:
    """Normalize raw envelopes into row changes, DDL events and rejects.

    Returns one row per valid DDL record (``row_pos`` 0), one per payload row
    of a non-DDL record, and one per record rejected as a whole
    (``row_pos`` NULL). Columns:

    ``topic, partition, offset, timestamp, key, value`` (source record),
    ``row_pos``, ``reason`` (NULL when valid), ``is_ddl``, ``db_name``,
    ``table_name``, ``ddl_sql``, ``op_code`` (tuple position 2),
    ``change_id``, ``op`` (tuple values of descriptors ``id`` and
    ``_ums_op_``), ``msg_key``, ``n_cells`` and ``cells``:
    ``array<struct<column_name, now_value, before_value, type, updated>>``,
    one per distinct descriptor name (the later position wins).

    With ``first_row_only`` only payload position 0 is kept, which is how the
    legacy job behaved.
    """
    parsed = parse_envelopes(records)
    e = F.col("env")
    ddl = e["schema"]["ddl"]
    rows = F.when(F.col("record_reason").isNull() & ~ddl, e["payload"])
    exploded = parsed.select("*", F.posexplode_outer(rows).alias("pos", "prow"))
    if first_row_only:
        exploded = exploded.where(F.col("pos").isNull() | (F.col("pos") == 0))

    fields = e["schema"]["fields"]
    tup = F.col("prow")["tuple"]
    op_code = F.get(tup, OP_POSITION)
    before_all = e["beforeUpdated"]
    pos = F.col("pos")

    row_reason = (
        F.when(F.col("record_reason").isNotNull(), F.col("record_reason"))
        .when(ddl, F.lit(None).cast("string"))
        .when(tup.isNull() | op_code.isNull(), F.lit("missing_op"))
        .when(
            (op_code == "u") & (before_all.isNull() | (F.size(before_all) <= pos)),
            F.lit("missing_before"),
        )
        .when(F.size(tup) < F.size(fields), F.lit("short_tuple"))
    )

    staged = exploded.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        F.when(F.col("record_reason").isNull() & ddl, F.lit(0)).otherwise(pos).alias("row_pos"),
        row_reason.alias("reason"),
        ddl.alias("is_ddl"),
        e["header"]["schemaName"].alias("db_name"),
        e["header"]["tableName"].alias("table_name"),
        F.when(ddl, e["schema"]["ddlSql"]).alias("ddl_sql"),
        op_code.alias("op_code"),
        F.when(F.col("record_reason").isNull() & ~ddl, fields).alias("__fields"),
        tup.alias("__tuple"),
        F.get(before_all, pos).alias("__before"),
    )
    staged = staged.withColumn("__names", F.transform("__fields", lambda f: f["name"])).withColumn(
        "__rnames", F.reverse("__names")
    )
    cells = _cells(
        F.col("__fields"), F.col("__names"), F.col("__rnames"), F.col("__tuple"), F.col("op_code"), F.col("__before")
    )
    with_cells = fenced(staged, [cells.alias("cells")]).drop(
        "__fields", "__tuple", "__before", "__names", "__rnames"
    )
    valid_row = F.col("reason").isNull() & ~F.col("is_ddl")
    id_value = _cell_value(F.col("cells"), "id")
    return with_cells.select(
        "*",
        F.when(valid_row, id_value).alias("change_id"),
        F.when(valid_row, _cell_value(F.col("cells"), "_ums_op_")).alias("op"),
        F.coalesce(F.when(valid_row, id_value), F.lit("")).alias("msg_key"),
        F.when(valid_row, F.size(F.col("cells"))).when(F.col("is_ddl"), F.lit(0)).alias("n_cells"),
    )


def _cells(fields: Column, names: Column, rnames: Column, tup: Column, op_code: Column, before: Column) -> Column:
    """Cells of one payload row, one per distinct descriptor name (the later position wins).

    ``names`` and ``rnames`` (names reversed) are precomputed columns, so the
    lambdas below only read them; when all names are distinct, which is the
    common case, the duplicate test is skipped altogether.
    """
    indexed = F.transform(fields, lambda f, j: F.struct(f.alias("f"), j.alias("j")))
    later_wins = F.filter(
        indexed,
        lambda x: x["f"]["name"].isNotNull()
        & (x["j"] == F.size(names) - F.array_position(rnames, x["f"]["name"])),
    )
    all_distinct = F.size(F.array_distinct(names)) == F.size(names)
    no_nulls = ~F.exists(names, lambda n: n.isNull())
    last_of_name = F.when(all_distinct & no_nulls, indexed).otherwise(later_wins)

    def cell(x: Column) -> Column:
        name = x["f"]["name"]
        now = F.get(tup, x["j"])
        old = (
            F.when(
                (op_code == "u") & F.coalesce(F.map_contains_key(before, name), F.lit(False)),
                F.try_element_at(before, name),
            )
            .when(op_code == "i", F.lit(""))
            .otherwise(now)
        )
        return F.struct(
            name.alias("column_name"),
            now.alias("now_value"),
            old.alias("before_value"),
            x["f"]["type"].alias("type"),
            F.coalesce(x["f"]["updated"], F.lit(False)).alias("updated"),
        )

    return F.transform(last_of_name, cell)


# Where an envelope's values keep their JSON type.
TYPED_VALUES = (
    "struct<schema: struct<fields: array<struct<name: string>>>, "
    "payload: array<struct<tuple: array<variant>>>, beforeUpdated: array<map<string, variant>>>"
)


def with_number_names(changes: DataFrame) -> DataFrame:
    """Add ``now_numbers`` and ``before_numbers``: columns whose values are unquoted JSON numbers.

    Cells hold all values as text; comparing them by value is only right for numbers.
    ``changes`` are row changes with their source record's ``value``.
    """
    typed = F.try_parse_json(json_text(F.col("value"))).try_cast(TYPED_VALUES)
    rows = fenced(changes, [typed.alias("__typed")])
    before = F.get(F.col("__typed.beforeUpdated"), F.col("row_pos"))
    values = F.get(F.col("__typed.payload"), F.col("row_pos"))["tuple"]

    def is_number(v: Column) -> Column:
        return F.schema_of_variant(v).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")

    named = F.transform("__typed.schema.fields", lambda f, i: F.when(is_number(F.get(values, i)), f["name"]))
    rows = fenced(rows, [F.array_compact(named).alias("now_numbers")])
    now = F.col("now_numbers")
    changed = F.map_keys(F.map_filter(before, lambda _, v: is_number(v)))
    kept = F.filter(now, lambda n: ~F.map_contains_key(before, n))
    old = F.when((F.col("op") == "u") & before.isNotNull(), F.concat(changed, kept)).otherwise(now)
    return rows.withColumn("before_numbers", old).drop("__typed")


def _cell_value(cells: Column, name: str, part: str = "now_value") -> Column:
    return F.get(F.filter(cells, lambda c: c["column_name"] == F.lit(name)), 0)[part]


def cell(name: str, part: str = "now_value", cells: str = "cells") -> Column:
    """One part (``now_value``, ``before_value``, ``type``, ``updated``) of a named cell."""
    return _cell_value(F.col(cells), name, part)


def valid_changes(normalized: DataFrame) -> DataFrame:
    """Valid output rows (row changes and DDL events)."""
    return normalized.where(F.col("reason").isNull())


def row_changes(normalized: DataFrame) -> DataFrame:
    """Valid non-DDL row changes."""
    return normalized.where(F.col("reason").isNull() & ~F.col("is_ddl"))


def rejects(normalized: DataFrame) -> DataFrame:
    """Quarantine rows: ``partition, offset, row_pos, reason, raw_value``."""
    return normalized.where(F.col("reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("row_pos").cast("int").alias("row_pos"),
        "reason",
        F.col("value").cast("string").alias("raw_value"),
    )


def explode_cells(changes: DataFrame) -> DataFrame:
    """One row per cell of each row change (``column_name`` and its parts)."""
    return changes.select(
        "*", F.inline_outer(F.col("cells"))
    ).drop("cells")


def change_json(normalized: DataFrame) -> Column:
    """The published JSON of a normalized change or DDL event.

    DDL events have ``dbName, tableName, ddl, ddlSql``; row changes have
    ``dbName, tableName, ddl, id, _ums_op_, fields``. NULL members are written
    as explicit JSON nulls so strict readers never miss a field.
    """
    opts = {"ignoreNullFields": "false"}
    ddl_value = F.struct(
        F.col("db_name").alias("dbName"),
        F.col("table_name").alias("tableName"),
        F.col("is_ddl").alias("ddl"),
        F.col("ddl_sql").alias("ddlSql"),
    )
    cells_map = F.map_from_entries(
        F.transform(
            F.col("cells"),
            lambda c: F.struct(
                c["column_name"],
                F.struct(
                    c["now_value"].alias("nowValue"),
                    c["before_value"].alias("beforeValue"),
                    c["type"].alias("type"),
                    c["updated"].alias("updated"),
                ),
            ),
        )
    )
    row_value = F.struct(
        F.col("db_name").alias("dbName"),
        F.col("table_name").alias("tableName"),
        F.col("is_ddl").alias("ddl"),
        F.col("change_id").alias("id"),
        F.col("op").alias("_ums_op_"),
        cells_map.alias("fields"),
    )
    return F.when(F.col("is_ddl"), F.to_json(ddl_value, opts)).otherwise(F.to_json(row_value, opts))

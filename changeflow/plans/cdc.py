"""Queries over the raw change-capture feed.

Each function takes ``(spark, data_dir)``, reads the landed tables it needs
from ``data_dir`` and returns a DataFrame. They share one normalization
(:func:`changeflow.operators.cdc.normalize`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.timefmt import parse_utc, seconds_between, utc_date, utc_floor
from changeflow.operators import cdc
from changeflow.operators.ordered import neighbour, running_max_before
from changeflow.operators.routing import route_by_config as route_with_table
from changeflow.operators.routing import route_topic
from changeflow.session import run_folder
from changeflow.sources.topics import read_records, read_table

CDC_TOPIC_TABLE = "cdc_feed"

# Block sizes for order-dependent operators (see changeflow.operators.ordered).
TIME_BLOCK_SECONDS = 600
UMS_ID_BLOCK = 1_000_000

SPLIT_COLUMNS = [
    "partition",
    "offset",
    "row_pos",
    "topic",
    "msg_key",
    "db_name",
    "table_name",
    "is_ddl",
    "ddl_sql",
    "change_id",
    "op",
    "n_cells",
]


IS_VALID = "reason is null"


def normalized(
    spark: SparkSession, data_dir: str, keep: str = "true", first_row_only: bool = False, tables: Sequence[str] = ()
) -> DataFrame:
    """Every normalized row, valid or rejected, with its source position; only those that match the SQL condition ``keep``.

    Landed copies are left out and records are parsed where they are read, so nothing is shuffled.
    Where ``keep`` only takes changes of some ``tables``, naming them here leaves other records unparsed.
    """
    records = read_records(spark, data_dir, CDC_TOPIC_TABLE)
    if tables:
        records = records.where(cdc.may_name_table(F.col("value"), *tables))
    return cdc.normalize(records, first_row_only=first_row_only).where(keep)


def routed(norm: DataFrame) -> DataFrame:
    """Valid output rows of the split job with their target topic (source topic renamed)."""
    return (
        cdc.valid_changes(norm)
        .withColumnRenamed("topic", "source_topic")
        .withColumn("topic", route_topic())
        .withColumn("row_pos", F.col("row_pos").cast("int"))
        .withColumn("n_cells", F.col("n_cells").cast("int"))
    )


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the split job publishes, as a batch query."""
    return routed(normalized(spark, data_dir, IS_VALID)).select(*SPLIT_COLUMNS)


def changes_with_cells(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Valid non-DDL row changes (cells kept as an array), of the named tables or of all."""
    names = ", ".join(f"'{t}'" for t in tables)
    of_table = f" and table_name in ({names})" if tables else ""
    changes = normalized(spark, data_dir, f"{IS_VALID} and not is_ddl{of_table}", tables=tables)
    return changes.withColumn("row_pos", F.col("row_pos").cast("int"))


def write_rejects(norm: DataFrame, path: str) -> None:
    """Write the rejects of normalized rows as a quarantine table."""
    cdc.rejects(norm).select("partition", "offset", "row_pos", "reason", "raw_value").write.parquet(path)


def cdc_reject_quarantine(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write records and payload rows that cannot be normalized, with the first failing reason, and return the table.

    Without ``table_dir`` the table goes to a new folder under the checkpoint folder.
    """
    path = table_dir or run_folder(spark, "quarantine")
    write_rejects(cdc.normalize(read_records(spark, data_dir, CDC_TOPIC_TABLE)), path)
    return spark.read.parquet(path)


def cdc_first_row_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy parity mode: only payload position 0 of each envelope is published."""
    rows = routed(normalized(spark, data_dir, IS_VALID, first_row_only=True)).where(F.col("row_pos") == 0)
    return rows.select(
        "partition", "offset", "topic", "msg_key", "db_name", "table_name", "is_ddl", "change_id", "op"
    )


def change_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of every valid row change, with new and old value."""
    cells = cdc.explode_cells(changes_with_cells(spark, data_dir))
    return cells.select("partition", "offset", "row_pos", "column_name", "now_value", "before_value", "type", "updated")


def ddl_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-change statements captured from the source databases."""
    return normalized(spark, data_dir, f"{IS_VALID} and is_ddl").select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        "db_name",
        "table_name",
        "ddl_sql",
    )


def route_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-job routing with the allow-list taken from the ``route_allow`` table."""
    valid = normalized(spark, data_dir, IS_VALID).drop("topic")
    allow = read_table(spark, data_dir, "route_allow")
    return route_with_table(valid, allow).select(
        "partition", "offset", F.col("row_pos").cast("int").alias("row_pos"), "topic"
    )


def routed_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct keys the split job sends to each topic."""
    rows = split_rows(spark, data_dir)
    return rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.when(F.col("msg_key") != "", F.col("msg_key"))).alias("distinct_keys"),
        F.count(F.when(F.col("is_ddl"), F.lit(1))).alias("ddl"),
    )


def normalized_change_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON value published for each normalized change or DDL event."""
    rows = routed(normalized(spark, data_dir, IS_VALID))
    return rows.select("partition", "offset", "row_pos", "topic", "msg_key", cdc.change_json(rows).alias("value"))


def change_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible Bernoulli sample of row changes.

    Each row is kept when a 64-bit hash of ``(seed, partition, offset,
    row_pos)`` falls below ``fraction``: independent of content and of how
    Spark partitions the data, so the same input and seed give the same
    sample on any cluster.
    """
    rows = changes_with_cells(spark, data_dir)
    h = F.xxhash64(F.lit(seed), F.col("partition"), F.col("offset"), F.col("row_pos"))
    u = F.col("__h").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return (
        rows.withColumn("__h", h)
        .where(u < F.lit(fraction))
        .select("partition", "offset", "row_pos", "db_name", "table_name", "change_id", "op")
    )


def hot_row_keys(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The source rows with the most captured changes, with their share of all changes.

    Changes without a row id only count in the total. They are ranked last and dropped
    after the limit, so that the total and the ranking share one aggregation.
    """
    rows = changes_with_cells(spark, data_dir).select("db_name", "table_name", "change_id")
    counts = rows.groupBy("db_name", "table_name", "change_id").agg(F.count(F.lit(1)).alias("changes"))
    total = counts.agg(F.sum("changes")).scalar()
    ranked = counts.orderBy(
        F.col("change_id").isNull(),
        F.col("changes").desc(),
        F.col("db_name").asc_nulls_first(),
        F.col("table_name").asc_nulls_first(),
        F.col("change_id").asc_nulls_first(),
    ).limit(top).where(F.col("change_id").isNotNull())
    w = Window.orderBy(
        F.col("changes").desc(),
        F.col("db_name").asc_nulls_first(),
        F.col("table_name").asc_nulls_first(),
        F.col("change_id").asc_nulls_first(),
    )
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "db_name",
        "table_name",
        "change_id",
        "changes",
        (F.col("changes") / total).alias("share"),
    )


def _update_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = changes_with_cells(spark, data_dir).where(F.col("op") == "u")
    return cdc.explode_cells(rows)


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each column of each table is carried and actually changed by updates."""
    cells = _update_cells(spark, data_dir)
    changed = ~F.col("before_value").eqNullSafe(F.col("now_value"))
    return cells.groupBy("db_name", "table_name", "column_name").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count(F.when(changed, F.lit(1))).alias("changed"),
    )


def bill_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status moves per table, exact text (misspellings show up as their own moves)."""
    cells = changes_with_cells(spark, data_dir).where("op = 'u'").select(
        "db_name", "table_name", cdc.cell("status", "before_value").alias("before_value"), cdc.cell("status").alias("now_value")
    )
    moved = cells.where(~F.col("before_value").eqNullSafe(F.col("now_value")))
    return moved.groupBy(
        "db_name",
        "table_name",
        F.col("before_value").alias("from_status"),
        F.col("now_value").alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns that envelopes lack, and carried columns nobody declared."""
    from changeflow.sources.config import declared_columns_map

    declared = declared_columns_map(spark, data_dir)
    declared_map = F.create_map(
        *[x for t, cols in sorted(declared.items()) for x in (F.lit(t), F.array(*[F.lit(c) for c in cols]))]
    ).cast("map<string,array<string>>")
    rows = changes_with_cells(spark, data_dir).where(F.col("table_name").isin(list(declared)))
    records = rows.select(
        "partition",
        "offset",
        "db_name",
        "table_name",
        F.transform("cells", lambda c: c["column_name"]).alias("names"),
    ).dropDuplicates(["partition", "offset"])
    wanted = F.element_at(declared_map, F.col("table_name"))
    missing = records.select(
        "db_name", "table_name", F.explode(F.array_except(wanted, F.col("names"))).alias("column_name"),
        F.lit("missing").alias("kind"),
    )
    extra = records.select(
        "db_name", "table_name", F.explode(F.array_except(F.col("names"), wanted)).alias("column_name"),
        F.lit("extra").alias("kind"),
    )
    return (
        missing.unionByName(extra)
        .groupBy("db_name", "table_name", "column_name", "kind")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def reject_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and quarantined raw records per broker hour, by first failing reason."""
    norm = normalized(spark, data_dir)
    rank = F.coalesce(
        F.array_position(F.array(*[F.lit(r) for r in cdc.REASONS]), F.col("reason")),
        F.lit(len(cdc.REASONS) + 1),
    )
    per_record = norm.groupBy("topic", "partition", "offset").agg(
        F.min(rank).alias("rank"), F.first("timestamp").alias("timestamp")
    )
    labels = F.array(*[F.lit(r) for r in cdc.REASONS + ["ok"]])
    return (
        per_record.select(
            utc_floor(F.col("timestamp"), 3600).alias("hour"),
            F.element_at(labels, F.col("rank").cast("int")).alias("reason"),
        )
        .groupBy("hour", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def replication_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate delay quantiles from source commit to broker time, per table and day."""
    rows = changes_with_cells(spark, data_dir)
    committed = parse_utc(cdc.cell("_ums_ts_"))
    staged = rows.select(
        "db_name", "table_name", "timestamp", committed.alias("committed")
    ).where(F.col("committed").isNotNull())
    delay = seconds_between(F.col("timestamp"), F.col("committed"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (
        staged.groupBy("db_name", "table_name", utc_date(F.col("committed")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("db_name", "table_name", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                F.col("q")[2].alias("p99"))
    )


def _ums_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = changes_with_cells(spark, data_dir)
    return rows.withColumn("ums_id", cdc.cell("_ums_id_").try_cast("bigint")).where(
        F.col("ums_id").isNotNull() & F.col("change_id").isNotNull()
    )


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that reached the broker after a newer change of the same source row."""
    rows = _ums_changes(spark, data_dir).select(
        "partition", "offset", "row_pos", "timestamp", "db_name", "table_name", "change_id", "ums_id"
    )
    keys = ["db_name", "table_name", "change_id"]
    order = ["timestamp", "partition", "offset", "row_pos"]
    block = F.floor(F.unix_micros("timestamp") / F.lit(TIME_BLOCK_SECONDS * 1_000_000))
    flagged = running_max_before(rows, keys, order, block, "ums_id", "newest_seen")
    return flagged.where(F.col("ums_id") < F.col("newest_seen")).select(
        "partition", "offset", "row_pos", "db_name", "table_name", "change_id", "ums_id", "newest_seen"
    )


# Columns that describe the change, not the source row: new in every change, without an old value.
CHANGE_COLUMNS = ["_ums_id_", "_ums_ts_", "_ums_op_", "_ums_uid_"]


def before_image_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates whose old values disagree with the previous change's new values.

    Values compare as exact text. An unquoted JSON number has no fixed spelling, so it
    equals any number of the same value.
    """
    keys = ["db_name", "table_name", "change_id"]
    rows = cdc.with_number_names(_ums_changes(spark, data_dir)).select(
        *keys, "ums_id", "op", "cells", "now_numbers", "before_numbers"
    )
    block = F.floor(F.col("ums_id") / F.lit(UMS_ID_BLOCK))
    with_prev = neighbour(rows, keys, ["ums_id"], block, ["cells", "now_numbers"], "prev", drop_copies=True)
    upd = with_prev.where((F.col("op") == "u") & F.col("prev").isNotNull())
    later = upd.select(*keys, "ums_id", "before_numbers", "prev", F.inline("cells")).where(
        ~F.col("column_name").isin(CHANGE_COLUMNS)
    )
    earlier = F.filter("prev.cells", lambda c: c["column_name"] == F.col("column_name"))
    matched = later.withColumn("__prev", F.get(earlier, 0)).where(F.col("__prev").isNotNull())
    expected, found = F.col("__prev.now_value"), F.col("before_value")
    by_value = F.array_contains("before_numbers", F.col("column_name")) | F.array_contains(
        "prev.now_numbers", F.col("column_name")
    )
    equal_numbers = by_value & (expected.try_cast("decimal(38,10)") == found.try_cast("decimal(38,10)"))
    same = expected.eqNullSafe(found) | F.coalesce(equal_numbers, F.lit(False))
    return matched.where(~same).select(
        *keys, "ums_id", "column_name", expected.alias("expected"), found.alias("found")
    )


# Reference SQL (DuckDB): raw envelopes normalized into output rows and rejects (a CTE).
# `out_rows` holds one row per published change or DDL event, `rejects` one row per quarantined
# record (row_pos NULL) or payload row, and `cell_rows` one row per cell of a published change.
NORMALIZED_CTE = r"""
WITH rec AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", try(decode(value)) AS s FROM cdc_feed
),
good AS (SELECT * FROM rec WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'),
g1 AS (
  SELECT *, json_type(s, '$.schema') AS schema_t, json_type(s, '$.schema.ddl') AS ddl_t,
         json_type(s, '$.header') AS header_t, json_type(s, '$.payload') AS payload_t,
         json_type(s, '$.schema.fields') AS fields_t,
         json_extract_string(s, '$.header.schemaName') AS db_name,
         json_extract_string(s, '$.header.tableName') AS table_name
  FROM good
),
g2 AS (SELECT *, CASE WHEN ddl_t = 'BOOLEAN' THEN json_extract_string(s, '$.schema.ddl') = 'true' END AS ddl FROM g1),
g3 AS (
  SELECT *, CASE
      WHEN schema_t IS DISTINCT FROM 'OBJECT' OR ddl IS NULL THEN 'missing_schema'
      WHEN header_t IS DISTINCT FROM 'OBJECT' THEN 'missing_header'
      WHEN NOT ddl AND (payload_t IS DISTINCT FROM 'ARRAY' OR json_array_length(s, '$.payload') = 0) THEN 'empty_payload'
      WHEN NOT ddl AND fields_t IS DISTINCT FROM 'ARRAY' THEN 'missing_fields'
    END AS record_reason
  FROM g2
),
pr AS (
  SELECT "partition", "offset", s, db_name, table_name,
         unnest(range(CAST(json_array_length(s, '$.payload') AS BIGINT))) AS i
  FROM g3 WHERE record_reason IS NULL AND NOT ddl
),
pt AS (SELECT *, '$.payload[' || i || '].tuple' AS tp FROM pr),
pu AS (
  SELECT *, json_type(s, tp) AS tuple_t, json_type(s, tp || '[2]') AS op_t,
         json_extract_string(s, tp || '[2]') AS op_code, json_array_length(s, tp) AS tlen,
         json_array_length(s, '$.schema.fields') AS flen, json_type(s, '$.beforeUpdated') AS bu_t,
         json_array_length(s, '$.beforeUpdated') AS bulen
  FROM pt
),
rows_checked AS (
  SELECT *, CASE
      WHEN tuple_t IS DISTINCT FROM 'ARRAY' OR op_t IS NULL OR op_t = 'NULL' THEN 'missing_op'
      WHEN op_code = 'u' AND (bu_t IS DISTINCT FROM 'ARRAY' OR bulen <= i) THEN 'missing_before'
      WHEN tlen < flen THEN 'short_tuple'
    END AS row_reason
  FROM pu
),
valid_rows AS (SELECT * FROM rows_checked WHERE row_reason IS NULL),
d AS (SELECT "partition", "offset", i, s, op_code, unnest(range(CAST(flen AS BIGINT))) AS j FROM valid_rows),
dn AS (SELECT *, json_extract_string(s, '$.schema.fields[' || j || '].name') AS name FROM d),
dl AS (
  SELECT "partition", "offset", i, name, max(j) AS j FROM dn WHERE name IS NOT NULL
  GROUP BY "partition", "offset", i, name
),
cell_rows AS (
  SELECT dl."partition", dl."offset", CAST(dl.i AS INTEGER) AS row_pos, dl.name AS column_name,
         json_extract_string(v.s, v.tp || '[' || dl.j || ']') AS now_value,
         CASE
           WHEN v.op_code = 'u' AND json_type(v.s, '$.beforeUpdated[' || dl.i || ']') = 'OBJECT'
                AND json_type(v.s, '$.beforeUpdated[' || dl.i || ']."' || dl.name || '"') IS NOT NULL
             THEN json_extract_string(v.s, '$.beforeUpdated[' || dl.i || ']."' || dl.name || '"')
           WHEN v.op_code = 'i' THEN ''
           ELSE json_extract_string(v.s, v.tp || '[' || dl.j || ']')
         END AS before_value,
         json_extract_string(v.s, '$.schema.fields[' || dl.j || '].type') AS type,
         coalesce(CASE WHEN json_type(v.s, '$.schema.fields[' || dl.j || '].updated') = 'BOOLEAN'
                       THEN json_extract_string(v.s, '$.schema.fields[' || dl.j || '].updated') = 'true' END, false)
           AS updated
  FROM dl JOIN valid_rows v ON dl."partition" = v."partition" AND dl."offset" = v."offset" AND dl.i = v.i
),
row_keys AS (
  SELECT "partition", "offset", row_pos, count(*) AS n_cells,
         max(CASE WHEN column_name = 'id' THEN now_value END) AS change_id,
         max(CASE WHEN column_name = '_ums_op_' THEN now_value END) AS op
  FROM cell_rows GROUP BY "partition", "offset", row_pos
),
out_rows AS (
  SELECT v."partition", v."offset", CAST(v.i AS INTEGER) AS row_pos,
         CASE WHEN v.table_name IN ('mt_loan', 'mt_loan_billing', 'mt_loan_billing_detail', 'repay_billing')
              THEN 'dwb_' || coalesce(v.db_name, 'null') || '_' || v.table_name ELSE 'dwb_default_topic' END AS topic,
         coalesce(k.change_id, '') AS msg_key, v.db_name, v.table_name, false AS is_ddl,
         CAST(NULL AS VARCHAR) AS ddl_sql, k.change_id, k.op, CAST(coalesce(k.n_cells, 0) AS INTEGER) AS n_cells
  FROM valid_rows v LEFT JOIN row_keys k
    ON k."partition" = v."partition" AND k."offset" = v."offset" AND k.row_pos = v.i
  UNION ALL
  SELECT "partition", "offset", 0, 'dwb_ddl_topic', '', db_name, table_name, true,
         json_extract_string(s, '$.schema.ddlSql'), NULL, NULL, 0
  FROM g3 WHERE record_reason IS NULL AND ddl
),
rejects AS (
  SELECT r."partition", r."offset", CAST(NULL AS INTEGER) AS row_pos, 'invalid_json' AS reason, r.s AS raw_value
  FROM rec r ANTI JOIN good g ON r."partition" = g."partition" AND r."offset" = g."offset"
  UNION ALL
  SELECT "partition", "offset", NULL, record_reason, s FROM g3 WHERE record_reason IS NOT NULL
  UNION ALL
  SELECT "partition", "offset", CAST(i AS INTEGER), row_reason, s FROM rows_checked WHERE row_reason IS NOT NULL
)
"""

# Reference SQL (DuckDB): the rows the split job publishes.
SPLIT_ROWS_SQL = NORMALIZED_CTE + """
SELECT "partition", "offset", row_pos, topic, msg_key, db_name, table_name, is_ddl, ddl_sql, change_id, op, n_cells
FROM out_rows
"""

# Reference SQL (DuckDB): the quarantine of the split job.
QUARANTINE_SQL = NORMALIZED_CTE + """
SELECT "partition", "offset", row_pos, reason, raw_value FROM rejects
"""

# Reference SQL (DuckDB): records and distinct keys per target topic.
ROUTED_TOPIC_VOLUME_SQL = NORMALIZED_CTE + """
SELECT topic, count(*) AS records, count(DISTINCT CASE WHEN msg_key <> '' THEN msg_key END) AS distinct_keys,
       count(*) FILTER (WHERE is_ddl) AS ddl
FROM out_rows GROUP BY topic
"""

# Reference SQL (DuckDB): every cell of every published row change.
CHANGE_CELLS_SQL = NORMALIZED_CTE + """
SELECT "partition", "offset", row_pos, column_name, now_value, before_value, type, updated FROM cell_rows
"""

# Reference SQL (DuckDB): schema-change statements.
DDL_EVENTS_SQL = NORMALIZED_CTE + """
SELECT "partition", "offset", "timestamp" AS broker_time, db_name, table_name,
       json_extract_string(s, '$.schema.ddlSql') AS ddl_sql
FROM g3 WHERE record_reason IS NULL AND ddl
"""

# Reference SQL (DuckDB): legacy parity mode, payload position 0 only.
FIRST_ROW_ONLY_SQL = NORMALIZED_CTE + """
SELECT "partition", "offset", topic, msg_key, db_name, table_name, is_ddl, change_id, op
FROM out_rows WHERE row_pos = 0
"""

# Reference SQL (DuckDB): split-job routing with the allow-list from route_allow.
ROUTE_BY_CONFIG_SQL = NORMALIZED_CTE + """
SELECT "partition", "offset", row_pos,
       CASE WHEN is_ddl THEN 'dwb_ddl_topic'
            WHEN table_name IN (SELECT table_name FROM route_allow WHERE enabled)
              THEN 'dwb_' || coalesce(db_name, 'null') || '_' || table_name
            ELSE 'dwb_default_topic' END AS topic
FROM out_rows
"""

# Reference SQL (DuckDB): update cells per column, and how many actually changed.
COLUMN_CHANGE_COUNTS_SQL = NORMALIZED_CTE + """
SELECT o.db_name, o.table_name, c.column_name, count(*) AS updates,
       count(*) FILTER (WHERE c.before_value IS DISTINCT FROM c.now_value) AS changed
FROM cell_rows c JOIN out_rows o ON c."partition" = o."partition" AND c."offset" = o."offset" AND c.row_pos = o.row_pos
WHERE o.op = 'u'
GROUP BY o.db_name, o.table_name, c.column_name
"""

# Reference SQL (DuckDB): the twenty source rows with most changes.
HOT_ROW_KEYS_SQL = NORMALIZED_CTE + """
, hr AS (SELECT db_name, table_name, change_id FROM out_rows WHERE NOT is_ddl),
ht AS (SELECT count(*) AS n FROM hr),
hc AS (SELECT db_name, table_name, change_id, count(*) AS changes FROM hr WHERE change_id IS NOT NULL
       GROUP BY db_name, table_name, change_id),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY changes DESC, db_name NULLS FIRST, table_name NULLS FIRST,
                                 change_id NULLS FIRST) AS INTEGER) AS rank, db_name, table_name, change_id, changes,
         changes / n AS share
  FROM hc, ht
)
SELECT * FROM ranked WHERE rank <= 20
"""

# Reference SQL (DuckDB): status moves per table, exact text.
STATUS_TRANSITIONS_SQL = NORMALIZED_CTE + """
SELECT o.db_name, o.table_name, c.before_value AS from_status, c.now_value AS to_status, count(*) AS transitions
FROM cell_rows c JOIN out_rows o ON c."partition" = o."partition" AND c."offset" = o."offset" AND c.row_pos = o.row_pos
WHERE o.op = 'u' AND c.column_name = 'status' AND c.before_value IS DISTINCT FROM c.now_value
GROUP BY o.db_name, o.table_name, c.before_value, c.now_value
"""

# Reference SQL (DuckDB): valid and quarantined records per broker hour, by first reason.
REJECT_RATE_HOURLY_SQL = NORMALIZED_CTE + """
, rk AS (
  SELECT "partition", "offset",
         min(list_position(['invalid_json', 'missing_schema', 'missing_header', 'empty_payload', 'missing_fields',
                            'missing_op', 'missing_before', 'short_tuple'], reason)) AS k
  FROM rejects GROUP BY "partition", "offset"
)
SELECT date_trunc('hour', r."timestamp") AS hour,
       coalesce(['invalid_json', 'missing_schema', 'missing_header', 'empty_payload', 'missing_fields',
                 'missing_op', 'missing_before', 'short_tuple'][k], 'ok') AS reason,
       count(*) AS records
FROM rec r LEFT JOIN rk ON r."partition" = rk."partition" AND r."offset" = rk."offset"
GROUP BY 1, 2
"""

# Reference SQL (DuckDB): declared columns missing from envelopes, and undeclared ones they carry.
SCHEMA_DRIFT_SQL = NORMALIZED_CTE + """
, decl AS (SELECT DISTINCT table_name, column_name FROM declared_columns),
recs AS (
  SELECT "partition", "offset", any_value(db_name) AS db_name, any_value(table_name) AS table_name,
         min(row_pos) AS rp
  FROM out_rows WHERE NOT is_ddl AND table_name IN (SELECT table_name FROM decl)
  GROUP BY "partition", "offset"
),
names AS (
  SELECT c."partition", c."offset", c.column_name FROM cell_rows c
  JOIN recs r ON c."partition" = r."partition" AND c."offset" = r."offset" AND c.row_pos = r.rp
),
missing AS (
  SELECT r.db_name, r.table_name, d.column_name, 'missing' AS kind FROM recs r JOIN decl d ON d.table_name = r.table_name
  WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n."partition" = r."partition" AND n."offset" = r."offset"
                    AND n.column_name = d.column_name)
),
extra AS (
  SELECT r.db_name, r.table_name, n.column_name, 'extra' AS kind FROM recs r
  JOIN names n ON n."partition" = r."partition" AND n."offset" = r."offset"
  WHERE NOT EXISTS (SELECT 1 FROM decl d WHERE d.table_name = r.table_name AND d.column_name = n.column_name)
)
SELECT db_name, table_name, column_name, kind, count(*) AS records
FROM (SELECT * FROM missing UNION ALL SELECT * FROM extra) GROUP BY db_name, table_name, column_name, kind
"""

# Reference SQL (DuckDB): changes that reached the broker after a newer change of the same row.
OUT_OF_ORDER_SQL = NORMALIZED_CTE + """
, oo AS (
  SELECT o."partition", o."offset", o.row_pos, o.db_name, o.table_name, o.change_id,
         TRY_CAST(c.now_value AS BIGINT) AS ums_id, rec."timestamp"
  FROM out_rows o
  JOIN cell_rows c ON c."partition" = o."partition" AND c."offset" = o."offset" AND c.row_pos = o.row_pos
                  AND c.column_name = '_ums_id_'
  JOIN rec ON rec."partition" = o."partition" AND rec."offset" = o."offset"
  WHERE NOT o.is_ddl AND o.change_id IS NOT NULL
),
ow AS (
  SELECT *, max(ums_id) OVER (PARTITION BY db_name, table_name, change_id
                              ORDER BY "timestamp", "partition", "offset", row_pos
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
  FROM oo WHERE ums_id IS NOT NULL
)
SELECT "partition", "offset", row_pos, db_name, table_name, change_id, ums_id, newest_seen FROM ow
WHERE ums_id < newest_seen
"""

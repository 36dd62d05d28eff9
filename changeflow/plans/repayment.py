"""Typed tables over routed topics and the repayment queries.

Routed topics (one per source table) hold normalized changes as JSON. Typed
readers refuse records that lack a declared field; repayment facts are derived
from the loan table, either from its routed topic or straight from the raw
change feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.money import money
from changeflow.functions.timefmt import parse_utc, utc_date
from changeflow.operators import cdc, repayment, typed_tables
from changeflow.operators.routing import table_topic
from changeflow.plans.cdc import CDC_TOPIC_TABLE, changes_with_cells, write_rejects
from changeflow.plans.state import LOAN_CHANGES_CTE, LOAN_VALUES, loan_last_changes, with_values
from changeflow.session import run_folder, stored
from changeflow.sources.config import declared_columns, declared_columns_map
from changeflow.sources.topics import read_records, read_table

ROUTED_TABLE = "routed_changes"
LOAN_TOPIC = "dwb_lending_mt_loan"
BILLING_TOPIC = "dwb_lending_mt_loan_billing"
BILLING_DETAIL_TOPICS = ("dwb_lending_mt_loan_billing_detail", "dwb_lending_v2_mt_loan_billing_detail")


def _routed(spark: SparkSession, data_dir: str, topics) -> DataFrame:
    return read_table(spark, data_dir, ROUTED_TABLE).where(F.col("topic").isin(list(topics)))


def loan_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan changes of the routed loan topic that pass the strict field check."""
    required = declared_columns(spark, data_dir, "mt_loan")
    return typed_tables.typed_table(
        _routed(spark, data_dir, [LOAN_TOPIC]), required, typed_tables.loan_change_columns()
    )


def billing_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill changes with due and repaid amounts, strict field check applied."""
    required = declared_columns(spark, data_dir, "mt_loan_billing")
    return typed_tables.typed_table(
        _routed(spark, data_dir, [BILLING_TOPIC]), required, typed_tables.billing_change_columns()
    )


def billing_detail_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill-payment attempts of both source databases in one typed table."""
    required = declared_columns(spark, data_dir, "mt_loan_billing_detail")
    return typed_tables.typed_table(
        _routed(spark, data_dir, BILLING_DETAIL_TOPICS),
        required,
        typed_tables.billing_detail_change_columns(),
        keep=("topic", "partition", "offset"),
    )


def strict_field_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed records a typed reader refuses, with the names they lack."""
    declared = declared_columns_map(spark, data_dir)
    tables = sorted(declared, key=len, reverse=True)
    table = F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("topic").endswith(t), F.lit(t)) for t in tables])
    required = F.element_at(
        F.create_map(*[x for t in tables for x in (F.lit(t), F.array(*[F.lit(c) for c in declared[t]]))]).cast("map<string,array<string>>"),
        F.col("__table"),
    )
    records = read_table(spark, data_dir, ROUTED_TABLE).withColumn("__table", table).where(
        F.col("__table").isNotNull()
    )
    parsed = typed_tables.parse_routed(records)
    missing = typed_tables.missing_names(required)
    out = parsed.select(
        "topic",
        "partition",
        "offset",
        F.when(F.col("doc").isNull(), F.lit(typed_tables.INVALID_JSON))
        .otherwise(F.array_join(missing, ","))
        .alias("missing"),
    )
    return out.where(F.col("missing") != "")


def repay_reversal_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old loan amounts to take back because the loan was settled before the change."""
    legs = repayment.reversal_leg(loan_change_table(spark, data_dir))
    return legs.select(
        "partition", "offset", "loan_id", "now_amount", "before_amount", F.col("borrower_now").alias("borrower")
    )


def repay_union_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit and reversal legs stacked into one table."""
    legs = repayment.union_legs(loan_change_table(spark, data_dir))
    return legs.select(
        "partition",
        "offset",
        "leg",
        "row_key",
        "ums_id",
        "loan_id",
        "now_amount",
        "before_amount",
        F.col("borrower_now").alias("borrower"),
    )


def repay_delta_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment delta in its grouped (union and aggregate) form."""
    return repayment.delta_grouped(repayment.union_legs(loan_change_table(spark, data_dir)))


def repayment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed repayment facts from the routed loan topic (batch form of the fact job)."""
    return repayment.facts(loan_change_table(spark, data_dir))


def repayment_fact_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON message published for each repayment fact."""
    return repayment_facts(spark, data_dir).select("ums_id", repayment.fact_json().alias("value"))


def repaid_per_borrower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net repaid amount per borrower."""
    f = repayment_facts(spark, data_dir)
    return f.groupBy("user_id").agg(
        F.sum("amount").cast("decimal(31,0)").alias("net"),
        F.count(F.lit(1)).alias("facts"),
        F.count(F.when(F.col("amount") > 0, F.lit(1))).alias("credits"),
        F.count(F.when(F.col("amount") < 0, F.lit(1))).alias("reversals"),
    )


def loan_changes_from(rows: DataFrame, required, db_name: str = "lending") -> DataFrame:
    """Loan-change columns of normalized row changes bound for one database's loan topic.

    Changes whose descriptors lack a declared loan column are refused.
    ``rows`` are valid non-DDL normalized changes (batch or streaming).
    """
    topic = table_topic(F.col("db_name"), F.col("table_name"))
    names = F.transform("cells", lambda c: c["column_name"])
    required_arr = F.array(*[F.lit(c) for c in required]) if required else F.array().cast("array<string>")
    rows = rows.where(
        (F.col("table_name") == "mt_loan")
        & (topic == F.lit(f"dwb_{db_name}_mt_loan"))
        & (F.size(F.array_except(required_arr, names)) == 0)
    )
    return rows.select(
        "partition",
        "offset",
        F.col("row_pos").cast("int").alias("row_pos"),
        "db_name",
        F.col("change_id").alias("loan_id"),
        cdc.cell("_ums_id_").alias("ums_id"),
        cdc.cell("_ums_ts_").alias("ums_ts"),
        cdc.cell("rowkey").alias("row_key"),
        cdc.cell("status").alias("status_now"),
        cdc.cell("status", "before_value").alias("status_before"),
        cdc.cell("amount").alias("amount_now"),
        cdc.cell("amount", "before_value").alias("amount_before"),
        cdc.cell("borrower").alias("borrower_now"),
        cdc.cell("product_type").alias("product_type"),
    )


def raw_loan_changes(spark: SparkSession, data_dir: str, db_name: str = "lending") -> DataFrame:
    """Loan changes of one database straight from the raw feed, as loan-change columns."""
    required = declared_columns(spark, data_dir, "mt_loan")
    return loan_changes_from(changes_with_cells(spark, data_dir, "mt_loan"), required, db_name)


def raw_facts(spark: SparkSession, data_dir: str, carry=()) -> DataFrame:
    """Repayment facts straight from the raw feed; redelivered copies give one fact."""
    return repayment.facts(
        raw_loan_changes(spark, data_dir), order=("partition", "offset", "row_pos"), carry=carry
    )


def raw_to_repayment_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split and repayment chained: write signed facts from raw loan envelopes, and return them.

    Facts go to ``dwd_repayment`` in ``out_dir``, records that cannot be normalized to
    ``quarantine`` beside it. Without ``out_dir`` a new folder under the checkpoint folder is used.
    """
    base = out_dir or run_folder(spark, "repayment-facts")
    parsed = run_folder(spark, "parsed-changes")
    # The feed is parsed once; rejects and loan changes are what both outputs need of it.
    cdc.normalize(read_records(spark, data_dir, CDC_TOPIC_TABLE)).where(
        "reason is not null or (not is_ddl and table_name = 'mt_loan')"
    ).select(
        "topic", "partition", "offset", "timestamp", "row_pos", "reason", "db_name", "table_name", "change_id", "cells",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
    ).write.parquet(parsed)
    rows = spark.read.parquet(parsed)
    write_rejects(rows, f"{base}/quarantine")
    changes = loan_changes_from(rows.where("reason is null"), declared_columns(spark, data_dir, "mt_loan"))
    repayment.facts(changes, order=("partition", "offset", "row_pos")).write.parquet(f"{base}/dwd_repayment")
    return spark.read.parquet(f"{base}/dwd_repayment")


def repaid_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net repaid amount per day of the change (source commit time, UTC)."""
    f = raw_facts(spark, data_dir, carry=("ums_ts",))
    f = f.withColumn("__t", parse_utc(F.col("ums_ts"))).where(F.col("__t").isNotNull())
    return f.groupBy(utc_date(F.col("__t")).alias("day")).agg(
        F.sum("amount").cast("decimal(31,0)").alias("net"),
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("loan_id").alias("loans"),
    )


def repaid_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net repaid amount per loan product type."""
    f = raw_facts(spark, data_dir, carry=("product_type",))
    return f.groupBy("product_type").agg(
        F.sum("amount").cast("decimal(31,0)").alias("net"),
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("user_id").alias("borrowers"),
    )


def repayment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan: do its signed facts add up to its settled amount now?"""
    changes = changes_with_cells(spark, data_dir, "mt_loan").where("db_name = 'lending'").select(
        "partition", "offset", "row_pos", "timestamp", "db_name", "table_name", "change_id", "op", "cells"
    )
    changes = stored(changes, "loan-changes")
    loans = loan_last_changes(with_values(changes, LOAN_VALUES))
    facts = repayment.facts(
        loan_changes_from(changes, declared_columns(spark, data_dir, "mt_loan")), order=("partition", "offset", "row_pos")
    )
    sums = facts.groupBy("loan_id").agg(F.sum("amount").alias("facts_sum"))
    expected = F.when(
        repayment.settled(F.col("status")), money(F.col("amount"))
    ).otherwise(F.lit(0).cast(repayment.AMOUNT_TYPE))
    joined = loans.join(sums, "loan_id", "left")
    return joined.select(
        "loan_id",
        F.coalesce(F.col("facts_sum"), F.lit(0)).cast("decimal(31,0)").alias("facts_sum"),
        expected.cast(repayment.AMOUNT_TYPE).alias("expected"),
        F.col("has_delete"),
    ).withColumn(
        "balanced", F.coalesce(F.col("facts_sum") == F.col("expected"), F.lit(False))
    )


# Reference SQL (DuckDB): reversal legs of routed loan changes that pass the strict field check.
REVERSAL_LEG_SQL = r"""
WITH r AS (
  SELECT "partition", "offset", decode(value) AS s FROM routed_changes WHERE topic = 'dwb_lending_mt_loan'
),
req AS (SELECT list(column_name) AS cols FROM declared_columns WHERE table_name = 'mt_loan'),
passing AS (
  SELECT r.* FROM r, req
  WHERE json_valid(s) AND json_type(s) = 'OBJECT'
    AND list_has_all(json_keys(s), ['dbName', 'id', 'fields', 'ddl', 'tableName'])
    AND list_has_all(coalesce(json_keys(s, '$.fields'), []), req.cols)
),
legs AS (
  SELECT "partition", "offset", json_extract_string(s, '$.id') AS loan_id,
         json_extract_string(s, '$.fields.amount.beforeValue') AS amt,
         json_extract_string(s, '$.fields.borrower.nowValue') AS borrower
  FROM passing
  WHERE json_extract_string(s, '$.fields.status.beforeValue') IN ('FINISH', 'PREPAYMENT_FINISH')
),
m AS (
  SELECT *, CASE
      WHEN amt IS NULL OR trim(amt) = '' THEN CAST(0 AS DECIMAL(38, 0))
      WHEN regexp_full_match(trim(amt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
        THEN round(TRY_CAST(trim(amt) AS DECIMAL(38, 10)), 0)
    END AS v
  FROM legs
)
SELECT "partition", "offset", loan_id, CAST(0 AS DECIMAL(21, 0)) AS now_amount,
       CAST(v AS DECIMAL(21, 0)) AS before_amount, borrower
FROM m WHERE v IS NOT NULL AND abs(v) < 10000000000
"""


# Reference SQL (DuckDB): signed repayment facts of the routed loan topic, one per change id.
REPAYMENT_FACTS_SQL = r"""
WITH r AS (
  SELECT "partition", "offset", decode(value) AS s FROM routed_changes WHERE topic = 'dwb_lending_mt_loan'
),
req AS (SELECT list(column_name) AS cols FROM declared_columns WHERE table_name = 'mt_loan'),
passing AS (
  SELECT r.* FROM r, req
  WHERE json_valid(s) AND json_type(s) = 'OBJECT'
    AND list_has_all(json_keys(s), ['dbName', 'id', 'fields', 'ddl', 'tableName'])
    AND list_has_all(coalesce(json_keys(s, '$.fields'), []), req.cols)
),
c AS (
  SELECT "partition", "offset",
         json_extract_string(s, '$.fields.rowkey.nowValue') AS row_key,
         json_extract_string(s, '$.fields._ums_id_.nowValue') AS ums_id,
         json_extract_string(s, '$.id') AS loan_id,
         json_extract_string(s, '$.fields.borrower.nowValue') AS user_id,
         coalesce(json_extract_string(s, '$.fields.status.nowValue') IN ('FINISH', 'PREPAYMENT_FINISH'), false) AS sn,
         coalesce(json_extract_string(s, '$.fields.status.beforeValue') IN ('FINISH', 'PREPAYMENT_FINISH'), false) AS sb,
         json_extract_string(s, '$.fields.amount.nowValue') AS an,
         json_extract_string(s, '$.fields.amount.beforeValue') AS ab
  FROM passing
),
m AS (
  SELECT *,
    CASE WHEN NOT sn THEN 0
         WHEN an IS NULL OR trim(an) = '' THEN 0
         WHEN regexp_full_match(trim(an), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN round(TRY_CAST(trim(an) AS DECIMAL(38, 10)), 0) END AS mn,
    CASE WHEN NOT sb THEN 0
         WHEN ab IS NULL OR trim(ab) = '' THEN 0
         WHEN regexp_full_match(trim(ab), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN round(TRY_CAST(trim(ab) AS DECIMAL(38, 10)), 0) END AS mb
  FROM c WHERE sn OR sb
),
ok AS (SELECT * FROM m WHERE mn IS NOT NULL AND mb IS NOT NULL AND abs(mn) < 10000000000 AND abs(mb) < 10000000000)
SELECT arg_max(row_key, {'p': "partition", 'o': "offset"}) AS row_key, ums_id,
       arg_max(loan_id, {'p': "partition", 'o': "offset"}) AS loan_id,
       CAST(arg_max(mn - mb, {'p': "partition", 'o': "offset"}) AS DECIMAL(21, 0)) AS amount,
       arg_max(user_id, {'p': "partition", 'o': "offset"}) AS user_id
FROM ok GROUP BY ums_id
"""


# Reference SQL (DuckDB): routed change records that lack a required member or declared cell.
STRICT_FIELD_REJECTS_SQL = r"""
WITH r AS (SELECT topic, "partition", "offset", try(decode(value)) AS s FROM routed_changes),
t AS (
  SELECT *, CASE WHEN suffix(topic, 'mt_loan_billing_detail') THEN 'mt_loan_billing_detail'
                 WHEN suffix(topic, 'mt_loan_billing') THEN 'mt_loan_billing'
                 WHEN suffix(topic, 'mt_loan') THEN 'mt_loan' END AS tbl
  FROM r
),
req AS (
  SELECT table_name, list(column_name) AS cols
  FROM (SELECT DISTINCT table_name, column_name FROM declared_columns) GROUP BY table_name
),
v AS (SELECT t.*, req.cols, coalesce(s IS NOT NULL AND json_valid(s), false) AS is_json FROM t JOIN req ON t.tbl = req.table_name),
k AS (
  SELECT *,
    CASE WHEN is_json AND json_type(s) = 'OBJECT' THEN json_keys(s) ELSE [] END AS top,
    CASE WHEN is_json AND json_type(s) = 'OBJECT' AND json_type(s, '$.fields') = 'OBJECT'
         THEN json_keys(s, '$.fields') ELSE [] END AS cells
  FROM v
),
m AS (
  SELECT *, list_sort(list_distinct(list_concat(
           list_filter(['dbName', 'id', 'fields', 'ddl', 'tableName'], lambda x: NOT list_contains(top, x)),
           list_filter(cols, lambda x: NOT list_contains(cells, x))))) AS missing_names
  FROM k
)
SELECT topic, "partition", "offset",
       CASE WHEN NOT is_json THEN '<invalid_json>' ELSE array_to_string(missing_names, ',') END AS missing
FROM m WHERE NOT is_json OR len(missing_names) > 0
"""

# Reference SQL (DuckDB): the loan change table of the routed loan topic.
LOAN_CHANGE_TABLE_SQL = r"""
WITH r AS (
  SELECT "partition", "offset", decode(value) AS s FROM routed_changes WHERE topic = 'dwb_lending_mt_loan'
),
req AS (SELECT list(column_name) AS cols FROM declared_columns WHERE table_name = 'mt_loan'),
passing AS (
  SELECT r.* FROM r, req
  WHERE json_valid(s) AND json_type(s) = 'OBJECT'
    AND list_has_all(json_keys(s), ['dbName', 'id', 'fields', 'ddl', 'tableName'])
    AND list_has_all(coalesce(json_keys(s, '$.fields'), []), req.cols)
)
SELECT "partition", "offset",
       json_extract_string(s, '$.dbName') AS db_name,
       json_extract_string(s, '$.id') AS loan_id,
       json_extract_string(s, '$.fields._ums_id_.nowValue') AS ums_id,
       json_extract_string(s, '$.fields.rowkey.nowValue') AS row_key,
       json_extract_string(s, '$.fields.status.nowValue') AS status_now,
       json_extract_string(s, '$.fields.status.beforeValue') AS status_before,
       json_extract_string(s, '$.fields.amount.nowValue') AS amount_now,
       json_extract_string(s, '$.fields.amount.beforeValue') AS amount_before,
       json_extract_string(s, '$.fields.borrower.nowValue') AS borrower_now,
       json_extract_string(s, '$.fields.borrower.beforeValue') AS borrower_before
FROM passing
"""


# Reference SQL (DuckDB): routed loan records passing the strict check, with their loan cells (a CTE).
LOAN_CELLS_CTE = r"""
WITH r AS (
  SELECT "partition", "offset", decode(value) AS s FROM routed_changes WHERE topic = 'dwb_lending_mt_loan'
),
req AS (SELECT list(column_name) AS cols FROM declared_columns WHERE table_name = 'mt_loan'),
passing AS (
  SELECT r.* FROM r, req
  WHERE json_valid(s) AND json_type(s) = 'OBJECT'
    AND list_has_all(json_keys(s), ['dbName', 'id', 'fields', 'ddl', 'tableName'])
    AND list_has_all(coalesce(json_keys(s, '$.fields'), []), req.cols)
),
c AS (
  SELECT "partition", "offset",
         json_extract_string(s, '$.fields.rowkey.nowValue') AS row_key,
         json_extract_string(s, '$.fields._ums_id_.nowValue') AS ums_id,
         json_extract_string(s, '$.id') AS loan_id,
         json_extract_string(s, '$.fields.borrower.nowValue') AS borrower,
         coalesce(json_extract_string(s, '$.fields.status.nowValue') IN ('FINISH', 'PREPAYMENT_FINISH'), false) AS sn,
         coalesce(json_extract_string(s, '$.fields.status.beforeValue') IN ('FINISH', 'PREPAYMENT_FINISH'), false) AS sb,
         json_extract_string(s, '$.fields.amount.nowValue') AS an,
         json_extract_string(s, '$.fields.amount.beforeValue') AS ab
  FROM passing
),
legs AS (
  SELECT "partition", "offset", 'credit' AS leg, row_key, ums_id, loan_id, borrower, an AS t, true AS is_now FROM c WHERE sn
  UNION ALL
  SELECT "partition", "offset", 'reversal', row_key, ums_id, loan_id, borrower, ab, false FROM c WHERE sb
),
money AS (
  SELECT *, CASE WHEN t IS NULL OR trim(t) = '' THEN CAST(0 AS DECIMAL(38, 0))
                 WHEN regexp_full_match(trim(t), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                   THEN round(TRY_CAST(trim(t) AS DECIMAL(38, 10)), 0) END AS v
  FROM legs
),
ok AS (SELECT * FROM money WHERE v IS NOT NULL AND abs(v) < 10000000000)
"""

# Reference SQL (DuckDB): credit and reversal legs stacked.
UNION_LEGS_SQL = LOAN_CELLS_CTE + """
SELECT "partition", "offset", leg, row_key, ums_id, loan_id,
       CAST(CASE WHEN is_now THEN v ELSE 0 END AS DECIMAL(21, 0)) AS now_amount,
       CAST(CASE WHEN is_now THEN 0 ELSE v END AS DECIMAL(21, 0)) AS before_amount, borrower
FROM ok
"""

# Reference SQL (DuckDB): grouped repayment delta per change identity.
DELTA_GROUPED_SQL = LOAN_CELLS_CTE + """
SELECT row_key, ums_id, loan_id, borrower,
       CAST(sum(CASE WHEN is_now THEN v ELSE 0 END) - sum(CASE WHEN is_now THEN 0 ELSE v END) AS DECIMAL(21, 0))
         AS amount
FROM ok GROUP BY row_key, ums_id, loan_id, borrower
"""

# Reference SQL (DuckDB): the bill change table of the routed bill topic.
BILLING_CHANGE_TABLE_SQL = r"""
WITH r AS (
  SELECT "partition", "offset", decode(value) AS s FROM routed_changes WHERE topic = 'dwb_lending_mt_loan_billing'
),
req AS (SELECT list(column_name) AS cols FROM declared_columns WHERE table_name = 'mt_loan_billing'),
passing AS (
  SELECT r.* FROM r, req
  WHERE json_valid(s) AND json_type(s) = 'OBJECT'
    AND list_has_all(json_keys(s), ['dbName', 'id', 'fields', 'ddl', 'tableName'])
    AND list_has_all(coalesce(json_keys(s, '$.fields'), []), req.cols)
)
SELECT "partition", "offset",
       json_extract_string(s, '$.dbName') AS db_name,
       json_extract_string(s, '$.id') AS bill_id,
       json_extract_string(s, '$.fields.loan_id.nowValue') AS loan_id,
       json_extract_string(s, '$.fields.user_id.nowValue') AS user_id,
       json_extract_string(s, '$.fields.status.nowValue') AS status_now,
       json_extract_string(s, '$.fields.status.beforeValue') AS status_before,
       json_extract_string(s, '$.fields.due_amount.nowValue') AS due_amount_now,
       json_extract_string(s, '$.fields.repaid_amount.nowValue') AS repaid_amount_now,
       json_extract_string(s, '$.fields.repaid_amount.beforeValue') AS repaid_amount_before
FROM passing
"""

# Reference SQL (DuckDB): payment-attempt changes of both databases' routed topics.
BILLING_DETAIL_CHANGE_TABLE_SQL = r"""
WITH r AS (
  SELECT topic, "partition", "offset", decode(value) AS s FROM routed_changes
  WHERE topic IN ('dwb_lending_mt_loan_billing_detail', 'dwb_lending_v2_mt_loan_billing_detail')
),
req AS (SELECT list(column_name) AS cols FROM declared_columns WHERE table_name = 'mt_loan_billing_detail'),
passing AS (
  SELECT r.* FROM r, req
  WHERE json_valid(s) AND json_type(s) = 'OBJECT'
    AND list_has_all(json_keys(s), ['dbName', 'id', 'fields', 'ddl', 'tableName'])
    AND list_has_all(coalesce(json_keys(s, '$.fields'), []), req.cols)
)
SELECT topic, "partition", "offset",
       json_extract_string(s, '$.dbName') AS db_name,
       json_extract_string(s, '$.id') AS detail_id,
       json_extract_string(s, '$.fields.billing_id.nowValue') AS billing_id,
       json_extract_string(s, '$.fields.loan_id.nowValue') AS loan_id,
       json_extract_string(s, '$.fields.status.nowValue') AS status_now,
       json_extract_string(s, '$.fields.status.beforeValue') AS status_before,
       json_extract_string(s, '$.fields.actual_principal.nowValue') AS actual_principal_now,
       json_extract_string(s, '$.fields.actual_interest.nowValue') AS actual_interest_now
FROM passing
"""

# Reference SQL (DuckDB): net repaid amount per borrower over the repayment facts.
REPAID_PER_BORROWER_SQL = (
    "SELECT user_id, CAST(sum(amount) AS DECIMAL(31, 0)) AS net, count(*) AS facts,"
    " count(*) FILTER (WHERE amount > 0) AS credits, count(*) FILTER (WHERE amount < 0) AS reversals"
    " FROM (" + REPAYMENT_FACTS_SQL + ") GROUP BY user_id"
)


# Reference SQL (DuckDB): signed repayment facts straight from the raw feed (a CTE ending in `raw_facts`).
RAW_FACTS_CTE = LOAN_CHANGES_CTE + r"""
, rl AS (
  SELECT o."partition", o."offset", o.row_pos, o.change_id AS loan_id,
         max(CASE WHEN c.column_name = '_ums_id_' THEN c.now_value END) AS ums_id,
         max(CASE WHEN c.column_name = '_ums_ts_' THEN c.now_value END) AS ums_ts,
         max(CASE WHEN c.column_name = 'rowkey' THEN c.now_value END) AS row_key,
         max(CASE WHEN c.column_name = 'status' THEN c.now_value END) AS status_now,
         max(CASE WHEN c.column_name = 'status' THEN c.before_value END) AS status_before,
         max(CASE WHEN c.column_name = 'amount' THEN c.now_value END) AS an,
         max(CASE WHEN c.column_name = 'amount' THEN c.before_value END) AS ab,
         max(CASE WHEN c.column_name = 'borrower' THEN c.now_value END) AS user_id,
         max(CASE WHEN c.column_name = 'product_type' THEN c.now_value END) AS product_type,
         list(c.column_name) AS names
  FROM out_rows o JOIN cell_rows c ON c."partition" = o."partition" AND c."offset" = o."offset" AND c.row_pos = o.row_pos
  WHERE NOT o.is_ddl AND o.topic = 'dwb_lending_mt_loan'
  GROUP BY o."partition", o."offset", o.row_pos, o.change_id
),
rreq AS (SELECT list(column_name) AS cols FROM declared_columns WHERE table_name = 'mt_loan'),
rok AS (
  SELECT rl.*, coalesce(status_now IN ('FINISH', 'PREPAYMENT_FINISH'), false) AS sn,
         coalesce(status_before IN ('FINISH', 'PREPAYMENT_FINISH'), false) AS sb
  FROM rl, rreq WHERE list_has_all(rl.names, rreq.cols)
),
rm AS (
  SELECT *,
    CASE WHEN NOT sn THEN 0 WHEN an IS NULL OR trim(an) = '' THEN 0
         WHEN regexp_full_match(trim(an), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN round(TRY_CAST(trim(an) AS DECIMAL(38, 10)), 0) END AS mn,
    CASE WHEN NOT sb THEN 0 WHEN ab IS NULL OR trim(ab) = '' THEN 0
         WHEN regexp_full_match(trim(ab), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN round(TRY_CAST(trim(ab) AS DECIMAL(38, 10)), 0) END AS mb
  FROM rok WHERE sn OR sb
),
rgood AS (SELECT * FROM rm WHERE mn IS NOT NULL AND mb IS NOT NULL AND abs(mn) < 10000000000 AND abs(mb) < 10000000000),
raw_facts AS (
  SELECT ums_id,
         arg_max({'row_key': row_key, 'loan_id': loan_id, 'amount': CAST(mn - mb AS DECIMAL(21, 0)), 'user_id': user_id,
                  'ums_ts': ums_ts, 'product_type': product_type},
                 {'p': "partition", 'o': "offset", 'r': row_pos}) AS f
  FROM rgood GROUP BY ums_id
)
"""

# Reference SQL (DuckDB): raw envelopes to repayment facts.
RAW_FACTS_SQL = RAW_FACTS_CTE + """
SELECT f.row_key, ums_id, f.loan_id, f.amount, f.user_id FROM raw_facts
"""

# Reference SQL (DuckDB): net repaid per change day.
REPAID_PER_DAY_SQL = RAW_FACTS_CTE + """
SELECT CAST(try_strptime(f.ums_ts, '%Y-%m-%d %H:%M:%S.%g') AS DATE) AS day, CAST(sum(f.amount) AS DECIMAL(31, 0)) AS net,
       count(*) AS facts, count(DISTINCT f.loan_id) AS loans
FROM raw_facts WHERE try_strptime(f.ums_ts, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL GROUP BY 1
"""

# Reference SQL (DuckDB): net repaid per product type.
REPAID_PER_PRODUCT_SQL = RAW_FACTS_CTE + """
SELECT f.product_type AS product_type, CAST(sum(f.amount) AS DECIMAL(31, 0)) AS net, count(*) AS facts,
       count(DISTINCT f.user_id) AS borrowers
FROM raw_facts GROUP BY 1
"""

# Reference SQL (DuckDB): per lending loan, facts against its settled amount.
RECONCILIATION_SQL = RAW_FACTS_CTE + r"""
, sums AS (SELECT f.loan_id AS loan_id, sum(f.amount) AS s FROM raw_facts GROUP BY 1),
exp AS (
  SELECT loan_id, has_delete,
    CASE WHEN coalesce(l.status IN ('FINISH', 'PREPAYMENT_FINISH'), false) THEN
      CASE WHEN l.amount IS NULL OR trim(l.amount) = '' THEN CAST(0 AS DECIMAL(38, 0))
           WHEN regexp_full_match(trim(l.amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             AND abs(round(TRY_CAST(trim(l.amount) AS DECIMAL(38, 10)), 0)) < 10000000000
             THEN round(TRY_CAST(trim(l.amount) AS DECIMAL(38, 10)), 0) END
    ELSE CAST(0 AS DECIMAL(38, 0)) END AS expected
  FROM last_loan WHERE db_name = 'lending'
)
SELECT e.loan_id, CAST(coalesce(s.s, 0) AS DECIMAL(31, 0)) AS facts_sum, CAST(e.expected AS DECIMAL(21, 0)) AS expected,
       e.has_delete, coalesce(CAST(coalesce(s.s, 0) AS DECIMAL(31, 0)) = e.expected, false) AS balanced
FROM exp e LEFT JOIN sums s ON s.loan_id = e.loan_id
"""

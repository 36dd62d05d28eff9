"""Loan servicing reports that combine loans, bills and payment attempts of the raw change feed.

The feed is parsed once for all tables of a report. Rows are reduced to one per source
row, or per source row and day, before anything is joined or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.money import decimal_text
from changeflow.functions.timefmt import parse_utc, utc_date
from changeflow.operators import cdc
from changeflow.operators.ordered import running_max_before
from changeflow.operators.repayment import settled
from changeflow.plans.cdc import IS_VALID, NORMALIZED_CTE, UMS_ID_BLOCK, normalized
from changeflow.plans.state import BILL_CHANGES_CTE, LOAN_CHANGES_CTE, ORDER, last_change, live, table_changes
from changeflow.session import run_folder

LOANS, BILLS, ATTEMPTS = "mt_loan", "mt_loan_billing", "mt_loan_billing_detail"

MONEY = "decimal(28,2)"


def _changes(
    spark: SparkSession, data_dir: str, tables: Sequence[str], cells: Sequence[str], more: Sequence[Column] = ()
) -> DataFrame:
    """Row changes of several tables with an integer change id; a cell that a table lacks is NULL."""
    names = ", ".join(f"'{t}'" for t in tables)
    rows = normalized(spark, data_dir, f"{IS_VALID} and not is_ddl and table_name in ({names})")
    return rows.select(
        "table_name", "db_name", "change_id", "partition", "offset", "row_pos", "op",
        cdc.cell("_ums_id_").try_cast("bigint").alias("ums_id"), *[cdc.cell(c).alias(c) for c in cells], *more,
    ).where("ums_id is not null")


def _sum(amount: Column) -> Column:
    return F.sum(F.coalesce(amount, F.lit(0))).cast(MONEY)


def loan_servicing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live loan: its bills, what is due and repaid, and what payment attempts collected.

    Bills belong to the loan of their database, attempts to every loan with their loan
    id. Both are summed per loan before they are joined, so neither multiplies the other.
    """
    values = ["borrower", "status", "loan_id", "repay_date", "due_amount", "repaid_amount", "actual_principal", "actual_interest"]
    changes = _changes(spark, data_dir, [LOANS, BILLS, ATTEMPTS], values).where("change_id is not null")
    path = run_folder(spark, "servicing-state")
    live(last_change(changes, ["table_name", "db_name", "change_id"], values, count_changes=False)).write.parquet(path)
    rows = spark.read.parquet(path)

    is_open = ~F.col("status").eqNullSafe("PAID")
    bills = rows.where((F.col("table_name") == BILLS) & F.col("loan_id").isNotNull()).groupBy(
        F.col("db_name").alias("bill_db"), F.col("loan_id").alias("bill_loan")
    ).agg(
        F.count("*").alias("bills"),
        F.count_if(is_open).alias("open_bills"),
        F.min(F.when(is_open, F.try_to_date("repay_date", "yyyy-MM-dd"))).alias("next_due"),
        _sum(decimal_text(F.col("due_amount"), 2, 28)).alias("due"),
        _sum(decimal_text(F.col("repaid_amount"), 2, 28)).alias("repaid"),
    )
    success = F.col("status") == "SUCCESS"
    parts = [F.coalesce(decimal_text(F.col(c), 2, 28), F.lit(0)) for c in ("actual_principal", "actual_interest")]
    attempts = rows.where((F.col("table_name") == ATTEMPTS) & F.col("loan_id").isNotNull()).groupBy(
        F.col("loan_id").alias("attempt_loan")
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(success).alias("successes"),
        _sum(F.when(success, parts[0] + parts[1])).alias("collected"),
    )
    loans = rows.where(F.col("table_name") == LOANS).select("db_name", "change_id", "borrower", "status")
    of_loan = F.col("db_name").eqNullSafe(F.col("bill_db")) & (F.col("change_id") == F.col("bill_loan"))
    joined = loans.join(bills, of_loan, "left").join(attempts, F.col("change_id") == F.col("attempt_loan"), "left")

    def or_zero(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast(joined.schema[name].dataType).alias(name)

    return joined.select(
        "db_name", F.col("change_id").alias("loan_id"), "borrower", "status", or_zero("bills"), or_zero("open_bills"),
        "next_due", or_zero("due"), or_zero("repaid"), or_zero("attempts"), or_zero("successes"), or_zero("collected"),
    )


def loan_book_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """What entered, left and was revalued in the book of unsettled loans, per database and day.

    A loan's changes of one day are reduced to the latest; the latest of all days so far
    is its state at the end of the day. So a change that was committed late but is older
    by change id does not replace a newer one.
    """
    changes = table_changes(spark, data_dir, LOANS, ["status", "amount"])
    changes = changes.withColumn("day", utc_date(parse_utc(F.col("ums_ts")))).where("day is not null")
    loan = ["db_name", "change_id"]
    daily = changes.groupBy(*loan, "day").agg(F.max(F.struct(*ORDER, "op", "status", "amount")).alias("last"))
    by_day = Window.partitionBy(*loan).orderBy("day")
    state = F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = daily.select(*loan, "day", state.alias("state")).select(
        *loan, "day",
        (~F.col("state.op").eqNullSafe("d") & ~settled(F.col("state.status"))).alias("held"),
        F.coalesce(decimal_text(F.col("state.amount"), 2, 28), F.lit(0).cast(MONEY)).alias("value"),
    )
    moves = states.select(
        "db_name", "day", "held", "value",
        F.lag("held", 1, False).over(by_day).alias("was_held"), F.lag("value").over(by_day).alias("old_value"),
    )
    entered, exited = F.expr("held and not was_held"), F.expr("was_held and not held")
    path = run_folder(spark, "loan-book")
    moves.groupBy("db_name", "day").agg(
        F.count_if(entered).alias("entered"), _sum(F.when(entered, F.col("value"))).alias("entered_amount"),
        F.count_if(exited).alias("exited"), _sum(F.when(exited, F.col("old_value"))).alias("exited_amount"),
        _sum(F.when(F.expr("held and was_held"), F.col("value") - F.col("old_value"))).alias("revalued"),
    ).write.parquet(path)
    moved = spark.read.parquet(path)

    first, last = (moved.agg(edge("day")).scalar() for edge in (F.min, F.max))
    days = moved.select(F.col("db_name").alias("db")).distinct().select("db", F.explode(F.sequence(first, last)).alias("date"))
    book = days.join(moved, F.col("db").eqNullSafe(F.col("db_name")) & (F.col("date") == F.col("day")), "left")
    so_far = Window.partitionBy("db").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    figures = ["entered", "entered_amount", "exited", "exited_amount", "revalued"]
    filled = book.select("db", "date", *[F.coalesce(c, F.lit(0)).cast(moved.schema[c].dataType).alias(c) for c in figures])
    return filled.select(
        F.col("db").alias("db_name"), F.col("date").alias("day"), *figures,
        F.sum(F.expr("entered - exited")).over(so_far).alias("loans"),
        F.sum(F.expr("entered_amount - exited_amount + revalued")).over(so_far).cast(MONEY).alias("amount"),
    )


def collections_with_loan_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successful payment attempt with its loan's status, product and borrower at that moment.

    The loan's version is its latest change before the attempt's, by change id. Changes
    of a loan are searched in blocks of ids, so a loan with very many is spread over tasks.
    """
    loan_values = ["status", "product_type", "borrower"]
    values = [*loan_values, "loan_id", "actual_principal", "actual_interest"]
    status_before = cdc.cell("status", "before_value").alias("status_before")
    rows = _changes(spark, data_dir, [LOANS, ATTEMPTS], values, [status_before])
    copy = [c for c in rows.columns if c not in ("table_name", "ums_id", "partition", "offset", "row_pos")]
    once = rows.groupBy("table_name", "ums_id").agg(
        F.max(F.struct("partition", "offset", "row_pos", *copy)).alias("c")
    ).select("table_name", "ums_id", "c.*")

    is_loan = F.col("table_name") == LOANS
    collected = ~is_loan & (F.col("status") == "SUCCESS") & ~F.col("status_before").eqNullSafe("SUCCESS")
    wanted = once.where((is_loan & F.col("change_id").isNotNull()) | collected).select(
        "ums_id", "db_name", "change_id", "actual_principal", "actual_interest", is_loan.alias("is_loan"),
        F.when(is_loan, F.col("change_id")).otherwise(F.col("loan_id")).alias("loan_id"),
        F.when(is_loan, F.struct("ums_id", "op", *loan_values)).alias("version"),
    )
    # An attempt sorts before a loan change with the same id, which is not earlier.
    found = running_max_before(
        wanted, ["loan_id"], ["ums_id", "is_loan"], F.floor(F.col("ums_id") / UMS_ID_BLOCK), "version", "loan"
    ).where("not is_loan")
    exists = ~F.col("loan.op").eqNullSafe("d")
    return found.select(
        "ums_id", "db_name", F.col("change_id").alias("attempt_id"), "loan_id",
        decimal_text(F.col("actual_principal"), 2, 28).alias("principal"),
        decimal_text(F.col("actual_interest"), 2, 28).alias("interest"),
        *[
            F.when(exists, F.col(f"loan.{c}")).alias(name)
            for c, name in zip(loan_values, ("loan_status", "product_type", "borrower"))
        ],
    )


# Reference SQL (DuckDB): a text as an amount with two places, NULL if it is no plain decimal.
AMOUNT_MACRO = r"""
CREATE OR REPLACE TEMP MACRO amount(x) AS
  CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(x) AS DECIMAL(28, 2)) END;
"""

# Reference SQL (DuckDB): live loans with figures of their bills and payment attempts.
LOAN_SERVICING_SQL = AMOUNT_MACRO + BILL_CHANGES_CTE + LOAN_CHANGES_CTE.removeprefix(NORMALIZED_CTE) + """
, bills AS (SELECT db_name, l.* FROM bill_last WHERE l.op IS DISTINCT FROM 'd'),
attempts AS (SELECT l.* FROM attempt_last WHERE l.op IS DISTINCT FROM 'd'),
loans AS (SELECT db_name, loan_id, l.borrower, l.status FROM last_loan WHERE l.op IS DISTINCT FROM 'd')
SELECT o.db_name, o.loan_id, o.borrower, o.status,
       (SELECT count(*) FROM bills b WHERE b.db_name IS NOT DISTINCT FROM o.db_name AND b.loan_id = o.loan_id),
       (SELECT count(*) FROM bills b WHERE b.db_name IS NOT DISTINCT FROM o.db_name AND b.loan_id = o.loan_id
          AND b.status IS DISTINCT FROM 'PAID'),
       (SELECT min(CAST(try_strptime(b.repay_date, '%Y-%m-%d') AS DATE)) FROM bills b
          WHERE b.db_name IS NOT DISTINCT FROM o.db_name AND b.loan_id = o.loan_id AND b.status IS DISTINCT FROM 'PAID'),
       (SELECT coalesce(sum(amount(b.due_amount)), 0) FROM bills b
          WHERE b.db_name IS NOT DISTINCT FROM o.db_name AND b.loan_id = o.loan_id),
       (SELECT coalesce(sum(amount(b.repaid_amount)), 0) FROM bills b
          WHERE b.db_name IS NOT DISTINCT FROM o.db_name AND b.loan_id = o.loan_id),
       (SELECT count(*) FROM attempts a WHERE a.loan_id = o.loan_id),
       (SELECT count(*) FROM attempts a WHERE a.loan_id = o.loan_id AND a.status = 'SUCCESS'),
       (SELECT coalesce(sum(coalesce(amount(a.actual_principal), 0) + coalesce(amount(a.actual_interest), 0)), 0)
          FROM attempts a WHERE a.loan_id = o.loan_id AND a.status = 'SUCCESS')
FROM loans o
"""

# Reference SQL (DuckDB): the loan book of every day, each computed from all changes before its end.
LOAN_BOOK_SQL = AMOUNT_MACRO + LOAN_CHANGES_CTE + """
, timed AS (
  SELECT *, CAST(try_strptime(ums_ts, '%Y-%m-%d %H:%M:%S.%g') AS DATE) AS d FROM lc
  WHERE try_strptime(ums_ts, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM timed),
states AS (
  SELECT t.db_name, t.change_id, days.day,
         arg_max({'op': op, 'status': status, 'value': coalesce(amount(amount), 0)},
                 {'u': ums_id, 'p': "partition", 'o': "offset", 'r': row_pos}) AS s
  FROM days JOIN timed t ON t.d <= days.day GROUP BY ALL
),
held AS (
  SELECT db_name, change_id, day, s.value AS v FROM states
  WHERE s.op IS DISTINCT FROM 'd' AND coalesce(s.status NOT IN ('FINISH', 'PREPAYMENT_FINISH'), true)
),
both_days AS (
  SELECT coalesce(n.day, o.day + 1) AS day, CASE WHEN n.day IS NULL THEN o.db_name ELSE n.db_name END AS db_name,
         n.v AS new, o.v AS old
  FROM held n FULL JOIN held o
    ON n.db_name IS NOT DISTINCT FROM o.db_name AND n.change_id = o.change_id AND n.day = o.day + 1
),
dbs AS (SELECT DISTINCT db_name FROM timed)
SELECT dbs.db_name, days.day, count(*) FILTER (WHERE old IS NULL AND new IS NOT NULL),
       coalesce(sum(new) FILTER (WHERE old IS NULL), 0), count(*) FILTER (WHERE new IS NULL AND old IS NOT NULL),
       coalesce(sum(old) FILTER (WHERE new IS NULL), 0), coalesce(sum(new - old), 0), count(new), coalesce(sum(new), 0)
FROM dbs CROSS JOIN days
LEFT JOIN both_days b ON b.day = days.day AND b.db_name IS NOT DISTINCT FROM dbs.db_name
GROUP BY dbs.db_name, days.day
"""

# Reference SQL (DuckDB): successful payment attempts with the loan's latest earlier change.
COLLECTIONS_SQL = AMOUNT_MACRO + NORMALIZED_CTE + """
, wide AS (
  SELECT o.table_name, o.db_name, o.change_id, o.op, o."partition" AS p, o."offset" AS f, o.row_pos AS r,
         map_from_entries(list({'k': column_name, 'v': {'now': now_value, 'before': before_value}})) AS c
  FROM out_rows o JOIN cell_rows c ON c."partition" = o."partition" AND c."offset" = o."offset" AND c.row_pos = o.row_pos
  WHERE NOT o.is_ddl AND o.table_name IN ('mt_loan', 'mt_loan_billing_detail') GROUP BY ALL
),
once AS (
  SELECT * FROM (SELECT *, TRY_CAST(c['_ums_id_'].now AS BIGINT) AS u FROM wide) WHERE u IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, u ORDER BY p DESC, f DESC, r DESC) = 1
),
paid AS (
  SELECT *, c['loan_id'].now AS loan_id FROM once
  WHERE table_name = 'mt_loan_billing_detail' AND c['status'].now = 'SUCCESS' AND c['status'].before IS DISTINCT FROM 'SUCCESS'
),
found AS (
  SELECT a.u, arg_max({'op': l.op, 'c': l.c}, l.u) AS l
  FROM paid a JOIN once l ON l.table_name = 'mt_loan' AND l.change_id = a.loan_id AND l.u < a.u GROUP BY a.u
)
SELECT a.u, a.db_name, a.change_id, a.loan_id, amount(a.c['actual_principal'].now), amount(a.c['actual_interest'].now),
       CASE WHEN l.op IS DISTINCT FROM 'd' THEN l.c['status'].now END,
       CASE WHEN l.op IS DISTINCT FROM 'd' THEN l.c['product_type'].now END,
       CASE WHEN l.op IS DISTINCT FROM 'd' THEN l.c['borrower'].now END
FROM paid a LEFT JOIN found USING (u)
"""

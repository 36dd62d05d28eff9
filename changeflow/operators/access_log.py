"""Web access-log records.

A log record's value is JSON ``{"message": LINE, "host", "@timestamp"}``;
LINE is in combined log format followed by the quoted request time::

    IP - - [01/Mar/2026:10:12:33 +0800] "GET /path HTTP/1.1" 200 532 "-" "agent" "0.123"

A record passes the field check when its value is a JSON object with a
``message`` member (JSON null allowed); it *counts* when that message is not
NULL. Lines are parsed with one regular-expression pass that rewrites the line
into its groups, plus one match test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.text import fenced, json_text, variant_present

# The whole line, anchored at both ends: client, ident, user, [time],
# "method target protocol", status, bytes, "referer", "agent", "request time".
LOG_LINE = (
    r'^(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"(\S+) (\S+) (\S+)" ([0-9]+) ([0-9]+) "([^"]*)" "([^"]*)" "(-|[0-9]+(?:[.][0-9]+)?)"\z'
)
_SEP = "\u0001"
_GROUPS = 12
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``has_message`` (field check passed), ``message`` and ``host``."""
    doc = F.try_parse_json(json_text(F.col("value")))
    return (
        fenced(records, [doc.alias("__doc")])
        .withColumn("has_message", variant_present(F.col("__doc"), "$.message"))
        .withColumn("message", F.try_variant_get(F.col("__doc"), "$.message", "string"))
        .withColumn("host", F.try_variant_get(F.col("__doc"), "$.host", "string"))
        .drop("__doc")
    )


def counted(parsed: DataFrame) -> DataFrame:
    """Records that carry a non-NULL message (an empty message counts)."""
    return parsed.where(F.col("has_message") & F.col("message").isNotNull())


def line_parts(message: Column) -> tuple[Column, Column]:
    """The two regular-expression passes over a line: its groups split apart, and the match test.

    The groups of the few lines that hold the separator themselves are extracted one by one.
    """
    groups = range(1, _GROUPS + 1)
    split = F.split(F.regexp_replace(message, LOG_LINE, _SEP.join(f"${i}" for i in groups)), _SEP, -1)
    extracted = F.array(*[F.regexp_extract(message, LOG_LINE, i) for i in groups])
    parts = F.when(F.contains(message, F.lit(_SEP)), extracted).otherwise(split)
    matched = F.coalesce(message.rlike(LOG_LINE), F.lit(False))
    return parts, matched


def line_fields(parts: Column, matched: Column) -> Column:
    """Parsed fields as a struct from :func:`line_parts`; ``parsed`` false (fields NULL) without a match."""
    matched = matched & (F.size(parts) == _GROUPS)
    log_time = F.try_to_timestamp(F.get(parts, 3), F.lit(LOG_TIME_FORMAT))
    status = F.get(parts, 7).try_cast("int")
    size = F.get(parts, 8).try_cast("bigint")
    ok = matched & log_time.isNotNull() & status.isNotNull() & size.isNotNull()
    rt = F.get(parts, 11)

    def on_ok(c: Column) -> Column:
        return F.when(ok, c)

    return F.struct(
        ok.alias("parsed"),
        on_ok(F.get(parts, 0)).alias("client_ip"),
        on_ok(log_time).alias("log_time"),
        on_ok(F.get(parts, 4)).alias("method"),
        on_ok(F.get(parts, 5)).alias("path"),
        on_ok(status).alias("status"),
        on_ok(size).alias("bytes"),
        on_ok(F.get(parts, 10)).alias("user_agent"),
        on_ok(F.when(rt != "-", rt.try_cast("double"))).alias("request_time"),
    )


def parse_line(message: Column) -> Column:
    """Parsed fields of a log line as a struct; ``parsed`` is false (fields NULL) when the form does not match."""
    return line_fields(*line_parts(message))


def parsed_lines(records: DataFrame) -> DataFrame:
    """Counted records with their parsed fields as top-level columns.

    The two regular-expression passes run once per line behind a generator;
    the fields are then cheap lookups into their result.
    """
    rows = counted(parse_records(records))
    parts, matched = line_parts(F.col("message"))
    staged = fenced(rows, [parts.alias("__parts"), matched.alias("__matched")])
    fields = line_fields(F.col("__parts"), F.col("__matched"))
    return staged.select("*", fields.alias("__p")).select("*", "__p.*").drop("__p", "__parts", "__matched")


def endpoint(path: Column) -> Column:
    """The path up to, not including, the first ``?``."""
    return F.substring_index(path, "?", 1)


def fixed_width_fast(message: Column, threshold: float = 1.0) -> Column:
    """True when the five characters before the last one read as a number below ``threshold``.

    This is the legacy fixed-width rule: it reads a request time of 10.123 s
    as 0.123, and is kept because downstream totals were built on it.
    """
    field = F.when(F.length(message) >= 6, F.substring(message, -6, 5))
    value = field.try_cast("decimal(38,10)")
    return F.coalesce(value < F.lit(threshold), F.lit(False))

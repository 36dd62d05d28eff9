"""changeflow: change-data-capture and access-log processing on Apache Spark.

The library turns raw change-capture envelopes of a lending database into
per-row change records (every column with its new and old value), quarantines
what cannot be normalized, routes the rest to per-table topics, exposes the
routed topics as typed tables, derives signed repayment facts from loan
changes, merges change feeds into current-state tables and keeps counts over
web access logs.

Every operator is a DataFrame -> DataFrame function built from Spark's
built-in expressions, so one definition serves batch jobs and Structured
Streaming queries.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

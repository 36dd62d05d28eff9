"""Queries over tables without rows give empty results."""

from __future__ import annotations

import os

import pytest

from changeflow.plans import cdc, exports, repayment
from changeflow.streaming import bill_matches, collections, log_summaries, mirror, replay

QUERIES = [
    cdc.schema_drift, exports.loan_table_bootstrap, exports.loan_export_check, repayment.strict_field_rejects,
    bill_matches.matches_query, collections.collections_query,
     log_summaries.range_report_query,
    mirror.mirror_query, replay.replay_query,
]


@pytest.fixture(scope="module")
def empty_dir(spark, data_root, tmp_path_factory):
    folder, given = str(tmp_path_factory.mktemp("empty")), os.path.join(data_root, "odd")
    for name in ("cdc_feed", "routed_changes", "branch_feed", "access_log", "declared_columns", "route_changes", "loan_export"):
        spark.read.parquet(f"{given}/{name}.parquet").limit(0).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0

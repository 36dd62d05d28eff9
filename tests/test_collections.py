"""Collected money per product, kept by changes, equals a plain version over all changes."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from changeflow.plans import cdc
from changeflow.sources.topics import read_table, stream_landed_topic
from changeflow.streaming import collections

AMOUNTS = ("actual_principal", "actual_interest", "actual_penalty", "actual_late_fee")


def _amount(text):
    text = (text or "").strip()
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", text):
        return Decimal(0)
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _plain(spark, data_dir):
    loans, attempts = {}, {}
    for r in cdc.changes_with_cells(spark, data_dir, "mt_loan", "mt_loan_billing_detail").collect():
        cells = {c["column_name"]: c["now_value"] for c in r["cells"]}
        if r["change_id"] is None or not re.fullmatch(r"\s*-?[0-9]+\s*", cells.get("_ums_id_") or ""):
            continue
        order = (int(cells["_ums_id_"]), r["partition"], r["offset"], r["row_pos"])
        table, key = (loans, r["change_id"]) if r["table_name"] == "mt_loan" else (attempts, (r["db_name"], r["change_id"]))
        table[key] = max(table.get(key, (order, None, None)), (order, r["op"], cells), key=lambda v: (v[0], v[2] is not None))
    result = defaultdict(lambda: [0, set(), Decimal(0)])
    for _, op, cells in attempts.values():
        if op != "d" and cells.get("status") == "SUCCESS":
            _, loan_op, loan = loans.get(cells.get("loan_id"), (None, "d", None))
            found = result[None if loan_op == "d" else loan.get("product_type")]
            found[0] += 1
            found[1] |= {cells["loan_id"]} if cells.get("loan_id") is not None else set()
            found[2] += sum(_amount(cells.get(a)) for a in AMOUNTS)
    return {product: (n, len(ids), money) for product, (n, ids, money) in result.items()}


def _found(df):
    return {r["product_type"]: (r["attempts"], r["loans"], r["collected"]) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_figures_equal_plain_version(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = _plain(spark, folder)
    assert _found(collections.collections_query(spark, folder)) == want and want


def test_arrival_order_does_not_matter(spark, sf001, scratch):
    folder, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    df = read_table(spark, sf001, "cdc_feed")
    for part in ("offset % 3 = 2", "offset % 3 = 0", "offset % 3 = 1"):
        df.where(part).coalesce(1).write.mode("append").parquet(folder)
        collections.collections_job(stream_landed_topic(spark, folder, "*.parquet"), out, checkpoint)
    assert _found(collections.collected_per_product(spark, out)) == _plain(spark, sf001)

"""Seeding the loan table from an export, and checking captured changes against it, in plain Python."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from changeflow.plans import cdc, exports
from changeflow.sources.topics import read_table

PLAIN = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


def _amount(text):
    text = (text or "").strip()
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if re.fullmatch(PLAIN, text) else None


def _tables(spark, data_dir):
    exported = {(r["db_name"], str(r["id"])): r.asDict() for r in read_table(spark, data_dir, "loan_export").collect()}
    changes = defaultdict(list)
    for r in cdc.changes_with_cells(spark, data_dir, "mt_loan").collect():
        cells = {c["column_name"]: c["now_value"] for c in r["cells"]}
        if r["change_id"] is not None and re.fullmatch(r"\s*-?[0-9]+\s*", cells.get("_ums_id_") or ""):
            order = (int(cells["_ums_id_"]), r["partition"], r["offset"], r["row_pos"])
            changes[r["db_name"], r["change_id"]].append((order, r["op"], cells))
    for versions in changes.values():
        versions.sort(key=lambda v: v[0])
    return exported, changes


def _plain_table(exported, changes):
    rows = set()
    for loan in {*exported, *changes}:
        row = exported.get(loan)
        counted = [c for c in changes.get(loan, []) if row is None or c[0][0] > row["log_pos"]]
        if counted:
            order, op, values = counted[-1]
            position, stands = order[0], False
        else:
            op, values, position, stands = "r", row, row["log_pos"], True
        if op != "d":
            texts = [values.get(v) for v in ("borrower", "product_type", "version", "update_time")]
            rows.add((*loan, values.get("status"), _amount(values.get("amount")), *texts, position, stands))
    return rows


def _plain_findings(exported, changes):
    def same(a, b):
        numbers = a is not None and b is not None and re.fullmatch(PLAIN, a) and re.fullmatch(PLAIN, b)
        return a == b or bool(numbers and Decimal(a) == Decimal(b))

    first, last = (pick((r["log_pos"] for r in exported.values()), default=-1) for pick in (min, max))
    rows = set()
    for loan, versions in changes.items():
        row = exported.get(loan)
        until = row["log_pos"] if row else first
        earlier = [v for v in versions if v[0][0] <= until]
        if not earlier:
            continue
        _, op, cells = earlier[-1]
        if row and op == "d":
            rows.add((*loan, "deleted", ()))
        elif row:
            differing = tuple(v for v in sorted(exports.VALUES) if v in cells and not same(cells[v], row[v]))
            if differing:
                rows.add((*loan, "differs", differing))
        elif op != "d" and not any(v[1] == "d" and v[0][0] <= last for v in versions):
            rows.add((*loan, "not_exported", ()))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seeded_table_and_findings_equal_plain_versions(spark, data_root, scale, scratch):
    folder = os.path.join(data_root, scale)
    exported, changes = _tables(spark, folder)
    want = _plain_table(exported, changes)
    table = os.path.join(scratch, "loans")
    for _ in range(2):
        got = [tuple(r) for r in exports.loan_table_bootstrap(spark, folder, table).collect()]
        assert set(got) == want and len(got) == len(want)
    findings = [(*r[:3], tuple(r[3])) for r in exports.loan_export_check(spark, folder).collect()]
    assert set(findings) == _plain_findings(exported, changes) and len(findings) == len(set(findings))

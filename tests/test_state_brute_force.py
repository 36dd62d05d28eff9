"""State, history and change-analysis queries compared with plain-Python versions over whole feeds."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from changeflow.plans import cdc as cdc_plans
from tests.test_normalize_brute_force import BRUTE_META, brute_force


def _int(v):
    try:
        d = Decimal(str(v))
    except ArithmeticError:
        return None
    return int(d) if d == d.to_integral_value() and str(v).strip().lstrip("+-").isdigit() else None


def _eq(a, b):
    if a is None or b is None:
        return a is None and b is None
    try:
        return Decimal(str(a)) == Decimal(str(b))
    except ArithmeticError:
        return str(a) == str(b)


def _changes(data_dir):
    raw = pq.read_table(os.path.join(data_dir, "cdc_feed.parquet")).to_pylist()
    _, cells = brute_force(raw)
    rows = []
    for k, (ts, db, table, change_id, op) in BRUTE_META.items():
        rows.append(dict(pos=k, ts=ts, db=db, table=table, id=change_id, op=op, cells=cells[k]))
    return rows


def _ums(row):
    c = row["cells"].get("_ums_id_")
    return None if c is None or c[0] is None else _int(c[0])


@pytest.fixture(scope="module")
def feeds(data_root):
    out = {}
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        if os.path.isdir(d):
            out[folder] = (d, _changes(d))
    return out


def _key_text(v):
    return None if v is None else str(v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_out_of_order_changes(spark, feeds, folder):
    data_dir, rows = feeds[folder]
    seen = defaultdict(lambda: None)
    want = {}
    ordered = sorted(
        (r for r in rows if r["id"] is not None and _ums(r) is not None), key=lambda r: (r["ts"], r["pos"])
    )
    for r in ordered:
        k = (r["db"], r["table"], _key_text(r["id"]))
        top = seen[k]
        if top is not None and _ums(r) < top:
            want[r["pos"]] = top
        seen[k] = _ums(r) if top is None else max(top, _ums(r))
    got = {(r["partition"], r["offset"], r["row_pos"]): r["newest_seen"]
           for r in cdc_plans.out_of_order_changes(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_change_counts_and_status_transitions(spark, feeds, folder):
    data_dir, rows = feeds[folder]
    counts = defaultdict(lambda: [0, 0])
    moves = defaultdict(int)
    for r in rows:
        if r["op"] != "u":
            continue
        for name, (now, before, _, _) in r["cells"].items():
            c = counts[(r["db"], r["table"], name)]
            c[0] += 1
            differs = not (now is None and before is None) and (now is None or before is None or str(now) != str(before))
            if differs:
                c[1] += 1
            if name == "status" and differs:
                moves[(r["db"], r["table"], before, now)] += 1
    got = {(r["db_name"], r["table_name"], r["column_name"]): [r["updates"], r["changed"]]
           for r in cdc_plans.column_change_counts(spark, data_dir).collect()}
    assert got == dict(counts)
    got_moves = {(r["db_name"], r["table_name"], r["from_status"], r["to_status"]): r["transitions"]
                 for r in cdc_plans.bill_status_transitions(spark, data_dir).collect()}
    assert got_moves == dict(moves)


def _parse_ts(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=timezone.utc) if text and len(
            text) == 23 else None
    except (TypeError, ValueError):
        return None


def _same_value(a, b):
    """Exact text, but by value where either one is an unquoted number."""
    if isinstance(a, (int, Decimal)) or isinstance(b, (int, Decimal)):
        return _eq(a, b)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_before_image_breaks(spark, feeds, folder):
    data_dir, rows = feeds[folder]
    by_row = defaultdict(dict)
    for r in rows:
        if r["id"] is None or _ums(r) is None:
            continue
        by_row[(r["db"], r["table"], _key_text(r["id"]))].setdefault(_ums(r), r)
    want = set()
    for k, changes in by_row.items():
        ordered = [changes[u] for u in sorted(changes)]
        for prev, cur in zip(ordered, ordered[1:]):
            if cur["op"] != "u":
                continue
            for name, (_, before, _, _) in cur["cells"].items():
                if not name.startswith("_ums_") and name in prev["cells"] and not _same_value(before, prev["cells"][name][0]):
                    want.add((*k, _ums(cur), name))
    got = {(r["db_name"], r["table_name"], r["change_id"], r["ums_id"], r["column_name"])
           for r in cdc_plans.before_image_breaks(spark, data_dir).collect()}
    assert got == want


SETTLED = {"FINISH", "PREPAYMENT_FINISH"}


def _money(text):
    if text is None or str(text).strip() == "":
        return Decimal(0)
    t = str(text).strip()
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t):
        return None
    v = Decimal(t).quantize(Decimal(1), rounding="ROUND_HALF_UP")
    return v if abs(v) < 10**10 else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_to_repayment_facts(spark, feeds, folder):
    from changeflow.plans import repayment
    from changeflow.sources.config import declared_columns

    data_dir, rows = feeds[folder]
    required = set(declared_columns(spark, data_dir, "mt_loan"))
    best = {}
    for r in rows:
        if r["table"] != "mt_loan" or r["db"] != "lending" or not required <= set(r["cells"]):
            continue
        c = r["cells"]
        sn, sb = c["status"][0] in SETTLED, c["status"][1] in SETTLED
        if not (sn or sb):
            continue
        mn = _money(c["amount"][0]) if sn else Decimal(0)
        mb = _money(c["amount"][1]) if sb else Decimal(0)
        if mn is None or mb is None:
            continue
        ums = c["_ums_id_"][0]
        fact = (c["rowkey"][0], r["id"], mn - mb, c["borrower"][0])
        if ums not in best or r["pos"] > best[ums][0]:
            best[ums] = (r["pos"], fact)
    got = {r["ums_id"]: (r["row_key"], r["loan_id"], r["amount"], r["user_id"])
           for r in repayment.raw_to_repayment_facts(spark, data_dir).collect()}
    assert {str(k) for k in got} == {str(k) for k in best}
    by_text = {str(k): v for k, v in best.items()}
    for k, g in got.items():
        w = by_text[str(k)][1]
        assert all(_eq(x, y) for x, y in zip(g, w)), (k, g, w)


def _dec2(text):
    if text is None:
        return None
    t = str(text).strip()
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t):
        return None
    return Decimal(t).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")


def _last_live(rows, table):
    groups = defaultdict(list)
    for r in rows:
        if r["table"] == table and r["id"] is not None and _ums(r) is not None:
            groups[(r["db"], _key_text(r["id"]))].append(r)
    out = {}
    for k, changes in groups.items():
        last = max(changes, key=lambda r: (_ums(r), r["pos"]))
        if last["op"] != "d":
            out[k] = last
    return out

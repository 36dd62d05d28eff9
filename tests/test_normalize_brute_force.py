"""Normalization compared with a plain-Python version over whole landed feeds."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from changeflow.plans import cdc as cdc_plans

ROUTED = {"mt_loan", "mt_loan_billing", "mt_loan_billing_detail", "repay_billing"}

# Timestamp, database, table, row id and op of each valid row change of the last brute-force run.
BRUTE_META: dict = {}


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, Decimal)):
        return v
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _obj(v):
    return v if isinstance(v, dict) else None


def _list(v):
    return v if isinstance(v, list) else None


def brute_force(rows):
    """Expected output rows keyed by (partition, offset, row_pos)."""
    out = {}
    cells_out = {}
    seen = set()
    meta = BRUTE_META
    meta.clear()
    for r in rows:
        pos_key = (r["topic"], r["partition"], r["offset"])
        if pos_key in seen:
            continue
        seen.add(pos_key)
        p, o = r["partition"], r["offset"]
        try:
            env = json.loads(r["value"].decode("utf-8"), parse_float=Decimal) if r["value"] else None
        except ValueError:
            env = None
        env = _obj(env)
        if env is None:
            out[(p, o, None)] = ("invalid_json",)
            continue
        schema = _obj(env.get("schema"))
        ddl = schema.get("ddl") if schema else None
        if not isinstance(ddl, bool):
            out[(p, o, None)] = ("missing_schema",)
            continue
        header = _obj(env.get("header"))
        if header is None:
            out[(p, o, None)] = ("missing_header",)
            continue
        db, table = _text(header.get("schemaName")), _text(header.get("tableName"))
        db = None if db is None else str(db)
        table = None if table is None else str(table)
        if ddl:
            out[(p, o, 0)] = (None, "dwb_ddl_topic", "", db, table, None, None, 0)
            continue
        payload = _list(env.get("payload"))
        if not payload:
            out[(p, o, None)] = ("empty_payload",)
            continue
        fields = _list(schema.get("fields"))
        if fields is None:
            out[(p, o, None)] = ("missing_fields",)
            continue
        before_all = _list(env.get("beforeUpdated"))
        names = [(_obj(f) or {}).get("name") for f in fields]
        for i, prow in enumerate(payload):
            tup = _list((_obj(prow) or {}).get("tuple"))
            op_code = _text(tup[2]) if tup is not None and len(tup) > 2 else None
            if tup is None or op_code is None:
                out[(p, o, i)] = ("missing_op",)
                continue
            if op_code == "u" and (before_all is None or len(before_all) <= i):
                out[(p, o, i)] = ("missing_before",)
                continue
            if len(tup) < len(fields):
                out[(p, o, i)] = ("short_tuple",)
                continue
            last = {}
            for j, n in enumerate(names):
                if n is not None:
                    last[n] = j
            entry = before_all[i] if before_all is not None and i < len(before_all) else None
            entry = _obj(entry)
            cell_rows = {}
            for n, j in last.items():
                now = _text(tup[j])
                if op_code == "u" and entry is not None and n in entry:
                    before = _text(entry[n])
                elif op_code == "i":
                    before = ""
                else:
                    before = now
                f = _obj(fields[j]) or {}
                upd = f.get("updated")
                cell_rows[n] = (now, before, _text(f.get("type")), upd if isinstance(upd, bool) else False)
            cells_out[(p, o, i)] = cell_rows
            change_id = _text(tup[last["id"]]) if "id" in last else None
            op = _text(tup[last["_ums_op_"]]) if "_ums_op_" in last else None
            topic = f"dwb_{db if db is not None else 'null'}_{table}" if table in ROUTED else "dwb_default_topic"
            key = change_id if change_id is not None else ""
            key = str(key) if not isinstance(key, Decimal) else key
            out[(p, o, i)] = (None, topic, key, db, table, change_id, op, len(last))
            meta[(p, o, i)] = (r["timestamp"], db, table, change_id, op)
    return out, cells_out


def _same(a, b):
    numeric = (Decimal, int)
    if (isinstance(a, numeric) and not isinstance(a, bool)) or (isinstance(b, numeric) and not isinstance(b, bool)):
        try:
            return Decimal(str(a)) == Decimal(str(b))
        except ArithmeticError:
            return False
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} not present")
    raw = pq.read_table(os.path.join(data_dir, "cdc_feed.parquet")).to_pylist()
    want, want_cells = brute_force(raw)
    norm = cdc_plans.normalized(spark, data_dir)
    routed = cdc_plans.routed(norm)
    got = {}
    for r in cdc_plans.cdc_reject_quarantine(spark, data_dir).collect():
        got[(r["partition"], r["offset"], r["row_pos"])] = (r["reason"],)
    for r in routed.collect():
        got[(r["partition"], r["offset"], r["row_pos"])] = (
            None, r["topic"], r["msg_key"], r["db_name"], r["table_name"], r["change_id"], r["op"], r["n_cells"]
        )
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (k, g, w)
    got_cells = {}
    for r in cdc_plans.change_cells(spark, data_dir).collect():
        got_cells.setdefault((r["partition"], r["offset"], r["row_pos"]), {})[r["column_name"]] = (
            r["now_value"], r["before_value"], r["type"], r["updated"]
        )
    assert set(got_cells) == {k for k, v in want_cells.items() if v}
    for k, cols in want_cells.items():
        g = got_cells.get(k, {})
        assert set(g) == set(cols), k
        for name, w in cols.items():
            assert all(_same(x, y) for x, y in zip(g[name], w)), (k, name, g[name], w)

"""Schema versions, typed tables and published topics compared with plain Python over whole landed feeds."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from changeflow.plans import published
from tests.conftest import topic_frame, topic_rows
from tests.test_normalize_brute_force import brute_force


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _time(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=timezone.utc)
    except (TypeError, ValueError):
        return None


def _valid_envelopes(rows):
    for row in rows:
        try:
            env = json.loads(row["value"])
        except (TypeError, ValueError):
            continue
        if not isinstance(env, dict) or not isinstance(env.get("schema"), dict) or not isinstance(env.get("header"), dict):
            continue
        ddl = env["schema"].get("ddl")
        if isinstance(ddl, bool) and (ddl or (env.get("payload") and env["schema"].get("fields") is not None)):
            yield row, env, ddl


def _expected_versions(rows):
    tables, found = defaultdict(set), []
    for row, env, ddl in _valid_envelopes(rows):
        time = _time(env["header"].get("ts"))
        source = (row["topic"], env["header"].get("schemaName"), env["header"].get("tableName"))
        if time is not None:
            what = env["schema"].get("ddlSql") if ddl else tuple((f["name"], f["type"]) for f in env["schema"]["fields"])
            tables[source].add((time, not ddl, row["partition"], row["offset"], what))
    for source, records in tables.items():
        seen, ordered = set(), []
        for r in sorted(records, key=lambda r: r[:4]):
            if r[1] or (r[0], r[4]) not in seen:
                ordered.append(r)
                seen.add((r[0], r[4]))
        version, earlier = 0, None
        for i, (time, is_data, _, _, what) in enumerate(ordered):
            if is_data:
                earlier = dict(what)
                continue
            version += 1
            at, lists = (None, None), ([], [], [])
            if earlier is not None and i + 1 < len(ordered) and ordered[i + 1][1]:
                later = dict(ordered[i + 1][4])
                lists = (
                    sorted(later.keys() - earlier.keys()), sorted(earlier.keys() - later.keys()),
                    sorted(n for n in later.keys() & earlier.keys() if later[n] != earlier[n]),
                )
                at = ordered[i + 1][2:4] if any(lists) else at
            found.append((*source, version, time.timestamp(), what, *at, *lists))
    return found


def _same(expected, landed):
    if isinstance(expected, (int, Decimal)) and not isinstance(expected, bool):
        try:
            return Decimal(str(landed)) == expected
        except ArithmeticError:
            return False
    return type(expected) is type(landed) and expected == landed


def _same_members(expected, landed):
    return isinstance(landed, dict) and all(
        _same_members(expected[k], landed.get(k)) if isinstance(expected.get(k), dict) else _same(expected.get(k), landed.get(k))
        for k in expected.keys() | landed.keys()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_published_topics(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    feed = _rows(folder, "branch_feed")
    out, cells = brute_force(feed)
    statements = {(r["partition"], r["offset"]): env["schema"].get("ddlSql") for r, env, ddl in _valid_envelopes(feed) if ddl}
    expected = {}
    for at, (reason, *rest) in out.items():
        if reason is None:
            topic, key, db_name, table, change_id, op, _ = rest
            value = {"dbName": db_name, "tableName": table, "ddl": at not in cells}
            if at in cells:
                members = ("nowValue", "beforeValue", "type", "updated")
                value |= {"id": change_id, "_ums_op_": op, "fields": {n: dict(zip(members, c)) for n, c in cells[at].items()}}
            else:
                value["ddlSql"] = statements[at[:2]]
            expected[(topic, *at)] = (key, value)
    copies, wrong = Counter(), set()
    for r in _rows(folder, "branch_topics"):
        at = (r["topic"], r["source_partition"], r["source_offset"], r["source_row"])
        copies[at] += 1
        if at in expected:
            key, value = expected[at]
            try:
                landed = json.loads(r["value"], parse_float=Decimal)
            except ValueError:
                landed = None
            if not _same(key, (r["key"] or b"").decode()) or not _same_members(value, landed):
                wrong.add(at)
    want = {(*at, "missing", 0) for at in expected.keys() - copies.keys()}
    want |= {(*at, "extra", copies[at]) for at in copies.keys() - expected.keys()}
    want |= {(*at, "differs", copies[at]) for at in wrong}
    assert set(map(tuple, published.routed_topic_consistency(spark, folder).collect())) == want


def _state(value, kind):
    kind = (kind or "").lower()
    if value is None or (kind in ("long", "decimal") and isinstance(value, str) and not value.strip()):
        return "empty"
    if kind == "long":
        whole = value == int(value) if isinstance(value, (int, Decimal)) else re.fullmatch(r"[+-]?[0-9]+", value.strip())
        return "fits" if whole and -(2**63) <= int(value) < 2**63 else "misfit"
    if kind == "decimal" and isinstance(value, str):
        return "fits" if re.fullmatch(r"[+-]?[0-9]+([.][0-9]+)?", value.strip()) else "misfit"
    return "fits"


def test_published_values_in_other_forms(spark, scratch):
    """One change made up for the test, landed in several forms, each at the position of its own copy of the change."""
    names = ["_ums_id_", "_ums_ts_", "_ums_op_", "id", "remark"]
    envelope = {
        "header": {"schemaName": "lending", "tableName": "mt_loan", "ts": "2026-03-01 00:00:00.000"},
        "schema": {"ddl": False, "fields": [{"name": n, "type": "string", "updated": False} for n in names]},
        "payload": [{"tuple": ["1", "2026-03-01 00:00:00.000", "i", "7", None]}],
        "beforeUpdated": [None],
    }
    cells = {n: {"nowValue": v, "beforeValue": "", "type": "string", "updated": False} for n, v in zip(names, envelope["payload"][0]["tuple"])}
    value = {"dbName": "lending", "tableName": "mt_loan", "ddl": False, "id": "7", "_ums_op_": "i", "fields": cells}
    no_nulls = {n: {k: v for k, v in reversed(c.items()) if v is not None} for n, c in reversed(cells.items())}
    same = [value, value | {"fields": no_nulls}, value | {"note": None}]
    other = [
        None, "", "5", "null", "[]", "{}", value | {"note": "x"}, value | {"fields": None}, value | {"fields": "x"}, value | {"ddl": "false"},
        value | {"fields": cells | {"other": None}}, value | {"fields": cells | {"remark": {"nowValue": ""}}}, value | {"id": 7},
    ]
    landed = topic_rows("dwb_lending_mt_loan", same + other, keys=["7"] * len(same + other))
    topic_frame(spark, topic_rows("feed", [envelope] * len(landed))).write.parquet(f"{scratch}/branch_feed.parquet")
    topic_frame(spark, landed).selectExpr(
        "*", "cast(0 as bigint) source_partition", "offset source_offset", "cast(0 as bigint) source_row"
    ).write.parquet(f"{scratch}/branch_topics.parquet")
    found = published.routed_topic_consistency(spark, scratch)
    assert {r["source_offset"]: r["status"] for r in found.collect()} == {i: "differs" for i in range(len(same), len(landed))}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$.fields") == 2, "the cells of each of the two documents are read once"

"""Matches of paid bills and collections equal a plain version, in whatever order rows arrive."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from changeflow.plans import repayment
from changeflow.sources.config import declared_columns_map
from changeflow.sources.topics import read_table, stream_landed_topic
from changeflow.streaming import bill_matches

AMOUNTS = ("actual_principal", "actual_interest", "actual_penalty", "actual_late_fee")


def _money(text):
    text = (text or "").strip()
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", text):
        return Decimal(0)
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _plain(spark, data_dir):
    refused = {tuple(r)[:3] for r in repayment.strict_field_rejects(spark, data_dir).collect()}
    sides = {"PAID": {}, "SUCCESS": {}}
    for r in read_table(spark, data_dir, "routed_changes").collect():
        place = (r["topic"], r["partition"], r["offset"])
        wanted = "PAID" if r["topic"].endswith("_mt_loan_billing") else "SUCCESS" if r["topic"].endswith("_mt_loan_billing_detail") else None
        if wanted is None or place in refused:
            continue
        doc = json.loads(r["value"])

        def cell(name, part="nowValue"):
            return (doc["fields"].get(name) or {}).get(part)

        if cell("status") != wanted or cell("status", "beforeValue") == wanted:
            continue
        bill, amounts = (doc["id"], ("repaid_amount",)) if wanted == "PAID" else (cell("billing_id"), AMOUNTS)
        at = datetime.strptime(cell("_ums_ts_"), "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=timezone.utc)
        event = (place, bill, at, sum(_money(cell(a)) for a in amounts))
        ums_id = int(cell("_ums_id_"))
        sides[wanted][ums_id] = max(sides[wanted].get(ums_id, event), event, key=lambda e: e[0])
    rows, matched = Counter(), set()
    for p, (_, bill, at, money) in sides["PAID"].items():
        for c, (_, other, when, collected) in sides["SUCCESS"].items():
            if bill is not None and bill == other and abs(at - when) <= timedelta(days=1):
                rows[bill, p, at, money, c, when, collected] += 1
                matched |= {("p", p), ("c", c)}
    for p, (_, bill, at, money) in sides["PAID"].items():
        if ("p", p) not in matched:
            rows[bill, p, at, money, None, None, None] += 1
    for c, (_, bill, at, money) in sides["SUCCESS"].items():
        if ("c", c) not in matched:
            rows[bill, None, None, None, c, at, money] += 1
    return rows


def _found(df):
    def zoned(value):
        return value.astimezone(timezone.utc) if isinstance(value, datetime) else value

    return Counter(tuple(map(zoned, r)) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_equal_plain_version(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = _plain(spark, folder)
    assert _found(bill_matches.matches_query(spark, folder)) == want and want


def test_late_matches_correct_what_was_published(spark, sf001, scratch):
    folder, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    df, declared = read_table(spark, sf001, "routed_changes"), declared_columns_map(spark, sf001)
    for part in ("topic not like '%detail' and offset % 2 = 0", "topic like '%detail'", "topic not like '%detail' and offset % 2 = 1"):
        df.where(part).coalesce(1).write.mode("append").parquet(folder)
        bill_matches.match_job(stream_landed_topic(spark, folder, "*.parquet"), declared, out, checkpoint)
    assert _found(bill_matches.final_matches(spark, out)) == _plain(spark, sf001)
    assert spark.read.parquet(out).where("sign < 0").count() > 0

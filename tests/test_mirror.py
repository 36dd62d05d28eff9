"""The mirror of changing tables equals a plain version, whatever the order of arrival."""

from __future__ import annotations

import os
import re

import pytest

from changeflow.operators import cdc
from changeflow.sources.topics import read_records, stream_landed_topic
from changeflow.streaming import mirror


def _plain(spark, data_dir):
    rows, tables = {}, {}
    changes = cdc.with_number_names(cdc.row_changes(cdc.normalize(read_records(spark, data_dir, "branch_feed"))))
    for r in changes.drop("value", "key").collect():
        cells = {c["column_name"]: (c["now_value"], c["type"]) for c in r["cells"]}
        ums_id = cells.get("_ums_id_", (None,))[0]
        if r["change_id"] is None or not re.fullmatch(r"\s*-?[0-9]+\s*", ums_id or ""):
            continue
        for name in r["now_numbers"] or []:
            text, kind = cells.get(name, (None, None))
            if text is not None:
                cells[name] = (text.rstrip("0").rstrip(".") if "." in text else text, kind)
        change = ((int(ums_id), r["partition"], r["offset"], r["row_pos"]), r["op"], cells)
        table = (r["db_name"], r["table_name"])
        for found, key in ((rows, (*table, r["change_id"])), (tables, table)):
            found[key] = max(found.get(key, change), change, key=lambda c: c[0])
    want = set()
    for (db, table, row), (_, op, cells) in rows.items():
        if op != "d":
            for name, (_, kind) in tables[db, table][2].items():
                if name not in mirror.CHANGE_COLUMNS:
                    want.add((db, table, row, name, cells.get(name, (None,))[0], kind))
    return want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mirror_equals_plain_version(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = [tuple(r) for r in mirror.mirror_query(spark, folder).collect()]
    want = _plain(spark, folder)
    assert set(got) == want and len(got) == len(want) > 0


def test_late_changes_do_not_bring_columns_back(spark, sf001, scratch):
    folder, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    df = read_records(spark, sf001, "branch_feed")
    for part in ("offset % 2 = 1", "offset % 2 = 0"):
        df.where(part).coalesce(1).write.mode("append").parquet(folder)
        mirror.mirror_job(stream_landed_topic(spark, folder, "*.parquet"), out, checkpoint)
    want = _plain(spark, sf001)
    assert {tuple(r) for r in mirror.mirrored_cells(spark, out).collect()} == want
    db, table = min((w[0], w[1]) for w in want if w[0] and w[1])
    wide = mirror.mirrored_table(spark, out, db, table)
    assert set(wide.columns) == {"row_id"} | {w[3] for w in want if w[:2] == (db, table)}
    assert wide.count() == len({w[2] for w in want if w[:2] == (db, table)})

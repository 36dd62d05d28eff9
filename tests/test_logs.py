"""Access-log counting, numbering, changelog and parsing on hand-built records."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from changeflow.operators import access_log as al
from tests.conftest import topic_frame, topic_rows

LINE = '10.0.0.1 - - [01/Mar/2026:08:41:05 +0800] "GET /api/x?q=1 HTTP/1.1" 200 532 "-" "agent x" "{rt}"'


def _write(spark, folder, values):
    os.makedirs(folder, exist_ok=True)
    topic_frame(spark, topic_rows("nginx_request", values)).coalesce(1).write.parquet(
        os.path.join(folder, "access_log.parquet")
    )


def test_parse_line(spark):
    df = spark.createDataFrame(
        [(LINE.format(rt="0.25"),), (LINE.format(rt="-"),), ("",), (LINE.format(rt="0.25") + " extra",)], "m string"
    )
    rows = df.select(al.parse_line(F.col("m")).alias("p")).select("p.*").collect()
    assert rows[0]["parsed"] and rows[0]["client_ip"] == "10.0.0.1" and rows[0]["status"] == 200
    assert rows[0]["path"] == "/api/x?q=1" and rows[0]["bytes"] == 532 and rows[0]["request_time"] == 0.25
    assert str(rows[0]["log_time"]) == "2026-03-01 00:41:05"
    assert rows[1]["parsed"] and rows[1]["request_time"] is None
    assert not rows[2]["parsed"] and rows[2]["client_ip"] is None
    assert not rows[3]["parsed"]


def test_parse_line_matches_python_regex(spark):
    import re
    from datetime import datetime

    from hypothesis import given, settings
    from hypothesis import strategies as st

    pattern = re.compile(al.LOG_LINE.replace(r"\z", r"\Z"))
    token = st.text(alphabet="abcXYZ019./?=-_%", min_size=1, max_size=12)
    lines = st.builds(
        lambda ip, path, status, size, agent, rt, junk: (
            f'{ip} - - [0{status % 9 + 1}/Mar/2026:1{status % 10}:0{size % 10}:33 +0800] "GET {path} HTTP/1.1" '
            f'{status} {size} "-" "{agent}" "{rt}"{junk}'
        ),
        token, token, st.integers(100, 599), st.integers(0, 99999), st.text(alphabet="ab c/()", max_size=10),
        st.sampled_from(["0.123", "-", "10.5", "x1"]), st.sampled_from(["", "", " tail"]),
    )

    @settings(max_examples=5, deadline=None)
    @given(st.lists(lines, min_size=20, max_size=60))
    def check(batch):
        df = spark.createDataFrame([(m,) for m in batch], "m string")
        got = [r["p"] for r in df.select(al.parse_line(F.col("m")).alias("p")).collect()]
        for m, p in zip(batch, got):
            g = pattern.match(m)
            assert p["parsed"] == bool(g), m
            if g:
                assert p["client_ip"] == g.group(1) and p["path"] == g.group(6)
                assert p["status"] == int(g.group(8)) and p["bytes"] == int(g.group(9))
                assert p["request_time"] == (None if g.group(12) == "-" else float(g.group(12)))
                when = datetime.strptime(g.group(4), "%d/%b/%Y:%H:%M:%S %z")
                assert p["log_time"] == when.replace(tzinfo=None) - when.utcoffset()

    check()


def test_a_line_with_the_separator_parses(spark):
    """The agent is made up for this test: it holds the character that separates groups."""
    line = '10.0.0.1 - - [01/Mar/2026:10:12:33 +0800] "GET /a HTTP/1.1" 200 532 "-" "odd\u0001agent" "0.123"'
    row = spark.createDataFrame([(line,)], "message string").select(al.parse_line(F.col("message")).alias("p")).first()["p"]
    assert (row["parsed"], row["user_agent"], row["path"]) == (True, "odd\u0001agent", "/a")

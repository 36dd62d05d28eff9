"""Reading money cells."""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import functions as F

from changeflow.functions.money import decimal_text, money


def test_money_rules(spark):
    cases = [
        (None, Decimal(0)),
        ("", Decimal(0)),
        ("  ", Decimal(0)),
        (" 3000.00", Decimal(3000)),
        ("100.50", Decimal(101)),
        ("-100.50", Decimal(-101)),
        ("120.49", Decimal(120)),
        ("N/A", None),
        ("1,200.00", None),
        ("1e3", None),
        ("9999999999.49", Decimal(9999999999)),
        ("9999999999.5", None),
        ("12345678901", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "x string")
    got = [r["m"] for r in df.select(money(F.col("x")).alias("m")).collect()]
    assert got == [e for _, e in cases]


def test_decimal_text_two_places(spark):
    df = spark.createDataFrame([(" 12.345",), ("abc",), (None,)], "x string")
    got = [r["d"] for r in df.select(decimal_text(F.col("x")).alias("d")).collect()]
    assert got == [Decimal("12.35"), None, None]


def test_money_matches_python_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP

    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = st.one_of(
        st.decimals(min_value=Decimal("-1e11"), max_value=Decimal("1e11"), places=3, allow_nan=False).map(str),
        st.sampled_from(["", " ", "N/A", "1,200.00", " 3000.00 ", "+12.5", "-0.5", ".5", "7.", "1e3"]),
    )

    def expected(t):
        s = t.strip()
        if s == "":
            return Decimal(0)
        if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", s):
            return None
        v = Decimal(s).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        return v if abs(v) < 10**10 else None

    @settings(max_examples=5, deadline=None)
    @given(st.lists(texts, min_size=50, max_size=200))
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "x string")
        got = [r["m"] for r in df.select(money(F.col("x")).alias("m")).collect()]
        assert got == [expected(t) for t in batch]

    check()

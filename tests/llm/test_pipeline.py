"""The stages of the corpus pipeline on small tables with null ids and repeated rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from changeflow.llm import url_reputation

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _text(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = "How many apples does Anna have left after she gives seven of her twelve apples to her brother"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").coalesce(1).write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _stage(spark, name, rows, data_dir):
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    if name != "token ids":
        assert out.columns == docs.columns
    assert dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), data_dir).count() == 0
    return Counter((r[0], r[1]) for r in out.collect())


def test_quality_rules_drop_rejected_texts_without_id(spark, data_dir):
    good, other = _text(1), _text(2)
    rows = [(1, good), (1, good), (None, other), (None, "too short"), (2, "too short"), (3, None), (None, None), (4, "")]
    assert _stage(spark, "quality rules", rows, data_dir) == {(1, good): 2, (None, other): 1}


def test_one_document_of_each_group_stays(spark, data_dir):
    a, b, c = _text(1), _text(2), _text(3)
    rows = [(5, a), (5, a), (7, a), (None, a), (None, b), (None, b), (9, c), (8, c + " "), (1, None), (2, "")]
    assert _stage(spark, "near-duplicates", rows, data_dir) == {(5, a): 1, (None, b): 1, (8, c + " "): 1, (1, None): 1}


def test_leaked_items_go_and_other_texts_stay(spark, data_dir):
    a = _text(1)
    exact = a + " How many apples does Anna have left after she gives seven of her twelve apples to her brother " + a
    rows = [(1, a), (1, a), (2, exact), (None, exact), (None, a), (3, None)]
    assert _stage(spark, "benchmark decontamination", rows, data_dir) == {(1, a): 2, (None, a): 1, (3, None): 1}


def test_secrets_are_cut_out_and_texts_are_encoded(spark, data_dir):
    # The key is made up for this test.
    rows = [(1, "password = Zx9Qw3Lp7Tn2Vb8R end"), (None, "plain words"), (2, None)]
    assert _stage(spark, "secret scan", rows, data_dir) == {(1, "[SECRET] end"): 1, (None, "plain words"): 1, (2, None): 1}
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    assert dict(corpus_pipeline.STAGES)["token ids"](spark, docs, data_dir).count() == 3


def test_domains_of_hosts(spark):
    hosts = ["a.b.gov.uk", "www.example.com:8080", "user@x.example.org", "10.1.2.4", "10.1.2.4:80", "localhost", "", "com.br", "x.com.br"]
    rows = spark.createDataFrame([(h,) for h in hosts], "h string")
    got = rows.select(url_reputation.registered_domain(rows.h), url_reputation.suffix_of(rows.h)).collect()
    assert [tuple(r) for r in got] == [
        ("b.gov.uk", "gov.uk"), ("example.com", "com"), ("example.org", "org"), ("10.1.2.4", ""), ("10.1.2.4", ""),
        ("localhost", "localhost"), ("", ""), ("com.br", "br"), ("x.com.br", "com.br"),
    ]

"""The trie of conversations, compared with one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from changeflow.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(rows):
    """Every node by brute force over all prefixes."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [(r, t) for _, _, r, t in sorted(ts)] for c, ts in turns.items()}
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:depth])].append(conv)
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    children = {p: [q for q in below[p] if len(q) == len(p) + 1] for p in members}

    def saved(p):
        return (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0

    result = {}
    for p, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(p))
        result[convs[0], len(p)] = (
            members[p[:-1]][0] if p else None, len(convs), len(children[p]), sum(not children[q] for q in below[p]),
            sum(map(saved, below[p])), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return result


def built(spark, rows, **options):
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], f"{SCHEMA}, depth int, owner string")
    found = prefix_trie.conversation_trie(table, **options).collect()
    result = {(r[0], r[1]): tuple(r[2:]) for r in found}
    assert len(result) == len(found)
    return result


@pytest.mark.parametrize("chunk", [4, 4096])
def test_trie_equals_plain_version(spark, chunk):
    rng = random.Random(chunk)
    rows = []
    for conv in range(-5, 60):
        length = rng.choice([1, 2, 3, 5, 9, 30])
        rows += [(conv, t, rng.choice(["user", "bot"]) if t > 4 else "user", rng.choice(["é", "yes"])) for t in range(length)]
    assert built(spark, rows, chunk=chunk) == plain_trie(rows)


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "first"), (1, 0, None, "second"), (1, 0, None, "second"), (2, 5, "user", "first"),
        (2, 6, "", "second"), (3, 1, "user", None), (4, 1, "user", ""), (None, 0, "user", "nobody"), (70_000, 0, "user", ""),
        (9, -3, "user", "first"), (9, 10**12, "x" * 5000, "long " * 50_000),
    ]
    assert built(spark, rows) == plain_trie(rows)


def test_without_conversations(spark):
    assert built(spark, []) == {}


def test_conversation_without_turns_ends_at_the_root(spark):
    turns = spark.createDataFrame([(5, None, None, None), (6, 0, b"a", 3)], "conv_id bigint, pos bigint, item binary, n_bytes bigint")
    root = prefix_trie.prefix_trie(turns).where("depth = 0").first()
    assert (root["conv_id"], root["n_convs"], root["n_leaves"]) == (5, 2, 1)
    assert root["ends_sha256"] == hashlib.sha256(b"5").hexdigest()

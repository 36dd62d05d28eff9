"""Near-duplicate texts by SimHash fingerprints, compared around the anchors of a covering code.

A fingerprint of 64 bits is cut into three segments. If two fingerprints differ in
at most four bits, some segment differs in at most one. The first 15 bits of a
segment are covered by the Hamming code of that length: every word lies within one
bit of a code word. Code words, with each value of the segment's other bits, are
the anchors. A fingerprint goes to every anchor within the covering radius (one)
plus the segment's threshold (one), so two fingerprints that are close in a segment
meet at the anchor nearest to either.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.texts import map_texts, one_by_one
from changeflow.operators.graph import connected_components
from changeflow.session import run_folder

#: First bit and number of bits of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
CODE_BITS = 15

#: Most differing bits for which some segment has at most one.
MOST_BITS = 2 * len(SEGMENTS) - 1

#: The seed of Spark's own ``xxhash64``.
SEED = 42

#: Shingles whose bits are counted at a time.
SHINGLES_AT_A_TIME = 1 << 15

#: Anchors with more fingerprints are searched one by one instead of all together.
MANY = 64


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 without any word.

    A-Z are lower-cased; words are separated by white space of ASCII. A text with
    fewer words than a shingle counts as one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(itertools.islice(words, k, None) for k in range(shingle_words))))
        n = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED))
    for at in range(0, n, SHINGLES_AT_A_TIME):
        part = np.fromiter(hashes, np.uint64, min(SHINGLES_AT_A_TIME, n - at))
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """One row per input row: its id and ``print``, its fingerprint as a number."""

    def make():
        return one_by_one(lambda text: [(fingerprint(text, shingle_words),)])

    return map_texts(docs, make, {"print": "bigint"}, {"id": id_col}, text_col)


def anchor_offsets(bits: int) -> list[list[int]]:
    """For each syndrome of the Hamming code, the changes that lead to an anchor within two bits."""
    changes = [0, *(1 << i for i in range(bits)), *((1 << i) | (1 << j) for i in range(bits) for j in range(i))]
    by_syndrome: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for change in changes:
        syndrome = 0
        for i in range(CODE_BITS):
            syndrome ^= (i + 1) * (change >> i & 1)
        by_syndrome[syndrome].append(change)
    return by_syndrome


def _anchors(value: Column) -> Column:
    """All anchors of a fingerprint, each with its segment's number in the top bits."""

    def of_segment(number: int, first: int, bits: int) -> Column:
        segment = F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << bits) - 1))
        syndrome = F.lit(0)
        for k in range(4):
            covered = sum(1 << i for i in range(CODE_BITS) if (i + 1) >> k & 1)
            syndrome = syndrome + (F.bit_count(segment.bitwiseAND(F.lit(covered))) % 2) * (1 << k)
        offsets = F.array(*[F.array(*[F.lit(c) for c in row]) for row in anchor_offsets(bits)])
        return F.transform(
            F.get(offsets, syndrome.cast("int")),
            lambda change: segment.bitwiseXOR(change.cast("bigint")) + F.lit(number << 32),
        )

    return F.concat(*[of_segment(n, first, bits) for n, (first, bits) in enumerate(SEGMENTS)])


def _spread(links: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """The smallest place that each of n places is linked to, directly or through others."""
    a, b = links
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _search(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of one large group: those found leave the search, so close groups shrink at once."""
    rest = prints
    while len(rest):
        root, rest = rest[0], rest[1:]
        open_ends = [root]
        while open_ends and len(rest):
            near = np.bitwise_count(rest ^ open_ends.pop()) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                open_ends.extend(found)
                yield found, np.full(len(found), root)


def link_groups(anchors: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the close fingerprints of each anchor, at most one per fingerprint and anchor."""
    n = len(anchors)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    sizes = np.diff(np.append(first, n))
    at = np.flatnonzero(np.repeat(sizes <= MANY, sizes))
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for step in range(1, MANY):
        at = at[at + step < n]
        at = at[anchors[at + step] == anchors[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        a.append(near)
        b.append(near + step)
    label = _spread((np.concatenate(a), np.concatenate(b)), n)
    linked = np.flatnonzero(label != np.arange(n))
    members, roots = [prints[linked]], [prints[label[linked]]]
    for start, size in zip(first[sizes > MANY], sizes[sizes > MANY]):
        for member, root in _search(prints[start : start + size], max_bits):
            members.append(member)
            roots.append(root)
    return np.concatenate(members), np.concatenate(roots)


def linked_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Not every close pair is listed, but every close pair is connected through
    links. ``prints`` has the distinct fingerprints in the column ``print``.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be from 0 to {MOST_BITS}")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_anchors, held_prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def linked(anchors: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            if len(anchors):
                ends = link_groups(anchors, prints, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(e.view(np.int64)) for e in ends], names=["a", "b"])

        for batch in batches:
            anchors = np.append(held_anchors, batch.column(0).to_numpy())
            prints = np.append(held_prints, batch.column(1).to_numpy().view(np.uint64))
            # The last anchor may go on in the next batch.
            whole = np.searchsorted(anchors, anchors[-1]) if len(anchors) else 0
            yield from linked(anchors[:whole], prints[:whole])
            held_anchors, held_prints = anchors[whole:], prints[whole:]
        yield from linked(held_anchors, held_prints)

    dealt = prints.select(F.explode(_anchors(F.col("print"))).alias("anchor"), "print")
    return dealt.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id that can be reached over fingerprints that
    differ in at most ``max_bits`` bits. Texts without words, null ones included,
    have fingerprint zero and are linked like any other. Equal fingerprints are
    compared once. Repeated rows are kept; a null id is in a component but never names
    it, unless all its ids are null.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    fingerprints(docs, shingle_words, id_col, text_col).write.parquet(f"{folder}/prints")
    rows = spark.read.parquet(f"{folder}/prints")
    firsts = rows.groupBy("print").agg(F.min("id").alias("first"))
    groups = connected_components(linked_prints(firsts.select("print"), max_bits))
    named = firsts.join(groups.withColumnRenamed("vertex", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("group")
    )
    named.write.parquet(f"{folder}/groups")
    named = spark.read.parquet(f"{folder}/groups")
    names = named.groupBy("group").agg(F.min("first").alias("component_id"))
    component = named.join(names, "group").select("print", "component_id")
    return rows.join(component, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )

"""Reject texts that are mostly junk or mostly lines that their host repeats everywhere.

Lines are normalised and hashed, and for each host the documents that carry a line are
counted. Lines in a large enough share of them are boilerplate and are removed; a text
that keeps too little is rejected. Exact copies count as one document, so a page that was
stored a thousand times does not make boilerplate of its own text.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.texts import map_texts, one_by_one
from changeflow.llm.url_reputation import LOWER, UPPER
from changeflow.session import run_folder

SYMBOLS = re.compile(r"[#*$%&|<>]")

#: Words in a window whose repetition counts.
WINDOW = 8

#: A text fails on its own with fewer words, or with a larger percentage of repeated words.
LEAST_WORDS = 20
MOST_REPEATED = 30

#: A line is boilerplate in this share of a host's documents, but never in fewer than the least
#: number. A share holds for hosts of any size: short ordinary lines recur more in larger ones.
BOILERPLATE_SHARE = 0.05
LEAST_DOCUMENTS = 5

#: Share of its words that a text must keep when boilerplate lines are removed.
LEAST_KEPT = 0.5

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in some window of ``size`` words which the text has more than once."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(size):
        windows = (windows ^ codes[k : k + n]) * MULTIPLIER
        windows ^= windows >> np.uint64(29)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + size] -= 1
    return int((np.cumsum(edges) > 0).sum())


def line_hash(line: Column) -> Column:
    """Hash of a line with A-Z lower-cased and white space joined, equal to the one of :func:`measure`."""
    joined = F.regexp_replace(F.translate(line, UPPER, LOWER), r"[\x20\x09-\x0D]+", " ")
    return F.xxhash64(F.trim(joined))


def measure(text: str) -> tuple:
    """Word and line figures of a text, and its different lines as hashes with their words."""
    words = text.encode().split()
    seen: set[str] = set()
    n_dup_lines = 0
    line_words: dict[int, int] = {}
    for line in text.split("\n"):
        parts = line.encode().lower().split()
        if not parts:
            continue
        if line in seen:
            n_dup_lines += 1
        seen.add(line)
        h = xxhash.xxh64_intdigest(b" ".join(parts), 42)
        h -= (h >> 63) << 64
        line_words[h] = line_words.get(h, 0) + len(parts)
    word_chars = len(b"".join(words).decode())
    return (
        len(words), word_chars, len(SYMBOLS.findall(text)), n_dup_lines, repeated_words(words),
        list(line_words), list(line_words.values()), xxhash.xxh64_intdigest(text.encode()) >> 1,
    )


FIELDS = {
    "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
    "n_repeat_words": "bigint", "lines": "array<bigint>", "line_words": "array<bigint>", "text_hash": "bigint",
}
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_texts(
    docs: DataFrame,
    host_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    boilerplate_share: float = BOILERPLATE_SHARE,
    least_documents: int = LEAST_DOCUMENTS,
) -> DataFrame:
    """One row per input row: its id, figures, ``base_failed``, ``kept`` and ``removed_lines``.

    ``base_failed`` is true for texts with too few words or too many repeated ones.
    ``removed_lines`` has the hashes of the text's boilerplate lines (see
    :func:`without_lines`). A null text counts as empty and fails; a null host is a host
    of its own. Rows with the same text are kept and count as one document.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "lines")

    def make():
        return one_by_one(lambda text: [measure(text)])

    measured = map_texts(docs, make, FIELDS, {"id": id_col, "host": host_col}, text_col)
    measured.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)

    entry = F.explode(F.arrays_zip("lines", "line_words"))
    lines = rows.select("row", "host", "text_hash", entry.alias("entry")).select(
        "row", "host", "text_hash", F.col("entry.lines").alias("line"), F.col("entry.line_words").alias("words")
    )
    hosts = rows.select(F.col("host").alias("sized_host"), "text_hash").distinct().groupBy("sized_host").agg(
        F.count("*").alias("host_documents")
    )
    common = (
        lines.groupBy("host", "line").agg(F.count_distinct("text_hash").alias("documents"))
        .where(F.col("documents") >= least_documents)
        .join(hosts, F.col("host").eqNullSafe(F.col("sized_host")))
        .where(F.col("documents") >= boilerplate_share * F.col("host_documents"))
        .select(F.col("host").alias("common_host"), F.col("line").alias("common_line"))
    )
    is_common = (F.col("line") == F.col("common_line")) & F.col("host").eqNullSafe(F.col("common_host"))
    removed = lines.join(common, is_common).groupBy("row").agg(
        F.sum("words").alias("removed"), F.collect_list("line").alias("removed_lines")
    )
    n = F.col("n_words")
    base_failed = (n < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * n)
    left = n - F.coalesce("removed", F.lit(0))
    return rows.select("row", "id", *FIGURES).join(removed, "row", "left").select(
        F.col("id").alias(id_col), *FIGURES, base_failed.alias("base_failed"),
        (~base_failed & (left >= LEAST_KEPT * n)).alias("kept"),
        F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"),
    )


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines whose hashes are in ``removed``."""
    kept = F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(removed, line_hash(line)))
    return F.when(F.size(removed) > 0, F.array_join(kept, "\n")).otherwise(text)

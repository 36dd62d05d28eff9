"""Find benchmark items in texts, also when their numbers, names or units were changed.

Texts and items become templates: numbers, capitalised words and units turn into
typed placeholders. Windows of template tokens are hashed and joined. Windows with few
plain words would match almost anything as templates, so their literal tokens are hashed
instead; beside a matching template they count as part of it. An item shorter than a window
is hashed whole, as it stands. Matches with
the same distance between their places in text and item are aligned; the passage is
the longest stretch of them in which every value of the item has one new value. Two
values may become equal, and a change outside of the stretch does not count against it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.texts import map_texts, one_by_one
from changeflow.session import run_folder

TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+")

#: Unit words and signs that a re-worded question may exchange.
UNITS = frozenset(
    "mm cm km inch inches feet foot yard yards mile miles metre metres meter meters "
    "mg kg gram grams ounce ounces pound pounds ton tons litre litres liter liters gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees".split()
)

NUMBER, NAME, UNIT = 1, 2, 3

#: Tokens in a window, and how many of them must be plain words for it to match as a template.
WINDOW = 8
PLAIN_WORDS = 4

#: Items with fewer tokens than this could stand in any text and are not searched for; those between it
#: and a window are found where they stand word for word.
LEAST_TOKENS = 4

#: Tokens in a row that make a passage; shorter items must match as a whole.
PASSAGE = 13

#: Tokens kept on both sides of a window: all that a passage around it can need.
MARGIN = PASSAGE - WINDOW

#: Bits of the filter that keeps windows without any counterpart out of the join. Its size
#: is fixed (4 MB): with more benchmark windows it only lets more of them through to the join.
FILTER_BITS = 1 << 25

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenCodes(dict):
    """A hash of each token whose last two bits are its placeholder's type, or 0 for a plain word."""

    def __missing__(self, token: str) -> int:
        if token[0].isdigit():
            kind = NUMBER
        elif token.lower() in UNITS:
            kind = UNIT
        elif token[0].isupper():
            kind = NAME
        else:
            kind = 0
        code = xxhash.xxh64_intdigest(token) & ~3 | kind
        if len(self) > 500_000:
            self.clear()
        self[token] = code
        return code


def window_hashes(codes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """A hash of every run of ``size`` codes."""
    n = len(codes) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        total = (total ^ codes[k : k + n]) * MULTIPLIER
        total ^= total >> np.uint64(29)
    return total


def text_windows(text: str, codes: TokenCodes) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Tokens, and for every window its hash and whether it is one of a template."""
    tokens = TOKEN.findall(text)
    literal = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
    kind = literal & np.uint64(3)
    hashes = window_hashes(np.where(kind > 0, kind, literal))
    plain = np.append(0, np.cumsum(kind == 0))
    is_template = plain[WINDOW:] - plain[:-WINDOW] >= PLAIN_WORDS if len(hashes) else np.empty(0, bool)
    if not is_template.all():
        hashes = np.where(is_template, hashes, window_hashes(literal))
    return tokens, hashes, is_template


#: ``text_hash`` tells different texts with the same id apart. ``before`` and ``tokens`` are the
#: tokens ahead of the window, nearest first, and those from its start on, each with the margin.
WINDOW_FIELDS = {
    "text_hash": "bigint", "n_windows": "bigint", "place": "bigint", "hash": "bigint", "is_template": "boolean",
    "before": "array<string>", "tokens": "array<string>",
}


def _rows(text: str, tokens: list[str], hashes: np.ndarray, is_template: np.ndarray, at: np.ndarray) -> Iterator[tuple]:
    if len(at):
        text_hash = xxhash.xxh64_intdigest(text.encode()) >> 1
        for i, h, t in zip(at.tolist(), hashes[at].view(np.int64).tolist(), is_template[at].tolist()):
            before = tokens[max(i - MARGIN, 0) : i][::-1] if t else []
            yield text_hash, len(hashes), i, h, t, before, tokens[i : i + WINDOW + (MARGIN if t else 0)]


def _short_rows(text: str, tokens: list[str], hashes: np.ndarray, at: np.ndarray, size: int) -> Iterator[tuple]:
    """Rows of windows that are whole short items; they have no window count."""
    if len(at):
        text_hash = xxhash.xxh64_intdigest(text.encode()) >> 1
        for i, h in zip(at.tolist(), hashes[at].view(np.int64).tolist()):
            yield text_hash, 0, i, h, False, [], tokens[i : i + size]


def short_windows(tokens: Sequence[str], size: int, codes: TokenCodes) -> np.ndarray:
    """A hash of every run of ``size`` literal tokens, for items that are shorter than a window."""
    literal = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
    return window_hashes(literal ^ np.uint64(size), size)


def same_template(was: Sequence[str], now: Sequence[str], codes: TokenCodes) -> int:
    """Tokens at the start of two lists that are equal, or two values of the same type."""
    for n, (a, b) in enumerate(zip(was, now)):
        if a != b and (not codes[a] & 3 or codes[a] & 3 != codes[b] & 3):
            return n
    return min(len(was), len(now))


def widened(match: Sequence, codes: TokenCodes) -> Iterator[tuple[int, Sequence[str], Sequence[str]]]:
    """All windows around a matching one that have the same template, each as in :func:`longest_passage`."""
    place, was_before, was, now_before, now = match
    back = same_template(was_before, now_before, codes)
    ahead = same_template(was, now, codes)
    was, now = ([*before[:back][::-1], *tokens[:ahead]] for before, tokens in ((was_before, was), (now_before, now)))
    for k in range(back + ahead - WINDOW + 1):
        yield place - back + k, was[k : k + WINDOW], now[k : k + WINDOW]


def longest_passage(matches: Iterable[tuple[int, Sequence[str], Sequence[str]]]) -> tuple[int, int]:
    """Windows in the longest consistent stretch of aligned matches, and the values changed in it.

    A match is its place in the item, the item's tokens there and the text's tokens.
    Of stretches with equally many windows, the one with the fewest changed values counts.
    """
    windows = {place: (was, now) for place, was, now in matches}
    pairs = {place + k: pair for place, window in windows.items() for k, pair in enumerate(zip(*window))}
    starts = sorted(windows)
    latest: dict[str, tuple[str, int]] = {}
    first = ended = 0
    stretches = []
    for at in sorted(pairs):
        was, now = pairs[at]
        value, seen = latest.get(was, (now, at))
        if value != now:
            first = max(first, seen + 1)
        latest[was] = now, at
        while ended < len(starts) and starts[ended] + WINDOW - 1 <= at:
            ended += 1
        stretches.append((max(ended - bisect_left(starts, first), 0), first, at))
    most = max(n for n, _, _ in stretches)
    ends = {first: at for n, first, at in reversed(stretches) if n == most}
    changed = (
        len({pair for at, pair in pairs.items() if first <= at <= end and pair[0] != pair[1]})
        for first, end in ends.items()
    )
    return most, min(changed)


def _filter_places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS.bit_length() + 1)).astype(np.int64)


def _window_filter(windows: DataFrame) -> np.ndarray:
    """A bit for each value that the top bits of a window's hash take."""
    shift = 64 - FILTER_BITS.bit_length() + 1
    place = F.shiftrightunsigned("hash", shift)
    words = windows.select(
        F.shiftright(place, 5).cast("int").alias("word"), F.expr("1L").alias("one"), (place % 32).cast("int").alias("bit")
    ).groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    for word, bits in words.toPandas().itertuples(index=False):
        table[word] = bits
    return table


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per text and benchmark item found in it; clean texts have no row.

    ``n_tokens`` is the length of the longest passage and ``n_changed`` the number of
    different slot values in it that were replaced (0: an exact copy). Items with
    fewer tokens than a window are only found unchanged. Items with fewer than
    ``LEAST_TOKENS``, null and empty texts and items match nothing. Rows
    with a null id are searched together under the null id. Repeated rows count once.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "decontamination")

    def all_windows():
        codes = TokenCodes()

        def judge(text: str) -> Iterable[tuple]:
            tokens, hashes, is_template = text_windows(text, codes)
            if LEAST_TOKENS <= len(tokens) < WINDOW:
                return _short_rows(text, tokens, short_windows(tokens, len(tokens), codes), np.arange(1), len(tokens))
            return _rows(text, tokens, hashes, is_template, np.arange(len(hashes)))

        return one_by_one(judge)

    map_texts(benchmark, all_windows, WINDOW_FIELDS, {"item": item_id_col}, item_text_col).write.parquet(
        f"{folder}/windows"
    )
    windows = spark.read.parquet(f"{folder}/windows")
    known = spark.sparkContext.broadcast(_window_filter(windows))
    lengths = [r[0] for r in windows.where("n_windows = 0").select(F.size("tokens")).distinct().collect()]

    def known_windows():
        codes = TokenCodes()

        def judge(text: str) -> Iterable[tuple]:
            tokens, hashes, is_template = text_windows(text, codes)
            yield from _rows(text, tokens, hashes, is_template, found(hashes))
            for size in lengths:
                short = short_windows(tokens, size, codes)
                yield from _short_rows(text, tokens, short, found(short), size)

        def found(hashes: np.ndarray) -> np.ndarray:
            place = _filter_places(hashes)
            return np.flatnonzero(known.value[place >> 5] >> (place & 31).astype(np.uint32) & np.uint32(1) > 0)

        return one_by_one(judge)

    candidates = map_texts(docs, known_windows, WINDOW_FIELDS, {"id": id_col}, text_col)
    item = windows.select(
        "item", "hash", "is_template", F.col("text_hash").alias("item_hash"), "n_windows",
        F.col("place").alias("item_place"), F.col("before").alias("was_before"), F.col("tokens").alias("was"),
    )
    aligned = candidates.drop("n_windows").join(item, ["hash", "is_template"]).groupBy(
        "id", "text_hash", "item", "item_hash", "n_windows", (F.col("place") - F.col("item_place")).alias("shift")
    ).agg(F.collect_set(F.struct("item_place", "was_before", "was", "before", "tokens")).alias("matches"))
    token_codes = TokenCodes()

    @F.udf("matched bigint, kept int")
    def passage(matches, n_windows):
        if not n_windows:
            return (len(matches[0].was) - WINDOW + 1, 0) if matches[0].was == matches[0].tokens else None
        matched, changed = longest_passage(w for m in matches for w in widened(m, token_codes))
        return (matched, -changed) if matched >= min(PASSAGE - WINDOW + 1, n_windows) else None

    best = F.max(passage("matches", "n_windows")).alias("best")
    return aligned.groupBy("id", "item").agg(best).where(F.col("best").isNotNull()).select(
        F.col("id").alias(id_col), F.col("item").alias(item_id_col),
        (F.col("best.matched") + WINDOW - 1).alias("n_tokens"), (-F.col("best.kept")).alias("n_changed"),
    )

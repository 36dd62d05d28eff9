"""Find credentials in texts: known shapes, and strings whose characters look random.

Everything runs in Spark expressions. The known shapes are regular expressions.
For the rest, each run of characters of one class (hexadecimal, base64) is a
candidate; a window slides over it, and character counts are updated for the one
character that enters and the one that leaves. A candidate counts as a secret when
the Shannon entropy of some window reaches the limit of its class, unless the string is
made of words, as paths and file names are, or an allow-list pattern explains it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.arrays import let, running

ASSIGNMENT = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX_RUN = r"[0-9a-f]{16,}"

#: Characters that an assigned value and an access key need at least.
ASSIGNED_CHARS = 12
ACCESS_KEY_CHARS = 18

#: Span kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CharacterClass:
    """Characters that random keys are written in, and the entropy from which a window looks random.

    ``mixed_bits`` holds for strings with lower and upper case. Few words are written so,
    and many windows of random keys stay well below the highest possible entropy.
    """

    kind: str
    pattern: str
    alphabet: str
    min_bits: float
    mixed_bits: float


LETTERS_AND_DIGITS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
CLASSES = (
    CharacterClass("entropy_hex", "[0-9A-Fa-f]", "0123456789abcdefABCDEF", 3.0, 3.0),
    CharacterClass("entropy_base64", "[A-Za-z0-9+/=_-]", LETTERS_AND_DIGITS + "+/=_-", 3.9, 3.5),
)

#: Characters in a window; shorter strings are no candidates.
WINDOW = 20

#: Words of two letters that joined names such as ``convertToStringOrNothing`` hold.
SHORT_WORDS = "An|As|At|Be|By|Do|Go|Id|If|In|Is|It|My|No|Of|On|Or|So|To|Up|Us|We"

#: Parts of paths, file names and identifiers: words, also joined ones, and whatever stands alone between signs.
WORDING = (
    r"(?<![A-Za-z0-9])(?:[A-Za-z]{1,2}[0-9]*|[0-9]+)(?![A-Za-z0-9])|[A-Z][a-z]{2,}|[a-z]{3,}|[A-Z]{3,}(?![a-z])"
    f"|(?:{SHORT_WORDS})(?![a-z])"
)

#: What is left of a string without its wording if it is none but words: signs, and one short number in a word.
UNWORDED = "^[^A-Za-z0-9]*(?:[0-9]{1,4}[^A-Za-z0-9]*)?$"

#: Strings that look random but are no secrets: those without any letter, or without any digit
#: unless their case changes more often than in joined words, counting sequences, and
#: placeholders of documentation.
ALLOWED = (
    f"^(?!(?:.*(?!{SHORT_WORDS})[A-Z][a-z](?=[A-Z])){{2}})[^0-9]*$",
    "^[^A-Za-z]*$",
    "(?i)example|sample|placeholder|dummy|xxxx",
    "(?i)0123456789|abcdefgh",
)


def _matches(text: Column, pattern: str) -> Column:
    """Non-overlapping matches with their places: array of (value, start, end), null where none."""

    def placed(hits: Column, gaps: Column) -> Column:
        steps = F.transform(hits, lambda h, i: F.length(F.get(gaps, i)) + F.length(h))
        ends = running(steps, F.lit(0), lambda a, b: a + b)
        return F.zip_with(
            hits,
            ends,
            lambda h, e: F.struct(h.alias("value"), (e - F.length(h)).alias("start"), e.alias("end")),
        )

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    return F.when(text.rlike(pattern), let(hits, lambda h: let(gaps, lambda g: placed(h, g))))


def highest_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any window of a string over ``alphabet``.

    Zero for strings shorter than the window. The fold keeps the counts of the
    current window and the sum of ``c * log2(c)`` over them, and changes both
    only for the characters that enter and leave.
    """
    weights = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    empty = F.struct(
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
    )

    def slide(state: Column, x: Column) -> Column:
        enters, leaves = x["enters"], x["leaves"]
        same = enters == leaves
        was_in = F.get(state["counts"], enters - 1)
        was_out = F.get(state["counts"], leaves - 1)
        total = (
            F.when(same, state["total"])
            .when(
                leaves > 0,
                state["total"] - F.get(weights, was_out) + F.get(weights, was_out - 1)
                + F.get(weights, was_in + 1) - F.get(weights, was_in),
            )
            .otherwise(state["total"] + F.get(weights, was_in + 1) - F.get(weights, was_in))
        )
        counts = F.transform(
            state["counts"],
            lambda c, i: c + (i == enters - 1).cast("int") - (i == leaves - 1).cast("int"),
        )
        return let(
            total,
            lambda t: F.struct(
                counts.alias("counts"),
                t.alias("total"),
                F.when(x["full"], F.greatest(state["best"], F.lit(math.log2(window)) - t / window))
                .otherwise(state["best"])
                .alias("best"),
            ),
        )

    def moves(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda c, i: F.struct(
                c.alias("enters"),
                F.when(i >= window, F.get(codes, i - window)).otherwise(0).alias("leaves"),
                (i >= window - 1).alias("full"),
            ),
        )

    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c))
    return let(codes, lambda k: F.aggregate(moves(k), empty, slide, lambda state: state["best"]))


def _random_looking(text: Column, cls: CharacterClass, allowed: Sequence[str]) -> Column:
    candidates = _matches(text, f"{cls.pattern}{{{WINDOW},}}")

    def is_secret(c: Column) -> Column:
        explained = F.regexp_replace(c["value"], WORDING, "").rlike(UNWORDED)
        for pattern in allowed:
            explained = explained | c["value"].rlike(pattern)
        mixed = c["value"].rlike("[a-z]") & c["value"].rlike("[A-Z]")
        least = F.when(mixed, cls.mixed_bits).otherwise(cls.min_bits)
        return F.when(explained, False).otherwise(highest_entropy(c["value"], cls.alphabet) >= least)

    return F.filter(candidates, is_secret)


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Spans (start, rank, end, kind) of all secrets in a text that is not null.

    Places count code points from 0, the end excluded. Spans are sorted by start,
    then by kind in the order of ``BASE_KINDS`` and ``CLASSES``. Spans of different
    kinds may overlap.
    """
    found = {
        "assign": F.filter(
            _matches(text, ASSIGNMENT),
            lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT, 2)) >= ASSIGNED_CHARS,
        ),
        "access": F.filter(_matches(text, ACCESS_KEY), lambda m: F.length(m["value"]) >= ACCESS_KEY_CHARS),
        "hex": _matches(text, HEX_RUN),
    }
    found |= {cls.kind: _random_looking(text, cls, allowed) for cls in CLASSES}

    def labelled(matches: Column, rank: int, kind: str) -> Column:
        spans = F.transform(
            matches,
            lambda m: F.struct(
                m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")
            ),
        )
        return F.coalesce(spans, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))

    return F.array_sort(F.concat(*[labelled(m, r, k) for r, (k, m) in enumerate(found.items())]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, its text, and ``spans`` as in :func:`secret_spans`.

    A null text counts as empty and has no spans; repeated rows and null ids are kept
    as they are; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = secret_spans(F.col("text"))
    return rows.select(F.col("id").alias(id_col), F.col("text").alias(text_col), spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every stretch covered by spans replaced by one ``mark``."""

    def cut(ends: Column) -> Column:
        def before(s: Column, i: Column) -> Column:
            last = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            gap = s["start"] - last
            return F.when(
                (gap > 0) | (i == 0), F.concat(F.substring(text, last + 1, F.greatest(gap, F.lit(0))), F.lit(mark))
            ).otherwise("")

        rest = F.substring(text, F.element_at(ends, -1) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(spans, before), ""), rest)

    ends = running(F.transform(spans, lambda s: s["end"]), F.lit(0), lambda a, b: F.greatest(a, b))
    return F.when(F.size(spans) > 0, let(ends, cut)).otherwise(text)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with all secrets in the text replaced by a mark."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    clean = let(secret_spans(text), lambda spans: redact(text, spans))
    return docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), clean))

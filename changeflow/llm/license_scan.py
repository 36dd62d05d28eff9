"""Find licence notices and identifier tags in texts, and rate how freely a text may be used.

One Aho-Corasick automaton finds all notice phrases as runs of whole words. Texts with
an identifier tag are read again for its licence expression, such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-4.0``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import ahocorasick
from pyspark.sql import DataFrame

from changeflow.llm.texts import map_texts, one_by_one

#: Notice phrases that every scan counts, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further phrases that only add labels.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
EXPRESSION = re.compile(r"(?i)spdx-license-identifier:[ \t]*([A-Za-z0-9.+() \t-]+)")
SYMBOL = re.compile(r"[()]|[A-Za-z0-9.+-]+")

#: How freely a text may be used under a licence, by the start of its label; the longest start counts.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 0.95, "isc": 0.95, "bsd": 0.95, "apache": 0.9,
    "cc-by": 0.9, "mpl": 0.6, "cc-by-sa": 0.6, "lgpl": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2,
    "cc-by-nc": 0.2, "reserved": 0.0,
}
UNKNOWN = 0.5

#: Starts of further licence identifiers, of which only the name is reported.
OTHER_LICENSES = (
    "afl", "artistic", "bsl", "cddl", "cecill", "cpl", "ecl", "epl", "eupl", "gfdl", "hpnd", "licenseref", "ms-pl", "ms-rl",
    "ncsa", "odbl", "ofl", "openssl", "osl", "php", "postgresql", "psf", "python", "ruby", "upl", "vim", "w3c", "wtfpl", "zlib",
    "zpl",
)

#: Binding strength of the operators of a licence expression.
OPERATORS = {"or": 1, "and": 2, "with": 3}

#: Bytes that separate words become spaces, A-Z become a-z; all bytes of other scripts belong to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def freedom(label: str) -> float:
    """How freely a text under a licence may be used, from 0 to 1."""
    starts = [s for s in FREEDOM if label.startswith(s)]
    return FREEDOM[max(starts, key=len)] if starts else UNKNOWN


def is_license(symbol: str) -> bool:
    """Whether a lower-case word is a licence identifier, such as ``gpl-2.0-only``."""
    return any(symbol.removesuffix("+") == s or symbol.startswith(f"{s}-") for s in (*FREEDOM, *OTHER_LICENSES))


def expression_start(symbols: Iterable[str]) -> list[str]:
    """The longest start of some lower-case words and brackets that is a licence expression."""
    read: list[str] = []
    depth = complete = 0
    before = "or"
    for symbol in symbols:
        operand_next = before in OPERATORS or before == "("
        if symbol == "(":
            fits = operand_next and before != "with"
            depth += 1
        elif symbol == ")":
            fits = not operand_next and depth > 0
            depth -= 1
        elif symbol in OPERATORS:
            fits = not operand_next
        else:
            fits = operand_next and ("exception" in symbol if before == "with" else is_license(symbol))
        if not fits:
            break
        read.append(symbol)
        before = symbol
        if depth == 0 and symbol not in OPERATORS:
            complete = len(read)
    return read[:complete]


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """Licences of an expression and its freedom; null when it is not well formed.

    Operators wait on a stack until a weaker one or a bracket comes. ``and`` is as free
    as its stricter side, ``or`` as its freer one; an exception after ``with`` lifts half
    of the licence's restrictions.
    """
    labels: list[str] = []
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"or": max, "and": min, "with": lambda a, _: (1 + a) / 2}[operator](left, right))

    operand_next = True
    try:
        for symbol in SYMBOL.findall(expression.lower()):
            if symbol == "(" and operand_next:
                waiting.append(symbol)
            elif symbol == ")" and not operand_next:
                while waiting[-1] != "(":
                    apply()
                waiting.pop()
            elif symbol in OPERATORS and not operand_next:
                while waiting and OPERATORS.get(waiting[-1], 0) >= OPERATORS[symbol]:
                    apply()
                waiting.append(symbol)
                operand_next = True
            elif symbol not in OPERATORS and symbol not in "()" and operand_next:
                if not (waiting and waiting[-1] == "with"):
                    labels.append(symbol)
                values.append(freedom(symbol))
                operand_next = False
            else:
                return None
        while waiting:
            apply()
    except IndexError:
        return None
    return (labels, values[0]) if len(values) == 1 and not operand_next else None


def _automaton() -> ahocorasick.Automaton:
    """Phrases between spaces, so that they only match whole words."""
    automaton = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *MORE_PHRASES, TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _expressions(text: str) -> Iterable[tuple[list[str], float]]:
    for found in EXPRESSION.finditer(text):
        # A tag may be followed by other words.
        symbols = (symbol[0] for symbol in SYMBOL.finditer(found[1].lower()))
        if start := expression_start(symbols):
            yield evaluate(" ".join(start))


def scan(text: str, automaton: ahocorasick.Automaton) -> tuple:
    """Word count, places of base phrases, labels and score of a text."""
    words = text.encode().translate(WORD_BYTES).split(b" ")
    words = [w for w in words if w]
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, scores = [], set(), set(), []
    tagged = False
    counted_to = word = 0
    for end, phrase in automaton.iter(line):
        if phrase == TAG:
            tagged = True
            continue
        if phrase in BASE_PHRASES:
            start = end - len(phrase) - 1
            # Phrases are found by their ends, so a start may lie a little before the last one.
            word += line.count(" ", counted_to, start) if start >= counted_to else -line.count(" ", start, counted_to)
            counted_to = start
            starts.append(word)
            base.add(BASE_PHRASES[phrase])
        label = BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase]
        labels.add(label)
        scores.append(freedom(label))
    if tagged:
        for names, value in _expressions(text):
            labels.update(names)
            scores.append(value)
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=0.0),
    )


FIELDS = {
    "n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
    "base_labels": "string", "labels": "string", "score": "double",
}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_words``, places of base phrases, labels and ``score``.

    Words are runs of letters and digits, A-Z lower-cased. ``n_base`` counts the places
    where a base phrase stands, ``first_word`` and ``last_word`` are their smallest and
    largest word number (null without any). ``score`` is the freedom of the strictest
    licence found, 0 where there is none. A null text counts as empty. Repeated rows and
    null ids are kept.
    """

    def make():
        automaton = _automaton()
        return one_by_one(lambda text: [scan(text, automaton)])

    return map_texts(docs, make, FIELDS, {id_col: id_col}, text_col)

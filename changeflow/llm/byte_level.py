"""Byte-level BPE vocabularies: splitting texts into pre-tokens and merging their bytes in batches."""

from __future__ import annotations

import heapq
import itertools
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from tokenizers import pre_tokenizers

#: Ranges of code points whose letters and numbers are the same in all Unicode versions in use.
#: Texts with other characters are split by the tokenizer library itself.
SETTLED = ((0x0000, 0x052F), (0x2010, 0x206F), (0x20A0, 0x20BF), (0x3000, 0x30FF), (0x4E00, 0x9FA5), (0xAC00, 0xD7A3))
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _ranges(bounds: Iterable[tuple[int, int]]) -> str:
    return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in bounds)


def _settled(category: str) -> str:
    """The settled characters of a general category, such as L for letters, as ranges of a pattern."""
    codes = [c for a, b in SETTLED for c in range(a, b + 1) if unicodedata.category(chr(c))[0] == category]
    runs = itertools.groupby(enumerate(codes), lambda x: x[1] - x[0])
    return _ranges((run[0][1], run[-1][1]) for run in (list(g) for _, g in runs))


LETTER, NUMBER = _settled("L"), _settled("N")
UNSETTLED = re.compile(f"[^{_ranges(SETTLED)}]")
SPLIT = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class TextSplitter:
    """Split a text into special tokens and pre-tokens, as the vocabulary file asks."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        split = spec["pre_tokenizer"]
        if split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only plain byte-level vocabularies are supported")
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that take in the text around them are not supported")
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        self._library = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def _plain(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self._library.pre_tokenize_str(text)]
        return SPLIT.findall(text)

    def split(self, text: str) -> list[str]:
        """Special tokens and pre-tokens in text order; joined, they give the text."""
        if self._special is None or not any(s in text for s in self.specials):
            return self._plain(text)
        parts = self._special.split(text)
        return [p for part in parts if part for p in ([part] if part in self.specials else self._plain(part))]


class ByteTable:
    """One byte string per token id, looked up for many ids at once."""

    def __init__(self, values: Sequence[bytes]):
        self._bytes = np.frombuffer(b"".join(values), np.uint8)
        self._sizes = np.array([len(v) for v in values], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def join(self, ids: np.ndarray, at_a_time: int = 1 << 18) -> Iterator[bytes]:
        """The byte strings of all ids, joined, in pieces of bounded size."""
        for i in range(0, len(ids), at_a_time):
            part = ids[i : i + at_a_time]
            sizes = self._sizes[part]
            before = np.cumsum(sizes) - sizes
            places = np.arange(int(sizes.sum())) + np.repeat(self._starts[part] - before, sizes)
            yield self._bytes[places].tobytes()


#: Bytes from which a word is merged by itself, since every common round would pass over all of it.
LONG_WORD = 2048


class MergeTable:
    """Merge rules of a vocabulary as sorted arrays, applied to many words in common rounds."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab: dict[str, int] = spec["model"]["vocab"]
        ids = vocab | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max(ids.values()) + 1
        symbols = byte_symbols()
        self._byte_ids = np.array([vocab[s] for s in symbols], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks, self._made = keys[order], order.astype(np.int64), made[order]
        self._none = len(merges)
        byte_of = {s: b for b, s in enumerate(symbols)}
        special = {t["content"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * self.size
        for token, i in ids.items():
            self.token_bytes[i] = token.encode() if token in special else bytes(map(byte_of.__getitem__, token))

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols, and its place in the table; pairs without a rule come last."""
        key = left * self.size + right
        place = np.minimum(np.searchsorted(self._keys, key), self._none - 1)
        return np.where(self._keys[place] == key, self._ranks[place], self._none), place

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Token ids of one long word.

        Pairs wait by rank, so a round only touches the places of the lowest rank and the
        pairs that its merges make. The time grows with the merges, not with the rounds.
        """
        symbol = self._byte_ids[np.frombuffer(word, np.uint8)]
        n = len(symbol)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def wait(at: np.ndarray) -> None:
            rank, _ = self._ranks_of(symbol[at], symbol[after[at]])
            at, rank = at[rank < self._none], rank[rank < self._none]
            order = np.argsort(rank, kind="stable")
            found, starts = np.unique(rank[order], return_index=True)
            for r, places in zip(found.tolist(), np.split(at[order], starts[1:])):
                if r not in waiting:
                    waiting[r] = []
                    heapq.heappush(ranks, r)
                waiting[r].append(places)

        wait(np.arange(n - 1))
        alive = np.ones(n, bool)
        while ranks:
            lowest = heapq.heappop(ranks)
            at = np.unique(np.concatenate(waiting.pop(lowest)))
            at = at[alive[at]]
            at = at[after[at] < n]
            rank, place = self._ranks_of(symbol[at], symbol[after[at]])
            at, place = at[rank == lowest], place[rank == lowest]
            if not len(at):
                continue
            # In a run such as "aaaa" the pairs overlap; every second one is merged.
            begins = np.append(True, after[at[:-1]] != at[1:])
            steps = np.arange(len(at))
            chosen = (steps - np.maximum.accumulate(np.where(begins, steps, 0))) % 2 == 0
            at, place = at[chosen], place[chosen]
            gone = after[at]
            symbol[at], alive[gone], after[at] = self._made[place], False, after[gone]
            inner = at[after[at] < n]
            before[after[inner]] = inner
            near = np.unique(np.append(before[at], inner))
            near = near[near >= 0]
            wait(near[after[near] < n])
        return symbol[alive].astype(np.int32)

    def merge(self, words: Sequence[bytes]) -> list[np.ndarray]:
        """Token ids of each word; very long words are merged by themselves."""
        long = [i for i, w in enumerate(words) if len(w) >= LONG_WORD]
        if not long:
            return self._merge_rounds(words)
        merged = self._merge_rounds([w if len(w) < LONG_WORD else b"" for w in words])
        for i in long:
            merged[i] = self._merge_long(words[i])
        return merged

    def _merge_rounds(self, words: Sequence[bytes]) -> list[np.ndarray]:
        """Token ids of each word.

        All words lie in one flat array of symbols. Each round looks up the rank
        of every neighbouring pair by binary search, finds the lowest rank of each
        word, and merges that pair wherever it stands in the word. Words without
        a known pair are done and leave the array.
        """
        sizes = np.array([len(w) for w in words], np.int64)
        symbol = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            rank, place = self._ranks_of(symbol[:-1], symbol[1:])
            rank = np.append(np.where(word[:-1] == word[1:], rank, self._none), self._none)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            active = lowest < self._none
            if not active.all():
                done.append((word[~active], symbol[~active]))
            hit = (rank == lowest) & active
            # In a run of hits such as "aaaa" the pairs overlap; every second one is merged.
            at = np.flatnonzero(hit)
            if len(at):
                begins = np.append(True, np.diff(at) > 1)
                run_start = at[np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))]
                at = at[(at - run_start) % 2 == 0]
                symbol[at] = self._made[place[at]]
                active[at + 1] = False
            symbol, word = symbol[active], word[active]
        if not done:
            return [np.empty(0, np.int32) for _ in words]
        word, symbol = np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])
        order = np.argsort(word, kind="stable")
        counts = np.bincount(word, minlength=len(words))
        return np.split(symbol[order].astype(np.int32), np.cumsum(counts)[:-1])

"""Encode texts to byte-level BPE token ids and decode them, in batches of words."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from changeflow.llm.byte_level import ByteTable, MergeTable, TextSplitter
from changeflow.llm.texts import Judge, map_texts

#: Distinct words whose ids a worker process remembers; beyond, it starts afresh, which costs time only.
REMEMBERED_WORDS = 500_000


class BpeCodec:
    """Encoder and decoder of one vocabulary, given as the text of its JSON file."""

    def __init__(self, tokenizer_json: str):
        self._splitter = TextSplitter(tokenizer_json)
        self._merges = MergeTable(tokenizer_json)
        self._pieces = ByteTable(self._merges.token_bytes)
        self._decimals = ByteTable([b"%d," % i for i in range(self._merges.size)])
        self._ids: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        self._ids = {s: np.int32(i).tobytes() for s, i in self._splitter.specials.items()}

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Token ids of whole texts; strings of special tokens become those tokens."""
        if len(self._ids) > REMEMBERED_WORDS:
            self._forget()
        split = [self._splitter.split(text) for text in texts]
        new = list(set().union(*split).difference(self._ids))
        for word, ids in zip(new, self._merges.merge([w.encode() for w in new])):
            self._ids[word] = ids.tobytes()
        return [np.frombuffer(b"".join(map(self._ids.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(self._pieces.join(ids)).decode("utf-8", "replace")

    def ids_digest(self, ids: np.ndarray) -> str:
        """SHA-256 of the decimal ids joined by commas."""
        digest, held = hashlib.sha256(), b""
        for part in self._decimals.join(ids):
            digest.update(held)
            held = part
        digest.update(held[:-1])
        return digest.hexdigest()


@functools.lru_cache(maxsize=1)
def shared_codec(tokenizer_json: str) -> BpeCodec:
    """The codec of a vocabulary, kept by the worker process for its further tasks."""
    return BpeCodec(tokenizer_json)


def encode_texts(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: its id and ``token_ids``.

    ``tokenizer_json`` is the content of a vocabulary file. A null text counts as
    empty and has no tokens. Repeated rows and null ids are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make() -> Judge:
        codec = shared_codec(shared.value)
        return lambda texts: [[(ids,)] for ids in codec.encode(texts)]

    return map_texts(docs, make, {"token_ids": "array<int>"}, {id_col: id_col}, text_col)


def round_trip(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text, and return counts and digests instead of the ids.

    One row per input row: its id, ``n_tokens``, ``ids_sha256`` (of the decimal ids,
    comma-joined) and ``decoded_sha256`` (of the decoded text). Nulls as in
    :func:`encode_texts`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make() -> Judge:
        codec = shared_codec(shared.value)

        def judge(texts: Sequence[str]) -> Iterable[list[tuple]]:
            for ids in codec.encode(texts):
                decoded = hashlib.sha256(codec.decode(ids).encode()).hexdigest()
                yield [(len(ids), codec.ids_digest(ids), decoded)]

        return judge

    fields = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    return map_texts(docs, make, fields, {id_col: id_col}, text_col)

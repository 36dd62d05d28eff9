"""Count tokens of texts without producing token ids."""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from changeflow.llm.byte_level import TextSplitter
from changeflow.llm.texts import Judge, map_texts

#: Distinct pre-tokens whose piece counts a worker process remembers; beyond, it starts afresh.
REMEMBERED_WORDS = 500_000


class PieceCounts(dict):
    """Pieces of each distinct pre-token, asked from the tokenizer library once."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()

    def learn(self, words: Iterable[str]) -> None:
        """Count the pieces of the words that are still unknown."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        for word, encoding in zip(new, self._library.encode_batch_fast(new, add_special_tokens=False)):
            self[word] = len(encoding)


@functools.lru_cache(maxsize=1)
def shared_counts(tokenizer_json: str) -> PieceCounts:
    """The piece counts of a vocabulary, kept by the worker process for its further tasks."""
    return PieceCounts(tokenizer_json)


def count_tokens(
    docs: DataFrame,
    tokenizer_json: str,
    limit: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Each text is reduced to the frequencies of its pre-tokens. Pieces are counted
    once per distinct pre-token of a worker process, looked up for those
    frequencies and summed. Workers share nothing, so no text or frequency is shuffled. A null text
    counts as empty. Repeated rows and null ids are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make() -> Judge:
        splitter, pieces = TextSplitter(shared.value), shared_counts(shared.value)

        def judge(texts: Sequence[str]) -> Iterable[list[tuple]]:
            frequencies = [Counter(splitter.split(text)) for text in texts]
            pieces.learn(set().union(*frequencies))
            for text, words in zip(texts, frequencies):
                n_tokens = sum(n * pieces[word] for word, n in words.items())
                yield [(len(text.encode()), n_tokens, n_tokens > limit)]

        return judge

    fields = {"n_bytes": "bigint", "n_tokens": "bigint", "over_limit": "boolean"}
    return map_texts(docs, make, fields, {id_col: id_col}, text_col)

"""Run a Python function over every text of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}

#: Rows turned into Python objects at a time, so that a batch of long texts is never held twice.
ROWS_AT_A_TIME = 200


Judge = Callable[[Sequence[str]], Iterable[Iterable[tuple]]]


def one_by_one(judge: Callable[[str], Iterable[tuple]]) -> Judge:
    """A function over single texts as one over a list of texts."""
    return lambda texts: map(judge, texts)


def map_texts(
    docs: DataFrame,
    make: Callable[[], Judge],
    fields: Mapping[str, str],
    keep: Mapping[str, str],
    text_col: str,
) -> DataFrame:
    """Zero or more result rows for each text, with the kept columns of its row in front.

    ``make`` runs once per task and returns the function from some texts to the
    result tuples of each; ``fields`` names their columns and Spark types. ``keep``
    maps result names to columns of ``docs``. No other column of ``docs`` is
    read, so its further columns may have any name. A null text counts as empty.
    """
    rows = docs.select(*[F.col(c).alias(f"keep_{n}") for n, c in keep.items()], F.col(text_col).alias("text"))
    kept = [f"`{n}` {docs.schema[c].dataType.simpleString()}" for n, c in keep.items()]
    schema = ", ".join(kept + [f"`{n}` {t}" for n, t in fields.items()])
    names = [*keep, *fields]
    types = [ARROW_TYPES[t] for t in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = make()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(at, ROWS_AT_A_TIME)
                origin, found = [], []
                texts = [t or "" for t in part.column(part.num_columns - 1).to_pylist()]
                for i, results in enumerate(judge(texts)):
                    for row in results:
                        origin.append(i)
                        found.append(row)
                if found:
                    chosen = pa.array(origin, pa.int64())
                    kept_columns = [part.column(k).take(chosen) for k in range(len(keep))]
                    results = [pa.array(c, t) for c, t in zip(zip(*found), types)]
                    yield pa.RecordBatch.from_arrays(kept_columns + results, names=names)

    return rows.mapInArrow(run, schema)

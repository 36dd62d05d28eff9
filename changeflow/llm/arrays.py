"""Running totals over array columns, built from Spark's higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements folded at a time. Appending to an array copies it, so one long fold would
#: take quadratic time; two levels of short folds stay near linear.
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``, also inside its lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Inclusive running fold of an array by an associative ``step``, such as a sum or a maximum.

    An empty array gives an empty array.
    """

    def fold(items: Column, start: Column) -> Column:
        return F.aggregate(
            items, F.array(start), lambda acc, x: F.concat(acc, F.array(step(F.element_at(acc, -1), x)))
        )

    def by_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))
        return F.transform(starts, lambda b: fold(F.slice(items, b * BLOCK + 1, F.lit(BLOCK)), zero))

    def joined(blocks: Column) -> Column:
        carried = fold(F.transform(blocks, lambda b: F.element_at(b, -1)), zero)
        return let(
            carried,
            lambda before: F.flatten(
                F.transform(
                    blocks,
                    lambda b, i: F.transform(
                        F.slice(b, F.lit(2), F.lit(BLOCK)), lambda v: step(F.get(before, i), v)
                    ),
                )
            ),
        )

    return let(
        values,
        lambda items: F.when(F.size(items) > 0, let(by_blocks(items), joined)).otherwise(
            F.slice(F.array(zero), F.lit(1), F.lit(0))
        ),
    )

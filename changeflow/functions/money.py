"""Money values carried as text in change cells.

Source databases publish every business value as a string. Amounts may be
blank, NULL, padded with spaces, or dirty (``N/A``, ``1,200.00``). These
helpers read them into exact decimals without ever raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction; no
# exponent, no thousands separator.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Amounts must stay below this magnitude after rounding (ten integer digits).
MONEY_LIMIT = 10**10


def plain_decimal(text: Column, scale: int) -> Column:
    """Trimmed plain decimal text as ``decimal(38, scale)``, rounded half up.

    NULL when the text is NULL, not a plain decimal, or too long to fit.
    """
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal(38,{scale})"))


def money(text: Column, scale: int = 0, precision: int = 21) -> Column:
    """Read a money cell.

    Blank or NULL text is 0. Otherwise the trimmed text must be a plain
    decimal number; it is rounded half up to ``scale`` places and must stay
    below 10^10 in magnitude. Anything else gives NULL, which callers treat
    as "leave the change out".
    """
    value = plain_decimal(text, scale)
    zero = F.lit(0).cast(f"decimal({precision},{scale})")
    return (
        F.when(text.isNull() | (F.trim(text) == ""), zero)
        .when(F.abs(value) < F.lit(MONEY_LIMIT), value.cast(f"decimal({precision},{scale})"))
    )


def decimal_text(text: Column, scale: int = 2, precision: int = 20) -> Column:
    """Trimmed text read as a decimal with ``scale`` places, NULL when it does not parse."""
    return plain_decimal(text, scale).try_cast(f"decimal({precision},{scale})")

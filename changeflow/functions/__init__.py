"""Scalar column functions shared by the operators.

All of them are compositions of Spark's built-in expressions and are safe
under ANSI mode: malformed input gives NULL, never a task failure.
"""

from changeflow.functions.money import decimal_text, money, plain_decimal
from changeflow.functions.text import fenced, json_text, variant_present

__all__ = [
    "decimal_text",
    "fenced",
    "json_text",
    "money",
    "plain_decimal",
    "variant_present",
]

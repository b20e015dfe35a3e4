"""Parsing numbers from landed text.

A number is a JSON number or text that reads as a finite decimal or exponent
value such as ``1.2e+06``. Anything else (empty, ``N/A``, ``nan``, ``-``,
``1,234.50``, surrounding spaces) is junk and becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or exponent notation, with an optional sign; \z is the very end, also after a line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Whole numbers written without a point or exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def is_number(text: Column) -> Column:
    """True when ``text`` is a finite number by the rule above."""
    value = text.try_cast("double")
    return text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf")))


def to_double(text: Column) -> Column:
    """The number in ``text`` as a double, null when junk."""
    return F.when(is_number(text), text.try_cast("double"))


def to_volume(text: Column) -> Column:
    """The number in ``text`` rounded half to even to a bigint.

    Whole-number text converts exactly, even above 2^53; other text is read as a
    decimal, so halves round on the written digits. Junk and values outside the
    bigint range give null.
    """
    whole = text.try_cast("bigint")
    rounded = F.bround(text.try_cast("decimal(38,18)"), 0).try_cast("bigint")
    return (
        F.when(text.rlike(INTEGER_PATTERN), whole)
        .when(is_number(text), rounded)
    )

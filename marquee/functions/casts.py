"""Strict casts from text that never throw.

Under ANSI mode a bad cast aborts the job, and a plain cast is also too lenient for some
columns (a bare year is not a date; ``81.0`` is not an int). Each function here returns
the typed value, NULL when the text does not fit; :func:`cast_failed` tells a NULL input
apart from a failed cast so that the row can be refused with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cast_failed(raw: Column, typed: Column) -> Column:
    """True when a present cell did not survive its cast."""
    return raw.isNotNull() & typed.isNull()


def to_long(c: Column) -> Column:
    """Whole number text to bigint; anything else is NULL."""
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), c.try_cast("bigint"))


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Exact decimal; plain or exponent form (``1.4e-05``)."""
    return F.when(
        c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"),
        c.try_cast(f"decimal({precision},{scale})"),
    )


def to_rounded_int(c: Column) -> Column:
    """A number such as ``104.0`` or ``95.5`` rounded half to even, as int."""
    exact = to_decimal(c, 38, 6)
    return F.bround(exact, 0).try_cast("int")


def to_bool_word(c: Column) -> Column:
    """Exactly ``True`` or ``False``; anything else is NULL."""
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def to_iso_date(c: Column) -> Column:
    """Strict ``yyyy-MM-dd``: impossible dates and bare years are NULL."""
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd")
    )


def strip_prefixed_id(c: Column, prefix: str = "tt") -> Column:
    """``tt0114709`` to 114709: drop a leading prefix and read the digits; NULL if not numeric."""
    return to_long(F.regexp_replace(c, "^" + prefix, ""))

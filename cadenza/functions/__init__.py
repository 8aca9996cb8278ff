"""Column expressions shared by the operators.

Every function here returns a native Spark ``Column``: nothing runs in Python per row,
so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c, signed: bool = False) -> Column:
    """True when the whole text is ASCII digits (with one optional leading '-' when
    ``signed``); null for null input.

    ``\\A``/``\\z`` anchor the whole input: ``$`` would accept a trailing newline.
    """
    pattern = r"\A-?[0-9]+\z" if signed else r"\A[0-9]+\z"
    return _col(c).rlike(pattern)


def parse_integer(c, dtype: str = "int") -> Column:
    """Integer text to ``int``/``bigint``; null when the value overflows the type."""
    return _col(c).try_cast(dtype)


def release_month(ms) -> Column:
    """Epoch milliseconds to an integer ``yyyyMM`` in UTC (proleptic Gregorian).

    The day number is computed with exact integer arithmetic, so neither the session
    nor the machine time zone can shift a date across a month boundary.
    """
    ms = _col(ms)
    # Integer division rounds towards zero: a time before 1970 within a day belongs to the day
    # before. Nothing here can overflow, whatever the value.
    whole = F.call_function("div", ms, F.lit(MS_PER_DAY))
    days = (whole - (ms % F.lit(MS_PER_DAY) < 0).cast("bigint")).try_cast("int")
    day = F.date_from_unix_date(days)
    return (F.year(day) * 100 + F.month(day)).cast("int")


def join_set(arr, sep: str = "|") -> Column:
    """A set of strings as one sorted, separator-joined string."""
    return F.array_join(F.array_sort(_col(arr)), sep)


def split_set(c, sep: str = "|") -> Column:
    """Separator-joined text back to an array of its parts."""
    return F.split(_col(c), re.escape(sep), -1)


def genre_tokens(c) -> Column:
    """Split a genre string at every single space or '|' into word tokens.

    Tokens keep their order and repeats; empty tokens between adjacent separators stay,
    trailing empty tokens are removed, and an empty string gives one empty token.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, r"[ |]+\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, r"[ |]", -1))
    )


def trim_control(c) -> Column:
    """Trim every character with code <= U+0020 from both ends."""
    return F.regexp_replace(_col(c), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def euclidean_distance(u: Sequence, v: Sequence) -> Column:
    """L2 norm of ``u - v`` for two equally long lists of numeric columns.

    Unrolled into one arithmetic expression, which code generation compiles to a tight loop.
    """
    if len(u) != len(v) or not u:
        raise ValueError("vectors must be non-empty and of equal length")
    total = None
    for a, b in zip(u, v):
        d = _col(a).cast("double") - _col(b).cast("double")
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def array_distance(u, v) -> Column:
    """L2 norm of the difference of two ``array<double>`` columns of any equal length."""
    diffs = F.zip_with(_col(u), _col(v), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x))

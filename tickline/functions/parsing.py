"""Strict, JVM-side parsing of feed values.

Spark's casts are lenient: they trim blanks, accept ``2025-6-1``, ``T`` as the
date-time separator, a date followed by a time, and round extra decimals.  A
feed value is only accepted here if its text has the documented shape *and*
the cast succeeds, so an impossible time such as ``24:00:00`` or
``2025-06-31`` is rejected as well.  Every function returns a ``Column`` and
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickline.schemas import PRICE

# Accepted text shapes of feed values; \z ends the text, where $ would let a line break follow.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
INTEGER_TEXT = r"^[+-]?\d+\z"
PRICE_TEXT = r"^[+-]?\d+(\.\d{1,4})?\z"


def _strict(text: Column, shape: str, type_name: str) -> Column:
    """Cast ``text`` to ``type_name`` when it matches ``shape``; NULL otherwise."""
    return F.when(text.rlike(shape), text.try_cast(type_name))


def parse_date(text: Column) -> Column:
    """``yyyy-MM-dd`` to DATE, NULL unless the text is exactly a valid date."""
    return _strict(text, DATE_TEXT, "date")


def parse_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` to TIMESTAMP_NTZ, time-zone free."""
    return _strict(text, TIME_TEXT, "timestamp_ntz")


def parse_long(text: Column) -> Column:
    """A whole 64-bit integer; NULL on fractions, blanks or overflow."""
    return _strict(text, INTEGER_TEXT, "bigint")


def parse_price(text: Column) -> Column:
    """A decimal with at most four fraction digits, as DECIMAL(18,4)."""
    return _strict(text, PRICE_TEXT, PRICE.simpleString())


def non_empty(text: Column) -> Column:
    """The text itself when it is non-empty; NULL when empty or missing."""
    return F.when(F.length(text) > 0, text)


def field(parts: Column, index: int) -> Column:
    """Zero-based element of a split line, NULL past the end (no ANSI error)."""
    return F.get(parts, F.lit(index))

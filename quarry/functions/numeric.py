"""Numeric parsing expressions that never fail under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coerce_whole_number(c: Column, dtype: str = "int") -> Column:
    """Text trimmed and read as a decimal number; a whole value gives ``dtype``, else NULL.

    ``'3'`` and ``'3.0'`` give 3; ``''``, ``'x'``, ``'NA'``, ``'nan'`` and ``'2.5'`` give NULL.
    """
    text = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    whole = text.rlike(r"^[+-]?([0-9]+(\.0*)?|\.0+)\z")  # in the text: a cast would round first
    return F.when(whole, text.try_cast("decimal(38,10)")).try_cast(dtype)


def whole_number_or_null(c: Column, dtype: str = "bigint") -> Column:
    """A value that is all ASCII digits, as a number; anything else (``-7``, ``.``) is NULL."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast(dtype))


def parse_thousands(c: Column) -> Column:
    """``'333,470'`` -> 333470.0; commas removed, white space trimmed; otherwise NULL."""
    text = F.regexp_replace(F.regexp_replace(c, ",", ""), r"(?U)^\s+|\s+$", "")
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that it cannot win a ``max``."""
    return F.when(~F.isnan(c), c)


def number_or_null(c: Column) -> Column:
    """Text read as a decimal number (white space trimmed); '.', 'nan', junk and NULL give NULL."""
    number = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    # Most cells of a wide table hold no number: a single search settles those.
    return F.when(c.rlike(rf"(?U)^\s*{number}\s*\z"), F.regexp_extract(c, number, 0).try_cast("double"))


def digit_sum(c: Column) -> Column:
    """The sum of the ASCII digits in a text; 0 without any."""
    digits = F.split(F.regexp_replace(F.coalesce(c, F.lit("")), "[^0-9]", ""), "")
    return F.aggregate(digits, F.lit(0), lambda total, d: total + F.coalesce(d.try_cast("int"), F.lit(0)))

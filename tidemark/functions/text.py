"""Text expressions: tokens, digit extraction and unit conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Length conversion factors: centimetres per unit.
CM_PER_UNIT = {"cm": 1.0, "in": 2.54, "ft": 30.48, "m": 100.0}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_token(c: ColumnOrName, sep: str, index: int) -> Column:
    """Zero-based token of ``c`` split on the regular expression ``sep``; NULL if absent."""
    return F.get(F.split(_col(c), sep), index)


def first_token(c: ColumnOrName, sep: str = " ") -> Column:
    """Text before the first literal ``sep`` (the whole text when there is none)."""
    return F.substring_index(_col(c), sep, 1)


def parse_amount(c: ColumnOrName) -> Column:
    """Keep every ASCII digit of a money text and read them as a whole number.

    Currency, sign, separators and decimal points are discarded, so
    ``'$ 1,500'`` gives 1500 and ``'EUR 12.50'`` gives 1250.  NULL when the
    text is NULL, has no digit or does not fit a 64-bit integer.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("long"))


def convert_length(c: ColumnOrName, unit: str, from_unit: str = "cm") -> Column:
    """Convert a length between units (``cm``, ``in``, ``ft``, ``m``) as a double."""
    if unit not in CM_PER_UNIT or from_unit not in CM_PER_UNIT:
        raise ValueError(f"unknown length unit: {from_unit!r} or {unit!r}")
    return _col(c).cast("double") * CM_PER_UNIT[from_unit] / CM_PER_UNIT[unit]


def matches_fully(c: ColumnOrName, pattern: str) -> Column:
    """True when the whole text matches the Java regular expression ``pattern``."""
    return _col(c).rlike(rf"\A(?:{pattern})\z")


def pascal_case(name: str) -> str:
    """``date_of_birth`` -> ``DateOfBirth``: upper-case each piece's first letter, keep the rest."""
    return "".join(p[:1].upper() + p[1:] for p in name.split("_"))

"""A bitmap of fixed size that tells tasks which keys can occur in another table.

The bitmap never grows with the data.  A key that it lets through may still be
absent, so a join always follows; it only keeps rows that cannot match out of
that join's shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24
_PER_ROW = 8 * 4096  # bits in one value of bitmap_construct_agg


def _marks(df: DataFrame, key: str, bits: int) -> DataFrame:
    """(part, marks): at most ``2 ** bits / 8`` bytes in rows of 4 KB, whatever the size of ``df``."""
    cell = F.col(key).bitwiseAND((1 << bits) - 1) + 1
    return (df.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(cell).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("marks")))


def with_possible(df: DataFrame, key: str, other: DataFrame, other_key: str | None = None, bits: int = BITS) -> DataFrame:
    """Rows of ``df`` whose 64-bit hash ``key`` may occur in ``other``; all that do occur are kept."""
    marks = _marks(other, other_key or key, bits).select(F.col("part").alias("__part"), F.col("marks").alias("__marks"))
    cell = F.col(key).bitwiseAND((1 << bits) - 1)
    place = (cell % _PER_ROW).cast("int")
    byte = F.conv(F.hex(F.substring("__marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, place % 8).bitwiseAND(1) == 1
    return df.join(F.broadcast(marks), (F.floor(cell / _PER_ROW) + 1 == F.col("__part")) & is_set).drop("__part", "__marks")


def bitmap(df: DataFrame, key: str, bits: int = BITS) -> np.ndarray:
    """The marks as one array, for tasks that run Python."""
    marks = np.zeros(max(1 << bits, _PER_ROW) // 8, np.uint8)
    for row in _marks(df, key, bits).collect():
        at = (row["part"] - 1) * _PER_ROW // 8
        marks[at:at + _PER_ROW // 8] = np.frombuffer(bytes(row["marks"]), np.uint8)
    return marks


def possible(marks: np.ndarray, keys: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Whether each key may occur in the table that ``marks`` was made from."""
    cell = keys & np.uint64((1 << bits) - 1)
    return (marks[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1

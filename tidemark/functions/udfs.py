"""Per-row helpers in two forms: a native expression and an Arrow Python UDF.

The native form is the default: it stays inside whole-stage code generation
and lets filters on it be pushed down.  The Arrow form exists for parity
with code that needs a Python function; it agrees with the native one on
every input, including NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def square(c: ColumnOrName) -> Column:
    """``c * c`` as a 64-bit integer (widened first, so 50,000 gives 2,500,000,000)."""
    c = _col(c).cast("long")
    return c * c


def halve(c: ColumnOrName) -> Column:
    """``c / 2`` as a double."""
    return _col(c).cast("double") / 2


def lowercase(c: ColumnOrName) -> Column:
    """Unicode lower case; NULL stays NULL."""
    return F.lower(_col(c))


def _py_square(v):
    return None if v is None else int(v) * int(v)


def _py_halve(v):
    return None if v is None else float(v) / 2


def _py_lower(v):
    return None if v is None else v.lower()


square_udf = F.udf(_py_square, LongType(), useArrow=True)
halve_udf = F.udf(_py_halve, DoubleType(), useArrow=True)
lowercase_udf = F.udf(_py_lower, StringType(), useArrow=True)

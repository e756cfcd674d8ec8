"""What counts as a missing cell.

NULL is missing everywhere; NaN is missing in floating-point columns; the empty
string is missing in text columns. A single space or the text ``NA`` is a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, dtype: T.DataType) -> Column:
    """True where the cell is NULL, NaN (floating columns) or '' (text columns); never NULL."""
    col = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    if isinstance(dtype, T.StringType):
        return col.isNull() | (col == F.lit(""))
    return col.isNull()


def is_known(c, dtype: T.DataType) -> Column:
    return ~is_missing(c, dtype)


def known_value(c, dtype: T.DataType) -> Column:
    """The cell where known, else NULL (turns NaN and '' into NULL)."""
    return F.when(is_known(c, dtype), _col(c))


def blank_to_null(c) -> Column:
    """Empty strings become NULL; other text, including a space, is kept."""
    return F.nullif(_col(c), F.lit(""))

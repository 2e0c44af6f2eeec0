"""Range checks and casts that behave the same with and without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, lit

from wattvault.functions.columns import ColumnOrName, to_column

INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is neither NaN nor infinite."""
    return (to_column(value) > -math.inf) & (to_column(value) < math.inf)


def overflows_type(value: ColumnOrName, integer_type: str) -> Column:
    """Return whether a value is out of range for ``integer_type``; false for null."""
    bound = 2 ** (INTEGER_BITS[integer_type] - 1)
    return coalesce(~to_column(value).between(-bound, bound - 1), lit(False))


def to_state_code(value: ColumnOrName) -> Column:
    """Cast a float-encoded state code to smallint, rounding half to even; null on overflow."""
    return bround(to_column(value)).try_cast("smallint")

"""Column functions for plant codes: fixed-width strings with insignificant trailing spaces."""

import re
from functools import reduce
from itertools import product
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    octet_length,
    raise_error,
    rpad,
    rtrim,
    translate,
    when,
)

from wattvault.functions.columns import ColumnOrName, to_column
from wattvault.model.schemas import CODE, CODE_WIDTH

_TO_ASCII_UPPER = str.maketrans(ascii_lowercase, ascii_uppercase)
_SIGNIFICANT_CHARS = 4


def trim_code(code: ColumnOrName = CODE) -> Column:
    """Strip trailing spaces to normalize a code for comparison and storage."""
    return rtrim(to_column(code))


def is_overlong(code: ColumnOrName = CODE) -> Column:
    """Return whether the trimmed code exceeds the fixed width; false for null."""
    # The byte length check is cheap and avoids trimming and decoding for nearly all codes.
    exceeds_byte_width = octet_length(to_column(code)) > CODE_WIDTH
    return coalesce(
        exceeds_byte_width & (length(trim_code(code)) > CODE_WIDTH), lit(False)
    )


def pad_code(code: ColumnOrName = CODE) -> Column:
    """Right-pad a code to the fixed width. Fail the query rather than truncate a longer code."""
    error_msg = concat(
        lit(f"code longer than {CODE_WIDTH} characters: "), to_column(code)
    )
    return when(is_overlong(code), raise_error(error_msg)).otherwise(
        rpad(trim_code(code), CODE_WIDTH, " ")
    )


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase only ASCII letters, so that non-ASCII letters are never mapped to ASCII."""
    return translate(to_column(text), ascii_lowercase, ascii_uppercase)


def code_like(
    pattern: str, code: ColumnOrName = CODE, *, case_sensitive: bool = False
) -> Column:
    """Return whether the code matches a LIKE pattern, ignoring ASCII case by default."""
    if pattern and not pattern.strip("%"):
        return to_column(code).isNotNull()
    if case_sensitive:
        return to_column(code).like(pattern)
    return ascii_upper(code).like(pattern.translate(_TO_ASCII_UPPER))


def may_be_like(pattern: str, code: ColumnOrName = CODE) -> Column:
    """Build a prefilter for database predicate pushdown that keeps every ``code_like`` match.

    It searches for every case variant of a short literal substring of the pattern.
    """
    literal = max(re.findall("[A-Za-z0-9]*", pattern), key=len)[:_SIGNIFICANT_CHARS]
    if not literal:
        return to_column(code).isNotNull()
    variants = (sorted({char, char.swapcase()}) for char in literal)
    return reduce(
        or_, (to_column(code).contains("".join(chars)) for chars in product(*variants))
    )

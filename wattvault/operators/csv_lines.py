"""Parse and validate incoming CSV line by line.

Spark's CSV reader is too permissive for validating deliveries: it accepts stray quotes and padded
or non-standard numbers, and does not report which field is invalid. These expressions are strict,
and a malformed line never affects other lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    when,
)

from wattvault.functions.codes import is_overlong, trim_code
from wattvault.functions.columns import first_match
from wattvault.functions.numbers import is_finite
from wattvault.model.schemas import ANALOG, LOAD, Columns, with_page
from wattvault.model.subsystems import SLOW_ANALOG
from wattvault.operators.admission import ValidationResult
from wattvault.operators.merge import EVENT, STATE

LINE_READING: Columns = {"line_id": "bigint", **ANALOG.reading}
BAD_LINE: Columns = {
    "line_id": "bigint",
    "csv_line": "string",
    "reason": "string",
    "bad_field": "string",
}

# RFC 4180. The quantifiers are possessive, so matching is linear and needs no stack on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NON_FINITE = ("NaN", "Infinity", "-Infinity")

_FIELDS = with_page(ANALOG.reading)


def parse_lines(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Parse each line into its ``kind`` and typed fields, with ``reason`` and ``bad_field`` if bad.

    If ``kind`` is given, it applies to every line. Otherwise, lines from the slow analog subsystem
    are state rows, which start with ``time_page``, and all others are events. ``reason`` is the
    first failed check among ``empty``, ``quoting``, ``field_count`` and ``value``. Only invalid
    lines keep their raw text.
    """
    line, fields = col("csv_line"), col("fields")
    is_state = lit(kind == STATE) if kind else col("sub_sys") == SLOW_ANALOG.id
    # Prepend an empty field so that events have the same layout as state rows.
    record = when(is_state, line).otherwise(concat(lit(","), line))
    split_df = _with_columns_no_inline(
        lines, fields=_split_fields(record), is_record=line.rlike(_RECORD_PATTERN)
    )

    tokens = {name: get(fields, position) for position, name in enumerate(_FIELDS)}
    unquoted_df = split_df.withColumns(
        {name: _unquote(token) for name, token in tokens.items()}
    )
    values = {
        name: _cast_or_null(col(name), sql_type) for name, sql_type in _FIELDS.items()
    }
    parsed_df = _with_columns_no_inline(unquoted_df, **values)

    format_error = (
        when(line.isNull() | (line == ""), "empty")
        .when(~col("is_record"), "quoting")
        .when(size(fields) != len(_FIELDS), "field_count")
    )
    bad_field = first_match(
        ((tokens[name] != "") & col(name).isNull(), name) for name in _FIELDS
    )
    reason = coalesce(format_error, when(col("bad_field").isNotNull(), "value"))
    return (
        parsed_df.withColumn("bad_field", when(format_error.isNull(), bad_field))
        .withColumns({"reason": reason, "kind": when(is_state, STATE).otherwise(EVENT)})
        .withColumn("csv_line", when(col("reason").isNotNull(), line))
        .select(*lines.columns, "kind", *_FIELDS, "reason", "bad_field")
    )


def validate_lines(parsed_df: DataFrame) -> ValidationResult:
    """Split the result of ``parse_lines`` into typed readings and invalid lines with their text."""
    is_valid = col("reason").isNull()
    return ValidationResult(
        parsed_df.where(is_valid).select("line_id", "kind", *LOAD, *_FIELDS),
        parsed_df.where(~is_valid).select(*LOAD, *BAD_LINE),
    )


def _with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Set columns through a generator, which keeps Spark from inlining them into later filters."""
    values = struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, inline(array(values)))


def _split_fields(record: Column) -> Column:
    quote_aware_split = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(
        split(record, ",", -1)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def _cast_or_null(text: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return when(~is_overlong(text), trim_code(text))
    number = text.try_cast(sql_type)
    if sql_type == "float":
        return when(
            text.isin(*_NON_FINITE)
            | (text.rlike(_DECIMAL_PATTERN) & is_finite(number)),
            number,
        )
    return when(text.rlike(_INTEGER_PATTERN), number)

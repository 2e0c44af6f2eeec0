"""Headerless CSV files in bulk-load column order, with one directory per load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat_ws, format_string, isnull

from wattvault.model.schemas import ANALOG, LOAD, Columns, with_page
from wattvault.operators.csv_lines import parse_lines
from wattvault.operators.merge import STATE
from wattvault.runtime import unique_name
from wattvault.sources.partitioned import FULL_TABLE_SCOPE, PartitionedTable

# RFC 4180 options for a lossless round trip: null is an empty field, the empty string is "",
# whitespace is preserved, and a malformed row fails the read.
LOSSLESS_CSV = {
    "header": "false",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "mode": "FAILFAST",
}


def csv_table(spark: SparkSession, path: str, fields: Columns) -> PartitionedTable:
    """Return a CSV export table at ``path`` whose ``fields`` are written and read by position.

    Code values may contain newlines, so the files are not splittable. For external files, use
    ``read_delivered_files``, which validates every line.
    """
    return PartitionedTable(
        spark,
        path,
        {**LOAD, **fields},
        tuple(LOAD),
        options=LOSSLESS_CSV,
        # Empty fields always parse as null. A unique sentinel stops "" from parsing as null too.
        read_options={"nullValue": unique_name("null")},
        file_format="csv",
    )


def read_delivered_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Parse a directory of delivered files into typed analog event or state rows, one per line.

    Any line rejected by ``parse_lines`` fails the job that reads it. Large files are split across
    tasks.
    """
    columns = {**LOAD, "csv_line": "string"}
    text_table = PartitionedTable(spark, path, columns, tuple(LOAD), file_format="text")
    lines_df = text_table.read(FULL_TABLE_SCOPE)
    error_message = format_string(
        "malformed line in load %s/%s (%s): %.200s",
        "sub_sys",
        col("load_day").cast("string"),
        concat_ws(" of ", "reason", "bad_field"),
        "csv_line",
    )
    validated_df = parse_lines(lines_df, kind).where(
        assert_true(isnull("reason"), error_message).isNull()
    )
    return validated_df.select(
        *LOAD, *(with_page(ANALOG.reading) if kind == STATE else ANALOG.reading)
    )

"""Join per-key results back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from wattvault.functions.columns import unused_column_name
from wattvault.operators.crowding import salted_join


def left_join_results(
    df: DataFrame, join_key: Column, results: DataFrame, salt_cols: Sequence[str] = ()
) -> DataFrame:
    """Left join ``results`` to ``df``, matching ``join_key`` to the first column of ``results``.

    The remaining result columns replace any same-named columns in ``df`` and are null for
    unmatched rows. Rows with a skewed key are salted by their partition and ``salt_cols``.
    """
    _, *value_cols = results.columns
    key_col = unused_column_name("key", df, results)
    keyed = df.withColumn(key_col, join_key).drop(*value_cols)
    joined = salted_join(
        keyed,
        results.toDF(key_col, *value_cols),
        [key_col],
        "left",
        spread_by=salt_cols,
    )
    return joined.drop(key_col)

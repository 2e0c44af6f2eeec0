"""Select and aggregate valid readings from staged or archived rows, regardless of load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, isnotnull, struct

from wattvault.functions.numbers import is_finite

READING_ORDER = ("time", "mcs", "data")
READING = ("num_sign", *READING_ORDER)


def is_reading() -> Column:
    """Return whether a row has a signal, a timestamp and a finite value."""
    has_keys = isnotnull("num_sign") & isnotnull("time") & isnotnull("mcs")
    return has_keys & is_finite("data")


def select_valid_readings(df: DataFrame) -> DataFrame:
    """Filter to valid readings and select the ``READING`` columns, keeping duplicates."""
    return df.where(is_reading()).select(*READING)


def last_reading() -> Column:
    """Aggregate a group to the struct ``last``: its latest reading by time, then mcs, then data."""
    return F.max(struct(*READING_ORDER)).alias("last")


def value_aggregates() -> list[Column]:
    """Return aggregates for the number of ``readings`` and their min, max and mean value."""
    return [
        count("*").alias("readings"),
        F.min("data").alias("min_data"),
        F.max("data").alias("max_data"),
        avg("data").alias("mean_data"),
    ]

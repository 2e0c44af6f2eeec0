"""Look up analog values around the switching events of related discrete signals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattvault.functions.times import seconds_between
from wattvault.model.loads import HOUR
from wattvault.operators.as_of import join_as_of
from wattvault.operators.catalog import parameter_members
from wattvault.operators.crowding import salted_join
from wattvault.operators.peers import switch_analog_pairs
from wattvault.operators.readings import READING, select_valid_readings
from wattvault.operators.sequences import state_changes
from wattvault.operators.slices import sliced_readings
from wattvault.runtime import materialize, run_concurrently


def values_at_switchings(
    discrete: DataFrame, analog: DataFrame, catalog: DataFrame, tolerance: int = HOUR
) -> DataFrame:
    """Return each related analog signal's value just before and after every state change.

    Values more than ``tolerance`` seconds away are null. Rows with neither value are dropped.
    """

    def value_within_tolerance(side: str) -> Column:
        gap_seconds = F.abs(seconds_between(f"{side}.time", "time"))
        return when(gap_seconds <= tolerance, col(f"{side}.data")).alias(f"{side}_data")

    changes = state_changes(sliced_readings(discrete))
    changes, links = _materialise_switchings_and_links(
        changes, discrete, analog, catalog
    )
    probes = changes.withColumnsRenamed(
        {"num_sign": "switch_sign", "data": "new_state"}
    )
    probes = salted_join(probes, links, ["switch_sign"])
    return (
        join_as_of(
            probes.withColumnRenamed("analog_sign", "num_sign"),
            select_valid_readings(analog),
        )
        .select(
            "switch_sign",
            "time",
            "mcs",
            "new_state",
            col("num_sign").alias("analog_sign"),
            value_within_tolerance("before"),
            value_within_tolerance("after"),
        )
        .dropna(how="all", subset=["before_data", "after_data"])
    )


def _materialise_switchings_and_links(
    changes: DataFrame, discrete: DataFrame, analog: DataFrame, catalog: DataFrame
) -> list[DataFrame]:
    """Materialise the switching events and switch-to-analog links so each is computed once."""
    members = parameter_members(catalog)
    return run_concurrently(
        catalog.sparkSession,
        lambda: materialize(changes.select(*READING), "switchings"),
        lambda: materialize(switch_analog_pairs(members, discrete, analog), "links"),
    )

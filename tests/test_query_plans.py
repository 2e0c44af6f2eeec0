"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from wattvault.model.schemas import ANALOG, LOAD
from wattvault.operators.admission import validate_readings
from wattvault.operators.as_of import join_as_of
from wattvault.operators.crowding import GROUP_ROWS_SETTING
from wattvault.operators.readings import select_valid_readings
from wattvault.operators.shaping import cluster_by_time_slot
from wattvault.plans import audits, diagnostics, history, reading_steps, staging
from wattvault.sources.tables import PlantTables


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def executed(capsys, configure):
    """Return a function that captures the final executed plan, with no signal treated as skewed."""
    configure(GROUP_ROWS_SETTING, 100_000)

    def get_executed_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


def test_merge_deduplicates_map_side_before_single_shuffle(spark, small_plant, explain):
    plan = explain(reading_steps.merge_analog(spark, small_plant))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_time_range_and_load_filters_are_pushed_down(spark, small_plant, explain):
    range_plan = explain(history.archive_range_scan(spark, small_plant))
    assert (
        "GreaterThanOrEqual(time,1761404400), LessThan(time,1761534000)" in range_plan
    )
    load_plan = explain(reading_steps.staged_day_scan(spark, small_plant))
    assert load_plan.count("EqualTo(sub_sys,10), EqualTo(load_day,2025-11-02)") == 2


def test_reports_prune_unused_columns(spark, small_plant, explain):
    schemas = re.findall(
        "ReadSchema: (.*)", explain(audits.reading_gaps(spark, small_plant))
    )
    assert schemas == ["struct<time:int,num_sign:bigint>"] * 2


def test_csv_line_is_split_once_despite_repeated_field_references(
    spark, small_plant, explain
):
    assert (
        explain(staging.csv_reject_report(spark, small_plant)).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        diagnostics.spike_detection,
        diagnostics.stuck_signals,
        diagnostics.chattering_signals,
        history.rolling_statistics,
        history.discrete_time_in_state,
    ],
)
def test_ordered_analytics_scan_once_and_stay_parallel(
    spark, small_plant, executed, query
):
    plan = executed(query(spark, small_plant))
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan)
    assert plan.count("FileScan") <= 1


def test_as_of_join_reuses_shuffle_exchange(spark, small_plant, executed):
    readings_df = select_valid_readings(PlantTables(spark, small_plant).history(ANALOG))
    plan = executed(join_as_of(readings_df, readings_df))
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (2, 1)


def test_cluster_by_time_slot_uses_single_hash_shuffle_without_sampling(
    spark, small_plant, executed
):
    valid_df = validate_readings(
        PlantTables(spark, small_plant).staged(ANALOG).readings(), ANALOG
    ).admitted
    plan = executed(cluster_by_time_slot(valid_df, list(LOAD)))
    assert re.findall(r"Exchange (\w+)", plan) == ["hashpartitioning"]

import random

import pytest

from tests.builders import MIDNIGHT, catalog, history
from tests.comparison import assert_same_rows
from wattvault.analytics.related_signals import (
    fit_peer_regressions,
    group_connected_signals,
)
from wattvault.model.loads import HOUR


def test_long_chain_and_star_each_form_one_connected_component(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        (signal, f"C{i + offset}")
        for i, signal in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(signal, "crowd") for signal in range(1000, 1500)]
    edges += [(-1, ""), (-2, ""), (None, "C1")]
    rows = (
        {"signal_indx": signal, "kks_id_param": param_id} for signal, param_id in edges
    )
    components_df = group_connected_signals(catalog(spark, *rows)).drop("signal_indx")
    expected = [(0, 300, 301)] * 300 + [(1000, 500, 1)] * 500 + [(-1, 1, 0), (-2, 1, 0)]
    assert_same_rows(components_df, expected)


def test_peer_regression_trains_before_split_and_evaluates_after(spark):
    rng, readings = random.Random(0), []
    for hour in range(40):
        predictor = rng.randint(0, 50)
        time = MIDNIGHT + hour * HOUR
        target = 7 - 2 * predictor + (3 if hour >= 30 else 0)
        readings += [
            (1, time, 0, target),
            (2, time, 0, rng.random()),
            (3, time, 0, predictor),
        ]
    catalog_df = catalog(spark, *({"signal_indx": signal} for signal in (1, 2, 3)))
    regressions_df = fit_peer_regressions(
        history(spark, readings), catalog_df, test_from=MIDNIGHT + 30 * HOUR
    )
    assert_same_rows(
        regressions_df.where("num_sign = 1"), [(1, 3, 30, -2.0, 7.0, 10, 3.0)]
    )

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tallyloom.operators.quantiles import (
    column_quantiles,
    group_quantiles,
    order_statistics,
)
from tests.support import NAN

PROBABILITIES = [0.0, 0.25, 0.5, 0.99, 1.0]


@pytest.fixture(scope="module")
def shapes():
    rng = np.random.default_rng(3)
    return pd.DataFrame(
        {
            "normal": rng.normal(0, 1, 1000),
            "narrow": 1e9 + rng.random(1000) * 1e-3,
            "wide": rng.choice([-1, 1], 1000) * 10 ** rng.uniform(-5, 300, 1000),
            "one_hot_value": np.where(
                rng.random(1000) < 0.4, 2.5, rng.uniform(2.49, 2.51, 1000)
            ),
            "constant": -7.25,
        }
    )


# A low slice count makes a small table need as many passes as a very large one.
@pytest.mark.parametrize("slices", [8, 8192])
def test_column_quantiles_match_numpy(spark, shapes, slices):
    actual = column_quantiles(
        spark.createDataFrame(shapes), list(shapes), PROBABILITIES, slices
    )
    for name, values in shapes.items():
        assert_allclose(
            actual[name],
            np.quantile(values, PROBABILITIES),
            rtol=1e-15 if name == "narrow" else 1e-12,
        )


@pytest.mark.parametrize("slices", [8, 8192])
def test_group_quantiles_match_numpy(spark, shapes, slices):
    melted_df = spark.createDataFrame(shapes.melt())
    actual = dict(
        group_quantiles(
            melted_df, ["value"], PROBABILITIES, ["variable"], slices
        ).collect()
    )
    for name, values in shapes.items():
        assert_allclose(
            actual[name],
            np.quantile(values, PROBABILITIES),
            rtol=1e-15 if name == "narrow" else 1e-12,
        )


def test_order_statistics_are_exact_for_integers_beyond_double_precision(spark):
    df = spark.range(-50, 50).selectExpr(
        f"if(id < 0, {-(2**63)}L - id - 1, {2**63 - 1}L - id) AS id"
    )
    actual = order_statistics(
        df, ["id"], lambda count: [0, 7, count - 3, count], slices=4
    )["id"]
    assert actual == (100, {0: -(2**63), 7: 7 - 2**63, 97: 2**63 - 3})


@pytest.mark.usefixtures("no_broadcast")
def test_missing_values_and_null_keys_are_skipped(spark):
    rows = [
        ("a", 1.0, None),
        ("a", 1.001, None),
        ("a", NAN, None),
        ("b", None, None),
        (None, 5.0, None),
    ]
    df = spark.createDataFrame(rows, "key string, x double, y int")
    (group,) = group_quantiles(df, ["x", "y"], [0.5], ["key"]).collect()
    assert tuple(group) == ("a", [pytest.approx(1.0005)], [None])
    assert column_quantiles(df, ["x", "y"], [0.5]) == {"x": [1.001], "y": [None]}

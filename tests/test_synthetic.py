"""Synthetic tables must follow their specified distributions and depend only on the seed and row IDs."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from tallyloom.operators import synthetic
from tallyloom.plans.energy.readings import sample_readings
from tallyloom.plans.energy.series import synth_readings
from tallyloom.plans.magnetic.jobs import FIELD_LEVELS, synth_magnetic_samples
from tallyloom.plans.register.jobs import synth_consumers
from tallyloom.plans.retail.profiling import approx_quality_index, synth_orders
from tallyloom.sources.tables import read_table
from tests.support import assert_rows_equal, to_sorted_pandas, load, table_to_rows


def assert_proportions_match(values, probabilities):
    proportions = values.fillna(-9).value_counts(normalize=True).sort_index()
    for observed, expected in zip(proportions, probabilities, strict=True):
        assert abs(observed - expected) < 4 * math.sqrt(
            expected * (1 - expected) / len(values)
        )


def test_synthetic_orders_match_expected_distributions(spark, sample_dir):
    orders = to_sorted_pandas(synth_orders(spark, sample_dir), "row_id")
    assert list(orders.row_id) == sorted(load(sample_dir, "retail_orders").row_id)
    assert orders.order_id.between(1000, 999 + math.ceil(0.8 * len(orders))).all()
    assert orders.price.between(10, 2000, inclusive="left").all()
    assert_proportions_match(orders.order_date.str[:7], [1 / 12] * 12)
    assert_proportions_match(orders.order_date.str[8:], [1 / 27] * 27)
    assert_proportions_match(orders.city, [1 / 4] * 4)
    assert_proportions_match(orders["product"], [1 / 4] * 4)
    assert_proportions_match(orders.quantity, [0.1, 0.5, 0.2, 0.1, 0.1])
    assert_proportions_match(orders.discount, [1 / 4] * 4)
    assert_proportions_match(orders.rating, [1 / 6] * 6)
    excess = (
        (
            orders.total
            - orders.quantity * orders.price * (1 - orders.discount.fillna(0))
        )
        .dropna()
        .round(6)
    )
    assert set(excess) == {0, 500}
    assert_proportions_match(excess, [0.98, 0.02])


def test_synthetic_order_columns_are_independent(spark):
    orders = to_sorted_pandas(
        synthetic.synth_orders(spark.range(1_000_000), "id").selectExpr(
            "city || product AS pair"
        )
    )
    assert_proportions_match(orders.pair, [1 / 16] * 16)


def test_synthetic_consumers_match_expected_distributions(spark, sample_dir):
    consumers = to_sorted_pandas(synth_consumers(spark, sample_dir))
    assert consumers.email.str.fullmatch(r"[a-z.]+@[a-z]+\.example").all()
    assert consumers[
        ["full_name", "company", "email", "address"]
    ].nunique().min() > 0.95 * len(consumers)
    cdf_values = [
        (consumers.consumption - 999) / 4001,
        consumers.normal_load.map(NormalDist(500, 100).cdf),
    ]
    cdf_values.append(1 - np.exp(-consumers.exponential_load / 500))
    assert np.abs(
        np.sort(cdf_values) - np.linspace(0, 1, len(consumers))
    ).max() < 2 / math.sqrt(len(consumers))
    assert np.abs(np.corrcoef(cdf_values) - np.eye(3)).max() < 4 / math.sqrt(
        len(consumers)
    )


def test_synthetic_readings_have_expected_autocorrelation(spark, sample_dir):
    readings = to_sorted_pandas(
        synth_readings(spark, sample_dir), "consumer_id", "read_at", "reading_id"
    )
    assert readings.drift.corr(
        readings.groupby("consumer_id").drift.shift()
    ) == pytest.approx(0.8, abs=0.02)
    assert readings.power_kw.between(0.5, 10).all()
    assert_proportions_match(readings.category, [1 / 3] * 3)


def test_synthetic_magnetic_field_has_expected_mean_per_place(spark, sample_dir):
    for place, group in to_sorted_pandas(
        synth_magnetic_samples(spark, sample_dir)
    ).groupby("place"):
        mean, _, spike_probability = FIELD_LEVELS[place]
        assert group.field_z.mean() == pytest.approx(
            0.7 * (mean + 200 * spike_probability), rel=0.03
        )


def test_synthetic_rows_depend_only_on_seed_and_id(spark):
    subset_df = spark.range(40, 60)
    full_df = spark.range(500).repartition(3)
    assert_rows_equal(
        synthetic.synth_entities(full_df, "id").join(subset_df, "id"),
        table_to_rows(synthetic.synth_entities(subset_df, "id")),
    )
    assert (
        synthetic.synth_entities(subset_df, "id", seed=1)
        .intersect(synthetic.synth_entities(subset_df, "id"))
        .isEmpty()
    )


def test_sample_draws_ten_percent_of_each_large_group_without_duplicates(
    spark, data_dir
):
    readings_df = read_table(spark, data_dir, "meter_readings").distinct()
    sample_df = sample_readings(spark, data_dir)
    assert sample_df.exceptAll(readings_df).isEmpty()
    sample_counts = to_sorted_pandas(sample_df).consumer_id.value_counts()
    for consumer_id, group_size in (
        to_sorted_pandas(readings_df).consumer_id.value_counts().items()
    ):
        assert group_size < 100 or abs(
            sample_counts[consumer_id] - group_size / 10
        ) < 1.5 * math.sqrt(group_size)


def test_approx_distinct_order_count_is_within_tolerance(spark, data_dir):
    orders = load(data_dir, "retail_orders").drop(columns="row_id")
    (metrics,) = approx_quality_index(spark, data_dir).collect()
    assert metrics.distinct_orders == pytest.approx(
        orders.order_id.nunique(), rel=0.015
    )
    assert metrics.missing_share == pytest.approx(orders.isna().mean(axis=None))
    assert metrics.repeated_share == pytest.approx(
        1 - metrics.distinct_orders / len(orders)
    )

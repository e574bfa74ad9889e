import pytest
from pyspark.sql import functions as F

from tallyloom.operators.joins import (
    skew_aware_join,
    concat,
    lookup_join,
    merge_sources,
    unmatched_percent,
)
from tallyloom.session import setting
from tests.support import assert_rows_equal, table_to_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates with key 0, and a fifth of the rest have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 != 0 THEN id % 700 END AS key"
    return spark.range(0, 30_000, numPartitions=24).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS fact"
    )


@pytest.fixture
def table(spark):
    return spark.range(600).selectExpr("int(id % 500) AS key", "id AS detail")


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, table, how):
    assert_rows_equal(
        skew_aware_join(facts, table, ["key"], how),
        table_to_rows(facts.join(table, "key", how)),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salting_spreads_hot_keys_across_partitions(spark, facts, table):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        key_partitions = (
            skew_aware_join(facts, table, ["key"], "left")
            .select("key", F.spark_partition_id())
            .distinct()
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(key == 0 for key, _ in key_partitions) >= 3
    assert sum(key is None for key, _ in key_partitions) >= 2


def test_lookup_is_broadcast_only_within_size_threshold(spark, facts, table, capsys):
    wide_df = table.withColumn("text", F.repeat(F.col("detail").cast("string"), 10_000))
    for lookup_df, expect_broadcast in ((table, True), (wide_df, False)):
        skew_aware_join(facts, lookup_df, ["key"]).explain(extended=True)
        assert ("_salt" not in capsys.readouterr().out) == expect_broadcast


def test_skew_aware_join_rejects_full_outer_join(facts, table):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(facts, table, ["key"], "full")


def test_lookup_row_with_null_value_counts_as_match(spark):
    orders_df = spark.createDataFrame(
        [("a",), ("b",), ("c",), (None,)], "product string"
    )
    catalog_df = spark.createDataFrame(
        [("a", 1), ("b", None)], "product string, cost int"
    )
    expected = [
        ("a", 1, "both"),
        ("b", None, "both"),
        ("c", None, "left_only"),
        (None, None, "left_only"),
    ]
    assert_rows_equal(lookup_join(orders_df, catalog_df, ["product"]), expected)
    assert_rows_equal(unmatched_percent(orders_df, catalog_df, ["product"]), [(50.0,)])


def test_merge_sources_and_concat(spark):
    first_df = spark.createDataFrame(
        [(1, "p"), (2, "q"), (None, "r")], "id int, a string"
    )
    second_df = spark.createDataFrame([(1, 10), (1, 11), (None, 12)], "id int, b int")
    third_df = spark.createDataFrame([(10, True), (11, False)], "b int, c boolean")
    assert_rows_equal(
        merge_sources(first_df, (second_df, ["id"]), (third_df, ["b"])),
        [(1, "p", 10, True), (1, "p", 11, False)],
    )
    assert_rows_equal(
        concat([third_df, third_df.select("c", "b")]), table_to_rows(third_df) * 2
    )


@pytest.mark.usefixtures("no_broadcast")
def test_merge_sources_spreads_right_side_hot_key_across_partitions(
    spark, facts, table
):
    merged_df = merge_sources(table, (facts, ["key"]))
    assert_rows_equal(merged_df, table_to_rows(table.join(facts, "key")))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        key_partitions = (
            merged_df.select("key", F.spark_partition_id()).distinct().collect()
        )
    assert sum(row.key == 0 for row in key_partitions) > 2

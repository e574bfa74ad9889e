"""Skew-aware equi-joins that keep partitions balanced when one key accounts for a large share of the rows."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyloom.functions.missing import quoted
from tallyloom.session import get_broadcast_threshold, get_shuffle_partitions
from tallyloom.sources.workspace import checkpoint_df, checkpoint_with_metrics

# Fraction of rows sampled to detect hot keys. It affects only the partitioning, never the result.
_HOT_KEY_SAMPLE_FRACTION = 0.02

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"] + [
        f"coalesce(octet_length(cast({quoted(field.name)} AS string)), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def estimate_size(df: DataFrame) -> int:
    """Estimate the size of ``df`` in bytes by evaluating ``size_in_bytes``."""
    return df.agg(size_in_bytes(df)).first()[0]


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its ``size_in_bytes``, computed in the same pass."""
    checkpointed_df, (size_bytes,) = checkpoint_with_metrics(df, size_in_bytes(df))
    return checkpointed_df, size_bytes


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of each key that would fill more than half a partition.

    The number of hot keys is at most twice the number of shuffle partitions, regardless of the size of ``df``.
    """
    key_hashes = df.select(F.xxhash64(*on).alias("_key"))
    counts = (
        key_hashes.sample(fraction=_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("_key")
        .count()
    )
    key_fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    n_buckets = F.ceil(key_fraction * 2 * get_shuffle_partitions(df.sparkSession)).cast(
        "int"
    )
    return checkpoint_df(
        counts.select("_key", n_buckets.alias("_pieces")).filter("_pieces > 1")
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    hot_keys: DataFrame,
    on: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``skewed_df`` and replicate the matching ``other_df`` rows for each ``salt_col`` value."""

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.withColumn(
            "_key",
            F.xxhash64(
                *[F.col(key).try_cast(skewed_df.schema[key].dataType) for key in on]
            ),
        )
        return (
            hashed.join(F.broadcast(hot_keys), "_key", "left")
            .withColumn(salt_col, salt)
            .drop("_key", "_pieces")
        )

    n_buckets = F.coalesce("_pieces", F.lit(1))
    # Hashing the partition ID spreads out exact duplicates and, unlike a random salt, is stable across task retries.
    hashable_cols = [
        quoted(name)
        for name, dtype in skewed_df.dtypes
        if not re.search(r"map<|variant", dtype)
    ]
    bucket = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), n_buckets)
    return with_salt(skewed_df, bucket), with_salt(
        other_df, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )


def _salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    how: str,
    both_skewed: bool,
) -> DataFrame:
    left, right = _salt_hot_keys(
        fact_df, dim_df, _find_hot_keys(fact_df, on), on, "_salt"
    )
    salt_cols = ["_salt"]
    if both_skewed:
        right, left = _salt_hot_keys(
            right, left, _find_hot_keys(dim_df, on), on, "_other_salt"
        )
        salt_cols.append("_other_salt")
    return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)


def skew_aware_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
    both_skewed: bool = False,
) -> DataFrame:
    """Join a skewed ``fact_df`` to a ``dim_df`` of any size; ``how`` is inner, left, left_semi or left_anti.

    ``dim_df`` is broadcast if its size (``table_bytes``, estimated if omitted) is within the session's broadcast
    threshold. Otherwise hot keys are salted across several tasks and the matching ``dim_df`` rows are replicated to
    each. For inner joins, ``both_skewed`` also salts the hot keys of ``dim_df``. Because ``dim_df`` is read more than
    once, checkpoint it first if it is expensive to compute.
    """
    if how not in (
        ("inner",) if both_skewed else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"a {how} join cannot be salted")
    if table_bytes is None:
        table_bytes = estimate_size(dim_df)
    if table_bytes <= get_broadcast_threshold(fact_df.sparkSession):
        joined = fact_df.join(F.broadcast(dim_df), list(on), how)
    else:
        joined = _salted_join(fact_df, dim_df, on, how, both_skewed)
    added_cols = [name for name in joined.columns if name not in fact_df.columns]
    return joined.selectExpr(*map(quoted, [*fact_df.columns, *added_cols]))


def checkpoint_and_join(
    fact_df: DataFrame, dim_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Checkpoint an expensive ``dim_df`` and estimate its size in one pass, then apply ``skew_aware_join``."""
    checkpointed_df, size_bytes = checkpoint_with_size(dim_df)
    return skew_aware_join(fact_df, checkpointed_df, on, how, size_bytes)


def lookup_join(
    df: DataFrame, dim_df: DataFrame, on: Sequence[str], indicator: str = "match_kind"
) -> DataFrame:
    """Left join with an ``indicator`` column: ``both`` for matched rows, ``left_only`` for unmatched rows."""
    joined = skew_aware_join(
        df, dim_df.withColumn(indicator, F.lit("both")), on, "left"
    )
    return joined.withColumn(indicator, F.coalesce(indicator, F.lit("left_only")))


def unmatched_percent(df: DataFrame, dim_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return one row with ``unmatched_percent``, the percentage of joined rows that have no match in ``dim_df``."""
    joined = lookup_join(df.select(*on), dim_df.select(*on), on)
    unmatched = F.when(F.col("match_kind") == "left_only", 100.0).otherwise(0.0)
    return joined.agg(F.avg(unmatched).alias("unmatched_percent"))


def merge_sources(
    fact_df: DataFrame, *sources: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Inner-join ``fact_df`` to each ``(df, join keys)`` in order. Duplicate keys fan out; NULL keys never match."""
    return reduce(
        lambda acc, source: skew_aware_join(acc, *source, both_skewed=True),
        sources,
        fact_df,
    )


def cross_join_summaries(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    subqueries = {
        f"_summary{i}": other.select(F.struct("*")).scalar()
        for i, other in enumerate(others)
    }
    return first.withColumns(subqueries).select(
        *first.columns, *[f"{name}.*" for name in subqueries]
    )


def concat(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)

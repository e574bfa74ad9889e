"""Data cleaning: label normalization, imputation, deduplication and correction of invalid values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyloom.functions.missing import nan_to_null
from tallyloom.functions.text import normalize_label
from tallyloom.operators.columns import update_where
from tallyloom.operators.joins import (
    skew_aware_join,
    checkpoint_and_join,
    checkpoint_with_size,
)
from tallyloom.operators.quantiles import column_medians, group_quantiles
from tallyloom.operators.scaling import fit_scalers

Repair = Callable[[DataFrame], DataFrame]

# Spark's built-in median keeps a count per distinct value in each group, which is safe when cardinality is bounded.
_MAX_LOOKUP_VALUES = 1000


def build_label_normalizer(df: DataFrame, cols: Sequence[str]) -> Repair:
    """Build a lookup table that normalizes each distinct label in ``cols`` once, and return a transform that applies it.

    The transform works on ``df`` or any subset of it.
    """
    raw_labels = (
        df.select(F.explode(F.array(*cols)).alias("spelling")).dropna().distinct()
    )
    lookup, lookup_size = checkpoint_with_size(
        raw_labels.withColumn("_tidy", normalize_label("spelling"))
    )

    def normalize(target_df: DataFrame) -> DataFrame:
        for name in cols:
            joined = skew_aware_join(
                target_df,
                lookup.withColumnRenamed("spelling", name),
                [name],
                "left",
                lookup_size,
            )
            target_df = joined.withColumn(name, F.col("_tidy")).drop("_tidy")
        return target_df

    return normalize


def normalize_labels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip and title-case label columns, so that ``" OLD town"`` and ``"old Town"`` become the same label.

    On a large table, joining a lookup table is much cheaper than normalizing every row. On a stream or a small table,
    use the ``normalize_label`` expression directly.
    """
    return df.transform(build_label_normalizer(df, cols))


def _fill_by_group(
    df: DataFrame, fill_values: DataFrame, cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Fill missing values from ``fill_values``, which has the group keys followed by one column for each of ``cols``."""
    joined = checkpoint_and_join(
        nan_to_null(df, cols),
        fill_values.toDF(*by, *[f"_{name}" for name in cols]),
        by,
        "left",
    )
    return joined.withColumns(
        {name: F.coalesce(name, f"_{name}") for name in cols}
    ).select(*df.columns)


def impute_group_median(
    df: DataFrame, cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Fill missing values with the exact median of their group.

    Values stay missing if the group key is NULL or every value in the group is missing.
    """
    medians = group_quantiles(df, cols, [0.5], by).select(
        *by, *[F.col(name)[0] for name in cols]
    )
    return _fill_by_group(df, medians, cols, by)


def impute_global(
    df: DataFrame, cols: Sequence[str], strategy: str = "mean"
) -> DataFrame:
    """Fill missing values with the whole column's ``mean`` or exact ``median``."""
    if strategy == "mean":
        fill_values = {
            name: scaler.mean for name, scaler in fit_scalers(df, cols).items()
        }
    elif strategy == "median":
        fill_values = column_medians(df, cols)
    else:
        raise ValueError(f"unknown strategy {strategy!r}; use 'mean' or 'median'")
    return nan_to_null(df, cols).withColumns(
        {
            name: F.coalesce(name, F.lit(value).cast("double"))
            for name, value in fill_values.items()
        }
    )


def dedup_first(
    df: DataFrame, subset: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``subset``, keeping the first row by ``order_by``.

    Map-side partial aggregation keeps the shuffle small for hot keys.
    """
    other_cols = [
        name for name in df.columns if name not in subset and name not in order_by
    ]
    first_rows = df.groupBy(*subset).agg(
        F.min(F.struct(*order_by, *other_cols)).alias("_first")
    )
    return first_rows.select(*subset, "_first.*").select(*df.columns)


def reconcile(
    df: DataFrame, col: str, expected: Column, tolerance: float = 0.01
) -> DataFrame:
    """Overwrite ``col`` with its ``expected`` value in every row, and record the discrepancy.

    ``<col>_gap`` is the absolute difference, if both values are present. ``<col>_was_wrong`` flags rows where it
    exceeds ``tolerance``.
    """
    abs_diff = F.abs(F.col(col) - expected)
    is_mismatch = F.coalesce(abs_diff > tolerance, F.lit(False))
    return nan_to_null(df, [col]).withColumns(
        {f"{col}_gap": abs_diff, f"{col}_was_wrong": is_mismatch, col: expected}
    )


def repair_range(
    df: DataFrame, col: str, by: Sequence[str], low: float = 1, high: float = 5
) -> DataFrame:
    """Replace values that are missing or outside ``low`` to ``high`` with the median of their group's valid values."""
    masked = update_where(df, ~F.col(col).between(low, high), col, None)
    if (
        isinstance(df.schema[col].dataType, IntegralType)
        and high - low < _MAX_LOOKUP_VALUES
    ):
        return _fill_by_group(masked, masked.groupBy(*by).agg(F.median(col)), [col], by)
    return impute_group_median(masked, [col], by)

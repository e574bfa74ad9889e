"""Outlier detection using interquartile range (IQR) fences, z-scores and medians."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.missing import nan_to_null
from tallyloom.operators.columns import drop_missing
from tallyloom.operators.joins import skew_aware_join
from tallyloom.operators.quantiles import (
    QUARTILES,
    column_medians,
    column_quantiles,
    group_quantiles,
)
from tallyloom.operators.scaling import ScalerStats, fit_scalers
from tallyloom.sources.workspace import checkpoint_df

# Prevents floating-point error in the quartiles from flagging a value that lies exactly on a fence.
FENCE_TOLERANCE = 1e-9


def _iqr_fences(q1, q3, k: float) -> tuple:
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


@dataclass(frozen=True)
class Fences:
    """Lower and upper bounds of the IQR rule. Both are None for a column with no values."""

    lower: float | None
    upper: float | None

    @classmethod
    def of(cls, df: DataFrame, col: str, k: float = 1.5) -> "Fences":
        """Compute fences ``k`` IQRs outside the exact quartiles of the whole column."""
        q1, q3 = column_quantiles(df, [col], [0.25, 0.75])[col]
        return cls(None, None) if q1 is None else cls(*_iqr_fences(q1, q3, k))

    def outside(self, col: str) -> Column:
        """Return a predicate that is true for outliers and false for all other values, including missing ones."""
        value = F.nanvl(col, F.lit(None))
        is_outlier = (value < F.lit(self.lower) - FENCE_TOLERANCE) | (
            value > F.lit(self.upper) + FENCE_TOLERANCE
        )
        return F.coalesce(is_outlier, F.lit(False))


def iqr_outliers(
    df: DataFrame, col: str, k: float = 1.5, flag: str = "is_outlier"
) -> DataFrame:
    """Add ``lower_fence``, ``upper_fence`` and a ``flag`` column marking values outside them. No rows are dropped."""
    fences = Fences.of(df, col, k)
    bounds = {
        "lower_fence": F.lit(fences.lower).cast("double"),
        "upper_fence": F.lit(fences.upper).cast("double"),
    }
    return df.withColumns({**bounds, flag: fences.outside(col)})


def zscore_outliers(
    df: DataFrame,
    col: str,
    threshold: float = 3.0,
    flag: str = "is_outlier",
    scale: ScalerStats | None = None,
) -> DataFrame:
    """Add the signed ``z_score`` and flag values more than ``threshold`` standard deviations from the mean.

    The mean and standard deviation are computed over the whole column. To score a stream, pass a precomputed ``scale``.
    """
    z_score = (scale or fit_scalers(df, [col])[col]).z_score(col)
    is_outlier = F.coalesce(F.abs(z_score) > threshold, F.lit(False))
    return nan_to_null(df, [col]).withColumns({"z_score": z_score, flag: is_outlier})


def filter_above_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the rows that are strictly above the exact column median in all of ``cols``."""
    predicates = [
        F.col(name) > F.lit(median) for name, median in column_medians(df, cols).items()
    ]
    return drop_missing(df, cols).filter(reduce(and_, predicates))


def _compute_box_stats(
    values: DataFrame, quartiles: DataFrame, by: Sequence[str], col: str, k: float
) -> DataFrame:
    """Join the values to their group's quartiles and aggregate the box plot statistics in one additional pass."""
    quartiles = checkpoint_df(
        quartiles.select(*by, *[F.col(col)[i].alias(f"q{i + 1}") for i in range(3)])
    )
    value = F.col(col)
    lower, upper = _iqr_fences(F.col("q1"), F.col("q3"), k)
    grouped = skew_aware_join(values, quartiles, by).groupBy(*by, "q1", "q2", "q3")
    return grouped.agg(
        F.count("*").alias("n_values"),
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
        F.least(F.min(F.when(value >= lower, value)), "q1").alias("whisker_low"),
        F.greatest(F.max(F.when(value <= upper, value)), "q3").alias("whisker_high"),
        F.count_if(~value.between(lower, upper)).alias("n_outliers"),
    )


def box_stats(df: DataFrame, by: Sequence[str], col: str, k: float = 1.5) -> DataFrame:
    """Compute box plot statistics for each group: exact quartiles, fences, whiskers and the outlier count."""
    values = drop_missing(df.select(*by, col))
    return _compute_box_stats(
        values, group_quantiles(values, [col], QUARTILES, by), by, col, k
    )


def approx_box_stats(
    df: DataFrame, by: Sequence[str], col: str, k: float = 1.5, accuracy: int = 5000
) -> DataFrame:
    """Compute ``box_stats`` from single-pass approximate quartiles.

    The relative rank error of the quartiles is at most ``1 / accuracy``. Counts are exact.
    """
    values = drop_missing(df.select(*by, col))
    quartiles = values.groupBy(*by).agg(
        F.percentile_approx(col, list(QUARTILES), accuracy).alias(col)
    )
    return _compute_box_stats(values, quartiles, by, col, k)


def anomaly_timeline(
    scored: DataFrame, ts: str, by: Sequence[str], col: str, flag: str = "is_outlier"
) -> DataFrame:
    """Aggregate by group and timestamp into ``n_values``, ``mean``, ``n_flagged`` and ``peak`` (max flagged value)."""
    return scored.groupBy(*by, ts).agg(
        F.count(col).alias("n_values"),
        F.avg(col).alias("mean"),
        F.count_if(flag).alias("n_flagged"),
        F.max(F.when(F.col(flag), F.col(col))).alias("peak"),
    )

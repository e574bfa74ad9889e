"""Feature scaling: fit column statistics in one aggregation, then apply them as literals without a join."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.missing import nan_to_null, quoted


@dataclass(frozen=True)
class ScalerStats:
    """A column's mean, population standard deviation, min and max. All are None if the column has no values."""

    mean: float | None
    stddev: float | None
    low: float | None
    high: float | None

    @property
    def constant(self) -> bool:
        """Whether all values are equal. Compares min and max because ``stddev`` is subject to floating-point error."""
        return self.low == self.high

    def minmax(self, col: str) -> Column:
        """Return ``col`` min-max scaled to [0, 1], or 0 for a constant column."""
        return (F.col(col) - self.low) / (
            1.0 if self.constant else self.high - self.low
        )

    def standardized(self, col: str) -> Column:
        """Return the z-score of ``col``, or 0 for a constant column."""
        return (
            self.minmax(col)
            if self.constant
            else (F.col(col) - self.mean) / self.stddev
        )

    def z_score(self, col: str) -> Column:
        """Return the z-score of ``col``, or NULL for a constant column."""
        return F.lit(None).cast("double") if self.constant else self.standardized(col)


def compute_scaler_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return one row with a struct of ``ScalerStats`` fields per column, suitable for persisting as a baseline."""
    numeric_df = nan_to_null(df.select(*[F.col(name).cast("double") for name in cols]))
    stats_template = (
        "avg({0}) AS mean, stddev_pop({0}) AS stddev, min({0}) AS low, max({0}) AS high"
    )
    return numeric_df.selectExpr(
        *[
            f"struct({stats_template.format(quoted(name))}) AS {quoted(name)}"
            for name in cols
        ]
    )


def read_scaler_stats(stats_df: DataFrame) -> dict[str, ScalerStats]:
    """Collect the output of ``compute_scaler_stats`` into ``ScalerStats`` objects, keyed by column name."""
    return {
        name: ScalerStats(*fields) for name, fields in stats_df.first().asDict().items()
    }


def fit_scalers(df: DataFrame, cols: Sequence[str]) -> dict[str, ScalerStats]:
    """Fit scaler statistics for each column in a single pass, ignoring NULL and NaN."""
    return read_scaler_stats(compute_scaler_stats(df, cols))


def minmax_scale(
    df: DataFrame,
    cols: Sequence[str],
    suffix: str = "_minmax",
    scales: dict[str, ScalerStats] | None = None,
) -> DataFrame:
    """Add a copy of each column min-max scaled to [0, 1]. Fits on ``df`` unless ``scales`` is given."""
    scales = scales or fit_scalers(df, cols)
    return nan_to_null(df, cols).withColumns(
        {name + suffix: scales[name].minmax(name) for name in cols}
    )


def standardize(
    df: DataFrame,
    cols: Sequence[str],
    suffix: str = "_std",
    scales: dict[str, ScalerStats] | None = None,
) -> DataFrame:
    """Add a copy of each column with zero mean and unit population variance. Fits on ``df`` unless ``scales`` is given."""
    scales = scales or fit_scalers(df, cols)
    return nan_to_null(df, cols).withColumns(
        {name + suffix: scales[name].standardized(name) for name in cols}
    )

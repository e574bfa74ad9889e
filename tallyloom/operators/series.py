"""Window operators over ``Ordered`` series. Operators that return one row per input row can be chained."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.missing import quoted
from tallyloom.operators.ordering import Ordered

# Differences smaller than this are treated as floating-point error.
FLOAT_TOLERANCE = 1e-9


def running_total(series: Ordered, col: str, output_col: str) -> Ordered:
    """Add the running sum of ``col``. Rows where ``col`` is NULL get NULL but do not reset the sum."""
    return series.running_sum(F.col(col), output_col).with_columns(
        {output_col: F.when(F.col(col).isNotNull(), F.col(output_col))}
    )


def flag_cumulative_share(
    series: Ordered, col: str, running_col: str, output_col: str, share: float = 0.5
) -> Ordered:
    """Flag the first row where ``running_col`` reaches at least ``share`` of the series total of ``col``."""
    sort_key = F.struct(*series.order)
    with_total = series.with_totals({"_whole": F.sum(col)})
    with_first_match = with_total.with_totals(
        {
            "_first": F.min(
                F.when(F.col(running_col) >= F.col("_whole") * share, sort_key)
            )
        }
    )
    return with_first_match.with_columns(
        {output_col: sort_key.eqNullSafe(F.col("_first"))}
    ).drop("_whole", "_first")


def rolling_mean(series: Ordered, col: str, output_col: str, n: int = 7) -> Ordered:
    """Add the mean of ``col`` over the current row and up to ``n - 1`` preceding rows."""
    return series.sliding(
        {output_col: F.avg(col).over(series.forward.rowsBetween(1 - n, 0))},
        before=n - 1,
    )


def lag_features(series: Ordered, col: str, lags: Sequence[int] = (1,)) -> Ordered:
    """Add ``<col>_lag<k>``, the value ``k`` rows earlier, for each lag. It is NULL in the first ``k`` rows."""
    return series.lagged(col, {f"{col}_lag{k}": k for k in lags})


def decimate(series: Ordered, step: int = 3, position_col: str = "position") -> Ordered:
    """Downsample to every ``step``-th row from the first, adding its original position. No smoothing is applied."""
    numbered = series.numbered(position_col)
    return numbered.over(numbered.rows.filter(F.col(position_col) % step == 0))


def _add_nearest_non_null(series: Ordered, col: str) -> Ordered:
    """Add the row number (``_step``) and the nearest non-null (step, value) on each side (``_earlier``, ``_later``)."""
    point_expr = f"if({quoted(col)} IS NULL, NULL, struct(_step AS step, {quoted(col)} AS value))"
    point = F.expr(point_expr)
    prev_point = F.coalesce(
        point, F.expr(f"lag({point_expr}) IGNORE NULLS").over(series.forward)
    )
    next_point = F.coalesce(
        point, F.expr(f"lead({point_expr}) IGNORE NULLS").over(series.forward)
    )
    numbered = series.with_columns(
        {"_step": F.row_number().over(series.forward).cast("bigint")}
    )
    if not series.split:
        return numbered.with_columns({"_earlier": prev_point, "_later": next_point})

    def to_global_step(name: str) -> Column:
        return F.col(name).withField("step", F.col(f"{name}.step") + F.col("_offset"))

    def propagate_boundary_points(chunks_df: DataFrame) -> DataFrame:
        offsets_df = chunks_df.withColumn(
            "_offset", F.coalesce(F.sum("_size").over(series.earlier_pieces), F.lit(0))
        )
        return offsets_df.withColumns(
            {
                "_earlier": F.max(to_global_step("_last")).over(series.earlier_pieces),
                "_later": F.min(to_global_step("_first")).over(series.later_pieces),
            }
        )

    with_boundaries = numbered.carry(
        {"_size": F.count("*"), "_first": F.min(point), "_last": F.max(point)},
        propagate_boundary_points,
    )
    renumbered = with_boundaries.with_columns(
        {"_step": F.col("_step") + F.coalesce("_offset", F.lit(0))}
    ).drop("_offset")
    return renumbered.with_columns(
        {
            "_earlier": F.coalesce(prev_point, "_earlier"),
            "_later": F.coalesce(next_point, "_later"),
        }
    )


def fill_gaps(
    series: Ordered,
    col: str,
    forward: str | None = None,
    backward: str | None = None,
    linear: str | None = None,
) -> Ordered:
    """Fill gaps of any length using up to three methods at once. Each method's argument names its output column.

    ``forward`` uses the previous non-null value and ``backward`` the next one. ``linear`` interpolates between the
    two by row position; it leaves leading NULLs unfilled and forward-fills trailing NULLs.
    """
    fraction_expr = "try_divide(_step - _earlier.step, _later.step - _earlier.step)"
    linear_expr = f"_earlier.value + (_later.value - _earlier.value) * {fraction_expr}"
    fill_exprs = {
        forward: "_earlier.value",
        backward: "_later.value",
        linear: f"coalesce({linear_expr}, _earlier.value)",
    }
    filled_cols = {
        output_col: F.expr(expr)
        for output_col, expr in fill_exprs.items()
        if output_col
    }
    return (
        _add_nearest_non_null(series, col)
        .with_columns(filled_cols)
        .drop("_step", "_earlier", "_later")
    )


def fill_forward(series: Ordered, col: str) -> Ordered:
    """Replace each NULL with the previous non-null value."""
    return fill_gaps(series, col, forward=col)


def fill_backward(series: Ordered, col: str) -> Ordered:
    """Replace each NULL with the next non-null value."""
    return fill_gaps(series, col, backward=col)


def interpolate_linear(series: Ordered, col: str) -> Ordered:
    """Fill NULLs by linear interpolation between the nearest non-null values."""
    return fill_gaps(series, col, linear=col)


def _lag_moments(series: Ordered, col: str) -> DataFrame:
    """Return each series' ``last`` value and the moments of its lag-1 pairs (previous ``x``, current ``y``)."""
    lagged_df = series.lagged(col, {"_previous": 1}).rows
    is_complete_pair = F.col(col).isNotNull() & F.col("_previous").isNotNull()
    pairs_df = lagged_df.withColumns(
        {
            "_x": F.when(is_complete_pair, F.col("_previous")),
            "_y": F.when(is_complete_pair, F.col(col)),
        }
    )
    agg_templates = [
        "avg(_{0}) AS mean_{0}",
        "var_pop(_{0}) AS var_{0}",
        "max(_{0}) - min(_{0}) AS span_{0}",
    ]
    return pairs_df.groupBy(*series.keys).agg(
        F.count("_x").alias("n_pairs"),
        F.covar_pop("_x", "_y").alias("covariance"),
        F.max_by(col, F.struct(*series.order)).alias("last"),
        *[
            F.expr(template.format(variable))
            for variable in "xy"
            for template in agg_templates
        ],
    )


def autocorrelation(series: Ordered, col: str) -> DataFrame:
    """Return ``n_pairs`` and the lag-1 Pearson ``autocorrelation`` per series; NULL if either variable is constant."""
    pearson_expr = "if(span_x > 0 AND span_y > 0, try_divide(covariance, sqrt(var_x) * sqrt(var_y)), NULL)"
    return _lag_moments(series, col).select(
        *series.keys, "n_pairs", F.expr(pearson_expr).alias("autocorrelation")
    )


def lag_regression(series: Ordered, col: str) -> DataFrame:
    """Fit a least-squares AR(1) model and forecast ``next_value`` for each series with at least one lag-1 pair."""
    moments_df = _lag_moments(series, col).filter("n_pairs > 0")
    fitted_df = moments_df.withColumn(
        "slope",
        F.when(F.col("span_x") >= FLOAT_TOLERANCE, F.try_divide("covariance", "var_x")),
    )
    regression_exprs = [
        "mean_y - slope * mean_x AS intercept",
        "mean_y + slope * (last - mean_x) AS next_value",
    ]
    return fitted_df.select(
        *series.keys, "n_pairs", "slope", *map(F.expr, regression_exprs)
    )


def cusum(series: Ordered, col: str, output_col: str = "cusum") -> Ordered:
    """Add the cumulative sum (CUSUM) of the deviations of ``col`` from the series mean."""
    with_mean = series.with_totals({"_mean": F.avg(col)})
    return with_mean.running_sum(F.col(col) - F.col("_mean"), output_col).drop("_mean")


def change_points(series: Ordered, col: str, cusum_col: str = "cusum") -> DataFrame:
    """Detect a mean shift in each series of two or more values, given the output of ``cusum``.

    The change point is the earliest row with the largest absolute CUSUM, excluding the last row. The result has that
    row's order columns and ``peak``, plus ``n_values``, ``mean_before`` (including that row) and ``mean_after``.
    """
    sort_key = F.struct(*series.order)
    abs_cusum = F.abs(cusum_col)
    is_candidate = sort_key < F.col("_end")
    with_change_point = (
        series.with_totals({"_end": F.max(sort_key)})
        .with_totals({"_largest": F.max(F.when(is_candidate, abs_cusum))})
        .with_totals(
            {
                "_change": F.min(
                    F.when(
                        is_candidate
                        & (abs_cusum >= F.col("_largest") - FLOAT_TOLERANCE),
                        sort_key,
                    )
                )
            }
        )
    )
    grouped = with_change_point.rows.filter("_change IS NOT NULL").groupBy(
        *series.keys, "_change"
    )
    changes_df = grouped.agg(
        F.count("*").alias("n_values"),
        F.max(F.when(sort_key == F.col("_change"), F.col(cusum_col))).alias("peak"),
        F.avg(F.when(sort_key <= F.col("_change"), F.col(col))).alias("mean_before"),
        F.avg(F.when(sort_key > F.col("_change"), F.col(col))).alias("mean_after"),
    )
    return changes_df.select(
        *series.keys, "n_values", "_change.*", "peak", "mean_before", "mean_after"
    )


def decompose(series: Ordered, col: str, period: int = 7) -> Ordered:
    """Decompose an evenly spaced series without gaps into additive ``trend``, ``seasonal`` and ``residual`` components.

    The trend is a centred moving average over one period, and is NULL at both ends. The seasonal component repeats
    and sums to 0 over each period. All three are NULL for series shorter than two periods.
    """
    half_period = period // 2
    window = series.forward.rowsBetween(-half_period, half_period)
    window_sum = F.sum(col).over(window)
    if period % 2 == 0:
        window_sum -= (F.first(col).over(window) + F.last(col).over(window)) / 2
    trend = F.when(
        F.count(col).over(window) == 2 * half_period + 1, window_sum / period
    )
    with_trend = series.numbered("_position", "_length").sliding(
        {"trend": trend}, before=half_period, after=half_period
    )

    phase = (F.col("_position") % period).cast("int")
    detrended = F.col(col) - F.col("trend")
    phase_means = {
        f"_phase{i}": F.avg(F.when(phase == i, detrended)) for i in range(period)
    }
    seasonal = (
        F.get(F.array(*phase_means), phase) - sum(map(F.col, phase_means)) / period
    )
    components = {
        "trend": F.col("trend"),
        "seasonal": seasonal,
        "residual": detrended - seasonal,
    }
    with_phase_means = with_trend.with_totals(phase_means)
    has_two_periods = F.col("_length") >= 2 * period
    decomposed = with_phase_means.with_columns(
        {
            name: F.when(has_two_periods, component)
            for name, component in components.items()
        }
    )
    return decomposed.drop("_position", "_length", *phase_means)

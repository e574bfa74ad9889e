"""Resample irregular time series to daily or weekly frequency.

The daily aggregation is combined map-side, so hot keys do not cause shuffle skew. Each output series has at most one
row per calendar day, so it is returned as a short series (``Ordered.short``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import week_end
from tallyloom.operators.columns import drop_missing
from tallyloom.operators.ordering import Ordered


def daily_means(
    df: DataFrame,
    ts_col: str,
    cols: Sequence[str],
    keys: Sequence[str] = (),
    day: str = "day",
) -> Ordered:
    """Return each column's daily mean over rows with no missing values. Days with no such rows are omitted."""
    grouped = drop_missing(df, [*keys, ts_col, *cols]).groupBy(
        *keys, F.to_date(ts_col).alias(day)
    )
    return Ordered.short(
        grouped.agg(*[F.avg(name).alias(name) for name in cols]), [day], keys
    )


def fill_missing_dates(daily: Ordered) -> Ordered:
    """Insert a row for each missing date within a daily series' date range, with NULL in all value columns."""
    (day_col,) = daily.order
    gap_end = F.coalesce(F.date_sub(F.lead(day_col).over(daily.forward), 1), day_col)
    exploded_df = daily.rows.withColumn("_until", gap_end).withColumn(
        "_day", F.explode(F.sequence(day_col, "_until"))
    )
    is_original = F.col("_day") == F.col(day_col)
    value_cols = {
        name: F.when(is_original, F.col(name))
        for name in daily.rows.columns
        if name not in (day_col, *daily.keys)
    }
    return daily.over(
        exploded_df.withColumns({**value_cols, day_col: F.col("_day")}).drop(
            "_day", "_until"
        )
    )


def resample_daily(
    df: DataFrame, ts_col: str, col: str, keys: Sequence[str] = (), day: str = "day"
) -> Ordered:
    """Sum ``col`` for every day in each series' date range. Days with no data get 0 and are flagged ``is_empty``."""
    sums_df = (
        drop_missing(df, [*keys, ts_col, col])
        .groupBy(*keys, F.to_date(ts_col).alias(day))
        .agg(F.sum(col).alias(col))
    )
    daily = fill_missing_dates(Ordered.short(sums_df, [day], keys))
    return daily.with_columns(
        {"is_empty": F.col(col).isNull(), col: F.coalesce(col, F.lit(0))}
    )


def resample_weekly(daily: Ordered, col: str) -> DataFrame:
    """Roll up ``resample_daily`` output by Monday-to-Sunday week: ``week_end``, ``n_days``, ``n_empty_days``, ``mean``."""
    grouped = daily.rows.groupBy(*daily.keys, week_end(*daily.order).alias("week_end"))
    return grouped.agg(
        F.count("*").cast("int").alias("n_days"),
        F.count_if("is_empty").cast("int").alias("n_empty_days"),
        F.avg(col).alias("mean"),
    )

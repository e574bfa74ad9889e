"""Grouped aggregations. Unless stated otherwise, rows with a NULL key are dropped and an empty sum is 0."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import year_month
from tallyloom.functions.formulas import percent
from tallyloom.functions.missing import nan_to_null, sum_or_zero
from tallyloom.operators.columns import calendar_parts, drop_missing
from tallyloom.operators.joins import checkpoint_and_join
from tallyloom.operators.quality import downcast_error
from tallyloom.operators.quantiles import QUARTILES, column_quantiles, group_quantiles
from tallyloom.sources.workspace import checkpoint_df, checkpoint_with_metrics


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return one row per column: count, sum, mean, sample stddev, min, max, exact quartiles and float32 cast error."""
    numeric_df = nan_to_null(df.select(*[F.col(name).cast("double") for name in cols]))
    quartiles = column_quantiles(numeric_df, cols, QUARTILES)
    stat_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            sum_or_zero(name).alias("sum_value"),
            F.avg(name).alias("mean_value"),
            F.stddev_samp(name).alias("stddev_value"),
            F.min(name).alias("min_value"),
            *[
                F.lit(value).cast("double").alias(f"q{i + 1}")
                for i, value in enumerate(quartiles[name])
            ],
            F.max(name).alias("max_value"),
            downcast_error(name).alias("float32_mean_error"),
        )
        for name in cols
    ]
    return numeric_df.agg(F.array(*stat_exprs).alias("columns")).select(
        F.inline("columns")
    )


def group_sum(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Return one row per observed group with ``n_rows`` and the sum of ``col``, which keeps its column name."""
    return (
        drop_missing(df, by)
        .groupBy(*by)
        .agg(F.count("*").alias("n_rows"), sum_or_zero(col).alias(col))
    )


def add_percent_of_total(
    groups: DataFrame, col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``col`` as a percentage of its grand total, or of its subtotal by the ``within`` keys.

    ``groups`` is checkpointed so the source table is scanned only once.
    """
    groups, (grand_total,) = checkpoint_with_metrics(groups, F.sum(col).cast("double"))
    if not within:
        return groups.withColumn(
            output_col, percent(col, F.lit(grand_total).cast("double"))
        )
    totals = groups.groupBy(*within).agg(F.sum(col).alias("_whole"))
    return (
        checkpoint_and_join(groups, totals, within, "left")
        .withColumn(output_col, percent(col, "_whole"))
        .drop("_whole")
    )


def group_profile(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Return per-group ``n_values``, ``sum``, ``mean``, exact ``median``, sample ``stddev`` and ``percent`` of total."""
    groups = drop_missing(df, by).groupBy(*by)
    moments = groups.agg(
        F.count(col).alias("n_values"),
        sum_or_zero(col).alias("sum"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("stddev"),
    )
    medians = group_quantiles(df, [col], [0.5], by).select(
        *by, F.col(col)[0].alias("median")
    )
    profile = add_percent_of_total(moments, "sum", "percent").join(
        medians, list(by), "left"
    )
    return profile.select(*by, "n_values", "sum", "mean", "median", "stddev", "percent")


def group_delta(
    before: DataFrame, after: DataFrame, by: Sequence[str], col: str
) -> DataFrame:
    """Compare ``before`` and ``after`` per group, returning both sums, ``sum_removed`` and ``rows_removed``.

    Row counts are netted per distinct value before summing, so a small difference stays exact even for a huge total.
    """

    def tag_source(df: DataFrame, is_before: int) -> DataFrame:
        flags = F.lit(is_before).alias("_was"), F.lit(1 - is_before).alias("_stays")
        return drop_missing(df, by).select(*by, F.col(col).alias("_value"), *flags)

    grouped = tag_source(before, 1).union(tag_source(after, 0)).groupBy(*by, "_value")
    counts = grouped.agg(F.sum("_was").alias("_was"), F.sum("_stays").alias("_stays"))
    count_exprs = {
        "before": F.col("_was"),
        "after": F.col("_stays"),
        "removed": F.expr("_was - _stays"),
    }
    sums = [
        sum_or_zero(F.col("_value") * count).alias(f"sum_{name}")
        for name, count in count_exprs.items()
    ]
    return counts.groupBy(*by).agg(
        *sums, F.sum(count_exprs["removed"]).alias("rows_removed")
    )


def calendar_totals(
    df: DataFrame, ts: str, by: Sequence[str], col: str, prefix: str = ""
) -> DataFrame:
    """Apply ``group_sum`` by ``<prefix>year``, ``<prefix>month`` and ``by``, without subtotals."""
    with_date_parts = calendar_parts(drop_missing(df, [ts]), ts, prefix=prefix)
    return group_sum(with_date_parts, [f"{prefix}year", f"{prefix}month", *by], col)


def best_month(df: DataFrame, ts: str, col: str) -> DataFrame:
    """Return the ``year_month`` with the highest ``mean`` of ``col``, and its ``n_rows``. Ties go to the earliest."""
    months = drop_missing(df, [ts, col]).groupBy(year_month(ts).alias("year_month"))
    means = months.agg(F.avg(col).alias("mean"), F.count("*").alias("n_rows"))
    return means.orderBy(F.desc("mean"), "year_month").limit(1)


def pivot_sum(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    col: str,
    values: Sequence | None = None,
) -> DataFrame:
    """Pivot on ``pivot_col`` and sum ``col``. Cells with no rows are NULL.

    If ``values`` is omitted, Spark computes the distinct values and fails if there are more than
    ``spark.sql.pivotMaxValues``. ``group_sum`` returns the same cells in long format with no cardinality limit.
    """
    filled = drop_missing(df, [*index, pivot_col]).withColumn(
        col, F.coalesce(col, F.lit(0))
    )
    return filled.groupBy(*index).pivot(pivot_col, values and list(values)).sum(col)


def seasonal_range(df: DataFrame, ts: str, by: Sequence[str], col: str) -> DataFrame:
    """Return per-group sums by calendar month (``m01`` to ``m12``) and their ``seasonal_range`` (max minus min)."""
    month_cols = [f"m{month:02d}" for month in range(1, 13)]
    pivoted = pivot_sum(
        df.withColumn("_month", F.month(ts)), by, "_month", col, range(1, 13)
    ).toDF(*by, *month_cols)
    return pivoted.withColumn(
        "seasonal_range", F.greatest(*month_cols) - F.least(*month_cols)
    )


def balance_load(df: DataFrame, node_col: str, col: str) -> DataFrame:
    """Return each node's mean ``load``, the ``target`` (mean load across nodes) and the ``shift`` needed to reach it."""
    loads = checkpoint_df(
        drop_missing(df, [node_col, col])
        .groupBy(node_col)
        .agg(F.avg(col).alias("load"))
    )
    return loads.withColumn("target", loads.agg(F.avg("load")).scalar()).withColumn(
        "shift", F.expr("target - load")
    )


def event_impact(
    df: DataFrame, ts: str, col: str, event_time: datetime, keys: Sequence[str] = ()
) -> DataFrame:
    """Return counts and means before and after an event, and the ``change`` in mean. Rows at ``event_time`` are after."""
    is_after = F.col(ts) >= F.lit(event_time.isoformat()).cast(df.schema[ts].dataType)
    before_value = F.when(~is_after, F.col(col))
    after_value = F.when(is_after, F.col(col))
    groups = drop_missing(df, [*keys, ts, col]).groupBy(*keys)
    return groups.agg(
        F.count(before_value).alias("n_before"),
        F.count(after_value).alias("n_after"),
        F.avg(before_value).alias("mean_before"),
        F.avg(after_value).alias("mean_after"),
        (F.avg(after_value) - F.avg(before_value)).alias("change"),
    )


def sampled_integral(
    df: DataFrame, col: str, keys: Sequence[str] = (), span: float = 24.0
) -> DataFrame:
    """Return the Monte Carlo estimate of a curve's ``integral`` over ``span`` from ``n_samples`` of its values."""
    groups = drop_missing(df, [*keys, col]).groupBy(*keys)
    return groups.agg(
        F.count("*").alias("n_samples"), (F.avg(col) * span).alias("integral")
    )


def layout_grid(
    df: DataFrame,
    by: str,
    col: str,
    layout: Mapping[str, tuple[int, int]],
    shape: tuple[int, int] = (3, 3),
) -> DataFrame:
    """Return one row per ``grid_row`` and ``grid_col``, with its label from ``layout``, ``n_values`` and ``mean``."""
    label_by_cell = {cell: label for label, cell in layout.items()}
    cells = []
    for row in range(shape[0]):
        for column in range(shape[1]):
            label = F.lit(label_by_cell.get((row, column))).cast("string")
            cells.append(
                F.struct(
                    F.lit(row).alias("grid_row"),
                    F.lit(column).alias("grid_col"),
                    label.alias(by),
                )
            )
    grid = df.sparkSession.range(1, numPartitions=1).select(F.inline(F.array(*cells)))
    in_layout = df.filter(F.col(by).isin(list(layout)))
    means = in_layout.groupBy(by).agg(
        F.count(col).alias("n_values"), F.avg(col).alias("mean")
    )
    filled = grid.join(F.broadcast(means), by, "left").fillna(0, ["n_values"])
    return filled.select("grid_row", "grid_col", by, "n_values", "mean")

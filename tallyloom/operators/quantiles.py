"""Exact quantiles without a global sort and without loading a group's values into a single task.

Spark's ``percentile`` collects all distinct values of a group in one task. Here, each pass builds a histogram with
map-side partial aggregation and keeps only the buckets that contain a target rank. The next pass refines those
buckets until each holds a single distinct value. Discrete columns need one pass, most others two, and 10^12 rows
about four. The input is scanned repeatedly, so it must be deterministic.

Each bucket has a row count (``_rows``), a min and max (``_low``, ``_high``) and a rank offset (``_before``), which
is the number of values that precede it.
"""

import math
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyloom.functions.missing import quoted
from tallyloom.operators.joins import skew_aware_join, size_in_bytes
from tallyloom.sources.workspace import checkpoint_with_metrics

QUARTILES = (0.25, 0.5, 0.75)

# The value range is unknown on the first pass, so cover all doubles with 182,000 log-scale buckets.
_INITIAL_BUCKET_EXPR = "floor(signum(_value) * log1p(abs(double(_value))) * 128)"

# Later passes group by exact value in buckets of up to this many rows, and split larger ones into this many buckets.
DEFAULT_NUM_BUCKETS = 8192
_REFINED_BUCKET_EXPR = (
    "if(_rows <= {0}, _value, floor((_value - _low) / (_high - _low) * {0}))"
)


class OrderStatistics(NamedTuple):
    """A column's non-missing ``count`` and its values at selected ranks (``at`` maps rank to value)."""

    count: int
    at: dict[int, int | float]


class _Bucket(NamedTuple):
    column: int
    before: int
    rows: int
    low: float
    high: float


def _values(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), kind: str = "double"
) -> DataFrame:
    cast_exprs = ", ".join(f"{kind}({quoted(name)})" for name in cols)
    return df.selectExpr(
        *map(quoted, by), f"posexplode(array({cast_exprs})) AS (_column, _value)"
    ).dropna()


def _build_histogram(
    values_df: DataFrame, keys: Sequence[Column | str], bucket_expr: str
) -> DataFrame:
    agg_exprs = map(
        F.expr, ["count(*) AS _rows", "min(_value) AS _low", "max(_value) AS _high"]
    )
    return (
        values_df.groupBy(*keys, F.expr(f"{bucket_expr} AS _bucket"))
        .agg(*agg_exprs)
        .drop("_bucket")
    )


def _fetch(histogram_df: DataFrame) -> list[_Bucket]:
    """Collect a histogram grouped by ``_column`` and ``_before`` as sorted buckets with absolute rank offsets."""
    buckets, offsets = [], Counter()
    for bucket in sorted(
        map(_Bucket._make, histogram_df.collect()),
        key=lambda bucket: (bucket.column, bucket.low),
    ):
        buckets.append(bucket._replace(before=bucket.before + offsets[bucket[:2]]))
        offsets[bucket[:2]] += bucket.rows
    return buckets


def _refine_buckets(
    values_df: DataFrame, buckets: Collection[_Bucket], slices: int
) -> list[_Bucket]:
    suffix = "D" if dict(values_df.dtypes)["_value"] == "double" else "L"
    cases = " ".join(
        f"WHEN _column = {col_index} AND _value BETWEEN {low!r}{suffix} AND {high!r}{suffix} "
        f"THEN struct({offset}L AS _before, {n_rows}L AS _rows, {low!r}{suffix} AS _low, {high!r}{suffix} AS _high)"
        for col_index, offset, n_rows, low, high in buckets
    )
    matched_df = (
        values_df.selectExpr("*", f"CASE {cases} END AS _outer")
        .filter("_outer IS NOT NULL")
        .select("*", "_outer.*")
    )
    return _fetch(
        _build_histogram(
            matched_df, ["_column", "_before"], _REFINED_BUCKET_EXPR.format(slices)
        )
    )


def _find_bucket_for_rank(
    buckets: Sequence[_Bucket], col_index: int, rank: int
) -> _Bucket:
    for bucket in buckets:
        if (
            bucket.column == col_index
            and bucket.before <= rank < bucket.before + bucket.rows
        ):
            return bucket
    raise ValueError(
        "the table changed between two passes; store it before asking for its quantiles"
    )


def order_statistics(
    df: DataFrame,
    cols: Sequence[str],
    ranks_fn: Callable[[int], Iterable[int]],
    slices: int = DEFAULT_NUM_BUCKETS,
) -> dict[str, OrderStatistics]:
    """Return each column's values at the 0-based ranks ``ranks_fn(count)``. All-integer inputs keep full precision.

    Ungrouped histograms are bounded in size, so they are collected and searched on the driver.
    """
    all_integral = all(
        isinstance(df.schema[name].dataType, IntegralType) for name in cols
    )
    values_df = _values(df, cols, kind="bigint" if all_integral else "double")
    buckets = _fetch(
        _build_histogram(
            values_df, ["_column", F.lit(0).alias("_before")], _INITIAL_BUCKET_EXPR
        )
    )
    counts = {bucket.column: bucket.before + bucket.rows for bucket in buckets}
    stats = [
        OrderStatistics(counts.get(col_index, 0), {}) for col_index in range(len(cols))
    ]
    targets = {
        (col_index, rank)
        for col_index, count in counts.items()
        for rank in ranks_fn(count)
        if 0 <= rank < count
    }
    while True:
        unresolved = {}
        for col_index, rank in targets:
            bucket = _find_bucket_for_rank(buckets, col_index, rank)
            if bucket.low == bucket.high:
                stats[col_index].at[rank] = bucket.low
            else:
                unresolved[col_index, rank] = bucket
        if not unresolved:
            return dict(zip(cols, stats))
        targets, buckets = set(unresolved), _refine_buckets(
            values_df, set(unresolved.values()), slices
        )


def column_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[float],
    slices: int = DEFAULT_NUM_BUCKETS,
) -> dict[str, list[float | None]]:
    """Return each column's linearly interpolated quantiles, ignoring NULL and NaN. They are None if it has no values."""

    def get_bounding_ranks(count: int) -> list[int]:
        return [
            round_fn(p * (count - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(stats: OrderStatistics, probability: float) -> float:
        position = float(probability) * (stats.count - 1)
        lower = stats.at[math.floor(position)]
        upper = stats.at[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    col_stats = order_statistics(df, cols, get_bounding_ranks, slices).items()
    return {
        name: [interpolate(stats, p) if stats.count else None for p in probabilities]
        for name, stats in col_stats
    }


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, keyed by column name."""
    return {
        name: median for name, (median,) in column_quantiles(df, cols, [0.5]).items()
    }


def _position(probability: float) -> str:
    return f"{float(probability)!r}D * (_total - 1)"


def _contains_rank_expr(round_fn: str, probability: float) -> str:
    rank = f"{round_fn}({_position(probability)})"
    return f"({rank} >= _before AND {rank} < _before + _rows)"


def _select_quantile_buckets(
    histogram_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute each bucket's rank offset (``_before``) and keep those containing a quantile's floor or ceiling rank."""
    window = (
        Window.partitionBy(*keys, "_before")
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = histogram_df.withColumn(
        "_before", F.sum("_rows").over(window) + F.expr("_before - _rows")
    )
    predicates = [
        _contains_rank_expr(round_fn, p)
        for p in probabilities
        for round_fn in ("floor", "ceil")
    ]
    return ranked_df.filter(" OR ".join(predicates)).select(
        *keys, "_total", "_before", "_rows", "_low", "_high"
    )


def _interpolation_expr(col_index: int, probability: float) -> str:
    exprs = [
        f"if({_contains_rank_expr(round_fn, probability)}, _low, NULL)"
        for round_fn in ("floor", "ceil")
    ]
    exprs.append(f"{_position(probability)} % 1")
    lower, upper, fraction = (
        f"max({expr}) FILTER (WHERE _column = {col_index})" for expr in exprs
    )
    return f"{lower} + ({upper} - {lower}) * {fraction}"


def group_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str],
    slices: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Return one row per group, with an array of linearly interpolated quantiles for each of ``cols``.

    NULL and NaN values are ignored, as are rows with a NULL key. Groups with no values are omitted. The number of
    groups is unbounded, so the buckets stay in a DataFrame instead of being collected to the driver.
    """
    keys = [*by, "_column"]
    values_df = _values(df, cols, by)
    initial_cols = {
        "_total": F.sum("_rows").over(Window.partitionBy(*keys)),
        "_before": F.lit(0),
    }
    buckets_df = _select_quantile_buckets(
        _build_histogram(values_df, keys, _INITIAL_BUCKET_EXPR).withColumns(
            initial_cols
        ),
        keys,
        probabilities,
    )
    while True:
        max_unresolved_expr = F.expr("max(if(_low < _high, _rows, NULL))")
        buckets_df, (max_unresolved_rows, size_bytes) = checkpoint_with_metrics(
            buckets_df, max_unresolved_expr, size_in_bytes(buckets_df)
        )
        if max_unresolved_rows is None:
            break
        unresolved_df = buckets_df.filter("_low < _high")
        matched_df = skew_aware_join(
            values_df, unresolved_df, keys, table_bytes=size_bytes
        ).filter("_value BETWEEN _low AND _high")
        histogram_df = _build_histogram(
            matched_df,
            [*keys, "_total", "_before"],
            _REFINED_BUCKET_EXPR.format(slices),
        )
        buckets_df = buckets_df.filter("_low = _high").unionByName(
            _select_quantile_buckets(histogram_df, keys, probabilities)
        )
        if max_unresolved_rows <= slices:
            break

    quantile_exprs = [
        ", ".join(_interpolation_expr(col_index, p) for p in probabilities)
        for col_index in range(len(cols))
    ]
    return buckets_df.groupBy(*by).agg(
        *[
            F.expr(f"array({exprs}) AS {quoted(name)}")
            for name, exprs in zip(cols, quantile_exprs)
        ]
    )

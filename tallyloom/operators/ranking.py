"""Global row numbering, top-k reports and ntile bucketing."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.formulas import percent
from tallyloom.functions.missing import quoted, sum_or_zero
from tallyloom.operators.aggregates import group_sum, add_percent_of_total
from tallyloom.operators.columns import drop_missing
from tallyloom.operators.joins import concat
from tallyloom.operators.quantiles import order_statistics
from tallyloom.session import create_small_df
from tallyloom.sources.workspace import checkpoint_df, stage_to_parquet

# monotonically_increasing_id() stores the row number within a partition in the lower 33 bits.
_ROW_BITS = 33


def add_sort_position(
    df: DataFrame,
    order_by: Sequence[str],
    position_col: str = "position",
    start: int = 0,
) -> DataFrame:
    """Add a global row number in ``order_by`` order, counting from ``start`` without gaps.

    Tied rows get consecutive numbers. The input partition ID is used as a tiebreaker, so heavily duplicated sort
    keys are spread across tasks instead of causing skew.
    """
    sort_keys = [*order_by, "_origin"]
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    index_cols = {
        "_part": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id() % 2**_ROW_BITS,
    }
    staged_df = stage_to_parquet(sorted_df.withColumns(index_cols).drop("_origin"))

    # One row per partition.
    sizes_df = staged_df.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets_df = sizes_df.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias(
            "_offset"
        ),
    )
    joined_df = staged_df.join(F.broadcast(offsets_df), "_part")
    return joined_df.select(
        *df.columns, (F.col("_offset") + F.col("_row") + start).alias(position_col)
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1. A per-partition top-n avoids a global sort."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def leader(label_col: str, col: str) -> Column:
    """Return an aggregate that selects the label with the largest ``col``, breaking ties by code point order."""
    return F.min_by(label_col, F.struct(-F.col(col), label_col))


def top_groups(df: DataFrame, by: Sequence[str], col: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` groups by sum of ``col``, with their ``rank`` and ``percent`` of the grand total."""
    return top_n_rows(
        add_percent_of_total(group_sum(df, by, col), col, "percent"),
        [F.desc(col), *by],
        k,
    )


def top_with_other(
    df: DataFrame, by: str, col: str, k: int = 5, other_label: str = "other"
) -> DataFrame:
    """Like ``top_groups``, but roll up the remaining groups at rank ``k + 1``. ``n_groups`` counts groups per row."""
    sums_df = checkpoint_df(group_sum(df, [by], col))
    top_df = top_n_rows(sums_df, [F.desc(col), by], k).select(by, "rank")
    ranked_df = sums_df.join(F.broadcast(top_df), by, "left")
    label = F.when(F.col("rank").isNull(), other_label).otherwise(F.col(by))
    grouped = ranked_df.groupBy(
        F.coalesce("rank", F.lit(k + 1)).alias("rank"), label.alias(by)
    )
    report_df = grouped.agg(F.count("*").alias("n_groups"), F.sum(col).alias(col))
    return report_df.withColumn(
        "percent", percent(col, sums_df.agg(F.sum(col)).scalar())
    )


def top_groups_by_stage(
    stages: Mapping[str, DataFrame], by: Sequence[str], col: str, k: int = 3
) -> DataFrame:
    """Return the top ``k`` groups by sum of ``col`` for each stage's DataFrame, with ``stage`` and ``rank``."""
    return concat(
        [
            top_n_rows(group_sum(df, by, col), [F.desc(col), *by], k).withColumn(
                "stage", F.lit(stage)
            )
            for stage, df in stages.items()
        ]
    ).select("stage", "rank", *by, col)


def _block_starts(count: int, n: int) -> list[int]:
    """Return the start offset of each of ``n`` blocks, assigning remainder rows to the earliest blocks."""
    return [block * (count // n) + min(block, count % n) for block in range(n)]


def _count_boundaries_passed(
    order_col: str, boundaries: Iterable, comparison: str
) -> Column:
    return F.expr(
        " + ".join(
            [
                "0",
                *(
                    f"int({quoted(order_col)} {comparison} {boundary!r})"
                    for boundary in boundaries
                ),
            ]
        )
    )


def assign_ntile(
    df: DataFrame, order_col: str, n: int, strata: Sequence[Column] = ()
) -> Column:
    """Return each row's 1-based ``ntile(n)`` over a unique integer column, without sorting.

    ``strata`` are mutually exclusive conditions. If given, each stratum is bucketed independently.
    """
    conditions = {
        f"_stratum{i}": condition for i, condition in enumerate(strata or [F.lit(True)])
    }
    ids_df = df.select(
        *[
            F.when(condition, F.col(order_col)).alias(name)
            for name, condition in conditions.items()
        ]
    )
    boundaries = order_statistics(ids_df, list(conditions), partial(_block_starts, n=n))
    ntiles = {
        name: _count_boundaries_passed(order_col, boundaries[name].at.values(), ">=")
        for name in conditions
    }
    return F.coalesce(
        *[F.when(condition, ntiles[name]) for name, condition in conditions.items()]
    )


def block_means(df: DataFrame, col: str, order_col: str, n: int) -> DataFrame:
    """Summarise ``n`` equal consecutive blocks: ``block``, ``n_rows``, ``first`` and ``last`` sort key, ``mean``.

    ``order_col`` must be an integer column, and rows that tie on it must be duplicates. To avoid a sort, rows
    between two boundaries are aggregated as one segment, and duplicates on a boundary as another, which is prorated
    across the blocks it overlaps.
    """
    count, boundaries = order_statistics(df, [order_col], partial(_block_starts, n=n))[
        order_col
    ]
    segment_id = _count_boundaries_passed(
        order_col, boundaries.values(), ">="
    ) + _count_boundaries_passed(order_col, boundaries.values(), ">")
    agg_exprs = [
        F.count("*"),
        F.min(order_col),
        F.max(order_col),
        sum_or_zero(col),
        F.count(col),
    ]
    segments_df = drop_missing(df, [order_col]).groupBy(segment_id).agg(*agg_exprs)
    segments = sorted(
        segments_df.toDF("run", "size", "first", "last", "total", "n_values").collect()
    )
    end_offsets = list(accumulate(segment.size for segment in segments))

    blocks = []
    for block_number, (start, stop) in enumerate(
        pairwise([*_block_starts(count, n)[:count], count]), 1
    ):
        overlaps = [
            (segment, min(end, stop) - max(end - segment.size, start))
            for segment, end in zip(segments, end_offsets)
        ]
        weighted_segments = [
            (segment, n_rows / segment.size)
            for segment, n_rows in overlaps
            if n_rows > 0
        ]
        n_values = sum(
            segment.n_values * weight for segment, weight in weighted_segments
        )
        mean = (
            sum(segment.total * weight for segment, weight in weighted_segments)
            / n_values
            if n_values
            else None
        )
        blocks.append(
            (
                block_number,
                stop - start,
                weighted_segments[0][0].first,
                weighted_segments[-1][0].last,
                mean,
            )
        )
    return create_small_df(
        df.sparkSession,
        blocks,
        "block int, n_rows bigint, first bigint, last bigint, mean double",
    )

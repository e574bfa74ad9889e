"""Data quality reports and column profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from tallyloom.functions.formulas import percent
from tallyloom.functions.missing import nan_to_null, quoted
from tallyloom.operators.joins import cross_join_summaries

# A HyperLogLog sketch with 2^16 registers estimates distinct counts with a standard error of 0.4%.
_SKETCH_BITS = 16

COLUMN_PROFILE_SCHEMA = (
    "column_name string, column_no int, column_type string, n_rows bigint, n_nulls bigint, n_distinct bigint, "
    "mean_value double, n_chars bigint, latest timestamp_ntz"
)


def missing_report(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``n_missing`` and ``missing_percent`` for each column that has NULL or NaN values."""
    null_counts = ", ".join(f"count(*) - count({quoted(name)})" for name in df.columns)
    totals = nan_to_null(df).selectExpr(
        "count(*) AS n_rows", f"array({null_counts}) AS n_missing"
    )
    counts_by_column = F.arrays_zip(F.lit(df.columns).alias("column_name"), "n_missing")
    missing_df = totals.select("n_rows", F.inline(counts_by_column)).filter(
        "n_missing > 0"
    )
    return missing_df.select(
        "column_name",
        "n_missing",
        percent("n_missing", "n_rows").alias("missing_percent"),
    )


def quality_index(
    df: DataFrame,
    id_col: str | None = None,
    invalid: Column | float = 0.05,
    outlier: Column | float = 0.05,
    approximate: bool = False,
) -> DataFrame:
    """Score a table from 0 to 1: one minus the mean rate of missing cells, duplicate IDs, invalid rows and outliers.

    ``invalid`` and ``outlier`` are either assumed rates or predicates used to measure them. With ``approximate``, the
    distinct ID count is estimated with a HyperLogLog sketch, which avoids shuffling the IDs.
    """
    n_rows = F.count("*")

    def to_rate(rule: Column | float) -> Column:
        return (
            F.try_divide(F.count_if(rule), n_rows)
            if isinstance(rule, Column)
            else F.lit(rule)
        )

    n_distinct = n_rows
    if id_col is not None:
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(id_col, _SKETCH_BITS))
        n_distinct_non_null = (
            F.least(estimate, F.count(id_col))
            if approximate
            else F.count_distinct(id_col)
        )
        n_distinct = n_distinct_non_null + (F.count(id_col) < n_rows).cast("int")

    missing_cells = F.sum(
        F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in df.columns))
    )
    missing_rate = F.try_divide(missing_cells, n_rows * len(df.columns))
    duplicate_rate = F.try_divide(n_rows - n_distinct, n_rows)
    return nan_to_null(df).agg(
        n_rows.alias("n_rows"),
        missing_rate.alias("missing_share"),
        n_distinct.alias("distinct_ids"),
        duplicate_rate.alias("repeated_share"),
        (
            1
            - (missing_rate + duplicate_rate + to_rate(invalid) + to_rate(outlier)) / 4
        ).alias("quality_index"),
    )


def cleaning_impact(
    before_df: DataFrame, after_df: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Return the non-missing count and mean of each column before and after cleaning."""

    def summarize(df: DataFrame, stage: str) -> DataFrame:
        stats = [
            F.struct(F.count(name).alias("n"), F.avg(name).cast("double").alias("mean"))
            for name in cols
        ]
        return nan_to_null(df, cols).agg(F.array(*stats).alias(stage))

    combined = cross_join_summaries(
        summarize(before_df, "before"), summarize(after_df, "after")
    )
    per_column = combined.select(
        F.inline(
            F.arrays_zip(F.lit(list(cols)).alias("column_name"), "before", "after")
        )
    )
    stat_exprs = [
        f"{stage}.{stat} AS {stat}_{stage}"
        for stat in ("n", "mean")
        for stage in ("before", "after")
    ]
    return per_column.selectExpr("column_name", *stat_exprs)


def downcast_error(col: str) -> Column:
    """Return an aggregate expression for the signed error in a column's mean after downcasting to 32-bit floats."""
    return F.avg(F.col(col).cast("float").cast("double") - F.col(col))


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile ``df`` in a single scan, returning one ``COLUMN_PROFILE_SCHEMA`` row per column with exact counts.

    ``mean_value`` is set for numeric columns, ``n_chars`` for strings and ``latest`` for timestamps; otherwise NULL.
    """

    def profile_column(position: int, field: StructField) -> Column:
        value = F.col(quoted(field.name))
        dtype = field.dataType.simpleString()
        null = F.lit(None)
        return F.struct(
            *map(F.lit, (field.name, position, dtype)),
            F.count("*"),
            F.count_if(value.isNull()),
            F.count_distinct(value),
            F.avg(value) if isinstance(field.dataType, NumericType) else null,
            F.sum(F.length(value)) if dtype == "string" else null,
            F.max(value) if dtype.startswith("timestamp") else null,
        ).cast(StructType.fromDDL(COLUMN_PROFILE_SCHEMA))

    profiles = F.array(
        *[profile_column(*indexed_field) for indexed_field in enumerate(df.schema, 1)]
    )
    return df.agg(profiles.alias("columns")).select(F.inline("columns"))

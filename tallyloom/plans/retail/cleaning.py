"""Cleaning pipeline for the raw order export, and jobs that audit its effects."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import parse_date_strict
from tallyloom.functions.formulas import line_total
from tallyloom.operators.aggregates import group_sum
from tallyloom.operators.cleaning import (
    dedup_first,
    impute_group_median,
    build_label_normalizer,
    reconcile,
    repair_range,
)
from tallyloom.operators.joins import (
    concat,
    lookup_join,
    cross_join_summaries,
    unmatched_percent,
)
from tallyloom.operators.ordering import Ordered
from tallyloom.operators.outliers import Fences
from tallyloom.operators.quality import cleaning_impact, missing_report, quality_index
from tallyloom.operators.ranking import top_groups_by_stage
from tallyloom.operators.scaling import ScalerStats
from tallyloom.operators.series import running_total
from tallyloom.session import run_concurrently, create_small_df
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import JobOutput, stage_to_parquet

VALID_RATING_RANGE = (1, 5)
ORDER_NUMERIC_COLUMNS = ["quantity", "price", "discount", "rating", "total"]

_AUDIT_METRICS_SCHEMA = (
    "repeats_removed bigint, wrong_totals bigint, mean_total_gap double, outliers_removed bigint, "
    "invalid_ratings bigint, mean_rating_before double"
)


def _expected_total() -> Column:
    return line_total("quantity", "price", "discount", missing_discount=None)


class OrderCleaningPipeline:
    """Lazily evaluated cleaning stages for orders. The sequence of the stages affects the results."""

    def __init__(self, orders: DataFrame):
        self.raw = orders

    @cached_property
    def imputed(self) -> DataFrame:
        """All rows, with missing quantities and discounts imputed with the median per raw product label."""
        return impute_group_median(self.raw, ["quantity", "discount"], ["product"])

    @cached_property
    def reconciled(self) -> DataFrame:
        """The first row per order, normalized and with its total recomputed. Materialized for reuse by later stages."""
        imputed, normalize = run_concurrently(
            self.raw.sparkSession,
            lambda: self.imputed,
            lambda: build_label_normalizer(self.raw, ["city", "product"]),
        )
        deduped = dedup_first(normalize(imputed), ["order_id"], ["row_id"])
        return stage_to_parquet(
            reconcile(
                deduped.withColumn("order_date", parse_date_strict("order_date")),
                "total",
                _expected_total(),
            )
        )

    @cached_property
    def is_outlier(self) -> Column:
        """True for reconciled orders whose price is outside the IQR fences."""
        return Fences.of(self.reconciled, "price").outside("price")

    @cached_property
    def inliers(self) -> DataFrame:
        """The reconciled orders excluding price outliers, with an ``undated`` flag for NULL order dates."""
        return self.reconciled.filter(~self.is_outlier).withColumn(
            "undated", F.isnull("order_date")
        )

    @cached_property
    def rated(self) -> DataFrame:
        """The inliers, with missing and out-of-range ratings replaced by the product's median."""
        return repair_range(self.inliers, "rating", ["product"], *VALID_RATING_RANGE)

    def enriched(self, catalog: DataFrame) -> DataFrame:
        """Return the clean table: ``rated`` with running total, unit cost, min-max scaled price and order month."""
        orders_with_cost, stats = run_concurrently(
            self.inliers.sparkSession,
            lambda: lookup_join(
                self.rated, catalog.select("product", "unit_cost"), ["product"]
            ),
            lambda: self._checked,
        )
        date_ordering = Ordered.long(
            self.inliers, ["undated", "order_date", "row_id"], n_rows=stats.n_orders
        )
        with_running_total = running_total(
            date_ordering.arrange(orders_with_cost), "total", "cum_total"
        ).table()
        return with_running_total.select(
            *self.raw.columns,
            "cum_total",
            "unit_cost",
            ScalerStats(None, None, *stats.price_range)
            .minmax("price")
            .alias("price_norm"),
            F.month("order_date").alias("order_month"),
        )

    @cached_property
    def _checked(self) -> Row:
        """The reconciled order count, inlier price range and validation metrics, computed in a single scan."""
        is_inlier = ~self.is_outlier
        is_valid_rating = F.coalesce(
            F.col("rating").between(*VALID_RATING_RANGE), F.lit(False)
        )
        metrics = F.struct(
            F.count_if("total_was_wrong"),
            F.avg("total_gap"),
            F.count_if(self.is_outlier),
            F.count_if(is_inlier & ~is_valid_rating),
            F.avg(F.when(is_inlier, F.col("rating"))),
        )
        price_range = F.struct(
            *[agg_fn(F.when(is_inlier, F.col("price"))) for agg_fn in (F.min, F.max)]
        )
        agg_exprs = (
            F.count("*").alias("n_orders"),
            price_range.alias("price_range"),
            metrics.alias("findings"),
        )
        return self.reconciled.agg(*agg_exprs).first()

    def findings(self) -> DataFrame:
        """Return a single row of validation metrics for the reconciled orders."""
        row = self.raw.count() - self._checked.n_orders, *self._checked.findings
        return create_small_df(self.raw.sparkSession, [row], _AUDIT_METRICS_SCHEMA)


def orders_clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and enrich the raw order export and write it as a table with one row per order."""
    output = JobOutput(spark, "orders", out_dir)
    pipeline = OrderCleaningPipeline(read_table(spark, data_dir, "retail_orders"))
    _, clean_orders = run_concurrently(
        spark,
        lambda: output.report("missing_values", missing_report(pipeline.raw)),
        lambda: pipeline.enriched(read_table(spark, data_dir, "product_catalog")),
    )
    saved_orders, _ = run_concurrently(
        spark,
        lambda: output.table("clean_orders", clean_orders),
        lambda: output.report("validation", pipeline.findings()),
    )
    return saved_orders


def orders_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of audit metrics for the cleaning stages, including their effect on mean total and rating."""
    pipeline = OrderCleaningPipeline(read_table(spark, data_dir, "retail_orders"))
    return cross_join_summaries(
        pipeline.imputed.agg(
            F.count("*").alias("raw_rows"),
            F.avg("total").alias("mean_total_raw"),
            F.avg(_expected_total()).alias("mean_total_imputed"),
        ),
        pipeline.findings().drop("invalid_ratings"),
        pipeline.rated.agg(
            F.avg("rating").alias("mean_rating_after"), F.count("*").alias("clean_rows")
        ),
        unmatched_percent(
            pipeline.inliers,
            read_table(spark, data_dir, "product_catalog"),
            ["product"],
        ),
    )


def orders_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the count and the mean of every numeric order column before and after cleaning."""
    pipeline = OrderCleaningPipeline(read_table(spark, data_dir, "retail_orders"))
    return cleaning_impact(pipeline.raw, pipeline.rated, ORDER_NUMERIC_COLUMNS)


def orders_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the data quality of the orders before and after cleaning."""
    pipeline = OrderCleaningPipeline(read_table(spark, data_dir, "retail_orders"))
    stages = {
        "raw": pipeline.raw,
        "clean": pipeline.enriched(read_table(spark, data_dir, "product_catalog")),
    }
    scores = [
        quality_index(df.drop("row_id"), "order_id").withColumn("stage", F.lit(name))
        for name, df in stages.items()
    ]
    return concat(scores).select(
        "stage", "n_rows", "missing_share", "repeated_share", "quality_index"
    )


def orders_top_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write revenue by city and product before and after price outlier removal and return the top three per stage."""
    pipeline = OrderCleaningPipeline(read_table(spark, data_dir, "retail_orders"))
    group_cols = ["city", "product"]
    stages = {"before": pipeline.reconciled, "after": pipeline.inliers}
    revenue_tables = {
        f"cells_{name}": group_sum(df, group_cols, "total")
        for name, df in stages.items()
    }
    saved_tables = JobOutput(spark, "order-cells", out_dir).tables(revenue_tables)
    top_cells = top_groups_by_stage(
        dict(zip(stages, saved_tables.values())), group_cols, "total"
    )
    return top_cells.withColumnsRenamed({"rank": "cell_rank", "total": "revenue"})

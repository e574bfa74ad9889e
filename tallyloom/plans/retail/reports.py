"""Revenue reports. The ``orders_*`` jobs use the cleaned orders; the others use the raw, unreconciled totals."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import parse_date_strict
from tallyloom.functions.formulas import percent
from tallyloom.functions.text import normalize_label
from tallyloom.models.linear import compare_models, corr_matrix
from tallyloom.operators.aggregates import (
    best_month,
    group_delta,
    group_profile,
    group_sum,
    seasonal_range,
    add_percent_of_total,
)
from tallyloom.operators.cleaning import dedup_first, normalize_labels
from tallyloom.operators.columns import filter_in
from tallyloom.operators.joins import lookup_join, cross_join_summaries
from tallyloom.operators.ordering import Ordered
from tallyloom.operators.ranking import leader, top_groups, top_with_other
from tallyloom.operators.resampling import daily_means
from tallyloom.operators.series import (
    lag_regression,
    rolling_mean,
    running_total,
    flag_cumulative_share,
)
from tallyloom.plans.retail.cleaning import OrderCleaningPipeline
from tallyloom.session import run_concurrently, create_small_df
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import JobOutput, checkpoint_df

REVENUE_MODELS = {"full": ["price", "quantity", "discount"], "price_only": ["price"]}
FLAGSHIP_CITIES = ("Velmora", "Ostrelle")


def _load_dated_orders(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Load the orders that have a value in ``label_col``, normalize that column and parse ``order_date``."""
    orders = read_table(spark, data_dir, "retail_orders", [label_col, "order_date"])
    return normalize_labels(orders, [label_col]).withColumn(
        "order_date", parse_date_strict("order_date")
    )


def _build_product_profile(orders: DataFrame) -> DataFrame:
    metric_cols = [
        "n_totals",
        "revenue",
        "mean_total",
        "median_total",
        "stddev_total",
        "revenue_percent",
    ]
    return group_profile(orders, ["product"], "total").toDF("product", *metric_cols)


def _compute_daily_revenue(orders: DataFrame) -> Ordered:
    daily_revenue = group_sum(orders, ["order_date"], "total").selectExpr(
        "order_date", "total AS revenue"
    )
    return rolling_mean(
        Ordered.short(daily_revenue, ["order_date"]), "revenue", "rolling_mean"
    )


def _find_revenue_midpoint(orders: DataFrame) -> tuple[float, date | None]:
    """Return total revenue and the date of the first order at which the running total reaches half of it.

    Daily totals are safe to collect (one row per date) and nearly always determine the result. Individual orders are
    scanned only for earlier days where refunds could mask an intraday threshold crossing. Undated orders sort last.
    """
    daily_totals = (
        orders.dropna(subset="total")
        .groupBy("order_date")
        .agg(F.sum("total"), F.sum(F.greatest("total", F.lit(0))))
    )
    daily_totals = daily_totals.collect()
    revenue = math.fsum(net for _, net, _ in daily_totals)
    cumulative = 0.0
    crossing_date = None
    candidate_days = {}
    for day, net, gross in sorted(row for row in daily_totals if row.order_date):
        if cumulative + net >= revenue / 2:
            crossing_date = day
            break
        if cumulative + gross >= revenue / 2:
            candidate_days[day] = cumulative
        cumulative += net
    if not candidate_days:
        return revenue, crossing_date
    opening_totals = create_small_df(
        orders.sparkSession,
        list(candidate_days.items()),
        "order_date date, opening double",
    )
    candidate_orders = Ordered.long(
        orders.join(F.broadcast(opening_totals), "order_date"),
        ["row_id"],
        ["order_date"],
    )
    past_midpoint = running_total(candidate_orders, "total", "so_far").rows.filter(
        F.expr("opening + so_far") >= revenue / 2
    )
    return revenue, past_midpoint.agg(F.min("order_date")).first()[0] or crossing_date


def orders_sales_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the product, daily and seasonal revenue tables for the cleaned orders and return summary metrics."""
    pipeline = OrderCleaningPipeline(read_table(spark, data_dir, "retail_orders"))
    output = JobOutput(spark, "sales", out_dir)
    orders = pipeline.inliers
    product_revenue, city_revenue, (revenue, midpoint_date), _ = run_concurrently(
        spark,
        lambda: output.table("product_revenue", _build_product_profile(orders)),
        lambda: output.table(
            "city_month_revenue",
            seasonal_range(orders, "order_date", ["city"], "total"),
        ),
        lambda: _find_revenue_midpoint(orders),
        lambda: output.table("daily_revenue", _compute_daily_revenue(orders).table()),
    )
    revenue_cols = F.lit(revenue).alias("revenue"), F.to_date(
        F.lit(midpoint_date and str(midpoint_date))
    ).alias("half_revenue_date")
    top_product = product_revenue.agg(
        leader("product", "revenue").alias("top_product"),
        percent(F.max("revenue"), F.sum("revenue")).alias("top_product_percent"),
    )
    top_city = city_revenue.agg(
        leader("city", "seasonal_range").alias("seasonal_city"),
        F.max("seasonal_range").alias("seasonal_range"),
    )
    return cross_join_summaries(top_product.select(*revenue_cols, "*"), top_city)


def orders_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in the cleaned orders, with their revenue shares."""
    top_products = top_groups(
        OrderCleaningPipeline(read_table(spark, data_dir, "retail_orders")).inliers,
        ["product"],
        "total",
    )
    return top_products.selectExpr(
        "rank AS product_rank",
        "product",
        "total AS revenue",
        "percent AS revenue_percent",
    )


def orders_revenue_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress cleaned order totals on price, quantity and discount, and compare the fit with a price-only model."""
    return compare_models(
        OrderCleaningPipeline(read_table(spark, data_dir, "retail_orders")).inliers,
        REVENUE_MODELS,
        "total",
    )


def orders_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of price, quantity, discount and rating for the cleaned orders."""
    pipeline = OrderCleaningPipeline(read_table(spark, data_dir, "retail_orders"))
    return corr_matrix(pipeline.rated, ["price", "quantity", "discount", "rating"])


def best_sales_month(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = FLAGSHIP_CITIES
) -> DataFrame:
    """Find the month with the highest mean order total in the given cities."""
    orders = _load_dated_orders(spark, data_dir, "city")
    return best_month(
        filter_in(orders, "city", cities), "order_date", "total"
    ).withColumnRenamed("mean", "mean_total")


def dedup_revenue_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue removed per city by deduplicating on ``order_id``."""
    raw_orders = read_table(spark, data_dir, "retail_orders").select(
        "order_id", "row_id", "city", "total"
    )
    orders = normalize_labels(raw_orders, ["city"])
    delta = group_delta(
        orders, dedup_first(orders, ["order_id"], ["row_id"]), ["city"], "total"
    )
    return delta.toDF(
        "city", "revenue_before", "revenue_after", "revenue_removed", "rows_removed"
    )


def catalog_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ordered product to the catalog and report its match type and share of order rows."""
    raw_label_counts = (
        read_table(spark, data_dir, "retail_orders").groupBy("product").count()
    )
    product_counts = raw_label_counts.groupBy(
        normalize_label("product").alias("product")
    ).agg(F.sum("count").alias("n_rows"))
    catalog = read_table(spark, data_dir, "product_catalog").select(
        "product", "unit_cost"
    )
    joined = lookup_join(
        add_percent_of_total(product_counts, "n_rows", "rows_percent"),
        catalog,
        ["product"],
    )
    return joined.select("product", "match_kind", "unit_cost", "n_rows", "rows_percent")


def product_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue statistics and share of total revenue."""
    orders = read_table(spark, data_dir, "retail_orders", ["product"]).select(
        "product", "total"
    )
    return _build_product_profile(normalize_labels(orders, ["product"]))


def top_products_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue, plus one row aggregating the remaining products."""
    raw_label_totals = group_sum(
        read_table(spark, data_dir, "retail_orders"), ["product"], "total"
    )
    report = top_with_other(
        raw_label_totals.withColumn("product", normalize_label("product")),
        "product",
        "total",
    )
    return report.toDF(
        "product_rank", "product", "n_products", "revenue", "revenue_percent"
    )


def city_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each city's revenue by month of the year and flag the city with the largest seasonal range."""
    orders = _load_dated_orders(spark, data_dir, "city")
    city_revenue = checkpoint_df(
        seasonal_range(orders, "order_date", ["city"], "total")
    )
    return city_revenue.withColumn(
        "most_seasonal",
        F.col("city") == city_revenue.agg(leader("city", "seasonal_range")).scalar(),
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with a seven-row rolling mean and running total, and flag when half of it is reached."""
    raw_date_totals = group_sum(
        read_table(spark, data_dir, "retail_orders"), ["order_date"], "total"
    )
    daily_revenue = _compute_daily_revenue(
        raw_date_totals.withColumn("order_date", parse_date_strict("order_date"))
    )
    with_running_total = running_total(daily_revenue, "revenue", "running_revenue")
    return flag_cumulative_share(
        with_running_total, "revenue", "running_revenue", "half_reached"
    ).table()


def price_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, regress the daily mean price on that of the previous day with sales (lag 1)."""
    orders = _load_dated_orders(spark, data_dir, "product")
    daily_prices = daily_means(orders, "order_date", ["price"], ["product"])
    return lag_regression(daily_prices, "price").withColumnRenamed(
        "next_value", "next_price"
    )

"""Data profiling and feature preprocessing for the raw order export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import synthetic
from tallyloom.operators.aggregates import column_stats
from tallyloom.operators.cleaning import impute_global
from tallyloom.operators.columns import project
from tallyloom.operators.outliers import iqr_outliers, zscore_outliers
from tallyloom.operators.quality import missing_report, quality_index
from tallyloom.operators.scaling import fit_scalers, minmax_scale, standardize
from tallyloom.plans.retail.cleaning import ORDER_NUMERIC_COLUMNS
from tallyloom.sources.tables import read_table


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw orders."""
    return missing_report(read_table(spark, data_dir, "retail_orders"))


def approx_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the data quality of the raw orders in a single scan, using an approximate distinct count of order IDs."""
    orders = read_table(spark, data_dir, "retail_orders").drop("row_id")
    return quality_index(orders, "order_id", approximate=True).withColumnRenamed(
        "distinct_ids", "distinct_orders"
    )


def order_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per numeric order column, including the error 32-bit storage would add to the mean."""
    return column_stats(
        read_table(spark, data_dir, "retail_orders"), ORDER_NUMERIC_COLUMNS
    )


def price_outlier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices that are outliers by the z-score or IQR rule, with a flag for each rule."""
    prices = read_table(spark, data_dir, "retail_orders", ["price"])
    flagged = iqr_outliers(
        zscore_outliers(prices, "price", flag="by_zscore"), "price", flag="by_iqr"
    )
    return flagged.filter("by_zscore OR by_iqr").select(
        "row_id", "price", "z_score", "by_zscore", "by_iqr"
    )


def impute_mean_and_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing quantities with the mean and missing prices with the median, and flag the imputed values."""
    orders = read_table(spark, data_dir, "retail_orders").select(
        "row_id", "quantity", "price"
    )
    flagged = orders.withColumns(
        {f"{name}_was_missing": F.isnull(name) for name in ("quantity", "price")}
    )
    return impute_global(
        impute_global(flagged, ["quantity"], "mean"), ["price"], "median"
    )


def scale_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return min-max scaled and standardized versions of price, quantity and discount."""
    features = ["price", "quantity", "discount"]
    orders = project(
        read_table(spark, data_dir, "retail_orders"), keep=["row_id", *features]
    )
    scalers = fit_scalers(orders, features)
    return project(
        standardize(
            minmax_scale(orders, features, scales=scalers), features, scales=scalers
        ),
        drop=features,
    )


def synth_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic dirty order table the same size as the real one, for load tests and cleaning tests."""
    return synthetic.synth_orders(
        read_table(spark, data_dir, "retail_orders"), "row_id"
    )

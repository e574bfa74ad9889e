"""Test every job that can be expressed in SQL against its reference query in DuckDB."""

import pytest

from tallyloom.plans.energy import analysis as energy_analysis
from tallyloom.plans.energy import readings as energy_readings
from tallyloom.plans.energy import series as energy_series
from tallyloom.plans.energy import sql as energy_sql
from tallyloom.plans.exchange import jobs as exchange
from tallyloom.plans.exchange import sql as exchange_sql
from tallyloom.plans.grid import jobs as grid
from tallyloom.plans.grid import sql as grid_sql
from tallyloom.plans.magnetic import jobs as magnetic
from tallyloom.plans.magnetic import sql as magnetic_sql
from tallyloom.plans.register import jobs as register
from tallyloom.plans.register import sql as register_sql
from tallyloom.plans.retail import cleaning as retail_cleaning
from tallyloom.plans.retail import profiling as retail_profiling
from tallyloom.plans.retail import reports as retail_reports
from tallyloom.plans.retail import sql as retail_sql
from tallyloom.plans.reviews import jobs as reviews
from tallyloom.plans.reviews import sql as reviews_sql
from tallyloom.plans.solar import jobs as solar
from tallyloom.plans.solar import sql as solar_sql
from tallyloom.streaming import jobs as streams
from tallyloom.streaming import sql as streams_sql
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    retail_cleaning.orders_clean_table: retail_sql.CLEAN_ORDERS,
    retail_cleaning.orders_cleaning_audit: retail_sql.CLEANING_AUDIT,
    retail_cleaning.orders_cleaning_impact: retail_sql.CLEANING_IMPACT,
    retail_cleaning.orders_quality_index: retail_sql.QUALITY_INDEX,
    retail_cleaning.orders_top_cells: retail_sql.TOP_CELLS,
    retail_reports.orders_sales_report: retail_sql.SALES_HEADLINES,
    retail_reports.orders_top_products: retail_sql.TOP_CLEAN_PRODUCTS,
    retail_reports.orders_correlations: retail_sql.CORRELATIONS,
    retail_reports.best_sales_month: retail_sql.BEST_MONTH,
    retail_reports.dedup_revenue_delta: retail_sql.REVENUE_LOST_TO_DUPLICATES,
    retail_reports.catalog_match_report: retail_sql.CATALOG_MATCHES,
    retail_reports.product_revenue_profile: retail_sql.PRODUCT_PROFILE,
    retail_reports.top_products_with_other: retail_sql.TOP_PRODUCTS,
    retail_reports.city_month_pivot: retail_sql.CITY_MONTHS,
    retail_reports.daily_revenue_trend: retail_sql.DAILY_REVENUE,
    retail_reports.price_lag_regression: retail_sql.PRICE_LAG_LINES,
    retail_profiling.missing_value_report: retail_sql.MISSING_VALUES,
    retail_profiling.order_column_stats: retail_sql.COLUMN_STATS,
    retail_profiling.price_outlier_comparison: retail_sql.PRICE_OUTLIERS,
    retail_profiling.impute_mean_and_median: retail_sql.IMPUTED_NUMBERS,
    retail_profiling.scale_order_features: retail_sql.SCALED_FEATURES,
    energy_analysis.energy_load_analysis: energy_sql.NETWORK_LOAD,
    energy_analysis.energy_cache_build: energy_sql.CACHE_ROWS,
    energy_analysis.csv_scan_totals: energy_sql.POWER_TOTALS,
    energy_readings.energy_demand: energy_sql.DEMAND,
    energy_readings.monthly_category_totals: energy_sql.CATEGORY_TOTALS,
    energy_readings.readings_above_medians: energy_sql.ABOVE_MEDIANS,
    energy_readings.power_iqr_outliers: energy_sql.POWER_OUTLIERS,
    energy_readings.power_sort_positions: energy_sql.SORT_POSITIONS,
    energy_readings.chunk_efficiency: energy_sql.CHUNK_EFFICIENCY,
    energy_readings.balance_load: energy_sql.LOAD_BALANCE,
    energy_readings.event_impact: energy_sql.STORM_IMPACT,
    energy_readings.daily_energy_integral: energy_sql.DAILY_ENERGY,
    energy_readings.district_demand_report: energy_sql.DISTRICT_DEMAND,
    energy_series.weekly_consumption: energy_sql.WEEKLY_CONSUMPTION,
    energy_series.consumer_decomposition: energy_sql.DECOMPOSITION,
    energy_series.fill_reading_gaps: energy_sql.FILLED_READINGS,
    energy_series.decimate_readings: energy_sql.EVERY_THIRD_READING,
    energy_series.power_autocorrelation: energy_sql.AUTOCORRELATION,
    energy_series.power_ar_filter: energy_sql.FILTERED_POWER,
    energy_series.daily_load_features: energy_sql.DAILY_LOAD_FEATURES,
    energy_series.cusum_change_points: energy_sql.CHANGE_POINTS,
    solar.solar_cross_correlation: solar_sql.CROSS_CORRELATION,
    solar.solar_haar_wavelet: solar_sql.HAAR_WAVELET,
    magnetic.magnetic_survey: magnetic_sql.SCORED_SAMPLES,
    magnetic.magnetic_box_stats: magnetic_sql.BOX_STATS,
    magnetic.magnetic_timeline: magnetic_sql.TIMELINE,
    magnetic.magnetic_heatmap: magnetic_sql.HEATMAP,
    register.one_hot_categories: register_sql.CATEGORY_INDICATORS,
    register.label_encode_columns: register_sql.LABEL_CODES,
    register.consumer_auto_features: register_sql.FEATURES,
    register.consumer_density_clusters: register_sql.DENSITY_CLUSTERS,
    grid.grid_node_degrees: grid_sql.NODE_DEGREES,
    grid.grid_components: grid_sql.COMPONENTS,
    grid.island_load_balance: grid_sql.ISLAND_BALANCE,
    reviews.word_frequencies: reviews_sql.WORD_FREQUENCIES,
    reviews.bag_of_words: reviews_sql.BAG_OF_WORDS,
    reviews.review_naive_bayes: reviews_sql.NAIVE_BAYES,
    reviews.review_sentiment: reviews_sql.SENTIMENT,
    reviews.product_sentiment_report: reviews_sql.PRODUCT_SENTIMENT,
    reviews.markov_transitions: reviews_sql.MARKOV_TRANSITIONS,
    exchange.merge_three_sources: exchange_sql.MERGED_SOURCES,
    exchange.export_three_formats: exchange_sql.REGISTER_COPIES,
    streams.stream_energy_demand: streams_sql.DISTINCT_DEMAND,
    streams.stream_daily_totals: streams_sql.DAILY_TOTALS,
    streams.stream_first_orders: streams_sql.FIRST_ORDERS,
    streams.stream_magnetic_spikes: streams_sql.SPIKES,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, EXPECTED_SQL[job])


@parametrize_jobs
def test_job_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, EXPECTED_SQL[job])

"""Jobs that process photos and GeoJSON map sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.columns import per_capita
from tallyloom.operators.images import edge_map, grayscale, image_validation_error
from tallyloom.session import spread
from tallyloom.sources.geojson import extract_features, explode_geo_features
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import JobOutput

TERRITORY_PROPERTIES_SCHEMA = "name string, pop_est bigint, gdp_md_est double"
# Antarctica's tiny research population would make it an extreme outlier on a GDP per capita choropleth.
UNINHABITED_TERRITORIES = ("Antarctica",)


def photo_grayscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the colour photos to grayscale."""
    return grayscale(read_table(spark, data_dir, "photos"), "photo_id")


def photo_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run edge detection on the photos and write a table of the invalid photos that were skipped."""
    photos = read_table(spark, data_dir, "photos")
    skipped = photos.select(
        "photo_id", image_validation_error().alias("fault")
    ).dropna()
    JobOutput(spark, "photos", out_dir).table("skipped_photos", skipped)
    return edge_map(spread(photos, "photo_id"), "photo_id")


def gdp_per_capita(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute GDP per capita by territory for a choropleth map and write a table of the unparseable sheets."""
    sheets = read_table(spark, data_dir, "map_sheets")
    unreadable = sheets.filter(extract_features("geojson").isNull()).select(
        "sheet_id", F.length("geojson").alias("n_chars")
    )
    JobOutput(spark, "maps", out_dir).table("unreadable_sheets", unreadable)
    features = explode_geo_features(
        sheets, ["sheet_id"], "geojson", TERRITORY_PROPERTIES_SCHEMA
    )
    return per_capita(
        features,
        "gdp_md_est",
        "pop_est",
        "name",
        UNINHABITED_TERRITORIES,
        "gdp_per_cap",
    ).selectExpr(
        "sheet_id",
        "feature_no",
        "name AS territory",
        "pop_est",
        "gdp_md_est",
        "gdp_per_cap",
        "geometry_type",
        "geometry_json",
    )

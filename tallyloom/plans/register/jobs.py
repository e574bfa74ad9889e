"""Jobs that process the customer register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.models.density import dbscan
from tallyloom.operators.encoding import (
    auto_features,
    indicators,
    label_encode,
    levels,
    one_hot,
)
from tallyloom.operators.synthetic import synth_entities, synth_loads
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import JobOutput


def one_hot_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the register with ``category`` one-hot encoded and return each consumer's indicators as an array."""
    consumers = read_table(spark, data_dir, "consumers")
    categories = levels(consumers, "category")
    JobOutput(spark, "register", out_dir).table(
        "consumers_one_hot", one_hot(consumers, "category", categories)
    )
    return consumers.select(
        "consumer_id",
        F.lit([f"category_{level}" for level in categories])
        .cast("array<string>")
        .alias("indicator_names"),
        indicators("category", categories).alias("indicators"),
    )


def label_encode_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode size class and district, assigning integer codes in alphabetical order."""
    consumers = read_table(spark, data_dir, "consumers").select(
        "consumer_id", "size_class", "district"
    )
    encoded = label_encode(
        consumers, {"size_class": "size_code", "district": "district_code"}
    )
    return encoded.select(
        "consumer_id", "size_class", "size_code", "district", "district_code"
    )


def consumer_auto_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive model features from the register's numeric, timestamp and text columns."""
    columns = [
        "consumer_id",
        "annual_kwh",
        "x_km",
        "y_km",
        "connected_at",
        "full_name",
        "address",
    ]
    consumers = read_table(spark, data_dir, "consumers").select(*columns)
    return auto_features(
        consumers,
        "consumer_id",
        stems={"connected_at": "connected", "full_name": "name"},
    )


def consumer_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster consumers by location using DBSCAN with a 100 metre radius, labelling isolated consumers as noise."""
    return dbscan(
        read_table(spark, data_dir, "consumers", ["x_km", "y_km"]),
        "consumer_id",
        "x_km",
        "y_km",
    )


def synth_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic record for each consumer, with a fake identity and random loads, that is safe to share."""
    return synth_loads(
        synth_entities(read_table(spark, data_dir, "consumers"), "consumer_id"),
        "consumer_id",
    )

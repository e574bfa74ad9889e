"""Parse GeoJSON feature collections (RFC 7946) into one row per feature. Geometries are kept as JSON strings."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from tallyloom.functions.evaluation import with_pushdown_barrier, let
from tallyloom.functions.missing import quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_features(geojson_col: str) -> Column:
    """Return each feature as a JSON string, or NULL unless the input is valid JSON with a ``features`` array."""
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the input in a two-element
    # array that ends with a sentinel object. The sentinel key is random, so the input cannot spoof it.
    sentinel = f"seal_{uuid.uuid4().hex}"
    wrapped = F.concat(F.lit("["), geojson_col, F.lit(f',{{"{sentinel}":true}}]'))
    parsed = F.from_json(
        wrapped,
        f"array<struct<features: array<string>, {sentinel}: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        parsed,
        lambda pair: F.when(
            (F.size(pair) == 2) & F.get(pair, 1)[sentinel], F.get(pair, 0)["features"]
        ),
    )


def _extract_property(name: str, data_type: DataType) -> Column:
    value = F.col("_feature.properties")[name]
    if not isinstance(data_type, NumericType):
        return F.try_variant_get(value, "$", data_type.simpleString())
    # Serialized JSON strings keep their quotes, so only JSON numbers cast successfully.
    json_text = F.to_json(value)
    if isinstance(data_type, IntegralType):
        number = json_text.try_cast("decimal(38, 18)")
        return F.when(number % 1 == 0, number.try_cast(data_type))
    return json_text.try_cast(data_type)


def explode_geo_features(
    df: DataFrame, keep_cols: Sequence[str], geojson_col: str, properties_ddl: str
) -> DataFrame:
    """Return one row per feature with ``feature_no``, the declared properties, ``geometry_type`` and ``geometry_json``.

    Missing properties are NULL, as are numeric properties whose value is not a number of the declared type. For
    duplicate keys, the last value is used. Malformed documents produce no rows.
    """
    properties_schema = StructType.fromDDL(properties_ddl)
    feature_ddl = f"geometry string, properties struct<{', '.join(f'{quoted(name)}: variant' for name in properties_schema.names)}>"
    features = df.select(
        *keep_cols,
        F.posexplode(extract_features(geojson_col)).alias("feature_no", "_text"),
    )
    return features.withColumn(
        "_feature", with_pushdown_barrier(F.from_json("_text", feature_ddl))
    ).select(
        *keep_cols,
        "feature_no",
        *[
            _extract_property(field.name, field.dataType).alias(field.name)
            for field in properties_schema
        ],
        F.from_json("_feature.geometry", "type string")["type"].alias("geometry_type"),
        F.col("_feature.geometry").alias("geometry_json"),
    )


def read_geo_features(spark: SparkSession, path: str, properties_ddl: str) -> DataFrame:
    """Read the GeoJSON files at ``path`` and apply ``explode_geo_features``, keeping the source path in ``file``."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), "value"
    )
    return explode_geo_features(files, ["file"], "value", properties_ddl)

"""The line format of magnetometer recordings: ``time_s,field_x,field_y,field_z,place``, without quoting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.evaluation import with_pushdown_barrier
from tallyloom.functions.formulas import magnitude
from tallyloom.functions.text import DECIMAL, parse_finite_number
from tallyloom.operators.columns import vector_magnitude
from tallyloom.operators.outliers import zscore_outliers
from tallyloom.operators.scaling import ScalerStats
from tallyloom.sources.headed import field

AXIS_COLUMNS = ["field_x", "field_y", "field_z"]
SAMPLE_COLUMNS = ["file_id", "line_no", "time_s", "place", "magnitude"]

_NUMERIC_COLUMNS = ["time_s", *AXIS_COLUMNS]
_SAMPLE_LINE_PATTERN = rf"\A(?:{DECIMAL},){{4}}[^,]++\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Set each line's ``kind`` (``sample``, ``header`` or ``quarantined``) and add sample fields and ``magnitude``."""
    fields = F.when(
        F.col("raw_line").rlike(_SAMPLE_LINE_PATTERN), F.split("raw_line", ",")
    )
    split_lines = lines.withColumn("_fields", with_pushdown_barrier(fields))
    numeric_cols = {
        name: F.col("_fields")[i].cast("double")
        for i, name in enumerate(_NUMERIC_COLUMNS)
    }
    parsed = split_lines.withColumns(
        {**numeric_cols, "place": F.col("_fields")[4]}
    ).drop("_fields")
    is_finite = F.greatest(*map(F.abs, _NUMERIC_COLUMNS)) < float("inf")
    kind = (
        F.when(is_finite, "sample")
        .when(F.col("line_no") == 1, "header")
        .otherwise("quarantined")
    )
    return vector_magnitude(parsed.withColumn("kind", kind), AXIS_COLUMNS)


def parse_samples_by_header(lines: DataFrame) -> DataFrame:
    """Parse samples from the lines returned by ``read_files_with_headers``, resolving columns by name.

    If a file has a ``magnitude`` column, ``was_supplied`` is true and the value is kept even if empty. Otherwise the
    magnitude is computed from the axes. Missing fields and unparseable numbers become NULL.
    """
    numeric_cols = [
        parse_finite_number(field(name)).alias(name)
        for name in [*_NUMERIC_COLUMNS, "magnitude"]
    ]
    id_cols = [
        field(name).try_cast("bigint").alias(name) for name in ("file_id", "line_no")
    ]
    was_supplied = F.array_contains("names", "magnitude").alias("was_supplied")
    typed = lines.select(
        *id_cols, *numeric_cols, field("place").alias("place"), was_supplied
    )
    magnitude_col = F.when(F.col("was_supplied"), F.col("magnitude")).otherwise(
        magnitude(AXIS_COLUMNS)
    )
    return typed.select(
        *SAMPLE_COLUMNS[:-1], "was_supplied", magnitude_col.alias("magnitude")
    )


def filter_samples(parsed: DataFrame) -> DataFrame:
    """Return only the sample rows from the parsed lines."""
    return parsed.filter("kind = 'sample'").select(*SAMPLE_COLUMNS)


def score_samples(samples: DataFrame, baseline: ScalerStats | None = None) -> DataFrame:
    """Add each magnitude's absolute ``z_score`` and ``is_spike`` flag, relative to ``baseline`` or else all samples."""
    scored = zscore_outliers(samples, "magnitude", flag="is_spike", scale=baseline)
    return scored.withColumn("z_score", F.abs("z_score"))

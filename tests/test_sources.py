import json
import sqlite3
from contextlib import closing
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyloom.plans.media.jobs import gdp_per_capita
from tallyloom.session import setting
from tallyloom.sources import files, filesystem
from tallyloom.sources.databases import read_sql, list_tables, write_sql
from tallyloom.sources.geojson import explode_geo_features, read_geo_features
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import get_checkpoint_dir, stage_to_parquet, staging
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import assert_rows_equal, load, table_to_rows


@pytest.fixture
def tricky(spark):
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 1)
    texts = [*EDGE_CASE_STRINGS, '"', '""', "\r", "\\N", "%0A\r\n%25", "x" * 70_000]
    rows = [
        (
            text,
            2**62 + i,
            0.1 + i / 3,
            timestamp,
            date(1999, 12, 31),
            i % 2 == 0,
            Decimal("1.50"),
        )
        for i, text in enumerate(texts)
    ]
    schema = "text string, id bigint, x double, moment timestamp_ntz, day date, flag boolean, money decimal(9, 2)"
    return spark.createDataFrame([*rows, (None,) * 7], schema)


@pytest.mark.parametrize("file_format", files.FORMATS)
def test_file_round_trip_overwrites_existing_data(tricky, tmp_path, file_format):
    files.round_trip(tricky.limit(3), str(tmp_path), file_format)
    assert_rows_equal(
        files.round_trip(tricky, str(tmp_path), file_format),
        table_to_rows(tricky),
        tolerance=0,
    )


def test_json_round_trip_with_one_array_per_file(spark, tricky, tmp_path):
    files.write_json(tricky.repartition(30), str(tmp_path), as_arrays=True)
    assert (
        sum(len(json.loads(file.read_text())) for file in tmp_path.glob("part-*"))
        == tricky.count()
    )
    assert_rows_equal(
        files.read_json(spark, str(tmp_path), tricky.schema, as_arrays=True),
        table_to_rows(tricky),
        tolerance=0,
    )


def test_json_array_spans_multiple_arrow_batches(spark, tmp_path):
    files.write_json(
        spark.range(25_000, numPartitions=1), str(tmp_path), as_arrays=True
    )
    (file,) = tmp_path.glob("part-*")
    assert json.loads(file.read_text()) == [{"id": i} for i in range(25_000)]


@pytest.mark.parametrize("multiline", [False, True])
def test_read_csv_infers_schema_of_external_files(spark, tmp_path, multiline):
    (tmp_path / "export.csv").write_bytes(
        b'id,x,name\r\n1,2.5,"a,b"\r\n2,,\r\n3,NaN,c\r\n'
    )
    df = files.read_csv(spark, str(tmp_path), multiline=multiline)
    assert_rows_equal(df, [(1, 2.5, "a,b"), (2, None, None), (3, None, "c")])


def test_csv_with_embedded_newlines_is_splittable(spark, tmp_path):
    df = spark.range(3000, numPartitions=1).selectExpr(
        "id", "concat('a\\n', id, ',\\r') AS text"
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "10000"):
        reloaded_df = files.round_trip(df, str(tmp_path), "csv")
        assert (
            len(reloaded_df.inputFiles()) == 1 < 5 < reloaded_df.rdd.getNumPartitions()
        )
        assert_rows_equal(reloaded_df, table_to_rows(df))


def test_malformed_csv_field_raises(spark, tmp_path):
    (tmp_path / "export.csv").write_text("id,x\n1,2.5\n2,oops\n")
    with pytest.raises(Exception, match="oops"):
        files.read_csv(spark, str(tmp_path), "id int, x double").collect()


def test_load_or_create_reuses_existing_data(spark, tmp_path):
    path = str(tmp_path / "input")
    assert (
        files.load_or_create(
            spark, path, lambda: spark.range(3), "id bigint", "csv"
        ).count()
        == 3
    )
    assert (
        files.load_or_create(
            spark, path, lambda: spark.range(9), "id bigint", "csv"
        ).count()
        == 3
    )


def test_sqlite_round_trip_overwrites_existing_table(spark, tricky, tmp_path):
    url = str(tmp_path / "new folder" / "shop.db")
    write_sql(tricky.limit(3), url, 'odd "table"')
    write_sql(tricky, url, 'odd "table"')
    assert_rows_equal(
        read_sql(spark, url, 'odd "table"', tricky.schema),
        table_to_rows(tricky),
        tolerance=0,
    )
    with closing(sqlite3.connect(url)) as conn:
        assert conn.execute("SELECT name FROM sqlite_master").fetchall() == [
            ('odd "table"',)
        ]


def test_sqlite_read_is_partitioned_by_id_range(spark, tmp_path):
    ids = [-(2**63), -1, 0, 10**6, 2**62, 2**63 - 1]
    with closing(sqlite3.connect(tmp_path / "wide.db")) as conn, conn:
        conn.execute("CREATE TABLE items (id INTEGER PRIMARY KEY)")
        conn.executemany("INSERT INTO items VALUES (?)", zip(ids))
    df = read_sql(spark, f"file:{tmp_path}/wide.db", "items", "id bigint")
    assert df.rdd.getNumPartitions() > 1
    assert_rows_equal(df, list(zip(ids)))


def test_sqlite_on_non_local_hadoop_filesystem(spark, tricky, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shop.link./data", tmp_path.as_uri()
    )
    url = "viewfs://shop/data/shop.db"
    for table_name, df in (
        ("items", tricky.limit(3)),
        ("other", spark.range(0)),
        ("items", tricky),
    ):
        write_sql(df, url, table_name)
    assert list_tables(spark, url) == ["items", "other"]
    assert read_sql(spark, url, "items").dtypes == tricky.dtypes
    assert_rows_equal(read_sql(spark, url, "items"), table_to_rows(tricky), tolerance=0)


def test_jdbc_round_trip_with_embedded_database(spark):
    url = "jdbc:derby:memory:shop;create=true"
    items_df = spark.createDataFrame(
        [*enumerate(EDGE_CASE_STRINGS), (None, "no id")], "id bigint, name string"
    )
    write_sql(items_df.limit(2), url, "items")
    write_sql(items_df, url, "items")
    assert_rows_equal(
        read_sql(spark, url, "items", items_df.schema, partition_col="id"),
        table_to_rows(items_df),
    )


def test_filters_on_required_columns_are_pushed_down(spark, sample_dir, capsys):
    read_table(spark, sample_dir, "meter_readings", ["power_kw"]).filter(
        "power_kw > 9"
    ).select("reading_id").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(power_kw,9.0)" in plan
    assert "ReadSchema: struct<reading_id:bigint,power_kw:double>" in plan


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in stage_to_parquet(spark.range(5)).inputFiles()
    )


def test_staged_tables_are_deleted_on_context_exit(spark):
    with staging(spark) as stage:
        staged_files = stage(spark.range(5)).inputFiles()
        assert staged_files and all(
            filesystem.exists(spark, file) for file in staged_files
        )
    assert not any(filesystem.exists(spark, file) for file in staged_files)


def test_geojson_skips_malformed_documents_but_allows_duplicate_keys(spark):
    # Synthetic documents; all but the first are deliberately malformed.
    document = '{"features":[{"properties":{"n":1,"n":2,"x":{"k":1,"k":2}},"geometry":{"type":"A","type":"B"}},7]}'
    texts = [
        document + suffix for suffix in ("", ',"x":1', ",{}", "]", ',"complete":true}')
    ] + [document[:-1], f"[{document}]"]
    features_df = explode_geo_features(
        spark.createDataFrame(enumerate(texts), "id int, text string"),
        ["id"],
        "text",
        "n int",
    )
    assert_rows_equal(
        features_df.drop("geometry_json"), [(0, 0, 2, "B"), (0, 1, None, None)]
    )


def parse_features(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        features = json.loads(text, parse_constant=reject_constant)["features"]
    except (TypeError, ValueError, KeyError):
        return None
    return features if isinstance(features, list) else None


def test_gdp_per_capita_matches_strict_json_parser(spark, data_dir, tmp_path):
    sheets = {
        sheet_id: parse_features(text)
        for sheet_id, text in load(data_dir, "map_sheets").to_numpy()
    }
    expected = {}
    for sheet_id, features in sheets.items():
        for feature_index, feature in enumerate(features or []):
            properties = (feature or {}).get("properties") or {}
            geometry = (feature or {}).get("geometry")
            name, population, gdp = map(
                properties.get, ["name", "pop_est", "gdp_md_est"]
            )
            if (
                type(population) in (int, float)
                and population > 0
                and population % 1 == 0
                and name != "Antarctica"
            ):
                gdp_metrics = (
                    (gdp, gdp / population)
                    if type(gdp) in (int, float)
                    else (None, None)
                )
                expected[sheet_id, feature_index] = (
                    name,
                    population,
                    *gdp_metrics,
                    geometry and geometry["type"],
                    geometry,
                )

    actual = table_to_rows(gdp_per_capita(spark, data_dir, str(tmp_path)))
    assert {
        row[:2]: (*row[2:-1], row[-1] and json.loads(row[-1])) for row in actual
    } == expected
    rejected_rows = spark.read.parquet(str(tmp_path / "unreadable_sheets")).collect()
    assert {row.sheet_id for row in rejected_rows} == {
        sheet_id for sheet_id in sheets if sheets[sheet_id] is None
    }


def test_read_geojson_files(spark, tmp_path):
    feature = {
        "properties": {"name": "Aland", "area": 2},
        "geometry": {"type": "Point"},
    }
    (tmp_path / "map.geojson").write_text(json.dumps({"features": [feature]}, indent=2))
    features_df = read_geo_features(spark, str(tmp_path), "name string, area double")
    assert_rows_equal(
        features_df.drop("file"), [(0, "Aland", 2.0, "Point", '{"type":"Point"}')]
    )

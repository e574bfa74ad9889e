"""Test importing files and databases with unknown schemas. The malformed inputs are synthetic."""

import json
import sqlite3
from contextlib import closing
from datetime import datetime

from pyspark.sql import functions as F

from tallyloom.plans.exchange.imports import import_csv_folder, import_database
from tallyloom.plans.magnetic.jobs import import_recordings
from tallyloom.session import setting
from tallyloom.sources.databases import write_sql
from tallyloom.sources.headed import field, read_files_with_headers
from tests.support import assert_rows_equal


def write_input_files(tmp_path, **file_contents):
    (tmp_path / "in").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "in" / name).write_text(text)
    return str(tmp_path / "in")


def test_csv_import_infers_types_and_reports_malformed_data(spark, tmp_path):
    file_contents = {
        "a": "x,name\n1,Ann\n\n2.5e1,\noops,7\n1,2,3\nx,name\n",
        "b": "X,x\r\n1,NaN\r\n-,4\r\n,4\r\n,1e999\r\n",
        "c": "x,x\n1,2\n",
        "d": "\nx\n1\n",
    }
    input_dir = write_input_files(tmp_path, **file_contents)
    output_dir = tmp_path / "out"
    expected = [
        ("x", "number", 4, 1, 3, 34.0, 8.5),
        ("name", "text", 3, 1, 0, None, None),
        ("X", "text", 2, 2, 0, None, None),
    ]
    for _ in range(2):
        assert_rows_equal(
            import_csv_folder(spark, input_dir, str(output_dir)), expected
        )

    def read_report(name):
        return spark.read.parquet(str(output_dir / name)).withColumn(
            "file", F.substring_index("file", "/", -1)
        )

    assert_rows_equal(
        read_report("quarantined_files"),
        [("c", "repeated column name"), ("d", "empty column name")],
    )
    assert_rows_equal(
        read_report("quarantined_lines"), [("a", "1,2,3", "3 fields for 2 columns")]
    )
    assert_rows_equal(
        read_report("damaged_fields"),
        [("a", "x", "oops"), ("a", "x", "x"), ("b", "x", "1e999")],
    )
    typed_df = spark.read.parquet(str(output_dir / "typed_lines"))
    assert typed_df.dtypes == [("X", "string"), ("name", "string"), ("x,", "double")]
    assert_rows_equal(
        typed_df.selectExpr("count(*)", "count(X)", "count(name)", "sum(`x,`)"),
        [(8, 2, 3, 34.0)],
    )
    assert {
        file.name: file.read_bytes().decode() for file in (tmp_path / "in").iterdir()
    } == file_contents


def test_header_applies_to_all_partitions_of_split_file(spark, tmp_path):
    input_dir = write_input_files(
        tmp_path, big="n\n" + "\n".join(map(str, range(5000)))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        _, lines_df = read_files_with_headers(spark, input_dir)
    assert_rows_equal(lines_df.select(field("n").cast("int")), list(zip(range(5000))))


def test_supplied_magnitude_is_preserved_even_when_empty(spark, tmp_path):
    input_dir = write_input_files(
        tmp_path,
        axes="file_id,line_no,time_s,field_x,field_y,field_z,place\n"
        + "".join(f"1,{n},0.1,3,4,0,Lounge\n" for n in range(16)),
        both="place,magnitude,field_z,field_y,field_x,line_no,file_id\n"
        + '"a, ""b""",22,1,1,1,1,2\nHall,,1,1,1,2,2\ncut,1\n',
    )
    expected = [(1, n, 0.1, "Lounge", False, 5.0, 0.25, False) for n in range(16)]
    expected += [
        (2, 1, None, 'a, "b"', True, 22.0, 4.0, True),
        (2, 2, None, "Hall", True, None, None, False),
    ]
    assert_rows_equal(import_recordings(spark, input_dir, str(tmp_path)), expected)
    assert json.loads((tmp_path / "spike_count.json").read_text()) == [{"n_spikes": 1}]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantined_lines")).select("line"),
        [("cut,1",)],
    )


def test_database_import_copies_all_tables_with_declared_types(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "shop.db")) as conn, conn:
        conn.execute(
            "CREATE TABLE items (id INTEGER PRIMARY KEY AUTOINCREMENT, name VARCHAR(9), seen DATETIME)"
        )
        conn.execute('CREATE TABLE "../empty" (price DECIMAL(9, 2))')
        items = [
            (1, "NULL", "2026-03-08 02:30:00.000001"),
            (4, "", None),
            (7, None, None),
        ]
        conn.executemany("INSERT INTO items VALUES (?, ?, ?)", items)
    expected = [
        ("items", "id", 1, "bigint", 3, 0, 3, 4.0, None, None),
        ("items", "name", 2, "string", 3, 1, 2, None, 4, None),
        (
            "items",
            "seen",
            3,
            "timestamp_ntz",
            3,
            2,
            1,
            None,
            None,
            datetime(2026, 3, 8, 2, 30, 0, 1),
        ),
        ("../empty", "price", 1, "double", 0, 0, 0, None, None, None),
    ]
    assert_rows_equal(
        import_database(spark, str(tmp_path / "shop.db"), str(tmp_path / "out")),
        expected,
    )
    assert {table_dir.name for table_dir in (tmp_path / "out").iterdir()} == {
        "table_items",
        "table_-2e--2e--2f-empty",
    }


def test_database_import_discovers_tables_over_jdbc(spark):
    url = "jdbc:derby:memory:foreign;create=true"
    write_sql(spark.range(3), url, "ITEMS")
    assert_rows_equal(
        import_database(spark, url),
        [("ITEMS", "id", 1, "bigint", 3, 0, 3, 1.0, None, None)],
    )


def test_empty_directory_returns_empty_results(spark, tmp_path):
    input_dir = write_input_files(tmp_path)
    assert (
        import_csv_folder(spark, input_dir).isEmpty()
        and import_recordings(spark, input_dir).isEmpty()
    )

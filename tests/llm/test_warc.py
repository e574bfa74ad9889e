"""WARC read/write tests. All pages are synthetic, and the malformed archives are corrupted on purpose."""

import gzip
import io

import pytest
from pyspark.errors import AnalysisException, PythonException

from tallyloom.llm.jobs import SCHEMAS, archive_round_trip
from tallyloom.llm.sql import ARCHIVED_PAGES
from tallyloom.llm.warc import read_warc, resolve_revisits, write_warc
from tallyloom.llm.warc_records import digest, encode_record, gzip_member, read_records
from tests.llm.corpora import (
    documents,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_matches_sql, assert_rows_equal

DATE = "2026-01-02T03:04:05Z"
FAKE_HEADER_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def resource(payload):
    return encode_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": digest(payload)}, payload
    )


def replace_in_record(record, old, new):
    return gzip_member(gzip.decompress(record).replace(old, new))


class ShortReadStream(io.BytesIO):
    def read(self, size):
        return super().read(min(size, 7))


def test_records_are_framed_by_content_length_across_short_reads():
    payloads = [
        b"",
        FAKE_HEADER_PAYLOAD.encode(),
        generate_text(0, 9000).encode(),
        b"a" * 200_000,
    ]
    members = list(map(resource, payloads))
    actual = [
        (record.offset, record.payload, record.damage)
        for record in read_records(ShortReadStream(b"".join(members)))
    ]
    assert actual == [
        (len(b"".join(members[:i])), payload, None)
        for i, payload in enumerate(payloads)
    ]


@pytest.mark.parametrize(
    ("damaged", "damage", "goes_on"),
    [
        (
            replace_in_record(resource(b"abc"), b"\nabc", b"\nabd"),
            "block does not have its declared digest",
            True,
        ),
        (
            replace_in_record(resource(b"abc"), b"Length: 3", b"Length: 2"),
            "declared length",
            True,
        ),
        (
            replace_in_record(resource(b"abc"), b"Length: 3", b"Length: 99"),
            "declared length",
            True,
        ),
        (
            encode_record({"WARC-Payload-Digest": digest(b"x", "sha256")}, b"y"),
            "payload does not",
            True,
        ),
        (
            replace_in_record(resource(b"abc"), b"Length: 3", b"Length: x"),
            "no length",
            False,
        ),
        (resource(b"abc")[:-8] + bytes(8), "incorrect data check", False),
    ],
)
def test_corrupt_record_reports_error_reason(damaged, damage, goes_on):
    first, second, *rest = read_records(
        io.BytesIO(resource(b"1") + damaged + resource(b"2"))
    )
    assert (first.payload, second.payload) == (b"1", None)
    assert damage in second.damage
    assert [record.payload for record in rest] == [b"2"] * goes_on


def test_truncated_file_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(resource(b"1") + resource(b"2")[:-20])
    with pytest.raises(PythonException, match="ends within a record"):
        read_warc(spark, str(tmp_path)).collect()
    permissive_df = read_warc(spark, str(tmp_path), strict=False).selectExpr(
        "payload", "damage IS NULL"
    )
    assert_rows_equal(permissive_df, [(b"1", True), (None, False)])


def test_edge_case_pages_round_trip_through_standard_gzip_files(spark, tmp_path):
    expected = [
        (1, "http://a.test/", FAKE_HEADER_PAYLOAD, "revisit", 2),
        (None, None, FAKE_HEADER_PAYLOAD, "revisit", 2),
        *[(2, "http://b.test/é", FAKE_HEADER_PAYLOAD, "response", None)] * 2,
        (3, "http://c.test/", None, "response", None),
        (-4, "http://d.test/", "", "response", None),
        (5, "http://e.test/", "x" * 2**24, "response", None),
    ]
    pages_df = add_conflicting_columns(
        documents(spark, [row[:3] for row in expected], SCHEMAS["pages"])
    )
    output_dir = tmp_path / "a b"
    write_warc(pages_df, str(output_dir), DATE, revisit_from_bytes=1)
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"WARC-Type: re")
            for file in output_dir.glob("*.warc.gz")
        )
        == 7
    )
    for stream_from_bytes in (0, 2**26):
        records_df = resolve_revisits(
            read_warc(spark, str(output_dir), stream_from_bytes=stream_from_bytes)
        )
        records_df = records_df.filter("record_type != 'warcinfo'")
        actual = records_df.select(
            "page_id", "url", "payload", "record_type", "refers_to"
        )
        assert_rows_equal(
            actual, [(*row[:2], (row[2] or "").encode(), *row[3:]) for row in expected]
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(pages_df, str(output_dir), DATE)


def test_archive_round_trip_matches_sql(spark, sample_dir, tmp_path):
    pages = [
        (1, "x\r\nPage-ID: 9", None),
        (2, None, ""),
        (3, "", "same"),
        (5, "u", "same"),
        (4, "u", "same"),
    ]
    for data_dir in (sample_dir, write_corpus(tmp_path, pages=pages)):
        assert_matches_sql(
            archive_round_trip(spark, data_dir), data_dir, ARCHIVED_PAGES
        )

"""Test WARC reading and writing with synthetic pages and archives."""

import gzip
import io

import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text
from tests.support import get_executed_plan, collect_sorted_rows
from zellige.llm.warc import archive_pages, read_warc, register_warc
from zellige.llm.warc_records import encode_record, scan_records
from zellige.llm.warc_source import WarcReader
from zellige.operators.columns import create_literal_df

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string"


def build_uncompressed_record(record_type, block, extra_headers=""):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, tmp_path):
    nested_records = (
        build_uncompressed_record("response", b"not a record of this archive").decode()
        * 3
    )
    long_html = generate_text(0, 100_000)
    threshold_html = "é" * 50
    html_by_id = {
        5: threshold_html,
        3: threshold_html,
        9: threshold_html,
        10: "x" * 99,
        11: "x" * 99,
        12: None,
        13: "",
        14: nested_records,
        15: long_html,
    }
    rows = [
        (page_id, None if page_id == 12 else "http://a.example/\r\nb", html, "")
        for page_id, html in html_by_id.items()
    ]
    path = str(tmp_path / "the archives")
    archive_pages(
        create_literal_df(
            spark, [*rows, rows[0], (None, "u", "no id", "")], PAGES_SCHEMA
        ),
        path,
    )

    records = read_warc(spark, path).collect()
    records_by_page = {int(record["headers"]["page-id"]): record for record in records}
    assert len(records) == len(records_by_page) == len(html_by_id)
    for page_id, record in records_by_page.items():
        expected = ("revisit", records_by_page[3]["record_id"], b"")
        if page_id not in (5, 9):
            expected = ("response", None, (html_by_id[page_id] or "").encode())
        assert (
            record["record_type"],
            record["refers_to"],
            record["payload"],
        ) == expected
    assert {record["target_uri"] for record in records} == {
        None,
        "http://a.example/%0D%0Ab",
    }


def test_writer_rolls_over_at_size_limit_and_rejects_overwrite(spark, tmp_path):
    register_warc(spark)
    columns = [
        "'resource' AS record_type",
        "string(id) AS record_id",
        "'2024' AS date",
        "binary('x') AS payload",
    ]
    writer = (
        spark.range(0, 50, 1, 1)
        .selectExpr(*columns)
        .write.format("warc")
        .option("fileBytes", 1000)
    )
    writer.save(str(tmp_path), mode="append")
    assert len(list(tmp_path.glob("*.warc.gz"))) > 4
    assert read_warc(spark, str(tmp_path), ["record_id"]).distinct().count() == 50
    with pytest.raises(Exception, match="never overwritten"):
        writer.save(str(tmp_path), mode="overwrite")


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(create_literal_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).isEmpty()


def test_filter_pushdown_skips_decoding_excluded_payloads(spark, tmp_path):
    def build_record(record_type, uri):
        return encode_record(
            {"WARC-Type": record_type, **({"WARC-Target-URI": uri} if uri else {})},
            b"payload " * 999,
            1,
        )

    # Corrupt the checksum, which is only detected when the payload is decoded.
    corrupted = [
        member[:-8] + bytes(8)
        for member in (build_record("request", "a"), build_record("response", None))
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(
            [*corrupted, build_record("response", "a"), build_record("response", "b")]
        )
    )
    (tmp_path / "unfinished.warc.gz.open").write_bytes(b"half a record")
    condition = F.col("record_type").isin("response", "revisit") & ~F.col(
        "target_uri"
    ).startswith("b")
    filtered_df = read_warc(spark, str(tmp_path), where=condition).select(
        "target_uri", F.length("payload")
    )
    assert "Filter " not in get_executed_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [("a", 7992)]
    with pytest.raises(Exception, match="cannot read the archive .*a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_filter_does_not_leak_into_subsequent_queries(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        build_uncompressed_record("request", b"1")
        + build_uncompressed_record("response", b"2")
    )
    records_df = read_warc(spark, str(tmp_path), ["record_type"])
    assert records_df.filter("record_type = 'request'").count() == 1
    assert records_df.count() == 2


@pytest.mark.parametrize(
    "store",
    [
        b"".join,
        lambda records: gzip.compress(b"".join(records)),
        lambda records: b"".join(map(gzip.compress, records)),
    ],
)
def test_reads_third_party_archives(store):
    archive_bytes = store(
        [
            build_uncompressed_record("warcinfo", b"skipped\r\n\r\n"),
            build_uncompressed_record("resource", b"kept", "A: b\r\n\tc\r\n"),
        ]
    )
    actual = [
        (headers["a"], read_block())
        for headers, read_block in scan_records(io.BytesIO(archive_bytes))
        if "a" in headers
    ]
    assert actual == [("b c", b"kept")]
    with pytest.raises((ValueError, EOFError)):
        list(scan_records(io.BytesIO(archive_bytes[:-7])))


def test_encoded_records_are_standard_gzip():
    expected = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert (
        gzip.decompress(encode_record({"WARC-Type": "resource"}, b"hi", 1) * 2)
        == expected * 2
    )


def test_small_files_share_a_partition(tmp_path):
    for name, size in {"a": 150, "b": 60, "c": 30, "d": 30}.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    partitions = WarcReader(str(tmp_path), None, partition_bytes=100).partitions()
    assert [
        "".join(path[-6] for path in partition.value) for partition in partitions
    ] == ["a", "bc", "d"]

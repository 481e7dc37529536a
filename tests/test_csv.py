"""Test CSV reading and writing with synthetic data, much of it deliberately malformed."""

import csv
import io
import random
from itertools import product

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, settings
from zellige.errors import MissingInputError, SchemaError
from zellige.operators.columns import create_literal_df
from zellige.sources.csv_reader import NULL_TOKENS, read_exports, parse_table_records
from zellige.sources.csv_writer import read_written_csv, write_csv

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
TEXT_FRAGMENTS = [
    "a",
    " ",
    "\t",
    '"',
    '"',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\\",
    "#",
    "é",
    "🏠",
    "NA",
    "\N{LINE SEPARATOR}",
]


def generate_random_text(rng):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 5, 20])))


def generate_random_exports():
    rng = random.Random(11)

    def generate_field():
        text = generate_random_text(rng)
        must_quote = text.startswith('"') or any(char in text for char in ",\n\r")
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else text
        )

    def generate_records():
        return [
            ",".join(generate_field() for _ in range(rng.choice([3, 3, 3, 1, 2, 4, 5])))
            for _ in range(1000)
        ]

    multi_split_record = 'x,"' + "line\n" * 3000 + '",y'
    return {
        "a b+c%20.csv": [
            "A, b ,c",
            *generate_records(),
            multi_split_record,
            *generate_records(),
        ],
        "Z.csv": ['"a",B,c', *generate_records()],
    }


def assert_parsed_like_the_csv_module(records, exports):
    expected_rows, expected_overlong = [], []
    for name in sorted(exports):
        non_blank_records = [text for text in exports[name][1:] if text.strip(" \t")]
        parsed = [
            (text, next(csv.reader(io.StringIO(text, newline=""))))
            for text in non_blank_records
        ]
        expected_overlong += [
            (name, text) for text, fields in parsed if len(fields) > 3
        ]
        for position, fields in enumerate(
            (fields for _, fields in parsed if len(fields) <= 3), start=1
        ):
            values = [
                None if field in ("", *NULL_TOKENS) else field
                for field in [*fields, "", ""][:3]
            ]
            expected_rows.append((len(expected_rows) + 1, name, position, *values))
    assert records.columns == ["a", "b", "c"]
    assert_same_rows(records.numbered_rows(), expected_rows)
    assert_same_rows(records.overlong(), expected_overlong)


def write_files(directory, contents_by_name):
    for name, text in contents_by_name.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return [str(directory)]


def test_file_parsing_matches_csv_module(spark, tmp_path):
    exports = generate_random_exports()
    paths = write_files(
        tmp_path / "inbox [1]",
        {name: "\n".join(records) for name, records in exports.items()},
    )
    assert_parsed_like_the_csv_module(read_exports(spark, paths), exports)


def test_large_file_is_split_across_tasks(spark, tmp_path):
    exports = generate_random_exports()
    paths = write_files(
        tmp_path, {name: "\n".join(records) for name, records in exports.items()}
    )
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "2500"}):
        records = read_exports(spark, paths)
    assert_parsed_like_the_csv_module(records, exports)
    chunk_counts = dict(
        records.records.select("export", "chunk")
        .distinct()
        .groupBy("export")
        .count()
        .collect()
    )
    assert chunk_counts["a b+c%20.csv"] > 20
    assert (
        records.records.filter("chunk % 2 = 1").count() < sum(chunk_counts.values()) / 2
    )


def test_record_can_span_arrow_batches(spark, tmp_path):
    exports = generate_random_exports()
    paths = write_files(
        tmp_path, {name: "\n".join(records) for name, records in exports.items()}
    )
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            MAX_PARTITION_BYTES_KEY: "20000",
        },
    ):
        assert_parsed_like_the_csv_module(read_exports(spark, paths), exports)


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_skips_blank_lines_before_header(spark, tmp_path, split_bytes):
    paths = write_files(
        tmp_path,
        {"a.csv": "\n \t\na,b\n" + "".join(f'{n},"x\n\ny"\n' for n in range(300))},
    )
    with settings(spark, {MAX_PARTITION_BYTES_KEY: split_bytes}):
        df = read_exports(spark, paths).numbered_rows()
    assert collect_sorted_rows(df.select("position", "a", "b")) == [
        (n + 1, str(n), "x\n\ny") for n in range(300)
    ]


def test_handles_many_header_case_variants(spark, tmp_path):
    case_variants = [
        "".join(letters) for letters in product(*zip("transaction", "TRANSACTION"))
    ]
    paths = write_files(
        tmp_path,
        {
            f"{index}.csv": f"{header}\nVente\n"
            for index, header in enumerate(case_variants)
        },
    )
    assert (
        read_exports(spark, paths).rows().filter("transaction = 'Vente'").count()
        == 2048
    )


def test_table_record_parsing_matches_csv_module(spark):
    exports = generate_random_exports()
    rows = [
        (name, index * 1000, text)
        for name, records in exports.items()
        for index, text in enumerate(records)
    ]
    df = create_literal_df(spark, rows, "name string, place bigint, text string")
    assert_parsed_like_the_csv_module(
        parse_table_records(df, "name", "place", "text"), exports
    )


@pytest.mark.parametrize("split_bytes", ["7", "128m"])
def test_handles_crlf_and_byte_order_mark(spark, tmp_path, split_bytes):
    text = '\N{BYTE ORDER MARK}"a",b\r\n1,"x\ny"\r\n\r\n2,z\r\n3,\r\n'
    paths = write_files(tmp_path, {"windows.csv": text, "empty.csv": ""})
    with settings(spark, {MAX_PARTITION_BYTES_KEY: split_bytes}):
        df = read_exports(spark, paths).rows()
    assert collect_sorted_rows(df.select("a", "b")) == [
        ("1", "x\ny"),
        ("2", "z"),
        ("3", None),
    ]


def test_reads_export_from_directory_of_part_files(spark, tmp_path):
    texts = {
        "export=big/1.csv": "a\nthird\n",
        "export=big/0.csv": "a\nfirst\nsecond\n",
        "ahead.csv": "a\nalone\n",
    }
    assert collect_sorted_rows(
        read_exports(spark, write_files(tmp_path, texts)).numbered_rows()
    ) == [
        (1, "ahead.csv", 1, "alone"),
        (2, "big", 1, "first"),
        (3, "big", 2, "second"),
        (4, "big", 3, "third"),
    ]


@pytest.mark.parametrize(
    ("texts", "error", "message"),
    [
        ({}, MissingInputError, "does not exist"),
        ({"empty.csv": ""}, MissingInputError, "no file with a header"),
        ({"a.csv": "Ville, ville \n1,2\n"}, SchemaError, "collide"),
        (
            {"a.csv": "a,b\n1,2\n", "b.csv": "b,a\n1,2\n"},
            SchemaError,
            "different headers",
        ),
        (
            {"a.csv": "a,b\n1,2\n1,2\n1,2\n", "b.csv": "a,b,c\n1,2,3\n"},
            SchemaError,
            "different headers",
        ),
        ({"a.csv": "a,position\n1,2\n"}, SchemaError, "reserved"),
    ],
)
def test_invalid_input_raises_descriptive_error(spark, tmp_path, texts, error, message):
    with pytest.raises(error, match=message):
        read_exports(spark, write_files(tmp_path / "inbox", texts)).numbered_rows()


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (i, generate_random_text(rng), rng.gauss() * 10 ** rng.randint(-30, 30))
        for i in range(3000)
    ]
    rows += [(-1, None, None), (-2, "x" * 100_000, 5e-324)]
    df = create_literal_df(spark, rows, "id bigint, text string, number double")
    write_csv(df.limit(5), str(tmp_path / "out"))
    write_csv(df, str(tmp_path / "out"))
    expected = sorted((i, text or None, number) for i, text, number in rows)
    assert (
        collect_sorted_rows(read_written_csv(spark, str(tmp_path / "out"), df.schema))
        == expected
    )

    csv_module_rows = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_module_rows += [
                (int(row["id"]), row["text"] or None) for row in csv.DictReader(file)
            ]
    assert sorted(csv_module_rows) == [row[:2] for row in expected]

"""Read CSV exports with headers, preserving file order and accounting for every record.

An export is either a single file or a Spark-style partition directory `export=<name>`, whose part
files each have a header and are read in path order. The unit of work is a chunk of complete records
sized for one task: either the records within a file split, or the one that crosses a split boundary.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from zellige.errors import MissingInputError, SchemaError
from zellige.functions.text import strip_whitespace
from zellige.operators.columns import normalize_names
from zellige.operators.joins import lookup_join, materialize_with_stats
from zellige.session import setting_by_default
from zellige.sources import files
from zellige.sources.csv_splitter import (
    OPEN_QUOTED_FIELD_PATTERN,
    merge_fragments,
    assemble_records,
)
from zellige.sources.scratch import materialize

# Strings that represent null in the exports, in addition to the empty field.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_CHUNK_KEYS = ["export", "file", "chunk"]
_RECORDS_PER_CHUNK = 100_000
_QUOTED_TEXT = rf'(?<![^,]){OPEN_QUOTED_FIELD_PATTERN}"'
_CSV_OPTIONS = {"escape": '"', "unescapedQuoteHandling": "STOP_AT_DELIMITER"}


@dataclass(frozen=True)
class CsvRecords:
    """The shared column names and non-blank data records of one or more exports.

    `records` contains the chunk keys, `fits` (true if the record has no more fields than the header),
    `ordinal` (position among the chunk's valid records), the parsed `fields`, and the raw `record`
    (guaranteed only when `fits` is false). `chunks` contains each chunk's valid record count as `size`.
    """

    columns: list[str]
    records: DataFrame
    chunks: DataFrame

    def rows(self, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
        """Return `export` and the fields as untrimmed strings. Short records are padded with nulls."""
        return self._name_fields(self.records.filter("fits"), ["export"], null_tokens)

    def numbered_rows(self, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
        """Like `rows`, but add a 1-based `position` per export and a global `row_id` ordered by export name."""
        size = F.col("size")
        offsets_df = self.chunks.select(
            "file",
            "chunk",
            (
                F.sum(size).over(Window.partitionBy("export").orderBy(_CHUNK_KEYS))
                - size
            ).alias("in_export"),
            (F.sum(size).over(Window.orderBy(_CHUNK_KEYS)) - size).alias("in_all"),
        )
        numbered_df = lookup_join(
            self.records.filter("fits"),
            materialize_with_stats(offsets_df),
            ["file", "chunk"],
        ).selectExpr(
            "in_all + ordinal AS row_id",
            "export",
            "in_export + ordinal AS position",
            "fields",
        )
        return self._name_fields(
            numbered_df, ["row_id", "export", "position"], null_tokens
        )

    def overlong(self) -> DataFrame:
        """Return `export, record` for records that have more fields than the header."""
        return self.records.filter("NOT fits").select("export", "record")

    def _name_fields(
        self,
        records_df: DataFrame,
        metadata_columns: list[str],
        null_tokens: Sequence[str],
    ) -> DataFrame:
        if reserved := sorted(set(metadata_columns) & set(self.columns)):
            raise SchemaError(f"the header uses the reserved names {reserved}")
        null_literals = [F.lit(token) for token in ("", *null_tokens)]
        fields = {
            name: F.col(f"fields.{field}")
            for name, field in zip(self.columns, _field_names(len(self.columns)))
        }
        return records_df.select(
            *metadata_columns,
            *(
                F.when(~value.isin(null_literals), value).alias(name)
                for name, value in fields.items()
            ),
        )


def read_exports(spark: SparkSession, paths: Sequence[str]) -> CsvRecords:
    """Parse the given files and all files under the given directories. Their headers must match.

    Lines end in LF or CRLF, and a file's header is its first non-blank record. All file sizes use the same
    code path: records are materialized once, and only those that cross a split boundary are shuffled.
    """
    if missing_paths := [path for path in paths if not files.exists(spark, path)]:
        raise MissingInputError(f"the CSV input {missing_paths} does not exist")
    text_df = spark.read.text(
        [files.escape_glob(path) for path in paths],
        lineSep="\n",
        recursiveFileLookup=True,
    )
    sample_header = text_df.filter(
        (F.col("_metadata.file_block_start") == 0) & ~_is_blank(F.col("value"))
    ).first()
    if sample_header is None:
        raise MissingInputError(
            f"the CSV input {list(paths)} holds no file with a header"
        )
    width = sample_header["value"].count(",") + 1

    # Pin the splits: they otherwise depend on the executor count, which may change between the two scans.
    with setting_by_default(
        spark,
        "spark.sql.files.minPartitionNum",
        str(spark.sparkContext.defaultParallelism),
    ):
        observation = Observation()
        is_complete = F.col("begins") & F.col("ends")
        assembled_df = _number_records(
            assemble_records(text_df), is_complete, width
        ).observe(observation, F.count_if(~is_complete).alias("fragments"))
        assembled_df = materialize(assembled_df)
    records_df = (
        assembled_df.filter(is_complete)
        .withColumn("chunk", 2 * F.col("split"))
        .drop("begins", "ends")
    )
    if observation.get["fragments"]:
        cross_split_df = materialize(
            _number_records(
                merge_fragments(assembled_df.filter(~is_complete)), F.lit(True), width
            )
        )
        records_df = records_df.unionByName(
            cross_split_df.withColumn("chunk", 2 * F.col("split") + 1)
        )
    return _separate_headers(records_df, width)


def parse_table_records(
    df: DataFrame, export_column: str, position_column: str, record_column: str
) -> CsvRecords:
    """Parse exports from a table with one CSV record per row and the header at position 0."""
    records_df = df.select(
        F.col(export_column).alias("export"),
        F.col(export_column).alias("file"),
        F.floor(F.col(position_column) / _RECORDS_PER_CHUNK).alias("chunk"),
        F.col(position_column).alias("slot"),
        F.col(record_column).alias("record"),
    )
    columns = _get_common_header(records_df.filter("slot = 0").select("record"))
    parsed_df = (
        records_df.filter((F.col("slot") > 0) & ~_is_blank(F.col("record")))
        .withColumn("fits", _fits_header_width(F.col("record"), len(columns)))
        .withColumn(
            "ordinal",
            F.count_if("fits").over(Window.partitionBy(_CHUNK_KEYS).orderBy("slot")),
        )
        .withColumn("fields", _parse_record(len(columns)))
    )
    return CsvRecords(
        columns,
        parsed_df,
        parsed_df.groupBy(_CHUNK_KEYS).agg(F.count_if("fits").alias("size")),
    )


def _field_names(width: int) -> list[str]:
    return [f"field_{index}" for index in range(width)]


def _parse_record(width: int) -> Column:
    return F.from_csv(
        "record",
        ", ".join(f"{name} string" for name in _field_names(width)),
        _CSV_OPTIONS,
    )


def _number_records(
    records_df: DataFrame, is_complete: Column, width: int
) -> DataFrame:
    """Number records in scan order. Each chunk is processed by a single task, so its IDs are consecutive."""
    record = F.col("record")
    without_trailing_cr = F.when(
        is_complete & record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return (
        records_df.filter(~(is_complete & _is_blank(record)))
        .withColumn("record", without_trailing_cr)
        .withColumn("fits", is_complete & _fits_header_width(record, width))
        .withColumn("slot", F.monotonically_increasing_id())
        # The counter increments only when evaluated, so rows where `fits` is false leave no gaps.
        .withColumn("ordinal", F.when(F.col("fits"), F.monotonically_increasing_id()))
    )


def _separate_headers(records_df: DataFrame, width: int) -> CsvRecords:
    is_first_chunk = F.col("chunk") == F.min("chunk").over(Window.partitionBy("file"))
    chunks_df = materialize(
        records_df.groupBy("file", "chunk")
        .agg(
            F.min("slot").alias("slot"),
            F.min("ordinal").alias("first"),
            F.count("ordinal").alias("size"),
        )
        .withColumn("headers", is_first_chunk.cast("int"))
        .select(
            _export_name(F.col("file")).alias("export"),
            "file",
            "chunk",
            F.expr("if(headers = 1, slot, -1) AS header"),
            F.expr("first + headers - 1 AS zero"),
            F.expr("size - headers AS size"),
        )
    )
    joined_df = lookup_join(
        records_df, chunks_df, ["file", "chunk"], spread_by=["slot"]
    )
    return CsvRecords(
        _get_common_header(joined_df.filter("slot = header")),
        joined_df.filter("slot > header").select(
            *_CHUNK_KEYS,
            "fits",
            F.expr("ordinal - zero AS ordinal"),
            _parse_record(width).alias("fields"),
            "record",
        ),
        chunks_df,
    )


def _is_blank(record: Column) -> Column:
    return record.rlike(r"^[ \t\r\n]*+\z")


def _fits_header_width(record: Column, width: int) -> Column:
    unquoted = F.when(
        record.contains('"'), F.regexp_replace(record, _QUOTED_TEXT, "")
    ).otherwise(record)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(",")))
        < width
    )


def _get_common_header(headers_df: DataFrame) -> list[str]:
    """Return the normalized column names shared by all headers. Two distinct headers suffice to detect a mismatch."""
    cleaned_header = F.regexp_replace("record", '^\N{BYTE ORDER MARK}|"', "")
    names = F.transform(
        F.split(cleaned_header, ","), lambda name: F.lower(strip_whitespace(name))
    )
    distinct_headers = sorted(
        names for (names,) in headers_df.select(names).distinct().take(2)
    )
    if not distinct_headers:
        raise MissingInputError("the CSV input holds no file with a header")
    if len(distinct_headers) > 1:
        raise SchemaError(
            f"the files have different headers: {distinct_headers[0]} and {distinct_headers[1]}"
        )
    return normalize_names(distinct_headers[0])


def _export_name(uri: Column) -> Column:
    def percent_decode(text: Column) -> Column:
        return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    path = percent_decode(uri)
    partition_value = F.nullif(
        F.regexp_extract(path, ".*/export=([^/]+)/", 1), F.lit("")
    )
    return F.coalesce(
        percent_decode(partition_value),
        partition_value,
        F.substring_index(path, "/", -1),
    )

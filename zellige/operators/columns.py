"""Operators for column names, schemas and DataFrame structure."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zellige.errors import SchemaError

COLUMN_NAME = "column_name"


def normalize_names(names: Iterable[str]) -> list[str]:
    """Trim and lower-case column names, raising `SchemaError` if any collide."""
    normalized = [name.strip().lower() for name in names]
    duplicates = [name for name, count in Counter(normalized).items() if count > 1]
    if duplicates:
        raise SchemaError(
            f"column names collide once trimmed and lower-cased: {duplicates}"
        )
    return normalized


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case all column names."""
    return df.toDF(*normalize_names(df.columns))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(available: Sequence[str], required: Iterable[str]) -> None:
    """Raise `SchemaError` listing the missing columns if any required column is absent."""
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(f"missing columns {missing}; the input has {list(available)}")


def aggregate_to_rows(
    df: DataFrame, label_col: str, measures: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in one scan and return one row per entry of `measures`.

    Each row has the entry's name in `label_col` and one column per aggregate.
    """
    structs = [
        F.struct(
            F.lit(name).alias(label_col),
            *(expr.alias(field) for field, expr in aggregates.items()),
        )
        for name, aggregates in measures.items()
    ]
    return df.agg(F.array(*structs).alias("records")).select(F.inline("records"))


def create_literal_df(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )

"""Table definitions and directory-based Parquet table storage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zellige.errors import MissingInputError, SchemaError
from zellige.operators.columns import normalize_columns, require_columns
from zellige.sources import files


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, ordered column types and nullable columns.

    The first column is the primary key.
    """

    name: str
    types: dict[str, str]
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.types.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{column}` AS {data_type}) AS `{column}`"
                for column, data_type in self.types.items()
            )
        )


@dataclass(frozen=True)
class WriteResult:
    """The table as read back after a write, and the number of rows written."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores each table as a file or subdirectory named `<name>.parquet`."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def subfolder(self, name: str) -> "TableFolder":
        return TableFolder(self.spark, f"{self.root}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the table exists. A partially written table counts as missing."""
        path = self.path(name)
        return files.exists(self.spark, path) and not files.is_partially_written(
            self.spark, path
        )

    def require(self, name: str) -> str:
        """Return the table's path, or raise `MissingInputError` if the table is missing."""
        if not self.has(name):
            raise MissingInputError(f"table '{name}' is missing from {self.root}")
        return self.path(name)

    def read(self, table: Table | str) -> DataFrame:
        """Read a table using its stored schema if given a name, or its declared schema if given a `Table`.

        Column matching ignores case and surrounding whitespace. A missing column raises an error.
        """
        if isinstance(table, str):
            return self._load(self.require(table), None)
        typed_df = self._load(self.require(table.name), table.schema)
        if files.has_all_columns(typed_df):
            return typed_df
        normalized_df = normalize_columns(self.read(table.name))
        require_columns(normalized_df.columns, table.columns)
        return table.conform(normalized_df)

    def replace(self, name: str, df: DataFrame) -> WriteResult:
        """Overwrite the table's data and schema with `df`."""
        return self._write(name, df, "overwrite")

    def append(self, name: str, df: DataFrame) -> WriteResult:
        """Append `df` to an existing table, matching columns by name."""
        schema = self.read(name).schema
        if sorted(df.columns) != sorted(schema.names):
            raise SchemaError(
                f"table '{name}' has the columns {schema.names}, not {df.columns}"
            )
        return self._write(name, df.to(schema), "append")

    def _write(self, name: str, df: DataFrame, mode: str) -> WriteResult:
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            self.path(name), mode=mode
        )
        return WriteResult(
            self._load(self.path(name), df.schema), observation.get["rows"]
        )

    def _load(self, path: str, schema: StructType | str | None) -> DataFrame:
        return self.spark.read.load(files.escape_glob(path), "parquet", schema)

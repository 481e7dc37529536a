"""Versioned storage for sets of tables that are updated atomically.

A job writes all tables of a new version to a dedicated folder, then publishes it by creating an empty
marker file there. Readers use the latest version that has a marker, so they see either all old tables
or all new ones, even if the job fails partway. Earlier versions remain readable.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from zellige.sources import files
from zellige.sources.tables import Table, TableFolder

_VERSION_PREFIX = "version="
_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class VersionStore:
    """Manages the versions under `folder`. Supports only one writer at a time and never deletes a version."""

    folder: TableFolder

    def published(self) -> Iterator[TableFolder]:
        """Iterate over the published versions, newest first."""
        versions = (self._version(number) for number in reversed(self._numbers()))
        return (
            version
            for version in versions
            if files.exists(version.spark, f"{version.root}/{_PUBLISHED_MARKER}")
        )

    def current(self) -> TableFolder:
        """Return the latest published version, falling back to `folder`, which may hold unversioned tables."""
        return next(self.published(), self.folder)

    @contextmanager
    def draft(self) -> Iterator[TableFolder]:
        """Yield a new version folder to write tables to, and publish it if the block exits without an error."""
        version = self._version(max(self._numbers(), default=0) + 1)
        yield version
        files.create_empty_file(version.spark, f"{version.root}/{_PUBLISHED_MARKER}")

    def register(self, namespace: str, tables: Iterable[Table]) -> None:
        """Register the current version in the catalog as `<namespace>.<table>`, creating the namespace if needed.

        Each table is exposed as a view of the partition that the `current_version` view points to, so
        altering that one view switches all tables atomically.
        """
        spark = self.folder.spark
        version = TableFolder(spark, files.qualify_path(spark, self.current().root))
        root_literal = _quote_sql_string(files.qualify_path(spark, self.folder.root))
        version_literal = _quote_sql_string(version.root)
        version_view = f"`{namespace}`.current_version"
        backing_tables = {
            table: f"`{namespace}`.`all_versions_of_{table.name}`" for table in tables
        }

        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {root_literal}"
        )
        views = spark.sql(f"SHOW VIEWS IN `{namespace}`").collect()
        existing_views = {view["viewName"] for view in views if not view["isTemporary"]}
        unregistered_tables = [
            table for table in backing_tables if table.name not in existing_views
        ]
        for table in unregistered_tables:
            storage_clause = (
                f"USING parquet PARTITIONED BY (version string) LOCATION {root_literal}"
            )
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {backing_tables[table]} ({table.schema}) {storage_clause}"
            )
        for table, name in backing_tables.items():
            location = _quote_sql_string(version.path(table.name))
            spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (version = {version_literal}) LOCATION {location}"
            )
        # CREATE OR REPLACE would drop the view first, leaving it briefly unavailable.
        for command in ("CREATE VIEW IF NOT EXISTS", "ALTER VIEW"):
            spark.sql(
                f"{command} {version_view} AS SELECT {version_literal} AS version"
            )
        for table in unregistered_tables:
            query = f"SELECT * EXCEPT (version) FROM {backing_tables[table]} WHERE version = (SELECT version FROM {version_view})"
            spark.sql(
                f"CREATE VIEW IF NOT EXISTS `{namespace}`.`{table.name}` AS {query}"
            )

    def _numbers(self) -> list[int]:
        return files.list_numeric_suffixes(
            self.folder.spark, self.folder.root, _VERSION_PREFIX
        )

    def _version(self, number: int) -> TableFolder:
        return self.folder.subfolder(f"{_VERSION_PREFIX}{number}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Stage 3: run a full refresh of the star schema from the cleaned listings."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from zellige.errors import ConfigurationError
from zellige.operators.constraints import assert_no_violations, split_incomplete
from zellige.operators.dimensions import (
    attach_keys,
    build_dimension,
    build_dimensions,
    build_key_index,
)
from zellige.operators.impute import drop_incomplete
from zellige.operators.joins import ROW_COUNT, KeyCounts, fits_broadcast
from zellige.plans import checks
from zellige.plans.cleaning import UNDATED_FLAG
from zellige.plans.rules import MAIN_PROPERTY_ATTRIBUTES, STANDARD_RULES, Rules
from zellige.plans.schema import (
    CLEANED_TABLE,
    DIM_PRICE,
    DIM_PROPERTY,
    DIMENSIONS,
    FACT,
    FACT_VERSIONS,
    NAMESPACE,
    QUARANTINE,
    STAR_TABLES,
)
from zellige.plans.star import Star, rename_to_warehouse_columns
from zellige.session import run_concurrently, map_concurrently
from zellige.sources import files
from zellige.sources.scratch import scratch_scope
from zellige.sources.tables import Table, TableFolder
from zellige.sources.versions import VersionStore

logger = logging.getLogger(__name__)

# Columns that the warehouse requires but that may still be null after cleaning.
REQUIRED_FOR_LOAD = ["annonce_id", "date_publication", "ville", "type_bien"]
UNLOADABLE_TABLE = "unloadable_listings"


@dataclass(frozen=True)
class LoadResult:
    """The loaded warehouse, counts of loaded and quarantined listings, and the quality report."""

    star: Star
    loaded: int
    quarantined: int
    checks: list[Row]


def select_loadable_listings(cleaned_df: DataFrame) -> DataFrame:
    """Drop listings with missing required values and rename columns to match the warehouse schema."""
    return rename_to_warehouse_columns(drop_incomplete(cleaned_df, REQUIRED_FOR_LOAD))


def load_sort_key() -> Column:
    """Return a numeric sort key that orders by publication date (undated listings last), then by file order.

    The key is a decimal rather than a struct so that its minimum can be computed by a hash aggregate, avoiding a sort.
    """
    sort_day = F.unix_date(F.col("date_publication").cast("date")) + F.col(
        UNDATED_FLAG
    ).cast("int")
    return sort_day.cast("decimal(10, 0)") * F.expr("1e20BD") + F.col("row_id")


def build_listing_dimension(
    listings: DataFrame, dimension: Table, counted: bool = False
) -> DataFrame:
    """Build a dimension from loadable listings, assigning surrogate keys by first appearance in load order."""
    return build_dimension(listings, dimension, load_sort_key(), counted)


def build_star(listings: DataFrame, rules: Rules = STANDARD_RULES) -> Star:
    """Build the star schema from loadable listings. The input is scanned three times, so pass a materialized table.

    The dimension scans also count listings per member to identify hot keys for downstream joins.
    """

    def build_property_dimension_and_index() -> tuple[DataFrame, DataFrame]:
        property_df = build_listing_dimension(listings, DIM_PROPERTY, counted=True)
        if rules.match_whole_property:
            return property_df, property_df
        return property_df, build_key_index(
            property_df, DIM_PROPERTY, MAIN_PROPERTY_ATTRIBUTES, counted=True
        )

    small_dimensions = [
        dimension for dimension in DIMENSIONS if dimension is not DIM_PROPERTY
    ]
    tables, (property_df, property_index) = run_concurrently(
        listings.sparkSession,
        lambda: build_dimensions(
            listings, small_dimensions, load_sort_key(), counted=True
        ),
        build_property_dimension_and_index,
    )
    indexes = {dimension.key: df for dimension, df in tables.items()} | {
        DIM_PROPERTY.key: property_index
    }
    key_counts = _get_large_index_counts(indexes)
    facts_df = attach_keys(
        listings, {key: df.drop(ROW_COUNT) for key, df in indexes.items()}, key_counts
    )
    tables |= {DIM_PROPERTY: property_df, FACT: facts_df}
    return Star(
        {table: table.conform(df) for table, df in tables.items()}.get, key_counts
    )


def load_warehouse(
    output: TableFolder, rules: Rules = STANDARD_RULES, strict: bool = False
) -> LoadResult:
    """Build the star schema from the cleaned table in `output` and publish it there as a new version.

    Listings with missing required values are quarantined, or fail the load if `strict`. Nothing is
    published until the new tables pass constraint validation. Failed quality checks are only reported.
    """
    spark = output.spark
    folder = output.subfolder(NAMESPACE)
    cleaned_df = output.read(CLEANED_TABLE)
    _, incomplete_df = split_incomplete(cleaned_df, REQUIRED_FOR_LOAD)
    if strict:
        assert_no_violations(
            incomplete_df.select("row_id", "null_columns"),
            "cleaned listings lack required values",
        )

    with scratch_scope(spark):
        star, loaded_count = publish_star(
            folder,
            build_star(select_loadable_listings(cleaned_df), rules),
            validate=True,
        )

    quarantined_count, report, _ = run_concurrently(
        spark,
        lambda: output.subfolder(QUARANTINE)
        .replace(UNLOADABLE_TABLE, incomplete_df)
        .count,
        lambda: checks.log_quality_report(star),
        lambda: VersionStore(folder).register(NAMESPACE, STAR_TABLES),
    )
    logger.info("%d listings loaded, %d quarantined", loaded_count, quarantined_count)
    return LoadResult(star, loaded_count, quarantined_count, report)


def resolve_output_folder(source: TableFolder, output: TableFolder) -> TableFolder:
    """Return the folder in `output` for new warehouse versions. Raise if they would shadow the tables in `source`."""
    target = output.subfolder(NAMESPACE)
    if files.qualify_path(output.spark, target.root) == files.qualify_path(
        output.spark, source.root
    ):
        raise ConfigurationError(
            f"this job cannot replace the warehouse that it reads, {source.root}"
        )
    return target


def publish_star(
    folder: TableFolder,
    star: Star,
    fact_versions_df: DataFrame | None = None,
    validate: bool = False,
) -> tuple[Star, int]:
    """Write the six tables and any fact versions from the feed as a single new version in `folder`.

    If `validate` is set, publish only if the written tables satisfy their constraints. Return the
    stored star schema and its fact count.
    """
    tables = {table: star.read(table) for table in STAR_TABLES}
    if fact_versions_df is not None:
        tables[FACT_VERSIONS] = fact_versions_df
    with VersionStore(folder).draft() as draft:
        write_results = map_concurrently(
            folder.spark, lambda table: draft.replace(table.name, tables[table]), tables
        )
        stored_star = Star(lambda table: write_results[table].rows, star.counts)
        if validate:
            checks.validate(stored_star)
    return stored_star, write_results[FACT].count


def _get_large_index_counts(indexes: dict[str, DataFrame]) -> dict[str, KeyCounts]:
    """Return key counts for the indexes that are too large to broadcast."""
    large_indexes = {
        key: index for key, index in indexes.items() if not fits_broadcast(index)
    }
    if not large_indexes:
        return {}
    # Each listing belongs to exactly one price band, and there are few enough bands to collect.
    total_rows = sum(
        count for (count,) in indexes[DIM_PRICE.key].select(ROW_COUNT).collect()
    )
    return {
        key: KeyCounts.of(index, total_rows) for key, index in large_indexes.items()
    }

"""Queries for the batch load of the change feed and for its individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zellige.operators.dimensions import greatest_id
from zellige.plans import changes, comparables, price_history, updates
from zellige.plans.schema import (
    ATTRIBUTES,
    DERIVED_COLUMNS,
    DIM_PROPERTY,
    DIMENSION_KEYS,
    LISTING_COLUMNS,
    NAMESPACE,
)
from zellige.plans.star import Star
from zellige.plans.warehouse import publish_star
from zellige.queries import inputs
from zellige.sources.scratch import materialize, materialize_and_clean_up
from zellige.sources.tables import TableFolder
from zellige.sources.versions import VersionStore


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a new copy of the warehouse and return each fact row with its merge action."""
    warehouse = TableFolder(spark, data_dir)
    output = inputs.output(spark, output_dir)
    return updates.merge_updates(warehouse, inputs.feed(spark, data_dir), output).flat()


def warehouse_version_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish warehouse versions before and after merging the feed, and return the listings that differ."""
    source = VersionStore(TableFolder(spark, data_dir)).current()
    output = inputs.output(spark, output_dir)
    version_store = VersionStore(output.subfolder(NAMESPACE))
    publish_star(
        version_store.folder, Star.stored(source), updates.read_fact_versions(source)
    )
    updates.merge_updates(version_store.folder, inputs.feed(spark, data_dir), output)
    new_version, old_version, *_ = version_store.published()
    return changes.find_changed_listings(
        Star.stored(old_version), Star.stored(new_version)
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five comparable warehouse listings and a suggested price for each incoming listing."""
    incoming_df = updates.newest_versions(_load_incoming_listings(spark, data_dir))
    star = inputs.star(spark, data_dir)
    return materialize_and_clean_up(
        spark, lambda: comparables.find_comparable_listings(incoming_df, star)
    )


def prepare_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply row-level cleaning to the feed, write accepted and rejected messages separately, and return their union."""
    accepted, rejected = updates.write_prepared_updates(
        inputs.feed(spark, data_dir), inputs.output(spark, output_dir)
    )
    messages_df = accepted.rows.unionByName(
        updates.clean_updates(rejected.rows), allowMissingColumns=True
    )
    return messages_df.select(
        "maj_id", "modifie_le", *LISTING_COLUMNS, *DERIVED_COLUMNS, "reject_reason"
    )


def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each accepted message's surrogate keys in the existing dimensions."""
    listings_df = materialize(
        _load_incoming_listings(spark, data_dir).select("maj_id", *ATTRIBUTES)
    )
    keyed_df = updates.look_up_keys(listings_df, inputs.star(spark, data_dir))
    return keyed_df.select("maj_id", *DIMENSION_KEYS, "first_match_bien_id")


def incremental_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new properties into a copy of the property dimension, preserving existing surrogate keys."""
    existing_df = inputs.star(spark, data_dir).read(DIM_PROPERTY)
    output = inputs.output(spark, output_dir)
    output.replace(DIM_PROPERTY.name, existing_df)
    extended_df = updates.extend_dimension(
        output, DIM_PROPERTY, _load_incoming_listings(spark, data_dir)
    ).rows
    return extended_df.withColumn(
        "is_new", F.col(DIM_PROPERTY.key) > greatest_id(DIM_PROPERTY, existing_df)
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price history (SCD Type 2), which an upsert would overwrite."""
    return price_history.build_price_history(inputs.feed(spark, data_dir))


def price_change_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly count and median relative size of price cuts and increases."""
    return price_history.weekly_price_changes(inputs.feed(spark, data_dir))


def _load_incoming_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted_df, _ = updates.split_updates(inputs.feed(spark, data_dir))
    return updates.updates_to_listings(accepted_df)

"""Incremental loads: merge a change feed of listings into an existing warehouse."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zellige.functions.dates import parse_iso_date
from zellige.functions.logic import first_matching_label
from zellige.operators.columns import create_literal_df
from zellige.operators.dimensions import (
    DimensionExtension,
    attach_keys,
    greatest_id,
    build_key_index,
    plan_dimension_extension,
)
from zellige.operators.duplicates import deduplicate
from zellige.operators.joins import split_by_bloom_filter
from zellige.plans.rules import (
    MAIN_PROPERTY_ATTRIBUTES,
    STANDARD_RULES,
    Rules,
    derive_features,
    fill_transaction_from_price,
    fill_type_from_title,
    has_invalid_price,
    standardize_labels,
    infer_property_type,
)
from zellige.plans.schema import (
    ATTRIBUTES,
    DIM_DATE,
    DIM_PROPERTY,
    DIMENSIONS,
    FACT,
    FACT_VERSIONS,
    MEASURES,
    QUARANTINE,
    STAR_TABLES,
)
from zellige.plans.star import Star, rename_to_warehouse_columns
from zellige.plans.warehouse import publish_star, resolve_output_folder
from zellige.session import run_concurrently, map_concurrently
from zellige.sources.scratch import materialize, scratch_scope
from zellige.sources.tables import Table, TableFolder, WriteResult
from zellige.sources.versions import VersionStore

logger = logging.getLogger(__name__)

ACCEPTED_TABLE = "accepted_updates"
REJECTED_TABLE = "rejected_updates"
CHANGED_FACTS_TABLE = "changed_facts"


@dataclass(frozen=True)
class MergeResult:
    """The updated warehouse, and `annonce_id, action` for each fact that was 'inserted' or 'replaced'."""

    star: Star
    actions: DataFrame

    def flat(self) -> DataFrame:
        """Return all facts with their dimension attributes and merge `action` ('kept' for unchanged facts)."""
        candidates_df, unchanged_df = split_by_bloom_filter(
            self.star.read(FACT), self.actions, [FACT.key]
        )
        facts_df = candidates_df.join(self.actions, FACT.key, "left").unionByName(
            unchanged_df, allowMissingColumns=True
        )
        action = F.coalesce("action", F.lit("kept")).alias("action")
        return self.star.with_attributes(facts_df, ATTRIBUTES).select(
            FACT.key, action, *ATTRIBUTES, *MEASURES
        )


def split_updates(feed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into messages that are loadable after cleaning and rejected messages with a `reject_reason`."""
    reject_reason = first_matching_label(
        {
            "missing_id": F.isnull("annonce_id"),
            "bad_date": F.isnull(parse_iso_date(F.col("date_publication"))),
            "missing_city": F.isnull("ville"),
            "missing_type": F.isnull(infer_property_type()),
            "bad_price": has_invalid_price(),
        }
    )
    rejected_df = feed_df.withColumn("reject_reason", reject_reason).filter(
        "reject_reason IS NOT NULL"
    )
    return feed_df.filter(reject_reason.isNull()), rejected_df


def clean_updates(messages_df: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Apply the row-level cleaning steps and set invalid dates to null."""
    publication_date = F.col("date_publication")
    return (
        messages_df.transform(fill_type_from_title)
        .transform(fill_transaction_from_price, rules)
        .transform(standardize_labels)
        .transform(derive_features, rules)
        .withColumn(
            "date_publication", F.when(F.col("annee").isNotNull(), publication_date)
        )
    )


def write_prepared_updates(
    feed_df: DataFrame, output: TableFolder, rules: Rules = STANDARD_RULES
) -> list[WriteResult]:
    """Clean and write accepted messages, quarantine rejected ones uncleaned, and return both write results."""
    accepted_df, rejected_df = split_updates(feed_df)
    return run_concurrently(
        output.spark,
        lambda: output.replace(ACCEPTED_TABLE, clean_updates(accepted_df, rules)),
        lambda: output.subfolder(QUARANTINE).replace(REJECTED_TABLE, rejected_df),
    )


def updates_to_listings(
    accepted_df: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Clean accepted messages and rename their columns to match the warehouse schema."""
    return rename_to_warehouse_columns(clean_updates(accepted_df, rules)).drop("titre")


def prune_update_columns(accepted_df: DataFrame) -> DataFrame:
    """Infer missing property types, then null the title and drop the arrival time, which facts do not need."""
    return (
        fill_type_from_title(accepted_df)
        .withColumn("titre", F.lit(None).cast("string"))
        .drop("recu_le")
    )


def newest_versions(updates: DataFrame) -> DataFrame:
    """Return each listing's latest version by modification time, not arrival; break ties by highest message id."""
    return deduplicate(
        updates, ["annonce_id"], [F.desc("modifie_le"), F.desc("maj_id")]
    )


def look_up_keys(listings_df: DataFrame, star: Star) -> DataFrame:
    """Add the five dimension keys (null for new members) and `first_match_bien_id` to incoming listings."""
    join_columns = {DIM_DATE: ["date_publication"]}
    indexes = {
        dimension.key: build_key_index(
            star.read(dimension), dimension, join_columns.get(dimension)
        )
        for dimension in DIMENSIONS
    }
    first_match_index = build_key_index(
        star.read(DIM_PROPERTY), DIM_PROPERTY, MAIN_PROPERTY_ATTRIBUTES
    )
    indexes["first_match_bien_id"] = first_match_index.withColumnRenamed(
        DIM_PROPERTY.key, "first_match_bien_id"
    )
    return attach_keys(listings_df, indexes)


def build_fact_updates(
    changes_df: DataFrame, indexes: Mapping[Table, DataFrame]
) -> DataFrame:
    """Build fact rows with version columns for changed listings, looking up dimension keys in `indexes`."""
    keyed_df = attach_keys(
        changes_df, {dimension.key: index for dimension, index in indexes.items()}
    )
    return keyed_df.select(*FACT.columns, *FACT_VERSIONS.attributes)


def upsert(existing_df: DataFrame, changes_df: DataFrame, table: Table) -> DataFrame:
    """Return `existing_df` merged with `changes_df` by primary key, replacing matched rows and inserting new ones."""
    changed_keys_df = changes_df.select(table.key)
    candidates_df, unmatched_df = split_by_bloom_filter(
        existing_df, changed_keys_df, [table.key]
    )
    unchanged_df = candidates_df.join(
        changed_keys_df, table.key, "left_anti"
    ).unionByName(unmatched_df)
    return unchanged_df.unionByName(changes_df.select(table.columns))


def extend_dimension(
    folder: TableFolder, dimension: Table, listings_df: DataFrame
) -> WriteResult:
    """Append new dimension members from incoming listings, assigning surrogate keys above the current maximum.

    Existing keys never change, and the operation is idempotent.
    """
    existing_df = folder.read(dimension)
    with scratch_scope(folder.spark):
        extension = plan_dimension_extension(
            listings_df,
            dimension,
            "maj_id",
            existing_df,
            partial(greatest_id, dimension, existing_df),
        )
        return folder.append(dimension.name, extension.added)


def classify_upsert_actions(
    new_facts_df: DataFrame, existing_facts_df: DataFrame
) -> DataFrame:
    """Return `annonce_id, action` for each row of `new_facts_df`, which should be materialized.

    A Bloom filter avoids shuffling existing keys that cannot match.
    """
    changed_keys_df = new_facts_df.select(FACT.key)
    candidates_df, _ = split_by_bloom_filter(
        existing_facts_df, changed_keys_df, [FACT.key]
    )
    replaced_df = candidates_df.join(changed_keys_df, FACT.key, "left_semi").select(
        FACT.key, F.lit("replaced").alias("action")
    )
    return changed_keys_df.join(replaced_df, FACT.key, "left").fillna(
        {"action": "inserted"}
    )


def merge_updates(
    warehouse: TableFolder,
    feed_df: DataFrame,
    output: TableFolder,
    rules: Rules = STANDARD_RULES,
) -> MergeResult:
    """Merge the feed with the current version of `warehouse` and publish the result as a new version in `output`.

    The input tables are never modified and fully determine the result, so an interrupted merge is safe
    to retry. New surrogate keys also skip orphaned foreign keys in existing facts, which would
    otherwise end up referencing an unrelated new dimension member.
    """
    source = VersionStore(warehouse).current()
    spark = output.spark
    target = resolve_output_folder(source, output)
    source_tables = map_concurrently(spark, source.read, STAR_TABLES)
    versions_df = read_fact_versions(source)
    accepted_df, rejected_df = split_updates(feed_df)

    with scratch_scope(spark):
        changes_df, quarantine_result = run_concurrently(
            spark,
            lambda: materialize(
                updates_to_listings(
                    drop_stale_updates(
                        newest_versions(prune_update_columns(accepted_df)), versions_df
                    ),
                    rules,
                )
            ),
            lambda: output.subfolder(QUARANTINE).replace(REJECTED_TABLE, rejected_df),
        )

        def plan_extension(dimension: Table) -> DimensionExtension:
            get_max_id = partial(
                greatest_id, dimension, source_tables[dimension], source_tables[FACT]
            )
            return plan_dimension_extension(
                changes_df, dimension, "maj_id", source_tables[dimension], get_max_id
            )

        extensions = map_concurrently(spark, plan_extension, DIMENSIONS).items()
        new_facts_df = materialize(
            build_fact_updates(
                changes_df,
                {dimension: extension.index for dimension, extension in extensions},
            )
        )
        merged_tables = {
            dimension: source_tables[dimension].union(extension.added)
            for dimension, extension in extensions
        }
        merged_tables[FACT] = upsert(source_tables[FACT], new_facts_df, FACT)
        (star, _), actions_result = run_concurrently(
            spark,
            lambda: publish_star(
                target,
                Star(merged_tables.get),
                upsert(versions_df, new_facts_df, FACT_VERSIONS),
            ),
            lambda: output.replace(
                CHANGED_FACTS_TABLE,
                classify_upsert_actions(new_facts_df, source_tables[FACT]),
            ),
        )
    logger.info(
        "%d facts inserted or replaced, %d messages quarantined",
        actions_result.count,
        quarantine_result.count,
    )
    return MergeResult(star, actions_result.rows)


def read_fact_versions(warehouse: TableFolder) -> DataFrame:
    """Read the fact versions of a warehouse snapshot. The result is empty after a full load."""
    if warehouse.has(FACT_VERSIONS.name):
        return warehouse.read(FACT_VERSIONS)
    return create_literal_df(warehouse.spark, [], FACT_VERSIONS.schema)


def drop_stale_updates(updates: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Drop updates for listings that are already stored at the same or a newer version."""
    is_stale = F.expr(
        """new.annonce_id = old.annonce_id
           AND struct(new.modifie_le, new.maj_id) <= struct(old.modifie_le, old.maj_id)"""
    )
    return updates.alias("new").join(versions_df.alias("old"), is_stale, "left_anti")

"""Repair an inconsistent warehouse so that it satisfies its integrity constraints again."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zellige.functions.logic import concat_matching_labels
from zellige.operators.dimensions import attach_attributes, build_key_index
from zellige.operators.impute import drop_incomplete
from zellige.operators.joins import lookup_join
from zellige.plans.schema import DIMENSION_KEYS, DIMENSIONS, FACT, QUARANTINE
from zellige.plans.star import Star
from zellige.plans.updates import read_fact_versions
from zellige.plans.warehouse import publish_star, resolve_output_folder
from zellige.session import map_concurrently
from zellige.sources.scratch import materialize, scratch_scope
from zellige.sources.tables import Table, TableFolder
from zellige.sources.versions import VersionStore

logger = logging.getLogger(__name__)

BROKEN_FACTS_TABLE = "broken_facts"


def repair_warehouse(warehouse: TableFolder, output: TableFolder) -> Star:
    """Publish a repaired copy of `warehouse` as a new version in `output`. No value is imputed or recomputed.

    Duplicate dimension members are merged under their lowest id, and incomplete or unreferenced ones are dropped.
    Facts that then lack a price or a dimension member are quarantined unchanged, with their `broken_columns`.
    """
    source = VersionStore(warehouse).current()
    spark = output.spark
    source_star = Star.stored(source)
    target = resolve_output_folder(source, output)
    canonical_keys = {key: F.col(f"merged_{key}") for key in DIMENSION_KEYS}
    is_missing = {
        column: canonical_keys.get(column, F.col(column)).isNull()
        for column in FACT.required
    }

    with scratch_scope(spark):
        id_maps = map_concurrently(
            spark,
            lambda dimension: _build_canonical_id_map(source_star, dimension),
            DIMENSIONS,
        )
        facts = attach_attributes(
            source_star.read(FACT),
            {dimension.key: ids for dimension, ids in id_maps.items()},
        )
        checked_facts = materialize(
            facts.withColumn("broken_columns", concat_matching_labels(is_missing))
        )
        valid_facts = FACT.conform(
            checked_facts.filter("broken_columns = ''").withColumns(canonical_keys)
        )

        def get_referenced_members(dimension: Table) -> DataFrame:
            referenced_keys = valid_facts.select(dimension.key).distinct()
            return source_star.members(dimension).join(
                referenced_keys, dimension.key, "left_semi"
            )

        repaired = Star(
            {
                **map_concurrently(spark, get_referenced_members, DIMENSIONS),
                FACT: valid_facts,
            }.get
        )
        invalid_facts = checked_facts.filter("broken_columns <> ''").select(
            *FACT.columns, "broken_columns"
        )
        quarantined = output.subfolder(QUARANTINE).replace(
            BROKEN_FACTS_TABLE, invalid_facts
        )
        star, fact_count = publish_star(
            target, repaired, read_fact_versions(source), validate=True
        )
    logger.info("%d facts kept, %d quarantined", fact_count, quarantined.count)
    return star


def _build_canonical_id_map(star: Star, dimension: Table) -> DataFrame:
    """Map each complete dimension member's id to the lowest id among members with identical attributes."""
    canonical_key = f"merged_{dimension.key}"
    members = drop_incomplete(star.members(dimension), dimension.required)
    key_index = build_key_index(members, dimension).withColumnRenamed(
        dimension.key, canonical_key
    )
    return materialize(
        lookup_join(members, key_index, dimension.attributes, nulls_match=True).select(
            dimension.key, canonical_key
        )
    )

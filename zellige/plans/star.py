"""Storage-independent access to the star schema for quality checks and dashboards."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame

from zellige.operators.dimensions import attach_attributes
from zellige.operators.joins import KeyCounts
from zellige.plans.schema import (
    ATTRIBUTES,
    DIM_DATE,
    DIMENSION_KEYS,
    DIMENSIONS,
    FACT,
    MEASURES,
)
from zellige.sources.tables import Table, TableFolder
from zellige.sources.versions import VersionStore


@dataclass(frozen=True)
class Star:
    """The fact table and its five dimensions, loaded on demand through `read`.

    For a newly built star schema, `counts` holds the fact counts per key for each large dimension.
    """

    read: Callable[[Table], DataFrame]
    counts: Mapping[str, KeyCounts] = field(default_factory=dict, compare=False)

    @classmethod
    def stored(cls, warehouse: TableFolder) -> "Star":
        """Return a snapshot of the current version of `warehouse`, unaffected by later loads."""
        return cls(cache(VersionStore(warehouse).current().read))

    def members(self, dimension: Table) -> DataFrame:
        """Return one row per dimension key. Stored date rows are deduplicated to avoid join fan-out."""
        dimension_df = self.read(dimension)
        return dimension_df.distinct() if dimension is DIM_DATE else dimension_df

    def listings(self, *attributes: str) -> DataFrame:
        """Return one row per fact with the given attributes, which are null for null or unmatched foreign keys.

        Only dimensions that contain a requested attribute are read.
        """
        dimensions = self._dimensions_with(attributes)
        return attach_attributes(self.read(FACT), dimensions, counts=self.counts)

    def with_attributes(
        self, facts_df: DataFrame, attributes: Sequence[str]
    ) -> DataFrame:
        """Join attributes as `listings` does. `facts_df` holds this schema's facts with additional columns."""
        return attach_attributes(
            facts_df, self._dimensions_with(attributes), keys_from=self.read(FACT)
        )

    def totals(self, attributes: Sequence[str], *aggregates: Column) -> DataFrame:
        """Aggregate facts by the keys of the dimensions containing `attributes`, then join those attributes.

        Aggregating before the join avoids skew from hot dimension keys.
        """
        dimensions = self._dimensions_with(attributes)
        totals_df = self.read(FACT).groupBy(*dimensions).agg(*aggregates)
        for key, dimension_df in dimensions.items():
            totals_df = totals_df.join(dimension_df, key, "left")
        return totals_df

    def flat(self, with_keys: bool = False) -> DataFrame:
        """Return the facts denormalized with all dimension attributes."""
        keys = DIMENSION_KEYS if with_keys else []
        return self.listings(*ATTRIBUTES).select(
            FACT.key, *keys, *ATTRIBUTES, *MEASURES
        )

    def _dimensions_with(self, attributes: Sequence[str]) -> dict[str, DataFrame]:
        dimensions = {}
        for dimension in DIMENSIONS:
            if selected_attributes := [
                attribute
                for attribute in dimension.attributes
                if attribute in attributes
            ]:
                dimensions[dimension.key] = self.members(dimension).select(
                    dimension.key, *selected_attributes
                )
        return dimensions


def rename_to_warehouse_columns(cleaned_df: DataFrame) -> DataFrame:
    """Rename the transaction and unit price columns to match the warehouse schema."""
    return cleaned_df.withColumnsRenamed(
        {"transaction": "type_transaction", "prix_par_m2": "prix_m2"}
    )

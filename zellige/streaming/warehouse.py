"""Incremental updates to a copy of the star schema from the change feed.

Rewriting the fact table would make the cost of every batch proportional to the warehouse size. Instead,
a batch appends one partition to each table: new dimension members, the last assigned IDs, and finally the
changed facts. Writing the facts commits the batch. Readers select each listing's latest version, so
message arrival order does not matter. `snapshot` publishes the merged state as a regular warehouse.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zellige.operators.columns import create_literal_df
from zellige.operators.dimensions import (
    DimensionExtension,
    greatest_id,
    plan_dimension_extension,
)
from zellige.plans.rules import STANDARD_RULES, Rules
from zellige.plans.schema import (
    DIMENSION_KEYS,
    DIMENSIONS,
    FACT,
    FACT_VERSIONS,
    FEED,
    NAMESPACE,
    QUARANTINE,
)
from zellige.plans.star import Star
from zellige.plans.updates import (
    REJECTED_TABLE,
    updates_to_listings,
    build_fact_updates,
    drop_stale_updates,
    newest_versions,
    prune_update_columns,
    split_updates,
    read_fact_versions,
    upsert,
)
from zellige.plans.warehouse import publish_star
from zellige.session import run_concurrently, map_concurrently
from zellige.sources.scratch import materialize
from zellige.sources.tables import Table, TableFolder
from zellige.sources.versions import VersionStore
from zellige.streaming.batches import BatchPartitionedTable, start_foreach_batch

# The highest surrogate key for each dimension, across both the dimension table and the fact table.
LAST_IDS = Table("last_ids", dict.fromkeys(DIMENSION_KEYS, "bigint"))


class StreamingWarehouse:
    """A base copy of a warehouse plus the changes from each micro-batch of the feed.

    Every `fold_every` batches, the accumulated changes are compacted into one partition. Do not change
    `fold_every` for an existing output folder.
    """

    def __init__(
        self, output: TableFolder, rules: Rules = STANDARD_RULES, fold_every: int = 50
    ):
        def build_change_table(table: Table) -> BatchPartitionedTable:
            return BatchPartitionedTable(
                output.subfolder("changes"), table.name, table.schema, fold_every
            )

        self._output = output
        self._rules = rules
        self._copies = VersionStore(output.subfolder("base"))
        self._members = {
            dimension: build_change_table(dimension) for dimension in DIMENSIONS
        }
        self._last_ids = build_change_table(LAST_IDS)
        self._facts = build_change_table(
            Table(FACT.name, FACT.types | FACT_VERSIONS.types)
        )
        rejected_schema = f"{FEED.schema}, reject_reason string"
        self.rejected = BatchPartitionedTable(
            output.subfolder(QUARANTINE), REJECTED_TABLE, rejected_schema
        )

    def copy_from(self, warehouse: TableFolder) -> None:
        """Copy `warehouse` as the base that changes are applied to. No-op if a copy is already published."""
        if not any(self._copies.published()):
            source = VersionStore(warehouse).current()
            publish_star(
                self._copies.folder, Star.stored(source), read_fact_versions(source)
            )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        self._copies.current().require(FACT.name)
        return start_foreach_batch(
            feed, self.merge_batch, self._output, NAMESPACE, interval=interval
        )

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the next batch idempotently: an interrupted batch is reprocessed and a committed one is skipped."""
        if self._facts.has(batch_id):
            return
        spark = batch_df.sparkSession
        previous_star = self._star_after(batch_id - 1)
        accepted_df, rejected_df = split_updates(batch_df)
        changes_df, last_ids, _ = run_concurrently(
            spark,
            lambda: materialize(
                updates_to_listings(
                    newest_versions(prune_update_columns(accepted_df)), self._rules
                )
            ),
            lambda: self._last_ids_before(batch_id),
            lambda: self.rejected.write(batch_id, rejected_df),
        )

        def extend_dimension(dimension: Table) -> DimensionExtension:
            members_df = previous_star.read(dimension)
            extension = plan_dimension_extension(
                changes_df, dimension, "maj_id", members_df, lambda: last_ids[dimension]
            )
            self._members[dimension].add(batch_id, extension.added)
            return extension

        extensions = map_concurrently(spark, extend_dimension, DIMENSIONS).items()
        new_last_ids = [
            last_ids[dimension] + extension.count for dimension, extension in extensions
        ]
        self._last_ids.write(
            batch_id, create_literal_df(spark, [new_last_ids], LAST_IDS.schema)
        )
        facts_df = build_fact_updates(
            changes_df,
            {dimension: extension.index for dimension, extension in extensions},
        )
        self._facts.add(batch_id, facts_df, fold=newest_versions)

    def star(self) -> Star:
        """Return the star schema as of the last committed batch."""
        return self._star_after(self._facts.last_batch())

    def snapshot(self, output: TableFolder) -> int:
        """Publish the current state as a new warehouse version in `output` and return its fact row count."""
        star = self.star()
        return publish_star(
            output.subfolder(NAMESPACE), star, star.read(FACT_VERSIONS)
        )[1]

    @cached_property
    def _base(self) -> Star:
        return Star.stored(self._copies.folder)

    def _star_after(self, batch_id: int) -> Star:
        def read_table(table: Table) -> DataFrame:
            if table in DIMENSIONS:
                return self._base.read(table).unionByName(
                    self._members[table].as_of(batch_id)
                )
            updates_df = drop_stale_updates(
                newest_versions(self._facts.as_of(batch_id)),
                self._base.read(FACT_VERSIONS),
            )
            return upsert(self._base.read(table), updates_df, table)

        return Star(read_table)

    def _last_ids_before(self, batch_id: int) -> dict[Table, int]:
        """Return each dimension's highest surrogate key before `batch_id`.

        Includes orphaned foreign keys in the base facts, which would wrongly join to a new member with that ID.
        """
        if batch_id > 0:
            return dict(zip(DIMENSIONS, self._last_ids.read([batch_id - 1]).first()))
        spark = self._output.spark
        read_base = self._base.read
        return map_concurrently(
            spark,
            lambda table: greatest_id(table, read_base(table), read_base(FACT)),
            DIMENSIONS,
        )

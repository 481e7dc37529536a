"""Imputation and outlier flagging for incoming listings, using statistics computed once from a full export."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zellige.operators.impute import (
    fill_from_groups,
    compute_group_medians,
    compute_group_modes,
)
from zellige.operators.outliers import (
    fences_from_table,
    fences_to_table,
    compute_fences,
    within_all_fences,
)
from zellige.plans.rules import OUTLIER_COLUMNS
from zellige.plans.schema import FEED
from zellige.session import map_concurrently
from zellige.sources.scratch import scratch_scope
from zellige.sources.tables import TableFolder
from zellige.streaming.batches import BatchPartitionedTable, start_foreach_batch


class ScreeningStream:
    """Appends each message to `screened`, imputing missing neighbourhoods and bedrooms and adding a `keep` flag."""

    def __init__(self, output: TableFolder):
        self._output = output
        self._statistics = output.subfolder("statistics")
        self.screened = BatchPartitionedTable(
            output, "screened_updates", f"{FEED.schema}, keep boolean"
        )

    def take_statistics(self, export_df: DataFrame) -> None:
        """Compute and store statistics from `export_df`, keeping existing ones for consistency across restarts."""
        spark = export_df.sparkSession
        stat_builders = {
            "neighbourhoods": lambda: compute_group_modes(
                export_df, "ville", "quartier"
            ),
            "bedrooms": lambda: compute_group_medians(
                export_df, "type_bien", ["nb_chambres"]
            ),
            "fences": lambda: fences_to_table(
                spark, compute_fences(export_df, OUTLIER_COLUMNS)
            ),
        }
        missing_stats = [
            name for name in stat_builders if not self._statistics.has(name)
        ]
        with scratch_scope(spark):
            map_concurrently(
                spark,
                lambda name: self._statistics.replace(name, stat_builders[name]()),
                missing_stats,
            )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        neighbourhood_modes_df = self._statistics.read("neighbourhoods")
        bedroom_medians_df = self._statistics.read("bedrooms")
        is_inlier = within_all_fences(
            fences_from_table(self._statistics.read("fences"))
        )

        def screen_batch(batch_df: DataFrame, batch_id: int) -> None:
            imputed_df = fill_from_groups(
                fill_from_groups(batch_df, "ville", neighbourhood_modes_df),
                "type_bien",
                bedroom_medians_df,
            )
            self.screened.write(batch_id, imputed_df.withColumn("keep", is_inlier))

        return start_foreach_batch(
            feed, screen_batch, self._output, self.screened.name, interval=interval
        )

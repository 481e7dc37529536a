"""A robust additive model with one effects table per grouping, each fitted to the residuals of earlier ones.

This is a single sweep of Tukey's median polish. Unlike least squares, medians are robust to data entry
errors such as values 100 times too high. The model is stored as tables, so it can grow with the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.operators.joins import lookup_join
from zellige.operators.quantiles import compute_group_quantiles
from zellige.sources.scratch import materialize, scratch_scope
from zellige.sources.tables import TableFolder


@dataclass(frozen=True)
class Grouping:
    """Grouping keys with one effect per group, shrunk towards 0 by `prior_rows` zero-effect pseudo-observations."""

    name: str
    keys: Sequence[str]
    prior_rows: float = 0


@dataclass(frozen=True)
class MedianEffects:
    """A median polish model with `groupings` ordered coarsest first and effects tables stored in `folder`."""

    folder: TableFolder
    groupings: Sequence[Grouping]

    def fit(self, df: DataFrame, target: Column) -> None:
        """Fit and save each grouping's effects. Rows with a null target are ignored."""
        keys = list(
            dict.fromkeys(key for grouping in self.groupings for key in grouping.keys)
        )
        with scratch_scope(df.sparkSession):
            counts_df = materialize(
                df.groupBy(
                    *keys, _round_to_two_decimals(target).alias("_target")
                ).count()
            )
            for index, grouping in enumerate(self.groupings):
                residual = _round_to_two_decimals(F.col("_target") - F.col("_sum"))
                residuals_df = self._add_effects(
                    counts_df, self.groupings[:index], "_sum"
                ).withColumn("_residual", residual)
                medians_df = compute_group_quantiles(
                    residuals_df,
                    grouping.keys,
                    ["_residual"],
                    {"median": 0.5},
                    weight="count",
                )
                shrinkage_factor = F.col("value_count") / (
                    F.col("value_count") + grouping.prior_rows
                )
                effects_df = medians_df.select(
                    *grouping.keys, (F.col("median") * shrinkage_factor).alias("effect")
                )
                self.folder.replace(grouping.name, effects_df)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the sum of each row's effects as `output_col`. Groups not seen during fitting contribute 0."""
        return self._add_effects(df, self.groupings, output_col)

    def _add_effects(
        self, df: DataFrame, groupings: Sequence[Grouping], output_col: str
    ) -> DataFrame:
        result_df = df.withColumn(output_col, F.lit(0.0))
        for grouping in groupings:
            schema = df.select(*grouping.keys).schema.add("effect", "double")
            effects_df = df.sparkSession.read.schema(schema).parquet(
                self.folder.require(grouping.name)
            )
            joined_df = lookup_join(
                result_df, effects_df, grouping.keys, nulls_match=True, keys_from=df
            )
            result_df = joined_df.withColumn(
                output_col, F.col(output_col) + F.coalesce("effect", F.lit(0.0))
            ).drop("effect")
        return result_df


def _round_to_two_decimals(value: Column) -> Column:
    """Round to reduce cardinality, so rows can be pre-aggregated and each exact median needs only one scan."""
    return F.rint(value * 100) / 100

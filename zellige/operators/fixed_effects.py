"""Least-squares estimation of period effects, controlling for any number of stratum fixed effects.

Stratum effects are eliminated from the normal equations independently for each stratum, in parallel.
This leaves one equation per period, so the system solved by a single task scales with the number of
periods rather than the number of rows or strata. The solver is direct, not iterative.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_period_effects(
    df: DataFrame,
    series_col: str,
    stratum_cols: Sequence[str],
    period: Column,
    value: Column,
) -> DataFrame:
    """Fit value = stratum effect + period effect per series and return `<series_col>, period, row_count, effect`.

    `series_col` must be a non-null string column and `period` an integer. The earliest period is the baseline,
    with effect 0. Periods not connected to the baseline through a chain of shared strata have a null effect.
    """

    def eliminate_strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent_indices = pc.list_parent_indices(batch["cells"])
            cells = pa.RecordBatch.from_struct_array(
                batch["cells"].flatten()
            ).to_pandas()
            cells = cells.assign(
                stratum=parent_indices.to_numpy(),
                series=batch["series"].take(parent_indices).to_pandas(),
            )
            for series_name, group in cells.groupby("series"):
                pivoted = group.pivot(
                    index="stratum", columns="period", values=["size", "total"]
                ).fillna(0)
                counts = pivoted["size"].to_numpy()
                totals = pivoted["total"].to_numpy()
                periods = pivoted["size"].columns.to_numpy(dtype=np.int64)
                weights = counts / counts.sum(axis=1, keepdims=True)
                overlap = weights.T @ counts
                demeaned_totals = totals.sum(axis=0) - weights.T @ totals.sum(axis=1)
                row_idx, col_idx = np.nonzero(overlap)
                yield pa.record_batch(
                    {
                        "series": [series_name] * len(row_idx),
                        "period": periods[row_idx],
                        "other": periods[col_idx],
                        "overlap": overlap[row_idx, col_idx],
                        "size": np.diag(counts.sum(axis=0))[row_idx, col_idx].astype(
                            np.int64
                        ),
                        "excess": np.diag(demeaned_totals)[row_idx, col_idx],
                    }
                )

    def solve_normal_equations(entries: pd.DataFrame) -> pd.DataFrame:
        diagonal = entries[entries["period"] == entries["other"]].sort_values("period")
        overlap = (
            entries.pivot(index="period", columns="other", values="overlap")
            .fillna(0)
            .to_numpy()
        )
        connected = np.arange(len(diagonal)) == 0
        while (reachable := overlap[connected].any(axis=0)).sum() > connected.sum():
            connected = reachable
        free_idx = np.flatnonzero(connected)[1:]
        normal_matrix = np.diag(diagonal["size"].to_numpy()) - overlap
        effects = np.where(connected, 0.0, np.nan)
        effects[free_idx] = np.linalg.solve(
            normal_matrix[np.ix_(free_idx, free_idx)],
            diagonal["excess"].to_numpy()[free_idx],
        )
        return diagonal[["series", "period"]].assign(
            row_count=diagonal["size"], effect=effects
        )

    return (
        df.groupBy(
            F.col(series_col).alias("series"),
            *stratum_cols,
            period.cast("bigint").alias("period"),
        )
        .agg(F.count("*").alias("size"), F.sum(value).alias("total"))
        .groupBy("series", *stratum_cols)
        .agg(F.collect_list(F.struct("period", "size", "total")).alias("cells"))
        .select("series", "cells")
        .mapInArrow(
            eliminate_strata,
            "series string, period bigint, other bigint, overlap double, size bigint, excess double",
        )
        .groupBy("series", "period", "other")
        .agg(*(F.sum(term).alias(term) for term in ("overlap", "size", "excess")))
        .groupBy("series")
        .applyInPandas(
            solve_normal_equations,
            "series string, period bigint, row_count bigint, effect double",
        )
        .withColumnRenamed("series", series_col)
    )

"""Fuzzy name matching by edit distance, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.operators.joins import lookup_join


def fuzzy_match_names(
    df: DataFrame, column: str, reference_df: DataFrame, max_distance: int
) -> DataFrame:
    """Add the closest name in `reference_df` as `suggestion`, with its `distance`, for each distinct `column` value.

    `reference_df` must have one column. Matching is case-insensitive, ties go to the name that sorts first,
    and both outputs are null beyond `max_distance`. Each name is split into `max_distance + 1` segments. Up to
    `max_distance` edits leave at least one segment intact and shift it by at most `max_distance`, so an
    equi-join on segments misses no match (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    num_segments = max_distance + 1
    offsets = F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance)))
    segment_indices = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    segment_start = F.expr(f"_index * _length DIV {num_segments}")
    segment_length = (
        F.expr(f"(_index + 1) * _length DIV {num_segments}") - segment_start
    )

    def extract_segment(text_col: str, shift: Column | int) -> Column:
        return F.substring(
            F.lower(text_col),
            (segment_start + shift + 1).cast("int"),
            segment_length.cast("int"),
        )

    index_df = (
        reference_df.toDF("suggestion")
        .select(
            "suggestion",
            F.length(F.lower("suggestion")).alias("_length"),
            segment_indices.alias("_index"),
        )
        .withColumn("_segment", extract_segment("suggestion", 0))
    )
    probes_df = (
        df.select(column, offsets.alias("_growth"))
        .select(
            column,
            (F.length(F.lower(column)) + F.col("_growth")).alias("_length"),
            segment_indices.alias("_index"),
        )
        .withColumn("_shift", offsets)
        .select(
            column,
            "_length",
            "_index",
            extract_segment(column, F.col("_shift")).alias("_segment"),
        )
    )
    distance = F.levenshtein(F.lower(column), F.lower("suggestion")).cast("bigint")
    best_matches = (
        lookup_join(probes_df, index_df, ["_length", "_index", "_segment"], how="inner")
        .withColumn("distance", distance)
        .filter(F.col("distance") <= max_distance)
        .groupBy(column)
        .agg(F.min(F.struct("distance", "suggestion")).alias("best"))
        .select(column, "best.suggestion", "best.distance")
    )
    return df.join(best_matches, column, "left")

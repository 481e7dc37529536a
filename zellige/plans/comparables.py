"""Price estimates for incoming listings, based on comparable listings in the warehouse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zellige.operators.impute import drop_incomplete
from zellige.operators.joins import lookup_join
from zellige.operators.neighbours import find_nearest_neighbours
from zellige.plans.star import Star
from zellige.session import run_concurrently
from zellige.sources.scratch import materialize

MARKET_COLUMNS = ["ville", "type_bien", "type_transaction"]

# Candidate pools are keyed by market and scope, where scope is a neighbourhood id or _WHOLE_MARKET_SCOPE.
_POOL_COLUMNS = ["scope", "market"]
_WHOLE_MARKET_SCOPE = -1


def find_comparable_listings(
    incoming: DataFrame, star: Star, top_n: int = 5
) -> DataFrame:
    """Return each incoming listing's `top_n` comparables, ranked by `position`, and a suggested price.

    Comparables are other facts with the same city, property type and transaction, and a positive area and
    unit price. They rank by same neighbourhood first, then closest area, then lowest id. The suggested
    price is the listing's area times their median unit price.
    """
    match_columns = [*MARKET_COLUMNS, "quartier", "surface"]
    listings = materialize(
        incoming.filter("surface > 0").select("annonce_id", *match_columns)
    )
    facts = drop_incomplete(star.listings(*match_columns), MARKET_COLUMNS).filter(
        "surface > 0 AND prix_m2 > 0"
    )
    # The string pool keys are larger than the rest of the row, so encode them as ids for the sorts below.
    market_ids, neighbourhood_ids = run_concurrently(
        listings.sparkSession,
        lambda: _ids(listings, MARKET_COLUMNS, "market"),
        lambda: _ids(listings, ["quartier"], "neighbourhood"),
    )
    queries = _replace_names_with_ids(listings, market_ids, neighbourhood_ids).select(
        "*", _candidate_pools()
    )
    facts = _replace_names_with_ids(
        facts.select("annonce_id", *match_columns, "prix_m2"),
        market_ids,
        neighbourhood_ids,
    )
    # Here and below, repartition between the join and the explode. Otherwise the tasks that hold both
    # sides of the join would sort the exploded rows as well.
    pooled_facts = facts.repartition("annonce_id").select("*", _candidate_pools())
    # Fetch one extra neighbour, as a listing may match its own stored version.
    nearest = materialize(
        find_nearest_neighbours(
            queries, pooled_facts, _POOL_COLUMNS, "surface", "annonce_id", top_n + 1
        )
    )

    candidates = (
        lookup_join(
            queries,
            nearest,
            [*_POOL_COLUMNS, "surface"],
            how="inner",
            spread_by=["annonce_id"],
        )
        .repartition("annonce_id")
        .withColumn("other", F.explode("nearest"))
        .withColumn("is_local", F.col("scope") != _WHOLE_MARKET_SCOPE)
        .filter(
            "other.annonce_id != annonce_id AND (is_local OR (other.neighbourhood = neighbourhood) IS NOT TRUE)"
        )
        .select(
            "annonce_id",
            "surface",
            "is_local",
            F.col("other.annonce_id").alias("comparable_id"),
            F.col("other.surface").alias("comparable_surface"),
            F.col("other.prix_m2").alias("comparable_prix_m2"),
        )
    )
    listing_window = Window.partitionBy("annonce_id")
    sort_order = [
        F.desc("is_local"),
        F.abs(F.col("comparable_surface") - F.col("surface")),
        "comparable_id",
    ]
    return (
        candidates.withColumn(
            "position", F.row_number().over(listing_window.orderBy(sort_order))
        )
        .filter(F.col("position") <= top_n)
        .select(
            "annonce_id",
            F.col("position").cast("bigint"),
            "comparable_id",
            "comparable_surface",
            "comparable_prix_m2",
            (
                F.col("surface") * F.median("comparable_prix_m2").over(listing_window)
            ).alias("suggested_prix"),
        )
    )


def _ids(listings: DataFrame, columns: list[str], id_column: str) -> DataFrame:
    """Assign a non-negative id to each distinct non-null key. Materialised to keep ids stable across reads."""
    distinct_keys = drop_incomplete(listings, columns).select(columns).distinct()
    return materialize(
        distinct_keys.withColumn(id_column, F.monotonically_increasing_id())
    )


def _replace_names_with_ids(
    df: DataFrame, market_ids: DataFrame, neighbourhood_ids: DataFrame
) -> DataFrame:
    """Replace names with ids, dropping rows with an unmatched market. Unmatched neighbourhoods become null."""
    with_market_id = lookup_join(
        df, market_ids, MARKET_COLUMNS, how="inner", spread_by=["annonce_id"]
    )
    with_ids = lookup_join(
        with_market_id,
        neighbourhood_ids,
        ["quartier"],
        keys_from=df,
        spread_by=["annonce_id"],
    )
    return with_ids.drop(*MARKET_COLUMNS, "quartier")


def _candidate_pools() -> Column:
    """Explode each row into its whole-market scope and, if it has one, its neighbourhood scope."""
    market_scope = F.lit(_WHOLE_MARKET_SCOPE)
    local_scope = F.col("neighbourhood")
    return F.explode(
        F.when(local_scope.isNull(), F.array(market_scope)).otherwise(
            F.array(market_scope, local_scope)
        )
    ).alias("scope")

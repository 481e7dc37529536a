"""Metrics for the overview, geography, property, time and price dashboards.

Every fact counts once. Labels are compared exactly, and facts with a null or unmatched key form a
null group. Prices are reported per transaction type, as averaging rents with sale prices is meaningless.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zellige.operators.fixed_effects import fit_period_effects
from zellige.operators.impute import drop_incomplete
from zellige.operators.joins import lookup_join
from zellige.operators.quantiles import QUARTILES, compute_group_quantiles
from zellige.operators.series import DailyCounts, count_by_day
from zellige.operators.sketches import estimate_group_quantiles
from zellige.plans.rules import RENTAL, SALE
from zellige.plans.schema import FACT
from zellige.plans.star import Star
from zellige.sources.scratch import materialize

CUBE_FILTER_COLUMNS = ["ville", "type_bien", "type_transaction", "annee"]


def denormalize_listings(star: Star, regions: DataFrame) -> DataFrame:
    """Return one row per fact with all its attributes and its region, for tools that cannot join."""
    return lookup_join(star.flat(), regions, ["ville"])


def compute_overview(star: Star) -> DataFrame:
    """Compute the listing count, mean price and mean area per transaction type and overall."""
    measures = ["prix", "surface"]
    price_aggregations = [
        F.sum("prix").alias("sum_prix"),
        F.count("prix").alias("count_prix"),
    ]
    totals = (
        star.totals(
            ["type_transaction", "surface"], _listing_count(), *price_aggregations
        )
        .groupBy("type_transaction")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("listings", "sum_prix", "count_prix")
            ),
            F.expr("sum(surface * listings) AS sum_surface"),
            F.expr("sum(listings) FILTER (WHERE surface IS NOT NULL) AS count_surface"),
        )
    )
    per_type = totals.groupBy(F.lit(False).alias("is_total"), "type_transaction").agg(
        *_means_from_totals(measures)
    )
    overall = totals.agg(F.lit(True).alias("is_total"), *_means_from_totals(measures))
    return per_type.unionByName(overall, allowMissingColumns=True)


def build_filter_cube(star: Star) -> DataFrame:
    """Aggregate the measures for every dashboard filter combination; `grouped_by` has a 1 per active filter.

    Facts are pre-aggregated at the finest grain, so that the cube expands the aggregates rather than the facts.
    """
    measures = ["prix", "surface", "prix_m2"]
    grouped_by = F.concat(
        *((1 - F.grouping(column)).cast("string") for column in CUBE_FILTER_COLUMNS)
    )
    return (
        _aggregate_totals(
            star.listings(*CUBE_FILTER_COLUMNS, "surface"),
            CUBE_FILTER_COLUMNS,
            measures,
        )
        .cube(*CUBE_FILTER_COLUMNS)
        .agg(grouped_by.alias("grouped_by"), *_means_from_totals(measures))
        .select(
            "grouped_by",
            *CUBE_FILTER_COLUMNS,
            "listings",
            *(f"avg_{measure}" for measure in measures),
        )
    )


def listings_by_attribute(star: Star, attribute: str) -> DataFrame:
    """Return the count and share of listings for each value of `attribute`."""
    counts = (
        star.totals([attribute], _listing_count())
        .groupBy(attribute)
        .agg(F.sum("listings").alias("listings"))
    )
    return counts.withColumn("share", _share_of_total(star))


def listings_by_region(star: Star, regions: DataFrame) -> DataFrame:
    """Roll up the count and share of listings at the 'city', 'region' and 'total' levels."""
    by_city = (
        lookup_join(star.listings("ville"), regions, ["ville"])
        .groupBy("region", "ville")
        .agg(_listing_count())
    )
    listing_count = F.coalesce(F.sum("listings"), F.lit(0)).alias("listings")
    return (
        by_city.select(F.lit("city").alias("level"), "*")
        .unionByName(
            by_city.groupBy(F.lit("region").alias("level"), "region").agg(
                listing_count
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            by_city.agg(F.lit("total").alias("level"), listing_count),
            allowMissingColumns=True,
        )
        .withColumn("share", _share_of_total(star))
    )


def listing_trend(star: Star) -> DataFrame:
    """Count listings per month, quarter and year."""
    monthly_counts = (
        star.listings("annee", "mois", "trimestre")
        .groupBy("annee", "mois", "trimestre")
        .count()
    )
    periods = F.expr(
        "stack(3, 'month', mois, 'quarter', trimestre, 'year', 1L) AS (grain, period)"
    )
    return (
        monthly_counts.filter("annee IS NOT NULL")
        .select("annee", "count", periods)
        .groupBy("grain", "annee", "period")
        .agg(F.sum("count").alias("listings"))
    )


def daily_counts_by_city(star: Star) -> DailyCounts:
    """Count listings per city and day."""
    return count_by_day(
        star.listings("ville", "date_publication"),
        "ville",
        F.col("date_publication").cast("date"),
    )


def daily_listing_trend(star: Star) -> DataFrame:
    """Return a gap-filled daily series per city, with a seven-day moving average and a running total."""
    daily_counts = daily_counts_by_city(star)
    city_window = Window.partitionBy("ville").orderBy("day")
    return daily_counts.between(daily_counts.first_day, daily_counts.last_day).select(
        "ville",
        "day",
        F.col("row_count").alias("listings"),
        F.avg("row_count").over(city_window.rowsBetween(-6, 0)).alias("avg_7_days"),
        F.sum("row_count")
        .over(city_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("running_total"),
    )


def price_distribution(star: Star) -> DataFrame:
    """Return the count and share of each transaction type's listings in each stored price band."""
    group_keys = ["type_transaction", "categorie_prix"]
    share = F.col("listings") / F.sum("listings").over(
        Window.partitionBy("type_transaction")
    )
    return (
        star.listings(*group_keys)
        .groupBy(group_keys)
        .agg(_listing_count())
        .withColumn("share", share)
    )


def price_histogram(
    star: Star, sale_width: float = 250_000, rent_width: float = 1_000
) -> DataFrame:
    """Count listings per fixed-width price bucket. All non-sale listings use `rent_width`."""
    width = F.when(F.col("type_transaction") == SALE, float(sale_width)).otherwise(
        float(rent_width)
    )
    return (
        star.listings("type_transaction")
        .filter("prix IS NOT NULL")
        .groupBy("type_transaction", F.floor(F.col("prix") / width).alias("bucket"))
        .agg(_listing_count())
        .select(
            "type_transaction",
            "bucket",
            (F.col("bucket") * width).alias("lower_bound"),
            "listings",
        )
    )


def price_trend(star: Star) -> DataFrame:
    """Compute each month's mean price and its change since the last month that had listings."""
    group_keys = ["type_transaction", "annee", "mois"]
    previous_avg = F.lag("avg_prix").over(
        Window.partitionBy("type_transaction").orderBy("annee", "mois")
    )
    return (
        drop_incomplete(star.listings(*group_keys), ["annee", "prix"])
        .groupBy(group_keys)
        .agg(_listing_count(), F.avg("prix").alias("avg_prix"))
        .withColumn("change", F.col("avg_prix") - previous_avg)
    )


def unit_price_by_city(listings: DataFrame) -> DataFrame:
    """Compute the mean price per square metre by city and transaction type, as a mean of per-listing ratios."""
    return listings.groupBy("ville", "type_transaction").agg(
        _listing_count(),
        F.count("prix_m2").alias("priced"),
        F.avg("prix_m2").alias("avg_prix_m2"),
    )


def unit_price_ranges(star: Star, rank_error: float = 0.01) -> DataFrame:
    """Estimate the p10, p50 and p90 price per square metre by city and transaction type."""
    market_keys = ["ville", "type_transaction"]
    deciles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = estimate_group_quantiles(
        star.listings(*market_keys), market_keys, "prix_m2", deciles, rank_error
    )
    return estimates.withColumnRenamed("value_count", "listings")


def price_box_plots(star: Star) -> DataFrame:
    """Compute the minimum, maximum and exact quartiles of price per city, property type and transaction type."""
    segment_keys = ["ville", "type_bien", "type_transaction"]
    probabilities = {"minimum": 0, **QUARTILES, "maximum": 1}
    prices = materialize(star.listings(*segment_keys).select(*segment_keys, "prix"))
    quantiles = compute_group_quantiles(prices, segment_keys, ["prix"], probabilities)
    return quantiles.select(
        *segment_keys, F.col("value_count").alias("listings"), *probabilities
    )


def top_neighbourhoods(star: Star, top_n: int = 5) -> DataFrame:
    """Return the `top_n` neighbourhoods by median price per square metre for each city and transaction type."""
    market_keys = ["ville", "type_transaction"]
    group_keys = [*market_keys, "quartier"]
    priced_listings = drop_incomplete(star.listings(*group_keys), group_keys).filter(
        "prix_m2 > 0"
    )
    position = F.row_number().over(
        Window.partitionBy(market_keys).orderBy(F.desc("median_prix_m2"), "quartier")
    )
    return (
        compute_group_quantiles(
            priced_listings,
            group_keys,
            ["prix_m2"],
            {"median_prix_m2": 0.5},
            interpolate=False,
        )
        .withColumn("position", position)
        .filter(F.col("position") <= top_n)
        .selectExpr(
            *market_keys,
            "bigint(position) AS position",
            "quartier",
            "value_count AS listings",
            "median_prix_m2",
        )
    )


def rental_yields(star: Star) -> DataFrame:
    """Compute the gross rental yield for each city and property type that has both sales and rentals.

    The yield is median annual rent over median sale price, both per square metre. Rents are assumed to be monthly.
    """
    market_keys = ["ville", "type_bien"]
    transaction = F.col("type_transaction")
    listings = drop_incomplete(
        star.listings(*market_keys, "type_transaction"), market_keys
    )
    priced_listings = listings.filter(
        transaction.isin(SALE, RENTAL) & (F.col("prix_m2") > 0)
    )
    prices = materialize(priced_listings.select(*market_keys, transaction, "prix_m2"))
    aggregations = [
        F.max(F.when(transaction == transaction_type, F.col(statistic))).alias(name)
        for transaction_type, statistic, name in (
            (SALE, "value_count", "sales"),
            (RENTAL, "value_count", "rentals"),
            (SALE, "median", "sale_prix_m2"),
            (RENTAL, "median", "rent_prix_m2"),
        )
    ]
    return (
        compute_group_quantiles(
            prices, [*market_keys, "type_transaction"], ["prix_m2"], {"median": 0.5}
        )
        .groupBy(market_keys)
        .agg(*aggregations)
        .dropna()
        .withColumn("gross_yield", 12 * F.col("rent_prix_m2") / F.col("sale_prix_m2"))
    )


def mix_adjusted_price_index(star: Star) -> DataFrame:
    """Compute a monthly index of the price per square metre, adjusted for the listing mix.

    An unadjusted mean rises when more listings are villas or in expensive neighbourhoods. This index is the
    month effect on the log price, with a fixed effect for each neighbourhood and property type combination.
    """
    stratum_keys = ["ville", "quartier", "type_bien"]
    listings = star.listings(*stratum_keys, "type_transaction", "annee", "mois").filter(
        "prix_m2 > 0"
    )
    complete = drop_incomplete(
        listings, ["annee", "ville", "type_bien", "type_transaction"]
    )
    effects = fit_period_effects(
        complete,
        "type_transaction",
        stratum_keys,
        F.expr("annee * 100 + mois"),
        F.log("prix_m2"),
    )
    return effects.selectExpr(
        "type_transaction",
        "period DIV 100 AS annee",
        "period % 100 AS mois",
        "row_count AS listings",
        "100 * exp(effect) AS price_index",
    )


def _listing_count() -> Column:
    return F.count("*").alias("listings")


def _share_of_total(star: Star) -> Column:
    return F.try_divide("listings", star.read(FACT).agg(F.count("*")).scalar())


def _aggregate_totals(
    listings: DataFrame, group_keys: list[str], measures: list[str]
) -> DataFrame:
    """Aggregate sums and counts, from which `_means_from_totals` derives means at this or any coarser grain."""
    sums = [F.sum(measure).alias(f"sum_{measure}") for measure in measures]
    counts = [F.count(measure).alias(f"count_{measure}") for measure in measures]
    return listings.groupBy(group_keys).agg(_listing_count(), *sums, *counts)


def _means_from_totals(measures: list[str]) -> list[Column]:
    means = [
        F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(f"avg_{name}")
        for name in measures
    ]
    return [F.coalesce(F.sum("listings"), F.lit(0)).alias("listings"), *means]

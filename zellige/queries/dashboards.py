"""Queries that build the dashboard tables from the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from zellige.plans import dashboards
from zellige.queries import inputs


def dashboard_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized table of all listings and return the stored rows."""
    denormalized_df = dashboards.denormalize_listings(
        inputs.star(spark, data_dir), inputs.read_regions(spark, data_dir)
    )
    return (
        inputs.output(spark, output_dir)
        .replace("dashboard_listings", denormalized_df)
        .rows
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the measures for every combination of the city, property type, transaction and year filters."""
    cube_df = dashboards.build_filter_cube(inputs.star(spark, data_dir))
    return inputs.output(spark, output_dir).replace("dashboard_summary", cube_df).rows


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count, mean price and mean area, per transaction type and overall."""
    return dashboards.compute_overview(inputs.star(spark, data_dir))


def listings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of listings per city."""
    return dashboards.listings_by_attribute(inputs.star(spark, data_dir), "ville")


def listings_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up listing counts by region and city, including a grand total."""
    return dashboards.listings_by_region(
        inputs.star(spark, data_dir), inputs.read_regions(spark, data_dir)
    )


def listings_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of listings per property type."""
    return dashboards.listings_by_attribute(inputs.star(spark, data_dir), "type_bien")


def listing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per month, quarter and year."""
    return dashboards.listing_trend(inputs.star(spark, data_dir))


def daily_listing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily listing counts per city, with a seven-day moving average and a running total."""
    return dashboards.daily_listing_trend(inputs.star(spark, data_dir))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per price band and transaction type."""
    return dashboards.price_distribution(inputs.star(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per fixed-width price bucket and transaction type."""
    return dashboards.price_histogram(inputs.star(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean price and its change per transaction type."""
    return dashboards.price_trend(inputs.star(spark, data_dir))


def price_per_m2_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per square metre by city and transaction type."""
    return dashboards.unit_price_by_city(
        inputs.star(spark, data_dir).listings("ville", "type_transaction")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper quantiles of price per square metre by city and transaction type."""
    return dashboards.unit_price_ranges(inputs.star(spark, data_dir))


def price_quartiles_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of prices per city, property type and transaction type."""
    return dashboards.price_box_plots(inputs.star(spark, data_dir))


def top_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbourhoods by median price per square metre for each city and transaction type."""
    return dashboards.top_neighbourhoods(inputs.star(spark, data_dir))


def rental_yield_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross rental yield (annual rent / sale price) per city and property type."""
    return dashboards.rental_yields(inputs.star(spark, data_dir))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index adjusted for changes in the mix of neighbourhoods and property types."""
    return dashboards.mix_adjusted_price_index(inputs.star(spark, data_dir))

"""Business rules and row-level cleaning transformations for listings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.functions.dates import extract_calendar_fields, parse_iso_date
from zellige.functions.numbers import (
    bin_by_upper_bounds,
    bin_by_edges,
    parse_number,
    round_to_integer,
    rounded_ratio,
)
from zellige.functions.text import (
    capitalize_first,
    capitalize_words,
    find_label_in_leading_words,
    resolve_alias,
)
from zellige.operators.impute import fill_nulls
from zellige.operators.outliers import IQR_FACTOR
from zellige.plans.schema import NUMERIC_COLUMNS

SALE = "Vente"
RENTAL = "Location"

# Lowercase alias-to-label mappings for each label column.
LABEL_ALIASES = {
    "ville": {
        "casa": "casablanca",
        "marrakesh": "marrakech",
        "fes": "fès",
        "fez": "fès",
        "tangier": "tanger",
        "meknes": "meknès",
        "kenitra": "kénitra",
        "tetouan": "tétouan",
        "sale": "salé",
        "temara": "témara",
    },
    "type_bien": {"app": "appartement", "appart": "appartement"},
    "transaction": {"sale": "vente", "louer": "location", "rent": "location"},
}
LABEL_COLUMNS = list(LABEL_ALIASES)

# Property types to match in the leading words of a title, in priority order.
TITLE_TYPE_KEYWORDS = ("Appartement", "Villa", "Terrain", "Bureau", "Duplex")
TITLE_PREFIX_WORDS = 3

# Price band labels and the lower bounds of all bands after the first.
PRICE_BANDS = ("Économique", "Moyen", "Haut standing", "Luxe")
SALE_PRICE_EDGES = (500_000, 1_500_000, 4_000_000)
RENT_PRICE_EDGES = (3_000, 8_000, 20_000)

# Size band labels and their bin edges in square metres.
SIZE_BANDS = ("Petit", "Moyen", "Grand")
SIZE_EDGES = (0, 80, 150, 99_999)

ROOM_COLUMNS = ["nb_chambres", "nb_salles_bain", "etage"]
INTEGER_COLUMNS = [*ROOM_COLUMNS, "annee_construction"]
OUTLIER_COLUMNS = ["prix", "surface", "nb_chambres"]
MAIN_PROPERTY_ATTRIBUTES = ["type_bien", "surface", "nb_chambres"]


@dataclass(frozen=True)
class Rules:
    """Configurable business rules that affect job output.

    Attributes:
        current_year: Reference year for building ages. Never read from the system clock.
        sale_threshold: Minimum price at which a missing transaction type is imputed as a sale.
        iqr_factor: IQR multiplier used to compute the outlier bounds.
        keep_year_without_city: Whether a listing without a city keeps its construction year. If false,
            the year is treated as missing and imputed with the global median.
        unbanded_surface: Fallback size band for areas outside all bins.
        match_whole_property: Whether facts join to the property dimension on all attributes. If false,
            they use the first match on type, area and bedroom count.
    """

    current_year: int = 2026
    sale_threshold: float = 50_000
    iqr_factor: float = IQR_FACTOR
    keep_year_without_city: bool = False
    unbanded_surface: str | None = "nan"
    match_whole_property: bool = False


# STANDARD_RULES is compatible with existing warehouses. CORRECTED_RULES links every fact to its exact property.
STANDARD_RULES = Rules()
CORRECTED_RULES = Rules(
    keep_year_without_city=True, unbanded_surface=None, match_whole_property=True
)


def read_numbers(rows: DataFrame) -> DataFrame:
    """Cast the numeric columns to double, converting unparseable text and NaN to null."""
    dtypes = dict(rows.dtypes)

    def to_double(name: str) -> Column:
        column = F.col(name)
        return (
            parse_number(column)
            if dtypes[name] == "string"
            else F.nanvl(column.cast("double"), F.lit(None))
        )

    return rows.withColumns({name: to_double(name) for name in NUMERIC_COLUMNS})


def infer_property_type() -> Column:
    """Return the property type, falling back to a keyword match in the leading words of the title."""
    return F.coalesce(
        "type_bien",
        find_label_in_leading_words(
            F.col("titre"), TITLE_TYPE_KEYWORDS, TITLE_PREFIX_WORDS
        ),
    )


def fill_type_from_title(rows: DataFrame) -> DataFrame:
    """Fill a missing property type from the title."""
    return rows.withColumn("type_bien", infer_property_type())


def fill_transaction_from_price(
    rows: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Fill a missing transaction type: sale if the price is at least `rules.sale_threshold`, otherwise rental."""
    return fill_nulls(
        rows,
        "transaction",
        F.when(F.col("prix") >= rules.sale_threshold, SALE).otherwise(RENTAL),
    )


def drop_year_without_city(rows: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Set the construction year to null where the city is null, unless `rules.keep_year_without_city` is set."""
    if rules.keep_year_without_city:
        return rows
    return rows.withColumn(
        "annee_construction",
        F.when(F.col("ville").isNotNull(), F.col("annee_construction")),
    )


def standardize_label(column: str, text: Column | None = None) -> Column:
    """Standardize the label in `column`, or apply that column's rules to `text` if provided."""
    label = resolve_alias(
        F.col(column) if text is None else text, LABEL_ALIASES[column]
    )
    return capitalize_words(label) if column == "ville" else capitalize_first(label)


def standardize_labels(rows: DataFrame) -> DataFrame:
    """Standardize the city, property type and transaction labels, skipping columns absent from `rows`."""
    existing_columns = rows.columns
    return rows.withColumns(
        {
            column: standardize_label(column)
            for column in LABEL_COLUMNS
            if column in existing_columns
        }
    )


def price_per_m2(price: Column, surface: Column) -> Column:
    """Return the price per square metre rounded to two decimals, or null if the area is zero."""
    return rounded_ratio(price, surface, 2)


def age(construction_year: Column, rules: Rules = STANDARD_RULES) -> Column:
    """Return the building's age as of `rules.current_year`, negative for future construction years."""
    return F.try_subtract(F.lit(rules.current_year), construction_year)


def price_band(price: Column, transaction: Column) -> Column:
    """Return the price band, using the rental thresholds for any transaction that is not a sale."""
    sale_band, rent_band = (
        bin_by_upper_bounds(price, bounds, PRICE_BANDS)
        for bounds in (SALE_PRICE_EDGES, RENT_PRICE_EDGES)
    )
    return F.when(transaction == SALE, sale_band).otherwise(rent_band)


def size_band(surface: Column, rules: Rules = STANDARD_RULES) -> Column:
    """Return the size band for an area, falling back to `rules.unbanded_surface`."""
    return F.coalesce(
        bin_by_edges(surface, SIZE_EDGES, SIZE_BANDS), F.lit(rules.unbanded_surface)
    )


def derive_features(rows: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Round the integer columns, then add unit price, age, bands and calendar fields. Expects standardized labels."""
    year, month, quarter = extract_calendar_fields(
        parse_iso_date(F.col("date_publication"))
    )
    rounded_df = rows.withColumns(
        {column: round_to_integer(F.col(column)) for column in INTEGER_COLUMNS}
    )
    return rounded_df.withColumns(
        {
            "prix_par_m2": price_per_m2(F.col("prix"), F.col("surface")),
            "age_estime": age(F.col("annee_construction"), rules),
            "categorie_prix": price_band(F.col("prix"), F.col("transaction")),
            "cat_surface": size_band(F.col("surface"), rules),
            "annee": year,
            "mois": month,
            "trimestre": quarter,
        }
    )


def has_invalid_price() -> Column:
    """Return true for a null or negative price. Zero is valid."""
    return F.isnull("prix") | (F.col("prix") < 0)

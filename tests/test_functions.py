import itertools
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_column, settings
from zellige.functions import dates, numbers, text
from zellige.operators.columns import create_literal_df
from zellige.plans import rules

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper that asserts a column expression maps each key of a dict to its value."""

    def assert_mapping(expression, data_type, expected):
        df = create_literal_df(
            spark, enumerate(expected), f"place int, given {data_type}"
        )
        results = collect_column(
            df.withColumn("result", expression(F.col("given"))), "result", "place"
        )
        assert dict(zip(expected, results)) == expected

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_mapping


def test_label_casing_matches_python(check):
    alphabet = [
        "a",
        "É",
        " ",
        "-",
        "'",
        "2",
        "\t",
        NBSP,
        "\N{COMBINING ACUTE ACCENT}",
        "ش",
        "ß",
        "İ",
        "🏠",
    ]
    labels = [
        "".join(letters)
        for length in range(4)
        for letters in itertools.product(alphabet, repeat=length)
    ]
    check(
        lambda c: rules.standardize_label("ville", c),
        "string",
        {s: s.strip().lower().title() for s in labels},
    )
    check(
        lambda c: rules.standardize_label("type_bien", c),
        "string",
        {s: s.strip().lower().capitalize() for s in labels},
    )


def test_aliases_match_whole_values_and_are_column_specific(check):
    cities = {
        "\tCASA": "Casablanca",
        "sale": "Salé",
        "casa nova": "Casa Nova",
        "m'diq": "M'Diq",
        " ": "",
        None: None,
    }
    check(lambda c: rules.standardize_label("ville", c), "string", cities)
    check(
        lambda c: rules.standardize_label("transaction", c),
        "string",
        {"sale": "Vente", f"RENT{NBSP}": "Location"},
    )


def test_keywords_match_in_priority_order_within_leading_words(check):
    titles = {
        "Villa ou appartement": "Appartement",
        "Joli village": "Villa",
        "A vendre belle villa": None,
        f"\n Très{NBSP} beau\nDUPLEX appartement": "Duplex",
        "vil la": None,
        "x" * 50_000 + "terrain": "Terrain",
        "": None,
        None: None,
    }
    check(
        lambda c: text.find_label_in_leading_words(c, rules.TITLE_TYPE_KEYWORDS, 3),
        "string",
        titles,
    )


def test_blank_text(check):
    check(
        text.is_blank,
        "string",
        {None: True, "": True, text.WHITESPACE: True, "\N{ZERO WIDTH SPACE}": False},
    )


def test_numbers_are_parsed_strictly(check):
    valid = {
        "3.0": 3.0,
        "03": 3.0,
        "90.": 90.0,
        ".5": 0.5,
        "+6500": 6500.0,
        "8.5e5": 850000.0,
        " -1E-2\t": -0.01,
    }
    invalid = [
        "12d",
        "2f",
        "1 200",
        "85,5",
        "0x50",
        "٩٥",
        "1e999",
        "NaN",
        "Infinity",
        ".",
        "1e",
        "5\n",
        f"5{NBSP}",
    ]
    check(numbers.parse_number, "string", valid | dict.fromkeys([*invalid, "", None]))


def test_integers_must_fit_64_bits(check):
    cases = {
        " +7\t": 7,
        str(-(2**63)): -(2**63),
        "0" * 30 + "1": 1,
        str(2**63): None,
        "7.": None,
        "1e2": None,
    }
    check(numbers.parse_integer, "string", cases)


def test_round_to_integer_rounds_half_to_even(check):
    cases = {
        2.5: 2,
        3.5: 4,
        -0.5: 0,
        -(2.0**63): -(2**63),
        2.0**63: None,
        float("inf"): None,
        None: None,
    }
    check(numbers.round_to_integer, "double", cases)


def test_price_per_m2_matches_numpy_rounding(check):
    prices = [0.125, 1.015, 0.575, 2.675, -0.005, 1e15 + 0.5]
    check(
        lambda c: rules.price_per_m2(c, F.lit(1.0)),
        "double",
        {price: np.round(price, 2) for price in prices},
    )
    check(
        lambda c: rules.price_per_m2(F.lit(5.0), c), "double", {0.0: None, None: None}
    )


def test_age_is_null_on_bigint_overflow(check):
    check(rules.age, "bigint", {2004: 22, 2030: -4, -(2**63): None})


def test_price_bands_include_lower_bound(check):
    sale_prices = {
        499_999.99: "Économique",
        500_000.0: "Moyen",
        1_500_000.0: "Haut standing",
        4e6: "Luxe",
        None: None,
    }
    check(lambda c: rules.price_band(c, F.lit("Vente")), "double", sale_prices)
    check(
        lambda c: rules.price_band(c, F.lit(None)),
        "double",
        {-1.0: "Économique", 3000.0: "Moyen", 2e4: "Luxe"},
    )


def test_size_bands_include_upper_bound(check):
    areas = {
        0.0: "nan",
        80.0: "Petit",
        150.0: "Moyen",
        99999.0: "Grand",
        1e5: "nan",
        None: "nan",
    }
    check(rules.size_band, "double", areas)
    check(
        lambda c: rules.size_band(c, rules.CORRECTED_RULES),
        "double",
        {0.0: None, 80.01: "Moyen"},
    )


def test_dates_are_parsed_strictly(check):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024",
        "15/01/2024",
        "0000-01-01",
        "2024-01-05\n",
        "2024-01-05 10:00",
        None,
    ]
    check(dates.parse_iso_date, "string", valid | dict.fromkeys(invalid))


def test_custom_date_formats_are_normalized_to_iso(check):
    cases = {
        "15/01/2024": "2024-01-15",
        "2024-01-16": "2024-01-16",
        "31/02/2024": "31/02/2024",
        None: None,
    }
    check(lambda c: dates.normalize_to_iso_date(c, "dd/MM/yyyy"), "string", cases)

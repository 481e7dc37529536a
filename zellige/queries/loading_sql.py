"""DuckDB SQL for the expected results of the full loads."""

from zellige.queries.cleaning_sql import (
    LISTING_COLUMNS_SQL,
    NUMERIC_COLUMNS,
    build_cleaning_ctes,
)

PROPERTY_COLUMNS_SQL = "type_bien, surface, cat_surface, nb_chambres, nb_salles_bain, etage, annee_construction, age_estime"
ATTRIBUTE_COLUMNS_SQL = f"date_publication, annee, mois, trimestre, ville, quartier, {PROPERTY_COLUMNS_SQL}, type_transaction, categorie_prix"
KEY_COLUMNS_SQL = "date_id, localisation_id, bien_id, transaction_id, prix_id"

_NATURAL_KEYS = {
    "date_id": "date_publication",
    "localisation_id": "ville, quartier",
    "own_bien_id": PROPERTY_COLUMNS_SQL,
    "transaction_id": "transaction",
    "prix_id": "categorie_prix",
}


def build_loading_ctes(corrected: bool = False) -> str:
    """Build the CTEs that transform the raw export into `loaded`: fact rows with their source attributes."""
    first_seen = ", ".join(
        f"min(place) OVER (PARTITION BY {natural_key}) AS {key}_seen"
        for key, natural_key in _NATURAL_KEYS.items()
    )
    surrogate_keys = ", ".join(
        f"dense_rank() OVER (ORDER BY {key}_seen) AS {key}" for key in _NATURAL_KEYS
    )
    first_matching_id = (
        "min(own_bien_id) OVER (PARTITION BY type_bien, surface, nb_chambres)"
    )
    return f"""{build_cleaning_ctes(corrected)},
        loadable AS (
            SELECT *, transaction AS type_transaction, prix_par_m2 AS prix_m2,
                row_number() OVER (ORDER BY given_date NULLS LAST, row_id) AS place
            FROM cleaned
            WHERE annonce_id IS NOT NULL AND date_publication IS NOT NULL
                AND ville IS NOT NULL AND type_bien IS NOT NULL
        ),
        numbered AS (SELECT *, {surrogate_keys} FROM (SELECT *, {first_seen} FROM loadable)),
        loaded AS (SELECT *, {"own_bien_id" if corrected else first_matching_id} AS bien_id FROM numbered)"""


LOADED_FACTS = f"WITH {build_loading_ctes()} SELECT annonce_id, {KEY_COLUMNS_SQL}, prix, prix_m2 FROM loaded"

CORRECTED_FACTS = f"""
    WITH {build_loading_ctes(corrected=True)} SELECT annonce_id, {KEY_COLUMNS_SQL}, {ATTRIBUTE_COLUMNS_SQL}, prix, prix_m2 FROM loaded"""

DATE_DIMENSION = f"WITH {build_loading_ctes()} SELECT DISTINCT date_id, date_publication, annee, mois, trimestre FROM loaded"
LOCATION_DIMENSION = f"WITH {build_loading_ctes()} SELECT DISTINCT localisation_id, ville, quartier FROM loaded"
PROPERTY_DIMENSION = f"WITH {build_loading_ctes()} SELECT DISTINCT own_bien_id AS bien_id, {PROPERTY_COLUMNS_SQL} FROM loaded"

UNIT_PRICES_FROM_CSV = f"""
    WITH {build_loading_ctes()}
    SELECT ville, type_transaction, count(*) AS listings, avg(prix_m2) AS avg_prix_m2 FROM loadable GROUP BY ALL"""

_TEXT_COLUMNS = [
    name.strip()
    for name in LISTING_COLUMNS_SQL.split(",")
    if name.strip() not in NUMERIC_COLUMNS
]

CSV_ROUND_TRIP_ROWS = f"""SELECT * REPLACE ({", ".join(f"nullif({c}, '') AS {c}" for c in _TEXT_COLUMNS)}) FROM annonces"""
DATABASE_ROUND_TRIP_ROWS = "SELECT * FROM annonces"

FACTS_IN_DATABASE = f"""
    SELECT annonce_id, {KEY_COLUMNS_SQL}, {ATTRIBUTE_COLUMNS_SQL}, prix, prix_m2
    FROM fait_annonce
        JOIN (SELECT DISTINCT * FROM dim_date) USING (date_id)
        JOIN dim_localisation USING (localisation_id)
        JOIN dim_bien USING (bien_id)
        JOIN dim_transaction USING (transaction_id)
        JOIN dim_prix USING (prix_id)
    WHERE prix IS NOT NULL AND ville IS NOT NULL AND type_bien IS NOT NULL"""

"""DuckDB SQL for the expected results of the data quality checks."""

from zellige.queries.cleaning_sql import (
    WHITESPACE_CHARS,
    price_band,
    size_band,
    unit_price,
)
from zellige.queries.dashboards_sql import LISTINGS
from zellige.queries.loading_sql import PROPERTY_COLUMNS_SQL

_DIMENSION_KEYS = {
    "dim_date": "date_id",
    "dim_localisation": "localisation_id",
    "dim_bien": "bien_id",
    "dim_transaction": "transaction_id",
    "dim_prix": "prix_id",
}
_REQUIRED_COLUMNS = {
    "fait_annonce": ("annonce_id", *_DIMENSION_KEYS.values(), "prix"),
    "dim_date": ("date_id", "date_publication", "annee", "mois", "trimestre"),
    "dim_localisation": ("localisation_id", "ville"),
    "dim_bien": ("bien_id", "type_bien"),
    "dim_transaction": ("transaction_id", "type_transaction"),
    "dim_prix": ("prix_id", "categorie_prix"),
}


def _count_blanks(column: str) -> str:
    return f"count(*) FILTER (regexp_full_match(coalesce({column}, ''), '[{WHITESPACE_CHARS}]*'))"


_GATE_RULES = {
    "missing_id": _count_blanks("annonce_id"),
    "missing_date": _count_blanks("date_publication"),
    "missing_city": _count_blanks("ville"),
    "missing_type": _count_blanks("type_bien"),
    "missing_transaction": _count_blanks("transaction"),
    "repeated_id": "count(annonce_id) - count(DISTINCT annonce_id)",
    "invalid_price": "count(*) FILTER (prix IS NULL OR prix < 0)",
    "invalid_surface": "count(*) FILTER (surface IS NULL OR surface <= 0)",
}

GATE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, {count_expr} AS violations, count(*) AS rows_checked, violations = 0 AS passed FROM annonces"
    for rule, count_expr in _GATE_RULES.items()
)

_LOAD_CHECKS = [
    *(
        (f"FAIT — FK {key} nulles", f"count(*) - count({key})", "fait_annonce")
        for key in _DIMENSION_KEYS.values()
    ),
    (
        "FAIT — prix NULL ou négatif",
        "count(*) - count(*) FILTER (prix >= 0)",
        "fait_annonce",
    ),
    ("DIM_DATE — doublons", "count(*) - count(DISTINCT date_id)", "dim_date"),
    ("DIM_LOC — ville NULL", "count(*) - count(ville)", "dim_localisation"),
]

LOAD_CHECK_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, {count_expr} AS violations, violations = 0 AS passed FROM {table}"
    for name, count_expr, table in _LOAD_CHECKS
)

INCOMPLETE_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {columns[0]}::VARCHAR AS row_key,
        concat_ws(',', {", ".join(f"if({c} IS NULL, '{c}', NULL)" for c in columns)}) AS null_columns
    FROM {table} WHERE null_columns <> ''"""
    for table, columns in _REQUIRED_COLUMNS.items()
)

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS row_count
    FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in {
        **_DIMENSION_KEYS,
        "fait_annonce": "annonce_id",
        "annonces": "annonce_id",
    }.items()
)

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT annonce_id, '{key}' AS column_name, {key} AS missing_id
    FROM fait_annonce ANTI JOIN {table} USING ({key}) WHERE {key} IS NOT NULL"""
    for table, key in _DIMENSION_KEYS.items()
)

STALE_VALUES = f"""
    SELECT 'dim_bien' AS table_name, bien_id::VARCHAR AS row_key, 'cat_surface' AS column_name
    FROM dim_bien WHERE surface IS NOT NULL AND cat_surface IS DISTINCT FROM {size_band()}
    UNION ALL
    SELECT 'dim_bien', bien_id::VARCHAR, 'age_estime'
    FROM dim_bien WHERE annee_construction IS NOT NULL AND age_estime IS DISTINCT FROM 2026 - annee_construction
    UNION ALL
    SELECT 'fait_annonce', annonce_id, 'prix_m2'
    FROM (SELECT *, {unit_price("prix", "surface")} AS due FROM {LISTINGS})
    WHERE prix IS NOT NULL AND surface IS NOT NULL
        AND ((prix_m2 IS NULL) <> (due IS NULL) OR abs(prix_m2 - due) > 0.015)
    UNION ALL
    SELECT 'fait_annonce', annonce_id, 'categorie_prix'
    FROM {LISTINGS}
    WHERE prix IS NOT NULL AND type_transaction IS NOT NULL
        AND categorie_prix IS DISTINCT FROM {price_band("prix", "type_transaction")}"""

UNUSED_MEMBERS = " UNION ALL ".join(
    f"SELECT DISTINCT '{table}' AS table_name, {key} AS member_id FROM {table} ANTI JOIN fait_annonce USING ({key})"
    for table, key in _DIMENSION_KEYS.items()
)

REPAIRED_FACTS = f"""
    SELECT annonce_id, d.id AS date_id, l.id AS localisation_id, b.id AS bien_id, t.id AS transaction_id,
        p.id AS prix_id, prix, prix_m2
    FROM fait_annonce
        JOIN (SELECT DISTINCT *, min(date_id) OVER (PARTITION BY date_publication) AS id FROM dim_date) d
            USING (date_id)
        JOIN (SELECT *, min(localisation_id) OVER (PARTITION BY ville, quartier) AS id FROM dim_localisation) l
            USING (localisation_id)
        JOIN (SELECT *, min(bien_id) OVER (PARTITION BY {PROPERTY_COLUMNS_SQL}) AS id FROM dim_bien) b USING (bien_id)
        JOIN (SELECT *, min(transaction_id) OVER (PARTITION BY type_transaction) AS id FROM dim_transaction) t
            USING (transaction_id)
        JOIN (SELECT *, min(prix_id) OVER (PARTITION BY categorie_prix) AS id FROM dim_prix) p USING (prix_id)
    WHERE prix IS NOT NULL AND ville IS NOT NULL AND type_bien IS NOT NULL"""

"""DuckDB reference SQL for the incremental loads."""

from zellige.queries.cleaning_sql import (
    DERIVED_COLUMNS_SQL,
    LISTING_COLUMNS_SQL,
    add_derived_features,
    standardize_label_columns,
    impute_transactions,
    impute_property_types,
)
from zellige.queries.dashboards_sql import LISTINGS
from zellige.queries.loading_sql import ATTRIBUTE_COLUMNS_SQL, PROPERTY_COLUMNS_SQL

_PREPARATION_CTES = f"""typed AS ({impute_property_types("annonces_maj")}),
    classed AS ({impute_transactions("typed")}),
    labelled AS ({standardize_label_columns("classed")}),
    prepared AS (
        SELECT * REPLACE (if(published IS NULL, NULL, date_publication) AS date_publication),
            CASE WHEN annonce_id IS NULL THEN 'missing_id' WHEN published IS NULL THEN 'bad_date'
                 WHEN ville IS NULL THEN 'missing_city' WHEN type_bien IS NULL THEN 'missing_type'
                 WHEN prix IS NULL OR prix < 0 THEN 'bad_price' END AS reject_reason
        FROM ({add_derived_features("labelled")})
    ),
    accepted AS (
        SELECT *, transaction AS type_transaction, prix_par_m2 AS prix_m2 FROM prepared WHERE reject_reason IS NULL
    )"""


def _null_safe_join_condition(columns: str) -> str:
    return " AND ".join(
        f"d.{column} IS NOT DISTINCT FROM a.{column}" for column in columns.split(", ")
    )


PREPARED_MESSAGES = f"WITH {_PREPARATION_CTES} SELECT maj_id, modifie_le, {LISTING_COLUMNS_SQL}, {DERIVED_COLUMNS_SQL}, reject_reason FROM prepared"

MERGED_FACTS = f"""
    WITH {_PREPARATION_CTES},
    newest AS (
        FROM accepted QUALIFY row_number() OVER (PARTITION BY annonce_id ORDER BY modifie_le DESC, maj_id DESC) = 1
    )
    SELECT annonce_id, if(annonce_id IN (SELECT annonce_id FROM fait_annonce), 'replaced', 'inserted') AS action,
        {ATTRIBUTE_COLUMNS_SQL}, prix, prix_m2
    FROM newest
    UNION ALL
    SELECT annonce_id, 'kept', {ATTRIBUTE_COLUMNS_SQL}, prix, prix_m2 FROM {LISTINGS} ANTI JOIN newest USING (annonce_id)"""

_COMPARED_COLUMNS = f"{ATTRIBUTE_COLUMNS_SQL}, prix, prix_m2".split(", ")
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(n.{column} IS DISTINCT FROM o.{column}, '{column}', NULL)"
    for column in _COMPARED_COLUMNS
)

CHANGED_LISTINGS = f"""
    SELECT annonce_id, if(o.annonce_id IS NULL, 'added', 'changed') AS change,
        if(change = 'changed', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns,
        o.prix AS old_prix, n.prix AS new_prix
    FROM ({MERGED_FACTS}) n LEFT JOIN {LISTINGS} o USING (annonce_id)
    WHERE changed_columns IS DISTINCT FROM ''"""

COMPARABLES = f"""
    WITH {_PREPARATION_CTES},
    newest AS (
        FROM accepted QUALIFY row_number() OVER (PARTITION BY annonce_id ORDER BY modifie_le DESC, maj_id DESC) = 1
    ), ranked AS (
        SELECT n.annonce_id, n.surface,
            row_number() OVER (
                PARTITION BY n.annonce_id
                ORDER BY (n.quartier = f.quartier) IS NOT TRUE, abs(n.surface - f.surface), f.annonce_id
            ) AS position,
            f.annonce_id AS comparable_id, f.surface AS comparable_surface, f.prix_m2 AS comparable_prix_m2
        FROM newest n JOIN {LISTINGS} f USING (ville, type_bien, type_transaction)
        WHERE n.surface > 0 AND f.surface > 0 AND f.prix_m2 > 0 AND n.annonce_id <> f.annonce_id
        QUALIFY position <= 5
    )
    SELECT * EXCLUDE (surface), surface * median(comparable_prix_m2) OVER (PARTITION BY annonce_id) AS suggested_prix
    FROM ranked"""

EXISTING_DIMENSION_KEYS = f"""
    WITH {_PREPARATION_CTES}
    SELECT maj_id,
        (SELECT min(d.date_id) FROM dim_date d WHERE {_null_safe_join_condition("date_publication")}) AS date_id,
        (SELECT min(d.localisation_id) FROM dim_localisation d WHERE {_null_safe_join_condition("ville, quartier")}) AS localisation_id,
        (SELECT min(d.bien_id) FROM dim_bien d WHERE {_null_safe_join_condition(PROPERTY_COLUMNS_SQL)}) AS bien_id,
        (SELECT min(d.transaction_id) FROM dim_transaction d WHERE {_null_safe_join_condition("type_transaction")}) AS transaction_id,
        (SELECT min(d.prix_id) FROM dim_prix d WHERE {_null_safe_join_condition("categorie_prix")}) AS prix_id,
        (SELECT min(d.bien_id) FROM dim_bien d WHERE {_null_safe_join_condition("type_bien, surface, nb_chambres")}) AS first_match_bien_id
    FROM accepted a"""

EXTENDED_PROPERTIES = f"""
    WITH {_PREPARATION_CTES}
    SELECT *, false AS is_new FROM dim_bien
    UNION ALL
    SELECT (SELECT coalesce(max(bien_id), 0) FROM dim_bien) + row_number() OVER (ORDER BY min(maj_id)), {PROPERTY_COLUMNS_SQL}, true
    FROM accepted a WHERE NOT EXISTS (FROM dim_bien d WHERE {_null_safe_join_condition(PROPERTY_COLUMNS_SQL)}) GROUP BY {PROPERTY_COLUMNS_SQL}"""

PRICE_PERIODS = """
    WITH saved AS (
        SELECT annonce_id, modifie_le, arg_max(prix, maj_id) AS prix
        FROM annonces_maj WHERE annonce_id IS NOT NULL AND prix IS NOT NULL GROUP BY ALL
    ), changes AS (
        FROM saved QUALIFY prix IS DISTINCT FROM lag(prix) OVER (PARTITION BY annonce_id ORDER BY modifie_le)
    )
    SELECT annonce_id, row_number() OVER w AS version, prix, modifie_le AS valid_from,
        lead(modifie_le) OVER w AS valid_to
    FROM changes WINDOW w AS (PARTITION BY annonce_id ORDER BY modifie_le)"""

WEEKLY_PRICE_CHANGES = f"""
    SELECT date_trunc('week', valid_from)::DATE AS week, if(prix > previous, 'rise', 'cut') AS direction,
        count(*) AS changes, median((prix - previous) / previous) AS median_change
    FROM (SELECT *, lag(prix) OVER (PARTITION BY annonce_id ORDER BY version) AS previous FROM ({PRICE_PERIODS}))
    WHERE prix > 0 AND previous > 0 GROUP BY ALL"""

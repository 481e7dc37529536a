"""DuckDB reference SQL for the streaming job results after the entire feed has been processed."""

from zellige.queries.cleaning_sql import (
    OUTLIER_COLUMNS,
    fences,
    standardize_label,
    neighbourhood_modes,
    parse_date,
)

FIRST_MESSAGES = """
    SELECT annonce_id, maj_id, recu_le, ville, prix, count(*) OVER (PARTITION BY annonce_id) AS messages
    FROM annonces_maj QUALIFY row_number() OVER (PARTITION BY annonce_id ORDER BY recu_le, maj_id) = 1"""

CITY_DAILY_KPIS = f"""
    SELECT modifie_le::DATE AS day, {standardize_label("ville", "v.ville")} AS ville,
        {standardize_label("transaction", "v.transaction")} AS transaction,
        count(*) AS versions, avg(prix) AS avg_prix, avg(surface) AS avg_surface
    FROM (SELECT DISTINCT annonce_id, modifie_le, ville, transaction, prix, surface FROM annonces_maj) v
    WHERE annonce_id IS NOT NULL GROUP BY 1, 2, 3"""

DAILY_QUALITY = f"""
    SELECT recu_le::DATE AS day, count(*) AS messages, count(*) - count(annonce_id) AS missing_id,
        count(*) - count({parse_date("date_publication")}) AS bad_date, count(*) - count(ville) AS missing_city,
        count(*) FILTER (prix IS NULL OR prix < 0) AS bad_price,
        count(*) FILTER (recu_le > modifie_le + INTERVAL 24 HOUR) AS late
    FROM annonces_maj GROUP BY 1"""

_WITHIN_IQR_BOUNDS = " AND ".join(
    f"{c} BETWEEN (SELECT {fences(c)[0]} FROM annonces) AND (SELECT {fences(c)[1]} FROM annonces)"
    for c in OUTLIER_COLUMNS
)

SCREENED_MESSAGES = f"""
    SELECT maj_id, quartier, nb_chambres, coalesce({_WITHIN_IQR_BOUNDS}, false) AS keep
    FROM (
        SELECT maj_id, prix, surface, coalesce(quartier, usual) AS quartier,
            coalesce(nb_chambres, typical) AS nb_chambres
        FROM annonces_maj
            LEFT JOIN ({neighbourhood_modes("annonces")}) USING (ville)
            LEFT JOIN (SELECT type_bien, median(nb_chambres) AS typical FROM annonces GROUP BY 1) USING (type_bien))"""

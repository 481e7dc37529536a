"""DuckDB SQL for the expected results of the exact (non-approximate) dashboard queries."""

from zellige.queries.loading_sql import ATTRIBUTE_COLUMNS_SQL

LISTINGS = f"""(
    SELECT annonce_id, {ATTRIBUTE_COLUMNS_SQL}, prix, prix_m2
    FROM fait_annonce
        LEFT JOIN (SELECT DISTINCT * FROM dim_date) USING (date_id)
        LEFT JOIN dim_localisation USING (localisation_id)
        LEFT JOIN dim_bien USING (bien_id)
        LEFT JOIN dim_transaction USING (transaction_id)
        LEFT JOIN dim_prix USING (prix_id))"""

_COUNT_AND_SHARE = "count(*) AS listings, count(*) / (SELECT nullif(count(*), 0) FROM fait_annonce) AS share"

FLAT_LISTINGS = f"SELECT * FROM {LISTINGS} LEFT JOIN villes_regions USING (ville)"

FILTER_CUBE = f"""
    SELECT lpad(bin(15 - grouping(ville, type_bien, type_transaction, annee)), 4, '0') AS grouped_by,
        ville, type_bien, type_transaction, annee, count(*) AS listings,
        avg(prix) AS avg_prix, avg(surface) AS avg_surface, avg(prix_m2) AS avg_prix_m2
    FROM {LISTINGS} GROUP BY CUBE (ville, type_bien, type_transaction, annee) HAVING count(*) > 0"""

OVERVIEW = f"""
    SELECT grouping(type_transaction) = 1 AS is_total, type_transaction, count(*) AS listings,
        avg(prix) AS avg_prix, avg(surface) AS avg_surface
    FROM {LISTINGS} GROUP BY ROLLUP (type_transaction)"""

LISTINGS_PER_CITY = f"SELECT ville, {_COUNT_AND_SHARE} FROM {LISTINGS} GROUP BY ville"
LISTINGS_PER_TYPE = (
    f"SELECT type_bien, {_COUNT_AND_SHARE} FROM {LISTINGS} GROUP BY type_bien"
)

LISTINGS_PER_REGION = f"""
    SELECT CASE grouping(region, ville) WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'total' END AS level,
        region, ville, {_COUNT_AND_SHARE}
    FROM ({FLAT_LISTINGS}) GROUP BY ROLLUP (region, ville)"""

LISTINGS_PER_PERIOD = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, annee, {period} AS period, count(*) AS listings
    FROM {LISTINGS} WHERE date_publication IS NOT NULL GROUP BY ALL"""
    for grain, period in (
        ("month", "mois"),
        ("quarter", "trimestre"),
        ("year", "1::BIGINT"),
    )
)

DAILY_LISTINGS = f"""
    WITH counts AS (
        SELECT ville, date_publication::DATE AS day, count(*) AS n
        FROM {LISTINGS} WHERE ville IS NOT NULL AND date_publication IS NOT NULL GROUP BY ALL
    ), calendar AS (
        SELECT ville, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM counts))::DATE AS day
        FROM (SELECT DISTINCT ville FROM counts)
    )
    SELECT ville, day, coalesce(n, 0) AS listings,
        avg(coalesce(n, 0)) OVER (PARTITION BY ville ORDER BY day ROWS 6 PRECEDING) AS avg_7_days,
        (sum(coalesce(n, 0)) OVER (PARTITION BY ville ORDER BY day))::BIGINT AS running_total
    FROM calendar LEFT JOIN counts USING (ville, day)"""

LISTINGS_PER_PRICE_BAND = f"""
    SELECT type_transaction, categorie_prix, count(*) AS listings,
        count(*) / sum(count(*)) OVER (PARTITION BY type_transaction) AS share
    FROM {LISTINGS} GROUP BY type_transaction, categorie_prix"""

PRICE_HISTOGRAM = f"""
    SELECT type_transaction, floor(prix / width)::BIGINT AS bucket, floor(prix / width) * width AS lower_bound,
        count(*) AS listings
    FROM (SELECT *, if(type_transaction = 'Vente', 250000, 1000) AS width FROM {LISTINGS})
    WHERE prix IS NOT NULL GROUP BY ALL"""

MONTHLY_PRICES = f"""
    SELECT type_transaction, annee, mois, count(*) AS listings, avg(prix) AS avg_prix,
        avg(prix) - lag(avg(prix)) OVER (PARTITION BY type_transaction ORDER BY annee, mois) AS change
    FROM {LISTINGS} WHERE date_publication IS NOT NULL AND prix IS NOT NULL GROUP BY type_transaction, annee, mois"""

UNIT_PRICES_PER_CITY = f"""
    SELECT ville, type_transaction, count(*) AS listings, count(prix_m2) AS priced, avg(prix_m2) AS avg_prix_m2
    FROM {LISTINGS} GROUP BY ALL"""

PRICE_BOX_PLOTS = f"""
    SELECT ville, type_bien, type_transaction, count(*) AS listings, min(prix) AS minimum,
        quantile_cont(prix, 0.25) AS q1, quantile_cont(prix, 0.5) AS median, quantile_cont(prix, 0.75) AS q3,
        max(prix) AS maximum
    FROM {LISTINGS} WHERE prix IS NOT NULL GROUP BY ALL"""

TOP_NEIGHBOURHOODS = f"""
    WITH medians AS (
        SELECT ville, type_transaction, quartier, count(*) AS listings,
            list(prix_m2 ORDER BY prix_m2)[(count(*) + 1) // 2] AS median_prix_m2
        FROM {LISTINGS}
        WHERE ville IS NOT NULL AND quartier IS NOT NULL AND type_transaction IS NOT NULL AND prix_m2 > 0
        GROUP BY ville, type_transaction, quartier
    )
    SELECT ville, type_transaction,
        row_number() OVER (PARTITION BY ville, type_transaction ORDER BY median_prix_m2 DESC, quartier) AS position,
        quartier, listings, median_prix_m2
    FROM medians QUALIFY position <= 5"""

RENTAL_YIELDS = f"""
    SELECT ville, type_bien, count(*) FILTER (sold) AS sales, count(*) FILTER (let) AS rentals,
        median(prix_m2) FILTER (sold) AS sale_prix_m2, median(prix_m2) FILTER (let) AS rent_prix_m2,
        12 * rent_prix_m2 / sale_prix_m2 AS gross_yield
    FROM (SELECT *, type_transaction = 'Vente' AS sold, type_transaction = 'Location' AS let FROM {LISTINGS})
    WHERE prix_m2 > 0 AND ville IS NOT NULL AND type_bien IS NOT NULL
    GROUP BY ville, type_bien HAVING sales > 0 AND rentals > 0"""

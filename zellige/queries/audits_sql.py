"""DuckDB reference SQL for the audit queries."""

from zellige.queries.cleaning_sql import (
    OUTLIER_COLUMNS,
    LISTING_COLUMNS_SQL,
    build_cleaning_ctes,
    deduplicate,
    standardize_label,
    parse_date,
    standardize_label_columns,
)
from zellige.queries.dashboards_sql import LISTINGS
from zellige.queries.loading_sql import build_loading_ctes

_COMPARED_COLUMNS = [name.strip() for name in LISTING_COLUMNS_SQL.split(",")][1:]
_DIFFERING_COLUMNS_SQL = ", ".join(
    f"if(count(DISTINCT [{column}]) > 1, '{column}', NULL)"
    for column in _COMPARED_COLUMNS
)

CONFLICTING_DUPLICATES = f"""
    SELECT annonce_id, count(*) AS row_count, min(row_id) AS first_row_id,
        count(DISTINCT row({", ".join(_COMPARED_COLUMNS)})) AS versions, concat_ws(',', {_DIFFERING_COLUMNS_SQL}) AS differing_columns
    FROM annonces WHERE annonce_id IS NOT NULL GROUP BY annonce_id HAVING count(*) > 1"""

RELISTING_CLUSTERS = f"""
    WITH RECURSIVE deduplicated AS ({deduplicate("annonces")}),
    adverts AS MATERIALIZED (SELECT *, {parse_date("date_publication")} AS day FROM ({standardize_label_columns("deduplicated")})),
    links AS MATERIALIZED (
        SELECT a.row_id AS one, b.row_id AS other
        FROM adverts a JOIN adverts b
            USING (ville, quartier, type_bien, transaction, surface, nb_chambres, annee_construction)
        WHERE abs(a.day - b.day) <= 30 AND a.prix > 0 AND b.prix > 0
            AND 20 * abs(a.prix - b.prix) <= greatest(a.prix, b.prix)
    ),
    reached AS (
        SELECT row_id, row_id AS origin FROM adverts
        UNION SELECT other, origin FROM reached JOIN links ON one = row_id WHERE origin < other
    ),
    clusters AS (SELECT row_id, min(origin) AS cluster_id FROM reached GROUP BY row_id)
    SELECT row_id, annonce_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM adverts JOIN clusters USING (row_id)"""

_SPELLINGS = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c} AS raw_label, {standardize_label(c, c)} AS standard_label, count(*) AS row_count
    FROM annonces WHERE {c} IS NOT NULL GROUP BY {c}"""
    for c in ("ville", "type_bien", "transaction")
)

LABEL_SPELLINGS = f"""
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY column_name, standard_label) AS share FROM ({_SPELLINGS})"""

# DuckDB's levenshtein counts bytes, so re-encode each pair of names with one byte per character first.
_REENCODE_TEMPLATE = "array_to_string(list_transform(string_split({}, ''), lambda c: chr(list_position(alphabet, c))), '')"

CITY_SUGGESTIONS = f"""
    WITH unmatched AS (
        SELECT ville, count(*) AS row_count FROM ({standardize_label_columns("annonces")})
        WHERE ville <> '' AND ville NOT IN (SELECT ville FROM villes_regions) GROUP BY ville
    ), pairs AS (
        SELECT u.ville, r.ville AS suggestion, list_distinct(string_split(lower(u.ville || r.ville), '')) AS alphabet
        FROM unmatched u JOIN villes_regions r ON abs(length(u.ville) - length(r.ville)) <= 2
    ), measured AS (
        SELECT *, levenshtein({_REENCODE_TEMPLATE.format("lower(ville)")}, {_REENCODE_TEMPLATE.format("lower(suggestion)")}) AS distance
        FROM pairs
    ), nearest AS (
        FROM measured WHERE distance <= 2
        QUALIFY row_number() OVER (PARTITION BY ville ORDER BY distance, suggestion) = 1
    )
    SELECT ville, row_count, suggestion, distance FROM unmatched LEFT JOIN nearest USING (ville)"""

STAGE_COUNTS = f"""
    WITH {build_loading_ctes()},
    sizes AS (
        SELECT (SELECT count(*) FROM annonces) AS raw, (SELECT count(*) FROM deduplicated) AS single,
            (SELECT count(*) FROM cleaned) AS kept, (SELECT count(*) FROM loadable) AS facts
    )
    SELECT raw AS staged, raw - single AS duplicates, single - kept AS outliers, kept AS cleaned,
        kept - facts AS quarantined, facts AS loaded
    FROM sizes"""

ROW_OUTCOMES = f"""
    WITH {build_loading_ctes()}
    SELECT row_id, a.annonce_id,
        CASE WHEN f.keep IS NULL THEN 'duplicate' WHEN NOT f.keep THEN 'outlier'
             WHEN l.place IS NULL THEN 'quarantined' ELSE 'loaded' END AS outcome,
        CASE WHEN f.keep IS NULL THEN 'annonce_id'
             WHEN NOT f.prix_ok THEN 'prix' WHEN NOT f.surface_ok THEN 'surface'
             WHEN NOT f.nb_chambres_ok THEN 'nb_chambres'
             WHEN f.annonce_id IS NULL THEN 'annonce_id' WHEN f.date_publication IS NULL THEN 'date_publication'
             WHEN f.ville IS NULL THEN 'ville' WHEN f.type_bien IS NULL THEN 'type_bien' END AS cause
    FROM annonces a LEFT JOIN flagged f USING (row_id) LEFT JOIN loadable l USING (row_id)"""

_IMPUTED_COLUMNS = (
    "date_publication",
    "quartier",
    "type_bien",
    "transaction",
    "nb_chambres",
    "nb_salles_bain",
    "etage",
    "annee_construction",
)

IMPUTED_COUNTS = f"WITH {build_cleaning_ctes()} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count(d.{c}) AS nulls_before,
        count(i.{c}) FILTER (d.{c} IS NULL) AS filled,
        count(d.{c}) FILTER (d.{c} IS DISTINCT FROM i.{c}) AS overwritten, count(*) - count(i.{c}) AS nulls_after
    FROM deduplicated d JOIN imputed i USING (row_id)"""
    for c in _IMPUTED_COLUMNS
)

OUTLIER_LOSSES = f"""
    WITH {build_cleaning_ctes()}
    SELECT type_bien, transaction, count(*) AS listings,
        {", ".join(f"count(*) FILTER (NOT {c}_ok) AS {c}_failed" for c in OUTLIER_COLUMNS)},
        count(*) FILTER (NOT keep) AS removed, removed / listings AS removed_share
    FROM labelled GROUP BY type_bien, transaction"""

MISMATCHED_PROPERTIES = f"""
    WITH {build_loading_ctes()}
    SELECT annonce_id, bien_id AS first_bien_id, own_bien_id,
        count(DISTINCT own_bien_id) OVER (PARTITION BY bien_id) AS candidates
    FROM loaded QUALIFY bien_id <> own_bien_id"""

_DRIFT_COLUMNS_SQL = "ville, type_bien, type_transaction, categorie_prix, cat_surface"

DISTRIBUTION_DRIFT = f"""
    WITH {build_loading_ctes()},
    sides AS (SELECT {_DRIFT_COLUMNS_SQL}, false AS is_new FROM {LISTINGS} UNION ALL SELECT {_DRIFT_COLUMNS_SQL}, true FROM loadable),
    shares AS (
        SELECT column_name, label,
            count(*) FILTER (NOT is_new) AS stored_listings, count(*) FILTER (is_new) AS new_listings,
            stored_listings / (SELECT nullif(count(*), 0) FROM fait_annonce) AS stored_share,
            new_listings / (SELECT nullif(count(*), 0) FROM loadable) AS new_share
        FROM sides UNPIVOT INCLUDE NULLS (label FOR column_name IN ({_DRIFT_COLUMNS_SQL})) GROUP BY column_name, label
    )
    SELECT *, sum(abs(stored_share - new_share)) OVER (PARTITION BY column_name) / 2 AS drift FROM shares"""

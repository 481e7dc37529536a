"""DuckDB reference SQL for the exact profiling queries."""

from zellige.queries.cleaning_sql import (
    OUTLIER_COLUMNS,
    LISTING_COLUMNS_SQL,
    NUMERIC_COLUMNS,
    STAGED_RECORDS,
    fences,
    parse_number,
)

_COLUMNS = [name.strip() for name in LISTING_COLUMNS_SQL.split(",")]

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {position}::BIGINT AS position,
        '{"double" if column in NUMERIC_COLUMNS else "string"}' AS data_type, count({column}) AS non_null,
        count(*) - count({column}) AS null_count, count(*) AS row_count, 13::BIGINT AS column_count
    FROM annonces""" for position, column in enumerate(_COLUMNS, start=1)
)

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS value_count, avg({c}) AS mean, stddev_samp({c}) AS std,
        min({c}) AS minimum, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
        quantile_cont({c}, 0.75) AS q3, max({c}) AS maximum
    FROM annonces"""
    for c in NUMERIC_COLUMNS
)

_TEXT_COUNTS = " UNION ALL ".join(
    rf"""SELECT '{c}' AS column_name, count(*) AS total, count({c}) AS filled, count({parse_number(c)}) AS numbers,
        count(TRY_CAST(regexp_extract({c}, '^[ \t]*([+-]?[0-9]+)[ \t]*$', 1) AS BIGINT)) AS integers
    FROM staged"""
    for c in _COLUMNS
)

INFERRED_TYPES = f"""
    WITH staged AS MATERIALIZED ({STAGED_RECORDS})
    SELECT column_name,
        CASE WHEN numbers < filled THEN 'string' WHEN integers = total AND total > 0 THEN 'bigint'
             ELSE 'double' END AS inferred_type,
        total - filled AS null_count, numbers, integers, filled - numbers AS other_texts
    FROM ({_TEXT_COUNTS})"""

DISTINCT_FLOORS = """
    SELECT row_number() OVER (ORDER BY min(row_id)) AS position, etage, min(row_id) AS first_row_id
    FROM annonces GROUP BY etage"""

BATHROOM_COUNTS = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, nb_salles_bain) AS position, nb_salles_bain, count(*) AS frequency
    FROM annonces WHERE nb_salles_bain IS NOT NULL GROUP BY nb_salles_bain"""

MOST_FREQUENT_PRICES = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, prix) AS position, prix, count(*) AS frequency
    FROM annonces WHERE prix IS NOT NULL GROUP BY prix QUALIFY position <= 20"""

FIRST_AND_LAST_ROWS = """
    SELECT 'head' AS side, row_number() OVER (ORDER BY row_id) AS position, *
    FROM (FROM annonces ORDER BY row_id LIMIT 5)
    UNION ALL
    SELECT 'tail', row_number() OVER (ORDER BY row_id), * FROM (FROM annonces ORDER BY row_id DESC LIMIT 5)"""

SMALLEST_AREAS = """
    WITH scoped AS (
        SELECT 'all' AS scope, row_id, surface FROM annonces
        UNION ALL SELECT 'known', row_id, surface FROM annonces WHERE surface IS NOT NULL
    )
    SELECT scope,
        row_number() OVER (PARTITION BY scope ORDER BY surface DESC NULLS LAST, row_id)
            - greatest(count(*) OVER (PARTITION BY scope) - 30, 0) AS position,
        row_id, surface
    FROM scoped QUALIFY position >= 1"""

IQR_BOUNDS = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS value_count, quantile_cont({c}, 0.25) AS q1,
        quantile_cont({c}, 0.75) AS q3, q3 - q1 AS iqr, {fences(c)[0]} AS lower_fence, {fences(c)[1]} AS upper_fence
    FROM annonces"""
    for c in OUTLIER_COLUMNS
)

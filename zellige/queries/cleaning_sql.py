"""DuckDB SQL for the expected results of the cleaning queries, written from the rules independently of the Spark code.

Each step takes its source relation as an argument so that steps can be chained.
"""

LISTING_COLUMNS_SQL = """annonce_id, date_publication, titre, ville, quartier, type_bien, transaction,
    prix, surface, nb_chambres, nb_salles_bain, etage, annee_construction"""
DERIVED_COLUMNS_SQL = (
    "prix_par_m2, age_estime, categorie_prix, cat_surface, annee, mois, trimestre"
)
NUMERIC_COLUMNS = (
    "prix",
    "surface",
    "nb_chambres",
    "nb_salles_bain",
    "etage",
    "annee_construction",
)
OUTLIER_COLUMNS = ("prix", "surface", "nb_chambres")
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def parse_date(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'
        THEN TRY_CAST({expr} AS DATE) END"""


def parse_number(expr: str) -> str:
    value = f"TRY_CAST(trim({expr}, ' ' || chr(9)) AS DOUBLE)"
    pattern = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def unit_price(price: str, area: str) -> str:
    return f"round_even({price} / nullif({area}, 0) * 100, 0) / 100"


def price_band(price: str, transaction: str) -> str:
    is_sale = f"{transaction} IS NOT DISTINCT FROM 'Vente'"
    return f"""CASE WHEN {price} < if({is_sale}, 500000, 3000) THEN 'Économique'
        WHEN {price} < if({is_sale}, 1500000, 8000) THEN 'Moyen'
        WHEN {price} < if({is_sale}, 4000000, 20000) THEN 'Haut standing'
        WHEN {price} IS NOT NULL THEN 'Luxe' END"""


def size_band(default: str = "'nan'") -> str:
    return f"""CASE WHEN surface > 0 AND surface <= 80 THEN 'Petit' WHEN surface > 80 AND surface <= 150 THEN 'Moyen'
        WHEN surface > 150 AND surface <= 99999 THEN 'Grand' ELSE {default} END"""


def fences(column: str, window: str = "") -> tuple[str, str]:
    q1, q3 = (f"quantile_cont({column}, {p}) {window}" for p in (0.25, 0.75))
    return f"{q1} - 1.5 * ({q3} - {q1})", f"{q3} + 1.5 * ({q3} - {q1})"


def deduplicate(source: str) -> str:
    return f"SELECT * FROM {source} QUALIFY row_id = min(row_id) OVER (PARTITION BY annonce_id)"


def impute_dates(source: str) -> str:
    return f"""SELECT * REPLACE (coalesce(date_publication, max(date_publication) OVER ()) AS date_publication),
        date_publication AS given_date FROM {source}"""


def neighbourhood_modes(source: str) -> str:
    return f"""SELECT ville, quartier AS usual FROM {source} WHERE quartier IS NOT NULL GROUP BY ville, quartier
        QUALIFY row_number() OVER (PARTITION BY ville ORDER BY count(*) DESC, quartier) = 1"""


def impute_neighbourhoods(source: str) -> str:
    return f"""SELECT s.* REPLACE (coalesce(s.quartier, usual) AS quartier)
        FROM {source} s LEFT JOIN ({neighbourhood_modes(source)}) m ON s.ville = m.ville"""


def impute_property_types(source: str) -> str:
    title_prefix = f"array_to_string(regexp_extract_all(lower(titre), '[^{WHITESPACE_CHARS}]+')[1:3], ' ')"
    property_types = "['Appartement', 'Villa', 'Terrain', 'Bureau', 'Duplex']"
    matched_type = f"list_filter({property_types}, lambda label: contains({title_prefix}, lower(label)))[1]"
    return f"SELECT * REPLACE (coalesce(type_bien, {matched_type}) AS type_bien) FROM {source}"


def impute_transactions(source: str) -> str:
    return f"""SELECT * REPLACE (coalesce(transaction, if(prix >= 50000, 'Vente', 'Location')) AS transaction)
        FROM {source}"""


def impute_rooms(source: str) -> str:
    imputed_columns = ", ".join(
        f"coalesce({c}, if(type_bien IS NULL, NULL, median({c}) OVER (PARTITION BY type_bien))) AS {c}"
        for c in ("nb_chambres", "nb_salles_bain", "etage")
    )
    return f"SELECT * REPLACE ({imputed_columns}) FROM {source}"


def impute_construction_years(source: str, year_without_city: str = "NULL") -> str:
    imputed_by_city = "coalesce(annee_construction, median(annee_construction) OVER (PARTITION BY ville))"
    return f"""SELECT * REPLACE (coalesce(city_year, median(city_year) OVER ()) AS annee_construction)
        FROM (SELECT *, if(ville IS NULL, {year_without_city}, {imputed_by_city}) AS city_year FROM {source})"""


def flag_outliers(source: str) -> str:
    flags = ", ".join(
        f"coalesce({c} BETWEEN {' AND '.join(fences(c, 'OVER ()'))}, false) AS {c}_ok"
        for c in OUTLIER_COLUMNS
    )
    return f"SELECT *, prix_ok AND surface_ok AND nb_chambres_ok AS keep FROM (SELECT *, {flags} FROM {source})"


def standardize_label(column: str, expr: str) -> str:
    aliases = {
        "ville": """'casa': 'casablanca', 'marrakesh': 'marrakech', 'fes': 'fès', 'fez': 'fès', 'tangier': 'tanger',
            'meknes': 'meknès', 'kenitra': 'kénitra', 'tetouan': 'tétouan', 'sale': 'salé', 'temara': 'témara'""",
        "type_bien": "'app': 'appartement', 'appart': 'appartement'",
        "transaction": "'sale': 'vente', 'louer': 'location', 'rent': 'location'",
    }[column]
    normalized = f"lower(regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g'))"
    token_pattern = (
        r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"
        if column == "ville"
        else "(?s).+"
    )
    tokens = f"regexp_extract_all(coalesce(MAP {{{aliases}}}[{normalized}], {normalized}), '{token_pattern}')"
    return f"if({normalized} = '', '', array_to_string(list_transform({tokens}, lambda w: upper(w[1]) || w[2:]), ''))"


def standardize_label_columns(source: str) -> str:
    labels = ", ".join(
        f"{standardize_label(column, column)} AS {column}"
        for column in ("ville", "type_bien", "transaction")
    )
    return f"SELECT * REPLACE ({labels}) FROM {source}"


def add_derived_features(source: str, default_size_band: str = "'nan'") -> str:
    integer_casts = ", ".join(
        f"TRY_CAST(round_even({column}, 0) AS BIGINT) AS {column}"
        for column in NUMERIC_COLUMNS[2:]
    )
    return f"""SELECT *, {unit_price("prix", "surface")} AS prix_par_m2, 2026 - annee_construction AS age_estime,
            {price_band("prix", "transaction")} AS categorie_prix, {size_band(default_size_band)} AS cat_surface,
            year(published) AS annee, month(published) AS mois, quarter(published) AS trimestre
        FROM (SELECT * REPLACE ({integer_casts}), {parse_date("date_publication")} AS published FROM {source})"""


def build_cleaning_ctes(corrected: bool = False) -> str:
    """Build the CTEs that transform the raw export into `cleaned`."""
    return f"""deduplicated AS ({deduplicate("annonces")}),
        dated AS ({impute_dates("deduplicated")}),
        located AS ({impute_neighbourhoods("dated")}),
        typed AS ({impute_property_types("located")}),
        classed AS ({impute_transactions("typed")}),
        roomed AS ({impute_rooms("classed")}),
        imputed AS ({impute_construction_years("roomed", "annee_construction" if corrected else "NULL")}),
        flagged AS ({flag_outliers("imputed")}),
        labelled AS ({standardize_label_columns("flagged")}),
        cleaned AS ({add_derived_features("(FROM labelled WHERE keep)", "NULL" if corrected else "'nan'")})"""


def _select_with_fill_flag(step_sql: str, column: str, extra_columns: str = "") -> str:
    return f"""SELECT row_id, {extra_columns} s.{column}, a.{column} IS NULL AND s.{column} IS NOT NULL AS filled
        FROM ({step_sql}) s JOIN annonces a USING (row_id)"""


_FIELDS = ", ".join(
    f"fields[{i}] AS {name.strip()}"
    for i, name in enumerate(LISTING_COLUMNS_SQL.split(","), start=1)
)

STAGED_RECORDS = f"""
    WITH split AS (
        SELECT fichier, rang, regexp_extract_all(contenu || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
        FROM annonces_csv WHERE rang > 0 AND trim(contenu, ' ' || chr(9)) <> ''
    ), unquoted AS (
        SELECT *, list_transform(raw, lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS texts
        FROM split WHERE len(raw) <= 13
    ), parsed AS (
        SELECT *, list_transform(texts, lambda f: if(f IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, f)) AS fields
        FROM unquoted
    )
    SELECT fichier, row_number() OVER (PARTITION BY fichier ORDER BY rang) AS position, {_FIELDS} FROM parsed"""

COERCED_NUMBERS = f"""
    SELECT fichier, position, {", ".join(f"{parse_number(f's.{c}')} AS {c}" for c in NUMERIC_COLUMNS)},
        {" + ".join(f"(s.{c} IS NOT NULL AND {parse_number(f's.{c}')} IS NULL)::BIGINT" for c in NUMERIC_COLUMNS)} AS rejected_values
    FROM ({STAGED_RECORDS}) s"""

CLEANED_LISTINGS = f"WITH {build_cleaning_ctes()} SELECT row_id, {LISTING_COLUMNS_SQL}, {DERIVED_COLUMNS_SQL} FROM cleaned"

DEDUPLICATED_LISTINGS = deduplicate("annonces")

DUPLICATE_FLAGS = """
    SELECT row_id, annonce_id, row_id > min(row_id) OVER w AS is_duplicate, min(row_id) OVER w AS first_row_id
    FROM annonces WINDOW w AS (PARTITION BY annonce_id)"""

DISTINCT_ROWS = f"SELECT min(row_id) AS row_id, {LISTING_COLUMNS_SQL}, count(*) AS copies FROM annonces GROUP BY {LISTING_COLUMNS_SQL}"

COMPLETE_ROWS = """
    SELECT * FROM annonces
    WHERE annonce_id IS NOT NULL AND date_publication IS NOT NULL AND ville IS NOT NULL
        AND type_bien IS NOT NULL AND transaction IS NOT NULL AND prix IS NOT NULL"""

POSITIONS_BY_DATE = """
    SELECT row_id, annonce_id, date_publication,
        row_number() OVER (ORDER BY date_publication NULLS LAST, row_id) - 1 AS position
    FROM annonces"""

FORWARD_BACKWARD_FILLED_DATES = """
    SELECT *, coalesce(forward_date, backward_date) AS filled_date FROM (
        SELECT row_id,
            last_value(date_publication IGNORE NULLS) OVER (ORDER BY row_id) AS forward_date,
            last_value(date_publication IGNORE NULLS) OVER (ORDER BY row_id DESC) AS backward_date
        FROM annonces)"""

FILLED_DATES = _select_with_fill_flag(impute_dates("annonces"), "date_publication")
FILLED_NEIGHBOURHOODS = _select_with_fill_flag(
    impute_neighbourhoods("annonces"), "quartier", "s.ville,"
)
FILLED_TYPES = _select_with_fill_flag(impute_property_types("annonces"), "type_bien")
FILLED_TRANSACTIONS = _select_with_fill_flag(
    impute_transactions("annonces"), "transaction", "s.prix,"
)
FILLED_ROOMS = f"SELECT row_id, type_bien, nb_chambres, nb_salles_bain, etage FROM ({impute_rooms('annonces')})"

FILLED_YEARS = f"""
    SELECT row_id, s.ville, s.annee_construction,
        CASE WHEN s.annee_construction IS NULL THEN NULL WHEN city_year IS NULL THEN 'overall'
             WHEN a.annee_construction IS NULL THEN 'city' ELSE 'given' END AS source
    FROM ({impute_construction_years("annonces")}) s JOIN annonces a USING (row_id)"""

ROWS_WITHIN_FENCES = f"SELECT row_id, {LISTING_COLUMNS_SQL} FROM ({flag_outliers('annonces')}) WHERE keep"
FENCE_FLAGS = f"SELECT row_id, prix_ok, surface_ok, nb_chambres_ok, keep FROM ({flag_outliers('annonces')})"

SEGMENT_FENCE_FLAGS = f"""
    SELECT row_id, lower_fence, upper_fence, coalesce(prix BETWEEN lower_fence AND upper_fence, false) AS prix_ok
    FROM (
        SELECT row_id, prix, {fences("prix", "OVER w")[0]} AS lower_fence, {fences("prix", "OVER w")[1]} AS upper_fence
        FROM ({standardize_label_columns("annonces")}) WINDOW w AS (PARTITION BY ville, type_bien, transaction))"""

STANDARD_LABELS = f"SELECT row_id, ville, type_bien, transaction FROM ({standardize_label_columns('annonces')})"

DERIVED_FEATURES = f"""
    WITH labelled AS ({standardize_label_columns("annonces")})
    SELECT row_id, {", ".join(NUMERIC_COLUMNS[2:])}, {DERIVED_COLUMNS_SQL} FROM ({add_derived_features("labelled")})"""

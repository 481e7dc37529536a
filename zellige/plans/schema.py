"""Schemas of the tables that the listing jobs read and write."""

from zellige.sources.tables import Table

TEXT_COLUMNS = [
    "annonce_id",
    "date_publication",
    "titre",
    "ville",
    "quartier",
    "type_bien",
    "transaction",
]
NUMERIC_COLUMNS = [
    "prix",
    "surface",
    "nb_chambres",
    "nb_salles_bain",
    "etage",
    "annee_construction",
]
LISTING_COLUMNS = TEXT_COLUMNS + NUMERIC_COLUMNS
DERIVED_COLUMNS = [
    "prix_par_m2",
    "age_estime",
    "categorie_prix",
    "cat_surface",
    "annee",
    "mois",
    "trimestre",
]

_LISTING_TYPES = dict.fromkeys(TEXT_COLUMNS, "string") | dict.fromkeys(
    NUMERIC_COLUMNS, "double"
)

EXPORT = Table(
    "annonces", {"row_id": "bigint", **_LISTING_TYPES}, optional=tuple(LISTING_COLUMNS)
)
SUBMISSIONS = Table("annonces_soumises", EXPORT.types, EXPORT.optional)
FEED = Table(
    "annonces_maj",
    {
        "maj_id": "bigint",
        "recu_le": "timestamp_ntz",
        "modifie_le": "timestamp_ntz",
        **_LISTING_TYPES,
    },
    optional=tuple(LISTING_COLUMNS),
)
REGIONS = Table("villes_regions", {"ville": "string", "region": "string"})

DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "bigint",
        "date_publication": "string",
        "annee": "bigint",
        "mois": "bigint",
        "trimestre": "bigint",
    },
)
DIM_LOCATION = Table(
    "dim_localisation",
    {"localisation_id": "bigint", "ville": "string", "quartier": "string"},
    optional=("quartier",),
)
DIM_PROPERTY = Table(
    "dim_bien",
    {
        "bien_id": "bigint",
        "type_bien": "string",
        "surface": "double",
        "cat_surface": "string",
        "nb_chambres": "bigint",
        "nb_salles_bain": "bigint",
        "etage": "bigint",
        "annee_construction": "bigint",
        "age_estime": "bigint",
    },
    optional=(
        "surface",
        "cat_surface",
        "nb_chambres",
        "nb_salles_bain",
        "etage",
        "annee_construction",
        "age_estime",
    ),
)
DIM_TRANSACTION = Table(
    "dim_transaction", {"transaction_id": "bigint", "type_transaction": "string"}
)
DIM_PRICE = Table("dim_prix", {"prix_id": "bigint", "categorie_prix": "string"})
DIMENSIONS = (DIM_DATE, DIM_LOCATION, DIM_PROPERTY, DIM_TRANSACTION, DIM_PRICE)

DIMENSION_KEYS = [dimension.key for dimension in DIMENSIONS]
ATTRIBUTES = [
    attribute for dimension in DIMENSIONS for attribute in dimension.attributes
]
MEASURES = ["prix", "prix_m2"]

FACT = Table(
    "fait_annonce",
    {
        "annonce_id": "string",
        **dict.fromkeys(DIMENSION_KEYS, "bigint"),
        **dict.fromkeys(MEASURES, "double"),
    },
    optional=("prix_m2",),
)
STAR_TABLES = (*DIMENSIONS, FACT)

# Tracks the source message of each updated fact so that later loads can skip stale updates.
FACT_VERSIONS = Table(
    "version_annonce",
    {"annonce_id": "string", "modifie_le": "timestamp_ntz", "maj_id": "bigint"},
)

STAGING_TABLE = "staging_annonces"
CLEANED_TABLE = "cleaned_annonces"
NAMESPACE = "bi_schema"
QUARANTINE = "quarantine"

"""Small synthetic versions of every input table, in which nearly every row is an edge case.

A third of the rows share one hot key, values fall on bucket boundaries and rounding ties, and text is
deliberately corrupted.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import HEADER
from zellige.plans import schema
from zellige.queries.inputs import CSV_RECORDS

NBSP = "\N{NO-BREAK SPACE}"
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

LISTING_VALUE_CHOICES = {
    "date_publication": [
        "2024-02-29",
        "2024-03-01",
        "2024-03-31",
        "2024-04-30",
        "1999-12-31",
        "2026-01-01",
        None,
    ],
    "titre": [
        "Villa ou appartement",
        "Joli village",
        "A vendre belle villa",
        f"\t Grand{NBSP}beau{NBSP}TERRAIN",
        "",
        'Bureau "vue mer",\nà saisir \\',
        f"a{NBSP}b{NBSP}c{NBSP}duplex",
        "شقة 🏠",
        "NA",
        "x\r\ny",
        None,
    ],
    "ville": [
        "casa",
        " CASA ",
        "Casablanca",
        "Casablanca",
        "sale",
        "FÈS",
        "Fe\N{COMBINING GRAVE ACCENT}s",
        "el-jadida",
        "m'diq",
        f"Rabat{NBSP}",
        "Rabbat",
        "Ra",
        "",
        " ",
        None,
    ],
    "quartier": ["Anfa", "Anfa", "anfa", "Anfa ", "Étoile", "Zone", "", None, None],
    "type_bien": [
        "Appartement",
        "app",
        "\tAPPART",
        "Villa",
        "VILLA",
        "local COMMERCIAL",
        " ",
        None,
        None,
    ],
    "transaction": ["Vente", "Vente", "sale", " RENT", "louer", "Saison", "", None],
    "prix": [
        0.0,
        -2500.0,
        3000.0,
        8000.0,
        20000.0,
        49999.99,
        50000.0,
        475e3,
        5e5,
        1.5e6,
        4e6,
        1e10,
        1.015,
        None,
    ],
    "surface": [
        80.0,
        80.0,
        80.01,
        150.0,
        0.0,
        -60.0,
        8.0,
        1.0,
        120.5,
        99999.0,
        1e5,
        None,
    ],
    "nb_chambres": [2.0, 2.0, 1.0, 3.0, 2.5, 3.5, -1.0, 99.0, None, None],
    "nb_salles_bain": [1.0, 2.0, 1.5, 0.5, None],
    "etage": [0.0, -0.0, -0.4, 0.5, 4.0, 1e19, None],
    "annee_construction": [2004.0, 2004.0, 2005.0, 2030.0, 0.0, 20015.0, None, None],
}
REGIONS = {
    "Casablanca": "Côte",
    "Rabat": "Côte",
    "Fès": "Plaine",
    "Rif": "Monts",
    "Raf": "Monts",
}
DELAYS = [
    timedelta(0),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
    timedelta(days=20),
]
UNIT_PRICES = [6250.0, 6250.01, 37.5, 0.0, -9.0, None]
NUMERIC_STRINGS = [
    "8.5e1",
    " 90.\t",
    ".5",
    "+3",
    "03",
    "12d",
    "1 200",
    "85,5",
    "0x50",
    "٩٥",
    "1e999",
    "Infinity",
    "N/A",
]


def write_edge_case_tables(directory, seed=7, num_rows=600):
    rng = random.Random(seed)
    tables = {
        schema.EXPORT: [
            [row_id * 977 - 5000, *_generate_listing(rng)] for row_id in range(num_rows)
        ],
        schema.FEED: _generate_feed(rng, num_rows),
        CSV_RECORDS: _generate_csv_records(rng, num_rows),
        schema.REGIONS: list(REGIONS.items()),
        **_generate_warehouse(rng, num_rows),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        arrow_schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in table.types.items()}
        )
        records = [dict(zip(table.columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema),
            directory / f"{table.name}.parquet",
            row_group_size=100,
        )


def _generate_listing(rng):
    listing_id = rng.choice(
        ["HOT"] * 10 + ["hot", "HOT ", None] + [f"A{rng.randrange(900)}"] * 17
    )
    return [
        listing_id,
        *(rng.choice(values) for values in LISTING_VALUE_CHOICES.values()),
    ]


def _generate_feed(rng, num_rows):
    messages = []
    for maj_id in rng.sample(range(10 * num_rows), num_rows):
        saved_at = datetime(2024, 3, 28) + timedelta(hours=rng.randrange(300))
        delay = rng.choice(DELAYS)
        listing = _generate_listing(rng)
        if rng.random() < 0.1:
            listing[1] = rng.choice(
                [
                    "2024-02-30",
                    "15/01/2024",
                    "2024-1-5",
                    "2024",
                    "2024-03-01 ",
                    "0000-01-01",
                ]
            )
        if messages and rng.random() < 0.1:
            messages.append([maj_id, *rng.choice(messages)[1:]])
        else:
            messages.append([maj_id, saved_at + delay, saved_at, *listing])
    return messages


def _generate_csv_records(rng, num_rows):
    def format_field(value):
        text = "" if value is None else str(value)
        if isinstance(value, float) and rng.random() < 0.1:
            text = rng.choice(NUMERIC_STRINGS)
        needs_quotes = any(char in text for char in ',"\r\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_record():
        fields = [format_field(value) for value in _generate_listing(rng)]
        return ",".join(
            rng.choice(
                [fields] * 20
                + [fields[:9], [*fields, ""], [*fields, "x", "y"], [], [" \t"]]
            )
        )

    headers = {
        "b.csv": HEADER,
        "B 2+1.csv": HEADER.upper().replace(",", " , "),
        "a%41.csv": HEADER,
    }
    exports = {
        filename: [header, *(generate_record() for _ in range(num_rows // 3))]
        for filename, header in headers.items()
    }
    exports["no rows.csv"] = [HEADER]
    return [
        [filename, index, text]
        for filename, records in exports.items()
        for index, text in enumerate(records)
    ]


def _generate_warehouse(rng, num_rows):
    choice = rng.choice
    days = [
        date(2022, 11, 1) + timedelta(day)
        for day in range(0, 200, 3)
        if not 30 <= day < 61
    ]
    dates = [
        [2 * i + 1, str(day), day.year, day.month, (day.month + 2) // 3]
        for i, day in enumerate(days)
    ]
    locations = [
        [
            3 * i,
            choice(["Casablanca", "Rabat", "Fès", "Ifrane", "", None]),
            choice(["Anfa", "", None, *"ÉZabc"]),
        ]
        for i in range(50)
    ]
    property_choices = [
        ["Appartement", "Villa", None],
        [80.0, 80.0, 150.0, 0.0, None],
        ["Petit", "Petit", "Moyen", "nan", None],
        [2, None],
        [2],
        [0],
        [2004, None],
        [22, None],
    ]
    properties = [[2 * i, *map(choice, property_choices)] for i in range(num_rows // 3)]
    dimensions = {
        schema.DIM_DATE: dates + dates[:5],
        schema.DIM_LOCATION: locations,
        schema.DIM_PROPERTY: properties,
        schema.DIM_TRANSACTION: [[2, "Vente"], [1, "Location"], [7, "Vente"]],
        schema.DIM_PRICE: [[3, "Économique"], [5, "Moyen"], [2, "Luxe"]],
    }

    def sample_foreign_key(dim_rows):
        orphan_key = max(row[0] for row in dim_rows) + 1
        return choice(
            [dim_rows[0][0]] * 7 + [choice(dim_rows)[0]] * 12 + [None, orphan_key]
        )

    facts = [
        [
            f"A{2 * i}",
            *map(sample_foreign_key, dimensions.values()),
            choice(LISTING_VALUE_CHOICES["prix"]),
            choice(UNIT_PRICES),
        ]
        for i in range(num_rows)
    ]
    return {**dimensions, schema.FACT: facts}

"""End-to-end tests of the batch ETL job on a synthetic export with hand-computed expected results."""

import csv
from pathlib import Path

import pytest

from tests.support import HEADER, collect_column, create_export, collect_sorted_rows
from zellige import cli
from zellige.errors import DataQualityError, MissingInputError, SchemaError, StageError
from zellige.plans import warehouse
from zellige.plans.cleaning import clean, run_cleaning, write_cleaned
from zellige.plans.etl import run_etl
from zellige.plans.rules import STANDARD_RULES
from zellige.plans.schema import (
    CLEANED_TABLE,
    DERIVED_COLUMNS,
    DIMENSIONS,
    EXPORT,
    FACT,
    LISTING_COLUMNS,
    NAMESPACE,
    QUARANTINE,
    STAGING_TABLE,
)
from zellige.plans.staging import OVERLONG_TABLE
from zellige.plans.star import Star
from zellige.queries import audits, profiling
from zellige.sources.tables import TableFolder

EXPORTS = {
    "1.csv": [
        HEADER.upper().replace(",", " ,"),
        "L1,2024-03-10,Bel appartement,casa,Maarif,Appartement,Vente,500000,80,2,1,2,2004",
        "L2,2024-01-05,Appartement calme,casa,Anfa,Appartement,sale,9e5,80,2,2,3,2005",
        "L9,2024-01-05,A title, with a comma,casa,Anfa,Appartement,sale,900000,80,2,2,3,2005",
        "L3,N/A,Villa ou appartement,casa,,,,50000,150,deux",
    ],
    "2.csv": [
        HEADER,
        "L1,2023-06-01,Bel appartement,casa,Maarif,Appartement,Vente,1,80,2,1,2,2004",
        "L4,2024-04-20,Villa meublée,Fez,,VILLA,louer,8000,160,3,2,0,",
        "L5,2024-12-31,Palais,Rabat,Souissi,Villa,Vente,90000000,200,3,3,0,2020",
        "L6,2024-02-14,Bureau centre,Rabat,Agdal,bureau,,,60,1,1,1,2010",
    ],
}
FACTS = [
    ("L1", 2, 2, 1, 1, 1, 500000.0, 6250.0),
    ("L2", 1, 1, 1, 1, 1, 900000.0, 11250.0),
    ("L3", 4, 1, 4, 1, 3, 50000.0, 333.33),
    ("L4", 3, 3, 3, 2, 2, 8000.0, 50.0),
]


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inbox")
    for filename, lines in EXPORTS.items():
        (input_dir / filename).write_text("\n".join(lines), encoding="utf-8")
    return str(input_dir)


@pytest.fixture(scope="module")
def finished(spark, inbox, tmp_path_factory):
    """Return the output folder of an ETL run that was retried after the fact table write failed."""
    output = TableFolder(spark, str(tmp_path_factory.mktemp("output")))
    original_replace = TableFolder.replace

    def fail_on_fact_write(folder, name, df):
        if name == FACT.name:
            raise OSError("the disk is full")
        return original_replace(folder, name, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StageError, match="'warehouse' failed: the disk is full"
    ):
        patch.setattr(TableFolder, "replace", fail_on_fact_write)
        run_etl(spark, inbox, output.root)
    reports = run_etl(spark, inbox, output.root)
    assert [(report.stage, report.rows) for report in reports] == [
        ("staging", 7),
        ("cleaning", 4),
        ("warehouse", 4),
    ]
    assert collect_sorted_rows(spark.table(f"{NAMESPACE}.{FACT.name}")) == FACTS
    return output


def test_cleaned_listings(finished):
    cleaned_df = finished.read(CLEANED_TABLE)
    assert collect_sorted_rows(cleaned_df.select(LISTING_COLUMNS).drop("titre")) == [
        (
            "L1",
            "2024-03-10",
            "Casablanca",
            "Maarif",
            "Appartement",
            "Vente",
            500000.0,
            80.0,
            2,
            1,
            2,
            2004,
        ),
        (
            "L2",
            "2024-01-05",
            "Casablanca",
            "Anfa",
            "Appartement",
            "Vente",
            900000.0,
            80.0,
            2,
            2,
            3,
            2005,
        ),
        (
            "L3",
            "2024-12-31",
            "Casablanca",
            "Anfa",
            "Appartement",
            "Vente",
            50000.0,
            150.0,
            2,
            2,
            2,
            2004,
        ),
        (
            "L4",
            "2024-04-20",
            "Fès",
            None,
            "Villa",
            "Location",
            8000.0,
            160.0,
            3,
            2,
            0,
            2005,
        ),
    ]
    assert collect_sorted_rows(cleaned_df.select("annonce_id", *DERIVED_COLUMNS)) == [
        ("L1", 6250.0, 22, "Moyen", "Petit", 2024, 3, 1),
        ("L2", 11250.0, 21, "Moyen", "Petit", 2024, 1, 1),
        ("L3", 333.33, 22, "Économique", "Moyen", 2024, 12, 4),
        ("L4", 50.0, 21, "Haut standing", "Grand", 2024, 4, 2),
    ]


def test_cleaned_csv_excludes_helper_columns(finished):
    part_files = Path(finished.root, f"{CLEANED_TABLE}.csv").glob("*.csv")
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]
    assert [list(row) for row in rows] == [LISTING_COLUMNS + DERIVED_COLUMNS] * 4


def test_star_schema_and_quarantine(finished):
    star = Star.stored(finished.subfolder(NAMESPACE))
    assert collect_sorted_rows(star.read(FACT)) == FACTS
    assert [star.read(dimension).count() for dimension in DIMENSIONS] == [4, 3, 4, 2, 3]
    assert collect_sorted_rows(finished.subfolder(QUARANTINE).read(OVERLONG_TABLE)) == [
        ("1.csv", EXPORTS["1.csv"][3])
    ]


def test_warehouse_load_is_idempotent(finished):
    result = warehouse.load_warehouse(finished)
    assert collect_sorted_rows(result.star.read(FACT)) == FACTS
    assert [check["passed"] for check in result.checks] == [True] * 8


def test_invalid_star_schema_does_not_overwrite_tables(finished, monkeypatch):
    stored_star = Star.stored(finished.subfolder(NAMESPACE))
    duplicated_star = Star(
        lambda table: stored_star.read(table).union(stored_star.read(table))
    )
    monkeypatch.setattr(
        warehouse, "build_star", lambda listings, rules: duplicated_star
    )
    with pytest.raises(DataQualityError, match="primary keys"):
        warehouse.load_warehouse(finished)
    assert (
        collect_sorted_rows(Star.stored(finished.subfolder(NAMESPACE)).read(FACT))
        == FACTS
    )


def test_cli_logs_failed_stage_and_exits_nonzero(spark, inbox, folder, caplog):
    assert cli.main(["etl", f"{inbox}/absent", folder.root], spark) == 1
    assert "stage 'staging' failed" in caplog.text and "does not exist" in caplog.text


def test_quality_gate_blocks_load_in_strict_mode(spark, inbox, folder, caplog):
    assert cli.main(["etl", inbox, folder.root, "--strict"], spark) == 1
    assert "missing_date" in caplog.text
    assert folder.has(STAGING_TABLE) and not folder.has(CLEANED_TABLE)


def test_etl_with_extra_columns_custom_date_format_and_corrected_rules(
    spark, tmp_path, folder
):
    lines = [
        f" Agence ,{HEADER}",
        "Atlas,A,15/01/2024,,Rabat,,Villa,Vente,1,0,2,1,1,2000",
        "Rif,B,16/01/2024,,Rabat,,Villa,Vente,1,0,2,1,5,2000",
        "Rif,C,17/01/2024,,,,Villa,Vente,1,0,2,1,5,1980",
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    options = ["--corrected", "--date-pattern", "dd/MM/yyyy"]
    assert (
        cli.main(["etl", str(tmp_path / "export.csv"), folder.root, *options], spark)
        == 0
    )
    star = Star.stored(folder.subfolder(NAMESPACE))
    facts_df = star.flat().select(
        "annonce_id", "date_publication", "etage", "cat_surface"
    )
    assert collect_sorted_rows(facts_df) == [
        ("A", "2024-01-15", 1, None),
        ("B", "2024-01-16", 5, None),
    ]
    quarantined_df = folder.subfolder(QUARANTINE).read(warehouse.UNLOADABLE_TABLE)
    assert collect_sorted_rows(
        quarantined_df.select("agence", "annee_construction", "null_columns")
    ) == [("Rif", 1980, "ville")]


def test_imported_exports_can_be_profiled_and_audited(spark, inbox, folder):
    assert cli.main(["import", inbox, folder.root], spark) == 0
    area_profile_df = profiling.profile_describe(spark, folder.root).filter(
        "column_name = 'surface'"
    )
    stats_df = area_profile_df.select(
        "value_count", "minimum", "q1", "median", "q3", "maximum"
    )
    assert collect_sorted_rows(stats_df) == [(7, 60, 80, 80, 155, 200)]
    outcomes = collect_column(
        audits.row_reconciliation(spark, folder.root), "outcome", "row_id"
    )
    assert outcomes == [
        "loaded",
        "loaded",
        "loaded",
        "duplicate",
        "loaded",
        "outlier",
        "outlier",
    ]


def test_extra_column_types_are_inferred_across_all_files(spark, tmp_path, folder):
    (tmp_path / "inbox").mkdir()
    for filename, extras in {"a.csv": "7,7,7,7", "b.csv": "-8,0.5,,x"}.items():
        (tmp_path / "inbox" / filename).write_text(
            f"Vues,note,no.lot,code,{HEADER}\n{extras},{filename}"
        )
    assert cli.main(["import", str(tmp_path / "inbox"), folder.root], spark) == 0
    extras = folder.read(EXPORT.name).drop(*EXPORT.columns)
    assert extras.dtypes == [
        ("vues", "bigint"),
        ("note", "double"),
        ("no.lot", "double"),
        ("code", "string"),
    ]
    assert collect_sorted_rows(extras) == [(-8, 0.5, None, "x"), (7, 7.0, 7.0, "7")]


def test_standard_rules_overwrite_construction_year_when_city_is_null(spark):
    export_df = create_export(
        spark,
        [{"annee_construction": 2000.0}, {"ville": None, "annee_construction": 1980.0}],
    )
    assert collect_column(
        clean(export_df, STANDARD_RULES), "annee_construction", "row_id"
    ) == [2000, 2000]


def test_invalid_date_fails_before_any_write(spark, folder):
    with pytest.raises(DataQualityError, match="2024-02-30"):
        run_cleaning(
            create_export(spark, [{}, {"date_publication": "2024-02-30"}]), folder
        )
    assert not Path(folder.root).exists()


def test_invalid_date_in_dropped_duplicate_is_ignored(spark):
    export_df = create_export(
        spark,
        [{}, {"annonce_id": "A1", "date_publication": "hier"}, {"prix": float("nan")}],
    )
    assert collect_column(
        clean(export_df.withColumnRenamed("ville", " Ville ")), "ville", "row_id"
    ) == ["Rabat"]


def test_cleaning_requires_all_listing_columns(spark):
    with pytest.raises(SchemaError, match="etage"):
        clean(create_export(spark, [{}]).drop("etage"))


def test_warehouse_load_requires_cleaned_table(folder):
    with pytest.raises(MissingInputError, match=CLEANED_TABLE):
        warehouse.load_warehouse(folder)


def test_undated_exports_are_quarantined_or_fail_in_strict_mode(spark, folder):
    write_cleaned(create_export(spark, [{"date_publication": None}] * 2), folder)
    with pytest.raises(DataQualityError, match="date_publication"):
        warehouse.load_warehouse(folder, strict=True)
    assert not Path(folder.root, NAMESPACE).exists()
    result = warehouse.load_warehouse(folder)
    assert (result.loaded, result.quarantined) == (0, 2)

from pathlib import Path

import pytest

from tests.support import create_export, collect_sorted_rows
from zellige import cli
from zellige.errors import DataQualityError, MissingInputError, SchemaError
from zellige.plans.repair import BROKEN_FACTS_TABLE
from zellige.plans.schema import FACT, NAMESPACE, QUARANTINE, STAR_TABLES
from zellige.plans.staging import run_quality_gate
from zellige.queries import checks, dashboards
from zellige.sources.tables import TableFolder


@pytest.mark.parametrize(
    "check",
    [
        checks.staging_quality_gate,
        checks.enforce_primary_key,
        checks.enforce_foreign_keys,
    ],
)
def test_strict_checks_raise_with_examples(spark, awkward_dir, check):
    with pytest.raises(DataQualityError, match="for example"):
        check(spark, awkward_dir, strict=True)


def test_every_row_is_either_valid_or_rejected(spark, awkward_dir, folder):
    with pytest.raises(DataQualityError):
        checks.enforce_not_null(spark, awkward_dir, folder.root, strict=True)
    assert not Path(folder.root).exists()

    checks.enforce_not_null(spark, awkward_dir, folder.root)
    for table in STAR_TABLES:
        valid_df, rejected_df = (
            folder.subfolder(status).read(table) for status in ("valid", "rejected")
        )
        assert (
            valid_df.count() + rejected_df.count()
            == TableFolder(spark, awkward_dir).read(table).count()
        )
        assert valid_df.dropna(subset=table.required).count() == valid_df.count()


def test_repair_accounts_for_all_facts_and_drops_unused_dimension_members(
    spark, awkward_dir, folder
):
    valid_df = checks.warehouse_repair(spark, awkward_dir, folder.root)
    quarantined_df = folder.subfolder(QUARANTINE).read(BROKEN_FACTS_TABLE)
    original_df = TableFolder(spark, awkward_dir).read(FACT)
    assert collect_sorted_rows(
        valid_df.select(FACT.key).union(quarantined_df.select(FACT.key))
    ) == collect_sorted_rows(original_df.select(FACT.key))
    assert checks.unused_dimension_members(
        spark, folder.subfolder(NAMESPACE).root
    ).isEmpty()


def test_quality_gate_passes_valid_rows_and_requires_all_columns(spark):
    export_df = create_export(spark, [{}, {"prix": 0.0}])
    assert [
        rule["passed"] for rule in run_quality_gate(export_df, strict=True).collect()
    ] == [True] * 8
    with pytest.raises(SchemaError, match="titre"):
        run_quality_gate(export_df.drop("titre"))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="dim_date"):
        dashboards.listing_trend(spark, str(tmp_path))


def test_cli_runs_query_and_writes_result(spark, awkward_dir, folder, capsys):
    assert (
        cli.main(
            ["query", "quality_report", awkward_dir, "--output", folder.root], spark
        )
        == 0
    )
    assert "DIM_DATE — doublons" in capsys.readouterr().out
    assert folder.subfolder("results").read("quality_report").count() == 8

"""Test atomic warehouse publishing: each job fails after every table write, with new input and an existing output."""

from datetime import datetime

import pytest

from tests.support import create_export, create_feed, collect_sorted_rows
from zellige.plans.changes import find_changed_listings
from zellige.plans.cleaning import write_cleaned
from zellige.plans.repair import repair_warehouse
from zellige.plans.schema import DIM_LOCATION, FACT, NAMESPACE, STAR_TABLES
from zellige.plans.star import Star
from zellige.plans.updates import merge_updates
from zellige.plans.warehouse import load_warehouse, publish_star
from zellige.sources.tables import TableFolder
from zellige.sources.versions import VersionStore
from zellige.streaming.warehouse import StreamingWarehouse

OLD = [("A1", "Agadir"), ("A2", "Rabat")]
NEW = [("A1", "Tanger"), ("A2", "Agadir")]


def collect_listing_cities(star):
    return collect_sorted_rows(star.listings("ville").select("annonce_id", "ville"))


def loaded(spark, path, listings):
    output = TableFolder(spark, str(path))
    write_cleaned(
        create_export(spark, [{"ville": city} for _, city in listings]), output
    )
    load_warehouse(output)
    return output


@pytest.fixture(scope="module")
def old(spark, tmp_path_factory):
    return loaded(spark, tmp_path_factory.mktemp("old"), OLD)


@pytest.fixture(scope="module")
def new(spark, tmp_path_factory):
    return loaded(spark, tmp_path_factory.mktemp("new"), NEW)


def full_load(source, output):
    output.replace("cleaned_annonces", source.read("cleaned_annonces"))
    load_warehouse(output)


def merge(source, output):
    merge_updates(source.subfolder(NAMESPACE), create_feed(source.spark, []), output)


def repair(source, output):
    repair_warehouse(source.subfolder(NAMESPACE), output)


def snapshot(source, output):
    warehouse = StreamingWarehouse(source.subfolder("live"))
    warehouse.snapshot(output)


@pytest.mark.parametrize("job", [full_load, merge, repair, snapshot])
def test_warehouse_is_published_atomically(old, new, folder, job):
    StreamingWarehouse(new.subfolder("live")).copy_from(new.subfolder(NAMESPACE))
    version_store = VersionStore(folder.subfolder(NAMESPACE))
    publish_star(version_store.folder, Star.stored(old.subfolder(NAMESPACE)))
    initial_version = version_store.current()
    original_replace = TableFolder.replace
    version_after_write = {}

    def write_then_crash(target, name, df):
        write_result = original_replace(target, name, df)
        if name not in {table.name for table in STAR_TABLES}:
            return write_result
        version_after_write[name] = version_store.current()
        raise OSError("the power is gone")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="the power is gone"
    ):
        patch.setattr(TableFolder, "replace", write_then_crash)
        job(new, folder)
    assert version_after_write == {table.name: initial_version for table in STAR_TABLES}
    reader = Star.stored(version_store.folder)
    assert collect_listing_cities(reader) == OLD

    job(new, folder)
    assert collect_listing_cities(reader) == OLD
    assert [
        collect_listing_cities(Star.stored(version))
        for version in version_store.published()
    ] == [NEW, OLD]


def test_catalog_switches_all_tables_atomically(spark, old, new, monkeypatch):
    query = f"SELECT annonce_id, ville FROM shown.{FACT.name} JOIN shown.{DIM_LOCATION.name} USING (localisation_id)"
    VersionStore(old.subfolder(NAMESPACE)).register("shown", [FACT, DIM_LOCATION])
    original_sql, query_results = spark.sql, []

    def run_then_read(statement):
        result_df = original_sql(statement)
        query_results.append(collect_sorted_rows(original_sql(query)))
        return result_df

    monkeypatch.setattr(spark, "sql", run_then_read)
    VersionStore(new.subfolder(NAMESPACE)).register("shown", [FACT, DIM_LOCATION])
    assert query_results == [OLD] * (len(query_results) - 1) + [NEW]


def test_in_place_merge_publishes_version_that_can_be_diffed_against_previous(
    spark, old, folder
):
    version_store = VersionStore(folder.subfolder(NAMESPACE))
    publish_star(version_store.folder, Star.stored(old.subfolder(NAMESPACE)))
    payloads = [
        {"annonce_id": "A1", "prix": 880_000.0},
        {"annonce_id": "A2"},
        {"annonce_id": "A3"},
    ]
    messages = [
        {"maj_id": n, "modifie_le": datetime(2024, 4, 1), **payload}
        for n, payload in enumerate(payloads)
    ]
    merge_updates(version_store.folder, create_feed(spark, messages), folder)
    after, before = map(Star.stored, version_store.published())
    assert collect_sorted_rows(find_changed_listings(before, after)) == [
        ("A1", "changed", "ville,prix,prix_m2", 800_000.0, 880_000.0),
        ("A3", "added", None, None, 800_000.0),
    ]

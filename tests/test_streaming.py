"""Test streaming jobs with out-of-order input across micro-batches, mid-batch failures and restarts."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    create_export,
    create_feed,
    collect_sorted_rows,
)
from zellige import cli
from zellige.errors import SchemaError
from zellige.plans.schema import (
    DIM_LOCATION,
    DIM_PROPERTY,
    DIMENSIONS,
    FACT,
    FEED,
    NAMESPACE,
    STAGING_TABLE,
)
from zellige.plans.star import Star
from zellige.queries import inputs, streams_sql
from zellige.queries.cleaning_sql import STAGED_RECORDS
from zellige.queries.updates_sql import MERGED_FACTS, PREPARED_MESSAGES
from zellige.sources.tables import TableFolder
from zellige.streaming import summaries
from zellige.streaming.batches import BatchPartitionedTable, stream_table
from zellige.streaming.ingest import StagingStream
from zellige.streaming.screening import ScreeningStream
from zellige.streaming.warehouse import StreamingWarehouse

CURRENT_FACTS_SQL = f"SELECT * EXCLUDE (action) FROM ({MERGED_FACTS})"


@pytest.fixture(scope="module")
def inbox(spark, awkward_dir, tmp_path_factory):
    """Write the feed as three files, each spanning its full time range."""
    folder = TableFolder(spark, str(tmp_path_factory.mktemp("feed")))
    folder.replace(FEED.name, inputs.feed(spark, awkward_dir).repartition(3, "maj_id"))
    return folder


@pytest.fixture
def feed(inbox):
    return stream_table(inbox, FEED, files_per_batch=1)


@contextmanager
def crashing_after(table_name, batch):
    """Fail the stream after it writes `table_name` for `batch`, but before Spark commits that batch."""
    original_write = BatchPartitionedTable.write

    def write_then_crash(table, batch_id, df):
        original_write(table, batch_id, df)
        if (table.name, batch_id) == (table_name, batch):
            raise OSError("the power is gone")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the power is gone"
    ):
        patch.setattr(BatchPartitionedTable, "write", write_then_crash)
        yield


@pytest.mark.parametrize(
    ("summary", "sql"),
    [
        (summaries.FIRST_MESSAGES, streams_sql.FIRST_MESSAGES),
        (summaries.CITY_DAILY_KPIS, streams_sql.CITY_DAILY_KPIS),
        (summaries.DAILY_QUALITY, streams_sql.DAILY_QUALITY),
    ],
    ids=["first_messages", "city_daily_kpis", "daily_quality"],
)
def test_summaries_count_each_message_exactly_once(
    feed, folder, awkward_dir, summary, sql
):
    assert summary.read(folder).isEmpty()
    with crashing_after(summary.name, batch=1):
        summary.start(feed, folder).awaitTermination()
    summary.start(feed, folder).awaitTermination()
    assert_matches_sql(summary.read(folder), sql, awkward_dir)


def test_resent_versions_are_deduplicated_before_reaching_state_store(spark, folder):
    message_df = create_feed(
        spark, [{"maj_id": 1, "modifie_le": datetime(2024, 1, 1), "surface": None}]
    )
    folder.replace(
        FEED.name,
        message_df.withColumn(
            "maj_id", F.expr("explode(sequence(1L, 5000L))")
        ).coalesce(1),
    )
    query = summaries.CITY_DAILY_KPIS.start(stream_table(folder, FEED), folder)
    query.awaitTermination()
    (dedup_state,) = [
        state
        for state in query.recentProgress[0].stateOperators
        if state.operatorName == "dedupe"
    ]
    assert (
        dedup_state.numRowsUpdated,
        dedup_state.customMetrics["numDroppedDuplicateRows"],
    ) == (1, 0)
    assert collect_sorted_rows(
        summaries.CITY_DAILY_KPIS.read(folder).select("versions", "avg_surface")
    ) == [(1, None)]


def test_screening_reuses_initial_statistics_after_restart(
    spark, feed, folder, awkward_dir
):
    stream = ScreeningStream(folder)
    stream.take_statistics(inputs.read_export(spark, awkward_dir))
    with crashing_after(stream.screened.name, batch=1):
        stream.start(feed).awaitTermination()

    restarted_stream = ScreeningStream(folder)
    restarted_stream.take_statistics(create_export(spark, [{}]))
    restarted_stream.start(feed).awaitTermination()
    screened_df = restarted_stream.screened.read().select(
        "maj_id", "quartier", "nb_chambres", "keep"
    )
    assert_matches_sql(screened_df, streams_sql.SCREENED_MESSAGES, awkward_dir)


def test_files_are_staged_exactly_once_regardless_of_arrival_time(
    spark, tmp_path, folder, awkward_dir
):
    records = pd.read_parquet(f"{awkward_dir}/annonces_csv.parquet").sort_values("rang")
    *early_files, late_file = (
        records.groupby("fichier")["contenu"].agg("\n".join).items()
    )
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    for name, text in early_files:
        (landing_dir / name).write_bytes(text.encode())
    with crashing_after(STAGING_TABLE, batch=1):
        StagingStream(folder).start(
            str(landing_dir), files_per_batch=2
        ).awaitTermination()

    (landing_dir / late_file[0]).write_bytes(late_file[1].encode())
    assert cli.main(["ingest", str(landing_dir), folder.root], spark) == 0
    stream = StagingStream(folder)
    assert_matches_sql(
        stream.staged.read(),
        f"SELECT * EXCLUDE (position) FROM ({STAGED_RECORDS})",
        awkward_dir,
    )
    data_records = records[
        (records["rang"] > 0) & (records["contenu"].str.strip(" \t") != "")
    ]
    assert stream.staged.read().count() + stream.overlong.read().count() == len(
        data_records
    )


def test_streaming_warehouse_recovers_from_failures_before_and_after_commit(
    spark, feed, inbox, folder, awkward_dir, tmp_path
):
    for table, batch_id in ((DIM_PROPERTY, 1), (FACT, 1)):
        warehouse = StreamingWarehouse(folder)
        warehouse.copy_from(TableFolder(spark, awkward_dir))
        with crashing_after(table.name, batch_id):
            warehouse.start(feed).awaitTermination()
    assert cli.main(["follow", awkward_dir, inbox.root, folder.root], spark) == 0

    assert_matches_sql(warehouse.star().flat(), CURRENT_FACTS_SQL, awkward_dir)
    rejected_sql = f"""SELECT annonces_maj.*, reject_reason FROM annonces_maj JOIN ({PREPARED_MESSAGES}) USING (maj_id)
        WHERE reject_reason IS NOT NULL"""
    assert_matches_sql(warehouse.rejected.read(), rejected_sql, awkward_dir)
    for dimension in DIMENSIONS:
        new_members = collect_sorted_rows(
            warehouse.star()
            .read(dimension)
            .exceptAll(inputs.star(spark, awkward_dir).read(dimension))
        )
        assert (
            len({member[0] for member in new_members})
            == len({member[1:] for member in new_members})
            == len(new_members)
        )

    snapshot = TableFolder(spark, str(tmp_path / "snapshot"))
    assert cli.main(["snapshot", folder.root, snapshot.root], spark) == 0
    assert_matches_sql(
        Star.stored(snapshot.subfolder(NAMESPACE)).flat(),
        CURRENT_FACTS_SQL,
        awkward_dir,
    )


def test_later_batches_read_only_recent_partitions_and_skip_max_id_scan(
    spark, folder, awkward_dir, monkeypatch
):
    warehouse = StreamingWarehouse(folder, fold_every=2)
    warehouse.copy_from(TableFolder(spark, awkward_dir))
    for batch_id in range(6):
        message = {
            "maj_id": batch_id,
            "annonce_id": f"N{batch_id % 4}",
            "ville": f"Town {batch_id}",
        }
        warehouse.merge_batch(
            create_feed(
                spark, [{**message, "modifie_le": datetime(2024, 1, 9 - batch_id % 5)}]
            ),
            batch_id,
        )
        monkeypatch.setattr("zellige.streaming.warehouse.greatest_id", None)
    listings_df = warehouse.star().listings("ville").where("annonce_id LIKE 'N%'")
    assert collect_sorted_rows(listings_df.select("ville")) == [
        ("Town 0",),
        ("Town 2",),
        ("Town 3",),
        ("Town 5",),
    ]
    for table in (FACT, DIM_LOCATION):
        df = warehouse.star().read(table)
        assert {
            Path(path).parent.name for path in df.inputFiles() if "batch=" in path
        } == {"batch=4", "batch=5"}
        assert df.count() == df.select(table.key).distinct().count()


def test_feed_with_missing_column_raises_schema_error(spark, folder):
    folder.replace(
        FEED.name,
        create_feed(spark, [{"maj_id": 1, "modifie_le": datetime(2024, 1, 1)}]).drop(
            "ville"
        ),
    )
    with pytest.raises(SchemaError, match="ville"):
        stream_table(folder, FEED)


def test_readers_skip_partially_written_batch(spark, folder):
    table = BatchPartitionedTable(folder, "numbers", "id bigint")
    for batch_id in (2, 10):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    Path(folder.path("numbers"), "batch=11", "_temporary").mkdir(parents=True)
    assert table.batches() == [2, 10]
    assert collect_sorted_rows(table.read()) == [(2,), (10,)]


def test_current_skips_batches_before_latest_full_snapshot(spark, folder):
    table = BatchPartitionedTable(
        folder, "totals", "id bigint, total int", full_copy_every=2
    )
    for batch_id in range(6):
        table.update(
            batch_id,
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS total"
            ),
            ["id"],
        )
    current_df = table.current(["id"])
    assert collect_sorted_rows(current_df) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
    ]
    assert {Path(path).parent.name for path in current_df.inputFiles()} == {
        "batch=4",
        "batch=5",
    }

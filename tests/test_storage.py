from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import collect_sorted_rows
from zellige.errors import ConfigurationError, MissingInputError, SchemaError
from zellige.operators.columns import create_literal_df
from zellige.session import run_concurrently
from zellige.sources.scratch import new_scratch_path, materialize, scratch_scope


def test_replace_overwrites_schema_and_append_matches_columns_by_name(spark, folder):
    folder.replace("t", spark.range(5))
    assert (
        folder.replace(
            "t", create_literal_df(spark, [("a", 1)], "name string, size bigint")
        ).count
        == 1
    )
    assert (
        folder.append(
            "t", create_literal_df(spark, [(2, "b")], "size int, name string")
        ).count
        == 1
    )
    assert collect_sorted_rows(folder.read("t")) == [("a", 1), ("b", 2)]
    with pytest.raises(SchemaError):
        folder.append("t", spark.range(1))


def test_reading_missing_or_partially_written_table_raises(folder):
    Path(folder.path("interrupted"), "_temporary").mkdir(parents=True)
    for name in ("absent", "interrupted"):
        with pytest.raises(MissingInputError, match=name):
            folder.read(name)


def test_scratch_scope_deletes_only_its_own_directories(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
    assert [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (unscoped_df, scoped_df)
    ] == [True, False]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "scratch").startswith(
        "hdfs:///shared/zellige-scratch-"
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(sparkContext=cluster_context, conf={}), "scratch"
        )

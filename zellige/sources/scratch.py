"""Scratch storage for intermediate results in the shared `spark.checkpoint.dir` directory.

A result reused by several steps is written once as Parquet. It then survives executor loss,
supports column pruning in downstream steps, and has accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from zellige.errors import ConfigurationError
from zellige.session import is_local_mode, setting_by_default
from zellige.sources.files import resolve_hadoop_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/zellige-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and read them back to truncate their lineage."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(
        write_scratch(spark, rows.write.format("parquet"))
    )


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete its intermediate scratch directories and shuffle files."""
    path = new_scratch_path(spark, "scratch")
    with scratch_scope(spark), setting_by_default(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df = compute()
        df.write.parquet(path)
    _register_cleanup(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def write_scratch(spark: SparkSession, writer: DataFrameWriter) -> str:
    """Write to a new directory, deleted when the enclosing `scratch_scope` (or, without one, the application) exits."""
    path = new_scratch_path(spark, "scratch")
    writer.save(path, mode="errorifexists")
    _register_cleanup(spark, path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Use for jobs that persist their results elsewhere."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def _register_cleanup(spark: SparkSession, path: str) -> None:
    scratch_paths = _scoped_scratch_paths.get()
    if scratch_paths is None:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    else:
        scratch_paths.append(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="zellige-"))
    return sc.getCheckpointDir()

"""Helpers for building test DataFrames and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb

from zellige.operators.columns import create_literal_df
from zellige.plans.schema import EXPORT, FEED, LISTING_COLUMNS

# Disable automatic broadcast joins and shuffle partition coalescing. Use an unusual time zone and
# non-ANSI casts to verify that results do not depend on those settings.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.ansi.enabled": "false",
}

HEADER = ",".join(LISTING_COLUMNS)

# A synthetic listing that passes every validation rule.
DEFAULT_LISTING = {
    "annonce_id": "A",
    "date_publication": "2024-03-10",
    "titre": "Bel appartement",
    "ville": "Rabat",
    "quartier": "Agdal",
    "type_bien": "Appartement",
    "transaction": "Vente",
    "prix": 800_000.0,
    "surface": 80.0,
    "nb_chambres": 2.0,
    "nb_salles_bain": 1.0,
    "etage": 2.0,
    "annee_construction": 2004.0,
}


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def create_export(spark, row_overrides):
    """Create an export with one default listing per dict of column overrides, each with its own ID."""
    listings = [
        {**DEFAULT_LISTING, "row_id": row_id, "annonce_id": f"A{row_id}", **overrides}
        for row_id, overrides in enumerate(row_overrides, start=1)
    ]
    return create_literal_df(
        spark,
        [[row[column] for column in EXPORT.columns] for row in listings],
        EXPORT.schema,
    )


def create_feed(spark, row_overrides):
    """Create a feed with one message per dict of overrides, which must include `maj_id` and `modifie_le`."""
    messages = [
        {**DEFAULT_LISTING, "recu_le": overrides["modifie_le"], **overrides}
        for overrides in row_overrides
    ]
    return create_literal_df(
        spark,
        [[row[column] for column in FEED.columns] for row in messages],
        FEED.schema,
    )


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_column(df, column, by):
    return [row[column] for row in df.orderBy(by).collect()]


def assert_same_rows(df, expected):
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(_values_match(*values) for values in zip(*pair, strict=True))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as (got, expected) {mismatches[0]}"


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        cursor = connection.execute(sql)
        assert df.columns == [column[0] for column in cursor.description]
        assert_same_rows(df, cursor.fetchall())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_metrics(df):
    """Execute `df` and return the column names and number of records written for each shuffle."""
    df.collect()
    shuffles = {}
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles[node.id()] = (set(node.schema().fieldNames()), records_written)
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return list(shuffles.values())


def count_spark_jobs(spark, action):
    """Run `action` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def _sort_rows(rows):
    rows = [tuple(row) for row in rows]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        return [
            (row[i] is None, row[i])
            for i in sorted(range(len(row)), key=float_indices.__contains__)
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected

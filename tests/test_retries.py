"""Check that retrying partially completed tasks does not affect results or reported row counts."""

import pytest
from pyspark import TaskContext

from tests.support import collect_sorted_rows, settings
from zellige.operators.ordering import add_row_numbers
from zellige.operators.quantiles import ColumnQuantiles, compute_column_quantiles


@pytest.fixture
def flaky_numbers(spark):
    """Yield a DataFrame of ids 0 to 1,000 whose tasks fail on their first attempt after emitting some rows."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is lost")

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        yield spark.range(0, 1001, numPartitions=2).mapInArrow(
            fail_first_attempt, "id bigint"
        )


def test_written_rows_are_counted_once(flaky_numbers, folder):
    write_result = folder.replace("numbers", flaky_numbers)
    assert write_result.count == write_result.rows.count() == 1001


def test_retries_do_not_affect_row_numbers_or_quantiles(flaky_numbers, as_on_a_cluster):
    assert collect_sorted_rows(
        add_row_numbers(flaky_numbers, ["id"], "position", start=0)
    ) == [(n, n) for n in range(1001)]
    assert compute_column_quantiles(flaky_numbers, ["id"], {"median": 0.5}) == {
        "id": ColumnQuantiles(1001, {"median": 500})
    }

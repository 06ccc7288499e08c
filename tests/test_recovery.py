"""Tests that jobs with intermediate counts, iterations or writes give the same results after shuffle recomputation."""

import pytest

from tallygrid.catalog import list_jobs
from tests.lost_hosts import simulate_shuffle_file_loss, losing_shuffle_files
from tests.support import run_ahead, sample_dir


def test_shuffle_file_loss_triggers_recomputation(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    shuffled_df = spark.range(10).mapInArrow(count_rows, "id bigint").distinct()
    expected = sorted(shuffled_df.collect())
    assert sorted(shuffled_df.collect()) == expected and rows_read.value == 10
    simulate_shuffle_file_loss(spark)
    assert sorted(shuffled_df.collect()) == expected and rows_read.value == 20


@pytest.fixture(scope="module")
def runs(request, spark):
    def run_job(job: str):
        return list_jobs()[job](spark, sample_dir("sf0.001")).toArrow()

    with losing_shuffle_files(spark, every_seconds=2), run_ahead(
        request, run_job
    ) as futures:
        yield futures

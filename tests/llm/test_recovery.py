"""Test that corpus operators return the same results when Spark must recompute their shuffles."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallygrid.llm.corpus import read_corpus
from tallygrid.llm.manifest import Manifest, proof_digest
from tallygrid.llm.queries import (
    benchmark_matches,
    exact_duplicate_groups,
    packed_pieces,
    shuffled_shards,
)
from tests.lost_hosts import losing_shuffle_files
from tests.support import rows, sample_dir


def audited_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus(spark, data_dir)
    return Manifest.build(docs).audit(docs).withColumn("proof", proof_digest())


@pytest.mark.parametrize(
    "query",
    [
        shuffled_shards,
        benchmark_matches,
        audited_manifest,
        exact_duplicate_groups,
        packed_pieces,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, query):
    expected = rows(query(spark, sample_dir("sf0.01")))
    with losing_shuffle_files(spark, every_seconds=0.05):
        assert rows(query(spark, sample_dir("sf0.01"))) == expected

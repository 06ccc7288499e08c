"""Tests for deduplication with the extendible hash index, using a group-by on text as the reference."""

import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallygrid.llm.dedup import (
    MAX_DEPTH,
    HashDirectory,
    TextIndex,
    drop_exact_duplicates,
)
from tallygrid.llm.queries import exact_duplicate_groups
from tallygrid.sqlspec import load_sql
from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, documents, generate_text
from tests.support import assert_tables_equal, rows, sample_dir, settings

RECORDS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Ärger", "ärger", "ÄRGER", "a ", "A"]
    ),
    *[(100 + n, generate_text(n % 150, 12)) for n in range(200)],
    *[(-1_000 * n, "A much copied text. " * 20) for n in range(1, 200)],
    (4, "a"),
]


def brute_force_duplicate_groups(records):
    ids_by_text = defaultdict(list)
    for doc_id, text in records:
        ids_by_text[
            (text or "").translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
        ].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids), text)
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_splits_only_overfull_buckets_and_doubles_directory_as_needed():
    loads = np.zeros(1 << MAX_DEPTH, np.int64)
    loads[[0, 1 << (MAX_DEPTH - 3), -1]] = 10
    initial_directory = HashDirectory(np.zeros(1, np.int64))
    assert initial_directory.split(loads, 30, 8).local_depths.tolist() == [0]
    assert initial_directory.split(loads, 20, 8).local_depths.tolist() == [1, 1]
    expanded_directory = initial_directory.split(loads, 10, 8)
    assert expanded_directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert expanded_directory.loads(loads).tolist() == [10, 10, 0, 0, 10, 10, 10, 10]
    assert initial_directory.split(loads, 5, 4).depth == 4


@pytest.mark.parametrize("key_bits", [63, 2])
def test_groups_are_exact_with_splits_overflow_pages_and_collisions(spark, key_bits):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        index = TextIndex.build(
            documents(spark, [*RECORDS, (None, "a")]),
            bucket_bytes=2_000,
            key_bits=key_bits,
        )
        assert rows(index.groups()) == brute_force_duplicate_groups(RECORDS)
    assert index.directory.depth > 2
    assert (
        index.entries.filter(
            "startswith(CAST(text AS STRING), 'a much copied')"
        ).count()
        > 3
    )


def test_persisted_index_can_be_extended_with_new_documents(spark, tmp_path):
    TextIndex.build(
        documents(spark, RECORDS[40:60]), tmp_path / "first", bucket_bytes=1_000
    )
    base_index = TextIndex(spark, str(tmp_path / "first"))
    extended_index = base_index.extend(
        documents(spark, RECORDS[:40] + RECORDS[60:]), bucket_bytes=1_000
    )
    assert extended_index.directory.depth > base_index.directory.depth
    assert rows(extended_index.groups()) == brute_force_duplicate_groups(RECORDS)
    assert rows(base_index.groups()) == brute_force_duplicate_groups(RECORDS[40:60])


def test_extend_writes_only_new_and_updated_entries(spark, tmp_path):
    existing_records = [(n, generate_text(n, 12)) for n in range(300)]
    new_records = [(300, generate_text(7, 12).upper()), (301, "New"), (302, None)]
    TextIndex.build(documents(spark, existing_records), bucket_bytes=6_000).extend(
        documents(spark, new_records), tmp_path / "grown"
    )
    written_df = spark.read.parquet(str(tmp_path / "grown/entries"))
    assert sorted(sorted(entry.doc_ids) for entry in written_df.collect()) == [
        [7, 300],
        [301],
        [302],
    ]
    assert rows(
        TextIndex(spark, str(tmp_path / "grown")).groups()
    ) == brute_force_duplicate_groups(existing_records + new_records)


@pytest.mark.parametrize("key_bits", [63, 5])
def test_layered_and_compacted_indexes_match_brute_force(spark, key_bits):
    initial_batch, *incremental_batches = RECORDS[::3], RECORDS[1::3], [], RECORDS[2::3]
    index = TextIndex.build(
        documents(spark, initial_batch), bucket_bytes=8_000, key_bits=key_bits
    )
    for batch in incremental_batches:
        index = index.extend(documents(spark, batch), bucket_bytes=8_000)
    compacted_index = index.compact()
    assert (len(index.earlier_layers), compacted_index.earlier_layers) == (3, [])
    assert (
        rows(index.groups())
        == rows(compacted_index.groups())
        == brute_force_duplicate_groups(RECORDS)
    )


def test_dedup_keeps_one_row_with_max_doc_id_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [(1, "Same"), (3, "SAME"), (3, "SAME"), (4, None), (2, ""), (None, "other")],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id", "text", "row") == [
        (3, "SAME", "mine"),
        (4, None, "mine"),
    ]
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_groups_match_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    expected = run_corpus_sql(load_sql("exact_duplicate_groups"), data_dir)
    assert_tables_equal(exact_duplicate_groups(spark, data_dir).toArrow(), expected)


def test_dedup_keeps_one_row_per_text_with_non_unique_doc_ids(spark):
    records = [
        (5, "a"),
        (5, "z"),
        (9, "Z"),
        (7, "É"),
        (7, "é"),
        (7, "é"),
        (3, None),
        (3, "b"),
        (2, ""),
    ]
    deduplicated_rows = (
        drop_exact_duplicates(documents(spark, records))
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(map(tuple, deduplicated_rows)) == Counter(
        [(5, "a"), (9, "Z"), (7, "É"), (7, "é"), (3, None), (3, "b")]
    )

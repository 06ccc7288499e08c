"""Test the corpus pipeline end to end on synthetic documents with injected data quality issues."""

from functools import partial

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error, when

import corpus_pipeline
from tallygrid.llm.resumable import fingerprint_files, run_stages
from tests.llm.support import documents, generate_text
from tests.support import frame, rows

SYLLABLES = ["ta ne ri so lum ka the of", "sch ü ber keit ung der ein zu"]

# Trusted documents in an unknown language (lang is null).
FOREIGN_DOC_IDS = range(300, 305)


def write_corpus(spark, data_dir, records):
    lang = when(
        ~col("doc_id").isin(3, *FOREIGN_DOC_IDS), concat(lit("lang"), col("doc_id") % 2)
    )
    docs = documents(spark, records).withColumn("lang", lang)
    docs.write.parquet(str(data_dir / "documents.parquet"))
    positive_labels = [(n, 1) for n in [None, *range(70), *FOREIGN_DOC_IDS]]
    labels = frame(spark, "doc_id bigint, quality int", [(70, None), *positive_labels])
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return docs


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean = {n: generate_text(n, 150, SYLLABLES[n % 2]) for n in range(120)}
    low_quality = {200 + n: clean[n].upper().replace(" ", "!! ") for n in range(30)} | {
        230: None,
        231: "",
    }
    low_quality[232] = generate_text(0, 150, "zq kx vv jw qq xj")
    unknown_lang = {
        n: generate_text(n, 150, "vy xwy jy qvy pyf gyv wyj") for n in FOREIGN_DOC_IDS
    }
    duplicates = {-2: clean[2].lower(), -4: clean[4]}
    near_duplicates = {406: clean[6] + " Taneri.", 407: "Berkeit. " + clean[7]}
    docs = write_corpus(
        spark,
        tmp_path,
        [
            *(
                clean | low_quality | unknown_lang | duplicates | near_duplicates
            ).items(),
            (9, clean[9]),
        ],
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out")
    remaining_ids = {doc_id for (doc_id,) in rows(docs, "doc_id")}
    for (name, _), dropped in zip(
        corpus_pipeline.STAGES, [low_quality, unknown_lang, duplicates, near_duplicates]
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        remaining_ids -= set(dropped)
        assert (
            stage_df.dtypes == docs.dtypes
            and {doc_id for (doc_id,) in rows(stage_df, "doc_id")} == remaining_ids
        )
    assert rows(pieces.filter("start = 0"), "doc_id") == [(n,) for n in clean]


@pytest.mark.parametrize("records", [[], [(1, "One lonely document.")]])
def test_handles_empty_and_single_document_corpora(spark, tmp_path, records):
    write_corpus(spark, tmp_path, records)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(records)


def test_exact_and_near_deduplication_handle_very_long_text(spark):
    text = generate_text(0, 200_000)
    docs = documents(
        spark, [(1, text), (2, text.upper()), (3, f"{text} More."), (4, "Short.")]
    )
    deduplicated_df = corpus_pipeline.remove_near_copies(
        spark, corpus_pipeline.remove_exact_copies(spark, docs, ""), ""
    )
    assert rows(deduplicated_df, "doc_id", "text") == [(2, text.upper()), (4, "Short.")]


@pytest.mark.parametrize("stop_in", ["a", "b", "c"])
def test_resumes_after_failure_and_restarts_when_input_changes(
    spark, tmp_path, stop_in
):
    def run(failing_stage: str = "") -> tuple[str, list]:
        def increment_id(name: str, df):
            executed_stages.append(name)
            return df.withColumn(
                "id",
                (
                    raise_error("stopped").cast("long")
                    if name == failing_stage
                    else df.id + 1
                ),
            )

        executed_stages = []
        input_path = str(tmp_path / "in")
        stages = [(name, partial(increment_id, name)) for name in "abc"]
        result = run_stages(
            spark.read.parquet(input_path),
            fingerprint_files(spark, [input_path]),
            stages,
            tmp_path / "out",
        )
        return "".join(executed_stages), rows(result)

    spark.range(1).write.parquet(str(tmp_path / "in"))
    with pytest.raises(Exception, match="stopped"):
        run(stop_in)
    assert run() == ("abc"["abc".index(stop_in) :], [(3,)])
    assert run() == ("", [(3,)])
    spark.range(1, 2).write.mode("append").parquet(str(tmp_path / "in"))
    assert run() == ("abc", [(3,), (4,)])

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last return
a subset of their input rows with the schema unchanged. Every stage accepts an empty DataFrame; see the
underlying operator's docstring for how it handles nulls, ties and duplicate rows.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygrid.llm.corpus import read_corpus
from tallygrid.llm.dedup import drop_exact_duplicates
from tallygrid.llm.language import filter_by_language_confidence
from tallygrid.llm.quality import filter_by_quality_score
from tallygrid.llm.queries import (
    train_language_model,
    train_quality_model,
    pack_for_training,
)
from tallygrid.llm.resumable import fingerprint_files, run_stages
from tallygrid.llm.similarity import drop_near_duplicates
from tallygrid.session import get_session
from tallygrid.sources.tables import table_path
from tallygrid.workspace import resolve_output_folder, tidy


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or score poorly on a quality classifier trained on `labels`."""
    return filter_by_quality_score(
        docs, train_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with low language detection confidence. A null `lang` alone does not drop a row."""
    return filter_by_language_confidence(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates that share 80% of their five-word shingles and keep the lowest id per cluster."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids."""
    return pack_for_training(docs)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each writes a Parquet table under `out_dir` for the next stage to read.

    Rerunning with the same `out_dir` skips completed stages, unless the input files have changed.
    """
    input_fingerprint = fingerprint_files(
        spark, [table_path(sf_dir, name) for name in ("documents", "labels")]
    )
    stages = [
        (name, partial(stage_fn, spark, sf_dir=sf_dir)) for name, stage_fn in STAGES
    ]
    return run_stages(
        read_corpus(spark, sf_dir),
        input_fingerprint,
        stages,
        resolve_output_folder(spark, out_dir, "corpus_pipeline"),
    )


def main() -> None:
    """Run the pipeline from the command line, then clean up its intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="the folder with `documents` and `labels`",
    )
    parser.add_argument(
        "--out",
        required=True,
        metavar="DIR",
        help="where the stages write; reuse it to resume",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallygrid").setLevel(logging.INFO)
    spark = get_session("corpus pipeline")
    with tidy(spark):
        run(spark, args.data, args.out)


if __name__ == "__main__":
    main()

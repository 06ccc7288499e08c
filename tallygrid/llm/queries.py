"""Queries that apply the corpus operators to the tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from tallygrid.llm.bpe import ByteVocabulary, encode_documents
from tallygrid.llm.corpus import in_fold, read_corpus, resolve_tokenizer_path
from tallygrid.llm.dedup import TextIndex
from tallygrid.llm.language import MIN_CONFIDENCE, LanguageModel, fit_language_model
from tallygrid.llm.lexical import rank_documents
from tallygrid.llm.packing import pack_documents
from tallygrid.llm.quality import MIN_QUALITY_SCORE, QualityModel, fit_quality_model
from tallygrid.llm.search import ImpactIndex, quantize
from tallygrid.llm.sharding import shard_rows
from tallygrid.llm.similarity import JaccardJoin
from tallygrid.llm.token_counts import PieceAutomaton, count_tokens, read_word_pieces
from tallygrid.llm.tokenizing import TokenizerFile

WORD_PIECES_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The (fold, number of folds) that each classifier holds out from training for evaluation.
QUALITY_HOLDOUT_FOLD = (2, 4)
LANGUAGE_HOLDOUT_FOLD = (1, 3)

NEIGHBORS, QUERY_EVERY = 20, 20


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    automaton = PieceAutomaton.from_pieces(
        read_word_pieces(resolve_tokenizer_path(WORD_PIECES_FILE, tokenizer_dir))
    )
    return count_tokens(read_corpus(spark, data_dir), automaton)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train with `quality` 1 documents as positives and all others as unlabelled, excluding the holdout fold."""
    return fit_quality_model(
        docs.filter(~in_fold(*QUALITY_HOLDOUT_FOLD)), labels.filter(col("quality") == 1)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, learned from positive labels only, and whether it meets the threshold."""
    docs = read_corpus(spark, data_dir)
    model = train_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id",
        in_fold(*QUALITY_HOLDOUT_FOLD).alias("held_out"),
        model.score().alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language classifier on the documents' `lang` labels, excluding the holdout fold."""
    return fit_language_model(docs.filter(~in_fold(*LANGUAGE_HOLDOUT_FOLD)))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its calibrated probability, and a low-confidence rejection flag."""
    docs = read_corpus(spark, data_dir)
    prediction = train_language_model(docs).predict().alias("guess")
    return docs.select("doc_id", prediction).select(
        "doc_id",
        in_fold(*LANGUAGE_HOLDOUT_FOLD).alias("held_out"),
        col("guess.lang").alias("lang_pred"),
        "guess.score",
        (col("guess.score") < MIN_CONFIDENCE).alias("rejected"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbors of every 20th embedding by quantized inner product, excluding itself."""
    vectors = quantize(read_corpus(spark, data_dir, "embeddings"))
    return ImpactIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBORS
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the pieces from `pack_documents`, each with a CRC-32 checksum of its token ids."""
    pieces = pack_documents(
        docs,
        TokenizerFile(resolve_tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece within the 2,048-token training sequences."""
    return pack_for_training(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and how many documents share 80% of its five-word shingles."""
    return JaccardJoin.of(read_corpus(spark, data_dir)).classes()


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the copy retained by exact deduplication, the copy count and the text digest."""
    groups = TextIndex.build(read_corpus(spark, data_dir)).groups()
    return groups.withColumn("text_sha256", sha2("text", 256)).drop("text")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    vocabulary = ByteVocabulary.read(
        resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return encode_documents(
        read_corpus(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into eight shards, with its text size and checksum.

    `law` indicates that shards are balanced by row count. A shuffle does not support adding a shard incrementally,
    so `grown_shard` is always null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shard_rows(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )

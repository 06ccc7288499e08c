"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "a",
    "it's  they'll\n\n  we'd   'RE ",
    "naïve façade Ärger ß İstanbul",
    "no\N{NO-BREAK SPACE} break\N{EM SPACE} wide\N{IDEOGRAPHIC SPACE}  end\x85 \x1c x",
    "日本語のテキスト 🙂🙂 ٣٤٥ 12,345.6",
    "<|endoftext|> ##ing \x00 nul",
    "x" * 5_000,
    "ab " * 60_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "ids",
    "key",
    "bucket",
    "digest",
    "copies",
    "row",
    "position",
    "good",
    "n_tokens",
    "doc_tokens",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to check that operators handle name collisions."""
    return frame(spark, "doc_id bigint, text string", rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ne ri so lum ka the and of ing er"
) -> str:
    """Generate sentences of synthetic words from randomly chosen syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the corpus Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations", "benchmark"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

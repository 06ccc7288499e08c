"""Prefix filtering: split oversized MinHash buckets by each text's rarest n-grams, without losing a matching pair.

Shared boilerplate, such as a licence, puts many documents into the same buckets even though they are not duplicates.
Under a global ordering of n-grams, two texts with similarity t share an n-gram within the first 1 - t fraction of
each (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Ordering rarest first fills that
prefix with n-grams specific to the text, so boilerplate no longer generates candidate pairs.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    posexplode,
    sort_array,
    struct,
)

from tallygrid.llm.corpus import split_batches
from tallygrid.llm.minhash import split_lowercase_words
from tallygrid.workspace import stage


def prefix_buckets(texts: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Return (`doc_id`, `bucket`) rows such that any two texts meeting the similarity threshold share a bucket.

    A bucket is an n-gram that could be the first one shared by a matching pair. To qualify, the suffix starting at
    that n-gram must be long enough for the overlap the text requires with the smallest text in the bucket.
    """

    def hash_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, bounds = split_lowercase_words(batch["text"]).gram_hashes(n)
            ngrams = [
                np.unique(doc_hashes)
                for doc_hashes in np.split(hashes.view(np.int64), bounds[1:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": list(map(len, ngrams)),
                    "grams": ngrams,
                }
            )

    hashed = texts.select("doc_id", "text").mapInArrow(
        hash_ngrams, "doc_id bigint, size bigint, grams array<bigint>"
    )
    postings = hashed.select("doc_id", "size", explode("grams").alias("bucket"))
    shared_ngrams = stage(postings.groupBy("bucket").count().filter(col("count") > 1))
    most_frequent_first = sort_array(
        collect_list(struct("count", "bucket")), asc=False
    )["bucket"]
    ordered = (
        postings.join(shared_ngrams, "bucket")
        .groupBy("doc_id", "size")
        .agg(most_frequent_first.alias("buckets"))
    )

    numerator, denominator = threshold.as_integer_ratio()
    suffix_length = col("commoner").cast("bigint") + 1
    ranked = ordered.select(
        "doc_id", "size", posexplode("buckets").alias("commoner", "bucket")
    )
    prefixes = stage(
        ranked.filter(suffix_length * denominator >= col("size") * numerator)
    )
    min_sizes = stage(prefixes.groupBy("bucket").agg(F.min("size").alias("smallest")))
    can_meet_threshold = (
        suffix_length * (denominator + numerator)
        >= (col("size") + col("smallest")) * numerator
    )
    return (
        prefixes.join(min_sizes, "bucket")
        .filter(can_meet_threshold)
        .select("doc_id", "bucket")
    )

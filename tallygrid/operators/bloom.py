"""A join-based Bloom filter for finding a small set of keys in a large table without shuffling the whole table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, call_function, lit, pmod, xxhash64

# The filter is a table of 64-bit words, and each key sets four bits of one word. Capping the word count bounds the
# broadcast size. Extra keys only raise the false positive rate, which sends more rows to the exact join.
MAX_WORDS = 1 << 21
KEYS_PER_WORD = 4


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, max_words: int = MAX_WORDS
) -> list[DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `keys_df` and rows whose key definitely is not.

    The first part contains every true match. The false positive rate is about 0.5% until the filter reaches its cap.
    """
    word_index = pmod(
        xxhash64(key), lit(min(keys_df.count() // KEYS_PER_WORD + 1, max_words))
    )
    words = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(_bloom_bit_mask(key)).alias("_bits")
    )
    might_contain = (word_index == words["_word"]) & (
        words["_bits"].bitwiseAND(_bloom_bit_mask(key)) == _bloom_bit_mask(key)
    )
    return [df.join(broadcast(words), might_contain, how) for how in ("semi", "anti")]


def _bloom_bit_mask(key: str) -> Column:
    one, mask = lit(1).cast("bigint"), lit(0)
    for salt in range(4):
        mask = mask.bitwiseOR(
            call_function("shiftleft", one, pmod(F.hash(key, lit(salt)), lit(64)))
        )
    return mask

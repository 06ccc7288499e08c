"""An exact edit-distance join that avoids comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    flatten,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from tallygrid.operators.reshape import repartition_full_width

# Strings of at least this length are indexed by segment because they would have too many deletion variants.
LONG_TEXT_LENGTH = 32


def join_by_edit_distance(
    query_df: DataFrame,
    reference_df: DataFrame,
    on: Sequence[str],
    text_cols: tuple[str, str],
    max_edits: int = 2,
) -> DataFrame:
    """Return the distinct row pairs that match `on` and whose `text_cols` are within `max_edits`, with the `distance`.

    Two such strings can be made equal by deleting at most `max_edits` characters from each, so short strings are
    joined on their deletion variants. A long reference string is split into `max_edits` + 1 segments, one of which
    must appear unchanged at about the same offset in the query. Every candidate is verified on the full strings.
    """
    query_text, reference_text = (col(name) for name in text_cols)
    length = F.length(query_text)
    probe_keys = array(
        when(
            length - max_edits < LONG_TEXT_LENGTH,
            _deletion_variant_hashes(query_text, max_edits),
        ),
        when(
            length + max_edits >= LONG_TEXT_LENGTH,
            _candidate_segment_hashes(query_text, max_edits),
        ),
    )
    segment_keys = _segment_hashes(
        reference_text, F.length(reference_text), lit(0), max_edits
    )
    index_keys = when(
        F.length(reference_text) < LONG_TEXT_LENGTH,
        _deletion_variant_hashes(reference_text, max_edits),
    ).otherwise(segment_keys)

    probe_df = query_df.withColumn("_key", explode(flatten(array_compact(probe_keys))))
    index_df = repartition_full_width(reference_df, *on, text_cols[1]).withColumn(
        "_key", explode(index_keys)
    )
    candidates = probe_df.join(index_df.hint("merge"), [*on, "_key"]).drop("_key")
    with_distance = candidates.withColumn(
        "distance", levenshtein(query_text, reference_text, max_edits)
    )
    return with_distance.filter(col("distance") >= 0).distinct()


def _deletion_variant_hashes(text: Column, max_edits: int) -> Column:
    """Return the hashes of `text` and of every variant with up to `max_edits` characters deleted."""

    def delete_at_most_one_char(variant: Column) -> Column:
        positions = sequence(lit(1), F.length(variant) + 1)
        return transform(positions, lambda pos: overlay(variant, lit(""), pos, 1))

    variants = array(text)
    for _ in range(max_edits):
        variants = array_distinct(flatten(transform(variants, delete_at_most_one_char)))
    return transform(variants, lambda variant: xxhash64(variant))


def _segment_hashes(
    text: Column, length: Column, shift: Column, max_edits: int
) -> Column:
    """Hash the substrings of `text` at the segment positions for a string of the given `length`, offset by `shift`."""
    segment_length = (length / (max_edits + 1)).cast("int")
    segments = [
        substr(text, i * segment_length + shift + 1, segment_length)
        for i in range(max_edits + 1)
    ]
    return array(
        *[xxhash64(length, lit(i), segment) for i, segment in enumerate(segments)]
    )


def _candidate_segment_hashes(text: Column, max_edits: int) -> Column:
    """Return `_segment_hashes` for every length and shift reachable within `max_edits` edits."""
    deltas = sequence(lit(-max_edits), lit(max_edits))

    def hash_all_shifts(length_delta: Column) -> Column:
        return flatten(
            transform(
                deltas,
                lambda shift: _segment_hashes(
                    text, F.length(text) + length_delta, shift, max_edits
                ),
            )
        )

    return array_distinct(flatten(transform(deltas, hash_all_shifts)))

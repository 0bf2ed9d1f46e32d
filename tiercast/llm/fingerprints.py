"""Document fingerprints: bottom-k MinHash sketches of word shingles, built from native column expressions.

A fingerprint is an ascending ``array<bigint>`` of at most ``size`` distinct hashes. With fewer than ``size`` hashes it
covers every shingle of its text, so estimates are exact. Otherwise the error is about ``1 / sqrt(size)`` or less.
Fingerprints can only be compared or merged if they were built with the same settings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tiercast.llm.columns import bind
from tiercast.llm.text import normalize_text

FINGERPRINT_SIZE = 128
SHINGLE_WORDS = 5

_HASH_BITS = 56


def _bottom_k_hashes(hashes: Column, size: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, size)


def fingerprint(
    text: Column | str = "text",
    size: int = FINGERPRINT_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Compute the fingerprint of an entire text of any length, ignoring differences in case and whitespace.

    Text shorter than ``shingle_words`` words forms a single shingle. Null or blank text yields an empty fingerprint.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda pos: shiftrightunsigned(
                xxhash64(F.slice(words, pos, shingle_words)), 64 - _HASH_BITS
            ),
        )
        return when(F.size(words) > 0, hashes).otherwise(array())

    return _bottom_k_hashes(
        bind(
            array_remove(split(lower(normalize_text(text)), r"\s+"), ""), hash_shingles
        ),
        size,
    )


def merge_fingerprints(
    left: Column, right: Column, size: int = FINGERPRINT_SIZE
) -> Column:
    """Return the fingerprint of the union of two shingle sets. For two chunks of a text that overlap by
    ``shingle_words - 1`` words, this equals the fingerprint of the full text."""
    return _bottom_k_hashes(concat(left, right), size)


def merge_fingerprints_by_key(
    df: DataFrame, key: str, column: str = "fingerprint", size: int = FINGERPRINT_SIZE
) -> DataFrame:
    """Merge fingerprints into one per ``key``, for example pages into a book or documents into a source.

    Each task shuffles only its smallest hashes per key, which limits skew from hot keys. Null keys form their own
    group, null fingerprints are treated as empty, duplicate rows have no effect, and other columns are ignored.
    """
    hashes = df.select(
        col(key).alias("whole"), explode_outer(column).alias("hash")
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("whole").orderBy(asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("place", rank).where(col("place") <= size)
    return (
        bottom_k.groupBy("whole")
        .agg(sort_array(collect_list("hash")))
        .toDF(key, column)
    )


def _hash_threshold(hashes: Column, size: int) -> Column:
    """Return the hash value up to which a fingerprint includes every shingle."""
    return coalesce(get(hashes, size - 1), lit(1 << _HASH_BITS))


def _count_within_threshold(hashes: Column, other: Column, size: int) -> Column:
    return F.size(F.filter(hashes, lambda value: value <= _hash_threshold(other, size)))


def resemblance(left: Column, right: Column, size: int = FINGERPRINT_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, from 0 to 1. Return 1 if both are empty."""
    intersection_size = F.size(array_intersect(left, right))
    union_size = (
        _count_within_threshold(left, right, size)
        + _count_within_threshold(right, left, size)
        - intersection_size
    )
    return when(left == right, 1.0).otherwise(try_divide(intersection_size, union_size))


def containment(
    query: Column, reference: Column, size: int = FINGERPRINT_SIZE
) -> Column:
    """Estimate the fraction of ``query``'s shingles that also occur in ``reference``. Return 1 if ``query`` is empty.

    The result is null when the query text is so much shorter that all its hashes exceed the reference's hash threshold.
    """
    intersection_size = F.size(array_intersect(query, reference))
    return when(F.size(query) == 0, 1.0).otherwise(
        try_divide(intersection_size, _count_within_threshold(query, reference, size))
    )


def estimate_distinct_shingles(hashes: Column, size: int = FINGERPRINT_SIZE) -> Column:
    """Estimate the number of distinct shingles using the k-minimum values (KMV) estimator."""
    estimate = (size - 1) * float(1 << _HASH_BITS) / (_hash_threshold(hashes, size) + 1)
    return when(F.size(hashes) < size, F.size(hashes)).otherwise(estimate)


def to_hex(hashes: Column) -> Column:
    """Serialize a fingerprint as one string of fixed-width lowercase hexadecimal hashes."""
    return lower(
        array_join(
            transform(hashes, lambda value: lpad(F.hex(value), _HASH_BITS // 4, "0")),
            "",
        )
    )

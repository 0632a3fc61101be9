"""Document fingerprints: the k smallest hashes of a text's word shingles (a bottom-k sketch).

The k smallest hashes of a set are a uniform sample of it, and the sketch of a union can be computed
from the sketches of its parts. Sketches can therefore be merged and used to estimate text overlap.
Everything is implemented as Spark SQL expressions. Estimates are exact for sets smaller than k.

A sketch is an ascending ``array<bigint>``. Null and wordless texts produce an empty sketch, and a
null sketch is treated as empty. Only combine sketches that were built with the same ``k``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    lit,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from faresight.llm.columns import bind, words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of the full text. Text shorter than a shingle counts as one shingle."""

    def hash_shingles(word_hashes: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(word_hashes) - shingle_words + 1, lit(1))
        )
        hashes = transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, shingle_words))
        )
        return when(size(word_hashes) > 0, hashes).otherwise(array())

    return _bottom_k(
        bind(transform(words(text), lambda word: xxhash64(word)), hash_shingles), k
    )


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the ``sketch`` of each row's ``text`` and its estimated distinct count, ``n_shingles``.

    Rows are processed independently: equal texts get equal sketches, duplicate rows are preserved
    and empty input gives empty output. Other columns pass through unless their names collide with
    an output column.
    """
    with_sketch = docs.withColumn("sketch", sketch("text", k, shingle_words))
    return with_sketch.withColumn("n_shingles", estimate_distinct_shingles("sketch", k))


def merge_sketches(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Return the sketch of the union of two shingle sets, excluding shingles that span both texts."""
    return _bottom_k(concat(_or_empty(left), _or_empty(right)), k)


def merge_sketches_by_key(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` (e.g. book or source) and merge each group into one ``sketch``.

    Null is a valid key. Each task emits at most ``k`` hashes per group, regardless of group size.
    """
    hashes = sketches.select(
        struct(*keys).alias("group"), explode_outer("sketch").alias("hash")
    )
    rank = row_number().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    smallest_hashes = (
        hashes.distinct().withColumn("place", rank).filter(col("place") <= k)
    )
    merged = smallest_hashes.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")


def jaccard_similarity(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two sketched shingle sets; 1 if both are empty."""
    intersection = array_intersect(_or_empty(left), _or_empty(right))
    return coalesce(
        _overlap_ratio(merge_sketches(left, right, k), intersection), lit(1.0)
    )


def containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; 1 if ``query`` is empty.

    If the ``reference`` sketch is full, only hashes up to its maximum can be checked. Returns null
    if ``query`` has no such hashes, which happens when the reference set is about k or more times
    larger.
    """
    query, reference = _or_empty(query), _or_empty(reference)
    max_hash = coalesce(get(reference, k - 1), lit(2**63 - 1))
    sample = bind(max_hash, lambda limit: F.filter(query, lambda value: value <= limit))
    return when(size(query) == 0, 1.0).otherwise(_overlap_ratio(sample, reference))


def estimate_distinct_shingles(
    sketch_col: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Return the unbiased estimate ``(k - 1) / u``, where ``u`` is the k-th hash scaled to (0, 1]."""
    hashes = _or_empty(sketch_col)
    scaled = (get(hashes, k - 1).cast("double") + 2.0**63 + 1) / 2.0**64
    return coalesce((k - 1) / scaled, size(hashes).cast("double"))


def to_hex(sketch_col: Column | str) -> Column:
    """Serialize a sketch as a hex string with 16 digits per hash."""
    digits = transform(_or_empty(sketch_col), lambda value: lpad(F.hex(value), 16, "0"))
    return array_join(digits, "")


def from_hex(text: Column | str) -> Column:
    """Parse a sketch serialized by :func:`to_hex`."""
    hashes = regexp_extract_all(text, lit(".{16}"), 0)
    return transform(hashes, lambda digits: conv(digits, 16, -10).cast("bigint"))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _overlap_ratio(sample: Column, reference: Column) -> Column:
    return bind(
        sample,
        lambda hashes: try_divide(
            size(array_intersect(hashes, reference)), size(hashes)
        ),
    )


def _or_empty(sketch_col: Column | str) -> Column:
    return coalesce(sketch_col, array().cast("array<bigint>"))

"""Document fingerprints (bottom-k MinHash): the *k* smallest hashes of a text's word shingles.

A fingerprint is a sorted ``ARRAY<BIGINT>``. It is a uniform sample of the text's distinct
shingles, and sampling is consistent across texts, so fingerprints can be compared and merged
(Broder, "On the resemblance and containment of documents", 1997). One with fewer than *k* hashes
contains the whole set and gives exact results. Pass the same ``k`` to all functions here.

Only built-in Spark expressions are used. Fingerprints are computed per row, so duplicate rows,
empty tables and extra columns need no special handling. A null fingerprint is treated as empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_repeat,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from answerlake.llm.frames import bind, unwrap_row
from answerlake.llm.texts import WORD_PATTERN

DEFAULT_K = 128

_MAX_HASH = (1 << 63) - 1


def fingerprint(
    text: Column, k: int = DEFAULT_K, width: int = 5, part_shingles: int = 4096
) -> Column:
    """Compute a bottom-k sketch of a text's lowercased shingles of ``width`` words.

    A shorter text is one shingle; a null text or one without words has an empty fingerprint. Long
    texts are processed in chunks of ``part_shingles`` shingles that are merged incrementally. This
    bounds the sort size without changing the result.
    """

    def build_sketch(word_hashes: Column) -> Column:
        n_shingles = greatest(size(word_hashes) - width + 1, lit(1))

        def hash_shingle(start: Column) -> Column:
            return shiftrightunsigned(xxhash64(F.slice(word_hashes, start, width)), 1)

        def merge_chunk(sketch: Column, chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + part_shingles - 1, n_shingles)
            )
            return merge(sketch, transform(starts, hash_shingle), k)

        chunk_starts = sequence(lit(1), n_shingles, lit(part_shingles))
        return when(
            size(word_hashes) > 0, aggregate(chunk_starts, _empty_sketch(), merge_chunk)
        ).otherwise(_empty_sketch())

    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    return bind(transform(words, lambda word: xxhash64(word)), build_sketch)


def merge(first: Column, second: Column, k: int = DEFAULT_K) -> Column:
    """Return the fingerprint of the union of two shingle sets."""
    return F.slice(
        sort_array(array_union(_sketch_or_empty(first), _sketch_or_empty(second))), 1, k
    )


def merge_fingerprints(
    df: DataFrame, keys: Sequence[str], column: str = "fingerprint", k: int = DEFAULT_K
) -> DataFrame:
    """Merge the fingerprints of each group, such as the chapters of a book or a whole source.

    Returns ``keys`` and ``column``. Null keys form a group. Each task sends at most ``k`` hashes
    per group to the final stage, so groups can be arbitrarily large.
    """
    hashes = df.select(struct(*keys).alias("row"), explode_outer(column).alias("hash"))
    rank = row_number().over(Window.partitionBy("row").orderBy(asc_nulls_last("hash")))
    bottom_k = hashes.distinct().withColumn("place", rank).filter(col("place") <= k)
    merged = bottom_k.groupBy("row").agg(
        sort_array(collect_list("hash")).alias("hashes")
    )
    return unwrap_row(merged, {column: col("hashes")})


def estimate_jaccard(first: Column, second: Column, k: int = DEFAULT_K) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""

    def compute_similarity(counts: Column) -> Column:
        union_size = counts["first"] + counts["second"] - counts["both"]
        return coalesce(try_divide(counts["both"], union_size), lit(1.0))

    return bind(_count_sketch_overlap(first, second, k), compute_similarity)


def estimate_containment(
    query: Column, reference: Column, k: int = DEFAULT_K
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    Returns 1 if ``query`` is empty. Returns null if ``reference`` is so much larger that no hash
    of ``query`` falls within the range its fingerprint covers.
    """
    containment = bind(
        _count_sketch_overlap(query, reference, k),
        lambda counts: try_divide(counts["both"], counts["first"]),
    )
    return when(size(_sketch_or_empty(query)) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(sketch: Column, k: int = DEFAULT_K) -> Column:
    """Estimate the cardinality of the shingle set, with a relative error of about ``k ** -0.5``."""
    estimate = try_divide(lit((k - 1.0) * _MAX_HASH), get(sketch, k - 1))
    return coalesce(estimate, size(_sketch_or_empty(sketch)).cast("double"))


def as_hex(sketch: Column) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per hash."""
    return concat_ws("", transform(sketch, lambda value: lpad(F.hex(value), 16, "0")))


def _count_sketch_overlap(first: Column, second: Column, k: int) -> Column:
    """Count the hashes in each sketch and in their intersection, within the range both cover."""
    first, second = _sketch_or_empty(first), _sketch_or_empty(second)
    upper_bound = least(get(first, k - 1), get(second, k - 1), lit(_MAX_HASH))
    return bind(
        upper_bound,
        lambda threshold: struct(
            size(F.filter(first, lambda value: value <= threshold)).alias("first"),
            size(F.filter(second, lambda value: value <= threshold)).alias("second"),
            size(array_intersect(first, second)).alias("both"),
        ),
    )


def _sketch_or_empty(sketch: Column) -> Column:
    return coalesce(sketch, _empty_sketch())


def _empty_sketch() -> Column:
    # Unlike a cast, this keeps the elements non-nullable, which lets Spark sort them as primitives.
    return array_repeat(lit(0).cast("bigint"), 0)

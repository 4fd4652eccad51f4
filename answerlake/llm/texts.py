"""Convert Arrow batches of text to NumPy arrays inside Python tasks.

A *word* is a sequence of characters delimited by ASCII whitespace, with A-Z lowercased. Words and
word n-grams are represented by 64-bit hashes. Null text is treated as empty.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are about ten times the size of the text, so batches are chunked by bytes.
_CHUNK_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text *i* is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: list[bytes]
    hashes: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word in ``codes``."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields lists of columns that are cast to ``schema``."""
    use_large = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Workers are reused across tasks; an idle one would otherwise retain all its Arrow memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def chunk_slices(*texts: pa.Array) -> Iterator[slice]:
    """Return row slices covering a few megabytes of text each. A single text is never split."""
    sizes = sum(
        pc.binary_length(text).fill_null(0).to_numpy().astype(np.int64)
        for text in texts
    )
    offsets = run_bounds(np.cumsum(sizes) // _CHUNK_BYTES)
    return map(slice, offsets[:-1].tolist(), offsets[1:].tolist())


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by applying :func:`chunk_slices` to their ``text`` column."""
    return (batch[rows] for batch in batches for rows in chunk_slices(batch["text"]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets delimiting each text."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words, hashing each distinct word once."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    vocab = (
        encoded.dictionary.cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    offsets = lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )
    return TokenizedTexts(
        vocab, hashes.view(np.int64), encoded.indices.to_numpy(), offsets
    )


def shingle_sets(words: TokenizedTexts, width: int) -> list[np.ndarray]:
    """Return the deduplicated :func:`sorted_shingles` of each text."""
    return [hashes[run_bounds(hashes)[:-1]] for hashes in sorted_shingles(words, width)]


def sorted_shingles(words: TokenizedTexts, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted hashes of each text's shingles (n-grams of ``width`` words).

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    lengths = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(lengths))
    padded = np.zeros(len(words.codes) + width * (len(lengths) + 1), np.int64)
    padded[np.arange(len(words.codes)) + width * words.owners()] = words.hashes[
        words.codes
    ]
    hashes = padded[:-width]
    for shift in range(1, width):
        hashes = mix_hash64(hashes) + padded[shift : shift - width]
    ends = starts + np.maximum(lengths - width + 1, lengths > 0)
    return (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    # The golden ratio as a 64-bit fraction.
    mixed = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def find(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``values`` present in ``sorted_keys``, and their indices in it."""
    indices = sorted_keys.searchsorted(values)
    found = (
        sorted_keys.take(indices, mode="clip") == values
        if len(sorted_keys)
        else indices < 0
    )
    return found, indices[found]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum consecutive segments using a 64-bit accumulator. Segments may be empty."""
    sums = np.zeros(len(offsets) - 1, np.promote_types(values.dtype, np.int64))
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

"""Pack examples into training sequences under three capacity constraints.

Each sequence has limits on its tokens, its segments (which size the attention mask) and its loss
tokens (which size the logits), making this a vector bin packing problem. The dot-product heuristic
fills one sequence at a time, always choosing the piece whose demand vector best aligns with the
remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from answerlake.llm.frames import unwrap_row, with_row_handles, with_rank
from answerlake.llm.texts import lengths_to_offsets, chunk_slices, map_batches
from answerlake.llm.tokens import CachingEncoder

_PIECE_SCHEMA = "doc_id LONG, start LONG, length LONG, loss_tokens LONG, doc_tokens LONG, ids BINARY"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 32
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("limits must be positive")


def tokenize_pieces(
    examples_df: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    *,
    end_id: int = 0,
    prompt: str | None = None,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split into pieces that fit one sequence.

    If ``prompt`` names a column, its tokens are prepended and excluded from the loss. Each piece
    has ``doc_id``, ``start``, ``length``, ``loss_tokens`` (counted from its end), ``doc_tokens``
    and ``ids`` (little-endian 32-bit integers). Nothing is truncated. Null text is treated as empty
    and produces only ``end_id``. Every row produces its own pieces, even with a null or duplicate
    id. Other columns are ignored. The tokenizer is broadcast, so executors do not need its file.

    Special token strings in the text are encoded as special token ids unless ``specials_as_text``
    is set. Set it for untrusted text, which could otherwise inject an end-of-document token.
    """
    sc = examples_df.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(
                tokenizer_broadcast.value, specials_as_text
            )
            for rows in chunk_slices(batch["prompt"], batch["text"]):
                prompts, texts = (
                    encoder.encode(batch[name][rows]) for name in ("prompt", "text")
                )
                yield _split_into_pieces(
                    batch["doc_id"][rows], prompts, texts, end_id, limits
                )

    texts_df = examples_df.select(
        col("doc_id").cast("long"),
        make_valid_utf8(prompt or lit("")).alias("prompt"),
        make_valid_utf8("text").alias("text"),
    )
    return map_batches(texts_df, tokenize, _PIECE_SCHEMA)


def pack(
    pieces_df: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    pool_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous token ``offset`` in that sequence.

    ``pieces_df`` needs ``doc_id``, ``start``, ``length`` and ``loss_tokens``. Pieces are shuffled
    by a seeded hash and packed in fixed pools of ``pool_size``, so task size is bounded regardless
    of corpus size or duplicate ids, and the result does not depend on the partitioning. Sequence
    ids are not consecutive.

    Null counts are treated as 0, and a single piece that exceeds a limit raises an error. Duplicate
    rows are all packed. Other columns, such as ``ids``, bypass packing and are joined back at the
    end. Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    capacity = np.array(astuple(limits))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank")
        lengths = pool["length"].to_numpy()
        loss_tokens = pool["loss_tokens"].to_numpy()
        segments = np.ones_like(lengths)
        order, sizes = fill_bins(
            np.column_stack([lengths, segments, loss_tokens]), capacity
        )
        offsets = lengths_to_offsets(lengths[order])[:-1]
        return pa.table(
            {
                "handle": pool["handle"].take(order),
                "sequence_id": pool["rank"][0].as_py()
                + np.repeat(np.arange(len(sizes)), sizes),
                "offset": offsets
                - np.repeat(offsets[lengths_to_offsets(sizes)[:-1]], sizes),
            }
        )

    demand_cols = ["length", "loss_tokens"]
    keyed_df = with_row_handles(
        pieces_df.select(
            struct("*").alias("row"),
            xxhash64(lit(seed), "doc_id", "start").alias("draw"),
            *(coalesce(name, lit(0)).cast("long").alias(name) for name in demand_cols),
        )
    )
    assignments_df = (
        with_rank(keyed_df.drop("row"), [], ["draw", *demand_cols])
        .groupBy(expr(f"rank DIV {pool_size}"))
        .applyInArrow(pack_pool, "handle LONG, sequence_id LONG, offset LONG")
    )
    new_cols = {name: col(name) for name in ("sequence_id", "offset")}
    return unwrap_row(keyed_df.join(assignments_df, "handle"), new_cols)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``ids`` and ``segments`` for masking."""
    piece = struct("offset", "length", "loss_tokens", "doc_id", "ids")
    sorted_pieces = sort_array(collect_list(piece))
    token_ids = aggregate(col("parts.ids"), lit(b""), lambda acc, ids: concat(acc, ids))
    segments = transform("parts", lambda part: part.dropFields("ids"))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences_df.select(
        "sequence_id", token_ids.alias("ids"), segments.alias("segments")
    )


def fill_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one item per row; return the item indices in packing order and the item count per bin.

    Items with identical demands are grouped into one *type*. Each bin pattern is repeated while
    enough items of its types remain, which is equivalent to filling those bins one by one.
    """
    if ((demands < 0) | (demands > capacity)).any():
        raise ValueError(
            "a piece does not fit an empty sequence; cut it with the same limits"
        )
    item_types, inverse, counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    # Weight each dimension by its total demand, so a slack constraint does not drive the choice.
    weights = demands.sum(axis=0) / capacity
    weighted_demands = item_types * weights / capacity**2
    demands_by_dim = np.ascontiguousarray(item_types.T)
    packed_types, bin_sizes = [], []
    while counts.any():
        residual = capacity.copy()
        remaining = counts.copy()
        pattern = []
        while (
            fits := (remaining > 0) & (demands_by_dim <= residual[:, None]).all(axis=0)
        ).any():
            pattern.append(
                best_type := np.where(fits, weighted_demands @ residual, -1).argmax()
            )
            residual -= item_types[best_type]
            remaining[best_type] -= 1
        used = counts - remaining
        repeats = (counts[pattern] // used[pattern]).min()
        counts -= repeats * used
        packed_types += pattern * repeats
        bin_sizes += [len(pattern)] * repeats
    order = np.empty(len(demands), np.int64)
    order[np.argsort(packed_types, kind="stable")] = inverse.ravel().argsort(
        kind="stable"
    )
    return order, np.array(bin_sizes)


def _split_into_pieces(
    doc_ids: pa.Array,
    prompts: pa.Array,
    texts: pa.Array,
    end_id: int,
    limits: SequenceLimits,
) -> list:
    """Split documents into the longest pieces allowed and return ``_PIECE_SCHEMA`` columns."""
    n = len(doc_ids)
    token_lists = pa.concat_arrays([prompts, texts, pa.array([[end_id]], texts.type)])
    interleaved = np.column_stack(
        [np.arange(n), n + np.arange(n), np.full(n, 2 * n)]
    ).ravel()
    ids = token_lists.take(interleaved).flatten().to_numpy().astype("<u4")
    pieces = []
    token_counts = zip(
        prompts.value_lengths().to_pylist(), texts.value_lengths().to_pylist()
    )
    for doc_idx, (n_prompt, n_text) in enumerate(token_counts):
        start, total = 0, n_prompt + n_text + 1
        while start < total:
            loss_start = max(start, n_prompt)
            end = min(total, start + limits.tokens, loss_start + limits.loss_tokens)
            pieces.append(
                (doc_idx, start, end - start, max(end - loss_start, 0), total)
            )
            start = end
    doc_indices, starts, lengths, loss_tokens, doc_tokens = np.array(pieces).T
    buffers = [
        None,
        pa.py_buffer(ids.itemsize * lengths_to_offsets(lengths)),
        pa.py_buffer(ids),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(pieces), buffers)
    return [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        loss_tokens,
        doc_tokens,
        packed_ids,
    ]

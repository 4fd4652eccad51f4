"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. The first scan finds frequent shingles, which sort last in every token ordering.
2. The second scan extracts each document's prefix under the first ordering. Every shared prefix
   token has an *anchor*, the smallest id of a document containing it. The anchor is the blocking
   key: documents that share one form a *neighbourhood*. Prefixes are extended so that a document
   can be pruned from neighbourhoods where the overlap is only an incidental phrase. Similar
   documents still share a neighbourhood, and most documents belong to none.
3. Neighbourhoods are partitioned into *tiles*, block pairs of bounded size. Within a tile, the
   prefix filters of all orderings are intersected, and the remaining candidate pairs are verified
   against their full shingle sets.

Candidate pairs exist only as bitmasks inside a task. Frequent tokens are broadcast with their
anchors, so no shuffle is keyed by a hot token. Frequencies affect only performance: results are
exact, up to collisions of 64-bit shingle hashes.

The input has an integer ``doc_id`` and a ``text``; other columns are ignored. A text shorter than
the shingle width is a single shingle. Null texts, texts without words and rows with a null id
never match. Rows with the same id are treated as one document with the matches of all its texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)

from answerlake.llm.frames import (
    materialize_lookup_table,
    collect_most_frequent,
    partition_by_row_count,
)
from answerlake.llm.prefix_filters import PrefixFilters
from answerlake.llm.texts import (
    WORD_PATTERN,
    find,
    map_batches,
    run_bounds,
    shingle_sets,
    split_words,
    text_chunks,
)
from answerlake.operators.groups import connected_components
from answerlake.operators.skew import skew_join
from answerlake.storage import materialize

_TILE_KEYS = ("anchor", "left_block", "right_block")
_EDGES_PER_TASK = 1_000_000
# A shingle is frequent if it occurs in at least this many documents within one chunk.
_FREQUENT_DOC_THRESHOLD = 3
# Fixed overhead added to each document's shingle count, to bound the documents per block.
_DOCUMENT_WEIGHT = 200


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    The other settings affect only performance: ``n_orders`` token orderings filter the candidates,
    a tile holds two blocks of about ``block_shingles`` shingles, and at most ``max_frequent``
    shingles (24 bytes each) are broadcast. Raise ``tolerance`` if unrelated documents share many
    phrases; this shuffles more hashes but fewer texts.
    """

    threshold: float = 0.75
    width: int = 5
    n_orders: int = 3
    block_shingles: int = 400_000
    max_frequent: int = 500_000
    tolerance: float = 0.1

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError("threshold must be in (0, 1], and tolerance in [0, 1)")
        if min(self.width, self.n_orders, self.block_shingles) < 1:
            raise ValueError("width, n_orders and block_shingles must be positive")

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the connected component. The first pass compares
        each block of a neighbourhood only with the next, which connects a duplicate cluster of any
        size in linear time. The second pass compares documents outside their neighbourhood's
        largest component with every block.
        """
        texts = _select_texts(documents)
        sizes, frequent = self._count_shingles(texts)
        members = self._neighbourhoods(texts, frequent)
        ring_tiles = _assign_ring_tiles(members).withColumn("class", col("doc_id"))
        roots = _find_component_roots(
            self._links(texts, ring_tiles, frequent, spanning=True)
        )
        # With three blocks or fewer, the ring already covers every block pair.
        unresolved = members.filter("n_blocks > 3")
        if not unresolved.isEmpty():
            tiles = self._stray_tiles(
                _flag_minority_members(_with_class(unresolved, roots))
            )
            edges = self._links(texts, tiles, frequent, spanning=True)
            roots = _find_component_roots(
                edges.drop("jaccard").union(roots.select("class", "doc_id"))
            )
        return _with_class(sizes, roots).withColumnRenamed("class", "component_id")

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct texts, and each document's representative.

        Pairs have ``left_id < right_id`` and their ``jaccard`` similarity. The second DataFrame
        maps ``doc_id`` to ``representative_id``, the smallest id with identical text. A text
        without words never matches, so it is its own representative. The number of pairs is
        quadratic in the size of a near-duplicate cluster; :meth:`components` avoids that cost.
        """
        texts = _select_texts(documents)
        digest = when(col("text").rlike(WORD_PATTERN), sha2("text", 256))
        digests = materialize(texts.select("doc_id", digest.alias("digest")))
        min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        membership = materialize(
            skew_join(digests, min_ids, ["digest"], "left")
            .select("doc_id", coalesce("first_id", "doc_id").alias("representative_id"))
            .distinct()
        )
        representatives = membership.filter("doc_id = representative_id").select(
            "doc_id"
        )
        texts = texts.join(
            materialize_lookup_table(representatives), "doc_id", "left_semi"
        )
        _, frequent = self._count_shingles(texts)
        members = self._neighbourhoods(texts, frequent)
        flagged_df = members.withColumns(
            {"class": col("doc_id"), "is_stray": lit(True)}
        )
        edges = self._links(
            texts, self._stray_tiles(flagged_df), frequent, spanning=False
        )
        unique_pairs = edges.groupBy("left_id", "right_id").agg(
            F.max("jaccard").alias("jaccard")
        )
        return unique_pairs, membership

    def _count_shingles(self, texts: DataFrame) -> tuple[DataFrame, Broadcast]:
        """Return per-row ``n_shingles`` and a broadcast of frequent-shingle filters and anchors."""
        width = self.width

        def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for chunk, sets in _iter_shingle_sets(batches, width):
                sizes = [len(tokens) for tokens in sets]
                yield [chunk["doc_id"], pa.nulls(len(sets)), sizes]
                tokens = np.concatenate(sets)
                order = tokens.argsort()
                runs = run_bounds(tokens[order])
                doc_ids = np.repeat(chunk["doc_id"].fill_null(0).to_numpy(), sizes)[
                    order
                ]
                anchors = np.minimum.reduceat(doc_ids, runs[:-1])
                counts = np.diff(runs)
                is_frequent = counts >= _FREQUENT_DOC_THRESHOLD
                yield [
                    anchors[is_frequent],
                    tokens[order[runs[:-1][is_frequent]]],
                    counts[is_frequent],
                ]

        counts_df = materialize(
            map_batches(texts, count_partition, "doc_id LONG, token LONG, count LONG")
        )
        totals = (
            counts_df.filter("token IS NOT NULL")
            .groupBy("token")
            .agg(F.sum("count").alias("count"), F.min("doc_id").alias("anchor"))
        )
        table = collect_most_frequent(materialize(totals), self.max_frequent).sort_by(
            "token"
        )
        tokens, counts, anchors = (column.to_numpy() for column in table.columns)
        tiers = np.log2(counts).astype(np.int64)
        threshold = Fraction(str(self.threshold))
        frequent = {
            "filters": (tokens, tiers, self.n_orders, threshold),
            "anchors": anchors,
        }
        sizes = counts_df.filter("token IS NULL").select(
            "doc_id", col("count").alias("n_shingles")
        )
        return sizes, texts.sparkSession.sparkContext.broadcast(frequent)

    def _prefixes(self, texts: DataFrame, frequent: Broadcast) -> DataFrame:
        """Materialize each row's prefix as rare ``tokens`` and ``anchors`` of frequent tokens."""
        width = self.width
        tolerance = Fraction(str(self.tolerance))

        def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            filters = PrefixFilters(*frequent.value["filters"])
            anchors = frequent.value["anchors"]
            for chunk, sets in _iter_shingle_sets(batches, width):
                rows = []
                for tokens in sets:
                    prefix, slack = filters.tolerant_prefix(tokens, tolerance)
                    found, indices = find(filters.frequent, prefix)
                    rows.append((len(tokens), slack, prefix[~found], anchors[indices]))
                yield [chunk["doc_id"], *zip(*rows)]

        schema = "doc_id LONG, size LONG, spare LONG, tokens ARRAY<LONG>, anchors ARRAY<LONG>"
        return materialize(
            map_batches(texts.filter("doc_id IS NOT NULL"), extract_prefixes, schema)
        )

    def _neighbourhoods(self, texts: DataFrame, frequent: Broadcast) -> DataFrame:
        """Return ``anchor``, ``doc_id``, ``weight`` and the neighbourhood's ``n_blocks``."""
        prefixes = self._prefixes(texts, frequent)
        token_window = Window.partitionBy("token")
        anchor = when(
            count("*").over(token_window) > 1, F.min("doc_id").over(token_window)
        )
        doc_stats = prefixes.groupBy("doc_id").agg(
            (F.max("size") + _DOCUMENT_WEIGHT).alias("weight"),
            F.min("spare").alias("spare"),
        )
        overlap_window = Window.partitionBy("doc_id").orderBy("count", "anchor")
        members = materialize(
            prefixes.select("doc_id", explode("tokens").alias("token"))
            .select("doc_id", anchor.alias("anchor"))
            .filter("anchor IS NOT NULL")
            .union(prefixes.select("doc_id", explode("anchors")))
            .groupBy("doc_id", "anchor")
            .count()
            .join(doc_stats, "doc_id")
            .withColumn("given_up", F.sum("count").over(overlap_window))
            .filter("given_up > spare")
            .select("anchor", "doc_id", "weight")
        )
        sizes = members.groupBy("anchor").agg(
            self._n_blocks(), count("*").alias("n_members")
        )
        return materialize(
            skew_join(
                members, sizes.filter("n_members > 1").drop("n_members"), ["anchor"]
            )
        )

    def _stray_tiles(self, members: DataFrame) -> DataFrame:
        """Pair each block of ``is_stray`` members with every block of their neighbourhood."""
        left_counts = (
            members.filter("is_stray")
            .groupBy("anchor")
            .agg(self._n_blocks().alias("n_left"))
        )
        left_tiles = transform(
            _block_indices("n_blocks"), lambda j: _block_pair(_block("n_left"), j)
        )
        right_tiles = transform(
            _block_indices("n_left"), lambda i: _block_pair(i, _block("n_blocks"))
        )
        tiles = when(col("is_stray"), concat(left_tiles, right_tiles)).otherwise(
            right_tiles
        )
        return skew_join(members, left_counts, ["anchor"]).select(
            "anchor", "doc_id", "class", inline(tiles)
        )

    def _links(
        self, texts: DataFrame, tiles: DataFrame, frequent: Broadcast, spanning: bool
    ) -> DataFrame:
        """Repartition texts by tile, then prefix-filter and verify the candidate pairs."""
        width = self.width

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            filters = PrefixFilters(*frequent.value["filters"])
            buffer = []
            for ids, labels, sets in _iter_tiles(batches, width):
                for left, right, jaccard in filters.links(
                    sets, labels if spanning else None
                ):
                    buffer.append((*sorted((ids[left], ids[right])), jaccard))
                    if len(buffer) == 10_000:
                        yield zip(*buffer)
                        buffer = []
            if buffer:
                yield zip(*buffer)

        tiled_df = texts.join(materialize_lookup_table(tiles), "doc_id").repartition(
            *_TILE_KEYS
        )
        schema = "left_id LONG, right_id LONG, jaccard DOUBLE"
        edges = map_batches(
            tiled_df.sortWithinPartitions(*_TILE_KEYS), find_edges, schema
        )
        return edges.filter("left_id < right_id")

    def _n_blocks(self) -> Column:
        weight = F.sum(least("weight", lit(self.block_shingles)))
        return ceil(weight / self.block_shingles).alias("n_blocks")


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each component.

    If several rows share that id, one with the lexicographically greatest text is kept. Rows with
    a null id and documents without words are always kept.
    """
    duplicates = materialize(
        join.components(documents)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", (col("doc_id") == col("component_id")).alias("is_first"))
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    deduped = rows.join(
        materialize_lookup_table(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    tied_ids = materialize_lookup_table(duplicates.filter("is_first").select("doc_id"))
    if not tied_ids.isEmpty():
        max_text_row = max_by("row", coalesce("row.text", lit("")))
        deduped = deduped.union(
            rows.join(tied_ids, "doc_id").groupBy("doc_id").agg(max_text_row)
        )
    return deduped.select("row.*")


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), col("text").alias("text"))


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, list]]:
    for chunk in text_chunks(batches):
        yield chunk, shingle_sets(split_words(chunk["text"]), width)


def _iter_tiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    """Yield each tile's ids, labels and shingle sets, deduplicated and sorted by set size."""
    rows = (
        row
        for chunk, sets in _iter_shingle_sets(batches, width)
        for row in zip(
            *(chunk[name].to_pylist() for name in (*_TILE_KEYS, "doc_id", "class")),
            sets,
        )
        if len(row[-1])
    )
    for _, tile in groupby(rows, lambda row: row[: len(_TILE_KEYS)]):
        members = {
            (len(tokens), doc_id, tokens.tobytes()): (doc_id, label, tokens)
            for *_, doc_id, label, tokens in tile
        }
        yield tuple(zip(*(members[key] for key in sorted(members))))


def _block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("anchor", "doc_id"), col(n_blocks_col))


def _block_indices(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _block_pair(left: Column, right: Column) -> Column:
    return struct(left.alias("left_block"), right.alias("right_block"))


def _assign_ring_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with the next, wrapping around from the last to the first."""
    block = _block("n_blocks")
    adjacent = (pmod(block + step, col("n_blocks")) for step in (-1, 1))
    tiles = array(
        *(
            _block_pair(least(block, other), greatest(block, other))
            for other in adjacent
        )
    )
    return members.select("anchor", "doc_id", inline(array_distinct(tiles)))


def _flag_minority_members(members: DataFrame) -> DataFrame:
    """Set ``is_stray`` for members outside the largest component of their neighbourhood."""
    largest_components = (
        members.groupBy("anchor", "class")
        .count()
        .groupBy("anchor")
        .agg(F.max(struct("count", "class"))["class"].alias("largest"))
    )
    joined_df = skew_join(members, largest_components, ["anchor"])
    return materialize(joined_df.withColumn("is_stray", col("class") != col("largest")))


def _find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each matched, non-root ``doc_id`` to ``class``, the smallest id in its component."""
    edges = materialize(pairs.select("right_id", "left_id").toDF("child", "parent"))
    components = connected_components(partition_by_row_count(edges, _EDGES_PER_TASK))
    return materialize_lookup_table(components.toDF("doc_id", "class"))


def _with_class(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "doc_id", "left").withColumn(
        "class", coalesce("class", "doc_id")
    )

"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Spark range-partitions and ranks all vectors along each curve, then splits each curve into
equal-sized *windows*. A query searches the windows around its position on every curve. The
candidates are then merged and reranked by exact cosine similarity.

The search radius depends on the data: a few rows for clustered data, a large part of the curve
otherwise. It is calibrated by computing exact neighbours for a bounded sample of the queries and
choosing the smallest radius that achieves the target recall.

Identical vectors are deduplicated into one *point*, so duplicates add no indexing or search cost.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_list,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from answerlake.llm.frames import materialize_lookup_table, with_rank
from answerlake.llm.hilbert import Curves
from answerlake.llm.texts import map_batches, run_bounds
from answerlake.operators.skew import skew_join
from answerlake.storage import materialize

_LOG = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "asker LONG, point LONG, first_id LONG, score DOUBLE"
_RESULT_SCHEMA = "query_id LONG, rank INT, vec_id LONG, score DOUBLE"
_ROWS_PER_PRODUCT = 2048
_CANDIDATES_PER_MERGE = 500_000


@dataclass(frozen=True)
class HilbertKnnSearch:
    """Find ``k`` nearest neighbours using ``n_curves`` curves of ``n_axes`` dimensions each.

    The curves are fitted on ``fit_sample`` vectors, and the search radius is calibrated to
    ``target_recall`` on ``n_probes`` queries. Every vector is shuffled once per curve.
    """

    k: int = 5
    target_recall: float = 0.95
    n_curves: int = 24
    n_axes: int = 12
    window_rows: int = 256
    fit_sample: int = 2048
    n_probes: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.k, self.n_curves, self.window_rows) < 1
            or not 1 <= self.n_axes <= 63
        ):
            raise ValueError("sizes must be positive, and a curve has at most 63 axes")

    def nearest(self, vectors_df: DataFrame, queries_df: DataFrame) -> DataFrame:
        """Return ``query_id``, a 1-based ``rank``, ``vec_id`` and cosine similarity as ``score``.

        Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never
        matches its own id, ties go to the smaller id, and with fewer than ``k`` candidates all are
        returned. Rows with a null id, or a null, empty, zero or non-finite vector, are dropped.
        Shorter vectors are zero-padded. Duplicate rows count once, and an id with multiple
        vectors is scored by its closest one.
        """
        queries_df = _filter_valid_vectors(queries_df)
        points_df = self._points(_filter_valid_vectors(vectors_df), queries_df)
        dim = points_df.agg(F.max(size("vector"))).first()[0]
        if dim is None:
            return vectors_df.sparkSession.createDataFrame([], _RESULT_SCHEMA)
        positions_df = self._places(points_df, dim)
        radius = self._reach(points_df, positions_df, dim)
        candidates_df = self._search_windows(
            points_df.join(positions_df, "point"), radius, dim
        )
        return self._rerank(candidates_df, points_df, queries_df)

    def _points(self, vectors_df: DataFrame, queries_df: DataFrame) -> DataFrame:
        """Return each distinct ``vector`` with its hash ``point``, ``ids`` and ``is_asked``.

        Only the smallest ``k + 1`` ids per vector are kept, as no others can appear in a result.
        """
        row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        indexed_df = (
            vectors_df.distinct()
            .withColumn("place", row_number)
            .filter(col("place") <= self.k + 1)
        )
        query_vectors_df = queries_df.select(lit(None).alias("vec_id"), "vector")
        return materialize(
            indexed_df.drop("place")
            .unionByName(query_vectors_df)
            .groupBy("vector")
            .agg(
                collect_list("vec_id").alias("ids"),
                F.min("vec_id").alias("first_id"),
                bool_or(isnull("vec_id")).alias("is_asked"),
            )
            .withColumn("point", xxhash64("vector"))
        )

    def _places(self, points_df: DataFrame, dim: int) -> DataFrame:
        """Return each ``point`` with ``places``, its rank on each curve."""
        sample = _collect_sample(points_df, self.fit_sample)["vector"].combine_chunks()
        curves = Curves.fit(
            _to_unit_vectors(sample, dim), self.n_curves, self.n_axes, self.seed
        )

        def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for block in _split_batches(batches):
                keys = curves.keys(_to_unit_vectors(block["vector"], dim))
                yield [block["point"], list(keys)]

        schema = "point LONG, keys ARRAY<LONG>"
        keyed_df = materialize(
            map_batches(points_df.select("point", "vector"), compute_keys, schema)
        )
        exploded_df = keyed_df.select("point", posexplode("keys").alias("curve", "key"))
        positions = sort_array(collect_list(struct("curve", "rank")))["rank"]
        ranked_df = with_rank(exploded_df, ["curve"], ["key", "point"])
        return materialize(ranked_df.groupBy("point").agg(positions.alias("places")))

    def _reach(self, points_df: DataFrame, positions_df: DataFrame, dim: int) -> int:
        """Estimate the search radius from exact neighbours' minimum rank distance on any curve."""
        probes = _collect_sample(points_df.filter("is_asked"), self.n_probes)
        k = self.k

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            candidates = (
                _find_candidates(probes, pa.table(block), dim, k)
                for block in _split_batches(batches)
            )
            return _merge_top_k(candidates, k)

        exact_df = self._best(
            map_batches(
                points_df.filter("first_id IS NOT NULL"),
                search_exact,
                _CANDIDATE_SCHEMA,
            )
        )
        pairs_df = materialize_lookup_table(
            exact_df.filter("asker <> point").select("asker", "point")
        )
        neighbours_df = materialize_lookup_table(
            positions_df.join(pairs_df, "point").select("asker", "places")
        )
        min_distance = array_min(
            zip_with("places", "own_places", lambda a, b: F.abs(a - b))
        )
        distances = (
            positions_df.toDF("asker", "own_places")
            .join(neighbours_df, "asker")
            .select(min_distance)
            .toArrow()
        )
        radii = np.sort(distances[0].to_numpy())
        radius = max(
            radii[: int(np.ceil(self.target_recall * len(radii)))].max(initial=0),
            self.k,
        )
        _LOG.info(
            "%d of %d neighbours are within %d",
            sum(radii <= radius),
            len(radii),
            radius,
        )
        return int(radius)

    def _search_windows(self, points_df: DataFrame, radius: int, dim: int) -> DataFrame:
        """Partition points by window and search the windows within ``radius`` of each query."""
        k = self.k

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            return _merge_top_k(
                (
                    _find_candidates(*blocks, dim, k)
                    for blocks in _iter_window_blocks(batches)
                ),
                k,
            )

        def get_window(position: Column) -> Column:
            return floor(greatest(position, lit(0)) / self.window_rows)

        position = col("place")
        exploded_df = points_df.select(
            "*", posexplode("places").alias("curve", "place")
        )
        indexed_df = exploded_df.filter("first_id IS NOT NULL").withColumn(
            "number", get_window(position)
        )
        query_windows = explode(
            sequence(get_window(position - radius), get_window(position + radius))
        )
        queries_df = exploded_df.filter("is_asked").withColumn("number", query_windows)
        combined_df = indexed_df.unionByName(
            queries_df.withColumn("first_id", lit(None))
        ).select(
            (col("number") * self.n_curves + col("curve")).alias("window"),
            "point",
            "first_id",
            "vector",
        )
        partitioned_df = combined_df.repartition("window").sortWithinPartitions(
            "window", isnull("first_id")
        )
        return map_batches(partitioned_df, search_partition, _CANDIDATE_SCHEMA)

    def _rerank(
        self, candidates_df: DataFrame, points_df: DataFrame, queries_df: DataFrame
    ) -> DataFrame:
        """Expand the top candidate points to vector ids and return the top ``k`` per query id."""
        neighbours_df = skew_join(
            self._best(candidates_df), points_df.select("point", "ids"), ["point"]
        )
        query_points_df = queries_df.select("vec_id", xxhash64("vector")).toDF(
            "query_id", "asker"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            skew_join(query_points_df, neighbours_df, ["asker"])
            .select("query_id", explode("ids").alias("vec_id"), "score")
            .filter("query_id <> vec_id")
            .repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= self.k)
        )

    def _best(self, candidates_df: DataFrame) -> DataFrame:
        """Keep the top ``k + 1`` candidates per query point, as one may be a self-match."""
        rank_window = Window.partitionBy("asker").orderBy(
            desc("score"), "first_id", "point"
        )
        ranked_df = candidates_df.withColumn("place", dense_rank().over(rank_window))
        return ranked_df.filter(col("place") <= self.k + 1).distinct()


def _find_candidates(
    queries: pa.Table, points: pa.Table, dim: int, k: int
) -> list[np.ndarray]:
    """Select candidates with one matrix product and return ``_CANDIDATE_SCHEMA`` columns."""
    left, right = (
        _to_unit_vectors(table["vector"].combine_chunks(), dim)
        for table in (queries, points)
    )
    similarities = left @ right.T
    threshold = -np.inf
    if len(right) > k:
        threshold = np.partition(similarities, -k - 1, axis=1)[:, [-k - 1]] - 1e-12
    query_idx, point_idx = np.nonzero(similarities >= threshold)
    # Matrix product rounding depends on shape, so recompute scores to match across blocks.
    scores = np.clip((left[query_idx] * right[point_idx]).sum(axis=1), -1, 1)
    point_columns = (
        points[name].to_numpy()[point_idx] for name in ("point", "first_id")
    )
    return [queries["point"].to_numpy()[query_idx], *point_columns, scores]


def _merge_top_k(
    candidate_batches: Iterable[list[np.ndarray]], k: int
) -> Iterator[list]:
    """Reduce buffered candidates to the top ``k + 1`` per query point before the shuffle."""

    def select_top_k(buffer: list) -> list:
        queries, points, ids, scores = columns = [
            np.concatenate(chunks) for chunks in zip(*buffer)
        ]
        order = np.lexsort((points, ids, -scores, queries))
        order = order[
            np.union1d(run_bounds(queries[order]), run_bounds(points[order]))[:-1]
        ]
        bounds = run_bounds(queries[order])
        order = order[
            np.arange(len(order)) - np.repeat(bounds[:-1], np.diff(bounds)) <= k
        ]
        return [column[order] for column in columns]

    buffer, n_rows = [], 0
    for batch in candidate_batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch[0]) + 1) >= _CANDIDATES_PER_MERGE:
            yield select_top_k(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield select_top_k(buffer)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def _collect_sample(points_df: DataFrame, sample_size: int) -> pa.Table:
    """Collect the points with the smallest hashes, prefiltering to reduce each task's output."""
    fraction = min(1.0, (2 * sample_size + 50) / max(points_df.count(), 1))
    filtered_df = points_df.filter(col("point") <= (2 * fraction - 1) * 2.0**63)
    return (
        filtered_df.select("point", "vector")
        .orderBy("point")
        .limit(sample_size)
        .toArrow()
    )


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return the vectors as L2-normalised float64 rows, zero-padded to ``dim``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_PRODUCT):
            yield batch.slice(start, _ROWS_PER_PRODUCT)


def _iter_window_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield bounded query blocks with their window's indexed points, which must be sorted first."""

    def iter_window_chunks() -> Iterator[tuple[int, pa.RecordBatch]]:
        for block in _split_batches(batches):
            windows = block["window"].to_numpy()
            bounds = run_bounds(windows)
            yield from (
                (windows[start], block[start:end])
                for start, end in zip(bounds, bounds[1:])
            )

    for _, group in groupby(iter_window_chunks(), itemgetter(0)):
        indexed_batches = []
        for _, chunk in group:
            n_indexed = len(chunk) - chunk["first_id"].null_count
            if n_indexed:
                indexed_batches.append(chunk[:n_indexed])
            if indexed_batches and n_indexed < len(chunk):
                yield pa.table(chunk[n_indexed:]), pa.Table.from_batches(
                    indexed_batches
                )

"""Approximate nearest neighbour search by inner product, using a permutation index.

Vectors with similar directions rank a fixed set of pivots in nearly the same order (Amato, Gennaro
and Savino, "MI-File", 2014). Each vector is added to the posting lists of its nearest pivots along
with the pivot's rank. A query scans the posting lists of its own nearest pivots to compute
Spearman's footrule distance between permutations, and the closest candidates are reranked by exact
score. The search radius is calibrated from the distances of sampled pairs in each cosine bin.

The index is hash-partitioned by id into shards of bounded size, so no pivot or duplicate vector
becomes a hot key. Queries are grouped into blocks and replicated to every shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import checkpoint_and_clean_shuffle
from tallyhouse.llm.texts import lengths_to_offsets, concat_ranges

_SAMPLED_PER_PIVOT = 4
_FIRST_CANDIDATES_PER_NEIGHBOUR = 10
_CALIBRATION_QUERY_COUNT = 256
_COSINE_BINS = 100
_MIN_PAIRS_PER_BIN = 100
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class PermutationIndex:
    """An index whose ``entries`` store each vector's ``depth`` nearest ``pivots`` as ``permutation``.

    ``reach`` is the search radius per cosine bin: the footrule distance covering most of its pairs.

    Vectors that are null, empty or all zeros, contain a null or non-finite value, or have a null id
    are excluded from both the index and the queries. Rows are deduplicated by id. Shorter vectors
    are zero-padded. Searching an empty index returns no rows.
    """

    entries: DataFrame
    pivots: np.ndarray
    depth: int
    reach: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 512,
        depth: int = 48,
        recall: float = 0.95,
    ) -> PermutationIndex:
        """Index each row's ``embedding`` by ``vec_id``, targeting the given ``recall``.

        Only the pivots and search radii use a sample: four rows per pivot, selected by id hash.
        """
        valid_vectors = checkpoint_and_clean_shuffle(
            _filter_valid_vectors(vectors), "vectors"
        )
        sample_table = (
            valid_vectors.orderBy(F.xxhash64("vec_id"))
            .limit(_SAMPLED_PER_PIVOT * pivots)
            .toArrow()
        )
        sample = _normalize_vectors(_to_padded_matrix(sample_table["vector"]))
        pivot_vectors = _sample_farthest_points(sample, pivots)
        # Permutations are most discriminative when truncated to a subset of the pivots.
        depth = min(depth, math.ceil(len(pivot_vectors) / 2))
        entries = valid_vectors.withColumn(
            "permutation", _permutation("vector", pivot_vectors, depth)
        )
        radii = _calibrate_search_radius(
            sample, _nearest_pivots(sample, pivot_vectors, depth), recall
        )
        return cls(
            checkpoint_and_clean_shuffle(entries, "permutations"),
            pivot_vectors,
            depth,
            radii,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        skip_own_id: bool = False,
        shard_rows: int = 8192,
        block_rows: int = 1024,
    ) -> DataFrame:
        """Return the top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the exact double-precision inner product, with ties broken by the lower id.
        Each shard first reranks its closest candidates by footrule distance, ten for each result it
        is expected to contribute. Any other vector is reranked if it is within the search radius
        for the cosine similarity it would need to rank among those results.
        """
        permutation = _permutation("vector", self.pivots, self.depth)
        valid_queries = checkpoint_and_clean_shuffle(
            _filter_valid_vectors(queries).withColumn("permutation", permutation),
            "queries",
        )
        num_shards = max(math.ceil(self.entries.count() / shard_rows), 1)
        num_blocks = max(math.ceil(valid_queries.count() / block_rows), 1)

        def assign_bucket(num_buckets):
            return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")

        def explode_buckets(num_buckets):
            return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

        index_shards = self.entries.withColumns(
            {"shard": assign_bucket(num_shards), "block": explode_buckets(num_blocks)}
        )
        query_blocks = valid_queries.withColumns(
            {"shard": explode_buckets(num_shards), "block": assign_bucket(num_blocks)}
        )
        k_per_shard = min(k, math.ceil(k / num_shards + 2 * math.sqrt(k / num_shards)))
        candidates = (
            index_shards.groupBy("shard", "block")
            .cogroup(query_blocks.groupBy("shard", "block"))
            .applyInArrow(
                partial(_search_shard, k, k_per_shard, self.reach, skip_own_id),
                "query_id bigint, vec_id bigint, score double",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )


class InvertedFiles:
    """Posting lists mapping each pivot to the rows whose permutations contain it, with its rank."""

    def __init__(self, permutations: np.ndarray):
        self._size, self._depth = permutations.shape
        order = np.argsort(permutations, axis=None, kind="stable")
        self._pivots = permutations.ravel()[order]
        self._rows, ranks = np.divmod(order, self._depth)
        self._closeness = (self._depth - ranks).astype(np.int16)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance (sum of rank differences) to ``permutation``.

        A missing pivot has the zero-based rank ``depth``. Disjoint permutations have distance
        ``depth * (depth + 1)``, and each shared pivot subtracts twice the smaller of its two
        ``depth - rank`` weights.
        """
        starts = np.searchsorted(self._pivots, permutation)
        ends = np.searchsorted(self._pivots, permutation, "right")
        posting_spans = list(map(slice, starts.tolist(), ends.tolist()))
        rows = np.concatenate([self._rows[span] for span in posting_spans])
        index_weights = np.concatenate(
            [self._closeness[span] for span in posting_spans]
        )
        query_weights = np.repeat(
            np.arange(self._depth, 0, -1, dtype=np.int16), ends - starts
        )
        overlap = np.bincount(
            rows, np.minimum(index_weights, query_weights), self._size
        )
        return self._depth * (self._depth + 1) - 2 * overlap


def _search_shard(
    k: int,
    likely: int,
    reach: np.ndarray,
    skip_own_id: bool,
    shard: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if shard.num_rows and queries.num_rows:
        ids = shard["vec_id"].to_numpy()
        vectors = _to_padded_matrix(shard["vector"])
        inverted_index = InvertedFiles(_to_padded_matrix(shard["permutation"]))
        norms = np.hypot.reduce(vectors, axis=1, initial=0.0)
        cutoff_rank = min(
            max(_FIRST_CANDIDATES_PER_NEIGHBOUR * likely, k), len(ids) - 1
        )

        def rerank(mask, query_id, vector):
            rows = np.flatnonzero(mask & (ids != query_id) if skip_own_id else mask)
            scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), vector)
            top_k = np.lexsort((ids[rows], -scores))[:k]
            return np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]

        for query_id, vector, permutation in zip(
            queries["vec_id"].to_numpy(),
            _to_padded_matrix(queries["vector"], vectors.shape[1]),
            _to_padded_matrix(queries["permutation"]),
            strict=True,
        ):
            distances = inverted_index.footrule(permutation)
            initial_mask = (
                distances <= np.partition(distances, cutoff_rank)[cutoff_rank]
            )
            score_threshold = rerank(initial_mask, query_id, vector)[2][:likely].min(
                initial=np.inf
            )
            min_cosines = (
                score_threshold
                / norms
                / np.hypot.reduce(vector, initial=np.finfo(float).tiny)
            )
            within_radius = distances <= reach[_cosine_bins(min_cosines)]
            results.append(rerank(initial_mask | within_radius, query_id, vector))
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _calibrate_search_radius(
    sample: np.ndarray, permutations: np.ndarray, recall: float
) -> np.ndarray:
    """Return the ``recall`` quantile of pairwise footrule distances for each cosine bin.

    A bin with too few pairs falls back to the wider radius of the bin below it.
    """
    radii = np.full(_COSINE_BINS + 1, np.inf)
    if len(sample):
        inverted_index = InvertedFiles(permutations)
        distances = np.array(
            [
                inverted_index.footrule(query)
                for query in permutations[:_CALIBRATION_QUERY_COUNT]
            ]
        )
        bins = _cosine_bins(sample[:_CALIBRATION_QUERY_COUNT] @ sample.T)
        np.fill_diagonal(bins, 0)
        for bin_index in range(1, len(radii)):
            bin_distances = distances[bins == bin_index]
            has_enough_pairs = len(bin_distances) >= _MIN_PAIRS_PER_BIN
            radii[bin_index] = (
                np.quantile(bin_distances, recall)
                if has_enough_pairs
                else radii[bin_index - 1]
            )
    return radii


def _cosine_bins(cosines: np.ndarray) -> np.ndarray:
    return ((np.nan_to_num(cosines).clip(-1, 1) + 1) * (_COSINE_BINS / 2)).astype(
        np.intp
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    return df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero).dropDuplicates(
        ["vec_id"]
    )


def _sample_farthest_points(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    """Greedily select up to ``count`` vectors, each the farthest from those already selected."""
    selected = []
    max_similarity = np.full(len(unit_vectors), -np.inf)
    for _ in range(min(count, len(unit_vectors))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return unit_vectors[selected]


def _permutation(vector_col: str, pivots: np.ndarray, depth: int) -> Column:
    def compute_permutations(vectors: pa.Array) -> pa.Array:
        unit_vectors = _normalize_vectors(_to_padded_matrix(vectors, pivots.shape[1]))
        return pa.array(
            list(_nearest_pivots(unit_vectors, pivots, depth)), pa.list_(pa.int32())
        )

    return F.arrow_udf(compute_permutations, "array<int>")(vector_col)


def _nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray, depth: int
) -> np.ndarray:
    permutations = np.empty((len(unit_vectors), depth), np.int32)
    for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        permutations[rows] = np.argsort(-unit_vectors[rows] @ pivots.T)[:, :depth]
    return permutations


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, rescaling first to avoid overflow and underflow when squaring."""
    tiny = np.finfo(float).tiny
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert lists to a matrix, zero-padding or truncating each row to ``width``.

    Truncation preserves inner products because the other operand is zero beyond ``width``.
    """
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    width = lengths.max(initial=0) if width is None else width
    clipped_lengths = np.minimum(lengths, width)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < clipped_lengths[:, None]] = values[
        concat_ranges(lengths_to_offsets(lengths)[:-1], clipped_lengths)
    ]
    return matrix

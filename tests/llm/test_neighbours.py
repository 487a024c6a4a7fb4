"""Test the permutation index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.neighbours import InvertedFiles, PermutationIndex
from tests.llm.corpus import table


def embeddings(spark, rows):
    return table(spark, list(rows), vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def recall(results, vectors, k):
    """Return mean recall@k, asserting that the returned scores and ranks are correct."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    recalls = []
    for query_id in ids[ids % 20 == 0]:
        scores = dict(zip(ids, matrix @ vectors[query_id], strict=True))
        del scores[query_id]
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows]
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        exact_top_k = sorted(scores, key=lambda vec_id: -scores[vec_id])[:k]
        recalls.append(len({row.vec_id for row in rows} & set(exact_top_k)) / k)
    return np.mean(recalls)


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(12) for _ in range(50)])
    ranks = np.minimum(np.argsort(permutations), 5)
    distances = InvertedFiles(permutations[:, :5]).footrule(permutations[0, :5])
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


def test_recall_across_shards_with_varying_norms_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((6000, 48)) * rng.lognormal(0, 0.3, (6000, 1))
    points[1::3] = points[1] + rng.standard_normal((2000, 48)) / 4
    vectors = embeddings(spark, enumerate(points.tolist()))
    results = PermutationIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"),
        10,
        skip_own_id=True,
        shard_rows=2500,
        block_rows=200,
    )
    assert recall(results.collect(), dict(enumerate(points)), 10) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (3, [1.0, 0.0]),
        (2, [1.0]),
        (1, [2.0, 1.0, 5.0]),
        (1, [2.0, 1.0, 5.0]),
        (None, [1.0]),
    ]
    vectors = embeddings(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    results = PermutationIndex.build(vectors).search(vectors, 5, skip_own_id=True)
    assert sorted(results.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 1.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 1.0),
    ]


def test_empty_index_or_empty_queries_return_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert PermutationIndex.build(empty_df).search(single_row_df, 3).collect() == []
    assert PermutationIndex.build(single_row_df).search(empty_df, 3).collect() == []


def test_recall_on_sample_data(spark, sample_dir):
    vectors = queries.read_table(spark, sample_dir, "embeddings")["vec_id", "embedding"]
    results = queries.nearest_neighbours(spark, sample_dir).collect()
    assert recall(results, dict(vectors.collect()), 20) >= 0.9

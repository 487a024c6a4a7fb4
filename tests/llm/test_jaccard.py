"""Tests that the prefix-filter join finds exactly the same pairs as a brute-force comparison."""

import random
from itertools import combinations

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    random_text,
    tokenize,
)


def shingles(text, width):
    words = tokenize(text, r"[^\x20\x09-\x0D]+")
    return {
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, min_percent):
    return {
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
    }


def roots_of(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.fixture(scope="module")
def texts():
    """Edge cases, duplicates, sparse and dense clusters, a transitive chain, and boilerplate."""
    rng = random.Random(5)

    def mutate(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = random_text(rng.random(), 1)
        return " ".join(words)

    long_text = random_text("long", 30_000)
    chain_words = random_text("chain", 200).split()
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *["WORD", "two words", "Two\twords", long_text, mutate(long_text, 100)],
        *[mutate(random_text("loose", 90), rng.randint(0, 4)) for _ in range(60)],
        *[f"{random_text('tight', 60)} {n}" for n in range(40)],
        *[" ".join(chain_words[pos : pos + 100]) for pos in range(0, 100, 5)],
        *[f"{random_text('footer', 40)} {random_text(n, n)}" for n in range(30)],
        *[random_text(n, rng.randint(3, 12), "ab")[::2] for n in range(60)],
    ]
    rng.shuffle(corpus)
    return dict(enumerate(corpus))


def test_finds_each_similar_pair_of_distinct_sets_once(spark, texts):
    sets = {doc_id: shingles(text, 3) for doc_id, text in texts.items()}
    join = JaccardJoin(shingle_words=3, min_percent=75, block_shingles=3000)
    members, pairs = join.similar_sets(documents(spark, texts.items()))

    canonical_ids = {
        d: min(e for e in sets if e == d or sets[d] and sets[e] == sets[d])
        for d in sets
    }
    assert sorted(members.collect()) == [
        (d, len(sets[d]), canonical_ids[d]) for d in sorted(sets)
    ]
    expected = brute_force_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in canonical_ids.values()}, 75
    )
    assert len(expected) > 1000
    assert sorted(pairs.collect()) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in sorted(expected)
    ]


def test_components_are_exact_when_pairs_in_large_clusters_are_skipped(
    spark, texts, without_broadcasts
):
    sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    rows = [*texts.items(), *list(texts.items())[:20], (None, texts[0])]
    components = (
        JaccardJoin(block_shingles=2000).components(documents(spark, rows)).collect()
    )
    roots = roots_of(sets, brute_force_similar_pairs(sets, 80))
    assert sorted(components) == [(d, len(sets[d]), roots[d]) for d in sorted(sets)]


def test_deduplicate_uses_inclusive_threshold_and_keeps_smallest_id(spark):
    rows = [
        (3, "a b c d e"),
        (2, "a b c d"),
        (4, "a b c x"),
        (5, None),
        (6, ""),
        (None, "a b c d"),
    ]
    docs = documents(spark, rows)
    deduplicated = JaccardJoin(shingle_words=1).deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert {row.doc_id for row in deduplicated.collect()} == {2, 4, 5, 6, None}


def test_deduplicate_compares_largest_text_per_id(spark):
    original = random_text("original", 200)
    unrelated = random_text("aside", 150)
    rows = [
        (1, original),
        (2, f"{original} extra"),
        (2, unrelated),
        (2, None),
        (3, unrelated),
    ]
    deduplicated = (
        JaccardJoin().deduplicate(documents(spark, rows)).select("doc_id", "text")
    )
    assert set(deduplicated.collect()) == {
        (1, original),
        (2, unrelated),
        (2, None),
        (3, unrelated),
    }


def test_adaptive_prefix_stops_growing_at_expensive_posting_lists(spark):
    def make_shared_shingles(*frequencies):
        return [(frequency, n) for n, frequency in enumerate(frequencies)]

    ordered_sets = spark.createDataFrame(
        [
            (1, 10, make_shared_shingles(2, 2, 2, *[9000] * 7)),
            (2, 10, make_shared_shingles(*[50] * 5, *[9000] * 5)),
        ],
        "set_id bigint, size bigint, shared array<struct<frequency: bigint, shingle: bigint>>",
    )
    prefixes = (
        JaccardJoin()
        ._adaptive_prefixes(ordered_sets)
        .select("set_id", "matches", "prefix")
    )
    assert sorted(prefixes.collect()) == [(1, 1, [0, 1, 2]), (2, 3, [0, 1, 2, 3, 4])]


def test_no_documents(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_randomly_ordered_path_graph_is_one_component(spark):
    nodes = random.Random(1).sample(range(40), 40)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (50, 50), (61, 60)], "a long, b long"
    )
    roots = dict(connected_components(edges, "a", "b").collect())
    assert roots == dict.fromkeys(range(1, 40), 0) | {61: 60}


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.near_duplicate_components(spark, sample_dir)
    assert_matches_sql(
        result, queries.get_reference_sql("near_duplicate_components"), sample_dir
    )

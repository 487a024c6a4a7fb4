"""Exact Jaccard similarity self-join of documents using adaptive prefix filtering.

With shingles sorted by ascending frequency, two similar sets share a shingle in their minimal
prefixes, and share ``m`` shingles when both prefixes are extended by ``m - 1`` (Wang, Li and Feng,
"Can we beat the prefix filtering?", 2012). Each set uses the ``m`` with the lowest estimated cost,
and only pairs with that many matches are verified. The join runs in four steps:

1. Deduplicate identical sets, and prune sets whose prefix shingles occur in no other document.
2. Sort each remaining set by exact shingle frequency and select its prefix.
3. Assign sets that share prefix shingles to candidate groups (the ``family`` column), and split
   the groups into blocks of bounded size.
4. For each pair of blocks that share a prefix shingle (the ``meeting`` column), count matches and
   verify candidates within one task, so candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.frames import (
    checkpoint_and_clean_shuffle,
    checkpoint_and_maybe_broadcast,
    select_docs_with_id,
)
from tallyhouse.llm.shingles import shingle_signature, shingle_set
from tallyhouse.llm.texts import lengths_to_offsets, concat_ranges
from tallyhouse.operators.joins import LookupChain

_PROBES_PER_PREFIX_SHINGLE = 2
# Fixed per-set overhead, in shingles, that bounds the number of small sets in a block.
_SET_WEIGHT = 100
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_EDGES_SCHEMA = "left_id bigint, right_id bigint, similarity double"


class SimilarSets(NamedTuple):
    """``members`` maps each ``doc_id`` to ``n_shingles`` and ``set_id``, the smallest ID with an
    identical set. ``links`` holds edges between sets (``left_id < right_id``) with ``similarity``.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Finds documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    ``max_matches`` caps the required prefix overlap, and ``block_shingles`` sets the block size.
    Both affect only performance, not the result. Shingles are compared by 64-bit hash.

    Texts are never truncated. A null text or one without words has an empty set and matches
    nothing. The threshold is inclusive. Duplicate rows count once, rows with a null ID are
    ignored, and empty input gives empty output. If different texts share an ID, the one with the
    most shingles represents it, with ties broken by the largest hash.
    """

    shingle_words: int = 5
    min_percent: int = 80
    max_matches: int = 6
    block_shingles: int = 250_000

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")

    def similar_sets(self, docs: DataFrame) -> SimilarSets:
        """Return each document's set membership and all edges between distinct sets."""
        members, edges = self._join(docs, every_link=True)
        return SimilarSets(members.drop("text_hash"), edges)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's smallest ID.

        Sets already known to be connected are not compared, so the cost of a large cluster of
        near-duplicates is linear in its size, even though its edge count is quadratic.
        """
        return self._components(docs).drop("text_hash")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove near-duplicates, keeping the smallest ID in each connected component.

        If different texts share an ID, only the representative is compared; the others are kept.
        """
        duplicates = self._components(docs).filter(
            F.col("component_id") != F.col("doc_id")
        )
        drop_keys = checkpoint_and_maybe_broadcast(
            duplicates.select(_DOCUMENT_KEY), "near-duplicates"
        )
        same_text = F.xxhash64(docs["text"]) == drop_keys["text_hash"]
        return docs.join(
            drop_keys, [docs["doc_id"] == drop_keys["doc_id"], same_text], "left_anti"
        )

    def _components(self, docs: DataFrame) -> DataFrame:
        members, edges = self._join(docs, every_link=False)
        roots = connected_components(edges, "left_id", "right_id").toDF(
            "set_id", "root"
        )
        with_roots = LookupChain.of(members, "doc_id").left(roots, "set_id").rows
        component_id = F.coalesce("root", "set_id").alias("component_id")
        return with_roots.select(*_DOCUMENT_KEY, "n_shingles", component_id)

    def _join(self, docs: DataFrame, every_link: bool) -> SimilarSets:
        texts = select_docs_with_id(docs).withColumn("text_hash", F.xxhash64("text"))
        signatures = self._outlines(texts)
        members = checkpoint_and_clean_shuffle(
            _group_identical_sets(signatures), "set-members"
        )
        sets = checkpoint_and_clean_shuffle(
            self._contested_sets(texts, signatures, members), "shingle-sets"
        )
        prefixes = checkpoint_and_clean_shuffle(
            self._adaptive_prefixes(_shared_shingles(sets)), "prefixes"
        )
        postings = checkpoint_and_clean_shuffle(
            _build_postings(prefixes), "prefix-postings"
        )

        records = sets.join(prefixes.select("set_id", "matches", "prefix"), "set_id")
        groups = checkpoint_and_clean_shuffle(
            _assign_candidate_groups(postings), "families"
        )
        if not every_link:
            groups = self._settle_crowded(groups, records)
        assignments = _assign_block_pairs(
            postings, checkpoint_and_clean_shuffle(self._blocks(groups), "blocks")
        )

        def verify(block_pair: pa.Table) -> pa.Table:
            return _verify_candidate_pairs(block_pair, self.min_percent, every_link)

        edges = (
            assignments.join(records, "set_id")
            .groupBy("meeting")
            .applyInArrow(verify, _EDGES_SCHEMA)
        )
        leader_edges = groups.filter("family.settled").select(
            "family.leader", "set_id", "similarity"
        )
        return SimilarSets(members, edges.union(leader_edges))

    def _overlap_needed(self, size: Column) -> Column:
        return F.floor((size * self.min_percent + 99) / 100)

    def _shortest_prefix(self, size: Column) -> Column:
        return size - self._overlap_needed(size) + 1

    def _outlines(self, texts: DataFrame) -> DataFrame:
        probe_fraction = min(
            1.0, _PROBES_PER_PREFIX_SHINGLE * max(100 - self.min_percent, 1) / 100
        )
        signature = shingle_signature("text", self.shingle_words, probe_fraction).alias(
            "outline"
        )
        signatures = texts.select(*_DOCUMENT_KEY, signature).select(
            *_DOCUMENT_KEY, "outline.*"
        )
        return checkpoint_and_clean_shuffle(signatures, "outlines")

    def _contested_sets(
        self, texts: DataFrame, signatures: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Return the distinct full shingle sets, pruning those that cannot match any other.

        Shingles unique to one document sort first. If a document's probes alone contain enough
        of them to fill its prefix, no other set can match that prefix.
        """
        unique_counts = (
            signatures.select("text_hash", F.explode("probes").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("documents"), F.min("text_hash").alias("text_hash"))
            .filter("documents = 1")
            .groupBy("text_hash")
            .agg(F.count("*").alias("unshared"))
        )
        candidates = (
            members.filter("doc_id = set_id AND n_shingles > 0")
            .join(unique_counts, "text_hash", "left")
            .filter(
                F.zeroifnull("unshared") < self._shortest_prefix(F.col("n_shingles"))
            )
        )
        keys = checkpoint_and_maybe_broadcast(
            candidates.select(_DOCUMENT_KEY), "contested-ids"
        )
        candidate_texts = texts.join(keys, _DOCUMENT_KEY, "left_semi").dropDuplicates(
            _DOCUMENT_KEY
        )
        shingles = shingle_set("text", self.shingle_words)
        return candidate_texts.select(
            F.col("doc_id").alias("set_id"), shingles.alias("shingles")
        )

    def _adaptive_prefixes(self, sorted_sets: DataFrame) -> DataFrame:
        """Select each set's ``prefix`` (excluding unique shingles) and its required ``matches``.

        The first ``shortest`` shingles form the single-match prefix. A longer prefix scans more
        postings but yields at most one candidate per ``matches`` postings. The cost of verifying
        a candidate is the set size.
        """
        size = F.col("size")
        min_length = F.col("shortest")

        def count_postings(matches):
            frequencies = F.slice("shared.frequency", 1, min_length + matches - 1)
            return F.aggregate(
                frequencies, F.lit(0.0), lambda acc, freq: acc + freq - 1
            )

        def estimate_cost(matches):
            n_candidates = F.least(count_postings(1), count_postings(matches) / matches)
            cost = count_postings(matches) + n_candidates * size
            return F.struct(cost.alias("cost"), matches.alias("matches"))

        n_unique = size - F.size("shared")
        match_limit = F.least(F.lit(self.max_matches), self._overlap_needed(size)).cast(
            "int"
        )
        lowest_cost = F.array_min(
            F.transform(F.sequence(F.lit(1), match_limit), estimate_cost)
        )
        return (
            sorted_sets.withColumn(
                "shortest", (self._shortest_prefix(size) - n_unique).cast("int")
            )
            .filter(min_length > 0)
            .withColumn("matches", lowest_cost["matches"])
            .withColumn(
                "prefix",
                F.slice("shared.shingle", 1, min_length + F.col("matches") - 1),
            )
            .drop("shared")
        )

    def _block_counts(self, groups: DataFrame) -> DataFrame:
        weight = F.sum(F.col("size") + _SET_WEIGHT)
        return groups.groupBy("family").agg(
            F.ceil(weight / self.block_shingles).alias("blocks")
        )

    def _blocks(self, groups: DataFrame) -> DataFrame:
        """Hash each set to a ``block`` within its group; ``blocks`` is the group's block count."""
        with_counts = (
            LookupChain.of(groups, "set_id")
            .inner(self._block_counts(groups), "family")
            .rows
        )
        block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("block")
        return with_counts.select("set_id", "family", "blocks", block)

    def _settle_crowded(self, groups: DataFrame, records: DataFrame) -> DataFrame:
        """Compare each set in a multi-block group with the group's leader before pairing blocks.

        Sets that match the leader form a separate group marked ``settled``. They are already
        connected, so that group's blocks need not be compared with each other.
        """
        large_groups = self._block_counts(groups).filter("blocks > 1").select("family")
        large_groups = checkpoint_and_clean_shuffle(large_groups, "crowded-families")
        if large_groups.isEmpty():
            return groups
        leaders = records.join(
            large_groups, F.col("set_id") == F.col("family.leader")
        ).select("family", F.struct("shingles", "matches", "prefix").alias("first"))
        members = (
            LookupChain.of(groups, "set_id")
            .inner(large_groups, "family")
            .rows.join(records, "set_id")
        )
        pairs = (
            LookupChain.of(members, "set_id", origin=groups)
            .inner(leaders, "family")
            .rows
        )

        matches = F.size(F.array_intersect("prefix", "first.prefix"))
        overlap = F.size(F.array_intersect("shingles", "first.shingles")).cast("bigint")
        union = F.size("shingles") + F.size("first.shingles") - overlap
        verified = (
            pairs.filter(matches >= F.least("matches", "first.matches"))
            .filter(100 * overlap >= self.min_percent * union)
            .select("set_id", (overlap / union).alias("similarity"))
        )
        scored = groups.drop("similarity").join(verified, "set_id", "left")
        group_key = F.col("family").withField("settled", F.isnotnull("similarity"))
        return checkpoint_and_clean_shuffle(
            scored.withColumn("family", group_key), "settled-families"
        )


def _group_identical_sets(signatures: DataFrame) -> DataFrame:
    """Map each document to the smallest ID with an identical set. Empty sets are not grouped."""
    largest = F.max(F.struct("size", "text_hash", "digest")).alias("largest")
    documents = signatures.groupBy("doc_id").agg(largest).select("doc_id", "largest.*")
    min_ids = (
        documents.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"))
    )
    joined = (
        LookupChain.of(documents, "doc_id", origin=signatures)
        .left(min_ids, "digest")
        .rows
    )
    set_id = F.coalesce("first_id", "doc_id").alias("set_id")
    return joined.select(*_DOCUMENT_KEY, F.col("size").alias("n_shingles"), set_id)


def _shared_shingles(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and the shingles ``shared`` with other sets, rarest first."""
    with_sizes = sets.withColumn("size", F.size("shingles").cast("bigint"))
    shingles = with_sizes.select(
        "set_id", "size", F.explode("shingles").alias("shingle")
    )
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("frequency"))
    frequencies = checkpoint_and_clean_shuffle(
        counts.filter("frequency > 1"), "shingle-frequencies"
    )
    shared = LookupChain.of(shingles, "set_id").inner(frequencies, "shingle").rows
    by_frequency = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))
    return (
        shared.repartition("set_id")
        .groupBy("set_id", "size")
        .agg(by_frequency.alias("shared"))
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Build an inverted index of the shingles that occur in more than one minimal prefix.

    Each posting includes ``leader``, the smallest set ID in its posting list.
    """
    shingle = F.explode(F.slice("prefix", 1, F.col("shortest"))).alias("shingle")
    postings = prefixes.select("set_id", "size", shingle)
    leader = F.min("set_id").alias("leader")
    n_sets = F.count("*").alias("sets")
    leaders = (
        postings.groupBy("shingle").agg(leader, n_sets).filter("sets > 1").drop("sets")
    )
    return LookupChain.of(postings, "set_id").inner(leaders, "shingle").rows


def _assign_candidate_groups(postings: DataFrame) -> DataFrame:
    """Group sets by the smallest set ID with which they share a prefix shingle."""
    group_key = F.struct(F.min("leader").alias("leader"), F.lit(False).alias("settled"))
    groups = postings.groupBy("set_id", "size").agg(group_key.alias("family"))
    return groups.withColumn("similarity", F.lit(None).cast("double"))


def _assign_block_pairs(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each set with every block of the groups it shares a prefix shingle with.

    ``meeting`` identifies the block pair. The first block is the ``probe`` side and the second is
    the ``indexed`` side. When a block is paired with itself, its sets are on both sides.
    """
    block_postings = postings.select("set_id", "shingle").join(blocks, "set_id")
    shingle_groups = block_postings.select(
        "shingle", F.struct("family", "blocks").alias("other")
    ).distinct()
    assignments = (
        LookupChain.of(block_postings, "set_id", origin=postings)
        .inner(shingle_groups, "shingle")
        .rows.filter("NOT (family.settled AND family = other.family)")
        .select("set_id", "family", "block", "other")
        .distinct()
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("other.blocks") - 1))
        )
    )
    block_key = F.struct("family", "block")
    other_key = F.struct("other.family", F.col("other_block").alias("block"))
    pair_key = F.struct(
        F.least(block_key, other_key).alias("first"),
        F.greatest(block_key, other_key).alias("second"),
    )
    side_flags = (block_key <= other_key).alias("probe"), (
        block_key >= other_key
    ).alias("indexed")
    return assignments.select("set_id", pair_key.alias("meeting"), *side_flags)


def _verify_candidate_pairs(
    block_pair: pa.Table, min_percent: int, every_link: bool
) -> pa.Table:
    """Return all edges in a block pair, or only a spanning forest if ``every_link`` is false."""
    ids = block_pair["set_id"].to_numpy()
    min_matches = block_pair["matches"].to_numpy()
    is_probe = block_pair["probe"].to_numpy()
    is_indexed = block_pair["indexed"].to_numpy()
    prefixes = block_pair["prefix"].combine_chunks()
    shingles = block_pair["shingles"].combine_chunks()

    index_keys = prefixes.flatten().to_numpy()
    index_rows = prefixes.value_parent_indices().to_numpy()
    order = np.argsort(index_keys)
    order = order[is_indexed[index_rows[order]]]
    index_keys = index_keys[order]
    index_rows = index_rows[order]

    codes = shingles.flatten().dictionary_encode().indices.to_numpy()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    in_probe_set = np.zeros(len(codes), bool)
    component = np.arange(len(ids))
    edges = []
    for probe in np.flatnonzero(is_probe):
        prefix = prefixes[probe].values.to_numpy()
        low = np.searchsorted(index_keys, prefix)
        high = np.searchsorted(index_keys, prefix, "right")
        matches = np.bincount(
            index_rows[concat_ranges(low, high - low)], minlength=len(ids)
        )
        is_candidate = (matches >= np.minimum(min_matches, min_matches[probe])) & (
            component != component[probe]
        )
        min_sizes = np.minimum(sizes, sizes[probe])
        max_sizes = np.maximum(sizes, sizes[probe])
        is_candidate &= 100 * min_sizes >= min_percent * max_sizes
        if is_indexed[probe]:
            is_candidate[:probe] = False
        candidates = np.flatnonzero(is_candidate)
        if not len(candidates):
            continue

        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe_set[probe_codes] = True
        is_shared = in_probe_set[
            codes[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_probe_set[probe_codes] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[probe] + sizes[candidates] - overlap
        verified = np.flatnonzero(100 * overlap >= min_percent * union)
        if not every_link:
            to_merge, first_indices = np.unique(
                component[candidates[verified]], return_index=True
            )
            component[np.isin(component, to_merge)] = component[probe]
            verified = verified[first_indices]
        neighbor_ids = ids[candidates[verified]]
        endpoints = np.minimum(neighbor_ids, ids[probe]), np.maximum(
            neighbor_ids, ids[probe]
        )
        edges.append((*endpoints, overlap[verified] / union[verified]))

    empty_edges = (ids[:0], ids[:0], np.empty(0))
    columns = [
        np.concatenate(column) for column in zip(empty_edges, *edges, strict=True)
    ]
    return pa.table(columns, ["left_id", "right_id", "similarity"])

"""Detect and remove benchmark passages in training documents.

Each task splits its documents into shards of bounded size, builds an FM-index per shard, and
searches it for every benchmark window. Texts are searched and edited without being shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.fm_index import NO_WORD, UNKNOWN_WORD, FmIndex
from tallyhouse.llm.frames import (
    checkpoint_and_clean_shuffle,
    find_gaps,
    select_docs_with_id,
    merge_spans,
    evaluate_once,
    per_text,
)
from tallyhouse.llm.texts import (
    NOT_ALPHANUMERIC,
    SLICE_BYTES,
    Words,
    list_array,
    concat_ranges,
    split_words,
    struct_array,
)

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_MATCHES_SCHEMA = f"n_words bigint, item_ids array<string>, word_spans {_SPANS_TYPE}, byte_spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against a benchmark with ``item_id`` and ``text`` columns.

    A window is an n-gram of ``window_words`` words from an item, or the whole item if it is shorter.
    Words are alphanumeric, with ASCII letters lowercased. The benchmark is sent to tasks in blocks
    of about ``block_bytes``, each costing one pass over the corpus. Texts are not truncated.

    Null or empty documents and items have no words. An item without an ID still matches, but is not
    listed. Duplicate items count once, and an empty benchmark matches nothing.
    """

    window_words: int = 10
    shard_bytes: int = SLICE_BYTES
    block_bytes: int = 8 * 1024 * 1024

    def find(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return matches per ``doc_id``, with total (``n_words``) and matched (``n_hit``) word counts.

        ``item_ids`` lists the matched items as sorted strings. ``word_spans`` and ``byte_spans``
        are the merged, half-open removal spans, as word and UTF-8 byte offsets. Duplicate rows
        count once, and rows without an ID are excluded.
        """

        def checkpoint_matches(matches):
            matches_df = select_docs_with_id(docs_df).select(
                "doc_id", matches.alias("found")
            )
            return checkpoint_and_clean_shuffle(
                matches_df.select("doc_id", "found.*"), "benchmark-findings"
            )

        def collect_flattened(column):
            return F.flatten(F.collect_set(column))

        def add_span_length(acc, span):
            return acc + span["end"] - span["start"]

        block_dfs = map(checkpoint_matches, self._searches("text", benchmark_df))
        return (
            reduce(lambda acc, df: acc.union(df), block_dfs)
            .groupBy("doc_id")
            .agg(
                F.max("n_words").alias("n_words"),
                F.sort_array(F.array_distinct(collect_flattened("item_ids"))).alias(
                    "item_ids"
                ),
                merge_spans(collect_flattened("word_spans")).alias("word_spans"),
                merge_spans(collect_flattened("byte_spans")).alias("byte_spans"),
            )
            .withColumn(
                "n_hit",
                F.aggregate("word_spans", F.lit(0).cast("bigint"), add_span_length),
            )
        )

    def remove(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Replace each removal span with a newline, preserving all rows and columns of ``docs_df``.

        Rows are processed independently, including duplicates and rows without an ID. Spans are
        accumulated across blocks, so all overlapping passages are found before any text is removed.
        """
        df = docs_df.select(
            F.struct("*").alias("row"), F.array().cast(_SPANS_TYPE).alias("byte_spans")
        )
        for block_index, matches in enumerate(self._searches("row.text", benchmark_df)):
            if block_index:
                df = checkpoint_and_clean_shuffle(df, "removal-spans")
            spans = merge_spans(F.concat("byte_spans", "found.byte_spans")).alias(
                "byte_spans"
            )
            df = df.withColumn("found", matches).select("row", spans)

        def remove_spans(text_bytes):
            def extract_gap(gap):
                return F.substr(
                    text_bytes, gap["start"] + 1, gap["end"] - gap["start"]
                ).cast("string")

            return F.array_join(
                F.transform(
                    find_gaps(F.col("byte_spans"), F.length(text_bytes)), extract_gap
                ),
                "\n",
            )

        text_bytes = F.col("row.text").cast("binary")
        cleaned_text = F.when(
            F.size("byte_spans") > 0, evaluate_once(text_bytes, remove_spans)
        )
        row = F.col("row").withField("text", F.coalesce(cleaned_text, "row.text"))
        return df.select(row.alias("row")).select("row.*")

    def _searches(self, text_col: str, benchmark_df: DataFrame) -> Iterator[Column]:
        """Yield one expression per benchmark block that finds its matches in ``text_col``."""
        items_df = benchmark_df.select(
            F.col("item_id").cast("string"), "text"
        ).distinct()
        total_bytes = items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", *items_df.columns)))
        ).first()[0]
        num_blocks = max(math.ceil((total_bytes or 0) / self.block_bytes), 1)
        for block_index in range(num_blocks):
            block_df = items_df.filter(
                F.pmod(F.xxhash64(*items_df.columns), F.lit(num_blocks)) == block_index
            )
            windows = _Windows.of(block_df.toArrow(), self.window_words)
            yield per_text(windows.search, text_col, _MATCHES_SCHEMA, self.shard_bytes)


@dataclass(frozen=True)
class _Windows:
    """A block's distinct windows. Window ``w`` occurs in items ``owners[bounds[w]:bounds[w + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _Windows:
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        item_indices = np.repeat(np.arange(len(items)), window_counts)
        positions = concat_ranges(words.bounds[:-1], window_counts)[
            :, None
        ] + np.arange(window_words)
        in_bounds = positions < words.bounds[item_indices + 1, None]
        windows = np.full(positions.shape, NO_WORD, np.int32)
        windows[in_bounds] = words.codes[positions[in_bounds]]

        codes, window_indices = np.unique(windows, axis=0, return_inverse=True)
        order = np.argsort(window_indices)
        bounds = np.searchsorted(window_indices[order], np.arange(len(codes) + 1))
        item_ids = items["item_id"].combine_chunks()
        return cls(words.vocabulary, codes, bounds, item_indices[order], item_ids)

    def search(self, shard: pa.Array) -> pa.Array:
        """Index one shard of texts and return the matches for each text."""
        words = split_words(shard, NOT_ALPHANUMERIC)
        shard_codes = (
            pc.index_in(self.vocabulary, words.vocabulary)
            .fill_null(UNKNOWN_WORD)
            .to_numpy()
        )
        phrases = np.where(self.codes == NO_WORD, NO_WORD, shard_codes[self.codes])
        window_indices, text_indices, starts = FmIndex(words.codes, words.bounds).find(
            phrases
        )
        lengths = (self.codes != NO_WORD).sum(axis=1)[window_indices]
        return struct_array(
            n_words=words.counts,
            item_ids=self._items(window_indices, text_indices, len(shard)),
            **_removal_spans(words, text_indices, starts, lengths),
        )

    def _items(
        self, window_indices: np.ndarray, text_indices: np.ndarray, num_texts: int
    ) -> pa.Array:
        text_indices, window_indices = np.unique(
            np.stack([text_indices, window_indices]), axis=1
        )
        item_counts = self.bounds[window_indices + 1] - self.bounds[window_indices]
        pairs = [
            np.repeat(text_indices, item_counts),
            self.owners[concat_ranges(self.bounds[window_indices], item_counts)],
        ]
        text_indices, item_indices = np.unique(np.stack(pairs), axis=1)
        ids = self.item_ids.take(item_indices)
        has_id = ids.is_valid().to_numpy(zero_copy_only=False)
        return list_array(ids.drop_null(), text_indices[has_id], num_texts)


def _removal_spans(
    words: Words, text_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> dict[str, pa.Array]:
    """Merge overlapping or adjacent matches. Padding after each text prevents cross-text merges."""
    text_offsets = words.bounds + np.arange(len(words.bounds))
    match_starts = text_offsets[text_indices] + starts
    size = text_offsets[-1]
    deltas = np.bincount(match_starts, minlength=size) - np.bincount(
        match_starts + lengths, minlength=size
    )
    span_starts, span_ends = (
        np.flatnonzero(np.diff(np.cumsum(deltas) > 0, prepend=False)).reshape(-1, 2).T
    )
    parent_indices = np.searchsorted(text_offsets, span_starts, "right") - 1
    word_spans = struct_array(
        start=span_starts - text_offsets[parent_indices],
        end=span_ends - text_offsets[parent_indices],
    )
    byte_spans = struct_array(
        start=words.starts[span_starts - parent_indices],
        end=words.ends[span_ends - parent_indices - 1],
    )
    return {
        "word_spans": list_array(word_spans, parent_indices, len(words.counts)),
        "byte_spans": list_array(byte_spans, parent_indices, len(words.counts)),
    }

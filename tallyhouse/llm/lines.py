"""Deduplicate repeated runs of lines using winnowing over line hashes.

A *window* is a minimal run of lines that meets the duplicate threshold, and its smallest line hash
is a fingerprint (Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same line, so
every duplicate is guaranteed to share a fingerprint with its original. Positions are joined on
fingerprints, and each match is extended backwards and forwards. The extensions are compared by hash
in a single aggregation, which avoids a pairwise explosion on very common lines. All occurrences
after the first are merged into the runs to remove.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.frames import (
    checkpoint_and_clean_shuffle,
    checkpoint_and_maybe_broadcast,
    find_gaps,
    select_docs_with_id,
    merge_spans,
    evaluate_once,
    per_text,
)
from tallyhouse.operators.joins import LookupChain

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SIGNATURE_TYPE = pa.struct(
    {
        "numbers": pa.list_(pa.int32()),
        "hashes": pa.list_(pa.int64()),
        "words": pa.list_(pa.int32()),
        "fingerprints": pa.list_(pa.int32()),
    }
)
_EXTENSIONS_TYPE = pa.list_(
    pa.struct({"content": pa.binary(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class LineDedup:
    """Removes duplicate runs of at least ``min_words`` words or ``min_lines`` lines.

    By default a single line counts as a run, so every line is a fingerprint and all duplicates are
    removed, however short or rare. Higher thresholds produce fewer fingerprints and keep shorter
    duplicates.

    Occurrences are ordered by document id, then by start position, and the first occurrence of any
    line is kept. Lines are split on ``\\n`` and compared after whitespace normalization. Blank
    lines are ignored in matching and removed only when they fall between removed lines. Texts are
    processed in full, without truncation.

    Null or empty texts and rows without an id are left unchanged. Duplicate rows are treated as one
    document and receive the same edits. Different texts with the same id are separate documents,
    ordered by text hash. Empty input produces empty output.
    """

    min_words: int = 1
    min_lines: int = 1

    def repeated_runs(self, docs: DataFrame) -> DataFrame:
        """Return duplicate ``runs`` as half-open line spans per ``doc_id`` and ``text_hash``."""
        signature = per_text(
            self._outlines, "text", from_arrow_type(_SIGNATURE_TYPE).simpleString()
        )
        texts = select_docs_with_id(docs).withColumn("text_hash", F.xxhash64("text"))
        signatures = texts.select(*_DOCUMENT_KEY, signature.alias("outline"))
        signatures = checkpoint_and_clean_shuffle(
            signatures.dropDuplicates(_DOCUMENT_KEY), "line-outlines"
        )

        def extend_matches(
            signature_batch: pa.Array, match_batch: pa.Array
        ) -> pa.Array:
            pairs = zip(signature_batch, match_batch, strict=True)
            return pa.array(
                [self._extend(a.as_py(), b.as_py()) for a, b in pairs], _EXTENSIONS_TYPE
            )

        extend_udf = F.arrow_udf(extend_matches, from_arrow_type(_EXTENSIONS_TYPE))
        matched = signatures.join(_find_matching_positions(signatures), _DOCUMENT_KEY)
        extensions = matched.select(
            *_DOCUMENT_KEY, F.inline(extend_udf("outline", "matches"))
        )
        duplicates = _find_repeat_occurrences(
            checkpoint_and_clean_shuffle(extensions, "line-extensions")
        )
        return _merge_windows(duplicates, signatures)

    def remove(self, docs: DataFrame, report: str | None = None) -> DataFrame:
        """Remove duplicate runs from ``text``, preserving all rows and columns of ``docs``.

        If given, ``report`` names a column to add or replace with the number of removed lines.
        """
        duplicate_runs = checkpoint_and_maybe_broadcast(
            self.repeated_runs(docs), "repeated-runs"
        )
        rows = docs.select(F.struct("*"), "doc_id", F.xxhash64("text")).toDF(
            "row", *_DOCUMENT_KEY
        )
        joined = rows.join(duplicate_runs, _DOCUMENT_KEY, "left")

        def remove_runs(lines):
            def slice_lines(gap):
                return F.slice(lines, gap["start"] + 1, gap["end"] - gap["start"])

            retained_segments = F.transform(
                find_gaps(F.col("runs"), F.size(lines)), slice_lines
            )
            return F.array_join(F.flatten(retained_segments), "\n")

        deduped_text = F.when(
            F.isnotnull("runs"), evaluate_once(F.split("row.text", "\n"), remove_runs)
        )
        row = F.col("row").withField("text", F.coalesce(deduped_text, "row.text"))
        if report:
            removed_count = F.aggregate(
                "runs", F.lit(0), lambda acc, run: acc + run["end"] - run["start"]
            )
            row = row.withField(report, F.zeroifnull(removed_count).cast("bigint"))
        return joined.select(row.alias("row")).select("row.*")

    def _outlines(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(map(self._outline, raw_texts), _SIGNATURE_TYPE)

    def _outline(self, text: bytes) -> dict[str, list[int]]:
        """Compute each non-blank line's number, hash and word count, plus the fingerprint positions."""
        line_numbers, hashes, word_counts = [], [], []
        for line_number, line in enumerate(text.split(b"\n")):
            if tokens := line.split():
                line_numbers.append(line_number)
                hashes.append(xxhash.xxh3_64_intdigest(b" ".join(tokens)) - 2**63)
                word_counts.append(len(tokens))
        windows = self._windows(word_counts, range(len(word_counts)))
        fingerprints = sorted(
            {min(window, key=hashes.__getitem__) for window in windows}
        )
        return {
            "numbers": line_numbers,
            "hashes": hashes,
            "words": word_counts,
            "fingerprints": fingerprints,
        }

    def _extend(
        self, signature: dict[str, list[int]], matches: list[int]
    ) -> list[dict]:
        """Extend each matched position in both directions to all windows that contain it."""
        hashes = signature["hashes"]
        matched = set(matches)
        offsets = range(1 - self.min_lines, self.min_lines)
        endpoints = {
            pos + offset
            for pos in matched
            for offset in offsets
            if 0 <= pos + offset < len(hashes)
        }
        return [
            {
                "content": xxhash.xxh3_128_digest(
                    array("q", hashes[window.start : window.stop])
                ),
                "start": window.start,
                "end": window.stop,
            }
            for window in set(self._windows(signature["words"], endpoints))
            if not matched.isdisjoint(window)
        ]

    def _windows(
        self, words: Sequence[int], endpoints: Iterable[int]
    ) -> Iterator[range]:
        """Yield the shortest runs that meet either threshold and start or end at each endpoint."""
        for endpoint in endpoints:
            for scan_range in (range(endpoint, len(words)), range(endpoint, -1, -1)):
                word_count = 0
                for line_count, pos in enumerate(scan_range, start=1):
                    word_count += words[pos]
                    if word_count >= self.min_words or line_count >= self.min_lines:
                        yield range(min(endpoint, pos), max(endpoint, pos) + 1)
                        break


def _find_matching_positions(signatures: DataFrame) -> DataFrame:
    """Return, per document, the positions of fingerprints that occur more than once in the corpus."""

    def build_posting(position):
        return F.struct(
            position.alias("position"), F.get("outline.hashes", position).alias("hash")
        )

    postings = signatures.select(
        *_DOCUMENT_KEY, F.inline(F.transform("outline.fingerprints", build_posting))
    )
    duplicate_hashes = (
        postings.groupBy("hash").count().where("count > 1").select("hash")
    )
    matched = (
        LookupChain.of(postings, "doc_id", "position")
        .inner(duplicate_hashes, "hash")
        .rows
    )
    return matched.groupBy(_DOCUMENT_KEY).agg(
        F.collect_list("position").alias("matches")
    )


def _find_repeat_occurrences(extensions: DataFrame) -> DataFrame:
    sort_key = F.struct(*_DOCUMENT_KEY, "start")
    first = F.min(sort_key).alias("first")
    count = F.count("*").alias("times")
    repeated = (
        extensions.groupBy("content").agg(first, count).where("times > 1").drop("times")
    )
    occurrences = (
        LookupChain.of(extensions, "doc_id", "start").inner(repeated, "content").rows
    )
    return occurrences.where(sort_key > F.col("first"))


def _merge_windows(windows: DataFrame, signatures: DataFrame) -> DataFrame:
    """Merge each document's windows and convert their positions to line numbers."""

    def to_line_span(run):
        first, last = (
            F.get("outline.numbers", pos) for pos in (run["start"], run["end"] - 1)
        )
        return F.struct(first.alias("start"), (last + 1).alias("end"))

    runs = merge_spans(F.collect_list(F.struct("start", "end")))
    merged = (
        windows.groupBy(_DOCUMENT_KEY)
        .agg(runs.alias("runs"))
        .join(signatures, _DOCUMENT_KEY)
    )
    return merged.select(
        *_DOCUMENT_KEY, F.transform("runs", to_line_span).alias("runs")
    )

"""Word shingle sets for measuring text similarity."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tallyhouse.llm.frames import per_text
from tallyhouse.llm.texts import WHITE_SPACE, concat_ranges, split_words, struct_array

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASHES_TYPE = pa.list_(pa.int64())


def shingle_set(text: Column | str, words: int) -> Column:
    """Return the sorted 64-bit hashes of a text's distinct word n-grams, where n is ``words``.

    Text is split on whitespace and ASCII letters are lowercased. A text with fewer than n words
    yields one shingle. A null text or one without words yields none.
    """
    return per_text(
        lambda texts: pa.array(_build_shingle_sets(texts, words), _HASHES_TYPE),
        text,
        "array<bigint>",
    )


def shingle_signature(text: Column | str, words: int, probe_fraction: float) -> Column:
    """Return the ``size``, 128-bit ``digest`` and ``probes`` of a text's shingle set.

    Probes are the shingles in the lowest ``probe_fraction`` of the hash range, so sampling is
    consistent: a shingle is a probe either in every text that contains it or in none.
    """
    compute_signatures = partial(
        _outlines, words=words, highest_probe=int(probe_fraction * 2**64) - 2**63 - 1
    )
    return per_text(
        compute_signatures,
        text,
        "struct<size: bigint, digest: binary, probes: array<bigint>>",
    )


def _outlines(texts: pa.Array, words: int, highest_probe: int) -> pa.Array:
    shingle_sets = _build_shingle_sets(texts, words)
    return struct_array(
        size=pa.array([len(hashes) for hashes in shingle_sets]),
        digest=pa.array([xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]),
        probes=pa.array(
            [hashes[hashes <= highest_probe] for hashes in shingle_sets], _HASHES_TYPE
        ),
    )


def _build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    words = split_words(texts, WHITE_SPACE)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )

    # Right-pad each text with zeros so that a short text still forms one full shingle.
    offsets = words.bounds + shingle_size * np.arange(len(words.bounds))
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = vocab_hashes[words.codes]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        hashes ^= padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    signed = hashes.view(np.int64)
    return [
        _deduplicate_hashes(signed[start : start + n])
        for start, n in zip(offsets[:-1], counts, strict=True)
    ]


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first_occurrence = np.ones(len(sorted_hashes), bool)
    is_first_occurrence[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first_occurrence]

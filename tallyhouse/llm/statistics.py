"""Language-agnostic statistics that describe a text's writing style."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyhouse.llm.frames import per_text
from tallyhouse.llm.texts import WHITE_SPACE, Words, flatten_to_bytes, split_words

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\r",
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
}
_SHORT_WORD_BYTES = 3

STATISTICS = (
    *_BYTE_CLASSES,
    "symbols",
    "word_count",
    "word_length",
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_pairs",
    "commonest_word",
)


def text_statistics(text: Column | str) -> Column:
    """Return an array of ``STATISTICS`` for the full text; all are 0 for a null or empty text.

    Word count and mean word length are log-transformed. The rest are square roots of byte or word
    fractions, which stabilizes the variance across rare and common events.
    """
    return per_text(_compute_statistics, text, "array<double>")


def _compute_statistics(texts: pa.Array) -> pa.Array:
    stats = _compute_byte_statistics(texts) | _compute_word_statistics(
        split_words(texts, WHITE_SPACE)
    )
    matrix = np.column_stack([stats[name] for name in STATISTICS])
    return pa.array(list(matrix), pa.list_(pa.float64()))


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    names = [*_BYTE_CLASSES, "symbols"]
    byte_to_class = np.full(256, names.index("symbols"), np.uint8)
    for class_index, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_index

    data, offsets = flatten_to_bytes(texts)
    sizes = np.diff(offsets)
    classes = np.frombuffer(data.translate(byte_to_class.tobytes()), np.uint8)
    flat_indices = np.repeat(np.arange(len(texts)) * len(names), sizes) + classes
    counts = np.bincount(flat_indices, minlength=len(texts) * len(names)).reshape(
        len(texts), len(names)
    )
    return dict(zip(names, np.sqrt(counts.T / np.maximum(sizes, 1)), strict=True))


def _compute_word_statistics(words: Words) -> dict[str, np.ndarray]:
    text_indices = words.owners
    lengths = words.ends - words.starts
    num_texts = len(words.counts)
    denominator = np.maximum(words.counts, 1)

    def sqrt_fraction(matched_text_indices):
        return np.sqrt(
            np.bincount(matched_text_indices, minlength=num_texts) / denominator
        )

    # A term is a (text, word) pair, so the same word in different texts gets different term IDs.
    keys = text_indices * len(words.vocabulary) + words.codes
    unique_keys, term_ids, term_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    term_to_text = unique_keys // max(len(words.vocabulary), 1)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, term_to_text, term_counts - 1)
    bigrams = np.sort(term_ids[:-1] * len(unique_keys) + term_ids[1:])
    repeated_bigrams = bigrams[1:][bigrams[1:] == bigrams[:-1]]
    return {
        "word_count": np.log1p(words.counts),
        "word_length": np.log1p(
            np.bincount(text_indices, lengths, num_texts) / denominator
        ),
        "short_words": sqrt_fraction(text_indices[lengths <= _SHORT_WORD_BYTES]),
        "doubled_words": sqrt_fraction(text_indices[1:][term_ids[1:] == term_ids[:-1]]),
        "repeated_words": sqrt_fraction(np.repeat(term_to_text, term_counts - 1)),
        "repeated_pairs": sqrt_fraction(
            term_to_text[repeated_bigrams // max(len(unique_keys), 1)]
        ),
        "commonest_word": np.sqrt(max_repeats / denominator),
    }

"""Language identification that models each document as a mixture of languages.

Per-language word likelihoods are computed from byte n-grams. Expectation-maximization (EM)
estimates each document's mixture weights. Languages are then added in descending order of weight,
and the subset with the highest penalized likelihood is selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import per_text, sum_arrays
from tallyhouse.llm.texts import (
    NOT_LETTERS,
    SLICE_BYTES,
    lengths_to_offsets,
    flatten_to_bytes,
    list_array,
    slice_by_bytes,
    split_words,
    struct_array,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LONGEST_NGRAM = 4
_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_NO_NGRAM = _BUCKETS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Interpolation weight for smoothing each language's n-gram distribution toward the overall mean.
_SMOOTHING = 0.01
# Minimum likelihood relative to a word's most likely language, which limits any one word's impact.
_LIKELIHOOD_FLOOR = 1e-4
_RESULT_TYPE = "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Holds the log-likelihood of each hashed n-gram (rows) in each of ``languages`` (columns).

    Each additional language must improve a document's log-likelihood by ``penalty`` times the log
    of its word count. Each EM fit runs for ``iterations`` steps.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    penalty: float = 2.0
    iterations: int = 12

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Train on the n-gram counts of each ``text`` with a ``lang``, including duplicate rows.

        Languages whose texts contain no letters are skipped. To bound the model size, more than
        ``MAX_LANGUAGES`` distinct labels raise a ``ValueError``.
        """
        labelled = docs.select("lang", "text").filter(F.isnotnull("lang"))
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        sanitized = labelled.withColumn("text", F.make_valid_utf8("text"))
        counts = sum_arrays(sanitized, _ngram_counts)
        languages = tuple(
            sorted(language for language in counts if counts[language].any())
        )

        log_probs = np.zeros((_BUCKETS + 1, len(languages)), np.float32)
        if languages:
            probs = np.stack(
                [counts[name] / counts[name].sum() for name in languages], axis=1
            )
            smoothed = (1 - _SMOOTHING) * probs + _SMOOTHING * probs.mean(
                axis=1, keepdims=True
            )
            log_probs[:_BUCKETS] = np.log(np.where(smoothed > 0, smoothed, 1))
        return cls(languages, log_probs)

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the primary ``lang``, its weight as ``score``, and the ``mixture``.

        Texts are never truncated. The mixture lists the selected languages by descending share of
        words, with ties broken by name. If the text is null or has no letters, or the model has no
        languages, the result is ``und`` with score 0 and an empty mixture.
        """
        slice_bytes = SLICE_BYTES // (1 + len(self.languages) // 8)
        return per_text(
            self._identify, F.make_valid_utf8(text), _RESULT_TYPE, slice_bytes
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        weights = self._shares(texts) if self.languages else np.zeros((len(texts), 1))
        labels = pa.array([*self.languages, UNDETERMINED])
        score = weights.max(axis=1)
        ranking = np.argsort(-weights, axis=1, kind="stable")
        sorted_weights = np.take_along_axis(weights, ranking, axis=1)
        selected = sorted_weights > 0
        mixture = struct_array(
            lang=labels.take(ranking[selected]), share=sorted_weights[selected]
        )
        return struct_array(
            lang=labels.take(np.where(score > 0, ranking[:, 0], len(self.languages))),
            score=score,
            mixture=list_array(mixture, np.nonzero(selected)[0], len(texts)),
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        """Return mixture weights of shape (texts, languages), all 0 for texts without letters."""
        words = split_words(texts, NOT_LETTERS)
        ngrams = _VocabularyNgrams.of(words.vocabulary)
        weights = np.zeros((len(texts), len(self.languages)))
        if not ngrams.has_letter.any():
            return weights

        pairs = words.owners * len(words.vocabulary) + words.codes
        pairs, word_counts = np.unique(
            pairs[ngrams.has_letter[words.codes]], return_counts=True
        )
        text_indices, codes = np.divmod(pairs, len(words.vocabulary))
        rows_with_letters, lengths = np.unique(text_indices, return_counts=True)
        likelihoods = ngrams.likelihoods(self.log_likelihoods).take(codes, axis=1)
        observations = _WordLikelihoods(
            likelihoods, word_counts.astype(np.float32), lengths
        )
        best_weights = self._best_mixtures(observations).T.astype(float)
        weights[rows_with_letters] = best_weights / best_weights.sum(
            axis=1, keepdims=True
        )
        return weights

    def _best_mixtures(self, observations: _WordLikelihoods) -> np.ndarray:
        """Return weights of shape (languages, texts) for each text's best language subset."""
        uniform_weights = np.ones(
            (len(self.languages), len(observations.lengths)), np.float32
        )
        full_weights, upper_bound = observations.fit(uniform_weights, self.iterations)
        rank = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
        penalties = self.penalty * np.log1p(observations.per_text(observations.repeats))

        best_weights, best_score = observations.fit(
            full_weights * (rank == 0), iterations=0
        )
        for n_added in range(1, len(self.languages)):
            # The full mixture's likelihood is an upper bound, which prunes most larger subsets.
            active = np.flatnonzero(upper_bound - n_added * penalties > best_score)
            if not len(active):
                break
            initial_weights = (full_weights * (rank <= n_added))[:, active]
            weights, log_likelihood = observations.of_texts(active).fit(
                initial_weights, self.iterations
            )
            score = log_likelihood - n_added * penalties[active]
            improved = score > best_score[active]
            best_weights[:, active[improved]], best_score[active[improved]] = (
                weights[:, improved],
                score[improved],
            )
        return best_weights


@dataclass(frozen=True)
class _VocabularyNgrams:
    """Hashed vocabulary n-grams. ``buckets[n - 1, i]`` is for the n-gram starting at byte ``i``."""

    buckets: np.ndarray
    offsets: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> _VocabularyNgrams:
        words = pc.utf8_lower(vocabulary.cast(pa.string()))
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise("", words, "", " ")
        )
        padded = np.frombuffer(data + bytes(_LONGEST_NGRAM), np.uint8)
        bytes_to_word_end = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        ngrams = np.zeros(len(data), np.uint32)
        buckets = np.empty((_LONGEST_NGRAM, len(data)), np.int32)
        for i in range(_LONGEST_NGRAM):
            ngrams = ngrams << 8 | padded[i : i + len(data)]
            hashed = ngrams * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)
            buckets[i] = np.where(bytes_to_word_end > i, hashed, _NO_NGRAM)
        has_letter = pc.match_substring_regex(words, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return cls(buckets, offsets, has_letter)

    def counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Count the n-grams in each hash bucket, weighted by word frequency."""
        weights = np.repeat(
            word_counts * self.has_letter, np.diff(self.offsets)
        ).astype(float)
        return sum(np.bincount(row, weights, _BUCKETS + 1) for row in self.buckets)[
            :_BUCKETS
        ]

    def likelihoods(self, log_likelihoods: np.ndarray) -> np.ndarray:
        """Return likelihoods of shape (languages, words), relative to each word's maximum."""
        per_byte = sum(log_likelihoods.take(row, axis=0) for row in self.buckets)
        # Each byte is counted once per n-gram length, so average over the lengths.
        per_word = np.add.reduceat(per_byte, self.offsets[:-1]).T / _LONGEST_NGRAM
        return np.maximum(
            np.exp(per_word - per_word.max(axis=0)), _LIKELIHOOD_FLOOR, order="C"
        )


@dataclass(frozen=True)
class _WordLikelihoods:
    """Likelihoods and counts of each text's distinct words, concatenated in text order."""

    likelihoods: np.ndarray
    repeats: np.ndarray
    lengths: np.ndarray

    def of_texts(self, text_indices: np.ndarray) -> _WordLikelihoods:
        """Return the subset for ``text_indices``, which must be in ascending order."""
        mask = np.repeat(
            np.isin(np.arange(len(self.lengths)), text_indices), self.lengths
        )
        likelihoods = self.likelihoods.compress(mask, axis=1)
        return _WordLikelihoods(
            likelihoods, self.repeats[mask], self.lengths[text_indices]
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the last axis over each text's words."""
        return np.add.reduceat(values, lengths_to_offsets(self.lengths)[:-1], axis=-1)

    def fit(
        self, initial_weights: np.ndarray, iterations: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return the weights and per-text log-likelihoods. Zero weights remain zero."""
        weights = initial_weights / initial_weights.sum(axis=0)
        for _ in range(iterations):
            expected = weights * self.per_text(
                self.likelihoods * (self.repeats / self._mix(weights))
            )
            weights = expected / expected.sum(axis=0)
        return weights, self.per_text(
            self.repeats * np.log(self._mix(weights), dtype=float)
        )

    def _mix(self, weights: np.ndarray) -> np.ndarray:
        return (np.repeat(weights, self.lengths, axis=1) * self.likelihoods).sum(axis=0)


def _ngram_counts(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    for language in batch["lang"].unique():
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        for row_slice in slice_by_bytes(texts):
            words = split_words(texts[row_slice], NOT_LETTERS)
            yield language.as_py(), _VocabularyNgrams.of(words.vocabulary).counts(
                np.bincount(words.codes)
            )

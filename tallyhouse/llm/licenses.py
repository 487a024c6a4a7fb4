"""Fuzzy search for short license notices.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so every match contains at least one
exact seed. An Aho-Corasick automaton finds all seeds in a single pass over the text, and a small
window around each is then verified with bounded edit distance matching.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.frames import per_text
from tallyhouse.llm.texts import NOT_ALPHANUMERIC

MAX_EDITS = 3
CHARACTERS_PER_EDIT = 10

_SEPARATORS_TO_SPACES = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))
_WORD_PATTERN = r"[0-9A-Za-z\x80-\U0010FFFF]+"
_HIT_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "hits": pa.list_(_HIT_TYPE)})


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, with the maximum edit distance for a match.

    The default is one edit per ten characters, capped at three, so short phrases must be exact.
    """

    label: str
    phrase: str
    max_edits: int | None = None


# Standard short phrases for common licenses.
COMMON_NOTICES = (
    Notice("mit", "under the mit license"),
    Notice("mit", "permission is hereby granted free of charge"),
    Notice("apache-2", "apache license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("gpl", "gnu general public license"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("mpl", "mozilla public license"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("public-domain", "into the public domain"),
    Notice("all-rights-reserved", "all rights reserved"),
)


def scan_notices(
    text: Column | str, notices: Sequence[Notice] = COMMON_NOTICES
) -> Column:
    """Scan for notices and return a struct of ``n_words`` and all ``hits``, ordered by position.

    Texts and phrases are normalized to alphanumeric words separated by single spaces, with ASCII
    letters lowercased. Digits must match exactly because they distinguish license versions. Each
    hit has the ``label`` and ``phrase``, the zero-based index of its first ``word``, the ``start``
    and ``end`` character offsets of its words in the original text, the minimum number of
    ``edits``, and a ``similarity`` of at most 1.

    All exact matches are reported, regardless of text length or overlap. A fuzzy match is dropped
    if it overlaps a hit with fewer edits, or with the same number of edits and an earlier start.
    A null or empty text has no words and no hits.
    """
    if not notices:
        raise ValueError("there are no notices to search for")
    patterns = [_Pattern.of(notice) for notice in dict.fromkeys(notices)]
    return per_text(
        partial(_scan_batch, patterns),
        text,
        from_arrow_type(_SCAN_RESULT_TYPE).simpleString(),
    )


class _Match(NamedTuple):
    edits: int
    start: int
    end: int
    pattern: int


@dataclass(frozen=True)
class _Pattern:
    """A notice's normalized phrase, with a compiled regex for each allowed edit distance."""

    notice: Notice
    plain: str
    within: tuple[regex.Pattern, ...]

    @classmethod
    def of(cls, notice: Notice) -> _Pattern:
        normalized = _normalize_text(notice.phrase.encode())
        length = len(normalized.strip())
        default_limit = min(MAX_EDITS, length // CHARACTERS_PER_EDIT)
        limit = default_limit if notice.max_edits is None else notice.max_edits
        if not 0 <= limit < length / 2:
            raise ValueError(f"{notice.phrase!r} cannot be searched with {limit} edits")
        regexes = [
            regex.compile(f"(?:{regex.escape(normalized)}){{e<={n}}}")
            for n in range(limit + 1)
        ]
        return cls(notice, normalized, tuple(regexes))

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Split the phrase into ``k + 1`` seeds for ``k`` edits, each with its end offset."""
        n_seeds = len(self.within)
        offsets = [len(self.plain) * i // n_seeds for i in range(n_seeds + 1)]
        return ((self.plain[start:end], end) for start, end in pairwise(offsets))

    def verify(self, normalized: str, pos: int) -> tuple[int, int, int] | None:
        """Return ``(edits, start, end)`` for the best match starting near ``pos``, or ``None``."""
        if pos >= 0 and (exact := self.within[0].match(normalized, pos)):
            return 0, *exact.span()
        max_edits, best = len(self.within) - 1, None
        window = max(pos - max_edits, 0), pos + len(self.plain) + max_edits
        for edits in range(max_edits, -1, -1):
            if not (match := self.within[edits].search(normalized, *window)):
                break
            best = edits, *match.span()
        if best and _extract_digits(normalized[best[1] : best[2]]) == _extract_digits(
            self.plain
        ):
            return best
        return None


def _scan_batch(patterns: list[_Pattern], texts: pa.Array) -> pa.Array:
    automaton = ahocorasick.Automaton()
    for pattern_id, pattern in enumerate(patterns):
        for seed, end in pattern.seeds():
            automaton.add_word(seed, [*automaton.get(seed, []), (pattern_id, end)])
    automaton.make_automaton()
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return pa.array(
        [_scan(patterns, automaton, raw) for raw in raw_texts], _SCAN_RESULT_TYPE
    )


def _scan(
    patterns: list[_Pattern], automaton: ahocorasick.Automaton, raw: bytes
) -> dict:
    normalized = _normalize_text(raw)
    candidates = {
        (pattern_id, last_pos + 1 - end)
        for last_pos, entries in automaton.iter(normalized)
        for pattern_id, end in entries
    }
    matches = {
        _Match(*match, pattern_id)
        for pattern_id, pos in candidates
        if (match := patterns[pattern_id].verify(normalized, pos))
    }
    hits = (
        _matches_to_hits(patterns, sorted(matches), raw, normalized) if matches else []
    )
    return {
        "n_words": normalized.count(" ") - 1,
        "hits": sorted(hits, key=lambda hit: hit["word"]),
    }


def _matches_to_hits(
    patterns: list[_Pattern], matches: list[_Match], raw: bytes, normalized: str
) -> Iterator[dict]:
    """Map matches, sorted by edit distance, to word-aligned spans in the original text."""
    spans = [
        word.span()
        for word in regex.finditer(_WORD_PATTERN, raw.decode(errors="replace"))
    ]
    boundaries = list(
        accumulate((len(word) + 1 for word in normalized.split(" ")[1:-1]), initial=0)
    )
    covered_words: set[int] = set()
    for match in matches:
        word_range = range(
            bisect_right(boundaries, match.start) - 1,
            bisect_left(boundaries, match.end - 1),
        )
        if match.edits and not covered_words.isdisjoint(word_range):
            continue
        covered_words.update(word_range)
        pattern = patterns[match.pattern]
        yield {
            "label": pattern.notice.label,
            "phrase": pattern.notice.phrase,
            "word": word_range[0],
            "start": spans[word_range[0]][0],
            "end": spans[word_range[-1]][1],
            "edits": match.edits,
            "similarity": 1 - match.edits / len(pattern.plain.strip()),
        }


def _normalize_text(raw: bytes) -> str:
    """Return lowercased, space-separated words, padded so that matches align to word boundaries."""
    words = raw.lower().translate(_SEPARATORS_TO_SPACES).split()
    return b" ".join([b"", *words, b""]).decode(errors="replace")


def _extract_digits(text: str) -> list[str]:
    return [character for character in text if character.isdigit()]

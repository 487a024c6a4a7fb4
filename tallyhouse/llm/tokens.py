"""Token ids from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.texts import (
    NOT_ALPHANUMERIC,
    binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    slice_by_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

_CACHE_BYTES = 16 * 1024 * 1024
_CHUNK_BYTES = 512 * 1024
_WORDS_PER_CALL = 256
_ALPHANUMERIC, _OTHER_ASCII = 1, 2
_BYTE_CLASSES = bytes(
    _OTHER_ASCII if byte in NOT_ALPHANUMERIC else _ALPHANUMERIC for byte in range(128)
).ljust(256, b"\0")


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer, by default of the byte-level one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    return file.read_text(encoding="utf-8")


class Encoder:
    """Encodes whole texts without special tokens; their names in a text are ordinary text.

    A plain byte-level tokenizer never merges across the end of a word. Its texts are therefore
    cut into words, and each distinct word is encoded once and kept in a bounded cache. The ids
    are those of encoding the text in one piece, as is done with any other tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._by_word = _is_plain_byte_level(self._tokenizer)
        if self._by_word and hasattr(self._tokenizer.model, "_resize_cache"):
            # The model's cache would never be hit, and it outlives the tokenizer in the worker.
            self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and the last one's end."""
        ids = [np.empty(0, np.uint32)]
        lengths = [np.empty(0, np.int64)]
        for rows in slice_by_bytes(texts, _CHUNK_BYTES):
            some, bounds = self._encode_slice(texts[rows])
            ids.append(some)
            lengths.append(np.diff(bounds))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_to_bytes(texts)
        if not self._by_word:
            return self._encode_parts(data, offsets)
        is_cut = _find_word_boundaries(data)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        ids, id_offsets = flatten_to_bytes(self._look_up(binary_array(data, cuts)))
        return (
            np.frombuffer(ids, np.uint32),
            id_offsets[np.searchsorted(cuts, offsets)] // ID_BYTES,
        )

    def _forget(self) -> None:
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Each word's ids. Only the given words fill a hash table; the cache is run past it."""
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        numbered = words.dictionary_encode()
        found = (
            pc.index_in(self._known_words, numbered.dictionary).fill_null(-1).to_numpy()
        )
        places = np.full(len(numbered.dictionary), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        new_words = numbered.dictionary.filter(places < 0)
        places[places < 0] = len(self._known_words) + np.arange(len(new_words))
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(new_words)]
        )
        return self._known_ids.take(places).take(numbered.indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Words that cannot merge share a call, and are told apart by the bytes of their tokens."""
        data, offsets = flatten_to_bytes(words)
        starts_call = ~_find_word_boundaries(data)[offsets]
        starts_call[::_WORDS_PER_CALL] = starts_call[-1] = True
        ids, _ = self._encode_parts(data, offsets[starts_call])
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        return binary_array(ids, np.searchsorted(token_offsets, offsets) * ID_BYTES)

    def _encode_parts(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        parts = (data[start:end].decode() for start, end in pairwise(offsets.tolist()))
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([part], add_special_tokens=False)[0].ids for part in parts]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(splitter, ByteLevel)
        and isinstance(model, BPE)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    )


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Mark the places that no token spans.

    They lie between an ASCII letter or digit and any other ASCII, and before a space that follows
    printable ASCII or U+00C0 to U+07FF, none of which is white space.
    """
    padded = b"\0\0" + data + b"\0"
    values = np.frombuffer(padded, np.uint8)
    kinds = np.frombuffer(padded.translate(_BYTE_CLASSES), np.uint8)
    second_last = values[:-2]
    last = values[1:-1]
    here = values[2:]
    after_ascii = (last > 0x20) & (last < 0x7F)
    after_two_bytes = (second_last >= 0xC3) & (second_last <= 0xDF)
    before_space = (here == 0x20) & (after_ascii | after_two_bytes)
    return before_space | ((kinds[1:-1] == _ALPHANUMERIC) & (kinds[2:] == _OTHER_ASCII))

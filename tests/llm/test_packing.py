"""Test that sequence packing emits each token once, minimizes padding and balances cost."""

import tracemalloc
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase

from tallyhouse.llm import queries
from tallyhouse.llm.frames import per_text
from tallyhouse.llm.packing import (
    AttentionCost,
    pack_by_cost,
    pack_documents,
    build_padded_sequences,
)
from tallyhouse.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


FRAGMENTS = [
    *" \n\t'sdé1.漢\u00a0\u0085\u2003\u3000\x1c🙂",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_tokenizer_with_normalizer_uses_full_text_encoding(encode):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.normalizer = Lowercase()
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array(["İ AM Here", None]))
    assert ids.tolist() == encode("İ AM Here".lower())


def test_assigns_next_longest_document_by_lowest_cost_not_free_space():
    placements = pack_by_cost(
        [6, 4, 3, 2, 2], capacity=10, cost=lambda tokens: tokens * tokens
    )
    assert [placement.sequence for placement in placements] == [0, 1, 1, 1, 0]


@given(st.lists(st.integers(1, 40), min_size=1))
def test_packing_uses_minimum_number_of_sequences(lengths):
    placements = pack_by_cost(lengths, 16, AttentionCost())
    tokens = [(p.document, p.start + n) for p in placements for n in range(p.length)]
    slots = {(p.sequence, p.offset + n) for p in placements for n in range(p.length)}
    assert sorted(tokens) == [
        (d, n) for d, length in enumerate(lengths) for n in range(length)
    ]
    assert len(slots) == len(tokens)
    assert all(
        pos < 16 and (pos == 0 or (sequence, pos - 1) in slots)
        for sequence, pos in slots
    )
    assert len({sequence for sequence, _ in slots}) == -(-len(tokens) // 16)


def test_documents_round_trip_through_packed_sequences(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text("long", 30_000),
        *[random_text(n % 40, 3 * (n % 40)) for n in range(80)],
    ]
    chunks = pack_documents(
        documents(spark, enumerate(texts)), end_id=1, capacity=512, pool_tokens=1000
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in build_padded_sequences(chunks, pad_id=0, capacity=512).collect()
    }
    restored = defaultdict(list)
    for chunk in sorted(chunks.collect()):
        assert chunk.start == len(restored[chunk.doc_id])
        restored[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert restored == {n: [*encode(text), 1] for n, text in enumerate(texts)}
    assert {len(ids) for ids in sequences.values()} == {512}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    chunks = pack_documents(
        documents(spark, [(1, "a"), (1, "a"), (None, None)]), end_id=1
    ).collect()
    assert sorted((c.doc_id or 0, c.doc_tokens) for c in chunks) == [
        (0, 1),
        (1, 2),
        (1, 2),
    ]
    assert pack_documents(documents(spark, []), end_id=1).collect() == []


def test_sample_data_packs_with_low_padding_and_valid_checksums(
    spark, sample_dir, encode
):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    sequences = defaultdict(list)
    for chunk in queries.cost_balanced_packing(spark, sample_dir).collect():
        ids = np.array([*encode(texts[chunk.doc_id]), 1], "<u4")
        assert chunk.doc_tokens == len(ids)
        assert chunk.ids_crc32 == zlib.crc32(ids[chunk.start :][: chunk.length])
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    token_counts = []
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks), strict=True)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        token_counts.append(sum(lengths))
    assert max(token_counts) <= 2048 and np.mean(token_counts) > 0.99 * 2048


def test_encoding_has_bounded_memory_overhead():
    text, copies = random_text("page", 1000), 1000
    encoder = Encoder(read_tokenizer())
    tokens, _ = encoder.encode(pa.array([text]))
    texts = pa.array([text] * copies)
    tracemalloc.start()
    try:
        ids, offsets = encoder.encode(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array_equal(ids, np.tile(tokens, copies)) and set(np.diff(offsets)) == {
        len(tokens)
    }
    assert peak_bytes < 2 * ids.nbytes + 4_000_000


def test_tasks_use_arrow_system_memory_pool(spark):
    def get_allocator_name(texts):
        return pa.array([pa.default_memory_pool().backend_name] * len(texts))

    texts = spark.range(1).selectExpr("string(id) AS text")
    assert (
        texts.select(per_text(get_allocator_name, "text", "string")).first()[0]
        == "system"
    )

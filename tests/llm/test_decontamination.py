"""Tests that the FM-index finds exactly the same n-grams as a brute-force scan."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import Decontaminator
from tallyhouse.llm.fm_index import NO_WORD, UNKNOWN_WORD, FmIndex
from tallyhouse.llm.texts import lengths_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    random_text,
    table,
    tokenize,
)


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text("abcde", max_size=150) | st.just("ab" * 70), min_size=1, max_size=5
    ),
    st.lists(st.text("abcdef", min_size=1, max_size=4), min_size=1, max_size=8),
)
def test_fm_index_finds_all_occurrences(texts, phrases):
    vocab = {letter: n for n, letter in enumerate(dict.fromkeys("".join(texts)))}
    token_ids = np.array([vocab[letter] for letter in "".join(texts)], np.int32)
    index = FmIndex(
        token_ids, lengths_to_offsets(list(map(len, texts))), sample_every=5
    )
    patterns = [
        [vocab.get(c, UNKNOWN_WORD) for c in p] + [NO_WORD] * (4 - len(p))
        for p in phrases
    ]
    assert sorted(zip(*index.find(np.array(patterns)), strict=True)) == [
        (phrase_idx, text_idx, pos)
        for phrase_idx, phrase in enumerate(phrases)
        for text_idx, text in enumerate(texts)
        for pos in range(len(text))
        if text.startswith(phrase, pos)
    ]


def test_small_shards_and_blocks_match_brute_force_scan(spark):
    rng = random.Random(6)

    def generate_text(n_words):
        return "".join(
            rng.choice("abcDé") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    items = [
        *[(n, generate_text(rng.randint(3, 9))) for n in range(12)],
        (None, "a a"),
        (20, "WORD"),
    ]
    items += [items[0], (3, generate_text(5)), (21, None), (22, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(n) for n in range(60)],
        f"{random_text(1, 30_000)} {items[1][1]}",
    ]
    rows = [*enumerate(texts), (30, texts[30]), (None, texts[30])]
    decontaminator = Decontaminator(window_words=4, shard_bytes=600, block_bytes=150)
    results = decontaminator.find(
        documents(spark, rows), benchmark(spark, items)
    ).collect()

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for pos in range(max(len(words) - 3, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[pos : pos + 4]), set()).add(
                item_id
            )
    assert sorted(row.doc_id for row in results) == list(range(len(texts)))
    for row in results:
        words, hit_positions, item_ids = tokenize(texts[row.doc_id]), set(), set()
        for pos in range(len(words)):
            for end in range(pos + 1, min(pos + 4, len(words)) + 1):
                if matched_ids := item_ids_by_ngram.get(tuple(words[pos:end])):
                    hit_positions.update(range(pos, end))
                    item_ids.update(matched_ids - {None})
        assert (row.n_words, row.n_hit) == (len(words), len(hit_positions))
        assert row.item_ids == sorted(map(str, item_ids))
        assert [pos for span in row.word_spans for pos in range(*span)] == sorted(
            hit_positions
        )
        text_bytes = (texts[row.doc_id] or "").encode()
        matched_text = b" ".join(
            text_bytes[start:end] for start, end in row.byte_spans
        ).decode()
        assert tokenize(matched_text) == [words[pos] for pos in sorted(hit_positions)]


def test_remove_deletes_only_merged_spans(spark):
    items = benchmark(spark, [(1, "one two three four"), (2, "three four five")])
    texts = ["Café: ONE, two three four five. Fin", "one two three", "one two", None]
    docs = documents(spark, enumerate(texts))
    cleaned = Decontaminator(window_words=3).remove(docs, items)
    assert cleaned.dtypes == docs.dtypes
    assert [row.text for row in sorted(cleaned.collect())] == [
        "Café: \n. Fin",
        "",
        "one two",
        None,
    ]


@pytest.mark.parametrize("block_bytes", [1000, 12])
def test_remove_cleans_rows_with_duplicate_or_null_ids_independently(
    spark, block_bytes
):
    items = benchmark(
        spark, [(1, "one two three"), (2, "three four five"), (3, "five six")]
    )
    rows = [
        (1, "one two three four five six left"),
        (1, "a clean text"),
        (None, "né five six"),
    ]
    decontaminator = Decontaminator(window_words=3, block_bytes=block_bytes)
    cleaned = (
        decontaminator.remove(documents(spark, rows), items)
        .select("doc_id", "text")
        .collect()
    )
    assert set(cleaned) == {(1, " left"), (1, "a clean text"), (None, "né ")}


def test_remove_does_not_shuffle_documents(spark, without_broadcasts):
    cleaned = Decontaminator().remove(
        documents(spark, [(1, "a b")]), benchmark(spark, [(1, "b")])
    )
    assert "Exchange" not in cleaned._jdf.queryExecution().executedPlan().toString()


def test_empty_tables(spark):
    items = benchmark(spark, [(1, "word")])
    empty_items = benchmark(spark, [])
    assert Decontaminator().find(documents(spark, []), items).collect() == []
    result = Decontaminator().find(documents(spark, [(1, "word")]), empty_items)
    assert result.select("doc_id", "n_words", "n_hit", "item_ids").collect() == [
        (1, 1, 0, [])
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(
        result, queries.get_reference_sql("benchmark_contamination"), sample_dir
    )
    assert result.filter("contaminated").count() > 0

"""Tests that seed-based fuzzy matching finds every license notice that brute force finds."""

import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.licenses import Notice, scan_notices
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    random_text,
    tokenize,
)


def scan(spark, texts, *notices):
    results = documents(spark, enumerate(texts)).select(
        "doc_id", scan_notices("text", *notices)
    )
    return [result for _, result in sorted(results.collect())]


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def test_misspelled_notices_match_with_minimum_edit_distance(spark):
    phrase = "permission is hereby granted"
    rng = random.Random(3)
    texts = []
    # The notices are corrupted on purpose.
    for n in range(400):
        chars = list(phrase)
        for _ in range(n % 6):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "e", " "])
        texts.append(
            f"{random_text(n, n % 3)} {''.join(chars)} {random_text(-n, n % 4)}"
        )
    results = scan(spark, texts, [Notice("mit", phrase, 3)])
    for text, result in zip(texts, results, strict=True):
        edits = substring_edit_distance(f" {phrase} ", f" {' '.join(tokenize(text))} ")
        assert [hit.edits for hit in result.hits] == (
            [edits] if edits <= 3 else []
        ), text


def test_span_offsets_refer_to_original_text(spark):
    text = (
        "Déjà vu… (Released UNDER the  M1T\nLicense), under the MIT Licence; CC-BY-NC!"
    )
    (result,) = scan(spark, [text])
    assert [
        (hit.label, hit.word, hit.edits, text[hit.start : hit.end])
        for hit in result.hits
    ] == [
        ("mit", 7, 1, "under the MIT Licence"),
        ("cc-by-nc", 11, 0, "CC-BY-NC"),
    ]


def test_distinguishes_similar_license_names(spark):
    texts = [
        "Apache License, Version 1.1",
        "apache license version 20",
        "CC BY-ND",
        "acc by nc",
    ]
    labels = [[hit.label for hit in result.hits] for result in scan(spark, texts)]
    assert labels == [[], [], ["cc-by-nd"], []]


def test_finds_overlapping_exact_matches_at_end_of_long_text(spark):
    (result,) = scan(
        spark, [f"{random_text(1, 50_000)} la la la la"], [Notice("song", "La-la", 1)]
    )
    assert [hit.word for hit in result.hits if not hit.edits] == [
        50_000,
        50_001,
        50_002,
    ]


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    assert scan(spark, EDGE_CASE_TEXTS * 2) == [
        (len(tokenize(text)), []) for text in EDGE_CASE_TEXTS * 2
    ]
    assert scan(spark, []) == []


def test_rejects_notice_that_would_match_anything(spark):
    with pytest.raises(ValueError):
        scan_notices("text", [Notice("mit", "mit", 2)])


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.license_notices(spark, sample_dir)
    assert_matches_sql(
        result, queries.get_reference_sql("exact_license_phrases"), sample_dir
    )
    rows = result.filter("n_base > 0").collect()
    assert rows and all(
        {*r.base_labels.split(",")} <= {*r.labels.split(",")} for r in rows
    )

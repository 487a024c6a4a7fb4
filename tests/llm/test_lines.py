"""Test that winnowing-based line deduplication matches a brute-force reference."""

import random
from itertools import pairwise

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.lines import LineDedup
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text


def remove_duplicate_lines(texts, min_words, min_lines):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        tokenized = [tuple(line.encode().split()) for line in lines]
        non_blank = [
            (line_no, words) for line_no, words in enumerate(tokenized) if words
        ]
        deleted = set()
        for start in range(len(non_blank)):
            # Cap the run length: any longer duplicate is covered by its shorter sub-runs.
            for end in range(start + 1, min(start + 2 * min_lines, len(non_blank)) + 1):
                run = tuple(words for _, words in non_blank[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_words
                ):
                    deleted.update(
                        range(non_blank[start][0], non_blank[end - 1][0] + 1)
                    )
                seen.add(run)
        for (prev_line_no, _), (next_line_no, _) in pairwise(non_blank):
            if {prev_line_no, next_line_no} <= deleted:
                deleted.update(range(prev_line_no, next_line_no))
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in deleted
        )
        cleaned[doc_id] = (text and deduped_text, len(deleted))
    return cleaned


def test_random_documents_match_brute_force(spark, without_broadcasts):
    rng = random.Random(2)
    pool = [
        "",
        " ",
        *[random_text(n, rng.choice([1, 1, 2, 3, 5, 12])) for n in range(14)],
    ]
    random_texts = [
        "\n".join(rng.choices(pool, k=rng.randint(1, 25))) for _ in range(150)
    ]
    long_text = "\n".join(random_text(n % 3000, 3) for n in range(5000))
    texts = dict(
        enumerate([*random_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text])
    )
    cleaned = (
        LineDedup(10, 4)
        .remove(documents(spark, texts.items()), report="gone")
        .collect()
    )
    assert {
        row.doc_id: (row.text, row.gone) for row in cleaned
    } == remove_duplicate_lines(texts, 10, 4)
    cleaned = (
        LineDedup().remove(documents(spark, texts.items()), report="gone").collect()
    )
    assert {
        row.doc_id: (row.text, row.gone) for row in cleaned
    } == remove_duplicate_lines(texts, 1, 1)


def test_removes_duplicates_regardless_of_length_or_frequency(spark):
    footer = random_text("footer", 9)
    paragraph = random_text("paragraph", 49)
    first_text = f"{footer}\n{paragraph}\nleft\nright\nword"
    cases = {
        1: (first_text, first_text, 0),
        2: (f"second\n{footer}", "second", 1),
        3: (f"{footer}\nthird", "third", 1),
        4: (f"fourth\n{paragraph}", "fourth", 1),
        5: ("fifth\nleft\n\nright\nend", "fifth\nend", 3),
        6: ("word\nsixth", "sixth", 1),
        7: ("short text", "short text", 0),
        8: ("short text", "", 1),
        9: ("echo\nninth\necho", "echo\nninth", 1),
    }
    docs = documents(spark, [(n, case[0]) for n, case in cases.items()])
    cleaned = LineDedup().remove(docs, report="gone").collect()
    expected = {n: case[1:] for n, case in cases.items()}
    assert {row.doc_id: (row.text, row.gone) for row in cleaned} == expected


@pytest.mark.parametrize(
    ("dedup", "fifth", "seventh"),
    [
        (LineDedup(), "fifth\nThanks", "seventh\nend"),
        (LineDedup(50, 5), "Menu\nfifth\nThanks", "Menu\nseventh\nend"),
    ],
    ids=["every repeat", "long runs only"],
)
def test_keeps_first_occurrence_of_passage(spark, dedup, fifth, seventh):
    passage = random_text("passage", 51)
    rows = [
        (7, f"Menu\nseventh\n{passage}\nThanks\nend"),
        (3, f"Menu\nthird\n{passage}"),
        (5, f"Menu\nfifth\n  {passage}\r\nThanks"),
        (8, passage),
        (8, passage),
        (None, passage),
        (9, "again\n" * 9),
    ]
    docs = documents(spark, rows)
    cleaned = dedup.remove(docs)
    assert cleaned.dtypes == docs.dtypes
    actual = cleaned.filter("runs = 'clash'").collect()
    assert sorted((row.doc_id or 0, row.text) for row in actual) == [
        (0, passage),
        (3, f"Menu\nthird\n{passage}"),
        (5, fifth),
        (7, seventh),
        (8, ""),
        (8, ""),
        (9, "again\n"),
    ]


def test_rows_sharing_doc_id_drop_only_their_own_duplicate_lines(spark):
    passage = random_text("passage", 51)
    rows = [
        (1, passage),
        (2, f"{passage}\nbelow"),
        (2, f"above\n{passage}"),
        (2, "all\nclean"),
    ]
    cleaned = (
        LineDedup().remove(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert sorted(cleaned) == [
        (1, passage),
        (2, "above"),
        (2, "all\nclean"),
        (2, "below"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert LineDedup().remove(documents(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")["doc_id", "text"]
    texts = dict(docs.collect())
    cleaned = queries.repeated_line_removal(spark, sample_dir).collect()
    assert {row[0]: row[1:] for row in cleaned} == remove_duplicate_lines(texts, 1, 1)
    cleaned = LineDedup(50, 5).remove(docs, report="gone").collect()
    assert {row[0]: row[1:] for row in cleaned} == remove_duplicate_lines(texts, 50, 5)

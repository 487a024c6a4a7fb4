"""Tests for language mixture estimation and classification accuracy on held-out documents."""

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language import LanguageModel
from tests.llm.corpus import documents, random_text, table

# Three synthetic languages with overlapping alphabets.
LETTERS = {"aa": "aeikstr", "bb": "aeoulmnb", "cc": "aéiözжxq"}


def make_labelled_df(spark, rows):
    return table(spark, rows, lang=pa.string(), text=pa.string())


def identify(spark, model, texts):
    predictions = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify("text")
    )
    return [result for _, result in sorted(predictions.collect())]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(n, 200, letters))
        for lang, letters in LETTERS.items()
        for n in range(20)
    ]
    edge_cases = [(None, "no label"), ("aa", None), ("dd", "123"), ("ee", ""), rows[0]]
    return LanguageModel.fit(make_labelled_df(spark, rows + edge_cases))


def test_fit_learns_only_labels_with_alphabetic_text(model):
    assert model.languages == ("aa", "bb", "cc")


def test_identifies_languages_and_their_proportions(spark, model):
    mixtures = [
        {"bb": 3},
        {"aa": 100},
        {"cc": 70, "aa": 30},
        {"bb": 50, "cc": 30, "aa": 20},
    ]
    mixtures.append({"aa": 10_000, "bb": 40_000})
    texts = [
        " ".join(random_text("new", n, LETTERS[lang]) for lang, n in m.items())
        for m in mixtures
    ]
    for word_counts, prediction in zip(
        mixtures, identify(spark, model, texts), strict=True
    ):
        proportions = {
            lang: n_words / sum(word_counts.values())
            for lang, n_words in word_counts.items()
        }
        assert dict(prediction.mixture) == pytest.approx(proportions, abs=0.03)
        assert (prediction.lang, prediction.score) == prediction.mixture[0]
        assert prediction.lang == max(word_counts, key=word_counts.get)


def test_single_foreign_word_does_not_add_second_language(spark, model):
    text = f"{random_text('new', 300, LETTERS['aa'])} lumbo"
    assert identify(spark, model, [text])[0].mixture == [("aa", 1.0)]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify(spark, model, [None, "", "12 + 3", "🙂 — €", "漢字", "ЖÖZÉ"])
    assert predictions[:4] == [("und", 0.0, [])] * 4
    assert predictions[4].lang in model.languages
    assert predictions[5].lang == "cc"


def test_ties_are_broken_alphabetically(spark):
    tied_model = LanguageModel.fit(
        make_labelled_df(spark, [("zz", "same words"), ("yy", "same words")])
    )
    assert identify(spark, tied_model, ["same"])[0].lang == "yy"


def test_empty_tables(spark, model):
    assert identify(spark, model, []) == []
    assert identify(
        spark, LanguageModel.fit(make_labelled_df(spark, [])), ["word"]
    ) == [("und", 0.0, [])]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    rows = queries.language_mixtures(spark, sample_dir).join(docs, "doc_id").collect()
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0

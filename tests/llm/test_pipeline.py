"""Test that each pipeline stage handles its injected bad records and preserves clean ones."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.queries import is_held_out
from tallyhouse.llm.tokens import read_tokenizer
from tests.llm.corpus import COLLIDING_COLUMNS, random_text, table

QUESTION = random_text("question", 15)
PASSAGE = random_text("passage", 60)
ORIGINAL = random_text("original", 200)
CLEAN = {n: f"Menu\n{random_text(n, 80)}" for n in range(12)} | {
    20: PASSAGE,
    21: ORIGINAL,
}
CLEAN[22] = random_text("long", 20_000)
BAD_DOCUMENTS = {
    30: None,
    31: "12345 !!!",
    32: f"{random_text(32, 30)}\n{PASSAGE}",
    33: CLEAN[0],
    34: f"{ORIGINAL} extra",
    35: f"{random_text(35, 30)} {QUESTION}",
    36: "",
}


def write_corpus(corpus_dir, texts):
    docs = {
        "doc_id": pa.array(texts, pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
        "lang": pa.array([None if n == 3 else "xx" for n in texts], pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts.values()], pa.int64()),
    }
    extra_columns = dict.fromkeys(
        COLLIDING_COLUMNS, pa.array(["clash"] * len(texts), pa.string())
    )
    pq.write_table(pa.table(docs | extra_columns), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stage_results(spark, tmp_path_factory):
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), CLEAN | BAD_DOCUMENTS)
    results = {"input": spark.read.parquet(f"{corpus_dir}/documents.parquet")}
    docs = results["input"]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        results[name] = docs = spark.read.parquet(f"{corpus_dir}/{name}")
    return results


def test_each_stage_changes_only_expected_documents(stage_results):
    without_menu = {n: random_text(n, 80) for n in range(1, 12)}
    changes = {
        "language_id": ({30, 31, 36}, {}),
        "line_dedup": ({33}, {32: random_text(32, 30)} | without_menu),
        "near_duplicates": ({34}, {}),
        "decontamination": (set(), {35: f"{random_text(35, 30)} "}),
    }
    expected = CLEAN | BAD_DOCUMENTS
    for name, (dropped, edited) in changes.items():
        expected = {
            n: text for n, text in expected.items() if n not in dropped
        } | edited
        rows = stage_results[name].collect()
        assert stage_results[name].dtypes == stage_results["input"].dtypes
        assert {row.doc_id: row.text for row in rows} == expected
        assert all(row.n_chars == len(row.text) and row.row == "clash" for row in rows)


def test_packed_token_ids_decode_to_cleaned_texts(stage_results):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    ids = {}
    for chunk in sorted(stage_results["packing"].collect()):
        ids.setdefault(chunk.doc_id, []).extend(memoryview(chunk.token_ids).cast("I"))
    cleaned = {
        row.doc_id: row.text for row in stage_results["decontamination"].collect()
    }
    assert {n: tokenizer.decode(tokens[:-1]) for n, tokens in ids.items()} == cleaned


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).collect() == []


def test_learns_language_present_only_in_evaluation_fold(spark):
    ids = spark.range(30).toDF("doc_id")
    held_out = ids.filter(is_held_out()).first()
    train_rows = ids.filter(~is_held_out()).take(3)
    # Synthetic languages. If left out of training, "rare" scores as an even mix of the other three.
    rows = [
        (row.doc_id, random_text(alphabet, 300, alphabet), alphabet)
        for row, alphabet in zip(train_rows, ["abcd", "efgh", "ijkl"], strict=True)
    ]
    rows.append((held_out.doc_id, "abab efef ijij " * 30, "rare"))
    docs = table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert sorted(filtered_df["doc_id", "text", "lang"].collect()) == sorted(rows)

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. All stages except the last preserve the input columns. Every stage accepts an empty
DataFrame and leaves clean documents unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import Decontaminator
from tallyhouse.llm.frames import checkpoint_and_clean_shuffle
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.language import LanguageModel
from tallyhouse.llm.lines import LineDedup
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.queries import END_OF_DOCUMENT_ID, read_table, with_checksum

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which one language accounts for at least half of the words.

    The model is fitted on all labelled documents. Documents whose text is null or has no letters
    are always dropped. If there are no labels to train on, only those documents are dropped.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_SHARE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty."""
    return _filter_and_update_lengths(LineDedup().remove(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (5-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin().deduplicate(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark and drop documents left empty."""
    return _filter_and_update_lengths(
        Decontaminator().remove(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return with_checksum(pack_documents(docs, end_id=END_OF_DOCUMENT_ID))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_and_clean_shuffle(stage(spark, docs, sf_dir), name)
    return docs


def _filter_and_update_lengths(docs: DataFrame) -> DataFrame:
    """Keep documents that still contain a letter or digit, and recompute ``n_chars``."""
    non_empty_docs = docs.filter(F.col("text").rlike(r"[\p{L}\p{N}]"))
    return non_empty_docs.withColumn("n_chars", F.length("text").cast("bigint"))

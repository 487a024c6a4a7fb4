"""Predefined corpus jobs. Each takes a SparkSession and the directory of the corpus tables."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import licenses, urls
from tallyhouse.llm.decontamination import Decontaminator
from tallyhouse.llm.frames import checkpoint_and_clean_shuffle
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.language import LanguageModel
from tallyhouse.llm.lines import LineDedup
from tallyhouse.llm.neighbours import PermutationIndex
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import QualityModel
from tallyhouse.llm.sharding import assign_kd_shards
from tallyhouse.llm.statistics import text_statistics

END_OF_DOCUMENT_ID = 1
BASE_LICENSE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def cost_balanced_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return each segment's placement and checksum."""
    segments = pack_documents(
        read_table(spark, tables_dir, "documents"), end_id=END_OF_DOCUMENT_ID
    )
    return with_checksum(segments).drop("token_ids")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, tables_dir, "documents")
    return JaccardJoin(shingle_words=4, min_percent=85).components(docs)


def language_mixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's primary language and mixture, fitting on the training split."""
    docs = read_table(spark, tables_dir, "documents")
    prediction = LanguageModel.fit(docs.filter(~is_held_out())).identify("text")
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.mixture",
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect license notices per document. Base metrics count only exact base phrase matches."""
    docs = read_table(spark, tables_dir, "documents")
    scanned = docs.select("doc_id", licenses.scan_notices("text").alias("scan"))

    def is_exact_base_match(hit):
        return (hit["edits"] == 0) & hit["phrase"].isin(*BASE_LICENSE_PHRASES)

    def format_labels(hits_col):
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(hits_col)["label"])), ","
        )

    return scanned.withColumn(
        "base", F.filter("scan.hits", is_exact_base_match)
    ).select(
        "doc_id",
        "scan.n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("scan.hits").alias("labels"),
        F.zeroifnull(F.array_max("scan.hits.similarity")).alias("score"),
        "scan.hits",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, fitting on the training split."""
    docs = read_table(spark, tables_dir, "documents")
    doc_stats = docs.select("doc_id", text_statistics("text").alias("statistics"))
    doc_stats = checkpoint_and_clean_shuffle(doc_stats, "text-statistics")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    train_df = doc_stats.join(labels.filter(~is_held_out()), "doc_id")
    score = QualityModel.fit(train_df, "statistics", "quality").score("statistics")
    scored = doc_stats.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every page, using those that match a URL rule as training labels for the rest."""
    pages = read_table(spark, tables_dir, "pages")
    reputation = urls.HostReputation.fit(urls.label_pages_by_rules(pages, URL_RULES))
    return urls.classify_urls(pages, reputation, URL_RULES)


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and report the number removed from each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return LineDedup().remove(docs, report="n_removed_lines")


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find 20 nearest neighbours for each vector whose id is divisible by 20, excluding itself."""
    vectors = read_table(spark, tables_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return PermutationIndex.build(vectors).search(queries, 20, skip_own_id=True)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's matched words and benchmark items, based on word 10-gram overlap."""
    docs = read_table(spark, tables_dir, "documents")
    overlaps = Decontaminator().find(docs, read_table(spark, tables_dir, "benchmark"))
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def metadata_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, by language, source and size."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_kd_shards(metadata, ["lang", "source", "size"], shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate scoring jobs."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def with_checksum(segments: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed segment's token ids so readers can verify them."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return segments.select(*segments.columns[:3], checksum, *segments.columns[3:])


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference query for a job's output, or for its non-approximate part."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text()

"""Jobs that run the corpus operators on the tables in a data directory with standard settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from lendloom.llm.collocations import rank_collocations, count_phrases
from lendloom.llm.decontamination import find_leaks, flag_contaminated
from lendloom.llm.language_id import LanguageModel
from lendloom.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from lendloom.llm.near_dedup import MinHash, cluster_near_duplicates
from lendloom.llm.packing import pack_documents
from lendloom.llm.quality import QualityModel
from lendloom.llm.substring_dedup import remove_duplicate_spans
from lendloom.llm.top_k import quantise, find_top_k
from lendloom.llm.toxicity import ToxicityModel
from lendloom.llm.url_filter import (
    PATTERN_RULE_SCHEMA,
    SITE_RULE_SCHEMA,
    apply_url_rules,
)
from lendloom.llm.warc import read_archives, write_archives
from lendloom.sources.scratch import resolve_output_dir, create_small_df
from lendloom.sources.tables import read_table

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5

# Crawl allow/block rules for sites and their sections, as (host, path, verdict).
SITE_POLICY = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# URL patterns for gambling, adult and spam sites, non-content pages, and executables.
BLOCKED_PATTERNS = [
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^porn^",
    "^xxx^",
    "^spam^",
    "||ads.",
    "/wp-login.php",
    "/cart/*checkout",
    ".exe|",
    ".apk|",
]


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-word sequences and return the placement of each piece."""
    placements = pack_documents(read_table(spark, data_dir, "documents"))
    return placements.select(
        "doc_id", "piece", "n_tokens", "bin_id", "offset", "source", "cluster"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using word bigrams and a similarity threshold of 0.8."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(2, 0.8)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(4, 2)
    prediction = LanguageModel.fit(docs.filter(~held_out)).predict("text")
    return docs.select("doc_id", held_out, prediction.alias("guess")).select(
        "doc_id",
        "held_out",
        col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.bits",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_duplicate_spans(docs, window=13, single_spaces=True)
    return deduplicated.select("doc_id", "n_words", "n_removed", _kept_text_digest())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(4, 2)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict_labels(docs, held_out, model.score("text"), TOXICITY_THRESHOLD)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    site_rules = create_small_df(spark, SITE_POLICY, SITE_RULE_SCHEMA)
    pattern_rules = create_small_df(
        spark, [(pattern, "block") for pattern in BLOCKED_PATTERNS], PATTERN_RULE_SCHEMA
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), site_rules, pattern_rules
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(3, 1)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict_labels(docs, held_out, model.score("text"), QUALITY_THRESHOLD)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the record metadata."""
    archive_dir = resolve_output_dir(spark, output_dir)
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every fiftieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(col("embedding")).alias("vector"))
    return find_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, 5)


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return rank_collocations(count_phrases(read_table(spark, data_dir, "documents")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them in the last one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs, keep_largest=True))
    return deduplicated.select("doc_id", "n_lines", "n_dropped", _kept_text_digest())


def is_held_out(num_folds: int, holdout_fold: int) -> Column:
    """Return whether a row's id hashes to the holdout fold. Null ids are never held out."""
    row_fold = crc32(col("doc_id").cast("string")) % num_folds
    return row_fold.eqNullSafe(holdout_fold).alias("held_out")


def _predict_labels(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _kept_text_digest() -> Column:
    return sha2(coalesce("text", lit("")), 256).alias("kept_sha256")

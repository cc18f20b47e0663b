"""Queries that run the corpus operators on a data directory's tables with default parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from placefeed.llm.decontamination import find_leaks
from placefeed.llm.language_id import fit_language_model, identify_languages
from placefeed.llm.main_text import extract_main_text, fit_weights, label_by_markup
from placefeed.llm.near_duplicates import group_near_duplicates
from placefeed.llm.packing import pack
from placefeed.llm.quality import fit_quality_model, score_quality
from placefeed.llm.repeated_passages import remove_repeated_passages
from placefeed.llm.surrogates import replace_personal_data
from placefeed.llm.tokenizing import tokenize_into_pieces, get_tokenizer_path
from placefeed.llm.top_k_search import quantize, top_inner_products
from placefeed.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table

SURROGATE_KEY_SETTING = "spark.placefeed.surrogates.secret"
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
SEQUENCE_TOKENS = 1024
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

_EXAMPLE_KEY = "example key, not a secret"
_QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the surrogate key from the session config. The fallback key is not secret."""
    return spark.conf.get(SURROGATE_KEY_SETTING, _EXAMPLE_KEY)


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document and list the surrogates used."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    replaced = replace_personal_data(docs, get_surrogate_key(spark))
    return replaced.withColumn("n_replaced", size("surrogates").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict under `URL_RULES` and the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(pages, create_rule_table(spark, URL_RULES))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_weights(label_by_markup(pages)))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a benchmark item, with the item and how much it was edited."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding `held_out` documents from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "ambiguous"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share 80% of their word bigrams."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without `held_out` labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        docs, fit_quality_model(docs, labels.filter(~_is_held_out()))
    )
    predicted = (col("score") >= _QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of removed duplicate words and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x09-\x0D ](?:[\x09-\x0D ]++|(?<! ))", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def _is_held_out() -> Column:
    """Return whether a document is in the 25% evaluation split, or null if `doc_id` is null."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")

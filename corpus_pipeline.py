"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from placefeed.llm.decontamination import remove_contaminated_docs
from placefeed.llm.language_id import fit_language_model, filter_unambiguous_language
from placefeed.llm.near_duplicates import remove_near_duplicates
from placefeed.llm.packing import pack
from placefeed.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    TOKENIZER,
    read_table,
    get_surrogate_key,
)
from placefeed.llm.surrogates import with_surrogate_texts
from placefeed.llm.tokenizing import (
    SHORT_ID_TYPE,
    tokenize_into_pieces,
    get_tokenizer_path,
)
from placefeed.storage import new_folder, write_folder


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    return filter_unambiguous_language(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return remove_contaminated_docs(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`."""
    pseudonymized_df = with_surrogate_texts(docs, get_surrogate_key(spark))
    return pseudonymized_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its 16-bit token IDs and position in a packed sequence."""
    tokenizer_path = get_tokenizer_path(TOKENIZER)
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, SHORT_ID_TYPE
    )
    return pack(pieces_df, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_folder(stage(spark, docs, sf_dir), new_folder(spark, name))
    return docs

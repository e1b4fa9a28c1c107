"""Queries that run each corpus operator on a full table in `data_dir` with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from statharbor.llm.columns import text_bytes
from statharbor.llm.decontamination import Decontaminator
from statharbor.llm.embedding_dedup import group_similar_embeddings
from statharbor.llm.html_extraction import extract_main_text
from statharbor.llm.language_id import identify_languages, train_language_classifier
from statharbor.llm.line_dedup import dedup_lines
from statharbor.llm.lm_scoring import score_documents, train_language_model
from statharbor.llm.packing import pack_pieces
from statharbor.llm.sharding import assign_shards
from statharbor.llm.simhash import group_near_duplicates
from statharbor.llm.substring_dedup import remove_repeated_passages
from statharbor.llm.tables import load_corpus_table
from statharbor.llm.tokenizing import tokenize_pieces
from statharbor.sources.workspace import materialize, scratch_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
SHARDS, RECORD_OVERHEAD_BYTES = 40, 16


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, based on the CRC-32 of its id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity of at least 0.9, and keep the first of each connected component."""
    return group_similar_embeddings(
        load_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document, count the removed words and hash the remaining text."""
    cleaned = remove_repeated_passages(
        load_corpus_table(spark, data_dir, "documents"), min_words=13
    )
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "spans",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on an 80% split."""
    docs = load_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 1)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.total).cast("bigint").alias("train_tokens")
    scores = score_documents(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a classifier trained on a 75% split."""
    docs = load_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = identify_languages(
        docs, train_language_classifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and identify the matching items."""
    benchmark = load_corpus_table(spark, data_dir, "benchmark")
    matches = Decontaminator(benchmark, window_words=10).find(
        load_corpus_table(spark, data_dir, "documents")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and return each document's text and removal count."""
    return dedup_lines(
        load_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        max_edits=2,
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, along with its length."""
    articles = extract_main_text(load_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece of `docs` a position in a 4096-token sequence. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(
        docs, tokenizer_file, END_ID, SEQUENCE_TOKENS, by_word=True, with_ids=False
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into as few training sequences as possible."""
    return plan_sequences(load_corpus_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 40 shards balanced by byte size. `slot` is a document's position in its shard."""
    text = text_bytes("text")
    size = length(text).cast("bigint") + RECORD_OVERHEAD_BYTES
    records = load_corpus_table(spark, data_dir, "documents").select(
        "doc_id", size, crc32(text)
    )
    records = materialize(records.toDF("doc_id", "size", "text_crc32"), "records")
    return assign_shards(
        records, SHARDS, scratch_path(spark, "slot-map"), "size"
    ).select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 2."""
    return group_near_duplicates(
        load_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )

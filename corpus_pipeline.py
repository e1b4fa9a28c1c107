"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables. All but the last return
the `documents` schema and drop any extra columns. Every stage returns an empty result for empty input; see each
operator's docstring for how it handles nulls, ties and duplicate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from statharbor.llm.decontamination import Decontaminator
from statharbor.llm.language_id import filter_by_language, train_language_classifier
from statharbor.llm.line_dedup import dedup_lines
from statharbor.llm.queries import MAX_BIT_DISTANCE, SHINGLE_WORDS, plan_sequences
from statharbor.llm.simhash import drop_near_duplicates
from statharbor.llm.tables import DOCUMENT_COLUMNS, load_corpus_table
from statharbor.sources.workspace import materialize_result


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop those with no letters or no clear language."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language(docs, train_language_classifier(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence; recompute `n_chars` and drop documents emptied as a result."""
    deduped_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS)).filter(~col("emptied"))
    n_chars = when(col("n_exact") + col("n_near") > 0, length("text")).otherwise(
        col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicates: the document with the smallest id."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the `benchmark` table. Null text never matches."""
    return Decontaminator(load_corpus_table(spark, sf_dir, "benchmark")).drop_documents(
        docs.select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment with its sequence and offset. Null text yields only the EOS token."""
    return plan_sequences(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage to read."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs

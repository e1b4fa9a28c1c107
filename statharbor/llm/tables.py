"""Schemas and loader for the corpus tables, each stored as `<name>.parquet` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}
DOCUMENT_COLUMNS = tuple(field.split()[0] for field in SCHEMAS["documents"].split(", "))


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its stored schema, which may have wider types than those in `SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")

"""Load, preview, slice and sort product data from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, from_csv

from statharbor.operators.cleaning import cast_columns
from statharbor.operators.ranking import head, add_global_row_number, slice_rows
from statharbor.sources.tables import load_table
from statharbor.sources.text_files import CSV_DIALECT, read_csv, text_schema

# Product CSV schema, in column order.
FIELD_TYPES = {
    "product_name": "string",
    "product_url": "string",
    "brand": "string",
    "sale_price": "bigint",
    "mrp": "bigint",
    "discount_percentage": "bigint",
    "number_of_ratings": "bigint",
    "number_of_reviews": "bigint",
    "upc": "string",
    "star_rating": "double",
    "ram": "string",
}
NUMBER_TYPES = {
    name: data_type for name, data_type in FIELD_TYPES.items() if data_type != "string"
}
FILE_ORDER = ("file_id", "line_no")


def read_products(
    spark: SparkSession, location: str, partition_schema: str | None = None
) -> DataFrame:
    """Read CSV files with headers, mapping columns by position. Malformed numbers become null and the row is kept.

    `partition_schema` declares the partition columns encoded in directory names, such as "file_id bigint".
    """
    schema = ", ".join(filter(None, [text_schema(FIELD_TYPES), partition_schema]))
    return cast_columns(read_csv(spark, location, schema), NUMBER_TYPES)


def product_lines(lines: DataFrame) -> DataFrame:
    """Filter header and blank rows out of `lines(file_id, line_no, line)`."""
    return lines.filter((col("line_no") > 0) & col("line").rlike(r"\S"))


def parse_products(lines: DataFrame) -> DataFrame:
    """Parse the CSV `line` column into typed product columns and drop it."""
    fields = from_csv("line", text_schema(FIELD_TYPES), CSV_DIALECT)
    parsed = (
        lines.withColumn("_fields", fields)
        .select("*", "_fields.*")
        .drop("line", "_fields")
    )
    return cast_columns(parsed, NUMBER_TYPES)


def slice_column(lines: DataFrame, column: str, start: int, stop: int) -> DataFrame:
    """Return one column for the products from position `start` (inclusive) to `stop` (exclusive) in file order."""
    return parse_products(
        slice_rows(product_lines(lines), FILE_ORDER, start, stop)
    ).select("position", column)


def order_by_rating(products: DataFrame) -> DataFrame:
    """Add a `position` column ordered by star rating descending, with nulls last and ties broken by file order."""
    return add_global_row_number(
        products, [desc_nulls_last("star_rating"), *FILE_ORDER]
    )


def product_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Preview the first `n` products in file order. Only those lines are parsed."""
    preview = parse_products(
        head(product_lines(load_table(spark, data_dir, "product_lines")), FILE_ORDER, n)
    )
    return preview.select(
        "position", *FILE_ORDER, "product_name", "brand", "upc", "star_rating"
    )


def product_name_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's name and its position in file order."""
    products = parse_products(
        product_lines(load_table(spark, data_dir, "product_lines"))
    )
    return add_global_row_number(
        products.select(*FILE_ORDER, "product_name"), FILE_ORDER
    ).drop(*FILE_ORDER)


def product_name_slice(
    spark: SparkSession,
    data_dir: str,
    start: int = 5,
    stop: int = 10,
    column: str = "product_name",
) -> DataFrame:
    """Slice product names by row position near the start of the table. Use `slice_column` for large offsets."""
    lines = head(
        product_lines(load_table(spark, data_dir, "product_lines")),
        FILE_ORDER,
        stop,
        skip=start,
    )
    return parse_products(lines).select("position", column)


def product_rating_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by star rating."""
    products = parse_products(
        product_lines(load_table(spark, data_dir, "product_lines"))
    )
    return order_by_rating(
        products.select(*FILE_ORDER, "product_name", "upc", "star_rating")
    )

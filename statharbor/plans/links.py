"""Extract file catalogues from HTML pages, crawl directory links and resolve redirects."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    posexplode,
    size,
    transform,
    when,
)

from statharbor.functions.markup import extract_hrefs, decode_references
from statharbor.functions.paths import base_name, normalize_prefix, with_trailing_slash
from statharbor.functions.responses import is_success
from statharbor.functions.urls import resolve, site_root
from statharbor.operators.evaluation import with_column_evaluated_once
from statharbor.operators.graphs import chain_ends, shortest_depths
from statharbor.operators.ranking import max_row_per_key
from statharbor.sources.published import publish
from statharbor.sources.tables import load_table
from statharbor.sources.workspace import materialize, scratch_path

log = logging.getLogger(__name__)

MAX_REDIRECTS = 30


def _extract_hrefs(pages_df: DataFrame, html: Column) -> DataFrame:
    """Replace the `html` column with `hrefs`, the decoded hrefs of the given markup in document order."""
    raw_df = with_column_evaluated_once(
        pages_df, "hrefs", extract_hrefs(coalesce(html, lit("")))
    ).drop("html")
    return with_column_evaluated_once(raw_df, "hrefs", decode_references(col("hrefs")))


def filter_file_hrefs() -> Column:
    """Return the `hrefs` array without directory links."""
    return F.filter("hrefs", lambda href: ~href.endswith("/"))


def is_valid_listing() -> Column:
    """Check whether an index page was fetched successfully. False for an error page or no response; never null."""
    return is_success(col("status")) & col("html").isNotNull()


def normalize_mirror_locations(index_pages_df: DataFrame) -> DataFrame:
    """Normalize each mirror's `base` URL and object store `prefix` with a trailing slash."""
    location_cols = {
        "base": with_trailing_slash(col("base_url")),
        "prefix": normalize_prefix(col("prefix")),
    }
    return index_pages_df.withColumns(location_cols)


def parse_listings(index_pages_df: DataFrame) -> DataFrame:
    """Return one row per mirror with `mirror_id`, `base`, `prefix`, `status`, `listing_ok` and `hrefs`.

    Links on error pages are ignored. `listing_ok` distinguishes a failed fetch from an empty directory.
    """
    pages_df = normalize_mirror_locations(index_pages_df).select(
        "mirror_id", "base", "prefix", "status", "html"
    )
    return _extract_hrefs(
        pages_df.withColumn("listing_ok", is_valid_listing()),
        when(is_valid_listing(), col("html")),
    )


def materialize_listings(index_pages_df: DataFrame) -> DataFrame:
    """Materialize the result of `parse_listings` for jobs that read the listings multiple times."""
    return materialize(parse_listings(index_pages_df), "listings")


def _explode_file_hrefs(pages_df: DataFrame) -> DataFrame:
    links_df = pages_df.select(
        "*", posexplode(filter_file_hrefs()).alias("position", "href")
    ).drop("hrefs")
    return links_df.withColumn("name", base_name(col("href")))


def _resolve_link_urls(links_df: DataFrame) -> DataFrame:
    return links_df.withColumn("url", resolve(col("base"), col("href"))).drop("href")


def extract_file_links(pages_df: DataFrame) -> DataFrame:
    """Return `position`, `name` and absolute `url` for each file link in `pages_df(base, hrefs)`. Keeps duplicates."""
    return _resolve_link_urls(_explode_file_hrefs(pages_df))


def get_listed_files(listings_df: DataFrame) -> DataFrame:
    """Return one row per mirror and file name, taking `url` from the last link when a name is duplicated.

    URLs are resolved after the shuffle, so the work for a page with many links is distributed across tasks.
    """
    links_df = _explode_file_hrefs(
        listings_df.select("mirror_id", "base", "prefix", "hrefs")
    )
    return _resolve_link_urls(
        max_row_per_key(links_df, ["mirror_id", "name"], ["position"])
    ).drop("position")


def count_links(listings_df: DataFrame) -> DataFrame:
    """Count the file links and distinct file names per mirror without a shuffle."""
    return listings_df.select(
        "mirror_id",
        "listing_ok",
        size(filter_file_hrefs()).cast("bigint").alias("link_count"),
        size(array_distinct(transform(filter_file_hrefs(), base_name)))
        .cast("bigint")
        .alias("name_count"),
    )


def publish_listings(index_pages_df: DataFrame, output_path: str) -> DataFrame:
    """Publish the parsed listings to `output_path`, log the failed and empty counts, and return the file links."""
    listings_df = publish(parse_listings(index_pages_df), output_path)
    is_empty = col("listing_ok") & (col("link_count") == 0)
    totals_df = count_links(listings_df).agg(
        count("*"), count_if(~col("listing_ok")), count_if(is_empty)
    )
    log.info("%d listings: %d failed, %d without files", *totals_df.first())
    return extract_file_links(listings_df).select(
        "mirror_id", "position", "name", "url"
    )


def scrape_pages(pages_df: DataFrame, output_path: str) -> DataFrame:
    """Publish the file links in `pages_df(page_id, url, html)`, resolved against each site root, and log the count."""
    with_base_df = pages_df.select(
        "page_id", site_root(col("url")).alias("base"), "html"
    )
    links_df = publish(
        extract_file_links(_extract_hrefs(with_base_df, col("html"))).select(
            "page_id", "position", "name", "url"
        ),
        output_path,
    )
    log.info("found %d file links", links_df.count())
    return links_df


def find_name_collisions(listings_df: DataFrame) -> DataFrame:
    """Return the URLs that a flat mirror drops because a later link has the same file name but a different URL."""
    urls_df = extract_file_links(listings_df).groupBy("mirror_id", "name", "url")
    urls_df = materialize(
        urls_df.agg(
            F.max("position").alias("position"), count("*").alias("link_count")
        ),
        "linked-urls",
    )
    collisions_df = (
        urls_df.groupBy("mirror_id", "name")
        .agg(max_by("url", "position").alias("kept_url"), count("*").alias("urls"))
        .filter(col("urls") > 1)
    )
    dropped_df = urls_df.join(collisions_df, ["mirror_id", "name"]).filter(
        col("url") != col("kept_url")
    )
    return dropped_df.select(
        "mirror_id", "name", col("url").alias("lost_url"), "kept_url", "link_count"
    )


def crawl_directories(index_pages_df: DataFrame) -> DataFrame:
    """Return each mirror's `depth` in directory links from the nearest site root, and that root's `root_id`.

    The smallest root ID breaks ties. Both columns are null for unreachable mirrors.
    """
    href = col("href")
    edges_df = (
        parse_listings(index_pages_df)
        .select("base", explode("hrefs").alias("href"))
        .filter(href.endswith("/") & ~href.isin("../", "./"))
        .select(col("base").alias("node"), resolve(col("base"), href).alias("target"))
    )
    nodes_df = normalize_mirror_locations(index_pages_df).select(
        "mirror_id", col("base").alias("node")
    )
    roots_df = nodes_df.filter(col("node") == site_root(col("node"))).withColumnRenamed(
        "mirror_id", "root_id"
    )
    root_id = (
        when(col("depth") == 0, col("mirror_id"))
        .otherwise(col("root_id"))
        .alias("root_id")
    )
    return nodes_df.join(shortest_depths(edges_df, roots_df), "node", "left").select(
        "mirror_id", "depth", root_id
    )


def resolve_redirects(
    probes_df: DataFrame, max_redirects: int = MAX_REDIRECTS
) -> DataFrame:
    """Return the final URL of each redirect chain. `resolved` is false for cycles and chains over `max_redirects`."""
    edges_df = probes_df.select(
        col("url").alias("node"), col("redirect_to").alias("target")
    )
    return chain_ends(edges_df.filter(col("target").isNotNull()), max_redirects).select(
        col("node").alias("url"),
        col("hops").isNotNull().alias("resolved"),
        col("target").alias("final_url"),
        "hops",
    )


def link_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalogue of file names and absolute URLs from directory index pages."""
    return publish_listings(
        load_table(spark, data_dir, "index_pages"), scratch_path(spark, "listings")
    )


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the file links and distinct file names on each index page."""
    return count_links(parse_listings(load_table(spark, data_dir, "index_pages")))


def link_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that a flat mirror drops because of file name collisions."""
    return find_name_collisions(
        parse_listings(load_table(spark, data_dir, "index_pages"))
    )


def page_link_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape file links from general web pages."""
    return scrape_pages(
        load_table(spark, data_dir, "pages"), scratch_path(spark, "page-links")
    )


def directory_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which mirrored directories are reachable from a site root, and at what depth."""
    return crawl_directories(load_table(spark, data_dir, "index_pages"))


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each redirect chain to its final URL."""
    return resolve_redirects(load_table(spark, data_dir, "url_probes"))

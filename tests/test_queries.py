"""Compare each built-in query with a SQL or brute-force reference on generated and hand-built tables."""

import pytest

from statharbor.plans import (
    downloads,
    links,
    manifests,
    models,
    notifications,
    observations,
    products,
    series,
    series_sql,
    size_sync,
    store_audit,
    store_sql,
)
from tests.brute_force import downloads as slow_downloads
from tests.brute_force import folder_sync, queue, store_sync
from tests.brute_force import links as slow_links
from tests.brute_force import population as slow_population
from tests.brute_force import products as slow_products
from tests.support import assert_matches_sql, assert_rows

SQL_REFERENCES = {
    observations.observations_clean: series_sql.CLEAN_OBSERVATIONS,
    observations.observations_strict_rejects: series_sql.REJECTED_CELLS,
    observations.observations_upsert: series_sql.LATEST_OBSERVATIONS,
    observations.observation_revisions: series_sql.REVISIONS,
    observations.series_revision_sizes: series_sql.REVISION_SIZES,
    series.best_full_year_with_population: series_sql.BEST_COMPLETE_YEAR,
    series.annual_average_check: series_sql.ANNUAL_AVERAGE_MISMATCHES,
    series.series_quarter_gaps: series_sql.QUARTER_GAPS,
    series.series_growth_rates: series_sql.GROWTH_RATES,
    series.series_population_correlation: series_sql.POPULATION_CORRELATION,
    series.top_series_per_year: series_sql.TOP_SERIES,
    series.observation_outliers: series_sql.OUTLIERS,
    series.series_seasonal_adjustment: series_sql.SEASONAL_ADJUSTMENT,
    models.series_trend_fit: series_sql.LINEAR_TRENDS,
    store_audit.stored_object_audit: store_sql.OBJECT_AUDIT,
    store_audit.storage_by_folder: store_sql.FOLDER_USAGE,
    downloads.fetch_with_retries: store_sql.RETRIED_FETCHES,
    downloads.host_reliability: store_sql.HOST_RELIABILITY,
    downloads.payload_fingerprints: store_sql.BODY_FINGERPRINTS,
    links.redirect_chains: store_sql.REDIRECT_TARGETS,
}

BRUTE_FORCE_REFERENCES = {
    products.product_head: slow_products.head,
    products.product_name_column: slow_products.names,
    products.product_name_slice: slow_products.name_slice,
    products.product_rating_order: slow_products.by_rating,
    links.link_catalog: slow_links.catalog,
    links.link_counts: slow_links.counts,
    links.link_name_collisions: slow_links.collisions,
    links.page_link_scrape: slow_links.scraped,
    links.directory_crawl: slow_links.crawl,
    downloads.series_file_download: slow_downloads.landed_files,
    downloads.series_tsv_load: slow_downloads.data_lines,
    manifests.source_manifest: slow_downloads.source_manifest,
    manifests.stored_manifest: store_sync.stored_manifest,
    size_sync.size_sync_plan: folder_sync.plan,
    size_sync.size_sync_missed_edits: folder_sync.missed_edits,
    store_audit.object_tag_strings: store_sync.tag_strings,
    notifications.object_created_events: queue.events,
    notifications.notification_reconcile: queue.reconciled,
}


@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_query_matches_sql_reference(spark, data, query):
    assert_matches_sql(query(spark, data.path), data, SQL_REFERENCES[query])


@pytest.mark.parametrize("query", BRUTE_FORCE_REFERENCES)
def test_query_matches_brute_force(spark, data, query):
    assert_rows(query(spark, data.path), BRUTE_FORCE_REFERENCES[query](data))

"""Test physical plan properties that affect performance on a cluster."""

import os

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from statharbor.plans import (
    downloads,
    links,
    notifications,
    products,
    series,
    store_audit,
)
from statharbor.plans.observations import load_clean_observations
from statharbor.sources.web import RecordedWeb
from tests.support import physical_plan


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (downloads.payload_fingerprints, 0),
        (store_audit.stored_object_audit, 0),
        (products.product_head, 0),
        (downloads.series_tsv_load, 1),
        (notifications.notification_reconcile, 2),
        (series.series_growth_rates, 2),
        (series.series_seasonal_adjustment, 2),
        (series.observation_outliers, 2),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_queries_avoid_python_stages_and_limit_shuffles(spark, scale, query, shuffles):
    plan = physical_plan(query(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)))
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("Exchange") <= shuffles


def test_pages_are_scanned_for_links_once(spark, generated):
    assert (
        physical_plan(links.link_counts(spark, generated.path)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_links_are_decoded_without_a_python_stage(spark, generated):
    plan = physical_plan(links.link_counts(spark, generated.path))
    assert "Python" not in plan and "MapInArrow" not in plan and "Exchange" not in plan


def test_status_filter_is_pushed_down(spark, generated):
    assert "LessThan(status,400)" in physical_plan(
        downloads.payload_fingerprints(spark, generated.path)
    )


def test_skewed_url_is_probed_across_multiple_partitions(
    spark, generated, with_settings
):
    with_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    url = next(row.url for row in generated.rows("url_probes") if row.status == 200)
    probed_df = RecordedWeb.from_tables(spark, generated.path).probe(
        spark.range(200_000).withColumn("url", lit(url)), 1
    )
    partition_sizes = [
        row["count"]
        for row in probed_df.groupBy(spark_partition_id(), "status").count().collect()
        if row.status
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 100_000

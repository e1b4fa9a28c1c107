"""Test that a store sync avoids redundant table scans. All pages, bodies and keys here are synthetic."""

import pytest
from pyspark.sql.functions import col
from statharbor.plans.manifests import join_mirror_objects
from statharbor.sources.published import PublishedTable
from statharbor.sources.workspace import materialize
from tests.awkward_tables import SITE_URL, make_stored_object
from tests.support import assert_rows, physical_plan, table


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], [("a", 1), ("a", 1), (None, 1), ("b", 0), ("c", None)]]
)
def test_flagged_table_preserves_null_and_duplicate_rows(spark, tmp_path, rows):
    published_table = PublishedTable(spark, str(tmp_path))
    df = spark.createDataFrame(rows, "name string, size int")
    published_table.publish_flagged(df, "is_filled", col("size") > 0)
    assert_rows(published_table.read(), rows)
    assert_rows(published_table.read_flagged(), [row for row in rows if row[1]])
    published_table.publish(df)
    assert_rows(published_table.read_flagged(), rows)


def test_mirror_join_reuses_salting_counts_for_object_folders(spark, with_settings):
    with_settings({"spark.sql.adaptive.enabled": "false"})
    objects_df = table(
        spark,
        "stored_objects",
        [
            make_stored_object(key, b"1", SITE_URL)
            for key in ("m/a", "m/a", "top", None)
        ],
    )
    mirrors_df = spark.createDataFrame(
        [(1, SITE_URL, "m/"), (2, SITE_URL, ""), (3, SITE_URL, None)],
        ["mirror_id", "base", "prefix"],
    )
    joined_df = join_mirror_objects(
        mirrors_df, materialize(objects_df, "objects")
    ).select("mirror_id", "name")
    assert_rows(joined_df, [(1, "a"), (1, "a"), (2, "m/a"), (2, "m/a"), (2, "top")])
    assert physical_plan(joined_df).count("FileScan") == 2

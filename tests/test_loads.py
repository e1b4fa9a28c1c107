"""Test the persisted output of load and report jobs, including aborted runs and reruns."""

import pytest

from statharbor import cli
from statharbor.plans import notifications, observations, products
from statharbor.plans.series_sql import LATEST_OBSERVATIONS
from statharbor.sources.published import PublishedTable
from statharbor.sources.tables import load_table
from tests.awkward_tables import at, make_batch, make_creation_event
from tests.support import assert_rows, write_file_tree, table


def read_published(spark, location):
    return PublishedTable(spark, str(location)).read()


def test_analysis_publishes_three_reports_and_rerun_overwrites_them(
    spark, tmp_path, capsys
):
    series_tsv = "A \t2017\tQ01\t 1.5\nA\t2017\tQ02\t2.5\nA\t2018\tQ01\t3.0\n"
    series_tsv += "B\t2018\tQ01\t2\nB\t2017\tQ01\t2\nE\t2018\tQ01\t-\n"
    population_rows = [
        (2012, 1),
        (2013, 100),
        (2015, "null"),
        (2017, 200),
        (2018, 300),
        (2019, 9999),
    ]
    population_jsonl = "".join(
        f'{{"ID Year": {year}, "Population": {count}}}\n'
        for year, count in population_rows
    )
    write_file_tree(
        tmp_path,
        {
            "series/1": f"series_id  \tyear\n{series_tsv}".encode(),
            "people.jsonl": population_jsonl.encode(),
        },
    )
    input_args = [
        "--observations",
        (tmp_path / "series").as_uri(),
        "--population",
        str(tmp_path / "*.jsonl"),
    ]
    command = [
        "analyze",
        *input_args,
        "--output",
        str(tmp_path / "out"),
        "--series",
        "A",
    ]

    cli.main(command, spark)
    assert "best_year" in capsys.readouterr().out
    assert_rows(
        read_published(spark, tmp_path / "out/population_stats"), [(200.0, 100.0)]
    )
    assert_rows(
        read_published(spark, tmp_path / "out/best_year"),
        [("A", 2017, 4.0), ("B", 2017, 2.0), ("E", 2018, None)],
    )
    assert_rows(
        read_published(spark, tmp_path / "out/series_population"),
        [("A", 2018, "Q01", 3.0, 300)],
    )

    cli.main([*command, "--years", "2030", "2031", "--period", "Q04"], spark)
    assert_rows(
        read_published(spark, tmp_path / "out/population_stats"), [(None, None)]
    )
    assert read_published(spark, tmp_path / "out/series_population").isEmpty()


def test_analysis_reports_missing_input_and_writes_nothing(spark, tmp_path):
    input_args = [
        "--observations",
        str(tmp_path),
        "--population",
        str(tmp_path / "absent"),
    ]
    with pytest.raises(SystemExit, match="missing input: population at .*absent"):
        cli.main(["analyze", *input_args, "--output", str(tmp_path / "out")], spark)
    assert not (tmp_path / "out").exists()


def test_validation_quarantines_invalid_rows_and_strict_mode_aborts_load(
    spark, awkward, tmp_path
):
    raw_df = load_table(spark, awkward.path, "observations")
    with pytest.raises(observations.InvalidNumberError):
        observations.load_validated(raw_df, str(tmp_path), strict=True)
    assert not (tmp_path / "accepted").exists()

    observations.load_validated(raw_df, str(tmp_path))
    valid_df = raw_df.exceptAll(read_published(spark, tmp_path / "quarantine"))
    assert_rows(
        read_published(spark, tmp_path / "accepted"),
        observations.clean_observations(valid_df).collect(),
    )
    assert observations.load_validated(
        valid_df, str(tmp_path / "again"), strict=True
    ).isEmpty()


def test_product_schema_is_applied_by_column_position(spark, tmp_path):
    write_file_tree(
        tmp_path,
        {"p.csv": b'any,header\n"A, 6"" x",u,b,1,"12,999",,,,U1,4.5,2 GB\nshort\n'},
    )
    expected = [
        ('A, 6" x', "u", "b", 1, None, None, None, None, "U1", 4.5, "2 GB"),
        ("short", *[None] * 10),
    ]
    assert_rows(products.read_products(spark, str(tmp_path)), expected)


def test_messages_without_events_are_quarantined_with_reason(spark, tmp_path):
    bodies = (
        None,
        '{"Records": [',
        '{"Event": "test"}',
        [make_creation_event("%", at(0))],
        [make_creation_event("k", at(0))],
    )
    assert (
        notifications.publish_events(
            table(spark, "queue_batches", [make_batch(1, *bodies)]), str(tmp_path)
        ).count()
        == 1
    )
    reasons = ["no_body", "malformed_body", "no_records", "no_creation_event"]
    quarantine_df = read_published(spark, tmp_path / "quarantine").select(
        "message_id", "reason"
    )
    assert_rows(
        quarantine_df, [(f"m1-{index}", reason) for index, reason in enumerate(reasons)]
    )

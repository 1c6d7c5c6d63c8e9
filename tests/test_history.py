"""Tests for validity period operators and postal area history. All input data is synthetic."""

import random

import pyarrow.compute as pc
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from areascope.operators import skew, timeline
from areascope.plans.history import area_history, areas_as_of
from areascope.runtime import materialize
from areascope.sinks.versioned import Output
from tests.support import (
    assert_tables_equal,
    body,
    day,
    run_reference_sql,
    append_input_tables,
    rows,
    stored,
)


def generate_periods(spark, seed: int, id_col: str):
    """Generate periods from a microsecond to centuries long, plus empty and open-ended ones, before and after the Unix epoch."""
    rng = random.Random(seed)

    def make_period(period_id: int) -> tuple:
        max_micros = rng.choice([8, 600, 10**9, 10**16])
        start = rng.randrange(-max_micros, max_micros)
        stop = start + rng.randrange(max_micros) if period_id % 10 else None
        return rng.choice("aaab"), period_id, start, stop

    df = spark.createDataFrame(
        map(make_period, range(300)),
        f"key string, {id_col} int, first bigint, stop bigint",
    )
    periods_df = df.select(
        "key", id_col, F.timestamp_micros("first"), F.timestamp_micros("stop")
    )
    return materialize(periods_df.toDF("key", id_col, *timeline.PERIOD_COLUMNS))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_previous_non_null_matches_window_and_splits_hot_key_across_partitions(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 10 = 0, id % 7, NULL) AS key",
        "id",
        "if(id % 4001 = 1, id, NULL) AS rare",
        "string(id) AS each",
    )
    result = timeline.with_previous_non_null(
        df, ["key"], [F.desc("id")], last_rare="rare", last_each="each"
    )
    window = (
        Window.partitionBy("key")
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_tables_equal(
        result,
        df.select(
            "*",
            *(
                F.last(n, True).over(window).alias(f"last_{n}")
                for n in ("rare", "each")
            ),
        ),
    )
    partitioned_rows = rows(result.select("key", F.spark_partition_id(), "last_each"))
    assert (
        len({partition_id for key, partition_id, _ in partitioned_rows if key is None})
        > 1
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_overlap_join_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 20)
    left_df = generate_periods(spark, 1, "one")
    right_df = generate_periods(spark, 2, "other")
    pairs_df = left_df.join(right_df.toDF("key", "other", "since", "until"), "key")
    overlaps_df = pairs_df.selectExpr(
        "key", "one", "other", "greatest(valid_from, since)", "least(valid_to, until)"
    )
    expected = overlaps_df.toDF("key", "one", "other", *timeline.PERIOD_COLUMNS).filter(
        "valid_to IS NULL OR valid_to > valid_from"
    )
    assert_tables_equal(
        timeline.join_overlapping_periods(left_df, right_df, ["key"]).select(
            *expected.columns
        ),
        expected,
    )


def test_overlap_join_avoids_cartesian_product_for_key_with_many_versions(spark):
    def make_hourly_periods(id_col: str, offset_seconds: int):
        start = F.col("id") * 3600 + offset_seconds
        df = spark.range(300_000).select(
            F.lit("a"), "id", *map(F.timestamp_seconds, (start, start + 3600))
        )
        return materialize(df.toDF("key", id_col, *timeline.PERIOD_COLUMNS))

    assert (
        timeline.join_overlapping_periods(
            make_hourly_periods("one", 0), make_hourly_periods("other", 1800), ["key"]
        ).count()
        == 2 * 300_000 - 1
    )


def test_history_tracks_area_updates_removal_and_reappearance(spark, tmp_path):
    def make_page(page_id: int, fetched_day: int, point: str) -> tuple:
        table_html = f"<table><tr><th>Place<th>Code<tr><td>Town<td>07<tr><td colspan=2>{point}</table>"
        return page_id, "url", day(fetched_day), "<table></table>" * 2 + table_html

    def make_csv_file(file_id: int, kind: str, issued_day: int, lines: str) -> tuple:
        return file_id, kind, kind, "Town", day(issued_day), f"d,v\n{lines}"

    responses = [
        (3, body("Bar")),
        (4, "cut off"),
        (9, body()),
        (9, body("Park")),
        (10, body()),
    ]
    data_dir = append_input_tables(
        tmp_path / "in",
        postal_pages=[
            make_page(3, 1, "1/2"),
            make_page(2, 5, "1.0/2"),
            make_page(1, 11, "3/4"),
            make_page(4, 12, "no/point"),
        ]
        * 2,
        csv_files=[
            *(
                make_csv_file(1, "bridge", 0, "A,7\nB,7"),
                make_csv_file(9, "rent", 2, "A,10\nB,14"),
            ),
            *(
                make_csv_file(2, "rent", 4, "A,99"),
                make_csv_file(3, "rent", 4, "A,11\nB,13"),
            ),
            *(
                make_csv_file(4, "rent", 6, ""),
                make_csv_file(5, "rent", 7, "A,12\nB,12"),
            ),
            *(
                make_csv_file(6, "bridge", 8, "C,7"),
                make_csv_file(7, "rent", 8, "C,n/a"),
            ),
        ],
        venue_responses=[
            (response_id, 7, 0.0, 0.0, day(fetched_day), text)
            for response_id, (fetched_day, text) in enumerate(responses)
        ],
        saved_centroids=[(0, "Bar", 1.0), (1, "Park", 1.0)],
    )
    area_history(spark, data_dir, str(tmp_path / "out"))
    history_df = Output(spark, tmp_path / "out").read("area_history")
    day_offsets = {
        col_name: F.expr(
            f"(unix_seconds({col_name}) - {int(day(0).timestamp())}) div 86400"
        )
        for col_name in timeline.PERIOD_COLUMNS
    }
    assert rows(
        history_df.withColumns(day_offsets).drop("postal_code", "city", "longitude")
    ) == [
        (2, 3, "A//B", 12.0, 1.0, None),
        (3, 6, "A//B", 12.0, 1.0, 0),
        (7, 8, "A//B", 12.0, 1.0, 0),
        (8, 9, "C", None, 1.0, 0),
        (9, 10, "C", None, 1.0, 1),
        (10, 11, "C", None, 1.0, None),
        (11, None, "C", None, 3.0, None),
    ]
    timestamps = (
        "2024-01-06T23:59:59.999999",
        "2024-01-07",
        "2024-01-07T23:00-01:00",
        "2023-12-31",
    )
    assert [
        areas_as_of(spark, data_dir, at=as_of, history=history_df).count()
        for as_of in timestamps
    ] == [1, 0, 1, 0]


def test_as_of_snapshot_matches_recomputation_from_inputs_up_to_cutoff(
    spark, medium_dir, tmp_path
):
    history_df = area_history(spark, medium_dir)
    for cutoff in (day(120), day(250)):
        time_cols = {
            "postal_pages": "fetched_at",
            "csv_files": "issued_at",
            "venue_responses": "fetched_at",
        }
        inputs = {
            name: stored(medium_dir, name).filter(pc.field(time_col) <= cutoff)
            for name, time_col in time_cols.items()
        }
        inputs |= {
            name: stored(medium_dir, name) for name in ("name_rules", "saved_centroids")
        }
        expected = run_reference_sql(
            append_input_tables(tmp_path / f"{cutoff:%j}", **inputs), "areas_as_of"
        )
        assert expected.num_rows > 0
        assert_tables_equal(
            areas_as_of(spark, medium_dir, at=cutoff.isoformat(), history=history_df),
            expected,
        )

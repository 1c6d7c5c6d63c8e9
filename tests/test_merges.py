import numpy as np

from areascope.plans.areas import directory, districts
from areascope.plans.venues import changes
from areascope.sinks.versioned import Output
from areascope.sources.tables import SCHEMAS
from tests.support import (
    METRES_PER_DEGREE,
    assert_tables_equal,
    day,
    run_reference_sql,
    append_input_tables,
    rows,
    stored,
)


def test_area_upsert_reports_outcome_per_row(spark):
    existing_rows = [
        (1, "A", 1.0, 1.0),
        (2, "A", float("nan"), 1.0),
        (3, None, 1.0, 1.0),
        (4, None, 999.0, None),
    ]
    incoming_rows = [(code, "A", 1.0, 1.0) for code in (1, 2, 3, 5)]
    merged_df = directory.upsert_areas(
        *(
            spark.createDataFrame(records, SCHEMAS["postal_areas"])
            for records in (existing_rows, incoming_rows)
        )
    )
    assert [row[-1] for row in rows(merged_df)] == [
        "unchanged",
        "updated",
        "updated",
        "kept",
        "inserted",
    ]
    assert rows(merged_df)[3][:4] == existing_rows[3]


def test_area_register_merge_is_idempotent(spark, small_dir, tmp_path):
    first_df, second_df = (
        directory.area_register_merge(spark, small_dir, tmp_path) for _ in range(2)
    )
    assert_tables_equal(second_df.drop("outcome"), first_df.drop("outcome"))
    assert set(rows(second_df, "outcome")) <= {("unchanged",), ("kept",)}


def test_district_codes_merge_is_idempotent(spark, medium_dir, tmp_path):
    first_df, second_df = (
        districts.district_codes_merge(spark, medium_dir, tmp_path) for _ in range(2)
    )
    assert set(rows(second_df, "outcome")) == {("confirmed",), ("kept",)}
    assert_tables_equal(
        Output(spark, tmp_path).read("district_list"),
        first_df.filter("outcome != 'removed'").drop("outcome"),
    )


def test_merge_handles_late_arriving_changes_and_timestamp_ties(spark, tmp_path):
    def make_change(
        change_id: int, venue_id: int, operation: str, change_day: int
    ) -> tuple:
        return (
            change_id,
            venue_id,
            operation,
            f"change {change_id}",
            None,
            None,
            None,
            None,
            day(change_day),
        )

    venues = [
        (venue_id, "stored", 0.0, 0.0, "Bar", 1, timestamp)
        for venue_id, timestamp in enumerate([day(5), day(5), None, day(5)])
    ]
    early_batch = [
        make_change(1, 0, "delete", 9),
        make_change(2, 1, "upsert", 5),
        make_change(4, 2, "upsert", 1),
        make_change(5, 9, "delete", 9),
    ]
    late_batch = [
        make_change(6, 0, "upsert", 8),
        make_change(3, 2, "upsert", 1),
        make_change(7, 9, "upsert", 8),
        make_change(8, 3, "Delete", 9),
    ]
    output_dir = tmp_path / "out"
    changes.venue_catalog_merge(
        spark,
        append_input_tables(
            tmp_path / "early", venues=venues * 2, venue_changes=early_batch
        ),
        output_dir,
    )
    merged_df = changes.venue_catalog_merge(
        spark,
        append_input_tables(tmp_path / "late", venue_changes=late_batch),
        output_dir,
    )
    remaining_rows = rows(merged_df, "venue_id", "venue", "category")
    assert remaining_rows == [
        (1, "stored", "Bar"),
        (2, "change 4", None),
        (3, "stored", "Bar"),
    ]


def test_change_feed_handles_out_of_order_batches_and_replay(
    spark, small_dir, tmp_path
):
    feed = stored(small_dir, "venue_changes")
    batch_indices = np.array_split(
        np.random.default_rng(0).permutation(feed.num_rows), 2
    )
    static_tables = {
        name: stored(small_dir, name) for name in ("venues", "postal_areas")
    }
    for batch_id, batch in enumerate([*map(feed.take, batch_indices), feed]):
        data_dir = append_input_tables(
            tmp_path / f"batch{batch_id}", venue_changes=batch, **static_tables
        )
        catalog_df = changes.venue_catalog_merge(spark, data_dir, tmp_path / "out")
        counts_df = changes.category_counts_refresh(spark, data_dir, tmp_path / "out")
        if batch_id:
            assert_tables_equal(
                catalog_df, run_reference_sql(small_dir, "venue_catalog_merge")
            )
            assert_tables_equal(
                counts_df, run_reference_sql(small_dir, "category_counts_refresh")
            )


def test_refresh_writes_only_affected_rows_and_applies_radius_changes(spark, tmp_path):
    areas = [(1, "Town", 0.0, 0.0), (2, "Town", 1.0, 0.0)]
    venues = [
        (1, "a", 0.0, 0.0, "cafe", 1, day(0)),
        (2, "b", 1 + 300 / METRES_PER_DEGREE, 0.0, "gym", 2, day(0)),
    ]
    category_update = [(1, 1, "upsert", "a", 0.0, 0.0, "bar", 1, day(1))]

    def run_refresh(name: str, feed: list, **settings) -> tuple[list, list]:
        data_dir = append_input_tables(
            tmp_path / name, postal_areas=areas, venues=venues, venue_changes=feed
        )
        result = rows(
            changes.category_counts_refresh(
                spark, data_dir, tmp_path / "out", **settings
            )
        )
        written_df = spark.read.parquet(
            Output(spark, tmp_path / "out").table("category_counts").current()
        )
        return result, sorted(set(rows(written_df, "kind", "id")))

    assert run_refresh("start", [])[0] == [(1, "cafe", 1, 1), (2, "gym", 1, 1)]
    expected = [(1, "bar", 0, 1), (1, "cafe", 1, 0), (2, "gym", 1, 1)]
    assert run_refresh("change", category_update) == (
        expected,
        [("area", 1), ("venue", 1)],
    )
    assert run_refresh("again", category_update) == (expected, [])
    assert run_refresh("narrower", [], radius_m=100)[0] == expected[:2]

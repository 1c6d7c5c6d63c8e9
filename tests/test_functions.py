from datetime import UTC, date, datetime
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from areascope.functions import colors, geo, text, values
from areascope.operators.decimals import means_to_cents
from tests.support import rows


def test_ordinals_use_english_suffixes():
    numbers = [1, 2, 3, 4, 11, 12, 13, 21, 22, 101, 111]
    assert (
        " ".join(map(text.ordinal, numbers))
        == "1st 2nd 3rd 4th 11th 12th 13th 21st 22nd 101st 111th"
    )


def test_rainbow_palette_runs_from_violet_to_red():
    assert colors.rainbow_palette(5) == [
        "#8000ff",
        "#00b5eb",
        "#80ffb4",
        "#ffb360",
        "#ff0000",
    ]
    assert colors.rainbow_palette(1) == ["#8000ff"]
    assert len(set(colors.rainbow_palette(12))) == 12


def test_cluster_zero_maps_to_last_color(spark):
    clusters_df = spark.createDataFrame([(0,), (1,), (4,), (None,)], "cluster int")
    colored_df = clusters_df.withColumn(
        "color", colors.cluster_color(F.col("cluster"), ["a", "b", "c"])
    )
    assert rows(colored_df) == [(0, "c"), (1, "a"), (4, "a"), (None, "#808080")]


def test_mean_to_cents_is_exact(spark):
    rng = Random(1)
    groups = [
        ["10.00", "10.05"],
        ["20.34", "19.65"],
        ["1.015"],
        ["-0.125"],
        ["2.675", None],
        ["0.005000000000000001"],
    ]
    groups += [
        [f"{rng.uniform(-5, 30):.2f}" for _ in range(rng.randint(1, 6))]
        for _ in range(200)
    ]
    groups += [
        ["10.0250000000000000001"],
        ["100000000000000", "-100000000000000", "10"],
    ]
    groups += [
        ["9" * 60, "-" + "9" * 59 + "8"],
        ["-0.025" + "0" * 40 + "1"],
        ["-0.0001"],
    ]
    groups += [
        ["0.02" + "9" * 70, "0.02" + "0" * 69 + last_digit] for last_digit in "12"
    ]
    amounts = [
        (group_id, amount) for group_id, group in enumerate(groups) for amount in group
    ]
    df = spark.createDataFrame(
        [*amounts, (-1, None), (-2, "1" + "0" * 30)], "number int, amount string"
    )
    expected = {-1: None, -2: 1e30}
    for group_id, group in enumerate(groups):
        non_null_amounts = [Fraction(amount) for amount in group if amount]
        expected[group_id] = float(
            round(sum(non_null_amounts) / len(non_null_amounts), 2)
        )
    assert dict(rows(means_to_cents(df, ["number"], "amount"))) == expected


def test_truncates_timestamps_to_month_in_utc(spark):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, 999999, UTC),
        datetime(2024, 3, 1, tzinfo=UTC),
    ]
    timestamps.append(datetime(1969, 12, 31, 23, tzinfo=UTC))
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "at timestamp"
    )
    months = rows(df.select(values.utc_month(F.col("at"))))
    assert months == [(date(1969, 12, 1),), (date(2024, 1, 1),), (date(2024, 3, 1),)]


def test_distance_is_null_unless_both_points_are_valid(spark):
    invalid_rows = [
        (float("nan"), 0.0, 0.0, 0.0),
        (0.0, 0.0, 0.0, 181.0),
        (None, 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(
        [(0.0, 179.999, 0.0, -179.999), *invalid_rows],
        "a double, b double, c double, d double",
    )
    distances = [
        row[0] for row in df.select(geo.distance_m(*map(F.col, "abcd"))).collect()
    ]
    assert distances == [pytest.approx(222.39, abs=0.01), None, None, None]


def test_boundary_points_map_to_east_and_south_tiles(spark):
    points_df = spark.createDataFrame(
        [(0.0, 0.0), (85.05, -180.0), (-85.05, 180.0)], "lat double, lon double"
    )
    tiles_df = points_df.select(
        geo.tile_x(F.col("lon"), 2).alias("x"), geo.tile_y(F.col("lat"), 2).alias("y")
    )
    assert rows(tiles_df) == [(0, 0), (2, 2), (3, 3)]

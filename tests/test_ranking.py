from pathlib import Path
from random import Random
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from areascope.operators import ranking, skew
from areascope.plans.areas.districts import multi_key_sort
from areascope.sinks.versioned import Output
from tests.support import assert_tables_equal, rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize("count", [2, ranking.MAP_SIDE_RANKS + 1])
def test_top_per_group(spark, count):
    df = spark.range(3000).withColumn("group", F.col("id") >= 2999)
    top = ranking.top_per_group(df, ["group"], [F.desc("id")], count, "rank")
    assert rows(top, "id", "rank") == [
        (2999 - rank, rank) for rank in range(count, 0, -1)
    ] + [(2999, 1)]


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(1000).withColumn("hot", F.col("id") % 3 > 0)
    numbered = ranking.with_global_row_number(df, ["hot", F.desc("id")], "position")
    assert numbered.rdd.getNumPartitions() > 1
    sorted_ids = sorted(range(1000), key=lambda row_id: (row_id % 3 > 0, -row_id))
    assert rows(numbered, "position", "id") == list(enumerate(sorted_ids, 1))


def test_district_directory_is_sorted_across_part_files(spark, medium_dir, tmp_path):
    row_count = multi_key_sort(spark, medium_dir, tmp_path).count()
    part_files = sorted(
        Path(Output(spark, tmp_path).table("district_directory").current()).glob(
            "part-*"
        )
    )
    assert len(part_files) > 1
    row_numbers = [
        number
        for file in part_files
        for number in pq.read_table(file)["sort_no"].to_pylist()
    ]
    assert row_numbers == list(range(1, row_count + 1))


def test_medians_are_exact(spark):
    rng = Random(2)
    groups = {
        size: [float(rng.randint(-20, 20)) for _ in range(size)]
        for size in (1, 2, 3, 4, 500)
    }
    values = [(size, value) for size, group in groups.items() for value in group]
    input_rows = [(row_id, *row) for row_id, row in enumerate(values)]
    df = spark.createDataFrame(input_rows, "id int, key int, value double")
    expected = [(size, size, median(group)) for size, group in groups.items()]
    assert rows(ranking.group_medians(df, ["key"], "value", "id")) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join_and_splits_hot_key(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 200)
    left = spark.range(9000).selectExpr(
        "CASE WHEN id < 6000 THEN 0 WHEN id < 8000 THEN id % 50 END AS key", "id"
    )
    right = spark.range(60).selectExpr("nullif(id % 30, 29) AS key", "id AS other")
    joined = skew.skew_join(left, right, ["key"], how, spread_by="id")
    assert_tables_equal(joined, left.join(right, "key", how))
    key_partitions = rows(joined.select("key", F.spark_partition_id()))
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) == 4


def test_skew_join_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(1)
    with pytest.raises(ValueError):
        skew.skew_join(df, df, ["id"], "full", spread_by="id")
    with pytest.raises(TypeError):
        skew.skew_join(df, df.selectExpr("int(id) AS id"), ["id"], spread_by="id")

"""Tests for rent and bridge CSV processing. All files are synthetic, including the malformed lines."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from areascope.plans.rents import delivered, files
from areascope.sinks.versioned import Output
from tests.support import assert_tables_equal, day, append_input_tables, rows, stored


def csv_file(
    file_id: int, kind: str, text: str | None, name: str | None = None, issued: int = 0
) -> tuple:
    return file_id, kind, name or f"file {file_id}", "Town", day(issued), text


def test_rent_csv_scan_parses_and_validates_lines(spark, tmp_path):
    text = '\N{BYTE ORDER MARK}\r\nd,r\r\n"x,y",1.5\n\n"a ""b""", -2 \n c ,n/a\nd,\n,3\ne,"1,5"\nf\ng,1,2\n \nh,1.\n'
    text += '"' + "i" * 50_000 + '",7'
    data_dir = append_input_tables(
        tmp_path,
        csv_files=[csv_file(1, "rent", text)] * 2 + [csv_file(2, "rent", None)],
    )
    assert [row[2:] for row in rows(files.rent_csv_scan(spark, data_dir))] == [
        ("x,y", 1.5, "ok"),
        ('a "b"', -2.0, "ok"),
        (" c ", None, "ok"),
        ("d", None, "ok"),
        (None, 3.0, "no_district"),
        ("e", None, "bad_rent"),
        *[(None, None, "bad_fields")] * 3,
        ("h", None, "bad_rent"),
        ("i" * 50_000, 7.0, "ok"),
    ]


def test_bridge_csv_scan_parses_and_validates_lines(spark, tmp_path):
    text = f'd,c\na, 007\n"",1\nb,\nc,{"9" * 19}\nd,٣'
    result = files.bridge_csv_scan(
        spark, append_input_tables(tmp_path, csv_files=[csv_file(1, "bridge", text)])
    )
    bad_codes = [(district, None, "bad_code") for district in "bcd"]
    assert [row[2:] for row in rows(result)] == [
        ("a", 7, "ok"),
        (None, 1, "no_district"),
        *bad_codes,
    ]


def test_csv_schema_inference(spark, tmp_path):
    texts = [
        '\N{BYTE ORDER MARK}"a,b",f,t,\n1,2,3,\n -4 ,2.5,x,n/a\nshort',
        "only header",
        "",
    ]
    data_dir = append_input_tables(
        tmp_path,
        csv_files=[
            csv_file(file_id, "rent", text) for file_id, text in enumerate(texts)
        ],
    )
    assert rows(files.csv_schema_inference(spark, data_dir)) == [
        (0, 0, "a,b", "integer", 2, 0),
        (0, 1, "f", "float", 2, 0),
        (0, 2, "t", "text", 2, 0),
        (0, 3, "", "empty", 2, 2),
        (1, 0, "only header", "empty", 0, 0),
    ]


@pytest.mark.parametrize(
    "scan", [files.rent_csv_scan, files.bridge_csv_scan, files.csv_schema_inference]
)
def test_directory_scan_matches_table_scan(spark, small_dir, tmp_path, scan):
    for file in stored(small_dir, "csv_files").to_pylist():
        partition_dir = (
            tmp_path / f"file_kind={file['file_kind']}" / f"file_id={file['file_id']}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "sheet (1).csv").write_bytes((file["csv_text"] or "").encode())
    assert_tables_equal(
        scan(spark, small_dir, csv_dir=str(tmp_path)), scan(spark, small_dir)
    )


def test_rent_csv_scan_reads_unpartitioned_directory(spark, small_dir, tmp_path):
    (tmp_path / "rents.csv").write_text("d,r\nSüd,9.5", encoding="utf-8")
    assert rows(
        files.rent_csv_scan(spark, small_dir, csv_dir=str(tmp_path)), "district", "rent"
    ) == [("Süd", 9.5)]


def test_rules_merge_districts_before_aggregation_and_only_rename_after(
    spark, tmp_path
):
    data_dir = append_input_tables(
        tmp_path / "in",
        csv_files=[
            csv_file(
                1, "rent", "d,r\nA,10.00\nB,10.05\nC,7\nD,n/a\nbad", "north", issued=2
            ),
            csv_file(2, "rent", "d,r\nA,99", "north", issued=1),
            csv_file(3, "rent", "d,r\nZ,1", "south"),
            csv_file(4, "rent", None, "south"),
        ],
        name_rules=[
            (1, "rent_before", 1, "B", "A", None, None),
            (2, "rent_after", None, "[AC]", "E", None, None),
        ],
    )
    result = delivered.district_rents(spark, data_dir, tmp_path / "out")
    assert rows(result, "group_name", "district", "rent") == [
        ("A", "E", 10.02),
        ("C", "E", 7.0),
        ("D", "D", None),
    ]
    assert rows(Output(spark, tmp_path / "out").read("rejected_rent_lines")) == [
        (1, "north", 4, "bad_fields", "bad")
    ]
    chart_data = delivered.city_rent_chart(spark, data_dir, city="Town")
    assert rows(chart_data) == [(1, "D", None), (2, "E", 10.02), (3, "E", 7.0)]
    assert rows(delivered.city_rent_chart(spark, data_dir, city="town")) == []


def test_rent_aggregation_includes_duplicate_pairs_in_names_and_mean(spark):
    pairs = [
        (1, "B", 13.0),
        (1, "A", 10.0),
        (1, "B", 13.0),
        (1, "C", None),
        (2, "C", None),
    ]
    df = spark.createDataFrame(
        pairs, "postal_code bigint, district string, rent double"
    )
    assert rows(delivered.aggregate_rents_by_code(df)) == [
        (1, "A//B//B//C", 12.0),
        (2, "C", None),
    ]


def test_area_profiles_reject_duplicate_coordinate_rows(spark):
    coordinates = spark.createDataFrame(
        [(1, "Town", 0.0, 0.0)] * 2, ["postal_code", "city", "latitude", "longitude"]
    )
    pairs = spark.createDataFrame([(1, "A", 1.0)], ["postal_code", "district", "rent"])
    with pytest.raises(
        PySparkException, match="More than one row has the postal_code 1"
    ):
        delivered.build_area_profiles(coordinates, pairs).collect()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_district_is_split_across_partitions(spark):
    key_exprs = "'Town' AS city", "'Centre' AS district"
    pairs = spark.range(1_000_000).selectExpr(
        *key_exprs, "id AS postal_code", "id AS line_id"
    )
    rents = spark.range(3).selectExpr(
        *key_exprs, "10D AS rent", "id AS file_id", "'Centre' AS group_name"
    )
    joined = delivered.join_district_rents(pairs, rents)
    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_000_000 and max(partition_sizes) < 0.5 * sum(
        partition_sizes
    )

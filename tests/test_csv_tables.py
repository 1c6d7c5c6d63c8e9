"""Tests for reading CSV files by path and loading typed tables. All files, including malformed lines, are synthetic."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from areascope.plans.rents import files
from areascope.sinks import typed_tables
from areascope.sinks.typed_tables import TypedTables, column_names
from areascope.sinks.versioned import Output
from areascope.sources.tables import InputError
from areascope.sources.text_files import read_lines
from tests.support import (
    assert_tables_equal,
    day,
    run_reference_sql,
    append_input_tables,
    rows,
)

BOM = "\N{BYTE ORDER MARK}"


def delivered(data_dir, *texts: str | None) -> str:
    return append_input_tables(
        data_dir,
        csv_files=[
            (n, "rent", f"file {n}", "Town", day(0), text)
            for n, text in enumerate(texts)
        ],
    )


def load_typed_tables(spark, output_dir) -> TypedTables:
    return TypedTables(spark, Output(spark, output_dir).table("csv_tables").current())


def make_ragged_csv(num_lines: int) -> str:
    rng = random.Random(num_lines)
    templates = [
        "Süd {},1.5",
        '"a, ""b"" {}", 07 ',
        "😀{},n/a",
        "short {}",
        "a\rb,{}",
        "x,{}\r",
        "",
        "",
        " ",
        BOM + "y,{}",
    ]
    body = (
        rng.choice(templates).format(n) + rng.choice(["\n", "\r\n"])
        for n in range(num_lines)
    )
    return BOM + "\r\n\n" * 9 + "district,rent\r\n" + "".join(body) + "w" * 90 + ",2"


@pytest.fixture
def small_ranges(request, spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("small_ranges", "lines"), [(37, 30), (4001, 9000)], indirect=["small_ranges"]
)
def test_line_numbers_are_independent_of_input_splits(
    spark, tmp_path, small_ranges, lines
):
    text = make_ragged_csv(lines)
    (tmp_path / "odd [name] {1}.txt").write_bytes(text.encode())
    expected = [line for line in text[1:].replace("\r\n", "\n").split("\n") if line]
    assert rows(
        read_lines(spark, str(tmp_path / "odd [name] {1}.txt")), "line_no", "line"
    ) == list(enumerate(expected))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("small_ranges", [16_001], indirect=True)
@pytest.mark.parametrize(
    "job", [files.rent_csv_scan, files.csv_schema_inference, files.csv_table_load]
)
def test_multi_split_file_matches_inline_csv_text(spark, tmp_path, small_ranges, job):
    text = make_ragged_csv(30_000)
    path = tmp_path / "loose" / "file_id=0" / "large.csv"
    path.parent.mkdir(parents=True)
    path.write_bytes(text.encode())
    data_dir = delivered(tmp_path / "in", text)
    assert_tables_equal(job(spark, data_dir, csv_dir=str(path)), job(spark, data_dir))


@pytest.mark.parametrize("small_ranges", [16_001], indirect=True)
def test_large_file_is_spread_across_partitions(spark, tmp_path, small_ranges):
    (tmp_path / "large.csv").write_bytes(make_ragged_csv(30_000).encode())
    lines_df = files.rent_csv_scan(spark, str(tmp_path), csv_dir=str(tmp_path))
    rows_per_partition = [
        count for _, count in lines_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(rows_per_partition) < sum(rows_per_partition) / 10


def test_loads_directory_of_mixed_files_as_typed_tables(spark, tmp_path):
    texts = {
        "shops (a+b).csv": 'id,shop name,"size, m²",note\n 007 , Kiosk ,-01.50,\n8,n/a,3, n/a \n9\n,,,,\n8,n/a,3,',
        "2024/more.CSV": 'id,shop name,"size, m²",note\r\n-1,"Bar, ""Ost""",0.25,\r\n',
        "other types.csv.gz": 'id,shop name,"size, m²",note\n1,2,3,4',
        "header only.csv": "a,b",
        "empty.csv": "",
        "notes.txt": "not,loaded\n1,2",
    }
    for name, text in texts.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    files.csv_table_load(
        spark, str(tmp_path), str(tmp_path / "out"), csv_dir=str(tmp_path / "in")
    )

    tables = load_typed_tables(spark, tmp_path / "out")
    catalog = {
        row.file_name.split("/in/")[-1]: row for row in tables.catalog().collect()
    }
    assert [catalog[name].row_count for name in list(texts)[:4]] == [
        3,
        1,
        1,
        0,
    ] and len(catalog) == 4
    shops_df, more_shops_df, other_types_df, header_only_df = (
        tables.table(catalog[name].table_name).drop("_file_id")
        for name in list(texts)[:4]
    )
    assert shops_df.dtypes[1:] == [
        ("id", "bigint"),
        ("shop name", "string"),
        ("size, m²", "double"),
        ("note", "string"),
    ]
    assert rows(shops_df) == rows(more_shops_df)
    assert rows(shops_df) == [
        (0, -1, 'Bar, "Ost"', 0.25, None),
        (0, 7, " Kiosk ", -1.5, None),
        (1, 8, None, 3.0, None),
        (4, 8, None, 3.0, None),
    ]
    assert rows(other_types_df) == [(0, 1, 2, 3, 4)] and (
        header_only_df.columns,
        rows(header_only_df),
    ) == (["_row_no", "a", "b"], [])
    rejected_df = tables.rejected_lines()
    assert rows(rejected_df.drop("file_id", "file_name")) == [
        (2, "too_few_fields", "9"),
        (3, "too_many_fields", ",,,,"),
    ]


@pytest.mark.parametrize(
    ("header", "names"),
    [
        ("a,a,a", "a,a.1,a.2"),
        ("a,a,a.1,a.1,a", "a,a.2,a.1,a.1.1,a.3"),
        (",Unnamed: 0, ,a,A", "Unnamed: 0,Unnamed: 0.1, ,a,A"),
    ],
)
def test_renames_empty_and_duplicate_header_fields(header, names):
    assert column_names(header.split(",")) == names.split(",")


def test_loads_edge_case_headers_wide_files_and_many_schemas(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(typed_tables, "TABLES_PER_PLAN", 3)
    texts = [
        f"a,A,a,,_row_no,`x.y`,file_id,c0,a.1\n1,2.0,x,,5,6,7,{'9' * 19},-0",
        None,
        "",
        "lonely\n \n1",
    ]
    texts.append(
        "\n".join(
            ",".join(f"{prefix}{n}" for n in range(1201)) for prefix in ("c", "", "-")
        )
    )
    texts += [f"own {n}\n{n}" for n in range(8)]
    data_dir = delivered(tmp_path / "in", *texts)
    assert_tables_equal(
        files.csv_table_load(spark, data_dir, str(tmp_path / "out")),
        run_reference_sql(data_dir, "csv_table_load"),
    )
    tables = load_typed_tables(spark, tmp_path / "out")
    edge_case_df = tables.table(
        tables.catalog().filter("file_id = 0").first().table_name
    )
    assert edge_case_df.columns[2:] == [
        "a",
        "A.3",
        "a.2",
        "Unnamed: 3",
        "_row_no.1",
        "`x.y`",
        "file_id",
        "c0",
        "a.1",
    ]


def test_missing_path_raises_and_empty_directory_loads_nothing(spark, tmp_path):
    assert rows(files.csv_table_load(spark, str(tmp_path), csv_dir=str(tmp_path))) == []
    with pytest.raises(InputError, match="absent.csv"):
        files.csv_table_load(spark, str(tmp_path), csv_dir=str(tmp_path / "absent.csv"))

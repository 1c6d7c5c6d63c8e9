import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from areascope import runtime
from areascope.plans.inspection import table_preview, table_shape
from areascope.sinks.geojson import write_points
from areascope.sinks.keyed import KeyedTable
from areascope.sinks.versioned import Output, VersionedTable
from areascope.sources.tables import InputError, Tables
from tests.support import append_input_tables, rows


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "numbers")
    assert not table.exists()
    first_version = table.write(spark.range(2))

    def interrupt_before_commit(path: str) -> None:
        spark.range(5).write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        table.publish(interrupt_before_commit)
    assert table.read().count() == 2
    table.write(spark.range(3))
    assert (table.read().count(), first_version.count()) == (3, 2)


def test_upsert_replaces_and_deletes_all_rows_for_key(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path)
    table = KeyedTable(versioned_table, ["key"], "key int, value string", max_changes=3)
    assert rows(table.read()) == []
    steps = [
        (
            [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
            [],
            [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
        ),
        ([(1, "e")], [1, 2], [(1, "e"), (3, "d")]),
        ([(1, "e")], [1, 2], [(1, "e"), (3, "d")]),
        ([(2, "f")], [], [(1, "e"), (2, "f"), (3, "d")]),
        ([], [3, 9], [(1, "e"), (2, "f")]),
    ]
    for upserts, delete_keys, expected in steps:
        keys = spark.createDataFrame([(key,) for key in delete_keys], "key int")
        table.upsert(spark.createDataFrame(upserts, "key int, value string"), keys)
        assert rows(table.read()) == expected
    assert [path.rsplit("-", 1)[1] for path in versioned_table.versions()][:2] == [
        "change",
        "full",
    ]
    assert rows(KeyedTable(versioned_table, ["key"]).read()) == expected
    with pytest.raises(ValueError, match="holds only changes"):
        versioned_table.read()


def test_geojson_puts_longitude_first(spark, tmp_path):
    points = spark.createDataFrame(
        [(48.1, 11.5, None)], "latitude double, longitude double, cluster int"
    )
    table = VersionedTable(spark, tmp_path)
    assert rows(write_points(points, table)) == rows(points)
    lines = [
        line
        for file in Path(table.current()).glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert [json.loads(line) for line in lines] == [
        {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [11.5, 48.1]},
            "properties": {"cluster": None},
        }
    ]


def test_input_validation_reports_all_errors(spark, tmp_path):
    tables = Tables(
        spark,
        append_input_tables(
            tmp_path, postal_areas=pa.table({"postal_code": ["1"], "latitude": [0.0]})
        ),
    )
    tables.check("venues")
    with pytest.raises(
        InputError,
        match="postal_code should be bigint but is string; .*city .* is missing",
    ):
        tables.check("postal_areas")
    with pytest.raises(InputError, match="venues cannot be read"):
        Tables(spark, str(tmp_path / "nowhere")).check("venues")


def test_table_shape_counts_empty_strings_but_not_nan(spark, tmp_path):
    data_dir = append_input_tables(tmp_path, postal_areas=[(1, "", float("nan"), None)])
    shape = table_shape(spark, data_dir, names=["postal_areas", "saved_centroids"])
    counts = [
        row[2:]
        for row in rows(shape, "table_name", "col_no", "row_count", "filled_count")
    ]
    assert counts == [(1, 1), (1, 1), (1, 0), (1, 0), (0, 0), (0, 0), (0, 0)]


def test_table_preview_rejects_unknown_excluded_column(spark, small_dir):
    with pytest.raises(ValueError, match="unknown columns: postcode"):
        table_preview(spark, small_dir, without=["postcode"])


def test_default_output_and_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Output(spark).folder.startswith(checkpoint_dir)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    runtime.materialize(spark.range(1))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints


def test_non_local_master_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

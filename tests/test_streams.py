import time

import numpy as np
import pytest

from areascope.sinks.keyed import KeyedTable
from areascope.sinks.versioned import Output
from areascope.sources.delimited import FILE_SERIES_KEYS
from areascope.streaming import venues
from tests.support import body, day, append_input_tables, rows


def read_current_rejects(spark, output_dir) -> list[tuple]:
    table = KeyedTable(
        Output(spark, output_dir).table("rejected_file_lines"), FILE_SERIES_KEYS
    )
    return rows(table.read(), "file_id", "row_no", "reason")


def test_unusable_responses_are_deduplicated_and_stored_with_status(spark, tmp_path):
    responses = [
        (i, 1, 0.0, 0.0, day(0), text)
        for i, text in enumerate([None, "{", "{}", body(), body("a")])
    ]
    data_dir = append_input_tables(tmp_path / "in", venue_responses=responses * 2)
    items = venues.stream_response_ingest(spark, data_dir, tmp_path / "out")
    assert rows(items, "response_id", "category") == [(4, "a")]
    assert any(
        (tmp_path / "out").glob("checkpoints/*/state/**/*.changelog")
    ), "state should be kept in RocksDB"
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    history = spark.read.parquet(str(tmp_path / "out" / "response_history"))
    assert rows(history, "response_id", "status") == [
        (0, "no_body"),
        (1, "malformed"),
        (2, "no_items"),
        (4, "usable"),
    ]

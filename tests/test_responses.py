"""Tests for venue response processing. All response bodies are synthetic, including the malformed ones."""

import re

import pytest

from areascope.plans.venues import features, searches
from areascope.sinks.versioned import Output
from areascope.sources.tables import InputError
from tests.support import (
    assert_tables_equal,
    body,
    day,
    run_reference_sql,
    append_input_tables,
    make_venue_responses,
    rows,
)

RESPONSE_TEMPLATE = '{"response":{"groups":[{"items":[%s]}]}}'
EDGE_CASE_CATEGORIES = ["", "BAR", "Bar", "a.b", "a`b", "postal_code", "Ｋ", "🍜"]


def test_response_audit_classifies_bodies(spark, tmp_path):
    valid = RESPONSE_TEMPLATE % ""
    bodies_by_status = {
        "no_body": [None, ""],
        "malformed": [
            " ",
            valid[:-1],
            valid + "x",
            valid + valid,
            f"{valid},{valid}",
            valid + "]}",
            valid.replace('"', "'"),
        ]
        + [RESPONSE_TEMPLATE % item for item in ("NaN", '{"a":tru}', "1,", '"\t"')],
        "no_items": [
            "null",
            "5",
            f"[{valid}]",
            '{"response":{"groups":[]}}',
            '{"response":{"groups":[{"items":{}}]}}',
        ],
        "usable": [
            f" {valid}\n",
            '{"response":{"groups":[{"items":[]},5]}}',
            RESPONSE_TEMPLATE % '{"a":1,"a":2}',
        ],
    }
    cases = [
        (status, text) for status, texts in bodies_by_status.items() for text in texts
    ]
    responses = [
        (response_id, 1, 0.0, 0.0, day(0), text)
        for response_id, (_, text) in enumerate(cases)
    ]
    audit = rows(
        searches.response_audit(
            spark, append_input_tables(tmp_path, venue_responses=responses)
        ),
        "response_id",
        "status",
    )
    assert [(status, cases[response_id][1]) for response_id, status in audit] == cases


def test_invalid_items_yield_null_fields_without_affecting_other_items(spark, tmp_path):
    items = [
        r'{"venue":{"name":"é\"","location":{"lat":1,"lng":-2.5},"categories":[{"name":"A"},{"name":"B"}]}}',
        "null",
        "7",
        '{"venue":{"name":"x","location":{"lat":"north"},"categories":"none"}}',
    ]
    data_dir = append_input_tables(
        tmp_path,
        venue_responses=[
            (1, 1, None, 3.0, day(0), RESPONSE_TEMPLATE % ",".join(items))
        ],
    )
    assert [row[1:] for row in rows(searches.nearby_venues(spark, data_dir))] == [
        (0, None, 3.0, 'é"', 1.0, -2.5, "A"),
        (1, None, 3.0, None, None, None, None),
        (2, None, 3.0, None, None, None, None),
        (3, None, 3.0, "x", None, None, None),
    ]


def test_jobs_parse_edge_case_bodies_consistently(spark, tmp_path):
    items = [
        '{"venue":{"name":"a","location":{"lat":"x","lng":1}},"k":1,"k":2}',
        '{"venue":{"name":"b","name":"c","location":[],"categories":[{"name":"A","name":"B"},5]}}',
        '{"venue":{"location":{"lat":1e400,"lng":0.%s},"categories":{}}}' % ("1" * 60),
    ]
    responses = [
        (code, code, 0.0, 0.0, day(0), RESPONSE_TEMPLATE % item)
        for code, item in enumerate(items)
    ]
    responses.append(
        (3, 3, 0.0, 0.0, day(0), r'{"response":{"groups":["{\"items\":[1]}"]}}')
    )
    data_dir = append_input_tables(tmp_path, venue_responses=responses)
    venues = rows(
        searches.nearby_venues(spark, data_dir),
        "postal_code",
        "venue",
        "venue_longitude",
        "category",
    )
    assert venues == [(0, "a", 1.0, None), (1, "c", None, "B"), (2, None, 1 / 9, None)]
    assert rows(features.area_top_venues(spark, data_dir, ranks=1, pad=False)) == [
        (0, None),
        (1, "B"),
        (2, None),
    ]


def test_latest_usable_response_is_selected_even_if_empty(spark, tmp_path):
    responses = [
        (1, 1, 0.0, 0.0, day(1), body("old")),
        *[(2, 1, 0.0, 0.0, day(1), body("new"))] * 2,
        *[(3, 1, 0.0, 0.0, day(9), "<html>")] * 2,
        (4, 2, 0.0, 0.0, day(2), body()),
        (5, 2, 0.0, 0.0, day(1), body("late")),
    ]
    data_dir = append_input_tables(tmp_path / "in", venue_responses=responses)
    with pytest.raises(InputError, match="Response 3 is unusable: malformed"):
        searches.nearby_venues(spark, data_dir, tmp_path / "out", strict=True)
    assert not (tmp_path / "out").exists()
    assert rows(
        searches.nearby_venues(spark, data_dir, tmp_path / "out"),
        "postal_code",
        "category",
    ) == [(1, "new")]
    rejected = Output(spark, tmp_path / "out").read("rejected_responses")
    assert rows(rejected, "response_id", "reason") == [(3, "malformed")]


def test_request_plan(spark, tmp_path):
    areas = [(code, None, 1e-5, -170.25) for code in range(1, 5)] + [
        (5, None, float("nan"), 0.0)
    ]
    request_history = [
        (2, day(200), None),
        (3, day(19.999), body()),
        (4, day(20), body()),
    ]
    responses = [
        (code, code, 0.0, 0.0, timestamp, text)
        for code, timestamp, text in request_history
    ]
    plan = searches.venue_request_plan(
        spark,
        append_input_tables(tmp_path, postal_areas=areas, venue_responses=responses),
    )
    query_string = "ll=0.000010,-170.250000&radius=500&limit=100"
    assert rows(plan) == [
        (1, "never", query_string),
        (2, "failed", query_string),
        (3, "stale", query_string),
    ]


def test_share_denominator_includes_uncategorised_venues(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path,
        venue_responses=make_venue_responses(
            {1: ["cafe", "bar", None, "cafe"], 2: [None]}
        ),
    )
    assert rows(features.category_shares(spark, data_dir)) == [
        (1, "bar", 1, 0.25),
        (1, "cafe", 2, 0.5),
    ]


def test_short_rankings_are_padded_from_the_vocabulary(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path,
        venue_responses=make_venue_responses(
            {1: ["cafe", "bar", "cafe"], 2: ["zoo", "gym"], 3: [None]}
        ),
    )
    assert rows(features.area_top_venues(spark, data_dir, ranks=3)) == [
        (1, "cafe", "bar", "gym"),
        (2, "gym", "zoo", "bar"),
        (3, "bar", "cafe", "gym"),
    ]
    assert rows(features.area_top_venues(spark, data_dir, ranks=3, pad=False))[0] == (
        1,
        "cafe",
        "bar",
        None,
    )
    assert rows(
        features.area_top_venues(spark, data_dir, ranks=21), "venue_4th", "venue_21st"
    )[0] == ("cafe", None)


def test_one_hot_encode_gives_edge_case_categories_distinct_columns(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path / "in",
        venue_responses=make_venue_responses({1: [*EDGE_CASE_CATEGORIES, None]}),
    )
    checks = features.one_hot_encode(spark, data_dir, tmp_path / "out")
    assert rows(checks) == [(1, i, 8, 1, i) for i in range(8)] + [(1, 8, 8, 0, None)]
    output = Output(spark, tmp_path / "out")
    _, categories, names = zip(
        *rows(
            output.read("venue_indicator_columns"),
            "column_no",
            "category",
            "column_name",
        )
    )
    assert list(categories) == EDGE_CASE_CATEGORIES
    assert output.read("venue_indicators").columns == ["postal_code", "item_no", *names]
    assert all(re.fullmatch("[a-z0-9_]+", name) for name in names)


def test_share_matrix_matches_reference_sql(spark, medium_dir):
    column_stats = features.category_share_matrix(spark, medium_dir)
    assert_tables_equal(
        column_stats.drop("column_name"),
        run_reference_sql(medium_dir, "share_column_measures"),
    )
    assert (
        len({name.lower() for (name,) in rows(column_stats, "column_name")})
        == column_stats.count()
    )

"""Tests for the published cluster, city and district reports. All input data is synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from areascope.plans.investment.districts import district_profiles
from areascope.plans.publication import cluster_headings, study_report
from areascope.plans.segments.labels import load_labels
from areascope.sinks.versioned import Output
from areascope.sources.tables import Tables
from tests.support import day, append_input_tables, make_venue_responses, rows


def page(page_id: int, url: str, cities_by_code: dict[int, str]) -> tuple:
    html_rows = "".join(
        f"<tr><td><td>{city}<td>{code}<tr><td><td colspan=2>1/2"
        for code, city in cities_by_code.items()
    )
    return (
        page_id,
        url,
        day(page_id),
        "<table></table>" * 2 + f"<table><tr><th><th>Place<th>Code{html_rows}</table>",
    )


def files(rent_lines: str, bridge_lines: str) -> list[tuple]:
    texts = {"rent": rent_lines, "bridge": bridge_lines}
    return [
        (n, kind, kind, "Aue", day(0), "\n".join(["a,b", *texts[kind].split()]))
        for n, kind in enumerate(texts)
    ]


def search(code: int, *venues: tuple[str | None, str | None]) -> tuple:
    items = [
        {"venue": {"id": service_id, "categories": [{"name": category}]}}
        for service_id, category in venues
    ]
    return (
        code,
        code,
        0.0,
        0.0,
        day(0),
        json.dumps({"response": {"groups": [{"items": items}]}}),
    )


def test_report_outputs_share_one_fitted_model(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path / "in",
        postal_pages=[
            page(1, "https://directory.example/XB/1.html", {1: "Aue", 3: "Aue"}),
            page(2, "https://directory.example/XA/2.html", {1: "Aue", 2: "Aue"}),
            page(3, "https://directory.example//XA/3.html", {4: "Aue"}),
            page(4, "https://directory.example?from=/XA/", {5: "Aue"}),
        ],
        csv_files=files(
            "Kern,10 Rand,15.5", "Kern,1 Rand,1 Rand,2 Kern,3 Kern,4 Kern,5"
        ),
        venue_responses=make_venue_responses(
            {1: ["Bar", "Bar", "Gym"], 2: ["Bar"], 3: ["Park"]}
        ),
        gazetteer=[(1, "Aue", "XA", 2, 9.0, 9.0), (2, " AUE", "xa", 1, 48.0, 11.0)],
    )
    result = study_report(spark, data_dir, tmp_path / "out", k=2, ranks=2)
    output = Output(spark, tmp_path / "out")
    labels = dict(rows(output.read("segments"), "postal_code", "cluster"))
    bar_cluster, park_cluster = labels[1], labels[3]
    heading = f"CLUSTER {bar_cluster}: // Avg rent price: 13.67EUR (EUR/Sq meter) // 4 venues // Bar, Gym"
    assert rows(result) == [
        (1, "Aue", "XA", bar_cluster, heading, "Bar//Gym", 48.0, 11.0, 11),
        (2, "Aue", "XA", bar_cluster, heading, "Bar//Gym", 48.0, 11.0, 11),
        (
            3,
            "Aue",
            "XB",
            park_cluster,
            f"CLUSTER {park_cluster}: Outlier",
            "Park//Bar",
            None,
            None,
            11,
        ),
        (4, "Aue", None, None, None, None, None, None, 11),
        (5, "Aue", None, None, None, None, None, None, 11),
    ]
    assert (bar_cluster, heading, "nightlife") in rows(
        output.read("cluster_headings"), "cluster", "heading", "theme"
    )
    assert rows(output.read("city_maps"), "country", "area_count") == [
        ("XA", 2),
        ("XB", 1),
        (None, 2),
    ]
    assert output.read("cluster_members").columns == [
        "postal_code",
        "venue_1st",
        "venue_2nd",
        "cluster",
    ]
    part_files = Path(output.table("city_markers").current()).glob("part-*")
    markers = [
        json.loads(line)["properties"]
        for file in part_files
        for line in file.read_text().splitlines()
    ]
    common_columns = (
        "postal_code",
        "cluster",
        "country",
        "map_latitude",
        "map_longitude",
        "zoom",
    )
    assert sorted(
        tuple(marker[name] for name in common_columns) for marker in markers
    ) == rows(result, *common_columns)

    existing_versions = set((tmp_path / "out").glob("*/v*"))
    append_input_tables(tmp_path / "in", gazetteer=[(3, "Aue", "XB", None, -5.0, 6.0)])
    rerun_result = study_report(spark, data_dir, tmp_path / "out", k=2, ranks=2)
    assert rows(rerun_result.filter("postal_code = 3"), "cluster", "map_latitude") == [
        (park_cluster, -5.0)
    ]
    rewritten_tables = {
        version.parent.name
        for version in set((tmp_path / "out").glob("*/v*")) - existing_versions
    }
    assert rewritten_tables == {
        "cluster_headings",
        "city_maps",
        "city_markers",
        "report",
    }


def test_headings_format_nulls_as_na(spark):
    schema = "cluster int, mean_rent double, venue_count bigint, typical_categories string, outlier boolean"
    summary = spark.createDataFrame(
        [(0, None, 0, None, False), (1, 1200.0, 7, "100%", False)], schema
    )
    headings = cluster_headings(
        summary, summary.selectExpr("cluster", "'' AS theme", "'' AS description")
    )
    assert rows(headings, "heading") == [
        ("CLUSTER 0: // Avg rent price: n/aEUR (EUR/Sq meter) // 0 venues // n/a",),
        (
            "CLUSTER 1: // Avg rent price: 1200.00EUR (EUR/Sq meter) // 7 venues // 100%",
        ),
    ]


def test_district_profiles_deduplicate_areas_and_venues(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path / "in",
        csv_files=files(
            "Kern,10 Rand,20 Fern,30",
            "Kern,1 Kern,1 Kern,2 Kern,3 Rand,2 Rand,4 Rand,5 Fern,6",
        ),
        venue_responses=[
            search(
                1,
                ("a", "Park"),
                ("a", "Park"),
                ("b", "Bar"),
                (None, "Park"),
                ("c", None),
                ("d", None),
            ),
            search(2, ("a", "Park"), ("b", "Gym")),
        ],
    )
    label_rows = [(1, 7), (1, 7), (2, 3), (3, None), (4, 7), (5, 7)]
    labels = spark.createDataFrame(label_rows, "postal_code bigint, cluster int")
    district_profiles(spark, data_dir, tmp_path / "out", labels=labels)
    assert rows(Output(spark, tmp_path / "out").read("district_profiles")) == [
        ("Aue", "Fern", 30.0, 1, 0, None, None, None),
        ("Aue", "Kern", 10.0, 3, 4, "Bar", 3, 0.5),
        ("Aue", "Rand", 20.0, 3, 2, "Gym", 7, 2 / 3),
    ]


def test_load_labels_rejects_conflicting_labels(spark, small_dir):
    labels = spark.createDataFrame([(1, 0), (1, 1)], "postal_code bigint, cluster int")
    with pytest.raises(SparkRuntimeException, match="postal_code 1"):
        load_labels(Tables(spark, small_dir), labels).collect()

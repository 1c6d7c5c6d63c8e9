from pathlib import Path

import pytest

from areascope.plans.investment import value
from areascope.plans.rents import reported, trends
from areascope.plans.segments import maps, reports, themes
from areascope.sinks.versioned import Output
from tests.support import (
    METRES_PER_DEGREE,
    day,
    append_input_tables,
    make_venue_responses,
    rows,
)

AREAS = {
    1: ["Bus Stop", "Bus Stop", "Metro Station", "Café"],
    2: ["Tram Stop", "Café"],
    3: ["Wine Bar", "Nightclub", "Café", "Café"],
    4: [None],
}


@pytest.fixture
def town(tmp_path) -> str:
    files = [
        (1, "rent", "rents", "Town", day(0), "d,r\nA,10\nB,20\nC,30\nD,40"),
        (2, "bridge", "codes", "Town", day(0), "d,c\nA,1\nB,1\nC,2\nD,3"),
    ]
    return append_input_tables(
        tmp_path / "in", csv_files=files, venue_responses=make_venue_responses(AREAS)
    )


@pytest.fixture
def labels(spark):
    return spark.createDataFrame(
        [(1, 0), (2, 0), (3, 6), (4, 9), (5, None)], "postal_code bigint, cluster int"
    )


def test_summary_averages_district_rows_and_flags_outliers(spark, town, labels):
    assert rows(reports.cluster_summary(spark, town, labels=labels)) == [
        (0, 2, 20.0, 6, "Bus Stop, Café, Metro Station", False),
        (6, 1, 40.0, 4, "Café, Nightclub, Wine Bar", True),
        (9, 1, None, 1, None, True),
    ]
    assert rows(reports.cluster_mean_rent(spark, town, labels=labels)) == [
        (0, 3, 20.0),
        (6, 1, 40.0),
    ]


def test_cluster_descriptions_use_overrepresented_theme(spark, town, labels):
    assert rows(
        themes.cluster_descriptions(spark, town, labels=labels),
        "cluster",
        "description",
    ) == [
        (0, "Transport (Bus Stop, Metro Station, Tram Stop); low rent of 20.00 per m²"),
        (6, "Outlier: Nightlife (Nightclub, Wine Bar); high rent of 40.00 per m²"),
        (9, "Outlier: Mixed; unknown rent"),
    ]


def test_match_theme_prefers_longest_term(spark):
    expected = {
        "Police Station": "public services",
        "Metro Stations": "transport",
        "Juice  Bar": "cafés and dining",
        "Golf-Club": "parks and sport",
        "CAFÉ": "cafés and dining",
        "Barber": "mixed",
    }
    categories = spark.createDataFrame(
        [(name,) for name in expected], "category string"
    )
    assert (
        dict(
            rows(
                categories.select(
                    "*",
                    themes.match_theme(categories.category, themes.load_theme_terms()),
                )
            )
        )
        == expected
    )


def test_cluster_descriptions_accept_custom_theme_table(spark, town, labels):
    terms = [("waiting", "Stop"), ("drinking", "wine bar"), ("drinking", "nightclub")]
    custom_themes = spark.createDataFrame(terms, "theme string, term string")
    descriptions = themes.cluster_descriptions(
        spark, town, labels=labels, themes=custom_themes
    )
    assert rows(descriptions, "cluster", "theme") == [
        (0, "waiting"),
        (6, "drinking"),
        (9, "mixed"),
    ]


def test_cluster_members_rerun_leaves_no_stale_partitions(
    spark, town, labels, tmp_path
):
    table = Output(spark, tmp_path / "out").table("cluster_members")
    reports.cluster_members(spark, town, tmp_path / "out", labels=labels)
    assert rows(spark.read.parquet(f"{table.current()}/cluster=0"), "postal_code") == [
        (1,),
        (2,),
    ]
    reports.cluster_members(
        spark, town, tmp_path / "out", labels=labels.filter("cluster = 6")
    )
    assert [
        partition_dir.name for partition_dir in Path(table.current()).glob("cluster=*")
    ] == ["cluster=6"]


def test_markers_use_custom_palette(spark, small_dir):
    markers = rows(
        maps.cluster_marker_layer(spark, small_dir, palette=["red", "blue"]),
        "cluster",
        "color",
    )
    assert markers
    assert all(
        color == ("#808080" if cluster is None else ["blue", "red"][cluster % 2])
        for cluster, color in markers
    )


def test_pareto_frontier_keeps_ties(spark):
    metrics = [(10.0, 5), (10.0 + 1e-12, 5), (10.0 - 1e-12, 4), (9.0, 0), (11.0, 5)]
    areas = [
        (code, "A", *area_metrics) for code, area_metrics in enumerate(metrics)
    ] + [(5, "B", 99.0, 0)]
    df = spark.createDataFrame(areas, ["postal_code", "city", "rent", "venue_count"])
    assert rows(value.find_pareto_frontier(df), "postal_code") == [
        (0,),
        (1,),
        (3,),
        (5,),
    ]


def test_missing_rents_are_imputed_from_reported_rents_only(spark, tmp_path):
    north_offsets_m = {1: 0, 2: 0.5, 3: 2.5, 4: 2001, 5: 3500}
    rent_reports = [
        (1, "A", 10.0),
        (2, "A", float("inf")),
        (3, "A", float("nan")),
        (4, "B", 20.0),
        (5, "b", 99.0),
    ]
    data_dir = append_input_tables(
        tmp_path,
        postal_areas=[
            (code, None, metres / METRES_PER_DEGREE, 0.0)
            for code, metres in north_offsets_m.items()
        ],
        rent_reports=[
            (report_id, "Town", district, rent, day(0))
            for report_id, district, rent in rent_reports
        ],
        district_codes=[(1, "Town", "A", 1), (2, "Town", "B", 3)],
    )
    assert rows(reported.rent_gap_fill(spark, data_dir)) == [
        (1, 10.0, "reported", 0),
        (2, pytest.approx(12.0), "estimated", 2),
        (3, 20.0, "reported", 0),
        (4, pytest.approx(20.0), "estimated", 1),
        (5, None, "unknown", 0),
    ]


def test_correlation_is_null_for_constant_share(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path,
        venue_responses=make_venue_responses(
            {1: ["everywhere", "cheap"], 2: ["everywhere", None]}
        ),
        rent_reports=[
            (code, "Town", str(code), 10.0 * code, day(0)) for code in (1, 2)
        ],
        district_codes=[(code, "Town", str(code), code) for code in (1, 2)],
    )
    correlations = rows(value.category_rent_correlation(spark, data_dir))
    assert correlations == [
        ("cheap", 1, 10.0, pytest.approx(-1)),
        ("everywhere", 2, 15.0, None),
    ]


def test_map_views_handle_antimeridian(spark, tmp_path):
    areas = [
        (1, "Astride", 0.0, 179.95),
        (2, "Astride", 0.0, -179.85),
        (3, "Single", 10.0, 20.0),
        (4, None, 0.0, 0.0),
    ]
    views = rows(
        maps.city_map_views(spark, append_input_tables(tmp_path, postal_areas=areas)),
        "city",
        "longitude",
        "zoom",
    )
    assert views == [
        ("Astride", pytest.approx(-179.95), 12),
        ("Single", pytest.approx(20), 15),
    ]


def test_rent_trends_exclude_outliers(spark, tmp_path):
    trend_rows = [
        (year, "Town", "A", 10.0 + year, day(365.25 * year)) for year in range(4)
    ]
    outlier_rows = [(4, "Town", "A", 0.0, day(0)), (5, "Town", "A", 115.0, day(900))]
    small_sample_rows = [(6, "Town", "B", 1.0, day(0)), (7, "Town", "B", 99.0, day(0))]
    data_dir = append_input_tables(
        tmp_path, rent_reports=(trend_rows + outlier_rows + small_sample_rows) * 2
    )
    outliers = rows(
        trends.rent_outliers(spark, data_dir),
        "report_id",
        "district_median",
        "district_reports",
    )
    assert outliers == [(4, 11.5, 6), (5, 11.5, 6), (6, 50.0, 2)]
    assert rows(trends.district_rent_trends(spark, data_dir)) == [
        ("Town", "A", 4, 11.5, pytest.approx(1.0)),
        ("Town", "B", 1, 99.0, None),
    ]

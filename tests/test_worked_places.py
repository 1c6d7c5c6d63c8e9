"""Test distance, map and investment jobs against hand-calculated results for a few points along one meridian."""

import math

import pytest

from areascope.plans.investment import lookalikes, value
from areascope.plans.rents import reported
from areascope.plans.segments import maps
from areascope.plans.venues import catalogue, crowding
from tests.support import (
    METRES_PER_DEGREE,
    day,
    append_input_tables,
    make_venue_responses,
    rows,
)

CAFES_AND_BARS = [(0, "cafe", 1.0), (1, "bar", 1.0)]


def area(code: int, north_m: float, city: str | None = "Town") -> tuple:
    return code, city, north_m / METRES_PER_DEGREE, 0.0


def venue(
    venue_id: int,
    north_m: float,
    category: str | None = None,
    name: str | None = None,
    code=None,
) -> tuple:
    return venue_id, name, north_m / METRES_PER_DEGREE, 0.0, category, code, day(0)


def priced(rents: dict[int, float]) -> dict[str, list[tuple]]:
    """Build input tables that map each postal code to its own district with one rent report."""
    return {
        "rent_reports": [
            (code, "Town", f"District {code}", rent, day(0))
            for code, rent in rents.items()
        ],
        "district_codes": [(code, "Town", f"District {code}", code) for code in rents],
    }


def approx_rows(expected: list[tuple]) -> list:
    return [pytest.approx(row, abs=1e-5) for row in expected]


def test_duplicate_venues(spark, tmp_path):
    listings = [
        (90, "Café  Süd"),
        (45, " CAFÉ SÜD"),
        (0, "café süd "),
        (141, "Café Süd"),
        (0, "Cafe Süd"),
    ]
    listings += [(0, " "), (0, " "), (0, None), (math.nan, "Café Süd")]
    venues = [
        venue(venue_id, north_m, name=name)
        for venue_id, (north_m, name) in enumerate(listings)
    ]
    result = catalogue.duplicate_venues(
        spark, append_input_tables(tmp_path, venues=venues + venues[:2])
    )
    assert rows(result) == [
        *((venue_id, 0, 3) for venue_id in range(3)),
        *((venue_id, venue_id, 1) for venue_id in range(3, 9)),
    ]


def test_venue_hotspots(spark, tmp_path):
    """Venue 0 is near one core venue of each hotspot, but has too few neighbours to merge the two hotspots."""
    positions = {
        0: 190,
        7: 0,
        8: 0,
        9: 0,
        6: 95,
        2: 285,
        3: 380,
        4: 380,
        5: 380,
        10: 481,
        11: math.nan,
    }
    data_dir = append_input_tables(
        tmp_path, venues=[venue(*venue_args) for venue_args in positions.items()] * 4
    )
    assert rows(crowding.venue_hotspots(spark, data_dir, min_venues=4)) == [
        (0, "border", 2),
        *((venue_id, "core", 2 if venue_id < 6 else 6) for venue_id in range(2, 10)),
        (10, "noise", None),
    ]


def test_venue_map_tiles(spark, tmp_path):
    points = [
        (0.0, 0.0, "b"),
        (-1.0, 1.0, "a"),
        (-1.0, 180.0, "b"),
        (70.0, -180.0, None),
        (85.06, 0.0, "polar"),
    ]
    venues = [
        (venue_id, None, *point, None, None) for venue_id, point in enumerate(points)
    ]
    data_dir = append_input_tables(tmp_path, venues=venues + venues[1:2] * 3)
    assert rows(crowding.venue_map_tiles(spark, data_dir, min_zoom=1, max_zoom=2)) == [
        (1, 0, 0, 1, None),
        (1, 1, 1, 3, "b"),
        (2, 0, 0, 1, None),
        (2, 2, 2, 2, "a"),
        (2, 3, 2, 1, "b"),
    ]


def test_segment_zones(spark, tmp_path):
    positions = {4: 0, 3: 999, 2: 1998, 1: 2999, 5: 2500, 6: 2500, 7: math.nan}
    data_dir = append_input_tables(
        tmp_path,
        postal_areas=[
            area(code, north_m, f"City {code}") for code, north_m in positions.items()
        ],
        venue_responses=make_venue_responses(
            dict.fromkeys([1, 2, 3, 4, 7], ["cafe"]) | {5: ["bar"], 6: []}
        ),
        saved_centroids=CAFES_AND_BARS,
    )
    zones = rows(maps.segment_zones(spark, data_dir))
    assert zones == [
        (1, 0, 1, 1),
        (2, 0, 2, 3),
        (3, 0, 2, 3),
        (4, 0, 2, 3),
        (5, 1, 5, 1),
    ]


def test_rent_venue_frontier(spark, tmp_path):
    area_metrics = {
        1: (8.0, 0),
        2: (10.0, 2),
        3: (10.0 + 1e-10, 2),
        4: (10.0, 1),
        5: (11.0, 2),
        6: (30.0, 3),
        7: (99.0, 0),
    }
    city_overrides = {7: "town", 8: None}
    data_dir = append_input_tables(
        tmp_path,
        postal_areas=[
            area(code, 2000 * code, city_overrides.get(code, "Town"))
            for code in range(1, 10)
        ],
        venues=[
            venue(10 * code + n, 2000 * code)
            for code, (_, count) in area_metrics.items()
            for n in range(count)
        ],
        **priced({code: rent for code, (rent, _) in area_metrics.items()} | {8: 1.0}),
    )
    frontier = value.rent_venue_frontier(spark, data_dir)
    assert rows(frontier, "postal_code", "venue_count") == [
        (1, 0),
        (2, 2),
        (3, 2),
        (6, 3),
        (7, 0),
    ]


def test_area_rent_vs_segment(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path,
        postal_areas=[
            area(code, 0, {6: "Other", 7: None}.get(code, "Town"))
            for code in range(1, 10)
        ],
        venue_responses=make_venue_responses(
            dict.fromkeys([1, 2, 3, 4, 6, 7, 8], ["cafe"]) | {5: ["bar"]}
        ),
        saved_centroids=CAFES_AND_BARS,
        **priced({1: 5.0, 2: 8.0, 3: 12.0, 4: 40.0, 5: 0.0, 6: 7.0, 7: 1.0, 9: 1.0}),
    )
    assert rows(value.area_rent_vs_segment(spark, data_dir)) == [
        *(
            (code, "Town", 0, rent, 4, 10.0, rent / 10)
            for code, rent in enumerate([5.0, 8.0, 12.0, 40.0], 1)
        ),
        (5, "Town", 1, 0.0, 1, 0.0, None),
        (6, "Other", 0, 7.0, 1, 7.0, 1.0),
    ]


def test_cheaper_lookalike(spark, tmp_path):
    category_mixes = {
        1: ["cafe"],
        2: ["cafe"],
        3: ["cafe", "bar"],
        4: ["cafe", "bar"] * 2,
        5: ["bar", "cafe"],
        6: ["cafe"],
    }
    data_dir = append_input_tables(
        tmp_path,
        postal_areas=[
            area(code, 0, "Other" if code == 6 else "Town") for code in category_mixes
        ],
        venue_responses=make_venue_responses(category_mixes),
        **priced({1: 10.0, 2: 9.01, 3: 9.0, 4: 8.0, 5: 8.0, 6: 1.0}),
    )
    assert rows(lookalikes.cheaper_lookalike(spark, data_dir)) == approx_rows(
        [
            (1, 10.0, 3, 9.0, math.sqrt(0.5)),
            (2, 9.01, 4, 8.0, math.sqrt(0.5)),
            (3, 9.0, 4, 8.0, 0.0),
            *(
                (code, rent, None, None, None)
                for code, rent in ((4, 8.0), (5, 8.0), (6, 1.0))
            ),
        ]
    )


def test_unmatched_district_names(spark, tmp_path):
    reported_names = [
        ("Town", name)
        for name in ("Kern", "Kerm", "Kerm", " HÖHE", "Au", "Wiesental", None)
    ]
    lookup_names = [
        ("Town", name) for name in ("Kern", "Kerb", "Höhe", "Höhe", "Auen")
    ] + [("Other", "Wiesental")]
    reports = [
        (report_id, *name, None, day(0))
        for report_id, name in enumerate(reported_names)
    ]
    district_codes = [(row_id, *name, 1) for row_id, name in enumerate(lookup_names)]
    data_dir = append_input_tables(
        tmp_path, rent_reports=reports * 2, district_codes=district_codes
    )
    assert rows(reported.unmatched_district_names(spark, data_dir)) == [
        ("Other", "Wiesental", "district_codes", 1, None, None),
        ("Town", " HÖHE", "rent_reports", 1, "Höhe", 0),
        ("Town", "Au", "rent_reports", 1, "Auen", 2),
        ("Town", "Auen", "district_codes", 1, "Au", 2),
        ("Town", "Höhe", "district_codes", 2, " HÖHE", 0),
        ("Town", "Kerb", "district_codes", 1, "Kerm", 1),
        ("Town", "Kerm", "rent_reports", 2, "Kerb", 1),
        ("Town", "Wiesental", "rent_reports", 1, None, None),
    ]

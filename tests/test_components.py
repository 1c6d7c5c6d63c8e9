from itertools import pairwise
from random import Random

import pytest

from areascope.operators import components
from areascope.plans.areas.districts import district_code_components
from tests.support import append_input_tables, find_connected_components, rows


@pytest.mark.usefixtures("as_on_a_cluster")
def test_components_match_reference_on_chain_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 300)
    rng = Random(3)
    edges = [
        *pairwise(range(3000)),
        *[(2**62, leaf) for leaf in range(5000, 7000)],
        (-7, -7),
    ]
    edges += [
        (rng.randrange(10_000, 12_000), rng.randrange(10_000, 12_000))
        for _ in range(1200)
    ]
    result = components.connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")
    )
    assert rows(result) == sorted(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_postal_codes_are_linked_by_exact_city_and_district(spark, tmp_path):
    mappings = [
        ("A", "x", 3),
        ("A", "x", 2),
        ("A", "x", 2),
        ("A", "y", 3),
        ("A", "y", 9),
        ("B", "x", 5),
        ("A", None, 5),
    ]
    data_dir = append_input_tables(
        tmp_path,
        district_codes=[(row_id, *mapping) for row_id, mapping in enumerate(mappings)],
    )
    assert rows(district_code_components(spark, data_dir)) == [
        (2, 2, 3, 2),
        (3, 2, 3, 2),
        (5, 5, 1, 1),
        (9, 2, 3, 2),
    ]

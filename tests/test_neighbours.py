import numpy as np
import pytest
from pyspark.sql import functions as F

from areascope.operators import neighbours
from areascope.plans.investment.lookalikes import approx_similar_areas
from areascope.runtime import materialize
from tests.mixes import (
    make_category_mix_df,
    generate_areas,
    load_share_vectors,
    squared_distances,
    compute_share_vectors,
)
from tests.support import append_input_tables, make_venue_responses, rows


def with_size_limit(limit: int, step):
    def checked(first, second, count=None):
        result = step(first, second) if count is None else step(first, second, count)
        if max(first.num_rows, second.num_rows, result.num_rows / (count or 1)) > limit:
            raise MemoryError
        return result

    return (
        checked
        if step.__name__ == "_search"
        else lambda first, second: checked(first, second)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("count", "priced"), [(5, False), (1, True)])
def test_pruned_search_equals_all_pairs_in_bounded_steps(
    spark, monkeypatch, count, priced
):
    monkeypatch.setattr(neighbours, "EXACT_BLOCK", 16)
    monkeypatch.setattr(neighbours, "MAX_WHOLE_GROUP", 32)
    monkeypatch.setattr(neighbours, "BLOCKS_PER_SLAB", 3)
    for step in ("_route", "_search"):
        monkeypatch.setattr(
            neighbours, step, with_size_limit(3 * 16, getattr(neighbours, step))
        )
    areas = (
        generate_areas(1, 250)
        + [["c0", "c1"]] * 120
        + [[None]] * 8
        + generate_areas(2, 22)
    )
    codes = np.arange(len(areas))
    cities = np.digitize(codes, [378, 396, 399])
    rents = codes % 7 * 1.0
    table = materialize(
        make_category_mix_df(spark, areas, city=cities.tolist(), rent=rents.tolist())
    )
    terms = {"price": F.col("rent"), "budget": F.col("rent") * 0.9} if priced else {}

    distances = np.sqrt(
        squared_distances(compute_share_vectors(areas), compute_share_vectors(areas))
    )
    expected = []
    for code in codes:
        allowed = codes[
            (cities == cities[code])
            & (codes != code)
            & ((rents <= rents[code] * 0.9) | (not priced))
        ]
        nearest = sorted(allowed, key=lambda other: round(distances[code, other], 9))[
            :count
        ]
        for rank, other in enumerate(nearest, 1):
            expected.append(
                (
                    code,
                    rank,
                    other,
                    pytest.approx(distances[code, other], abs=0, rel=1e-12),
                )
            )
    assert (
        rows(neighbours.find_nearest_mixes(table, "code", "city", count, **terms))
        == expected
    )


def test_approximate_neighbours_are_nearly_the_nearest(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    codes, vectors = load_share_vectors(data_dir)
    distances = np.sqrt(squared_distances(vectors, vectors))
    fifth = np.sort(distances, axis=1)[:, 5]
    found = np.array(rows(approx_similar_areas(spark, data_dir))).reshape(
        len(codes), 5, 4
    )
    others = np.searchsorted(codes, found[..., 2])

    assert (found[..., 0] == codes[:, None]).all() and (
        found[..., 1] == np.arange(1, 6)
    ).all()
    assert all(len({own, *row}) == 6 for own, row in enumerate(others))
    np.testing.assert_allclose(
        found[..., 3], np.take_along_axis(distances, others, axis=1), rtol=1e-12
    )
    assert (np.diff(found[..., 3].round(9), axis=1) >= 0).all()
    assert (found[..., 3] <= 1.1 * fifth[:, None]).mean() > 0.99


def test_few_areas_get_all_the_others(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path,
        venue_responses=make_venue_responses({1: ["a"], 2: ["a", "a"], 3: [None]}),
    )
    assert rows(approx_similar_areas(spark, data_dir)) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 1.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 1.0),
        (3, 1, 1, 1.0),
        (3, 2, 2, 1.0),
    ]

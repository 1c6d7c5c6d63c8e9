"""Test bootstrap stability and permutation tests against NumPy simulations and exact enumeration."""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from areascope.operators import kmeans, permutation
from areascope.operators.bootstrap import VenueLists, with_stability
from areascope.plans.segments.validation import (
    cluster_rent_significance,
    segment_stability,
)
from tests.mixes import (
    assert_good_clustering,
    make_category_mix_df,
    generate_areas,
    load_share_vectors,
)
from tests.support import assert_tables_equal, run_reference_sql, rows


def simulate_cluster_stability(
    vectors: np.ndarray, sizes: np.ndarray, labels: np.ndarray, num_refits: int
) -> np.ndarray:
    rng = np.random.default_rng(1)
    match_counts = np.zeros(len(labels))
    probabilities = np.column_stack([vectors, (1 - vectors.sum(axis=1)).clip(0)])
    for _ in range(num_refits):
        resampled = rng.multinomial(sizes, probabilities)[:, :-1] / sizes[:, None]
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        assignments = None
        while not np.array_equal(
            assignments,
            nearest := (
                (centroids**2).sum(axis=1) - 2 * resampled @ centroids.T
            ).argmin(axis=1),
        ):
            assignments = nearest
            for label in np.unique(assignments):
                centroids[label] = resampled[assignments == label].mean(axis=0)
        match_counts += assignments == labels
    return match_counts / num_refits


def explained(values: np.ndarray, labellings: np.ndarray) -> np.ndarray:
    within_sum_squares = np.zeros(len(labellings))
    for label in np.unique(labellings):
        mask = labellings == label
        within_sum_squares += (
            mask * (values - (mask @ values / mask.sum(axis=1))[:, None]) ** 2
        ).sum(axis=1)
    return 1 - within_sum_squares / ((values - values.mean()) ** 2).sum()


def expected_verdict(
    values: np.ndarray, labels: np.ndarray, permuted_labels: np.ndarray
) -> tuple:
    (observed,) = explained(values, labels[None])
    p_value = (explained(values, permuted_labels) >= observed - 1e-9).mean()
    return pytest.approx(observed, abs=1e-9), pytest.approx(
        p_value, abs=0.003 + 0.1 * np.sqrt(p_value * (1 - p_value))
    )


def test_stability_matches_numpy_simulation(spark, medium_dir):
    codes, sizes, labels, stability = map(
        np.array, zip(*rows(segment_stability(spark, medium_dir)))
    )
    stored_codes, vectors = load_share_vectors(medium_dir)
    assert np.array_equal(codes, stored_codes)
    assert np.array_equal(
        sizes,
        np.unique(
            run_reference_sql(medium_dir, "nearby_venues")["postal_code"],
            return_counts=True,
        )[1],
    )
    assert_good_clustering(vectors, labels, 5)
    expected = simulate_cluster_stability(vectors, sizes, labels, 300)
    assert (
        abs(stability - expected) > 0.04 + 0.5 * np.sqrt(expected * (1 - expected))
    ).sum() <= 2
    assert stability.mean() == pytest.approx(expected.mean(), abs=0.01)
    assert stability.min() < 0.8


def test_resampling_is_uniform_and_includes_uncategorised_venues():
    areas = [
        ([], [], 2, 1),
        (["Bar", "Gym"], [0.5, 0.25], 4, 2),
        (["Bar", "Gym"], [0.5, 0.25], 4, -3),
    ]
    venue_lists = VenueLists(*map(pa.array, zip(*areas)))
    counts = (
        np.array([venue_lists.redrawn(refit).matrix.dense() for refit in range(4000)])
        * 4
    )
    assert not counts[:, 0].any()
    assert np.bincount(counts[:, 1, 0].astype(int)) / 4000 == pytest.approx(
        np.array([1, 4, 6, 4, 1]) / 16, abs=0.03
    )
    assert counts[:, 1, 1].mean() == pytest.approx(1, abs=0.05)
    assert abs(np.corrcoef(counts[:, 1, 0], counts[:, 2, 0])[0, 1]) < 0.06


def test_stability_is_independent_of_partitioning_and_refit_batch_size(
    spark, as_on_a_cluster, monkeypatch
):
    mix_df = make_category_mix_df(spark, generate_areas(3, 60))
    centroids = kmeans.fit(mix_df, 4, 0)
    expected = with_stability(mix_df.coalesce(1), "code", centroids, 4, 0)
    monkeypatch.setattr(kmeans, "MAX_MODEL_WEIGHTS", 3 * centroids.weights.size)
    assert_tables_equal(
        with_stability(mix_df.repartition(3), "code", centroids, 4, 0), expected
    )


def test_block_sampling_preserves_label_totals_and_proportions():
    label_counts = np.array([5, 1, 17])
    block_counts = np.array(
        [
            permutation.sample_block_label_counts(label_counts, block, 5, 4000, 8)
            for block in range(5)
        ]
    )
    assert (block_counts.sum(axis=0) == label_counts).all()
    assert (block_counts.sum(axis=2).T == [5, 5, 5, 5, 3]).all()
    assert block_counts.mean(axis=1) == pytest.approx(
        np.outer([5, 5, 5, 5, 3], label_counts) / 23, abs=0.05
    )


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_p_values_match_exact_permutation_test(
    spark, as_on_a_cluster, monkeypatch, block_rows
):
    monkeypatch.setattr(permutation, "VALUES_PER_BLOCK", 1999 * block_rows)
    testable_groups = {
        "clear": ([0, 0, 0, 1, 1, 9, 9], [10, 11, 10.5, 20, 21, 30, 33]),
        "close": (
            [0, 0, 1, 1, 1],
            [1e6, 1e6 + 2**-20, 1e6 + 2**-18, 1e6 + 2**-17, 1e6 + 2**-19],
        ),
        "even": ([0, 0, 1, 1], [1, 2, 1, 2]),
        "pair": ([0, 1], [1, 2]),
        "vague": ([0, 1, 0, 1, 2, 0, 1], [3, 4, 4, 9, 5, 6, 6]),
    }
    groups = testable_groups | {
        "without labels to swap": ([4, 4, None], [1, 2, 3]),
        "without spread": ([0, 1], [5, 5]),
    }
    input_rows = [
        (name, key, label, float(values[key]))
        for name, (labels, values) in groups.items()
        for key, label in enumerate(labels)
    ]
    df = spark.createDataFrame(
        input_rows, "name string, code int, cluster int, rent double"
    )
    args = "name", "code", "cluster", "rent", 1999, 0
    result = permutation.run_permutation_test(df, *args).toArrow()
    expected = []
    for name, (labels, values) in testable_groups.items():
        expected_stats = expected_verdict(
            np.array(values), np.array(labels), np.array(list(permutations(labels)))
        )
        expected.append((name, len(labels), len(set(labels)), *expected_stats))
    expected += [
        ("without labels to swap", 2, 1, None, None),
        ("without spread", 2, 2, None, None),
    ]
    assert rows(result) == expected
    assert_tables_equal(
        permutation.run_permutation_test(df.orderBy("rent").coalesce(1), *args), result
    )


def test_rent_significance_is_computed_per_city_from_labelled_areas(spark, medium_dir):
    cluster_by_code = dict(
        rows(run_reference_sql(medium_dir, "kmeans_assign"), "postal_code", "cluster")
    )
    areas_by_city = {}
    for city, code, rent in rows(
        run_reference_sql(medium_dir, "area_rent_profile"),
        "city",
        "postal_code",
        "rent",
    ):
        if rent is not None and code in cluster_by_code:
            areas_by_city.setdefault(city, []).append((rent, cluster_by_code[code]))
    expected = []
    for city, areas in areas_by_city.items():
        rents, clusters = map(np.array, zip(*areas))
        permuted_labels = np.random.default_rng(2).permuted(
            np.tile(clusters, (20_000, 1)), axis=1
        )
        is_testable = len(set(clusters)) > 1 and np.ptp(rents) > 1e-9
        expected_stats = (
            expected_verdict(rents, clusters, permuted_labels)
            if is_testable
            else (None, None)
        )
        expected.append((city, len(areas), len(set(clusters)), *expected_stats))
    result = cluster_rent_significance(spark, medium_dir)
    assert result.columns == [
        "city",
        "area_count",
        "cluster_count",
        "explained",
        "p_value",
    ]
    assert rows(result) == expected

import numpy as np
import pytest
from pyspark.sql import functions as F

from areascope.operators import group_kmeans, kmeans
from areascope.operators.lloyd import LloydStage, LloydRun, Vectors
from areascope.operators.seeding import distinct_vectors
from areascope.operators.vectors import Centres
from areascope.plans.segments import labels, models, segmentation
from areascope.sinks.versioned import Output
from tests.mixes import (
    assert_good_clustering,
    best_inertia,
    inertia,
    mean_silhouette,
    make_category_mix_df,
    generate_areas,
    load_share_vectors,
    squared_distances,
    compute_share_vectors,
)
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    append_input_tables,
    make_venue_responses,
    rows,
    stored,
)


def column(result, name: str) -> np.ndarray:
    """Return a column as a NumPy array, ordered by postal code."""
    return np.array([value for _, value in rows(result, "postal_code", name)])


def test_assignment_uses_all_categories_and_breaks_ties_by_cluster_number(
    spark, tmp_path
):
    centres = [(7, "a", 1.0), (3, "b", 1.0), (9, "a", float("nan")), (9, "unseen", 0.8)]
    responses = make_venue_responses({1: ["a", "b"], 2: ["a"], 3: ["new"], 4: [None]})
    assigned_df = labels.kmeans_assign(
        spark,
        append_input_tables(
            tmp_path / "in", venue_responses=responses, saved_centroids=centres
        ),
    )
    assert rows(assigned_df) == [
        (1, 3, 0.5),
        (2, 7, 0.0),
        (3, 9, pytest.approx(1.64)),
        (4, 9, pytest.approx(0.64)),
    ]
    assert (
        rows(
            labels.kmeans_assign(
                spark, append_input_tables(tmp_path / "bare", venue_responses=responses)
            )
        )
        == []
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_fit_clusters_well_and_is_independent_of_partitioning(spark, monkeypatch):
    areas = generate_areas(3, 1000) + [["c0"]] * 500
    df = make_category_mix_df(spark, areas)
    fits = [kmeans.fit(df.coalesce(1), 5, seed=0)]
    monkeypatch.setattr(kmeans, "SUMMARIES_AT_ONCE", 2)
    fits.append(kmeans.fit(df.repartition(7), 5, seed=0))
    first_labels, second_labels = (
        [label for _, label in rows(kmeans.with_cluster(df, fit), "code", "cluster")]
        for fit in fits
    )
    assert first_labels == second_labels
    assert_good_clustering(compute_share_vectors(areas), first_labels, 5)


@pytest.mark.parametrize("data_seed", range(3))
def test_small_outlier_group_gets_its_own_cluster(spark, data_seed):
    rng = np.random.default_rng(data_seed)
    areas = [
        [f"main{area % 4}"] * 48 + [f"other{n}" for n in rng.integers(100, size=2)]
        for area in range(20_000)
    ]
    areas += [[f"rare{n}" for n in rng.integers(8, size=50)] for _ in range(12)]
    df = make_category_mix_df(spark, areas, city=["Town"] * len(areas)).checkpoint()
    for labelled_df in (
        kmeans.with_cluster(df, kmeans.fit(df, 5, seed=0)),
        group_kmeans.cluster_each_group(df, "city", "code", 5, seed=0),
    ):
        assert rows(labelled_df.groupBy("cluster").count(), "count") == [
            (12,),
            *[(5000,)] * 4,
        ]


def test_empty_cluster_is_reseeded(spark):
    vectors = Vectors.of(
        distinct_vectors(
            make_category_mix_df(spark, [["a"], ["a"], ["b"], ["b"], ["c"]])
        ).toArrow()
    )
    stage = LloydStage(
        [
            LloydRun(
                3,
                Centres.from_vectors([[("a", 1.0)], [("b", 1.0)], [("nowhere", 9.0)]]),
            )
        ],
        {},
    )
    while stage.models is None:
        stage = stage.advance(stage.scan(vectors))
    assert stage.models[3].over(["a", "b", "c"]).tolist() == np.eye(3).tolist()


def test_saved_model_matches_fit(spark, medium_dir, tmp_path):
    _, vectors = load_share_vectors(medium_dir)
    result = rows(models.kmeans_fit(spark, medium_dir, tmp_path, k=4, seed=7))
    centres = np.array([row[2] for row in result]).reshape(4, vectors.shape[1])
    assignments = squared_distances(vectors, centres).argmin(axis=1)
    assert_good_clustering(vectors, assignments, 4)
    assert {(row[0], row[3]) for row in result} == set(
        enumerate(np.bincount(assignments))
    )
    assert all(
        np.linalg.norm(vectors[assignments == i].mean(axis=0) - centre) < 0.01
        for i, centre in enumerate(centres)
    )
    assert rows(Output(spark, tmp_path).read("centres")) == [row[:3] for row in result]


def test_handles_fewer_distinct_vectors_than_clusters(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path,
        venue_responses=make_venue_responses(
            {1: ["a"], 2: ["a", "a"], 3: ["b"], 4: [None]}
        ),
    )
    assert sorted(
        dict(rows(models.kmeans_fit(spark, data_dir), "cluster", "area_count")).values()
    ) == [1, 1, 2]
    assert set(rows(models.kmeans_choose_k(spark, data_dir), "k", "chosen")) == {
        (2, True),
        (3, False),
    }


def test_refit_matches_lloyd_iterations_from_saved_centres(spark, medium_dir, tmp_path):
    saved_centres = [*rows(stored(medium_dir, "saved_centroids")), (5, "Far Away", 9.0)]
    data_dir = append_input_tables(
        tmp_path / "in",
        venue_responses=stored(medium_dir, "venue_responses"),
        saved_centroids=saved_centres,
    )
    observed_categories = sorted(
        {
            name
            for (name,) in rows(
                run_reference_sql(data_dir, "category_shares"), "category"
            )
        }
    )
    categories = observed_categories + sorted(
        {name for _, name, _ in saved_centres} - set(observed_categories)
    )
    vectors = np.pad(
        load_share_vectors(data_dir)[1],
        ((0, 0), (0, len(categories) - len(observed_categories))),
    )
    centres = np.zeros((6, len(categories)))
    for cluster, name, weight in saved_centres:
        centres[cluster, categories.index(name)] = weight
    history = []
    while len(history) < 2 or (history[-1] != history[-2]).any():
        history.append(squared_distances(vectors, centres).argmin(axis=1))
        for cluster in set(history[-1]):
            centres[cluster] = vectors[history[-1] == cluster].mean(axis=0)

    result = models.kmeans_refine(spark, data_dir, tmp_path / "out").toArrow()
    assert (column(result, "first_cluster") == history[0]).all() and (
        column(result, "cluster") == history[-1]
    ).all()
    written_centres = kmeans.load_centres(
        Output(spark, tmp_path / "out").read("centres")
    )
    np.testing.assert_allclose(written_centres.over(categories), centres, atol=1e-12)


def test_chosen_k_has_highest_silhouette(spark, medium_dir, tmp_path):
    _, vectors = load_share_vectors(medium_dir)
    result = rows(models.kmeans_choose_k(spark, medium_dir, tmp_path))
    scores = {}
    for k in range(2, 9):
        assignments = np.array([row[2] for row in result if row[0] == k])
        assert_good_clustering(vectors, assignments, k)
        scores[k] = mean_silhouette(vectors, assignments)
        (metrics,) = {row[3:5] for row in result if row[0] == k}
        assert metrics == pytest.approx((inertia(vectors, assignments), scores[k]))
    best_k = max(scores, key=scores.get)
    assert {row[0] for row in result if row[5]} == {best_k}
    assert (
        len(kmeans.load_centres(Output(spark, tmp_path).read("centres")).clusters)
        == best_k
    )


def test_fits_one_model_per_city(spark, medium_dir, tmp_path):
    codes, vectors = load_share_vectors(medium_dir)
    result = models.kmeans_per_city(spark, medium_dir, tmp_path).toArrow()
    city_by_code = dict(rows(stored(medium_dir, "postal_areas"), "postal_code", "city"))
    assert rows(result, "postal_code", "city") == [
        (code, city_by_code[code]) for code in codes if city_by_code.get(code)
    ]
    vectors = vectors[np.isin(codes, column(result, "postal_code"))]
    cities = column(result, "city")
    clusters = column(result, "cluster")
    groups = [
        (vectors[cities == city], clusters[cities == city]) for city in set(cities)
    ]
    for city_vectors, city_labels in groups:
        assert_good_clustering(city_vectors, city_labels, 5, slack=1.3)
        assert list(dict.fromkeys(city_labels)) == sorted(set(city_labels))
    assert sum(inertia(*group) for group in groups) <= 1.02 * sum(
        best_inertia(group[0], 5) for group in groups
    )
    assert set(
        rows(Output(spark, tmp_path).read("city_centres"), "city", "cluster_no")
    ) == set(zip(cities, clusters))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_group_labels_are_independent_of_chunk_size(spark, monkeypatch):
    groups = {
        "large": generate_areas(4, 700),
        "medium": generate_areas(5, 200),
        "small": generate_areas(6, 20),
    }
    groups["uncategorised"] = [[None]]
    cities = [city for city, areas in groups.items() for _ in areas]
    df = make_category_mix_df(
        spark, [area for areas in groups.values() for area in areas], city=cities
    )
    result = rows(
        group_kmeans.cluster_each_group(df, "city", "code", 4, seed=0),
        "code",
        "city",
        "cluster",
    )
    assert [row[:2] for row in result] == list(enumerate(cities))
    for city in ("large", "medium", "small"):
        assert_good_clustering(
            compute_share_vectors(groups[city]),
            [row[2] for row in result if row[1] == city],
            4,
            slack=1.1,
        )
    assert result[-1][2] == 0
    monkeypatch.setattr(group_kmeans, "VECTORS_PER_PIECE", 100)
    assert (
        rows(
            group_kmeans.cluster_each_group(df, "city", "code", 4, seed=0),
            "code",
            "city",
            "cluster",
        )
        == result
    )


def test_rent_is_scaled_to_total_variance_of_category_shares(
    spark, medium_dir, tmp_path
):
    codes, vectors = load_share_vectors(medium_dir)
    rent_by_code = dict(
        rows(run_reference_sql(medium_dir, "area_mean_rent"), "postal_code", "rent")
    )
    vectors = vectors[np.isin(codes, list(rent_by_code))]
    rents = np.array([rent_by_code[code] for code in codes if code in rent_by_code])
    multiplier = np.sqrt(vectors.var(axis=0).sum() / rents.var())
    result = models.kmeans_rent_and_venues(spark, medium_dir, tmp_path).toArrow()
    clusters = column(result, "cluster")
    assert column(result, "rent") == pytest.approx(rents)
    assert_good_clustering(np.column_stack([vectors, rents * multiplier]), clusters, 5)
    saved_df = (
        Output(spark, tmp_path)
        .read("rent_and_venue_centres")
        .filter("feature = 'rent'")
    )
    expected = [
        (cluster, rents[clusters == cluster].mean() * multiplier, multiplier)
        for cluster in range(5)
    ]
    np.testing.assert_allclose(
        rows(saved_df, "cluster_no", "weight", "rent_multiplier"), expected
    )


def test_builds_segments_from_raw_inputs(spark, medium_dir):
    result = segmentation.area_segments(spark, medium_dir)
    profiles = run_reference_sql(medium_dir, "area_rent_profile").drop_columns("city")
    assert_tables_equal(
        result.drop("cluster"),
        profiles.join(run_reference_sql(medium_dir, "area_top_venues"), "postal_code"),
    )
    codes, vectors = load_share_vectors(medium_dir)
    clustered = result.dropna(subset="cluster").toArrow()
    has_profile = np.isin(codes, profiles["postal_code"])
    assert (column(clustered, "postal_code") == codes[has_profile]).all()
    assert_good_clustering(vectors[has_profile], column(clustered, "cluster"), 5)


def test_silhouette_is_zero_when_undefined(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path,
        venue_responses=make_venue_responses(
            {**dict.fromkeys(range(4), ["a", "b", "c"]), 4: ["d"]}
        ),
    )
    codes_df = spark.range(5).toDF("postal_code")
    degenerate_df = labels.cluster_silhouette(
        spark,
        data_dir,
        labels=codes_df.withColumn("cluster", F.expr("postal_code div 2")),
    )
    assert rows(degenerate_df, "cluster", "area_count", "silhouette") == [
        (0, 2, 0.0),
        (1, 2, 0.0),
        (2, 1, 0.0),
    ]
    single_cluster_df = labels.cluster_silhouette(
        spark, data_dir, labels=codes_df.withColumn("cluster", F.lit(8))
    )
    assert rows(single_cluster_df) == [(8, 5, 0.0, pytest.approx(16 / 15))]

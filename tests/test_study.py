import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from areascope.plans import study
from areascope.plans.investment import lookalikes
from areascope.plans.segments import models, segmentation
from areascope.sinks.versioned import Output
from areascope.sources.tables import InputError
from tests.mixes import assert_good_clustering, load_share_vectors
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    append_input_tables,
    make_venue_responses,
    rows,
    stored,
)

COLORS = {
    0: "#ff0000",
    1: "#8000ff",
    2: "#00b5eb",
    3: "#80ffb4",
    4: "#ffb360",
    None: "#808080",
}
LABEL_DEPENDENT_OUTPUTS = {
    "segments",
    "cluster_mean_rent",
    "cluster_venue_counts",
    "cluster_summary",
    "cluster_members",
    "markers",
}
LABEL_DEPENDENT_OUTPUTS.add("cluster_descriptions")


def test_outputs_are_consistent_with_inputs_and_each_other(spark, medium_dir, tmp_path):
    result = study.location_study(spark, medium_dir, tmp_path)
    output = Output(spark, tmp_path)
    for name in (
        "postal_coordinates",
        "district_rents",
        "postal_district_rents",
        "area_rent_profile",
        "nearby_venues",
    ):
        assert_tables_equal(output.read(name), run_reference_sql(medium_dir, name))
    common_columns = ["postal_code", "city", "rent"]
    assert_tables_equal(
        result.select(common_columns),
        output.read("area_rent_profile").select(common_columns),
    )

    labels = dict(rows(result, "postal_code", "cluster"))
    clustered = {
        code: cluster for code, cluster in labels.items() if cluster is not None
    }
    codes, vectors = load_share_vectors(medium_dir)
    assert set(clustered) == set(codes) & set(labels) != set(labels)
    assert_good_clustering(
        vectors[np.isin(codes, list(clustered))], list(clustered.values()), 5
    )

    rents = rows(
        output.read("postal_district_rents").dropna(subset="rent"),
        "postal_code",
        "rent",
    )
    named_venue_codes = rows(
        output.read("nearby_venues").dropna(subset="venue"), "postal_code"
    )
    expected = [
        (
            cluster,
            pytest.approx(
                np.mean([rent for code, rent in rents if labels.get(code) == cluster])
            ),
            sum(labels.get(code) == cluster for (code,) in named_venue_codes),
            COLORS[cluster],
        )
        for cluster in range(5)
    ]
    assert rows(result.drop(*common_columns).distinct()) == [
        *expected,
        (None, None, None, COLORS[None]),
    ]
    assert rows(output.read("cluster_mean_rent"), "cluster", "mean_rent") == [
        row[:2] for row in expected
    ]
    assert rows(output.read("cluster_venue_counts")) == [
        (row[0], row[2]) for row in expected
    ]
    assert (
        dict(rows(output.read("cluster_members"), "postal_code", "cluster"))
        == clustered
    )
    part_files = Path(output.table("markers").current()).glob("part-*")
    markers = [
        json.loads(line)["properties"]
        for file in part_files
        for line in file.read_text().splitlines()
    ]
    assert {marker["postal_code"]: marker["cluster"] for marker in markers} == labels
    assert rows(output.read("cluster_descriptions"), "cluster", "mean_rent") == [
        row[:2] for row in expected
    ]
    assert rows(output.read("map_views"), "city", "area_count") == rows(
        result.groupBy("city").count()
    )


def test_rerun_writes_only_missing_or_stale_tables(
    spark, small_dir, tmp_path, monkeypatch
):
    data_dir = append_input_tables(
        tmp_path / "in", **{name: stored(small_dir, name) for name in study.INPUTS}
    )
    output_dir = tmp_path / "out"

    def run_and_get_written_tables(**settings) -> set[str]:
        existing_versions = set(output_dir.glob("*/v*"))
        study.location_study(spark, data_dir, output_dir, **settings)
        return {
            version.parent.name
            for version in set(output_dir.glob("*/v*")) - existing_versions
        }

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(segmentation, "segments", interrupt)
        run_and_get_written_tables()
    assert run_and_get_written_tables() == LABEL_DEPENDENT_OUTPUTS
    assert run_and_get_written_tables() == set()
    assert run_and_get_written_tables(k=2) == LABEL_DEPENDENT_OUTPUTS | {"centres"}
    assert rows(Output(spark, output_dir).read("cluster_summary"), "cluster") == [
        (0,),
        (1,),
    ]
    assert run_and_get_written_tables(k=2, ranks=2) == LABEL_DEPENDENT_OUTPUTS
    assert Output(spark, output_dir).read("cluster_members").columns == [
        "postal_code",
        "venue_1st",
        "venue_2nd",
        "cluster",
    ]
    append_input_tables(
        tmp_path / "in", venue_responses=make_venue_responses({10**9: ["Bar"]})
    )
    assert run_and_get_written_tables(k=2) == LABEL_DEPENDENT_OUTPUTS | {
        "centres",
        "nearby_venues",
        "area_mixes",
        "rejected_responses",
    }
    aliases = spark.createDataFrame(
        [(None, "Old", "New")], "city string, old_name string, final_name string"
    )
    rewritten_tables = run_and_get_written_tables(k=2, aliases=aliases)
    assert "district_rents" in rewritten_tables and not rewritten_tables & {
        "postal_coordinates",
        "nearby_venues",
    }


def test_downstream_jobs_reuse_saved_area_mixes(spark, small_dir, tmp_path):
    study.location_study(spark, small_dir, tmp_path / "out")
    mixes = Output(spark, tmp_path / "out").read("area_mixes")
    areas_only_dir = append_input_tables(
        tmp_path / "in", postal_areas=stored(small_dir, "postal_areas")
    )
    for job in (models.kmeans_fit, lookalikes.similar_areas):
        assert_tables_equal(
            job(spark, areas_only_dir, area_mixes=mixes), job(spark, small_dir)
        )


def test_study_filters_by_city(spark, small_dir):
    profiles = rows(
        run_reference_sql(small_dir, "area_rent_profile"), "postal_code", "city"
    )
    city = profiles[0][1]
    result = study.location_study(spark, small_dir, city=city)
    assert (
        rows(result, "postal_code", "city")
        == [row for row in profiles if row[1] == city]
        != profiles
    )


def test_study_fails_fast_on_invalid_input_schema(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path / "in", venue_responses=pa.table({"response_id": [1]})
    )
    with pytest.raises(InputError, match="venue_responses.body"):
        study.location_study(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()

"""Validate sketches against exact counts and trained models against held-out rows."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from areascope.plans.investment.value import rent_from_venues
from areascope.plans.rents.reported import approx_rent_quantiles
from areascope.plans.venues import searches
from areascope.plans.venues.catalogue import venue_category_fill
from areascope.sources.tables import Tables
from tests.mixes import load_share_vectors
from tests.support import (
    day,
    run_reference_sql,
    append_input_tables,
    make_venue_responses,
    rows,
    stored,
)


def test_distinct_venue_estimates_are_accurate_for_single_and_merged_sketches(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    city_by_code = dict(rows(stored(data_dir, "postal_areas"), "postal_code", "city"))
    ids_by_city = defaultdict(list)
    for code, service_id in rows(
        run_reference_sql(data_dir, "response_items"), "postal_code", "service_id"
    ):
        if city_by_code.get(code) is not None and service_id is not None:
            ids_by_city[city_by_code[code]].append(service_id)
    tables = Tables(spark, data_dir)
    responses_df = searches.load_responses(tables, ["service_id"])
    areas_df = tables.read("postal_areas")
    even_df, odd_df = (
        searches.venue_sketches(
            responses_df.filter(f"response_id % 2 = {parity}"), areas_df
        )
        for parity in (0, 1)
    )
    merged_df = searches.estimate_distinct_venues(
        searches.merge_sketches(even_df.unionByName(odd_df))
    )
    expected = [
        (city, len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for city, ids in sorted(ids_by_city.items())
    ]
    assert rows(searches.approx_distinct_venues(spark, data_dir)) == expected
    assert rows(merged_df) == expected


def test_approx_quantiles_are_observed_rents_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rents_by_city = defaultdict(dict)
    for report_id, city, rent in rows(
        stored(data_dir, "rent_reports"), "report_id", "city", "rent"
    ):
        if city is not None and rent is not None and np.isfinite(rent):
            rents_by_city[city][report_id] = rent
    result = rows(approx_rent_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (city, len(reports)) for city, reports in rents_by_city.items()
    )
    for city, count, *estimates in result:
        sorted_rents = np.sort(list(rents_by_city[city].values()))
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert (
                np.abs(
                    np.flatnonzero(sorted_rents == estimate) + 1 - quantile * count
                ).min()
                <= 0.005 * count + 1
            )


def test_rent_model_matches_ridge_regression_fit_on_training_rows(spark, medium_dir):
    codes, vectors = load_share_vectors(medium_dir)
    rent_by_code = dict(
        rows(run_reference_sql(medium_dir, "area_mean_rent"), "postal_code", "rent")
    )
    splits = np.array(
        [
            "unknown" if code not in rent_by_code else "train" if code % 5 else "test"
            for code in codes
        ]
    )
    centred = vectors - vectors[splits == "train"].mean(axis=0)
    x = centred[splits == "train"]
    y = np.array([rent_by_code[code] for code in codes[splits == "train"]])
    expected = y.mean() + centred @ np.linalg.solve(
        x.T @ x + np.eye(x.shape[1]), x.T @ y
    )
    result = rows(rent_from_venues(spark, medium_dir))
    assert [row[:2] for row in result] == list(zip(codes, splits))
    assert [row[3] for row in result] == pytest.approx(expected)


@pytest.mark.parametrize(("priced_code", "predicted"), [(1, 12.0), (5, None)])
def test_rent_model_handles_one_or_zero_training_rows(
    spark, tmp_path, priced_code, predicted
):
    data_dir = append_input_tables(
        tmp_path,
        venue_responses=make_venue_responses({1: ["a"], 5: [None]}),
        rent_reports=[(1, "Town", "A", 12.0, day(0))],
        district_codes=[(1, "Town", "A", priced_code)],
    )
    assert (
        rows(rent_from_venues(spark, data_dir), "predicted_rent") == [(predicted,)] * 2
    )


def test_category_model_meets_word_voting_baseline_without_label_leakage(
    spark, medium_dir, tmp_path
):
    venues = stored(medium_dir, "venues")
    words_by_venue = {
        venue_id: set(name.lower().split())
        for venue_id, name in rows(venues, "venue_id", "venue")
        if name and name.strip()
    }
    result = rows(venue_category_fill(spark, medium_dir))
    assert [row[0] for row in result] == sorted(words_by_venue)
    counts_by_word = defaultdict(Counter)
    for venue_id, split, category, _ in result:
        for word in words_by_venue[venue_id] if split == "train" else ():
            counts_by_word[word][category] += 1

    def predict_by_vote(venue_id: int) -> str | None:
        votes = Counter()
        for word in words_by_venue[venue_id]:
            total = counts_by_word[word].total()
            votes.update(
                {
                    category: count / total
                    for category, count in counts_by_word[word].items()
                }
            )
        return max(votes, key=votes.get, default=None)

    held_out = [row for row in result if row[1] == "test"]
    assert (
        sum(row[2] == row[3] for row in held_out)
        >= sum(row[2] == predict_by_vote(row[0]) for row in held_out)
        > 0
    )

    mislabelled_rows = [
        {**row, "category": "Wrong"} if row["venue_id"] % 5 == 0 else row
        for row in venues.to_pylist()
    ]
    rerun_df = venue_category_fill(
        spark,
        append_input_tables(
            tmp_path, venues=pa.Table.from_pylist(mislabelled_rows, venues.schema)
        ),
    )
    assert rows(rerun_df, "venue_id", "predicted_category") == [
        (row[0], row[3]) for row in result
    ]

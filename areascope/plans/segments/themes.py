"""Human-readable themes and descriptions for clusters."""

import csv
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.values import nested_literal, evaluate_once
from areascope.operators.ranking import top_per_group
from areascope.plans.segments.reports import (
    MIN_AREAS,
    ClusterStats,
    format_top_categories,
    load_cluster_stats,
    with_lift,
)
from areascope.runtime import collect_bounded
from areascope.sources.tables import Tables

# Default themes for English category names. Override with any DataFrame that has `theme` and `term` columns.
DEFAULT_THEMES = Path(__file__).with_name("themes.csv")
MAX_TERMS = 100_000
MIXED_THEME = "mixed"
# A cluster's rent is average if it is within this fraction of the mean over all clusters.
AVERAGE_RENT_BAND = 0.03


def cluster_descriptions(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: DataFrame | None = None,
    themes: DataFrame | None = None,
) -> DataFrame:
    """Assign each cluster a theme (such as transport or nightlife), a rent level and a one-line description.

    Picks the most overrepresented theme rather than the most frequent, since cafes are common everywhere.
    """
    return descriptions(
        load_cluster_stats(Tables(spark, data_dir), labels), load_theme_terms(themes)
    )


def load_theme_terms(themes: DataFrame | None = None) -> list[tuple[str, str]]:
    """Load (theme, keyword or phrase) pairs from `themes` in sorted order, or from the default CSV if it is None."""
    if themes is not None:
        return sorted(
            map(
                tuple,
                collect_bounded(
                    themes.select("theme", "term").dropna(), MAX_TERMS, "theme terms"
                ),
            )
        )
    return [
        (row["theme"], row["term"])
        for row in csv.DictReader(DEFAULT_THEMES.read_text("utf-8").splitlines())
    ]


def descriptions(stats: ClusterStats, terms: list[tuple[str, str]]) -> DataFrame:
    """Build one description row per cluster, matching themes with the `terms` from `load_theme_terms`."""
    counts = stats.counts.withColumn(
        "theme", evaluate_once(match_theme(F.col("category"), terms))
    )
    cluster_attributes = (
        stats.sizes.join(_select_top_themes(counts), "cluster", "left")
        .join(_classify_rent_levels(stats.rents), "cluster", "left")
        .fillna({"theme": MIXED_THEME, "rent_level": "unknown"})
    )
    description = F.concat_ws(
        "",
        F.when(F.col("area_count") < MIN_AREAS, "Outlier: "),
        F.upper(F.left("theme", F.lit(1))),
        F.substr("theme", F.lit(2)),
        F.concat(F.lit(" ("), "examples", F.lit(")")),
        F.format_string("; %s rent", "rent_level"),
        F.when(
            F.col("mean_rent").isNotNull(),
            F.format_string(" of %.2f per m²", "mean_rent"),
        ),
    )
    return cluster_attributes.select(
        "cluster",
        "area_count",
        "theme",
        "theme_share",
        "rent_level",
        "mean_rent",
        description.alias("description"),
    )


def match_theme(category: Column, terms: list[tuple[str, str]]) -> Column:
    """Map a category to a theme by whole-word matching, ignoring case and allowing a plural "s".

    The matching term with the most words takes precedence, with ties broken by order in `terms`.
    """
    sorted_terms = sorted(terms, key=lambda entry: -len(entry[1].split()))
    terms_array = nested_literal(
        [[theme, " ".join(term.lower().split())] for theme, term in sorted_terms],
        "array<array<string>>",
    )

    def find_theme(name: Column) -> Column:
        def matches_whole_words(entry: Column) -> Column:
            return name.contains(F.format_string(" %s ", entry[1])) | name.contains(
                F.format_string(" %ss ", entry[1])
            )

        return F.get(
            F.filter(
                terms_array,
                lambda entry: name.contains(entry[1]) & matches_whole_words(entry),
            ),
            0,
        )[0]

    normalized_category = F.regexp_replace(F.lower(category), r"(?U)^\W*|\W+|$", " ")
    return F.coalesce(
        F.transform(F.array(normalized_category), find_theme)[0], F.lit(MIXED_THEME)
    )


def _select_top_themes(counts: DataFrame) -> DataFrame:
    theme_stats = with_lift(
        counts.groupBy("cluster", "theme").agg(
            F.sum("venue_count").alias("venue_count")
        ),
        "theme",
    )
    excess_share = F.round(F.col("share") * (1 - 1 / F.col("lift")), 9)
    top_themes = top_per_group(
        theme_stats, ["cluster"], [excess_share.desc(), F.desc("share"), "theme"]
    )
    top_themes = top_themes.select(
        "cluster", "theme", F.col("share").alias("theme_share")
    )
    return top_themes.join(
        format_top_categories(
            counts.join(top_themes, ["cluster", "theme"]), "examples"
        ),
        "cluster",
    )


def _classify_rent_levels(rents: DataFrame) -> DataFrame:
    overall_mean = rents.select(
        F.try_divide(F.sum(F.col("mean_rent") * F.col("rent_rows")), F.sum("rent_rows"))
    ).scalar()
    relative_diff = F.try_divide("mean_rent", overall_mean) - 1
    level = (
        F.when(relative_diff > AVERAGE_RENT_BAND, "high")
        .when(relative_diff < -AVERAGE_RENT_BAND, "low")
        .otherwise("average")
    )
    return rents.dropna().select("cluster", "mean_rent", level.alias("rent_level"))

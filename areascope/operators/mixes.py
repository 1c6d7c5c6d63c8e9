"""Venue mixes: the distribution of an area's venues across categories.

A mix is a sparse vector stored in one row: `categories` in code point order, with parallel `counts` and `shares`
arrays. Its size depends on the area's own categories rather than the vocabulary, and identical mixes compare equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascope.functions.text import ordinal
from areascope.functions.values import nested_literal

VECTOR_COLUMNS = ("categories", "shares")


def with_mix(df: DataFrame, item_categories: Column) -> DataFrame:
    """Add `item_count` and the mix columns, computed from an array with one category per venue.

    A null category counts towards the total, which lowers the other shares, but has no share of its own.
    """
    sorted_categories = F.sort_array(F.array_compact(item_categories))
    run_ends = "filter(transform(_named, (_, i) -> i + 1), i -> NOT get(_named, i - 1) <=> get(_named, i))"
    return (
        df.withColumns(
            {"item_count": F.size(item_categories), "_named": sorted_categories}
        )
        .withColumn("_ends", F.expr(run_ends))
        .withColumns(
            {
                "categories": F.expr("transform(_ends, stop -> _named[stop - 1])"),
                "counts": F.expr(
                    "transform(_ends, (stop, i) -> bigint(stop - coalesce(get(_ends, i - 1), 0)))"
                ),
            }
        )
        .withColumn(
            "shares", F.expr("transform(counts, venues -> venues / item_count)")
        )
        .drop("_named", "_ends")
    )


def explode_mixes(mixes: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode mixes to long format: one row per mix and `category` in it, with `venue_count` and `share`."""
    entries = F.inline(F.arrays_zip("categories", "counts", "shares"))
    return mixes.select(*keep_cols, entries.alias("category", "venue_count", "share"))


def sort_categories_by_frequency() -> Column:
    """Return a mix's entries as (`category`, `venue_count`) structs, sorted by descending count and then by name."""
    sorted_sql = "sort_array(zip_with(counts, categories, (venues, category) -> struct(-venues AS fewer, category)))"
    return F.expr(
        f"transform({sorted_sql}, entry -> struct(entry.category AS category, -entry.fewer AS venue_count))"
    )


def rank_columns(top_n: int) -> list[str]:
    """Return the column names `venue_1st`, `venue_2nd` and so on, up to rank `top_n`."""
    return [f"venue_{ordinal(rank)}" for rank in range(1, top_n + 1)]


def with_top_categories(
    mixes: DataFrame, top_n: int, pad: bool = True, pad_from: DataFrame | None = None
) -> DataFrame:
    """Add each mix's most frequent categories, one column per rank.

    With `pad`, short lists are padded with categories that occur only in other mixes. These all tie at zero, so the
    first `top_n` vocabulary entries are enough for any mix. Collecting them scans `pad_from`, or rescans `mixes`.
    """
    ranked_categories = sort_categories_by_frequency()["category"]
    if pad:
        source = mixes if pad_from is None else pad_from
        vocabulary = source.select(F.explode("categories").alias("category")).distinct()
        padding = [
            row.category
            for row in vocabulary.orderBy("category").limit(top_n).collect()
        ]
        ranked_categories = F.array_union(
            ranked_categories, nested_literal(padding, "array<string>")
        )
    rank_exprs = [
        f"get(_ranked, {index}) AS {name}"
        for index, name in enumerate(rank_columns(top_n))
    ]
    return (
        mixes.withColumn("_ranked", ranked_categories)
        .selectExpr("*", *rank_exprs)
        .drop("_ranked")
    )


def cluster_means(labelled: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the mean share (`weight`) and sum of squared deviations (`scatter`) per `cluster` and `category`.

    Every row includes the cluster's `size`. Each cluster also has a row with a null category, so that clusters
    containing only empty mixes are not dropped.
    """
    entries = F.arrays_zip(
        F.array_append("categories", F.lit(None)), F.array_append("shares", 0.0)
    )
    exploded = labelled.select(
        *group_cols, "cluster", F.inline(entries).alias("category", "share")
    )
    stats = exploded.groupBy(*group_cols, "cluster", "category").agg(
        F.count("*").alias("holders"),
        F.avg("share").alias("mean"),
        F.var_pop("share").alias("variance"),
    )
    stats_with_size = stats.withColumn(
        "size", F.max("holders").over(Window.partitionBy(*group_cols, "cluster"))
    )
    return stats_with_size.selectExpr(
        *group_cols,
        "cluster",
        "category",
        "mean * (holders / size) AS weight",
        "holders * (variance + mean * mean * (1 - holders / size)) AS scatter",
        "size",
    )


def category_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate (`category`, `venue_count`) rows into `venue_count`, `category_count` and `top_category` per key."""
    counts = df.groupBy(*keys, "category").agg(F.sum("venue_count").alias("venues"))
    sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("venues"), "category")
    )
    return counts.groupBy(*keys).agg(
        F.sum("venues").alias("venue_count"),
        F.count("category").alias("category_count"),
        F.min(sort_key)["category"].alias("top_category"),
    )

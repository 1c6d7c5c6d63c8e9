"""Exact search for the closest name within edit distance two, without comparing all pairs.

Each name is split into segments. Two edits affect at most two of them, so matching names are identical outside
some pair of segments. Each choice of a pair gives a signature, which is used as a join key. When many names
share a signature, as numbered districts do, the two omitted segments are split again in the same way.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.functions.text import normalize_case
from areascope.functions.values import nested_literal
from areascope.operators.ranking import top_per_group
from areascope.operators.skew import skew_join
from areascope.runtime import materialize

MAX_EDITS = 2
# Signatures shared by more than this many candidates are refined.
MAX_SHARING = 32
_NUM_SEGMENTS = 6


def match_closest_names(
    names: DataFrame, candidates: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Add to `names` the closest candidate in the same group as `suggestion`, and its edit distance as `edits`.

    Names are trimmed and lower-cased for comparison. Ties go to the first candidate in code point order, and both
    columns are null if no candidate is within two edits.
    """
    names = names.withColumn("_asked", normalize_case(F.col(column)))
    distinct_candidates = candidates.groupBy(
        *by, normalize_case(F.col(column)).alias("_known")
    ).agg(F.min(column).alias("suggestion"))
    probes = names.selectExpr(
        *by, "_asked", "_asked AS _rest", "0L AS _signature"
    ).distinct()
    index = distinct_candidates.selectExpr("*", "_known AS _rest", "0L AS _signature")
    matches = (
        reduce(
            lambda acc, df: acc.unionByName(df),
            _generate_candidate_pairs(probes, index, ["_signature", *by]),
        )
        .select(
            *by,
            "_asked",
            "suggestion",
            F.levenshtein("_asked", "_known", MAX_EDITS).alias("edits"),
        )
        .filter(F.col("edits") >= 0)
    )
    best_matches = top_per_group(matches, [*by, "_asked"], ["edits", "suggestion"])
    return names.join(best_matches, [*by, "_asked"], "left").drop("_asked")


def _generate_candidate_pairs(
    probes: DataFrame, index: DataFrame, keys: list[str]
) -> Iterator[DataFrame]:
    """Yield the pairs that share a signature, one DataFrame per refinement level."""
    while True:
        probes, index = _explode_signatures(probes, growths=(-1, 0, 1)), materialize(
            _explode_signatures(index, growths=(0,))
        )
        # Names that differ in at most two characters all match, so further refinement cannot prune any.
        is_hot_key = (F.count("*") > MAX_SHARING) & (
            F.max(F.length("_rest")) > MAX_EDITS
        )
        hot_keys = (
            index.groupBy(*keys).agg(is_hot_key.alias("crowded")).filter("crowded")
        )
        is_last_level = hot_keys.isEmpty()
        selective_index = (
            index if is_last_level else index.join(hot_keys, keys, "left_anti")
        )
        # Spark's size estimates ignore the number of signatures per name, so neither side is safe to broadcast.
        yield skew_join(
            probes.drop("_rest"),
            selective_index,
            keys,
            spread_by="_asked",
            strategy="merge",
        )
        if is_last_level:
            return
        probes, index = (
            materialize(df.join(hot_keys, keys, "left_semi").distinct())
            for df in (probes, index)
        )


def _explode_signatures(df: DataFrame, growths: Sequence[int]) -> DataFrame:
    """Return one row per way to omit two segments from `_rest`, each with a length change from `growths`.

    The retained text is hashed into `_signature`, and the omitted segments become the new `_rest`.
    """
    segment_pairs = [
        {"a": a, "b": b, "a_grew": a_delta, "b_grew": b_delta}
        for (a, b), a_delta, b_delta in product(
            combinations(range(_NUM_SEGMENTS), 2), growths, growths
        )
    ]
    segment_pair = F.explode(
        nested_literal(
            segment_pairs, "array<struct<a: int, b: int, a_grew: int, b_grew: int>>"
        )
    )

    def offset_sql(segment: str) -> str:
        return f"int(_was * ({segment}) div {_NUM_SEGMENTS})"

    exploded = df.withColumn("_length", F.length("_rest")).withColumn("c", segment_pair)
    segmented = exploded.selectExpr(
        "*",
        "bigint(_length - c.a_grew - c.b_grew) AS _was",
        f"{offset_sql('c.a')} AS _a_start",
        f"{offset_sql('c.b + 1')} + c.a_grew + c.b_grew AS _b_end",
        f"least(greatest({offset_sql('c.a + 1')} + c.a_grew, _a_start), _b_end) AS _a_end",
        f"_a_end + {offset_sql('c.b')} - {offset_sql('c.a + 1')} AS _b_start",
    )
    bounds = pairwise(["0", "_a_start", "_a_end", "_b_start", "_b_end", "_length"])
    prefix, a, middle, b, suffix = (
        f"substr(_rest, {start} + 1, {end} - {start})" for start, end in bounds
    )
    signature = F.expr(
        f"xxhash64(_signature, _was, c.a, c.b, {prefix}, {middle}, {suffix})"
    )
    return segmented.withColumns(
        {"_signature": signature, "_rest": F.expr(f"concat({a}, {b})")}
    ).select(*df.columns)

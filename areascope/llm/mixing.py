"""Mix sources to target weights by upsampling or downsampling their documents. Runs entirely in the JVM."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.functions.values import nested_literal
from areascope.llm.columns import WORD_PATTERN, fixed_size_key, pack_row
from areascope.operators.ranking import with_global_row_number
from areascope.operators.skew import skew_join
from areascope.runtime import materialize

# Each source's rate takes under 100 bytes. Above this many sources, use a shuffle join instead of a broadcast.
MAX_BROADCAST_SOURCES = 200_000
_UNIFORM_BITS = 53


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources. Sizes are measured in words.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned round-robin
    to the sources, sorted by name with nulls last. The target size is `budget` times the corpus size, with each
    source repeated at most `max_repeats` times. Any shortfall is redistributed to the other sources by weight.
    `seed` controls which documents are sampled for an extra copy.
    """

    weights: Sequence[float] | Mapping[str, float] = (3, 1, 2)
    budget: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative."
            )


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Resample `docs` to match the target mixture, preserving all columns.

    Each document is emitted floor(rate) times, plus once more if the normalized hash of its id and text is below
    the fractional part of its source's rate. Sampling is therefore deterministic under any partitioning, and
    duplicate rows get the same number of copies. Each source meets its target in expectation, with a variance of
    fraction * (1 - fraction) times the sum of its squared document sizes.

    A null source is treated as its own source, and null ids are hashed like other ids. Null or empty texts have
    size 0 and are sampled at their source's rate; sources with no words are dropped. Long texts are never
    truncated. Empty input returns an empty result.
    """
    rates = compute_source_rates(_sizes(docs), mixture)
    return _resample_rows(
        _with_rates(docs.select(pack_row(), *_keys()), rates), mixture.seed
    ).select("row.*")


def mix_ledger(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Report how `mix_sources` samples each row of `docs`, including dropped rows.

    Counts are aggregated from the resampled rows, which here carry a word count instead of the text.
    Returns `doc_id`, `size`, the source's `source_size` and `target`, the number of words emitted (`taken`), the
    number of `copies`, and the source's `rate`.
    """
    sizes = _sizes(docs)
    sizes_with_rates = _with_rates(sizes, compute_source_rates(sizes, mixture))
    resampled = _resample_rows(sizes_with_rates, mixture.seed)
    sample_counts = resampled.groupBy("row_id").agg(
        F.sum("size").alias("taken"), F.count("*").alias("copies")
    )
    report = sizes_with_rates.join(sample_counts, "row_id", "left").fillna(
        0, ["taken", "copies"]
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate"
    )


def compute_source_rates(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute `source_docs`, `source_size`, `target` and the sampling `rate` for each `source_key`."""
    agg_exprs = F.count("*").alias("source_docs"), F.sum("size").alias("source_size")
    sources = _with_weights(
        sizes.groupBy("source_key", "source").agg(*agg_exprs), mixture.weights
    )
    capacity = F.col("source_size") * float(mixture.max_repeats)
    target = F.least(
        capacity,
        F.col("weight") * _solve_words_per_weight(sources, capacity, mixture.budget),
    )
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    rates = sources.select(
        "source_key",
        "source_docs",
        "source_size",
        target.alias("target"),
        rate.alias("rate"),
    )
    return materialize(rates)


def _keys() -> list[Column]:
    return [
        fixed_size_key(F.col("source")).alias("source_key"),
        F.xxhash64("doc_id", "text").alias("doc_hash"),
    ]


def _sizes(docs: DataFrame) -> DataFrame:
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    row_id = F.monotonically_increasing_id().alias("row_id")
    return materialize(
        docs.select(row_id, "doc_id", "source", *_keys(), word_count.alias("size"))
    )


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | Mapping[str, float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source_weight = F.try_element_at(
            nested_literal(dict(weights), "map<string, double>"), F.col("source")
        )
        return materialize(
            sources.withColumn("weight", F.coalesce(source_weight, F.lit(0.0)))
        )
    ranked = with_global_row_number(sources, [F.asc_nulls_last("source")], "position")
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(nested_literal(list(weights), "array<double>"), weight_index)
    )


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, budget: float
) -> float:
    """Solve for the words per unit of weight at which the allocations, capped at `capacity`, sum to the budget.

    Uses water-filling: each iteration redistributes the remaining budget across the uncapped sources. The level
    increases monotonically and converges when no further source reaches its cap.
    """
    level = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * level
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _with_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    if rates.count() <= MAX_BROADCAST_SOURCES:
        return df.join(F.broadcast(rates), "source_key")
    return skew_join(
        df, rates, ["source_key"], spread_by="doc_hash", size="source_docs"
    )


def _resample_rows(df: DataFrame, seed: int) -> DataFrame:
    """Emit each row floor(`rate`) times, plus one more with probability equal to the rate's fractional part."""
    seeded_hash = F.xxhash64(F.lit(seed).cast("bigint"), "doc_hash")
    uniform_draw = F.shiftrightunsigned(seeded_hash, 64 - _UNIFORM_BITS) / float(
        2**_UNIFORM_BITS
    )
    n_copies = F.floor("rate").cast("int") + (uniform_draw < F.col("rate") % 1).cast(
        "int"
    )
    return df.withColumn("copy", F.explode(F.array_repeat(F.lit(True), n_copies))).drop(
        "copy"
    )

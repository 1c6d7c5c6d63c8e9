"""Nearest neighbour search over venue mixes: exact within groups, or approximate across the whole dataset.

Both searches sort the mixes so that similar ones fall into the same bounded block, and compute a block's distances
with one matrix product. A task emits only the top matches for each mix, never all pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.operators.mixes import VECTOR_COLUMNS
from areascope.operators.ranking import top_per_group, with_global_row_number
from areascope.operators.skew import skew_join
from areascope.operators.vectors import Centres, MixMatrix
from areascope.runtime import group_without_coalescing, materialize, shuffle_partitions

EXACT_BLOCK = 2048
# Groups up to this size are not worth splitting into blocks.
MAX_WHOLE_GROUP = 2 * EXACT_BLOCK
# A block is compared with this many others (one slab) at a time, which bounds memory use for any group size.
BLOCKS_PER_SLAB = 16
APPROXIMATE_BLOCK_SIZE = 768
MIN_ORDERINGS = 6

# Distances are scaled and rounded to integers for ranking, so they are compared to nine decimal places.
_DISTANCE_SCALE = 1e9
# Squared distances below this are treated as floating-point error between equal vectors.
_FLOAT_TOLERANCE = 1e-14
_NO_MATCH = np.iinfo(np.int64).max
_QUERY_BATCH_SIZE = 256
_MATCHES_SCHEMA = "id bigint, other bigint, distance double"


def find_nearest_mixes(
    mixes: DataFrame,
    key: str,
    group: str,
    count: int,
    price: Column | None = None,
    budget: Column | None = None,
) -> DataFrame:
    """Find each mix's exact `count` nearest neighbours in its group, as `rank_no`, `other_code` and `mix_distance`.

    Ties are broken by lowest key. If `price` and `budget` are given, candidates must be priced within the query's
    budget. Small groups are searched in one task, and larger ones block by block.
    `mixes` is read several times, so it should be materialised.
    """
    rows = _prepare_search_input(
        mixes, key, F.col(group).alias("group"), price=price, budget=budget
    )
    large_groups = (
        rows.groupBy("group")
        .agg((F.count("*") > MAX_WHOLE_GROUP).alias("large"))
        .filter("large")
    )
    if large_groups.isEmpty():
        return _ranked(_search_blocks(rows, ["group"], count), key, count)
    flagged = materialize(
        skew_join(rows, large_groups, ["group"], "left", spread_by="id")
    )
    small_group_matches = _search_blocks(
        flagged.filter("large IS NULL"), ["group"], count
    )
    return _ranked(
        small_group_matches.unionByName(
            _search_large_groups(flagged.filter("large"), count)
        ),
        key,
        count,
    )


def find_approximate_nearest_mixes(
    mixes: DataFrame, key: str, count: int, min_orderings: int = MIN_ORDERINGS
) -> DataFrame:
    """Find `count` approximate nearest neighbours for each mix, with their exact distances.

    Mixes are sorted by their top categories several times, each with different category weights, so neighbours
    separated in one ordering can share a block in another. Blocks are of equal size regardless of data skew.
    More blocks separate more neighbours, so the number of orderings grows logarithmically with the block count.
    """
    rows = materialize(_prepare_search_input(mixes, key))
    num_rows = rows.count()
    num_blocks = math.ceil(num_rows / max(APPROXIMATE_BLOCK_SIZE, 4 * count))
    num_orderings = max(min_orderings, num_blocks.bit_length()) if num_blocks > 1 else 1
    replicated = rows.withColumn(
        "ordering", F.explode(F.sequence(F.lit(1), F.lit(num_orderings)))
    )
    keyed = replicated.select(
        "id",
        "ordering",
        _top_categories_sort_key().alias("lead"),
        F.xxhash64(*VECTOR_COLUMNS).alias("vector"),
    )
    numbered = with_global_row_number(
        materialize(keyed), ["ordering", "lead", "vector", "id"], "position"
    )
    members = numbered.selectExpr(
        "id", f"(position - 1) * {num_blocks} div {max(num_rows, 1)} AS block"
    ).join(rows, "id")
    matches = _search_blocks(members, ["block"], count).repartition("id")
    return _ranked(
        matches.groupBy("id", "other").agg(F.min("distance").alias("distance")),
        key,
        count,
    )


def _prepare_search_input(
    mixes: DataFrame,
    key: str,
    *extra_cols: Column,
    price: Column | None = None,
    budget: Column | None = None,
) -> DataFrame:
    """Select the columns that `_search` expects. Price and budget default to 0, which excludes no candidates."""
    constraints = {"price": price, "budget": budget, "bound": F.lit(math.inf)}
    constraint_cols = [
        (F.lit(0.0) if expr is None else expr).alias(name)
        for name, expr in constraints.items()
    ]
    return mixes.select(
        F.col(key).alias("id"), *VECTOR_COLUMNS, *constraint_cols, *extra_cols
    )


def _ranked(matches: DataFrame, key: str, count: int) -> DataFrame:
    nearest = top_per_group(
        matches,
        ["id"],
        [F.rint(F.col("distance") * _DISTANCE_SCALE), "other"],
        count,
        "rank_no",
    )
    return nearest.selectExpr(
        f"id AS {key}", "rank_no", "other AS other_code", "distance AS mix_distance"
    )


def _top_categories_sort_key() -> Column:
    """Build a sort key from 10-bit hashes of a mix's top six categories, with shares randomly scaled per ordering."""
    scaled = "zip_with(categories, shares, (c, s) -> struct(-s * exp(0.9 * hash(c, ordering) / 2147483648D), c))"
    bits = f"transform(slice(sort_array({scaled}), 1, 6), (entry, i) -> (xxhash64(entry.c) & 1023) << (50 - 10 * i))"
    return F.expr(f"aggregate({bits}, 0L, (lead, part) -> lead + part)")


def _search_blocks(rows: DataFrame, block: list[str], count: int) -> DataFrame:
    return group_without_coalescing(rows, *block).applyInArrow(
        lambda table: _search(table, table, count), _MATCHES_SCHEMA
    )


def _search_large_groups(rows: DataFrame, count: int) -> DataFrame:
    """Return a superset of each mix's nearest neighbours, for groups that span several blocks.

    Among duplicate mixes, only the first `count + 1` can appear as a match. Only those are searched, and the
    remaining duplicates reuse the matches of the last one.
    """
    dedup_keys = ["group", *VECTOR_COLUMNS, "price", "budget"]
    candidates = top_per_group(rows, dedup_keys, ["id"], count + 1, "copy_no")
    keyed = candidates.withColumn(
        "top", F.array_max(F.arrays_zip("shares", "categories"))
    )
    numbered = with_global_row_number(
        keyed, ["group", "top.categories", "top.shares", "id"], "position"
    )
    members = numbered.selectExpr(
        *dedup_keys, "id", "bound", f"position div {EXACT_BLOCK} AS block"
    )
    matches = materialize(_search_across_blocks(members, count))

    representatives = numbered.filter(F.col("copy_no") > count).select(
        *dedup_keys, F.col("id").alias("stand_in")
    )
    duplicates = (
        skew_join(rows, representatives, dedup_keys, spread_by="id")
        .filter("id > stand_in")
        .select("id", "stand_in")
    )
    reused_matches = skew_join(
        duplicates,
        matches.withColumnRenamed("id", "stand_in"),
        ["stand_in"],
        spread_by="id",
    )
    return matches.unionByName(reused_matches.drop("stand_in"))


def _search_across_blocks(members: DataFrame, count: int) -> DataFrame:
    """Search each mix's own block, then only the other blocks that could contain a better match.

    The first search gives an upper bound on the neighbours' distance. Another block is pruned unless its
    bounding box is within that bound and its minimum price is within the mix's budget.
    """
    block_keys = ["group", "block"]
    local_matches = materialize(_search_blocks(members, block_keys, count))
    bounds = local_matches.groupBy("id").agg(
        F.when(F.count("*") == count, F.max("distance") + 2 / _DISTANCE_SCALE).alias(
            "bound"
        )
    )
    queries = (
        members.drop("bound").join(bounds, "id", "left").fillna(math.inf, ["bound"])
    )
    return local_matches.unionByName(_search_other_blocks(queries, members, count))


def _search_other_blocks(
    queries: DataFrame, members: DataFrame, count: int
) -> DataFrame:
    """Route queries to other blocks by bounding box and search them. Each cogroup pairs one block with one slab."""
    block_keys = ["group", "block"]
    slab_size = BLOCKS_PER_SLAB
    boxes = materialize(_bounding_boxes(members))
    extent_aggs = F.min("block").alias("first"), F.max("block").alias("last")
    extents = materialize(
        boxes.groupBy("group").agg(
            *extent_aggs, (F.count("*") * EXACT_BLOCK).alias("size")
        )
    )

    def replicate_per_slab(rows: DataFrame) -> DataFrame:
        joined = skew_join(rows, extents, ["group"], spread_by="block", size="size")
        slabs = F.expr(
            f"explode(sequence(first div {slab_size}, last div {slab_size}))"
        )
        return joined.withColumn(
            "own_slab", F.expr(f"block div {slab_size}")
        ).withColumn("slab", slabs)

    slab_blocks_sql = f"sequence(greatest(slab * {slab_size}, first), least((slab + 1) * {slab_size} - 1, last))"
    target_boxes = (
        replicate_per_slab(boxes)
        .repartition(shuffle_partitions(boxes.sparkSession), *block_keys, "slab")
        .withColumnsRenamed({"group": "owner", "block": "target"})
        .withColumn("source", F.explode(F.expr(slab_blocks_sql)))
        .filter("source != target")
    )
    slab_queries = replicate_per_slab(queries).select(
        *queries.columns, "own_slab", "slab"
    )
    routing_groups = group_without_coalescing(
        slab_queries, *block_keys, "slab"
    ).cogroup(group_without_coalescing(target_boxes, "owner", "source", "own_slab"))
    routed_queries = group_without_coalescing(
        routing_groups.applyInArrow(_route, slab_queries.schema.toNullable()),
        *block_keys,
        "own_slab",
    )
    search_groups = routed_queries.cogroup(
        group_without_coalescing(replicate_per_slab(members), *block_keys, "slab")
    )
    return search_groups.applyInArrow(
        lambda query_table, candidates: _search(query_table, candidates, count),
        _MATCHES_SCHEMA,
    )


def _bounding_boxes(members: DataFrame) -> DataFrame:
    """Compute each block's minimum price and the minimum and maximum share of each of its categories."""

    def compute_bounding_box(table: pa.Table) -> pa.Table:
        matrix = MixMatrix.of(table)
        shares = matrix.dense()
        return pa.table(
            {
                "group": table["group"][:1],
                "block": table["block"][:1],
                "price": [table["price"].to_numpy().min()],
                "categories": pa.array([matrix.categories], pa.list_(pa.string())),
                "limits": pa.array(
                    [np.concatenate([shares.min(axis=0), shares.max(axis=0)])],
                    pa.list_(pa.float64()),
                ),
            }
        )

    key_schema = members.select("group", "block").schema.toNullable().toDDL()
    schema = (
        f"{key_schema}, price double, categories array<string>, limits array<double>"
    )
    return members.groupBy("group", "block").applyInArrow(compute_bounding_box, schema)


def _route(queries: pa.Table, boxes: pa.Table) -> pa.Table:
    """Replicate each query to every other block that could contain a better match."""
    matrix = MixMatrix.of(queries)
    bounds = queries["bound"].to_numpy()
    budgets = queries["budget"].to_numpy()
    routed = [queries[:0]]
    for box in boxes.to_pylist():
        limits = Centres(
            [0, 1],
            box["categories"],
            np.reshape(box["limits"], (2, len(box["categories"]))),
        )
        lower, upper = limits.over(matrix.categories)[:, matrix.columns]
        # An absent category contributes its squared lower limit; each stored share replaces that term with its own.
        corrections = (matrix.values - matrix.values.clip(lower, upper)) ** 2 - lower**2
        squared_distances = (
            matrix.row_sums(corrections) + (limits.weights[0] ** 2).sum()
        )
        eligible = queries.filter(
            (squared_distances <= bounds**2 + _FLOAT_TOLERANCE)
            & (budgets >= box["price"])
        )
        targets = pa.array(np.full(eligible.num_rows, box["target"]))
        routed.append(
            eligible.set_column(
                eligible.column_names.index("block"), eligible.field("block"), targets
            )
        )
    return pa.concat_tables(routed)


def _search(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Return each query's `count` nearest candidates within its `budget` and distance `bound`, excluding itself."""
    candidates = candidates.sort_by("id")
    candidate_matrix = MixMatrix.of(candidates)
    candidate_ids = candidates["id"].to_numpy()
    prices = candidates["price"].to_numpy()
    dense_candidates = Centres(
        candidate_ids.tolist(), candidate_matrix.categories, candidate_matrix.dense()
    )
    count = min(count, len(candidate_ids))
    matches = [
        pa.table(
            {
                "id": candidate_ids[:0],
                "other": candidate_ids[:0],
                "distance": np.empty(0),
            }
        )
    ]
    for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        query_matrix = MixMatrix.of(batch)
        query_ids = batch["id"].to_numpy()
        squared_distances = dense_candidates.squared_distances(query_matrix)
        squared_distances[squared_distances < _FLOAT_TOLERANCE] = 0
        # Pack distance and position into one integer, so that a partial sort also breaks ties by id.
        sort_keys = np.rint(np.sqrt(squared_distances) * _DISTANCE_SCALE).astype(
            np.int64
        ) * len(candidate_ids) + np.arange(len(candidate_ids))
        sort_keys[
            (query_ids[:, None] == candidate_ids)
            | (prices > batch["budget"].to_numpy()[:, None])
        ] = _NO_MATCH
        top_keys = np.partition(sort_keys, count - 1, axis=1)[:, :count]

        rows, ranks = np.nonzero(top_keys != _NO_MATCH)
        columns = top_keys[rows, ranks] % len(candidate_ids)
        categories = sorted({*query_matrix.categories, *candidate_matrix.categories})
        distances = np.linalg.norm(
            query_matrix.over(categories, rows)
            - candidate_matrix.over(categories, columns),
            axis=1,
        )
        pairs = pa.table(
            {
                "id": query_ids[rows],
                "other": candidate_ids[columns],
                "distance": distances,
            }
        )
        matches.append(pairs.filter(distances <= batch["bound"].to_numpy()[rows]))
    return pa.concat_tables(matches)

"""Fit a separate k-means model per group, for any number of groups of any size.

Total model size grows with the data, so each group's fit state stays in a DataFrame and goes through the same
stages as any other fit. Groups are split into bounded chunks (`pieces`), which are scanned in parallel and merged
after each pass. A single-chunk group needs no synchronisation, so it runs all its passes in one task.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from areascope.operators.lloyd import Stage, Vectors
from areascope.operators.mixes import VECTOR_COLUMNS
from areascope.operators.seeding import distinct_vectors, create_initial_stage
from areascope.operators.skew import skew_join
from areascope.operators.vectors import nearest_column
from areascope.runtime import group_without_coalescing, materialize

VECTORS_PER_PIECE = 20_000


def cluster_each_group(
    mixes: DataFrame, group: str, key: str, k: int, seed: int
) -> DataFrame:
    """Return each mix's group, key, vector and `cluster`. Each group's clusters are numbered from 0 by lowest key."""
    mixes = materialize(mixes.select(group, key, *VECTOR_COLUMNS))
    initial_stage = create_initial_stage([k], seed)
    vectors = materialize(distinct_vectors(mixes, [group]))
    group_sizes = vectors.groupBy(group).agg(F.count("*").alias("size"))
    large_groups = materialize(
        group_sizes.withColumn(
            "pieces", F.ceil(F.col("size") / VECTORS_PER_PIECE)
        ).where("pieces > 1")
    )
    chunked = skew_join(
        vectors, large_groups, [group], "left", spread_by="hash", size="size"
    )
    chunked = chunked.select(*vectors.columns, F.pmod("hash", "pieces").alias("piece"))
    schema = chunked.schema.toNullable().add("cluster", "integer")

    small_groups = group_without_coalescing(chunked.where("piece IS NULL"), group)
    labelled = small_groups.applyInArrow(
        lambda table: _finish_fit_locally(table, initial_stage), schema
    )
    if not large_groups.isEmpty():
        pieces = materialize(chunked.where("piece IS NOT NULL"))
        fit_states = _fit_in_passes(
            pieces,
            large_groups.withColumn("stage", F.lit(cloudpickle.dumps(initial_stage))),
            group,
        )
        cogrouped = _cogroup_with_fits(pieces, fit_states, group)
        labelled = labelled.union(
            cogrouped.applyInArrow(
                lambda table, state: _finish_fit_locally(
                    table, _deserialize_stage(state)
                ),
                schema,
            )
        )
    labelled = skew_join(
        mixes,
        materialize(labelled),
        [group, *VECTOR_COLUMNS],
        spread_by=key,
        size="weight",
    )
    return _renumber_clusters(materialize(labelled), group, key)


def _finish_fit_locally(table: pa.Table, stage: Stage) -> pa.Table:
    """Run any remaining passes on these vectors alone, then add each vector's nearest centre as `cluster`."""
    vectors = Vectors.of(table)
    while stage.models is None:
        stage = stage.advance(stage.scan(vectors))
    (model,) = stage.models.values()
    return table.append_column(
        "cluster",
        [nearest_column(model.squared_distances(vectors.matrix)).astype(np.int32)],
    )


def _fit_in_passes(pieces: DataFrame, fit_states: DataFrame, group: str) -> DataFrame:
    """Advance the `stage` of each group in `fit_states` until its model is fitted."""

    def scan_chunk(table: pa.Table, state: pa.Table) -> pa.Table:
        stage = _deserialize_stage(state)
        return state.append_column(
            "summary", [[stage.pack(stage.scan(Vectors.of(table)))]]
        )

    def advance_stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            stage = _deserialize_stage(batch)
            merged = [
                stage.merge_all(
                    [*merged, *map(stage.unpack, batch["summary"].to_pylist())]
                )
            ]
        stage = stage.advance(*merged)
        columns = {group: batch["owner"][:1], "pieces": batch["pieces"][:1]}
        yield pa.record_batch(
            columns
            | {"stage": [cloudpickle.dumps(stage)], "done": [stage.models is not None]}
        )

    group_type = dict(fit_states.dtypes)[group]
    finished = []
    summary_schema = (
        f"owner {group_type}, share bigint, pieces bigint, stage binary, summary binary"
    )
    state_schema = f"{group} {group_type}, pieces bigint, stage binary, done boolean"
    while not fit_states.isEmpty():
        summaries = _cogroup_with_fits(pieces, fit_states, group).applyInArrow(
            scan_chunk, summary_schema
        )
        fit_states = materialize(
            group_without_coalescing(summaries, "owner").applyInArrow(
                advance_stage, state_schema
            )
        )
        finished.append(fit_states.where("done"))
        fit_states = fit_states.where("NOT done")
    return reduce(DataFrame.union, finished)


def _cogroup_with_fits(
    pieces: DataFrame, fit_states: DataFrame, group: str
) -> PandasCogroupedOps:
    """Cogroup each chunk of the groups in `fit_states` with a copy of its group's fit state."""
    replicated = fit_states.selectExpr(
        f"{group} AS owner",
        "explode(sequence(0, pieces - 1)) AS share",
        "pieces",
        "stage",
    )
    matched = pieces.join(
        replicated.select("owner", "share").toDF(group, "piece"),
        [group, "piece"],
        "left_semi",
    )
    by_chunk = group_without_coalescing(matched.select(*pieces.columns), group, "piece")
    return by_chunk.cogroup(group_without_coalescing(replicated, "owner", "share"))


def _deserialize_stage(state: pa.Table | pa.RecordBatch) -> Stage:
    return cloudpickle.loads(state["stage"][0].as_py())


def _renumber_clusters(labelled: DataFrame, group: str, key: str) -> DataFrame:
    cluster_stats = labelled.groupBy(group, "cluster").agg(
        F.min(key).alias("lowest"), F.count("*").alias("size")
    )
    cluster_numbers = cluster_stats.withColumn(
        "number", F.row_number().over(Window.partitionBy(group).orderBy("lowest")) - 1
    )
    joined = skew_join(
        labelled,
        materialize(cluster_numbers),
        [group, "cluster"],
        spread_by=key,
        size="size",
    )
    return joined.select(group, key, *VECTOR_COLUMNS, F.col("number").alias("cluster"))

"""Euclidean k-means over venue mixes: fitting, refitting, labelling, and converting models to and from tables.

MLlib's DataFrame API supports neither custom initial centres nor multiple initialisations, and its labels depend
on partitioning. This module instead runs one Spark job per pass over all mixes, first to sample initial centres
(`seeding`) and then to refine them (`lloyd`). Only model-sized summaries are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.values import create_literal_df
from areascope.operators.lloyd import MAX_PASSES, LloydStage, LloydRun, Stage
from areascope.operators.mixes import VECTOR_COLUMNS
from areascope.operators.seeding import distinct_vectors, create_initial_stage
from areascope.operators.vectors import Centres, MixMatrix, nearest_column
from areascope.runtime import collect_bounded, materialize

# A model has one weight per cluster and category, regardless of the number of areas, and is sent to every task.
MAX_MODEL_WEIGHTS = 2_000_000
# Maximum number of task summaries collected to the driver. Above this, they are first tree-aggregated with this fan-in.
SUMMARIES_AT_ONCE = 32


def load_centres(df: DataFrame) -> Centres:
    """Load a model from rows of `cluster_no`, `category` and `weight`. Missing and non-finite weights become 0."""
    entries = df.select("cluster_no", "category", "weight")
    return Centres.from_entries(
        collect_bounded(entries, MAX_MODEL_WEIGHTS, "weights in the model")
    )


def centres_to_df(spark: SparkSession, centres: Centres) -> DataFrame:
    """Convert a model to a DataFrame with the schema that `load_centres` expects."""
    return create_literal_df(
        spark, centres.entries(), "cluster_no int, category string, weight double"
    )


def nearest_centre(centres: Centres) -> Column:
    """Return a struct of the mix's nearest `cluster` and its `squared_distance`, or null if there are no centres."""
    result_type = "struct<cluster: int, squared_distance: double>"
    if not centres.clusters:
        return F.lit(None).cast(result_type)

    @F.arrow_udf(result_type)
    def find_nearest(categories: pa.Array, shares: pa.Array) -> pa.Array:
        distances = centres.squared_distances(MixMatrix(categories, shares))
        nearest = nearest_column(distances)
        columns = [
            np.array(centres.clusters, np.int32)[nearest],
            distances[np.arange(len(nearest)), nearest],
        ]
        return pa.StructArray.from_arrays(columns, ["cluster", "squared_distance"])

    return find_nearest(*VECTOR_COLUMNS)


def with_cluster(mixes: DataFrame, centres: Centres) -> DataFrame:
    """Add each mix's nearest `cluster` and its `squared_distance`. Return no rows if the model has no centres."""
    labelled = mixes.withColumn("_nearest", nearest_centre(centres)).select(
        *mixes.columns, "_nearest.*"
    )
    return labelled if centres.clusters else labelled.limit(0)


def fit(mixes: DataFrame, k: int, seed: int) -> Centres:
    """Fit k centres, or one per distinct mix if there are fewer than k. No cluster is empty."""
    return fit_for_each_k(mixes, [k], seed)[k]


def fit_for_each_k(
    mixes: DataFrame, k_values: Sequence[int], seed: int
) -> dict[int, Centres]:
    """Fit a model for each of `k_values`, sharing passes over the data."""
    stage, runner = create_initial_stage(k_values, seed), SparkPassRunner(
        distinct_vectors(mixes)
    )
    while stage.models is None:
        summary = runner.summarise(stage)
        if summary is None:
            return dict.fromkeys(k_values, Centres.from_entries([]))
        stage = stage.advance(summary)
    return {k: stage.models[k] for k in k_values}


def refine_centres(
    mixes: DataFrame, start: Centres, max_passes: int = MAX_PASSES
) -> tuple[Centres, Centres]:
    """Run Lloyd's algorithm from `start` until no label changes. Empty clusters keep their centres.

    Returns the centres that produced the final labels, and the cluster means under those labels. They differ only if
    `max_passes` is reached before convergence.
    """
    runner = SparkPassRunner(distinct_vectors(mixes))
    previous = None
    current = start
    for _ in range(max_passes if start.clusters else 0):
        summary = runner.summarise(
            LloydStage([LloydRun(len(start.clusters), current, previous)], {})
        )
        if summary is None:
            break
        previous = current
        current = summary[0].means(current)
        if not summary[0].moved:
            break
    return previous or start, current


class SparkPassRunner:
    """Runs each pass over a DataFrame of mixes as one Spark job."""

    def __init__(self, vectors: DataFrame):
        self._vectors = materialize(vectors)
        self._partitions = self._vectors.rdd.getNumPartitions()

    def summarise(self, stage: Stage) -> Any:
        """Compute the stage's summary over all mixes, or return None if the input is empty."""

        def merge_to_batch(summaries: Iterable) -> Iterator[pa.RecordBatch]:
            if (merged := stage.merge_all(summaries)) is not None:
                yield pa.record_batch({"summary": [stage.pack(merged)]})

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return merge_to_batch(stage.scan(stage.read(batch)) for batch in batches)

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return merge_to_batch(
                stage.unpack(summary)
                for batch in batches
                for summary in batch["summary"].to_pylist()
            )

        summaries, num_partitions = (
            self._vectors.mapInArrow(scan_partition, "summary binary"),
            self._partitions,
        )
        while num_partitions > SUMMARIES_AT_ONCE:
            num_partitions = math.ceil(num_partitions / SUMMARIES_AT_ONCE)
            summaries = summaries.repartition(num_partitions).mapInArrow(
                merge_partition, "summary binary"
            )
        return stage.merge_all(stage.unpack(row.summary) for row in summaries.collect())

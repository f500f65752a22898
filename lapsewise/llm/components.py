"""Distributed connected components for graphs of any size.

Each task first contracts its own bounded partition of edges. Large-star and small-star steps then
merge the local components (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC
2014). Each step is an aggregation and a join that Spark can split, so node degree is not limited.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.joins import join_lookup
from lapsewise.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum id in its connected component.

    ``edges`` must have two columns of integer ids. Root nodes have no row of their own.
    """
    endpoints = [F.col(name).cast("long") for name in edges.columns]
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    partitioned = edges.repartition(edges.count() // edges_per_task + 1)
    edges = materialize(
        partitioned.mapInArrow(_contract_local_components, "node long, root long"),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each component within a partition into a star rooted at its minimum node id."""
    edge_arrays = [np.column_stack([batch["node"], batch["root"]]) for batch in batches]
    if not edge_arrays:
        return
    ids, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(ids))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    non_root_mask = ids[roots] != ids
    yield pa.record_batch(
        {"node": ids[non_root_mask], "root": ids[roots][non_root_mask]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("edges")
    )
    return degrees.where("has_root = 1 AND edges > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_lookup(edges, _min_neighbours(edges), "node")
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))

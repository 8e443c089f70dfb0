"""Compute connected components at scale by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.rows import salted_join
from ledgercast.sources.folders import materialize

# With 64-bit node ids, this many edges take 16 MB.
EDGES_PER_TASK = 2**20


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by an edge in columns ``a`` and ``b``.

    Each component is identified by one of its nodes. Each iteration merges every node into its lowest-hash neighbour,
    which roughly halves even a path graph, so the iteration count is logarithmic in component size. Each iteration
    is materialized to shared storage, and salted joins spread the edges of high-degree nodes across tasks.

    An iteration costs a dozen shuffles regardless of graph size, so the last ``edges_per_task`` edges are resolved
    by union-find in a single task. This threshold does not affect component membership. Edges with a null endpoint
    are ignored, and empty input returns no rows.
    """
    if edges_per_task < 1:
        raise ValueError("edges_per_task must be at least 1")
    edges = materialize(_deduplicate_edges(links), "edges")
    merges = []
    while (num_edges := edges.count()) > edges_per_task:
        num_tasks = max(
            num_edges // edges_per_task,
            links.sparkSession.sparkContext.defaultParallelism,
        )
        merges.append(
            materialize(
                _find_min_hash_neighbours(edges, seed=len(merges)).coalesce(num_tasks),
                "leaders",
            )
        )
        for endpoint, other in ("ab", "ba"):
            relabelled = salted_join(
                edges,
                merges[-1].withColumnRenamed("node", endpoint),
                [endpoint],
                spread_by=other,
            )
            edges = relabelled.select(F.col("component").alias(endpoint), other)
        edges = materialize(_deduplicate_edges(edges).coalesce(num_tasks), "edges")

    components = edges.coalesce(1).mapInArrow(
        _union_find, edges.toDF("node", "component").schema
    )
    for merge in reversed(merges):
        joined = salted_join(
            merge,
            components.toDF("component", "final"),
            ["component"],
            spread_by="node",
            how="left",
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""
    min_hash_node = F.expr(f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64(F.lit(seed), "offer")).alias("component")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find a partition's components, linking all roots to their lowest neighbour each round until no edges remain."""
    columns = [
        column
        for chunks in zip(*(batch.columns for batch in batches))
        for column in chunks
    ]
    if not columns:
        return
    encoded = pa.concat_arrays(columns).dictionary_encode()
    nodes = encoded.dictionary
    endpoints = encoded.indices.to_numpy().reshape(2, -1)
    roots = np.arange(len(nodes), dtype=endpoints.dtype)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges are rows of `node` and `root`, with the smaller ID as `root`. Each step rewires edges towards
the minimum ID of their component and never increases the edge count. The number of steps is
logarithmic in the component size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, struct, when

from tablelearn.llm.batches import chunk_by_size
from tablelearn.llm.frames import SaltedGroups
from tablelearn.storage import materialize

EDGE_SCHEMA = "node long, root long"

# Number of edges that a task buffers and simplifies at a time.
MAX_BUFFERED_EDGES = 1 << 20


def local_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to one edge from each non-root node to its component's minimum ID."""
    ids, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": ids, "root": ids[root]}).filter(
        root != np.arange(len(ids))
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(batches, len, MAX_BUFFERED_EDGES):
            batch = pa.concat_batches(chunk)
            yield local_star_edges(batch["node"].to_numpy(), batch["root"].to_numpy())

    return materialize(edges.distinct().mapInArrow(simplify_partition, EDGE_SCHEMA))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("node"), col("root").alias("other"))
    reverse = struct(col("root").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(forward, reverse)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    groups = SaltedGroups(edges, "node", "other")
    return groups.attach(groups.agg(F.min(least("node", "other")).alias("root")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum ID among the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges))
    return neighbours.where(col("other") > col("node")).select(
        col("other").alias("node"), "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum ID among them."""
    neighbours = _with_min_neighbour(edges.withColumnRenamed("root", "other"))
    rewired_node = when(col("other") == col("root"), col("node")).otherwise(
        col("other")
    )
    return neighbours.select(rewired_node.alias("node"), "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    min_max_aggs = F.min("other").alias("least"), F.max("other").alias("most")
    neighbour_bounds = _symmetrize_edges(edges).groupBy("node").agg(*min_max_aggs)
    return not neighbour_bounds.where(col("least") < least("node", "most")).count()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum ID in its connected component.

    `pairs` must have two columns of non-null integer IDs. Root nodes have no output row of their
    own. Every iteration ends with a reliable checkpoint.
    """
    edges = _simplify_edges(pairs.toDF("node", "root"))
    while not _is_star_forest(edges):
        edges = _simplify_edges(_small_star(_large_star(edges)))
    return edges

"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from barolake import schemas
from barolake.frames import materialize
from barolake.operators.joins import lookup_join
from barolake.session import register_module_by_value

register_module_by_value(__name__)

# Number of Arrow batches a task holds in memory at once (one million edges by default).
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative node as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration hashes the nodes with a new seed and merges each into its
    lowest-hash neighbour, so any graph converges in a logarithmic number of iterations. Here, all
    nodes connected within a chunk of edges count as neighbours. Node IDs can be numbers or strings;
    if adjacent nodes sort close together, two or three iterations suffice. Each iteration is
    materialized to shared storage.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges)
    while not edges.isEmpty():
        representatives = materialize(_find_representatives(edges, seed=len(mappings)))
        mappings.append(representatives)
        edges = materialize(_contract_edges(edges, representatives))

    # Later mappings are smaller, so propagate labels from the last iteration back to the first.
    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for representatives in reversed(mappings):
        joined = lookup_join(
            representatives,
            labels.withColumnRenamed("node", "leader"),
            ["leader"],
            "left",
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType
    return (
        edges.repartitionByRange("a")
        .sortWithinPartitions("a")
        .withColumns(
            {f"draw_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
        )
        .mapInArrow(
            _find_chunk_representatives,
            schemas.schema_of(node=node_type, leader=node_type, draw=schemas.LONG),
        )
        .groupBy("node")
        .agg(min_by("leader", "draw").alias("leader"))
    )


def _find_chunk_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node in its connected component within each chunk."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints, hashes = (
            pa.concat_arrays(
                [batch[prefix + endpoint] for endpoint in "ab" for batch in chunk]
            )
            for prefix in ("", "draw_")
        )
        # Sort before dictionary encoding so that node indices follow hash order.
        hash_order = np.argsort(hashes.to_numpy())
        nodes = endpoints.take(hash_order).dictionary_encode()
        node_indices = np.empty(len(endpoints), dtype=np.int32)
        node_indices[hash_order] = nodes.indices.to_numpy()
        node_hashes = np.empty(len(nodes.dictionary), dtype=np.int64)
        node_hashes[node_indices] = hashes.to_numpy()
        roots = label_local_components(
            *np.split(node_indices, 2), len(nodes.dictionary)
        )
        columns = [
            nodes.dictionary,
            nodes.dictionary.take(roots),
            pa.array(node_hashes[roots]),
        ]
        yield pa.record_batch(columns, names=["node", "leader", "draw"])


def label_local_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the lowest index in its component, using hooking and pointer jumping."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(
            edges.withColumnRenamed(endpoint, "node"), representatives, ["node"]
        )
        edges = edges.drop("node").withColumnRenamed("leader", endpoint)
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )

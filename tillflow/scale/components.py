"""Connected components by randomised contraction.

Each iteration finds the local components of every chunk of edges independently, using the vertex
with the lowest hash as the root. Only roots advance to the next iteration, connected wherever two
local components share a vertex. Reseeding the hash shrinks even a long chain by a constant factor
per iteration, and a hub vertex appears only once per chunk regardless of its degree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import checkpoint_to_parquet

_EDGES_PER_CHUNK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``vertex`` in the edges (``a``, ``b``) to the root vertex of its ``component``.

    Vertices with no edge to another vertex are excluded.
    """
    window = Window.partitionBy("vertex").orderBy("root")
    root_columns = {
        "chosen": F.first("root").over(window),
        "place": F.row_number().over(window),
    }
    edges = checkpoint_to_parquet(_normalise_edges(edges))
    root_mappings = []
    while num_edges := edges.count():
        chunks = edges.coalesce(math.ceil(num_edges / _EDGES_PER_CHUNK))
        roots = _find_local_roots(chunks, seed=len(root_mappings))
        if num_edges <= _EDGES_PER_CHUNK:
            # With a single chunk, the local components are the global components.
            root_mappings.append(checkpoint_to_parquet(roots))
            break
        roots = checkpoint_to_parquet(roots.withColumns(root_columns))
        root_mappings.append(roots.where(F.col("place") == 1).select("vertex", "root"))
        edges = checkpoint_to_parquet(
            _normalise_edges(roots.select("root", "chosen").toDF("a", "b"))
        )

    # Compose the mappings in reverse so that each join is only as large as its own iteration.
    components = (root_mappings.pop() if num_edges else edges).toDF(
        "vertex", "component"
    )
    for roots in reversed(root_mappings):
        components = roots.join(
            components.toDF("root", "component"), "root", "left"
        ).select("vertex", F.coalesce("component", "root").alias("component"))
    return components


def find_min_roots(edges: np.ndarray, num_vertices: int) -> np.ndarray:
    """Return the lowest index reachable from each vertex. ``edges`` has one edge per column."""
    # Union-find: attach each edge's higher root to its lower root, then compress the paths.
    root = np.arange(num_vertices)
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.where(F.col("a") != F.col("b"))
    return non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _chunk_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Concatenate batches into chunks, flushing once ``_EDGES_PER_CHUNK`` rows are buffered."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _EDGES_PER_CHUNK:
            yield pd.concat(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pd.concat(buffer)


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return one row per ``vertex`` and edge chunk, with the ``root`` of its local component."""

    def find_partition_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _chunk_batches(batches):
            # Index the vertices in hash order.
            endpoints = np.concatenate([chunk.a, chunk.b])
            hash_order = np.argsort(np.concatenate([chunk.hash_a, chunk.hash_b]))
            vertices = pd.Index(endpoints[hash_order]).unique()
            root = find_min_roots(
                vertices.get_indexer(endpoints).reshape(2, -1), len(vertices)
            )
            yield pd.DataFrame({"vertex": vertices, "root": vertices[root]})

    hashes = {
        f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")
    }
    return edges.withColumns(hashes).mapInPandas(
        find_partition_roots, edges.toDF("vertex", "root").schema
    )

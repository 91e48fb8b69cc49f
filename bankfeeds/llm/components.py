"""Connected components that start from edges contracted within each task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankfeeds.llm.tables import save
from bankfeeds.operators.graph import connected_components

#: Edges that one task contracts.
TASK_EDGES = 1_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1, the smallest node reachable over the edges a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` (smallest id) for every node of ``src, dst`` (integers).

    Each task replaces up to a million edges by one edge from every node to the
    smallest it reaches over them.  One task's result is final; with more, the
    contracted edges, far fewer and in short paths, go through joins.
    """
    edges = save(edges.select("src", "dst"))
    tasks = -(-edges.count() // TASK_EDGES)

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
        if held:
            src, dst = (np.concatenate(side) for side in zip(*held, strict=True))
            nodes, place = np.unique(np.concatenate((src, dst)), return_inverse=True)
            label = smallest_reachable(place[:len(src)], place[len(src):], len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], ["node", "component"])

    stars = save(edges.repartition(max(1, tasks)).mapInArrow(contract, "node long, component long"))
    if tasks <= 1:
        return stars
    return connected_components(stars.select("node"), stars.select(F.col("node").alias("src"), F.col("component").alias("dst")))

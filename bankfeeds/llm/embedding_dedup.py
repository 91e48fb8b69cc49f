"""Near duplicates of embeddings: exact threshold pairs by dual traversal of cover trees.

Vectors of one label are dealt to cells around pivots, the top level of the
tree.  Pairs of cells that the covering radii and the threshold keep apart are
never compared.  For each other pair a task builds a cover tree per cell, with
radii that halve from level to level, and walks both at once, dropping node
pairs by the same bound.  Equal vectors are one vector with a count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankfeeds.llm.components import components, smallest_reachable
from bankfeeds.llm.tables import save

#: Vectors per cell that are aimed at, and the most pivots in all; with more vectors, cells grow.
CELL_ROWS = 2000
MOST_PIVOTS = 4096
LEAF_ROWS = 64
#: Added to bounds so that rounding never drops a pair.
SLACK = 1e-6


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Node:
    """Rows within ``radius`` of ``centre``; a leaf has no children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node]


def _distance(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (points @ centre), 0))


def cover_tree(points: np.ndarray, rows: np.ndarray, centre: int, scale: float = 2.0) -> Node:
    """A node over ``rows``; its children cover them with balls of half the scale."""
    away = _distance(points[rows], points[centre])
    node = Node(rows, points[centre], float(away.max()), [])
    if len(rows) <= LEAF_ROWS or node.radius < 1e-7:
        return node
    while scale / 2 >= node.radius:
        scale /= 2
    left, child = rows, centre
    while len(left):
        near = _distance(points[left], points[child]) <= scale / 2
        near |= left == child
        node.children.append(cover_tree(points, left[near], child, scale / 2))
        left = left[~near]
        child = left[0] if len(left) else -1
    small = [c for c in node.children if len(c.rows) < LEAF_ROWS // 4]
    if len(small) > 1:  # scattered vectors: one leaf for all is cheaper than one for each
        apart = np.concatenate([c.rows for c in small])
        spread = Node(apart, node.centre, float(_distance(points[apart], node.centre).max()), [])
        node.children = [c for c in node.children if len(c.rows) >= LEAF_ROWS // 4]
        for first in range(0, len(apart), 4 * LEAF_ROWS):
            part = apart[first:first + 4 * LEAF_ROWS]
            node.children.append(Node(part, node.centre, spread.radius, []))
    return node


def close_pairs(a: Node, b: Node, left: np.ndarray, right: np.ndarray, least: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs, one from each tree, with cosine ``least`` or more."""
    reach, out, todo = np.sqrt(2 - 2 * least) + SLACK, [], [(a, b)]
    while todo:
        x, y = todo.pop()
        if np.sqrt(max(0.0, 2 - 2 * float(x.centre @ y.centre))) > x.radius + y.radius + reach:
            continue
        if x.children and (not y.children or len(x.rows) >= len(y.rows)):
            todo += [(c, y) for c in x.children]
        elif y.children:
            todo += [(x, c) for c in y.children]
        else:
            i, j = np.nonzero(left[x.rows] @ right[y.rows].T >= least)
            if len(i):
                out.append((x.rows[i], y.rows[j]))
    return out


def _links(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """For each vector of a pair of cells: links to the other cell's vectors, and a vector it is connected with."""
    same = group["left"].iloc[0] == group["right"].iloc[0]
    group = group.sort_values("id", kind="stable").reset_index(drop=True)
    points = unit(np.stack(group["vector"].to_numpy()))
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    if same:
        first = second = np.arange(len(group))
    else:
        in_left = (group["cell"] == group["left"]).to_numpy()
        first, second = np.flatnonzero(in_left), np.flatnonzero(~in_left)
    counts, label = np.zeros(len(group), dtype=np.int64), np.arange(len(group))
    if len(first) and len(second):
        one = cover_tree(points, first, int(first[0]))
        other = one if same else cover_tree(points, second, int(second[0]))
        pairs = close_pairs(one, other, points, points, least)
        if pairs:
            a, b = (np.concatenate(c) for c in zip(*pairs, strict=True))
            a, b = a[a != b], b[a != b]
            np.add.at(counts, a, copies[b])
            if not same:
                np.add.at(counts, b, copies[a])
            label = smallest_reachable(a, b, len(group))
    return pd.DataFrame({"id": ids, "links": counts, "to": ids[label]})[(counts > 0)]


def near_duplicates(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Vectors with the same label link when their cosine is ``least`` or more;
    ``n_links`` counts the other rows linked directly and ``component_id`` is
    the smallest id reachable by links.  Rows without a label, and vectors that
    are null, empty, zero or hold a null or non-finite number, link with
    nothing.  All vectors of a label must have the same length.  Ids are
    integers; rows that repeat id and vector are linked copies.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    valid = rows.filter(usable).withColumn("same", F.xxhash64("label", "vector"))
    unique = save(valid.groupBy("label", "same").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))

    sizes = {r["label"]: r["count"] for r in unique.groupBy("label").count().collect()}
    total = max(1, sum(sizes.values()))
    share = min(1 / CELL_ROWS, MOST_PIVOTS / total)
    # The rows with the smallest hashes of each label; at least one of each.
    draw = F.pmod(F.xxhash64(F.lit("pivot"), "id"), F.lit(1 << 40)) / float(1 << 40)
    drawn = unique.select("label", "id", "vector", draw.alias("draw")).filter(F.col("draw") < share).collect()
    least_drawn = unique.groupBy("label").agg(F.min_by("vector", "id").alias("vector"), F.min("id").alias("id")).collect()
    pivots: dict = {}
    for r in [*least_drawn, *drawn]:
        pivots.setdefault(r["label"], {})[r["id"]] = r["vector"]
    shared = spark.sparkContext.broadcast({label: unit(np.array(list(p.values()))) for label, p in pivots.items()})

    def assign(batches):
        for batch in batches:
            cells, away = np.zeros(len(batch), dtype=np.int32), np.zeros(len(batch))
            for label, part in batch.reset_index(drop=True).groupby("label"):
                cosines = unit(np.stack(part["vector"].to_numpy())) @ shared.value[label].T
                cells[part.index] = cosines.argmax(axis=1)
                away[part.index] = np.sqrt(np.maximum(2 - 2 * cosines.max(axis=1), 0))
            yield batch.assign(cell=cells, away=away)[["label", "id", "copies", "vector", "cell", "away"]]

    kind = unique.schema["label"].dataType.simpleString()
    dealt = save(unique.select("label", "id", "copies", "vector").mapInPandas(
        assign, f"label {kind}, id long, copies long, vector array<double>, cell int, away double"))
    radius = {(r["label"], r["cell"]): r["r"] for r in dealt.groupBy("label", "cell").agg(F.max("away").alias("r")).collect()}
    meets = []
    for label, cell in radius:
        centres = shared.value[label]
        for other in range(len(centres)):
            if (label, other) in radius:
                apart = np.sqrt(max(0.0, 2 - 2 * float(centres[cell] @ centres[other])))
                if cell == other or apart <= radius[label, cell] + radius[label, other] + np.sqrt(2 - 2 * least) + SLACK:
                    meets.append((label, cell, min(cell, other), max(cell, other)))
    if meets:
        plan = spark.createDataFrame(meets, f"label {kind}, cell int, left int, right int")
        tasks = dealt.join(F.broadcast(plan), ["label", "cell"])
        found = save(tasks.select("label", "left", "right", "cell", "id", "copies", "vector").groupBy("label", "left", "right")
                     .applyInPandas(lambda g: _links(g, least), "id long, links long, to long"))
    else:
        found = spark.createDataFrame([], "id long, links long, to long")
    edges = found.select(F.col("id").alias("src"), F.col("to").alias("dst"))
    parts = components(edges)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = save(unique.select("label", "same", "id", "copies").join(counts, "id", "left")
                   .join(parts.withColumnRenamed("node", "id"), "id", "left")
                   .select(F.col("same"), F.col("label").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "id").alias("component_id")))
    linked = valid.join(classes, "same").select("vec_id", "n_links", "component_id")
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

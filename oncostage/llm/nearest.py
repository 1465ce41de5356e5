"""Nearest vectors from a forest of random-projection trees.

Each tree halves a bounded sample at the median of a random direction until its leaves are
small.  The trees are arrays of bounded size, which every task gets; every vector then finds its
leaf in each tree.  A query walks all trees through one priority queue, closest leaf first,
until the leaves hold enough vectors; their members are ranked by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that the trees are fitted to.
SAMPLE_ROWS = 20_000
TREES = 16
LEAF_ROWS = 256
#: Members of the leaves that a query visits, as a share of all vectors, and the least number of
#: them.  The trees overlap, so it meets about half as many different vectors.  Directions of
#: little structure need this much for nine of ten neighbours; clustered ones need far less.
SEARCHED_SHARE = 1.0
SEARCHED_ROWS = 10_000
#: Most rows of a leaf that meet in one task; fuller leaves are dealt out.
BLOCK_ROWS = 4_096


@dataclass
class Tree:
    """Nodes in order of creation.  A node with ``left`` -1 is a leaf."""

    directions: np.ndarray
    thresholds: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64)
        going = np.flatnonzero(self.left[at] >= 0)
        while len(going):
            node = at[going]
            above = np.einsum("ij,ij->i", vectors[going], self.directions[node]) > self.thresholds[node]
            at[going] = np.where(above, self.right[node], self.left[node])
            going = going[self.left[at[going]] >= 0]
        return at


def grow_tree(sample: np.ndarray, random: np.random.Generator, leaf_rows: int) -> Tree:
    directions, thresholds, left, right = [], [], [], []
    waiting = [(np.arange(len(sample)), -1, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        node = len(left)
        if parent >= 0:
            (right if side else left)[parent] = node
        direction, threshold = np.zeros(sample.shape[1]), 0.0
        left.append(-1)
        right.append(-1)
        if len(rows) > leaf_rows:
            a, b = sample[random.choice(rows, 2, replace=False)]
            norm = np.linalg.norm(a - b)
            direction = (a - b) / norm if norm else random.normal(size=sample.shape[1])
            heights = sample[rows] @ direction
            threshold = float(np.median(heights))
            above = heights > threshold
            if above.any() and not above.all():
                waiting += [(rows[above], node, 1), (rows[~above], node, 0)]
        directions.append(direction)
        thresholds.append(threshold)
    return Tree(np.array(directions), np.array(thresholds), np.array(left), np.array(right))


def closest_leaves(forest: list[Tree], sizes: list[np.ndarray], query: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """Leaves of all trees in the order of the largest step across a border that reaches them,
    until they hold ``enough`` members."""
    heights = [tree.directions @ query - tree.thresholds for tree in forest]
    queue = [(0.0, t, 0) for t in range(len(forest))]
    found, held = [], 0
    while queue and held < enough:
        step, t, node = heapq.heappop(queue)
        tree = forest[t]
        while tree.left[node] >= 0:
            height = heights[t][node]
            near, far = (tree.right, tree.left) if height > 0 else (tree.left, tree.right)
            heapq.heappush(queue, (max(step, abs(height)), t, int(far[node])))
            node = int(near[node])
        if sizes[t][node]:
            found.append((t, node))
            held += sizes[t][node]
    return found


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` in double precision, without null, zero and non-finite ones."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        embeddings.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
        .select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
        .where(finite & F.exists("vector", lambda x: x != 0))
    )


def _matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def nearest_vectors(
    embeddings: DataFrame, query_condition: str, k: int = 10, share: float = SEARCHED_SHARE, trees: int = TREES
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that fulfils ``query_condition`` the
    ``k`` others at the smallest Euclidean distance among those found, nearest first, ties to
    the smaller id.

    Unusable vectors (null, zero, or with null or non-finite parts) and those whose length is
    not the most frequent one of the sample take no part.  Repeated rows of an id count once."""
    spark = embeddings.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    vectors = usable_vectors(embeddings)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    lengths = pd.Series([len(v) for v in sample["vector"]], dtype=int)
    if lengths.empty:
        return spark.createDataFrame([], schema)
    dimension = int(lengths.mode()[0])
    vectors = vectors.where(F.size("vector") == dimension)
    fitted = _matrix(sample.filter(pa.array(lengths == dimension))["vector"], dimension)
    forest = [grow_tree(fitted, np.random.default_rng(t), LEAF_ROWS) for t in range(trees)]
    shared = spark.sparkContext.broadcast(forest)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch["vector"], dimension)
            leaves = np.stack([tree.leaves(matrix) for tree in shared.value], 1) if len(matrix) else np.zeros((0, 1))
            lists = pa.array(leaves.astype(np.int32).tolist(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], lists], ["vec_id", "vector", "leaves"])

    placed = vectors.mapInArrow(cells, "vec_id long, vector array<double>, leaves array<int>")
    placed = placed.select("vec_id", "vector", F.posexplode("leaves").alias("tree", "leaf"))
    # One number for each leaf of the forest: bounded by the sample, not by the table.
    sizes = [np.zeros(len(tree.left), np.int64) for tree in forest]
    for tree, leaf, n in placed.groupBy("tree", "leaf").count().collect():
        sizes[tree][leaf] = n
    total = int(sizes[0].sum())
    enough = max(SEARCHED_ROWS, int(share * total))
    shared_sizes = spark.sparkContext.broadcast(sizes)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"tree": [], "leaf": [], "block": [], "at": []}
            for at, query in enumerate(_matrix(batch["vector"], dimension)):
                for tree, leaf in closest_leaves(shared.value, shared_sizes.value, query, enough):
                    for block in range(-(-int(shared_sizes.value[tree][leaf]) // BLOCK_ROWS)):
                        for name, value in zip(rows, (tree, leaf, block, at)):
                            rows[name].append(value)
            at = pa.array(rows.pop("at"), pa.int64())
            numbers = [pa.array(v, pa.int32()) for v in rows.values()]
            columns = [*numbers, batch["vec_id"].take(at), batch["vector"].take(at)]
            yield pa.RecordBatch.from_arrays(columns, [*rows, "query_id", "vector"])

    queries = vectors.where(query_condition).dropDuplicates(["vec_id"])
    probed = queries.mapInArrow(probes, "tree int, leaf int, block int, query_id long, vector array<double>")

    blocks = {(t, int(leaf)): -(-int(n[leaf]) // BLOCK_ROWS) for t, n in enumerate(sizes) for leaf in np.flatnonzero(n > BLOCK_ROWS)}
    block = F.lit(0)
    if blocks:
        table = spark.createDataFrame([(t, leaf, n) for (t, leaf), n in blocks.items()], "tree int, leaf int, blocks int")
        placed = placed.join(F.broadcast(table), ["tree", "leaf"], "left")
        block = F.pmod(F.xxhash64("vec_id"), F.coalesce("blocks", F.lit(1)))
    placed = placed.select("tree", "leaf", block.cast("int").alias("block"), "vec_id", "vector")

    def rank(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(queries) and len(members):
            members = members.drop_duplicates("vec_id").sort_values("vec_id")
            ids, matrix = members["vec_id"].to_numpy(), np.stack(members["vector"])
            for query_id, query in zip(queries["query_id"], queries["vector"]):
                scores = np.sqrt(((matrix - query) ** 2).sum(1))
                scores[ids == query_id] = np.inf
                best = np.argsort(scores, kind="stable")[:k]
                best = best[np.isfinite(scores[best])]
                parts.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["tree", "leaf", "block"]
    found = probed.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInPandas(rank, "query_id long, vec_id long, score double")
    best = F.array_sort(F.collect_set(F.struct("score", "vec_id")))
    ranked = found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best")).select("query_id", F.posexplode("best"))
    return ranked.select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")

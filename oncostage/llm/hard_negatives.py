"""Hard negatives for contrastive training, from exact integer scores of all vectors.

Scores come from tables instead of products.  For every eight dimensions of an anchor a table of
256 entries holds the sum of each subset of its components.  The other vectors are stored as bit
planes: one byte for eight dimensions and one power of two.  Each byte picks a table entry, and
the picked sums of all planes, doubled from plane to plane, make the whole inner product.

Anchors meet the other vectors block by block, so a task never holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncostage.llm.texts import stored

#: Components become ``floor(SCALE * x)``.
SCALE = 256
#: Vectors of one side that meet in a task.
BLOCK_ROWS = 8_192
#: Anchors and vectors scored at a time, so that tables and sums stay in a core's cache.
TABLE_ANCHORS = 64
SCORED_ROWS = 2_048
#: Components below this keep every score within 64 bits.
LARGEST = 1 << 16


def bit_planes(matrix: np.ndarray, planes: int) -> np.ndarray:
    """Two's complement of ``matrix`` as bytes [row, plane, eight dimensions], sign first."""
    shifts = np.arange(planes - 1, -1, -1)[:, None]
    return np.packbits(((matrix[:, None, :] >> shifts) & 1).astype(np.uint8), axis=2)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integers [row, dimension] that ``bit_planes`` packed, with zeros up to whole bytes."""
    bits = np.unpackbits(planes, axis=2).astype(np.int64)
    weights = 1 << np.arange(planes.shape[1] - 1, -1, -1)
    weights[0] *= -1
    return np.einsum("rpd,p->rd", bits, weights)


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """Table [eight dimensions, byte, anchor] of the sums of the components that a byte picks."""
    picked = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    groups = anchors.reshape(len(anchors), -1, 8)
    return np.einsum("bd,agd->gba", picked, groups).astype(kind)


def inner_products(anchors: np.ndarray, planes: np.ndarray) -> Iterator[np.ndarray]:
    """For each row of ``anchors`` in turn, its exact scores with all packed vectors."""
    bound = int(np.abs(anchors).sum(1).max(initial=0)) << planes.shape[1]
    kind = np.int32 if bound < 1 << 31 else np.int64
    for first in range(0, len(anchors), TABLE_ANCHORS):
        table = subset_sums(anchors[first : first + TABLE_ANCHORS], kind)
        scores = np.empty((table.shape[2], len(planes)), np.int64)
        for start in range(0, len(planes), SCORED_ROWS):
            part = planes[start : start + SCORED_ROWS]
            total = np.zeros((len(part), table.shape[2]), kind)
            for plane in range(part.shape[1]):
                total += total
                for group in range(part.shape[2]):
                    total += table[group].take(part[:, plane, group], axis=0)
                if plane == 0:
                    np.negative(total, out=total)
            scores[:, start : start + len(part)] = total.T
        yield from scores


def best_rows(scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, highest first, ties to the first position."""
    found = np.arange(len(scores))
    if len(scores) > count:
        found = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return found[np.argsort(-scores[found], kind="stable")[:count]]


def _unpacked(packed: pa.ChunkedArray, planes: int) -> np.ndarray:
    raw = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    return raw.reshape(len(packed), planes, -1)


def _packed_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id, label, planes`` for each usable vector, and the number of planes."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    vectors = (
        embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
        .where(usable)
    )
    highest = F.coalesce(F.array_max(F.transform("vector", F.abs)), F.lit(0.0))
    width, largest = vectors.agg(F.max(F.size("vector")), F.max(highest)).first()
    width, planes = width or 0, int(np.ceil((largest or 0) * SCALE)).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            matrix = np.zeros((len(sizes), width), np.int64)
            matrix[np.arange(width) < sizes[:, None]] = np.floor(batch["vector"].flatten().to_numpy() * float(SCALE))
            packed = pa.array([row.tobytes() for row in bit_planes(matrix, planes)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], packed], ["vec_id", "label", "planes"])

    packed = vectors.mapInArrow(pack, "vec_id long, label string, planes binary")
    single = packed.groupBy("vec_id").agg(F.min(F.struct("label", "planes")).alias("row"))
    return stored(single.select("vec_id", "row.*")), planes


def mine_hard_negatives(
    embeddings: DataFrame, anchor_condition: str, positives: int = 5, negatives: int = 10,
    lowest_percent: int = 30, highest_percent: int = 90,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows of ``embeddings`` (``vec_id, embedding, label``) that fulfil
    ``anchor_condition`` on ``vec_id``.  A score is the inner product of two vectors whose
    components were multiplied by 256 and rounded down.  An anchor's positives are the
    ``positives`` best-scored other rows of its label.  For each of them the result lists the
    ``negatives`` best-scored rows of other labels that reach ``lowest_percent`` but not more
    than ``highest_percent`` of the positive's score.  Ties go to the smaller id.

    Rows take no part if id, label, vector or a component is null, or if a component is not
    finite or 65,536 or more.  Shorter vectors count as if zeros followed.  Of rows that share
    an id the one with the smallest label and vector counts."""
    vectors, planes = _packed_vectors(embeddings)
    anchors = vectors.where(anchor_condition)
    columns, rows = (max(1, -(-frame.count() // BLOCK_ROWS)) for frame in (vectors, anchors))

    def dealt(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each vector in its own block, once for every block of the other side."""
        others = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")).withColumn(other, others)

    members = dealt(vectors, "column", columns, "row", rows)
    # Names of their own, since both sides come from one table.
    members = members.withColumnsRenamed({"vec_id": "member_id", "label": "member_label", "planes": "member_planes"})

    def met(anchors: DataFrame, choose: Callable, schema: str) -> DataFrame:
        """What ``choose`` takes from the scores of each anchor in each block.  It gets the
        anchor's row, ids, scores and whether a vector has the anchor's label."""
        names = [field.split()[0] for field in schema.split(", ")]

        def meet(left: pa.Table, right: pa.Table) -> pa.Table:
            found = []
            if len(left) and len(right):
                right = right.sort_by("member_id")
                ids, labels = right["member_id"].to_numpy(), right["member_label"].to_numpy()
                scores = inner_products(from_planes(_unpacked(left["planes"], planes)), _unpacked(right["member_planes"], planes))
                for anchor, row in zip(left.drop(["planes"]).to_pylist(), scores):
                    found += choose(anchor, ids, row, labels == anchor["label"])
            return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(names), names)

        side = dealt(anchors, "row", rows, "column", columns)
        return side.groupBy("row", "column").cogroup(members.groupBy("row", "column")).applyInArrow(meet, schema)

    def choose_positives(anchor, ids, scores, alike):
        others = np.flatnonzero(alike & (ids != anchor["vec_id"]))
        return [(anchor["vec_id"], ids[i], scores[i]) for i in others[best_rows(scores[others], positives)]]

    near = met(anchors, choose_positives, "anchor_id long, positive_id long, positive_score long")
    best = "row_number() OVER (PARTITION BY anchor_id ORDER BY positive_score DESC, positive_id)"
    near = stored(near.selectExpr("*", f"{best} AS place").where(F.col("place") <= positives).drop("place"))

    def choose_negatives(anchor, ids, scores, alike):
        others, found = np.flatnonzero(~alike), []
        hundredfold = 100 * scores[others]
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            fitting = others[(hundredfold >= lowest_percent * score) & (hundredfold <= highest_percent * score)]
            chosen = fitting[best_rows(scores[fitting], negatives)]
            found += [(anchor["vec_id"], positive["positive_id"], ids[i], score, scores[i]) for i in chosen]
        return found

    listed = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = met(anchors.join(listed, "vec_id"), choose_negatives, schema)
    best = "row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY negative_score DESC, negative_id)"
    ranked = hard.selectExpr("*", f"{best} AS rank").where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

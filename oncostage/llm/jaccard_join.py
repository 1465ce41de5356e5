"""Exact Jaccard join of documents by their word shingles, as a join in a metric space.

Jaccard distance obeys the triangle inequality.  Unrelated texts all lie at distance 1, where
no pivot can part them, so regions form first around shared shingles: two texts within the
distance share one of the first shingles, by hash, of both, and all texts with that shingle
meet in the region of the first document that has it.  There, texts are dealt to the nearer
of two pivots, those near the border to both, and so on until a region is small or does not
split; what is left is compared exactly, but for pairs that pivots rule out or that are
connected already.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from oncostage.llm.components import connected_components
from oncostage.llm.texts import WordHasher, run_hashes, sharded_entries, stored

SHINGLE_WORDS = 4
#: Texts link when their shingles overlap by this many hundredths.
LINK_PERCENT = 85
#: Shared shingles whose texts one shard takes.
SHARD_SHINGLES = 50_000
SMALL_REGION = 32
#: Share of all hashes, beyond those that a link needs, whose shingles are counted as well, to see
#: how much of a text stands nowhere else.
COUNTED_BEYOND = 0.03

_LAST = (1 << 63) - 1
_HASHER = WordHasher()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the different shingles; of a text with fewer words, all in one."""
    words = _HASHER.words(_LOWER[np.frombuffer((text or "").encode(), np.uint8)])[2]
    return np.unique(run_hashes(words, min(size, len(words))).view(np.int64)) if len(words) else np.zeros(0, np.int64)


def leading_count(size: int, percent: int) -> int:
    """How many of the first shingles must hold a common one of every linked pair."""
    return size - (percent * size + 99) // 100 + 1 if size else 0


class Region:
    """The texts of a shard; shingles are numbered by how many of its texts have them."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent, self.radius = percent, 1 - percent / 100 + 1e-9
        self.sizes = np.array([len(s) for s in sets])
        _, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int32)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        self.common = np.zeros(len(counts), bool)
        self.common[rank[counts > 1]] = True
        self.sets = [np.sort(part) for part in np.split(rank[numbers], np.cumsum(self.sizes)[:-1])]
        self.marked = np.zeros(len(counts), bool)
        self.parent = list(range(len(sets)))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def unite(self, i: int, j: int) -> None:
        i, j = sorted((self.root(i), self.root(j)))
        self.parent[j] = i

    def shared(self, pivot: int, members: np.ndarray) -> np.ndarray:
        self.marked[self.sets[pivot]] = True
        flat = self.marked[np.concatenate([self.sets[m] for m in members])]
        self.marked[self.sets[pivot]] = False
        return np.add.reduceat(flat.astype(np.int64), np.cumsum(self.sizes[members]) - self.sizes[members])

    def distances(self, pivot: int, members: np.ndarray) -> np.ndarray:
        shared = self.shared(pivot, members)
        return 1 - shared / (self.sizes[pivot] + self.sizes[members] - shared)

    def cells(self) -> list[np.ndarray]:
        """Groups of texts outside which no text has a link: those that the rarest shingles,
        enough of them to hold a common one, connect."""
        owner: dict[int, int] = {}
        cell = list(range(len(self.sets)))

        def top(i: int) -> int:
            while cell[i] != i:
                cell[i] = i = cell[cell[i]]
            return i

        for i, ranks in enumerate(self.sets):
            leading = ranks[: leading_count(len(ranks), self.percent)]
            for shingle in leading[self.common[leading]].tolist():
                cell[top(i)] = top(owner.setdefault(shingle, i))
        tops = np.array([top(i) for i in range(len(cell))])
        order = np.argsort(tops, kind="stable")
        return [g for g in np.split(order, np.flatnonzero(np.diff(tops[order])) + 1) if len(g) > 1]

    def join(self) -> None:
        waiting = self.cells()
        while waiting:
            region = waiting.pop()
            if len(region) > SMALL_REGION:
                to_first = self.distances(region[0], region)
                to_second = self.distances(region[int(np.argmax(to_first))], region)
                # A text and its partner across the border are each within twice the radius.
                first = region[to_first <= to_second + 2 * self.radius]
                second = region[to_second <= to_first + 2 * self.radius]
                if max(len(first), len(second)) < 0.9 * len(region):
                    waiting += [first, second]
                    continue
            self.scan(region)

    def scan(self, region: np.ndarray) -> None:
        window = self.distances(region[0], region)
        groups = np.array([self.root(i) for i in region])
        for at, pivot in enumerate(region[:-1]):
            later = np.arange(at + 1, len(region))
            later = later[(groups[later] != groups[at]) & (np.abs(window[later] - window[at]) <= self.radius)]
            if not len(later):
                continue
            members = region[later]
            shared = self.shared(pivot, members)
            linked = 100 * shared >= self.percent * (self.sizes[pivot] + self.sizes[members] - shared)
            for member in members[linked]:
                self.unite(pivot, member)
            if linked.any():
                groups[np.isin(groups, groups[later[linked]])] = groups[at]


def _main_shards(shards: Column, needed: Column) -> Column:
    """Shards of a text without those that hold only a few of its shingles, such as a licence
    line.  Two linked texts have at least ``needed`` counted shingles in common, by either's
    number; as each leaves out less than half of its own, they still meet in one shard."""
    start = F.struct(F.lit(0).cast("long").alias("left_out"), F.array().cast("array<long>").alias("kept"))

    def step(state: Column, shard: Column) -> Column:
        total = state["left_out"] + shard["shared"]
        drop = (2 * total < needed) & (shard["further"] == 0)
        return F.struct(
            F.when(drop, total).otherwise(state["left_out"]).alias("left_out"),
            F.when(drop, state["kept"]).otherwise(F.array_append(state["kept"], shard["shard"])).alias("kept"),
        )

    return F.aggregate(shards, start, step, lambda state: state["kept"])


def link_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = LINK_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Words lose the case of A-Z.  Texts whose shingle sets overlap by at least ``percent``
    hundredths link; ``component_id`` is the smallest id that links reach.  Texts without
    words link with nothing, not even each other.  A null id counts as the largest, and has a
    null component if it is alone.  Rows that repeat an id share its component."""
    counted_below = int(min(1 - percent / 100 + COUNTED_BEYOND, 0.99) * (1 << 64)) - (1 << 63)
    kind = StructType([StructField("n", LongType()), StructField("digest", BinaryType()), StructField("leading", ArrayType(LongType())), StructField("needed", LongType())])

    @F.arrow_udf(kind)
    def signature(texts: pa.Array) -> pa.Array:
        sizes, digests, leading, needed = [], [], [], []
        for text in texts:
            found = shingle_set(text.as_py(), shingle_words)
            first, counted = leading_count(len(found), percent), int(np.searchsorted(found, counted_below))
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            # A copy, since a view would keep the whole set of every text of the batch.
            leading.append(found[: max(counted, first)].copy())
            needed.append(counted - first + 1)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(leading, pa.list_(pa.int64())), pa.array(needed, pa.int64())],
            ["n", "digest", "leading", "needed"],
        )

    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("place")
    signed = stored(documents.select(place, signature("text").alias("s")).select("place", "s.*"))
    worded = signed.where("n > 0")
    # Equal sets are one class; only its first document takes part in the join.
    classes = stored(worded.groupBy("digest").agg(F.min("place").alias("class")))
    first = worded.join(classes, "digest").where("place = class").dropDuplicates(["digest"])
    entries = first.select("place", F.explode("leading").alias("shingle"))
    counted = F.col("shingle") < counted_below
    met = (
        sharded_entries(entries, "shingle", SHARD_SHINGLES).groupBy("place", "shard")
        .agg(F.count_if(counted).alias("shared"), F.count_if(~counted).alias("further"))
        .groupBy("place")
        .agg(F.sum("shared").alias("shared"), F.array_sort(F.collect_list(F.struct("shared", "further", "shard"))).alias("shards"))
    )
    # A link leaves few shingles that stand nowhere else; texts with more have none.
    able = met.join(first.select("place", "needed"), "place").where("shared >= needed")
    routes = able.select("place", F.explode(_main_shards(F.col("shards"), F.col("needed"))).alias("shard"))

    def join_shard(texts: pa.Table) -> pa.Table:
        region = Region([shingle_set(t.as_py(), shingle_words) for t in texts["text"]], percent)
        region.join()
        places = texts["place"].to_numpy()
        roots = places[[region.root(i) for i in range(len(places))]]
        return pa.table({"a": places[places != roots], "b": roots[places != roots]})

    texts = documents.select(place, "text").where(F.length("text") > 0).join(routes, "place")
    links = texts.groupBy("shard").applyInArrow(join_shard, "a long, b long")
    # Documents of one class, and rows of one id, hang together as well.
    same = worded.join(classes, "digest").select(F.col("place").alias("a"), F.col("class").alias("b"))
    found = connected_components(links.unionByName(same))
    joined = signed.select("place", "n").join(found.withColumnRenamed("node", "place"), "place", "left")
    none = F.lit(_LAST)
    return joined.select(
        F.nullif("place", none).alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.nullif(F.coalesce("component", "place"), none).alias("component_id"),
    )

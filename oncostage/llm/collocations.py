"""Fixed phrases of a corpus: word sequences whose parts seldom stand without each other.

Every word occurrence opens one window, the longest phrase of up to four words from there on,
padded with nulls at the end of its piece of text.  Only these windows are counted; a ROLLUP over
their words, first to last, then sums them up to the counts of all shorter phrases.

Rare phrases are most of a corpus but none of its result.  A phrase is frequent only if its
beginning is, so counts of hashed phrases, kept as one bit each in a table of fixed size, tell
where a window can end early.  Collisions there leave a window longer than needed, never shorter:
the counts stay exact at every size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncostage.llm.texts import run_hashes, stored

TOP_ORDER = 4
#: Bits in the table of hashed phrases (8 MB).
TABLE_BITS = 26
#: Text that is counted at a time, in bytes.
CHUNK_BYTES = 16_000_000

#: A-Z to a-z, and the punctuation that ends a piece to a line end.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[list(b".,;:!?")] = 10
_BREAK = np.zeros(256, bool)
_BREAK[10:14] = True
_BLANK = _BREAK.copy()
_BLANK[[9, 32]] = True


@dataclass
class Chunk:
    """Words of several texts: ``ids`` into ``vocabulary`` and the ``piece`` each stands in."""

    vocabulary: pa.Array
    ids: np.ndarray
    piece: np.ndarray

    @staticmethod
    def read(texts: list[bytes]) -> Chunk:
        data = _FOLDED[np.frombuffer(b"\n".join(texts), np.uint8)]
        blank = np.concatenate(([True], _BLANK[data], [True]))
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        letters = data[~blank[1:-1]]
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        piece = np.cumsum(_BREAK[data], dtype=np.int32)[starts]
        return Chunk(words.dictionary, words.indices.to_numpy(), piece)

    def reaches(self, count: int) -> np.ndarray:
        """Which words have ``count - 1`` more after them in their piece."""
        whole = self.piece[: len(self.piece) - count + 1] == self.piece[count - 1 :]
        return np.concatenate((whole, np.zeros(len(self.piece) - len(whole), bool)))

    @cached_property
    def hashes(self) -> np.ndarray:
        return pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False), categorize=False)[self.ids]

    def buckets(self, lang: str, count: int) -> np.ndarray:
        """Place in the table for the phrase of ``count`` words from each word on."""
        seed = pd.util.hash_array(np.array([lang], object), categorize=False) + np.uint64(count)
        found = run_hashes(self.hashes ^ seed, count) >> np.uint64(64 - TABLE_BITS)
        return np.concatenate((found, np.zeros(len(self.ids) - len(found), np.uint64))).astype(np.int64)

    def lengths(self, lang: str, tables: list[np.ndarray]) -> np.ndarray:
        """How many words from each word on can be a frequent phrase, by the tables for one
        word, two and so on; one more than they cover where both its shorter phrases are."""
        length = np.zeros(len(self.ids), np.int8)
        able = np.ones(len(self.ids), bool)
        for count, table in enumerate(tables, 1):
            at = self.buckets(lang, count)
            able = able & self.reaches(count) & ((table[at >> 3] >> (at & 7)) & 1).astype(bool)
            length[able] = count
        if len(tables) < TOP_ORDER:
            following = np.concatenate((able[1:], [False]))
            length[able & following & self.reaches(len(tables) + 1)] = len(tables) + 1
        return length


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Chunk]]:
    """Texts of one language together, about ``CHUNK_BYTES`` at a time."""
    waiting: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            data = text.as_buffer()
            if data is None or not data.size:
                continue
            waiting.setdefault(lang, []).append(data.to_pybytes())
            size[lang] = size.get(lang, 0) + data.size
            if sum(size.values()) >= CHUNK_BYTES:
                largest = max(size, key=size.get)
                size.pop(largest)
                yield largest, Chunk.read(waiting.pop(largest))
    while waiting:
        lang, texts = waiting.popitem()
        yield lang, Chunk.read(texts)


def _frequent_phrases(documents: DataFrame, tables: list[np.ndarray], least: int) -> np.ndarray:
    """Table with a bit for each hashed phrase, one word longer than those of ``tables``, that
    can stand ``least`` times in the corpus."""
    shared = documents.sparkSession.sparkContext.broadcast(tables)
    count = len(tables) + 1

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, chunk in _chunks(batches):
            wanted = chunk.lengths(lang, shared.value) == count if shared.value else slice(None)
            places, counts = np.unique(chunk.buckets(lang, count)[wanted], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts)], ["place", "n"])

    counted = documents.mapInArrow(tally, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    # The functions for bitmaps number places from 1 and return 4 kB for each block of them.
    number = F.col("place") + 1
    blocks = (
        counted.where(F.col("n") >= least)
        .groupBy(F.bitmap_bucket_number(number).alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    )
    table = np.zeros((1 << TABLE_BITS - 15, 4096), np.uint8)
    for block, bits in blocks.toLocalIterator():
        table[block - 1] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def count_phrases(documents: DataFrame, least: int) -> DataFrame:
    """``lang, words, size, f``: each phrase of one to four words that stands ``least`` times or
    more in a language, and for ``size`` 0 the number of all its words."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    tables: list[np.ndarray] = []
    for _ in range(TOP_ORDER):
        tables = [*tables, _frequent_phrases(texts, tables, least)]
    shared = documents.sparkSession.sparkContext.broadcast(tables)
    names = [f"w{i}" for i in range(1, TOP_ORDER + 1)]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, chunk in _chunks(batches):
            length = chunk.lengths(lang, shared.value)
            ids = np.concatenate((chunk.ids, np.zeros(TOP_ORDER, np.int32))).astype(np.int64)
            leads = [np.where(length > i, ids[i : i + len(length)], -1) for i in range(TOP_ORDER)]
            codes = leads[0]
            for lead in leads[1:]:
                codes = pd.factorize((codes << 32) + lead + 1)[0]
            order = np.argsort(codes, kind="stable")
            first = np.flatnonzero(np.diff(codes[order], prepend=-2))
            counts = np.diff(np.append(first, len(order)))
            words = [
                chunk.vocabulary.take(pa.array(lead[order[first]], mask=lead[order[first]] < 0)) for lead in leads
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(first), pa.string()), *words, pa.array(counts, pa.int64())], ["lang", *names, "n"]
            )

    schema = ", ".join(f"{name} string" for name in ["lang", *names]) + ", n long"
    # Equal windows of all tasks become one before the ROLLUP writes each of them once per prefix.
    counted = texts.mapInArrow(windows, schema).groupBy("lang", *names).agg(F.sum("n").alias("n"))
    summed = counted.rollup("lang", *names).agg(F.sum("n").alias("f"), F.grouping_id().alias("rolled"))
    size = F.lit(TOP_ORDER).cast("long") - F.bit_count("rolled")
    words = F.array_compact(F.array(*names))
    # Groups that end in padding stand for a shorter phrase, which has its own group.
    return stored(
        summed.withColumn("size", size).withColumn("words", words)
        .where((F.col("size") >= 0) & (F.size("words") == F.col("size")) & ((F.col("f") >= least) | (F.col("size") == 0)))
        .select("lang", "words", F.col("size").cast("int").alias("size"), "f")
    )


def _joined(first: int | str, count: str) -> F.Column:
    return F.array_join(F.slice("words", F.expr(str(first)), F.expr(count)), " ")


def mine_collocations(documents: DataFrame, least: int = 30, inside_percent: int = 80, best: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of two to four words of
    each language.

    Words lose the case of A-Z and end at blanks and tabs; phrases do not cross ``. , ; : ! ?``
    or line ends.  ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut,
    ``n`` all words of the language.  The score is ``2000000 * a / (l + r)``, rounded down: a
    million if the parts never stand apart.  Phrases below ``least`` occurrences are left out, as
    are those that stand inside one longer phrase in ``inside_percent`` of cases or more.

    A null language counts as ``und``; null and empty texts have no words; repeated rows count
    each time.  Other columns are not read."""
    counted = count_phrases(documents, least)
    phrases = counted.where("size > 0").select("lang", "words", "size", F.array_join("words", " ").alias("phrase"), "f")
    candidates = phrases.where("size > 1").withColumnRenamed("f", "a")
    part = phrases.select("lang", "phrase", "f")

    cuts = candidates.select("lang", "phrase", "a", "size", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(1, "k").alias("head"), _joined("k + 1", "size - k").alias("tail"))
    score = F.expr("cast(2000000 as decimal(19,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    weakest = (
        cuts.join(part.toDF("lang", "head", "l"), ["lang", "head"])
        .join(part.toDF("lang", "tail", "r"), ["lang", "tail"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    longer = candidates.where("size > 2").select("lang", "a", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("count"))
    longer = longer.select("lang", "a", "words", "count", F.explode(F.expr("sequence(1, size - count + 1)")).alias("start"))
    inside = longer.groupBy("lang", _joined("start", "count").alias("phrase")).agg(F.max("a").alias("within"))
    alone = weakest.join(inside, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (F.col("within") * 100 < F.col("a") * inside_percent)
    )
    totals = counted.where("size = 0").select("lang", F.col("f").alias("n"))
    ranked = alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").selectExpr(
        "*", "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank"
    )
    return ranked.where(F.col("rank") <= best).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

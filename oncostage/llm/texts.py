"""Helpers shared by the text operators: reading tables and cutting long texts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncostage.session import shuffles_released, work_dir

#: Characters that the tokenizers handle at a time, so that one huge text needs no more memory
#: than many short ones.
PIECE_CHARS = 2_000_000

_CUT = regex.compile(r"[^\s\x1c-\x1f](?= )")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(frame: DataFrame) -> DataFrame:
    """``frame``, written once to the cluster's shared checkpoint folder and read back, so that
    later steps neither repeat its work nor depend on the executors that did it.  Its shuffle files
    go at once."""
    spark = frame.sparkSession
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    with shuffles_released(spark):
        frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def cut_text(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Consecutive parts of ``text`` of about ``size`` characters.

    A part ends only between a visible character and a blank, where no pre-tokenizer here
    forms a token across the cut; a text without such a place stays whole."""
    start = 0
    while len(text) - start > size:
        found = _CUT.search(text, start + size)
        if not found:
            break
        yield text[start : found.end()]
        start = found.end()
    yield text[start:] if start else text


def run_starts(values: np.ndarray) -> np.ndarray:
    """Positions where a run of equal neighbours begins."""
    if not len(values):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


#: One random number for each byte, and an odd factor, for hashes that depend on content alone.
_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def _powers(factor: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(count, factor))))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class WordHasher:
    """64-bit hashes of the words of a text, a word being a run of bytes other than blank and
    the control characters from tab to carriage return."""

    def __init__(self, block: int = 1 << 16) -> None:
        self.block = block
        self.powers, self.inverses = _powers(_FACTOR, block), _powers(_INVERSE, block)

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of each word of UTF-8 bytes."""
        blank = np.concatenate(([True], _BLANK[data], [True]))
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[::2], edges[1::2]
        hashes = np.zeros(len(starts), np.uint64)
        begin = 0
        while begin < len(starts):
            base = starts[begin]
            end = max(begin + 1, int(np.searchsorted(ends, base + self.block, "right")))
            size = int(ends[end - 1] - base)
            if size > len(self.powers) - 1:
                self.powers, self.inverses = _powers(_FACTOR, size), _powers(_INVERSE, size)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data[base : base + size]] * self.powers[:size])))
            a, b = starts[begin:end] - base, ends[begin:end] - base
            hashes[begin:end] = _mixed((sums[b] - sums[a]) * self.inverses[a] + (b - a).astype(np.uint64))
            begin = end
        return starts, ends, hashes


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * _FACTOR + words[i : i + count]
    return _mixed(total)


def sharded_entries(entries: DataFrame, key: str, shard_rows: int) -> DataFrame:
    """``place, key, shard, spread`` for each entry whose key several places have.

    ``entries`` has a row ``place, key`` for each different key of a place.  Keys go to the
    shard of the first place that has them, so most keys of a passage stay together; shards
    take about ``shard_rows`` entries, and larger families are dealt out by key.  ``spread`` says
    how many shards the places of one key would fill.

    Most keys stand at one place only.  The entries are dealt out by key once, in which pass the
    recurring ones are found, and only these are written."""
    same = Window.partitionBy(key)
    counted = entries.select(
        "place", key, F.min("place").over(same).alias("family"), F.max("place").over(same).alias("last"), F.count("*").over(same).alias("n")
    )
    shared = stored(counted.where((F.col("family") < F.col("last")) & F.col(key).isNotNull()).drop("last"))
    families = shared.groupBy("family").agg(F.ceil(F.count("*") / shard_rows).alias("parts"))
    part = F.pmod(key, F.col("parts"))
    shard = F.pmod(F.xxhash64("family", part), F.lit(shared.count() // shard_rows + 1)).alias("shard")
    return shared.join(families, "family").select("place", key, shard, F.ceil(F.col("n") / shard_rows).alias("spread"))

"""Removal of word sequences that an earlier document has already.

A window is a number of consecutive words.  Every window has an anchor: of the short phrases
in it, the one with the smallest hash.  Equal windows have equal anchors, so only windows
whose anchor occurs in several documents can recur.  Their passages go to the shard of the
first document with that anchor, where all copies of a window meet.  Each shard compiles its
recurring windows into an Aho-Corasick automaton over words and streams its passages through it,
which compares the words themselves and finds every occurrence.
"""

from __future__ import annotations

from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from oncostage.llm.texts import WordHasher, run_hashes, run_starts, sharded_entries, stored

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
#: Anchors whose passages one automaton takes; about 100 MB.
SHARD_ANCHORS = 30_000

_LAST = (1 << 63) - 1
_HASHER = WordHasher()


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def window_anchors(words: np.ndarray) -> np.ndarray:
    """Hash of the anchor of each window, given the hashes of all words."""
    phrases = run_hashes(words, ANCHOR_WORDS).view(np.int64)
    width, lowest, covered = WINDOW_WORDS - ANCHOR_WORDS + 1, phrases, 1
    while covered < width and len(lowest):
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    return lowest


@F.arrow_udf(ArrayType(LongType()))
def document_anchors(texts: pa.Array) -> pa.Array:
    """The different anchors of a text."""
    found = []
    for text in texts:
        anchors = window_anchors(_HASHER.words(_bytes(text.as_py()))[2])
        found.append(np.unique(anchors[run_starts(anchors)]))
    return pa.array(found, pa.list_(pa.int64()))


def _passages(documents: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows whose anchors lead to one shard: place, text_key, start, shard, passage."""
    rows = []
    for place, key, text, pairs in documents.itertuples(index=False):
        data = _bytes(text)
        starts, ends, words = _HASHER.words(data)
        anchors = window_anchors(words)
        if not len(anchors):
            continue
        known = np.array([(p["anchor"], p["shard"], p["spread"]) for p in pairs], np.int64)
        known = known[np.argsort(known[:, 0])]
        at = np.minimum(np.searchsorted(known[:, 0], anchors), len(known) - 1)
        shards = np.where(known[at, 0] == anchors, known[at, 1], -1)
        hot = (shards >= 0) & (known[at, 2] > 1)
        if hot.any():
            # Windows of an anchor with too many passages go each to a shard of their own hash.
            part = (run_hashes(words, WINDOW_WORDS)[hot] % known[at, 2][hot].astype(np.uint64)).astype(np.int64)
            shards[hot] += part + 1 << 32
        runs = run_starts(shards)
        for first, after in zip(runs, np.append(runs[1:], len(shards))):
            if shards[first] >= 0:
                passage = data[starts[first] : ends[after + WINDOW_WORDS - 2]].tobytes().decode()
                rows.append((place, key, int(first), int(shards[first]), passage))
    return pd.DataFrame(rows, columns=["place", "text_key", "start", "shard", "passage"])


def shared_windows(windows: list[np.ndarray]) -> list[np.ndarray]:
    """For each passage, which of its windows can stand in another passage too, by hash."""
    lengths = [len(w) for w in windows]
    passage, hashes = np.repeat(np.arange(len(windows)), lengths), np.concatenate(windows)
    order = np.lexsort((passage, hashes))
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (passage[order[1:]] != passage[order[:-1]])
    first = run_starts(hashes[order])
    several = np.logical_or.reduceat(np.append(False, same), first)
    shared = np.zeros(len(hashes), bool)
    shared[order] = np.repeat(several, np.diff(np.append(first, len(order))))
    return np.split(shared, np.cumsum(lengths)[:-1])


def locate_windows(passages: pd.DataFrame) -> pd.DataFrame:
    """For each passage of a shard the runs of windows and the first document that has them.

    ``passages`` has each different ``passage`` once, with the ``first`` place it stands at.
    A window that no other passage has belongs to that place; the automaton finds the others."""
    passages = passages.sort_values("first", kind="stable")
    texts, firsts = passages["passage"].tolist(), passages["first"].to_numpy()
    windows = [run_hashes(_HASHER.words(_bytes(text))[2], WINDOW_WORDS) for text in texts]
    shared = shared_windows(windows)
    numbers: dict[str, int] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    sequences: dict[int, tuple[int, ...]] = {}
    for i, text in enumerate(texts):
        starts = np.flatnonzero(shared[i]).tolist()
        if starts:
            words = sequences[i] = tuple([numbers.setdefault(w, len(numbers)) for w in _split(text)])
            for at in starts:
                window = words[at : at + WINDOW_WORDS]
                if window not in automaton:
                    automaton.add_word(window, i)
    if sequences:
        automaton.make_automaton()
    found = []
    for i, first in enumerate(firsts):
        places = np.full(len(windows[i]), first)
        if i in sequences:
            owners = np.fromiter(chain.from_iterable(automaton.iter(sequences[i])), np.int64).reshape(-1, 2)
            places[owners[:, 0] - WINDOW_WORDS + 1] = firsts[owners[:, 1]]
        runs = run_starts(places)
        lasts = np.append(runs[1:], len(places)) - 1
        found.append([
            {"begin": int(a), "end": int(b) + WINDOW_WORDS, "owner": int(places[a])} for a, b in zip(runs, lasts)
        ])
    return pd.DataFrame({"shard": passages["shard"], "passage": passages["passage"], "runs": found})


def _split(text: str) -> list[str]:
    return [w for w in text.translate(_TO_BLANK).split(" ") if w]


_TO_BLANK = dict.fromkeys(range(9, 14), " ")


def _keep(documents: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for doc_id, text, covered in documents.itertuples(index=False):
        words = _split(text or "")
        if covered is None or not len(covered):
            rows.append((doc_id, len(words), 0, " ".join(words)))
            continue
        change = np.zeros(len(words) + 1, np.int64)
        for run in covered:
            change[run["begin"]] += 1
            change[run["end"]] -= 1
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        rows.append((doc_id, len(words), len(words) - len(kept), " ".join([words[i] for i in kept])))
    frame = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"])
    return frame.astype({"doc_id": "Int64"})


def remove_repeated_phrases(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: every document with the words it keeps, joined by
    one blank.

    A word goes if a window over it also starts in a document with a smaller ``doc_id``; a
    null id counts as the largest.  Null and empty texts have no words.  Rows that repeat an
    id do not count as earlier than each other.  Further columns are not read."""
    keyed = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("place"), F.xxhash64("text").alias("text_key"),
    )
    anchors = keyed.select("place", F.explode(document_anchors("text")).alias("anchor"))
    wanted = sharded_entries(anchors, "anchor", SHARD_ANCHORS).groupBy("place").agg(F.collect_set(F.struct("anchor", "shard", "spread")).alias("pairs"))

    passages = stored(
        keyed.join(wanted, "place").select("place", "text_key", "text", "pairs")
        .mapInPandas(
            lambda frames: map(_passages, frames),
            "place long, text_key long, start int, shard long, passage string",
        )
    )
    different = passages.groupBy("shard", "passage").agg(F.min("place").alias("first"))
    located = different.groupBy("shard").applyInPandas(
        locate_windows, "shard long, passage string, runs array<struct<begin:int,end:int,owner:long>>"
    )
    covered = (
        passages.join(located, ["shard", "passage"])
        .select("place", "text_key", "start", F.explode("runs").alias("run"))
        .where("run.owner < place")
        .groupBy("place", "text_key")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("run.begin")).alias("begin"), (F.col("start") + F.col("run.end")).alias("end"))).alias("covered"))
    )
    return (
        keyed.join(covered, ["place", "text_key"], "left").select("doc_id", "text", "covered")
        .mapInPandas(lambda frames: map(_keep, frames), "doc_id long, n_words long, n_removed long, text string")
    )

"""Search for benchmark items in training texts.

Items form a BM25 inverted index, long ones in several parts that each fit into a passage.
Every passage of every text is a query; block-max WAND skips the parts whose best possible
score stays below the threshold.  Scores are shares of what the part's own text scores, so
that one threshold suits short and long items.  An item with a found part counts as leaked
once both its whole question and its whole answer stand in the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncostage.llm.texts import WordHasher, run_hashes, stored

PASSAGE_WORDS = 128
#: Words between the beginnings of two passages, and most words of an item's part.  Any run of
#: so many words stands whole in some passage.
STEP_WORDS = 64
#: Least share of a part's own score at which a passage retrieves it.
RETRIEVED_SHARE = 0.7
#: Most that frequent terms, which no search starts from, may add to any part's score.
FREQUENT_SHARE = 0.35
#: Words of a shingle, and the share of a question's and an answer's that must be in the text.
SHINGLE_WORDS = 5
OVERLAP = 0.8
#: Parts of one index, about, which the driver builds and every task gets; more parts make more
#: indexes, each of which all texts pass.
INDEX_PARTS = 20_000
BLOCK_PARTS = 8

_K1, _B = 1.2, 0.75
_HASHER = WordHasher()
#: Letters without case; ASCII punctuation parts words like a blank.
_PLAIN = np.array([b + 32 if 65 <= b < 91 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)

#: The same words as a pattern.
_WORD = r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"


def plain_words(text: str | None) -> np.ndarray:
    return _HASHER.words(_PLAIN[np.frombuffer((text or "").encode(), np.uint8)])[2]


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; a single sentence is both."""
    sentences = re.split(r"(?<=[.?!])\s+", text.strip())
    return " ".join(sentences[:-1]) or text, sentences[-1]


def shingles(words: np.ndarray) -> np.ndarray:
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else np.zeros(0, np.uint64)


@dataclass
class Index:
    """``terms`` are sorted word hashes.  Term ``t`` has the postings ``starts[t]`` up to
    ``starts[t + 1]``: part numbers in order, and each part's share of its own score.  Part
    ``p`` belongs to the item ``wholes[p]``, which has an id, a question and an answer.

    No part gets more than ``FREQUENT_SHARE`` from all ``frequent`` terms together, so a search
    for the rest of the threshold among the other terms misses nothing."""

    ids: list[int]
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    wholes: list[int]
    terms: np.ndarray
    starts: np.ndarray
    parts: np.ndarray
    shares: np.ndarray
    best: np.ndarray
    frequent: np.ndarray
    own: list[tuple[np.ndarray, np.ndarray]]

    def __post_init__(self) -> None:
        """Each term's blocks and its largest share in them, in arrays and for single look-ups."""
        term = np.repeat(np.arange(len(self.terms)), np.diff(self.starts))
        number = self.parts // BLOCK_PARTS
        first = np.flatnonzero(np.concatenate(([True], (np.diff(term) != 0) | (np.diff(number) != 0))))
        self.block_numbers, self.block_shares = number[first], np.maximum.reduceat(self.shares, first)
        self.block_starts = np.searchsorted(term[first], np.arange(len(self.terms) + 1))
        pairs = list(zip(self.block_numbers.tolist(), self.block_shares.tolist()))
        self.blocks = [dict(pairs[a:b]) for a, b in zip(self.block_starts, self.block_starts[1:])]


def _frequent(holders: np.ndarray, starts: np.ndarray, posted: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The terms with most parts, as many as keep every part's sum within FREQUENT_SHARE."""
    frequent, sums = np.zeros(len(holders), bool), np.zeros(posted.max() + 1)
    for term in np.argsort(-holders, kind="stable"):
        postings = slice(starts[term], starts[term + 1])
        sums[posted[postings]] += shares[postings]
        if sums[posted[postings]].max() > FREQUENT_SHARE:
            break
        frequent[term] = True
    return frequent


def item_parts(words: np.ndarray) -> list[np.ndarray]:
    return np.array_split(words, -(-len(words) // STEP_WORDS)) if len(words) else []


@dataclass
class Weights:
    """What BM25 needs to know of the whole benchmark: how many parts it has, their mean length,
    and how many of them hold each of the sorted ``terms``."""

    parts: int
    length: float
    terms: np.ndarray
    holders: np.ndarray

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        holders = self.holders[np.searchsorted(self.terms, terms)]
        return np.log(1 + (self.parts - holders + 0.5) / (holders + 0.5))


def build_index(items: list[tuple[int, str]], weights: Weights) -> Index:
    """Index of ``items``, each of which has a word."""
    items = [(i, t, plain_words(t)) for i, t in items]
    cut = [item_parts(w) for _, _, w in items]
    wholes = [item for item, parts in enumerate(cut) for _ in parts]
    parts = [part for parts in cut for part in parts]
    words = [np.unique(w, return_counts=True) for w in parts]
    lengths = np.array([len(w) for w in parts], float)
    flat = np.concatenate([w for w, _ in words])
    owner = np.repeat(np.arange(len(parts)), [len(w) for w, _ in words])
    counts = np.concatenate([c for _, c in words])
    terms, number, holders = np.unique(flat, return_inverse=True, return_counts=True)
    norm = _K1 * (1 - _B + _B * lengths / weights.length)
    impact = weights.rarity(terms)[number] * counts * (_K1 + 1) / (counts + norm[owner])
    share = impact / np.bincount(owner, impact)[owner]
    order = np.lexsort((owner, number))
    starts = np.concatenate(([0], np.cumsum(holders)))
    shares, posted = share[order], owner[order]
    asked = [question_and_answer(t) for _, t, _ in items]
    return Index(
        [i for i, _, _ in items], [shingles(plain_words(q)) for q, _ in asked], [shingles(plain_words(a)) for _, a in asked],
        wholes, terms, starts, posted, shares, np.maximum.reduceat(shares, starts[:-1]), _frequent(holders, starts, posted, shares),
        list(zip(*(np.split(column, np.flatnonzero(np.diff(owner)) + 1) for column in (number, share)))),
    )


def retrieve(index: Index, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
    """All parts that the different ``terms`` score at least ``threshold``, by block-max WAND
    over the postings of the terms that are not frequent."""
    needed = threshold - FREQUENT_SHARE
    cursors = []
    for term in terms[~index.frequent[terms]].tolist():
        postings = slice(index.starts[term], index.starts[term + 1])
        cursors.append([index.parts[postings].tolist(), 0, float(index.best[term]), index.blocks[term]])
    found = []
    while cursors:
        cursors.sort(key=lambda c: c[0][c[1]])
        bound, pivot = 0.0, -1
        for at, cursor in enumerate(cursors):
            bound += cursor[2]
            if bound >= needed:
                pivot = at
                break
        if pivot < 0:
            break
        part = cursors[pivot][0][cursors[pivot][1]]
        while pivot + 1 < len(cursors) and cursors[pivot + 1][0][cursors[pivot + 1][1]] == part:
            pivot += 1
        block = part // BLOCK_PARTS
        if sum(c[3].get(block, 0.0) for c in cursors[: pivot + 1]) >= needed:
            own, shares = index.own[part]
            score = float(shares[np.isin(own, terms)].sum())
            if score >= threshold:
                found.append((part, score))
            target = part + 1
        else:
            # No part of this block can do, at least before the next list begins.
            target = (block + 1) * BLOCK_PARTS
            if pivot + 1 < len(cursors):
                target = max(min(target, cursors[pivot + 1][0][cursors[pivot + 1][1]]), part + 1)
        for cursor in cursors[: pivot + 1]:
            cursor[1] = bisect_left(cursor[0], target, cursor[1])
        cursors = [c for c in cursors if c[1] < len(c[0])]
    return found


def passage_bounds(index: Index, terms: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The best block's bound for each passage of a text, from the terms that are not frequent.
    Repeated terms count each time, so it is never too low."""
    places = np.flatnonzero(known & ~index.frequent[terms])
    first = index.block_starts[terms[places]]
    counts = index.block_starts[terms[places] + 1] - first
    postings = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    steps = len(terms) // STEP_WORDS + 1
    width = (len(index.wholes) - 1) // BLOCK_PARTS + 1
    cells = np.repeat(places // STEP_WORDS, counts) * width + index.block_numbers[postings]
    sums = np.bincount(cells, index.block_shares[postings], steps * width).reshape(steps, width)
    sums[:-1] += sums[1:]
    return sums.max(1)


def leaked_items(index: Index, text: str | None) -> list[tuple[int, int, float, float, float]]:
    """Item number, first word of the passage that has most of one of its parts, that part's
    score, and overlap of question and answer."""
    words = plain_words(text)
    at = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = index.terms[at] == words
    best: dict[int, tuple[int, int, float, float, float]] = {}
    overlaps: dict[int, tuple[float, float]] = {}
    present = None
    for passage in np.flatnonzero(passage_bounds(index, at, known) >= RETRIEVED_SHARE - FREQUENT_SHARE - 1e-9).tolist():
        begin, end = passage * STEP_WORDS, passage * STEP_WORDS + PASSAGE_WORDS
        terms = np.unique(at[begin:end][known[begin:end]])
        for part, score in retrieve(index, terms, RETRIEVED_SHARE):
            item = index.wholes[part]
            if item in best and best[item][2] >= score:
                continue
            if present is None:
                present = np.concatenate([run_hashes(words, n) for n in range(1, SHINGLE_WORDS + 1)])
            if item not in overlaps:
                overlaps[item] = _overlap(index.questions[item], present), _overlap(index.answers[item], present)
            question, answer = overlaps[item]
            if question >= OVERLAP and answer >= OVERLAP:
                best[item] = (item, int(begin), score, question, answer)
    return list(best.values())


def _overlap(part: np.ndarray, present: np.ndarray) -> float:
    return float(np.isin(part, present).mean()) if len(part) else 1.0


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, passage_start, score, question_overlap, answer_overlap``: each item
    that stands in a document, with its best passage (its first word, counted from 0).

    ``benchmark`` has ``item_id, text``.  Empty and null texts and items give no rows; rows
    that repeat a document repeat its leaks.  Items in several rows are found for each."""
    schema = "doc_id long, item_id long, passage_start long, score double, question_overlap double, answer_overlap double"
    spark = documents.sparkSession
    words = F.regexp_count("text", F.lit(_WORD))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text", words.alias("words")).where("words > 0")
    parts, length = items.agg(F.sum(F.ceil(F.col("words") / STEP_WORDS)), F.sum("words")).first()
    if not parts:
        return spark.createDataFrame([], schema)
    blocks = -(-parts // INDEX_PARTS)
    items = items.select("item_id", "text", F.pmod(F.xxhash64("text"), F.lit(blocks)).alias("block"))
    terms = items.select("block", "text").mapInPandas(_part_terms, "block long, term long")
    # Words weigh the same in every index, so leaks don't depend on how many there are.
    holders = stored(terms.groupBy("term").agg(F.count("*").alias("holders"), F.collect_set("block").alias("blocks")))
    found = []
    for block in range(blocks):
        rows = items.where(F.col("block") == block).collect()
        if rows:
            held = holders.where(F.array_contains("blocks", F.lit(block).cast("long"))).select("term", "holders").toPandas()
            keys = held["term"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(keys)
            weights = Weights(parts, length / parts, keys[order], held["holders"].to_numpy()[order])
            found.append(_search(documents, build_index([(r.item_id, r.text) for r in rows], weights), schema))
    return reduce(DataFrame.unionByName, found)


def _part_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each different word of each part of an item."""
    for frame in frames:
        parts = [(block, np.unique(part)) for block, text in frame.itertuples(index=False) for part in item_parts(plain_words(text))]
        blocks = np.repeat([block for block, _ in parts], [len(terms) for _, terms in parts])
        yield pd.DataFrame({"block": blocks, "term": np.concatenate([terms for _, terms in parts]).view(np.int64)})


def _search(documents: DataFrame, index: Index, schema: str) -> DataFrame:
    """The leaks of one index, stored, so that neither the driver nor the executors need to keep
    it while the next one is searched."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in schema.split(", ")]
        for frame in frames:
            rows = [
                (doc_id, shared.value.ids[item], *rest)
                for doc_id, text in frame.itertuples(index=False)
                for item, *rest in leaked_items(shared.value, text)
            ]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64", "item_id": "Int64"})

    leaks = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(search, schema))
    shared.destroy()
    return leaks

"""Toxicity scores of texts whose insults may be disguised.

A disguised word ("1d10t", "l o s e r", "stuuupid") is read as plain letters sent through a noisy
channel.  Each of its symbols can stand for several letters, stay what it is, or be mere filler;
these choices form a lattice, and the Viterbi algorithm finds the cheapest way through it under a
character model of the whole corpus.  The restored text is then scored by the word beginnings that
labelled toxic texts have and others lack, so inflected forms count as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncostage.llm.texts import stored

#: Letters that a symbol may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
#: Symbols put between the letters of a word.
FILLERS = " .-_*/~"
PUNCTUATION = ".,;:?\"'#%&*()[]{}-_/~"
#: Costs, as negative logarithms: a symbol for a letter, a symbol for itself, a filler that stays,
#: and one letter for a doubled one.
AS_LETTER, AS_ITSELF, FILLER_STAYS, HALVED = 1.0, 8.0, 3.0, 8.0

#: Buckets for the counts of one, two and three characters (4 MB).
COUNT_BITS = 20
#: Characters that are counted at a time.
CHUNK_CHARS = 1_000_000
#: Most labelled texts of each kind that the scorer learns from, taken by a hash of their id.
TRAINING_ROWS = 3_000
#: Most word beginnings that it weighs, and the least evidence for one (log-likelihood ratio).
MARKERS, LEAST_EVIDENCE = 1_024, 15.0
#: Lengths of word beginnings, in bytes.  A shorter word counts once more, as a whole.
BEGINNINGS = (3, 4, 5, 6, 7)

#: Kinds of characters, as bits.  Those beyond the basic plane count as its last one, as nothing.
_LETTER, _LOOKALIKE, _FILLER, _BLANK = 1, 2, 4, 8
_KINDS = np.array(
    [c.isalpha() * _LETTER | (c in LOOKALIKES) * _LOOKALIKE | (c in FILLERS) * _FILLER | c.isspace() * _BLANK for c in map(chr, range(0x10000))],
    np.uint8,
)
_WORD_BYTE = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])
_MASK = (1 << 64) - 1
_FIRST_BYTES = np.array([_MASK - (_MASK >> 8 * n) for n in range(9)], np.uint64)
_FACTOR, _SPREAD = 0x100000001B3, 0x9E3779B97F4A7C15


def _codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points and their kinds."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.int32)
    return codes, _KINDS.take(codes, mode="clip")


@dataclass
class CharacterModel:
    """Probability of a letter, or of 0 for anything else, after the two characters before."""

    counts: np.ndarray
    total: float
    known: dict[tuple[int, int, int], float] = field(default_factory=dict)

    @staticmethod
    def places(text: str) -> np.ndarray:
        """Buckets of all runs of one, two and three characters."""
        codes, kinds = _codes(text)
        letters = (codes * (kinds & _LETTER)).astype(np.uint64)
        found, total = [], np.ones(len(letters), np.uint64)
        for order in range(3):
            total = total[: len(letters) - order] * np.uint64(_FACTOR) + letters[order:]
            found.append((total * np.uint64(_SPREAD)) >> np.uint64(64 - COUNT_BITS))
        return np.concatenate(found).astype(np.int64)

    def count(self, *characters: int) -> float:
        total = 1
        for character in characters:
            total = total * _FACTOR + character
        return float(self.counts[(total * _SPREAD & _MASK) >> (64 - COUNT_BITS)])

    def cost(self, first: int, second: int, third: int) -> float:
        """Negative logarithm of the probability of ``third``."""
        key = first, second, third
        if key not in self.known:
            if len(self.known) > 1 << 18:
                self.known.clear()
            one = (self.count(third) + 1) / (self.total + 1000)
            two = (self.count(second, third) + 5 * one) / (self.count(second) + 5)
            self.known[key] = -math.log(min((self.count(*key) + 5 * two) / (self.count(first, second) + 5), 1.0))
        return self.known[key]


def count_characters(documents: DataFrame) -> CharacterModel:
    """Model from every character of every text.  Its size does not depend on the corpus."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, size = np.zeros(1 << COUNT_BITS, np.int64), [], 0
        for batch in batches:
            for text in batch["text"]:
                text = text.as_py() or ""
                waiting.append(text.lower())
                size += len(text)
                if size >= CHUNK_CHARS:
                    counts += np.bincount(CharacterModel.places(" ".join(waiting)), minlength=len(counts))
                    waiting, size = [], 0
        if size:
            counts += np.bincount(CharacterModel.places(" ".join(waiting)), minlength=len(counts))
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts[places])], ["place", "n"])

    summed = documents.select("text").mapInArrow(tally, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    table = summed.toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.float32)
    counts[table["place"].to_numpy()] = table["n"].to_numpy()
    return CharacterModel(counts, float(counts.sum(dtype=float)) / 3)


def _choices(symbol: str, count: int) -> list[tuple[str, float]]:
    """What a run of ``count`` equal symbols can stand for, with costs."""
    if symbol in LOOKALIKES:
        letters = [(letter * n, AS_LETTER) for letter in LOOKALIKES[symbol] for n in range(1, min(count, 2) + 1)]
        return [*letters, (symbol * count, AS_ITSELF)]
    if symbol in FILLERS:
        return [("", 0.0), (symbol, FILLER_STAYS)]
    if not symbol.isalpha():
        return [(symbol * count, 0.0)]
    return [(symbol, 0.0)] if count == 1 else [(symbol * 2, 0.0), (symbol, HALVED if count == 2 else 0.0)]


def decode(word: str, model: CharacterModel) -> str:
    """The most likely plain form of a disguised word."""
    runs: list[tuple[str, int]] = []
    for symbol in word:
        if runs and runs[-1][0] == symbol:
            runs[-1] = symbol, runs[-1][1] + 1
        else:
            runs.append((symbol, 1))
    # For the last two characters: the cost so far and the choices made, last one first.
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for symbol, count in runs:
        following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for text, price in _choices(symbol, count):
            letters = [ord(c) if c.isalpha() else 0 for c in text[:2]]
            for (first, second), (cost, path) in best.items():
                cost += price
                for letter in letters:
                    cost += model.cost(first, second, letter)
                    first, second = second, letter
                if (first, second) not in following or cost < following[first, second][0]:
                    following[first, second] = cost, (text, path)
        best = following
    ends = [(cost + model.cost(*state, 0), path) for state, (cost, path) in best.items()]
    path, parts = min(ends, key=lambda end: end[0])[1], []
    while path:
        parts.append(path[0])
        path = path[1]
    return "".join(reversed(parts))


def disguised_words(text: str) -> list[tuple[int, int]]:
    """Where words stand that mix letters with lookalikes or fillers or repeat a letter three
    times, and rows of three or more single characters."""
    codes, kinds = _codes(text)
    blank = np.concatenate(([_BLANK], kinds & _BLANK, [_BLANK]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return []
    letter, lookalike, filler = (kinds & kind != 0 for kind in (_LETTER, _LOOKALIKE, _FILLER))
    either, same = letter | lookalike, codes[1:] == codes[:-1]
    odd = np.zeros(len(codes), bool)
    odd[:-1] = lookalike[:-1] & letter[1:]
    odd[:-2] |= letter[:-2] & ((lookalike[1:-1] & either[2:] & ~same[1:]) | (same[:-1] & same[1:]))
    odd[:-4] |= letter[:-4] & filler[1:-3] & either[2:-2] & filler[3:-1] & either[4:]
    odd[ends[(ends - starts > 1)] - 1] = False
    found = np.zeros(len(starts), bool)
    found[np.searchsorted(starts, np.flatnonzero(odd), "right") - 1] = True
    single = (ends - starts == 1) & either[starts] & ((starts == 0) | (codes[starts - 1] == 32))
    change = np.flatnonzero(np.diff(np.concatenate(([False], single, [False])).astype(np.int8)))
    spans = [(int(starts[a]), int(ends[b - 1])) for a, b in zip(change[::2], change[1::2]) if b - a >= 3]
    spans += zip(starts[found & ~single].tolist(), ends[found & ~single].tolist())
    return sorted(spans)


def restore(text: str | None, model: CharacterModel, known: dict[str, str]) -> str:
    """The lower-case text with its disguised words in plain letters.  ``known`` keeps decoded
    words for the next texts."""
    text, parts, done = (text or "").lower(), [], 0
    for start, end in disguised_words(text):
        word = text[start:end]
        plain = known.get(word)
        if plain is None:
            # Marks at the edge of a word are punctuation; only in front can some be letters.
            core = word.lstrip(PUNCTUATION).rstrip(PUNCTUATION + "!|")
            plain = word.replace(core, decode(core, model), 1) if core else word
            if len(word) <= 64:
                if len(known) >= 100_000:
                    known.clear()
                known[word] = plain
        parts += text[done:start], plain
        done = end
    return "".join([*parts, text[done:]])


def word_beginnings(text: str) -> np.ndarray:
    """One number for each beginning of each word: its bytes, and its length in the last one."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    word = np.concatenate(([False], _WORD_BYTE[data], [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    # The eight bytes from each place on, as one number.
    eights = np.ndarray(len(data), ">u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))
    lengths = ends - starts
    codes = eights[starts].astype(np.uint64) & _FIRST_BYTES[np.minimum(lengths, 8)]
    found = [(codes & _FIRST_BYTES[n] | np.uint64(n))[lengths >= n - 1] for n in BEGINNINGS]
    return np.concatenate(found).view(np.int64)


@dataclass
class Scorer:
    """``markers`` are sorted word beginnings with a weight each."""

    characters: CharacterModel
    markers: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, beginnings: np.ndarray) -> np.ndarray:
        """Positions of the markers that a text has."""
        if not len(self.markers):
            return np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.markers, beginnings), len(self.markers) - 1)
        return np.unique(at[self.markers[at] == beginnings])

    def score(self, text: str | None, known: dict[str, str]) -> float:
        margin = self.bias + self.weights[self.present(word_beginnings(restore(text, self.characters, known)))].sum()
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit_weights(present: np.ndarray, toxic: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the bias."""
    rows = np.hstack([present, np.ones((len(present), 1))])
    limits = np.full(rows.shape[1], penalty)
    limits[-1] = 1e-6
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (toxic - chance) - limits * weights
        step = np.linalg.solve((rows.T * (chance * (1 - chance))) @ rows + np.diag(limits + 1e-9), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Scorer:
    """Scorer from all texts and from ``labels`` (``doc_id, toxic``; 1 is toxic, 0 is not).

    It learns from at most ``rows`` labelled ids of each kind, chosen by a hash.  Ids with both
    labels, with others or with none are left out.  Without texts of both kinds every score is
    0.5."""
    characters = count_characters(documents)
    shared = documents.sparkSession.sparkContext.broadcast(characters)
    agreed = stored(
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other").select("doc_id", "toxic")
    )
    totals = {toxic: n for toxic, n in agreed.groupBy("toxic").count().collect()}
    chosen = [agreed.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for kind in (0, 1)]

    @F.arrow_udf("array<long>")
    def beginnings(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, str] = {}
        for batch in texts:
            found = [np.unique(word_beginnings(restore(t.as_py(), shared.value, known))) for t in batch]
            yield pa.array(found, pa.list_(pa.int64()))

    named = documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    learned = stored(named.select("doc_id", "toxic", beginnings("text").alias("beginnings")))
    sizes = {toxic: n for toxic, n in learned.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Scorer(characters, np.zeros(0, np.int64), np.zeros(0), 0.0)

    seen = learned.select("toxic", F.explode("beginnings").alias("marker")).groupBy("marker")
    seen = seen.agg(F.count_if(F.col("toxic") == 1).cast("double").alias("a"), F.count_if(F.col("toxic") == 0).cast("double").alias("b"))
    share = (F.col("a") + F.col("b")) / (sizes[0] + sizes[1])
    evidence = 2 * (
        F.col("a") * F.log(F.col("a") / (share * sizes[1]))
        + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (share * sizes[0]))).otherwise(0.0)
    )
    telling = seen.where((F.col("a") > 0) & (F.col("a") * sizes[0] > F.col("b") * sizes[1])).withColumn("evidence", evidence)
    top = telling.where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "marker").limit(MARKERS)
    markers = np.sort(np.array([row.marker for row in top.collect()], np.int64))
    scorer = Scorer(characters, markers, np.zeros(len(markers)), 0.0)

    held = F.array_intersect("beginnings", F.array(*(F.lit(int(m)) for m in markers)).cast("array<long>"))
    table = learned.select("doc_id", "toxic", held.alias("held")).toArrow().sort_by("doc_id")
    present = np.zeros((len(table), len(markers)), np.float64)
    for row, found in enumerate(table["held"].to_pylist()):
        present[row, scorer.present(np.array(found, np.int64))] = 1
    weights = fit_weights(present, table["toxic"].to_numpy().astype(float))
    # The sample has as many toxic texts as others; the bias follows the labels' own share.
    bias = weights[-1] + math.log(totals[1] / totals[0]) - math.log(sizes[1] / sizes[0])
    return Scorer(characters, markers, weights[:-1], float(bias))


def score(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """``documents`` with the column ``toxicity`` (0 to 1, higher is more toxic) of every whole
    text.  Null and empty texts have no words and get the score of a text without markers."""
    shared = documents.sparkSession.sparkContext.broadcast(scorer)

    @F.arrow_udf("double")
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, str] = {}
        for batch in texts:
            yield pa.array([shared.value.score(t.as_py(), known) for t in batch], pa.float64())

    return documents.withColumn("toxicity", scores("text"))

"""Token counts of whole texts under a word-level BPE vocabulary.

The vocabulary file is the JSON of the ``tokenizers`` library: pre-tokens are lower-cased
words, digits or symbol runs; their last byte carries an end-of-word mark; merges apply by
rank.  Only the number of tokens is wanted, so no token strings are built: the bytes of many
pre-tokens lie in one ragged array, and each round applies every pre-token's lowest-ranked
pair at once until no pair is left.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncostage.llm.texts import cut_text, run_starts

#: Pre-tokens whose counts a task remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 500_000

_NO_PAIR = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself
    where it is visible, else the next free one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class MergeCounter:
    """Counts the symbols that remain of pre-tokens once all merges are applied."""

    def __init__(self, definition: str) -> None:
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], np.int64)
        self.last = np.array([vocabulary[c + end] for c in characters], np.int64)
        pairs = [(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.width = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        specials = [t["content"] for t in tokenizer["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, specials))) if specials else None
        split = next(p for p in tokenizer["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.known: dict[str, int] = {}

    def pair_ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each symbol, if both belong to one pre-token."""
        ranks = np.full(len(symbols), _NO_PAIR)
        keys = symbols[:-1] * self.width + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = (self.keys[at] == keys) & (owner[:-1] == owner[1:])
        ranks[:-1][found] = self.ranks[at[found]]
        return ranks

    def count(self, words: list[str]) -> np.ndarray:
        """Symbols left of each non-empty pre-token."""
        encoded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        counts = lengths.copy()
        data = np.frombuffer(b"".join(encoded), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(words)), lengths)
        while len(symbols):
            ranks = self.pair_ranks(symbols, owner)
            starts = run_starts(owner)
            sizes = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(ranks, starts)
            chosen = (ranks == np.repeat(lowest, sizes)) & (ranks != _NO_PAIR)
            places = np.flatnonzero(chosen)
            # Of pairs that overlap, as in a run of one letter, every second one merges.
            first = np.concatenate(([True], np.diff(places) != 1)) if len(places) else chosen[:0]
            run = np.maximum.accumulate(np.where(first, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - run) % 2 == 0]
            symbols[places] = self.merged[ranks[places]]
            counts -= np.bincount(owner[places], minlength=len(words))
            keep = np.repeat(lowest != _NO_PAIR, sizes)
            keep[places + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def pre_tokens(self, text: str) -> list[str]:
        # The vocabulary lower-cases letter by letter: a capital sigma at a word's end too.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.pattern.findall(plain)

    def text_counts(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text.  Texts are taken together up to a number of characters, so
        that one round of merging serves the new pre-tokens of many."""
        totals = [0] * len(texts)
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            for part in cut_text(text or ""):
                plain = self.special.split(part) if self.special and "<" in part else [part]
                totals[i] += len(plain) - 1
                waiting += [(i, self.pre_tokens(p)) for p in plain if p]
                size += len(part)
                if size > 2_000_000:
                    self._settle(waiting, totals)
                    waiting, size = [], 0
        self._settle(waiting, totals)
        return totals

    def _settle(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = [w for w in set().union(*(words for _, words in waiting)) if w not in self.known]
        if new:
            self.known.update(zip(new, self.count(new).tolist()))
        for i, words in waiting:
            totals[i] += sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(definition: str) -> MergeCounter:
    """One counter for all tasks of a Python worker, so that they share known pre-tokens."""
    return MergeCounter(definition)


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``documents``.

    ``vocabulary`` is the path of the tokenizer file; the driver reads it (a few MB) and the
    tasks get its contents.  A null text counts as empty: no bytes, no tokens.  Strings of
    special tokens inside a text count as one token each.  Repeated rows and null ids are
    kept as they are; further columns are not read."""
    with open(vocabulary, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(definition.value)
        for batch in batches:
            yield pa.array(counter.text_counts(batch.to_pylist()), pa.int64())

    text = F.col("text")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        tokens(text).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

"""Byte-level BPE encoding and decoding with a finite-state transducer.

A vocabulary of byte strings with merge ranks decides one token sequence for every text.
Two facts turn it into a left-to-right machine: a sequence is the right one exactly when
each two neighbours would stay apart if they were encoded alone, and hence every prefix of a
text has one last token.  The transducer's state holds the tokens that may still grow; its
output is certain as soon as none can, which takes a bounded lookahead.
States and transitions are worked out when a text first needs them and then looked up.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from oncostage.llm.texts import cut_text

#: How texts are split before merging: contractions, words, numbers and symbols with at most
#: one leading blank, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Transitions and token pairs that a Python worker remembers before it starts afresh.  Texts of a
#: few languages need fewer, so it seldom does.
REMEMBERED = 800_000
REMEMBERED_PIECES = 200_000
TRIED_TOKENS = 8
#: Bytes read between two attempts to emit tokens within a piece.
SETTLED_BYTES = 64

#: A state: the boundaries from which a token may still grow, in text order, each with the token
#: that ends there and the bytes read since.  The last one is the current position.
State = tuple[tuple[int, bytes], ...]
START: State = ((-1, b""),)
#: A node of the transducer: for each byte the next node and the last token, and its own state.
Node = dict[int, tuple["Node", int] | State]
OWN_STATE = -1


def read_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts whose merge gives ``token``; none for a single byte."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        _, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def longer_tokens(ranks: dict[bytes, int]) -> dict[bytes, list[int]]:
    """For each beginning of a token, the first few longer tokens that start with it."""
    longer: dict[bytes, list[int]] = {}
    for token, rank in ranks.items():
        for end in range(1, len(token)):
            found = longer.setdefault(token[:end], [])
            if len(found) < TRIED_TOKENS:
                found.append(rank)
    return longer


class Transducer:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longer = longer_tokens(ranks)
        self.apart: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int, int]]] = {}
        self.known: dict[str, bytes] = {}
        self.forget()

    def forget(self) -> None:
        self.start: Node = {OWN_STATE: START}
        self.nodes: dict[State, Node] = {START: self.start}
        self.transitions = 0

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int, int]]:
        """The symbols that stand at one end of ``token`` (side 0: its start, 1: its end)
        while it is merged from bytes, each with the ranks at which it appears and goes."""
        known = self.edges.get((token, side))
        if known is None:
            parts = last_merge(token, self.ranks)
            known, rank = [], self.ranks[token]
            if parts:
                inner = self.edge(parts[side], side)
                known = [*inner[:-1], (*inner[-1][:2], rank)]
            known.append((token, rank if parts else -1, len(self.ranks)))
            self.edges[token, side] = known
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are what their joined bytes encode to: at no time
        is the pair at their border the lowest-ranked one.  Of equal ranks the left pair
        merges first."""
        if left < 0:
            return True
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > REMEMBERED:
                self.apart.clear()
            ends, starts = self.edge(self.tokens[left], 1), self.edge(self.tokens[right], 0)
            i = j = 0
            known = True
            while known and i < len(ends) and j < len(starts):
                (a, _, a_goes), (b, _, b_goes) = ends[i], starts[j]
                rank = self.ranks.get(a + b)
                known = rank is None or rank >= a_goes or rank > b_goes
                i, j = i + (a_goes <= b_goes), j + (b_goes <= a_goes)
            self.apart[left, right] = known
        return known

    def may_grow(self, last: int, longer: list[int]) -> bool:
        """Whether one of the ``longer`` tokens may follow the token ``last``.

        If there are more of them than are listed, the answer is yes, which costs a state
        that holds more than it need but changes no result."""
        return len(longer) == TRIED_TOKENS or any(self.stay_apart(last, token) for token in longer)

    def advance(self, state: State, byte: bytes) -> tuple[State, int]:
        """The state after one more byte, and the last token of all that is read so far."""
        ended = None
        grown: list[tuple[int, bytes]] = []
        for last, partial in state:
            partial += byte
            if ended is None:
                token = self.ranks.get(partial)
                if token is not None and self.stay_apart(last, token):
                    ended = token
            longer = self.longer.get(partial)
            if longer and self.may_grow(last, longer):
                grown.append((last, partial))
        if ended is None:
            raise ValueError("the vocabulary lacks a single byte")
        return (*grown, (ended, b"")), ended

    def transition(self, node: Node, byte: int) -> tuple[Node, int]:
        """Works out where ``byte`` leads from ``node`` and notes it there."""
        state, token = self.advance(node[OWN_STATE], bytes((byte,)))
        node[byte] = move = (self.nodes.setdefault(state, {OWN_STATE: state}), token)
        self.transitions += 1
        return move

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of a piece.  They are certain, and can be emitted, whenever no earlier boundary
        than the current position can grow; the last tokens of the prefixes lead back to them."""
        if self.transitions > REMEMBERED:
            self.forget()
        node, lasts, out = self.start, [], []
        for start in range(0, len(piece), SETTLED_BYTES):
            for byte in piece[start : start + SETTLED_BYTES]:
                node, token = node.get(byte) or self.transition(node, byte)
                lasts.append(token)
            if len(node[OWN_STATE]) == 1:
                out += self.settle(lasts)
                lasts.clear()
        return out + self.settle(lasts)

    def settle(self, lasts: list[int]) -> list[int]:
        found, at = [], len(lasts)
        while at:
            token = lasts[at - 1]
            found.append(token)
            at -= len(self.tokens[token])
        return found[::-1]

    def encode(self, text: str, pattern: regex.Pattern) -> array:
        ids, known = array("i"), self.known
        for part in cut_text(text):
            pieces = pattern.findall(part)
            for piece in set(pieces).difference(known):
                known[piece] = array("i", self.encode_piece(piece.encode())).tobytes()
            ids.frombytes(b"".join(map(known.__getitem__, pieces)))
            if len(known) > REMEMBERED_PIECES:
                known.clear()
        return ids


class StreamDecoder:
    """Turns token ids that arrive bit by bit into text.  Bytes of an unfinished character
    wait for the next call; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


@lru_cache(maxsize=1)
def _transducer(content: bytes) -> Transducer:
    """One transducer for all tasks of a Python worker: it is slow until it knows the text."""
    return Transducer(read_ranks(content))


def encode_and_decode(documents: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN, step: int = 1_000_000) -> DataFrame:
    """``doc_id, token_ids, text`` for every row of ``documents``: the ids of its whole text, and
    the text that they decode to, ``step`` ids at a time, which equals the input.  Results leave
    a task as soon as they hold ``step`` ids.

    ``vocabulary`` is the path of a file with one base64 token and its rank a line; the
    driver reads it (about a MB).  A null text counts as empty and gives an empty list.
    Strings of special tokens are ordinary text.  Repeated rows and null ids stay."""
    with open(vocabulary, "rb") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())
    kind = StructType([StructField("token_ids", ArrayType(IntegerType())), StructField("text", StringType())])

    @F.arrow_udf(kind)
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer, split = _transducer(content.value), regex.compile(pattern)
        tokens = [transducer.tokens.get(i, b"") for i in range(max(transducer.tokens) + 1)]
        for batch in batches:
            ids, ends, texts = array("i"), [0], []
            for row, text in enumerate(batch, 1):
                ids.extend(transducer.encode(text.as_py() or "", split))
                stream = StreamDecoder(tokens)
                parts = [stream.feed(ids[i : min(i + step, len(ids))]) for i in range(ends[-1], len(ids), step)]
                texts.append("".join([*parts, stream.feed((), last=True)]))
                ends.append(len(ids))
                if len(ids) >= step or row == len(batch):
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
                    yield pa.StructArray.from_arrays([lists, pa.array(texts, pa.string())], ["token_ids", "text"])
                    ids, ends, texts = array("i"), [0], []

    return documents.select("doc_id", code("text").alias("coded")).select("doc_id", "coded.token_ids", "coded.text")

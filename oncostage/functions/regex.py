"""Regular-expression helpers that keep all matching inside the JVM.

Patterns are Java regular expressions.  ``rx`` adds the flags that make them read French
clinical prose the way the rules intend: case-insensitive for accented letters too
(``i`` with ``U``), Unicode word characters and white space for ``\\b``, ``\\w`` and ``\\s``
(``U``), and only ``\\n`` as a line end for ``.`` (``d``).

``mentions`` returns every match of a pattern with its character offsets, which the
window rules (negation before a mention, doubt around it) need.  Spark has no
"find all with positions", so the offsets come from zipping ``regexp_extract_all`` with
``split`` on the same pattern: the pieces between matches give the starts.  Patterns used
with it must never match the empty string.

Java tries a pattern anew at every character, which for long lists of terms costs far more than
reading the text.  Whole texts are therefore looked through first with an outline of the
pattern, in one pass of an automaton, and only the passages that the outline fits are matched.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAGS = "(?iUd)"


def rx(pattern: str) -> str:
    """Pattern with the case, Unicode and line flags used throughout."""
    return FLAGS + pattern


def words(*terms: str) -> str:
    """Alternation of terms, each a whole word; a space inside a term is any white space."""
    body = "|".join(t.replace(" ", r"\s+") for t in terms)
    return rf"\b(?:{body})\b"


_PARTS = re.compile(r"\[(?:\\.|[^\]\\])*\]|\\.|\(\?<?[=!][^()]*\)|\(\?:|\{0,[0-9]{2,}\}|.", re.DOTALL)
_BLANKS = r"\s\x0B\x{85}\p{Z}"


def outline(pattern: str) -> str:
    """A pattern for Arrow's matcher that fits every text in which ``pattern`` occurs, and few
    others: word boundaries and looks around are left out, and long gaps have any length."""

    def loose(part: str) -> str:
        if part.startswith("(?") and part != "(?:" or part == r"\b":
            return ""
        if part.startswith("{0,"):
            return "*"
        if part.startswith("[") and not part.startswith("[^"):
            # A dotted capital or dotless small i counts as an i here, unlike in Arrow.
            return part[:-1].replace(r"\s", _BLANKS) + ("İı]" if "i" in part.lower() else "]")
        return {r"\s": f"[{_BLANKS}]", r"\w": r"\S", r"\d": r"\p{Nd}", "i": "[iİı]", "I": "[iİı]"}.get(part, part)

    return "".join(map(loose, _PARTS.findall(pattern)))


def where_possible(text: Column, pattern: str) -> Column:
    """``text`` where the pattern may occur in it, else null."""
    loose = outline(pattern)

    @F.arrow_udf("boolean")
    def possible(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, loose, ignore_case=True)

    return F.when(possible(text), text)


#: White space longer than this inside a passage makes the whole text one passage.
LONGEST_BLANK = 16
_TOO_BLANK = re.compile(rf"\s{{{LONGEST_BLANK + 1}}}")
#: Characters kept around a passage for word boundaries and looks around.
MARGIN = 20
_START, _END = "\x01", "\x02"
#: A token's start, which the outlines leave out though few texts would pass it.
TOKEN_START = "(?<![A-Za-z0-9])"


def longest_match(pattern: str) -> int | None:
    """Most characters that a match can have while no white space in it is longer than
    :data:`LONGEST_BLANK`; null for a pattern that repeats anything else without end.

    The pattern is shortened to its longest match: a character for each class, then for each
    group, from the inside, its longest alternative."""
    p = re.sub(r"\(\?<?[=!][^()]*\)|\\b", "", pattern)
    p = re.sub(r"\\s[*+]", "_" * LONGEST_BLANK, p)
    p = re.sub(r"\[(?:\\.|[^\]\\])*\]|\\.", "_", p)
    p = re.sub(r"[^()]\{(?:[0-9]+,)?([0-9]+)\}", lambda m: "_" * int(m[1]), p)
    if re.search(r"[*+{]", p):
        return None
    while "(" in p:
        p = re.sub(r"\((?:\?:)?([^()]*)\)", lambda m: max(m[1].split("|"), key=len), p)
    return max(map(len, p.split("|")))


def _passages(text: str, marked: str, reach: int, margin: int) -> list[tuple[int, str]]:
    """The stretches of ``text`` from ``margin`` before each marked start to ``reach`` behind its
    end, each with its place in the text."""
    if _START in text or _END in text:
        return [(0, text)]
    spans: list[list[int]] = []
    before, *rest = marked.split(_START)
    at = len(before)
    for part in rest:
        fitting = part.index(_END)
        # From a blank on, so that what stands before each word is known.
        start, end = max(text.rfind(" ", 0, max(at - margin, 0)), 0), at + fitting + reach
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
        at += len(part) - 1
    found = [(start, text[start:end]) for start, end in spans]
    return [(0, text)] if any(_TOO_BLANK.search(passage) for _, passage in found) else found


def _cut(texts: pa.Array, loose: str, reach: int, margin: int = MARGIN) -> list[list[tuple[int, str]] | None]:
    """:func:`_passages` of every text, or of every list of passages cut before; null where the
    outline fits nowhere."""
    cut: list[list[tuple[int, str]] | None] = [None] * len(texts)
    rows = np.arange(len(texts))
    if pa.types.is_list(texts.type):
        rows, texts = pc.list_parent_indices(texts).to_numpy(), texts.flatten()
    fits = pc.fill_null(pc.match_substring_regex(texts, loose, ignore_case=True), False)
    chosen = texts.filter(fits)
    marked = pc.replace_substring_regex(chosen, f"(?i)(?:{loose})", rf"{_START}\0{_END}")
    for row, text, marks in zip(rows[fits.to_numpy(zero_copy_only=False)].tolist(), chosen.to_pylist(), marked.to_pylist()):
        cut[row] = (cut[row] or []) + _passages(text, marks, reach, margin)
    return cut


def _stretch(pattern: str) -> str:
    """The outline that marks where matches may begin."""
    loose = outline(pattern)
    return f"(?:^|[^A-Za-z0-9])(?:{loose})" if pattern.startswith(TOKEN_START) else loose


def passages(text: Column, *patterns: str) -> Column:
    """The parts of ``text`` where any of the patterns may occur, in order, as an array; null
    where none can occur.  ``text`` may also be such an array, cut for these patterns and others.

    A match begins inside a stretch that the outline fits, so such a stretch and the length of
    the longest match behind it hold every match whole."""
    longest = [longest_match(p) for p in patterns]
    if None in longest:
        possible = where_possible(text, "|".join(patterns))
        return F.when(possible.isNotNull(), F.array(possible))
    loose = "|".join(map(_stretch, patterns))
    reach = max(longest) + LONGEST_BLANK + MARGIN

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([found and [passage for _, passage in found] for found in _cut(texts, loose, reach)], pa.list_(pa.string()))

    # Passages for many patterns are read many times.  Spark would cut them anew each time.
    return cut(text) if len(patterns) == 1 else cut.asNondeterministic()(text)


def has(text: Column, pattern: str) -> Column:
    """True when the pattern occurs in text; null text gives false."""
    return F.coalesce(F.exists(passages(text, pattern), lambda p: p.rlike(rx(pattern))), F.lit(False))


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Text of the first match (or of one of its groups); null when there is none."""
    return F.get(all_matches(text, pattern, group), F.lit(0))


def matches_within(text: Column, pattern: str, group: int = 0) -> Column:
    """:func:`all_matches` for short pieces of text, also inside array functions."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(rx(pattern)), F.lit(group)), F.array().cast("array<string>")
    )


def all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Array of every non-overlapping match, left to right (empty for null text)."""
    found = F.transform(passages(text, pattern), lambda p: F.regexp_extract_all(p, F.lit(rx(pattern)), F.lit(group)))
    return F.coalesce(F.flatten(found), F.array().cast("array<string>"))


def first_position(text: Column, pattern: str) -> Column:
    """0-based start of the first match, or null."""
    pos = F.regexp_instr(text, F.lit(rx(pattern)))
    return F.when(pos > 0, pos - 1)


#: Characters kept before and after each mention for the rules that look around it.
SURROUNDINGS = 420


def add_mentions(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Adds a column for each pattern: every match as ``struct(start, end, match, before, after)``
    with 0-based, end-exclusive offsets and up to :data:`SURROUNDINGS` characters on each side.

    Only the passages around possible matches are read.  ``split(passage, p, -1)`` yields the n+1
    pieces around the n matches in it; the start of match i is the total length of the pieces and
    matches before it.  Both arrays are built before they are used, so each is computed once."""

    def split(pattern: str) -> Callable[[Column], Column]:
        found, pieces = F.lit(rx(pattern)), rx(pattern)
        return lambda p: F.struct(
            p["at"].alias("at"), p["text"].alias("text"),
            F.regexp_extract_all(p["text"], found, F.lit(0)).alias("found"), F.split(p["text"], pieces, -1).alias("pieces"),
        )

    df = df.select("*", *[_placed_passages(F.col(text), p).alias(out + "__passages") for out, p in patterns.items()])
    df = df.select("*", *[F.transform(out + "__passages", split(p)).alias(out + "__split") for out, p in patterns.items()])
    found = [F.coalesce(F.flatten(F.transform(out + "__split", _mentions)), F.array().cast(_MENTIONS)).alias(out) for out in patterns]
    return df.select("*", *found).drop(*[out + end for out in patterns for end in ("__passages", "__split")])


_MENTIONS = "array<struct<start:int,end:int,match:string,before:string,after:string>>"


def _placed_passages(text: Column, pattern: str) -> Column:
    """:func:`passages` with their places in the text, wide enough for what surrounds a match."""
    loose, longest = _stretch(pattern), longest_match(pattern)
    if longest is None:
        raise ValueError(f"matches of this pattern have no longest length: {pattern}")
    margin = MARGIN + SURROUNDINGS

    @F.arrow_udf("array<struct<at:int,text:string>>")
    def cut(texts: pa.Array) -> pa.Array:
        found = _cut(texts, loose, longest + LONGEST_BLANK + margin, margin)
        placed = [passages and [{"at": at, "text": passage} for at, passage in passages] for passages in found]
        return pa.array(placed, pa.list_(pa.struct([("at", pa.int32()), ("text", pa.string())])))

    return cut(text)


def _mentions(p: Column) -> Column:
    """The mentions in one split passage."""
    none = F.array().cast(_MENTIONS)

    def step(acc: Column, i: Column) -> Column:
        start = acc["pos"] + F.length(F.element_at(p["pieces"], i + 1))
        m = F.element_at(p["found"], i + 1)
        end = start + F.length(m)
        mention = F.struct(
            (p["at"] + start).alias("start"), (p["at"] + end).alias("end"), m.alias("match"),
            window(p["text"], start - SURROUNDINGS, start).alias("before"), window(p["text"], end, end + SURROUNDINGS).alias("after"),
        )
        return F.struct(end.alias("pos"), F.array_append(acc["acc"], mention).alias("acc"))

    n = F.size(p["found"])
    init = F.struct(F.lit(0).alias("pos"), none.alias("acc"))
    return F.when(n > 0, F.aggregate(F.sequence(F.lit(0), n - 1), init, step, lambda acc: acc["acc"])).otherwise(none)


def before(mention: Column, length: int) -> Column:
    """The ``length`` characters before a mention, or as many as there are."""
    return F.substring(mention["before"], -length, length)


def around(mention: Column, left: int, right: int) -> Column:
    """A mention with ``left`` characters before and ``right`` after it."""
    return F.concat(before(mention, left), mention["match"], F.substring(mention["after"], 1, right))


def match_groups(found: Column, pattern: str, groups: int) -> Column:
    """Array of ``struct(raw, g1..gk)`` for matches of the pattern (an unmatched group is the
    empty string).  The groups are read from the matches, not from the text once more."""
    return F.transform(
        found, lambda w: F.struct(w.alias("raw"), *[F.regexp_extract(w, rx(pattern), g).alias(f"g{g}") for g in range(1, groups + 1)])
    )


def add_match_groups(df: DataFrame, text: str, pattern: str, groups: int, out: str) -> DataFrame:
    """Adds ``out``: :func:`match_groups` of every match in text order."""
    df = df.withColumn(out + "__found", all_matches(F.col(text), pattern))
    return df.withColumn(out, match_groups(F.col(out + "__found"), pattern, groups)).drop(out + "__found")


def window(text: Column, start: Column, end: Column) -> Column:
    """``text[start:end]`` with 0-based offsets clamped to the text, as a substring."""
    s = F.greatest(start, F.lit(0))
    e = F.least(end, F.length(text))
    return F.when(e > s, F.substring(text, s + 1, e - s)).otherwise(F.lit(""))

"""Search for credentials in texts, with a random forest that sorts out false findings.

Findings are long runs of key-like characters with a digit, and whole values of any form that
are assigned to a credential's name or stand in an address before the host.  Findings whose format or
wording leaves no doubt are labels; a forest learned from them judges all findings by length,
changes between kinds of characters, share of dictionary words, path and neighbouring words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, zip_longest

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncostage.llm.texts import stored

#: Most findings of each label that the forest and its dictionary are learned from.
TRAINING_FINDINGS = 10_000
CONTEXT_CHARS = 60

_KEY_RUN = re.compile(r"[A-Za-z0-9+/_-]{12,}")
_DIGIT = re.compile("[0-9]")
#: A credential's name up to where its value begins.
_ASSIGNMENT = re.compile(
    r"""(?:token|passw(?:or)?d|passphrase|pwd|secret|credential|authorization|(?:api|access|private|auth|secret)[_-]?key)"""
    r"""[\w.-]{0,40}["'\])]{0,2}\s{0,8}(?::=|=>|={1,3}|:)\s{0,8}(?:(?:bearer|basic)\s)?""",
    re.I,
)
_QUOTED = re.compile(r""""([^"\n]+)"|'([^'\n]+)'""")
_BARE = re.compile(r"""[^\s"'`]*[^\s"'`.,;:)\]}>]""")
#: The password of an address, or the user where there is no password.
_USER_PART = re.compile(r"""://(?:[^\s/:@"<>]*:)?([^\s/"<>]+)@""")
#: Words that announce a credential, and parts of paths that hold settings or examples.
_CREDENTIAL_WORDS = re.compile(r"token|password|passwd|secret|api|key|auth|credential", re.I)
_SETTINGS_PATH = re.compile(r"\.(env|ya?ml|ini|cfg|conf|toml|json|properties)$|secret|config", re.I)
_EXAMPLE_PATH = re.compile(r"test|example|sample|fixture|doc", re.I)
_WORD = re.compile(r"[^\W\d_]{3,}")

FEATURES = [
    "length", "transitions", "digits", "uppers", "hexadecimal", "different", "dictionary",
    "settings_path", "example_path", "credential_before", "assigned", "quoted", "words_before", "words_after",
]


def assigned_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each value that is assigned to a credential's name: all that stands in
    quotes, or else everything up to the next blank, quote or assignment, of any length."""
    names = list(_ASSIGNMENT.finditer(text))
    for name, following in zip_longest(names, names[1:]):
        if quoted := _QUOTED.match(text, name.end()):
            yield quoted.span(quoted.lastindex)
            continue
        limit = following.start() if following else len(text)
        if bare := _BARE.match(text, name.end(), limit):
            # As in "password=...&token=...".
            joined = bare.end() == limit and following and text[limit - 1] == "&"
            yield bare.start(), bare.end() - bool(joined)


def find_candidates(text: str | None) -> Iterator[tuple[int, str, str, str]]:
    """Start, value and the text just before and after each finding."""
    text = text or ""
    spans = {run.span() for run in _KEY_RUN.finditer(text) if _DIGIT.search(text, *run.span())}
    spans.update(assigned_values(text))
    spans.update(match.span(1) for match in _USER_PART.finditer(text))
    for start, end in sorted(spans):
        if start < end:
            yield start, text[start:end], text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]


def character_kind(character: str) -> int:
    return 0 if character.isdigit() else 1 if character.islower() else 2 if character.isupper() else 3


def dictionary_share(value: str, dictionary: frozenset[str]) -> float:
    """Share of the characters that belong to dictionary words, longest words first."""
    value, at, covered = value.lower(), 0, 0
    while at < len(value):
        size = next((n for n in range(min(12, len(value) - at), 2, -1) if value[at : at + n] in dictionary), 0)
        covered += size
        at += size or 1
    return covered / len(value)


def describe(value: str, path: str | None, before: str, after: str, dictionary: frozenset[str]) -> tuple[float, ...]:
    kinds = [character_kind(c) for c in value]
    near = before[-24:]
    return tuple(map(float, (
        len(value), (sum(1 for _ in groupby(kinds)) - 1) / len(value), kinds.count(0) / len(value), kinds.count(2) / len(value),
        re.fullmatch("[0-9a-fA-F]+", value) is not None, len(set(value)) / len(value), dictionary_share(value, dictionary),
        bool(_SETTINGS_PATH.search(path or "")), bool(_EXAMPLE_PATH.search(path or "")),
        bool(_CREDENTIAL_WORDS.search(near)), bool(re.search(r"[=:]\s*[\"']?$", near)), near.endswith(("'", '"')),
        len(_WORD.findall(before)), len(_WORD.findall(after)),
    )))


def certain_label(value: Column, before: Column, after: Column) -> Column:
    """1 for key formats of providers, for keys and quoted passwords assigned to a credential's
    name and for passwords in addresses; 0 for plain numbers, UUIDs, words with a number,
    placeholders and words of a sentence; null where only the forest can tell."""
    name = r"(?i)(token|password|passwd|secret|api_?key)[\"'\]]*\s*[=:]\s*"
    placeholder = value.rlike(r"(?i)^(<.*>|[$%]?\{.*\}|\$[a-z_]+|[*]+|x+|none|null|true|false|pass|passwd|password|secret|token)$")
    key = value.rlike(r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abp]-[0-9A-Za-z-]{10,})$")
    named = before.rlike(name + r"[\"']?$") & value.rlike(r"^(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}$")
    mixed = before.rlike(name + r"[\"']$") & value.rlike(r"^(?=\S*[0-9])(?=\S*[A-Za-z])(?!\S*://)\S{8,}$")
    quoted = before.rlike(r"(?i)(password|passwd)[\"'\]]*\s*[=:]\s*[\"']$") & value.rlike(r"^(?!\S*://)\S{8,}$")
    address = before.rlike(r"://[^\s/:@]*:$") & after.startswith("@") & ~value.contains("?")
    plain = value.rlike(r"^([0-9-]+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[A-Za-z]+[-_]?[0-9]{1,4})$")
    sentence = value.rlike(r"^[A-Za-z]+$") & before.rlike(r"\s$") & after.rlike(r"^[,.]? [A-Za-z]")
    return F.when(key, 1.0).when(placeholder, 0.0).when(named | mixed | quoted | address, 1.0).when(plain | sentence, 0.0)


def scan_secrets(documents: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id, start, length, secret_sha256, probability`` for every finding that the forest
    takes for a credential, and for every certain one; the credential itself is not repeated.

    ``path`` is the column that says where a text comes from, null if unknown.  Null and
    empty texts have no findings; repeated rows repeat theirs.  Where the certain findings
    are all of one kind, or none exist, the certain labels alone decide."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(i, p, *found) for i, p, text in frame.itertuples(index=False) for found in find_candidates(text)]
            names = ["doc_id", "path", "start", "value", "before", "after"]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(path).cast("string").alias("path"), "text")
    found = texts.mapInPandas(search, "doc_id long, path string, start long, value string, before string, after string")
    findings = stored(found.withColumn("label", certain_label(F.col("value"), F.col("before"), F.col("after"))))
    # Drawn by label, so that no number of plain findings crowds out the credentials.
    false, true = (
        findings.where(F.col("label") == label).orderBy(F.xxhash64("value", "doc_id", "start")).limit(TRAINING_FINDINGS)
        for label in (0.0, 1.0)
    )
    labelled = false.unionByName(true)
    around = labelled.select("label", "before", "after").toPandas()
    dictionary = documents.sparkSession.sparkContext.broadcast(
        frozenset(w.lower() for text in (*around["before"], *around["after"]) for w in _WORD.findall(text)[1:-1])
    )

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            columns = zip(frame["value"], frame["path"], frame["before"], frame["after"])
            values = [describe(*row, dictionary.value) for row in columns]
            base = frame[["doc_id", "start", "value", "label"]].astype({"doc_id": "Int64"})
            yield pd.concat([base, pd.DataFrame(values, columns=FEATURES, index=frame.index, dtype=float)], axis=1)

    schema = "doc_id long, start long, value string, label double, " + ", ".join(f"{name} double" for name in FEATURES)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    measured = assembler.transform(findings.mapInPandas(measure, schema))
    if around["label"].nunique() == 2:
        forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=1)
        forest.setWeightCol("weight")
        counts = around["label"].value_counts()
        weight = F.when(F.col("label") == 1, len(around) / 2 / int(counts[1.0])).otherwise(len(around) / 2 / int(counts[0.0]))
        training = stored(labelled.mapInPandas(measure, schema).withColumn("weight", weight))
        judged = forest.fit(assembler.transform(training)).transform(measured)
        chance = F.when(F.col("label") == 1, 1.0).otherwise(vector_to_array("probability")[1])
        judged = judged.withColumn("chance", chance).drop("probability")
    else:
        judged = measured.withColumn("chance", F.coalesce("label", F.lit(0.0)))
    return judged.where("chance >= 0.5").select(
        "doc_id", "start", F.length("value").alias("length"),
        F.sha2(F.col("value").cast("binary"), 256).alias("secret_sha256"), F.col("chance").alias("probability"),
    )

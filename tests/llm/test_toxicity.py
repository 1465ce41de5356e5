"""Restoring disguised words, and held-out accuracy on invented labelled texts."""

import random

import pytest

from oncostage.llm import toxicity

SCHEMA = "doc_id long, text string, toxicity string, toxic string"
# Made-up mild insults, and prose of everyday words, for this test only.
INSULTS = ["idiot", "moron", "loser", "stupid", "pathetic", "worthless"]
PLAIN = "the house stands near a river and people walk there every morning to trade bread fish salt or wool at small market tables".split()
DISGUISES = ["1d10t", "m0r0n", "l o s e r", "stuuuupid", "p@thetic", "w.o.r.t.h.l.e.s.s", "5tup1d", "!d!ot"]


def prose(chosen, count, extra=()):
    words = [chosen.choice(PLAIN) for _ in range(count)]
    for word in extra:
        words.insert(chosen.randrange(len(words) + 1), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    chosen = random.Random(8)
    return [(i, prose(chosen, chosen.randrange(5, 80), [chosen.choice(INSULTS)] if i % 4 == 0 else ()), int(i % 4 == 0)) for i in range(600)]


@pytest.fixture(scope="module")
def scorer(spark, rows):
    table = spark.createDataFrame([(i, t, "own", "own") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(None, 1), (2, 1), (3, None), (5, 7)], "doc_id long, toxic int")
    return toxicity.train(table, labels)


def test_disguised_words_are_restored(scorer):
    restored = [toxicity.restore(f"the {word} house", scorer.characters, {}) for word in DISGUISES]
    plain = ["idiot", "moron", "loser", "stupid", "pathetic", "worthless", "stupid", "idiot"]
    assert restored == [f"the {word} house" for word in plain]
    same = "a small table, 12 fish & 3.50 for salt... (2024)"
    assert toxicity.restore(same, scorer.characters, {}) == same


def test_held_out_and_disguised_texts_are_told_apart(spark, rows, scorer):
    chosen = random.Random(9)
    odd = [(1000, None, 0), (1001, "", 0), (1002, prose(chosen, 50_000), 0), (1003, prose(chosen, 50_000, ["idiots"]), 1), (1004, "x" * 200_000, 0), (1004, "!" * 9, 0), (None, "\U0001f600 1 2 3", 0)]
    disguised = [(2000 + i, prose(chosen, 30, [word]), 1) for i, word in enumerate(DISGUISES)]
    held_out = [row for row in rows if row[0] % 5 == 0]
    tested = [*held_out, *odd, *disguised]
    table = spark.createDataFrame([(i, t, "own", "own") for i, t, _ in tested], SCHEMA).repartition(3)
    got = toxicity.score(table.drop("toxicity"), scorer).collect()
    want = {(i, t): y for i, t, y in tested}
    assert len(got) == len(tested)
    assert [(r.doc_id, (r.text or "")[:60], r.toxicity) for r in got if (r.toxicity >= 0.5) != want[r.doc_id, r.text]] == []


def test_without_labels_every_score_is_a_half(spark, rows):
    table = spark.createDataFrame([(i, t, "own", "own") for i, t, _ in rows[:5]], SCHEMA)
    for texts in (table, table.limit(0)):
        scorer = toxicity.train(texts, spark.createDataFrame([], "doc_id long, toxic int"))
        assert {r.toxicity for r in toxicity.score(texts, scorer).collect()} <= {0.5}

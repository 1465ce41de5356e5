"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from oncostage.llm.collocations import mine_collocations

SCHEMA = "doc_id long, text string, lang string, w1 string, n int"


def plain_collocations(rows, least, inside_percent, best):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3, 4):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    found = []
    for (lang, words), a in frequent.items():
        longer = (
            n for (other, w), n in frequent.items()
            if other == lang and len(w) > len(words) and any(w[i : i + len(words)] == words for i in range(len(w)))
        )
        if any(100 * n >= inside_percent * a for n in longer):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    result, ranks = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= best:
            result.append((lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return result


@pytest.mark.parametrize("least, best", [(5, 2000), (30, 10)])
def test_equals_a_plain_count(spark, least, best):
    chosen = random.Random(3)
    words = ["the", "The", "of", "New", "york", "city", "hall", "größe", "ÉTÉ", "a", "x y", "new\x0byork", "in"]
    rows = []
    for i in range(150):
        parts = [chosen.choice(words) + chosen.choice(["", "", "", "", ",", ". ", "\t", "\n"]) for _ in range(chosen.randrange(60))]
        parts += ["New York city hall"] * chosen.randrange(3) + [f"rare{i}"]
        rows.append((" ".join(parts), chosen.choice(["en", "de", None])))
    rows += [(None, "en"), ("", "en"), (" ,;\n", "fr"), ("again " * 5000, "fr"), (rows[0][0], rows[0][1]), ("und so weiter " * 40, "und")]
    table = spark.createDataFrame([(i, t, lang, "own", 7) for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = mine_collocations(table.repartition(3), least=least, best=best).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == plain_collocations(rows, least, 80, best)
    assert got


def test_no_texts_have_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []

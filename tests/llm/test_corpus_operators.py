"""Each corpus operator against a plain version, a round trip or held-out rows, on small
tables with null, empty, repeated, tied and very long rows."""

import hashlib
import os
import random
import re
import time

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from oncostage.llm import (
    byte_bpe, components, decontamination, jaccard_join, line_dedup, nearest, phrase_dedup, quality, secrets, token_counts, url_filter,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti") for b in ("", "ban", "dor", "fel", "gim", "hus", "jor", "lek")]
SCHEMA = "doc_id long, text string, source string, shards string"


def prose(seed, count):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(60)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 200).split()
    changed = [*base[:100], "other", *base[101:]]
    passage = prose(2, 20)
    return [
        (0, " ".join(base)), (1, " ".join(changed)), (2, " ".join(base).upper()), (3, None), (4, ""), (5, " \t\n "),
        (6, "one two"), (7, "One TWO"), (8, prose(3, 30) + " " + passage), (9, passage + " " + prose(4, 30)), (9, passage),
        (10, "x" * 300_000), (11, prose(5, 60_000)), (12, "Größe 12 <|endoftext|> \U0001f600 it's"), (12, "Größe 12 <|endoftext|> \U0001f600 it's"),
        (None, prose(6, 40)), (14, " ".join(base)),
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "src", "own") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(documents, texts, nothing):
    path = vocabulary("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    want = sorted((str(i), len((t or "").encode()), len(known.encode(t or "", add_special_tokens=False).ids)) for i, t in texts)
    got = token_counts.count_tokens(documents, path).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 2048) for r in got)
    assert token_counts.count_tokens(nothing, path).count() == 0


def test_byte_bpe_equals_the_library_and_returns_the_text(documents, texts, nothing):
    path = vocabulary("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    short = [(i, t) for i, t in texts if len(t or "") < 10_000]
    got = byte_bpe.encode_and_decode(documents.where("text IS NULL OR length(text) < 10000"), path).collect()
    assert sorted((str(r.doc_id), r.token_ids, r.text) for r in got) == sorted((str(i), known.encode_ordinary(t or ""), t or "") for i, t in short)
    transducer, pattern = byte_bpe.Transducer(ranks), regex.compile(byte_bpe.SPLIT_PATTERN)
    chosen = random.Random(3)
    for _ in range(300):
        text = "".join(chosen.choice("abceht \n'é漢") for _ in range(200))
        assert list(transducer.encode(text, pattern)) == known.encode_ordinary(text)
    assert byte_bpe.encode_and_decode(nothing, path).count() == 0


def shingle_sets(texts, size):
    for place, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        yield place, {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_similarity_groups_equal_all_pairs(spark, documents, texts, nothing):
    family = prose(7, 120).split()
    more = [(100 + i, " ".join(w if (k * 7 + i) % 41 else f"new{i}" for k, w in enumerate(family))) for i in range(40)]
    rows = [(i, t) for i, t in texts if i is not None] + more
    sets = list(shingle_sets(rows, 4))
    group = {i: i for i, _ in sets}
    for _ in range(len(sets)):
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.link_documents(found).collect())
    assert got == sorted((i, len(s), group[i]) for i, s in sets)
    assert jaccard_join.link_documents(documents).count() == len(texts)
    assert jaccard_join.link_documents(nothing).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in components.connected_components(edges).collect()} == {0}


@pytest.mark.parametrize("shard_anchors", [phrase_dedup.SHARD_ANCHORS, 1])
def test_repeated_phrases_equal_a_plain_search(documents, texts, nothing, monkeypatch, shard_anchors):
    """With one entry per shard, every recurring anchor is hot and its windows go separate ways."""
    monkeypatch.setattr(phrase_dedup, "SHARD_ANCHORS", shard_anchors)
    first = {}
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    rank = lambda i: (1 << 63) - 1 if i is None else i
    for i, words in split:
        for k in range(len(words) - 12):
            window = tuple(words[k : k + 13])
            first[window] = min(first.get(window, rank(i)), rank(i))
    want = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < rank(i) for j in range(13)}
        want.append((str(i), len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = phrase_dedup.remove_repeated_phrases(documents).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in got) == sorted(want)
    assert phrase_dedup.remove_repeated_phrases(nothing).count() == 0


def test_shared_runs_of_lines_stay_once(spark, documents, texts, nothing):
    shared = [prose(100 + i, 6) for i in range(30)]
    rows = [(i, "\n".join([*(prose(200 + 10 * i + k, 5) for k in range(i)), *shared, f"end {i}"])) for i in range(4)]
    got = {r.doc_id: r.text.split("\n") for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == rows[0][1].split("\n")
    for i in (1, 2, 3):
        assert [x for x in rows[i][1].split("\n") if x in got[i]] == got[i]
        assert sum(line in got[i] for line in shared) < 15 and set(rows[i][1].split("\n")) - set(shared) <= {*got[i], f"end {i}"}
    kept = line_dedup.remove_repeated_lines(documents)
    assert kept.columns == documents.columns and kept.count() == len(texts)
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_near_copies_can_stay_whole(spark):
    lines = [prose(300 + i, 6) for i in range(20)]
    near, half = [*lines[:9], "changed", *lines[10:]], [*lines[:9], *(prose(400 + i, 6) for i in range(9))]
    table = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate([lines, near, half, lines])], "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in line_dedup.remove_repeated_lines(table, whole_from=0.8).collect()}
    assert got == {0: lines, 1: near, 2: half[9:], 3: [""]}


def test_short_shared_runs_inside_other_lines_go_whole(spark):
    rows = [(0, "\n".join(prose(1000 + i, 6) for i in range(60)))]
    lines = rows[0][1].split("\n")
    want = {0: rows[0][1]}
    for i in range(1, 21):
        own = [prose(2000 + 10 * i + k, 5) for k in range(4)]
        run = lines[2 * i : 2 * i + 2 + i % 3]
        rows.append((i, "\n".join([*own[:2], *run, "", *own[2:]])))
        want[i] = "\n".join(own)
    rows += [(30, f"{lines[5]}\nalone"), (31, "same\nsame\nsame"), (32, f"\n{lines[8]}\n\n{lines[9]}\n")]
    want |= {30: rows[-3][1], 31: "same\nsame", 32: ""}
    kept = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == want


def test_long_texts_of_repeated_lines(spark):
    """Time that grew with the square of the lines would be minutes here."""
    lines = "\n".join(f"line {i}" for i in range(150_000))
    table = spark.createDataFrame([(0, lines), (1, f"{lines}\nown\n"), (2, f"new\n\n{lines}")], "doc_id long, text string")
    begin = time.monotonic()
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table).collect()} == {0: lines, 1: "own\n", 2: "new\n"}
    assert time.monotonic() - begin < 60


def test_benchmark_items_are_found_whole(spark, documents, texts, nothing):
    items = [(k, f"{prose(300 + k, 25)}. {prose(400 + k, 8)}.") for k in range(40)] + [(90, None), (91, ""), (92, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, prose(8, 300) + " " + items[3][1].upper() + " " + prose(9, 90)), (2, items[5][1]), (3, items[7][1][:60]), (4, prose(10, 500)), (5, None)]
    leaks = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(1, 3), (2, 5)]
    assert decontamination.find_leaks(documents, benchmark).count() == 0
    assert decontamination.find_leaks(nothing, benchmark.limit(0)).count() == 0


def test_leaks_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    chosen = random.Random(11)
    items = [(k, f"{prose(1300 + k, 20 + 9 * k)}. {prose(1400 + k, 8)}.") for k in range(24)]
    rows = []
    for k, text in items:
        # Some words of each copy are changed, so that scores lie on both sides of the threshold.
        changed = [w if chosen.random() > k / 240 else "other" for w in text.split()]
        rows.append((k, f"{prose(1500 + k, 50)} {' '.join(changed)} {prose(1600 + k, 50)}"))
    found = [spark.createDataFrame(x, f"{name} long, text string") for x, name in ((rows, "doc_id"), (items, "item_id"))]
    whole = sorted(decontamination.find_leaks(*found).collect())
    monkeypatch.setattr(decontamination, "INDEX_PARTS", 20)
    parted = sorted(decontamination.find_leaks(*found).collect())
    assert 5 < len(whole) and [tuple(r)[:3] for r in whole] == [tuple(r)[:3] for r in parted]
    assert [r.score for r in whole] == pytest.approx([r.score for r in parted])


def test_long_benchmark_items_are_found(spark):
    items = [(k, f"{prose(600 + k, size)}. {prose(700 + k, 8)}.") for k, size in enumerate((50, 70, 130, 200, 300, 900))]
    rows = [(k, f"{prose(800 + k, 37 * k)} {text} {prose(900 + k, 90)}") for k, text in items]
    rows += [(100 + k, text[: len(text) // 2]) for k, text in items]
    found = (spark.createDataFrame(x, f"{name} long, text string") for x, name in ((rows, "doc_id"), (items, "item_id")))
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(*found).collect()) == [(k, k) for k, _ in items]


def test_quality_on_held_out_rows(spark, documents, texts, nothing):
    rows = [(i, prose(i, 40) if i % 3 else prose(i, 40).upper() + "!! $$$", int(i % 3 > 0)) for i in range(300)]
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    found = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    model = quality.train(found, labels.where("doc_id < 200"))
    right = quality.score(found.where("doc_id >= 200"), model).collect()
    assert sum((r.quality_score >= 0.5) == (r.doc_id % 3 > 0) for r in right) >= 95
    odd = quality.score(documents, model).collect()
    assert len(odd) == len(texts) and all(0 <= r.quality_score <= 1 for r in odd)
    untrained = quality.train(nothing, labels)
    assert {r.quality_score for r in quality.score(documents, untrained).collect()} == {0.5}


def test_url_rules_and_templates(spark):
    rules = {"org/": "allow", "example.org/en/1": "block", "net/bad/": "block"}
    rows = [
        (1, "HTTPS://A.Example.ORG/en/12?x"), (2, "http://example.org/en/2"), (3, "http://badorg/en"), (4, None), (5, "nothing"),
        (6, "http://example.org"), *((100 + i, f"http://s.net/bad/{i}") for i in range(30)), (7, "http://s.net/other/7#top"),
    ]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(got) == len(rows)
    assert tuple(got[1])[1:] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert (got[2].rule, got[2].verdict) == ("org/", "allow") and got[6].rule is None and got[3].rule is None
    assert (got[4].host, got[4].path, got[5].host) == ("", "", "")
    assert (got[7].rule, got[7].verdict) == (None, "block")


def test_rare_segments_become_wildcards(spark):
    paths = [f"/wiki/{word}" for word in WORDS] + [f"/user/{word}/posts/{i}" for i, word in enumerate(WORDS)]
    paths += ["/help/contact"] * 9 + ["/help/terms/"] * 9 + ["", "/", "/a/b/c/d/e/f", "/" + "x" * 100_000]
    pages = spark.createDataFrame([("h", path) for path in paths], "host string, path string")
    got = dict(url_filter.path_templates(pages).select("path", "template").distinct().collect())
    assert {got[path] for path in paths[: len(WORDS)]} == {"/wiki/*"}
    assert {got[path] for path in paths[len(WORDS) : 2 * len(WORDS)]} == {"/user/*/posts/#"}
    assert [got[path] for path in paths[-22::9]] == ["/help/contact", "/help/terms", ""]
    assert got["/"] == "" and got["/a/b/c/d/e/f"].count("/") == 6 and got["/" + "x" * 100_000] == "/*"


def test_templates_decide_where_no_rule_fits(spark):
    """Also with repeated rows, a clashing column and a very long address; no rows give none."""
    rules = {f"h.net/wiki/{word}": "block" for word in WORDS[:20]} | {f"h.net/news/{word}": "allow" for word in WORDS[:20]}
    urls = [f"http://h.net/{branch}/{word}{end}" for branch in ("wiki", "news") for word in WORDS for end in ("", "/x/y" * (branch == "news"))]
    urls += [urls[-1], "http://h.net/wiki/" + "y" * 100_000]
    pages = spark.createDataFrame([(i, url, "own") for i, url in enumerate(urls)], "page_id long, url string, host string")
    got = url_filter.judge_urls(pages, rules).collect()
    assert len(got) == len(urls) and {r.verdict for r in got if "/wiki/" in r.path} == {"block"}
    assert {r.verdict for r in got if "/news/" in r.path} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_nearest_vectors_equal_all_distances(spark):
    chosen = random.Random(5)
    rows = [(i, [chosen.gauss(0, 1) for _ in range(8)], "x") for i in range(400)]
    rows += [(500, rows[0][1], "x"), (501, None, "x"), (502, [0.0] * 8, "x"), (503, [float("nan")] * 8, "x"), (504, [1.0], "x"), (505, [None] * 8, "x")]
    found = spark.createDataFrame(rows, "vec_id long, embedding array<double>, leaf string")
    got = {}
    for r in nearest.nearest_vectors(found, "vec_id % 100 = 0", k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    usable = {i: v for i, v, _ in rows if i <= 500}
    for query in (0, 100, 200, 300, 500):
        distance = lambda i: sum((a - b) ** 2 for a, b in zip(usable[i], usable[query]))
        assert got[query] == sorted((i for i in usable if i != query), key=lambda i: (distance(i), i))[:5]
    assert nearest.nearest_vectors(found.limit(0), "true").count() == 0


def test_secrets_are_told_from_numbers(spark, documents, nothing):
    # These credentials are made up for the test.
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f"{prose(i, 8)} token = \"{digest(i)}\" {prose(i + 500, 8)} {10**15 + i * 7919} end") for i in range(120)]
    got = secrets.scan_secrets(spark.createDataFrame([(i, t, "src") for i, t in rows], "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id, r.secret_sha256) for r in got) == sorted((i, hashlib.sha256(digest(i).encode()).hexdigest()) for i, _ in rows)
    assert secrets.scan_secrets(nothing).count() == 0 and secrets.scan_secrets(documents).collect() == []


def test_values_are_read_to_their_end_and_once():
    # These credentials are made up for the test.
    long = "a!b#" * 30_000
    values = lambda text: [value for _, value, _, _ in secrets.find_candidates(text)]
    assert values(f'password = "{long}"') == [long] and values(f"db://app:{long}@host") == [long]
    assert values("x" * 5000 + "1") == ["x" * 5000 + "1"] and values("x" * 5000) == []
    assert values("?password=hunter2!&token=abc.def.") == ["hunter2!", "abc.def"]
    assert values("token:" * 50_000 + "last") == ["last"]
    assert values(None) == values("") == values("password: ") == []


def test_passwords_of_any_form_are_found(spark):
    # These credentials are made up for the test.
    secret = ["correcthorsebattery", "P@ss!2024", "a.b$c#d&e1", "hunter2!"]
    rows = [(0, f'password = "{secret[0]}"'), (1, f'password = "{secret[1]}"'), (2, f"db: postgres://app:{secret[2]}@host/x"), (3, f"{{'api_key': '{secret[3]}'}}")]
    rows += [(10 + i, f"{prose(i, 8)} {10**15 + i * 7919} the password: please ask for it") for i in range(60)]
    table = spark.createDataFrame([(i, t, "src") for i, t in rows], "doc_id long, text string, source string")
    got = sorted((r.doc_id, r.secret_sha256) for r in secrets.scan_secrets(table).collect())
    assert got == [(i, hashlib.sha256(value.encode()).hexdigest()) for i, value in enumerate(secret)]


def test_few_credentials_among_many_numbers_are_kept(spark, monkeypatch):
    # These credentials are made up for the test.
    monkeypatch.setattr(secrets, "TRAINING_FINDINGS", 20)
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f"{prose(i, 8)} {10**15 + i * 7919} {prose(i + 500, 8)}") for i in range(1500)]
    rows += [(2000 + i, f"{prose(i, 8)} token = \"{digest(i)}\" {prose(i + 500, 8)}") for i in range(3)]
    rows += [(3000, f"{prose(1, 8)} AKIA{'7' * 16} {prose(2, 8)}"), (3001, f"{prose(3, 8)} auth = \"{digest(9)}\" {prose(4, 8)}")]
    table = spark.createDataFrame([(i, t, "src") for i, t in rows], "doc_id long, text string, source string")
    assert sorted(r.doc_id for r in secrets.scan_secrets(table).collect()) == [2000, 2001, 2002, 3000, 3001]

"""Outlines of patterns, which decide what texts are matched at all."""

from pyspark.sql import functions as F

from oncostage.functions import lexicon
from oncostage.functions.regex import add_match_groups, add_mentions, all_matches, has, longest_match, matches_within, outline, passages, where_possible
from oncostage.operators import signals


def test_outlines_let_every_match_through(spark):
    # Made-up wording: capitals, accents, Turkish and long letters, odd blanks, long gaps.
    texts = [
        "MÉTASTASES hépatiques", "une lésıon osseuse multİfocale", "ſcanner", "pas de métastase", "pT2 N1 M0", "ypT1c, N0",
        "RE : 90 %", f"RE {'x' * 110} 80 %", "HER2 score 3+", "PD-L1 : CPS = 12", "Breslow 1,2 mm", "grade SBR II (3, 2, 2)", "T3 (IRM)", "stade IIA", None, "",
    ]
    patterns = {k: v for k, v in vars(lexicon).items() if k.isupper() and k[0] != "_" and isinstance(v, str)}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select(
        *[(F.size(matches_within(F.col("text"), p)) > 0).alias(k) for k, p in patterns.items()],
        *[(F.size(all_matches(F.col("text"), p)) > 0).alias("screened_" + k) for k, p in patterns.items()],
    ).collect()
    assert all(row[k] == row["screened_" + k] for row in found for k in patterns)
    assert sum(row[k] for row in found for k in patterns) > 25


def test_texts_without_the_terms_are_not_matched(spark):
    rows = spark.createDataFrame([("Compte rendu sans rien de notable. " * 50,), ("Chimiotherap puis curage",)], "text string")
    row = rows.select(where_possible(F.col("text"), lexicon.SURGERY).isNull().alias("left"), has(F.col("text"), lexicon.SURGERY).alias("has")).collect()
    assert [tuple(r) for r in row] == [(True, False), (False, True)]
    assert outline(r"\bT[0-4]{0,3}\s") == r"T[0-4]{0,3}[\s\x0B\x{85}\p{Z}]"


def test_positions_and_groups_of_matches(spark):
    text = "pT2 N1, puis métastase et métastases; ypT1c N0 M0"
    rows = add_mentions(spark.createDataFrame([(text,), (None,)], "text string"), "text", {"met": lexicon.METASTASIS})
    row, empty = add_match_groups(rows, "text", lexicon.TNM_STRICT, 3, "tnm").collect()
    assert [text[m.start : m.end] for m in row.met] == ["métast", "métast"]
    assert [(m.g1, m.g2, m.g3) for m in row.tnm] == [("pT2", "N1", ""), ("ypT1c", "N0", "M0")]
    assert empty.met == [] and empty.tnm == []


def test_signals_find_their_own_flags(spark):
    # Made-up findings.
    rows = spark.createDataFrame([("Métastases hépatiques du foie, surveillance.",), ("Pas de métastase.",)], "text string")
    rows = add_mentions(rows, "text", signals.MENTION_PATTERNS)
    text, c = F.col("text"), F.col
    got = rows.select(
        signals.metastasis_signal(text, c("_m_met")),
        signals.melanoma_nodal_signal(text, c("_m_mel_nodes"), F.lit(False)),
        signals.melanoma_metastasis_confirmed(text, c("_m_mel_conf")),
    ).collect()
    assert [tuple(r) for r in got] == [(True, "unknown", False), (False, "unknown", False)]


def test_only_passages_of_long_texts_are_matched(spark):
    # Made-up reports: tokens far apart, cut off by letters, across long blanks, beside control characters.
    filler = "Compte rendu satisfaisant, sans particularité. " * 40
    texts = [
        f"{filler}pT2 N1 M0 {filler}ypT1c, N0{filler}", f"{filler}xT3 T4x, tissu, T1a{filler}", f"T2{chr(10) * 90}N1{filler}",
        f"{filler}\x01T2 N0\x02 M0{filler}", f"{filler}T2 {'é' * 110} N1 M0", f"{filler}T2 (IRM)", f"pT1{filler * 3}pT3",
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    text = F.col("text")
    for pattern in (lexicon.T_TOKEN, lexicon.N_TOKEN, lexicon.TNM_STRICT, lexicon.TNM_LOOSE, lexicon.BREAST_PTNM, lexicon.T_MRI, lexicon.TREATMENT):
        got = rows.select(all_matches(text, pattern).alias("cut"), matches_within(text, pattern).alias("whole")).collect()
        assert [r["cut"] for r in got] == [r["whole"] for r in got]
    read = rows.select(F.aggregate(passages(text, lexicon.T_TOKEN), F.lit(0), lambda n, p: n + F.length(p)).alias("n")).first().n
    assert 0 < read < len(texts[0]) / 10


def test_longest_match_of_a_pattern():
    assert longest_match(r"\b(?:ab|c[de]f(?:gh)?)\b[\s\S]{0,20}x") == 27
    assert longest_match(r"(?<![a-z])t\s*1") == 18
    assert longest_match(r"[0-9]+ mm") is None

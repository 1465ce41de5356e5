"""Clinical signals of each document: treatment, disease context, metastasis, lymph nodes
and melanoma evidence.

Every signal is a column expression over the document text, evaluated row by row in
the JVM; nothing here shuffles.  Window rules (a negation in the 180 characters before
a mention, doubt within 200 characters around it) take each mention with its surroundings
(:func:`oncostage.functions.regex.add_mentions`) and test patterns on the cut window, so
that word boundaries are evaluated at the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncostage.functions import lexicon as L
from oncostage.functions.regex import add_mentions, all_matches, around, before, has, passages, rx


def _rl(c: Column, pattern: str) -> Column:
    return c.rlike(rx(pattern))


def _named(text: Column, pattern: str) -> Column:
    """:func:`has` in a form that the array functions over mentions accept."""
    return F.coalesce(_rl(text, pattern), F.lit(False))


# Treatment -------------------------------------------------------------------------------


def treatment_keywords(text: Column) -> Column:
    """Distinct matched treatment terms, lower-cased and sorted, the first 20."""
    found = F.transform(all_matches(text, L.TREATMENT, 0), lambda m: F.lower(F.trim(m)))
    return F.slice(F.array_sort(F.array_distinct(found)), 1, L.MAX_TREATMENT_KEYWORDS)


def treatment_columns(text: Column) -> dict[str, Column]:
    kw = treatment_keywords(text)
    return {
        "treatment_keywords": kw,
        "treatment_detected": F.size(kw) > 0,
        "surgery_detected": has(text, L.SURGERY),
        "chemo_detected": has(text, L.CHEMO),
        "radiotherapy_detected": has(text, L.RADIOTHERAPY),
    }


# Disease context ---------------------------------------------------------------------------


def disease_columns(text: Column, organ: Column, kind: Column) -> dict[str, Column]:
    """Prostate (text or cohort organ), breast (text or organ, never with prostate),
    melanoma (text only) and, for melanoma, imaging evidence."""
    o = F.upper(F.trim(F.coalesce(organ, F.lit(""))))
    prostate = has(text, L.PROSTATE_CONTEXT) | (o == "PROSTATE")
    breast = ~prostate & (has(text, L.BREAST_CONTEXT) | (o == "SEIN"))
    melanoma = has(text, L.MELANOMA_CONTEXT)
    imaging = melanoma & ((kind == "radiology") | has(text, L.IMAGING_EVIDENCE))
    return {"is_prostate": prostate, "is_breast": breast, "is_melanoma": melanoma, "imaging_evidence": imaging}


# Metastasis ----------------------------------------------------------------------------------


def metastasis_signal(text: Column, found: Column, no_other_secondary: Column | None = None) -> Column:
    """True when a metastasis mention (``found``, from :func:`add_mentions`) survives
    every veto of its windows.  ``no_other_secondary`` is the document-level "no other
    secondary site" flag (computed here when not given)."""
    if no_other_secondary is None:
        no_other_secondary = _named(text, L.NO_OTHER_SECONDARY_LOCATION)

    def survives(m: Column) -> Column:
        left, near, wide = before(m, 180), around(m, 180, 120), around(m, 420, 420)
        regional = _rl(near, L.REGIONAL_NODAL_CONTEXT)
        vetoed = (
            _rl(wide, L.RCP_FORM_BANNER)
            | (F.regexp_count(wide, F.lit(rx(L.DEPARTMENT_MENU))) >= 2)
            | _rl(left, L.METASTASIS_NEGATION)
            | _rl(near, L.METASTASIS_LOCAL_NEGATION)
            | _rl(near, L.METASTASIS_FIELD_NEGATION)
            | _rl(near, L.METASTASIS_FORM_LABEL)
            | _rl(near, L.METASTASIS_NEGATIVE_CONTEXT)
            | _rl(near, L.SECONDARY_LOCATION_NEGATED)
            | (regional & ~_rl(near, L.DISTANT_SECONDARY_SITE))
            | (regional & no_other_secondary)
        )
        return ~vetoed

    return F.exists(found, survives)


# Lymph nodes ----------------------------------------------------------------------------------


def nodal_positive(text: Column, found: Column) -> Column:
    """A node-involvement mention with no negation in the 120 characters before and no
    suspicion wording from 120 before to 80 after."""

    def ok(m: Column) -> Column:
        return ~_rl(before(m, L.NODAL_WINDOW_BEFORE), L.NODAL_NEGATION) & ~_rl(
            around(m, L.NODAL_WINDOW_BEFORE, L.NODAL_WINDOW_AFTER), L.NODAL_SUSPICIOUS
        )

    return F.exists(found, ok)


def nodal_uncertain(text: Column, found: Column) -> Column:
    """A suspicious-node mention with no negation in the 120 characters before."""

    def ok(m: Column) -> Column:
        return ~_rl(before(m, L.NODAL_WINDOW_BEFORE), L.NODAL_NEGATION)

    return F.exists(found, ok)


def inferred_n(positive: Column, uncertain: Column, imaging: Column) -> Column:
    """n1 with positive nodes, nx when only suspicious, n0 with imaging, else nx."""
    return F.when(positive, "n1").when(uncertain, "nx").when(imaging, "n0").otherwise("nx")


# Melanoma ---------------------------------------------------------------------------------------


def melanoma_nodal_signal(text: Column, found: Column, positive: Column, sentinel: Column | None = None, transit: Column | None = None) -> Column:
    """non_regional, positive or unknown."""
    if sentinel is None:
        sentinel = _named(text, L.MELANOMA_SENTINEL_MAPPING)
    if transit is None:
        transit = has(text, L.MELANOMA_TRANSIT_SATELLITE)

    def distant(m: Column) -> Column:
        ctx = around(m, 220, 220)
        return (
            ~(sentinel & ~_rl(ctx, L.MELANOMA_METASTASIS_CONFIRMED))
            & ~_rl(before(m, 160), L.NODAL_NEGATION)
            & ~_rl(ctx, L.MELANOMA_WEAK_CERTAINTY)
            & ~_rl(ctx, L.MELANOMA_EXCLUSION)
            & ~_rl(ctx, L.MELANOMA_SURVEILLANCE)
        )

    non_regional = F.exists(found, distant)
    return F.when(non_regional, "non_regional").when((transit & ~sentinel) | positive, "positive").otherwise("unknown")


def melanoma_metastasis_confirmed(text: Column, found: Column, follow_up: Column | None = None) -> Column:
    """A confirmed-metastasis mention with no doubt or benign wording from 200 before to
    100 after, nor past-history wording when the document is a follow-up."""
    if follow_up is None:
        follow_up = _named(text, L.MELANOMA_SURVEILLANCE)

    def ok(m: Column) -> Column:
        ctx = around(m, 200, 100)
        return (
            ~_rl(ctx, L.MELANOMA_WEAK_CERTAINTY)
            & ~_rl(ctx, L.MELANOMA_EXCLUSION)
            & ~(follow_up & _rl(ctx, L.MELANOMA_PAST_HISTORY))
        )

    return F.exists(found, ok)


def melanoma_m_subtype(text: Column) -> Column:
    return (
        F.when(has(text, L.MELANOMA_M1D), "m1d")
        .when(has(text, L.MELANOMA_M1B), "m1b")
        .when(has(text, L.MELANOMA_M1C), "m1c")
        .when(has(text, L.MELANOMA_M1A), "m1a")
        .otherwise("m1")
    )


def ldh_status(text: Column) -> Column:
    return F.when(has(text, L.LDH_HIGH), "ldh_high").when(has(text, L.LDH_NORMAL), "ldh_normal").otherwise("ldh_unknown")


def ulceration_status(text: Column) -> Column:
    return F.when(has(text, L.ULCERATION_ABSENT), "absent").when(has(text, L.ULCERATION), "present").otherwise("unknown")


# Organ overrides -------------------------------------------------------------------------------

# Document-level flags used by the overrides.
TEXT_FLAGS = {
    "_f_no_other_secondary": L.NO_OTHER_SECONDARY_LOCATION,
    "_f_distant_site": L.DISTANT_SECONDARY_SITE,
    "_f_breast_text": L.BREAST_CONTEXT,
    "_f_regional_met": L.BREAST_REGIONAL_NODAL_METASTASIS,
    "_f_breast_distant": L.BREAST_DISTANT_METASTASIS,
    "_f_prostate_text": L.PROSTATE_CONTEXT,
}
# Flags that only melanoma documents are asked for; false for all others.
MELANOMA_FLAGS = {
    "_f_sentinel": L.MELANOMA_SENTINEL_MAPPING,
    "_f_transit": L.MELANOMA_TRANSIT_SATELLITE,
    "_f_follow_up": L.MELANOMA_SURVEILLANCE,
    "_f_weak": L.MELANOMA_WEAK_CERTAINTY,
    "_f_benign": L.MELANOMA_EXCLUSION,
    "_f_imaging": L.IMAGING_EVIDENCE,
    "_f_ulcer_absent": L.ULCERATION_ABSENT,
    "_f_ulcer": L.ULCERATION,
}


def resolve_metastasis(signal: Column, is_breast: Column, is_melanoma: Column, confirmed: Column, melanoma_nodes: Column) -> Column:
    """Organ overrides of the metastasis signal (flags from :data:`TEXT_FLAGS` and :data:`MELANOMA_FLAGS`).

    Breast: cleared for regional-node-only wording, or when no distant site is named.
    Melanoma: set when confirmed; else cleared by follow-up wording, or by doubt or
    benign wording; finally set by a distant (non-regional) node."""
    c = F.col
    regional_only = c("_f_breast_text") & c("_f_regional_met") & ~c("_f_distant_site")
    breast_distant = c("_f_distant_site") | c("_f_breast_distant")
    m = signal & ~regional_only & ~(is_breast & ~breast_distant)
    m = (
        F.when(is_melanoma & confirmed, True)
        .when(is_melanoma & c("_f_follow_up"), False)
        .when(is_melanoma & (c("_f_weak") | c("_f_benign")), False)
        .otherwise(m)
    )
    return m | (is_melanoma & (melanoma_nodes == "non_regional"))


MENTION_PATTERNS = {
    "_m_met": L.METASTASIS,
    "_m_npos": L.NODAL_POSITIVE,
    "_m_nunc": L.NODAL_SUSPICIOUS,
    "_m_mel_nodes": L.MELANOMA_NON_REGIONAL_NODE,
    "_m_mel_conf": L.MELANOMA_METASTASIS_CONFIRMED,
}


def add_signal_mentions(docs: DataFrame, text: str = "text", melanoma_text: str = "text") -> DataFrame:
    """Adds the mentions of :data:`MENTION_PATTERNS`, the melanoma ones from ``melanoma_text``."""
    melanoma = {k: p for k, p in MENTION_PATTERNS.items() if k.startswith("_m_mel_")}
    docs = add_mentions(docs, text, {k: p for k, p in MENTION_PATTERNS.items() if k not in melanoma})
    return add_mentions(docs, melanoma_text, melanoma)


# What the signals and the staging rules look for in every text.
WORDING = [
    L.TREATMENT, L.SURGERY, L.CHEMO, L.RADIOTHERAPY, L.MELANOMA_CONTEXT, *TEXT_FLAGS.values(),
    L.TNM_STRICT, L.TNM_LOOSE, L.BREAST_PTNM, L.BREAST_PT_ONLY, L.T_TOKEN, L.N_TOKEN, L.M_TOKEN, L.T_MRI,
    L.DCIS, L.IN_SITU, L.NO_INVASION, L.INVASION_EXCLUSION,
]


def document_signals(docs: DataFrame) -> DataFrame:
    """Adds every signal column to documents with ``text``, ``organe`` and
    ``document_kind``, and ``_wording``, the passages with any of :data:`WORDING`.  Each pattern
    runs once per document and on these passages only: flags and mentions are materialised as
    columns, later projections only combine them."""
    text, wording = F.col("text"), F.col("_wording")
    c = F.col
    staged = docs.withColumn("_wording", passages(text, *WORDING)).select(
        "*",
        treatment_keywords(wording).alias("treatment_keywords"),
        has(wording, L.SURGERY).alias("surgery_detected"),
        has(wording, L.CHEMO).alias("chemo_detected"),
        has(wording, L.RADIOTHERAPY).alias("radiotherapy_detected"),
        has(wording, L.MELANOMA_CONTEXT).alias("is_melanoma"),
        *[has(wording, p).alias(k) for k, p in TEXT_FLAGS.items()],
    )
    staged = staged.withColumn("_melanoma_text", F.when(c("is_melanoma"), text))
    staged = staged.select("*", *[has(c("_melanoma_text"), p).alias(k) for k, p in MELANOMA_FLAGS.items()])
    organ = F.upper(F.trim(F.coalesce(c("organe"), F.lit(""))))
    staged = staged.select(
        "*",
        (F.size("treatment_keywords") > 0).alias("treatment_detected"),
        (c("_f_prostate_text") | (organ == "PROSTATE")).alias("is_prostate"),
    )
    staged = staged.select(
        "*",
        (~c("is_prostate") & (c("_f_breast_text") | (organ == "SEIN"))).alias("is_breast"),
        (c("is_melanoma") & ((c("document_kind") == "radiology") | c("_f_imaging"))).alias("imaging_evidence"),
        F.when(c("_f_ulcer_absent"), "absent").when(c("_f_ulcer"), "present").otherwise("unknown").alias("_ulceration"),
    )
    staged = add_signal_mentions(staged, melanoma_text="_melanoma_text").drop("_melanoma_text")
    staged = staged.select(
        "*",
        metastasis_signal(text, c("_m_met"), c("_f_no_other_secondary")).alias("metastasis_signal"),
        nodal_positive(text, c("_m_npos")).alias("nodal_positive"),
        nodal_uncertain(text, c("_m_nunc")).alias("nodal_uncertain"),
    )
    mel = c("is_melanoma")
    staged = staged.select(
        "*",
        F.when(mel, melanoma_nodal_signal(text, c("_m_mel_nodes"), c("nodal_positive"), c("_f_sentinel"), c("_f_transit")))
        .otherwise("unknown")
        .alias("melanoma_nodal_signal"),
        F.when(mel, c("_ulceration")).otherwise("unknown").alias("ulceration_status"),
        F.coalesce(F.when(mel, melanoma_metastasis_confirmed(text, c("_m_mel_conf"), c("_f_follow_up"))), F.lit(False)).alias(
            "melanoma_confirmed"
        ),
    )
    out = staged.select(
        "*",
        resolve_metastasis(c("metastasis_signal"), c("is_breast"), mel, c("melanoma_confirmed"), c("melanoma_nodal_signal")).alias(
            "metastasis_detected"
        ),
    )
    # The prostate wording flag is kept for the staging rules that test it again.
    return out.drop(*MENTION_PATTERNS, *MELANOMA_FLAGS, *[k for k in TEXT_FLAGS if k != "_f_prostate_text"], "_ulceration")

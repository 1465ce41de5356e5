"""Breast pathology biomarkers: per document (histology, SBR grade, hormone receptors,
HER2, PD-L1), then merged per patient.

Per document the 18 fields are column expressions over the text.  Per patient the merge
is an aggregation per field (maxima, "POSITIVE wins, else the first value"), done by tier:
pathology reports first; consultations, tumour-board and radiology reports only fill the
fields pathology left empty.  The histology fold depends on order (first value and first
different value); it is computed from each patient's distinct values with their first
position, at most a dozen per patient, so nothing unbounded is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncostage.functions import lexicon as L
from oncostage.functions.regex import all_matches, has

BIOMARKER_FIELDS = [
    "histology_type", "grade_sbr", "sbr_tubule_score", "sbr_nuclear_score", "sbr_mitotic_score",
    "er_percent", "er_intensity", "er_status", "pr_percent", "pr_intensity", "pr_status",
    "hormone_receptor_status_project", "her2_ihc_score", "her2_ish_result", "her2_status",
    "her2_qualification_project", "pdl1_cps_value", "pdl1_cps_status_project",
]
INT_FIELDS = ["grade_sbr", "sbr_tubule_score", "sbr_nuclear_score", "sbr_mitotic_score", "er_percent", "pr_percent", "pdl1_cps_value"]
STATUS_FIELDS = ["er_status", "pr_status", "hormone_receptor_status_project", "her2_status", "pdl1_cps_status_project"]
INTENSITY_RANK = {"0": 0, "+": 1, "++": 2, "+++": 3}
HER2_RANK = {"0": 0, "1+": 1, "2+": 2, "3+": 3}
QUALIFICATION_RANK = {"HER2_NULL": 0, "ULTRALOW": 1, "LOW": 2, "POSITIVE": 3}


def _rank(value: Column, ranks: dict[str, int]) -> Column:
    expr = F.lit(-1)
    for k, v in ranks.items():
        expr = F.when(value == k, v).otherwise(expr)
    return expr


def _from_rank(rank: Column, ranks: dict[str, int]) -> Column:
    expr = F.lit(None).cast("string")
    for k, v in ranks.items():
        expr = F.when(rank == v, k).otherwise(expr)
    return expr


# Per document ------------------------------------------------------------------------------------


def histology(text: Column) -> Column:
    """The tumour type: the first type named (NST with LOBULAR is mixed), unless an
    exclusion phrase appears; else IN_SITU for in situ wording without invasion.

    Each pattern is tested once: the type array is folded with ``aggregate``."""
    found = F.filter(F.array(*[F.when(has(text, p), F.lit(code)) for code, p in L.HISTOLOGY_TYPES]), lambda x: x.isNotNull())
    init = F.struct(F.lit(None).cast("string").alias("first"), F.lit(False).alias("nst"), F.lit(False).alias("lob"))
    folded = F.aggregate(
        found,
        init,
        lambda acc, x: F.struct(
            F.coalesce(acc["first"], x).alias("first"), (acc["nst"] | (x == "NST")).alias("nst"), (acc["lob"] | (x == "LOBULAR")).alias("lob")
        ),
        lambda acc: F.when(acc["nst"] & acc["lob"], F.lit("MIXED_NST_LOBULAR")).otherwise(acc["first"]),
    )
    in_situ = has(text, L.HISTOLOGY_IN_SITU) & ~has(text, L.HISTOLOGY_INFILTRATING)
    return F.coalesce(F.when(~has(text, L.HISTOLOGY_EXCLUSION), folded), F.when(in_situ, F.lit("IN_SITU")))


def _grade_value(v: Column) -> Column:
    x = F.lower(F.trim(v))
    return F.when(x.isin("1", "i"), 1).when(x.isin("2", "ii"), 2).when(x.isin("3", "iii"), 3)


def _intensity(v: Column) -> Column:
    x = F.lower(F.trim(v))
    return (
        F.when(x == "0", "0")
        .when(x == "+", "+")
        .when(x == "++", "++")
        .when(x == "+++", "+++")
        .when(x == "faible", "+")
        .when(x.startswith("mod"), "++")
        .when(x.startswith("fort") | (x == "intense"), "+++")
    )


def _max_intensity(matches: Column) -> Column:
    ranks = F.transform(F.filter(F.transform(matches, _intensity), lambda v: v.isNotNull()), lambda v: _rank(v, INTENSITY_RANK))
    return _from_rank(F.array_max(ranks), INTENSITY_RANK)


def _her2_score(v: Column) -> Column:
    x = F.replace(F.trim(v), F.lit(" "), F.lit(""))
    return F.when(x.isin("0", "0+"), "0").when(x.isin("1+", "2+", "3+"), x)


def _sbr_triples(t1: Column, t2: Column, t3: Column) -> Column:
    """The first (tubule, nuclear, mitotic) triple with the highest sum; columns hold the
    three group arrays of the triple pattern."""
    triples = F.transform(
        t1,
        lambda a, i: F.struct(
            (a.cast("int") + F.element_at(t2, i + 1).cast("int") + F.element_at(t3, i + 1).cast("int")).alias("sum"),
            (-i).alias("i"),
            a.cast("int").alias("tubule"),
            F.element_at(t2, i + 1).cast("int").alias("nuclear"),
            F.element_at(t3, i + 1).cast("int").alias("mitotic"),
        ),
    )
    return F.array_max(triples)


# Document-level flags and match arrays, each computed once per document.
BIOMARKER_FLAGS = {
    "_b_er_pos": L.ER_POSITIVE,
    "_b_er_neg": L.ER_NEGATIVE,
    "_b_pr_pos": L.PR_POSITIVE,
    "_b_pr_neg": L.PR_NEGATIVE,
    "_b_hr_pos": L.HR_POSITIVE,
    "_b_hr_neg": L.HR_NEGATIVE,
    "_b_triple": L.TRIPLE_NEGATIVE,
    "_b_not_amp": L.HER2_ISH_NOT_AMPLIFIED,
    "_b_amp": L.HER2_ISH_AMPLIFIED,
    "_b_her2_pos": L.HER2_POSITIVE,
    "_b_her2_neg": L.HER2_NEGATIVE,
    "_b_her2_low": L.HER2_LOW,
    "_b_ultralow": L.HER2_ULTRALOW,
    "_b_her2_null": L.HER2_NULL,
}
BIOMARKER_MATCHES = {
    "_b_grades": (L.SBR_GRADE, 1),
    "_b_t1": (L.SBR_TRIPLE, 1),
    "_b_t2": (L.SBR_TRIPLE, 2),
    "_b_t3": (L.SBR_TRIPLE, 3),
    "_b_er_pct": (L.ER_PERCENT, 1),
    "_b_pr_pct": (L.PR_PERCENT, 1),
    "_b_er_int": (L.ER_INTENSITY, 1),
    "_b_pr_int": (L.PR_INTENSITY, 1),
    "_b_ihc": (L.HER2_IHC, 1),
    "_b_cps": (L.PDL1_CPS, 1),
}


def document_biomarkers(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the 18 biomarker fields to rows with a text column."""
    text = F.col(text_col)
    c = F.col
    staged = docs.select(
        "*",
        histology(text).alias("histology_type"),
        *[has(text, p).alias(k) for k, p in BIOMARKER_FLAGS.items()],
        *[all_matches(text, p, g).alias(k) for k, (p, g) in BIOMARKER_MATCHES.items()],
    )
    ihc_rank = F.array_max(F.transform(F.filter(F.transform(c("_b_ihc"), _her2_score), lambda v: v.isNotNull()), lambda v: _rank(v, HER2_RANK)))
    staged = staged.select(
        "*",
        F.array_max(F.filter(F.transform(c("_b_grades"), _grade_value), lambda g: g.isNotNull())).alias("grade_sbr"),
        _sbr_triples(c("_b_t1"), c("_b_t2"), c("_b_t3")).alias("_b_triple_best"),
        F.array_max(F.transform(c("_b_er_pct"), lambda v: v.cast("int"))).alias("er_percent"),
        F.array_max(F.transform(c("_b_pr_pct"), lambda v: v.cast("int"))).alias("pr_percent"),
        _max_intensity(c("_b_er_int")).alias("er_intensity"),
        _max_intensity(c("_b_pr_int")).alias("pr_intensity"),
        _from_rank(ihc_rank, HER2_RANK).alias("her2_ihc_score"),
        F.array_max(F.transform(c("_b_cps"), lambda v: v.try_cast("int"))).alias("pdl1_cps_value"),
    )

    def receptor_status(pct: Column, pos: Column, neg: Column) -> Column:
        return (
            F.when(pct.isNotNull(), F.when(pct >= L.RECEPTOR_POSITIVE_FROM, "POSITIVE").otherwise("NEGATIVE"))
            .when(pos, "POSITIVE")
            .when(neg, "NEGATIVE")
        )

    staged = staged.select(
        "*",
        receptor_status(c("er_percent"), c("_b_er_pos"), c("_b_er_neg")).alias("er_status"),
        receptor_status(c("pr_percent"), c("_b_pr_pos"), c("_b_pr_neg")).alias("pr_status"),
        F.when(c("_b_not_amp"), "NOT_AMPLIFIED").when(c("_b_amp"), "AMPLIFIED").alias("her2_ish_result"),
        F.when(c("_b_not_amp"), None)
        .when(c("_b_amp") | c("_b_her2_pos"), "POSITIVE")
        .when(c("_b_her2_neg"), "NEGATIVE")
        .alias("_b_status0"),
        F.when(c("pdl1_cps_value").isNotNull(), F.when(c("pdl1_cps_value") >= L.PDL1_POSITIVE_FROM, "POSITIVE").otherwise("NEGATIVE")).alias(
            "pdl1_cps_status_project"
        ),
    )
    er, pr = c("er_status"), c("pr_status")
    overall = (
        F.when((er == "POSITIVE") | (pr == "POSITIVE"), "POSITIVE")
        .when((er == "NEGATIVE") & (pr == "NEGATIVE"), "NEGATIVE")
        .when(c("_b_hr_pos"), "POSITIVE")
        .when(c("_b_hr_neg") | c("_b_triple"), "NEGATIVE")
    )
    ihc, ish, status0 = c("her2_ihc_score"), c("her2_ish_result"), c("_b_status0")
    null = F.lit(None).cast("string")

    def st(status, qual):
        s_ = status if isinstance(status, Column) else F.lit(status).cast("string")
        q_ = qual if isinstance(qual, Column) else F.lit(qual).cast("string")
        return F.struct(s_.alias("status"), q_.alias("qualification"))

    decided = (
        F.when(ihc == "3+", st("POSITIVE", "POSITIVE"))
        .when(ish == "AMPLIFIED", st("POSITIVE", "POSITIVE"))
        .when((ihc == "2+") & (ish == "NOT_AMPLIFIED"), st("NEGATIVE", "LOW"))
        .when((ihc == "1+") | c("_b_her2_low"), st(F.coalesce(status0, F.lit("NEGATIVE")), F.lit("LOW")))
        .when(c("_b_ultralow"), st(status0, F.lit("ULTRALOW")))
        .when((ihc == "0") | c("_b_her2_null"), st(F.coalesce(status0, F.lit("NEGATIVE")), F.lit("HER2_NULL")))
        .when(c("_b_triple"), st("NEGATIVE", null))
        .otherwise(st(status0, null))
    )
    staged = staged.select("*", overall.alias("hormone_receptor_status_project"), decided.alias("_b_her2"))
    return staged.select(
        *docs.columns,
        "histology_type",
        "grade_sbr",
        c("_b_triple_best.tubule").alias("sbr_tubule_score"),
        c("_b_triple_best.nuclear").alias("sbr_nuclear_score"),
        c("_b_triple_best.mitotic").alias("sbr_mitotic_score"),
        "er_percent",
        "er_intensity",
        "er_status",
        "pr_percent",
        "pr_intensity",
        "pr_status",
        "hormone_receptor_status_project",
        "her2_ihc_score",
        "her2_ish_result",
        c("_b_her2.status").alias("her2_status"),
        c("_b_her2.qualification").alias("her2_qualification_project"),
        "pdl1_cps_value",
        "pdl1_cps_status_project",
    )


# Per patient --------------------------------------------------------------------------------------


def _tier_aggregates(key: Column) -> list[Column]:
    """Merged value of each field within one group of documents."""
    aggs = []
    for f in INT_FIELDS:
        aggs.append(F.max(f).alias(f))
    for f in ("er_intensity", "pr_intensity"):
        aggs.append(F.max(_rank(F.col(f), INTENSITY_RANK)).alias("_r_" + f))
    for f in STATUS_FIELDS:
        aggs.append(F.max(F.col(f) == "POSITIVE").alias("_pos_" + f))
        aggs.append(F.min_by(F.col(f), F.when(F.col(f).isNotNull(), key)).alias("_first_" + f))
    aggs.append(F.max(F.col("her2_ish_result") == "AMPLIFIED").alias("_amp"))
    aggs.append(F.min_by(F.col("her2_ish_result"), F.when(F.col("her2_ish_result").isNotNull(), key)).alias("_first_ish"))
    aggs.append(F.max(_rank(F.col("her2_ihc_score"), HER2_RANK)).alias("_r_ihc"))
    aggs.append(F.max(_rank(F.col("her2_qualification_project"), QUALIFICATION_RANK)).alias("_r_qual"))
    return aggs


def _tier_values() -> list[Column]:
    out = [F.col(f) for f in INT_FIELDS]
    for f in ("er_intensity", "pr_intensity"):
        out.append(_from_rank(F.col("_r_" + f), INTENSITY_RANK).alias(f))
    for f in STATUS_FIELDS:
        out.append(F.when(F.col("_pos_" + f), "POSITIVE").otherwise(F.col("_first_" + f)).alias(f))
    out.append(F.when(F.col("_amp"), "AMPLIFIED").otherwise(F.col("_first_ish")).alias("her2_ish_result"))
    out.append(_from_rank(F.col("_r_ihc"), HER2_RANK).alias("her2_ihc_score"))
    out.append(_from_rank(F.col("_r_qual"), QUALIFICATION_RANK).alias("her2_qualification_project"))
    return out


def histology_fold(first: Column, second: Column) -> Column:
    """Merged histology from the first value and the first different value: NST with
    LOBULAR is mixed, a leading mixed value stays, any other disagreement is
    OTHER_SPECIFIED."""
    pair = F.array_sort(F.array(first, second))
    return (
        F.when(second.isNull(), first)
        .when(pair == F.array(F.lit("LOBULAR"), F.lit("NST")), "MIXED_NST_LOBULAR")
        .when(first.startswith("MIXED"), first)
        .otherwise("OTHER_SPECIFIED")
    )


def fold_per_tier(docs: DataFrame) -> DataFrame:
    """One folded record per (ipp, tier): maxima for numbers and ordinals, POSITIVE or
    AMPLIFIED winning, histology from the first two distinct values in ``_order``.
    Every field is a partial aggregate; only histology gathers values, and those are the
    distinct histology types of one patient's tier, a small vocabulary."""
    key = F.col("_order")
    per_tier = docs.groupBy("ipp", "tier").agg(*_tier_aggregates(key)).select("ipp", "tier", *_tier_values())
    hist = (
        docs.where(F.col("histology_type").isNotNull())
        .groupBy("ipp", "tier", "histology_type")
        .agg(F.min(key).alias("first"))
        .groupBy("ipp", "tier")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("first"), F.col("histology_type")))).alias("vals"))
        .select("ipp", "tier", histology_fold(F.col("vals")[0]["histology_type"], F.try_element_at("vals", F.lit(2))["histology_type"]).alias("histology_type"))
    )
    return per_tier.join(hist, ["ipp", "tier"], "left")


def merge_biomarkers(records: DataFrame) -> DataFrame:
    """The plain per-patient fold of per-document biomarker records (``ipp``, ``_order``
    and the biomarker fields), with no tiers, date window or status reconciliation."""
    folded = fold_per_tier(records.withColumn("tier", F.lit(1)))
    return folded.select("ipp", *BIOMARKER_FIELDS)


def consolidate_biomarkers(eligible: DataFrame) -> DataFrame:
    """One biomarker record per patient from eligible documents.

    ``eligible`` holds per-document biomarker fields plus ``ipp``, ``tier`` (1 for
    pathology, 2 for consultation/RCP/radiology), an order key ``_order`` (timeline order)
    and ``source`` ('pdf:date:kind').  Only documents with at least one value count."""
    any_value = F.lit(False)
    for f in BIOMARKER_FIELDS:
        any_value = any_value | F.col(f).isNotNull()
    docs = eligible.where(any_value)
    key = F.col("_order")
    tiers = fold_per_tier(docs)
    # Tier 2 fills only fields that tier 1 left empty.
    wide = tiers.groupBy("ipp").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), -F.col("tier"))).alias(f) for f in BIOMARKER_FIELDS]
    )
    # Sources: tier-1 documents with any value; tier-2 documents with a value in a field
    # tier 1 did not fill.
    tier1_found = tiers.where(F.col("tier") == 1).select(
        "ipp", *[F.col(f).isNotNull().alias("_found_" + f) for f in BIOMARKER_FIELDS]
    )
    src_docs = docs.join(tier1_found, "ipp", "left")
    counts = F.lit(False)
    for f in BIOMARKER_FIELDS:
        counts = counts | (F.col(f).isNotNull() & ~F.coalesce(F.col("_found_" + f), F.lit(False)))
    contributes = (F.col("tier") == 1) | counts
    sources = src_docs.where(contributes).groupBy("ipp", "source").agg(F.min(F.struct(F.col("tier"), key)).alias("first"))
    sources = sources.groupBy("ipp").agg(F.array_sort(F.collect_list(F.struct(F.col("first"), F.col("source")))).alias("s"))
    sources = sources.select("ipp", F.array_join(F.transform("s", lambda x: x["source"]), ";").alias("breast_anapath_sources"))
    merged = wide.join(sources, "ipp", "left")
    return reconcile(merged)


def reconcile(df: DataFrame) -> DataFrame:
    """Per-patient reconciliation: percentages override receptor status, the overall
    status is derived again, and HER2 qualification follows status and scores."""
    er = F.when(F.col("er_percent").isNotNull(), F.when(F.col("er_percent") >= 10, "POSITIVE").otherwise("NEGATIVE")).otherwise(F.col("er_status"))
    pr = F.when(F.col("pr_percent").isNotNull(), F.when(F.col("pr_percent") >= 10, "POSITIVE").otherwise("NEGATIVE")).otherwise(F.col("pr_status"))
    df = df.withColumn("er_status", er).withColumn("pr_status", pr)
    overall = (
        F.when((F.col("er_status") == "POSITIVE") | (F.col("pr_status") == "POSITIVE"), "POSITIVE")
        .when((F.col("er_status") == "NEGATIVE") & (F.col("pr_status") == "NEGATIVE"), "NEGATIVE")
        .otherwise(F.col("hormone_receptor_status_project"))
    )
    df = df.withColumn("hormone_receptor_status_project", overall)
    ihc, ish, status, qual = F.col("her2_ihc_score"), F.col("her2_ish_result"), F.col("her2_status"), F.col("her2_qualification_project")
    new_status = (
        F.when(status == "POSITIVE", status)
        .when((ihc == "2+") & (ish == "NOT_AMPLIFIED"), "NEGATIVE")
        .when(ihc == "1+", "NEGATIVE")
        .when((ihc == "0") & qual.isNull(), "NEGATIVE")
        .otherwise(status)
    )
    new_qual = (
        F.when(status == "POSITIVE", "POSITIVE")
        .when((ihc == "2+") & (ish == "NOT_AMPLIFIED"), "LOW")
        .when(ihc == "1+", "LOW")
        .when((ihc == "0") & qual.isNull(), "HER2_NULL")
        .otherwise(qual)
    )
    return df.withColumn("her2_status", new_status).withColumn("her2_qualification_project", new_qual)

"""Per-patient selection over document results: first treatment, first metastatic date,
document counts, and the baseline ladders (breast, melanoma, organ-neutral).

A patient with cancers of two organs has two cases, each with all documents and its own
ladder: selection groups by patient and organ.

Design for scale: every "pick one document" is a ``min_by`` / ``max_by`` aggregate with a
total sort key, and every patient anchor (first metastasis, first pathology report,
melanoma anchor) is an aggregate joined back by ``ipp``.  Aggregates combine partially on
each task before the shuffle, so a patient holding a large share of all documents is
reduced in parallel, never gathered into one task.  Text is dropped before any of this:
the rows shuffled here are narrow facts.

Ties follow the patient timeline (document date, then sidecar path): ``min`` keys end
with the path, ``max`` keys end with :func:`reverse_order` of the path so that the
lowest path wins among equal maxima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncostage.functions import tnm
from oncostage.operators.documents import calendar_date
from oncostage.operators.ordering import running_sums

UNDATED = "99999999"
POSITIVE_N = ("n1", "n1a", "n1b", "n2", "n2a", "n2b", "n3", "n3a", "n3b", "n3c")
M_KNOWN = ("m0", "m1", "m1a", "m1b", "m1c", "m1d")

#: A case: a patient and the organ of the cohort (empty outside every cohort).
CASE = ["ipp", "case_organ"]

CASE_FIELDS = ["ipp", "organe", "diagnosis_date", "documents_seen", "documents_with_stage"]

# Document rows carried through selection (the document result fields).
DOC_FIELDS = [
    "ipp", "metadata_file", "pdf_file", "document_date", "visit_number", "tnm_raw", "t", "n", "m", "stage",
    "status", "reason", "document_kind", "tnm_context", "stage_confidence", "treatment_detected",
    "treatment_keywords", "surgery_detected", "chemo_detected", "radiotherapy_detected", "metastasis_detected",
]


def reverse_order(s: Column) -> Column:
    """A string whose binary order is the reverse of ``s``'s: each hex digit of the UTF-8
    bytes complemented, then a terminator above every digit."""
    return F.concat(F.translate(F.hex(s), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("Z"))


def with_keys(docs: DataFrame) -> DataFrame:
    """Adds the ordering and eligibility columns the rules share."""
    ctx = F.coalesce(F.col("tnm_context"), F.lit(""))
    staged = F.col("stage").isNotNull()
    post = ctx.startswith("post_treatment")
    return docs.select(
        "*",
        F.coalesce(F.upper(F.trim("organe")), F.lit("")).alias("case_organ"),
        F.coalesce(F.col("document_date"), F.lit(UNDATED)).alias("_dkey"),
        calendar_date(F.col("document_date")).alias("_date"),
        staged.alias("_staged"),
        post.alias("_post"),
        (staged & ~post).alias("_valid"),
        tnm.stage_major(F.col("stage")).alias("_major"),
        tnm.stage_letter(F.col("stage")).alias("_letter"),
        tnm.completeness(F.col("t"), F.col("n"), F.col("m")).alias("_complete"),
        tnm.kind_priority(F.col("document_kind")).alias("_kind_prio"),
        tnm.breast_kind_priority(F.col("document_kind")).alias("_breast_prio"),
        reverse_order(F.col("metadata_file")).alias("_rpath"),
        (F.col("t").isNotNull() & ~F.col("t").isin("", "tx") & F.col("n").isNotNull() & ~F.col("n").isin("", "nx")).alias("_tn"),
    )


def doc_struct() -> Column:
    return F.struct(*[F.col(c) for c in DOC_FIELDS])


def _pick_min(cond: Column, *key: Column) -> Column:
    """The document with the smallest key among rows where ``cond`` holds (ties: path)."""
    return F.min_by(F.when(cond, doc_struct()), F.when(cond, F.struct(*key, F.col("metadata_file"))))


def _pick_max(cond: Column, *key: Column, ties: str = "first") -> Column:
    """The document with the largest key where ``cond`` holds.  Ties go to the first
    document of the timeline (``ties='first'``) or to the last one (``'last'``)."""
    if ties == "first":
        order = F.struct(*key, reverse_order(F.col("_dkey")), F.col("_rpath"))
    else:
        order = F.struct(*key, F.col("_dkey"), F.col("metadata_file"))
    return F.max_by(F.when(cond, doc_struct()), F.when(cond, order))


# Anchors ---------------------------------------------------------------------------------------


def treatment_order(surgery: Column, other: Column) -> Column:
    """Which treatment came first, from the first dates (null for none)."""
    return (
        F.when(surgery < other, "surgery_first").when(other < surgery, "non_surgical_first")
        .when(surgery.isNotNull() & other.isNotNull(), "ambiguous_first_treatment")
        .when(surgery.isNotNull(), "surgery_first").when(other.isNotNull(), "non_surgical_first")
        .otherwise("unknown_first_treatment")
    )


def first_treatment_dates(docs: DataFrame) -> DataFrame:
    """Per patient: earliest dated surgery document and earliest chemo/radiotherapy
    document (date keys compared as text), and which came first."""
    dated = F.col("document_date").isNotNull() & (F.col("document_date") != "")
    surg = F.min(F.when(dated & F.col("surgery_detected"), F.col("document_date")))
    non_surg = F.min(F.when(dated & (F.col("chemo_detected") | F.col("radiotherapy_detected")), F.col("document_date")))
    agg = docs.groupBy("ipp").agg(surg.alias("first_surgery_date"), non_surg.alias("first_non_surgical_date"))
    mode = treatment_order(F.col("first_surgery_date"), F.col("first_non_surgical_date"))
    return agg.select("ipp", mode.alias("first_treatment"), "first_surgery_date", "first_non_surgical_date")


def metastatic_event(docs_cols=None) -> Column:
    return (
        F.col("metastasis_detected")
        | (F.col("tnm_context") == "metastatic_clinical")
        | F.coalesce(F.col("m"), F.lit("")).startswith("m1")
        | (F.col("stage") == "Stage IV")
    )


def first_metastatic_date(docs: DataFrame) -> DataFrame:
    dated = F.col("document_date").isNotNull() & (F.col("document_date") != "")
    return docs.groupBy("ipp").agg(F.min(F.when(dated & metastatic_event(), F.col("document_date"))).alias("first_metastatic_date"))


def patient_anchors(keyed: DataFrame) -> DataFrame:
    """All anchors of each case in one aggregation."""
    dated = F.col("document_date").isNotNull() & (F.col("document_date") != "")
    surg = F.min(F.when(dated & F.col("surgery_detected"), F.col("document_date")))
    non_surg = F.min(F.when(dated & (F.col("chemo_detected") | F.col("radiotherapy_detected")), F.col("document_date")))
    mel_anchor = _pick_min(F.col("_staged") & (F.col("tnm_context") == "breslow_fallback"), F.col("_dkey"))
    return keyed.groupBy(*CASE).agg(
        surg.alias("first_surgery_date"),
        non_surg.alias("first_non_surgical_date"),
        F.min(F.when(dated & metastatic_event(), F.col("document_date"))).alias("first_metastatic_date"),
        F.min(F.when((F.col("document_kind") == "pathology") & F.col("document_date").isNotNull(), F.col("document_date"))).alias(
            "first_pathology_date"
        ),
        mel_anchor.alias("mel_anchor"),
        F.count(F.lit(1)).cast("int").alias("documents_seen"),
        F.count_if(F.col("_valid")).cast("int").alias("documents_with_stage"),
    )


def on_or_before(ref: Column) -> Column:
    """Row dated on or before ``ref`` (always true without a reference)."""
    has_date = F.col("document_date").isNotNull() & (F.col("document_date") != "")
    return ref.isNull() | (has_date & (F.col("_dkey") <= ref))


def forward_window(anchor_key: Column, days: int) -> Column:
    """Row date 0..days after the anchor date key; no anchor passes everything, an
    invalid row or anchor date fails."""
    anchor_date = calendar_date(anchor_key)
    d = F.datediff(F.col("_date"), anchor_date)
    return anchor_key.isNull() | F.coalesce((d >= 0) & (d <= days), F.lit(False))


def centered_window(anchor: Column, days: int) -> Column:
    """Row date within ``days`` of an anchor date; no anchor passes, an invalid row date
    fails."""
    d = F.datediff(F.col("_date"), anchor)
    return anchor.isNull() | F.coalesce(F.abs(d) <= days, F.lit(False))


# Ladders ------------------------------------------------------------------------------------------


def blank(row: Column, reason: str, status: str = "no_pre_treatment_stage_found") -> Column:
    null = F.lit(None).cast("string")
    return (
        row.withField("tnm_raw", null)
        .withField("t", null)
        .withField("n", null)
        .withField("m", null)
        .withField("stage", null)
        .withField("status", F.lit(status))
        .withField("reason", F.lit(reason))
        .withField("tnm_context", F.lit("unknown"))
    )


POST_ONLY_REASON = "post_treatment_stages_only"


def rung_aggregates(keyed: DataFrame) -> DataFrame:
    """Per case, one candidate document per rung of every ladder, in one pass over
    the documents joined to their anchors."""
    c = F.col
    ctx = F.coalesce(c("tnm_context"), F.lit(""))
    met_evt = (ctx == "metastatic_clinical") | c("metastasis_detected")
    m_norm = tnm.component(c("m"), "m")
    n_norm = tnm.component(c("n"), "n")
    # Breast hits: staged rows, or pTNM/clinical/unknown rows whose T and N are not
    # unknown; a missing T or N is not an unknown value, so it does not block the row.
    t_ok = c("t").isNull() | ~tnm.component(c("t"), "t").isin("", "tx")
    n_ok = c("n").isNull() | ~n_norm.isin("", "nx")
    hit = (c("status") != "decode_error") & (
        c("_staged") | (ctx.isin("breast_pathological_ptnm", "clinical", "unknown") & t_ok & n_ok)
    )
    diag = c("diagnosis_date")
    diag_d = F.datediff(c("_date"), diag)
    after_0_90 = diag.isNotNull() & F.coalesce((diag_d >= 0) & (diag_d <= 90), F.lit(False))
    in_62 = centered_window(diag, 62)
    recent = (c("_dkey"), -c("_breast_prio"))
    # Melanoma window: Breslow and metastatic rows 0-90 days after the anchor.
    anchor = c("mel_anchor")
    mel_win = ctx.isin("breslow_fallback", "metastatic_clinical") & forward_window(anchor["document_date"], 90)
    mel_win_met = mel_win & ((ctx == "metastatic_clinical") | (c("stage") == "Stage IV"))
    # Generic ladder.
    valid = c("_valid")
    pre_met = valid & c("first_metastatic_date").isNotNull() & on_or_before(c("first_metastatic_date")) & (c("stage") != "Stage IV")
    surgical_cand = (ctx == "pathologic") & (c("_staged") | c("_tn"))
    surgical_pre = surgical_cand & c("first_pathology_date").isNotNull() & on_or_before(c("first_pathology_date")) & c("_tn")
    surgical_key = (c("_complete"), c("_major"), c("_letter"), c("_dkey"), (c("document_kind") == "pathology").cast("int"))
    surg_prio = (
        F.when(c("document_kind") == "rcp", 0).when(c("document_kind") == "pathology", 1)
        .when(c("document_kind") == "consultation", 2).when(c("document_kind") == "other", 3).otherwise(9)
    )
    nonsurg_prio = (
        F.when(c("document_kind") == "consultation", 0).when(c("document_kind") == "rcp", 1)
        .when(c("document_kind") == "other", 2).when(c("document_kind") == "pathology", 3).otherwise(9)
    )
    nonsurg_ctx = ctx.isin("clinical", "explicit_stage", "metastatic_clinical")
    return keyed.groupBy(*CASE).agg(
        F.first("organe", ignorenulls=True).alias("organe"),
        F.max(c("case_organ") == "SEIN").alias("is_breast_case"),
        F.max(c("case_organ") == "MELANOME").alias("is_melanoma_case"),
        F.first("diagnosis_date", ignorenulls=True).alias("diagnosis_date"),
        F.first("mel_anchor", ignorenulls=True).alias("mel_anchor"),
        F.first("first_treatment_mode", ignorenulls=True).alias("first_treatment_mode"),
        F.max("documents_seen").alias("documents_seen"),
        F.max("documents_with_stage").alias("documents_with_stage"),
        # Breast.
        F.count_if(hit).alias("b_hits"),
        _pick_min(hit & (ctx == "breast_pathological_ptnm") & after_0_90, c("_dkey"), c("_breast_prio")).alias("b1"),
        F.count_if(hit & in_62).alias("b_window"),
        F.max(hit & in_62 & (m_norm == "m0")).alias("b_window_m0"),
        F.max(hit & (m_norm == "m0")).alias("b_all_m0"),
        _pick_min(hit & in_62 & met_evt, c("_dkey")).alias("b2_window"),
        _pick_min(hit & met_evt, c("_dkey")).alias("b2_all"),
        _pick_max(hit & in_62 & (ctx == "breast_pathological_ptnm"), *recent).alias("b3_window"),
        _pick_max(hit & (ctx == "breast_pathological_ptnm"), *recent).alias("b3_all"),
        _pick_max(hit & in_62 & ctx.isin("clinical", "unknown") & c("document_kind").isin("consultation", "rcp"), *recent).alias("b4_window"),
        _pick_max(hit & ctx.isin("clinical", "unknown") & c("document_kind").isin("consultation", "rcp"), *recent).alias("b4_all"),
        _pick_max(hit & ~met_evt, *recent).alias("b5"),
        # Melanoma.
        _pick_min(mel_win_met, c("_dkey")).alias("mel_met"),
        F.min_by(F.when(mel_win & n_norm.isin(*POSITIVE_N), n_norm), F.when(mel_win & n_norm.isin(*POSITIVE_N), F.struct(c("_dkey"), c("metadata_file")))).alias("mel_pos_n"),
        F.max(mel_win & (m_norm == "m0")).alias("mel_m0"),
        _pick_min(c("_staged") & (ctx != "metastatic_clinical") & (c("stage") != "Stage IV"), c("_dkey")).alias("mel_non_meta"),
        # Organ-neutral.
        _pick_min(pre_met, c("_dkey"), c("_kind_prio"), -c("_complete")).alias("g1"),
        _pick_min(c("document_kind") == "rcp", c("_dkey")).alias("g2_first_rcp"),
        _pick_max(surgical_pre, *surgical_key).alias("g3_pre"),
        _pick_max(surgical_cand, *surgical_key).alias("g3_all"),
        _pick_min(valid, c("_dkey"), surg_prio, -c("_major"), -c("_letter")).alias("g4"),
        _pick_min(valid & nonsurg_ctx & on_or_before(c("first_non_surgical_date")), c("_dkey"), nonsurg_prio, -c("_major"), -c("_letter")).alias("g5"),
        _pick_min(valid & (nonsurg_ctx | (ctx == "unknown")), c("_dkey"), nonsurg_prio, -c("_major"), -c("_letter")).alias("g6"),
        _pick_min(valid & c("_tn"), c("_dkey"), c("_kind_prio"), -c("_complete")).alias("g7"),
        _pick_max(valid & (c("document_kind") == "pathology"), c("_complete"), c("_major"), c("_letter")).alias("g8"),
        _pick_max(valid, c("_major"), c("_letter")).alias("g9"),
        _pick_max(c("_staged"), ties="last").alias("g10"),
        _pick_max(F.lit(True), ties="last").alias("g11"),
        # Latest / highest strategies.
        _pick_max(valid, c("_dkey"), c("_major"), c("_letter")).alias("s_latest"),
        _pick_max(valid, c("_major"), c("_letter"), c("_dkey")).alias("s_highest"),
    )


def _restage_breast(row: Column, m: Column) -> Column:
    return row.withField("m", m).withField("stage", tnm.stage_breast(row["t"], row["n"], m))


def _keep_m_or(row: Column, forced: str) -> Column:
    """An explicit MX becomes ``forced``; an M that was not read stays null."""
    m = F.when(tnm.component(row["m"], "m") == "mx", F.lit(forced)).otherwise(row["m"])
    return _restage_breast(row, m)


def choose_baseline(rungs: DataFrame) -> DataFrame:
    """Per case the rungs that select a document, in order, as ``candidates``, an array of
    struct(row, reason); ``choice`` is the first of them."""
    c = F.col

    def pick(cond: Column, row: Column, reason: str) -> Column:
        return F.when(cond, F.struct(row.alias("row"), F.lit(reason).alias("reason")))

    # Breast: the pool is the ±62-day window when it has hits, else every hit.
    in_window = c("b_window") > 0
    pool_m0 = F.when(in_window, c("b_window_m0")).otherwise(c("b_all_m0"))
    b2 = F.when(in_window, c("b2_window")).otherwise(c("b2_all"))
    b3 = F.when(in_window, c("b3_window")).otherwise(c("b3_all"))
    b4 = F.when(in_window, c("b4_window")).otherwise(c("b4_all"))
    breast_on = c("is_breast_case") & (c("b_hits") > 0)
    breast = [
        pick(breast_on & c("b1").isNotNull(), _keep_m_or(c("b1"), "m0"), "breast_first_ptnm_within_3m_post_diag"),
        pick(breast_on & ~F.coalesce(pool_m0, F.lit(False)) & b2.isNotNull(), b2, "breast_window_m1_priority"),
        pick(breast_on & b3.isNotNull(), _restage_breast(b3, F.lit("m0")), "breast_window_ptnm_recent"),
        pick(breast_on & b4.isNotNull(), _restage_breast(b4, F.lit("m0")), "breast_window_recent_tnm_cs_rcp"),
        pick(breast_on & c("b5").isNotNull(), _keep_m_or(c("b5"), "m0"), "breast_fallback"),
    ]
    # Melanoma, around the earliest staged Breslow row.
    anchor = c("mel_anchor")
    mel_on = c("is_melanoma_case") & anchor.isNotNull()
    anchor_m = tnm.component(anchor["m"], "m")
    pos_m = F.when(c("mel_m0"), F.lit("m0")).when(anchor_m.isin(*M_KNOWN), anchor_m).otherwise(F.lit("mx"))
    nodal = anchor.withField("n", c("mel_pos_n")).withField("m", pos_m).withField(
        "stage", tnm.stage_melanoma(anchor["t"], c("mel_pos_n"), pos_m)
    )
    img_n = F.when(c("mel_m0"), F.lit("n0")).otherwise(F.lit("nx"))
    img_m = F.when(c("mel_m0"), F.lit("m0")).otherwise(F.lit("mx"))
    imaging = anchor.withField("n", img_n).withField("m", img_m).withField("stage", tnm.stage_melanoma(anchor["t"], img_n, img_m))
    melanoma = [
        pick(mel_on & c("mel_met").isNotNull(), c("mel_met"), "melanoma_breslow_plus90d_metastatic"),
        pick(mel_on & c("mel_pos_n").isNotNull(), nodal, "melanoma_breslow_plus90d_nodal_positive"),
        pick(mel_on & c("mel_m0"), imaging, "melanoma_breslow_plus90d_imaging_n0m0"),
        pick(mel_on, imaging, "melanoma_breslow_plus90d_nxmx_no_imaging"),
        pick(c("is_melanoma_case") & anchor.isNull() & c("mel_non_meta").isNotNull(), c("mel_non_meta"), "melanoma_non_metastatic_fallback"),
    ]
    mode = c("first_treatment_mode")
    first_rcp = c("g2_first_rcp")
    generic = [
        pick(c("g1").isNotNull(), c("g1"), "pre_metastatic_baseline_priority"),
        pick(first_rcp.isNotNull() & F.coalesce(first_rcp["metastasis_detected"], F.lit(False)), first_rcp, "first_rcp_metastatic_stage"),
        pick((mode == "surgery_first") & F.coalesce(c("g3_pre"), c("g3_all")).isNotNull(), F.coalesce(c("g3_pre"), c("g3_all")), "surgery_first_pathologic_tnm_precise"),
        pick((mode == "surgery_first") & c("g4").isNotNull(), c("g4"), "surgery_first_non_post_treatment_fallback"),
        pick((mode == "non_surgical_first") & c("g5").isNotNull(), c("g5"), "non_surgical_first_clinical_tnm_before_treatment"),
        pick((mode == "non_surgical_first") & c("g6").isNotNull(), c("g6"), "non_surgical_first_clinical_fallback"),
        pick(c("g7").isNotNull(), c("g7"), "structured_tnm_first_chronological"),
        pick(c("g8").isNotNull(), c("g8"), "pathology_best_tnm"),
        pick(c("g9").isNotNull(), c("g9"), "best_available_stage"),
        pick(c("g10").isNotNull(), blank(c("g10"), POST_ONLY_REASON), "post_treatment_only_stage_excluded"),
        pick(F.lit(True), c("g11"), "no_valid_stage_found"),
    ]
    found = rungs.select(*CASE_FIELDS, F.array_compact(F.array(*melanoma, *breast, *generic)).alias("candidates"))
    return found.withColumn("choice", F.element_at("candidates", 1))


def choose_by_strategy(rungs: DataFrame, strategy: str) -> DataFrame:
    """latest: most recent untreated staged row (then stage); highest: highest stage (then
    date); with none, the last post-treatment staged row blanked, else the last row."""
    c = F.col
    best = c("s_latest") if strategy == "latest" else c("s_highest")
    reason = "latest_document" if strategy == "latest" else "highest_stage_document"
    row = F.coalesce(best, F.when(c("g10").isNotNull(), blank(c("g10"), POST_ONLY_REASON)), c("g11"))
    return rungs.select(*CASE_FIELDS, F.struct(row.alias("row"), F.lit(reason).alias("reason")).alias("choice"))


def baseline_candidates(docs: DataFrame) -> DataFrame:
    """Per case the documents that the rungs of its ladder select (:func:`choose_baseline`).

    ``docs`` are document results with ``organe`` and ``diagnosis_date`` attached."""
    return choose_baseline(case_rungs(docs))


def case_rungs(docs: DataFrame) -> DataFrame:
    keyed = with_keys(docs.where(F.col("ipp").isNotNull()))
    anchors = patient_anchors(keyed)
    mode = treatment_order(F.col("first_surgery_date"), F.col("first_non_surgical_date"))
    return rung_aggregates(keyed.join(anchors.withColumn("first_treatment_mode", mode), CASE, "inner"))


def select_patients(docs: DataFrame, strategy: str = "baseline") -> DataFrame:
    """One chosen document per case, with the rung name as ``selection_reason``."""
    chosen = baseline_candidates(docs) if strategy == "baseline" else choose_by_strategy(case_rungs(docs), strategy)
    return chosen.select(*CASE_FIELDS, F.col("choice.row").alias("row"), F.col("choice.reason").alias("selection_reason"))


def patient_document_stats(docs: DataFrame) -> DataFrame:
    """Per patient: documents seen, with an untreated stage, with a TNM match, total
    matches; and running totals over patients in id order."""

    matches = F.when(F.size("all_tnm_matches") > 0, F.size(F.filter("all_tnm_matches", lambda x: F.trim(x) != ""))).when(
        F.col("tnm_raw").isNotNull(), 1
    ).otherwise(0)
    valid = F.col("stage").isNotNull() & ~F.coalesce(F.col("tnm_context"), F.lit("")).startswith("post_treatment")
    per = docs.where(F.col("ipp").isNotNull()).groupBy("ipp").agg(
        F.count(F.lit(1)).cast("int").alias("documents_seen"),
        F.count_if(valid).cast("int").alias("documents_with_stage"),
        F.count_if(matches > 0).cast("int").alias("documents_with_match"),
        F.sum(matches).cast("int").alias("total_matches"),
    )
    # Running totals over the per-patient table (one row per patient), in ipp order.
    return running_sums(
        per, "ipp", {"running_documents_with_match": "documents_with_match", "running_total_matches": "total_matches"}
    )

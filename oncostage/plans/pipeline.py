"""The document-to-patient pipeline shared by the staging jobs.

    sidecars + PDF pages -> document table (written once, columnar)
    document table + cohort -> signals -> staging cascade -> document facts (written, no text)
    document facts -> per-patient anchors and ladders -> one result per patient
    document table (readable breast reports near diagnosis) -> biomarkers -> per patient

Both written tables cut the lineage, so a lost executor recomputes from the stored files,
not from the raw inputs; they live in the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncostage.functions import lexicon as L
from oncostage.functions.regex import has
from oncostage.operators import biomarkers as bio
from oncostage.operators import documents as doc_ops
from oncostage.operators import patients as pat
from oncostage.operators import signals, staging
from oncostage.plans import inputs
from oncostage.session import shuffles_released, small_scan_tasks, work_dir

def scratch_path(spark: SparkSession, name: str) -> str:
    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


ROW_GROUP_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    A file scan splits only at row groups, and the text rules downstream are slow for
    their bytes, so row groups are small enough to spread over many tasks."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with shuffles_released(spark), small_scan_tasks(spark):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.parquet(path)


def stored_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table, each text written once: ``text`` is the readable text of ok rows."""
    docs = inputs.corpus(spark, data_dir)
    kept = stored(docs.drop("text"), "document_table")
    return kept.withColumn("text", F.when(F.col("status") == "ok", F.col("readable_text"))).select(docs.columns)


def manifest_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cohort row per patient from the manifest files (a later manifest path wins)."""
    from oncostage.operators.cohort import read_cohort_manifests

    rows = read_cohort_manifests(inputs.table(spark, data_dir, "cohort_manifests"))
    fields = ["organe", "code_cim", "date_diag_tkc", "date_diag_dcc"]
    last = rows.groupBy("ipp").agg(F.max_by(F.struct(*fields), F.col("manifest_path")).alias("r"))
    return last.select("ipp", *[F.col("r")[f].alias(f) for f in fields])


def with_cohort(corpus: DataFrame, cohort: DataFrame) -> DataFrame:
    """Documents with their patient's cohort organ and diagnosis date (left join: every
    document is kept, once for each organ that the patient has a cohort row for)."""
    c = cohort.select(
        "ipp", "organe", F.coalesce("date_diag_tkc", "date_diag_dcc").alias("diagnosis_date")
    )
    return corpus.join(c, "ipp", "left")


def document_facts(docs: DataFrame) -> DataFrame:
    """Staging results of documents with cohort fields; text is dropped.

    The signals and two steps of the staging cascade are stored as they are made, which
    keeps each plan short (see :func:`staging.stage_documents`)."""
    with_signals = stored(signals.document_signals(docs.drop("readable_text")), "document_signals")
    return staging.stage_documents(with_signals, cut=lambda d: stored(d, "staging_step"))


def document_facts_stored(docs: DataFrame) -> DataFrame:
    return stored(document_facts(docs), "document_facts")


def eligible_biomarker_documents(docs: DataFrame) -> DataFrame:
    """Readable reports with breast wording within 90 days of diagnosis, as tiers:
    pathology (1), then consultation, tumour board and radiology (2)."""
    text = F.col("readable_text")
    flags = doc_ops.window_flags(F.col("date_key"), F.col("diagnosis_date"))
    tier = F.when(F.col("document_kind") == "pathology", 1).when(F.col("document_kind").isin("consultation", "rcp", "radiology"), 2)
    eligible = docs.where(text.isNotNull() & F.col("ipp").isNotNull()).where(flags["within_90"]).where(tier.isNotNull())
    eligible = eligible.where(has(text, L.BREAST_CONTEXT))
    pdf_name = F.regexp_extract(F.col("pdf_path"), r"([^/]*)$", 1)
    return eligible.select(
        "ipp",
        tier.alias("tier"),
        F.struct(F.coalesce(F.col("date_key"), F.lit(pat.UNDATED)), F.col("sidecar_path")).alias("_order"),
        F.concat_ws(":", pdf_name, F.coalesce(F.col("date_key"), F.lit("null")), F.col("document_kind")).alias("source"),
        text.alias("text"),
    )


def patient_biomarkers(docs: DataFrame) -> DataFrame:
    """Consolidated biomarkers per patient.  The per-document fields are stored before
    the per-patient fold: folded directly, the optimizer would inline the extraction
    expressions into the aggregate and evaluate them once per field."""
    eligible = stored(bio.document_biomarkers(eligible_biomarker_documents(docs)).drop("text"), "document_biomarkers")
    return bio.consolidate_biomarkers(eligible)


def patient_results(facts: DataFrame, docs: DataFrame, strategy: str = "baseline", as_of: str = "2026-12-31") -> DataFrame:
    """One 42-column result per patient: the chosen document's stage and provenance,
    document counts and consolidated breast biomarkers."""
    return result_rows(chosen_documents(facts, strategy).join(patient_biomarkers(docs), "ipp", "left"), as_of).drop("organe")


def chosen_documents(facts: DataFrame, strategy: str = "baseline") -> DataFrame:
    """The chosen document of each case, stored: otherwise the optimizer would copy the ladders
    into every later expression on the stage."""
    return stored(pat.select_patients(facts, strategy), "chosen_documents")


def result_rows(chosen: DataFrame, as_of: str) -> DataFrame:
    """The result columns, after the organ, of chosen documents joined to biomarkers."""
    r = F.col("row")
    return chosen.select(
        "ipp",
        "organe",
        r["stage"].alias("stage"),
        r["tnm_raw"].alias("tnm_raw"),
        r["t"].alias("t"),
        r["n"].alias("n"),
        r["m"].alias("m"),
        r["document_date"].alias("document_date"),
        r["pdf_file"].alias("source_pdf"),
        r["status"].alias("status"),
        r["reason"].alias("reason"),
        "selection_reason",
        r["document_kind"].alias("document_kind"),
        r["tnm_context"].alias("tnm_context"),
        r["treatment_detected"].alias("treatment_detected"),
        r["treatment_keywords"].alias("treatment_keywords"),
        r["surgery_detected"].alias("surgery_detected"),
        r["chemo_detected"].alias("chemo_detected"),
        r["radiotherapy_detected"].alias("radiotherapy_detected"),
        r["metastasis_detected"].alias("metastasis_detected"),
        "documents_seen",
        "documents_with_stage",
        F.lit(f"{as_of} 00:00:00").cast("timestamp_ntz").alias("last_update"),
        r["stage_confidence"].alias("stage_confidence"),
        *[F.col(f) for f in bio.BIOMARKER_FIELDS],
        "breast_anapath_sources",
    )


def lobular_gate(docs: DataFrame) -> DataFrame:
    """Patients with at least one readable lobular pathology report (any date, excluded
    files included), listing 'pdf:date:pathology' sources in timeline order."""
    cand = docs.where(
        (F.col("status") != "decode_error") & (F.col("document_kind") == "pathology") & F.col("readable_text").isNotNull() & F.col("ipp").isNotNull()
    )
    hist = cand.select(
        "ipp",
        "sidecar_path",
        "date_key",
        "pdf_path",
        bio.histology(F.col("readable_text")).alias("histology_type"),
    ).where(F.col("histology_type").contains("LOBULAR"))
    pdf_name = F.regexp_extract(F.col("pdf_path"), r"([^/]*)$", 1)
    src = F.concat_ws(":", pdf_name, F.coalesce(F.col("date_key"), F.lit("null")), F.lit("pathology"))
    key = F.struct(F.col("date_key").isNull(), F.coalesce(F.col("date_key"), F.lit("")), F.col("sidecar_path"))
    return hist.groupBy("ipp").agg(F.array_sort(F.collect_list(F.struct(key.alias("k"), src.alias("s")))).alias("x")).select(
        "ipp", F.transform("x", lambda e: e["s"]).alias("sources")
    )


def cohort_corpus(spark: SparkSession, data_dir: str, cohort: DataFrame) -> DataFrame:
    """The document table of cohort patients only.

    Sidecars are cut to the cohort with a semi join, and pages to those sidecars' PDFs,
    before any page text is assembled, so documents of other patients cost one narrow
    scan and nothing more."""
    ids = cohort.select("ipp").where(F.col("ipp").isNotNull())
    idx = inputs.indexed(spark, data_dir).join(ids, "ipp", "left_semi")
    pdfs = idx.select("pdf_path").where(F.col("pdf_path").isNotNull())
    pages = inputs.pages(spark, data_dir).join(pdfs, "pdf_path", "left_semi")
    from oncostage.sources.pdf_text import extract_document_text

    return doc_ops.document_corpus(idx, extract_document_text(pages))


def gated_patient_results(facts: DataFrame, docs: DataFrame, gate: DataFrame, strategy: str, as_of: str) -> DataFrame:
    """Patient results for the patients of ``gate`` only (a semi join on ipp)."""
    ids = gate.select("ipp")
    return patient_results(facts.join(ids, "ipp", "left_semi"), docs.join(ids, "ipp", "left_semi"), strategy, as_of)


def restage_patients(spark: SparkSession, data_dir: str, docs: DataFrame, as_of: str | None = None) -> DataFrame:
    """Patient stage rows (42 result columns plus the diagnosis fields) for the patients
    of ``docs``, which must hold all of their documents; C50/D05 cohort since 2020."""
    from oncostage.functions.labels import parse_date, table_stage
    from oncostage.operators.cohort import DEFAULT_AS_OF

    as_of = as_of or DEFAULT_AS_OF
    cohort = inputs.cohort_breast(spark, data_dir, as_of)
    staged_docs = stored(with_cohort(docs, cohort), "restage_documents")
    facts = document_facts_stored(staged_docs)
    results = patient_results(facts, staged_docs, "baseline", as_of)
    diag = cohort.select("ipp", "organe", "code_cim", "date_diag_tkc", "date_diag_dcc")
    # Typed as the loader types extraction results: stage label, document date key as a date.
    typed = results.withColumn("stage", table_stage(F.col("stage"))).withColumn("document_date", parse_date(F.col("document_date")))
    return typed.join(diag, "ipp", "inner")


def stage_all_organs(spark: SparkSession, data_dir: str, cohort: DataFrame, as_of: str) -> DataFrame:
    """Patient stage rows of a cohort with several organs, each organ staged by its own rules.

    A patient with cancers of two organs has one row: the one with a stage, else the one
    diagnosed first.  Breast biomarkers go with breast cancers only."""
    from oncostage.functions.labels import parse_date, table_stage

    docs = stored(with_cohort(cohort_corpus(spark, data_dir, cohort), cohort), "organ_documents")
    chosen = chosen_documents(document_facts_stored(docs))
    markers = patient_biomarkers(docs.where(F.col("organe") == "SEIN")).withColumn("organe", F.lit("SEIN"))
    results = result_rows(chosen.join(markers, ["ipp", "organe"], "left"), as_of)
    typed = results.withColumn("stage", table_stage(F.col("stage"))).withColumn("document_date", parse_date(F.col("document_date")))
    rows = typed.join(cohort.select("ipp", "organe", "code_cim", "date_diag_tkc", "date_diag_dcc"), ["ipp", "organe"])
    first = F.struct(F.col("stage").isNull(), "date_diag_tkc", "organe")
    return rows.groupBy("ipp").agg(F.min_by(F.struct(*rows.columns), first).alias("r")).select("r.*")

"""Named jobs.  Each takes ``(spark, data_dir)`` (the folder of input tables) plus
keyword parameters with the registry's defaults, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncostage.functions import lexicon as lex
from oncostage.functions import tnm
from oncostage.functions.labels import table_stage
from oncostage.functions.regex import add_mentions
from oncostage.operators import audits, follow_up
from oncostage.operators import cohort as cohort_ops
from oncostage.operators import documents as doc_ops
from oncostage.operators import loading
from oncostage.operators import reports
from oncostage.operators import biomarkers as bio_ops
from oncostage.operators import patients as patient_ops
from oncostage.operators import signals as signal_ops
from oncostage.plans import inputs, pipeline
from oncostage.sources import results_csv
from oncostage.sources.pdf_text import normalized_pages
from oncostage.sources.sidecars import scan_sidecars as scan_sidecar_files
from oncostage.sources.store import table_store
from oncostage.session import work_dir

DEFAULT_AS_OF = cohort_ops.DEFAULT_AS_OF


def _run_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job under the shared working folder."""
    import uuid

    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


# Diagnoses and cohorts ------------------------------------------------------------------


def scan_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.diagnoses(spark, data_dir).drop("sample_ts", "stage_ts")


def filter_diagnoses(
    spark: SparkSession, data_dir: str, prefixes=cohort_ops.BREAST_CODES, start=2015, end=None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    kept = cohort_ops.filter_diagnoses(inputs.diagnoses(spark, data_dir), tuple(prefixes), start, end, as_of)
    return kept.drop("sample_ts", "stage_ts")


def first_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.first_diagnosis(cohort_ops.filter_diagnoses(inputs.diagnoses(spark, data_dir)))


def select_cohort_c50(spark: SparkSession, data_dir: str, manifest_path: str | None = None) -> DataFrame:
    """The C50 cohort from 2015, also written as a cohort manifest."""
    cohort = inputs.cohort_c50(spark, data_dir)
    cohort_ops.write_cohort_manifest(cohort, manifest_path or _run_dir(spark, "cohort_c50"))
    return cohort


def select_cohort_breast(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, manifest_path: str | None = None
) -> DataFrame:
    cohort = inputs.cohort_breast(spark, data_dir, as_of)
    cohort_ops.write_cohort_manifest(cohort, manifest_path or _run_dir(spark, "cohort_breast"))
    return cohort


def select_cohort_organs(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, manifest_path: str | None = None
) -> DataFrame:
    """The breast, melanoma and prostate cohorts, also written as one manifest per organ."""
    cohort = pipeline.stored(inputs.cohort_organs(spark, data_dir, as_of), "cohort_organs")
    folder = manifest_path or _run_dir(spark, "cohort_organs")
    for organ in cohort_ops.ORGAN_CODES:
        cohort_ops.write_cohort_manifest(cohort.where(F.col("organe") == organ), f"{folder}/{organ}")
    return cohort


def cohort_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.read_cohort_manifests(inputs.table(spark, data_dir, "cohort_manifests"))


# Stored patient table and counts -----------------------------------------------------


def _patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "patient_stage_current")


def normalize_stage_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.normalize_stage_labels(_patients(spark, data_dir))


def filter_lobular(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_lobular(_patients(spark, data_dir))


def join_first_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.join_first_diagnosis(_patients(spark, data_dir), inputs.cohort_c50(spark, data_dir))


def annual_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.annual_stage_counts(join_first_diagnosis(spark, data_dir))


def union_count_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.union_count_levels(join_first_diagnosis(spark, data_dir))


def densify_counts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.densify_counts(spark, annual_stage_counts(spark, data_dir), as_of)


COUNT_TABLE = "registry.lobular_counts"
PATIENT_TABLE = "registry.patient_stage"


def _table_counts(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    return reports.lobular_counts_from_table(spark, _patients(spark, data_dir), inputs.cohort_c50(spark, data_dir), as_of)


def lobular_counts_from_table(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, table: str = COUNT_TABLE, tables: str | None = None) -> DataFrame:
    """The count report from the stored patient table, replacing the count table."""
    counts = _table_counts(spark, data_dir, as_of)
    schema, name = table.split(".", 1)
    existing = loading.catalogued_columns(inputs.table(spark, data_dir, "target_columns"), schema, name)
    return loading.replace_counts(table_store(spark, tables), counts, table, existing)


def replace_counts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, table: str = COUNT_TABLE, tables: str | None = None) -> DataFrame:
    """Publish the stored-table count grid as the whole count table."""
    counts = _table_counts(spark, data_dir, as_of)
    schema, name = table.split(".", 1)
    existing = loading.catalogued_columns(inputs.table(spark, data_dir, "target_columns"), schema, name)
    return loading.replace_counts(table_store(spark, tables), counts, table, existing)


def rank_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _patients(spark, data_dir)
    return p.select(
        "ipp",
        tnm.stage_major(F.col("stage")).alias("stage_major"),
        tnm.stage_letter(F.col("stage")).alias("stage_letter"),
        tnm.t_major(F.col("t")).alias("t_major"),
        tnm.t_minor(F.col("t")).alias("t_minor"),
        tnm.completeness(F.col("t"), F.col("n"), F.col("m")).alias("completeness"),
        tnm.kind_priority(F.col("document_kind")).alias("kind_priority"),
        tnm.breast_kind_priority(F.col("document_kind")).alias("breast_kind_priority"),
    )


# Token and stage grids, built from the stored table so that the grid job reads its data.

T_VALUES = ["tis", "tx", "t0", "t1", "t1mi", "t1a", "t1b", "t1c", "t2", "t2a", "t2b", "t3", "t3a", "t3b", "t4", "t4a", "t4b", "t4d"]
N_VALUES = ["n0", "nx", "n1mi", "n1", "n1a", "n1sn", "n2", "n2a", "n3", "n3c"]
M_VALUES = [None, "m", "mx", "m0", "m1", "m1a", "m1d"]


def _grid(spark: SparkSession, data_dir: str, t_values, n_values, m_values) -> DataFrame:
    """Every (t, n, m) combination of the value lists, generated by Spark from one
    summary row of the stored table; its size is fixed by the lists."""
    base = _patients(spark, data_dir).agg(F.count(F.lit(1)).alias("_rows"))

    def values(name, vals):
        return F.explode(F.array(*[F.lit(v).cast("string") for v in vals])).alias(name)

    t = base.select(values("t", t_values))
    tn = t.select("t", values("n", n_values))
    return tn.select("t", "n", values("m", m_values))


def _stage_grid(spark, data_dir, fn) -> DataFrame:
    g = _grid(spark, data_dir, T_VALUES, N_VALUES, M_VALUES)
    return g.select("t", "n", "m", fn(F.col("t"), F.col("n"), F.col("m")).alias("stage"))


def stage_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage_grid(spark, data_dir, tnm.stage_generic)


def stage_breast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage_grid(spark, data_dir, tnm.stage_breast)


def stage_melanoma(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage_grid(spark, data_dir, tnm.stage_melanoma)


TOKEN_PREFIXES = ["", "c", "p", "y", "yp", "yc", "r", "a"]
T_TOKENS = ["tis", "tx", "t0", "t1", "t1mi", "t1a", "t1b", "t1c", "t2", "t2a", "t3", "t4", "t4b", "t4d"]
N_TOKENS = ["nx", "n0", "n1", "n1mi", "n1a", "n1sn", "n2", "n2a", "n3", "n3c"]
M_TOKENS = ["m", "mx", "m0", "m1", "m1a", "m1c", "m1d"]


def normalize_tnm(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = [p + v for p in TOKEN_PREFIXES for v in T_TOKENS]
    ns = [p + v for p in TOKEN_PREFIXES for v in N_TOKENS]
    ms = [p + v for p in TOKEN_PREFIXES for v in M_TOKENS] + [None]
    g = _grid(spark, data_dir, ts, ns, ms).select(
        F.col("t").alias("t_token"), F.col("n").alias("n_token"), F.col("m").alias("m_token")
    )
    t, n, m = F.col("t_token"), F.col("n_token"), F.col("m_token")
    return g.select(
        "t_token",
        "n_token",
        "m_token",
        tnm.component(t, "t").alias("t"),
        tnm.component(n, "n").alias("n"),
        F.when(m.isNotNull(), tnm.component(m, "m")).alias("m"),
        tnm.t_group(t).alias("t_group"),
        tnm.n_group(n).alias("n_group"),
        tnm.m_group(m).alias("m_group"),
        tnm.tnm_context(t, n, m).alias("tnm_context"),
    )


# Result CSV files and loading ----------------------------------------------------------


def read_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return results_csv.read_results_csv(inputs.table(spark, data_dir, "result_csv_files"))


def type_patient_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.type_patient_results(read_results_csv(spark, data_dir))


def keep_last_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.keep_last_per_patient(type_patient_results(spark, data_dir))


def write_results_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the stored table's results as one CSV file; returns its numbered records."""
    source = _patients(spark, data_dir).drop("organe", "code_cim", "date_diag_tkc", "date_diag_dcc")
    results_csv.write_results_csv(source, path or _run_dir(spark, "results_csv"))
    return results_csv.results_csv_records(source)


def _published_patients(spark: SparkSession, data_dir: str, table: str, tables: str | None) -> DataFrame:
    """The patient table as last published under ``tables``; the given table where none is."""
    if tables and table_store(spark, tables).exists(table):
        return table_store(spark, tables).read(table)
    return _patients(spark, data_dir)


def upsert_patient_stage(spark: SparkSession, data_dir: str, table: str = PATIENT_TABLE, tables: str | None = None) -> DataFrame:
    """Upsert the last result of each patient into the stored table, as a new snapshot."""
    state = loading.upsert(_published_patients(spark, data_dir, table, tables), keep_last_per_patient(spark, data_dir))
    return loading.publish_patient_stage(table_store(spark, tables), state, table)


def load_patient_stage_from_csv(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, table: str = PATIENT_TABLE, tables: str | None = None
) -> DataFrame:
    """Type result CSV files, attach each patient's first C50/D05 diagnosis since 2020,
    keep one row per patient, check the target's columns, and upsert by ipp."""
    catalogue = inputs.table(spark, data_dir, "target_columns")
    schema, name = table.split(".", 1)
    loading.assert_target_conforms(spark, catalogue, schema, name)
    loaded = _with_diagnosis(spark, data_dir, keep_last_per_patient(spark, data_dir), as_of).drop("csv_path", "record_no")
    state = loading.upsert(_published_patients(spark, data_dir, table, tables), loaded)
    return loading.publish_patient_stage(table_store(spark, tables), state, table)


def _with_diagnosis(spark: SparkSession, data_dir: str, results: DataFrame, as_of: str) -> DataFrame:
    """Results of cohort patients with their diagnosis fields and the time of loading."""
    fields = inputs.cohort_breast(spark, data_dir, as_of).select("ipp", "organe", "code_cim", "date_diag_tkc", "date_diag_dcc")
    return results.drop("last_update").join(fields, "ipp").withColumn("last_update", F.current_timestamp().cast("timestamp_ntz"))


def patient_stage_changes(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, table: str = PATIENT_TABLE, tables: str | None = None) -> DataFrame:
    """Load each result CSV file as a run of its own, publish the patient table after each, and
    return what every run changed."""
    loading.assert_target_conforms(spark, inputs.table(spark, data_dir, "target_columns"), *table.split(".", 1))
    store = table_store(spark, tables)
    last = loading.keep_last_per_patient(type_patient_results(spark, data_dir), ("csv_path", "ipp"))
    runs = pipeline.stored(_with_diagnosis(spark, data_dir, last, as_of), "result_runs")
    current = _published_patients(spark, data_dir, table, tables)
    changes = pipeline.stored(loading.stage_changes(runs, current), "stage_changes")
    state = current
    for (path,) in runs.select("csv_path").distinct().orderBy("csv_path").collect():
        run = runs.where(F.col("csv_path") == path).drop("csv_path", "record_no")
        state = loading.publish_patient_stage(store, loading.upsert(state, run), table)
    return changes


def lobular_counts_from_csv(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, table: str = COUNT_TABLE, tables: str | None = None) -> DataFrame:
    """Dense counts from result CSV files, replacing the count table."""
    results = read_results_csv(spark, data_dir)
    counts = reports.lobular_counts_from_results(spark, results, inputs.cohort_c50(spark, data_dir), as_of)
    schema, name = table.split(".", 1)
    existing = loading.catalogued_columns(inputs.table(spark, data_dir, "target_columns"), schema, name)
    return loading.replace_counts(table_store(spark, tables), counts, table, existing)


def check_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.check_table_contract(spark, inputs.table(spark, data_dir, "target_columns"))


# Documents ----------------------------------------------------------------------------


def scan_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_sidecar_files(inputs.table(spark, data_dir, "sidecar_files"))


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.indexed(spark, data_dir).select("sidecar_path", "ipp", "date_key", "visit_number", "pdf_path")


def classify_document_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_ops.classify_document_kind(inputs.indexed(spark, data_dir))


def flag_excluded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_ops.flag_excluded_documents(inputs.indexed(spark, data_dir))


def filter_documents_by_label(spark: SparkSession, data_dir: str, site_code: str = doc_ops.DEFAULT_SITE_CODE) -> DataFrame:
    return doc_ops.filter_documents_by_label(inputs.indexed(spark, data_dir), site_code)


def filter_documents_by_date(spark: SparkSession, data_dir: str, basis: str = "none", min_date: str | None = None) -> DataFrame:
    return doc_ops.filter_documents_by_date(inputs.indexed(spark, data_dir), basis, min_date)


def pair_document_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_ops.pair_document_files(inputs.indexed(spark, data_dir), inputs.pages(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_pages(inputs.pages(spark, data_dir))


def extract_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.document_text(spark, data_dir)


def ingest_document_corpus(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the document table and store it once as Parquet; return the stored table."""
    out = path or _run_dir(spark, "document_corpus")
    inputs.corpus(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out).select(*doc_ops.CORPUS_COLUMNS)


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_ops.patient_timeline(inputs.indexed(spark, data_dir))


def attach_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    attached = doc_ops.attach_cohort(inputs.indexed(spark, data_dir), inputs.cohort_c50(spark, data_dir))
    return attached.select("sidecar_path", "ipp", "organe", "code_cim", "diagnosis_date", "in_cohort")


def documents_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    attached = doc_ops.attach_cohort(inputs.indexed(spark, data_dir), inputs.cohort_c50(spark, data_dir))
    return doc_ops.documents_in_window(attached)


def cohort_documents(spark: SparkSession, data_dir: str, patient_id: str | None = None) -> DataFrame:
    idx = inputs.indexed(spark, data_dir)
    if patient_id is not None:
        return doc_ops.cohort_documents(idx, patient_id=patient_id)
    return doc_ops.cohort_documents(idx, inputs.cohort_c50(spark, data_dir))


def document_filter_audit(
    spark: SparkSession, data_dir: str, basis: str = "none", min_date: str | None = None, filter_labels: bool = True
) -> DataFrame:
    return doc_ops.document_filter_audit(inputs.indexed(spark, data_dir), inputs.pages(spark, data_dir), basis, min_date, filter_labels)


# Follow-up and audits ------------------------------------------------------------------


def _document_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ipp, date_key, document_kind`` of every sidecar, stored once: read directly, later
    steps would repeat the whole decoding for each use of a column."""
    kind = doc_ops.document_kind(F.col("sidecar_path"), F.col("pdf_path"))
    return pipeline.stored(inputs.indexed(spark, data_dir).select("ipp", "date_key", kind.alias("document_kind")), "document_dates")


def tumour_board_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_up.tumour_board_delay(inputs.cohort_c50(spark, data_dir), _document_dates(spark, data_dir))


def metastasis_free_survival(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    followed = follow_up.followed_patients(
        inputs.cohort_c50(spark, data_dir), inputs.diagnoses(spark, data_dir), _document_dates(spark, data_dir), _patients(spark, data_dir), as_of
    )
    return follow_up.survival_curve(followed)


def cohort_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cohort = inputs.cohort_c50(spark, data_dir)
    return audits.cohort_coverage(cohort, pipeline.cohort_corpus(spark, data_dir, cohort), _patients(spark, data_dir))


def coded_tnm_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.coded_tnm_agreement(inputs.cohort_c50(spark, data_dir), _patients(spark, data_dir))


def annual_biomarker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.annual_biomarker_profile(_patients(spark, data_dir), inputs.cohort_c50(spark, data_dir))


def merge_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.split_patient_ids(
        inputs.diagnoses(spark, data_dir), inputs.indexed(spark, data_dir), _patients(spark, data_dir), inputs.cohort_c50(spark, data_dir)
    )


def select_cohort_changed(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, manifest_path: str | None = None) -> DataFrame:
    """Patients of the breast cohort to extract again, also written as a cohort manifest."""
    cohort = inputs.cohort_breast(spark, data_dir, as_of)
    times = inputs.table(spark, data_dir, "sidecar_files").select(F.col("path").alias("sidecar_path"), "modification_time")
    documents = inputs.indexed(spark, data_dir).select("sidecar_path", "ipp").join(times, "sidecar_path")
    changed = pipeline.stored(cohort_ops.changed_patients(cohort, documents, _patients(spark, data_dir)), "changed_patients")
    cohort_ops.write_cohort_manifest(cohort.join(changed, "ipp", "left_semi"), manifest_path or _run_dir(spark, "cohort_changed"))
    return changed


# Staging stack ---------------------------------------------------------------------------------



def _docs_c50(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored document table with the C50 cohort's organ and diagnosis date."""
    return pipeline.with_cohort(pipeline.stored_corpus(spark, data_dir), inputs.cohort_c50(spark, data_dir))


def _ok_text(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("status") == "ok")


def treatment_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs.document_text(spark, data_dir).where(F.col("text").isNotNull())
    cols = signal_ops.treatment_columns(F.col("text"))
    return t.select(
        "pdf_path",
        cols["treatment_detected"].alias("treatment_detected"),
        cols["treatment_keywords"].alias("treatment_keywords"),
        cols["surgery_detected"].alias("surgery_detected"),
        cols["chemo_detected"].alias("chemo_detected"),
        cols["radiotherapy_detected"].alias("radiotherapy_detected"),
    )


def disease_context(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = pipeline.with_cohort(inputs.corpus(spark, data_dir), inputs.cohort_c50(spark, data_dir)).where(F.col("text").isNotNull())
    cols = signal_ops.disease_columns(F.col("text"), F.col("organe"), F.col("document_kind"))
    return docs.select("sidecar_path", *[cols[k].alias(k) for k in ("is_prostate", "is_breast", "is_melanoma", "imaging_evidence")])


def _text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.document_text(spark, data_dir).where(F.col("text").isNotNull())


def histology(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text_rows(spark, data_dir).select("pdf_path", bio_ops.histology(F.col("text")).alias("histology_type"))


def sbr_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_biomarkers(spark, data_dir).select("pdf_path", "grade_sbr", "sbr_tubule_score", "sbr_nuclear_score", "sbr_mitotic_score")


def pdl1(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_biomarkers(spark, data_dir).select("pdf_path", "pdl1_cps_value", "pdl1_cps_status_project")


def document_biomarkers(spark: SparkSession, data_dir: str) -> DataFrame:
    return bio_ops.document_biomarkers(_text_rows(spark, data_dir).select("pdf_path", "text")).drop("text")


def hormone_receptors(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_biomarkers(spark, data_dir).select(
        "pdf_path", "er_percent", "er_intensity", "er_status", "pr_percent", "pr_intensity", "pr_status", "hormone_receptor_status_project"
    )


def her2(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_biomarkers(spark, data_dir).select(
        "pdf_path", "her2_ihc_score", "her2_ish_result", "her2_status", "her2_qualification_project"
    )


def lobular_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.lobular_gate(inputs.corpus(spark, data_dir))


def first_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = inputs.corpus(spark, data_dir).where(F.col("ipp").isNotNull())
    cols = signal_ops.treatment_columns(F.col("text"))
    ok = F.col("status") == "ok"
    flagged = docs.select(
        "ipp",
        F.col("date_key").alias("document_date"),
        *[F.coalesce(F.when(ok, cols[k]), F.lit(False)).alias(k) for k in ("surgery_detected", "chemo_detected", "radiotherapy_detected")],
    )
    return patient_ops.first_treatment_dates(flagged)


def _signal_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_ops.document_signals(_ok_text(_docs_c50(spark, data_dir)))


def metastasis_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = add_mentions(_ok_text(inputs.corpus(spark, data_dir)).select("sidecar_path", "pdf_path", "text"), "text", {"_m": lex.METASTASIS})
    return docs.select("sidecar_path", "pdf_path", signal_ops.metastasis_signal(F.col("text"), F.col("_m")).alias("metastasis_signal"))


def nodal_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _signal_docs(spark, data_dir).select(
        "sidecar_path",
        "pdf_path",
        "nodal_positive",
        "nodal_uncertain",
        signal_ops.inferred_n(F.col("nodal_positive"), F.col("nodal_uncertain"), F.col("imaging_evidence")).alias("inferred_n"),
    )


def melanoma_nodal_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _signal_docs(spark, data_dir).where(F.col("is_melanoma")).select("sidecar_path", "pdf_path", "melanoma_nodal_signal")


def melanoma_metastasis(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _signal_docs(spark, data_dir).where(F.col("is_melanoma"))
    t = F.col("text")
    return docs.select(
        "sidecar_path",
        "pdf_path",
        "melanoma_confirmed",
        F.when(F.col("melanoma_confirmed"), signal_ops.melanoma_m_subtype(t)).alias("m_subtype"),
        signal_ops.ldh_status(t).alias("ldh_status"),
    )


def resolve_metastasis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _signal_docs(spark, data_dir).select(
        "sidecar_path", "pdf_path", "metastasis_signal", "is_breast", "is_melanoma", "metastasis_detected"
    )


def stage_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 23-field staging result per document, with the manifest cohort attached."""
    docs = pipeline.with_cohort(pipeline.stored_corpus(spark, data_dir), pipeline.manifest_cohort(spark, data_dir))
    return pipeline.document_facts(docs).drop(
        "is_breast", "is_melanoma", "is_prostate", "organe", "diagnosis_date", "fitting_rules"
    )


def _facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    docs = _docs_c50(spark, data_dir)
    return pipeline.document_facts_stored(docs), docs


def _facts_only(spark, data_dir) -> DataFrame:
    return pipeline.document_facts(_docs_c50(spark, data_dir))


def first_metastatic_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_ops.first_metastatic_date(_facts_only(spark, data_dir).where(F.col("ipp").isNotNull()))


def patient_document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_ops.patient_document_stats(_facts_only(spark, data_dir))


def _selection(spark, data_dir, strategy="baseline") -> DataFrame:
    return patient_ops.select_patients(_facts_only(spark, data_dir), strategy)


def _flat_selection(sel: DataFrame, *more) -> DataFrame:
    r = F.col("row")
    return sel.select(
        "ipp", *more, "selection_reason", r["metadata_file"].alias("metadata_file"), r["document_date"].alias("document_date"),
        r["document_kind"].alias("document_kind"), r["tnm_context"].alias("tnm_context"), r["tnm_raw"].alias("tnm_raw"),
        r["t"].alias("t"), r["n"].alias("n"), r["m"].alias("m"), r["stage"].alias("stage"), "documents_seen", "documents_with_stage",
    )


def _organ_facts(spark: SparkSession, data_dir: str, organ: str | None = None) -> DataFrame:
    """Document results with the organ cohorts attached: all documents, or those of one cohort."""
    cohort = inputs.cohort_organs(spark, data_dir)
    if organ is None:
        return pipeline.document_facts_stored(pipeline.with_cohort(pipeline.stored_corpus(spark, data_dir), cohort))
    cohort = cohort.where(F.col("organe") == organ)
    docs = pipeline.stored(pipeline.cohort_corpus(spark, data_dir, cohort), "organ_documents")
    return pipeline.document_facts_stored(pipeline.with_cohort(docs, cohort))


def patient_results_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient's baseline document, the ladder and rung that decided it, and the later
    rungs that had a document too.  A patient with cancers of two organs has two rows."""
    found = patient_ops.baseline_candidates(_organ_facts(spark, data_dir)).withColumn("selection_reason", F.col("choice.reason"))
    ladder = F.regexp_extract("selection_reason", "^(breast|melanoma)_", 1)
    flat = found.withColumn("row", F.col("choice.row")).withColumn("ladder", F.when(ladder != "", ladder).otherwise("generic"))
    later = F.transform(F.slice("candidates", F.lit(2), F.size("candidates")), lambda x: x["reason"])
    return _flat_selection(flat, "organe", "ladder", later.alias("later_rungs"))


def select_breast_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flat_selection(_selection(spark, data_dir)).where(F.col("selection_reason").startswith("breast_"))


def select_melanoma_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline of every patient of the melanoma cohort that its ladder finds."""
    selected = patient_ops.select_patients(_organ_facts(spark, data_dir, "MELANOME"))
    return _flat_selection(selected).where(F.col("selection_reason").startswith("melanoma_"))


def select_generic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    sel = _flat_selection(_selection(spark, data_dir))
    return sel.where(~F.col("selection_reason").startswith("breast_") & ~F.col("selection_reason").startswith("melanoma_"))


def select_surgical_pathology(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surgical choice for every patient treated by surgery first, whichever rung decides."""
    found = patient_ops.baseline_candidates(_facts_only(spark, data_dir))
    surgical = F.filter("candidates", lambda x: x["reason"] == "surgery_first_pathologic_tnm_precise")
    flat = found.select("*", F.explode(surgical).alias("surgical")).select("*", "surgical.row", F.col("surgical.reason").alias("selection_reason"))
    return _flat_selection(flat)


def select_latest_or_highest(spark: SparkSession, data_dir: str, strategy: str = "latest") -> DataFrame:
    return _flat_selection(_selection(spark, data_dir, strategy))


def merge_biomarkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable document's biomarkers folded per patient in timeline order (no
    cohort, date window or kind tiers)."""
    docs = pipeline.stored_corpus(spark, data_dir).where((F.col("status") == "ok") & F.col("ipp").isNotNull())
    records = docs.select(
        "ipp",
        F.struct(F.coalesce(F.col("date_key"), F.lit(patient_ops.UNDATED)), F.col("sidecar_path")).alias("_order"),
        F.col("text"),
    )
    per_doc = pipeline.stored(bio_ops.document_biomarkers(records).drop("text"), "merge_biomarker_records")
    return bio_ops.merge_biomarkers(per_doc)


def consolidate_biomarkers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.patient_biomarkers(_docs_c50(spark, data_dir))


def patient_results(spark: SparkSession, data_dir: str, strategy: str = "baseline", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    facts, docs = _facts(spark, data_dir)
    return pipeline.patient_results(facts, docs, strategy, as_of)


def patient_results_latest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return patient_results(spark, data_dir, "latest", as_of)


def patient_results_highest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return patient_results(spark, data_dir, "highest", as_of)


# End-to-end jobs -------------------------------------------------------------------------------


def lobular_counts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, table: str = COUNT_TABLE, tables: str | None = None) -> DataFrame:
    """The registry count report from the documents themselves.

    C50 cohort from 2015 -> its documents (stored once) -> patients with a lobular
    pathology report -> staging, baseline choice and biomarkers -> distinct patients per
    diagnosis year and normalised stage, as the dense grid that replaces the count table.
    Every step after the document table works on narrow rows keyed by ipp."""
    cohort = inputs.cohort_c50(spark, data_dir)
    docs = pipeline.stored(pipeline.with_cohort(pipeline.cohort_corpus(spark, data_dir, cohort), cohort), "lobular_documents")
    gate = pipeline.lobular_gate(docs)
    gated_docs = docs.join(gate.select("ipp"), "ipp", "left_semi")
    facts = pipeline.document_facts_stored(gated_docs)
    results = pipeline.patient_results(facts, gated_docs, "baseline", as_of)
    counts = reports.lobular_counts_from_results(spark, results, cohort, as_of)
    schema, name = table.split(".", 1)
    existing = loading.catalogued_columns(inputs.table(spark, data_dir, "target_columns"), schema, name)
    return loading.replace_counts(table_store(spark, tables), counts, table, existing)


def patient_stage_table(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, table: str = PATIENT_TABLE, tables: str | None = None) -> DataFrame:
    """The patient stage table from the documents themselves.

    C50/D05 cohort sampled from 2020 to ``as_of`` -> its documents -> staging, baseline
    choice and biomarkers for every patient (no gate) -> the 42 result columns plus the
    cohort's diagnosis fields, typed to the 46-column contract -> upsert by ipp into the
    stored table, other patients untouched."""
    catalogue = inputs.table(spark, data_dir, "target_columns")
    schema, name = table.split(".", 1)
    loading.assert_target_conforms(spark, catalogue, schema, name)
    cohort = inputs.cohort_breast(spark, data_dir, as_of)
    loaded = pipeline.restage_patients(spark, data_dir, pipeline.cohort_corpus(spark, data_dir, cohort), as_of)
    state = loading.upsert(_published_patients(spark, data_dir, table, tables), loaded)
    return loading.publish_patient_stage(table_store(spark, tables), state, table)


def patient_stage_all_organs(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, table: str = PATIENT_TABLE, tables: str | None = None) -> DataFrame:
    """The patient stage table with every breast, melanoma and prostate patient staged by the
    rules of their organ, upserted by ipp."""
    loading.assert_target_conforms(spark, inputs.table(spark, data_dir, "target_columns"), *table.split(".", 1))
    cohort = pipeline.stored(inputs.cohort_organs(spark, data_dir, as_of), "cohort_organs")
    loaded = pipeline.stage_all_organs(spark, data_dir, cohort, as_of)
    state = loading.upsert(_published_patients(spark, data_dir, table, tables), loaded)
    return loading.publish_patient_stage(table_store(spark, tables), state, table)


# Streaming jobs --------------------------------------------------------------------------------


def stream_document_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest the sidecar folder as a file stream into a document table and return the
    table once every file present has been processed (a scheduled, restartable run).
    Rerunning with the same ``output`` and ``checkpoint`` resumes where it stopped."""
    from oncostage.streaming import ingest

    output = output or _run_dir(spark, "document_stream")
    checkpoint = checkpoint or _run_dir(spark, "document_stream_checkpoint")
    ingest.start_document_ingest(spark, data_dir, output, checkpoint, files_per_batch).awaitTermination()
    return ingest.read_document_table(spark, output)


def stream_patient_stage_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    table: str = PATIENT_TABLE,
    files_per_batch: int | None = None,
    tables: str | None = None,
) -> DataFrame:
    """Restage only the patients touched by newly arrived sidecars and upsert their rows
    into the stored patient stage table; returns the table after the run.  The table
    starts from the current patient table; each batch's upsert is one new snapshot."""
    from oncostage.streaming import ingest

    store = table_store(spark, tables or _run_dir(spark, "restage_tables"))
    output = output or _run_dir(spark, "restage_documents")
    checkpoint = checkpoint or _run_dir(spark, "restage_checkpoint")
    if not store.exists(table):
        loading.publish_patient_stage(store, loading.align_patient_stage(_patients(spark, data_dir)), table)

    def publish(batch_id: int, touched: DataFrame, rows: DataFrame) -> None:
        current = store.read(table)
        loading.publish_patient_stage(store, loading.upsert(current, rows), table)

    ingest.start_patient_stage_refresh(spark, data_dir, output, checkpoint, publish, files_per_batch).awaitTermination()
    return loading.enforce_schema(store.read(table), loading.PATIENT_STAGE)

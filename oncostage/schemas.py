"""Declared schemas of the input tables and of the published tables."""

from __future__ import annotations

from pyspark.sql import types as T

DIAGNOSES = T.StructType(
    [
        T.StructField("diagnostic_id", T.LongType()),
        T.StructField("ipp_ocr", T.StringType()),
        T.StructField("date_prelevement", T.TimestampNTZType()),
        T.StructField("code_cim", T.StringType()),
        T.StructField("libelle_cim", T.StringType()),
        T.StructField("code_morphologique", T.StringType()),
        T.StructField("tnm_code", T.StringType()),
        T.StructField("cancer_type", T.StringType()),
        T.StructField("cancer_site", T.StringType()),
        T.StructField("stage_date", T.TimestampNTZType()),
        T.StructField("date_diagnostic_created_at", T.TimestampNTZType()),
    ]
)

SIDECAR_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

PDF_PAGES = T.StructType(
    [
        T.StructField("pdf_path", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("native_text", T.StringType()),
        T.StructField("ocr_text", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

COHORT_MANIFESTS = T.StructType(
    [T.StructField("manifest_path", T.StringType()), T.StructField("content", T.StringType())]
)

RESULT_CSV_FILES = T.StructType(
    [T.StructField("csv_path", T.StringType()), T.StructField("content", T.StringType())]
)

TARGET_COLUMNS = T.StructType(
    [
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("udt_name", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("is_nullable", T.StringType()),
    ]
)

# The 46 columns of the patient stage table, in table order: (name, Spark type, catalogue udt_name).
PATIENT_STAGE_COLUMNS: list[tuple[str, T.DataType, str]] = [
    ("ipp", T.StringType(), "text"),
    ("organe", T.StringType(), "text"),
    ("code_cim", T.StringType(), "text"),
    ("date_diag_tkc", T.DateType(), "date"),
    ("date_diag_dcc", T.DateType(), "date"),
    ("stage", T.StringType(), "text"),
    ("tnm_raw", T.StringType(), "text"),
    ("t", T.StringType(), "text"),
    ("n", T.StringType(), "text"),
    ("m", T.StringType(), "text"),
    ("document_date", T.DateType(), "date"),
    ("source_pdf", T.StringType(), "text"),
    ("status", T.StringType(), "text"),
    ("reason", T.StringType(), "text"),
    ("selection_reason", T.StringType(), "text"),
    ("document_kind", T.StringType(), "text"),
    ("tnm_context", T.StringType(), "text"),
    ("treatment_detected", T.BooleanType(), "bool"),
    ("treatment_keywords", T.ArrayType(T.StringType()), "_text"),
    ("surgery_detected", T.BooleanType(), "bool"),
    ("chemo_detected", T.BooleanType(), "bool"),
    ("radiotherapy_detected", T.BooleanType(), "bool"),
    ("metastasis_detected", T.BooleanType(), "bool"),
    ("documents_seen", T.IntegerType(), "int4"),
    ("documents_with_stage", T.IntegerType(), "int4"),
    ("last_update", T.TimestampNTZType(), "timestamp"),
    ("stage_confidence", T.StringType(), "text"),
    ("histology_type", T.StringType(), "text"),
    ("grade_sbr", T.IntegerType(), "int4"),
    ("sbr_tubule_score", T.IntegerType(), "int4"),
    ("sbr_nuclear_score", T.IntegerType(), "int4"),
    ("sbr_mitotic_score", T.IntegerType(), "int4"),
    ("er_percent", T.IntegerType(), "int4"),
    ("er_intensity", T.StringType(), "text"),
    ("er_status", T.StringType(), "text"),
    ("pr_percent", T.IntegerType(), "int4"),
    ("pr_intensity", T.StringType(), "text"),
    ("pr_status", T.StringType(), "text"),
    ("hormone_receptor_status_project", T.StringType(), "text"),
    ("her2_ihc_score", T.StringType(), "text"),
    ("her2_ish_result", T.StringType(), "text"),
    ("her2_status", T.StringType(), "text"),
    ("her2_qualification_project", T.StringType(), "text"),
    ("pdl1_cps_value", T.IntegerType(), "int4"),
    ("pdl1_cps_status_project", T.StringType(), "text"),
    ("breast_anapath_sources", T.StringType(), "text"),
]

PATIENT_STAGE = T.StructType([T.StructField(n, t) for n, t, _ in PATIENT_STAGE_COLUMNS])

# The cohort fields that the patient table adds to an extraction result.
COHORT_FIELDS = ["organe", "code_cim", "date_diag_tkc", "date_diag_dcc"]

# The 42 columns of an extraction result (CSV exchange format), in order.
RESULT_COLUMNS = [n for n, _, _ in PATIENT_STAGE_COLUMNS if n not in COHORT_FIELDS]

RESULT_TYPES = {n: t for n, t, _ in PATIENT_STAGE_COLUMNS if n not in COHORT_FIELDS}

COUNTS = T.StructType(
    [
        T.StructField("annee", T.IntegerType(), False),
        T.StructField("stage", T.StringType(), False),
        T.StructField("cancer_lobulaire_count", T.IntegerType(), False),
    ]
)

COHORT = T.StructType(
    [
        T.StructField("ipp", T.StringType()),
        T.StructField("organe", T.StringType()),
        T.StructField("code_cim", T.StringType()),
        T.StructField("date_diag_tkc", T.DateType()),
        T.StructField("date_diag_dcc", T.DateType()),
    ]
)

INPUT_SCHEMAS = {
    "diagnoses": DIAGNOSES,
    "sidecar_files": SIDECAR_FILES,
    "pdf_pages": PDF_PAGES,
    "cohort_manifests": COHORT_MANIFESTS,
    "result_csv_files": RESULT_CSV_FILES,
    "patient_stage_current": PATIENT_STAGE,
    "target_columns": TARGET_COLUMNS,
}

"""The diagnosis extract: one row per diagnosis record, many per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncostage.functions.text import blank_to_null

SCANNED_COLUMNS = [
    "diagnostic_id",
    "ipp",
    "date_prelevement",
    "code_cim",
    "libelle_cim",
    "code_morphologique",
    "tnm_code",
    "cancer_type",
    "cancer_site",
    "stage_date",
    "date_diagnostic_created_at",
]


def scan_diagnoses(raw: DataFrame) -> DataFrame:
    """Typed diagnosis rows: the patient id trimmed of any white space (blank is null,
    leading zeros kept), the code trimmed (case kept), sample and staging timestamps as
    calendar dates.  No row is dropped; exact repeats stay."""
    return raw.select(
        F.col("diagnostic_id"),
        blank_to_null(F.col("ipp_ocr")).alias("ipp"),
        F.to_date(F.col("date_prelevement")).alias("date_prelevement"),
        blank_to_null(F.col("code_cim")).alias("code_cim"),
        "libelle_cim",
        "code_morphologique",
        "tnm_code",
        "cancer_type",
        "cancer_site",
        F.to_date(F.col("stage_date")).alias("stage_date"),
        F.col("date_diagnostic_created_at"),
        # The original timestamps order same-day records.
        F.col("date_prelevement").alias("sample_ts"),
        F.col("stage_date").alias("stage_ts"),
    )


# The same scan in plain SQL (DuckDB dialect) over a view named ``diagnoses``; the tests
# compare the two.
SCAN_DIAGNOSES_SQL = r"""
SELECT
    diagnostic_id,
    nullif(regexp_replace(ipp_ocr, '^\s+|\s+$', '', 'g'), '') AS ipp,
    CAST(date_prelevement AS DATE) AS date_prelevement,
    nullif(regexp_replace(code_cim, '^\s+|\s+$', '', 'g'), '') AS code_cim,
    libelle_cim,
    code_morphologique,
    tnm_code,
    cancer_type,
    cancer_site,
    CAST(stage_date AS DATE) AS stage_date,
    date_diagnostic_created_at
FROM diagnoses
"""

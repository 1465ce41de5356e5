"""Cohort selection from the diagnosis table, and cohort manifests.

A cohort has one row per patient, taken from the patient's first qualifying diagnosis.
"First" is a ``min_by`` aggregate, so it combines partially on every task before the
shuffle: a patient with a very large share of the rows never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncostage.functions.text import strip_ws
from oncostage.sources.diagnoses import SCANNED_COLUMNS

DEFAULT_AS_OF = "2026-12-31"
BREAST_CODES = ("C50",)
BREAST_AND_IN_SITU_CODES = ("C50", "D05")

COHORT_COLUMNS = [
    "ipp", "organe", "code_cim", "date_diag_tkc", "date_diag_dcc", "diagnostic_id", "libelle_cim",
    "code_morphologique", "tnm_code", "cancer_type", "cancer_site", "stage_date",
]


def resolve_bound(value, is_start: bool, as_of: str = DEFAULT_AS_OF) -> dt.date | None:
    """A date bound: a date, a year (January 1 as start, December 31 as end), or
    today/now/current_date meaning ``as_of``; None stays open."""
    if value is None:
        return None
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if text.lower() in ("today", "now", "current_date"):
        return dt.date.fromisoformat(as_of)
    if text.isdigit() and len(text) == 4:
        year = int(text)
        return dt.date(year, 1, 1) if is_start else dt.date(year, 12, 31)
    return dt.date.fromisoformat(text[:10])


def code_prefix_in(code: Column, prefixes: tuple[str, ...]) -> Column:
    return F.substring(F.upper(strip_ws(code)), 1, 3).isin(*[p.upper() for p in prefixes])


def filter_diagnoses(
    scanned: DataFrame,
    prefixes: tuple[str, ...] = BREAST_CODES,
    start=2015,
    end=None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Rows with one of the code prefixes, a patient id and a sample date inside the
    inclusive bounds.  Plain comparisons on the stored columns so that they reach the
    scan as pushed filters."""
    lo = resolve_bound(start, True, as_of)
    hi = resolve_bound(end, False, as_of)
    # Bounds compare the stored timestamp (midnight of the bound, or before midnight
    # after it), which is the same test as on its date and can be pushed to the scan.
    ts = F.col("sample_ts")
    cond = ts.isNotNull()
    if lo is not None:
        cond = cond & (ts >= F.lit(f"{lo.isoformat()} 00:00:00").cast("timestamp_ntz"))
    if hi is not None:
        cond = cond & (ts < F.lit(f"{(hi + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz"))
    cond = cond & F.col("ipp").isNotNull() & code_prefix_in(F.col("code_cim"), prefixes)
    return scanned.where(cond)


def first_row_key() -> Column:
    """Earliest sample, staging and creation time (nulls last in each), then id."""
    parts = []
    for c in ("sample_ts", "stage_ts", "date_diagnostic_created_at"):
        parts += [F.col(c).isNull().alias(c + "_missing"), F.col(c).alias(c)]
    return F.struct(*parts, F.col("diagnostic_id").alias("diagnostic_id"))


def first_diagnosis(kept: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The first of the kept diagnosis rows of each patient, or of each value of ``keys``."""
    keys = keys or ["ipp"]
    row = F.struct(*[F.col(c) for c in SCANNED_COLUMNS])
    return kept.groupBy(*keys).agg(F.min_by(row, first_row_key()).alias("r")).select(
        *[k for k in keys if k not in SCANNED_COLUMNS], *[F.col("r")[c].alias(c) for c in SCANNED_COLUMNS]
    )


def cohort_from_first(first: DataFrame, organ: str | Column = "SEIN") -> DataFrame:
    """Cohort rows from first diagnoses: the organ, the sample date as diagnosis date."""
    return first.select(
        "ipp",
        (organ if isinstance(organ, Column) else F.lit(organ)).alias("organe"),
        "code_cim",
        F.col("date_prelevement").alias("date_diag_tkc"),
        F.lit(None).cast("date").alias("date_diag_dcc"),
        "diagnostic_id",
        "libelle_cim",
        "code_morphologique",
        "tnm_code",
        "cancer_type",
        "cancer_site",
        "stage_date",
    )


def select_cohort(
    scanned: DataFrame,
    prefixes: tuple[str, ...] = BREAST_CODES,
    start=2015,
    end=None,
    as_of: str = DEFAULT_AS_OF,
    organ: str = "SEIN",
) -> DataFrame:
    """Filter, rank after filtering (so the first row is the first inside the range),
    and shape as a cohort."""
    return cohort_from_first(first_diagnosis(filter_diagnoses(scanned, prefixes, start, end, as_of)), organ)


def select_cohort_c50(scanned: DataFrame) -> DataFrame:
    """The C50 breast cohort from 2015, no upper bound."""
    return select_cohort(scanned, BREAST_CODES, 2015, None)


def select_cohort_breast(scanned: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """C50 or D05 sampled from 2020-01-01 to the run date."""
    return select_cohort(scanned, BREAST_AND_IN_SITU_CODES, "2020-01-01", "today", as_of)


#: Organ of each cohort, by the beginning of its diagnosis codes.
ORGAN_CODES = {"SEIN": BREAST_AND_IN_SITU_CODES, "MELANOME": ("C43",), "PROSTATE": ("C61",)}


def select_cohort_organs(scanned: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The breast, melanoma and prostate cohorts sampled from 2020-01-01 to the run date: the
    first diagnosis of each patient and organ, so a patient can stand in several cohorts."""
    codes = tuple(code for prefixes in ORGAN_CODES.values() for code in prefixes)
    organ_of = F.create_map(*[F.lit(x) for organ, prefixes in ORGAN_CODES.items() for code in prefixes for x in (code, organ)])
    kept = filter_diagnoses(scanned, codes, "2020-01-01", "today", as_of)
    kept = kept.withColumn("organe", F.element_at(organ_of, F.substring(F.upper(strip_ws("code_cim")), 1, 3)))
    first = first_diagnosis(kept, ["organe", "ipp"])
    return cohort_from_first(first, F.col("organe")).select("organe", *[c for c in COHORT_COLUMNS if c != "organe"])


def changed_patients(cohort: DataFrame, documents: DataFrame, patients: DataFrame) -> DataFrame:
    """Cohort patients with documents whose stored row is missing or older than their data:
    ``ipp, date_diag_tkc, reason, new_documents``.

    ``documents`` have ``ipp, modification_time``.  The reason is ``added`` (no stored row),
    ``diagnosis`` (another diagnosis date) or ``documents`` (a file changed since the last
    update).  Files of one patient and time are counted before the join."""
    stored = patients.select("ipp", F.col("date_diag_tkc").alias("stored_date"), "last_update", F.lit(True).alias("known"))
    files = documents.groupBy("ipp", "modification_time").agg(F.count("*").alias("n"))
    joined = cohort.select("ipp", "date_diag_tkc").join(stored, "ipp", "left").join(files, "ipp")
    newer = F.col("last_update").isNull() | (F.col("modification_time") > F.col("last_update"))
    counted = joined.groupBy("ipp", "date_diag_tkc", "stored_date", "known", "last_update").agg(
        F.sum(F.when(newer, F.col("n")).otherwise(0)).alias("new_documents")
    )
    reason = (
        F.when(F.col("known").isNull(), "added")
        .when(~F.col("date_diag_tkc").eqNullSafe(F.col("stored_date")), "diagnosis")
        .when(F.col("last_update").isNull() | (F.col("new_documents") > 0), "documents")
    )
    return counted.withColumn("reason", reason).where("reason IS NOT NULL").select("ipp", "date_diag_tkc", "reason", "new_documents")


# Manifests ---------------------------------------------------------------------------

MANIFEST_FIELDS = ["ipp", "organe", "code_cim", "date_diag_tkc", "date_diag_dcc"]


def _manifest_date(v: Column) -> Column:
    return (
        F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(v, "yyyy-MM-dd"))
        .when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.to_date(F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(v.rlike(r"^[0-9]{8}$"), F.try_to_date(v, "yyyyMMdd"))
    )


def read_cohort_manifests(manifests: DataFrame) -> DataFrame:
    """One cohort row per manifest and patient.

    Records are the ``ipp_records`` list, or the whole document when it is a list.
    Fields are trimmed text, blank as null; records without an id are skipped; when an
    id repeats within a manifest the last record wins entirely."""
    doc = F.try_parse_json(F.col("content"))
    records = F.coalesce(
        F.try_variant_get(doc, "$.ipp_records", "array<variant>"),
        F.try_variant_get(doc, "$", "array<variant>"),
    )
    exploded = manifests.select("manifest_path", F.posexplode(records).alias("pos", "rec"))

    def field(name: str) -> Column:
        v = strip_ws(F.try_variant_get(F.col("rec"), f"$.{name}", "string"))
        return F.when(v != "", v)

    fields = exploded.select("manifest_path", "pos", *[field(n).alias(n) for n in MANIFEST_FIELDS])
    last = fields.where(F.col("ipp").isNotNull()).groupBy("manifest_path", "ipp").agg(
        F.max_by(F.struct(*[F.col(n) for n in MANIFEST_FIELDS[1:]]), F.col("pos")).alias("r")
    )
    return last.select(
        "manifest_path",
        "ipp",
        F.col("r.organe").alias("organe"),
        F.col("r.code_cim").alias("code_cim"),
        _manifest_date(F.col("r.date_diag_tkc")).alias("date_diag_tkc"),
        _manifest_date(F.col("r.date_diag_dcc")).alias("date_diag_dcc"),
    )


def manifest_lines(cohort: DataFrame) -> DataFrame:
    """The lines of the manifest ``{"ipp_records": [...], "ipp_list": [...]}``, one for each
    record and id, as ``part, ipp, line`` in the order of ``part`` and ``ipp``."""
    first = cohort.agg(F.min("ipp")).first()[0]
    comma = F.when(F.col("ipp") == F.lit(first), "").otherwise(",")
    record = F.struct(
        "ipp",
        "organe",
        "code_cim",
        F.date_format("date_diag_tkc", "yyyy-MM-dd").alias("date_diag_tkc"),
        F.date_format("date_diag_dcc", "yyyy-MM-dd").alias("date_diag_dcc"),
        F.col("diagnostic_id").cast("string").alias("diagnostic_id"),
    )
    quoted = F.regexp_extract(F.to_json(F.struct("ipp")), r"^\{\"ipp\":(.*)\}$", 1)
    frame = cohort.sparkSession.createDataFrame(
        [(0, "", '{"ipp_records": ['), (2, "", '], "ipp_list": ['), (4, "", "]}")], "part int, ipp string, line string"
    )
    listed = F.inline(F.array(
        F.struct(F.lit(1).alias("part"), F.concat(comma, F.to_json(record)).alias("line")),
        F.struct(F.lit(3).alias("part"), F.concat(comma, quoted).alias("line")),
    ))
    return frame.unionByName(cohort.select("ipp", listed))


def write_cohort_manifest(cohort: DataFrame, path: str) -> str:
    """Write the cohort, one row per patient, as one manifest file under ``path``.

    One task writes the lines as it reads them.  They come to it range by range, so it never
    sorts or holds more than one range."""
    manifest_lines(cohort).orderBy("part", "ipp").select("line").coalesce(1).write.text(path)
    return path


# Each patient's first C50 diagnosis sampled from 2015, in plain SQL (DuckDB dialect) over
# a view named ``diagnoses``; the tests compare it with :func:`first_diagnosis`.
FIRST_DIAGNOSIS_SQL = r"""
WITH kept AS (
    SELECT
        diagnostic_id,
        nullif(regexp_replace(ipp_ocr, '^\s+|\s+$', '', 'g'), '') AS ipp,
        date_prelevement AS sample_ts,
        nullif(regexp_replace(code_cim, '^\s+|\s+$', '', 'g'), '') AS code_cim,
        libelle_cim, code_morphologique, tnm_code, cancer_type, cancer_site,
        stage_date AS stage_ts,
        date_diagnostic_created_at
    FROM diagnoses
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ipp
        ORDER BY sample_ts ASC NULLS LAST, stage_ts ASC NULLS LAST,
                 date_diagnostic_created_at ASC NULLS LAST, diagnostic_id ASC
    ) AS rn
    FROM kept
    WHERE ipp IS NOT NULL
      AND sample_ts >= TIMESTAMP '2015-01-01 00:00:00'
      AND upper(substr(code_cim, 1, 3)) = 'C50'
)
SELECT diagnostic_id, ipp, CAST(sample_ts AS DATE) AS date_prelevement, code_cim, libelle_cim,
       code_morphologique, tnm_code, cancer_type, cancer_site, CAST(stage_ts AS DATE) AS stage_date,
       date_diagnostic_created_at
FROM ranked
WHERE rn = 1
"""


# Diagnosis rows kept by :func:`filter_diagnoses` with its defaults (C50, sampled from
# 2015), in plain SQL (DuckDB dialect) over a view named ``diagnoses``.
FILTER_DIAGNOSES_SQL = r"""
SELECT * FROM (
    SELECT
        diagnostic_id,
        nullif(regexp_replace(ipp_ocr, '^\s+|\s+$', '', 'g'), '') AS ipp,
        CAST(date_prelevement AS DATE) AS date_prelevement,
        nullif(regexp_replace(code_cim, '^\s+|\s+$', '', 'g'), '') AS code_cim,
        libelle_cim, code_morphologique, tnm_code, cancer_type, cancer_site,
        CAST(stage_date AS DATE) AS stage_date,
        date_diagnostic_created_at
    FROM diagnoses
) AS scanned
WHERE ipp IS NOT NULL
  AND upper(substr(code_cim, 1, 3)) = 'C50'
  AND date_prelevement >= DATE '2015-01-01'
"""

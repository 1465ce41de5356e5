"""Checks of the registry's data: where patients get lost, and where sources disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncostage.functions.labels import table_stage
from oncostage.functions.text import blank_to_null
from oncostage.operators.biomarkers import histology
from oncostage.operators.cohort import FIRST_DIAGNOSIS_SQL
from oncostage.operators.documents import window_flags

#: Steps from diagnosis to a lobular report that documents can prove, in their order.
DOCUMENT_STEPS = ["with_documents", "with_text", "with_pathology", "with_lobular"]


def cohort_coverage(cohort: DataFrame, corpus: DataFrame, patients: DataFrame) -> DataFrame:
    """Per diagnosis year, how many cohort patients reach each step.

    A document proves its steps with one bit each.  A patient's bits are merged with
    ``bit_or``, which every task does for its own rows first."""
    text = F.col("readable_text")
    readable = F.coalesce(text.rlike(r"[\p{L}\p{N}]"), F.lit(False))
    pathology = readable & (F.col("document_kind") == "pathology")
    lobular = pathology & F.coalesce(histology(text).contains("LOBULAR"), F.lit(False))
    proofs = [F.lit(True), readable, pathology, lobular]
    bits = sum((F.when(proof, 1 << i).otherwise(0) for i, proof in enumerate(proofs)), F.lit(0))
    reached = corpus.where("ipp IS NOT NULL").select("ipp", bits.alias("bits")).groupBy("ipp").agg(F.bit_or("bits").alias("bits"))
    staged = patients.where(table_stage(F.col("stage")).isNotNull()).select("ipp", F.lit(True).alias("staged"))
    joined = cohort.select("ipp", "date_diag_tkc").join(reached, "ipp", "left").join(staged, "ipp", "left")
    steps = [F.count_if(F.col("bits").bitwiseAND(1 << i) > 0).alias(name) for i, name in enumerate(DOCUMENT_STEPS)]
    return joined.groupBy(F.year("date_diag_tkc").alias("annee")).agg(
        F.count("*").alias("cohort_patients"), *steps, F.count_if("staged").alias("with_stage")
    )


def tnm_category(value: Column, axis: str) -> Column:
    """The first main category of an axis in free TNM text, such as t2, tis or nx; else none."""
    compact = F.lower(F.regexp_replace(value, r"(?U)\s", ""))
    found = F.regexp_extract(compact, f"{axis}(?:[0-9x]{'|is' if axis == 't' else ''})", 0)
    return F.when(found != "", found).otherwise("none")


def coded_tnm_agreement(cohort: DataFrame, patients: DataFrame) -> DataFrame:
    """Per axis, the TNM categories coded at diagnosis against those stored, with patients."""
    stored = patients.select("ipp", *[tnm_category(F.col(a), a).alias(f"stored_{a}") for a in "tnm"])
    coded = cohort.select("ipp", *[tnm_category(F.col("tnm_code"), a).alias(f"coded_{a}") for a in "tnm"])
    pairs = coded.join(stored, "ipp").select(
        "ipp", *[F.struct(F.col(f"coded_{a}").alias("coded"), F.col(f"stored_{a}").alias("stored")).alias(a.upper()) for a in "tnm"]
    )
    long = pairs.unpivot("ipp", ["T", "N", "M"], "axis", "pair")
    return long.groupBy("axis", "pair").agg(F.count("*").alias("patients")).select("axis", "pair.*", "patients")


def stage_review_list(reports: DataFrame, cohort: DataFrame, patients: DataFrame) -> DataFrame:
    """Reports within 62 days of diagnosis that state another stage than the stored one.

    ``reports`` have ``sidecar_path, ipp, date_key, document_kind, stated_stage``.  A stage
    agrees with its own subdivisions; a stored Stage 0 is compared as Stage I, which is how a
    written 0 is read."""
    dated = reports.where("stated_stage IS NOT NULL").join(cohort.select("ipp", "date_diag_tkc"), "ipp")
    near = dated.where(window_flags(F.col("date_key"), F.col("date_diag_tkc"))["within_62"])
    joined = near.join(patients.select("ipp", table_stage(F.col("stage")).alias("stored_stage")), "ipp")
    stated, stored = F.col("stated_stage"), F.when(F.col("stored_stage") == "Stage 0", "Stage I").otherwise(F.col("stored_stage"))

    def divides(part: Column, whole: Column) -> Column:
        return F.regexp_replace(part, "[ABC]$", "") == whole

    agrees = (stated == stored) | divides(stated, stored) | divides(stored, stated)
    return joined.where(~F.coalesce(agrees, F.lit(False))).select("sidecar_path", "ipp", "document_kind", "stored_stage", "stated_stage")


def split_patient_ids(diagnoses: DataFrame, documents: DataFrame, patients: DataFrame, cohort: DataFrame) -> DataFrame:
    """Patients that stand under several ids because leading zeros were lost, with diagnosis
    date and documents of the longest id alone and of all ids together.

    Every table is reduced to one row per id before the ids of a patient meet."""
    none = {"documents": F.lit(0), "diagnosed": F.lit(None).cast("date"), "stored": F.lit(0)}

    def ids(table: DataFrame, **values: Column) -> DataFrame:
        found = {**none, **values}
        return table.select(blank_to_null(F.col("ipp")).alias("id"), *[found[k].alias(k) for k in none]).where("id IS NOT NULL")

    known = (
        ids(diagnoses).unionByName(ids(documents, documents=F.lit(1))).unionByName(ids(patients, stored=F.lit(1)))
        .unionByName(ids(cohort, diagnosed=F.col("date_diag_tkc")))
    )
    single = known.groupBy("id").agg(F.sum("documents").alias("documents"), F.min("diagnosed").alias("diagnosed"), F.sum("stored").alias("stored"))
    length = F.length("id").alias("length")
    merged = single.groupBy(F.regexp_replace("id", "^0+", "").alias("patient")).agg(
        F.max(F.struct(length, "id", "diagnosed", "documents")).alias("longest"),
        F.array_sort(F.collect_list(F.struct(length, "id"))).alias("ids"),
        F.min("diagnosed").alias("date_after"), F.sum("documents").alias("documents_after"), F.sum("stored").alias("stored_rows"),
    )
    return merged.where(F.size("ids") > 1).select(
        F.col("longest.id").alias("ipp"),
        F.transform(F.slice("ids", F.lit(1), F.size("ids") - 1), lambda x: x["id"]).alias("other_ids"),
        F.col("longest.diagnosed").alias("date_before"), "date_after",
        F.col("longest.documents").alias("documents_before"), "documents_after", "stored_rows",
    )


# :func:`coded_tnm_agreement` for the C50 cohort in plain SQL (DuckDB dialect) over views named
# ``diagnoses`` and ``patient_stage_current``.
CODED_TNM_AGREEMENT_SQL = (
    "WITH first AS ("
    + FIRST_DIAGNOSIS_SQL
    + r"""),
texts AS (
    SELECT lower(regexp_replace(f.tnm_code, '\s', '', 'g')) AS coded, lower(regexp_replace(p.t, '\s', '', 'g')) AS t,
           lower(regexp_replace(p.n, '\s', '', 'g')) AS n, lower(regexp_replace(p.m, '\s', '', 'g')) AS m
    FROM first AS f JOIN patient_stage_current AS p ON p.ipp = f.ipp
),
pairs AS (
    SELECT 'T' AS axis, regexp_extract(coded, 't([0-9x]|is)') AS coded, regexp_extract(t, 't([0-9x]|is)') AS stored FROM texts
    UNION ALL SELECT 'N', regexp_extract(coded, 'n[0-9x]'), regexp_extract(n, 'n[0-9x]') FROM texts
    UNION ALL SELECT 'M', regexp_extract(coded, 'm[0-9x]'), regexp_extract(m, 'm[0-9x]') FROM texts
)
SELECT axis, coalesce(nullif(coded, ''), 'none') AS coded, coalesce(nullif(stored, ''), 'none') AS stored, count(*) AS patients
FROM pairs
GROUP BY ALL
"""
)

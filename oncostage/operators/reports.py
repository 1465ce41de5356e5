"""Annual counts of lobular breast cancers by stage.

Counts are exact distinct patients.  The per-stage and per-year levels come out of one
aggregation with grouping sets, so the patients are shuffled once; the dense year by
label grid is a small generated table (years x 16 labels) joined to the sparse counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncostage.operators.cohort import FIRST_DIAGNOSIS_SQL
from oncostage.functions.labels import COUNT_STAGES, count_stage, is_lobular, table_stage
from oncostage.functions.text import strip_ws

FIRST_COUNT_YEAR = 2015


def normalize_stage_labels(patients: DataFrame) -> DataFrame:
    return patients.select(
        "ipp", "stage", count_stage(F.col("stage")).alias("count_stage"), table_stage(F.col("stage")).alias("table_stage")
    )


def filter_lobular(patients: DataFrame) -> DataFrame:
    return patients.where(is_lobular(F.col("histology_type"))).select("ipp", "histology_type", "stage")


def join_first_diagnosis(patients: DataFrame, cohort: DataFrame) -> DataFrame:
    """Stored patient rows joined to their first diagnosis; the diagnosis fields win."""
    c = cohort.select("ipp", "organe", "code_cim", "date_diag_tkc")
    p = patients.select("ipp", "stage", "histology_type")
    return p.join(c, "ipp", "inner").select(
        "ipp", "organe", "code_cim", "date_diag_tkc", F.year("date_diag_tkc").cast("int").alias("annee"), "stage", "histology_type"
    )


def stored_stage(stage: Column) -> Column:
    """The stored stage trimmed; null or blank is UNKNOWN, anything else is kept."""
    v = F.trim(stage)
    return F.when(v.isNull() | (v == ""), "UNKNOWN").otherwise(v)


def count_levels(rows: DataFrame, stage: Column) -> DataFrame:
    """Distinct patients per (annee, stage) and per annee, from one grouping-sets pass.

    Rows are (ipp, annee, stage-source); ``level`` is 'stage' or 'total'."""
    staged = rows.select("ipp", "annee", stage.alias("stage"))
    agg = staged.groupingSets([["annee", "stage"], ["annee"]], "annee", "stage").agg(
        F.countDistinct("ipp").cast("int").alias("cancer_lobulaire_count"),
        F.grouping("stage").alias("g"),
    )
    return agg.select(
        "annee",
        F.when(F.col("g") == 1, "total").otherwise("stage").alias("level"),
        F.when(F.col("g") == 1, "ALL").otherwise(F.col("stage")).alias("stage"),
        "cancer_lobulaire_count",
    )


def union_count_levels(joined: DataFrame) -> DataFrame:
    """Stored-table report before densifying: per-stage and total levels, unfilled."""
    lob = joined.where(is_lobular(F.col("histology_type")))
    return count_levels(lob, stored_stage(F.col("stage")))


def annual_stage_counts(joined: DataFrame) -> DataFrame:
    """Sparse counts with normalised stage labels: one row per occurring (annee, stage)
    and one ALL row per occurring year."""
    lob = joined.where(is_lobular(F.col("histology_type")))
    return count_levels(lob, count_stage(F.col("stage"))).drop("level")


def count_grid(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Every (annee, label) of the published table: years x 16 labels."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("annee"))
    return years.select("annee", F.explode(F.array(*[F.lit(s) for s in COUNT_STAGES])).alias("stage"))


def densify_counts(spark: SparkSession, sparse: DataFrame, as_of: str, first_year: int = FIRST_COUNT_YEAR) -> DataFrame:
    """The dense grid: sparse counts on their exact (annee, stage), zero elsewhere.

    The grid is bounded by years x 16 and the sparse side by the same, so both sides
    are small; rows are sorted by year, then label in binary order."""
    last_year = dt.date.fromisoformat(as_of).year
    grid = count_grid(spark, first_year, last_year)
    s = sparse.select("annee", "stage", "cancer_lobulaire_count")
    dense = grid.join(s, ["annee", "stage"], "left").select(
        F.col("annee").cast("int").alias("annee"),
        F.col("stage"),
        F.coalesce(F.col("cancer_lobulaire_count"), F.lit(0)).cast("int").alias("cancer_lobulaire_count"),
    )
    return dense.orderBy("annee", "stage")


def lobular_counts_from_table(spark: SparkSession, patients: DataFrame, cohort: DataFrame, as_of: str) -> DataFrame:
    """Dense counts from a stored patient table: the stored stage only trimmed, so a label
    outside the 16 counts in ALL but fills no stage row."""
    joined = join_first_diagnosis(patients, cohort)
    levels = union_count_levels(joined)
    # A stored stage spelled ALL is a stage row of its own; only the total fills ALL.
    sparse = levels.where((F.col("level") == "total") | (F.col("stage") != "ALL")).drop("level")
    return densify_counts(spark, sparse, as_of)


def lobular_counts_from_results(spark: SparkSession, results: DataFrame, cohort: DataFrame, as_of: str) -> DataFrame:
    """Dense counts from extraction results (one or more rows per patient): lobular rows
    joined to the first diagnosis, stages normalised.  A patient repeated with two stages
    counts under both but once in ALL."""
    lob = results.where(is_lobular(F.col("histology_type"))).select(strip_ws(F.col("ipp")).alias("ipp"), "stage")
    c = cohort.select("ipp", F.year("date_diag_tkc").cast("int").alias("annee"))
    joined = lob.join(c, "ipp", "inner")
    sparse = count_levels(joined, count_stage(F.col("stage"))).drop("level")
    return densify_counts(spark, sparse, as_of)


HORMONE_RECEPTOR_LABELS = ("POSITIVE", "NEGATIVE")
HER2_LABELS = ("POSITIVE", "LOW", "ULTRALOW", "HER2_NULL")


def annual_biomarker_profile(patients: DataFrame, cohort: DataFrame) -> DataFrame:
    """Distinct patients per diagnosis year, hormone-receptor status and HER2 qualification, as
    stored; anything but the known labels is UNKNOWN."""

    def label(column: str, known: tuple[str, ...]) -> Column:
        value = F.upper(strip_ws(F.col(column)))
        return F.when(value.isin(*known), value).otherwise("UNKNOWN")

    profile = patients.select(
        "ipp", label("hormone_receptor_status_project", HORMONE_RECEPTOR_LABELS).alias("hormone_receptor"),
        label("her2_qualification_project", HER2_LABELS).alias("her2"),
    )
    joined = cohort.select("ipp", F.year("date_diag_tkc").alias("annee")).join(profile, "ipp")
    return joined.groupBy("annee", "hormone_receptor", "her2").agg(F.countDistinct("ipp").alias("patients"))


# The stored-table count report (:func:`lobular_counts_from_table`, run year 2026) in plain
# SQL (DuckDB dialect) over views named ``diagnoses`` and ``patient_stage_current``.
LOBULAR_COUNTS_FROM_TABLE_SQL = (
    "WITH first AS ("
    + FIRST_DIAGNOSIS_SQL
    + r"""),
lobular AS (
    SELECT p.ipp, year(f.date_prelevement) AS annee,
           coalesce(nullif(regexp_replace(p.stage, '^\s+|\s+$', '', 'g'), ''), 'UNKNOWN') AS stage
    FROM patient_stage_current AS p
    JOIN first AS f ON p.ipp = f.ipp
    WHERE upper(p.histology_type) LIKE '%LOBULAR%'
),
counts AS (
    SELECT annee, stage, count(DISTINCT ipp) AS n FROM lobular WHERE stage <> 'ALL' GROUP BY annee, stage
    UNION ALL
    SELECT annee, 'ALL' AS stage, count(DISTINCT ipp) AS n FROM lobular GROUP BY annee
),
grid AS (
    SELECT y.range AS annee, l.stage
    FROM range(2015, 2027) AS y,
         (SELECT unnest(['ALL', 'Stage 0', 'Stage I', 'Stage IA', 'Stage IB', 'Stage IC', 'Stage II',
                         'Stage IIA', 'Stage IIB', 'Stage IIC', 'Stage III', 'Stage IIIA', 'Stage IIIB',
                         'Stage IIIC', 'Stage IV', 'UNKNOWN']) AS stage) AS l
)
SELECT CAST(g.annee AS INTEGER) AS annee, g.stage, CAST(coalesce(c.n, 0) AS INTEGER) AS cancer_lobulaire_count
FROM grid AS g
LEFT JOIN counts AS c ON c.annee = g.annee AND c.stage = g.stage
ORDER BY annee, stage
"""
)


# :func:`annual_biomarker_profile` for the C50 cohort in plain SQL (DuckDB dialect) over the same views.
ANNUAL_BIOMARKER_PROFILE_SQL = (
    "WITH first AS ("
    + FIRST_DIAGNOSIS_SQL
    + r"""),
labels AS (
    SELECT f.ipp, year(f.date_prelevement) AS annee, upper(trim(p.hormone_receptor_status_project)) AS hormone_receptor,
           upper(trim(p.her2_qualification_project)) AS her2
    FROM first AS f JOIN patient_stage_current AS p ON p.ipp = f.ipp
)
SELECT CAST(annee AS INTEGER) AS annee,
       CASE WHEN hormone_receptor IN ('POSITIVE', 'NEGATIVE') THEN hormone_receptor ELSE 'UNKNOWN' END AS hormone_receptor,
       CASE WHEN her2 IN ('POSITIVE', 'LOW', 'ULTRALOW', 'HER2_NULL') THEN her2 ELSE 'UNKNOWN' END AS her2,
       count(DISTINCT ipp) AS patients
FROM labels
GROUP BY ALL
"""
)

"""What happened to cohort patients after their diagnosis: first tumour board, metastasis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncostage.functions.labels import count_stage
from oncostage.operators.cohort import code_prefix_in
from oncostage.operators.documents import calendar_date

METASTASIS_CODES = ("C78", "C79")


def days_to_next(patients: DataFrame, start: str, events: DataFrame, name: str) -> DataFrame:
    """``patients`` with ``name``: the days from ``start`` to the patient's next event (``ipp,
    day``) on or after it, 0 on the day itself; null without one.

    Repeated days of a patient are merged before the join, and the join's matches are reduced
    on every task before they meet, so a patient with very many events is no hot spot."""
    days = events.where("day IS NOT NULL").select("ipp", "day").distinct()
    passed = F.datediff("day", start)
    nearest = patients.select("ipp", start).join(days, "ipp").where(passed >= 0).groupBy("ipp").agg(F.min(passed).alias(name))
    return patients.join(nearest, "ipp", "left")


def tumour_board_delay(cohort: DataFrame, documents: DataFrame) -> DataFrame:
    """Per diagnosis year: patients, those discussed by a tumour board on or after diagnosis,
    and the exact median days to their first board.

    ``documents`` have ``ipp, document_kind, date_key``."""
    boards = documents.where(F.col("document_kind") == "rcp").select("ipp", calendar_date(F.col("date_key")).alias("day"))
    delays = days_to_next(cohort.select("ipp", "date_diag_tkc"), "date_diag_tkc", boards, "days")
    return delays.groupBy(F.year("date_diag_tkc").alias("annee")).agg(
        F.count("*").alias("patients"), F.count("days").alias("discussed"), F.median("days").alias("median_days")
    )


def followed_patients(cohort: DataFrame, diagnoses: DataFrame, documents: DataFrame, patients: DataFrame, as_of: str) -> DataFrame:
    """``stage, day, event`` per cohort patient: the days from diagnosis to the first recorded
    metastasis, or else to the last record of any kind.

    Patients in Stage IV or with a metastasis by the day of diagnosis are left out, and dates
    after ``as_of`` are ignored."""
    last_day = F.lit(as_of).cast("date")
    metastatic = F.coalesce(code_prefix_in(F.col("code_cim"), METASTASIS_CODES), F.lit(False))
    samples = diagnoses.select("ipp", F.col("date_prelevement").alias("day"), metastatic.alias("metastatic"))
    papers = documents.select("ipp", calendar_date(F.col("date_key")).alias("day"), F.lit(False).alias("metastatic"))
    seen = samples.unionByName(papers).where(F.col("day") <= last_day).groupBy("ipp").agg(
        F.min(F.when(F.col("metastatic"), F.col("day"))).alias("metastasis"), F.max("day").alias("last_seen")
    )
    stage = F.regexp_replace(count_stage(F.col("stage")), "[ABC]$", "")
    known = patients.select("ipp", stage.alias("stage"))
    joined = cohort.where(F.col("date_diag_tkc") <= last_day).select("ipp", "date_diag_tkc").join(seen, "ipp").join(known, "ipp", "left")
    return joined.select(
        F.coalesce("stage", F.lit("UNKNOWN")).alias("stage"),
        F.datediff(F.coalesce("metastasis", "last_seen"), "date_diag_tkc").alias("day"),
        F.col("metastasis").isNotNull().alias("event"),
    ).where((F.col("stage") != "Stage IV") & ~(F.col("event") & (F.col("day") <= 0)))


def survival_curve(followed: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per stage: ``stage, day, at_risk, events, survival`` for each day
    with events.  The windows run over one row per stage and day, however many patients."""
    days = followed.groupBy("stage", "day").agg(F.count("*").alias("leaving"), F.count_if("event").alias("events"))
    by_stage = Window.partitionBy("stage")
    later = by_stage.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_stage.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = days.withColumn("at_risk", F.sum("leaving").over(later))
    left: Column = 1 - F.col("events") / F.col("at_risk")
    return counted.where("events > 0").select("stage", "day", "at_risk", "events", F.product(left).over(earlier).alias("survival"))

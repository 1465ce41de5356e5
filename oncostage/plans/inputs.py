"""Shared inputs of the jobs, each derived from the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oncostage.operators import cohort as cohort_ops
from oncostage.operators import documents as doc_ops
from oncostage.sources.diagnoses import scan_diagnoses
from oncostage.sources.pdf_text import extract_document_text
from oncostage.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_diagnoses(table(spark, data_dir, "diagnoses"))


def cohort_c50(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.select_cohort_c50(diagnoses(spark, data_dir))


def cohort_breast(spark: SparkSession, data_dir: str, as_of: str = cohort_ops.DEFAULT_AS_OF) -> DataFrame:
    return cohort_ops.select_cohort_breast(diagnoses(spark, data_dir), as_of)


def cohort_organs(spark: SparkSession, data_dir: str, as_of: str = cohort_ops.DEFAULT_AS_OF) -> DataFrame:
    return cohort_ops.select_cohort_organs(diagnoses(spark, data_dir), as_of)


def indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_ops.indexed_sidecars(table(spark, data_dir, "sidecar_files"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "pdf_pages")


def document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_document_text(pages(spark, data_dir))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_ops.document_corpus(indexed(spark, data_dir), document_text(spark, data_dir))

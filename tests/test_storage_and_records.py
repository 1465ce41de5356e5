"""Numbering, long CSV records, durable tables and the vocabulary notation."""

import re

import pytest
from pyspark.sql import functions as F

from oncostage.functions import lexicon
from oncostage.functions.regex import has
from oncostage.operators.ordering import numbered
from oncostage.plans import queries
from oncostage.sources.results_csv import csv_records


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbers_run_from_one_to_n(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(300_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), F.lit(40)).alias("payload"))
        found = numbered(rows, [F.col("k").asc()], "n")
        before = found.groupBy().agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(before) == (1, 300_000, 300_000)


def test_long_csv_records_read_back(spark):
    plain, quoted = "a" * 200_000, 'b, "c"\n' * 30_000
    content = 'ipp,stage\n1,' + plain + '\n2,"' + quoted.replace('"', '""') + '"\n'
    rows = csv_records(spark.createDataFrame([("f", content)], "csv_path string, content string")).orderBy("record_no").collect()
    assert [r.fields for r in rows] == [["1", plain], ["2", quoted]]


def test_published_patients_outlive_the_working_folder(spark, small_dir, tmp_path):
    root = str(tmp_path / "tables")
    first = queries.upsert_patient_stage(spark, small_dir, tables=root)
    ids = {r.ipp for r in first.select("ipp").collect()}
    again = queries._published_patients(spark, "/nowhere", queries.PATIENT_TABLE, root)
    assert {r.ipp for r in again.select("ipp").collect()} == ids


@pytest.mark.parametrize(
    ("pattern", "hit", "miss"),
    [
        (lexicon.TREATMENT, "a  recu une chimiotherap", "chimiothérapie"),
        (lexicon.MELANOMA_CONTEXT, "MÉLANOME", "mélanomes"),
        (lexicon.METASTASIS, "métastatique", "amétast"),
        (lexicon.IMAGING_EVIDENCE, "pet scan", "pets"),
        (lexicon.BREAST_DISTANT_METASTASIS, "métastases hépatiques", "métastase du foie"),
        (lexicon.T_TOKEN, "pT1mi N0", "pt12"),
        (lexicon.ER_POSITIVE, "récepteurs aux œstrogènes positifs", "récepteurs aux œstrogènes"),
    ],
)
def test_terms_match_whole_words_with_or_without_accents(spark, pattern, hit, miss):
    row = spark.range(1).select(has(F.lit(hit), pattern).alias("hit"), has(F.lit(miss), pattern).alias("miss")).first()
    assert (row.hit, row.miss) == (True, False)


def test_term_notation():
    assert re.fullmatch(lexicon.term("tumeur(s) pré-op"), "tumeurs pre op")
    assert re.fullmatch(lexicon.any_of("os", "osseuse"), "osseuse")

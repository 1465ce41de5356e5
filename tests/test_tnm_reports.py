import datetime as dt

from pyspark.sql import functions as F

from oncostage.functions import tnm
from oncostage.functions.labels import COUNT_STAGES
from oncostage.operators import loading, reports


def test_generic_stage_examples(spark):
    rows = [
        ("t1", "n0", "m0"),
        ("t2", "n1", "m0"),
        ("t4", "n3", "m1"),
        ("tx", "nx", "mx"),
        ("t1", "n0", "mx"),
    ]
    df = spark.createDataFrame(rows, "t string, n string, m string")
    got = [r.s for r in df.select(tnm.stage_generic(F.col("t"), F.col("n"), F.col("m")).alias("s")).collect()]
    assert got[0] == "Stage I"
    assert got[2] == "Stage IV"
    assert got[3] is None


def test_dense_grid_covers_every_year_and_label(spark):
    sparse = spark.createDataFrame([(2016, "Stage IIA", 3), (2016, "ALL", 4), (2018, "ALL", 1)], "annee int, stage string, cancer_lobulaire_count int")
    dense = reports.densify_counts(spark, sparse, "2020-06-30").collect()
    assert len(dense) == (2020 - 2015 + 1) * len(COUNT_STAGES)
    by_key = {(r.annee, r.stage): r.cancer_lobulaire_count for r in dense}
    assert by_key[(2016, "Stage IIA")] == 3
    assert by_key[(2016, "ALL")] == 4
    assert by_key[(2017, "ALL")] == 0
    assert sum(by_key.values()) == 8


def test_counts_from_results_match_brute_force(spark):
    # Made-up result rows: a repeated patient with two stages, odd spellings, blank ids.
    results = spark.createDataFrame(
        [
            ("p1", "Carcinome lobular infiltrant", "Stage IIA"),
            ("p6", "lobulaire", "Stage I"),
            ("p1", "LOBULAR", "stade 3"),
            ("p2", "canalaire", "Stage I"),
            ("p3", " mixed ductal-LOBULAR ", None),
            ("p4", "lobular", "Stage IV"),
            (" p5 ", "lobular", "IB"),
        ],
        "ipp string, histology_type string, stage string",
    )
    cohort = spark.createDataFrame(
        [("p1", dt.date(2016, 3, 1)), ("p2", dt.date(2016, 5, 1)), ("p3", dt.date(2019, 1, 1)), ("p5", dt.date(2019, 2, 2))],
        "ipp string, date_diag_tkc date",
    )
    dense = reports.lobular_counts_from_results(spark, results, cohort, "2020-01-01").collect()
    got = {(r.annee, r.stage): r.cancer_lobulaire_count for r in dense if r.cancer_lobulaire_count}
    assert got == {
        (2016, "Stage IIA"): 1,
        (2016, "Stage III"): 1,
        (2016, "ALL"): 1,
        (2019, "UNKNOWN"): 1,
        (2019, "Stage IB"): 1,
        (2019, "ALL"): 2,
    }


def test_upsert_replaces_whole_rows_and_keeps_others(spark):
    target = spark.createDataFrame([("a", "Stage I", "LOBULAR"), ("b", "Stage II", "CANALAIRE")], "ipp string, stage string, histology_type string")
    new = spark.createDataFrame([("b", None, "LOBULAR"), ("c", "Stage IV", None)], "ipp string, stage string, histology_type string")
    state = loading.upsert(target, new)
    rows = {r.ipp: (r.stage, r.histology_type) for r in state.collect()}
    assert rows == {"a": ("Stage I", "LOBULAR"), "b": (None, "LOBULAR"), "c": ("Stage IV", None)}
    again = {r.ipp: (r.stage, r.histology_type) for r in loading.upsert(state, new).collect()}
    assert again == rows

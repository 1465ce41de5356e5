"""Follow-up reports, audits and the change log on small made-up registries."""

import datetime as dt
import os

from oncostage.operators import audits, cohort, follow_up, loading, reports
from oncostage.functions.regex import has
from oncostage.functions import lexicon
from oncostage.plans import queries as q
from pyspark.sql import functions as F

DAY = dt.date


def frame(spark, schema, *rows):
    return spark.createDataFrame(rows, schema)


def people(spark, *rows):
    return frame(spark, "ipp string, date_diag_tkc date, tnm_code string", *rows)


def test_days_to_the_first_board(spark):
    patients = people(spark, ("a", DAY(2020, 1, 1), None), ("b", DAY(2020, 5, 1), None), ("c", DAY(2020, 6, 1), None), ("d", DAY(2021, 1, 1), None))
    documents = frame(
        spark, "ipp string, document_kind string, date_key string",
        ("a", "rcp", "20200101"), ("a", "rcp", "20200101"), ("a", "rcp", "20200301"), ("b", "rcp", "20200430"), ("b", "rcp", "20200511"),
        ("c", "rcp", "20200231"), ("c", "pathology", "20200701"), ("d", "rcp", None), (None, "rcp", "20200101"), ("x", "rcp", "20200101"),
    )
    got = {tuple(r) for r in follow_up.tumour_board_delay(patients, documents).collect()}
    assert got == {(2020, 3, 2, 5.0), (2021, 1, 0, None)}


def test_survival_counts_who_is_left(spark):
    start = DAY(2020, 1, 1)
    patients = people(spark, *[(i, start, None) for i in "abcdef"])
    diagnoses = frame(
        spark, "ipp string, date_prelevement date, code_cim string",
        *[(i, start, "C50.1") for i in "abcdef"], ("a", DAY(2020, 1, 11), "c78.0"), ("a", DAY(2020, 2, 11), "C79"), ("b", DAY(2020, 1, 21), "C795"),
        ("e", start, "C78"), ("c", DAY(2030, 1, 1), "C78"),
    )
    documents = frame(spark, "ipp string, date_key string", ("c", "20200116"), ("d", "20200131"), ("d", "20209999"), ("f", "20200131"))
    stored = frame(spark, "ipp string, stage string", *[(i, "Stage IIA") for i in "abcde"], ("f", "Stage IV"))
    followed = follow_up.followed_patients(patients, diagnoses, documents, stored, "2026-12-31")
    got = [tuple(r) for r in follow_up.survival_curve(followed).orderBy("day").collect()]
    assert got == [("Stage II", 10, 4, 1, 0.75), ("Stage II", 20, 2, 1, 0.375)]


def test_coverage_narrows_from_step_to_step(spark, data_root):
    rows = q.cohort_coverage_report(spark, os.path.join(data_root, "sf0.01")).collect()
    lobular = {r.ipp for r in q.lobular_gate(spark, os.path.join(data_root, "sf0.01")).collect()}
    known = {r.ipp for r in q.select_cohort_c50(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert sum(r.with_lobular for r in rows) == len(lobular & known) > 0
    assert sum(r.cohort_patients for r in rows) == len(known)
    for r in rows:
        assert r.cohort_patients >= r.with_documents >= r.with_text >= r.with_pathology >= r.with_lobular


def test_coded_against_stored_categories(spark):
    coded = people(spark, ("a", None, "ypT 1c N1mi"), ("b", None, None), ("c", None, "pTis N0 Mx"), ("z", None, "T4"))
    stored = frame(spark, "ipp string, t string, n string, m string", ("a", "t1b", "n1", "m0"), ("b", "t2", None, ""), ("c", "TIS", "n0", "mx"))
    got = {tuple(r) for r in audits.coded_tnm_agreement(coded, stored).collect()}
    assert got == {
        ("T", "t1", "t1", 1), ("T", "none", "t2", 1), ("T", "tis", "tis", 1), ("N", "n1", "n1", 1), ("N", "none", "none", 1), ("N", "n0", "n0", 1),
        ("M", "none", "m0", 1), ("M", "none", "none", 1), ("M", "mx", "mx", 1),
    }


def test_reports_that_disagree_are_listed(spark):
    stages = [("Stage II", "Stage IIA"), ("Stage IIA", "Stage IIB"), ("Stage I", "Stage II"), ("Stage I", "stade 0"), ("Stage III", None), ("Stage IIA", "Stage II")]
    found = frame(
        spark, "sidecar_path string, ipp string, date_key string, document_kind string, stated_stage string",
        *[(f"d{i}", str(i), "20200115", "other", stated) for i, (stated, _) in enumerate(stages)], ("late", "1", "20210101", "other", "Stage IV"),
    )
    stored = frame(spark, "ipp string, stage string", *[(str(i), stage) for i, (_, stage) in enumerate(stages)])
    patients = people(spark, *[(str(i), DAY(2020, 1, 1), None) for i in range(len(stages))])
    got = {(r.sidecar_path, r.stored_stage) for r in audits.stage_review_list(found, patients, stored).collect()}
    assert got == {("d1", "Stage IIB"), ("d2", "Stage II"), ("d4", None)}


def test_ids_that_differ_in_leading_zeros_are_one_patient(spark):
    ids = frame(spark, "ipp string", ("007",), ("7",), ("7",), ("8",), (None,), (" ",))
    documents = frame(spark, "ipp string", ("7",), ("007",), ("07",))
    stored = frame(spark, "ipp string", ("7 ",), ("007",))
    got = audits.split_patient_ids(ids, documents, stored, people(spark, ("7", DAY(2019, 1, 1), None), ("007", DAY(2020, 1, 1), None))).collect()
    assert [tuple(r) for r in got] == [("007", ["7", "07"], DAY(2020, 1, 1), DAY(2019, 1, 1), 1, 3, 2)]


def test_biomarker_labels(spark):
    stored = frame(
        spark, "ipp string, hormone_receptor_status_project string, her2_qualification_project string",
        ("a", " positive ", "low"), ("b", "POSITIVE", "LOW"), ("c", None, "2+"), ("x", "POSITIVE", "LOW"),
    )
    got = {tuple(r) for r in reports.annual_biomarker_profile(stored, people(spark, *[(i, DAY(2020, 1, 1), None) for i in "abc"])).collect()}
    assert got == {(2020, "POSITIVE", "LOW", 2), (2020, "UNKNOWN", "UNKNOWN", 1)}


def test_patients_to_extract_again(spark):
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2022, 1, 1)
    day = DAY(2020, 1, 1)
    patients = people(spark, *[(i, day, None) for i in ("new", "moved", "fresh", "same", "never", "none")])
    stored = frame(
        spark, "ipp string, date_diag_tkc date, last_update timestamp_ntz",
        ("moved", None, early), ("fresh", day, early), ("same", day, late), ("never", day, None), ("none", day, early),
    )
    files = [(i, t) for i in ("new", "moved", "fresh", "same", "never", "outside") for t in (early, late)]
    documents = frame(spark, "ipp string, modification_time timestamp_ntz", *files)
    got = {(r.ipp, r.reason, r.new_documents) for r in cohort.changed_patients(patients, documents, stored).collect()}
    assert got == {("new", "added", 2), ("moved", "diagnosis", 1), ("fresh", "documents", 1), ("never", "documents", 2)}


def test_every_run_continues_the_one_before(spark):
    runs = frame(
        spark, "csv_path string, ipp string, stage string",
        ("1", "a", "Stage I"), ("1", "b", None), ("2", "a", "Stage I"), ("2", "c", "Stage II"), ("3", "a", None), ("3", "c", "Stage II"),
    )
    current = frame(spark, "ipp string, stage string", ("a", "stade 2"), ("b", None))
    got = {tuple(r) for r in loading.stage_changes(runs, current).collect()}
    assert got == {
        ("1", "a", "restaged", "Stage II", "Stage I"), ("1", "b", "confirmed", None, None), ("2", "a", "confirmed", "Stage I", "Stage I"),
        ("2", "c", "added", None, "Stage II"), ("3", "a", "restaged", "Stage I", None), ("3", "c", "confirmed", "Stage II", "Stage II"),
    }


def test_last_published_state_is_that_of_one_load(spark, small_dir, tmp_path):
    q.patient_stage_changes(spark, small_dir, tables=str(tmp_path))
    by_runs = q.table_store(spark, str(tmp_path)).read(q.PATIENT_TABLE).drop("last_update")
    at_once = q.load_patient_stage_from_csv(spark, small_dir).drop("last_update")
    assert by_runs.exceptAll(at_once).count() == at_once.exceptAll(by_runs).count() == 0


def test_wording_with_an_elided_article(spark):
    texts = frame(spark, "t string", ("absence d' invasion",), ("pas de argument pour une invasion",), ("absence d'invasion",), ("pd  l1 : cps 20",))
    got = [(r.a, r.b) for r in texts.select(has(F.col("t"), lexicon.NO_INVASION).alias("a"), has(F.col("t"), lexicon.PDL1_CPS).alias("b")).collect()]
    assert got == [(True, False), (True, False), (False, False), (False, True)]

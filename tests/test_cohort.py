import datetime as dt
import json

from oncostage.operators import cohort as cohort_ops
from oncostage.plans import queries as q


def _brute_first(rows):
    """Per patient, the row with the earliest sample, staging and creation time (missing
    last), then the smallest id."""
    best = {}
    for r in rows:
        key = tuple(
            x for c in ("sample_ts", "stage_ts", "date_diagnostic_created_at") for x in ((r[c] is None), r[c] or dt.datetime.min)
        ) + (r["diagnostic_id"],)
        if r["ipp"] not in best or key < best[r["ipp"]][0]:
            best[r["ipp"]] = (key, r["diagnostic_id"])
    return {k: v[1] for k, v in best.items()}


def test_first_diagnosis_matches_brute_force(spark, small_dir):
    from oncostage.plans import inputs

    kept = cohort_ops.filter_diagnoses(inputs.diagnoses(spark, small_dir))
    rows = [r.asDict() for r in kept.collect()]
    want = _brute_first(rows)
    got = {r.ipp: r.diagnostic_id for r in q.first_diagnosis(spark, small_dir).collect()}
    assert got == want


def test_filter_diagnoses_bounds(spark, small_dir):
    kept = q.filter_diagnoses(spark, small_dir).collect()
    for r in kept:
        assert r.ipp and r.ipp.strip()
        assert r.code_cim.strip().upper().startswith("C50")
        assert r.date_prelevement >= dt.date(2015, 1, 1)


def test_first_diagnosis_odd_rows(spark, data_root):
    """One row per patient on the table with nulls, repeats and repeated keys."""
    import os

    got = q.first_diagnosis(spark, os.path.join(data_root, "odd"))
    assert got.count() == got.select("ipp").distinct().count()


def test_organ_cohorts_and_their_manifests(spark, small_dir, tmp_path):
    rows = q.select_cohort_organs(spark, small_dir, manifest_path=str(tmp_path / "organs")).collect()
    breast = {(r.ipp, r.diagnostic_id) for r in q.select_cohort_breast(spark, small_dir).collect()}
    assert {(r.ipp, r.diagnostic_id) for r in rows if r.organe == "SEIN"} == breast
    assert len({(r.organe, r.ipp) for r in rows}) == len(rows)
    for organ in ("SEIN", "MELANOME", "PROSTATE"):
        (file,) = (tmp_path / "organs" / organ).glob("*.txt")
        manifest = json.loads(file.read_text())
        ids = sorted(r.ipp for r in rows if r.organe == organ)
        assert manifest["ipp_list"] == ids == [r["ipp"] for r in manifest["ipp_records"]]


def test_manifest_of_an_empty_cohort_and_of_odd_ids(spark, small_dir, tmp_path):
    cohort = q.select_cohort_breast(spark, small_dir)
    for i, ids in enumerate(([], ['a "b"', "é\\c"])):
        table = spark.createDataFrame([(x,) for x in ids], "ipp string").join(cohort.drop("ipp").limit(1))
        cohort_ops.write_cohort_manifest(table, str(tmp_path / str(i)))
        (file,) = (tmp_path / str(i)).glob("*.txt")
        assert json.loads(file.read_text())["ipp_list"] == ids

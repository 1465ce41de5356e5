import os

import duckdb
import pytest

from oncostage.operators.audits import CODED_TNM_AGREEMENT_SQL
from oncostage.operators.cohort import FIRST_DIAGNOSIS_SQL
from oncostage.operators.reports import ANNUAL_BIOMARKER_PROFILE_SQL
from oncostage.plans import queries as q
from oncostage.sources.diagnoses import SCAN_DIAGNOSES_SQL


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW diagnoses AS SELECT * FROM read_parquet('{os.path.join(data_dir, 'diagnoses.parquet')}')")
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


def _spark(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scan_diagnoses_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(_spark(q.scan_diagnoses(spark, data_dir)), key=key) == sorted(_duck(data_dir, SCAN_DIAGNOSES_SQL), key=key)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_diagnosis_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(_spark(q.first_diagnosis(spark, data_dir)), key=key) == sorted(_duck(data_dir, FIRST_DIAGNOSIS_SQL), key=key)


def _duck_tables(data_dir, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filter_diagnoses_matches_sql(spark, data_root, folder):
    from oncostage.operators.cohort import FILTER_DIAGNOSES_SQL

    data_dir = os.path.join(data_root, folder)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    got = sorted(_spark(q.filter_diagnoses(spark, data_dir)), key=key)
    assert got == sorted(_duck_tables(data_dir, FILTER_DIAGNOSES_SQL, ["diagnoses"]), key=key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lobular_counts_from_table_matches_sql(spark, data_root, folder):
    from oncostage.operators.reports import LOBULAR_COUNTS_FROM_TABLE_SQL

    data_dir = os.path.join(data_root, folder)
    got = sorted(tuple(r) for r in q.lobular_counts_from_table(spark, data_dir).collect())
    want = sorted(_duck_tables(data_dir, LOBULAR_COUNTS_FROM_TABLE_SQL, ["diagnoses", "patient_stage_current"]))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patient_table_reports_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    for query, sql in ((q.coded_tnm_agreement, CODED_TNM_AGREEMENT_SQL), (q.annual_biomarker_profile, ANNUAL_BIOMARKER_PROFILE_SQL)):
        assert _spark(query(spark, data_dir)) == sorted(_duck_tables(data_dir, sql, ["diagnoses", "patient_stage_current"]))

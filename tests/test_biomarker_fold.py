from pyspark.sql import functions as F

from oncostage.operators.biomarkers import BIOMARKER_FIELDS, INT_FIELDS, merge_biomarkers


def _records(spark, rows):
    """Made-up per-document biomarker records: (ipp, order, {field: value})."""
    out = []
    for ipp, order, values in rows:
        out.append((ipp, order, *[values.get(f) for f in BIOMARKER_FIELDS]))
    types = ", ".join(f"{f} {'int' if f in INT_FIELDS else 'string'}" for f in BIOMARKER_FIELDS)
    df = spark.createDataFrame(out, f"ipp string, _o string, {types}")
    return df.withColumn("_order", F.struct(F.col("_o"))).drop("_o")


def test_fold_takes_maxima_positive_and_first_histology_pair(spark):
    rows = [
        ("a", "20200101", {"histology_type": "NST", "er_percent": 40, "er_status": "NEGATIVE", "her2_ihc_score": "1+"}),
        ("a", "20200201", {"histology_type": "LOBULAR", "er_percent": 90, "er_status": "POSITIVE", "her2_ihc_score": "3+"}),
        ("a", "20200301", {"histology_type": "NST", "her2_ish_result": "AMPLIFIED", "er_intensity": "++"}),
        ("b", "20210101", {"grade_sbr": 2, "pr_status": "NEGATIVE", "her2_ish_result": "NOT_AMPLIFIED"}),
        ("b", "20210102", {"grade_sbr": 3, "pr_status": None, "er_intensity": "+"}),
    ]
    got = {r.ipp: r for r in merge_biomarkers(_records(spark, rows)).collect()}
    a, b = got["a"], got["b"]
    assert a.histology_type == "MIXED_NST_LOBULAR"
    assert a.er_percent == 90 and a.er_status == "POSITIVE"
    assert a.her2_ihc_score == "3+" and a.her2_ish_result == "AMPLIFIED"
    assert a.er_intensity == "++"
    assert b.grade_sbr == 3 and b.pr_status == "NEGATIVE" and b.her2_ish_result == "NOT_AMPLIFIED"
    assert b.histology_type is None

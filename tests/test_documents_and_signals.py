"""Document kinds and filters, clinical signals and biomarkers, each on short texts that are made
up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oncostage.operators import documents
from oncostage.operators.biomarkers import document_biomarkers
from oncostage.operators.signals import document_signals

LABELS = ["type_description", "format_com_desc", "prescription_desc"]
DISCHARGE = "Lettre de liaison à la sortie d'un établissement de soins"

# File name and labels (type, format, prescription), then the kind, the exclusion and the label filter's decision.
SIDECARS = [
    (("x.json", "RCP sein", "biopsie", None), "rcp", False, "kept"),
    (("x.json", None, None, "Biopsie du sein"), "pathology", False, "kept"),
    (("x.json", None, None, "soins infirmiere"), "radiology", False, "kept"),
    (("anapath_1.json", None, None, None), "other", False, "kept"),
    (("x.json", None, "Consultation", "radiographie"), "radiology", False, "kept"),
    (("x.json", None, "Consultation", None), "consultation", False, "kept"),
    (("x.json", None, None, "DOSSIER  Anesthésie"), "other", True, "dropped"),
    (("x.json", " hl7 ", None, "ordonnance"), "other", False, "kept"),
    (("x.json", None, DISCHARGE.upper(), None), "other", False, "dropped"),
    (("x.json", None, DISCHARGE, "cytologie"), "other", False, "kept_pathology_override"),
    (("x.json", None, None, "Tracabilite DMI"), "other", False, "dropped"),
    (("x.json", None, None, "pré-consultation"), "consultation", False, "dropped"),
    (("x.json", None, None, "testament"), "other", False, "kept"),
    (("x.json", "HCS.LX", None, None), "other", False, "dropped"),
    (("x.json", "HCS.L", None, None), "other", False, "kept"),
]


def test_kinds_exclusions_and_label_filter(spark):
    schema = "name string, " + ", ".join(f"{c} string" for c in LABELS)
    rows = spark.createDataFrame([row for row, *_ in SIDECARS], schema).coalesce(1).withColumns({
        "sidecar_path": F.concat_ws("/", F.monotonically_increasing_id(), "name"), "pdf_path": F.lit("x.pdf"), "parse_error": F.lit(False),
        "file_name": F.lit(None).cast("string"), "pdf_document_name": F.lit(None).cast("string"),
    })
    kind = documents.document_kind(F.col("sidecar_path"), F.col("pdf_path"))
    got = rows.orderBy(F.split("sidecar_path", "/")[0].cast("int")).select(kind, documents.excluded_flag(), documents.label_disposition()).collect()
    assert [tuple(r) for r in got] == [tuple(want) for _, *want in SIDECARS]


def test_date_filter(spark):
    rows = [
        ("a", "20190101", "20200105", "20200101"), ("b", "20181231", "20200101", None), ("c", "20230231", None, None),
        ("d", " 20210101120000", "20191231", "20210101"), ("e", None, None, "20210101"),
    ]
    table = spark.createDataFrame(rows, "sidecar_path string, start_date string, create_date string, update_date string")
    table = table.withColumn("parse_error", F.lit(False))
    kept = lambda *basis: dict(documents.filter_documents_by_date(table, *basis).collect())
    assert kept("none") == dict.fromkeys("abcde")
    assert kept("established") == {"a": dt.date(2019, 1, 1), "d": dt.date(2021, 1, 1)}
    assert kept("validation") == {"a": dt.date(2020, 1, 1), "b": dt.date(2020, 1, 1), "e": dt.date(2021, 1, 1)}
    assert kept("validation", "2021-01-01") == {"e": dt.date(2021, 1, 1)}


# Text, organ of the cohort, and the signals that it must give.
SIGNALS = [
    ("Chirurgie puis traitement.\nCHIRURGIE, post\nop.", None, {"treatment_keywords": ["chirurgie", "post\nop", "traitement"], "surgery_detected": True}),
    ("Chimiothérapie et radiothérapie", None, {"treatment_detected": False, "chemo_detected": False, "radiotherapy_detected": False}),
    ("adjuv, irradiat", None, {"treatment_detected": False, "chemo_detected": True, "radiotherapy_detected": True}),
    ("Sein et PSA", None, {"is_prostate": True, "is_breast": False}),
    ("Bilan", " sein", {"is_prostate": False, "is_breast": True, "is_melanoma": False}),
    ("Mélanome, Pet\nScan", None, {"is_melanoma": True, "imaging_evidence": True}),
    ("Scanner", None, {"is_melanoma": False, "imaging_evidence": False}),
    ("Métastases hépatiques", None, {"metastasis_signal": True, "metastasis_detected": True}),
    ("Pas de métastase", None, {"metastasis_signal": False, "metastasis_detected": False}),
    ("Métastases : non", None, {"metastasis_signal": False}),
    ("Métastase axillaire", None, {"metastasis_signal": False}),
    ("Absence de fièvre." + " x" * 100 + " Métastases osseuses", None, {"metastasis_signal": True}),
    ("Métastases du sein", "SEIN", {"metastasis_signal": True, "metastasis_detected": False}),
    ("Envahissement ganglionnaire", None, {"nodal_positive": True, "nodal_uncertain": False}),
    ("Absence d'envahissement ganglionnaire", None, {"nodal_positive": False, "nodal_uncertain": False}),
    ("Ganglion suspect", None, {"nodal_positive": False, "nodal_uncertain": True}),
    ("", None, {"treatment_keywords": [], "metastasis_signal": False, "nodal_positive": False, "melanoma_nodal_signal": "unknown"}),
]


def test_signals(spark):
    rows = [(i, text, organ, "other") for i, (text, organ, _) in enumerate(SIGNALS)]
    found = document_signals(spark.createDataFrame(rows, "i int, text string, organe string, document_kind string"))
    got = {r.i: r.asDict() for r in found.collect()}
    assert [{name: got[i][name] for name in want} for i, (_, _, want) in enumerate(SIGNALS)] == [want for *_, want in SIGNALS]


BIOMARKERS = [
    ("PD-L1 (22C3) : score CPS = 12. PDL1 cps 5", {"pdl1_cps_value": 12, "pdl1_cps_status_project": "POSITIVE"}),
    ("pd l1 score combine positif <9", {"pdl1_cps_value": 9, "pdl1_cps_status_project": "NEGATIVE"}),
    ("PD-L1\nCPS 20", {"pdl1_cps_value": None, "pdl1_cps_status_project": None}),
    ("Grade SBR II (3, 2,1)", {"grade_sbr": 2, "sbr_tubule_score": 3, "sbr_nuclear_score": 2, "sbr_mitotic_score": 1}),
    ("Elston et Ellis de grade III (2,2,2), nausées grade 1 (1,3,3)", {"grade_sbr": 3, "sbr_tubule_score": 1, "sbr_nuclear_score": 3}),
    ("Scarff Bloom Richardson 2 (3,3,3)", {"grade_sbr": 2, "sbr_tubule_score": None}),
    ("Carcinome  canalaire infiltrant et carcinome lobulaire infiltrant", {"histology_type": "MIXED_NST_LOBULAR"}),
    ("Carcinome infiltrant du sein gauche de type non specifique", {"histology_type": "NST"}),
    ("Carcinome colloide", {"histology_type": "MUCINOUS"}),
    ("CCIS seul", {"histology_type": "IN_SITU"}),
    ("CCIS seul, pas de carcinome canalaire infiltrant", {"histology_type": None}),
    ("Récepteurs aux œstrogènes : 90 %. Récepteurs à la progestérone : 0 %", {"er_percent": 90, "pr_percent": 0, "er_status": "POSITIVE"}),
    ("HER2 score 3+", {"her2_ihc_score": "3+", "her2_qualification_project": "POSITIVE"}),
    ("HER2 score 1+", {"her2_ihc_score": "1+", "her2_qualification_project": "LOW"}),
    ("HER2 2+, FISH amplifié", {"her2_ihc_score": "2+", "her2_ish_result": "AMPLIFIED", "her2_qualification_project": "POSITIVE"}),
    ("Compte rendu", {"histology_type": None, "grade_sbr": None, "er_status": None, "her2_status": None}),
]


def test_biomarkers(spark):
    rows = [(i, text) for i, (text, _) in enumerate(BIOMARKERS)]
    got = {r.i: r.asDict() for r in document_biomarkers(spark.createDataFrame(rows, "i int, text string")).collect()}
    assert [{name: got[i][name] for name in want} for i, (_, want) in enumerate(BIOMARKERS)] == [want for _, want in BIOMARKERS]

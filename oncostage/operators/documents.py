"""Document operators over the sidecar index: kind, exclusion, label and date filters,
PDF pairing, the stored document table, the patient timeline and cohort attachment.

All of them are narrow projections except the PDF pairing (one join on ``pdf_path``)
and the per-patient timeline and audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncostage.functions.regex import rx, words
from oncostage.sources.sidecars import file_name, index_documents, scan_sidecars

# Document kinds, tested in this order on the lower-cased names and labels.
RCP_WORD = "rcp"
PATHOLOGY_TERMS = (
    "anapath", "anatomo", "patholog", "histolog", "biopsie", "biopsies", "cytolog",
    "immunohistochim", "piece operatoire", "compte rendu anatomo", "cr anapath",
)
RADIOLOGY_SUBSTRINGS = ("scanner", "irm", "pet", "echograph", "radio", "imagerie")
CONSULTATION_SUBSTRINGS = ("consult", "crcssur")

# Anaesthesia records: never staged, but counted.
ANAESTHESIA_PATTERN = r"\bdossier\s+anesth[eé]sie\b"

# Administrative labels dropped by the label filter.
DISCHARGE_LETTER_LABEL = "lettre de liaison à la sortie d'un établissement de soins"
ADMIN_PRESCRIPTION_PATTERNS = (
    r"dossier\s+anesth",
    r"notice\s+info\s+et\s+consent",
    r"certificat",
    r"ordonnance",
    r"tra[çc]abilit[ée]\s*dmi",
    r"plan\s+de\s+prise",
    r"mise\s+[àa]\s+jour",
    r"pr[ée][-\s]?consultation",
    r"\btestexp\b|\btest\b",
)
# Type codes of administrative documents, after the site code: certificates, updates, letters.
ADMIN_TYPE_SUFFIXES = (r"\.certif", r"\.maj", r"\.l[a-z0-9]")
DEFAULT_SITE_CODE = "hcs"
# Pathology wording in the labels that keeps a document the label filter would drop.
PATHOLOGY_LABEL_PATTERN = r"anapath|anatomopath|anatomo|histolog|cytolog"


def _field(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def document_kind(sidecar_path: Column, pdf_path: Column, parse_error: Column | None = None) -> Column:
    """rcp, pathology, radiology, consultation or other, from the two file names and the
    five labels.  Substring tests are deliberate (``irm`` also matches "infirmier");
    pathology needs a whole word."""
    labels = [_field(c) for c in ("file_name", "pdf_document_name", "type_description", "format_com_desc", "prescription_desc")]
    hay = F.lower(F.concat_ws(" ", file_name(sidecar_path), file_name(pdf_path), *labels))
    pathology = hay.rlike(rx(words(*PATHOLOGY_TERMS)))
    radiology = F.lit(False)
    for s in RADIOLOGY_SUBSTRINGS:
        radiology = radiology | hay.contains(s)
    consultation = F.lit(False)
    for s in CONSULTATION_SUBSTRINGS:
        consultation = consultation | hay.contains(s)
    return (
        F.when(hay.contains(RCP_WORD), "rcp")
        .when(pathology, "pathology")
        .when(radiology, "radiology")
        .when(consultation, "consultation")
        .otherwise("other")
    )


def excluded_flag() -> Column:
    hay = F.concat_ws(" ", _field("prescription_desc"), _field("type_description"), _field("format_com_desc"))
    return F.coalesce(~F.col("parse_error") & hay.rlike(rx(ANAESTHESIA_PATTERN)), F.lit(False))


def label_disposition(site_code: str = DEFAULT_SITE_CODE) -> Column:
    """kept, dropped, kept_pathology_override or decode_error for each sidecar."""
    type_desc = F.trim(_field("type_description"))
    format_desc = F.trim(_field("format_com_desc"))
    prescription = F.trim(_field("prescription_desc"))
    by_prescription = F.lit(False)
    for p in ADMIN_PRESCRIPTION_PATTERNS:
        by_prescription = by_prescription | prescription.rlike("(?iU)" + p)
    site = site_code.replace(".", r"\.")
    by_type = type_desc.rlike("(?iU)" + r"\b" + site + "(?:" + "|".join(ADMIN_TYPE_SUFFIXES) + ")")
    dropped = (F.upper(type_desc) != "HL7") & (
        (F.lower(format_desc) == DISCHARGE_LETTER_LABEL) | by_prescription | by_type
    )
    pathology = F.concat_ws(" | ", type_desc, format_desc, prescription).rlike("(?iU)" + PATHOLOGY_LABEL_PATTERN)
    return (
        F.when(F.col("parse_error"), "decode_error")
        .when(dropped & pathology, "kept_pathology_override")
        .when(dropped, "dropped")
        .otherwise("kept")
    )


def _yyyymmdd(c: Column) -> Column:
    head = F.substring(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), 1, 8)
    return F.when(head.rlike(r"^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def basis_date(basis: str) -> Column:
    """The date a sidecar is filtered on: episode start (established) or the earlier of
    creation and update (validation)."""
    if basis == "established":
        return _yyyymmdd(F.col("start_date"))
    if basis == "validation":
        create, update = _yyyymmdd(F.col("create_date")), _yyyymmdd(F.col("update_date"))
        return F.coalesce(F.least(create, update), create, update)
    if basis == "none":
        return F.lit(None).cast("date")
    raise ValueError(f"unknown date basis {basis!r}")


DEFAULT_MIN_DATE = {"established": "2019-01-01", "validation": "2020-01-01", "none": None}


def passes_date(basis: str, min_date: str | None) -> Column:
    if basis == "none":
        return F.lit(True)
    bound = min_date or DEFAULT_MIN_DATE[basis]
    return F.coalesce(basis_date(basis) >= F.lit(bound).cast("date"), F.lit(False))


# Operators ------------------------------------------------------------------------------


def indexed_sidecars(files: DataFrame) -> DataFrame:
    """Scan and index in one projection."""
    return index_documents(scan_sidecars(files))


def classify_document_kind(indexed: DataFrame) -> DataFrame:
    return indexed.select("sidecar_path", document_kind(F.col("sidecar_path"), F.col("pdf_path")).alias("document_kind"))


def flag_excluded_documents(indexed: DataFrame) -> DataFrame:
    return indexed.select("sidecar_path", excluded_flag().alias("excluded"))


def filter_documents_by_label(indexed: DataFrame, site_code: str = DEFAULT_SITE_CODE) -> DataFrame:
    return indexed.select("sidecar_path", label_disposition(site_code).alias("disposition"))


def filter_documents_by_date(indexed: DataFrame, basis: str = "none", min_date: str | None = None) -> DataFrame:
    decodable = indexed.where(~F.col("parse_error"))
    return decodable.where(passes_date(basis, min_date)).select(
        "sidecar_path", basis_date(basis).alias("basis_date")
    )


def pdf_summary(pages: DataFrame) -> DataFrame:
    """Per PDF: pages with a page number, and whether any row carries a read error."""
    return pages.groupBy("pdf_path").agg(
        F.count("page_no").cast("int").alias("page_count"),
        F.max(F.col("error").isNotNull()).alias("has_error"),
    )


def pair_document_files(indexed: DataFrame, pages: DataFrame) -> DataFrame:
    """Left join of each sidecar to its PDF by path; PDFs without a sidecar drop out."""
    joined = indexed.select("sidecar_path", "pdf_path").join(pdf_summary(pages), "pdf_path", "left")
    has_pdf = F.col("has_error").isNotNull()
    return joined.select(
        "sidecar_path",
        "pdf_path",
        has_pdf.alias("has_pdf"),
        F.when(has_pdf, "paired").otherwise("missing_pdf").alias("pairing"),
        F.when(has_pdf & ~F.col("has_error"), F.col("page_count")).otherwise(0).cast("int").alias("page_count"),
        (has_pdf & ~F.coalesce(F.col("has_error"), F.lit(True))).alias("readable"),
    )


CORPUS_COLUMNS = [
    "sidecar_path", "ipp", "date_key", "visit_number", "pdf_path", "document_kind",
    "excluded", "status", "text", "method", "error",
]


def corpus_schema() -> str:
    """The stored document table's schema, as DDL."""
    types = {"excluded": "boolean"}
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in CORPUS_COLUMNS)


def document_corpus(indexed: DataFrame, doc_text: DataFrame) -> DataFrame:
    """The stored document table: one row per sidecar with its status and text.

    Status, first that applies: decode_error, filtered_out (anaesthesia), missing_pdf,
    pdf_extract_error, ok.  ``doc_text`` is :func:`extract_document_text` output; text is
    kept only for ok rows, so that error rows stay light."""
    kind = document_kind(F.col("sidecar_path"), F.col("pdf_path"))
    prepared = indexed.select(
        "sidecar_path", "ipp", "date_key", "visit_number", "pdf_path", "parse_error",
        F.when(F.col("parse_error"), "other").otherwise(kind).alias("document_kind"),
        excluded_flag().alias("excluded"),
    )
    joined = prepared.join(doc_text.withColumnRenamed("error", "pdf_error"), "pdf_path", "left")
    has_pdf = F.col("method").isNotNull() | F.col("pdf_error").isNotNull()
    status = (
        F.when(F.col("parse_error"), "decode_error")
        .when(F.col("excluded"), "filtered_out")
        .when(~has_pdf, "missing_pdf")
        .when(F.col("pdf_error").isNotNull(), "pdf_extract_error")
        .otherwise("ok")
    )
    staged = joined.withColumn("status", status)
    ok = F.col("status") == "ok"
    decode_err = F.col("status") == "decode_error"
    readable = F.col("status").isin("ok", "filtered_out") & F.col("text").isNotNull()
    return staged.select(
        "sidecar_path",
        "ipp",
        F.when(~decode_err, F.col("date_key")).alias("date_key"),
        F.when(~decode_err, F.col("visit_number")).alias("visit_number"),
        F.when(~decode_err, F.col("pdf_path")).alias("pdf_path"),
        "document_kind",
        "excluded",
        "status",
        F.when(ok, F.col("text")).alias("text"),
        F.when(ok, F.col("method")).alias("method"),
        F.when(decode_err, F.lit("sidecar is not JSON in utf-8, cp1252 or latin-1"))
        .when(F.col("status") == "pdf_extract_error", F.col("pdf_error"))
        .alias("error"),
        # The PDF text of readable files whatever the status (excluded files included),
        # for the jobs that read every readable report; not part of the stored table.
        F.when(readable, F.col("text")).alias("readable_text"),
    )


def patient_timeline(indexed: DataFrame) -> DataFrame:
    """Each patient's documents numbered from 1 by date key (undated last), then path.

    Numbering is range-partitioned (see :mod:`oncostage.operators.ordering`), so a very
    frequent patient is numbered across many tasks.  Selection operators do not need
    ``seq``: their ``min_by`` keys end with the same (date key, path) order."""
    from oncostage.operators.ordering import ranked

    docs = indexed.where(F.col("ipp").isNotNull()).select("sidecar_path", "ipp", "date_key")
    order = [F.col("date_key").asc_nulls_last(), F.col("sidecar_path").asc()]
    return ranked(docs, ["ipp"], order, "seq").select("sidecar_path", "ipp", "date_key", "seq")


def timeline_key(date_key: Column, sidecar_path: Column) -> Column:
    """Sort key equal to the timeline order: undated documents after every date."""
    return F.struct(date_key.isNull().alias("undated"), F.coalesce(date_key, F.lit("")).alias("date_key"), sidecar_path.alias("path"))


def attach_cohort(indexed: DataFrame, cohort: DataFrame) -> DataFrame:
    """Left join to the cohort on the exact id; documents outside it keep null fields."""
    c = cohort.select(
        "ipp",
        "organe",
        "code_cim",
        F.coalesce("date_diag_tkc", "date_diag_dcc").alias("diagnosis_date"),
        F.lit(True).alias("in_cohort"),
    )
    joined = indexed.select("sidecar_path", "ipp", *[x for x in indexed.columns if x not in ("sidecar_path", "ipp")]).join(
        c, "ipp", "left"
    )
    return joined.withColumn("in_cohort", F.coalesce(F.col("in_cohort"), F.lit(False)))


def calendar_date(date_key: Column) -> Column:
    """A date key as a calendar date when it is a valid yyyymmdd (20230231 is not)."""
    return F.when(date_key.rlike(r"^[0-9]{8}$"), F.try_to_date(date_key, "yyyyMMdd"))


def window_flags(date_key: Column, anchor: Column) -> dict[str, Column]:
    """The three date windows of the selection rules, inclusive, against an anchor date.

    With no anchor every window passes.  A missing or invalid document date fails the
    two staging windows but passes the biomarker window."""
    d = F.datediff(calendar_date(date_key), anchor)
    no_anchor = anchor.isNull()
    dated = d.isNotNull()
    return {
        "within_62": no_anchor | (dated & (F.abs(d) <= 62)),
        "after_0_90": no_anchor | (dated & (d >= 0) & (d <= 90)),
        "within_90": no_anchor | ~dated | (F.abs(d) <= 90),
    }


def documents_in_window(attached: DataFrame) -> DataFrame:
    flags = window_flags(F.col("date_key"), F.col("diagnosis_date"))
    return attached.select("sidecar_path", "ipp", *[c.alias(k) for k, c in flags.items()])


def cohort_documents(indexed: DataFrame, cohort: DataFrame | None = None, patient_id: str | None = None) -> DataFrame:
    """Documents of the cohort (a semi join, so repeats in the cohort never repeat a
    document), or of one patient id, before any PDF is read."""
    docs = indexed.select("sidecar_path", "ipp", "pdf_path")
    if patient_id is not None:
        return docs.where(F.col("ipp") == F.lit(patient_id.strip()))
    ids = cohort.select("ipp").where(F.col("ipp").isNotNull())
    return docs.join(ids, "ipp", "left_semi").select("sidecar_path", "ipp", "pdf_path")


def document_filter_audit(
    indexed: DataFrame,
    pages: DataFrame,
    basis: str = "none",
    min_date: str | None = None,
    filter_labels: bool = True,
    site_code: str = DEFAULT_SITE_CODE,
) -> DataFrame:
    """Per patient: sidecars kept and dropped by decoding, date and label filters, with
    pathology overrides and PDFs present or missing.  The date test comes first."""
    pdfs = pages.select("pdf_path").distinct().withColumn("pdf_present", F.lit(True))
    d = indexed.join(pdfs, "pdf_path", "left").select(
        "ipp",
        F.col("parse_error").alias("decode_error"),
        passes_date(basis, min_date).alias("date_ok"),
        label_disposition(site_code).alias("disposition"),
        F.coalesce(F.col("pdf_present"), F.lit(False)).alias("pdf_present"),
    )
    decode = F.col("decode_error")
    date_drop = ~decode & ~F.col("date_ok")
    label_on = F.lit(filter_labels)
    label_drop = ~decode & F.col("date_ok") & label_on & (F.col("disposition") == "dropped")
    override = ~decode & F.col("date_ok") & label_on & (F.col("disposition") == "kept_pathology_override")
    kept = ~decode & F.col("date_ok") & ~label_drop

    def n(cond: Column) -> Column:
        return F.count_if(cond).cast("long")

    return d.groupBy("ipp").agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        n(decode).alias("decode_errors"),
        n(date_drop).alias("filtered_by_date"),
        n(label_drop).alias("filtered_by_label"),
        n(override).alias("kept_by_pathology_override"),
        n(kept).alias("kept_sidecars"),
        n(kept & F.col("pdf_present")).alias("kept_pdfs"),
        n(kept & ~F.col("pdf_present")).alias("missing_pdfs"),
    )

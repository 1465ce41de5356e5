"""Sidecar files: one ``*.json.txt`` per clinical document, with optional nested fields.

Decoding follows the order in which the exports were produced: UTF-8 (a leading
byte-order mark dropped), then Windows-1252, then Latin-1; the first text that parses as
JSON wins.  Files that none of them turns into JSON are kept as flagged rows, so a bad
file never fails the run.  Everything runs as column expressions: the bytes are never
handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncostage.functions.text import strip_ws

BOM = b"\xef\xbb\xbf"


def _cp1252_upper_half() -> tuple[str, str, str]:
    """Latin-1 characters 0x80-0x9F, their Windows-1252 meaning, and the bytes that
    Windows-1252 leaves undefined (a strict decoder rejects them)."""
    src, dst, undefined = [], [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            undefined.append(chr(b))
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst), "".join(undefined)


CP1252_FROM, CP1252_TO, CP1252_UNDEFINED = _cp1252_upper_half()

# Output fields: (column, JSON path) in the order of the scanned table.
SIDECAR_FIELDS = [
    ("ipp_top", "$.IPP"),
    ("patient_ipp", "$.Patient.IPP"),
    ("start_date", "$.Episode.StartDate"),
    ("visit_number", "$.Episode.VisitNumber"),
    ("numero_episode", "$.Episode.NumeroEpisode"),
    ("file_name", "$.Document.FileName"),
    ("pdf_document_name", "$.Document.PDFDocumentName"),
    ("type_description", "$.Document.TypeDescription"),
    ("format_com_desc", "$.Document.FormatComDesc"),
    ("prescription_desc", "$.Document.PrescriptionDesc"),
    ("create_date", "$.Document.CreateDate"),
    ("update_date", "$.Document.UpdateDate"),
]
FIELD_NAMES = [name for name, _ in SIDECAR_FIELDS]


def _decoded_variants(content: Column) -> tuple[Column, Column, Column]:
    has_bom = F.substring(content, 1, 3) == F.lit(BOM)
    body = F.when(has_bom, F.substring(content, F.lit(4), F.length(content))).otherwise(content)
    as_text = body.cast("string")
    utf8 = F.when(F.is_valid_utf8(as_text), as_text)
    latin1 = F.decode(content, "ISO-8859-1")
    cp1252 = F.when(
        ~latin1.rlike("[" + CP1252_UNDEFINED + "]"), F.translate(latin1, CP1252_FROM, CP1252_TO)
    )
    return utf8, cp1252, latin1


def scan_sidecars(files: DataFrame) -> DataFrame:
    """One row per sidecar file: the encoding that produced JSON (or ``parse_error``) and
    the twelve optional fields as the strings written in the file."""
    utf8, cp1252, latin1 = _decoded_variants(F.col("content"))
    j_utf8, j_cp, j_l1 = F.try_parse_json(utf8), F.try_parse_json(cp1252), F.try_parse_json(latin1)
    staged = files.select(
        "path",
        F.when(j_utf8.isNotNull(), "utf-8")
        .when(j_cp.isNotNull(), "cp1252")
        .when(j_l1.isNotNull(), "latin-1")
        .alias("encoding"),
        F.coalesce(j_utf8, j_cp, j_l1).alias("_json"),
    )
    fields = [F.try_variant_get(F.col("_json"), path, "string").alias(name) for name, path in SIDECAR_FIELDS]
    return staged.select("path", "encoding", F.col("_json").isNull().alias("parse_error"), *fields)


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def pdf_path_of(path: Column) -> Column:
    """The PDF beside a sidecar: a final ``.json.txt`` (any case) becomes ``.pdf``, else the
    last extension is replaced (or ``.pdf`` appended when the name has none)."""
    json_txt = path.rlike(r"(?i)\.json\.txt$")
    with_ext = path.rlike(r"\.[^./]*$") & ~file_name(path).rlike(r"^\.[^.]*$")
    return (
        F.when(json_txt, F.regexp_replace(path, r"(?i)\.json\.txt$", ".pdf"))
        .when(with_ext, F.regexp_replace(path, r"\.[^./]*$", ".pdf"))
        .otherwise(F.concat(path, F.lit(".pdf")))
    )


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def date_from_pdf_name(pdf_path: Column) -> Column:
    """``_yyyymmdd[_n].pdf`` at the end of the PDF name, with year 2000-2100, month 01-12
    and day 01-31 (a day is not checked against its month)."""
    digits = F.regexp_extract(file_name(pdf_path), r"(?i)_(\d{8})(?:_\d+)?\.pdf$", 1)
    year = F.substring(digits, 1, 4).try_cast("int")
    month = F.substring(digits, 5, 2).try_cast("int")
    day = F.substring(digits, 7, 2).try_cast("int")
    ok = (digits != "") & year.between(2000, 2100) & month.between(1, 12) & day.between(1, 31)
    return F.when(ok, digits)


def index_documents(scanned: DataFrame) -> DataFrame:
    """Patient id, document date key, visit number and PDF path of each sidecar.

    ``scanned`` is the output of :func:`scan_sidecars`.  The id is the first non-empty of
    ``Patient.IPP``, ``IPP`` and the file name up to its first ``_``, then trimmed.  The
    date key is the file-name date, else the first 8 characters of the first non-empty of
    the episode start, creation and update dates."""
    name = file_name(F.col("path"))
    name_ipp = F.substring_index(name, "_", 1)
    pdf_path = pdf_path_of(F.col("path"))
    raw_ipp = F.coalesce(_nonempty(F.col("patient_ipp")), _nonempty(F.col("ipp_top")), name_ipp)
    ipp = strip_ws(raw_ipp)
    meta_date = F.substring(
        F.coalesce(_nonempty(F.col("start_date")), _nonempty(F.col("create_date")), _nonempty(F.col("update_date"))),
        1,
        8,
    )
    return scanned.select(
        F.col("path").alias("sidecar_path"),
        F.when(ipp != "", ipp).alias("ipp"),
        F.coalesce(date_from_pdf_name(pdf_path), meta_date).alias("date_key"),
        F.coalesce(_nonempty(F.col("visit_number")), _nonempty(F.col("numero_episode"))).alias("visit_number"),
        pdf_path.alias("pdf_path"),
        *[F.col(c) for c in ["parse_error", "encoding"] + FIELD_NAMES if c != "visit_number"],
    )

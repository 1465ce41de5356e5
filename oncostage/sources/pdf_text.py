"""PDF text: the pages of each PDF, as text layers, assembled into one document text.

The page table holds one row per page with the embedded text layer and, for scanned
files, the OCR text; an unreadable file has a single row carrying its read error.  A
document's text is its native pages in page order joined with newlines and normalised;
when that text is nearly empty (under 40 characters once trimmed) the OCR pages are used
instead if there are any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncostage.functions.text import normalize_text

MIN_NATIVE_CHARS = 40


def normalized_pages(pages: DataFrame) -> DataFrame:
    """One row per page with a text layer, the layer normalised."""
    return pages.where(F.col("native_text").isNotNull()).select(
        "pdf_path", "page_no", normalize_text(F.col("native_text")).alias("text")
    )


def extract_document_text(pages: DataFrame) -> DataFrame:
    """One row per PDF: ``text``, ``method`` (native, ocr or native_short) and ``error``.

    A PDF is one group of at most a few dozen pages, so collecting its pages is bounded
    by the document, not by the table."""
    per_pdf = pages.groupBy("pdf_path").agg(
        F.min("error").alias("error"),
        F.sort_array(
            F.collect_list(
                F.when(F.col("error").isNull(), F.struct("page_no", "native_text", "ocr_text"))
            )
        ).alias("pages"),
    )
    native = normalize_text(
        F.array_join(F.transform("pages", lambda p: F.coalesce(p["native_text"], F.lit(""))), "\n")
    )
    ocr_pages = F.filter(F.transform("pages", lambda p: p["ocr_text"]), lambda t: t.isNotNull() & (t != ""))
    ocr = normalize_text(F.array_join(ocr_pages, "\n"))
    staged = per_pdf.select("pdf_path", "error", native.alias("_native"), ocr.alias("_ocr"))
    # From the first visible character to another one so much further on; the rest is not read.
    long_enough = F.col("_native").rlike(rf"(?U)^\s*+\S[\s\S]{{{MIN_NATIVE_CHARS - 2}}}[\s\S]*?\S")
    ok = F.col("error").isNull()
    return staged.select(
        "pdf_path",
        F.when(ok, F.when(long_enough, F.col("_native")).when(F.col("_ocr") != "", F.col("_ocr")).otherwise(F.col("_native"))).alias(
            "text"
        ),
        F.when(ok, F.when(long_enough, "native").when(F.col("_ocr") != "", "ocr").otherwise("native_short")).alias("method"),
        "error",
    )

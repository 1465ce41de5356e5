"""Text normalisation of PDF page text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"
SOFT_HYPHEN = "\u00ad"
LIGATURE_FI = "\ufb01"
LIGATURE_FL = "\ufb02"


def normalize_text(text: Column) -> Column:
    """No-break space to space, soft hyphen removed, fi/fl ligatures expanded, every CR to
    LF (so CRLF becomes two line feeds), then runs of spaces and tabs collapsed to one
    space.  Accents, case, other Unicode spaces and leading/trailing space are kept, so
    applying it twice changes nothing."""
    out = text
    for written, meant in ((NBSP, " "), ("\t", " "), ("\r", "\n"), (SOFT_HYPHEN, ""), (LIGATURE_FI, "fi"), (LIGATURE_FL, "fl")):
        out = F.replace(out, F.lit(written), F.lit(meant))
    return F.regexp_replace(out, " {2,}", " ")


def strip_ws(value: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(value, r"(?U)^\s+|\s+$", "")


def blank_to_null(value: Column) -> Column:
    v = strip_ws(value)
    return F.when(v != "", v)

"""Stage labels and the typing rules of extraction results exchanged as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oncostage.functions.text import strip_ws

# The 16 labels of the annual count table.
COUNT_STAGES = [
    "ALL",
    "Stage 0",
    "Stage I",
    "Stage IA",
    "Stage IB",
    "Stage IC",
    "Stage II",
    "Stage IIA",
    "Stage IIB",
    "Stage IIC",
    "Stage III",
    "Stage IIIA",
    "Stage IIIB",
    "Stage IIIC",
    "Stage IV",
    "UNKNOWN",
]

# Null spellings found in text exchanges, compared lower-cased after trimming.
NULL_TOKENS = ("", "null", "nan", "nat")


def count_stage(raw: Column) -> Column:
    """A free stage label as one of the count labels; anything unrecognised is UNKNOWN.

    Cut at the first '(', upper-case, drop a leading STADE/STAGE and every AJCC, read
    digits 1-4 as Roman numerals, then accept 0, IV, or I-III with an optional A-C."""
    value = strip_ws(raw)
    missing = value.isNull() | (value == "") | F.lower(value).isin("null", "nan")
    clean = F.upper(strip_ws(F.substring_index(value, "(", 1)))
    clean = F.regexp_replace(clean, r"(?U)^(STADE|STAGE)\s*", "")
    clean = strip_ws(F.replace(strip_ws(clean), F.lit("AJCC"), F.lit("")))
    clean = (
        F.when(clean == "1", "I")
        .when(clean == "2", "II")
        .when(clean == "3", "III")
        .when(clean == "4", "IV")
        .otherwise(clean)
    )
    valid = clean.rlike(r"^(?:0|IV|III[ABC]?|II[ABC]?|I[ABC]?)$")
    return F.when(missing, "UNKNOWN").when(valid, F.concat(F.lit("Stage "), clean)).otherwise("UNKNOWN")


def table_stage(raw: Column) -> Column:
    """The count label, with UNKNOWN as null (the patient table form)."""
    s = count_stage(raw)
    return F.when(s != "UNKNOWN", s)


def is_lobular(histology: Column) -> Column:
    """Lobular histology, the mixed ductal-lobular type included; null is not."""
    return F.coalesce(F.upper(strip_ws(histology)).contains("LOBULAR"), F.lit(False))


# Typing of text values ----------------------------------------------------------------


def null_token(raw: Column) -> Column:
    """Trimmed text, with empty, null, nan and nat (any case) as null."""
    v = strip_ws(raw)
    return F.when(v.isNotNull() & ~F.lower(v).isin(*NULL_TOKENS), v)


_DATE_FORMS = [
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
]
_TIME_TAIL = r"(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?)?$"


def _date_head(v: Column) -> tuple[Column, Column]:
    """Split a value into its date part and its optional time part."""
    head = F.regexp_extract(v, r"^([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})" + _TIME_TAIL, 1)
    return head, v.rlike(r"^([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})" + _TIME_TAIL)


def parse_date(raw: Column) -> Column:
    """'yyyymmdd', 'yyyy-mm-dd' or 'dd/mm/yyyy', optionally followed by a time, as a valid
    calendar date; anything else is null."""
    v = null_token(raw)
    head, ok = _date_head(v)
    parsed = F.lit(None).cast("date")
    for pattern, fmt in reversed(_DATE_FORMS):
        parsed = F.when(head.rlike(pattern), F.try_to_date(head, fmt)).otherwise(parsed)
    return F.when(ok, parsed)


def parse_timestamp(raw: Column) -> Column:
    """The same forms as :func:`parse_date` with the time kept (midnight when absent)."""
    v = null_token(raw)
    pattern = r"^([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})" + _TIME_TAIL
    day = parse_date(v)
    hh = F.regexp_extract(v, pattern, 2)
    mm = F.regexp_extract(v, pattern, 3)
    ss = F.regexp_extract(v, pattern, 4)
    frac = F.regexp_extract(v, pattern, 5)
    seconds = F.when(ss == "", F.lit(0)).otherwise(ss.cast("int"))
    micros = F.when(frac == "", F.lit(0)).otherwise(F.rpad(F.substring(frac, 1, 6), 6, "0").cast("int"))
    hour = F.when(hh == "", F.lit(0)).otherwise(hh.cast("int"))
    minute = F.when(mm == "", F.lit(0)).otherwise(mm.cast("int"))
    valid_time = (hour <= 23) & (minute <= 59) & (seconds <= 59)
    sec = (seconds.cast("decimal(16,6)") + micros.cast("decimal(16,6)") / F.lit(1000000).cast("decimal(16,6)")).cast("decimal(8,6)")
    ts = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, sec)
    return F.when(day.isNotNull() & valid_time, ts)


def parse_bool(raw: Column) -> Column:
    v = F.lower(null_token(raw))
    return F.when(v.isin("true", "1", "yes", "y", "oui"), True).when(v.isin("false", "0", "no", "n", "non"), False)


INT4_MIN, INT4_MAX = -2147483648, 2147483647


def parse_int(raw: Column) -> Column:
    """A decimal number (exponent allowed) truncated toward zero, null outside int4."""
    v = null_token(raw)
    number = F.when(v.rlike(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"), v.try_cast("double"))
    in_range = (number > INT4_MIN - 1) & (number < INT4_MAX + 1)
    whole = F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number))
    return F.when(in_range, whole.cast("int"))


def parse_text_array(raw: Column) -> Column:
    """A JSON list gives its items as trimmed text, empty items dropped; other text is
    split on '|', ';' or ',' into trimmed non-empty parts, null if there are none."""
    v = null_token(raw)
    as_json = F.try_variant_get(F.try_parse_json(v), "$", "array<string>")
    json_items = F.filter(F.transform(as_json, lambda x: strip_ws(x)), lambda x: x.isNotNull() & (x != ""))
    split_items = F.filter(F.transform(F.split(v, r"[|;,]"), lambda x: strip_ws(x)), lambda x: x != "")
    from_split = F.when(F.size(split_items) > 0, split_items)
    return F.when(v.isNull(), None).when(as_json.isNotNull(), json_items).otherwise(from_split)

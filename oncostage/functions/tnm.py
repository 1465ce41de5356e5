"""TNM tokens and anatomic stage grids as column expressions.

A token is an optional prefix (``c`` clinical, ``p`` pathological, ``y``/``r`` after
treatment, ``a``, ``i``) followed by an axis letter and a value, such as ``ypT1c``.
All functions read null as the empty token.  Stages are returned as ``Stage <class>``
labels, or null when the grid has no cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _s(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def component(value: Column, axis: str) -> Column:
    """Lower-cased token without spaces and without the text before the first axis
    letter.  One chain of replacements, so the input is referenced once."""
    v = F.replace(F.lower(F.trim(_s(value))), F.lit(" "), F.lit(""))
    return F.regexp_replace(v, f"^[^{axis}]*(?={axis})", "")


def prefix(value: Column, axis: str) -> Column:
    """The part of a token before its axis letter ('' when there is none)."""
    v = F.replace(F.lower(_s(value)), F.lit(" "), F.lit(""))
    return F.regexp_extract(v, f"^([^{axis}]*){axis}", 1)


def t_group_of(v: Column) -> Column:
    """T group of a normalised T value: tis, t0, t1 (t1, t1mi, t1a-c), t2, t3, t4."""
    return F.regexp_replace(F.regexp_replace(v, r"^t1(?:mi|[abc])?$", "t1"), r"^(t[234]).*$", "$1")


def n_group_of(v: Column) -> Column:
    """N group of a normalised N value: n0, n1mi, n1, n2, n3."""
    return F.regexp_replace(v, r"^(n[123])(?!mi$).*$", "$1")


def m_group_of(v: Column) -> Column:
    """M group of a normalised M value: mx (also for none), m0, m1."""
    return F.regexp_replace(F.regexp_replace(v, r"^(m1).*$", "$1"), r"^$", "mx")


def t_group(t: Column) -> Column:
    return t_group_of(component(t, "t"))


def n_group(n: Column) -> Column:
    return n_group_of(component(n, "n"))


def m_group(m: Column) -> Column:
    return m_group_of(component(m, "m"))


def context_of(joined: Column) -> Column:
    """Context from joined prefixes: post-treatment (y or r) first, then p, then c."""
    return (
        F.when(joined.rlike("[yr].*p|p.*[yr]"), "post_treatment_pathologic")
        .when(joined.rlike("[yr].*c|c.*[yr]"), "post_treatment_clinical")
        .when(joined.rlike("[yr]"), "post_treatment")
        .when(joined.contains("p"), "pathologic")
        .when(joined.contains("c"), "clinical")
        .otherwise("unknown")
    )


def tnm_context(t: Column, n: Column, m: Column) -> Column:
    return context_of(F.concat(prefix(t, "t"), prefix(n, "n"), prefix(m, "m")))


def generic_from_groups(tg: Column, ng: Column, mg: Column) -> Column:
    """Organ-neutral grid on grouped values: ``nx`` reads as ``n0`` and ``mx`` as ``m0``,
    with the suffix `` (Mx)`` on a stage found with unknown M.  In situ N0 is Stage I."""
    ln = F.when(ng == "nx", "n0").otherwise(ng)
    m1 = mg == "m1"
    m0 = (mg == "mx") | (mg == "m0")
    base = (
        F.when(m1, "Stage IV")
        .when(~m0, None)
        .when(tg.isin("tis", "t1") & (ln == "n0"), "Stage I")
        .when((tg.isin("t0", "t1") & ln.isin("n1mi", "n1")) | ((tg == "t2") & (ln == "n0")), "Stage IIA")
        .when(((tg == "t2") & (ln == "n1")) | ((tg == "t3") & (ln == "n0")), "Stage IIB")
        .when((tg.isin("t0", "t1", "t2") & (ln == "n2")) | ((tg == "t3") & ln.isin("n1", "n1mi", "n2")), "Stage IIIA")
        .when((tg == "t4") & ln.isin("n0", "n1", "n2"), "Stage IIIB")
        .when(ln == "n3", "Stage IIIC")
    )
    return F.concat(base, F.when(mg == "mx", " (Mx)").otherwise(""))


def stage_generic(t: Column, n: Column, m: Column) -> Column:
    return generic_from_groups(t_group(t), n_group(n), m_group(m))


def breast_from_components(tv: Column, nv0: Column, mv0: Column) -> Column:
    """Breast grid on normalised values: N subcategories collapse to n1/n2/n3 (so N1mi
    reads as N1 and IB never occurs), Tis N0 is Stage 0, unknown N or M gives null, a
    bare ``m`` counts as M0."""
    nv = F.regexp_replace(nv0, r"^(n[123]).*$", "$1")
    mv = F.regexp_replace(mv0, r"^$", "mx")
    t01 = tv.isin("t0", "t1", "t1a", "t1b", "t1c", "t1mi")
    t1 = tv.isin("t1", "t1a", "t1b", "t1c", "t1mi")
    t2, t3, t4 = tv.startswith("t2"), tv.startswith("t3"), tv.startswith("t4")
    return (
        F.when(mv.startswith("m1"), "Stage IV")
        .when(nv.isin("", "nx") | (mv == "mx"), None)
        .when((tv == "tis") & (nv == "n0"), "Stage 0")
        .when(t1 & (nv == "n0"), "Stage IA")
        .when((t01 & (nv == "n1")) | (t2 & (nv == "n0")), "Stage IIA")
        .when((t2 & (nv == "n1")) | (t3 & (nv == "n0")), "Stage IIB")
        .when(((tv.startswith("t0") | tv.startswith("t1") | t2) & (nv == "n2")) | (t3 & nv.isin("n1", "n2")), "Stage IIIA")
        .when(t4 & nv.isin("n0", "n1", "n2"), "Stage IIIB")
        .when(nv == "n3", "Stage IIIC")
    )


def stage_breast(t: Column, n: Column, m: Column) -> Column:
    return breast_from_components(component(t, "t"), component(n, "n"), component(m, "m"))


def melanoma_from_components(tv: Column, nv: Column, mv0: Column, generic: Column) -> Column:
    """Melanoma grid by T column on normalised values; T values outside it (t0, tx,
    t1mi, t1c, t4d) take ``generic`` (the organ-neutral stage of the same T, N, M).
    Unknown M or N gives null; a bare ``m`` counts as known."""
    mv = F.regexp_replace(mv0, r"^$", "mx")
    n0 = nv == "n0"

    def by_n(if_n0: str, other: str) -> Column:
        return F.when(n0, if_n0).otherwise(other)

    t4b = (
        F.when(n0, "Stage IIC")
        .when(nv.isin("n3", "n3a", "n3b", "n3c"), "Stage IIIC")
        .otherwise("Stage IIIB")
    )
    return (
        F.when(mv == "mx", None)
        .when(mv.startswith("m1"), "Stage IV")
        .when(nv == "nx", None)
        .when(tv == "tis", "Stage 0")
        .when(tv.isin("t1", "t1a"), by_n("Stage IA", "Stage IIIA"))
        .when(tv.isin("t1b", "t2", "t2a"), by_n("Stage IB", "Stage IIIA"))
        .when(tv.isin("t2b", "t3", "t3a"), by_n("Stage IIA", "Stage IIIB"))
        .when(tv.isin("t3b", "t4", "t4a"), by_n("Stage IIB", "Stage IIIB"))
        .when(tv == "t4b", t4b)
        .otherwise(generic)
    )


def stage_melanoma(t: Column, n: Column, m: Column) -> Column:
    return melanoma_from_components(component(t, "t"), component(n, "n"), component(m, "m"), stage_generic(t, n, m))


def add_generic_stage(df: DataFrame, t: str, n: str, m: str, out: str) -> DataFrame:
    """Adds ``out``, the organ-neutral stage of three columns, with the groups
    materialised first so the grid reads plain column references."""
    g = out + "__"
    df = df.select("*", t_group(F.col(t)).alias(g + "tg"), n_group(F.col(n)).alias(g + "ng"), m_group(F.col(m)).alias(g + "mg"))
    df = df.withColumn(out, generic_from_groups(F.col(g + "tg"), F.col(g + "ng"), F.col(g + "mg")))
    return df.drop(g + "tg", g + "ng", g + "mg")


def add_stage_columns(df: DataFrame, t: str, n: str, m: str, prefix_: str = "_s") -> DataFrame:
    """Adds normalised values, groups and the three grid stages as columns, each step a
    projection of its own so every value is computed once:
    ``{p}_generic``, ``{p}_breast``, ``{p}_melanoma``."""
    p = prefix_
    df = df.select("*", component(F.col(t), "t").alias(f"{p}_t"), component(F.col(n), "n").alias(f"{p}_n"), component(F.col(m), "m").alias(f"{p}_m"))
    df = df.select("*", t_group_of(F.col(f"{p}_t")).alias(f"{p}_tg"), n_group_of(F.col(f"{p}_n")).alias(f"{p}_ng"), m_group_of(F.col(f"{p}_m")).alias(f"{p}_mg"))
    df = df.select(
        "*",
        generic_from_groups(F.col(f"{p}_tg"), F.col(f"{p}_ng"), F.col(f"{p}_mg")).alias(f"{p}_generic"),
        breast_from_components(F.col(f"{p}_t"), F.col(f"{p}_n"), F.col(f"{p}_m")).alias(f"{p}_breast"),
    )
    df = df.withColumn(f"{p}_melanoma", melanoma_from_components(F.col(f"{p}_t"), F.col(f"{p}_n"), F.col(f"{p}_m"), F.col(f"{p}_generic")))
    return df.drop(f"{p}_t", f"{p}_n", f"{p}_m", f"{p}_tg", f"{p}_ng", f"{p}_mg")


# Ordering keys -------------------------------------------------------------------------

_STAGE_RE = r"^Stage\s+(IV|III|II|I|0)([A-D]?)"


def stage_major(stage: Column) -> Column:
    """0-4 for Stage 0, I, II, III, IV; -1 when the label is not a stage."""
    major = F.regexp_extract(_s(stage), _STAGE_RE, 1)
    return (
        F.when(major == "0", 0)
        .when(major == "I", 1)
        .when(major == "II", 2)
        .when(major == "III", 3)
        .when(major == "IV", 4)
        .otherwise(-1)
    )


def stage_letter(stage: Column) -> Column:
    """0 for no letter, 1-4 for A-D; -1 when the label is not a stage."""
    letter = F.regexp_extract(_s(stage), _STAGE_RE, 2)
    return F.when(stage_major(stage) < 0, -1).otherwise(
        F.when(letter == "A", 1).when(letter == "B", 2).when(letter == "C", 3).when(letter == "D", 4).otherwise(0)
    )


def stage_rank(stage: Column) -> Column:
    """Single integer that orders stages: major * 10 + letter, -1 for none."""
    major = stage_major(stage)
    return F.when(major < 0, -1).otherwise(major * 10 + stage_letter(stage))


_T_RE = r"^t([1-4])(mi|a|b|c|d)?"


def t_major(t: Column) -> Column:
    v = component(t, "t")
    digit = F.regexp_extract(v, _T_RE, 1)
    return (
        F.when(v == "", 99)
        .when(v == "tis", 0)
        .when(v == "t0", 1)
        .when(digit != "", digit.cast("int") + 1)
        .when(v == "tx", 99)
        .otherwise(98)
    )


def t_minor(t: Column) -> Column:
    v = component(t, "t")
    digit = F.regexp_extract(v, _T_RE, 1)
    suffix = F.regexp_extract(v, _T_RE, 2)
    return (
        F.when(v == "", 99)
        .when(v.isin("tis", "t0"), 0)
        .when(
            digit != "",
            F.when(suffix == "mi", 0)
            .when(suffix == "a", 1)
            .when(suffix == "b", 2)
            .when(suffix == "c", 3)
            .when(suffix == "d", 4)
            .otherwise(5),
        )
        .when(v == "tx", 99)
        .otherwise(98)
    )


def t_rank(t: Column) -> Column:
    """Orders T values: tis < t0 < t1mi < t1a < ... < t4d; tx and unknown last."""
    return t_major(t) * 100 + t_minor(t)


def completeness(t: Column, n: Column, m: Column) -> Column:
    """Number of T, N and M values that are known: not null, empty or x."""

    def known(c: Column, unknown: str) -> Column:
        return F.when(c.isNotNull() & (c != "") & (c != unknown), 1).otherwise(0)

    return known(t, "tx") + known(n, "nx") + known(m, "mx")


def kind_priority(kind: Column) -> Column:
    return (
        F.when(kind == "pathology", 0)
        .when(kind == "rcp", 1)
        .when(kind == "radiology", 2)
        .when(kind == "consultation", 3)
        .when(kind == "other", 4)
        .otherwise(9)
    )


def breast_kind_priority(kind: Column) -> Column:
    return (
        F.when(kind == "pathology", 0)
        .when(kind == "rcp", 1)
        .when(kind == "consultation", 2)
        .when(kind == "radiology", 3)
        .when(kind == "other", 5)
        .otherwise(9)
    )

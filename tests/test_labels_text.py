from pyspark.sql import functions as F

from oncostage.functions.labels import count_stage, table_stage
from oncostage.functions.text import normalize_text, strip_ws


def test_count_stage_labels(spark):
    cases = [
        ("Stage IIA", "Stage IIA"),
        ("stade 2", "Stage II"),
        ("  IIIc (AJCC) ", "Stage IIIC"),
        ("Stage IV", "Stage IV"),
        ("0", "Stage 0"),
        ("AJCC IB", "Stage IB"),
        ("nan", "UNKNOWN"),
        ("", "UNKNOWN"),
        (None, "UNKNOWN"),
        ("Stage V", "UNKNOWN"),
        ("IID", "UNKNOWN"),
    ]
    df = spark.createDataFrame(cases, "raw string, want string")
    got = df.select("want", count_stage(F.col("raw")).alias("c"), table_stage(F.col("raw")).alias("t")).collect()
    for r in got:
        assert r.c == r.want
        assert r.t == (None if r.want == "UNKNOWN" else r.want)


def test_normalize_text_is_idempotent(spark):
    raw = "a b­c ﬁn ﬂux\r\nx\t\t y  été"
    df = spark.createDataFrame([(raw,), (None,), ("",)], "t string")
    once = df.select(normalize_text(F.col("t")).alias("t"))
    twice = once.select(normalize_text(F.col("t")).alias("t"))
    assert once.collect() == twice.collect()
    assert once.collect()[0].t == "a bc fin flux\n\nx y été"


def test_strip_ws_unicode(spark):
    df = spark.createDataFrame([("  x y \n",), (None,)], "t string")
    assert [r.t for r in df.select(strip_ws(F.col("t")).alias("t")).collect()] == ["x y", None]

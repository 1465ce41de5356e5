"""Reading the wording that the rules look for in one pass over each text."""

from pyspark.sql import functions as F

from oncostage.functions import lexicon
from oncostage.functions.regex import add_mentions, all_matches, around, before, matches_within, passages
from oncostage.operators.signals import WORDING
from oncostage.session import small_scan_tasks

FILLER = "Compte rendu satisfaisant, sans particularité. " * 40


def test_joint_passages_hold_every_match_and_little_else(spark):
    # Made-up reports.
    texts = [f"{FILLER}pT2 N1 M0 {FILLER}mastectomie{FILLER}", f"T2{chr(10) * 90}N1{FILLER}", f"curage, chimiothérapie{FILLER}\x01T3 N0", FILLER, None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("wording", passages(F.col("text"), *WORDING))
    got = rows.select(
        F.array(*[all_matches(F.col("wording"), p) for p in WORDING]).alias("cut"),
        F.array(*[matches_within(F.col("text"), p) for p in WORDING]).alias("whole"),
        F.length(F.array_join("wording", "")).alias("read"),
    ).collect()
    assert [r.cut for r in got] == [r.whole for r in got]
    assert got[0].read < len(texts[0]) / 5 and got[3].read is None


def test_mentions_carry_what_stands_around_them(spark):
    text = f"{FILLER}Pas de métastase osseuse. {FILLER}métastases du foie"
    m = F.explode("met").alias("m")
    rows = add_mentions(spark.createDataFrame([(text,)], "text string"), "text", {"met": lexicon.METASTASIS}).select(m)
    got = rows.select("m.start", "m.end", before(F.col("m"), 180), around(F.col("m"), 420, 420)).collect()
    assert len(got) == 2
    for start, end, left, near in got:
        assert left == text[start - 180 : start] and near == text[start - 420 : end + 420]


def test_files_are_read_in_several_tasks_for_each_core(spark, tmp_path):
    spark.range(200_000).repartition(1).write.option("parquet.block.size", 1 << 16).parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    key = "spark.sql.files.minPartitionNum"
    before_it = spark.conf.get(key, None)
    with small_scan_tasks(spark):
        assert int(spark.conf.get(key)) > spark.sparkContext.defaultParallelism
        assert rows.count() == 200_000
    assert spark.conf.get(key, None) == before_it

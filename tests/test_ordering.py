from pyspark.sql import functions as F

from oncostage.operators.ordering import ranked, running_sums


def test_running_sums_match_brute_force(spark):
    rows = [(f"p{i:03d}", i % 7, (i * 3) % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "ipp string, a int, b int")
    got = running_sums(df, "ipp", {"ra": "a", "rb": "b"}, partitions=6).collect()
    want, ra, rb = {}, 0, 0
    for ipp, a, b in sorted(rows):
        ra, rb = ra + a, rb + b
        want[ipp] = (ra, rb)
    assert {r.ipp: (r.ra, r.rb) for r in got} == want


def test_ranked_numbers_a_hot_key_across_tasks(spark):
    # One key holds most rows; the numbering must still be 1..n in order per key.
    rows = [("hot", i) for i in range(300)] + [("cold", i) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = ranked(df, ["k"], [F.col("v")], partitions=8).collect()
    for key, count in (("hot", 300), ("cold", 5)):
        seq = sorted((r.v, r.seq) for r in got if r.k == key)
        assert seq == [(v, v + 1) for v in range(count)]

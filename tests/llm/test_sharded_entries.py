"""Entries of keys that several places share."""

from oncostage.llm.texts import sharded_entries


def test_entries_are_dealt_out_once_and_only_recurring_ones_are_kept(spark):
    rows = [(1, 10), (1, 11), (2, 10), (2, 12), (3, 12), (3, 13), (4, None), (5, None)]
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    entries = spark.createDataFrame(rows, "place long, key long").mapInPandas(counted, "place long, key long")
    found = sharded_entries(entries, "key", 100).collect()
    assert sorted((r.place, r.key, r.spread) for r in found) == [(1, 10, 1), (2, 10, 1), (2, 12, 1), (3, 12, 1)]
    assert len({(r.key, r.shard) for r in found}) == 2
    assert seen.value == len(rows)

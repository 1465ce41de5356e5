import os

from pyspark.sql import functions as F

from oncostage.plans import queries as q
from oncostage.streaming import ingest


def _rows(df):
    rows = [tuple(r) for r in df.select(*sorted(df.columns)).collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_stream_ingest_resumes_without_loss_or_repeats(spark, small_dir, tmp_path):
    data = tmp_path / "data"
    sidecar_dir = data / "sidecar_files.parquet"
    spark.read.parquet(os.path.join(small_dir, "pdf_pages.parquet")).write.parquet(str(data / "pdf_pages.parquet"))
    sidecars = spark.read.parquet(os.path.join(small_dir, "sidecar_files.parquet"))
    parts = sidecars.withColumn("_part", F.abs(F.hash("path")) % 3)
    # Two of three files arrive before the first run, the third before the second run.
    for part in (0, 1):
        parts.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(str(sidecar_dir))
    out, ckpt = str(tmp_path / "docs"), str(tmp_path / "ckpt")

    first = q.stream_document_ingest(spark, str(data), output=out, checkpoint=ckpt, files_per_batch=1)
    seen = first.count()
    parts.where(F.col("_part") == 2).drop("_part").coalesce(1).write.mode("append").parquet(str(sidecar_dir))
    second = q.stream_document_ingest(spark, str(data), output=out, checkpoint=ckpt, files_per_batch=1)
    third = q.stream_document_ingest(spark, str(data), output=out, checkpoint=ckpt)

    want = q.ingest_document_corpus(spark, small_dir)
    assert 0 < seen < want.count()
    assert second.count() == want.count()
    assert second.select("sidecar_path").distinct().count() == want.count()
    assert _rows(second) == _rows(want)
    assert _rows(third) == _rows(want)
    assert len(ingest.committed_batches(spark, out)) >= 3

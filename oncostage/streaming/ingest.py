"""Incremental document ingest and patient restaging with Structured Streaming.

Sidecar files arrive as new Parquet files in the sidecar folder.  A file stream picks
them up in micro-batches; each batch is indexed, joined to the PDF pages of its own
documents (the page table is read as a table when the batch runs) and written to the
document table as a fresh attempt folder, which is then named in the table's commit log
``_batches``.  Offsets are logged in the checkpoint folder before a batch runs, so a
restarted query replays exactly the unfinished batch with the same files; a replayed
batch that is already in the commit log is skipped, and one that is not is written again
to a new folder.  Readers take one committed attempt per batch, so no sidecar is lost or
read twice, and nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncostage.operators import documents as doc_ops
from oncostage.schemas import INPUT_SCHEMAS
from oncostage.sources.pdf_text import extract_document_text
from oncostage.sources.tables import read_table, table_path


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = INPUT_SCHEMAS[name]
    present = set(df.columns)
    return df.select(
        *[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def batch_documents(sidecars: DataFrame, pages: DataFrame) -> DataFrame:
    """Document-table rows of one batch of sidecar files: the pages are cut to the
    batch's PDFs before their text is assembled."""
    idx = doc_ops.indexed_sidecars(sidecars)
    pdfs = idx.select("pdf_path").where(F.col("pdf_path").isNotNull())
    text = extract_document_text(pages.join(pdfs, "pdf_path", "left_semi"))
    return doc_ops.document_corpus(idx, text)


def sidecar_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """New sidecar files as a stream.  The sidecar table is a folder that files are added
    to; a table stored as a single Parquet file is watched through its parent folder,
    filtered to that file name."""
    path = table_path(data_dir, "sidecar_files")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return _conform(reader.parquet(path), "sidecar_files")


def start_document_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the ingest query; returns the StreamingQuery.

    ``available_now`` processes what is there and stops (a scheduled run); otherwise the
    query keeps polling for new files."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(spark, output):
            return
        docs = batch_documents(batch, read_table(spark, data_dir, "pdf_pages"))
        folder = f"attempt-{batch_id}-{uuid.uuid4().hex[:12]}"
        docs.write.parquet(os.path.join(output, folder))
        entry = spark.createDataFrame([(batch_id, folder)], "batch_id long, folder string")
        entry.coalesce(1).write.mode("append").json(os.path.join(output, "_batches"))

    writer = sidecar_stream(spark, data_dir, files_per_batch).writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def committed_batches(spark: SparkSession, output: str) -> dict[int, str]:
    """Batch id -> the folder of its first committed attempt, from the commit log."""
    try:
        rows = spark.read.schema("batch_id long, folder string").json(os.path.join(output, "_batches")).collect()
    except Exception as exc:  # nothing committed yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return {}
        raise
    out: dict[int, str] = {}
    for r in sorted(rows, key=lambda r: (r.batch_id, r.folder)):
        out.setdefault(r.batch_id, r.folder)
    return out


def read_document_table(spark: SparkSession, output: str, with_readable_text: bool = False) -> DataFrame:
    """The ingested document table: one committed attempt of every batch.  The stored
    batches also keep ``readable_text`` (the text of excluded but readable files), which
    the restaging job needs; it is not part of the document table's columns."""
    folders = [os.path.join(output, f) for f in committed_batches(spark, output).values()]
    columns = doc_ops.CORPUS_COLUMNS + (["readable_text"] if with_readable_text else [])
    if not folders:
        return spark.createDataFrame([], doc_ops.corpus_schema() + (", readable_text string" if with_readable_text else ""))
    return spark.read.parquet(*folders).select(*columns)


def touched_patients(batch: DataFrame) -> DataFrame:
    """Patient ids of a batch of new documents."""
    return batch.select("ipp").where(F.col("ipp").isNotNull()).distinct()


def start_patient_stage_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str,
    checkpoint: str,
    publish,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the restaging query; returns the StreamingQuery.

    Each batch of new sidecars is ingested into the document table at ``output`` as in
    :func:`start_document_ingest`; then only the patients it touches are restaged from
    all of their documents, and ``publish(batch_id, touched, rows)`` upserts their rows.
    ``publish`` must be idempotent per batch id, as a batch may be replayed."""
    from oncostage.plans import pipeline

    def refresh(batch: DataFrame, batch_id: int) -> None:
        committed = committed_batches(spark, output)
        if batch_id not in committed:
            docs = batch_documents(batch, read_table(spark, data_dir, "pdf_pages"))
            folder = f"attempt-{batch_id}-{uuid.uuid4().hex[:12]}"
            docs.write.parquet(os.path.join(output, folder))
            entry = spark.createDataFrame([(batch_id, folder)], "batch_id long, folder string")
            entry.coalesce(1).write.mode("append").json(os.path.join(output, "_batches"))
            committed = committed_batches(spark, output)
        touched = touched_patients(spark.read.parquet(os.path.join(output, committed[batch_id])))
        every = read_document_table(spark, output, with_readable_text=True).join(touched, "ipp", "left_semi")
        publish(batch_id, touched, pipeline.restage_patients(spark, data_dir, every))

    writer = sidecar_stream(spark, data_dir, files_per_batch).writeStream.foreachBatch(refresh)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

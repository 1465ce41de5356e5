"""Cancer-registry tables from a diagnosis extract and a corpus of French clinical documents.

The package turns a diagnosis table and a folder of clinical documents (JSON sidecar plus
PDF text per document) into registry tables: patient cohorts, one staging result per
document, one baseline stage and biomarker record per patient, and annual counts of
lobular breast cancers by stage.  Every step is a DataFrame operator that runs on Spark.

Subpackages
-----------
sources    reading and writing the tables: diagnoses, sidecars, PDF pages, manifests, CSV.
functions  column expressions: text normalisation, regex mentions, stage grids, typing.
operators  DataFrame -> DataFrame operators: cohorts, documents, signals, staging,
           biomarkers, patient selection and counts.
plans      end-to-end jobs, one function per named query taking (spark, data_dir).
streaming  incremental document ingest and patient refresh with Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

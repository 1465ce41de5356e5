"""Loading extraction results into the patient stage table, and publishing counts.

Typing turns the text exchange format into the table's types; one row per patient is
kept (the last one written); the target's columns are checked against the contract
before anything is written; the new state is written as one snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncostage.functions.labels import (
    null_token,
    parse_bool,
    parse_date,
    parse_int,
    parse_text_array,
    parse_timestamp,
    table_stage,
)
from oncostage.schemas import COUNTS, PATIENT_STAGE, PATIENT_STAGE_COLUMNS, RESULT_COLUMNS, RESULT_TYPES
from oncostage.sources.store import SnapshotStore, enforce_schema


def _typed(name: str):
    dtype = RESULT_TYPES[name].simpleString()
    c = F.col(name)
    if name == "stage":
        return table_stage(c)
    if dtype == "boolean":
        return parse_bool(c)
    if dtype == "int":
        return parse_int(c)
    if dtype == "date":
        return parse_date(c)
    if dtype.startswith("timestamp"):
        return parse_timestamp(c)
    if dtype.startswith("array"):
        return parse_text_array(c)
    return null_token(c)


def type_patient_results(records: DataFrame) -> DataFrame:
    """Typed result records, same key (csv_path, record_no)."""
    return records.select("csv_path", "record_no", *[_typed(c).alias(c) for c in RESULT_COLUMNS])


def keep_last_per_patient(typed: DataFrame, keys: tuple[str, ...] = ("ipp",)) -> DataFrame:
    """The last record per patient in (csv_path, record_no) order, whole; with ``csv_path`` in
    ``keys`` the last one of each file.  ``max_by`` combines partially, so a patient repeated
    in many files is reduced on every task."""
    cols = ["csv_path", "record_no"] + RESULT_COLUMNS
    last = typed.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("csv_path", "record_no")).alias("r")
    )
    return last.select(*[F.col("r")[c].alias(c) for c in cols])


def align_patient_stage(df: DataFrame) -> DataFrame:
    """The 46 table columns in order; columns ``df`` lacks are null."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(n) if n in present else F.lit(None)).cast(t).alias(n)
            for n, t, _ in PATIENT_STAGE_COLUMNS
        ]
    )


def upsert(target: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Insert or replace by ipp: every target row whose ipp is not new, unchanged, plus
    every new row with all 46 values, nulls included.  Patients absent from the new rows
    are never deleted; applying the same rows twice gives the same state."""
    new = align_patient_stage(new_rows)
    kept = align_patient_stage(target).join(new.select("ipp"), "ipp", "left_anti")
    return kept.unionByName(new)


def stage_changes(runs: DataFrame, current: DataFrame) -> DataFrame:
    """What each run does to the stage of each patient that it loads: ``csv_path, ipp, change,
    old_stage, new_stage``.

    ``runs`` have one row per run (``csv_path``) and patient, with a normalised ``stage``; they
    load in the order of their paths onto ``current``.  A patient's old stage is the one that
    the last earlier run with this patient loaded, else the current one."""
    before = current.select("ipp", table_stage(F.col("stage")).alias("stored"), F.lit(True).alias("known"))
    earlier = Window.partitionBy("ipp").orderBy("csv_path")
    chained = runs.select(
        "csv_path", "ipp", F.col("stage").alias("new_stage"),
        F.lag("stage").over(earlier).alias("loaded"), F.row_number().over(earlier).alias("nth"),
    ).join(before, "ipp", "left")
    old = F.when(F.col("nth") == 1, F.col("stored")).otherwise(F.col("loaded"))
    change = (
        F.when((F.col("nth") == 1) & F.col("known").isNull(), "added")
        .when(old.eqNullSafe(F.col("new_stage")), "confirmed").otherwise("restaged")
    )
    return chained.select("csv_path", "ipp", change.alias("change"), old.alias("old_stage"), "new_stage")


# Target contract -------------------------------------------------------------------


def check_table_contract(spark: SparkSession, catalogue: DataFrame) -> DataFrame:
    """Violations of the 46-column contract for every catalogued table with an ipp column.

    A table missing any contract column lists only its missing columns; otherwise it
    lists the columns whose type differs.  Extra columns and order are not checked."""
    cat = catalogue.select("table_schema", "table_name", "column_name", "udt_name").distinct()
    tables = cat.where(F.col("column_name") == "ipp").select("table_schema", "table_name").distinct()
    # Each catalogued table row is expanded to the 46 contract columns it should have.
    contract = F.array(
        *[
            F.struct(F.lit(n).alias("column_name"), F.lit(udt).alias("expected_type"))
            for n, _, udt in PATIENT_STAGE_COLUMNS
        ]
    )
    expected = tables.select("table_schema", "table_name", F.inline(contract))
    joined = expected.join(cat, ["table_schema", "table_name", "column_name"], "left")
    missing_per_table = joined.groupBy("table_schema", "table_name").agg(
        F.count_if(F.col("udt_name").isNull()).alias("n_missing")
    )
    flagged = joined.join(missing_per_table, ["table_schema", "table_name"])
    problem = (
        F.when((F.col("n_missing") > 0) & F.col("udt_name").isNull(), "missing")
        .when((F.col("n_missing") == 0) & (F.col("udt_name") != F.col("expected_type")), "type")
    )
    return flagged.select(
        "table_schema",
        "table_name",
        "column_name",
        problem.alias("problem"),
        "expected_type",
        F.when(problem == "type", F.col("udt_name")).alias("actual_type"),
    ).where(F.col("problem").isNotNull())


class ContractViolation(RuntimeError):
    pass


def assert_target_conforms(spark: SparkSession, catalogue: DataFrame, schema: str, table: str) -> None:
    """Raise unless the catalogued target has all 46 columns with the contract types."""
    target = catalogue.where((F.col("table_schema") == schema) & (F.col("table_name") == table))
    if target.where(F.col("column_name") == "ipp").limit(1).count() == 0:
        raise ContractViolation(f"{schema}.{table} is not catalogued with an ipp column")
    problems = check_table_contract(spark, target).collect()
    if problems:
        detail = ", ".join(f"{p.column_name} ({p.problem})" for p in problems)
        raise ContractViolation(f"{schema}.{table} does not match the patient stage contract: {detail}")


# Count table -------------------------------------------------------------------------

LEGACY_COUNT_COLUMNS = ("last_update",)


def catalogued_columns(catalogue: DataFrame, schema: str, table: str) -> list[str]:
    rows = (
        catalogue.where((F.col("table_schema") == schema) & (F.col("table_name") == table))
        .select("column_name")
        .distinct()
        .collect()
    )
    return sorted(r.column_name for r in rows)


def replace_counts(store: SnapshotStore, counts: DataFrame, table: str, existing_columns: list[str] | None = None) -> DataFrame:
    """Publish the count grid as the whole content of the count table.

    The table is created when absent; legacy columns such as ``last_update`` are not
    carried into the new snapshot; all rows are replaced at once.  The rows must be
    non-null and unique on (annee, stage), as the table's key requires."""
    rows = enforce_schema(counts, COUNTS)
    bad = rows.where(F.col("annee").isNull() | F.col("stage").isNull() | F.col("cancer_lobulaire_count").isNull())
    if bad.limit(1).count():
        raise ValueError("count rows must not hold nulls")
    dup = rows.groupBy("annee", "stage").count().where(F.col("count") > 1)
    if dup.limit(1).count():
        raise ValueError("count rows must be unique on (annee, stage)")
    dropped = [c for c in (existing_columns or []) if c in LEGACY_COUNT_COLUMNS]
    store.write(rows, table)
    out = store.read(table)
    for c in dropped:
        if c in out.columns:
            out = out.drop(c)
    return enforce_schema(out, COUNTS)


def publish_patient_stage(store: SnapshotStore, state: DataFrame, table: str) -> DataFrame:
    store.write(enforce_schema(state, PATIENT_STAGE), table)
    return enforce_schema(store.read(table), PATIENT_STAGE)

"""Extraction result CSV files: comma-separated, double-quoted, with a header line.

Each file's whole text is one cell of the input table.  Records are cut with a quote-
aware pattern (line breaks inside quotes stay in the record), fields likewise, and
values are placed by header name, so files with different column sets read alike.  The
records of a file are exploded into rows, so the parsing work spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncostage.schemas import RESULT_COLUMNS

# A record: quoted sections (which may hold line breaks) or other characters, up to a
# line break outside quotes.  A doubled quote is two adjacent quoted sections.
# Possessive runs, so that matching needs no stack that grows with the record.
RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'
# A field after its leading comma: quoted (doubled quotes inside) or plain.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def _unquote(v: Column) -> Column:
    quoted = v.startswith('"') & v.endswith('"') & (F.length(v) >= 2)
    inner = F.substring(v, 2, F.length(v) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(v)


def csv_records(files: DataFrame) -> DataFrame:
    """(csv_path, record_no, fields, header): record_no counts records after the header
    from 1; the header is the file's first record."""
    recs = files.select(
        "csv_path", F.regexp_extract_all(F.col("content"), F.lit(RECORD_PATTERN), F.lit(0)).alias("records")
    )

    def fields(record: Column) -> Column:
        return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), F.lit(1)), _unquote)

    with_header = recs.select("csv_path", fields(F.element_at("records", 1)).alias("header"), F.posexplode("records").alias("pos", "record"))
    return with_header.where(F.col("pos") > 0).select(
        "csv_path", F.col("pos").cast("int").alias("record_no"), "header", fields(F.col("record")).alias("fields")
    )


def read_results_csv(files: DataFrame, columns: list[str] = RESULT_COLUMNS) -> DataFrame:
    """Result records as text columns placed by header name; absent columns are null.

    Repeated header lines (ipp spelled 'ipp') and records without a usable id (blank,
    null, nan or nat) are dropped; record numbers keep counting them."""
    recs = csv_records(files)

    def value(name: str) -> Column:
        pos = F.array_position(F.col("header"), name)
        return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))

    out = recs.select("csv_path", "record_no", *[value(c).alias(c) for c in columns])
    ipp = F.lower(F.trim(F.col("ipp")))
    keep = F.col("ipp").isNotNull() & (F.lower(F.col("ipp")) != "ipp") & ~ipp.isin("", "null", "nan", "nat")
    return out.where(keep)


def csv_field(v: Column) -> Column:
    """A value as CSV text: quoted only when it holds a comma, quote or line break."""
    needs = v.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)


def result_text(c: Column, dtype: str) -> Column:
    """A typed result value in the exchange format: null as 'null', booleans yes/no,
    dates yyyymmdd, timestamps 'yyyy-mm-dd hh:mm:ss', keyword lists joined with ' | '."""
    if dtype == "boolean":
        t = F.when(c, "yes").when(~c, "no")
    elif dtype == "date":
        t = F.date_format(c, "yyyyMMdd")
    elif dtype.startswith("timestamp"):
        t = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif dtype.startswith("array"):
        t = F.array_join(c, " | ")
    else:
        t = c.cast("string")
    return F.coalesce(t, F.lit("null"))


def results_csv_records(results: DataFrame) -> DataFrame:
    """The CSV file as numbered records: 0 is the header, then one record per row in
    ascending ipp order (binary string order)."""
    types = dict(results.dtypes)
    row_text = F.concat_ws(",", *[csv_field(result_text(F.col(c), types[c])) for c in RESULT_COLUMNS])
    spark = results.sparkSession
    header = spark.createDataFrame([(0, ",".join(RESULT_COLUMNS))], "record_no int, record string")
    from oncostage.operators.ordering import numbered

    ordered = results.select("ipp", row_text.alias("record"))
    rows = numbered(ordered, [F.col("ipp").asc_nulls_first()], "record_no").select("record_no", "record")
    return header.unionByName(rows)


def write_results_csv(results: DataFrame, path: str) -> str:
    """Write one CSV file (in a folder, as Spark writes files) with the header line even
    when there are no rows.  Rows are range-sorted by ipp across tasks, and the single
    output file is assembled by the sort, never on the driver."""
    records = results_csv_records(results)
    records.orderBy("record_no").coalesce(1).select("record").write.text(path)
    return path

"""CSV folders: reading raw files and writing and re-reading reports.

Reports are written by Spark's distributed writer, one folder per report,
in the dialect of hand-made CSV tools: a header line, comma separated, fields
quoted with double quotes only where needed and inner quotes doubled, outer
spaces kept and null as an empty field. Reading a folder back with the same
options gives the written values, including quotes, commas, line breaks and
outer spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.sources.workspace import fresh_dir

# Options shared by the writer and the reader of report folders.
_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# On reading, an unquoted empty field stands for null and a quoted one ("")
# for the empty string. The parser reports the former as its null marker, so
# the marker is set to text that no value holds.
_READ_NULL = "\u0000"


# The types that are inferred, with how their values are written as text. Other text
# is not parsed as that type: each failure is an exception, which costs far more.
_KINDS = {
    "bigint": r"^-?[0-9]+$",
    "double": r"^(-?[0-9]+\.[0-9]+(E-?[0-9]+)?|NaN|-?Infinity)$",
    "boolean": r"^(true|false)$",
}

# A file whose fields may hold line breaks is read by one task, so files are kept to this many rows.
_ROWS_PER_FILE = 500_000


class ReportHeaderError(ValueError):
    """A report folder's header differs from the expected column names."""

    def __init__(self, report: str, detail: str):
        self.report = report
        super().__init__(f"report {report}: header does not match its declared columns ({detail})")


def read_csv(spark: SparkSession, path: str, null_value: str | None = None, multiline: bool = False) -> DataFrame:
    """Scan CSV files with a header, all columns as text.

    Quoted commas, doubled quotes and LF, CRLF or CR line ends are handled.
    With ``multiline`` a quoted field may hold line breaks; that reads each
    file in one task, so it is off unless the data needs it. The text NA is a
    value unless ``null_value`` names it.
    """
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", str(multiline).lower())
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A folder written by write_csv, with column types inferred from all values.

    A column gets a type only if each of its values is written just as that type
    writes it, so 007, 1e1 or 24.0 beside 24 keep their column text and no value
    changes. A column without values is text. The files are parsed once: their text is
    kept as Parquet under the session's work folder while types are found, and the
    result reads from there the columns it needs.
    """
    text = spark.read.options(**_DIALECT).option("nullValue", _READ_NULL).option("emptyValue", "").option("multiLine", "true").csv(path)
    names = text.columns
    text = text.toDF(*[f"c{i}" for i in range(len(names))])

    def fits(c: str, kind: str) -> Column:
        same = F.col(c).try_cast(kind).cast("string").eqNullSafe(F.col(c))
        return F.every(F.col(c).isNull() | F.when(F.col(c).rlike(_KINDS[kind]), same).otherwise(False)).alias(f"{c}_{kind}")

    seen, kept = Observation(), fresh_dir(spark, "parsed-csv")
    checks = [*[fits(c, k) for c in text.columns for k in _KINDS], *[F.count(c).alias(c) for c in text.columns]]
    text.observe(seen, *checks).write.parquet(kept)
    found = seen.get
    text = spark.read.schema(text.schema).parquet(kept)
    types = [next((k for k in _KINDS if found[c] and found[f"{c}_{k}"]), "string") for c in text.columns]
    return text.select(*[F.col(c).cast(t).alias(name) for c, t, name in zip(text.columns, types, names, strict=True)])


def write_csv(df: DataFrame, path: str, single_file: bool = False, order: list | None = None) -> int:
    """Write df as a CSV folder at path, replacing an earlier one; return its rows.

    ``single_file`` gathers the rows into one part file (the last aggregation
    still runs in parallel before that); ``order`` sorts the rows of the file.
    Write errors propagate. The rows are counted as they are written, so the
    report is neither computed nor read again for it.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    elif order:
        out = out.orderBy(*order)
    written = Observation()
    out = out.observe(written, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("overwrite").options(**_DIALECT).option("emptyValue", '""')
    if not single_file:
        writer = writer.option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.csv(path)
    return written.get["rows"]


def load_report(spark: SparkSession, path: str, schema: T.StructType, report: str) -> DataFrame:
    """Read a report folder back with its declared column types.

    The header of every file must list the declared column names in order;
    otherwise a ReportHeaderError naming the report is raised when the data is
    read.
    """
    return (
        spark.read.schema(schema)
        .options(**_DIALECT)
        .option("nullValue", _READ_NULL)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def check_report(df: DataFrame, report: str) -> tuple[int, int]:
    """Read a reloaded report once; return (rows, columns) or raise ReportHeaderError."""
    try:
        rows = df.agg(F.count(F.lit(1)).alias("n"), *[F.count(c) for c in df.columns]).first()[0]
    except Exception as err:
        text = str(err)
        if "header" in text.lower() or "CSV" in text:
            raise ReportHeaderError(report, text.splitlines()[0][:300]) from err
        raise
    return int(rows), len(df.columns)

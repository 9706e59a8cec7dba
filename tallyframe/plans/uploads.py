"""Delivered CSV files: parsing, auditing, type inference and merging.

Each delivered file is one row holding its whole body. Bodies are split into
records by a small per-file helper (``sources.delimited``); everything after
that - binding fields by header name, spotting malformed records, finding
resent files, inferring types and merging into the entry store - is Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe import schemas
from tallyframe.functions import INTEGER_TEXT, parse_integer
from tallyframe.plans.entries import clean_entries
from tallyframe.sources.delimited import RECORD_ROWS_DDL, records_of_files

FIELDS = schemas.ENTRY_FIELDS
# Without these columns a file is rejected; any other may be missing and is null.
REQUIRED_FIELDS = ("id", "name", "sex", "team", "noc", "year", "sport", "event")

# Cleaned entries as stored by merge_upload_batches, partitioned by delivery.
STORED_ENTRIES = T.StructType(schemas.CLEAN_ENTRIES.fields + [T.StructField("delivery", T.LongType())])

# Text forms accepted by type inference.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_files(batches: DataFrame) -> DataFrame:
    """One row per non-empty line of every file: record 0 is the header.

    Columns: batch_id, record_no, raw, fields, header, and the lower-cased
    header names.
    """
    lines = batches.select("batch_id", "body").mapInPandas(records_of_files, RECORD_ROWS_DDL)
    return lines.withColumn("names", F.transform("header", lambda h: F.lower(h)))


def _header_has(names, fields) -> F.Column:
    return F.forall(F.array(*[F.lit(f) for f in fields]), lambda f: F.array_contains(names, f))


def _bind(lines: DataFrame) -> DataFrame:
    """Entry fields of each record, taken by the position of their header name; null without one."""
    return lines.select(
        "batch_id",
        "record_no",
        *[
            F.get("fields", F.array_position("names", f).cast("int") - 1).alias(f)
            for f in FIELDS
        ],
    )


def parse_upload_batches(batches: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(records, malformed, rejected files) of the delivered files.

    records: one row per well-formed record of every file whose header has the
    required fields, values as written. malformed: batch_id, record_no and raw
    text of records whose field count differs from the header's. rejected
    files: batch_id and file_name of files whose header lacks a required field.
    """
    lines = split_files(batches)
    body = lines.where(F.col("record_no") > 0)
    complete = _header_has(F.col("names"), REQUIRED_FIELDS)
    well_formed = F.size("fields") == F.size("header")
    records = _bind(body.where(complete & well_formed))
    malformed = body.where(~well_formed).select("batch_id", "record_no", "raw")
    header_rows = lines.where(F.col("record_no") == 0)
    rejected = (
        batches.select("batch_id", "file_name")
        .join(header_rows.where(complete).select("batch_id"), "batch_id", "left_anti")
    )
    return records, malformed, rejected


def parsed_records(batches: DataFrame) -> DataFrame:
    """Well-formed records of the delivered files."""
    return parse_upload_batches(batches)[0]


def write_parsed_files(spark: SparkSession, batches: DataFrame, out: str) -> DataFrame:
    """Write records, malformed records and rejected files as tables under ``out``; return the records."""
    names = ("records", "malformed", "rejected_files")
    for name, table in zip(names, parse_upload_batches(batches), strict=True):
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/records")


def first_deliveries(batches: DataFrame) -> DataFrame:
    """batch_id of each file and the batch_id of the first file with the same body.

    Files with identical bodies are one delivery; the first is the earliest
    received, then the smallest batch_id. Files are grouped by a SHA-256 of
    the body, so bodies are not shuffled, and the first file per body is an
    aggregate joined back, so a body resent many times is never gathered.
    """
    files = batches.select("batch_id", "file_name", "received_at", F.sha2("body", 256).alias("__digest"))
    firsts = files.groupBy("__digest").agg(
        F.min(F.struct("received_at", "batch_id")).getField("batch_id").alias("first_batch_id")
    )
    return files.join(firsts, "__digest")


def upload_batch_audit(batches: DataFrame) -> DataFrame:
    """Per file: records, malformed records, header check and the file it repeats."""
    lines = split_files(batches)
    per_file = lines.groupBy("batch_id").agg(
        F.count(F.when(F.col("record_no") > 0, F.lit(1))).alias("records"),
        F.count(F.when((F.col("record_no") > 0) & (F.size("fields") != F.size("header")), F.lit(1))).alias(
            "malformed"
        ),
        F.first(F.when(F.col("record_no") == 0, F.col("names")), ignorenulls=True).alias("names"),
    )
    header_ok = (
        (F.size("names") == len(FIELDS))
        & (F.size(F.array_distinct("names")) == len(FIELDS))
        & _header_has(F.col("names"), FIELDS)
    )
    firsts = first_deliveries(batches)
    return (
        firsts.join(per_file, "batch_id", "left")
        .select(
            "batch_id",
            "file_name",
            F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
            F.coalesce(F.col("malformed"), F.lit(0)).cast("bigint").alias("malformed"),
            F.coalesce(header_ok, F.lit(False)).alias("header_ok"),
            F.when(F.col("first_batch_id") != F.col("batch_id"), F.col("first_batch_id")).alias("duplicate_of"),
        )
    )


def infer_upload_schema(records: DataFrame) -> DataFrame:
    """A column type for each entry field from all its non-null values.

    int if every value is a signed integer in the 32-bit range, bigint if all
    fit 64 bits, double if every value is a decimal number (exponent allowed),
    else string; string also when a column has no value. One unpivot and one
    aggregation with partial combining.
    """
    long = records.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("column"), F.col(f).alias("value")) for f in FIELDS])).alias("c")
    ).select("c.column", "c.value")
    v = F.col("value")
    is_integer = v.rlike(SIGNED_INTEGER)
    per_column = long.groupBy("column").agg(
        F.count("value").alias("non_null"),
        F.bool_and(F.when(v.isNotNull(), is_integer & v.try_cast("int").isNotNull())).alias("as_int"),
        F.bool_and(F.when(v.isNotNull(), is_integer & v.try_cast("bigint").isNotNull())).alias("as_bigint"),
        F.bool_and(F.when(v.isNotNull(), v.rlike(DECIMAL_NUMBER))).alias("as_double"),
    )
    kind = (
        F.when(F.col("non_null") == 0, "string")
        .when(F.col("as_int"), "int")
        .when(F.col("as_bigint"), "bigint")
        .when(F.col("as_double"), "double")
        .otherwise("string")
    )
    return per_column.select("column", kind.alias("type"), "non_null")


def counted_records(batches: DataFrame) -> DataFrame:
    """Well-formed records of first deliveries, as raw entry rows of their file.

    batch_id is the file's, loaded_at its received_at, and id the record's id
    text as bigint when it is an optional minus and digits.
    """
    firsts = first_deliveries(batches).where(F.col("first_batch_id") == F.col("batch_id"))
    records = parsed_records(batches)
    return records.join(firsts.select("batch_id", F.col("received_at").alias("loaded_at")), "batch_id").select(
        parse_integer("id").alias("id"),
        *[F.col(f) for f in FIELDS if f != "id"],
        "batch_id",
        "loaded_at",
    )


def merged_entries(raw: DataFrame, committees: DataFrame, batches: DataFrame) -> DataFrame:
    """Cleaned feed rows plus the cleaned records of every first delivery."""
    return clean_entries(raw, committees).unionByName(clean_entries(counted_records(batches), committees))


def _write_deliveries(rows: DataFrame, path: str) -> None:
    """Write each delivery's rows as its own partition, replacing what a stopped run left there."""
    (
        rows.withColumn("delivery", F.col("batch_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivery")
        .parquet(path)
    )


def merge_upload_batches(
    spark: SparkSession,
    store: str,
    batches: DataFrame,
    committees: DataFrame,
) -> DataFrame:
    """Merge delivered files into the entry store at ``store``, exactly once.

    ``store/deliveries`` is a log of merged bodies (digest and batch_id);
    ``store/entries`` holds the cleaned rows, partitioned by delivery, and
    ``store/malformed`` and ``store/rejected_files`` what was set aside. Only
    first deliveries whose body is not in the log are merged. A delivery's
    partition is written with dynamic partition overwrite before the log
    records it, so a run stopped in between rewrites the same partition on
    restart: nothing is added twice or lost. Returns the stored rows.
    """
    log_path = f"{store}/deliveries"
    entries_path = f"{store}/entries"
    firsts = first_deliveries(batches).where(F.col("first_batch_id") == F.col("batch_id"))
    try:
        done = spark.read.parquet(log_path).select("__digest")
        pending = firsts.join(done, "__digest", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        pending = firsts
    todo = batches.join(pending.select("batch_id"), "batch_id", "left_semi")
    _write_deliveries(clean_entries(counted_records(todo), committees), entries_path)
    _, malformed, rejected = parse_upload_batches(todo)
    _write_deliveries(malformed, f"{store}/malformed")
    _write_deliveries(rejected, f"{store}/rejected_files")
    pending.select("__digest", "batch_id", F.current_timestamp().alias("merged_at")).write.mode("append").parquet(
        log_path
    )
    return spark.read.schema(STORED_ENTRIES).parquet(entries_path).select(
        *[f.name for f in schemas.CLEAN_ENTRIES.fields]
    )

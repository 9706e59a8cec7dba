"""Comparing delivered files with the feed before they are merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import medal_or_missing, parse_integer
from tallyframe.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from tallyframe.plans.insights import prepared
from tallyframe.plans.uploads import first_deliveries, parsed_records

KEY = ("id", "games", "event")
COMPARED = ("name", "sex", "age", "height", "weight", "team", "noc", "year", "season", "city", "sport", "medal")


def _in_no_row(column: str) -> Column:
    return F.forall("held", lambda row: ~row[column].eqNullSafe(F.col(column)))


def reconcile_records(records: DataFrame, raw: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per record: how many feed rows have its key, and which values none of them has.

    Both sides are cleaned alike. Only feed rows whose key is delivered are kept, and
    they are counted and reduced to distinct values per key before the join, so a
    key that is repeated on both sides does not multiply.
    """
    records = prepared(records).withColumn("medal", medal_or_missing("medal"))
    feed = prepared(raw).withColumn("medal", medal_or_missing("medal"))
    delivered = records.select(*KEY).distinct()
    held = (
        feed.join(bounded_broadcast(delivered, max_broadcast_rows), list(KEY), "left_semi")
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("matches"), F.collect_set(F.struct(*COMPARED)).alias("held"))
    )
    conflicts = [F.when(_in_no_row(c), F.lit(c)) for c in COMPARED]
    return records.join(held, list(KEY), "left").select(
        "batch_id",
        "record_no",
        *KEY,
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.when(F.col("matches").isNotNull(), F.array_compact(F.array(*conflicts))).alias("conflicts"),
    )


def reconcile_uploads(batches: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare the well-formed records of every first delivery with the feed."""
    firsts = first_deliveries(batches).where(F.col("first_batch_id") == F.col("batch_id"))
    records = parsed_records(batches).join(firsts.select("batch_id"), "batch_id", "left_semi")
    return reconcile_records(records.withColumn("id", parse_integer("id")), raw)

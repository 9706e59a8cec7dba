"""Loading an archive kept as CSV files: the entry file and the committee lookup.

Lookups come with different headers. All of them are accepted, and all that carry
region labels lead to the same regions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.entries import clean_entries
from tallyframe.sources.csv_files import read_csv_inferred, write_csv

# The lookup's columns, by the header they are delivered under.
LOOKUP_FORMS = {
    "region": {"noc": "noc", "region": "region", "notes": "notes"},
    "region_name": {"noc": "noc", "region": "region_name", "notes": "notes"},
    "code_only": {"noc": "noc", "notes": "notes"},
    "first_column": {"noc": "code", "region": "region", "notes": "notes"},
}


def region_counts(entries: DataFrame) -> DataFrame:
    """Rows and medal rows per region."""
    return entries.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("is_medalist").cast("bigint").alias("medal_rows")
    )


def count_by_lookup_form(spark: SparkSession, raw: DataFrame, committees: DataFrame, root: str) -> DataFrame:
    """Write both tables as CSV under root, read them back and count entries per region.

    The lookup is written once in each of LOOKUP_FORMS. The entry files are parsed
    once, and each count reads only the columns it needs.
    """
    write_csv(raw, f"{root}/entries")
    entries = read_csv_inferred(spark, f"{root}/entries")
    counts = []
    for form, headers in LOOKUP_FORMS.items():
        write_csv(committees.select(*[F.col(c).alias(name) for c, name in headers.items()]), f"{root}/lookup-{form}")
        cleaned = clean_entries(entries, read_csv_inferred(spark, f"{root}/lookup-{form}"))
        counts.append(region_counts(cleaned).select(F.lit(form).alias("lookup_form"), "*"))
    return reduce(DataFrame.unionByName, counts)

"""From raw documents to packed training sequences.

Each stage takes what the one before kept, saved as Parquet:

1. quality rules: documents that fail the rules go;
2. line dedup: passages of three or more lines, sentences or clauses found earlier are cut out;
3. near duplicates: one document of each group of similar texts stays;
4. source mix: documents are taken as often as their source's target asks for;
5. packing: the mix is tokenised and laid out in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.line_dedup import remove_repeated_lines
from tallyframe.llm.mixing import mix_documents
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.quality_rules import fit_quality_rules, keep_good_documents
from tallyframe.llm.queries import packing_tokenizer
from tallyframe.llm.similarity_join import keep_one_of_each_class
from tallyframe.llm.tables import WORD, read_table, save


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules, fitted on the labelled ones, keep."""
    return keep_good_documents(docs, fit_quality_rules(docs, read_table(spark, tables_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages found earlier; those of which nothing is left go."""
    return remove_repeated_lines(docs).where(F.col("text").rlike(WORD))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_class(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of tokenised documents with their places in training sequences."""
    return pack_documents(docs, packing_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

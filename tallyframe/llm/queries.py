"""One function per corpus query, taking (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.co_training import fit_quality_classifier, score_quality
from tallyframe.llm.filter_audit import audit_filters
from tallyframe.llm.language import fit_languages, identify_languages
from tallyframe.llm.line_dedup import remove_repeated_lines
from tallyframe.llm.mixing import mixing_amounts
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.personal_data import find_personal_data
from tallyframe.llm.quality_rules import fit_quality_rules, quality_verdicts
from tallyframe.llm.sharding import assign_shards
from tallyframe.llm.similarity_join import similarity_classes
from tallyframe.llm.tables import read_table
from tallyframe.llm.url_filter import Rule, judge_urls
from tallyframe.sources.tables import table_path

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

SHARDS = 24
# A file in the folder that TOKENIZER_DIR names.
PACKING_TOKENIZER = "word_bpe_49k.json"


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL: host rules first, boosted trees for the rest."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document under the quality rules."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_verdicts(docs, fit_quality_rules(docs, read_table(spark, tables_dir, "labels")))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of three or more lines, sentences or clauses found earlier."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, in shards of nearly equal bytes."""
    return assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing_amounts(read_table(spark, tables_dir, "documents"))


def packing_tokenizer() -> str:
    """Path of the packing tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences, with checksums of the ids."""
    return pack_documents(read_table(spark, tables_dir, "documents"), packing_tokenizer(), with_ids=False)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    identified = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return identified.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from its content and its metadata."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality_classifier(docs, read_table(spark, tables_dir, "labels")))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates."""
    return similarity_classes(read_table(spark, tables_dir, "documents"))


def filter_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove, in every order, per source."""
    return audit_filters(spark, table_path(tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where e-mail addresses, IP addresses, card and phone numbers stand in every document."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))

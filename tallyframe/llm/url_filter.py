"""Judging URLs by host rules, and by gradient-boosted trees where no rule fits.

The rules label the URLs they fit. Boosted trees learn from these how allowed
and blocked URLs look (length, path depth, digits, entropy, parameters, and how
often URLs under the same host suffix were blocked) and judge the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tables import hash_below, save

# Trees are fitted on at most about this many labelled URLs.
TRAINING_URLS = 20_000
# Blocked share and weight that a suffix starts from.
PRIOR_BLOCKED, PRIOR_WEIGHT = 0.5, 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

FEATURES = (
    "length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "hyphens", "suffix_urls", "suffix_blocked",
)


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def by_rules(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule as text, and its verdict; null where none fits."""
    longest_first = sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    pick = lambda value: F.coalesce(
        *[F.when(r.fits(host, path), F.lit(value(r))) for r in longest_first], F.lit(None).cast("string")
    )
    return pick(str), pick(lambda r: r.verdict)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What a URL looks like, without its words."""
    length = F.greatest(F.length(url), F.lit(1))
    count = lambda text, chars: F.length(text) - F.length(F.translate(text, chars, ""))

    def add_character(bits: Column, char: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(url, char, F.lit("")))) / length
        return bits - F.coalesce(share * F.log2(share), F.lit(0.0))

    return {
        "length": F.length(url).cast("double"),
        "depth": count(path, "/").cast("double"),
        "digit_ratio": count(url, "0123456789") / length,
        "entropy": F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), add_character),
        "parameters": (count(url, "?") + count(url, "&")).cast("double"),
        "host_labels": count(host, ".").cast("double"),
        "hyphens": count(host, "-").cast("double"),
    }


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], training_urls: int = TRAINING_URLS, threshold: float = 0.5
) -> DataFrame:
    """page_id, host, path, rule, verdict and blocked_score of every page.

    The longest fitting rule decides. Where none fits, ``rule`` is null and
    the trees decide: ``block`` from a blocked_score of ``threshold`` on.
    Suffix statistics come from one half of the labelled URLs and the trees
    from the other, so no URL's own label is among its features. If the rules
    label URLs of one kind only, or none, there is nothing to learn and such
    URLs are allowed with a null score. Null and empty URLs have empty parts
    and are judged like any other; repeated pages give repeated rows.
    """
    url = F.coalesce("url", F.lit(""))
    pages = pages.select("page_id", url.alias("url"))
    pages = pages.select("*", *[c.alias(n) for n, c in zip(("host", "path"), url_parts(F.col("url")), strict=True)])
    rule, verdict = by_rules(F.col("host"), F.col("path"), rules)
    pages = pages.select(
        "*", rule.alias("rule"), verdict.alias("ruled"), F.substring_index("host", ".", -1).alias("suffix")
    )
    blocked = (F.col("ruled") == "block").cast("double")
    for_suffixes = hash_below(F.lit(0.5), F.col("url"))
    suffixes = save(
        pages.groupBy("suffix").agg(
            F.log1p(F.count("*")).alias("suffix_urls"),
            (
                (F.coalesce(F.sum(F.when(for_suffixes, blocked)), F.lit(0.0)) + PRIOR_BLOCKED * PRIOR_WEIGHT)
                / (F.count(F.when(for_suffixes, blocked)) + PRIOR_WEIGHT)
            ).alias("suffix_blocked"),
            F.count(F.when(~for_suffixes & (blocked == 1), 1)).alias("blocked"),
            F.count(F.when(~for_suffixes & (blocked == 0), 1)).alias("allowed"),
        ),
        "url-suffixes",
    )
    numbers = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    result = ("page_id", "host", "path", "rule", "verdict", "blocked_score")
    seen = suffixes.agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")).first()
    if not seen.blocked or not seen.allowed:
        verdict = F.coalesce("ruled", F.lit("allow")).alias("verdict")
        return pages.select(*result[:4], verdict, F.lit(None).cast("double").alias("blocked_score"))

    share = min(1.0, training_urls / (seen.blocked + seen.allowed))
    labelled = pages.where(F.col("ruled").isNotNull() & ~for_suffixes & hash_below(F.lit(share), F.col("url"), F.lit("fit")))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def with_features(rows: DataFrame) -> DataFrame:
        return assembler.transform(rows.withColumns(numbers).join(suffixes.drop("blocked", "allowed"), "suffix"))

    training = save(with_features(labelled).select("features", blocked.alias("label")), "url-training")
    model = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=1).fit(training)
    score = vector_to_array("probability")[1]
    ruled, others = pages.where(F.col("rule").isNotNull()), pages.where(F.col("rule").isNull())
    judged = model.transform(with_features(others)).select(
        *result[:4], F.when(score >= threshold, "block").otherwise("allow").alias("verdict"), score.alias("blocked_score")
    )
    return ruled.select(*result[:4], F.col("ruled").alias("verdict"), F.lit(None).cast("double").alias("blocked_score")).union(judged)

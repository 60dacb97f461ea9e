"""Filtering URLs by allow and block rules and a model of how blocked URLs look.

A short rule list decides the URLs it covers.  Gradient-boosted trees on
lexical features decide the rest.  They learn from labelled URLs or, without
any, from all URLs and the rules' verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

FEATURES = [
    "url_length", "host_length", "host_labels", "path_depth", "digit_ratio", "hyphens",
    "entropy", "parameters", "has_fragment", "suffix_block_rate",
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(
        F.regexp_extract(text, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return host, F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that covers a URL as a struct of ``name`` and ``verdict``, else null."""
    fits = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        covered = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
        fits = F.when(covered, value).otherwise(fits)
    return fits


def _entropy(text: Column) -> Column:
    """Shannon entropy in bits of the characters of ``text``; 0 if it is empty."""
    n = F.length(text)
    counts = F.transform(
        F.array_distinct(F.split(text, "")),
        lambda c: (n - F.length(F.replace(text, c, F.lit("")))).cast("double"),
    )
    weighted = F.aggregate(
        counts, F.lit(0.0), lambda total, c: total + F.when(c > 0, c * F.log2(c)).otherwise(0.0)
    )
    return F.when(n > 0, F.log2(n.cast("double")) - weighted / n).otherwise(0.0)


def with_lexical_features(urls: DataFrame) -> DataFrame:
    """Add what the characters of ``url``, ``host`` and ``path`` say, but the suffix rate."""
    url = F.coalesce(F.col("url"), F.lit(""))

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    return urls.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "host_labels": count(F.col("host"), r"[^.]+"),
        "path_depth": count(F.col("path"), r"/[^/]"),
        "digit_ratio": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "hyphens": count(F.col("host"), "-"),
        "entropy": _entropy(url),
        "parameters": count(url, r"[?&][^=&#]+="),
        "has_fragment": url.contains("#").cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


def _parts(urls: DataFrame) -> DataFrame:
    """``urls`` with the host, path and lexical features of each."""
    host, path = host_and_path(F.col("url"))
    return with_lexical_features(urls.withColumns({"host": host, "path": path}))


def filter_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = RULES, labelled: DataFrame | None = None,
    training_rows: int = 20_000, seed: int = 7,
) -> DataFrame:
    """Verdict for every URL.

    The model is fitted on at most ``training_rows`` labelled URLs in the order of a
    hash; the suffix rates come from all of them.  Without a blocked example, or with
    nothing else, there is nothing to learn and uncovered URLs are allowed.

    Args:
        pages: ``page_id`` and ``url`` (null: empty host and path); repeated rows
            are judged each time, other columns are ignored.
        labelled: ``url`` and ``blocked`` (true or false; null rows are ignored).  By
            default all pages, where those that no rule covers count as not blocked: the
            model then blocks only what looks like blocked URLs and unlike all others.
            A rule for one folder of a host says little about the rest of the host, so
            learning from covered pages alone would block whole hosts.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's
        ``block_probability``.
    """
    urls = _parts(pages.select("page_id", "url")).withColumn(
        "fit", matching_rule(F.col("host"), F.col("path"), rules)
    )
    if labelled is None:
        examples = urls.withColumn("blocked", F.coalesce(F.col("fit.verdict") == "block", F.lit(False)))
    else:
        examples = _parts(labelled.select("url", "blocked").where("blocked is not null"))
    examples = examples.withColumn("blocked", F.col("blocked").cast("double"))
    # One row per suffix; Spark picks the join by the size of this side.
    rates = examples.groupBy("suffix").agg((F.sum("blocked") / (F.count("*") + 10)).alias("suffix_block_rate"))

    def with_features(rows: DataFrame) -> DataFrame:
        rated = rows.join(rates, "suffix", "left").fillna(0.0, ["suffix_block_rate"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated)

    urls, examples = with_features(urls), with_features(examples)
    sample = (
        examples.select("features", "blocked", F.xxhash64("url", F.lit(seed)).alias("draw"))
        .orderBy("draw", "blocked")
        .limit(training_rows)
        .cache()
    )
    kinds = sample.agg(F.count_distinct("blocked").alias("n")).first().n
    if kinds == 2:
        model = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=seed).fit(sample)
        urls = model.transform(urls)
        probability = F.element_at(vector_to_array(F.col("probability")), 2)
    else:
        probability = F.lit(0.0)
    sample.unpersist()
    return urls.select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"),
        F.coalesce(
            F.col("fit.verdict"), F.when(probability >= 0.5, "block").otherwise("allow")
        ).alias("verdict"),
        probability.alias("block_probability"),
    )


def judged_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(read_table(spark, data_dir, "pages"))

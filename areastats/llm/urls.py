"""URL filter: host and path rules first, then boosted trees on lexical features.

The trees learn from the URLs that the rules have labelled and judge all the others.
DataFrame functions and Spark's own machine learning only.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdicts by host and path; a rule holds for subdomains and longer paths too.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Labelled URLs the trees learn from at most.
SAMPLE_URLS = 20_000
TREES, DEPTH = 12, 4

FEATURES = ("length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "hyphens", "suffix_share")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or text without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = r"(?s)://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, parts, 1), capitals, capitals.lower()), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _features(pages: DataFrame) -> DataFrame:
    """Adds the lexical features; ``suffix_share`` is the share of all URLs with this host ending."""
    url, host = F.coalesce(F.col("url"), F.lit("")), F.col("host")
    pages = pages.withColumn("suffix", F.element_at(F.split(host, r"\."), -1))
    shares = pages.groupBy("suffix").agg((F.count("*") / F.lit(max(1, pages.count()))).alias("suffix_share"))
    pages = pages.join(shares, "suffix").withColumn("signs", F.split(url, ""))
    size = F.greatest(F.size("signs"), F.lit(1))
    share = F.transform(F.array_distinct("signs"), lambda c: (F.size("signs") - F.size(F.array_remove("signs", c))) / size)
    entropy = F.aggregate(share, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return pages.select(
        "page_id", "url", "host", "path", "rule",
        F.length(url).cast("double").alias("length"), F.length(host).cast("double").alias("host_length"),
        count(F.col("path"), "/[^/]").alias("depth"), count(host, r"\.").alias("labels"),
        (count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1))).alias("digit_ratio"), entropy.alias("entropy"),
        count(url, "[?&][^=&#]+=").alias("parameters"), count(url, "-").alias("hyphens"), "suffix_share",
    )


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides.  Other URLs get the trees' verdict, learned from at most
    ``SAMPLE_URLS`` of the URLs with a rule, drawn by hash.  If the rules label no URL, or all
    alike, there is nothing to learn and URLs without a rule are allowed.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
    host, path = split_url(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    pages = _features(pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    blocked = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    sample = (
        pages.where("rule is not null").withColumn("label", blocked.cast("double"))
        .orderBy(F.xxhash64("url"), "page_id").limit(SAMPLE_URLS).select("label", *FEATURES)
    )
    if sample.select("label").distinct().count() < 2:
        learned = pages.withColumn("prediction", F.lit(0.0))
    else:
        gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, labelCol="label", seed=5)
        learned = trees.fit(gather.transform(sample)).transform(gather.transform(pages))
    block = F.when(F.col("rule").isNotNull(), blocked).otherwise(F.col("prediction") == 1)
    return learned.select("page_id", "host", "path", "rule", F.when(block, "block").otherwise("allow").alias("verdict"))

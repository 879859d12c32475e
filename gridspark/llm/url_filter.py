"""URL filtering: rules first, then gradient-boosted trees for the URLs that no rule knows.

A rule allows or blocks a host with all its subdomains, from a path on; the longest rule that fits decides. These verdicts are also
the labels from which the trees learn what blocked URLs look like: their length, depth, share of digits, entropy, number of
parameters, and how often their top-level domain is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import let, read_table, saved

#: Verdict and rule, as host and path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Labelled URLs that the trees are fitted to at most.
SAMPLE_ROWS = 10_000

FEATURES = (
    "length",
    "host_length",
    "host_depth",
    "path_depth",
    "digit_share",
    "hyphens",
    "entropy",
    "parameters",
    "suffix_blocked",
    "suffix_urls",
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``size``, ``rule`` and ``verdict``; null if none does."""
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        fit = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        told = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(fit, told))
    return F.array_max(F.array(*fits))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Features that need nothing but the URL itself. A null URL counts as empty."""
    url = F.coalesce(url, F.lit(""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / F.length(url)
    letters = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(
        F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda total, c: total - let(share(c), lambda p: p * F.log2(p))
    )
    numbers = {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": F.size(F.split(host, "[.]")),
        "path_depth": F.regexp_count(path, F.lit("/[^/]")),
        "digit_share": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), F.length(url)), F.lit(0.0)),
        "hyphens": F.regexp_count(host, F.lit("-")),
        "entropy": entropy,
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+")),
    }
    return {name: value.cast("double") for name, value in numbers.items()}


def fit_trees(labelled: DataFrame, sample_rows: int, trees: int, depth: int) -> PipelineModel | None:
    """Trees for ``blocked`` (0 or 1), fitted to at most ``sample_rows`` different URLs; None if all labels are the same."""
    different = labelled.select("url", "blocked", *FEATURES).dropDuplicates(["url"])
    chosen = different.select("blocked", *FEATURES, F.xxhash64("url").alias("draw")).orderBy("draw", "blocked").limit(sample_rows)
    sample = saved(chosen.drop("draw"), "url-sample")
    if sample.select("blocked").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="url_features")
    boosted = GBTClassifier(
        labelCol="blocked", featuresCol="url_features", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=11, cacheNodeIds=False
    )
    return PipelineModel([assembler, boosted.fit(assembler.transform(sample))])


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    trees: int = 12,
    depth: int = 3,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_score`` for every row of ``pages``.

    ``blocked_score`` is the trees' probability that a URL would be blocked, and decides where ``rule`` is null. If the
    rules label no URL, or all alike, nothing can be learned and such URLs are allowed. Null URLs and URLs without ``://``
    have an empty host and path, which no rule fits.
    """
    split = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    judged = split.select("*", fitting_rule(host, path, rules).alias("told"), F.substring_index(host, ".", -1).alias("suffix"))
    judged = judged.withColumn("blocked", (F.col("told.verdict") == "block").cast("double"))
    judged = saved(judged.withColumns(lexical_features(F.col("url"), host, path)), "url-features")
    suffixes = judged.groupBy("suffix").agg(
        F.log1p(F.count(F.lit(1))).alias("suffix_urls"),
        ((F.coalesce(F.sum("blocked"), F.lit(0.0)) + 1) / (F.count("blocked") + 2)).alias("suffix_blocked"),
    )
    known = judged.join(saved(suffixes, "url-suffixes"), "suffix")
    model = fit_trees(known.where(F.col("blocked").isNotNull()), sample_rows, trees, depth)
    if model is None:
        scored = known.withColumn("blocked_score", F.lit(0.0))
    else:
        scored = model.transform(known).withColumn("blocked_score", vector_to_array("probability")[1])
    learned = F.when(F.col("blocked_score") > 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("told.rule").alias("rule"),
        F.coalesce("told.verdict", learned).alias("verdict"),
        "blocked_score",
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return filter_urls(read_table(spark, folder, "pages"))

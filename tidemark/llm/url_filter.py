"""Block or allow pages by their address, before anything is fetched or parsed.

Hand-written rules come first. A rule names a host and the beginning of a path and also covers
all subdomains; the longest fitting one wins. Addresses that no rule covers are judged by
gradient-boosted trees. They look at an address alone: lengths, depth, share of digits,
entropy of its characters, parameters, hyphens, and how often labelled addresses under the same
top-level domain were blocked.

The trees learn from a bounded sample of different labelled addresses (``SAMPLE``). One half of
it gives the shares of top-level domains and the other half the trees, so no label reaches the
trees through the share it helped to make. Without labels of both kinds nothing can be
learned; then all addresses get the one known verdict, or are allowed.

A null address has an empty host and path, fits no rule, and is judged like an empty one. Repeated rows
are judged alike; an address labelled both ways counts as blocked.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_dir

BLOCK, ALLOW = "block", "allow"
#: About how many different labelled addresses the trees and the shares are made from.
SAMPLE = 100_000
#: Labelled addresses that the overall share of blocked ones counts as, for rare top-level domains.
PRIOR_WEIGHT = 20
TREES = 20
DEPTH = 4
FEATURES = ("length", "host_length", "host_parts", "depth", "digits", "entropy", "parameters", "hyphens", "domain_share", "domain_size")


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class UrlModel:
    """``trees`` is null if only one verdict was ever seen, which then holds for all."""

    trees: GBTClassificationModel | None
    domains: DataFrame
    share: float


def url_parts(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of an address; both empty without "://"."""
    part = lambda k: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest of some hand-written ``rules`` that covers an address, as (rule, verdict), or null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _entropy(text: Column) -> Column:
    """Bits a character, from the numbers of equal characters."""
    weight = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(0.0)
    start = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum"))

    def add(a, x):
        run = F.when(x == a["last"], a["run"] + 1).otherwise(1.0)
        return F.struct(x.alias("last"), run.alias("run"), (a["sum"] + weight(run) - weight(run - 1)).alias("sum"))

    n = F.length(text)
    total = F.aggregate(F.array_sort(F.split(text, "")), start, add, lambda a: a["sum"])
    return F.when(n > 0, F.log2(n) - total / n).otherwise(0.0)


def _looked_at(urls: DataFrame) -> DataFrame:
    """``urls`` with what the trees see of an address, apart from its top-level domain's share."""
    url = F.coalesce("url", F.lit(""))
    host, path = url_parts(F.col("url"))
    n = F.greatest(F.length(url), F.lit(1))
    return urls.withColumns({
        "length": F.length(url), "host_length": F.length(host), "host_parts": F.size(F.split(host, r"\.")),
        "depth": F.regexp_count(path, F.lit("/[^/]")), "digits": F.regexp_count(url, F.lit("[0-9]")) / n, "entropy": _entropy(url),
        "parameters": F.regexp_count(url, F.lit("[?&][^?&=#]+=")), "hyphens": F.regexp_count(url, F.lit("-")),
        "domain": F.substring_index(host, ".", -1)})


def _assembled(looked_at: DataFrame, domains: DataFrame, share: float) -> DataFrame:
    # ``domains`` has fewer rows than the sample.
    joined = looked_at.join(F.broadcast(domains), "domain", "left").fillna({"domain_share": share, "domain_size": 0.0})
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(joined)


def learn(labelled: DataFrame, sample: int = SAMPLE) -> UrlModel:
    """A model of ``labelled`` (url, blocked)."""
    spark = labelled.sparkSession
    labelled = labelled.select("url", "blocked").dropna()
    different = max(1, labelled.agg(F.approx_count_distinct("url")).first()[0])
    # The hash decides, so all copies of an address stay or go together.
    place = F.pmod(F.xxhash64("url"), F.lit(1 << 40)) / (1 << 40)
    path = run_dir(spark, "labelled_urls")
    (labelled.filter(place < sample / different).groupBy("url").agg(F.max(F.col("blocked").cast("int")).cast("double").alias("label"))
     .withColumn("half", F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2))).write.parquet(path))
    chosen = spark.read.parquet(path)
    known = {(r["half"], r["label"]) for r in chosen.select("half", "label").distinct().collect()}
    share = chosen.agg(F.avg("label")).first()[0] or 0.0
    looked_at = _looked_at(chosen)
    domains_path = run_dir(spark, "url_domains")
    (looked_at.filter("half = 0").groupBy("domain")
     .agg(((F.sum("label") + PRIOR_WEIGHT * share) / (F.count("*") + PRIOR_WEIGHT)).alias("domain_share"), F.log1p(F.count("*")).alias("domain_size"))
     .write.parquet(domains_path))
    domains = spark.read.parquet(domains_path)
    if not {(1, 0.0), (1, 1.0)} <= known:
        return UrlModel(None, domains, share)
    # One ordered part, so that the same labels always give the same trees.
    rows = _assembled(looked_at.filter("half = 1"), domains, share).select("url", "features", "label").coalesce(1).sortWithinPartitions("url")
    return UrlModel(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(rows), domains, share)


def judged(pages: DataFrame, rules: list[Rule], model: UrlModel) -> DataFrame:
    """Each row of ``pages`` (page_id, url) with host, path, rule, verdict and score.

    ``score`` is the trees' probability that the address should be blocked, also where a rule decides.
    """
    host, path = url_parts(F.col("url"))
    looked_at = _looked_at(pages.select("page_id", "url"))
    if model.trees is None:
        scored = looked_at.withColumn("score", F.lit(float(model.share)))
    else:
        scored = model.trees.transform(_assembled(looked_at, model.domains, model.share)).withColumn(
            "score", F.get(vector_to_array("probability"), F.lit(1)))
    fit = F.col("fit")
    return (scored.select("page_id", host.alias("host"), path.alias("path"), "score")
            .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", fit["rule"].alias("rule"),
                    F.coalesce(fit["verdict"], F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"), "score"))


def labelled_by_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """The addresses that ``rules`` decide, as (url, blocked): labels to learn the others from."""
    fit = fitting_rule(*url_parts(F.col("url")), rules)
    return pages.select("url", (fit["verdict"] == BLOCK).alias("blocked")).filter(F.col("blocked").isNotNull())

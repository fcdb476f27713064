"""Which addresses to block: by rules, and by links where no rule speaks.

A rule names a host and the start of a path, and holds for the host's subdomains too. Hosts that
the rules mostly allow or mostly block are the seeds of two walks over the links between hosts:
trust follows links from allowed hosts, distrust runs against them, from blocked hosts to those
that link there. Both are personalised PageRanks. A host with more distrust than trust is blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.session import new_workspace

# A link to another host: an anchor whose target starts with http://, https:// or //.
LINK = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
# How much of a host's trust or distrust its links pass on; links far from a seed say little.
DAMPING = 0.5
# A walk ends when less than this share of the seeds' weight is still under way.
TOLERANCE = 0.001
# A host needs at least this much distrust to be blocked; a blocked seed has 1.
LEAST_DISTRUST = 0.01


class Rule(NamedTuple):
    """``place`` is a host and the start of a path, such as ``example.org/private/``."""

    verdict: str
    place: str


def _lower(c: Column) -> Column:
    """A-Z in lower case, all else unchanged."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def with_address(pages: DataFrame) -> DataFrame:
    """page_id, host and path of each page; both are empty for a null url or one without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    return pages.select(
        "page_id",
        _lower(F.regexp_extract(rest, r"^[^/?#]*", 0)).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest fitting rule to distinct addresses (host, path): rule and ruled, or nulls.

    ``rules`` has verdict and place and may be long: each host's endings are looked up in it.
    """
    rules = rules.select(
        F.substring_index("place", "/", 1).alias("ending"),
        F.expr("substr(place, instr(place, '/'))").alias("start"),
        F.col("place").alias("rule"),
        F.col("verdict").alias("ruled"),
    )
    most_labels = rules.agg(F.max(F.size(F.split("ending", r"\.")))).first()[0] or 1
    labels = F.split("host", r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    fitting = (
        addresses.select("host", "path", F.explode(endings).alias("ending"))
        .join(rules, "ending")
        .filter(F.startswith("path", "start"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "ruled"), F.struct(F.length("rule"), "rule")).alias("best"))
    )
    return addresses.join(fitting, ["host", "path"], "left").select(*addresses.columns, "best.rule", "best.ruled")


def host_links(pages: DataFrame) -> DataFrame:
    """Links from one host to another, counted: host, target, links."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    linked = pages.select("page_id", "url", targets.alias("target"))
    hosts = with_address(linked.withColumn("page_id", F.col("target"))).select("host", _lower(F.col("page_id")).alias("target"))
    return hosts.filter("host != '' AND host != target").groupBy("host", "target").agg(F.count(F.lit(1)).alias("links"))


def spread(links: DataFrame, seeds: DataFrame, folder: str, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust of each host that a seed reaches: host, trust, distrust.

    ``seeds`` has host and kind ('trust' or 'distrust'), each host once. What reaches a host passes
    on, damped, in proportion to its links. Every step is written below ``folder``, so a lost
    executor costs no earlier step; the weight under way shrinks by the damping each time, which
    bounds the number of steps.
    """
    spark = links.sparkSession
    ways = links.select(F.lit("trust").alias("kind"), "host", F.col("target").alias("to"), "links").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("host").alias("to"), "links")
    )
    sums = ways.groupBy("kind", "host").agg(F.sum("links").alias("all"))
    ways.join(sums, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("all")).alias("share")).write.parquet(f"{folder}/ways")
    ways = spark.read.parquet(f"{folder}/ways")

    def stored(amounts: DataFrame, step: int) -> tuple[DataFrame, float]:
        amounts.write.parquet(f"{folder}/amounts/step={step}")
        written = spark.read.schema("kind string, host string, amount double").parquet(f"{folder}/amounts/step={step}")
        return written, written.agg(F.sum("amount")).first()[0] or 0.0

    amounts, total = stored(seeds.select("kind", "host", F.lit(1.0).alias("amount")), 0)
    under_way, step = total, 0
    while under_way > tolerance * total:
        step += 1
        passed = amounts.join(ways, ["kind", "host"]).groupBy("kind", F.col("to").alias("host"))
        amounts, under_way = stored(passed.agg((F.sum(F.col("amount") * F.col("share")) * damping).alias("amount")), step)
    reached = spark.read.schema("kind string, host string, amount double").parquet(f"{folder}/amounts")
    return reached.groupBy("host").agg(
        *[F.round(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("amount"))), F.lit(0.0)), 9).alias(k) for k in ("trust", "distrust")]
    )


def judge_pages(pages: DataFrame, rules: DataFrame, least_distrust: float = LEAST_DISTRUST) -> DataFrame:
    """A verdict for each page row: page_id, host, path, rule, verdict, trust, distrust.

    ``pages`` has page_id, url and html; other columns are left out. The longest fitting rule
    decides. Elsewhere a host is blocked when its distrust is at least ``least_distrust`` and above
    its trust; hosts without links to or from a seed are allowed. A host is a seed when the rules
    allow, or block, more than half of its pages. Addresses without a host fit no rule and are
    allowed. Repeated rows are each judged, and count as pages each; an empty table gives no row.
    """
    folder = new_workspace(pages.sparkSession, "url-filters")
    addressed = with_address(pages)
    counted = addressed.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages"))
    match_rules(counted, rules).write.parquet(f"{folder}/ruled")
    ruled = pages.sparkSession.read.parquet(f"{folder}/ruled")

    def most(verdict: str) -> Column:
        return 2 * F.sum(F.when(F.col("ruled") == verdict, F.col("pages")).otherwise(0)) > F.sum("pages")

    kind = F.when(most("allow"), "trust").when(most("block"), "distrust")
    seeds = ruled.filter("host != ''").groupBy("host").agg(kind.alias("kind")).filter("kind IS NOT NULL")
    scores = spread(host_links(pages), seeds, folder)
    suspect = (F.col("distrust") >= least_distrust) & (F.col("distrust") > F.col("trust"))
    judged = ruled.join(scores, "host", "left").select(
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(suspect, "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
    return addressed.join(judged, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, place string")

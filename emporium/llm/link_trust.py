"""Allow and block lists for urls, spread to unlisted hosts over the links between hosts.

Trust flows from allowed hosts to those they link to.  Distrust flows back from
blocked hosts to those that link to them.  Both are personalised PageRanks; a
host is blocked where distrust makes up more than a threshold of the two.
Only DataFrame functions are used.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.batches import read_table
from emporium.session import work_dir
from emporium.sources.tables import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
TOLERANCE = 1e-6
BLOCK_SHARE = 0.5
OWN_SHARE = 0.5


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, where the url's path starts with ``path``."""

    host: str
    path: str
    allow: bool


RULES = [Rule("com", "/", True), Rule("example.com", "/en/", False), Rule("www.example.com", "/en/", True),
         Rule("net", "/es/", False), Rule("net", "/fr/", False)]


def host_of(url: Column) -> Column:
    """The host, A-Z in lower case, from the first ``://`` up to the path; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty if there is none or no ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _first_fitting(rules: list[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits the columns ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) \
            & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, n)``: links from pages of one host (``host``, ``html``) to another host."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(
        "html", F.lit(LINKED_HOST), F.lit(1))).alias("target"))
    links = links.select("source", F.translate("target", UPPER, LOWER).alias("target"))
    return links.where("source != target and source != ''").groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("n"))


def _grew(rank: str) -> Column:
    """Whether the last round added to a host's rank more than ``TOLERANCE`` of it; a first share always does.

    Amounts too small for a normal double count as nothing: rounding would keep them from ever fading.
    """
    return F.col(f"new_{rank}") > F.greatest(F.col(rank) * TOLERANCE, F.lit(sys.float_info.min))


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``(host, trust, distrust)``: what reaches each host over links from ``seeds``, which have the same columns.

    A seed's own start is not part of its result.  Iterates until a round
    reaches no new host and adds to no host more than a millionth of its trust
    or of its distrust.
    """
    folder = work_dir(links.sparkSession, "trust")
    out = links.groupBy("source").agg(F.sum("n").alias("out"))
    back = links.groupBy("target").agg(F.sum("n").alias("back"))
    links = links.join(out, "source").join(back, "target")
    steps = links.select(F.col("source").alias("host"), F.col("target").alias("to"),
                         (F.col("n") / F.col("out")).alias("forward"), F.lit(0.0).alias("backward")).unionByName(
        links.select(F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0.0).alias("forward"),
                     (F.col("n") / F.col("back")).alias("backward")))
    steps = materialize(steps, "steps", folder)
    # Ranks only grow: each round adds what has moved one link further from the seeds.
    ranks = materialize(seeds.select("host", F.lit(0.0).alias("trust"), F.lit(0.0).alias("distrust"), F.col("trust").alias(
        "new_trust"), F.col("distrust").alias("new_distrust")), "ranks0", folder)
    rounds = 0
    while not ranks.where(_grew("trust") | _grew("distrust")).isEmpty():
        rounds += 1
        moved = steps.join(ranks.where("new_trust > 0 or new_distrust > 0"), "host").groupBy(F.col("to").alias("host")).agg(
            (F.sum(F.col("new_trust") * F.col("forward")) * damping).alias("trust"),
            (F.sum(F.col("new_distrust") * F.col("backward")) * damping).alias("distrust"))
        moved = moved.withColumns({"new_trust": F.col("trust"), "new_distrust": F.col("distrust")})
        earlier = ranks.withColumns({"new_trust": F.lit(0.0), "new_distrust": F.lit(0.0)})
        ranks = materialize(earlier.unionByName(moved).groupBy("host").agg(
            *[F.sum(c).alias(c) for c in ranks.columns if c != "host"]), f"ranks{rounds}", folder)
    return ranks.select("host", "trust", "distrust")


def judge_urls(pages: DataFrame, rules: list[Rule] = RULES, block_share: float = BLOCK_SHARE,
               id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    The longest rule that fits a url decides.  Other urls are judged by their
    host: it is blocked if distrust makes up more than ``block_share`` of its
    trust and distrust.  Every host passes these on in proportion to its pages
    that rules allow or block.  For its own other pages that start counts only if
    rules allow, or block, more than half of the host: a rule for a small part
    says nothing about the rest.  What comes back to a host over links to others
    does count.  Hosts that no trust or distrust reaches are allowed, as are urls
    without a host.  Null urls have no host, null pages no links.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"), F.col(html_col).alias("html"))
    judged = rows.select("page_id", "host", "path", _first_fitting(rules, lambda r: r.host + r.path).alias("rule"),
                         _first_fitting(rules, lambda r: "allow" if r.allow else "block").alias("decided"))
    seeds = judged.groupBy("host").agg(F.avg((F.coalesce("decided", F.lit("")) == "allow").cast("double")).alias("trust"),
                                       F.avg((F.coalesce("decided", F.lit("")) == "block").cast("double")).alias("distrust"))
    seeds = materialize(seeds.where("host != '' and (trust > 0 or distrust > 0)"), "seeds")
    ranks = spread_trust(host_links(rows), seeds).unionByName(
        seeds.where(F.greatest("trust", "distrust") > OWN_SHARE)).groupBy("host").agg(
        F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
    blocked = ranks.where(F.col("distrust") > block_share * (F.col("trust") + F.col("distrust"))).select(
        F.col("host").alias("_host"), F.lit("block").alias("by_host"))
    return judged.join(blocked, F.col("host") == F.col("_host"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decided", "by_host", F.lit("allow")).alias("verdict"))


def judge_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(read_table(spark, folder, "pages"))

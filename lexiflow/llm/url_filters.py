"""Allow and block lists for URLs, extended to unlisted hosts over the link graph.

Rules decide the URLs that they fit.  They also make their hosts seeds: trust
starts at hosts with allowed pages and follows links, since good sites seldom
link to bad ones; distrust starts at hosts with blocked pages and follows links
backwards, since who links to bad sites is suspect.  Both are personalised
PageRanks over the edges between hosts, and a host is blocked where distrust
outweighs trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lexiflow.llm.common import discard, join_values, stored
from lexiflow.session import read_table


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
DAMPING = 0.85
#: Share of distrust in a host's whole score above which it is blocked.
MAX_DISTRUST = 0.5
#: Propagation ends when a step moves less than this share of what the seeds hold.
TOLERANCE = 0.01
#: Groups that the links of one host are dealt to, so that no task meets all links of a hub.
_LINK_GROUPS = 1024
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*+=\s*+["']?+\s*+(?:https?:)?//([^/?#"'\s<>]++)"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty if it is null or has no ``://``."""
    part = lambda group: F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)([^?#]*)", group)
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (like ``example.org/es/``) and ``verdict``, or null.

    Of equally long rules, the one with the longer host wins, then a block.
    """
    ranked = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host), rule.verdict != "block"))
    fits = [((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path) for rule in ranked]
    found = [F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")) for rule in ranked]
    return F.coalesce(*[F.when(*pair) for pair in zip(fits, found)], F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links ``source``, ``target`` between different hosts, from the anchors in ``html``."""
    host, _ = url_parts(F.col("url"))
    targets = F.explode(F.array_distinct(F.regexp_extract_all(F.col("html").cast("string"), F.lit(_LINK), F.lit(1))))
    links = pages.select(host.alias("source"), targets.alias("target")).withColumn("target", F.translate("target", _UPPER, _LOWER))
    return links.where((F.col("source") != F.col("target")) & (F.col("source") != "")).distinct()


def propagated(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after passing the seeds' scores along ``links``.

    ``seeds`` has the same columns.  A host keeps its score and passes the share
    ``damping`` of it on in equal parts: trust to the hosts that it links to,
    distrust to those that link to it.
    """
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"))
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"))
    dealt = forward.union(backward).groupBy("kind", "host", F.pmod(F.xxhash64("to"), F.lit(_LINK_GROUPS)).alias("part"))
    groups = stored(dealt.agg(F.collect_list("to").alias("to")), "host-links")
    degrees = groups.groupBy("kind", "host").agg(F.sum(F.size("to")).alias("degree"))
    edges = stored(groups.join(degrees, ["kind", "host"]).select("kind", "host", "to", (damping / F.col("degree")).alias("share")), "host-links")
    discard(links.sparkSession, groups)

    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).cast("double").alias("score")) for kind in ("trust", "distrust")]))
    moving = stored(seeds.select("host", kinds.alias("of")).select("of.kind", "host", "of.score").where("score > 0"), "scores")
    total = moving
    started = left = moving.agg(F.sum("score")).first()[0] or 0.0
    while left > tolerance * started:
        passed = moving.join(edges, ["kind", "host"]).select("kind", F.explode("to").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        moving = stored(passed.groupBy("kind", "host").agg(F.sum("score").alias("score")), "scores")
        total = total.union(moving)
        left = moving.agg(F.sum("score")).first()[0] or 0.0
    score = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return total.groupBy("host").agg(score("trust"), score("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, max_distrust: float = MAX_DISTRUST) -> DataFrame:
    """``allow`` or ``block`` for the URL of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, the longest fitting ``rule`` and its
    ``verdict``.  URLs without a rule get their host's verdict: ``block`` if
    distrust makes up more than ``max_distrust`` of the host's score.  A host
    starts with the shares of its pages that rules allow and block; one that no
    seed reaches is allowed.  URLs that are null or lack ``://`` have an empty
    host, which links with nothing.  ``rules`` travel with the query plan, so
    there may be some hundreds.  Repeated rows stay, other columns are ignored,
    and an empty table gives no rows.
    """
    host, path = url_parts(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = split.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).select("page_id", "host", "path", "found.*")
    share = lambda verdict: F.avg(F.when(F.col("verdict") == verdict, 1.0).otherwise(0.0))
    hosts = stored(judged.groupBy("host").agg(F.count("*").alias("pages"), share("allow").alias("trust"), share("block").alias("distrust")), "hosts")
    scores = propagated(hosts.where("host <> ''").drop("pages"), host_links(pages))
    blocked = F.col("distrust") > max_distrust * (F.col("trust") + F.col("distrust"))
    verdicts = hosts.select("host", "pages").join(scores, "host", "left").select("host", "pages", F.when(blocked, "block").otherwise("allow").alias("of_host"))
    return join_values(judged, stored(verdicts, "host-verdicts"), "host", "pages").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "of_host").alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the URLs of the whole ``pages`` table."""
    return judge_urls(read_table(spark, data_dir, "pages"), RULES)

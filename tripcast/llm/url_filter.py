"""Judge page urls by rules, and by link-graph propagation where no rule fits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.storage import saved

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``action`` (allow or block) for a host with its subdomains, below a path."""

    action: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def apply_rules(hosts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule`` and ``action`` of the longest rule that fits ``host`` and ``path``.

    The rules are a configured list and become part of the expression.  Of two
    equally long rules, blocking wins.
    """
    ordered = sorted(rules, key=lambda r: (-len(str(r)), r.action != "block"))
    rule, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in reversed(ordered):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) \
            & F.col("path").startswith(r.path)
        rule = F.when(fits, F.lit(str(r))).otherwise(rule)
        action = F.when(fits, F.lit(r.action)).otherwise(action)
    return hosts.withColumn("rule", rule).withColumn("action", action)


def host_edges(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Host pairs (source, target): the hosts that a host's pages link to, but for itself.

    A pair counts once however many pages link.
    """
    named = F.array_distinct(F.regexp_extract_all(F.col(html), F.lit(_LINK), F.lit(1)))
    links = pages.select(url_host(F.col(url)).alias("source"), F.explode(named).alias("target"))
    return links.select("source", F.translate("target", _UPPER, _LOWER).alias("target")).where(
        "source != '' AND target != '' AND source != target").distinct()


def propagate(seeds: DataFrame, edges: DataFrame, damping: float = 0.85,
              rounds: int = 20) -> DataFrame:
    """Trust and distrust of each host by personalised PageRank.

    ``seeds`` has host, trusted and blocked, the weights a surfer starts with.  Trust
    follows links: a host passes it on in equal shares to all hosts it links to.
    Distrust goes against them, in equal shares to all hosts that link to the host.
    Each step passes on ``damping`` of a value; what reaches a host without links
    onwards ends there.  After ``rounds`` rounds at most ``damping ** rounds`` of the
    starting weights is outstanding.
    """
    flows = edges.select(F.col("source").alias("host"), F.col("target").alias("to"), F.lit(1).alias("along")).unionByName(
        edges.select(F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0).alias("along")))
    names = seeds.select("host").unionByName(flows.select("host")).distinct()
    base = saved(names.join(seeds, "host", "left").na.fill(0.0, ["trusted", "blocked"]), "host-seeds")
    degree = flows.groupBy("host", "along").agg(F.count(F.lit(1)).alias("links"))
    flows = saved(flows.join(degree, ["host", "along"]), "host-links")
    start = (1 - damping) * F.col("trusted"), (1 - damping) * F.col("blocked")
    ranks = base.select("host", start[0].alias("trust"), start[1].alias("distrust"))
    for n in range(1, rounds + 1):
        share = F.lit(damping) / F.col("links")
        passed = ranks.join(flows, "host").groupBy(F.col("to").alias("host")).agg(
            F.sum(F.when(F.col("along") == 1, F.col("trust") * share).otherwise(0.0)).alias("_t"),
            F.sum(F.when(F.col("along") == 0, F.col("distrust") * share).otherwise(0.0)).alias("_d"))
        ranks = base.join(passed, "host", "left").select(
            "host", (start[0] + F.coalesce("_t", F.lit(0.0))).alias("trust"),
            (start[1] + F.coalesce("_d", F.lit(0.0))).alias("distrust"))
        if n % 5 == 0 or n == rounds:
            ranks = saved(ranks, "host-ranks")  # keeps the plan short
    return ranks


def judge_urls(pages: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url",
               html: str = "html", block_above: float = 0.5) -> DataFrame:
    """A verdict for every page url: its rule's, else its host's by propagation.

    A host is a trusted or blocked seed if rules allow or block more than half of its
    pages, where an empty path counts as ``/``.  A host is blocked when distrust makes up
    more than ``block_above`` of its trust and distrust together.  Both shrink alike as
    the graph grows, so the share does not.  A host that neither reaches is allowed.

    A null url, or one without ``://``, has an empty host and path, fits no rule and
    is allowed; a null html has no links.  Rows are kept as they are, repeated ones
    too, and an empty table gives none.  Other columns are not read, whatever their names.
    """
    parsed = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"),
                          url_path(F.col(url)).alias("path"))
    judged = apply_rules(parsed, rules)

    def seed(action: str) -> Column:
        share = F.avg(F.when(F.col("action") == action, 1.0).otherwise(0.0))
        return F.when(share > 0.5, 1.0).otherwise(0.0)

    root = F.when(F.col("path") == "", "/").otherwise(F.col("path"))
    seeds = saved(apply_rules(parsed.withColumn("path", root), rules).where("host != ''").groupBy("host").agg(
        seed("allow").alias("trusted"), seed("block").alias("blocked")), "url-seeds")
    ranks = propagate(seeds, host_edges(pages, url, html))
    suspect = F.col("distrust") > block_above * (F.col("trust") + F.col("distrust"))
    verdict = F.coalesce("action", F.when(suspect, "block").otherwise("allow"))
    return judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")

"""URL verdicts from listed rules and, elsewhere, from the link graph of hosts.

Listed rules (a host and a path) decide the URLs they fit.  Hosts beyond the
list are judged by their links: trust spreads from hosts with allowed pages
along links (a trusted page seldom links to spam), distrust spreads from hosts
with blocked pages against links (who links to spam is suspect).  Both are
personalised PageRanks over host edges; a host whose distrust exceeds its
trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowfit.llm.common import saved

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
# Domains under which anyone can register: second-level ones of countries, and hosting services.
SHARED = (r"\.((ac|co|com|edu|gob|gouv|gov|go|ltd|me|mil|ne|net|nom|or|org|plc|sch)\.[a-z]{2}"
          r"|(blogspot|wordpress|tumblr|weebly|wixsite|herokuapp|netlify|vercel)\.(com|app)|(github|gitlab)\.io)(:\d*)?$")
ROUNDS_BETWEEN_SAVES = 5


class Rule(NamedTuple):
    """``verdict`` (allow or block) for URLs of ``host`` and its subdomains
    whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def apply_rules(rules: Sequence[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest fitting rule as text and its verdict; null if none fits."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _parent_edges(host: Column) -> Column:
    """Edges from a host to its parent domain, from there to the next and so on
    down to the registered domain, and back.  Numeric addresses have no parents."""
    labels = F.split(host, r"\.")
    name = lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    edge = lambda source, target: F.struct(source.alias("source"), target.alias("target"))
    registered = F.when(host.rlike(SHARED), 3).otherwise(2)
    return F.when((F.size(labels) > registered) & ~host.rlike(r"\.\d+(:\d*)?$"), F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(labels) - registered),
        lambda i: F.array(edge(name(i), name(i + 1)), edge(name(i + 1), name(i)))))).otherwise(F.array())


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct links between different hosts (``source``, ``target``): those
    of the pages (``host``, ``html``), and between each host, with or without
    pages, and all its parent domains, which answer for it, both ways."""
    links = (pages.where(F.col("host") != "")
             .select(F.col("host").alias("source"), F.explode(F.array_distinct(F.concat(
                 F.array("host"), F.coalesce(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), F.array()))))
                 .alias("target"))
             .select("source", lower_ascii(F.col("target")).alias("target")).distinct())
    return (links.select(F.explode(F.concat(F.array(F.struct("source", "target")), _parent_edges(F.col("source")),
                                            _parent_edges(F.col("target")))).alias("edge"))
            .select("edge.*").where(F.col("source") != F.col("target")).distinct())


def host_scores(seeds: DataFrame, edges: DataFrame, damping: float = 0.85, rounds: int = 15) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` from ``seeds`` (the same columns).

    A host passes its trust on in equal parts along its links, and its
    distrust in equal parts to the hosts that link to it.
    """
    out = edges.groupBy("source").agg((1 / F.count(F.lit(1))).alias("out"))
    into = edges.groupBy("target").agg((1 / F.count(F.lit(1))).alias("in"))
    flows = saved(edges.join(out, "source").select(
        F.col("source").alias("host"), F.col("target").alias("to"), F.col("out").alias("t"), F.lit(0.0).alias("d"))
        .unionByName(edges.join(into, "target").select(
            F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0.0).alias("t"), F.col("in").alias("d"))))
    scores = seeds
    start = seeds.select(
        "host", ((1 - damping) * F.col("trust")).alias("trust"), ((1 - damping) * F.col("distrust")).alias("distrust"))
    for done in range(1, rounds + 1):
        passed = scores.join(flows, "host").select(
            F.col("to").alias("host"), (damping * F.col("trust") * F.col("t")).alias("trust"),
            (damping * F.col("distrust") * F.col("d")).alias("distrust"))
        scores = passed.unionByName(start).groupBy("host").agg(
            F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if done % ROUNDS_BETWEEN_SAVES == 0 or done == rounds:
            scores = saved(scores)
    return scores


def url_verdicts(pages: DataFrame, rules: Sequence[Rule], threshold: float = 1.0,
                 least_distrust: float = 0.001) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row
    of ``pages`` (``page_id``, ``url``, ``html``).

    A host is blocked if its distrust exceeds ``threshold`` times its trust and
    reaches ``least_distrust``, in blocked pages; less than that says nothing.
    Hosts that neither reaches, and URLs without a host, are allowed.  A null
    URL has an empty host and path; null HTML has no links.
    """
    part = lambda n: F.coalesce(F.regexp_extract("url", URL, n), F.lit(""))
    urls = pages.select("page_id", "html", lower_ascii(part(1)).alias("host"), part(2).alias("path"))
    rule, listed = apply_rules(rules, F.col("host"), F.col("path"))
    judged = urls.select("page_id", "host", "path", rule.alias("rule"), listed.alias("listed"))
    seeds = saved(judged.where(F.col("host") != "").groupBy("host").agg(
        F.count_if(F.col("listed") == "allow").cast("double").alias("trust"),
        F.count_if(F.col("listed") == "block").cast("double").alias("distrust")))
    blocked = (host_scores(seeds, saved(host_edges(urls.select("host", "html"))))
               .where((F.col("distrust") > threshold * F.col("trust")) & (F.col("distrust") >= least_distrust))
               .select("host", F.lit("block").alias("by_links")))
    return judged.join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "by_links", F.lit("allow")).alias("verdict"))

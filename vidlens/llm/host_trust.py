"""URL verdicts from host rules and from trust spread over the link graph.

A page that a rule fits gets the rule's verdict. For the others, personalised
PageRank spreads trust from allowed hosts along links and distrust from blocked
hosts against them (who links to a blocked host is suspect), and the host is
blocked where distrust outweighs trust. Everything is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlens.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# The host of every absolute link in a page's markup.
LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Host of a URL with ASCII letters lower-cased; empty without ``://`` and for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty without ``://`` and for null."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest fitting rule, null where none fits.

    A rule is (verdict, ``host/path``); it fits the host and its subdomains when
    the path starts with the rule's.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return found, verdict


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links between different hosts with their number: src, dst, links."""
    linked = F.regexp_extract_all(F.col(html), F.lit(LINKED_HOST), F.lit(1))
    return (pages.select(url_host(F.col(url)).alias("src"), F.explode(linked).alias("to"))
            .select("src", F.translate("to", UPPER, LOWER).alias("dst"))
            .where("src != '' and src != dst").groupBy("src", "dst").agg(F.count("*").alias("links")))


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Personalised PageRank of trust and reversed distrust: host, trust, distrust.

    ``seeds`` (host, trust, distrust) holds each host's own share. Trust follows a
    link in proportion to the source's links, distrust goes back in proportion to
    the target's. Rounds end when no host's score changes by more than ``tolerance`` of
    itself, so also small scores arrive, however long the chain of links and however
    many other hosts there are. Each round is stored in the shared checkpoint folder.
    """
    links = cut_lineage(links)
    out = links.groupBy("src").agg(F.sum("links").alias("all_out"))
    back = links.groupBy("dst").agg(F.sum("links").alias("all_in"))
    arcs = links.join(out, "src").join(back, "dst")
    # One table of arcs in both directions, so that a round is one join and one sum.
    arcs = cut_lineage(
        arcs.select(F.col("src").alias("host"), F.col("dst").alias("to"),
                    (F.col("links") / F.col("all_out")).alias("trust_share"), F.lit(0.0).alias("distrust_share"))
        .unionByName(arcs.select(F.col("dst").alias("host"), F.col("src").alias("to"), F.lit(0.0).alias("trust_share"),
                                 (F.col("links") / F.col("all_in")).alias("distrust_share"))))
    own = cut_lineage(seeds.select("host", (F.col("trust") * (1 - damping)).alias("trust"),
                                   (F.col("distrust") * (1 - damping)).alias("distrust")))
    scores = own
    while True:
        passed = scores.join(arcs, "host").select(
            F.col("to").alias("host"), (F.col("trust") * F.col("trust_share") * damping).alias("trust"),
            (F.col("distrust") * F.col("distrust_share") * damping).alias("distrust"),
            F.lit(0.0).alias("old_trust"), F.lit(0.0).alias("old_distrust"))
        none = [F.lit(0.0).alias(c) for c in ("trust", "distrust")]
        last = scores.select("host", *none, F.col("trust").alias("old_trust"), F.col("distrust").alias("old_distrust"))
        kept = own.select("host", "trust", "distrust", F.lit(0.0).alias("old_trust"), F.lit(0.0).alias("old_distrust"))
        summed = cut_lineage(reduce(DataFrame.unionByName, [kept, passed, last]).groupBy("host").agg(
            *[F.sum(c).alias(c) for c in ("trust", "distrust", "old_trust", "old_distrust")]))
        scores = summed.select("host", "trust", "distrust")
        moved = [F.abs(F.col(c) - F.col(f"old_{c}")) > tolerance * F.col(c) for c in ("trust", "distrust")]
        if summed.where(moved[0] | moved[1]).isEmpty():
            return scores


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], page_id: str = "page_id", url: str = "url",
               html: str = "html", threshold: float = 0.0) -> DataFrame:
    """Host, path, fitting rule and verdict (allow or block) of every page.

    A host is a seed of trust (distrust) if rules allow (block) most of its pages.
    Pages without a rule are blocked if their host's distrust exceeds its trust by
    more than ``threshold``; hosts that no seed reaches are allowed, and so are
    pages without a host. Repeated rows are judged each on its own.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    rule, says = longest_rule(F.col("host"), F.col("path"), rules)
    parts = pages.select(F.col(page_id), host.alias("host"), path.alias("path"))
    judged = parts.select(page_id, "host", "path", rule.alias("rule"), says.alias("rule_verdict"))
    share = lambda verdict: F.avg(F.when(F.col("rule_verdict") == verdict, 1.0).otherwise(0.0))
    seeds = (judged.where("host != ''").groupBy("host").agg(share("allow").alias("a"), share("block").alias("b"))
             .select("host", (F.col("a") > 0.5).cast("double").alias("trust"),
                     (F.col("b") > 0.5).cast("double").alias("distrust")))
    blocked = (spread_trust(seeds, host_links(pages, url, html))
               .where(F.col("distrust") - F.col("trust") > threshold).select("host", F.lit(True).alias("suspect")))
    verdict = F.coalesce("rule_verdict", F.when(F.col("suspect"), "block").otherwise("allow"))
    return judged.join(blocked, "host", "left").select(page_id, "host", "path", "rule", verdict.alias("verdict"))

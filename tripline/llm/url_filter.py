"""Verdicts on web pages by host and path rules, and by the links between hosts where no rule fits.

Trust starts from the hosts of allowed pages and follows links; distrust
starts from the hosts of blocked pages and follows links backwards, to those
who link there.  Both are personalised PageRanks over the graph of hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.storage import stored

#: Steps of propagation between two looks at how much the scores still change.
STEPS = 8
#: (allow or block, host and path)
Rule = tuple[str, str]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands after the first :// up to /, ?, # or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(verdict, rule) of the longest rule that fits, or null.

    A rule fits its host and all subdomains, if the path starts with the
    rule's.  Of equally long ones the first in alphabetical order wins.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1], r[0])):
        name, slash, start = rule.partition("/")
        right_host = (host == name) | F.endswith(host, F.lit("." + name))
        fits.append(F.when(right_host & F.startswith(path, F.lit(slash + start)), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict:string,rule:string>"))


def host_links(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """(source, target, links) between different hosts, from the absolute links in each page."""
    targets = F.regexp_extract_all(html_col, F.lit(r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""), F.lit(1))
    found = pages.select(host_of(F.col(url_col)).alias("source"), F.explode(targets).alias("link"))
    found = found.select("source", host_of(F.when(F.startswith("link", F.lit("//")), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))).alias("target"))
    return found.where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("links"))


def propagate(links: DataFrame, seeds: DataFrame, tolerance: float = 1e-3, follow: float = 0.85) -> DataFrame:
    """(kind, host, score): personalised PageRank of each kind of seed, once it has settled.

    links: (kind, source, target, links); seeds: (kind, host, score), whose
    scores add up to 1 for each kind.  Each step passes `follow` of a host's
    score on, in proportion to its links.  Steps are repeated until STEPS of
    them change the scores by no more than `tolerance` in all and reach no
    further host, so every host that a seed leads to has a score.
    """
    out = links.groupBy("kind", "source").agg(F.sum("links").alias("total"))
    shares = stored(links.join(out, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (follow * F.col("links") / F.col("total")).alias("share")), "shares")
    start = seeds.select("kind", "host", ((1 - follow) * F.col("score")).alias("score"))
    before = seeds
    while True:
        ranks = before
        for _ in range(STEPS):
            passed = ranks.join(shares, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share")).alias("score"))
            ranks = start.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        ranks = stored(ranks, "ranks")
        both = ranks.select("kind", "host", "score", F.lit(1).alias("new")).union(before.select("kind", "host", -F.col("score"), F.lit(0)))
        changes = both.groupBy("kind", "host").agg(F.abs(F.sum("score")).alias("change"), F.min("new").alias("new"))
        change, reached = changes.agg(F.coalesce(F.sum("change"), F.lit(0.0)), F.count_if(F.col("new") == 1)).first()
        if change <= tolerance and not reached:
            return ranks
        before = ranks


def judge_pages(pages: DataFrame, rules: Sequence[Rule], max_distrust: float = 2.0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id_col, host, path, rule, verdict, trust, distrust) for every page.

    The longest rule that fits decides.  Without one, a page is blocked if
    the distrust of its host is more than max_distrust times its trust, and
    allowed otherwise, so also where no links tell anything.  A null url, or
    one without ://, has an empty host and path.  Repeated rows are judged
    each.
    """
    url = F.col(url_col)
    judged = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = stored(judged.select("*", longest_rule(F.col("host"), F.col("path"), rules).alias("r")), "judged")
    counts = judged.where("r is not null and host <> ''").groupBy(F.col("r.verdict").alias("kind"), "host").agg(F.count("*").alias("pages"))
    totals = counts.groupBy("kind").agg(F.sum("pages").alias("total"))
    seeds = stored(counts.join(totals, "kind").select("kind", "host", (F.col("pages") / F.col("total")).alias("score")), "seeds")
    links = stored(host_links(pages, url_col, html_col), "links")
    both = links.select(F.lit("allow").alias("kind"), "source", "target", "links").union(links.select(F.lit("block"), "target", "source", "links"))
    ranks = propagate(both, seeds).groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(name)
                                                          for kind, name in (("allow", "trust"), ("block", "distrust"))])
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    by_links = F.when(distrust > max_distrust * trust, "block").otherwise("allow")
    return judged.join(stored(ranks, "ranks"), "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "r.rule", F.coalesce("r.verdict", by_links).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))

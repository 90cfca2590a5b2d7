"""Judges pages by url rules and, where no rule fits, by the trust that links carry to their host.

Hosts form a graph with an edge wherever a page of one host links to another. Trust starts
at the hosts that allow rules name and flows along links (personalised PageRank); distrust
starts at hosts that block rules name and flows against them, so that a host linking to
blocked ones is distrusted. A host that receives more distrust than trust is blocked. What a
host starts with doesn't count for it: rules often block one section of a site only.

Everything runs as DataFrame operations. A null url, or one without ``://``, has an empty
host and path; such a page fits no rule and is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normspark.operators.partitioning import materialize

# (verdict, host and path prefix). The host also stands for its subdomains.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
# Differences below this are rounding.
MARGIN = 1e-12
# Scores are final when a step moves less than this in all; with this damping, 170 steps at most.
TOLERANCE = 1e-12
# Steps between checkpoints, which keep the plan short.
STEPS_PER_CHECKPOINT = 4


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct (verdict, rule); null where none does."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct host pairs ``src`` to ``dst`` with the number of links between them.

    Links are absolute urls in ``href`` attributes, with or without a scheme. Links within
    a host carry nothing between hosts and are left out.
    """
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?((?:https?:)?//[^/?#"'\s>]+)"""))
    found = pages.select(host_of(F.col("url")).alias("src"), F.explode(targets).alias("to"))
    dst = F.translate(F.regexp_extract("to", "//(.*)$", 1), UPPER, LOWER)
    return found.select("src", dst.alias("dst")).where("src <> '' and dst <> '' and src <> dst").groupBy("src", "dst").count()


def spread_score(links: DataFrame, seeds: DataFrame, source: str, target: str) -> DataFrame:
    """Personalised PageRank: ``host`` and ``score``, flowing from ``source`` to ``target`` of each link.

    ``seeds`` holds each starting ``host`` with its share ``seed``; the shares add up to 1.
    Steps repeat until hardly anything is left to flow, however far that is from the seeds.
    """
    out = links.groupBy(source).agg(F.sum("count").alias("total"))
    edges = materialize(
        links.join(out, source).select(F.col(source).alias("a"), F.col(target).alias("b"), (F.col("count") / F.col("total")).alias("w"))
    )
    start = (1 - DAMPING) * F.col("seed")
    scores, step = seeds.select("host", start.alias("score"), start.alias("flow")), 0
    while True:
        # What reached a host in the last step flows on; the score is all that ever reached it.
        moved = edges.join(scores, edges.a == scores.host).select(F.col("b").alias("host"), (DAMPING * F.col("w") * F.col("flow")).alias("flow"))
        held = scores.select("host", "score", F.lit(0.0).alias("flow"))
        scores = held.unionByName(moved.withColumn("score", F.col("flow"))).groupBy("host").agg(
            F.sum("score").alias("score"), F.sum("flow").alias("flow")
        )
        step += 1
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
            if (scores.agg(F.sum("flow")).first()[0] or 0) < TOLERANCE:
                return scores.select("host", "score")


def judge_hosts(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``host``, ``trust``, ``distrust`` and the verdict of every host with a page."""
    ruled = fitting_rule(host_of(F.col("url")), path_of(F.col("url")), rules)
    marks = pages.select(host_of(F.col("url")).alias("host"), ruled["verdict"].alias("verdict")).groupBy("host").agg(
        F.count(F.when(F.col("verdict") == "allow", 1)).alias("allowed"),
        F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked"),
    )
    hosts = materialize(marks)
    links = materialize(host_links(pages))

    totals = hosts.agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).first()

    def received(mark: str, source: str, target: str, name: str) -> DataFrame:
        seeds = hosts.where(F.col(mark) > 0).select("host", (F.col(mark) / F.lit(totals[mark] or 1)).alias("seed"))
        scores = spread_score(links, seeds, source, target).join(seeds, "host", "left")
        return scores.select("host", (F.col("score") - (1 - DAMPING) * F.coalesce("seed", F.lit(0.0))).alias(name))

    trust, distrust = received("allowed", "src", "dst", "trust"), received("blocked", "dst", "src", "distrust")
    scored = hosts.select("host").join(trust, "host", "left").join(distrust, "host", "left").fillna(0.0, ["trust", "distrust"])
    blocked = F.col("distrust") > F.col("trust") + MARGIN
    return scored.withColumn("verdict", F.when(blocked, "block").otherwise("allow"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the fitting ``rule`` and the ``verdict`` of every page.

    The host's trust and distrust follow. Repeated pages stay separate rows.
    """
    url = F.col("url")
    own = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    own = own.withColumn("ruled", fitting_rule(F.col("host"), F.col("path"), rules))
    hosts = judge_hosts(pages, rules).withColumnRenamed("verdict", "host_verdict")
    return own.join(hosts, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", "host_verdict", F.lit("allow")).alias("verdict"),
        "trust",
        "distrust",
    )

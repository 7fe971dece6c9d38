"""URL filter: fixed rules, and PageRank from the hosts that they decide.

Pages that a rule decides make their hosts seeds.  Trust is the personalised
PageRank of the allowed seeds along the links; distrust is that of the blocked
seeds against the links, since a host that links to blocked ones is suspect.
Each is set against the PageRank from all hosts on the same links: what counts is
the part of a host's rank that began at seeds.  It lies between 0 and 1 however
many seeds, hosts or links there are.  Where no rule decides, a page is blocked
if its host's distrust exceeds both its trust and a threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.text import filled
from lamina.session import Scratch
from lamina.sources.tables import read_table

#: (host, path, verdict): a rule fits its host, all subdomains, and paths that start with its own.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; empty without it."""
    return ascii_lower(F.regexp_extract(filled(url), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(filled(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = lambda r: ((host == r[0]) | host.endswith("." + r[0])) & path.startswith(r[1])
    value = lambda r: F.struct(F.lit(r[0] + r[1]).alias("rule"), F.lit(r[2]).alias("verdict"))
    return reduce(lambda case, r: case.when(fits(r), value(r)), ordered[1:], F.when(fits(ordered[0]), value(ordered[0])))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and their number
    ``n``.  ``pages`` has ``host`` and ``html``; relative links stay on their
    host and do not count."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?((?:https?:)?//[^\s"'>/?#]+)"""), F.lit(1))
    target = ascii_lower(F.regexp_replace(F.col("link"), "^[^/]*//", ""))
    return (pages.select(F.col("host").alias("source"), F.explode(links).alias("link"))
            .select("source", target.alias("target")).where("source != '' and source != target")
            .groupBy("source", "target").agg(F.count("*").alias("n")))


def page_ranks(edges: DataFrame, start: DataFrame, scratch: Scratch, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """PageRank from seeds and from all hosts: ``way``, ``host``, ``seed``,
    ``from_seeds`` and ``from_all``.

    ``start`` has ``way``, ``host`` and ``seed`` (its weight as a seed, at most
    1; as one of all hosts it weighs 1).  ``edges`` has ``way``, ``source``,
    ``target`` and ``share``; several graphs are ranked at once, one for each
    ``way``.  Each step passes ``damping`` of the ranks on.  Steps end when no
    rank grows by more than ``tolerance`` of itself, which ``damping`` guarantees.
    """
    ranks, step, growth = scratch.save(start.withColumns({"from_seeds": F.col("seed"), "from_all": F.lit(1.0), "growth": F.lit(1.0)}), "ranks-0"), 0, 1.0
    while growth > tolerance:
        step += 1
        passed = (edges.join(ranks.withColumnRenamed("host", "source"), ["way", "source"]).groupBy("way", F.col("target").alias("host"))
                  .agg(F.sum(F.col("share") * F.col("from_seeds")).alias("s"), F.sum(F.col("share") * F.col("from_all")).alias("a")))
        now = F.lit(1.0) + damping * F.coalesce("a", F.lit(0.0))
        ranks = scratch.save(ranks.join(passed, ["way", "host"], "left").select(
            "way", "host", "seed", (F.col("seed") + damping * F.coalesce("s", F.lit(0.0))).alias("from_seeds"), now.alias("from_all"),
            (1 - F.col("from_all") / now).alias("growth")), f"ranks-{step}")
        scratch.drop(f"ranks-{step - 1}")
        growth = ranks.agg(F.max("growth")).first()[0] or 0.0
    return ranks.drop("growth")


def judged_hosts(pages: DataFrame, scratch: Scratch, threshold: float = 0.5, damping: float = 0.85) -> DataFrame:
    """``host``, ``trust``, ``distrust`` and ``blocked``.

    ``pages`` has ``host``, ``html`` and ``verdict`` (of a rule, or null).
    A host weighs as a seed by the share of its pages that rules decide; for the
    rest of its pages counts which part of the rank it gets over links comes
    from seeds.  A host whose distrust exceeds its trust and ``threshold`` is
    blocked.
    """
    share = lambda verdict: F.avg((F.coalesce("verdict", F.lit("")) == verdict).cast("double")).alias(verdict)
    hosts = scratch.save(pages.groupBy("host").agg(share("allow"), share("block")), "hosts")
    links = scratch.save(host_links(pages), "links")

    def graph(way: str, source: str, target: str) -> DataFrame:
        sums = links.groupBy(F.col(source).alias("source")).agg(F.sum("n").alias("all"))
        return links.select(F.col(source).alias("source"), F.col(target).alias("target"), "n").join(sums, "source").select(
            F.lit(way).alias("way"), "source", "target", (F.col("n") / F.col("all")).alias("share"))

    edges = scratch.save(graph("trust", "source", "target").unionByName(graph("distrust", "target", "source")), "edges")
    # Hosts that are only linked to are part of the graph as well.
    known = hosts.unionByName(links.select(F.col("target").alias("host")).distinct().join(hosts, "host", "left_anti")
                              .select("host", F.lit(0.0).alias("allow"), F.lit(0.0).alias("block"))).where("host is not null")
    start = known.select("host", F.explode(F.create_map(F.lit("trust"), "allow", F.lit("distrust"), "block")).alias("way", "seed"))
    ranks = page_ranks(edges, start.select("way", "host", "seed"), scratch, damping)
    part = F.coalesce(F.try_divide(F.col("from_seeds") - F.col("seed"), F.col("from_all") - 1), F.lit(0.0))
    parts = ranks.groupBy("host").agg(*[F.max(F.when(F.col("way") == way, part)).alias(f"{way}_part") for way in ("trust", "distrust")])
    open_share = 1 - F.col("allow") - F.col("block")
    score = lambda seed, way: (F.col(seed) + open_share * F.coalesce(f"{way}_part", F.lit(0.0))).alias(way)
    return hosts.join(parts, "host", "left").select("host", score("allow", "trust"), score("block", "distrust")).withColumn(
        "blocked", (F.col("distrust") > F.col("trust")) & (F.col("distrust") > threshold))


def filtered_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for the URL of every row of ``pages``; a null URL, or one
    without ``://``, has an empty host and is judged like any host."""
    pages = read_table(spark, root, "pages")
    scratch = Scratch(spark, "url-filter")
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    parts = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path")))
    hosts = judged_hosts(parts.select("host", "html", "fit.verdict"), scratch).select("host", "blocked")
    spread = F.when(F.col("blocked") & (F.col("host") != ""), "block").otherwise("allow")
    return parts.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", spread).alias("verdict"))

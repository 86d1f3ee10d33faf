"""Allow and block web pages by rules, and carry decisions over redirects and canonical links.

A rule covers a host with its subdomains and the paths that begin with its own; the longest rule
decides.  Pages without a rule take the decision of their equivalents: all addresses that
redirects or canonical links connect, directly or over others, form a component.  A component with an
address that a rule allows is allowed, else one with a blocked address is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobgov.llm.common import UPPER, LOWER, stored
from jobgov.operators.graph import connected_components


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


#: A link element with rel=canonical, or a refresh that names another address.
TAGS = r"(?is)(<link\b[^>]*>|<meta\b[^>]*>)"
CANONICAL = r"""(?is)\brel\s*=\s*["']?canonical\b"""
REFRESH = r"""(?is)\bhttp-equiv\s*=\s*["']?refresh\b"""
HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
TARGET = r"""(?is)\bcontent\s*=\s*["']?[^"'>]*?url\s*=\s*([^"'\s>]+)"""


def host(url: Column) -> Column:
    """The host after the first ``://``, A-Z in lower case; empty without one."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ruled(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The struct (rule, verdict) of the longest rule that fits, or null."""
    longest = sorted(rules, key=lambda r: (-len(r.host) - len(r.path), -len(r.host), r.verdict))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in longest]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _address(url: Column) -> Column:
    """One name for all spellings of an address: without scheme and fragment."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.concat(host(url), F.when(path(url) == "", "/").otherwise(path(url)), query)


def link_edges(pages: DataFrame) -> DataFrame:
    """Edges (src, dst) from every page's url to where its canonical link or refresh points."""
    tag = F.col("tag")
    target = (F.when(tag.rlike(CANONICAL), F.regexp_extract(tag, HREF, 1))
              .when(tag.rlike(REFRESH), F.regexp_extract(tag, TARGET, 1)))
    target = F.regexp_replace(target, "&amp;", "&")
    root = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(path(F.col("url")), r"(?s)^(.*/)", 1)
    absolute = (F.when(target.contains("://"), target)
                .when(target.startswith("//"), F.concat(F.lit("http:"), target))
                .when(target.startswith("/"), F.concat(root, target))
                .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), target)))
    return (pages.where(F.col("url").contains("://"))
            .select("url", F.explode(F.regexp_extract_all("html", F.lit(TAGS), F.lit(1))).alias("tag"))
            .select("url", target.alias("target"), absolute.alias("to")).where("target <> ''")
            .select(F.col("url").alias("src"), F.col("to").alias("dst")))


def judge(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """Every page as (page_id, host, path, rule, verdict).

    ``redirects`` may add edges (src, dst) between urls to those in the pages' html.  A rule's
    verdict stands for its pages; others take their component's, and 'allow' without any.
    Null urls have an empty host and path and are allowed; repeated rows give repeated results.
    """
    edges = link_edges(pages)
    edges = edges.unionByName(redirects.select("src", "dst")) if redirects is not None else edges
    edges = stored(edges.select(_address(F.col("src")).alias("src"), _address(F.col("dst")).alias("dst"))
                   .where("src <> dst").distinct())
    own = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                       _address(F.col("url")).alias("node"))
    own = own.withColumn("own", ruled(F.col("host"), F.col("path"), rules))
    if edges.isEmpty():
        return own.select("page_id", "host", "path", "own.rule", F.coalesce("own.verdict", F.lit("allow")).alias("verdict"))
    found = stored(connected_components(edges).select("node", "component"))
    at = F.concat(F.lit("http://"), F.col("node"))
    decided = (found.withColumn("verdict", ruled(host(at), path(at), rules)["verdict"])
               .groupBy("component").agg(F.min("verdict").alias("shared")))  # 'allow' comes before 'block'
    aliases = found.join(decided.where("shared = 'block'"), "component").select("node", "shared")
    return own.join(aliases, "node", "left").select(
        "page_id", "host", "path", "own.rule",
        F.coalesce("own.verdict", "shared", F.lit("allow")).alias("verdict"))

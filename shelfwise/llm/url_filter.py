"""Judge URLs by host and path rules, then by a list of blocked URLs.

A blocked Bloom filter of the listed URLs' canonical forms (64-bit blocks, one
row per block) clears almost every other URL without touching the list; only
possible hits go on to an exact join, which removes the filter's false
positives. The filter has full strength up to some 2 million listed URLs. With
longer lists more pages reach the exact join, and the verdicts stay the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import bloom
from shelfwise.session import WorkTables


class Rule(NamedTuple):
    """A host with all its subdomains, the start of the path, and the verdict there."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
# Query parameters that name the visitor's way to the page, not the page.
TRACKING = r"^(utm_[^=]*|ref|gclid|fbclid)(=.*)?$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for all URLs of a page; null without a host.

    Leaves out the scheme, ``www.`` and ``m.``, the fragment, tracking
    parameters, a last slash and ``.html``; the other parameters are sorted.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.sort_array(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    page = F.regexp_replace(path_of(url), r"(/+|\.html?)$", "")
    form = F.concat(host, page, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&")))
                    .otherwise(""))
    return F.when(host != "", form)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The longest rule that fits, as struct (rule, verdict); null without one."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
             F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in longest_first]
    return reduce(lambda found, fit: found.when(*fit), fits[1:], F.when(*fits[0]))


def blocked_pages(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """``pages`` with ``listed`` true where its ``canonical`` URL is in the list.

    ``listed`` has one column ``canonical``; nulls in it match nothing, repeats
    count once.
    """
    tables = WorkTables(pages.sparkSession, "urls")
    urls = tables.save(listed.select("canonical").filter("canonical is not null").distinct(), "listed")
    probed = bloom.probe(pages, "canonical", bloom.build(urls, "canonical"))
    clear = probed.filter(~F.col("maybe")).withColumn("listed", F.lit(False))
    hits = (probed.filter("maybe").join(urls.withColumn("listed", F.lit(True)), "canonical", "left")
            .withColumn("listed", F.coalesce("listed", F.lit(False))))
    return clear.unionByName(hits).drop("maybe")


def judge(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Verdict on every page: (page_id, host, path, rule, verdict, listed).

    The longest fitting rule decides; without one, a listed URL is blocked and
    any other allowed. A null URL, or one without ``://``, has an empty host
    and path and is allowed.
    """
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                         canonical(url).alias("canonical"))
    found = blocked_pages(parts, listed).withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return found.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                        F.coalesce("fit.verdict", by_list).alias("verdict"), "listed")

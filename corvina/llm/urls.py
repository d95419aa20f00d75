"""Judging URLs by rules and by exact membership of their host in a block list.

The block list is held as a cascade of Bloom filters. The first level encodes
the listed hosts; the second those unlisted hosts of the corpus that the first
takes for listed; the third the listed hosts that the second catches; and so
on until nobody is mistaken. As the cascade is built over every host that the
corpus has, its answer is exact for each of them, and pages are judged in one
pass without a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.bloom import BloomFilter, bloom_filter
from corvina.llm.staging import staged
from corvina.sources.tables import read_table

#: (verdict, host, path): a rule holds for the host and all its subdomains, for
#: paths that start with its path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Words that a host name uses for advertising, gambling, adult content, drug
#: sales and link farms.
UNWANTED_HOST_WORDS = (
    "ads", "adult", "bet", "bets", "casino", "escort", "gambling", "lottery", "pills", "poker",
    "porn", "sex", "slots", "spam", "tracker", "viagra", "xxx",
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    in lower case; empty without ``://`` or for a null URL."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(_lower(host), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def names_unwanted(host: Column, words: Sequence[str] = UNWANTED_HOST_WORDS) -> Column:
    """Whether a label of the host has one of ``words`` between hyphens."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, words)))


def filter_cascade(hosts: DataFrame) -> list[BloomFilter]:
    """Cascade that tells the listed ``host`` rows from the others.

    Takes one row per host with the boolean ``listed``. No hosts or no listed
    ones give an empty cascade, which lists nothing. A level holds
    12 bits for each key it encodes, and each next level has a few thousandths
    of the keys of the one before."""
    hosts = staged(hosts.select("host", "listed"))
    levels: list[BloomFilter] = []
    encoded, others = hosts.where("listed"), hosts.where("not listed")
    while count := encoded.count():
        levels.append(bloom_filter(encoded, "host", count, seed=len(levels)))
        encoded, others = staged(others.where(levels[-1].has(F.col("host")))), encoded
    return levels


def is_listed(levels: list[BloomFilter], host: Column) -> Column:
    """Membership by the cascade: the first level without the host decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for at in reversed(range(len(levels))):
        answer = F.when(levels[at].has(host), answer).otherwise(F.lit(at % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, listed: Column | None = None,
               rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every page's ``url``.

    ``listed`` says, over the column ``host``, which hosts the block list has;
    it is asked once per distinct host. Where no rule fits, a listed host is
    blocked and any other is allowed. Null URLs and those without ``://`` have
    an empty host and path and are allowed. One row per input row."""
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    unwanted = names_unwanted(host) if listed is None else listed
    levels = filter_cascade(parts.select("host").distinct()
                            .withColumn("listed", F.coalesce(unwanted, F.lit(False))))
    rule, verdict = F.lit(None).cast("string"), F.when(is_listed(levels, host), "block")
    verdict = verdict.otherwise("allow")
    for kind, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule = F.when(fits, name + start).otherwise(rule)
        verdict = F.when(fits, kind).otherwise(verdict)
    return parts.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page of the crawl by its URL, before its text is
    read at all."""
    return judge_urls(read_table(spark, base, "pages"))

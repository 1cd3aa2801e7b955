"""Filter pages by explicit URL rules and by the reputation of their host.

Reputation is the share of a host's labelled pages that turned out bad. Few
labels say little, so each host is shrunk towards its registered domain, each
domain towards its suffix, and each suffix towards all pages, through
beta-binomial priors whose strength is estimated from the data. A host without
labels has the rate of its domain, else of its suffix, else of all pages. A
host is blocked when even the lower bound of its posterior is above the limit.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipment_analytics.llm.groups import stored
from shipment_analytics.sources.tables import read_table


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with its subdomains and a path prefix, written ``host/path``."""

    verdict: str
    prefix: str


RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)

#: Public suffixes of more than one label under which anyone can register a name; the common ones.
SUFFIXES = tuple(
    f"{name}.{country}"
    for country, names in {
        "ar": "com edu gob net org",
        "au": "asn com edu gov id net org",
        "br": "com edu gov net org",
        "cn": "ac com edu gov net org",
        "hk": "com edu gov net org",
        "il": "ac co gov net org",
        "in": "ac co edu gov net org",
        "jp": "ac ad co ed go gr lg ne or",
        "kr": "ac co go ne or re",
        "mx": "com edu gob net org",
        "nz": "ac co geek govt net org school",
        "sg": "com edu gov net org",
        "tr": "com edu gov net org",
        "tw": "com edu gov net org",
        "uk": "ac co gov ltd me net nhs org plc police sch",
        "za": "ac co gov net org",
    }.items()
    for name in names.split()
)

#: Levels of the prior, from the widest to the host itself.
_LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, in ASCII lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as ``struct<prefix, verdict>``; the earlier one of equal length."""
    found = F.lit(None).cast("struct<prefix:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.prefix)):
        name, _, start = rule.prefix.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule.prefix).alias("prefix"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def suffix_labels(host: Column, suffixes: Sequence[str]) -> Column:
    """The number of labels in the longest of ``suffixes`` that ends ``host``; 1 if none does."""
    count = F.lit(1)
    for labels in sorted({s.count(".") + 1 for s in suffixes}):
        same = [s for s in suffixes if s.count(".") + 1 == labels]
        count = F.when(F.substring_index(host, ".", -labels).isin(same), labels).otherwise(count)
    return count


def host_reputation(outcomes: DataFrame, deviations: float = 1.64, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``host, n, bad_rate, bad_bound`` from ``outcomes(host, bad)``, for every host in it.

    ``bad_bound`` is the posterior mean less ``deviations`` standard
    deviations. Rows without an outcome only name their host; ``n`` counts the
    others. The suffix of a host is the longest of ``suffixes`` that fits, else
    its last label, and the registered domain has one label more.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("x"))
    hosts = hosts.withColumn("labels", suffix_labels(F.col("host"), suffixes))
    hosts = hosts.withColumn("domain", F.expr("substring_index(host, '.', -labels - 1)")).withColumn("suffix", F.expr("substring_index(host, '.', -labels)"))
    hosts = stored(hosts, "host-outcomes")
    total = hosts.agg(F.sum("n"), F.sum("x")).first()
    prior = None
    for number, level in enumerate(_LEVELS):
        keys = list(_LEVELS[: number + 1])
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
        if prior is None:
            groups = groups.withColumn("mean", F.lit(((total[1] or 0) + 1) / ((total[0] or 0) + 2))).withColumn("doubt", F.lit(1 / ((total[0] or 0) + 3)))
        else:
            groups = groups.join(prior, keys[:-1])
        spread = F.col("mean") * (1 - F.col("mean"))
        # The scatter of counts beyond chance gives the correlation within a group, and so the prior's strength.
        sums = groups.agg(
            F.sum(F.pow(F.col("x") - F.col("n") * F.col("mean"), 2) - F.col("n") * spread), F.sum(F.col("n") * (F.col("n") - 1) * spread)
        ).first()
        correlation = min(0.999, max(1e-4, sums[0] / sums[1])) if sums[1] else 0.5
        strength = 1 / correlation - 1
        groups = groups.withColumn("mean", (F.col("x") + strength * F.col("mean")) / (F.col("n") + strength))
        # The posterior variance as a part of mean * (1 - mean). Without labels, the doubt about the wider group adds to it.
        own = 1 / (F.col("n") + F.lit(strength + 1))
        groups = groups.withColumn("doubt", F.when(F.col("n") > 0, own).otherwise(1 - (1 - own) * (1 - F.col("doubt"))))
        prior = groups.select(*keys, "mean", "doubt")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) * F.col("doubt"))
    return groups.select("host", "n", F.col("mean").alias("bad_rate"), (F.col("mean") - deviations * deviation).alias("bad_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule] = RULES, most_bad: float = 0.5, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_bound`` for every row of ``pages(page_id, url)``.

    ``outcomes(page_id, bad)`` labels some pages; a page labelled more than
    once is bad if any label says so. The longest fitting rule decides, else
    the host's reputation: ``block`` if the lower bound of its share of bad
    pages is above ``most_bad``. A null URL or one without ``://`` has an empty
    host and path.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = outcomes.groupBy("page_id").agg(F.max("bad").alias("bad"))
    reputation = stored(host_reputation(judged.select("page_id", "host").join(known, "page_id", "left"), suffixes=suffixes), "host-reputation")
    found = judged.join(reputation.select("host", "bad_bound"), "host", "left").withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("bad_bound") > most_bad, "block").otherwise("allow")
    return found.select("page_id", "host", "path", F.col("found.prefix").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "bad_bound")


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on ``pages``. A page is bad if the label with its number says low quality or toxic."""
    labels = read_table(spark, data_dir, "labels")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge_urls(read_table(spark, data_dir, "pages"), outcomes)

"""URL filter: rules first, then the reputation of the host.

A rule such as ``example.net/en/`` names a host, with all its subdomains, and the start
of a path. Of the rules that fit a page the longest decides. For every other page the
host decides: pages with a known outcome give each host a share of blocked pages, which
is shrunk towards its registered domain, that towards its suffix, and that towards the
whole table, each through a beta-binomial prior whose strength is fitted to the data. A
page is blocked only if the posterior's lower bound exceeds a threshold, so a host with
little evidence is not blocked on chance.

A URL that is NULL or has no ``://`` has an empty host and path and takes part like any
other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchmart.session import ensure_checkpoint_dir

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Suffixes of two labels under which domains are registered.
PAIRED_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.za", "co.in")
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, as a struct (length, rule, verdict), or NULL."""
    fitting = [F.lit(None).cast("struct<length:int,rule:string,verdict:string>")]
    for rule, verdict in rules.items():
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting))


def registered_domain(host: Column) -> Column:
    labels = F.when(F.substring_index(host, ".", -2).isin(*PAIRED_SUFFIXES), 3).otherwise(2)
    return F.when(labels == 3, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def public_suffix(domain: Column) -> Column:
    return F.when(F.instr(domain, ".") > 0, F.expr("substring(domain, instr(domain, '.') + 1)")).otherwise(domain)


def shrunk(groups: DataFrame) -> DataFrame:
    """Add prior_strength and mean to groups with pages, blocked and the parent's prior_mean.

    The strength follows from how much more the groups' shares differ from their parents'
    than chance alone would make them (method of moments for the beta-binomial).
    """
    spread = F.col("prior_mean") * (1 - F.col("prior_mean"))
    seen = groups.where("pages > 0").agg(
        F.sum(F.col("pages") * (F.col("blocked") / F.col("pages") - F.col("prior_mean")) ** 2).alias("found"),
        F.sum(spread).alias("chance"),
        F.sum((F.col("pages") - 1) * spread).alias("weight"),
    ).first()
    alike = (seen.found - seen.chance) / seen.weight if seen.weight else 0.5
    strength = 1 / min(max(alike, 0.001), 0.99) - 1
    mean = (F.col("blocked") + strength * F.col("prior_mean")) / (F.col("pages") + strength)
    return groups.withColumn("prior_strength", F.lit(strength)).withColumn("mean", mean)


def host_reputation(outcomes: DataFrame, bound: float = 1.64) -> DataFrame:
    """host, block_share and block_bound (the posterior's mean and its lower bound).

    ``outcomes`` has a row per page: host, and blocked (true, false, or NULL if unknown).
    Tables shrink at every level, from hosts to domains to suffixes; only three sums per
    level reach the driver.
    """
    ensure_checkpoint_dir(outcomes.sparkSession)
    hosts = (
        outcomes.groupBy("host")
        .agg(F.count("blocked").alias("pages"), F.count_if("blocked").alias("blocked"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", public_suffix(F.col("domain")))
        .checkpoint()
    )
    total = hosts.agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked")).first()
    counts = [F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked")]
    prior = lambda level, parent: level.select(parent, F.col("mean").alias("prior_mean"))
    overall = ((total.blocked or 0) + 0.5) / ((total.pages or 0) + 1)
    suffixes = shrunk(hosts.groupBy("suffix").agg(*counts).withColumn("prior_mean", F.lit(overall)))
    domains = shrunk(hosts.groupBy("suffix", "domain").agg(*counts).join(prior(suffixes, "suffix"), "suffix"))
    judged = shrunk(hosts.join(prior(domains, "domain"), "domain"))
    sd = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("pages") + F.col("prior_strength") + 1))
    return judged.select("host", F.col("mean").alias("block_share"), F.greatest(F.lit(0.0), F.col("mean") - bound * sd).alias("block_bound"))


def filter_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, threshold: float = 0.5) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict, block_share, block_bound.

    A host's reputation rests on all its pages: those that a rule blocks count against it,
    the others for it. So one blocked section of a site doesn't block the rest.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    reputation = host_reputation(ruled.select("host", F.coalesce(F.col("fit.verdict") == "block", F.lit(False)).alias("blocked"))).checkpoint()
    learned = F.when(F.col("block_bound") > threshold, "block").otherwise("allow")
    return ruled.join(reputation, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce(F.col("fit.verdict"), learned).alias("verdict"), "block_share", "block_bound"
    )

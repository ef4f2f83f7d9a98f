"""Allows or blocks web pages by address: by stated rules first, elsewhere by the reputation of their host.

Pages that a rule decides are labelled outcomes.  Each host's share of blocked
pages is drawn towards the share of its registered domain, that towards the
share of its suffix, and that towards the share of all pages.  How strongly is
measured from how much the shares of hosts, domains and suffixes differ
(beta-binomial priors).  A page without a rule is blocked only if the lower
bound of its host's share is high enough, so hosts with little evidence pass.

Everything is a DataFrame or SQL expression.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import stored
from barflow.operators.frames import with_one_row

#: Second-level names that belong to the suffix under a two-letter country code, as in ``co.uk``.
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")
#: Keys that hold more than one in so many rows are broadcast; there can be no more than this many.
MOST_FREQUENT = 10_000
#: How alike pages of one group are (intra-class correlation) if groups cannot tell, and its limits.
USUAL_LIKENESS, LEAST_LIKENESS, GREATEST_LIKENESS = 0.1, 0.001, 0.2


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain and the suffix it stands under; numeric addresses are their own domain and suffix."""
    name = F.regexp_replace(host, r"^.*@|:\d*$", "")
    country = rf"(?:{'|'.join(SHARED_SECOND_LEVELS)})\.[a-z][a-z]"
    suffix = F.regexp_extract(name, rf"(?:^|\.)({country}|[^.]*)$", 1)
    domain = F.regexp_extract(name, rf"(?:^|\.)([^.]+\.(?:{country}|[^.]*))$", 1)
    numeric = name.rlike(r"^[\d.]+$|^\[")
    return F.when(numeric | (domain == ""), name).otherwise(domain), F.when(numeric, name).otherwise(suffix)


def first_fitting(rules: Sequence[Rule], host: Column, path: Column, value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        chosen = F.when(rule.fits(host, path), F.lit(value(rule))).otherwise(chosen)
    return chosen


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: Column) -> DataFrame:
    """Adds the columns of ``groups`` (one row for each ``key``) to ``rows``, however many rows one key has.

    ``size`` is the group's number of rows.  Groups with more than one in
    ``MOST_FREQUENT`` of all rows are broadcast: there are fewer than that.  Their
    rows are dealt by ``spread``, all others by ``key``.
    """
    values = [c for c in groups.columns if c != key]
    sized = with_one_row(groups, groups.agg(F.sum(size).alias("_all")))
    often = F.col(size) * MOST_FREQUENT > F.col("_all")
    frequent = sized.where(often).select(key, F.struct(*values).alias("_frequent"))
    rare = sized.where(~often).select(key, F.lit(0).alias("_slot"), F.struct(*values).alias("_rare"))
    slot = F.when(F.col("_frequent").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(spread), F.lit(MOST_FREQUENT)))
    found = rows.join(F.broadcast(frequent), key, "left").withColumn("_slot", slot.cast("int")).join(rare, [key, "_slot"], "left")
    return found.select(*[F.col(c) for c in rows.columns], *[F.coalesce(f"_frequent.{v}", f"_rare.{v}").alias(v) for v in values])


def prior_weight(groups: DataFrame, name: str) -> DataFrame:
    """One row: how many pages the prior of such groups counts for, as ``name``, and the overall share, as ``share``.

    The intra-class correlation follows from how far the groups' shares
    scatter beyond what chance gives to groups of their sizes.
    """
    n, k = F.col("labelled").cast("double"), F.col("blocked").cast("double")
    sums = groups.where("labelled > 0").agg(
        F.count(F.lit(1)).alias("groups"), F.sum(n).alias("n"), F.sum(k).alias("k"),
        F.sum(n * n).alias("squares"), F.sum(k * k / n).alias("parts"))
    sums = sums.withColumn("share", F.coalesce(F.try_divide("k", "n"), F.lit(0.5)))
    scatter = F.col("parts") - F.col("k") * F.col("share")
    chance = F.col("groups") - 1
    likeness = F.try_divide(
        F.try_divide(scatter, F.col("share") * (1 - F.col("share"))) - chance,
        F.col("n") - F.try_divide("squares", "n") - chance)
    likeness = F.least(F.greatest(F.coalesce(likeness, F.lit(USUAL_LIKENESS)), F.lit(LEAST_LIKENESS)), F.lit(GREATEST_LIKENESS))
    return sums.select((1 / likeness - 1).alias(name), "share")


def host_reputations(hosts: DataFrame, confidence: float = 1.645) -> DataFrame:
    """Adds ``blocked_share`` and its lower bound ``blocked_at_least`` to hosts with ``host, labelled, blocked``.

    The bound lies ``confidence`` standard deviations of the posterior below
    its mean, and not below 0.  Hosts without labelled pages get what their
    domain and suffix say, with the doubt about these.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = hosts.withColumn("domain", domain).withColumn("suffix", suffix)

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"), F.count(F.lit(1)).alias("members"))

    def posterior(groups: DataFrame, share: str, doubt: Column) -> DataFrame:
        """``groups`` with the share of bad pages and its variance, given their parents' ``share`` and its variance."""
        groups = with_one_row(groups, prior_weight(groups, "weight"))
        size = F.col("labelled") + F.col("weight")
        mean = (F.col("blocked") + F.col(share) * F.col("weight")) / size
        variance = mean * (1 - mean) / (size + 1) + F.pow(F.col("weight") / size, 2) * doubt
        return groups.withColumn("blocked_share", mean).withColumn("doubt", variance)

    domains = stored(summed(hosts, "domain", "suffix"), "domains")
    suffixes = stored(summed(domains, "suffix"), "suffixes")
    suffixes = stored(posterior(suffixes, "share", F.lit(0.0)).select(
        "suffix", "members", F.col("blocked_share").alias("suffix_share"), F.col("doubt").alias("suffix_doubt")), "suffixes")
    domains = join_groups(domains.withColumnRenamed("members", "hosts"), suffixes, "suffix", "members", F.col("domain"))
    domains = stored(posterior(domains, "suffix_share", F.col("suffix_doubt")).select(
        "domain", "hosts", F.col("blocked_share").alias("domain_share"), F.col("doubt").alias("domain_doubt")), "domains")
    hosts = posterior(join_groups(hosts, domains, "domain", "hosts", F.col("host")), "domain_share", F.col("domain_doubt"))
    bound = F.col("blocked_share") - confidence * F.sqrt("doubt")
    return hosts.withColumn("blocked_at_least", F.greatest(bound, F.lit(0.0)))


def judge_pages(pages: DataFrame, rules: Sequence[Rule], block_above: float = 0.5) -> DataFrame:
    """Every page's ``page_id, host, path, rule, verdict, blocked_at_least``.

    ``rule`` is the host and path of the longest rule that fits and decides the
    verdict.  Where it is null, the page is blocked if at least ``block_above``
    of its host's pages are bad, by the lower bound; ``blocked_at_least`` is null for
    pages with a rule.  Null addresses and those without ``://`` share the empty
    host.  Repeated rows each keep their row; further columns are ignored.
    """
    host, path = address_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.select(
        "*", first_fitting(rules, F.col("host"), F.col("path"), lambda r: r.host + r.path).alias("rule"),
        first_fitting(rules, F.col("host"), F.col("path"), lambda r: r.verdict).alias("_verdict"))
    hosts = judged.groupBy("host").agg(
        F.count("rule").alias("labelled"), F.count_if(F.col("_verdict") == "block").alias("blocked"), F.count(F.lit(1)).alias("pages"))
    known = stored(host_reputations(stored(hosts, "hosts")).select("host", "pages", "blocked_at_least"), "hosts")
    rated = join_groups(judged, known, "host", "pages", F.struct("page_id", "path"))
    by_reputation = F.when(F.col("blocked_at_least") > block_above, "block").otherwise("allow")
    return rated.select(
        "page_id", "host", "path", "rule", F.coalesce("_verdict", by_reputation).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("blocked_at_least")).alias("blocked_at_least"))

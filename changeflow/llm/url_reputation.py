"""Filter pages by their url: listed rules first, then the reputation of the host.

A host's reputation is the rate of bad pages among its labelled ones. Few labels say
little, so the rate is shrunk: a beta prior centred on the registered domain's rate
is updated with the host's outcomes; the domain's prior is centred on its suffix, and
the suffix's on all pages. How strongly each level holds on to its prior is estimated
from how much the groups of that level differ. A host is blocked when even the lower
bound of its posterior is above the limit.

Everything runs in Spark expressions; reputations are small aggregates joined by host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.session import run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Suffixes of two labels under which domains are registered: a kind of holder under a country.
TWO_LABEL_SUFFIX = (
    r"(?:ac|co|com|edu|go|gob|gouv|gov|govt|gv|id|ltd|me|mil|ne|net|nhs|nom|or|org|plc|police|sch|school)\.[a-z]{2}"
)
ADDRESS = r"^(?:[0-9.]+|\[.*\])$"

#: Bounds of a prior's weight, in labelled pages.
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 1000.0

#: Standard deviations between the posterior's mean and its lower bound (95 %, one-sided).
BOUND = 1.645


def host_of(url: Column) -> Column:
    """Host with port and user part as written, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule (``host/path``) that fits the url, and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _name(host: Column) -> Column:
    """A host without user part and port."""
    return F.regexp_replace(host, r"^.*@|:[0-9]*$", "")


def registered_domain(host: Column) -> Column:
    """The suffix with one more label; a numeric address is a domain of its own."""
    name = _name(host)
    registered = F.regexp_extract(name, rf"([^.]+\.(?:{TWO_LABEL_SUFFIX}|[^.]+))$", 1)
    return F.when(name.rlike(ADDRESS) | (registered == ""), name).otherwise(registered)


def suffix_of(host: Column) -> Column:
    """The part of a host under which domains are registered; empty for numeric addresses."""
    name = _name(host)
    return F.when(name.rlike(ADDRESS), "").otherwise(F.regexp_extract(name, rf"((?:(?<=\.){TWO_LABEL_SUFFIX}|[^.]*))$", 1))


def _weight(groups: DataFrame) -> float:
    """How many labelled pages the prior of a level is worth.

    Method of moments: the spread of the groups' rates around their priors, beyond
    what chance explains, is the share of variance that lies between groups.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    spread = F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)
    row = groups.where("n > 0").agg(F.sum(spread - chance), F.sum((F.col("n") - 1) * chance)).first()
    between = max(row[0] or 0.0, 0.0) / row[1] if row[1] else 0.0
    return min(max(1 / between - 1, LEAST_WEIGHT), MOST_WEIGHT) if between > 0 else MOST_WEIGHT


def _shrunk(groups: DataFrame) -> DataFrame:
    """Add ``rate`` and ``lower``: mean and lower bound of each group's posterior."""
    weight = F.lit(_weight(groups))
    a, total = F.col("bad") + weight * F.col("prior"), F.col("n") + weight
    deviation = F.sqrt(a * (total - a) / (total * total * (total + 1)))
    return groups.withColumn("rate", a / total).withColumn("lower", a / total - BOUND * deviation)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``(host, n, bad, rate, lower)`` for every host of ``outcomes``.

    ``outcomes`` has a row per page with ``host`` and ``bad``: 1, 0, or null for a
    page without a label. Hosts without labels take the rate of their domain.
    """
    spark = outcomes.sparkSession
    path = run_folder(spark, "hosts")
    counts = [F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")]
    named = outcomes.groupBy("host").agg(*counts)
    named = named.withColumn("suffix", suffix_of(F.col("host"))).withColumn("domain", registered_domain(F.col("host")))
    named.write.parquet(path)
    hosts = spark.read.parquet(path)

    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    total = hosts.agg(*sums).first()
    overall = total["bad"] / total["n"] if total["n"] else 0.0
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(overall)))
    of_suffix = suffixes.select("suffix", F.col("rate").alias("prior"))
    domains = _shrunk(hosts.groupBy("suffix", "domain").agg(*sums).join(of_suffix, "suffix"))
    of_domain = domains.select("domain", F.col("rate").alias("prior"))
    return _shrunk(hosts.join(of_domain, "domain")).select("host", "n", "bad", "rate", "lower")


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[tuple[str, str]],
    max_rate: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per input row: its id, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_rate``.

    ``rules`` are pairs of a host with path (``example.com/en/``) and ``allow`` or
    ``block``. A rule fits its host and all subdomains if the url's path starts with
    the rule's; the longest wins. Other pages are blocked when the lower bound of their
    host's reputation is above ``max_rate``. ``labels`` has the page's id in its first
    column and 1 (bad) or 0 in its second; a page may have several labels or none. Urls
    that are null or lack ``://`` have an empty host and path, and share one reputation.
    """
    spark = pages.sparkSession
    id_name, bad_name = (F.col(f"`{c}`") for c in labels.columns[:2])
    url = F.col(url_col)
    places = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = places.select("id", "host").join(
        labels.select(id_name.alias("id"), bad_name.cast("int").alias("bad")), "id", "left"
    )
    path = run_folder(spark, "reputation")
    host_reputation(judged).select("host", F.col("rate").alias("bad_rate"), "lower").write.parquet(path)
    rule, decision = matched_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("lower") > max_rate, "block").otherwise("allow")
    return places.join(spark.read.parquet(path), "host", "left").select(
        F.col("id").alias(id_col), "host", "path", rule.alias("rule"),
        F.coalesce(decision, by_host).alias("verdict"), "bad_rate",
    )

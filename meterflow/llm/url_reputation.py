"""URL filter: path rules first, then a host reputation learned from labelled pages.

A labelled page is good or bad. Few hosts have many labelled pages, so a host's
bad rate is shrunk towards that of its registered domain, the domain's towards
its suffix, and the suffix's towards the whole crawl, each with a beta-binomial
prior whose strength is estimated from how much the children of a level differ.
A suffix is the last label, or the last two where a country registers names below
second-level labels (``co.uk``); a registered domain has one label more.
A host is blocked when even the lower end of its posterior bad rate is too high.

Odd input: a null url, or one without ``://``, has an empty host and path, fits
no rule and gets the crawl's own rate. Pages without labels count nowhere.
Repeated labels of a page count once, as bad if any says so. With no labels at
all nothing is blocked. Extra columns of the inputs are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import materialize

# (verdict, host/path) rules of the registered query.
PATH_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Labels below which countries register names.
SECOND_LEVELS = {
    "ar": "com edu gob gov net org", "au": "asn com edu gov id net org", "bd": "com edu gov net org",
    "br": "blog com edu gov net org", "cn": "ac com edu gov net org", "co": "com edu gov net org",
    "eg": "com edu gov net org", "hk": "com edu gov net org", "id": "ac co go or sch web", "il": "ac co gov muni net org",
    "in": "ac co edu firm gen gov ind net nic org res", "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go ne or sc",
    "kr": "ac co go ne or pe re", "mx": "com edu gob net org", "my": "com edu gov net org", "ng": "com edu gov net org",
    "nz": "ac co geek gen govt iwi maori net org school", "pe": "com edu gob net org", "ph": "com edu gov net org",
    "pk": "com edu gov net org", "pl": "com edu gov info net org", "sa": "com edu gov net org", "sg": "com edu gov net org",
    "th": "ac co go in net or", "tr": "bel com edu gen gov k12 net org web", "tw": "com edu gov idv net org",
    "ua": "com edu gov in net org", "uk": "ac co gov ltd me net nhs org plc police sch", "ve": "co com edu gob net org",
    "vn": "com edu gov net org", "za": "ac co gov net org web",
}
TWO_PART_SUFFIXES = [f"{label}.{country}" for country, labels in SECOND_LEVELS.items() for label in labels.split()]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null when none fits.

    A rule fits its host and every subdomain when the path starts with the
    rule's path. The rules become one expression, so keep them a short list.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for outcome, text in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, outcome).otherwise(verdict)
    return rule, verdict


def _strength(rates: DataFrame) -> float:
    """Beta prior strength (pseudo-pages) from columns n, bad and mean (the parent's rate).

    Method of moments: the spread of the children's rates beyond what their
    sample sizes explain. No extra spread gives a strong prior.
    """
    rates = rates.where("n > 0 and mean > 0 and mean < 1")
    row = rates.select(
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("mean"), 2) / F.col("n")
              / (F.col("mean") * (1 - F.col("mean")))).alias("chi2"),
    ).first()
    if not row["n"] or row["n"] <= row["groups"]:
        return 10.0
    overlap = (row["chi2"] - row["groups"]) / (row["n"] - row["groups"])
    return min(max(1 / overlap - 1, 1.0), 1000.0) if overlap > 0 else 1000.0


def _posterior(children: DataFrame) -> DataFrame:
    """Children (n, bad) with their posterior Beta(a, b), from their parent's parent_a and parent_b.

    A child's own pages are taken out of its parent first, so they count once.
    """
    siblings = F.col("parent_a") + F.col("parent_b") - F.col("n")
    children = children.withColumn("mean", (F.col("parent_a") - F.col("bad")) / siblings)
    k = _strength(children)
    return children.withColumns({
        "a": F.col("mean") * k + F.col("bad"),
        "b": (1 - F.col("mean")) * k + F.col("n") - F.col("bad")}).drop("parent_a", "parent_b", "mean")


def _with_parent(children: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    return children.join(parents.select(on, F.col("a").alias("parent_a"), F.col("b").alias("parent_b")), on)


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Posterior bad rate of every host.

    ``pages`` has page_id and host; ``outcomes`` has page_id and bad (boolean).
    Returns host, labelled (pages), bad_rate and the posterior's a and b.
    """
    labelled = outcomes.where("page_id is not null and bad is not null").groupBy("page_id").agg(
        F.max(F.col("bad").cast("int")).alias("bad"))
    last_two = F.substring_index("host", ".", -2)
    two_part = last_two.isin(TWO_PART_SUFFIXES)
    # Saved, since every level's prior is estimated from these counts before the next one is.
    hosts = materialize(pages.sparkSession, pages.join(labelled, "page_id", "left")
             .groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
             .withColumn("domain", F.when(two_part, F.substring_index("host", ".", -3)).otherwise(last_two))
             .withColumn("suffix", F.when(two_part, last_two).otherwise(F.substring_index("host", ".", -1))))
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    total = suffixes.agg(*counts).first()
    labelled_pages, bad_pages = total["n"] or 0, total["bad"] or 0
    half = 0.5 if labelled_pages else 0.0  # without any label the rate is 0
    suffixes = _posterior(suffixes.withColumns({
        "parent_a": F.lit(bad_pages + half), "parent_b": F.lit(labelled_pages - bad_pages + 1 - half)}))
    domains = _posterior(_with_parent(domains, suffixes, "suffix"))
    return _posterior(_with_parent(hosts, domains, "domain")).select(
        "host", F.col("n").alias("labelled"), (F.col("a") / (F.col("a") + F.col("b"))).alias("bad_rate"), "a", "b")


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules=(), max_bad_rate: float = 0.3,
                deviations: float = 1.64) -> DataFrame:
    """Judge every page: page_id, host, path, rule, verdict, bad_rate and its lower bound.

    ``deviations`` is how many posterior standard deviations below the mean the
    lower bound lies; the host is blocked when it exceeds ``max_bad_rate``.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    spread = F.sqrt(F.col("a") * F.col("b") / (F.col("a") + F.col("b") + 1)) / (F.col("a") + F.col("b"))
    hosts = host_reputation(pages.select("page_id", "host"), outcomes).select(
        "host", "bad_rate", F.greatest(F.col("bad_rate") - deviations * spread, F.lit(0.0)).alias("bad_rate_low"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_rate_low") > max_bad_rate, "block").otherwise("allow")
    return pages.join(hosts, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"),
        "bad_rate", "bad_rate_low")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every page's url; a page counts as bad when its label has quality 0."""
    outcomes = spark.read.parquet(f"{root}/labels.parquet").select(
        F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("bad"))
    return filter_urls(spark.read.parquet(f"{root}/pages.parquet"), outcomes, PATH_RULES)

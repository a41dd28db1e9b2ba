"""Allow or block pages using URL rules, falling back to host reputation."""

from collections.abc import Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sin,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from tieout.llm.frames import wrap_input_columns, materialize, unwrap_with_results
from tieout.operators.joins import lookup
from tieout.operators.rows import union_all

MAX_BAD_RATE = 0.3
CONFIDENCE = 0.95
# Common multi-label public suffixes. Pass the Public Suffix List for full coverage.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
)
# Bounds on the prior strength, as pseudo-counts of pages.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


class UrlRule(NamedTuple):
    """Allow or block rule for a lowercase host and its subdomains, with ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
    url_column: str = "url",
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and host reputation columns to the pages.

    The longest matching rule applies, with ties going to the first. If no rule matches, a page is
    blocked when its host's ``bad_rate_bound`` exceeds ``max_bad_rate``. ``outcomes`` labels URLs
    with a boolean ``bad``, and every row with a non-null label counts. URLs that are null or lack
    ``://`` get an empty host and path, so they all share one reputation.
    """
    parsed = wrap_input_columns(
        pages, host=url_host(url_column), path=url_path(url_column)
    )
    labelled = outcomes.select(url_host(url_column).alias("host"), "bad")
    reputation = compute_host_reputation(
        union_all(labelled, parsed.select("host")), confidence, multi_label_suffixes
    )
    enriched = lookup(parsed, reputation, ["host"]).withColumn(
        "fit", _longest_matching_rule(rules)
    )
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return unwrap_with_results(
        enriched,
        host="host",
        path="path",
        rule="fit.rule",
        verdict=coalesce("fit.verdict", reputation_verdict),
        bad_rate="bad_rate",
        bad_rate_bound="bad_rate_bound",
    )


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = CONFIDENCE,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate the Beta posterior of each host's bad-page rate from (``host``, ``bad``) rows.

    Priors are hierarchical and leave-one-out. A host's prior mean comes from the other hosts in its
    registered domain, shrunk towards the other domains with that suffix, which are in turn shrunk
    towards all other suffixes. No page is counted twice, and an unlabelled host inherits its prior.
    Each level's prior strength is estimated from the dispersion of its groups' rates. ``bad_rate``
    is the posterior mean, and ``bad_rate_bound`` is the one-sided lower bound at ``confidence``,
    using the arcsine approximation.
    """
    counts = count("bad").alias("pages"), count_if("bad").alias("bad")
    hosts = outcomes.groupBy("host").agg(*counts)
    hosts = materialize(_with_domain_hierarchy(hosts, multi_label_suffixes), "hosts")
    totals = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]

    level_stats = hosts.groupBy("web").agg(*totals).withColumn("prior", lit(0.5))
    strength, group_keys = WEAKEST_PRIOR, ["web"]
    for level in ("suffix", "domain", "host"):
        parent_counts = level_stats.select(
            *group_keys,
            (col("bad") + strength * col("prior")).alias("family_bad"),
            (col("pages") + strength).alias("family_pages"),
        )
        children = lookup(
            hosts.groupBy(*group_keys, level).agg(*totals), parent_counts, group_keys
        )
        group_keys.append(level)
        prior_expr = "(family_bad - bad) / (family_pages - pages) AS prior"
        level_stats = materialize(
            children.selectExpr(*group_keys, "pages", "bad", prior_expr), level
        )
        strength = _estimate_prior_strength(level_stats)

    concentration = col("pages") + strength
    mean = (col("bad") + strength * col("prior")) / concentration
    angle = asin(sqrt(mean)) - NormalDist().inv_cdf(confidence) / (
        2 * sqrt(concentration)
    )
    lower_bound = F.pow(sin(greatest(angle, lit(0.0))), 2)
    return level_stats.withColumns(
        {"bad_rate": mean, "bad_rate_bound": lower_bound}
    ).drop("web")


def _estimate_prior_strength(level_stats: DataFrame) -> float:
    """Estimate the beta-binomial concentration by the method of moments.

    Weights saturate with page count so that large groups do not dominate.
    """
    weight = "(pages - 1) / (pages + 20)"
    variance = "prior * (1 - prior)"
    excess_variance = (
        f"(pow(bad - pages * prior, 2) / pages - {variance}) / (pages - 1)"
    )
    correlation_expr = (
        f"try_divide(sum({weight} * {excess_variance}), sum({weight} * {variance}))"
    )
    (correlation,) = (
        level_stats.filter("pages > 1")
        .selectExpr(f"ifnull({correlation_expr}, 1)")
        .first()
    )
    return max(1 / max(correlation, 1 / (STRONGEST_PRIOR + 1)) - 1, WEAKEST_PRIOR)


def _with_domain_hierarchy(
    hosts: DataFrame, multi_label_suffixes: Sequence[str]
) -> DataFrame:
    """Add registered ``domain``, ``suffix`` and root ``web``. An IP address is its own domain."""
    hostname = regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    suffix_length = lit(1)
    for length in sorted({suffix.count(".") + 1 for suffix in multi_label_suffixes}):
        suffixes = [
            suffix for suffix in multi_label_suffixes if suffix.count(".") + 1 == length
        ]
        has_known_suffix = substring_index("name", ".", -length).isin(suffixes)
        suffix_length = when(has_known_suffix, length).otherwise(suffix_length)
    is_ip_address = col("name").rlike(r"^(\[.*\]|[\d.]+)$")
    return (
        hosts.withColumn("name", hostname)
        .withColumns({"labels": suffix_length, "is_address": is_ip_address})
        .selectExpr(
            *hosts.columns,
            "IF(is_address, name, substring_index(name, '.', -labels - 1)) AS domain",
            "IF(is_address, '', substring_index(name, '.', -labels)) AS suffix",
            "'' AS web",
        )
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{host}")
            & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))

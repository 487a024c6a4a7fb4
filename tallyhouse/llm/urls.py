"""URL filtering using manual rules and empirical Bayes host reputation.

The model is hierarchical: a host's bad-page rate is beta distributed around its registered
domain's rate, the domain's around its suffix's, and the suffix's around the overall rate. The
concentration at each level is estimated from the labels. Hosts with few labelled pages therefore
shrink toward their domain's rate, while hosts with many stay close to their observed rate.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import checkpoint_and_clean_shuffle
from tallyhouse.operators.joins import LookupChain

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For any other host, the suffix is its last label.
TWO_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "gov.uk",
    "org.uk",
)

_LEVELS = ("suffix", "domain", "host")
# Prior weight as a page pseudo-count: minimum, maximum, and default when it cannot be estimated.
_WEAKEST_PRIOR = 2.0
_STRONGEST_PRIOR = 1000.0
_DEFAULT_PRIOR = 10.0


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching paths by prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class HostReputation:
    """Page counts by suffix, domain and host, with the prior weight for each level."""

    overall_rate: float
    counts: dict[str, DataFrame]
    prior_weights: dict[str, float]
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES

    @classmethod
    def fit(
        cls, labelled_pages: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES
    ) -> HostReputation:
        """Fit the model on one row per labelled page, with columns ``url`` and ``bad``.

        Rows without a host or a label are ignored. Rows are not deduplicated.
        """
        pages = labelled_pages.select(
            url_host("url").alias("host"), F.col("bad").cast("boolean")
        )
        by_host = pages.filter((F.col("host") != "") & F.isnotnull("bad")).groupBy(
            "host"
        )
        hosts = by_host.agg(F.count("*").alias("pages"), F.count_if("bad").alias("bad"))
        hosts = checkpoint_and_clean_shuffle(
            _with_domain_and_suffix(hosts, suffixes), "host-outcomes"
        )
        totals = F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        counts = {
            level: checkpoint_and_clean_shuffle(
                hosts.groupBy(level).agg(*totals), f"{level}-counts"
            )
            for level in _LEVELS
        }

        total_pages, total_bad = counts["suffix"].agg(*totals).fillna(0).first()
        reputation = cls((total_bad + 1) / (total_pages + 2), counts, {}, suffixes)
        for depth, level in enumerate(_LEVELS):
            group_counts = hosts.groupBy(*_LEVELS[: depth + 1]).agg(*totals)
            observed = group_counts.withColumnsRenamed(
                {"pages": "own_pages", "bad": "own_bad"}
            )
            with_prior = reputation._shrink(
                LookupChain.of(observed, level), _LEVELS[:depth]
            )
            reputation.prior_weights[level] = _estimate_prior_weight(with_prior)
        return reputation

    def of_hosts(self, hosts: DataFrame, confidence: float = 0.95) -> DataFrame:
        """Return the posterior ``bad_rate`` and its ``lower_bound`` for each distinct ``host``.

        The one-sided bound uses a normal approximation of the posterior at the given confidence.
        A host, domain or suffix without labels falls back to its prior.
        """
        hierarchy = _with_domain_and_suffix(
            hosts.select("host").distinct(), self.suffixes
        )
        posterior = self._shrink(
            LookupChain.of(checkpoint_and_clean_shuffle(hierarchy, "hosts"), "host"),
            _LEVELS,
        )
        rate = F.col("rate")
        stddev = F.sqrt(rate * (1 - rate) / (F.col("weight") + 1))
        lower_bound = F.greatest(
            rate - NormalDist().inv_cdf(confidence) * stddev, F.lit(0.0)
        )
        return posterior.select(
            "host", rate.alias("bad_rate"), lower_bound.alias("lower_bound")
        )

    def _shrink(self, lookups: LookupChain, levels: Sequence[str]) -> DataFrame:
        """Add the posterior ``rate`` and ``weight``; each level's rate is the prior of the next."""
        rate = F.lit(self.overall_rate)
        weight = F.lit(0.0)
        for level in levels:
            pages_col = f"{level}_pages"
            bad_col = f"{level}_bad"
            prior_weight = self.prior_weights[level]
            lookups = lookups.left(
                self.counts[level].toDF(level, pages_col, bad_col), level
            )
            weight = prior_weight + F.zeroifnull(pages_col)
            rate = (prior_weight * rate + F.zeroifnull(bad_col)) / weight
        return lookups.rows.withColumns({"rate": rate, "weight": weight})


def classify_urls(
    pages: DataFrame,
    reputation: HostReputation,
    rules: Sequence[Rule] = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and
    ``lower_bound``.

    The longest matching rule takes precedence, with ties going to the first. A page that matches
    no rule is blocked if the lower bound of its host's bad rate exceeds ``max_bad_rate``. A URL
    that is null or has no ``://`` gets an empty host and path, and falls back to the overall rate.
    Every row gets a verdict, including duplicates and rows with a null ID.
    """
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    host_scores = checkpoint_and_clean_shuffle(
        reputation.of_hosts(parsed, confidence), "host-reputation"
    )
    rule = _match_rule(rules, F.col("host"), F.col("path"))
    reputation_verdict = F.when(F.col("lower_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    scored_pages = LookupChain.of(parsed, "page_id").left(host_scores, "host").rows
    return scored_pages.select(
        *parsed.columns,
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_rate",
        "lower_bound",
    )


def label_pages_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Label pages that match a rule, so the reputation model can generalize to unmatched pages."""
    verdict = _match_rule(rules, url_host("url"), url_path("url"))["verdict"]
    return pages.select("url", (verdict == BLOCK).alias("bad"))


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _match_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def build_match_expr(rule):
        in_domain = (host == rule.host) | host.endswith(f".{rule.host}")
        fields = F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias(
            "verdict"
        )
        return F.when(in_domain & path.startswith(rule.path), F.struct(*fields))

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(build_match_expr, longest_first), no_match)


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the registered ``domain`` and the ``suffix``. An IP address is its own domain."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^(\[.*\]|[\d.]+)$")

    def extract_last_labels(count):
        has_two_label_suffix = F.substring_index(hostname, ".", -2).isin(*suffixes)
        longer, shorter = (
            F.substring_index(hostname, ".", -n) for n in (count + 1, count)
        )
        return F.when(has_two_label_suffix, longer).otherwise(shorter)

    return hosts.withColumns(
        {
            "domain": F.when(is_ip_address, hostname).otherwise(extract_last_labels(2)),
            "suffix": F.when(is_ip_address, "[address]").otherwise(
                extract_last_labels(1)
            ),
        }
    )


def _estimate_prior_weight(group_counts: DataFrame) -> float:
    """Estimate one level's beta-binomial concentration by the method of moments.

    Given a prior rate ``p``, the number of bad pages out of ``n`` has variance
    ``n p (1 - p) (1 + (n - 1) / (weight + 1))``. All large groups contribute equally; otherwise a
    group with a third of the pages would dominate the estimate.
    """
    pages, rate = F.col("own_pages"), F.col("rate")
    binomial_variance = pages * rate * (1 - rate)
    group_weight = (pages - 1) / pages**3
    excess_variance, max_excess_variance = group_counts.agg(
        F.sum(
            group_weight * ((F.col("own_bad") - pages * rate) ** 2 - binomial_variance)
        ),
        F.sum(group_weight * binomial_variance * (pages - 1)),
    ).first()
    if not max_excess_variance:
        return _DEFAULT_PRIOR
    weight = (
        max_excess_variance / excess_variance - 1
        if excess_variance > 0
        else _STRONGEST_PRIOR
    )
    return min(max(weight, _WEAKEST_PRIOR), _STRONGEST_PRIOR)

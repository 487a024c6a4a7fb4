"""Test URL rule precedence and hierarchical reputation shrinkage (host, domain, suffix)."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.urls import HostReputation, classify_urls
from tests.llm.corpus import assert_matches_sql, table

# Synthetic hosts and counts: host -> (bad pages, labelled pages).
RECORDS = {
    "a.junk.example": (58, 60),
    "b.junk.example": (39, 40),
    "c.junk.example": (30, 30),
    "honest.junk.example": (4, 60),
    "a.fine.example": (1, 80),
    "b.fine.example": (0, 70),
    "unlucky.fine.example": (1, 1),
    "x.made-up-junk.co.uk": (90, 90),
    "x.made-up-fine.co.uk": (0, 90),
    "192.0.2.7:8080": (50, 50),
}


def make_outcomes_df(spark, records, extra_rows=()):
    rows = [
        (f"http://{h}/{n}", n < bad)
        for h, (bad, total) in records.items()
        for n in range(total)
    ]
    return table(spark, [*rows, *extra_rows], url=pa.string(), bad=pa.bool_())


def collect_url_verdicts(spark, reputation, urls, rules=(), **options):
    pages = table(spark, list(enumerate(urls)), page_id=pa.int64(), url=pa.string())
    return sorted(classify_urls(pages, reputation, rules, **options).collect())


@pytest.fixture(scope="module")
def reputation(spark):
    invalid_rows = [(None, True), ("no scheme", True), ("http://a.fine.example/", None)]
    return HostReputation.fit(make_outcomes_df(spark, RECORDS, invalid_rows))


def test_posteriors_match_reference_shrinkage(spark, reputation, without_broadcasts):
    hierarchies = [
        ("example", "junk.example", "honest.junk.example"),
        ("example", "junk.example", "new.junk.example"),
        ("example", "fine.example", "unlucky.fine.example"),
        ("co.uk", "made-up-junk.co.uk", "new.made-up-junk.co.uk"),
        ("invalid", "unseen.invalid", "unseen.invalid"),
    ]
    results = collect_url_verdicts(
        spark, reputation, [f"https://{levels[-1]}" for levels in hierarchies]
    )
    total_bad, total_pages = np.sum(list(RECORDS.values()), axis=0)
    for levels, row in zip(hierarchies, results, strict=True):
        rate = (total_bad + 1) / (total_pages + 2)
        for name, prior_weight in zip(
            levels, reputation.prior_weights.values(), strict=True
        ):
            host_counts = [
                record for host, record in RECORDS.items() if host.endswith(name)
            ]
            bad, pages = np.sum([(0, 0), *host_counts], axis=0)
            rate = (prior_weight * rate + bad) / (prior_weight + pages)
        stddev = np.sqrt(rate * (1 - rate) / (prior_weight + pages + 1))
        assert row.bad_rate == pytest.approx(rate)
        assert row.lower_bound == pytest.approx(
            max(rate - 1.644854 * stddev, 0), abs=1e-6
        )


def test_blocks_only_high_confidence_bad_hosts(spark, reputation):
    hosts = [
        "a.junk.example",
        "192.0.2.7:8080",
        "honest.junk.example",
        "unlucky.fine.example",
    ]
    results = collect_url_verdicts(
        spark, reputation, [f"http://{host}/" for host in hosts]
    )
    assert [row.verdict for row in results] == ["block", "block", "allow", "allow"]


def test_fit_estimates_prior_weight(spark):
    rng = np.random.default_rng(4)
    records = {
        f"h{n}.site.example": (rng.binomial(30, rng.beta(6, 14)), 30)
        for n in range(600)
    }
    model = HostReputation.fit(make_outcomes_df(spark, records))
    assert model.prior_weights["host"] == pytest.approx(20, rel=0.25)


def test_url_parsing_and_longest_rule_match_without_labels(spark):
    empty_model = HostReputation.fit(make_outcomes_df(spark, {}))
    expected = {
        "HTTP://W.Example.NET/en/A?x=/#y": (
            "w.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://a.org/fr/": ("example.net", "", None, "allow"),
        "x://É.example.com/de/\n#": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        f"http://org/fr/{'x' * 100_000}": (
            "org",
            f"/fr/{'x' * 100_000}",
            "org/fr/",
            "allow",
        ),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    results = collect_url_verdicts(
        spark, empty_model, [*expected] * 2, queries.URL_RULES
    )
    assert [row[1:5] for row in results] == [*expected.values()] * 2
    assert collect_url_verdicts(spark, empty_model, []) == []


def test_sample_data_matches_reference_sql(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    by_rule = result.selectExpr(
        "* EXCEPT (verdict)", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(
        by_rule, queries.get_reference_sql("url_rule_verdicts"), sample_dir
    )
    assert {row.verdict for row in result.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }

"""Tests for URL rules and host reputation. All hosts and addresses are synthetic."""

import numpy as np
import pyarrow as pa

from tests.llm.support import (
    conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)
from tests.support import row_multiset
from tieout.llm.url_filter import UrlRule, compute_host_reputation, classify_urls


def make_labelled_df(spark, rows, key_col="url"):
    return table(spark, rows, **{key_col: pa.string(), "bad": pa.bool_()})


def test_longest_matching_rule_takes_precedence(spark):
    rules = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/")]
    cases = [
        (
            "http://WWW.Example.net/en/1?q#f",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=http://x.net/", "example.net", "", None, "allow"),
        ("x://É.planet/a\nb#/c", "É.planet", "/a\nb", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("://net/" + "x" * 100_000, "net", "/" + "x" * 100_000, "net/", "block"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = add_conflicting_columns(
        make_labelled_df(spark, [(case[0], False) for case in cases])
    )
    results = classify_urls(pages_df, pages_df, rules).collect()
    assert conflicting_columns_preserved(results)
    assert row_multiset(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in results
    ) == row_multiset(cases)


def test_hosts_inherit_registered_domain_reputation(spark):
    rows = [(f"http://h{host}.spam.co.uk/", True) for host in range(6)] * 20
    rows += [(f"http://h{n % 3}.site{n // 3}.co.uk/", False) for n in range(30)] * 20
    rows += [
        ("http://unlucky.site0.co.uk/", True),
        ("http://unrated.spam.co.uk/", None),
    ]
    expected = {
        "http://h0.spam.co.uk/": "block",
        "http://me@new.spam.co.uk:8080/": "block",
        "http://unlucky.site0.co.uk/": "allow",
        "http://stranger.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
    }
    classified_df = classify_urls(
        make_labelled_df(spark, [(url, None) for url in expected]),
        make_labelled_df(spark, rows),
    )
    assert dict(classified_df.select("url", "verdict").collect()) == expected


def test_shrinkage_reduces_mse_and_lower_bound_has_expected_coverage(spark):
    rng = np.random.default_rng(0)
    domain_rates = np.repeat(rng.beta(2, 5, 40), 15)
    host_rates = rng.beta(20 * domain_rates, 20 * (1 - domain_rates))
    true_rates = {f"h{i}.d{i // 15}.org": rate for i, rate in enumerate(host_rates)}
    rows = [
        (host, bool(rng.random() < rate))
        for host, rate in true_rates.items()
        for _ in range(8)
    ]
    hosts = compute_host_reputation(make_labelled_df(spark, rows, "host")).collect()
    shrinkage_mse = np.mean(
        [(row.bad_rate - true_rates[row.host]) ** 2 for row in hosts]
    )
    raw_mse = np.mean(
        [(row.bad / row.pages - true_rates[row.host]) ** 2 for row in hosts]
    )
    assert shrinkage_mse < raw_mse / 2
    assert (
        0.9
        < np.mean([row.bad_rate_bound < true_rates[row.host] for row in hosts])
        < 0.99
    )


def test_handles_empty_tables(spark):
    empty_df = make_labelled_df(spark, [])
    assert classify_urls(empty_df, empty_df).collect() == []
    assert (
        classify_urls(make_labelled_df(spark, [("a://b.org/", None)]), empty_df)
        .first()
        .verdict
        == "allow"
    )

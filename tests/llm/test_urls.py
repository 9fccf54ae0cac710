"""Test URL rules and host reputation. All hosts and pages are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelmood.llm.queries import URL_RULES
from reelmood.llm.urls import UrlFilter, beta_lower_bound, label_pages
from tests.llm.texts import assert_rows

LONG_PATH = "/fr/" + "x" * 200_000
URL_CASES = {
    "https://WWW.Example.NET/en/A?b=/c": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?to=/en/": ("example.net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://a.example.com/de/1#top": (
        "a.example.com",
        "/de/1",
        "example.com/de/",
        "block",
    ),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    f"ftp://org{LONG_PATH}": ("org", LONG_PATH, "org/fr/", "allow"),
    "x://É.test/a\nb://c.net/": ("É.test", "/a\nb://c.net/", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture
def pages(documents):
    return lambda rows: documents(rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


@pytest.fixture
def outcomes(spark):
    def make_outcomes(counts):
        rows = [
            (f"http://{h}/", i < n_bad)
            for h, (n_bad, n) in counts.items()
            for i in range(n)
        ]
        return spark.createDataFrame([*rows, (None, None)], "url string, bad boolean")

    return make_outcomes


def test_longest_matching_rule_takes_precedence(pages, outcomes):
    rows = [*enumerate(URL_CASES), (None, ""), (1, "http://example.net/EN/")]
    result_df = UrlFilter(URL_RULES).judge(pages(rows), outcomes({}))
    expected = [(page_id, *URL_CASES[url]) for page_id, url in rows]
    assert_rows(result_df.drop("bad_rate", "bad_rate_floor"), expected)


def test_host_with_few_observations_inherits_domain_reputation(pages, outcomes):
    counts = {f"h{n}.site{n % 8}.co.uk": (n % 4, 30) for n in range(40)}
    counts |= {f"h{n}.farm.co.uk": (28 + n % 3, 30) for n in range(60)}
    counts |= {"unlucky.site1.co.uk": (1, 1), "hacked.site2.co.uk": (150, 150)}
    counts |= {"honest.farm.co.uk": (0, 60), "awful.org": (200, 200)}
    verdicts = {
        "http://h1.farm.co.uk/": "block",
        "http://user@unseen.farm.co.uk:8080/": "block",
        "http://honest.farm.co.uk/": "allow",
        "http://unlucky.site1.co.uk/": "allow",
        "http://hacked.site2.co.uk/": "block",
        "http://unseen.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
        "http://awful.org/en/": "block",
        "http://awful.org/fr/": "allow",
    }
    result_df = UrlFilter(URL_RULES).judge(
        pages(list(enumerate(verdicts))), outcomes(counts)
    )
    assert_rows(result_df.select("page_id", "verdict"), enumerate(verdicts.values()))


def test_shrinkage_estimates_have_lower_mse_than_observed_rates(spark, outcomes):
    rng = np.random.default_rng(0)
    true_rates = {
        f"h{host}.d{domain}.com": rng.beta(30 * rate, 30 * (1 - rate))
        for domain, rate in enumerate(rng.beta(2, 4, 30))
        for host in range(12)
    }
    counts = {
        host: (int(rng.binomial(8, rate)), 8) for host, rate in true_rates.items()
    }
    empty_hosts_df = spark.createDataFrame([], "host string")
    reputations = (
        UrlFilter()
        .reputation(empty_hosts_df, outcomes(counts))
        .filter("n_pages > 0")
        .collect()
    )
    shrinkage_mse = np.mean(
        [(row.bad_rate - true_rates[row.host]) ** 2 for row in reputations]
    )
    observed_mse = np.mean(
        [(row.n_bad / row.n_pages - true_rates[row.host]) ** 2 for row in reputations]
    )
    assert shrinkage_mse < 0.4 * observed_mse


def test_lower_bound_matches_beta_quantile(spark):
    shapes = [
        (a, b) for a in (0.01, 0.5, 1.0, 4.0, 300.0) for b in (0.05, 1.0, 7.0, 500.0)
    ]
    lower_bound = beta_lower_bound(col("a"), col("b"), 0.95)
    for a, b, actual in (
        spark.createDataFrame(shapes, ["a", "b"]).select("*", lower_bound).collect()
    ):
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert actual == pytest.approx(np.quantile(samples, 0.05), abs=0.003)


def test_pages_are_labeled_by_visible_text_and_url(spark):
    rows = [
        (
            "http://a.test/",
            "<style>#a{b:0%!}</style><p>A plain page &amp; its text.</p>",
            False,
        ),
        ("http://b.test/", "<p>menu | menu | menu | menu</p>", True),
        ("http://casino-night.test/", "<p>A plain page.</p>", True),
        ("http://alphabets.test/", "", False),
        ("http://casino.test/", None, None),
    ]
    labeled_df = label_pages(
        spark.createDataFrame(rows, "url string, html string, bad boolean")
    )
    assert_rows(labeled_df, [(url, is_bad) for url, _, is_bad in rows])


def test_empty_input_returns_no_verdicts(pages, outcomes):
    assert UrlFilter().judge(pages([]), outcomes({}).limit(0)).collect() == []

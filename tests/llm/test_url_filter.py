import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import corpus
from tiercast.llm.addresses import (
    extract_doc_id,
    host_name,
    public_suffix,
    registered_domain,
)
from tiercast.llm.queries import URL_RULES, url_verdicts
from tiercast.llm.url_filter import host_reputation, classify_urls, prior_strength

OUTCOMES_SCHEMA = "url string, good boolean"

# Synthetic URLs mapped to their expected host, path, rule and verdict.
URL_CASES = {
    "https://WWW.Example.COM/en/x?q=/a#b": (
        "www.example.com",
        "/en/x",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "ftp://net/es/a": ("net", "/es/a", "net/es/", "block"),
    "x://a.net/fr/http://b.com/": ("a.net", "/fr/http://b.com/", "net/fr/", "block"),
    "http://a.net/es": ("a.net", "/es", None, "allow"),
    "http://a.com?x=/y": ("a.com", "", None, "allow"),
    "http://Ä.internet:80/es/\n#": ("Ä.internet:80", "/es/\n", None, "allow"),
    "http://" + "a." * 20_000 + "org/": ("a." * 20_000 + "org", "/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_outcomes_df(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/{i}", i < n_good)
        for host, (n_good, n_bad) in counts.items()
        for i in range(n_good + n_bad)
    ]
    return spark.createDataFrame([*rows, (None, None)], OUTCOMES_SCHEMA)


def test_applies_longest_matching_rule_and_preserves_edge_case_rows(spark):
    pages_df = corpus.with_conflicting_columns(
        spark.createDataFrame([[url] for url in [*URL_CASES, ""]], "url string")
    )
    classified_df = classify_urls(
        pages_df, spark.createDataFrame([], OUTCOMES_SCHEMA), URL_RULES
    )
    rows = classified_df.select(
        "url", "host", "path", "rule", "verdict", "name", "`a.b`"
    ).collect()
    assert {row.url: row[1:5] for row in rows} == URL_CASES and len(rows) == len(
        URL_CASES
    ) + 1
    assert {row[5:] for row in rows} == {("mine", "mine")}
    assert (
        classify_urls(
            pages_df.limit(0), spark.createDataFrame([], OUTCOMES_SCHEMA)
        ).count()
        == 0
    )


def test_parses_host_domain_suffix_and_doc_id(spark):
    expected = {
        "http://user:pw@A.b.Example.co.uk.:8080/en/12.html": (
            "a.b.example.co.uk",
            "example.co.uk",
            "co.uk",
            12,
        ),
        "http://a.co.example.de/7/": ("a.co.example.de", "example.de", "de", 7),
        "http://192.0.2.1/" + "9" * 30: ("192.0.2.1", "192.0.2.1", "", None),
        "http://intranet/x1": ("intranet", "intranet", "intranet", None),
    }
    host = host_name(col("url"))
    url_parts = (
        host,
        registered_domain(host),
        public_suffix(host),
        extract_doc_id(col("url")),
    )
    actual = (
        spark.createDataFrame([[url] for url in expected], "url string")
        .select("url", *url_parts)
        .collect()
    )
    assert {row.url: row[1:] for row in actual} == expected


def test_recovers_prior_strength(spark):
    rng = np.random.default_rng(1)
    label_counts = rng.integers(1, 60, 4000)
    prior_means = np.repeat([0.3, 0.8], 2000)
    good_counts = rng.binomial(
        label_counts, rng.beta(12 * prior_means, 12 * (1 - prior_means))
    )
    host_rows = zip(prior_means.tolist(), label_counts.tolist(), good_counts.tolist())
    hosts_df = spark.createDataFrame(host_rows, ["parent", "labelled", "good"])
    assert prior_strength(hosts_df) == pytest.approx(12, rel=0.15)


def test_hosts_with_few_labels_shrink_toward_domain_and_suffix_priors(
    spark, nothing_is_small
):
    counts = {
        f"h{i}.{domain}.org": (19, 1)
        for i in range(5)
        for domain in ("fine", "nice", "kind")
    }
    counts |= {
        f"h{i}.{domain}.biz": (1, 19)
        for i in range(5)
        for domain in ("spam", "scam", "junk")
    }
    counts |= {
        "unlucky.fine.org": (0, 1),
        "rotten.fine.org": (20, 580),
        "lucky.spam.biz": (1, 0),
    }
    hosts = [
        *counts,
        "new.fine.org",
        "new.spam.biz",
        "new.unheard.biz",
        "new.unheard.org",
    ]
    pages_df = spark.createDataFrame(
        [[f"http://{host}/"] for host in hosts], "url string"
    )
    classified_df = classify_urls(
        pages_df, make_outcomes_df(spark, counts), min_good_share=0.7
    )
    by_host = {row.host: row for row in classified_df.collect()}
    assert all(
        0 <= row.reputation_lower < row.reputation < row.reputation_upper <= 1
        for row in by_host.values()
    )
    assert [
        by_host[host].verdict
        for host in ("unlucky.fine.org", "new.fine.org", "h0.fine.org")
    ] == ["allow"] * 3
    assert [by_host[host].verdict for host in ("rotten.fine.org", "h0.spam.biz")] == [
        "block"
    ] * 2
    assert by_host["rotten.fine.org"].reputation == pytest.approx(20 / 600, abs=0.01)
    assert (
        by_host["new.fine.org"].reputation
        > 0.6
        > 0.3
        > by_host["new.spam.biz"].reputation
    )
    assert (
        by_host["new.unheard.org"].reputation
        > 0.6
        > 0.3
        > by_host["new.unheard.biz"].reputation
    )
    assert (
        by_host["new.spam.biz"].reputation < by_host["lucky.spam.biz"].reputation < 0.7
    )
    assert (
        "Python" not in classified_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_reputation_bounds_approximate_posterior_quantiles(spark):
    outcomes_df = make_outcomes_df(spark, {"a.org": (70, 30)})
    (actual,) = (
        host_reputation(outcomes_df, outcomes_df).where("name = 'a.org'").collect()
    )
    quantiles = np.quantile(
        np.random.default_rng(0).beta(70.5, 30.5, 200_000), [0.05, 0.95]
    )
    assert (actual.reputation_lower, actual.reputation_upper) == pytest.approx(
        quantiles, abs=0.005
    )


def test_classifies_every_page_using_article_labels(spark, corpus_dir):
    actual = corpus.collect_row_counts(
        url_verdicts(spark, corpus_dir), "page_id", "rule", "verdict", "host_labels"
    )
    assert actual == {(1, "example.com/en/", "block", 1): 1, (2, None, "allow", 0): 1}

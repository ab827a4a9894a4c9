import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm.reports import URL_RULES, url_verdicts
from riskloom.llm.url_filter import (
    UrlClassifier,
    apply_rules,
    classify_urls,
    lexical_features,
)
from riskloom.sources.tables import local_table
from tests.helpers import rows
from tests.llm.corpora import random_words, read_stored_rows

LABELLED_SCHEMA = "url string, blocked boolean"


def make_synthetic_urls(seed, count):
    """Yield (url, blocked) pairs where blocked URLs differ only in digits, query parameters or TLD."""
    rng = random.Random(seed)
    for i in range(count):
        host, directory, page = random_words(rng.random(), 3)
        url = f"https://{host}.example/{directory}/{page}"
        blocked_urls = [
            f"https://{rng.randrange(10**9)}.example/{rng.randrange(10**6)}/{page}",
            f"{url}?a=b&c=d&e=f",
            url.replace(".example", ".invalid"),
        ]
        yield (blocked_urls[i % 6], True) if i % 6 < 3 else (url, False)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?q=/es/": ("example.org", "", None, None),
        "x://com/de/\n://b": ("com", "/de/\n://b", "com/de/", "block"),
        "://É.example.com/fr/#/de/": ("É.example.com", "/fr/", "com/fr/", "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    urls = local_table(spark, [(url,) for url in expected], "url string")
    assert {row[0]: row[1:] for row in rows(apply_rules(urls, URL_RULES))} == expected
    assert apply_rules(urls, []).filter("rule IS NOT NULL").isEmpty()


def test_lexical_features(spark):
    url = "https://a-b.example.org/x/12/y.html?p=1&q=&r#top"
    features = [
        value.alias(name) for name, value in lexical_features(col("url")).items()
    ]
    url_row, null_row = (
        local_table(spark, [(url,), (None,)], "url string").select(features).collect()
    )
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    assert tuple(url_row) == pytest.approx((48, 15, 12, 3, 3, 1, 3 / 48, entropy, 3, 1))
    assert set(null_row) == {0}


def test_classifier_handles_unseen_urls_and_edge_cases(spark):
    train_df = local_table(
        spark,
        [*make_synthetic_urls(1, 900), (None, False), ("x", None)],
        LABELLED_SCHEMA,
    )
    classifier = UrlClassifier.fit(
        train_df, col("blocked"), trees=5, max_training_urls=600
    )
    edge_cases = [
        (None, None),
        ("", None),
        ("", None),
        ("http://a.example/" + "ab/" * 50_000, None),
    ]
    conflicting_columns = {
        name: lit(1) for name in ("features", "prediction", "verdict", "_suffix", "key")
    }
    test_df = local_table(
        spark, [*make_synthetic_urls(2, 600), *edge_cases], LABELLED_SCHEMA
    ).withColumns(conflicting_columns)
    predictions = classify_urls(test_df, [], classifier).collect()
    assert len(predictions) == 604 and all(
        0 <= row.block_probability <= 1 for row in predictions
    )
    assert (
        sum((row.verdict == "block") == row.blocked for row in predictions)
        >= 0.97 * 600
    )


@pytest.mark.parametrize("labelled, verdict", [([], "allow"), ([("a", True)], "block")])
def test_classifier_handles_fewer_than_two_classes(spark, labelled, verdict):
    classifier = UrlClassifier.fit(
        local_table(spark, labelled, LABELLED_SCHEMA), col("blocked")
    )
    urls = local_table(spark, [("b",)], "url string")
    assert classify_urls(urls, URL_RULES, classifier).first().verdict == verdict
    assert classify_urls(urls.limit(0), URL_RULES, classifier).isEmpty()


def test_report_classifies_all_pages(spark, data_dir):
    predictions = url_verdicts(spark, data_dir).collect()
    assert sorted(row[:1] for row in predictions) == sorted(
        read_stored_rows(data_dir, "pages", "page_id")
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in predictions:
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == verdict_by_rule.get(row.rule, model_verdict)
    assert {row.rule for row in predictions} == {*verdict_by_rule, None}

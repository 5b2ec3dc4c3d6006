"""Tests for URL parsing, filter rules, and classifier accuracy on held-out URLs. All URLs are synthetic."""

import random

from cartatlas.llm.urls import Rule, UrlClassifier, filter_urls
from tests.llm.corpora import random_words, with_conflicting_columns
from tests.support import assert_same_rows, create_df

RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
    Rule("allow", "a.net", "/"),
    Rule("block", "net", "/xy"),
)


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string")
    )


def train_url_classifier(spark, rows, **train_kwargs):
    labelled_df = create_df(spark, rows, "url string, blocked int").selectExpr(
        "url", "blocked = 1 AS blocked"
    )
    return UrlClassifier.train(labelled_df, **train_kwargs)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/7?x=/en",
            "www.example.org",
            "/es/7",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
        ("x://É.com/de/\nline", "É.com", "/de/\nline", "com/de/", "block"),
        ("://com/fr/" + "a" * 50_000, "com", "/fr/" + "a" * 50_000, "com/fr/", "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://a.net/xy", "a.net", "/xy", "net/xy", "block"),
        *((url, "", "", None, "allow") for url in ("example.org/es/", "", None, None)),
    ]
    page_ids = [None, *(i // 2 for i in range(1, len(cases)))]
    pages_df = create_pages_df(
        spark, zip(page_ids, (case[0] for case in cases), strict=True)
    )
    result_df = filter_urls(pages_df, train_url_classifier(spark, []), RULES).drop(
        "block_score"
    )
    assert_same_rows(
        result_df,
        [(page_id, *case[1:]) for page_id, case in zip(page_ids, cases, strict=True)],
    )


def test_classifier_generalises_to_unseen_hosts(spark):
    rng = random.Random(0)
    topics = (("news", "wiki", "docs", "shop"), ("casino", "pills", "warez"))

    def make_example(name):
        topic = rng.choice(topics[label := int(rng.random() < 0.2)])
        return (
            rng.choice(
                [
                    f"http://{name}{topic}.test/a/1",
                    f"https://{name}.test/{topic}-{name}",
                ]
            ),
            label,
        )

    examples = list(map(make_example, dict.fromkeys(random_words(0, 2500))))
    classifier = train_url_classifier(
        spark, [*examples[300:], (None, 1), ("http://ka.test/", None)], max_examples=300
    )
    predictions = filter_urls(
        create_pages_df(spark, enumerate(url for url, _ in examples[:300])), classifier
    ).collect()
    assert (
        sum((row.verdict == "block") == examples[row.page_id][1] for row in predictions)
        >= 294
    )


def test_handles_single_class_training_data_and_empty_input(spark):
    classifier = train_url_classifier(spark, [("http://ka.test/", 0)])
    assert (
        filter_urls(create_pages_df(spark, [(1, "http://other.example/")]), classifier)
        .first()
        .verdict
        == "allow"
    )
    assert filter_urls(create_pages_df(spark, []), classifier, RULES).collect() == []

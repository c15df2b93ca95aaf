"""Tests for URL filtering. All URLs are synthetic."""

import random
from urllib.parse import urlsplit

import pytest

from signalmill.llm import queries
from signalmill.llm.url_filter import UrlModel, UrlRule, classify_urls, train_url_model
from tests.compare import assert_rows_equal, collect_column, get_executed_plan
from tests.llm.corpus import create_documents_df

PAGES = "page_id bigint, url string"
LABELS = "url string, blocked boolean"


def generate_labeled_urls(count: int, seed: int) -> list[tuple[str, bool]]:
    """Generate ``(url, blocked)`` pairs, half of which have a blocked keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for index in range(count):
        parts = [
            rng.choice(["garden", "science", "recipe", "museum"])
            + str(rng.randrange(1000))
            for _ in range(2)
        ]
        if index % 2:
            parts[rng.randrange(2)] += rng.choice(["casino", "pills", "poker"])
        rows.append((f"https://{parts[0]}.example.org/{parts[1]}", index % 2 == 1))
    return rows


def test_applies_longest_matching_rule_with_model_fallback(spark):
    long_path = "/fr/" + "é" * 200_000
    cases = [
        (
            "https://WWW.Example.com/en/a?x=1",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/es/", "net", "/es/", "net/es/", "block"),
        ("http://net/es/", "net", "/es/", "net/es/", "block"),
        (f"http://a.net{long_path}", "a.net", long_path, "net/fr/", "block"),
        ("http://planet/es/", "planet", "/es/", None, "block"),
        ("http://a.com?to=http://b.com/", "a.com", "", None, "block"),
        ("x://Ä.com:80/a\nb", "Ä.com:80", "/a\nb", None, "block"),
        ("example.com/en/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    classified_df = classify_urls(
        create_documents_df(spark, [(None, case[0]) for case in cases], PAGES),
        queries.URL_POLICY,
        UrlModel(1.0),
    )
    assert_rows_equal(
        classified_df.drop("block_probability"), [(None, *case[1:]) for case in cases]
    )
    assert not any(
        operator in get_executed_plan(classified_df)
        for operator in ("Python", "Exchange")
    )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    pages = create_documents_df(spark, [(1, "http://a.org/xy")], PAGES)
    rules = [UrlRule("block", "org", "/xy"), UrlRule("allow", "a.org", "/")]
    assert collect_column(classify_urls(pages, rules, UrlModel(0.0)), "verdict") == [
        "allow"
    ]
    rules.append(UrlRule("block", "a.org", "/"))
    assert collect_column(classify_urls(pages, rules, UrlModel(0.0)), "verdict") == [
        "block"
    ]
    assert classify_urls(pages.limit(0), rules, UrlModel(0.0)).collect() == []


def test_model_classifies_held_out_urls(spark):
    model = train_url_model(
        create_documents_df(spark, generate_labeled_urls(900, 1), LABELS), max_rows=600
    )
    held_out = generate_labeled_urls(300, 2)
    pages = create_documents_df(
        spark, [(page_id, url) for page_id, (url, _) in enumerate(held_out)], PAGES
    )
    correct = [
        (row.verdict == "block") == held_out[row.page_id][1]
        for row in classify_urls(pages, [], model).collect()
    ]
    assert sum(correct) / len(held_out) > 0.97


@pytest.mark.parametrize(
    ("labels", "blocks"),
    [
        ([], False),
        ([("http://a/", True), (None, False), ("http://b/", None)], True),
        ([("", False)] * 2, False),
    ],
)
def test_model_is_constant_with_fewer_than_two_classes(spark, labels, blocks):
    model = train_url_model(create_documents_df(spark, labels, LABELS))
    assert (model.intercept > 0, any(model.weights)) == (blocks, False)


def test_query_classifies_all_pages_and_model_agrees_with_policy(spark, learning_dir):
    pages = spark.read.parquet(f"{learning_dir}/pages.parquet").select("page_id", "url")
    rows = queries.url_verdicts(spark, learning_dir).join(pages, "page_id").collect()
    assert len(rows) == pages.count()
    for row in rows:
        _, host, path, _, _ = urlsplit(row.url)
        matching_rules = [
            r
            for r in queries.URL_POLICY
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row[1:5] == (
            host,
            path,
            rule and rule.name,
            rule.verdict if rule else model_verdict,
        )
    matches_policy = [
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in rows
        if row.rule
    ]
    assert sum(matches_policy) / len(matches_policy) > 0.95

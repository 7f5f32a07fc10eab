"""Test URL rule matching and template tree learning. All URLs are fictitious."""

import re

from tallyhouse.llm.reports import URL_RULES
from tallyhouse.llm.url_templates import classify_urls, label_by_content
from tallyhouse.session import create_local_df
from tests.llm.corpus import with_conflicting_columns, generate_words
from tests.support import get_query_plan, collect_sorted_rows


def run_judge_urls(spark, pages, labelled_urls=(), rules=()):
    return classify_urls(
        with_conflicting_columns(
            create_local_df(spark, pages, "page_id long, url string")
        ),
        with_conflicting_columns(
            create_local_df(spark, labelled_urls, "url string, bad boolean")
        ),
        rules,
    )


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://org/x", "org", "/x", "org/", "allow"),
        (
            "HTTP://É.Example.ORG/es/A?b#c",
            "É.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        (
            "http://example.org/en/17#/",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("a\n://b.com/de/x://c\n", "b.com", "/de/x://c\n", "com/de/", "block"),
        ("http://b.com:80/de/", "b.com:80", "/de/", None, "allow"),
        ("http://b.com?/de/", "b.com", "", None, "allow"),
        ("http://b.com" + "/fr" * 30_000, "b.com", "/fr" * 30_000, "com/fr/", "allow"),
    ]
    cases_with_ids = [(None, cases[0]), (0, cases[0]), *enumerate(cases)]
    result = run_judge_urls(
        spark, [(n, case[0]) for n, case in cases_with_ids], rules=URL_RULES
    )
    actual = collect_sorted_rows(result, "page_id", "host", "path", "rule", "verdict")
    assert actual == [(n, *case[1:]) for n, case in cases_with_ids]
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result))


def test_tree_separates_bad_branches_and_merges_similar_branches(spark):
    slugs = [
        f"{first}-{second}"
        for first, second in zip(generate_words(1, 40), generate_words(2, 40))
    ]
    labelled_urls = [
        ("http://tiny.test/a", True),
        ("http://shop.test/news/1", None),
        (None, False),
    ]
    for n, slug in enumerate(slugs):
        labelled_urls += [
            (f"http://shop.test/tag/{n}", True),
            (f"http://shop.test/news/{n}", False),
            (f"http://blog.test/{'abcd'[n % 4]}/{slug}", n < 4),
            (f"http://forum.test/{slug}/posts", False),
            (f"http://forum.test/{slug}/links", True),
            (f"http://spam.com/{slug}", True),
        ]
    cases = [
        ("http://shop.test/tag/777", "/tag/*", "block"),
        ("http://shop.test/news/777", "/news/*", "allow"),
        ("http://blog.test/a/unseen", "/*/*", "allow"),
        ("http://forum.test/newcomer/links", "/*/links", "block"),
        ("http://forum.test/newcomer/posts", "/*/posts", "allow"),
        ("http://other.test/tag/1", "/*/*", "allow"),
        ("http://tiny.test/a", "/*", "allow"),
        ("http://spam.com/never/seen", "/*/*", "block"),
        ("http://spam.com/fr/ruled", "/*/*", "allow"),
    ]
    result = run_judge_urls(
        spark, [(n, case[0]) for n, case in enumerate(cases)], labelled_urls, URL_RULES
    )
    actual = collect_sorted_rows(result, "page_id", "template", "verdict")
    assert actual == [(n, *case[1:]) for n, case in enumerate(cases)]


def test_content_labels_require_whole_word_match(spark):
    pages = [("a", "<p>Best CASINO!"), ("b", "alphabets"), ("c", ""), ("d", None)]
    labelled_df = label_by_content(
        create_local_df(spark, pages, "url string, html string")
    )
    assert collect_sorted_rows(labelled_df) == [
        ("a", True),
        ("b", False),
        ("c", False),
        ("d", None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_judge_urls(spark, []).isEmpty()

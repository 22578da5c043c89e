"""Test URL filters against brute-force rule matching. All URLs, usernames and rules are synthetic."""

import re
from random import Random

import pytest

from rentfold.llm import queries
from rentfold.llm.url_filters import (
    MatchConfig,
    evaluate_urls,
    filter_allowed_pages,
    create_rule_table,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import ascii_lower, sample, add_conflicting_columns
from tests.rows import make_df

RULES_SCHEMA = "verdict string, host string, path string"


def evaluate_url_rules(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = ascii_lower(host_and_path.partition("/")[0])
    path = "".join(host_and_path.partition("/")[1:])
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if (host == rule_host or host.endswith(f".{rule_host}"))
        and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def pages(spark, urls: list):
    rows = [
        url if isinstance(url, tuple) else (page_id, url)
        for page_id, url in enumerate(urls)
    ]
    return make_df(spark, rows, "page_id long, url string")


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = [
        (row["page_id"], *evaluate_url_rules(row["url"], queries.URL_RULES))
        for row in sample(sample_dir, "pages")
    ]
    assert len({row[3] for row in expected}) == 5
    assert_same_rows(
        queries.url_verdicts(spark, sample_dir).drop("canonical_rule"), expected
    )


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(prefix_bytes=1), MatchConfig(broadcast_bytes=0)],
    ids=["usual", "colliding", "salted"],
)
def test_large_rule_set_with_host_skew_matches_brute_force(spark, configure, matching):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = Random(1)

    def generate_host_and_path(max_labels: int, max_segments: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "ba", "c"], k=rng.randint(1, max_labels))
        )
        path = "/".join(
            rng.choices(["x", "y", "xy", "é"], k=rng.randint(1, max_segments))
        )
        return host, f"/{path}{rng.choice(['', '/'])}"

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4, 2))
        for _ in range(400)
    ] + [("block", "c.c", "")]
    urls = [
        "https://{}{}?q=/x".format(*generate_host_and_path(7, 6)) for _ in range(2000)
    ] + [f"http://a.c.c/{n}" for n in range(1500)]
    expected = [
        (page_id, *evaluate_url_rules(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert sum(row[3] is None for row in expected) > 100
    result_df = evaluate_urls(
        pages(spark, urls), make_df(spark, rules, RULES_SCHEMA), matching
    )
    assert_same_rows(result_df.drop("canonical_rule"), expected)


def test_handles_edge_case_urls_and_duplicate_rows(spark):
    urls = [
        None,
        "",
        "example.net/",
        "://",
        "x:///de/",
        "HTTP://Shop.EXAMPLE.net/EN/",
        "http://notexample.net/en/",
        "http://example.net/en",
        "http://example.com?to=/de/",
        "http://example.com/de/#://org/fr/",
        "?next=http://İ.org/fr/\nx",
        "http://network/",
        "http://" + "a." * 50_000 + "example.net/en" + "/b/." * 50_000,
    ]
    rows = [
        *enumerate(urls),
        (None, urls[5]),
        (None, urls[5]),
        (5, urls[5]),
        (5, urls[9]),
    ]
    result_df = evaluate_urls(
        add_conflicting_columns(pages(spark, rows)),
        create_rule_table(spark, queries.URL_RULES),
    )
    assert_same_rows(
        result_df.drop("canonical_rule"),
        [
            (page_id, *evaluate_url_rules(url, queries.URL_RULES))
            for page_id, url in rows
        ],
    )


def test_non_canonical_urls_cannot_bypass_rules(spark):
    traversal_path = "/a-folder-with-a-long-name/b/c/../../.."
    cases = {
        "http://x.net": "net/",
        "http://user:word@x.net:8080/": "net/",
        "http://example..com./de/1": "example.com/de/",
        "http://%65xample.com/%64e/": "example.com/de/",
        "http://example.com//./de/": "example.com/de/",
        "http://example.com/../en/../de/x/..": "example.com/de/",
        f"http://example.com{traversal_path}/de/": "example.com/de/",
        "http://example.com/en/x/../de/": None,
        "http://example.com/%zz/de/": None,
        "http://x.net@example.com/": None,
    }
    result_df = evaluate_urls(
        pages(spark, list(cases)), create_rule_table(spark, queries.URL_RULES)
    )
    assert_same_rows(
        result_df.select("page_id", "rule", "canonical_rule", "verdict"),
        [
            (page_id, None, rule, "block" if rule else "allow")
            for page_id, rule in enumerate(cases.values())
        ],
    )


def test_handles_tied_and_malformed_rules(spark):
    rules = [
        *[("allow", "a.org", "/"), ("block", "A.org", "/")] * 2,
        ("allow", "b.com", "/"),
        ("block", "com", "/x/"),
        ("block", "c.org", None),
        (None, "d.org", "/"),
        ("maybe", "d.org", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("block", "d.or", "g/"),
    ]
    urls = ["x://a.org/", "x://b.com/x/", "x://c.org", "x://d.org/", None]
    result_df = evaluate_urls(
        pages(spark, urls), add_conflicting_columns(create_rule_table(spark, rules))
    )
    assert_same_rows(
        result_df.select("page_id", "rule", "verdict"),
        [
            (0, "a.org/", "block"),
            (1, "b.com/", "allow"),
            (2, "c.org", "block"),
            (3, None, "allow"),
            (4, None, "allow"),
        ],
    )


def test_empty_tables(spark):
    assert (
        evaluate_urls(
            pages(spark, []), create_rule_table(spark, queries.URL_RULES)
        ).count()
        == 0
    )
    result_df = evaluate_urls(
        pages(spark, ["x://a.net/"]),
        create_rule_table(spark, []),
        MatchConfig(default="block"),
    )
    assert collect_rows(result_df) == [(0, "a.net", "/", None, "block", None)]


def test_filter_allowed_pages_preserves_input_columns(spark):
    pages_df = add_conflicting_columns(
        pages(
            spark,
            [
                "x://a.net/",
                (1, "x://example.net/en/"),
                (1, "x://example.net/en/"),
                None,
            ],
        )
    )
    pages_df = pages_df.selectExpr("*", "'theirs' AS verdict", "7 AS page", "8 AS rule")
    allowed_df = filter_allowed_pages(
        pages_df, create_rule_table(spark, queries.URL_RULES)
    )
    assert allowed_df.columns == pages_df.columns
    assert_same_rows(allowed_df, pages_df.filter("page_id > 0"))

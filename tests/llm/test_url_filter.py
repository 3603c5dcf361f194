"""Check URL rule matching against a brute-force reference. All URLs are synthetic."""

from random import Random

import pytest

from starmart.llm import jobs
from starmart.llm.prefix_sweep import with_prefixes
from starmart.llm.url_filter import classify_urls
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    generate_random_strings,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, collect_sorted_rows

RULES_SCHEMA = "host string, path string, verdict string"


def make_pages_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.mark.side_by_side
def test_url_verdicts_match_sql_definition(spark, any_corpus):
    assert_matches_sql(jobs.url_verdicts(spark, any_corpus), "url_verdicts", any_corpus)


def test_longest_matching_rule_takes_precedence(spark, many_partitions):
    rng = Random(0)

    def random_url_parts():
        labels = rng.choices(["a", "ab", "a-b", "é", ""], k=rng.randint(1, 4))
        return ".".join(labels), "".join(
            rng.choices(["/", "/a", "/😀"], k=rng.randint(0, 4))
        )

    rules = [(*random_url_parts(), rng.choice(["allow", "block"])) for _ in range(300)]
    url_parts = [random_url_parts() for _ in range(1_500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((host, path, rule, verdict))

    pages_df = make_pages_df(
        spark, [f"http://{host}{path}?q" for host, path in url_parts]
    )
    classified_df = classify_urls(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), default="block"
    )
    assert_same_rows(classified_df.drop("url").collect(), expected)


def test_prefix_stack_supports_more_than_64_levels(spark, many_partitions):
    prefixes = [("a" * length, "x") for length in range(150)] + [
        ("ab", "y"),
        ("ab", "x"),
    ]
    keys = ["a" * 200, "a" * 70 + "b", *set(generate_random_strings("ab", 50, 5))]
    result_df = with_prefixes(
        spark.createDataFrame([(key, 0) for key in keys], "key string, value int"),
        spark.createDataFrame(prefixes, "prefix string, tag string"),
    )
    assert collect_sorted_rows(result_df, "key", "stack") == sorted(
        (
            key,
            sorted(
                (len(prefix), tag) for prefix, tag in prefixes if key.startswith(prefix)
            ),
        )
        for key in keys
    )


def test_handles_malformed_rules_empty_rules_and_conflicting_columns(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, ["x://a.org/b"]), "host", "rule", "verdict"
    )
    rules_df = spark.createDataFrame(
        [("ORG", None, None), ("org", "", "allow")], RULES_SCHEMA
    )
    classified_df = classify_urls(pages_df, with_conflicting_columns(rules_df))
    assert collect_sorted_rows(classified_df, "host", "rule", "verdict") == [
        ("a.org", "org", "block")
    ]
    assert_conflicting_columns_preserved(classified_df)
    assert collect_sorted_rows(
        classify_urls(pages_df, rules_df.limit(0)), "rule", "verdict"
    ) == [(None, "allow")]

import re
from collections import Counter
from itertools import product

import pytest

from wreckoner.llm.bloom import build_bloom_filter
from wreckoner.llm.url_filter import classify_urls
from wreckoner.sources.tables import create_small_dataframe

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
    ("b.example.com", "", "block"),
]


def rule_by_rule(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        url,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


@pytest.mark.parametrize("bits_per_entry", [16, 0.01])
def test_applies_longest_matching_rule_regardless_of_bloom_filter_size(
    spark, without_broadcasts, bits_per_entry
):
    hosts = [
        "org",
        "EXAMPLE.org",
        "a.b.example.org",
        "myexample.org",
        "example.org:80",
        "É.com",
    ]
    hosts += ["a.b.example.com", "example.org.net", ".org", "org.", ""]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/",
        "/en/12",
        "/fr/x",
        "/de/\n",
        "?x=/de/",
        "#/es/",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        "",
        "example.org/es/",
        "a?b://com/de/://org/",
        "x://org/" + "y" * 1_000_000,
    ]
    urls += ["http://example.org/es/1"] * 100
    pages_df = create_small_dataframe(
        spark, [(url, 0, 0) for url in urls], "url string, host int, verdict int"
    )
    unrelated_blocklist_df = spark.range(2000).selectExpr(
        "concat('http://elsewhere.test/', id) AS url"
    )
    rules_df = create_small_dataframe(
        spark, [*RULES, RULES[0], (None, "/", "block")], RULE_SCHEMA
    )
    classified_df = classify_urls(
        pages_df, rules_df, unrelated_blocklist_df, bits_per_entry=bits_per_entry
    )
    assert Counter(classified_df.collect()) == Counter(map(rule_by_rule, urls))


def test_blocklist_applies_to_normalized_urls_unless_a_rule_matches(spark):
    expected_verdicts = {
        "http://WWW.example.net:80/a/?y=2&utm_source=feed&x=1#top": "block",
        "https://example.net/a?x=1&y=2": "block",
        "https://example.net/a?x=1": "allow",
        "https://example.net/A?x=1&y=2": "allow",
        "https://m.example.net/a?x=1&y=2": "allow",
        "https://example.org/a": "allow",
    }
    blocklist = [
        ("https://example.net/a?x=1&y=2",),
        ("https://example.org/a",),
        (None,),
    ]
    classified_df = classify_urls(
        create_small_dataframe(spark, zip(expected_verdicts), "url string"),
        create_small_dataframe(spark, RULES, RULE_SCHEMA),
        create_small_dataframe(spark, blocklist, "url string"),
    )
    assert {
        row.url: row.verdict for row in classified_df.collect()
    } == expected_verdicts


def test_empty_tables(spark):
    pages_df = create_small_dataframe(spark, [("x://a/b",)], "url string")
    empty_rules_df = create_small_dataframe(spark, [], RULE_SCHEMA)
    classified_df = classify_urls(pages_df, empty_rules_df, default="block")
    assert classified_df.collect() == [("x://a/b", "a", "/b", None, "block")]
    assert classify_urls(pages_df.limit(0), empty_rules_df).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = build_bloom_filter(spark.range(20_000), "id")
    matched_ids = [
        n for (n,) in spark.range(220_000).filter(might_contain("id")).collect()
    ]
    assert (
        set(range(20_000)) <= set(matched_ids)
        and len(matched_ids) < 20_000 + 0.003 * 200_000
    )

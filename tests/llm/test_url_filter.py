"""Tests that token-indexed URL filtering matches a brute-force check of every rule against every URL."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from paygrain.llm import queries, url_filter
from tests.llm.corpora import collect_tuples

# All hosts in this module are synthetic test data.
WILDCARD_RULES = {
    "ads*.example.net/": "block",
    "Example.NET/a/*/c": "block",
    "example.net/a/b/c": "allow",
    "*/tr": "block",
    "shop.example.com": "block",
    "com/a+b(": "block",
}
PATTERNS = dict.fromkeys(["^ES^", "^ads*^y^", "comm", "b(^", "\\^"], "block") | {
    "^shop^example^": "allow"
}


def expected_filter_result(
    url: str | None, rules: dict[str, str], patterns: dict[str, str]
) -> tuple:
    _, separator, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest if separator else "").groups()
    host = host.encode().lower().decode()

    def matches_site_rule(rule: str) -> bool:
        rule_host, slash, rule_path = rule.partition("/")
        host_pattern, path_pattern = (
            re.escape(x).replace(r"\*", ".*")
            for x in (rule_host.lower(), slash + rule_path)
        )
        host_match = host and re.fullmatch(rf"(?s)(.*\.)?{host_pattern}", host)
        return bool(host_match and re.match(f"(?s){path_pattern}", path))

    def matches_pattern(pattern: str) -> bool:
        wildcard_regexes = {"*": ".*", "^": r"([^a-z0-9]|\A|\Z)"}
        return bool(
            host
            and re.search(
                "(?asi)"
                + "".join(wildcard_regexes.get(x, re.escape(x)) for x in pattern),
                host + path,
            )
        )

    def select_best_match(matches, verdicts: dict[str, str]) -> str | None:
        return max(
            matches,
            key=lambda rule: (len(rule), verdicts[rule] == "block", rule),
            default=None,
        )

    if rule := select_best_match(filter(matches_site_rule, rules), rules):
        return host, path, rule, rules[rule], None
    pattern = select_best_match(filter(matches_pattern, patterns), patterns)
    return host, path, None, patterns.get(pattern, "allow"), pattern


def test_indexed_rules_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    hosts = "org xorg a.org EXAMPLE.org notexample.org m.example.org example.org:80 com shop.example.com É.com".split()
    hosts += [
        "ads1.example.net",
        "x.ads.y.example.net",
        "example.net",
        "shop.example.common",
        "",
        "a\n.org",
    ]
    paths = [
        "",
        "/",
        "/es/",
        "/es",
        "/ES/",
        "/en/1",
        "/en/12/x",
        "/en/21",
        "/fr/\n",
        "/de/",
        "/a/b/c",
        "/a/x/y/cd",
    ]
    paths += [
        "/track",
        "/a+b(",
        "/aab(",
        "/aab(x",
        "/test",
        "/Poker-night",
        "/pokerface",
        "/a\\",
    ]
    urls = [
        f"http://{host}{path}{rng.choice(['', '?q=/es/', '#org/'])}"
        for host in hosts
        for path in paths
    ]
    pages = [
        *enumerate([*urls, None, "", "example.org/es/", "x?u=http://example.org/es/"]),
        (None, urls[20]),
    ]
    pages += [(0, "https://example.org/es/hot")] * 40
    rules = queries.URL_RULES | WILDCARD_RULES
    patterns = queries.URL_PATTERNS | PATTERNS
    pages_df = spark.createDataFrame(pages, "page_id bigint, url string").withColumns(
        {"host": F.lit(1), "rule": F.lit(2)}
    )

    rule_dfs = (
        url_filter.create_rule_table(spark, verdicts | {"": "block"})
        for verdicts in (rules, patterns)
    )
    result_df = url_filter.filter_urls(pages_df, *rule_dfs)
    assert Counter(collect_tuples(result_df)) == Counter(
        (page_id, *expected_filter_result(url, rules, patterns))
        for page_id, url in pages
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    url_tokens_df = spark.createDataFrame(
        [(t,) for t in [""] * 9 + ["org"] * 5 + ["example"] * 3 + ["en"] * 4], ["token"]
    )
    rules_df = url_filter.create_rule_table(
        spark,
        dict.fromkeys(["example.org/en/1", "org/es/", "ex*.org/", "*/en"], "block"),
    )
    patterns_df = url_filter.create_rule_table(
        spark, dict.fromkeys(["^Example^org^", "rare.org/x", "rare"], "block")
    )
    compiled_df = url_filter.compile_site_rules(rules_df).union(
        url_filter.compile_patterns(patterns_df)
    )
    assert dict(
        collect_tuples(
            url_filter.index_rules(compiled_df, url_tokens_df), "rule", "token"
        )
    ) == {
        "example.org/en/1": "example",
        "org/es/": "es",
        "ex*.org/": "org",
        "*/en": "",
        "^Example^org^": "example",
        "rare.org/x": "org",
        "rare": "",
    }


def test_handles_empty_pages_or_rules(spark):
    pages_df = spark.createDataFrame(
        [(1, "http://a.org/")], "page_id bigint, url string"
    )
    assert not collect_tuples(
        url_filter.filter_urls(
            pages_df.limit(0), url_filter.create_rule_table(spark, queries.URL_RULES)
        )
    )
    unmatched_df = url_filter.filter_urls(
        pages_df, url_filter.create_rule_table(spark, {}), default="block"
    )
    assert collect_tuples(unmatched_df) == [(1, "a.org", "/", None, "block", None)]


def test_plan_uses_only_native_operators_and_equi_joins(spark, small_data):
    plan = (
        queries.url_verdicts(spark, small_data)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop|html", plan)

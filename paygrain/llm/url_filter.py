"""Match URLs against allow and block rules using an inverted index on each rule's rarest literal token.

A *site rule* specifies a host and a path prefix. A *pattern* can match anywhere in the host and path, and applies to
URLs that match no site rule.

Testing every rule against every URL would require a cross join. A rule can only match a URL that contains all of its
complete tokens, so it is indexed by the token that occurs in the fewest URLs. An equi-join on URL tokens yields a few
candidate rules, and only their regexes are evaluated. This module uses only built-in DataFrame functions.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrain.llm.documents import select_typed_columns
from paygrain.operators.joins import lookup_join
from paygrain.operators.staging import stage_to_parquet

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SEPARATORS = r"[^A-Za-z0-9]+"
_BOUNDARY = r"(?:[^A-Za-z0-9]|\A|\z)"
# A token next to a wildcard, or at an unanchored end of a rule, may be only a substring of the URL's token.
_PARTIAL_TOKENS = r"[A-Za-z0-9]*\*[A-Za-z0-9]*|\A[A-Za-z0-9]+|[A-Za-z0-9]+\z"
# Every URL includes the empty token, so a rule with no complete token is tested against all URLs.
_CATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, verdict_by_rule: Mapping[str, str]
) -> DataFrame:
    """Create a rules DataFrame for `filter_urls` from a small rule-to-verdict mapping."""
    rules, verdicts = (
        F.lit(list(values)).cast("array<string>")
        for values in (verdict_by_rule.keys(), verdict_by_rule.values())
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(rules, verdicts)))
        .toDF("rule", "verdict")
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    patterns: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, pattern) for every row of `pages` (page_id, url).

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased; the path follows up to `?` or `#`.
    Both the site `rules` and the `patterns` have columns (rule, verdict) and support `*` as a wildcard.

    - The site rule `example.org/en/` matches that host and its subdomains if the path starts with `/en/`.
    - The pattern `^casino^` matches anywhere in the host and path, ignoring ASCII case. `^` matches the start or end
      of the combined host and path, or one character that is not an ASCII letter or digit.

    Site rules take precedence over patterns. Ties go to the longest rule, then block over allow, then the last in
    code-point order. The best match is returned in `rule` or `pattern`. If nothing matches, both are null and the
    verdict is `default`.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Duplicate rows and rows with a
    null id are evaluated normally. Rules that are null or empty, or have a null verdict, are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    parsed_urls = select_typed_columns(pages, page_id="bigint", url="string").select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    host_path = F.concat("host", "path")
    url_tokens = parsed_urls.filter(F.col("host") != "").select(
        "host", "path", F.explode(_tokens(host_path)).alias("token")
    )
    compiled_rules = (
        compile_site_rules(rules)
        if patterns is None
        else compile_site_rules(rules).union(compile_patterns(patterns))
    )
    candidates = lookup_join(
        url_tokens, stage_to_parquet(index_rules(compiled_rules, url_tokens)), ["token"]
    )
    precedence = F.struct(
        "is_site", F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = (
        candidates.filter(F.rlike(host_path, "regex"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
    )
    return lookup_join(parsed_urls, best_matches, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.is_site"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.when(~F.col("best.is_site"), F.col("best.rule")).alias("pattern"),
    )


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules to (rule, verdict, is_site, tokens, regex). A match requires all tokens and the regex."""
    raw_host = F.substring_index("rule", "/", 1)
    host = _lower_ascii(raw_host)
    path = F.substr(F.col("rule"), F.length(raw_host) + 1)
    path_regex = F.when(path == "", F.lit(r"(?:/|\z)")).otherwise(
        _pattern_to_regex(path, wildcard=".*")
    )
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _pattern_to_regex(host, wildcard="[^/]*"),
        path_regex,
    )
    return _compile_rules(
        rules, F.concat(F.lit("."), host, F.lit("/"), path), regex, is_site=True
    )


def compile_patterns(patterns: DataFrame) -> DataFrame:
    """Compile patterns to the same schema as `compile_site_rules`."""
    regex = F.replace(
        _pattern_to_regex(F.col("rule"), wildcard=".*"), F.lit(r"\^"), F.lit(_BOUNDARY)
    )
    return _compile_rules(
        patterns, F.col("rule"), F.concat(F.lit("(?si)"), regex), is_site=False
    )


def index_rules(compiled_rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return one (rule, verdict, is_site, regex, token) row per rule, keyed by its rarest token in `url_tokens`."""
    rule_tokens = compiled_rules.withColumn("token", F.explode("tokens")).drop("tokens")
    matched_tokens = lookup_join(
        url_tokens,
        stage_to_parquet(rule_tokens.select("token").distinct()),
        ["token"],
        "left_semi",
    )
    token_counts = lookup_join(
        rule_tokens, matched_tokens.groupBy("token").count(), ["token"], "left"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return token_counts.groupBy("rule", "verdict", "is_site", "regex").agg(
        F.min_by("token", sort_key).alias("token")
    )


def _compile_rules(
    rules: DataFrame, rule_text: Column, regex: Column, *, is_site: bool
) -> DataFrame:
    valid_rules = (
        select_typed_columns(rules, rule="string", verdict="string")
        .dropna()
        .filter(F.col("rule") != "")
    )
    tokens = _tokens(F.regexp_replace(rule_text, _PARTIAL_TOKENS, "/"))
    return valid_rules.withColumns(
        {"is_site": F.lit(is_site), "tokens": tokens, "regex": regex}
    )


def _tokens(text: Column) -> Column:
    return F.array_union(
        F.split(_lower_ascii(text), _SEPARATORS), F.array(F.lit(_CATCH_ALL_TOKEN))
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _pattern_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard)

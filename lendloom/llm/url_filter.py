"""URL filtering against large rule sets, using only built-in DataFrame functions.

Each rule is compiled to a regular expression and indexed by whichever of its literal tokens is
rarest among the URLs. A URL's tokens look up the few candidate rules, and only those are evaluated,
so the cost scales with the number of URLs rather than with a cross join of URLs and rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    when,
)

from lendloom.llm.tables import settle
from lendloom.operators.joins import LookupTable
from lendloom.sources.scratch import checkpoint

SITE_RULE_SCHEMA = "host string, path string, verdict string"
PATTERN_RULE_SCHEMA = "pattern string, verdict string"

# Added to every URL so that rules without a complete literal token are still looked up.
_CATCH_ALL_TOKEN = ""
_SUBDOMAIN_PREFIX_PATTERN = r"\A(?:[^/?#]*\.)?"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_first_group(url, r"://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_first_group(url, r"://[^/?#]*([^?#]*)")


def apply_url_rules(
    pages: DataFrame,
    site_rules: DataFrame,
    pattern_rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` for each page.

    A site rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest match wins and is reported in ``rule``. If none
    matches, the longest matching pattern rule (``pattern``, ``verdict``) applies, falling back to
    ``default``. Ties on length are broken in favour of ``block``.

    Patterns are searched for in everything after ``://``, ignoring ASCII case. ``*`` matches any
    text, and ``^`` matches the start, the end or any character other than an ASCII letter or digit.
    A leading ``||`` anchors to the start of the host or a subdomain, and a trailing ``|`` to the end.

    A URL that is null or lacks ``://`` has an empty host and path. Rules containing a null are
    ignored, except that a null path is treated as empty. All rows are returned, including
    duplicates and rows with a null id, and URLs are not truncated. Other columns are ignored, and
    empty input produces an empty result.
    """
    url = pages[url_col].cast("string")
    after_host = _extract_first_group(url, r"(?s)://[^/?#]*(.*)")
    urls_df = pages.select(
        pages[id_col].alias("page_id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        concat(url_host(url), after_host).alias("address"),
    )
    tokens = split(_ascii_lower(col("address")), "[^a-z0-9]+")
    tokens = array_distinct(array_append(tokens, _CATCH_ALL_TOKEN))
    postings = (
        urls_df.select("address")
        .distinct()
        .select("address", explode(tokens).alias("token"))
    )
    rules = _compile_site_rules(site_rules).unionByName(
        _compile_pattern_rules(pattern_rules)
    )
    candidates = build_rule_index(rules, postings).join(postings, "inner")
    candidates = candidates.select("address", inline("rules"))
    priority = struct(
        "is_site", length("name"), col("verdict") == "block", "name", "verdict"
    )
    best_matches = settle(
        candidates.filter(regexp_like("address", "expression"))
        .groupBy("address")
        .agg(F.max(priority).alias("best"))
    )
    return urls_df.join(best_matches.hint("shuffle_hash"), "address", "left").select(
        "page_id",
        "host",
        "path",
        when(col("best.is_site"), col("best.name")).alias("rule"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
        when(~col("best.is_site"), col("best.name")).alias("pattern"),
    )


def build_rule_index(rules: DataFrame, postings: DataFrame) -> LookupTable:
    """Build an inverted index from ``token`` to ``rules``, keying each rule by its rarest token."""
    token_regex = r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
    tokens = regexp_extract_all(_ascii_lower(col("literals")), lit(token_regex), 0)
    rule_tokens = checkpoint(
        rules.dropna().select(
            struct("is_site", "name", "verdict", "expression").alias("rule"),
            explode(array_append(tokens, _CATCH_ALL_TOKEN)).alias("token"),
        )
    )
    token_lookup = LookupTable(rule_tokens.select("token").distinct(), ["token"])
    url_counts = (
        token_lookup.restrict(postings).groupBy("token").agg(count("*").alias("urls"))
    )
    sort_key = struct(coalesce("urls", lit(0)), -length("token"), "token")
    rarest_tokens = (
        rule_tokens.join(url_counts, "token", "left")
        .groupBy("rule")
        .agg(F.min(sort_key).alias("least"))
    )
    by_token = rarest_tokens.groupBy(col("least.token").alias("token"))
    return LookupTable(by_token.agg(collect_list("rule").alias("rules")), ["token"])


def _compile_site_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(rules["host"])
    path = coalesce(rules["path"], lit(""))
    regex = concat(
        lit(_SUBDOMAIN_PREFIX_PATTERN),
        _escape_regex(host),
        lit(r"(?=[/?#]|\z)"),
        _escape_regex(path),
    )
    return rules.select(
        lit(True).alias("is_site"),
        concat(host, path).alias("name"),
        rules["verdict"],
        regex.alias("expression"),
        concat(lit("|"), host, lit("|"), translate(path, "*", "|")).alias("literals"),
    )


def _compile_pattern_rules(rules: DataFrame) -> DataFrame:
    pattern = rules["pattern"]
    body = _escape_regex(regexp_replace(pattern, r"\A\|\||\|\z", ""), but="*^")
    body = replace(body, lit("*"), lit(".*"))
    body = replace(body, lit("^"), lit(r"(?:\A|[^a-z0-9]|\z)"))
    start_anchor = when(pattern.startswith("||"), _SUBDOMAIN_PREFIX_PATTERN).otherwise(
        ""
    )
    end_anchor = when(pattern.endswith("|"), r"\z").otherwise("")
    return rules.select(
        lit(False).alias("is_site"),
        pattern.alias("name"),
        rules["verdict"],
        concat(lit("(?is)"), start_anchor, body, end_anchor).alias("expression"),
        pattern.alias("literals"),
    )


def _extract_first_group(text: Column, regex: str) -> Column:
    return coalesce(regexp_extract(text, regex, 1), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column, but: str = "") -> Column:
    return regexp_replace(text, rf"[\p{{Punct}}&&[^a{but}]]", r"\\$0")

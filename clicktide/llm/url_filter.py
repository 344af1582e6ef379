"""Allow or block URLs by pattern rules, using an inverted index to avoid a cross join.

Each rule is indexed by its literal token that is least frequent among the URLs. Joining on a URL's
tokens yields a few candidate rules, and only their regular expressions are evaluated.

A rule has a ``host``, which also matches its subdomains, and a ``path`` prefix. In both, ``*``
matches any sequence of characters and ``^`` a token boundary, so the host ``*^casino^*`` matches
``big-casino.example`` but not ``casinos.example``. Tokens are runs of ASCII letters and digits.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.text import ascii_lower, text_or_empty
from clicktide.operators.joins import lookup_join
from clicktide.storage.workspace import materialize

ALLOW = "allow"
BLOCK = "block"

_RULES_TYPE = "array<struct<host string, path string, verdict string, priority int>>"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_URL_TOKEN = "[A-Za-z0-9]+"
# Exclude text adjacent to a wildcard, since it may match only part of a URL token.
_LITERAL_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Added to every URL and used as the index key for rules with no literal token.
_MATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str, int]]
) -> DataFrame:
    """Create a small rules DataFrame with ``host``, ``path``, ``verdict`` and ``priority``.

    For large rule sets, prefer reading files with the same schema.
    """
    rules_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1, numPartitions=1).select(
        F.inline(rules_array.cast(_RULES_TYPE))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each page's URL against the rules and assign a verdict.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``priority`` and ``verdict``, with
    one row per input row, including duplicates and rows with a null ID.

    The host follows the first ``://`` and is lower-cased; the path ends before ``?`` or ``#``. Both
    are empty if the URL is null or has no ``://``. Matching rules are ranked by highest priority,
    then greatest length, then block over allow. If none matches, ``rule`` is null and the verdict
    is ``default``. A null host or path in a rule matches anything.
    """
    url = text_or_empty("url")
    parsed_urls = pages.select(
        "page_id",
        "url",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        # Salt the grouping key to avoid skew from very common URLs.
        F.xxhash64("page_id").alias("spread"),
    )
    key_cols = ["spread", "host", "path"]
    token_array = F.array_append(
        _extract_tokens(F.col("host"), F.col("path"), _URL_TOKEN), _MATCH_ALL_TOKEN
    )
    url_tokens = parsed_urls.select(*key_cols, F.explode(token_array).alias("token"))

    precedence = F.struct(
        "priority", F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = (
        lookup_join(
            url_tokens, index_rules(rules, url_tokens), "token", spread_by="spread"
        )
        .where(F.regexp_like(F.concat("host", "path"), F.col("regex")))
        .groupBy(*key_cols)
        .agg(F.max(precedence).alias("winner"))
    )
    return parsed_urls.join(best_matches, key_cols, "left").select(
        "page_id",
        "url",
        "host",
        "path",
        "winner.rule",
        "winner.priority",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its rarest literal ``token`` in ``url_tokens``."""
    host = ascii_lower(F.coalesce("host", F.lit("*")))
    path = text_or_empty("path")
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    # Paths match by prefix, which is equivalent to a trailing wildcard.
    literal_tokens = _extract_tokens(host, F.concat(path, F.lit("*")), _LITERAL_TOKEN)
    rule_tokens = materialize(
        rules.select(
            F.concat(host, path).alias("rule"),
            "verdict",
            F.coalesce("priority", F.lit(0)).alias("priority"),
            regex.alias("regex"),
            F.explode_outer(literal_tokens).alias("token"),
        )
    )
    token_counts = url_tokens.groupBy("token").count()
    rarest_token = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token"))
    return materialize(
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("rule", "verdict", "priority", "regex")
        .agg(F.coalesce(rarest_token, F.lit(_MATCH_ALL_TOKEN)).alias("token"))
    )


def _extract_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Extract distinct host and path tokens, prefixing path tokens with a slash."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(part, F.lit(pattern), 0) for part in (host, path)
    )
    return F.array_union(
        host_tokens, F.transform(path_tokens, lambda token: F.concat(F.lit("/"), token))
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\\.+?$|()\[\]{}]", r"\\$0")
    with_boundaries = F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY))
    return F.replace(with_boundaries, F.lit("*"), F.lit(wildcard_regex))

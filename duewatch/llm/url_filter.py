"""Filter URLs against an arbitrarily large rule list without testing every rule on every URL.

A rule has the form `host/path`. It matches that host and all its subdomains when the rest of the
URL starts with `/path`. A rule without `/` matches any path. `*` matches any characters within the
host or within the rest of the URL, and `^` matches a token boundary, where a token is a run of
ASCII letters and digits. Hosts are compared ASCII case-insensitively; paths are case-sensitive.

Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are joined to this
inverted index by token, and only the resulting candidate rules have their regexes evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.corpus import (
    broadcast_if_small,
    lower_ascii,
    unique_column_name,
    stored,
)
from duewatch.operators.joins import disable_broadcast
from duewatch.workspace import materialize

RULE_SCHEMA = "rule string, verdict string, priority int"

# Site-specific rules. These take priority over the host keyword patterns.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Hostname keywords that indicate gambling, adult content, drug spam, link farms and ad servers.
BLOCKED_HOST_WORDS = (
    *("bets", "betting", "casino", "casinos", "gambling", "jackpot", "poker"),
    *("adult", "escort", "escorts", "porn", "porno", "xxx"),
    *("cialis", "pills", "viagra"),
    *("linkfarm", "spam", "warez"),
    *("ads", "adserver", "popunder"),
)

_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Every URL gets the empty token, so rules without a complete literal token are still evaluated.
_WILDCARD_TOKEN = ""


def build_default_rules(spark: SparkSession) -> DataFrame:
    """Return the site rules plus one lower-priority block rule per blocked host keyword."""
    site_rules = [(rule, verdict, 1) for rule, verdict in SITE_RULES.items()]
    keyword_rules = [(f"*^{word}^*", "block", 0) for word in BLOCKED_HOST_WORDS]
    return spark.createDataFrame(site_rules + keyword_rules, RULE_SCHEMA)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best matching `rule` and the `verdict`.

    `rules` follows RULE_SCHEMA. Among matching rules, the highest priority wins, then the longest,
    then `block`. If none matches, `rule` is null and the verdict is `default`. Rules with a null
    pattern or verdict are ignored, and a null priority ranks lowest.

    The host runs from the first `://` to `/`, `?` or `#`, and the path continues to `?` or `#`.
    Both are empty if the URL is null or has no `://`. Duplicate rows are kept, with equal results.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path, suffix = (
        F.regexp_extract(url, "(?s)://([^/?#]*)([^?#]*)(.*)", n) for n in (1, 2, 3)
    )
    address = F.concat(lower_ascii(host), path, suffix)
    join_key = unique_column_name(pages, "address")
    best_rule_col = unique_column_name(pages, "best")
    best_rules = _best_rules(pages.select(address.alias("address")), rules).toDF(
        join_key, best_rule_col
    )
    output_columns = {
        "host": lower_ascii(host),
        "path": path,
        "rule": F.col(best_rule_col)["rule"],
        "verdict": F.coalesce(F.col(best_rule_col)["verdict"], F.lit(default)),
    }
    joined = pages.withColumn(join_key, address).join(
        disable_broadcast(best_rules), join_key, "left"
    )
    return joined.withColumns(output_columns).drop(join_key, best_rule_col)


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each rule with its `regex` and its least frequent `token` in the `address` column."""
    rules = rules.select("rule", "verdict", "priority").dropna(
        subset=["rule", "verdict"]
    )
    host = lower_ascii(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", "(?s)/.*", 0)
    normalized_rule = F.concat(host, F.lit("^"), lower_ascii(path), F.lit("*"))
    literals = F.regexp_extract_all(
        normalized_rule, F.lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0
    )
    rule_tokens = rules.withColumn("token", F.explode_outer(literals)).fillna(
        {"token": _WILDCARD_TOKEN}
    )
    rule_tokens = materialize(rule_tokens, "rule-tokens")

    distinct_tokens = broadcast_if_small(
        rule_tokens.select("token").distinct(), F.octet_length("token")
    )
    url_tokens = (
        _tokenize_addresses(addresses)
        .select("token")
        .join(distinct_tokens, "token", "left_semi")
    )
    with_counts = rule_tokens.join(url_tokens.groupBy("token").count(), "token", "left")
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    indexed_rules = with_counts.groupBy(*rules.columns).agg(
        F.min(sort_key)["token"].alias("token")
    )

    subdomain_regex = F.when(host.startswith("*"), r"(?s)\A").otherwise(
        r"(?s)\A(?:[^/?#]*\.)?"
    )
    regex = F.concat(
        subdomain_regex,
        _pattern_to_regex(host, "[^/?#]*"),
        F.lit("(?![^/?#])"),
        _pattern_to_regex(path, ".*"),
    )
    return indexed_rules.withColumn("regex", regex)


@stored
def _best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    index = materialize(index_rules(rules, addresses), "rule-index")
    row_bytes = F.octet_length(F.concat("rule", "verdict", "token", "regex"))
    candidates = _tokenize_addresses(addresses).join(
        broadcast_if_small(index, row_bytes), "token"
    )
    matches = candidates.filter(F.rlike("address", F.col("regex")))
    rank = F.struct("priority", F.length("rule").alias("length"), "verdict", "rule")
    return matches.groupBy("address").agg(F.max(rank).alias("best"))


def _tokenize_addresses(addresses: DataFrame) -> DataFrame:
    tokens = F.split(lower_ascii(F.col("address")), "[^a-z0-9]+")
    distinct_tokens = F.array_union(tokens, F.lit([_WILDCARD_TOKEN]))
    return addresses.select("address", F.explode(distinct_tokens).alias("token"))


def _pattern_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY_PATTERN))
    return F.replace(with_boundaries, F.lit("*"), F.lit(wildcard_regex))

"""Tests for domain rules and wildcard patterns on synthetic URLs."""

import random
from itertools import product

from duewatch.llm import corpus
from duewatch.llm.url_filter import (
    RULE_SCHEMA,
    build_default_rules,
    index_rules,
    apply_url_rules,
)
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    table,
    add_conflicting_columns,
)

LONG_PATH = "/en/" + "a/" * 100_000
CASES = [
    (
        "https://Example.COM/en/1?x#y",
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "x://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://casino.com/", "casino.com", "/", "com/", "allow"),
    ("http://casino.com?/", "casino.com", "", "*^casino^*", "block"),
    ("http://free-bets.org/a", "free-bets.org", "/a", "*^bets^*", "block"),
    ("http://alphabets.org/casino", "alphabets.org", "/casino", None, "allow"),
    ("http://É.NET/fr/\nx", "É.net", "/fr/\nx", "net/fr/", "block"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
    ("http://a.org/?to=http://b.net/fr/", "a.org", "/", None, "allow"),
    ("http://a.org/b.net/fr/", "a.org", "/b.net/fr/", None, "allow"),
    (
        f"http://example.com{LONG_PATH}",
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
    *[
        (url, "", "", None, "allow")
        for url in ("example.com/en/", "", None, None, "://")
    ],
]


def test_default_rules_return_expected_verdicts(spark):
    pages = add_conflicting_columns(
        table(spark, "pages", [(None, case[0]) for case in CASES])
    )
    result = apply_url_rules(
        pages.withColumn("rule", pages.html), build_default_rules(spark)
    )
    rows = collect_and_check_passthrough(result)
    assert to_multiset(
        (r.url, r.host, r.path, r.rule, r.verdict) for r in rows
    ) == to_multiset(CASES)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    patterns = ["shop.com/cart", "news.com/", "*tracker*", "*^news^*/Shop/"]
    rules = make_df(spark, RULE_SCHEMA, [(rule, "block") for rule in patterns])
    addresses = make_df(
        spark,
        "address string",
        [("news.org/news",), ("news.com/",), ("shop.com/news",)],
    )
    assert to_multiset(index_rules(rules, addresses), "rule", "token") == to_multiset(
        zip(patterns, ["shop", "com", "", "shop"])
    )


def find_match_ends(pattern, text, starts):
    """Return the end offsets of all matches of `pattern` in `text` that begin at an offset in `starts`."""
    for symbol in pattern:
        if symbol == "*":
            starts = set(range(min(starts, default=len(text) + 1), len(text) + 1))
        elif symbol == "^":
            starts = {pos for pos in starts if not f" {text} "[pos : pos + 2].isalnum()}
        else:
            starts = {pos + 1 for pos in starts if text[pos : pos + 1] == symbol}
    return starts


def matches_rule(rule, host, path):
    host_pattern, slash, path_pattern = rule.partition("/")
    label_starts = {
        0,
        *(pos + 1 for pos, character in enumerate(host) if character == "."),
    }
    return len(host) in find_match_ends(
        host_pattern, host, label_starts
    ) and find_match_ends(slash + path_pattern, path, {0})


def test_indexed_matching_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    rng = random.Random(1)

    def random_string(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randrange(1, 5)))

    patterns = [
        f"{random_string('aab.-*^')}/{random_string('aab/(*^')}" for _ in range(300)
    ]
    rules = [
        (rule, rng.choice(["allow", "block"]), rng.randrange(2)) for rule in patterns
    ]
    hosts, paths = (
        {random_string(alphabet) for _ in range(25)} for alphabet in ("aab.-", "aab/(")
    )
    addresses = list(product(hosts, (f"/{path}" for path in paths)))
    pages = table(
        spark, "pages", [(1, f"http://{host}{path}") for host, path in addresses]
    )
    result = apply_url_rules(
        pages, make_df(spark, RULE_SCHEMA, [*rules, (None, "block"), ("*",)]), "ask"
    )

    def find_best_match(host, path):
        matches = [
            (priority, len(rule), verdict, rule)
            for rule, verdict, priority in rules
            if matches_rule(rule, host, path)
        ]
        return max(matches, default=(0, 0, "ask", None))[2:]

    expected = [(*address, *find_best_match(*address)) for address in addresses]
    assert to_multiset(result, "host", "path", "verdict", "rule") == to_multiset(
        expected
    )
    assert len({row[3] for row in expected}) > 10

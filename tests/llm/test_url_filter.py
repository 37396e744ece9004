"""Test trie-based URL filtering against a linear scan of the rules."""

import random

import pytest

from cartlake.llm.url_filter import Rule, apply_url_rules
from tests.comparison import get_physical_plan, rows
from tests.llm.corpus import with_conflicting_columns


def create_pages_df(spark, urls: list):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_host_and_path_matching_and_rule_precedence(spark):
    rules = [
        Rule("block", "net", "/"),
        Rule("allow", "Example.net", "/en/"),
        Rule("block", "example.net", "/en/priv"),
        Rule("allow", "tie.org", None),
        Rule("block", "tie.org"),
        Rule("block", None),
    ]
    cases = [
        (
            "http://A.Example.NET/en/X?q=/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        (
            "x://example.net/en/privy",
            "example.net",
            "/en/privy",
            "example.net/en/priv",
            "block",
        ),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("x://Ä.com/\n?u=http://b.net/", "Ä.com", "/\n", None, "allow"),
        ("http://tie.org#", "tie.org", "", "tie.org", "block"),
        ("://" + "a." * 9000 + "net/", "a." * 9000 + "net", "/", "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [url for url, *_ in cases]), "host", "_best"
    )
    result_df = apply_url_rules(pages_df, rules)
    assert rows(result_df, "url", "host", "path", "rule", "verdict") == sorted(
        cases, key=repr
    )
    assert set(rows(result_df, "_best")) == {("mine",)}
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("max_trie_bytes", [2**27, 10_000])
def test_random_rules_match_linear_scan_with_single_or_multiple_tries(
    spark, max_trie_bytes
):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(70)
    ]
    url_parts = [generate_host_and_path() for _ in range(500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(rule.host + rule.path), rule.verdict, rule.host + rule.path)
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        expected.append(max(matching_rules, default=(0, "block", None))[1:])
    result_df = apply_url_rules(
        create_pages_df(spark, [f"https://{host}{path}" for host, path in url_parts]),
        spark.createDataFrame(rules),
        default="block",
        max_trie_bytes=max_trie_bytes,
    )
    assert [
        (row.verdict, row.rule) for row in result_df.orderBy("page_id").collect()
    ] == expected


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    assert rows(
        apply_url_rules(create_pages_df(spark, ["http://a/"]), []), "verdict"
    ) == [("allow",)]
    assert (
        apply_url_rules(create_pages_df(spark, []), [Rule("block", "a")]).collect()
        == []
    )
    with pytest.raises(ValueError, match="not allow or block"):
        apply_url_rules(create_pages_df(spark, []), [Rule("deny", "a")])

import random
import re

from rollbook.llm import queries, url_filter
from rollbook.llm.url_filter import judge_urls, build_rule_table
from tests.llm.corpora import (
    assert_matches_sql,
    to_multiset,
    documents,
    with_clashing_columns,
)

SITE_RULES = [(verdict, rule, 0) for rule, verdict in queries.SITE_RULES.items()]


def judged(spark, urls, rules, **options):
    pages = with_clashing_columns(
        documents(spark, [(url,) for url in urls], "url string")
    )
    result = judge_urls(pages, build_rule_table(spark, rules), **options)
    return result.select("url", "host", "path", "rule", "verdict").collect()


def matches_rule(rule, host, path):
    def to_regex(pattern):
        boundary = r"(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
        return "".join({"*": ".*", "^": boundary}.get(c, re.escape(c)) for c in pattern)

    rule_host, slash, rule_path = rule.partition("/")
    host_match = re.fullmatch(rf"(.*\.)?{to_regex(rule_host)}", host)
    return host_match and re.match(to_regex(slash + rule_path), path)


def test_classifies_example_urls(spark):
    long_path = "/es/" + "x/" * 100_000
    # These URLs are synthetic.
    expected = [
        (
            "https://W.Example.ORG/es/1?x#y",
            "w.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "unknown"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "unknown"),
        ("http://É\n.com/de/\n", "É\n.com", "/de/\n", "com/de/", "block"),
        ("http://a.net/b.com/de/", "a.net", "/b.com/de/", None, "unknown"),
        ("a://com/fr/?u=b://com/de/", "com", "/fr/", "com/fr/", "allow"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "unknown"),
        ("", "", "", None, "unknown"),
        (None, "", "", None, "unknown"),
    ]
    rules = [*SITE_RULES, *SITE_RULES, ("block", None, 0), (None, "net/", None)]
    urls = [row[0] for row in expected]
    assert to_multiset(judged(spark, urls, rules, default="unknown")) == to_multiset(
        expected
    )


def test_rule_index_matches_brute_force_with_shuffle_join(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(url_filter, "_BROADCAST_BYTES", 0)
    rng = random.Random(1)

    def random_string(alphabet, length_bound):
        return "".join(rng.choices(alphabet, k=rng.randrange(1, length_bound)))

    urls = [
        f"h://{random_string('aab.-', 6)}/{random_string('aab/+(', 6)}"
        for _ in range(400)
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            f"{random_string('ab.*^', 4)}/{random_string('ab/*^+(', 4)}",
            n % 2,
        )
        for n in range(150)
    ]
    rows = judged(spark, urls, rules)
    assert len({row.rule for row in rows}) > 20
    for _, host, path, rule, verdict in rows:
        matching_rules = [
            (priority, len(r), v, r)
            for v, r, priority in rules
            if matches_rule(r, host, path)
        ]
        assert (verdict, rule) == max(matching_rules, default=(0, 0, "allow", None))[2:]


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens = (
        [("org",)] * 5
        + [("example",)] * 4
        + [("/es",)]
        + [("/en",)] * 9
        + [("com",)] * 2
    )
    rules = build_rule_table(spark, [*SITE_RULES[:3], ("block", "*ad*/", 0)])
    index = url_filter._build_rule_index(
        rules, documents(spark, tokens, "token string")
    )
    assert dict(index.select("rule", "token").collect()) == {
        "org/": "org",
        "example.org/es/": "/es",
        "example.org/en/1": "example",
        "*ad*/": "",
    }


def test_handles_empty_inputs(spark):
    assert judged(spark, [], SITE_RULES) == []
    assert judged(spark, ["h://a/"], []) == [("h://a/", "a", "/", None, "allow")]


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir, writes):
    assert_matches_sql(spark, queries.url_verdicts, sample_dir, "pages")
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop", "".join(write.plan for write in writes)
    )

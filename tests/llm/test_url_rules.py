"""Compare the range join with brute-force URL rule matching. All URLs are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from clearwell.llm import definitions, queries
from clearwell.llm.url_rules import apply_url_rules
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import fetch_sql_rows, table

RULES_SCHEMA = "verdict string, host string, path string"
OUTPUT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def run_url_rules(spark, urls, rules, **options):
    pages_df = table(spark, "url string", zip(urls))
    conflicting_columns = {
        name: lit(0) for name in ("host", "rule", "verdict", "key", "range", "step")
    }
    return apply_url_rules(
        pages_df.withColumns(conflicting_columns),
        table(spark, RULES_SCHEMA, rules),
        **options,
    )


def brute_force_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "review"))[2:]


def test_deeply_nested_rules_match_brute_force(spark):
    rng = random.Random(1)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def random_path(max_length):
        return "/" + "".join(rng.choices("/ab!\U0010ffff", k=rng.randrange(max_length)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(3), random_path(5))
        for _ in range(300)
    ]
    urls = [
        f"https://{random_host(4)}{random_path(7)}{rng.choice(['', '?q=/a', '#/b'])}"
        for _ in range(1500)
    ]
    urls += [urls[0]] * 700 + [f"http://h{i}.a/" for i in range(400)]
    urls += [
        None,
        "",
        "a/b",
        "://",
        "x://AB.A",
        "x://É/",
        "x://a?y://ab/",
        "x://a:8/\n",
        "x://.a/",
    ]
    result_df = run_url_rules(spark, urls, rules, default="review").select(
        *OUTPUT_COLUMNS
    )
    assert_same_rows(
        result_df.collect(), (brute_force_verdict(url, rules) for url in urls)
    )


def test_longest_rule_wins_with_deterministic_tie_breaking(spark):
    rules = [
        ("allow", "B.test", None),
        ("block", "test", "/x"),
        ("block", "test", "/long/path"),
        ("allow", "c.test", "/"),
        ("block", "c.test", "/"),
        (None, "d.test", "/"),
        ("block", None, "/"),
    ]
    urls = [
        "x://ab.test",
        "x://b.test/long/path",
        "x://b.test/x",
        "x://c.test/",
        "x://d.test/",
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            run_url_rules(spark, urls, rules), "url", "rule", "verdict"
        )
    ] == [
        (None, "allow"),
        ("test/long/path", "block"),
        ("b.test", "allow"),
        ("c.test/", "block"),
        (None, "allow"),
    ]


def test_bare_hosts_strips_credentials_port_and_trailing_dot(spark):
    urls = ["x://ok.test@bad.test.:8080/", "x://bad.test@ok.test/"]
    result_df = run_url_rules(
        spark, urls, [("block", "bad.test", "/")], bare_hosts=True
    )
    assert collect_sorted_rows(result_df, "host", "verdict") == [
        ("bad.test", "block"),
        ("ok.test", "allow"),
    ]


def test_handles_empty_inputs_and_very_long_urls(spark):
    long_url = "x://" + "a." * 50_000 + "test/" + "b" * 100_000
    assert collect_sorted_rows(
        run_url_rules(spark, [long_url], []), "rule", "verdict"
    ) == [(None, "allow")]
    assert collect_sorted_rows(
        run_url_rules(spark, [long_url], [("block", "a.test", "/b")]), "verdict"
    ) == [("block",)]
    assert run_url_rules(spark, [], [("block", "test", "/")]).collect() == []


def test_url_verdicts_match_reference_sql_without_python_udfs(spark, corpus):
    verdicts_df = queries.url_verdicts(spark, corpus)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop|Cartesian|html",
        get_physical_plan(verdicts_df),
    )
    assert_same_rows(
        verdicts_df.collect(), fetch_sql_rows(corpus, definitions.URL_VERDICTS_SQL)
    )

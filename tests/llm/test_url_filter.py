import pytest

from larderline.llm import queries
from larderline.llm.url_filter import classify_urls
from tests.llm.support import assert_equals_sql
from tests.support.compare import collect_sorted_tuples

RULES_SCHEMA = "host string, path string, verdict string"

# Synthetic URLs mapped to the rule each is expected to match.
URLS = {
    "https://WWW.Example.NET/en/1?x=/de/": "example.net/en/",
    "https://example.net/EN/": "net/",
    "https://badexample.net/en/": "net/",
    "x://net/": "net/",
    "https://example.net": None,
    "https://example.net?/en/": None,
    "https://example.net:80/": None,
    "https://a.b.c.d.e.f.g.example.com/de/#top": "example.com/de/",
    "https://example.com/de": None,
    "https://a.org/fr/x://b.net/": "org/fr/",
    "https://" + "a." * 50_000 + "org/fr/" + "b/" * 50_000: "org/fr/",
    "https://É.net/\n": "net/",
    "example.net/en/": None,
    "": None,
    None: None,
}


def pages(spark, rows):
    df = spark.createDataFrame(list(rows), "page_id long, url string").coalesce(2)
    return df.selectExpr(
        "*", "'extra' AS host", "'extra' AS verdict", "'extra' AS salt"
    )


def test_edge_case_urls_use_longest_matching_rule(spark, either_limits):
    rows = [*enumerate(URLS), (0, "x://net/"), (0, "x://net/"), (None, "x://net/")]
    result_df = classify_urls(
        pages(spark, rows), spark.createDataFrame(queries.URL_RULES, RULES_SCHEMA)
    )
    assert dict(result_df.select("url", "rule").collect()) == URLS
    assert_equals_sql(result_df, queries.URL_VERDICTS_SQL, pages=pages(spark, rows))


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_hash_prefix_collision_does_not_cause_false_match(spark, prefix_bytes):
    rules_df = spark.createDataFrame(
        [(f"{i}.example", "/", "block") for i in range(0, 999, 2)], RULES_SCHEMA
    )
    pages_df = pages(spark, ((i, f"https://{i}.example/") for i in range(300)))
    blocked_df = classify_urls(pages_df, rules_df, prefix_bytes=prefix_bytes).where(
        "verdict = 'block'"
    )
    assert collect_sorted_tuples(blocked_df.select("page_id")) == [
        (i,) for i in range(0, 300, 2)
    ]


def test_tie_break_prefers_longer_host_then_block_verdict(spark):
    rules = [("A.b", "/", "allow"), ("b", "/cd", "block"), ("c", None, "allow")]
    rules += [("c", "", "block"), (None, "/", "block"), ("d", "/", None)]
    pages_df = pages(spark, enumerate(["x://a.b/cde", "x://b/cde", "x://c", "x://d/"]))
    result_df = classify_urls(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), default="unlisted"
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_tuples(result_df.select("page_id", "verdict"))
    ]
    assert verdicts == ["allow", "block", "block", "unlisted"]


def test_handles_empty_input_and_empty_rules(spark):
    empty_rules_df = spark.createDataFrame([], RULES_SCHEMA)
    assert classify_urls(pages(spark, []), empty_rules_df).count() == 0
    assert (
        classify_urls(pages(spark, [(1, "x://net/")]), empty_rules_df).first().verdict
        == "allow"
    )


def test_query_matches_reference_sql_on_sample_data_without_python_udfs(
    spark, sample_dir, capsys
):
    result_df = queries.url_verdicts(spark, sample_dir)
    pages_df = queries.read_table(spark, sample_dir, "pages")
    assert_equals_sql(result_df, queries.URL_VERDICTS_SQL, pages=pages_df)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "RDD", "html"))

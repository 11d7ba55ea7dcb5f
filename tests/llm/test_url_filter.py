"""Test the range join and URL rules against brute-force prefix and rule matching."""

import random
import re

from basketlens.llm.definitions import URL_VERDICTS_SQL
from basketlens.llm.prefix_sweep import with_matching_prefixes
from basketlens.llm.queries import URL_RULES, url_verdicts
from basketlens.llm.tables import read_corpus_table
from basketlens.llm.url_filter import apply_url_rules, create_rules_df
from tests.llm.corpus import (
    assert_no_python_udfs,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_rows


def reference_verdict(url: str | None, rules) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))


def test_returns_all_matching_prefixes_shortest_first(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices("ab\U0010ffff", k=rng.randrange(8))) for _ in range(2_000)
    ]
    prefixes = sorted(set(rng.sample(keys, 150)), key=len)
    matches_df = with_matching_prefixes(
        make_df(spark, "key string", [(key,) for key in keys]),
        make_df(spark, "prefix string, value string", zip(prefixes, prefixes)),
    )
    assert_rows_equal(
        matches_df, [(key, list(filter(key.startswith, prefixes))) for key in keys]
    )


def test_handles_nested_rules_ties_and_edge_case_urls(spark):
    rng = random.Random(2)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "aa", "a-a", "É"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "".join(rng.choices(["/", "/x", "/xy", "/X"], k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(200)
    ]
    urls = [
        f"x://{random_host().upper()}{random_path()}{rng.choice(['', '?/x', '#/x'])}"
        for _ in range(1_500)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://a:80/x",
        "x://a./",
        "x://.a/",
        "x://a/y://aa",
        "x://a/\n",
    ]
    urls += ["x://a/" + "x" * 100_000, *["x://aa.a/x"] * 700]
    pages_df = make_df(spark, "id long, url string", enumerate(urls))
    pages_df = with_conflicting_columns(pages_df, "host", "rule", "key")
    ignored_rules = [
        ("block", None, "/"),
        ("maybe", "a", "/xy/xy"),
        ("block", "a", "/x?"),
    ]

    verdicts_df = apply_url_rules(
        pages_df, create_rules_df(spark, rules + ignored_rules)
    )
    assert_rows_equal(
        verdicts_df.select("id", "key", "host", "path", "rule", "verdict"),
        [
            (page_id, "mine", *reference_verdict(url, rules))
            for page_id, url in enumerate(urls)
        ],
    )


def test_handles_empty_rules_or_pages(spark):
    pages_df = make_df(spark, "url string", [("http://a/",)])
    verdicts_df = apply_url_rules(pages_df, create_rules_df(spark, []), default="block")
    assert_rows_equal(verdicts_df.select("rule", "verdict"), [(None, "block")])
    assert (
        apply_url_rules(pages_df.limit(0), create_rules_df(spark, URL_RULES)).collect()
        == []
    )


def test_sample_verdicts_match_reference_without_python_udfs(spark, sample):
    page_rows = collect_rows(read_corpus_table(spark, sample, "pages"))
    verdicts_df = url_verdicts(spark, sample)
    assert_rows_equal(
        verdicts_df,
        [
            (page_id, *reference_verdict(url, URL_RULES))
            for page_id, url, _ in page_rows
        ],
    )
    assert_rows_equal(verdicts_df, run_corpus_sql(sample, URL_VERDICTS_SQL))
    assert_no_python_udfs(verdicts_df)

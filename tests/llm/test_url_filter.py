import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwinnow.llm import queries, queries_sql
from tabwinnow.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    Rule,
    apply_url_rules,
    sort_longest_first,
)
from tests.helpers import assert_same_rows, get_query_plan, run_sql
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus,
    sort_rows,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id bigint, url string"
GLOBS = st.lists(
    st.sampled_from(["a", "é", "/", "?", "*", "**", r"\*"]), max_size=9
).map("".join)


def matches_glob(glob: str, string: str) -> bool:
    def to_regex(match: re.Match) -> str:
        return {"?": "[^/]", "*": "[^/]*", "**": ".*"}.get(
            match[0][:2], re.escape(match[0][-1])
        )

    return bool(re.fullmatch(re.sub(r"\\.|\*+|.", to_regex, glob), string))


@settings(deadline=None)
@given(
    st.lists(GLOBS, max_size=40),
    st.lists(st.text("aé/*z", max_size=10), max_size=20),
    st.integers(0, 130),
)
def test_automaton_returns_first_matching_glob(globs, strings, padding):
    globs = ["x" * padding, *globs]
    expected = [
        next(
            (n for n, glob in enumerate(globs) if matches_glob(glob, string)),
            len(globs),
        )
        for string in strings
    ]
    assert (
        GlobAutomaton(globs).first_match(pa.array(strings, pa.string())).tolist()
        == expected
    )


def test_matches_reference_sql_and_prunes_html_column(spark, sf_dir):
    verdicts_df = queries.url_filter(spark, sf_dir)
    assert_same_rows(
        verdicts_df.toArrow(), run_sql(queries_sql.URL_VERDICTS_SQL, sf_dir)
    )
    assert "ReadSchema: struct<page_id:bigint,url:string>" in get_query_plan(
        verdicts_df
    )


def test_url_parsing_and_rule_precedence(spark, tmp_path):
    long_path = "/en/" + "x" * 30_000
    cases = {
        None: ("", "", None, ALLOW),
        "example.net/de/": ("", "", None, ALLOW),
        "http://example.net": ("example.net", "", None, ALLOW),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://internet/": ("internet", "/", None, ALLOW),
        "HTTP://É.Example.NET/en/a?b#c": (
            "É.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://a.com/b.net/": ("a.com", "/b.net/", None, ALLOW),
        "http://a.com?to=http://b.net/": ("a.com", "", None, ALLOW),
        "a\n://example.com/de/\n#/": (
            "example.com",
            "/de/\n",
            "example.com/de/",
            BLOCK,
        ),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", ALLOW),
        "http://casino.org": ("casino.org", "", None, BLOCK),
        "http://a.org/casino": ("a.org", "/casino", None, ALLOW),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
    }
    create_corpus(spark, enumerate(cases), PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert [
        row[1:5] for row in sorted(queries.url_filter(spark, str(tmp_path)).collect())
    ] == list(cases.values())


def test_large_rule_set_and_tie_breaking(spark):
    rules = [Rule.for_site(f"site{n}.org", "/*", BLOCK) for n in range(3000)]
    rules.append(Rule.for_site("site7.org", "/*", ALLOW))
    urls = ["x://www.site2999.org/*/a", "x://site7.org/*", "x://site7.org/a"]
    verdicts_df = apply_url_rules(
        create_corpus(spark, enumerate(urls), PAGE_SCHEMA), sort_longest_first(rules)
    )
    assert collect_sorted_by_id(verdicts_df, "verdict") == [BLOCK, BLOCK, ALLOW]


def test_handles_duplicates_clashing_columns_empty_rules_and_empty_input(spark):
    pages = with_clashing_columns(
        create_corpus(spark, [(None, "x://a/b")] * 2, PAGE_SCHEMA)
    )
    assert (
        sort_rows(apply_url_rules(pages, [], default=BLOCK))
        == [(None, "a", "/b", None, BLOCK)] * 2
    )
    assert apply_url_rules(pages.limit(0), queries.SITE_RULES).collect() == []

"""Tests that the glob automaton agrees with equivalent regexes and the longest matching rule takes precedence."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from funnelmill.llm.queries import URL_RULES, url_verdicts
from funnelmill.llm.statements import URL_VERDICTS_SQL
from funnelmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    apply_url_rules,
)
from tests.llm.support import get_physical_plan, run_sql
from tests.support import assert_same_rows, make_df, collect_sorted_rows

GLOB_TO_REGEX = {
    "**": ".*",
    "*": "[^/]*",
    "?": "[^/]",
    r"\*": r"\*",
    "a": "a",
    "é": "é",
    "/": "/",
}
GLOBS = st.lists(
    st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=8).map("".join), max_size=40
)


@settings(deadline=None, max_examples=300)
@given(GLOBS, st.lists(st.text("aé/*z😀", max_size=8), max_size=20))
def test_automaton_finds_first_matching_glob(globs, texts):
    patterns = [
        re.sub(r"\*\*|\\\*|.", lambda token: GLOB_TO_REGEX[token[0]], glob)
        for glob in globs
    ] + [".*"]
    expected = [
        next(
            index
            for index, pattern in enumerate(patterns)
            if re.fullmatch(pattern, text)
        )
        for text in texts
    ]
    assert GlobAutomaton(globs).first_matches(texts).tolist() == expected


def test_state_bits_carry_across_machine_words():
    globs = [f"*.site{number}.test/{'x' * (number % 150)}?/**" for number in range(500)]
    texts = [
        f"www.site{number}.test/{'x' * (number % 150)}y/page" for number in range(501)
    ]
    assert GlobAutomaton(globs).first_matches(texts).tolist() == list(range(501))


def test_classifies_edge_case_urls(spark):
    cases = [
        (None, "", "", None, ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        ("http://example.com", "example.com", "", None, ALLOW),
        (
            "HTTP://EXAMPLE.com/en/A?b=/c#d",
            "example.com",
            "/en/A",
            "example.com/en/",
            BLOCK,
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://a.org/x.net/es/", "a.org", "/x.net/es/", None, ALLOW),
        ("http://a.org?to=http://b.net/es/", "a.org", "", None, ALLOW),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, ALLOW),
        (
            "://net/fr/\n" + "x" * 20_000,
            "net",
            "/fr/\n" + "x" * 20_000,
            "net/fr/",
            BLOCK,
        ),
    ] * 2
    pages_df = make_df(spark, "url string, host int", [(case[0], 1) for case in cases])
    assert_same_rows(apply_url_rules(pages_df, URL_RULES), cases)
    assert apply_url_rules(pages_df.limit(0), URL_RULES).isEmpty()
    assert set(
        collect_sorted_rows(apply_url_rules(pages_df, [], BLOCK), "rule", "verdict")
    ) == {(None, BLOCK)}


def test_bare_hosts_option_ignores_port_and_userinfo(spark):
    urls = [
        "http://me@bad.test.:81/",
        "http://bad.test",
        "http://bad.testing/",
        "http://ok.test/a/b.exe",
    ]
    rules = [UrlRule.site(BLOCK, "bad.test"), UrlRule.glob(BLOCK, "**.exe")]
    verdicts_df = apply_url_rules(
        make_df(spark, "id int, url string", enumerate(urls)), rules, bare_hosts=True
    )
    assert collect_sorted_rows(verdicts_df, "id", "rule") == list(
        enumerate(["bad.test", "bad.test", None, "**.exe"])
    )


def test_sample_matches_reference_sql_without_shuffle(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    assert_same_rows(verdicts_df, run_sql(URL_VERDICTS_SQL, sample_dir))
    assert not re.search("Exchange|html", get_physical_plan(verdicts_df))

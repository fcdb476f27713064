"""Page verdicts on made-up pages: rules against a plain search, links against power iteration."""

from __future__ import annotations

import pytest

from innflow.llm.url_filters import DAMPING, Rule, host_links, judge_pages, match_rules, rule_table, spread, with_address
from innflow.session import new_workspace

SCHEMA = "page_id long, url string, html string, host string"
RULES = [Rule("block", "net/"), Rule("allow", "good.net/en/"), Rule("block", "good.net/en/x"), Rule("block", "bad.org/")]


def link(*hosts: str) -> str:
    return "".join(f'<p><A class="x" href="https://{h}/a?b#c">t</a>' for h in hosts)


PAGES = [
    (1, "http://WWW.Good.net/en/1?q=/x", link("friend.com", "FRIEND.com", "www.good.net"), "clash"),
    (2, "https://good.net/en/xyz#/en/", None, None),
    (3, "https://bad.org/", "", ""),
    (4, "http://farm.com/a", link("bad.org") + "<a href='/own'>", None),
    (5, "http://friend.com?x=1", "<a href=//bad.org> <a title='http://no.com'>", None),
    (6, None, link("bad.org"), None), (7, "mailto:x", link("bad.org"), None), (8, "http://", "<a " * 20_000, None),
    (9, "http://notbad.org/" + "a/" * 50_000, None, None), (9, "http://notbad.org/" + "a/" * 50_000, None, None),
    (None, "https://x.y.net/p", None, None),
]


def plain_rule(host: str, path: str) -> str | None:
    fits = [
        r.place for r in RULES
        if ("." + host).endswith("." + r.place.split("/")[0]) and path.startswith(r.place[r.place.index("/"):])
    ]
    return max(fits, key=len, default=None)


def test_addresses_and_rules(spark):
    addresses = with_address(spark.createDataFrame(PAGES, SCHEMA))
    got = {r["page_id"]: (r["host"], r["path"]) for r in addresses.collect()}
    assert got[1] == ("www.good.net", "/en/1")
    assert got[2] == ("good.net", "/en/xyz")
    assert got[5] == ("friend.com", "")
    assert got[6] == got[7] == got[8] == ("", "")
    ruled = match_rules(addresses.select("host", "path").distinct(), rule_table(spark, RULES)).collect()
    assert [r for r in ruled if r["rule"] != plain_rule(r["host"], r["path"])] == []
    assert {r["rule"] for r in ruled} == {None, *(r.place for r in RULES)}


def test_links_between_hosts(spark):
    links = {(r["host"], r["target"]): r["links"] for r in host_links(spark.createDataFrame(PAGES, SCHEMA)).collect()}
    assert links == {("www.good.net", "friend.com"): 2, ("farm.com", "bad.org"): 1, ("friend.com", "bad.org"): 1}


def test_scores_equal_power_iteration(spark):
    links = {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 2, ("c", "a"): 1, ("d", "c"): 5, ("e", "e2"): 1}
    seeds = {"a": "trust", "c": "distrust"}
    got = spread(
        spark.createDataFrame([(*k, v) for k, v in links.items()], "host string, target string, links long"),
        spark.createDataFrame(list(seeds.items()), "host string, kind string"),
        new_workspace(spark, "spread-test"),
        tolerance=1e-7,
    )
    for kind in ("trust", "distrust"):
        ways = links if kind == "trust" else {(b, a): n for (a, b), n in links.items()}
        start = {h: float(k == kind) for h, k in seeds.items()}
        score = dict(start)
        for _ in range(80):
            new = dict(start)
            for (a, b), n in ways.items():
                out = sum(m for (x, _), m in ways.items() if x == a)
                new[b] = new.get(b, 0) + DAMPING * score.get(a, 0) * n / out
            score = new
        for r in got.collect():
            assert r[kind] == pytest.approx(score.get(r["host"], 0), abs=1e-6)


def test_verdicts(spark):
    judged = judge_pages(spark.createDataFrame(PAGES, SCHEMA), rule_table(spark, RULES)).collect()
    assert len(judged) == len(PAGES)
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judged}
    assert got == {
        1: ("good.net/en/", "allow"), 2: ("good.net/en/x", "block"), 3: ("bad.org/", "block"),
        4: (None, "block"), 5: (None, "allow"),  # both link to bad.org, but a trusted host links to friend.com
        6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"), None: ("net/", "block"),
    }


def test_empty_table_and_no_rules(spark):
    assert judge_pages(spark.createDataFrame([], SCHEMA), rule_table(spark, RULES)).count() == 0
    no_rules = rule_table(spark, RULES).limit(0)
    assert {r["verdict"] for r in judge_pages(spark.createDataFrame(PAGES, SCHEMA), no_rules).collect()} == {"allow"}

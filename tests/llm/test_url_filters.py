"""URL verdicts: longest rules, and scores against plain power series over a small link graph."""

import random

import numpy as np
from pyspark.sql import functions as F

from lexiflow.llm.url_filters import RULES, Rule, host_links, judge_urls, longest_rule, propagated, url_parts

PAGE = "page_id int, url string, html string, host string"


def anchors(*urls):
    return "<p>" + "".join(f'<a class="x" href="{url}">there</a>' for url in urls) + "</p>"


def test_hosts_and_paths(spark):
    cases = {
        "HTTPS://WWW.Exämple.ORG/A/b?q=http://x/#top": ("www.exämple.org", "/A/b"),
        "http://É.org": ("É.org", ""),
        "http://a.org?x/y": ("a.org", ""),
        "http://a.org:80#/y": ("a.org:80", ""),
        "a\nb://c/d\ne": ("c", "/d\ne"),
        "://": ("", ""),
        "x://y://z/": ("y:", "//z/"),
        "no scheme/at/all": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    host, path = url_parts(F.col("url"))
    rows = spark.createDataFrame([(url,) for url in cases], "url string").select("url", host, path).collect()
    assert {row[0]: (row[1], row[2]) for row in rows} == cases


def test_longest_rule_wins(spark):
    cases = {
        ("a.org", "/x"): "org/",
        ("org", "/"): "org/",
        ("a.org", ""): None,
        ("aorg", "/"): None,
        ("example.org", "/es/1"): "example.org/es/",
        ("m.example.org", "/en/12"): "example.org/en/1",
        ("notexample.org", "/es/1"): "org/",
        ("m.example.org", "/en/2"): "org/",
        ("b.com", "/de/"): "com/de/",
        ("b.com", "/de"): None,
        ("", ""): None,
    }
    frame = spark.createDataFrame([*cases], "host string, path string")
    rule = longest_rule(F.col("host"), F.col("path"), RULES)
    assert {(row.host, row.path): row.rule for row in frame.select("host", "path", rule["rule"].alias("rule")).collect()} == cases
    equal = [Rule("allow", "a", "/b/"), Rule("block", "a", "/b/")]
    assert frame.limit(1).select(longest_rule(F.lit("a"), F.lit("/b/"), equal)["verdict"]).first()[0] == "block"


def test_links_join_different_hosts_once(spark):
    html = anchors("http://B.org/1", "//b.org/2", "/own", "https://a.org/", "c.org") + "<a data-href='http://d.org'><link href='http://e.org/'><A\nHREF = http://f.org>"
    rows = [(1, "http://a.org/", html, ""), (2, "http://a.org/2", html, ""), (3, None, html, ""), (4, "http://a.org/", None, ""), (5, "http://b.org", "<a " * 200_000, "")]
    assert sorted(map(tuple, host_links(spark.createDataFrame(rows, PAGE)).collect())) == [("a.org", "b.org"), ("a.org", "f.org")]


def test_scores_equal_power_series(spark):
    rng = random.Random(6)
    hosts = [f"h{i}" for i in range(30)]
    links = {(rng.choice(hosts[:20]), rng.choice(hosts)) for _ in range(90)} | {("h0", host) for host in hosts[1:]}
    links = sorted((a, b) for a, b in links if a != b)
    seeds = [("h0", 1.0, 0.0), ("h3", 0.5, 0.25), ("h7", 0.0, 1.0), ("h8", 0.0, 0.0)]
    found = propagated(
        spark.createDataFrame(seeds, "host string, trust double, distrust double"),
        spark.createDataFrame(links, "source string, target string"),
        damping=0.5, tolerance=1e-9,
    )
    found = {row.host: (row.trust, row.distrust) for row in found.collect()}
    for side, ends in enumerate([links, [(b, a) for a, b in links]]):
        step = np.zeros((30, 30))
        for a, b in ends:
            step[hosts.index(b), hosts.index(a)] = 0.5 / sum(source == a for source, _ in ends)
        start = np.zeros(30)
        for seed in seeds:
            start[hosts.index(seed[0])] = seed[1 + side]
        scores = np.linalg.solve(np.eye(30) - step, start)
        assert np.allclose([found.get(host, (0, 0))[side] for host in hosts], scores, atol=1e-7)


def test_unlisted_hosts_follow_their_links(spark):
    bad, good = "http://bad.example.org/es/1", "http://good.org/1"
    pages = [
        (1, good, anchors("http://friend.net/", "http://bad.example.org/"), ""),
        (2, bad, anchors("http://good.org/"), ""),
        (3, "http://friend.net/a", "", ""),
        (4, "http://spam.net/a", anchors(bad), ""),
        (5, "http://feeder.net/", anchors("http://spam.net/"), ""),
        (6, "http://alone.net/", None, ""),
        (7, "http://mixed.com/en/1", "", ""), (8, "http://mixed.com/de/1", "", ""), (9, "http://mixed.com/fr/1", "", ""), (10, "http://mixed.com/fr/2", "", ""),
        (11, "http://worse.com/en/1", "", ""), (12, "http://worse.com/de/1", "", ""),
        (13, None, "", ""), (14, "", "", ""), (6, "http://alone.net/", None, ""),
    ]
    rows = judge_urls(spark.createDataFrame(pages, PAGE)).collect()
    assert len(rows) == len(pages)
    verdicts = {row.page_id: (row.rule, row.verdict) for row in rows}
    assert verdicts == {
        1: ("org/", "allow"), 2: ("example.org/es/", "block"), 3: (None, "allow"), 4: (None, "block"), 5: (None, "block"), 6: (None, "allow"),
        7: (None, "allow"), 8: ("com/de/", "block"), 9: ("com/fr/", "allow"), 10: ("com/fr/", "allow"),
        11: (None, "block"), 12: ("com/de/", "block"), 13: (None, "allow"), 14: (None, "allow"),
    }
    assert judge_urls(spark.createDataFrame([], PAGE)).isEmpty()

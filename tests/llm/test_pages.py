"""Main texts and URL verdicts on invented pages."""

from __future__ import annotations

import pytest

from vidlens.llm.host_trust import judge_urls, spread_trust
from vidlens.llm.main_text import extract_pages, extract_text

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/bad/")]
BODY = "A paragraph with enough words to be an article of its own, and then a few more. "
PAGES = "page_id long, url string, html string, host string, verdict string, rule int, n_chars string"


@pytest.mark.parametrize("html, text", [
    (f"<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{BODY}&amp; &eacute;<p>Second\n  <b>bold</b> part"
     "</article><div class=comments><p>Nice article!</p></div><footer>Imprint</footer></body>",
     f"Title\n\n{BODY}& é\n\nSecond bold part"),
    (f"<div id=sidebar><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></div><div class=story><p>{BODY}</p><p>{BODY}</p>"
     "<script>var x = '<p>no</p>'</script></div><div class='cookie-notice'>We use cookies</div>",
     f"{BODY.strip()}\n\n{BODY.strip()}"),
    ("<body><div>" + "<div>{}</div>".format(f"<p>{BODY * 6}</p>" * 5) * 2 + "</div></body>",
     "\n\n".join([(BODY * 6).strip()] * 10)),
    # A head without an end, text in a form around the page, and wrappers named after what they have beside the story.
    (f"<html><head><title>Name</title><meta charset=utf-8><body><p>{BODY}</p><p>{BODY}</p></body>", f"{BODY.strip()}\n\n{BODY.strip()}"),
    (f"<head><title>Name</title><p>{BODY}</p>", BODY.strip()),
    (f"<body><div class='page has-sidebar no-comments'><article><p>{BODY}</p></article></div>", BODY.strip()),
    (f"<body><div class='content-sidebar'><div id=sidebar><p>Aside</p></div><article><p>{BODY}</p></article></div>", BODY.strip()),
    (f"<form id=page><div class=menu><a href=/>Home</a></div><div><p>{BODY * 3}</p></div></form>", (BODY * 3).strip()),
    # Comments longer than the story, each an article of its own.
    (f"<article><p>{BODY}</p></article><section id=comments><article class=comment><p>{BODY * 9}</p></article></section>",
     BODY.strip()),
    (f"<div class=story><p>{BODY}</p></div><div class=comments><p>{BODY * 9}</p></div>", BODY.strip()),
    # A title and a lead beside the story.
    (f"<body><h1>Title</h1><p>A short lead.</p><div class=story><p>{BODY * 5}</p><p>{BODY * 5}</p></div><div><a href=/>More</a></div>",
     "\n\n".join(["Title", "A short lead.", *[(BODY * 5).strip()] * 2])),
    (f"<body><h1>Title</h1><p>Site news</p><article><p>{BODY * 5}</p></article>", f"Title\n\n{(BODY * 5).strip()}"),
    ("", ""), (None, ""), ("<nav><a href=/>Home</a></nav>", ""), ("<p>unclosed <i>text", "unclosed text"),
])
def test_main_text(html, text):
    assert extract_text(html) == text


def test_deeply_nested_pages_don_t_end_the_job():
    assert extract_text("<div>" * 5000 + f"<p>{BODY}</p>") == BODY.strip()


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", f"<article><p>{BODY}</p></article>", "h", "v", 1, "n"), (None, None, None, None, None, None, None)]
    found = extract_pages(spark.createDataFrame(rows * 2, PAGES)).collect()
    assert sorted(r.n_chars for r in found) == [0, 0, len(BODY.strip()), len(BODY.strip())]
    assert extract_pages(spark.createDataFrame([], PAGES)).collect() == []


def test_longest_rule_wins_and_links_decide_the_rest(spark):
    link = '<a href="https://{}/x">there</a>'
    urls = {1: ("http://a.com/x?q#f", ""), 2: ("HTTP://Example.COM/en/1", ""), 3: ("https://www.example.com/en/1", ""),
            4: ("https://notexample.com/en/", ""), 5: ("https://b.com", ""), 6: (None, ""), 7: ("no-scheme.com/en/", ""),
            8: ("https://spam.net/bad/1", ""), 9: ("https://farm.org/1", link.format("spam.net")),
            10: ("https://friend.org/", ""), 11: ("https://c.com/1", link.format("friend.org")), 12: ("https://spam.net/ok", "")}
    rows = [(i, url, html, "h", "v", 1, "n") for i, (url, html) in urls.items()]
    rows += [(13, "https://spam.net/bad/2", None, "h", "v", 1, "n")] * 2
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, PAGES), RULES).collect()}
    assert {i: (r.rule, r.verdict) for i, r in found.items()} == {
        1: ("com/", "allow"), 2: ("example.com/en/", "block"), 3: ("www.example.com/en/", "allow"), 4: ("com/", "allow"),
        5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: ("net/bad/", "block"), 9: (None, "block"),
        10: (None, "allow"), 11: ("com/", "allow"), 12: (None, "block"), 13: ("net/bad/", "block")}
    assert (found[2].host, found[2].path, found[6].host, found[7].path) == ("example.com", "/en/1", "", "")
    assert judge_urls(spark.createDataFrame([], PAGES), RULES).collect() == []


def test_trust_equals_repeated_sums(spark):
    arcs = [("a", "b", 1), ("a", "c", 3), ("b", "c", 1), ("c", "a", 2), ("d", "c", 1)]
    seeds = {"a": (1.0, 0.0), "c": (0.0, 1.0)}
    trust, distrust = {h: 0.0 for h in "abcd"}, {h: 0.0 for h in "abcd"}
    for _ in range(200):
        out = {h: sum(n for s, _, n in arcs if s == h) for h in "abcd"}
        into = {h: sum(n for _, d, n in arcs if d == h) for h in "abcd"}
        trust = {h: 0.5 * seeds.get(h, (0, 0))[0] + 0.5 * sum(trust[s] * n / out[s] for s, d, n in arcs if d == h) for h in "abcd"}
        distrust = {h: 0.5 * seeds.get(h, (0, 0))[1] + 0.5 * sum(distrust[d] * n / into[d] for s, d, n in arcs if s == h)
                    for h in "abcd"}
    found = spread_trust(spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"),
                         spark.createDataFrame(arcs, "src string, dst string, links long"), damping=0.5)
    for row in found.collect():
        assert row.trust == pytest.approx(trust[row.host], abs=0.01)
        assert row.distrust == pytest.approx(distrust[row.host], abs=0.01)


def test_distrust_crosses_several_links_beside_many_unlinked_hosts(spark):
    seeds = spark.range(100_000).selectExpr("concat('h', id) AS host", "1.0D AS trust", "0.0D AS distrust")
    seeds = seeds.union(spark.createDataFrame([("a", 0.0, 1.0)], seeds.schema))
    links = spark.createDataFrame([("b", "a", 1), ("c", "b", 1), ("d", "c", 1)], "src string, dst string, links long")
    found = {r.host: r.distrust for r in spread_trust(seeds, links).where("distrust > trust").collect()}
    assert found == pytest.approx({h: 0.15 * 0.85**i for i, h in enumerate("abcd")})

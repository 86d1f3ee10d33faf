"""Rules and equivalent addresses."""

import random

from jobgov.llm.url_filter import Rule, judge

RULES = [Rule("allow", "good.org"), Rule("block", "bad.org"), Rule("allow", "bad.org", "/fine/"), Rule("block", "org", "/x")]


def test_rules_and_aliases(spark):
    link = lambda to: f'<head><LINK href="{to}" rel="canonical"></head>'
    rows = [
        (1, "http://WWW.Bad.org/a?q#f", ""), (2, "https://bad.org/fine/1", ""), (3, "http://notbad.org/xy", ""), (4, "http://notbad.org/a", ""),
        (5, "http://m.net/1", link("https://bad.org/b")), (6, "http://n.net/2#z", link("http://m.net/1")),
        (7, "http://o.net/3", link("http://bad.org/c")), (8, "http://p.net/4", '<meta http-equiv=refresh content="0; url=http://o.net/3">'),
        (9, "http://q.net/5", link("http://o.net/3")), (10, "http://good.org", link("//q.net/5")),
        (11, None, link("http://bad.org/")), (12, "no scheme", None), (13, "http://m.net/9", link("/1")), (13, "http://m.net/9", link("/1"))]
    got = judge(spark.createDataFrame([(*r, "x") for r in rows], "page_id int, url string, html string, verdict string"), RULES).collect()
    assert len(got) == len(rows)
    assert {r.page_id: (r.rule, r.verdict) for r in got} == {
        1: ("bad.org/", "block"), 2: ("bad.org/fine/", "allow"), 3: ("org/x", "block"), 4: (None, "allow"),
        5: (None, "block"), 6: (None, "block"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"), 10: (None, "allow"),
        11: (None, "allow"), 12: (None, "allow"), 13: (None, "block")}
    assert {(r.host, r.path) for r in got if r.page_id in (1, 10, 11, 12)} == {("www.bad.org", "/a"), ("good.org", ""), ("", "")}
    extra = spark.createDataFrame([("http://notbad.org/a", "http://bad.org/d")], "src string, dst string")
    pages = spark.createDataFrame([(4, "http://notbad.org/a", None)], "page_id int, url string, html string")
    assert judge(pages, RULES, extra).first().verdict == "block"
    assert judge(pages.limit(0), RULES).count() == 0


def test_random_links_equal_a_search_from_every_page(spark):
    """Chains, stars and loops of links, each page judged by walking its links in both directions."""
    rng = random.Random(3)
    hosts = [f"h{i}.net" for i in range(300)] + ["good.org", "bad.org", "x.bad.org"]
    urls = [f"http://{h}/{n}" for h in hosts for n in range(2)]
    links = {u: rng.choice(urls) for u in urls if rng.random() < 0.45}
    near = {u: set() for u in urls}
    for a, b in links.items():
        near[a].add(b)
        near[b].add(a)

    def rule(url):
        return "allow" if "//good.org" in url else "block" if "bad.org" in url else None

    def verdict(url):
        seen, todo = {url}, [url]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        shared = {rule(u) for u in seen}
        return rule(url) or ("block" if "block" in shared and "allow" not in shared else "allow")

    pages = [(i, u, f'<link rel="canonical" href="{links[u]}">' if u in links else "") for i, u in enumerate(urls)]
    got = judge(spark.createDataFrame(pages, "page_id int, url string, html string"), RULES[:2])
    want = {i: verdict(u) for i, u, _ in pages}
    assert {r.page_id: r.verdict for r in got.collect()} == want
    assert {v for i, v in want.items() if not rule(urls[i])} == {"allow", "block"}

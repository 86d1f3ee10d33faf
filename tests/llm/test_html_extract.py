"""Main texts of pages that the test builds; all page content is made up."""

import random

from jobgov.llm.common import bounded_sample
from jobgov.llm.html_extract import content_chances, extract, fit, labelled_pages, main_text, parse, train


def page(seed, body="article"):
    rng = random.Random(seed)
    said = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    texts = [said(rng.randint(1, 60)) for _ in range(rng.randint(2, 8))]
    menu = "".join(f"<li><a href=/{i}>{said(1)}</a></li>" for i in range(5))
    article = f"<h1>{texts[0]}</h1>" + "".join(f"<p>{t.replace(' ', '  <b> ', 1)}<br>" for t in texts[1:])
    start, end = {"article": ("<article>", "</article>"), "div": ('<div class="content">', "</div>")}[body]
    return (f"<html><head><title>{said(4)}</title><script>var a='<p>';</script></head><body><nav><ul>{menu}</ul></nav>"
            f'<div class="ad">{said(5)}</div>{start}{article}<section class="comments"><p>{said(9)}</p></section>{end}'
            f"<footer>&copy; {said(3)}</footer>", "\n\n".join(texts))


def test_held_out_pages():
    model = train(labelled_pages([page(i)[0] for i in range(200)]))
    for body in ("article", "div"):
        pages = [page(i, body) for i in range(1000, 1100)]
        assert sum(main_text(html, model) == text for html, text in pages) >= 95


def test_head_without_an_end_tag():
    model = train(labelled_pages([page(i)[0] for i in range(50)]))
    html, text = page(7)
    assert main_text(html.replace("</head>", ""), model) == text
    assert main_text(html.replace("</head><body>", ""), model) == text


def test_pages_without_an_article(spark):
    rows = [(i, "u", page(i, "div")[0]) for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text for r in extract(pages, fit(pages)).collect()}
    assert sum(got[i] == page(i, "div")[1] for i in got) >= 95
    plain = "<html><body><h1>One</h1><p>Two words</p><p>Three more words</p></body></html>"
    assert main_text(plain, fit(pages)) == "One\n\nTwo words\n\nThree more words"


def test_small_share_of_a_large_table_is_sampled(spark):
    class Large:
        """A table that says it has far more rows than it holds."""
        def __init__(self, rows): self.rows = rows
        def count(self): return 2 * 10**9
        def where(self, condition): return self.rows.where(condition)
    assert 0 < bounded_sample(Large(spark.range(20_000_000)), "id", 1000).count() < 40


def test_messages_give_the_exact_marginals():
    model = train(labelled_pages([page(i)[0] for i in range(20)]))._replace(below_other=0.3, below_content=0.6)
    model = model._replace(odds={k: v / 5 for k, v in model.odds.items()})
    nodes = parse("<div>a<p>b</p><ul><li>c</ul></div><article>d")
    from itertools import product
    from math import exp

    from jobgov.llm.html_extract import features
    total, on = 0.0, [0.0] * len(nodes)
    for labels in product((0, 1), repeat=len(nodes)):
        weight = 1.0
        for i, n in enumerate(nodes):
            weight *= exp(sum(model.odds.get(f, 0) for f in features(n)) * labels[i])
            if i:
                p = model.below_content if labels[n.parent] else model.below_other
                weight *= p if labels[i] else 1 - p
        total += weight
        on = [o + weight * x for o, x in zip(on, labels)]
    assert all(abs(o / total - p) < 1e-9 for o, p in zip(on, content_chances(nodes, model)))


def test_odd_rows(spark):
    long, text = page(1)
    rows = [(i, f"u{i}", page(i)[0], 1) for i in range(50)]
    odd = [(100, None, None, 1), (101, "u", "", 1), (None, "u", "<<>< &amp &#x;<p", 1), (102, "u", "<div>" * 3000, 1), (1, "u1", long, 1)]
    pages = spark.createDataFrame(rows + odd, "page_id int, url string, html string, n_chars int")
    got = extract(pages, fit(pages)).collect()
    assert len(got) == 55 and [r.text for r in got if r.page_id == 1] == [text, text]
    assert {r.n_chars for r in got if r.page_id in (100, 101, 102)} == {0}
    assert extract(pages.limit(0), fit(pages.limit(0))).count() == 0

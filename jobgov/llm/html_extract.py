"""Extract the main text of web pages with a tree-structured graphical model.

The model has a hidden label, content or not, for every block element of a page and every run of text
in it.  Potentials tie each label to what the node looks like (its tag, the words of its class, id and
role, how much of its text is links) and to the label of its parent.  Messages are passed from the leaves to the
root and back, which gives the exact probability of every label; text runs that are more likely
content than not make up the main text.

The potentials are counted on labelled pages.  Pages with an article element label
themselves; each is also used with furniture planted around and inside the article, and with the article in a
plain division, so that the model knows layouts the sample has few of.  Where no page labels itself, the
potentials come from plain layouts with the usual names of content and furniture.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from html import unescape
from math import exp, log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobgov.llm.common import bounded_sample

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME = re.compile(r"[a-z]+")
#: Elements whose content is no text of the page.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "title", "object"}
#: Elements that begin a block of their own.
BLOCKS = {"html", "body", "main", "article", "section", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt",
          "dd", "table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption", "blockquote", "pre", "figure", "figcaption", "nav",
          "header", "footer", "aside", "form", "fieldset", "address", "details", "summary", "dialog", "hr", "menu"}
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
#: Elements that end an open paragraph or an open element of their kind.
ITEMS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}

FURNITURE = {"nav", "aside", "footer", "header", "form", "menu", "dialog"}
#: Words in the names of elements that hold menus, notices, adverts, comments and the like.
FURNITURE_NAMES = ("ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "comment", "comments", "consent", "cookie",
                   "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
                   "related", "reply", "replies", "share", "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget")
CONTENT_NAMES = ("article", "body", "content", "entry", "main", "post", "story", "text")


class Node(NamedTuple):
    parent: int
    tag: str
    names: tuple[str, ...]
    text: str
    links: float


class Model(NamedTuple):
    """Log-odds of content for features, and the chances that a node is content below
    (a) other and (b) content nodes."""

    odds: dict[str, float]
    below_other: float
    below_content: float


def parse(html: str) -> list[Node]:
    """The block elements and text runs of a page, parents first, in page order."""
    nodes = [Node(-1, "#root", (), "", 0.0)]
    open_at: list[tuple[str, int]] = [("#root", 0)]
    run: list[str] = []
    linked = 0
    hidden, depth, anchor, at = "", 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(run)).split())
        if text:
            parent = open_at[-1][1]
            nodes.append(Node(parent, "#text", (), text, min(linked / max(len(text), 1), 1.0)))
        run.clear()
        linked = 0

    def close(index: int) -> None:
        flush()
        del open_at[index:]

    for m in TOKEN.finditer(html):
        if m.start() < at:
            continue
        if not hidden and m.start() > at:
            run.append(html[at:m.start()])
            linked += (m.start() - at) * anchor
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if hidden:
            if tag == hidden:
                depth += -1 if m[1] else 1
                hidden = hidden if depth else ""
            continue
        if tag in HIDDEN and not m[1]:
            if tag in ("script", "style", "textarea", "title"):
                end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            elif not m[3].endswith("/"):
                hidden, depth = tag, 1
        elif tag == "a":
            anchor = not m[1]
        elif tag == "br":
            run.append("\n")
        elif m[1]:
            index = next((i for i in range(len(open_at) - 1, 0, -1) if open_at[i][0] == tag), 0)
            if index:
                close(index)
        elif tag in BLOCKS:
            flush()
            if open_at[-1][0] == "p":
                close(len(open_at) - 1)
            for i in range(len(open_at) - 1, 0, -1) if tag in ITEMS else ():
                if open_at[i][0] in ITEMS[tag]:
                    break
                if open_at[i][0] == tag or {open_at[i][0], tag} in ({"td", "th"}, {"dt", "dd"}):
                    close(i)
                    break
            names = tuple(NAME.findall(" ".join(a or b or c for a, b, c in NAMES.findall(m[3])).lower()))
            nodes.append(Node(open_at[-1][1], tag, names, "", 0.0))
            if tag not in VOID:
                open_at.append((tag, len(nodes) - 1))
    if not hidden and at < len(html):
        run.append(html[at:])
    flush()
    return nodes


def features(node: Node) -> list[str]:
    if node.tag == "#text":
        return [f"links {round(node.links * 4)}"]
    return [node.tag, *(f"name {n}" for n in dict.fromkeys(node.names))]


def own_labels(nodes: list[Node]) -> list[bool]:
    """Labels of a page that has an article element: what lies in it and in no furniture."""
    labels: list[bool] = []
    for n in nodes:
        furniture = n.tag in FURNITURE or any(name in FURNITURE_NAMES for name in n.names)
        inside = n.tag == "article" or n.parent >= 0 and labels[n.parent]
        labels.append(inside and not furniture)
    return labels


def labelled_pages(pages: list[str], seed: int = 3) -> list[tuple[list[Node], list[bool]]]:
    """Nodes and labels of pages with an article, as they are and with planted furniture."""
    rng, out = random.Random(seed), []
    for html in pages:
        nodes = parse(html)
        if not any(n.tag == "article" for n in nodes):
            continue
        out.append((nodes, own_labels(nodes)))
        texts = [n.text for n in nodes if n.text]
        items = "".join(f"<li>{t}</li>" for t in rng.choices(texts or ["text"], k=rng.randint(1, 6))).replace("&", "")
        planted = html.replace("</article>", f"<ul>{items}</ul></article>", 1)  # lists also belong to articles
        for _ in range(4):
            said = "".join(f"<p>{t}</p>" for t in rng.choices(texts or ["text"], k=rng.randint(1, 3))).replace("&", "")
            tag = rng.choice(["div", "section", "ul", *sorted(FURNITURE)])
            block = f'<{tag} class="{rng.choice(FURNITURE_NAMES)}">{said}</{tag}>'
            planted = rng.choice([planted.replace("</article>", block + "</article>", 1),
                                  planted.replace("<article", block + "<article", 1),
                                  planted.replace("</article>", "</article>" + block, 1)])
        nodes = parse(planted)
        labels = own_labels(nodes)
        if rng.random() < 0.5:  # the same page with its article in a named division
            names = rng.choice([(), *((name,) for name in CONTENT_NAMES)])
            nodes = [n._replace(tag="div", names=names) if n.tag == "article" else n for n in nodes]
        out.append((nodes, labels))
    return out


def usual_layouts() -> list[str]:
    """Pages with an article and the usual names of content and furniture."""
    links = '<ul><li><a href="/">text</a></li><li><a href="/">text</a></li></ul>'
    said = "<h1>text</h1><p>text</p><p>text</p><h2>text</h2><p>text</p><ul><li>text</li></ul><blockquote>text</blockquote><p>text</p>"
    return [f'<html><body><header>text</header><nav>{links}</nav><div class="{other}"><p>text</p>{links}</div>'
            f'<article class="{name}"><div><div>{said}</div></div></article><aside>{links}</aside><footer>text</footer></body></html>'
            for name in CONTENT_NAMES for other in FURNITURE_NAMES]


def without_article(nodes: list[Node], labels: list[bool]) -> tuple[list[Node], list[bool]]:
    """A labelled page whose article elements are replaced by what they hold, so that its body is the content."""
    place, kept = [], []
    for i, n in enumerate(nodes):
        parent = place[n.parent] if i else -1
        place.append(parent if n.tag == "article" else len(kept))
        if n.tag != "article":
            kept.append((n._replace(parent=parent), labels[i] or n.tag in ("#root", "html", "body")))
    return [n for n, _ in kept], [label for _, label in kept]


def train(pages: list[tuple[list[Node], list[bool]]]) -> Model:
    """Potentials from counts on labelled pages, each count raised by one half."""
    seen = {True: Counter(), False: Counter()}
    below = Counter()
    for nodes, labels in pages:
        for node, label in zip(nodes, labels):
            seen[label].update(features(node))
            if node.parent >= 0:
                below[labels[node.parent], label] += 1
    total = {label: sum(1 for _, labels in pages for x in labels if x == label) + 1 for label in seen}
    odds = {f: log((seen[True][f] + 0.5) / total[True]) - log((seen[False][f] + 0.5) / total[False])
            for f in seen[True] | seen[False]}
    share = lambda p: (below[p, True] + 0.5) / (below[p, True] + below[p, False] + 1)
    return Model(odds, share(False), share(True))


def content_chances(nodes: list[Node], model: Model) -> list[float]:
    """The probability of every node to be content, by sum-product messages up and down the tree."""
    def message(belief: float, other: tuple[float, float], same: tuple[float, float]) -> float:
        odds = exp(max(-500.0, min(500.0, belief)))
        return log((other[0] + other[1] * odds) / (same[0] + same[1] * odds))

    a, b = model.below_other, model.below_content
    belief = [sum(model.odds.get(f, 0.0) for f in features(n)) for n in nodes]
    up = [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        up[i] = message(belief[i], (1 - b, b), (1 - a, a))
        belief[nodes[i].parent] += up[i]
    for i in range(1, len(nodes)):
        belief[i] += message(belief[nodes[i].parent] - up[i], (a, b), (1 - a, 1 - b))
    return [1 / (1 + exp(-max(-500.0, min(500.0, x)))) for x in belief]


def main_text(html: str | None, model: Model) -> str:
    """The content blocks of a page, joined by empty lines; empty for null."""
    nodes = parse(html or "")
    return "\n\n".join(n.text for n, p in zip(nodes, content_chances(nodes, model)) if n.text and p > 0.5)


def fit(pages: DataFrame, sample: int = 1000) -> Model:
    """A model from about ``sample`` pages with an article element at most, or from the usual layouts if there are none."""
    rows = bounded_sample(pages.where(F.col("html").contains("<article")), "page_id", sample)
    labelled = labelled_pages(sorted(r[0] for r in rows.select("html").collect()))
    if not labelled:
        usual = labelled_pages(usual_layouts())
        labelled = usual + [without_article(*page) for page in usual]
    return train(labelled)


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """Every page as (page_id, url, text, n_chars).  Null html gives an empty text; repeated rows give
    repeated results; extra columns are ignored."""
    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py(), model) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")

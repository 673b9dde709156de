"""Main text of web pages by tree scoring.

A page is cut into text blocks that hang on the tree of its block-level
elements. Each block of some length earns points for its length and its commas,
less the share of its text that is links, and passes them to its ancestors:
all to the container around it, half to the next one, and ever less above.
The container with the most points holds the article. Sibling containers that
score close to it are part of it, and an enclosing ``article`` or ``main``
element stands for all of its parts. Menus, headers, footers, sidebars,
notices, adverts, forms and reader comments are left out wherever they stand.
A class or id alone does not leave out an element that holds the article, as
in ``<div class="site has-sidebar">``.

Pages are independent of each other, so the work is one Arrow-batched map
without a shuffle.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select|object)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>{_ATTRIBUTES})>"
    r"|<[!?/a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)

# Elements that neither open a block nor count in the tree.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr br".split()
)
_VOID = frozenset("area base col embed hr input link meta param source track".split())
_PARAGRAPHS = frozenset("p li dd dt td th pre blockquote h1 h2 h3 h4 h5 h6 figcaption caption".split())
# What an opening tag ends when it is still open: a paragraph by any block, a list item by the next one, and so on.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_ASIDE_TAGS = frozenset("head nav footer aside form button dialog fieldset menu".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
# Words in a class or id that name a part of the page beside the article.
_ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices notification "
    "pager pagination popup promo promoted promotion related replies reply respond share sharing sidebar sidebars signup "
    "skip social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
_NAME_ATTRIBUTES = re.compile(r"""\b(class|id|role|style|aria-hidden|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

_LEAST_SCORED = 25
_SIBLING_SHARE = 0.2
# Characters from which a text may be an article.
_ARTICLE_CHARS = 500


class _Node:
    __slots__ = ("tag", "parent", "aside", "named", "score", "chars", "linked")

    def __init__(self, tag: str, parent: _Node | None, aside: bool, named: bool = False):
        self.tag, self.parent, self.aside = tag, parent, aside
        # The nearest element, this one included, whose class or id names a part beside the article.
        self.named: _Node | None = self if named else parent and parent.named
        self.score, self.chars, self.linked = 0.0, 0, 0

    def path(self):
        node = self
        while node is not None:
            yield node
            node = node.parent


def _beside_article(tag: str, attrs: str, inside_article: bool) -> tuple[bool, bool]:
    """Whether an element is a part of the page other than the article, and whether its class or id says so."""
    if tag in _ASIDE_TAGS or tag == "header" and not inside_article:
        return True, False
    if not attrs or tag in ("html", "body", "article", "main"):
        return False, False
    named = False
    for name, *values in _NAME_ATTRIBUTES.findall(attrs):
        value, name = "".join(values), name.lower()
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return True, False
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.IGNORECASE):
                return True, False
        elif name == "role":
            if value.lower() in _ASIDE_ROLES:
                return True, False
        elif not _ASIDE_NAMES.isdisjoint(w.lower() for w in _WORDS.findall(value)):
            named = True
    return False, named


def _without_named_parts(blocks: list[tuple[_Node, str, int]], named: list[_Node], articles: list[_Node]) -> list[tuple[_Node, str, int]]:
    """Leave out the blocks in ``named`` elements, except in those that hold the article.

    These are the elements around the page's first ``main`` or ``article`` element, and
    those with most of the text and no article's worth of it beside them. With such an
    element, only parts of it count, and only if they are as long as an article: the
    article may be shorter than an advert. Both lists are in page order.
    """
    if not named:
        return blocks
    first = next((n for n in articles if n.tag == "main"), None) or next((n for n in articles if n.named is None), None) or next(iter(articles), None)
    around = {id(n) for n in first.path()} if first else set()
    own: dict[int, int] = {}
    for node, text, linked in blocks:
        if len(text) >= _LEAST_SCORED:
            own[id(node.named)] = own.get(id(node.named), 0) + len(text) - linked
    total, inside = sum(own.values()), dict(own)
    for node in reversed(named):
        outer = id(node.parent.named)
        inside[outer] = inside.get(outer, 0) + inside.get(id(node), 0)
    # Text beside each kept element that is in no other named one.
    beside = {id(None): 0}
    for node in named:
        outer = id(node.parent.named)
        if outer not in beside:
            continue
        rest, held = beside[outer] + own.get(outer, 0), inside.get(id(node), 0)
        most = 2 * held > total and rest < min(_ARTICLE_CHARS, _SIBLING_SHARE * held)
        if id(node) in around or most and (first is None or held >= _ARTICLE_CHARS and first in node.path()):
            beside[id(node)] = rest
    return [block for block in blocks if id(block[0].named) in beside]


def _blocks(page: str) -> list[tuple[_Node, str, int]]:
    """The page's text blocks in order: the element each stands in, its text, and how much of it is links."""
    node = _Node("", None, False)
    found, pieces, linked, links, at = [], [], 0, 0, 0
    named_parts, articles = [], []

    def flush() -> None:
        nonlocal pieces, linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                found.append((node, text, min(linked, len(text))))
            pieces, linked = [], 0

    for token in _TOKEN.finditer(page):
        if token.start() > at and not node.aside:
            text = html.unescape(page[at : token.start()])
            pieces.append(text)
            if links:
                linked += len(text.strip())
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if token["end"] else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        flush()
        if token["end"]:
            match = next((n for n in node.path() if n.tag == tag), None)
            if match is not None and match.parent is not None:
                node, links = match.parent, 0
            continue
        if tag in _VOID:
            continue
        if tag in _ENDS:
            closed, within = _ENDS[tag]
            for open_node in node.path():
                if open_node.tag in within:
                    break
                if open_node.tag in closed:
                    node = open_node.parent
                    break
        elif node.tag == "p":
            node = node.parent
        links = 0
        inside = tag == "header" and any(n.tag in ("article", "main") for n in node.path())
        aside, named = (True, False) if node.aside else _beside_article(tag, token["attrs"], inside)
        node = _Node(tag, node, aside, named)
        if named:
            named_parts.append(node)
        elif not aside and tag in ("article", "main"):
            articles.append(node)
    if at < len(page) and not node.aside:
        pieces.append(html.unescape(page[at:]))
    flush()
    return _without_named_parts(found, named_parts, articles)


def _score(blocks: list[tuple[_Node, str, int]]) -> dict[int, _Node]:
    """Pass each block's points to its ancestors; the scored containers by identity, in page order."""
    scored: dict[int, _Node] = {}
    for node, text, linked in blocks:
        for ancestor in node.path():
            ancestor.chars += len(text)
            ancestor.linked += linked
        if len(text) < _LEAST_SCORED:
            continue
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        container = node.parent if node.tag in _PARAGRAPHS and node.parent else node
        share = 1.0
        for level, ancestor in enumerate(container.path()):
            ancestor.score += points * share
            scored.setdefault(id(ancestor), ancestor)
            share = 0.5 if level == 0 else 1 / (3 * (level + 1))
    return scored


def main_text(page: str | None) -> str:
    """The article of one HTML page as blocks joined by a blank line; empty for a page without text."""
    if not page:
        return ""
    blocks = _blocks(page)
    scored = _score(blocks)
    if scored:
        worth = {key: n.score * (1 - n.linked / max(n.chars, 1)) for key, n in scored.items()}
        best = scored[max(worth, key=worth.get)]
        whole = next((n for n in best.path() if n.tag in ("article", "main")), None)
        if whole is not None:
            kept = {id(whole)}
        else:
            least = _SIBLING_SHARE * worth[id(best)]
            kept = {id(best)} | {key for key, n in scored.items() if n.parent is best.parent and worth[key] >= least}
            kept |= {id(n) for n, text, linked in blocks if n.parent is best.parent and n.tag in _PARAGRAPHS and linked <= len(text) / 4}
    else:
        whole = next((n for node, _, _ in blocks for n in node.path() if n.tag in ("article", "main")), None)
        kept = {id(whole)} if whole is not None else {id(n) for node, _, _ in blocks for n in node.path()}
    return "\n\n".join(text for node, text, _ in blocks if any(id(n) in kept for n in node.path()))


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col``: the main text of the page in ``html_col``.

    A null or empty page, and one without an article, gives an empty text.
    Unclosed elements and a page cut off in the middle are read as far as they
    go. An existing column named ``text_col`` is replaced; all others stay.
    """

    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        return page.map(main_text, na_action=None)

    return pages.withColumn(text_col, extract(F.col(html_col)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every landed web page with its length in characters."""
    pages = with_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

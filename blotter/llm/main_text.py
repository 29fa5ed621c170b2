"""The main text of web pages, without menus, adverts, notices, forms and comments.

A page becomes a flat list of text blocks. A decision tree looks at each block's word
count and link density, at those of the blocks beside it, and at what its open elements
say about themselves; it is trained on a small table of labelled blocks, which comes from
invented pages whose main blocks are marked.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "head", "title"}
# Elements inside a line of text; every other element ends a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike"
    " strong sub sup time tt u var wbr math mfrac mi mn mo mover mroot mrow ms msqrt mstyle msub msubsup msup mtext"
    " munder munderover semantics".split()
)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog", "fieldset", "label"}
# Words in class, id and role names of elements beside the article.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager"
    " pagination popup promo promotion related replies reply respond search share sharing sidebar signup social sponsor"
    " sponsored subscribe tags toolbar widget".split()
)
# What an element has or lacks isn't what it is: "with-sidebar".
NOT_ITSELF = re.compile(r"(?i)^(?:has|no|with|without)[-_].*")
# Of the words above, those that are also subjects: in an article they need to stand alone.
SUBJECTS = set("ad banner footer label menu notice promotion related response search share social sponsor tags toolbar".split())
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    in_article: bool
    in_aside: bool
    marked: bool


@dataclass
class _Open:
    tag: str
    in_article: bool = False
    in_aside: bool = False
    marked: bool = False


@dataclass
class _Page:
    """The blocks found so far and the block being read."""

    blocks: list[Block] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)

    def end_block(self, inside: _Open) -> None:
        words = entities.unescape("".join(self.pieces)).split()
        if words:
            links = len(entities.unescape(" ".join(self.linked)).split())
            density = min(1.0, links / len(words))
            self.blocks.append(Block(" ".join(words), len(words), density, inside.in_article, inside.in_aside, inside.marked))
        self.pieces, self.linked = [], []


def _opened(tag: str, attributes: str, outer: _Open) -> _Open:
    values = [name for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()] if attributes else []
    named = {w.lower() for name in values if not NOT_ITSELF.match(name) for w in _WORD.findall(name)}
    article = outer.in_article or tag in ARTICLE or bool(named & ARTICLE_WORDS)
    beside = named & ASIDE_WORDS
    if outer.in_article and tag == "section" and beside <= SUBJECTS and len(values) > 1:
        beside = set()
    aside = tag in ASIDE or (tag == "header" and not outer.in_article) or bool(beside)
    return _Open(tag, article, outer.in_aside or (aside and tag not in ("html", "body", *ARTICLE)), outer.marked or "data-main" in attributes)


def text_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in page order, white space turned into single spaces."""
    page = page or ""
    found, stack, links, position = _Page(), [_Open("")], 0, 0
    while (tag := _TAG.search(page, position)) is not None:
        text = page[position : tag.start()]
        if text:
            found.pieces.append(text)
            if links:
                found.linked.append(text)
        position = tag.end()
        if tag[2] is None:
            continue
        name, closes = tag[2].lower(), bool(tag[1])
        if name in HIDDEN and not closes:
            if tag[3].endswith("/"):
                continue
            end = re.compile(rf"</{name}\s*>", re.I).search(page, position)
            position = end.end() if end else len(page) if name != "head" else position
        elif name in INLINE:
            if name == "a":
                links = 0 if closes else 1
            elif name == "br":
                found.pieces.append(" ")
        else:
            found.end_block(stack[-1])
            if not closes:
                links = 0
                if name == "p" and stack[-1].tag == "p":
                    stack.pop()
                if name not in VOID:
                    stack.append(_opened(name, tag[3], stack[-1]))
            elif any(o.tag == name for o in stack):
                while stack.pop().tag != name:
                    pass
    found.pieces.append(page[position:])
    found.end_block(stack[-1])
    return found.blocks


FEATURES = ("words", "link_density", "words_before", "density_before", "words_after", "density_after", "in_article", "in_aside")


def features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """A row of FEATURES for each block; a missing neighbour has no words and no links."""
    sizes = [(0, 0.0), *((b.words, b.link_density) for b in blocks), (0, 0.0)]
    return [
        (*sizes[i + 1], *sizes[i], *sizes[i + 2], float(b.in_article), float(b.in_aside)) for i, b in enumerate(blocks)
    ]


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree by Gini impurity: (feature, threshold, at most, more), or a label."""
    share = labels.mean()
    if depth == 0 or share in (0.0, 1.0):
        return bool(share >= 0.5)
    best = (share * (1 - share) * len(labels) - 1e-9, None, None)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            left = rows[:, feature] <= threshold
            impurity = sum(labels[part].mean() * (1 - labels[part].mean()) * part.sum() for part in (left, ~left))
            if impurity < best[0]:
                best = (impurity, feature, threshold)
    if best[1] is None:
        return bool(share >= 0.5)
    left = rows[:, best[1]] <= best[2]
    return (best[1], float(best[2]), grow_tree(rows[left], labels[left], depth - 1), grow_tree(rows[~left], labels[~left], depth - 1))


def decide(tree: tuple | bool, row: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def learn(labelled_pages: list[str]) -> tuple | bool:
    """The tree for pages whose main elements carry the attribute data-main."""
    rows, labels = [], []
    for page in labelled_pages:
        blocks = text_blocks(page)
        rows += features(blocks)
        labels += [b.marked for b in blocks]
    return grow_tree(np.array(rows), np.array(labels, float))


def extract(pages: DataFrame, labelled_pages: list[str] | None = None, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page: its main blocks in page
    order, joined by one line end.

    A null or empty page, or one without a main block, has an empty text. An existing
    column ``text`` is replaced."""
    tree = learn(labelled_pages or SAMPLE_PAGES)

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for page in batch:
                blocks = text_blocks(page)
                out.append("\n".join(b.text for b, row in zip(blocks, features(blocks), strict=True) if decide(tree, row)))
            yield pd.Series(out, dtype=object)

    return pages.withColumn("text", main_text(F.col(html)))


_LONG = "The harbour was rebuilt after the storm and the boats came back one by one during the following spring."
_MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>About us</a></li></ul>"
# Invented pages in common layouts; data-main marks the elements that hold the article.
SAMPLE_PAGES = [
    f"<nav>{_MENU}</nav><div class='ad'>Buy two lamps today.</div><article data-main><h1>The harbour</h1><p>{_LONG}</p>"
    f"<p>Yes.</p><p>{_LONG} {_LONG}</p><p>By the sea.</p></article><footer>&copy; harbour.example</footer>",
    f"<header><a href='/'>The Paper</a><p>News since 1901 for the whole coast and its islands.</p></header><main data-main><h2>Storm</h2>"
    f"<p>{_LONG}</p><ul><li>boats</li><li>nets</li></ul></main><aside><h3>Also read</h3><p>{_LONG}</p></aside>",
    f"<div class='menu'>{_MENU}</div><div id='content' data-main><h1>Nets</h1><p>{_LONG}</p><p>Short.</p></div>"
    f"<div class='comments'><p>{_LONG} {_LONG}</p><p>Agreed!</p></div><div class='footer'>Contact and imprint</div>",
    f"<div>{_MENU}</div><div><p data-main>{_LONG} {_LONG}</p><p data-main>{_LONG}</p></div><div><a href='/x'>Next</a> <a href='/y'>Last</a></div>"
    "<div>All rights reserved</div>",
    f"<div class='cookie-notice'><p>{_LONG}</p><button>Accept</button></div><article><h1 data-main>Tide</h1><div class='ad'>Cheap rope here and now.</div>"
    f"<p data-main>{_LONG}</p><p data-main>See <a href='/z'>the tables</a></p><p data-main><a href='/q'>Tables</a></p><form><p>Write to us</p></form></article>",
    f"<form><label>Name</label></form><table><tr><td>{_MENU}</td><td><p data-main>{_LONG} {_LONG} {_LONG}</p></td></tr></table><p>Imprint</p>",
    f"<article data-main><p>One.</p></article><footer>{_LONG}</footer>",
    f"<article data-main><p>{_LONG}</p></article><section class='related'><h2>More</h2><p>{_LONG}</p></section>",
]
# Blocks of any length stand in an article and beside it, with and without elements that say so.
_WORDS = f"{_LONG} {_LONG} {_LONG} {_LONG}".split()
_TEXTS = [" ".join(_WORDS[:n]) for n in (1, 4, 9, 16, 28, 70)]
SAMPLE_PAGES += [
    page
    for one in _TEXTS
    for other in _TEXTS
    for page in (
        f"<nav>{_MENU}</nav><article data-main><h1>{_TEXTS[1]}</h1><p>{one}</p><p>{other}</p></article><footer>{one}</footer>",
        f"<div class='notice'>{one}</div><div class='content' data-main><p>{other}</p><p>{one}</p></div>",
        f"<article data-main><p>{one}</p><p>{other}</p></article><div id='comments'><p>{other}</p><p>{one}</p></div>",
    )
]

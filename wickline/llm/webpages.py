"""Main text of web pages, chosen by boosted trees over the page's elements."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.boosting import Trees, boost

#: An attribute as browsers read it: its name runs to white space, "/", ">" or "=", and may hold a stray quote.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*+)((?:[\s/]++|{_ATTRIBUTE})*+)>|<[!?][^>]*>", re.S)
_EACH = re.compile(_ATTRIBUTE)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never page text.
_SILENT = frozenset("script style template noscript textarea select option svg iframe object canvas title head".split())
_RAW = frozenset("script style textarea title noscript template".split())
#: Elements that stand in a line of text; all others begin and end a block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What attribute tokens and element names can say about an element.
HINTS = {
    "main": "article main content post entry story body text prose page",
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs toc tabs pagination topbar",
    "header": "header masthead banner branding logo hero",
    "footer": "footer copyright colophon legal bottom",
    "side": "aside sidebar side widget related recommended trending popular more tags complementary",
    "notice": "notice cookie cookies consent gdpr alert warning popup modal message dialog",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner-ad",
    "form": "form newsletter subscribe signup login search input button fieldset",
    "comment": "comment comments reply replies discussion disqus respond",
    "share": "share sharing social follow",
}
_HINT_OF: dict[str, list[int]] = {}
for _k, _words in enumerate(HINTS.values()):
    for _w in _words.split():
        _HINT_OF.setdefault(_w, []).append(_k)


@lru_cache(1 << 16)
def _hints(tag: str, attributes: str) -> tuple[int, ...]:
    """Which hints an element gives by its name and by its class, id and role.

    Ids of headings and most ids of sections are link targets made from the
    text below, such as ``related-work``.  They say nothing about the element;
    a section's id counts if it has no other words than hints.
    """
    tokens = [tag]
    for m in _EACH.finditer(attributes):
        name, _, value = m[0].partition("=")
        name = name.strip().lower()
        if name in ("class", "id", "role"):
            words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower())
            anchor = name == "id" and (tag in _HEADINGS or tag == "section" and not all(w in _HINT_OF for w in words))
            tokens += [] if anchor else words
    return tuple(sorted({k for t in tokens for k in _HINT_OF.get(t, ())}))


class Page:
    """The elements of a page with their features, and its text cut into blocks."""

    def __init__(self, source: str):
        self.parent, self.tag, self.hints, self.depth = [-1], ["#"], [()], [0]
        self.pieces: list[tuple[int, int, str]] = []  # element, block, text
        self._read(source)

    def _read(self, source: str) -> None:
        open_at, block, silent, at = [0], 0, 0, 0
        for m in _TOKEN.finditer(source):
            if m.start() < at:
                continue
            if m.start() > at and not silent:
                self.pieces.append((open_at[-1], block, source[at:m.start()]))
            at = m.end()
            if not m[2]:
                continue
            tag, closing = m[2].lower(), bool(m[1])
            if tag == "br" and not silent:
                self.pieces.append((open_at[-1], block, " "))
            if tag not in _INLINE:
                block += 1
            if tag in _VOID:
                continue
            if closing:
                for k in range(len(open_at) - 1, 0, -1):
                    if self.tag[open_at[k]] == tag:
                        silent -= sum(self.tag[i] in _SILENT for i in open_at[k:])
                        del open_at[k:]
                        break
                continue
            if tag in _RAW:  # what follows is not markup
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
                continue
            if tag not in _INLINE:  # a new block ends an open paragraph; a list item or cell ends the one before
                ends = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th"}.get(tag, "p")
                for k in range(len(open_at) - 1, 0, -1):
                    name = self.tag[open_at[k]]
                    if name == ends:
                        del open_at[k:]
                        break
                    if name not in _INLINE:
                        break
            if tag == "body":  # a head that was never closed ends here
                silent, open_at = 0, [i for i in open_at if self.tag[i] not in _SILENT]
            self.parent.append(open_at[-1])
            self.depth.append(len(open_at))
            self.tag.append(tag)
            self.hints.append(_hints(tag, m[3]))
            open_at.append(len(self.tag) - 1)
            silent += tag in _SILENT
        if at < len(source) and not silent:
            self.pieces.append((open_at[-1], block, source[at:]))

    def judged(self) -> np.ndarray:
        """Which elements can be dropped by themselves: blocks, and inline elements that give a hint."""
        return np.array([bool(h) or t not in _INLINE for t, h in zip(self.tag, self.hints)])

    def features(self) -> np.ndarray:
        """One row per element: subtree sizes and densities, attribute hints, depth, siblings."""
        n = len(self.tag)
        chars, linked, elements, paragraphs = np.zeros(n), np.zeros(n), np.ones(n), np.zeros(n)
        for element, _, text in self.pieces:
            chars[element] += len(text.strip())
        link = [False] * n
        siblings, rank = np.zeros(n), np.zeros(n)
        hints = np.zeros((n, 2 * len(HINTS)))
        for i in range(1, n):
            up = self.parent[i]
            link[i] = link[up] or self.tag[i] == "a"
            rank[i] = siblings[up]
            siblings[up] += 1
            hints[i, list(self.hints[i])] = 1
            hints[i, len(HINTS):] = np.maximum(hints[up, len(HINTS):], hints[up, :len(HINTS)])
            if link[i]:
                linked[i] = chars[i]
            paragraphs[i] = self.tag[i] in ("p", "blockquote", "pre")
        for i in range(n - 1, 0, -1):
            up = self.parent[i]
            for total in (chars, linked, elements, paragraphs):
                total[up] += total[i]
        up = np.maximum(self.parent, 0)
        return np.column_stack([np.log1p(chars), linked / (chars + 1), chars / elements, np.log1p(elements), np.log1p(paragraphs),
                                np.minimum(self.depth, 12), siblings[up], rank / np.maximum(siblings[up], 1),
                                chars / (chars[up] + 1), hints])

    def text(self, margin: np.ndarray) -> str:
        """The text of the elements chosen as main, given each element's log-odds.

        An element can only be chosen inside a chosen one.  Of all such choices
        the most likely is found from the leaves up: dropping an element drops
        all below it.  Elements that are not judged go with the one around them.
        """
        margin = np.where(self.judged(), margin, 0.0)
        keep, drop = -np.logaddexp(0, -margin), -np.logaddexp(0, margin)
        with_it, without = keep.copy(), drop.copy()
        for i in range(len(margin) - 1, 0, -1):
            with_it[self.parent[i]] += max(with_it[i], without[i])
            without[self.parent[i]] += without[i]
        chosen = np.ones(len(margin), dtype=bool)
        for i in range(1, len(margin)):
            chosen[i] = chosen[self.parent[i]] and (self.tag[i] in ("html", "body") or with_it[i] >= without[i])
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.pieces:
            if chosen[element]:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def _layout(rng: random.Random) -> str:
    """A made-up page for training.  Elements that hold main text carry the attribute ``keep``."""
    say = lambda a, b: " ".join("x" * rng.randint(2, 9) for _ in range(rng.randint(a, b)))
    pick = lambda hint: rng.choice(HINTS[hint].split())
    paragraph = lambda: f"<p keep>{say(1, 4) if rng.random() < .15 else say(5, 120)}{rng.choice(['', '', f' <b keep>{say(1, 60)}</b>', f' <a keep>{say(1, 4)}</a>'])}</p>"
    links = lambda: "<ul>" + "".join(f"<li><a>{say(1, 4)}</a></li>" for _ in range(rng.randint(2, 9))) + "</ul>"

    several = lambda make, a, b: "".join(make() for _ in range(rng.randint(a, b)))
    figure = lambda: f"<figure keep><figcaption keep>{say(1, 25)}</figcaption></figure>"
    reading = lambda: f"<ul keep>{several(lambda: f'<li keep><a keep>{say(1, 6)}</a></li>', 2, 8)}</ul>"

    def table() -> str:
        width = rng.randint(2, 5)
        return f"<table keep>{several(lambda: f'<tr keep>{several(lambda: f"<td keep>{say(1, 3)}</td>", width, width)}</tr>', 2, 8)}</table>"

    def other(hint: str) -> str:
        tag = {"menu": "nav", "header": "header", "footer": "footer", "side": "aside", "form": "form"}.get(hint, "section")
        inside = {"menu": links(), "header": f"<h2>{say(1, 5)}</h2>" + links() * rng.randint(0, 1),
                  "side": f"<h3>{say(1, 3)}</h3>" + rng.choice([links(), f"<p>{say(5, 40)}</p>"]),
                  "form": f"<label>{say(1, 3)}</label><button>{say(1, 2)}</button>",
                  "comment": "".join(f"<div class=comment><p>{say(3, 60)}</p></div>" for _ in range(rng.randint(1, 5)))
                  }.get(hint, rng.choice([say(2, 50), f"<p>{say(2, 50)}</p>"]))
        if rng.random() < .5 and tag != "section":
            return f"<{tag}>{inside}</{tag}>"
        tag = rng.choice(["div", "div", "section"])
        return f"<{tag} class='{pick(hint)}'>{inside}</{tag}>"

    if rng.random() < .1:  # a bare page of a few words
        return several(lambda: f"<p keep>{say(1, 3)[:rng.randint(1, 20)]}</p>", 1, 4)
    others = [h for h in HINTS if h != "main"]
    body = [f"<h1 keep>{say(2, 12)}</h1>"] * (rng.random() < .8)
    for _ in range(rng.randint(1, 12)):
        body.append(rng.choice([paragraph, paragraph, paragraph, paragraph, lambda: f"<h2 keep>{say(1, 8)}</h2>",
                                lambda: f"<ul keep><li keep>{say(2, 20)}</li><li keep>{say(2, 20)}</li></ul>",
                                lambda: f"<blockquote keep>{say(5, 40)}</blockquote>", figure, table, reading,
                                lambda: other(rng.choice(others))])())
    article = "".join(body)
    tag = rng.choice(["article", "main", "div", "div"])
    name = f" class='{pick('main')}'" if tag == "div" and rng.random() < .8 else ""
    if rng.random() < .85:  # else the blocks stand in the body itself
        article = f"<{tag}{name} keep>{article}</{tag}>"
    if rng.random() < .4:
        article = f"<div keep class='{rng.choice(['wrapper', 'container', 'row', 'content'])}'>{article}{other('side')}</div>"
    before = "".join(other(h) for h in ("header", "menu", "notice", "advert") if rng.random() < .5)
    after = "".join(other(h) for h in ("comment", "side", "form", "share", "advert", "footer") if rng.random() < .5)
    return f"<body keep>{before}{article}{after}</body>"


@cache
def learned_trees(pages: int = 600, seed: int = 7) -> Trees:
    """Trees fitted to the elements of ``pages`` made-up layouts."""
    rng, xs, ys = random.Random(seed), [], []
    for _ in range(pages):
        source = _layout(rng)
        page = Page(source)
        marks = [bool(re.search(r"\bkeep\b", m[3])) for m in _TOKEN.finditer(source) if m[2] and not m[1]]
        judged = page.judged()[1:]
        xs.append(page.features()[1:][judged])
        ys.append(np.array(marks)[judged])
    return boost(np.concatenate(xs), np.concatenate(ys).astype(float))


def main_text(source: str | None, trees: Trees) -> str:
    """The main text of one page, a line for each block; empty for null or empty pages."""
    page = Page(source or "")
    return page.text(trees.margin(page.features()))


def extract_text(pages: DataFrame, trees: Trees | None = None, html_col: str = "html") -> DataFrame:
    """``pages`` without their source, with the main ``text`` and its length ``n_chars``.

    The article's blocks are kept in page order, one line each, with character
    references decoded and white space folded.  Menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and comments are left
    out.  Null, empty and textless pages give an empty text.  Columns of
    ``pages`` named ``text`` or ``n_chars`` are replaced.
    """
    trees = trees or learned_trees()
    pages = pages.drop("text", "n_chars")
    source = pages.columns.index(html_col)
    rest = pages.drop(html_col)
    names = [*rest.columns, "text", "n_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                read = [Page(t.as_py() or "") for t in part.column(source)]
                features = [p.features() for p in read]
                margins = np.split(trees.margin(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
                texts = [p.text(m) for p, m in zip(read, margins)]
                kept = [c for i, c in enumerate(part.columns) if i != source]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 names)

    schema = rest.schema.add("text", "string").add("n_chars", "long")
    return pages.mapInArrow(run, schema)

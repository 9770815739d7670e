"""Main text of web pages, by a linear-chain conditional random field.

A page is a sequence of leaf blocks: the stretches of text between block-level
tags. Each block is described by its ancestors and its text, and the field
labels the whole sequence at once, so a block's neighbours count as well.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tags that don't end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Tags without content, which are never closed.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is never text of the page.
HIDDEN = frozenset("head script style template noscript svg iframe object textarea select button title".split())
#: An opening tag that ends an open one of the second set.
CLOSES = {"li": {"li"}, "p": {"p"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
          "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                           "main nav ol pre section table ul".split())

#: What a head can hold; any other tag ends a head that was left open.
IN_HEAD = frozenset("base head html link meta noscript script style template title".split())

FEATURES = 1 << 12


class _Tag:
    """An open tag: its name, the names it gives to blocks inside, and the tag around it."""

    __slots__ = ("name", "marks", "parent")

    def __init__(self, name: str, marks: list[str], parent: _Tag | None) -> None:
        self.name, self.marks, self.parent = name, marks, parent


class _Blocks(HTMLParser):
    """Collects (ancestor names, text, characters inside links) of each leaf block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Tag] = []
        self.outer: list[int] = []         # places of open tags that end blocks
        self.counts: Counter[str] = Counter()  # open tags by name
        self.names: dict[str, int] = {}    # names that the open tags give to a block
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.places: list[_Tag | None] = []  # the tag that holds each block
        self.heading: _Tag | None = None
        self.parts: list[str] = []
        self.linked = 0

    def _finish(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((tuple(self.names), text, self.linked))
            self.places.append(self.open[self.outer[-1]] if self.outer else None)
            if self.heading is None and self.counts["h1"]:
                self.heading = self.places[-1]
        self.parts, self.linked = [], 0

    def _pop(self, count: int) -> None:
        for tag in self.open[count:]:
            self.counts[tag.name] -= 1
            for name in tag.marks:
                self.names[name] -= 1
                if not self.names[name]:
                    del self.names[name]
        del self.open[count:]
        while self.outer and self.outer[-1] >= count:
            self.outer.pop()

    def _end_head(self) -> None:
        if self.open and self.open[-1].name == "head":
            self._pop(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self._finish()
        if tag in EMPTY:
            return
        closed = CLOSES.get(tag, {"p"} if tag in ENDS_PARAGRAPH else ())
        for k in reversed(self.outer):
            if self.open[k].name in closed:
                self._pop(k)
                break
            if self.open[k].name not in ("td", "th"):
                break
        if tag == "body":  # something in the head may have been left open
            self._pop(next((k for k, t in enumerate(self.open) if t.name == "head"), len(self.open)))
        words = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        marks = [tag, *(f".{w}" for w in set(re.findall("[a-z]{2,}", words)))]
        if tag not in INLINE:
            self.outer.append(len(self.open))
        self.open.append(_Tag(tag, marks, self.open[-1] if self.open else None))
        self.counts[tag] += 1
        for name in marks:
            self.names[name] = self.names.get(name, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._finish()
        if not self.counts[tag]:
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].name == tag:
                self._pop(k)
                break
            if tag in INLINE and self.open[k].name not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not any(self.counts[name] for name in HIDDEN):
            self.parts.append(data)
            if self.counts["a"]:
                self.linked += len(data)

    def near_heading(self) -> list[str]:
        """How far each block lies from the page's first main heading: tags up from there, and down again."""
        up, tag = {}, self.heading.parent if self.heading else None
        while tag is not None:
            up[tag] = len(up)
            tag = tag.parent
        found = []
        for tag in self.places:
            down = 0
            while tag is not None and tag not in up:
                tag, down = tag.parent, down + 1
            found.append(f"heading {min(up[tag], 3)} {min(down, 3)}" if tag is not None else "heading none")
        return found


def blocks_of(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The leaf blocks of a page in order, each with white space turned into single blanks."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._finish()
    return [((*names, near), text, linked) for (names, text, linked), near in zip(parser.blocks, parser.near_heading())]


@cache
def _slot(name: str) -> int:
    return zlib.crc32(name.encode()) % FEATURES


def features_of(names: tuple[str, ...], text: str, linked: int) -> list[int]:
    """Feature numbers of a block: its ancestors, place, length, share of links, and ending."""
    size = len(text)
    return [_slot("always"), *(_slot(n) for n in names), _slot(f"size {min(size, 4000).bit_length()}"),
            _slot(f"links {4 * min(linked, size) // size}"), _slot(f"stop {text[-1] in '.!?…'}"),
            _slot(f"sign {text[0] in '©®' or 'copyright' in text[:40].lower()}")]


@dataclass
class Field:
    """Weights for the labels 0 (other) and 1 (main text)."""

    weights: np.ndarray  # (feature, label)
    steps: np.ndarray    # (label before, label)

    def scores(self, blocks: Iterable[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
        return np.array([self.weights[features_of(*b)].sum(axis=0) for b in blocks])

    def decode(self, scores: np.ndarray) -> list[int]:
        """The likeliest labels of a sequence (Viterbi)."""
        (a, b), (c, d) = self.steps.tolist()
        best, back = scores[0].tolist(), []
        for zero, one in scores[1:].tolist():
            to_zero, to_one = (best[0] + a, best[1] + c), (best[0] + b, best[1] + d)
            back.append((int(to_zero[1] > to_zero[0]), int(to_one[1] > to_one[0])))
            best = [max(to_zero) + zero, max(to_one) + one]
        labels = [int(best[1] > best[0])]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def fit(pages: list[tuple[list, list[int]]], epochs: int = 6, rate: float = 0.1, decay: float = 1e-4) -> Field:
    """Maximise the likelihood of labelled block sequences by stochastic gradient steps."""
    field = Field(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
    order, draw = list(range(len(pages))), random.Random(3)
    numbers = [[features_of(*b) for b in blocks] for blocks, _ in pages]
    for _ in range(epochs):
        draw.shuffle(order)
        for p in order:
            labels, rows = pages[p][1], numbers[p]
            scores = np.array([field.weights[r].sum(axis=0) for r in rows])
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for t in range(1, len(rows)):
                ahead[t] += np.logaddexp(*(ahead[t - 1][:, None] + field.steps))
            for t in range(len(rows) - 2, -1, -1):
                behind[t] = np.logaddexp(*(field.steps + scores[t + 1] + behind[t + 1]).T)
            total = np.logaddexp(*ahead[-1])
            chance = np.exp(ahead + behind - total)
            for t, row in enumerate(rows):
                slope = -chance[t]
                slope[labels[t]] += 1
                np.add.at(field.weights, row, rate * slope)
                if t:
                    pair = np.exp(ahead[t - 1][:, None] + field.steps + scores[t] + behind[t] - total)
                    field.steps -= rate * pair
                    field.steps[labels[t - 1], labels[t]] += rate
        field.weights *= 1 - decay * len(pages)
    return field


#: Parts of labelled example pages. In each part, {w} stands for a few words, {s}
#: for a sentence and {p} for a paragraph. Pages name their parts in many ways, so a
#: share of the class names is replaced by words that no page uses twice.
AROUND = (
    '<nav><ul><li><a href="/">{w}</a></li><li><a href="/">{w}</a></li><li><a href="/">{w}</a></li></ul></nav>',
    '<div class="menu"><a href="/">{w}</a> <a href="/">{w}</a></div>', '<ul id="navigation"><li><a href="/">{w}</a></ul>',
    '<header><div class="logo">{w}</div><p>{s}</p></header>', '<div id="header"><h2>{w}</h2>{s}</div>',
    '<div class="ad">{s}</div>', '<div class="advert"><p>{s}</p><p>{s}</p></div>', '<div class="ads sponsored">{p}</div>',
    '<div class="promo banner"><a href="/">{s}</a></div>', '<aside><h3>{w}</h3><p>{s}</p><p>{p}</p></aside>',
    '<div class="sidebar"><h4>{w}</h4><ul><li>{s}</li><li>{w}</li></ul></div>', '<div id="related"><a href="/">{s}</a></div>',
    '<div class="cookie notice"><p>{s}</p><button>{w}</button></div>', '<div class="consent popup">{s} {s}</div>',
    '<form action="/"><label>{w}</label><input name="q"><p>{s}</p></form>', '<div class="newsletter subscribe"><p>{s}</p></div>',
    '<div class="breadcrumb"><a href="/">{w}</a> / <a href="/">{w}</a></div>', '<div class="share social"><a href="/">{w}</a></div>',
    '<section class="comments"><h3>{w}</h3><div class="comment"><p>{p}</p></div><div class="comment"><p>{s}</p></div></section>',
    '<div id="comments"><ol><li><p>{p}</p></li><li>{s}</li></ol></div>',
    '<div class="responses"><h2>{w}</h2><div class="response"><b>{w}</b><p>{p}</p></div><div class="response"><b>{w}</b><p>{s}</p></div></div>',
    '<section id="discussion"><div class="reply"><p>{s}</p></div><div class="reply"><p>{p}</p><p>{s}</p></div></section>',
    '<div class="feedback reviews"><div class="review"><p>{p}</p></div></div>', '<footer>&copy; {w} &middot; {s}</footer>',
    '<footer><p>{s}</p><p>{p}</p></footer>', '<div class="footer copyright"><p>&copy; {w}</p></div>',
)
MAIN = ("<p>{p}</p>", "<p>{p}</p><p>{p}</p>", "<p>{s}</p>", "<p>{w}</p>", "<h2>{w}</h2><p>{p}</p>", "<p><b>{s}<br><p>{p}</p>",
        "<ul><li>{s}</li><li>{w}</li></ul>", "<blockquote>{s}</blockquote>", '<p>{s} <a href="/">{w}</a> {s}</p>', "<pre>{s}</pre>",
        "<table><tr><td>{w}</td><td>{s}</td></tr></table>", "<h1>{s}</h1>", "{p}<br>{s}")
FRAMES = ("<article>{}</article>", "<main><article>{}</article></main>", '<div class="content">{}</div>', "<main>{}</main>",
          '<div id="main"><div class="post entry">{}</div></div>', '<div class="article body text">{}</div>', "<div>{}</div>", "{}")
#: Stands in the text of main parts while labels are taken.
MARK = "\uE000"


def example_pages(count: int = 900, seed: int = 5) -> list[tuple[list, list[int]]]:
    """Labelled pages composed of the parts above, as block sequences with labels."""
    draw = random.Random(seed)
    words = lambda a, b: " ".join("".join(draw.choices("abcdefghilmnoprstuvw", k=draw.randint(2, 9)))
                                  for _ in range(draw.randint(a, b))).capitalize()
    text = {"w": lambda: words(1, 4), "s": lambda: words(4, 18) + ".", "p": lambda: words(20, 120) + "."}

    def filled(part: str, mark: str) -> str:
        return re.sub(r"\{([wsp])\}", lambda m: text[m[1]]() + mark, part)

    pages = []
    for _ in range(count):
        around = [filled(x, "") for x in draw.sample(AROUND, draw.randint(0, 7))]
        cut = draw.randint(0, len(around))
        inside = [filled("<h1>{w}</h1>" if draw.random() < 0.7 else "", MARK)]
        inside += [filled(draw.choice(MAIN), MARK) for _ in range(draw.randint(1, 9))]
        if draw.random() < 0.3:
            inside.insert(draw.randint(1, len(inside)), filled(draw.choice(AROUND[5:]), ""))
        page = "".join(around[:cut]) + draw.choice(FRAMES).format("".join(inside)) + "".join(around[cut:])
        unnamed = draw.choice((0, 0.3, 1))
        page = re.sub('(class|id)="[^"]*"', lambda m: f'{m[1]}="{words(1, 1)}"' if draw.random() < unnamed else m[0], page)
        blocks = blocks_of(f"<html><body>{page}</body></html>")
        pages.append(([(names, block.replace(MARK, "") or "-", linked) for names, block, linked in blocks],
                      [int(MARK in block) for _, block, _ in blocks]))
    return pages


def labelled_page(html: str, main_text: str) -> tuple[list, list[int]]:
    """A page and its known main text as a labelled sequence, for training on one's own pages."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    blocks = blocks_of(html)
    return blocks, [int(text in lines) for _, text, _ in blocks]


def main_text(field: Field, html: str = "html") -> Column:
    """The main text of an HTML column: its blocks joined by line ends, empty if there is none.

    Null and empty pages have none. Whole pages are read; no block is shortened.
    """

    def extract(pages: pa.Array) -> pa.Array:
        out = []
        for page in pages:
            blocks = blocks_of(page.as_py() or "")
            labels = field.decode(field.scores(blocks)) if blocks else []
            out.append("\n".join(text for (_, text, _), label in zip(blocks, labels) if label))
        return pa.array(out, pa.string())

    extract.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(extract, "string")(html)

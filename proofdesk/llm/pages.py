"""The main text of web pages, by a recurrent labeller of blocks.

A page is cut into blocks, runs of text with the path of tags, classes and ids that leads to them. A
bidirectional LSTM reads the blocks in order, each as a vector of its hashed path, its hashed words and a few
measures, and labels every one as article or not with the whole page in view.

It learns from pages that say what they are made of: blocks in an article element are the text, all
others are not. Half of these pages are laid out anew, with the same texts in other containers, so that the
labeller also knows pages built from classes only, and sidebars, notices and reader comments in prose.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bound of the sample of pages to learn from, and of the blocks of one of them.
SAMPLE_PAGES, SAMPLE_BLOCKS = 200, 40
PATH_SIZE, WORD_SIZE, MEASURES = 96, 16, 4
UNITS, PASSES, BATCH, RATE = 16, 12, 32, 0.02

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|textarea|select)\b.*?(?:</\1\s*>|$)"
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>=]++|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_WORD = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Tags that an opening tag of their kind ends.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
HEADED = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

ARTICLES = ("article", "main", "main article", "div.content", "div.article-body", "div.post", "div.entry-content", "section.story",
            "div#main div.text", "div.page div.post-content", "div#article", "section.article section.body")
OTHERS = {
    "menu": ("nav ul li", "div.menu ul li", "ul.navigation li", "div.navbar", "div.breadcrumbs", "div#menu li", "header nav ul li"),
    "header": ("header", "div.header", "div#top div.masthead", "header.site-header", "div.banner"),
    "footer": ("footer", "div.footer", "div#footer", "div.copyright", "footer div.legal"),
    "sidebar": ("aside", "div.sidebar", "div#sidebar div.widget", "aside.related", "div.related ul li", "section.recommended"),
    "notice": ("div.notice", "div.cookie-banner", "div.alert", "div#consent", "div.newsletter", "div.popup", "section.subscribe", "div.disclaimer"),
    "advert": ("div.ad", "div.ads", "div.advert", "div.advertisement", "div.sponsored", "div.promo", "aside.ad", "section.promotion"),
    "form": ("form", "form fieldset", "div.search form", "form.login div", "form.signup p"),
    "comments": ("div.comments", "section.comments", "div#comments div.comment", "ol.commentlist li", "section#comments article.comment",
                 "div.comment-thread div.reply", "section.responses div.response", "div.reader-comments p"),
}


@dataclass
class Block:
    """A run of text; path: its tags, classes and ids, outermost first."""
    path: tuple[str, ...]
    text: str = ""
    linked: int = 0
    parts: list[str] = field(default_factory=list)


def blocks_of(html: str | None) -> list[Block]:
    """The blocks of a page's body in order. Scripts, styles, markup and the head are left out; references are
    decoded and white space inside a block is one blank. Tags that are never closed end with what holds them."""
    html, at, open_tags, found = html or "", 0, [], []
    current, in_link = Block(()), 0

    def finish() -> None:
        nonlocal current
        text = " ".join(unescape("".join(current.parts)).split())
        if text:
            found.append(Block(current.path, text, current.linked))
        current = Block(())

    def add(text: str) -> None:
        if text and not any(tag == "head" for tag, _ in open_tags):
            if not current.parts:
                current.path = tuple(name for tag, names in open_tags for name in names)
            current.parts.append(text)
            current.linked += len(text) if in_link else 0

    for match in MARKUP.finditer(html):
        add(html[at:match.start()])
        at = match.end()
        if not match[3]:
            continue
        tag, closing = match[3].lower(), bool(match[2])
        if tag not in INLINE:
            finish()
            in_link = 0
        elif tag == "br":
            add(" ")
        if tag == "a":
            in_link = not closing
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        elif tag not in EMPTY and tag not in INLINE:
            if tag == "body":
                open_tags = [t for t in open_tags if t[0] != "head"]
            ended = SIBLINGS.get(tag, set()) | ({"p"} if tag in HEADED else set())
            while open_tags and open_tags[-1][0] in ended:
                open_tags.pop()
            names = [w for m in NAMES.finditer(match[4]) for w in NAME_WORD.findall((m[1] or m[2] or m[3] or "").lower())]
            open_tags.append((tag, (f"<{tag}>", *names)))
    add(html[at:])
    finish()
    return found


# Letters, digits and bytes of other scripts belong to words; a word's hash is the sum of its bytes' numbers.
IN_WORD = np.array([chr(c).isalnum() or c > 127 for c in range(256)])
BYTE_NUMBER = np.random.default_rng(3).integers(1, 1 << 20, 256)


@lru_cache(maxsize=100_000)
def _path_slots(path: tuple[str, ...]) -> np.ndarray:
    return np.unique([zlib.crc32(name.encode()) % PATH_SIZE for name in path]).astype(int)


def vectors(blocks: list[Block]) -> np.ndarray:
    """A row for each block: its hashed path, its hashed words, and measures of length, links and punctuation."""
    rows = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + MEASURES), dtype=np.float32)
    page = np.frombuffer("\n".join(b.text for b in blocks).lower().encode("utf-8", "surrogatepass") + b"\n", np.uint8)
    inside = IN_WORD[page]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    sums = np.cumsum(np.where(inside, BYTE_NUMBER[page], 0))
    ends, starts = edges[1::2], edges[::2]
    slots = (sums[ends] - sums[starts] + BYTE_NUMBER[page[starts]]) % WORD_SIZE
    block = np.searchsorted(np.flatnonzero(page == 10), starts)
    words = np.bincount(block * WORD_SIZE + slots, minlength=len(blocks) * WORD_SIZE).reshape(len(blocks), WORD_SIZE)
    rows[:, PATH_SIZE:PATH_SIZE + WORD_SIZE] = words / np.maximum(1, words.sum(axis=1, keepdims=True))
    for row, b in zip(rows, blocks):
        row[_path_slots(b.path)] = 1
        size = len(b.text)
        row[-MEASURES:] = np.log1p(size) / 5, min(1.0, b.linked / size), min(1.0, 10 * b.text.count(".") / size), 1
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Labeller:
    """Two LSTMs, one for each direction, and a logistic output over both."""

    def __init__(self, size: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.values = {f"{way}{name}": (draw.standard_normal(shape) * 0.2).astype(np.float32)
                       for way in "fb" for name, shape in (("in", (size, 4 * UNITS)), ("again", (UNITS, 4 * UNITS)))}
        self.values["out"] = np.zeros(2 * UNITS + 1, dtype=np.float32)

    def _read(self, way: str, pages: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """States (blocks, pages, units) for ``pages`` (blocks, pages, size); where ``real`` is 0 the state stays empty."""
        given = pages @ self.values[f"{way}in"]
        state = memory = np.zeros((pages.shape[1], UNITS), dtype=np.float32)
        states, steps = np.zeros((len(pages), pages.shape[1], UNITS), dtype=np.float32), []
        for t in range(len(pages)) if way == "f" else range(len(pages) - 1, -1, -1):
            gates = given[t] + state @ self.values[f"{way}again"]
            keep, write, show = (_sigmoid(gates[:, i * UNITS:(i + 1) * UNITS]) for i in range(3))
            new, before, mask = np.tanh(gates[:, 3 * UNITS:]), (state, memory), real[t][:, None]
            memory = (keep * memory + write * new) * mask
            shown = np.tanh(memory)
            states[t] = state = show * shown * mask
            steps.append((t, keep, write, show, new, shown, before, mask))
        return states, steps

    def chances(self, pages: np.ndarray, real: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(way, pages, real)[0] for way in "fb"], axis=2)
        return _sigmoid(both @ self.values["out"][:-1] + self.values["out"][-1])

    def slopes(self, pages: np.ndarray, real: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """How the log likelihood of ``wanted`` changes with each value, by going back through the blocks."""
        read = {way: self._read(way, pages, real) for way in "fb"}
        both = np.concatenate([read[way][0] for way in "fb"], axis=2)
        gap = (wanted - _sigmoid(both @ self.values["out"][:-1] + self.values["out"][-1])) * real / max(1, real.sum())
        found = {"out": np.append(np.einsum("tn,tnu->u", gap, both), gap.sum())}
        for i, way in enumerate("fb"):
            again, toward = self.values[f"{way}again"], self.values["out"][i * UNITS:(i + 1) * UNITS]
            found[f"{way}in"], found[f"{way}again"] = np.zeros_like(self.values[f"{way}in"]), np.zeros_like(again)
            to_state = to_memory = np.zeros((pages.shape[1], UNITS), dtype=np.float32)
            for t, keep, write, show, new, shown, (state, memory), mask in reversed(read[way][1]):
                to_state = (to_state + gap[t][:, None] * toward) * mask
                to_memory = (to_memory + to_state * show * (1 - shown ** 2)) * mask
                gates = np.concatenate([to_memory * memory * keep * (1 - keep), to_memory * new * write * (1 - write),
                                        to_state * shown * show * (1 - show), to_memory * write * (1 - new ** 2)], axis=1)
                found[f"{way}in"] += pages[t].T @ gates
                found[f"{way}again"] += state.T @ gates
                to_state, to_memory = gates @ again.T, to_memory * keep
        return found

    def learn(self, pages: list[np.ndarray], wanted: list[np.ndarray]) -> None:
        """Adam over batches of pages."""
        draw, step = np.random.default_rng(1), 0
        mean = {k: np.zeros_like(v) for k, v in self.values.items()}
        square = {k: np.zeros_like(v) for k, v in self.values.items()}
        for _ in range(PASSES):
            order = draw.permutation(len(pages))
            for start in range(0, len(order), BATCH):
                some, step = order[start:start + BATCH], step + 1
                batch, real = together([pages[i] for i in some])
                truth = np.zeros(real.shape, dtype=np.float32)
                for column, i in enumerate(some):
                    truth[:len(wanted[i]), column] = wanted[i]
                for name, slope in self.slopes(batch, real, truth).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    square[name] = 0.99 * square[name] + 0.01 * slope ** 2
                    self.values[name] += RATE * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)


def together(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side (blocks, pages, size), and where they have blocks."""
    longest = max(len(p) for p in pages)
    batch = np.zeros((longest, len(pages), pages[0].shape[1]), dtype=np.float32)
    real = np.zeros((longest, len(pages)), dtype=np.float32)
    for i, page in enumerate(pages):
        batch[:len(page), i], real[:len(page), i] = page, 1
    return batch, real


def _path(container: str) -> tuple[str, ...]:
    """``div#main p`` as the path of a block."""
    names = ["<html>", "<body>"]
    for part in container.split():
        tag, *rest = re.split(r"[.#]", part)
        names += [f"<{tag}>", *(w for r in rest for w in NAME_WORD.findall(r))]
    return tuple(names)


def laid_out(article: list[Block], texts: list[str], draw: np.random.Generator) -> tuple[list[Block], list[int]]:
    """The texts of an article in another container, with other parts of a page around it filled from ``texts``."""
    def other(kind: str) -> list[Block]:
        path, short = _path(draw.choice(OTHERS[kind])), kind in ("menu", "form", "header")
        blocks = []
        for _ in range(draw.integers(1, 6)):
            text = " ".join(texts[draw.integers(len(texts))].split()[:draw.integers(1, 4) if short else draw.integers(3, 60)])
            inner = path + (("<p>",) if draw.random() < 0.5 and not short else ())
            blocks.append(Block(inner, text or "-", len(text) if kind == "menu" or draw.random() < 0.2 else 0))
        return blocks

    path = _path(draw.choice(ARTICLES))
    tags = [next((n for n in reversed(b.path) if n.startswith("<") and n != "<article>"), "<p>") for b in article]
    text = [Block((*path, "<p>" if t in ("<body>", "<html>") else t), b.text, b.linked) for t, b in zip(tags, article)]
    before = [b for k in draw.permutation(["menu", "header", "notice", "advert", "sidebar"])[:draw.integers(0, 4)] for b in other(k)]
    after = [b for k in draw.permutation(["comments", "footer", "sidebar", "form", "advert", "notice"])[:draw.integers(0, 5)] for b in other(k)]
    inside = other(str(draw.choice(["advert", "notice", "sidebar"]))) if draw.random() < 0.3 else []
    inside = [Block(path + b.path[2:], b.text, b.linked) for b in inside]
    middle = int(draw.integers(0, len(text) + 1))
    return (before + text[:middle] + inside + text[middle:] + after,
            [0] * len(before) + [1] * middle + [0] * len(inside) + [1] * (len(text) - middle) + [0] * len(after))


def fit(pages: list[str]) -> Labeller:
    """A labeller from pages with article elements; without any, from none but laid out ones of their texts."""
    draw, samples, truths = np.random.default_rng(2), [], []
    parsed = [blocks_of(p)[:SAMPLE_BLOCKS] for p in pages]
    texts = [b.text for page in parsed for b in page] or ["-"]
    for page in parsed:
        truth = [int("<article>" in b.path) for b in page]
        article = [b for b, t in zip(page, truth) if t] or page
        versions = [(page, truth)] if any(truth) else []
        for blocks, wanted in [*versions, laid_out(article, texts, draw), laid_out(article, texts, draw)]:
            if blocks:
                samples.append(vectors(blocks))
                truths.append(np.array(wanted, dtype=np.float32))
    labeller = Labeller(PATH_SIZE + WORD_SIZE + MEASURES)
    if samples:
        labeller.learn(samples, truths)
    return labeller


def train(pages: DataFrame) -> Labeller:
    """A labeller from at most SAMPLE_PAGES of ``pages`` (page_id, html), the first by a hash of their id."""
    ids = pages.where("html is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    rows = pages.where("html is not null").join(F.broadcast(ids.distinct()), "page_id").select("page_id", "html").collect()
    return fit([r["html"] for r in sorted(rows, key=lambda r: (r["page_id"] is None, r["page_id"] or 0, r["html"]))])


def extract(pages: list[str | None], labeller: Labeller) -> list[str]:
    """The article of each page, a line for each block; empty if there is none."""
    found = [""] * len(pages)
    parsed = [blocks_of(page) for page in pages]
    # Pages of similar length are read side by side.
    order = sorted((i for i, blocks in enumerate(parsed) if blocks), key=lambda i: len(parsed[i]))
    start = 0
    while start < len(order):
        width = max(1, min(256, 50_000 // len(parsed[order[start]])))
        some = order[start:start + width]
        chances = labeller.chances(*together([vectors(parsed[i]) for i in some]))
        for column, i in enumerate(some):
            found[i] = "\n".join(b.text for b, chance in zip(parsed[i], chances[:, column]) if chance >= 0.5)
        start += width
    return found


def main_text(html: Column, labeller: Labeller) -> Column:
    """The main text of each page; empty for a null or empty page and for one without an article."""
    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(pages), 1000):
            texts += extract(pages[start:start + 1000].to_pylist(), labeller)
        return pa.array(texts, pa.string())
    return extracted(html)

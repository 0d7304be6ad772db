"""Main text of web pages, by a recurrent network that labels every block in the context of its page."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no page text, with their end tags.
HIDDEN_TEXT = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in "script style template noscript title textarea iframe svg select".split()}
#: Those that hide nothing if they are never closed.
CLOSED_ONLY = frozenset(("svg", "select"))
#: Comments, tags, declarations and a hidden element's tag that the page's end cuts off.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>"""
    rf"""|<(?:{"|".join(HIDDEN_TEXT)})(?=[\s/])[^>]*\Z""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph or item of their own kind when they start.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

PATH_DIMS, WORD_DIMS, OTHER_DIMS = 96, 24, 6
INPUTS, HIDDEN = PATH_DIMS + WORD_DIMS + OTHER_DIMS, 16
#: Blocks of all pages that the network reads side by side.
AREA = 60_000


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """Path, text and length of linked text of every block with text, in page order.

    The path names the open elements with the words of their class, id and role.
    Character references are decoded and white space becomes single spaces.
    """
    html = html or ""
    found, stack, parts, linked, at = [], [], [], 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((tuple(n for _, names in stack for n in names), text, min(linked, len(text))))
        parts.clear()
        linked = 0

    in_link, never_closed = 0, set()
    while m := MARKUP.search(html, at):
        piece = html[at:m.start()]
        at = m.end()
        parts.append(piece)
        linked += len(piece) if in_link else 0
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in HIDDEN_TEXT and not m[1]:
            if tag in never_closed or tag == "svg" and m[3].endswith("/"):
                continue
            end = HIDDEN_TEXT[tag].search(html, at)
            if end:
                at = end.end()
            elif tag in CLOSED_ONLY:
                never_closed.add(tag)
            else:
                at = len(html)
            continue
        if tag == "a":
            in_link = int(not m[1])
        if tag == "br":
            parts.append(" ")
        if tag in INLINE or tag == "br":
            continue
        flush()
        in_link = 0
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in VOID:
            if tag in SELF_CLOSING and stack and stack[-1][0] == tag:
                stack.pop()
            words = NAME.findall(" ".join(a or b or c for a, b, c in ATTRIBUTE.findall(m[3] or "")).lower())
            stack.append((tag, ("<" + tag, *words)))
    parts.append(html[at:])
    flush()
    return found


@lru_cache(maxsize=100_000)
def _path_places(path: tuple[str, ...]) -> np.ndarray:
    return np.array(sorted({crc32(n.encode()) % PATH_DIMS for n in path}), np.int64)


@lru_cache(maxsize=100_000)
def _word_place(word: str) -> int:
    return crc32(word.encode("utf-8", "surrogatepass")) % WORD_DIMS


def features(page: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """What the network sees of each block: hashed path names and words, length, links, sentence marks and place."""
    x = np.zeros((len(page), INPUTS), np.float32)
    for i, (path, text, linked) in enumerate(page):
        words = text.lower().split()
        x[i, _path_places(path)] = 1
        x[i, PATH_DIMS:PATH_DIMS + WORD_DIMS] = np.bincount(list(map(_word_place, words)), minlength=WORD_DIMS) / len(words)
        x[i, -OTHER_DIMS:] = (np.log1p(len(words)) / 5, linked / len(text), text[-1] in ".!?", "©" in text, i == 0, 1)
    return x


class Labeller:
    """A bidirectional LSTM with a logistic output per block."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        init = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"wf": init(INPUTS + HIDDEN, 4 * HIDDEN), "wb": init(INPUTS + HIDDEN, 4 * HIDDEN), "out": init(2 * HIDDEN + 1, 1)}

    @staticmethod
    def _run(x: np.ndarray, w: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction; ``x`` has time, page and input."""
        from_input = x @ w[:INPUTS]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            z = from_input[t] + h @ w[INPUTS:]
            gates = 1 / (1 + np.exp(-z[:, :3 * HIDDEN]))
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN:])
            before, c = c, f * c + i * g
            tanh_c = np.tanh(c)
            if keep is not None:
                keep.append((h, before, i, f, o, g, tanh_c))
            h = o * tanh_c
            states[t] = h
        return states

    @staticmethod
    def _reversed(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each page's blocks backwards, with its padding still at the end."""
        t = np.arange(len(x))[:, None]
        return x[np.where(t < lengths, lengths - 1 - t, t), np.arange(x.shape[1])]

    def _forward(self, x: np.ndarray, lengths: np.ndarray, keep: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        forward = self._run(x, self.weights["wf"], keep and keep[0])
        backward = self._reversed(self._run(self._reversed(x, lengths), self.weights["wb"], keep and keep[1]), lengths)
        both = np.concatenate([forward, backward, np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        return both, 1 / (1 + np.exp(-(both @ self.weights["out"])[..., 0]))

    def _gradient(self, x: np.ndarray, w: np.ndarray, kept: list, upper: np.ndarray) -> np.ndarray:
        total, dh_next, dc_next = np.zeros_like(w), 0.0, 0.0
        for t in range(len(x) - 1, -1, -1):
            h, before, i, f, o, g, tanh_c = kept[t]
            dh = upper[t] + dh_next
            dc = dh * o * (1 - tanh_c**2) + dc_next
            dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            total[:INPUTS] += x[t].T @ dz
            total[INPUTS:] += h.T @ dz
            dh_next, dc_next = dz @ w[INPUTS:].T, dc * f
        return total

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 5) -> None:
        """Learn by gradient descent with Adam's step sizes."""
        rng, step = np.random.default_rng(seed), 0
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for _ in range(epochs):
            for chosen in np.array_split(rng.permutation(len(pages)), max(1, len(pages) // batch)):
                x, lengths = padded([pages[k] for k in chosen])
                y = np.zeros(x.shape[:2], np.float32)
                for j, k in enumerate(chosen):
                    y[:len(labels[k]), j] = labels[k]
                kept: tuple[list, list] = ([], [])
                both, p = self._forward(x, lengths, kept)
                error = np.where(np.arange(len(x))[:, None] < lengths, p - y, 0)[..., None].astype(np.float32) / lengths.sum()
                upper = error @ self.weights["out"].T
                backward = self._reversed(upper[..., HIDDEN:2 * HIDDEN], lengths)
                gradients = {"wf": self._gradient(x, self.weights["wf"], kept[0], upper[..., :HIDDEN]),
                             "wb": self._gradient(self._reversed(x, lengths), self.weights["wb"], kept[1], backward),
                             "out": np.tensordot(both, error, axes=([0, 1], [0, 1]))}
                step += 1
                for k, g in gradients.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of being main text for every block of every page."""
        found: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((k for k, p in enumerate(pages) if len(p)), key=lambda k: len(pages[k]))
        start = 0
        while start < len(order):
            end = start + 1
            while end < len(order) and (end + 1 - start) * len(pages[order[end]]) <= AREA and end - start < 512:
                end += 1
            x, lengths = padded([pages[k] for k in order[start:end]])
            p = self._forward(x, lengths)[1]
            for j, k in enumerate(order[start:end]):
                found[k] = p[:lengths[j], j]
            start = end
        return found


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((max(lengths), len(pages), INPUTS), np.float32)
    for j, p in enumerate(pages):
        x[:len(p), j] = p
    return x, lengths


#: Openings that tell nothing about what stands inside.
PLAIN = ('<div>', '<div class="col">', '<div class="row">', '<div class="inner">', '<div class="box">', '<section>', '<td>', '<td valign="top">', '<center>')
#: Parts of page layouts to learn from: an opening tag and the kind of text inside.
MAIN = ('<article>', '<article class="post">', '<main>', '<div class="content">', '<div class="post-body">', '<div class="entry-content">',
        '<div id="main-text">', '<section class="article-body">', '<div class="story">')
AROUND = (('<nav>', "links"), ('<nav class="menu">', "links"), ('<ul class="menu">', "links"), ('<div class="navbar">', "links"),
          ('<header>', "short"), ('<header class="site-header">', "links"), ('<div class="header">', "short"), ('<div class="breadcrumb">', "links"),
          ('<div class="ad">', "text"), ('<div class="advert">', "text"), ('<div class="ads banner">', "short"), ('<div class="sponsored">', "text"),
          ('<div class="cookie-notice">', "text"), ('<div class="notice">', "text"), ('<div id="consent" role="dialog">', "text"), ('<div class="popup">', "short"),
          ('<form>', "short"), ('<form class="newsletter">', "text"), ('<form id="search">', "short"), ('<div class="subscribe">', "short"))
INSIDE = (('<aside>', "text"), ('<div class="ad">', "text"), ('<div class="share">', "links"), ('<div class="related">', "links"), ('<form>', "short"))
BELOW = (('<aside>', "text"), ('<aside class="sidebar">', "links"), ('<div class="sidebar">', "text"), ('<div id="sidebar">', "links"),
         ('<div class="related">', "links"), ('<div class="comments">', "comments"), ('<section id="comments">', "comments"),
         ('<div class="comment-list">', "comments"), ('<ol class="comments">', "comments"))
END = (('<footer>', "short"), ('<footer>', "links"), ('<div class="footer">', "short"), ('<div id="footer">', "links"), ('<div class="copyright">', "short"))


def practice_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A made-up page in a random layout, and whether each of its blocks is main text.

    A third of the pages have no telling names, so that only the text of their
    blocks and its links set menus and footers apart.  Some have no layout at all.
    """
    html, labels = ["<html><body>"], []
    syllables = ("an", "er", "th", "in", "on", "re", "ti", "es", "le", "de", "en", "la")
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    ending = lambda: rng.choice((".", ".", ".", ".", ".", ".", "?", "!", ":", "", "***", "$"))
    sentence = lambda n: " ".join(word() for _ in range(n)).capitalize() + ending()
    text = lambda: sentence(1) if rng.random() < 0.1 else " ".join(sentence(rng.randint(1, 25)) for _ in range(rng.randint(1, 4)))
    layout = rng.random()
    if layout < 0.04:
        return text(), [True]
    if layout < 0.08:
        n = rng.randint(1, 5)
        return "".join(f"<p>{text()}</p>" for _ in range(n)), [True] * n
    plain = layout < 0.4

    def part(opening: str, kind: str) -> None:
        opening = rng.choice(PLAIN) if plain and kind == "links" else opening
        close = f"</{NAME.search(opening)[0]}>"
        html.append(opening)
        n = {"links": rng.randint(2, 8), "comments": rng.randint(1, 6)}.get(kind, rng.randint(1, 2))
        in_line = kind == "links" and rng.random() < 0.3
        for _ in range(n):
            if kind == "links":
                html.append(f"<a href='/'>{word()}</a> " if in_line else f"<li><a href='/'>{word()}</a></li>")
            elif kind == "short":
                html.append(f"<p>{rng.choice(('&copy; ', '', ''))}{word()} {word()}</p>")
            else:
                tag = rng.choice(("p", "div"))
                html.append(f"<{tag}>{' '.join(sentence(rng.randint(3, 25)) for _ in range(rng.randint(1, 3)))}</{tag}>")
        labels.extend([False] * (1 if in_line else n))
        html.append(close)

    for _ in range(rng.randint(0, 4)):
        part(*rng.choice(AROUND))
    opening = rng.choice(PLAIN if plain else MAIN)
    html.append(opening)
    for i in range(rng.choice((1, 2, 3, 5, 8, 12, 20))):
        tag = "h1" if i == 0 and rng.random() < 0.8 else rng.choice(("p", "p", "p", "p", "p", "div", "h2", "li", "blockquote", "td", "pre"))
        if tag in ("li", "td") and rng.random() < 0.7:
            cells = [" ".join(word() for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(2, 6))]
            outer = "ul" if tag == "li" else "table"
            html.append(f"<{outer}>{''.join(f'<{tag}>{c}</{tag}>' for c in cells)}</{outer}>")
            labels.extend([True] * len(cells))
        else:
            html.append(f"<{tag}>{sentence(rng.randint(1, 12)) if tag[0] == 'h' else text()}</{tag}>")
            labels.append(True)
        if rng.random() < 0.06:
            part(*rng.choice(INSIDE))
    if rng.random() < 0.15:
        part(*rng.choice(BELOW[-4:]))
    html.append(f"</{NAME.search(opening)[0]}>")
    for _ in range(rng.randint(0, 2)):
        part(*rng.choice(BELOW))
    if rng.random() < 0.8:
        part(*rng.choice(END))
    return "".join(html), labels


def trained_labeller(pages: int = 600, seed: int = 3) -> Labeller:
    """A labeller that has learned from ``pages`` practice pages."""
    rng = random.Random(seed)
    examples = [practice_page(rng) for _ in range(pages)]
    labeller = Labeller()
    labeller.fit([features(blocks(html)) for html, _ in examples], [np.array(labels, np.float32) for _, labels in examples])
    return labeller


def extract_text(pages: DataFrame, labeller: Labeller | None = None, html: str = "html") -> DataFrame:
    """Replace each page's html by its main text.

    Every block of the whole page is read in both directions before it is
    labelled, so that one surrounded by main text is told from the same block in
    a menu.  Kept blocks are joined by one space; a null page or one without main
    text gives an empty text.  Other columns and repeated rows stay.
    """
    weights = (labeller or trained_labeller()).weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Labeller()
        reader.weights = weights
        for batch in batches:
            place = batch.schema.names.index(html)
            texts: list[str] = []
            for start in range(0, batch.num_rows, 512):
                parts = [blocks(h.as_py()) for h in batch.column(place)[start:start + 512]]
                labels = reader.label([features(p) for p in parts])
                texts += [" ".join(b[1] for b, p in zip(page, label) if p > 0.5) for page, label in zip(parts, labels)]
            yield batch.set_column(place, html, pa.array(texts, pa.string()))

    return pages.mapInArrow(run, pages.schema)

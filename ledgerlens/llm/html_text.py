"""Main text of web pages, by a linear-chain conditional random field.

A page is cut into leaf blocks, the texts between block-level tags. Each block is described
by the tags and class names above it and by its text, and the field labels the whole
sequence as article or furniture at once, so a block is judged with its neighbours.
Viterbi decoding finds the best labelling. The field is trained on labelled pages.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import broadcast_model, read_table

INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}  # one ends where the next begins
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"""|<svg(?![^\s/>])(?:"[^"]*"|'[^']*'|[^>"'])*/>"""  # closed at once, nothing inside
    r"|<(script|style|noscript|template|textarea|select|svg|title)(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Block(NamedTuple):
    text: str
    above: tuple[str, ...]  # tags, and words of class, id and role, of all elements around it
    linked: int  # characters inside links


def leaf_blocks(page: str) -> list[Block]:
    """The non-empty leaf blocks of a page in order, white space joined, references decoded."""
    blocks: list[Block] = []
    open_: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = 0

    def finish() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(name for _, names in open_ for name in names), linked))
        parts, linked = [], 0

    at = 0
    for m in _MARKUP.finditer(page):
        between = page[at : m.start()]
        parts.append(between)
        if any(tag == "a" for tag, _ in open_):
            linked += len(between)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in VOID:
            parts.append("" if tag == "wbr" else " ")  # a place where a long word may break
        elif m[2]:
            if tag not in INLINE:
                finish()
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == tag:
                    del open_[i:]
                    break
                if tag in INLINE and open_[i][0] not in INLINE:
                    break
        else:
            if tag not in INLINE:
                finish()
                while open_ and (open_[-1][0] in INLINE or open_[-1][0] == tag and tag in SELF_CLOSING):
                    open_.pop()
            names = " ".join(x for found in _NAMES.findall(m[4]) for x in found)
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
            open_.append((tag, (f"<{tag}>", *words)))
    parts.append(page[at:])
    finish()
    return blocks


def block_features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    return [
        "any",
        *{f"in {name}" for name in block.above},
        f"words {min(words.bit_length(), 6)}",
        f"linked {min(4 * block.linked // max(len(block.text), 1), 4)}",
        f"sentence {block.text[-1] in '.!?'}",
        f"copyright {'©' in block.text}",
    ]


class BlockField:
    """A conditional random field with two labels: 0 for furniture, 1 for the article."""

    def __init__(self) -> None:
        self.index: dict[str, int] = {}
        self.weights = np.zeros((0, 2))
        self.moves = np.zeros((2, 2))  # from label, to label

    def _scores(self, blocks: list[Block]) -> tuple[np.ndarray, list[list[int]]]:
        known = [[self.index[f] for f in block_features(b) if f in self.index] for b in blocks]
        return np.array([self.weights[k].sum(axis=0) for k in known]).reshape(-1, 2), known

    def fit(self, pages: Iterable[tuple[list[Block], list[int]]], rounds: int = 8, rate: float = 0.3) -> BlockField:
        """Maximise the likelihood of the labels by gradient steps page by page."""
        pages = [(blocks, np.array(labels)) for blocks, labels in pages if blocks]
        self.index = {f: i for i, f in enumerate(dict.fromkeys(f for p, _ in pages for b in p for f in block_features(b)))}
        self.weights = np.zeros((len(self.index), 2))
        past, past_moves = np.full_like(self.weights, 1e-3), np.full((2, 2), 1e-3)
        for _ in range(rounds):
            for blocks, labels in pages:
                scores, known = self._scores(blocks)
                n = len(blocks)
                forward, backward = scores.copy(), np.zeros((n, 2))
                for i in range(1, n):
                    forward[i] += np.logaddexp(*(forward[i - 1][:, None] + self.moves))
                for i in range(n - 2, -1, -1):
                    backward[i] = np.logaddexp(*(self.moves + scores[i + 1] + backward[i + 1]).T)
                total = np.logaddexp(*forward[-1])
                wrong = np.eye(2)[labels] - np.exp(forward + backward - total)
                pairs = np.zeros((2, 2))
                np.add.at(pairs, (labels[:-1], labels[1:]), 1)
                ahead = (scores + backward)[1:, None, :]
                pairs -= np.exp(forward[:-1, :, None] + self.moves + ahead - total).sum(axis=0)
                step = np.zeros_like(self.weights)
                for features, w in zip(known, wrong):
                    step[features] += w
                step -= 1e-3 * self.weights
                past += step**2
                past_moves += pairs**2
                self.weights += rate * step / np.sqrt(past)
                self.moves += rate * pairs / np.sqrt(past_moves)
        return self

    def label(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks, by Viterbi decoding."""
        if not blocks:
            return []
        scores = self._scores(blocks)[0].tolist()
        (a, b), (c, d) = self.moves.tolist()
        zero, one = scores[0]
        back = []
        for to_zero, to_one in scores[1:]:
            back.append((int(one + c > zero + a), int(one + d > zero + b)))
            zero, one = max(zero + a, one + c) + to_zero, max(zero + b, one + d) + to_one
        labels = [int(one > zero)]
        for came_from in reversed(back):
            labels.append(came_from[labels[-1]])
        return labels[::-1]


# Common names of the parts of a page.
ARTICLE_PARTS = ["article", "main", "div content", "div post-body", "div entry-content", "div article-text", "section story"]
FURNITURE_PARTS = [
    *("nav", "header", "footer", "aside", "form", "div menu", "ul navigation", "div breadcrumb", "div header", "div footer"),
    *("div sidebar", "div widget", "div ad", "div ads", "div advert", "div advertisement", "div banner", "div promo"),
    *("div sponsored", "div cookie-notice", "div notice", "div alert", "div consent", "div popup", "div modal"),
    *("div comments", "section comments", "div comment", "ol comment-list", "div reply", "div related", "div share"),
    *("div social", "div newsletter", "div subscribe", "div login", "div search", "div copyright", "div disclaimer"),
]


def labelled_pages(count: int = 600, seed: int = 11) -> Iterator[tuple[list[Block], list[int]]]:
    """Pages with known labels, composed from the usual parts of a page in varying order.

    Words mean nothing: only the build of a page is to be learnt. Furniture stands before,
    after and inside the article, with short links as well as whole sentences.
    """
    pick = random.Random(seed)

    def words(low: int, high: int, end: str = "") -> str:
        return " ".join("".join(pick.choices("aeioulnrst", k=pick.randint(2, 9))) for _ in range(pick.randint(low, high))) + end

    def element(part: str, inner: str) -> str:
        tag, _, name = part.partition(" ")
        attribute = f' {pick.choice(["class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def furniture() -> str:
        links = "".join(f'<li><a href="/">{words(1, 4)}</a></li>' for _ in range(pick.randint(2, 6)))
        sentences = [f"<p>{words(3, 40, '.')}</p>" for _ in range(pick.randint(1, 3))]
        part = pick.choice(pick.choice([FURNITURE_PARTS[:5], FURNITURE_PARTS[5:], FURNITURE_PARTS[5:]]))
        heading = element(pick.choice(["h2", "h3", "h4"]), words(1, 4)) * pick.randint(0, 1)
        return element(part, heading + pick.choice([f"<ul>{links}</ul>", "".join(sentences), words(2, 30, ".")]))

    for _ in range(count):
        inner = [f"<h1>{words(2, 10)}</h1>"] * pick.randint(0, 1)
        for _ in range(pick.randint(1, 8)):
            tag = pick.choices(["p", "h2", "li", "blockquote", "td", "div", "pre"], [12, 2, 1, 1, 1, 1, 1])[0]
            link = f' <a href="/">{words(1, 3)}</a> ' * pick.choice([0, 0, 0, 1])
            inner.append(f"<{tag}>{words(1, 60)}{link}{pick.choice(['.', '.', '.', '!', ''])}</{tag}>")
        if pick.random() < 0.6:
            inner.insert(pick.randint(0, len(inner)), furniture().replace(">", ' data-part="furniture">', 1))
        body = [furniture().replace(">", ' data-part="furniture">', 1) for _ in range(pick.randint(0, 6))]
        article = element(pick.choice(ARTICLE_PARTS), "".join(inner))
        if pick.random() < 0.3:
            article = element(pick.choice(["div wrapper", "div container", "main", "div page"]), article)
        body.insert(pick.randint(0, len(body)), article)
        yield _read_labels(f"<html><body>{''.join(body)}</body></html>")


def _read_labels(page: str) -> tuple[list[Block], list[int]]:
    """The blocks of a page whose furniture is marked by ``data-part``, without the marks."""
    marked = leaf_blocks(page.replace(' data-part="furniture"', ' role="zzfurniture"'))
    blocks = [b._replace(above=tuple(a for a in b.above if a != "zzfurniture")) for b in marked]
    return blocks, [int("zzfurniture" not in b.above) for b in marked]


def extract_text(pages: DataFrame, field: BlockField, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every whole page as ``text_col``: its article blocks, joined by blanks.

    A null or empty page, or one without an article, gives an empty text. A column already
    called ``text_col`` is replaced.
    """
    shipped = broadcast_model(pages.sparkSession, field)

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shipped()
        for found in batches:
            texts = []
            for page in found:
                blocks = leaf_blocks(page.as_py())
                texts.append(" ".join(b.text for b, kept in zip(blocks, model.label(blocks)) if kept))
            yield pa.array(texts, pa.string())

    return pages.withColumn(text_col, extract(F.coalesce(F.col(html_col), F.lit(""))))


def run_extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    texts = extract_text(pages, BlockField().fit(labelled_pages()))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

"""Main text of web pages, by a recurrent network that labels every text block.

A page is cut into leaf blocks: text between two tags that break a line.  A block
is described by the tags around it (names, classes and ids) and by its words,
both hashed to fixed vectors.  A bidirectional LSTM reads the blocks of a page in
order and gives each a probability of being main text, so a block is judged in
the context of the whole document.

Training pages come from the table itself: blocks whose tags have a defined
meaning (``article``, ``nav``, ``footer``, ...) are put under the tag, class and
id names that sites use for the same roles, in varied orders, so that the
network learns the roles rather than one site's layout.  Some get names without a
meaning, so that the texts and their order count too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.common import as_texts

TRAINING_PAGES, TURNS, SEED = 300, 12, 10
TRAINING_BLOCKS = 200  # longer pages are learnt in several parts
NAMELESS = 0.3
TAG_SIZE, WORD_SIZE, HIDDEN = 96, 32, 16
INPUTS = TAG_SIZE + WORD_SIZE + 2
BATCH_PAGES = 32

# A tag that is never closed takes in the rest of the page, as in browsers.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^>"'])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Names that sites give to the parts of a page.
MAIN_NAMES = (
    "article", "main", "div.content", "div.post-content", "div.entry-content", "div.article-body", "div.post", "section.article",
    "div.story", "div.article-text", "div.main-content", "article.post", "div.text", "main.content", "div.body", "td.content",
)
OTHER_NAMES = (
    "nav", "header", "footer", "aside", "form", "menu", "div.nav", "div.navbar", "div.menu", "ul.menu", "div.header", "div.footer", "div.sidebar",
    "aside.sidebar", "div.ad", "div.ads", "div.advert", "div.advertisement", "div.banner", "div.sponsored", "div.promo", "div.cookie-notice", "div.cookie",
    "div.cookies", "div.notice", "div.consent", "div.popup", "div.comments", "section.comments", "div.comment", "ul.comments", "ol.comment-list",
    "div.related", "div.related-posts", "div.disqus-thread", "section.replies", "div.responses", "div.gdpr-bar", "div.share", "div.social", "div.newsletter", "div.subscribe", "div.breadcrumbs", "div.breadcrumb", "div.copyright", "div.login", "div.search", "div.widget",
)
OTHER_TAGS = frozenset(("nav", "header", "footer", "aside", "form", "menu", "ad"))
INNER_TAGS = (("p",), ("p",), ("p",), ("h1",), ("h2",), ("div",), ("ul", "li"), ("blockquote", "p"), ())
Block = tuple[tuple[str, ...], str]


def page_blocks(page: str) -> list[Block]:
    """The path of open tags and the text of every leaf block, in page order.

    White space within a block is one space.  A path holds each tag's name and
    the words of its class, id and role.
    """
    blocks: list[Block] = []
    opened: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []

    def close_block() -> None:
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                blocks.append((tuple(name for _, names in opened for name in names), text))
            parts.clear()

    done = 0
    for m in MARKUP.finditer(page):
        if m.start() > done:
            parts.append(page[done : m.start()])
        done = m.end()
        if not m[3] or (tag := m[3].lower()) in INLINE:
            continue
        close_block()
        if m[2]:
            at = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag), None)
            if at is not None:
                del opened[at:]
        elif tag not in VOID and not m[4].endswith("/"):
            if opened and opened[-1][0] == "p" or opened and tag in ("li", "td", "tr") and opened[-1][0] == tag:
                opened.pop()
            words = re.split(r"[\s_-]+", " ".join("".join(found) for found in NAMED.findall(m[4])).lower()) if m[4] else []
            opened.append((tag, (tag, *filter(None, words))))
    parts.append(page[done:])
    close_block()
    return blocks


class Inputs:
    """Turns blocks into network inputs; remembers the vectors of tag paths."""

    def __init__(self) -> None:
        self.paths: dict[tuple[str, ...], np.ndarray] = {}

    def path(self, names: tuple[str, ...]) -> np.ndarray:
        if names not in self.paths:
            if len(self.paths) > 50_000:
                self.paths.clear()
            vector = np.zeros(TAG_SIZE)
            for name in set(names) - {"html", "body"}:
                code = crc32(name.encode())
                vector[[code % TAG_SIZE, (code >> 8) % TAG_SIZE, (code >> 16) % TAG_SIZE]] += 1
            self.paths[names] = vector
        return self.paths[names]

    def page(self, blocks: list[Block]) -> np.ndarray:
        rows = np.zeros((len(blocks), INPUTS))
        for row, (names, text) in zip(rows, blocks, strict=True):
            words = text.encode().lower().split()
            row[:TAG_SIZE] = self.path(names)
            row[TAG_SIZE:-2] = np.bincount(np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_SIZE, minlength=WORD_SIZE) / len(words)
            row[-2:] = np.log(len(words)) / 5, text.endswith((".", "!", "?"))
        return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class Labeller:
    """Weights of both directions, ``[2, ...]``, and of the output."""

    inputs: np.ndarray
    states: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    @classmethod
    def new(cls, random: np.random.Generator) -> Labeller:
        draw = lambda *shape: random.standard_normal(shape) / np.sqrt(shape[-2])
        return cls(draw(2, INPUTS, 4 * HIDDEN), draw(2, HIDDEN, 4 * HIDDEN), np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN), (2, 1)), np.zeros(2 * HIDDEN + 1))

    def read(self, x: np.ndarray, real: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """Hidden states ``[steps, pages, HIDDEN]`` of one direction, and what learning needs."""
        order = range(len(x)) if way == 0 else range(len(x) - 1, -1, -1)
        entering = x @ self.inputs[way] + self.bias[way]
        hidden, cell, states, kept = np.zeros((x.shape[1], HIDDEN)), np.zeros((x.shape[1], HIDDEN)), np.zeros((*x.shape[:2], HIDDEN)), []
        for at in order:
            gates = entering[at] + hidden @ self.states[way]
            let, keep, show = (_sigmoid(gates[:, i * HIDDEN : (i + 1) * HIDDEN]) for i in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN :])
            before, earlier = hidden, cell
            cell = (keep * cell + let * new) * real[at, :, None]  # padding leaves the state at zero
            shown = np.tanh(cell)
            hidden = states[at] = show * shown
            kept.append((at, before, earlier, let, keep, show, new, shown))
        return states, kept

    def label(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Probability of main text for every block, ``[steps, pages]``."""
        both = np.concatenate([self.read(x, real, way)[0] for way in (0, 1)], axis=2)
        return _sigmoid(both @ self.output[:-1] + self.output[-1])

    def gradients(self, x: np.ndarray, real: np.ndarray, main: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all real blocks."""
        read = [self.read(x, real, way) for way in (0, 1)]
        both = np.concatenate([states for states, _ in read], axis=2)
        wrong = (_sigmoid(both @ self.output[:-1] + self.output[-1]) - main) * real / real.sum()
        found = [np.zeros_like(w) for w in (self.inputs, self.states, self.bias)]
        for way, (_, kept) in enumerate(read):
            back, to_hidden, to_cell = wrong[:, :, None] * self.output[way * HIDDEN : (way + 1) * HIDDEN], 0.0, 0.0
            for at, before, earlier, let, keep, show, new, shown in reversed(kept):
                down = back[at] + to_hidden
                to_cell = (to_cell + down * show * (1 - shown**2)) * real[at, :, None]
                gates = np.concatenate([to_cell * new * let * (1 - let), to_cell * earlier * keep * (1 - keep), down * shown * show * (1 - show), to_cell * let * (1 - new**2)], axis=1)
                found[0][way] += x[at].T @ gates
                found[1][way] += before.T @ gates
                found[2][way] += gates.sum(axis=0)
                to_hidden, to_cell = gates @ self.states[way].T, to_cell * keep
        return [*found, np.append(np.tensordot(both, wrong, ([0, 1], [0, 1])), wrong.sum())]


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, ``[steps, pages, ...]``, and which blocks are real."""
    steps = max(map(len, pages))
    x, real = np.zeros((steps, len(pages), *pages[0].shape[1:])), np.zeros((steps, len(pages)))
    for i, page in enumerate(pages):
        x[: len(page), i] = page
        real[: len(page), i] = 1
    return x, real


def _dressed(blocks: list[Block], random: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A training page with known roles, made of a page's own texts under other names."""
    nameless = random.random() < NAMELESS
    drawn = lambda: ("div", *(f"x{random.integers(1000)}" for _ in range(random.integers(0, 2))))
    name = lambda names: drawn() if nameless else tuple(re.split(r"[.-]", names[random.integers(len(names))]))
    other = [text for names, text in blocks if OTHER_TAGS & set(names)]
    main = [text for names, text in blocks if not OTHER_TAGS & set(names)]
    wrapper = ("html", "body", *([] if random.random() < 0.5 else [("div", "wrapper", "container", "page")[random.integers(4)]]))
    holder = () if random.random() < 0.1 else name(MAIN_NAMES)
    found: list[tuple[tuple[str, ...], str, float]] = []

    def put_other(around: tuple[str, ...]) -> None:
        names, inner = name(OTHER_NAMES), INNER_TAGS[random.integers(len(INNER_TAGS))]
        # Without names only the text tells the roles apart.
        texts = main if not nameless and (random.random() < 0.4 or not other) else other
        for _ in range(random.integers(1, 5) if texts else 0):
            found.append((around + names + inner, texts[random.integers(len(texts))], 0.0))

    for _ in range(random.integers(0, 4)):
        put_other(wrapper)
    for text in main:
        inner = INNER_TAGS[random.integers(len(INNER_TAGS))]
        found.append((wrapper + holder + inner, text, 1.0))
        if random.random() < 0.08:
            put_other(wrapper + holder)
    for _ in range(random.integers(0, 4)):
        put_other(wrapper)
    return [(names, text) for names, text, _ in found], np.array([role for *_, role in found])


def learnt_labeller(pages: DataFrame) -> Labeller:
    """Train on at most ``TRAINING_PAGES`` different pages, those with the smallest hashes of their html.

    The hashes are ranked first, so that only the picked pages travel.
    """
    hashed = pages.where("html is not null").select(F.xxhash64("html").alias("code"), "html")
    last = hashed.select("code").distinct().orderBy("code").limit(TRAINING_PAGES).agg(F.max("code")).first()[0]
    sample = hashed.where(F.col("code") <= F.lit(last)).groupBy("code").agg(F.min("html").alias("html")).orderBy("code").collect()
    cut = [blocks[at : at + TRAINING_BLOCKS] for row in sample for blocks in [page_blocks(row["html"])] for at in range(0, len(blocks), TRAINING_BLOCKS)]
    random, inputs = np.random.default_rng(SEED), Inputs()
    model = Labeller.new(random)
    weights = [model.inputs, model.states, model.bias, model.output]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(TURNS):
        dressed = [(inputs.page(blocks), roles) for page in cut for blocks, roles in [_dressed(page, random)] if blocks]
        dressed.sort(key=lambda page: len(page[1]))
        starts = np.arange(0, len(dressed), BATCH_PAGES)
        for at in random.permutation(starts):
            part = dressed[at : at + BATCH_PAGES]
            x, real = padded([page for page, _ in part])
            main, _ = padded([roles for _, roles in part])
            step += 1
            for w, slope, mean, square in zip(weights, model.gradients(x, real, main), means, squares, strict=True):  # Adam
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                w -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: list[str], model: Labeller, inputs: Inputs) -> list[str]:
    """Main text of each page: its blocks labelled so, joined by one space."""
    cut = [page_blocks(page) for page in pages]
    texts = [""] * len(pages)
    order = sorted((i for i, blocks in enumerate(cut) if blocks), key=lambda i: len(cut[i]))
    for at in range(0, len(order), BATCH_PAGES):
        part = order[at : at + BATCH_PAGES]
        labels = model.label(*padded([inputs.page(cut[i]) for i in part]))
        for column, i in enumerate(part):
            texts[i] = " ".join(text for (_, text), p in zip(cut[i], labels[:, column], strict=False) if p >= 0.5)
    return texts


def extracted(pages: DataFrame, model: Labeller) -> DataFrame:
    """``page_id, url, text`` of every page.

    Null and empty pages, and pages without main text, have an empty text;
    repeated rows are returned as they are.
    """

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        inputs = Inputs()
        for batch in batches:
            texts: list[str] = []
            for at in range(0, len(batch), 8 * BATCH_PAGES):
                texts += main_texts(as_texts(batch.slice(at, 8 * BATCH_PAGES)), model, inputs)
            yield pa.array(texts, pa.string())

    return pages.select("page_id", "url", text("html").alias("text"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page of the corpus."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return extracted(pages, learnt_labeller(pages)).withColumn("n_chars", F.length("text").cast("long"))

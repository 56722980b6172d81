"""The main text of web pages, from a recurrent network that labels text blocks.

A page is cut into blocks of text between block-level tags. Each block enters a
bidirectional LSTM as the vectors of its tag path and of its hashed words, so
that its label depends on the whole page: article text or not. The network
learns from pages that mark up their parts; what it learns carries over to the
blocks of pages that mark up less.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm import shingles
from attrition.llm.recurrent import Adam, Both, Lstm, sigmoid

PATH_SLOTS, WORD_SLOTS, VECTOR, STATE = 1 << 11, 1 << 11, 12, 10
TRAINING_PAGES, EPOCHS, PAGES_PER_STEP = 400, 10, 20
# Bounds of one step of the network; a page with more blocks is a step of its own.
PAGES_AT_ONCE, BLOCKS_AT_ONCE = 256, 1 << 14

# Tags that don't end the text block they stand in.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Tags without an end tag, and tags whose content is never text of the page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("button head iframe noscript object option script select style svg template textarea title".split())
# All that can stand in a head; anything else begins the body, as </head> and <body> may be left out.
HEAD_TAGS = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# What a page calls the parts around and inside its article.
MAIN_TAGS = frozenset(["article", "main"])
OTHER_TAGS = frozenset(["nav", "footer", "aside", "form", "dialog", "menu"])
OTHER_NAMES = re.compile(
    r"\b(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav\w*|newsletter|notice|popup|promo\w*|"
    r"related|replies|share|sidebar|social|sponsor\w*|subscribe|widget)\b"
)
_SPACE = re.compile(r"\s+")
_CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*$")


class _Blocks(HTMLParser):
    """Collects (tag path, text) of each block; the path has the open block tags with their class and id."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.text: list[str] = []
        self.hidden = 0
        self.blocks: list[tuple[tuple[str, ...], str]] = []

    def flush(self):
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            self.blocks.append((tuple(label for _, label in self.open), text))
        self.text = []

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (tag not in HEAD_TAGS and self.in_head()):
            self.handle_endtag("head")
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE:
            return
        self.flush()
        if tag in VOID:
            return
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th") and self.open and self.open[-1][0] == tag:
            self.open.pop()  # these end where the next one begins
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        self.open.append((tag, f"{tag} {names}".strip().lower()))
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag):
        if tag in INLINE or tag in VOID:
            return
        self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.hidden -= sum(t in HIDDEN for t, _ in self.open[i:])
                del self.open[i:]
                break

    def handle_data(self, data):
        if self.in_head() and data.strip():
            self.handle_endtag("head")
        if not self.hidden:
            self.text.append(data)


def text_blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """The page's text blocks in order, each with its tag path. A tag cut off by the page's end is no text."""
    parser = _Blocks()
    parser.feed(_CUT_TAG.sub("", html or ""))
    parser.close()
    parser.flush()
    return parser.blocks


def marked_as_other(path: tuple[str, ...]) -> bool:
    """Whether the page's own markup puts a block into a part around its article.

    The names of html and body tell how the whole page is laid out, not what a block is.
    """
    parts = [(label.partition(" ")[0], label) for label in path]
    return any(tag in OTHER_TAGS or (tag not in ("html", "body") and OTHER_NAMES.search(label)) for tag, label in parts)


def marked_as_main(path: tuple[str, ...]) -> bool:
    """Whether the page's own markup puts a block into its article."""
    return any(label.partition(" ")[0] in MAIN_TAGS for label in path) and not marked_as_other(path)


def marks_its_article(page: list[tuple[tuple[str, ...], str]]) -> bool:
    return any(marked_as_main(path) for path, _ in page)


def _slot(label: str) -> int:
    """A fixed slot of a tag label; Python's own string hash differs between processes."""
    value = 0
    for byte in label.encode("utf-8", "replace"):
        value = (value * 1000003 + byte) & 0xFFFFFFFF
    return (value ^ value >> 15) % PATH_SLOTS


class _Pages:
    """Blocks of some pages as network inputs; pages are padded to the longest."""

    def __init__(self, pages: list[list[tuple[tuple[str, ...], str]]]):
        counts = np.array([len(p) for p in pages])
        blocks = [b for page in pages for b in page]
        labels = [[_slot(label) for label in path] or [0] for path, _ in blocks]
        self.paths = np.array([s for row in labels for s in row], np.int64)
        self.path_lengths = np.array([len(row) for row in labels], np.int64)
        hashes, lengths = [], []
        for _, data, offsets in shingles.text_chunks(pa.array([text for _, text in blocks], pa.string())):
            found, firsts, _, _ = shingles.words(data, offsets)
            hashes.append(found)
            lengths.append(np.diff(firsts))
        # A block of rare spaces alone has no word; it gets the first slot.
        self.word_lengths = np.concatenate([np.zeros(0, np.int64), *lengths])
        words = np.concatenate([np.zeros(0, np.uint64), *hashes])
        if (self.word_lengths == 0).any():
            at = (np.cumsum(self.word_lengths) - self.word_lengths)[self.word_lengths == 0]
            words = np.insert(words, at, 0)
            self.word_lengths = np.maximum(self.word_lengths, 1)
        self.words = (words % np.uint64(WORD_SLOTS)).view(np.int64)
        longest = max(1, int(counts.max(initial=0)))
        self.mask = np.arange(longest)[:, None] < counts
        self.places = np.where(self.mask, np.arange(longest)[:, None] + np.cumsum(counts) - counts, len(blocks))


def _steps(lengths: list[int]) -> Iterator[list[int]]:
    """Pages of similar length together, so that few blocks are padding."""
    step: list[int] = []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__):
        if step and (len(step) + 1) * lengths[i] > BLOCKS_AT_ONCE:
            yield step
            step = []
        step.append(i)
    if step:
        yield step


def _parsed(column: pa.Array) -> Iterator[tuple[int, list]]:
    """The text blocks of some pages at a time, with the place of the first of them."""
    pages, first, blocks = [], 0, 0
    for i, html in enumerate(column):
        pages.append(text_blocks(html.as_py()))
        blocks += len(pages[-1])
        if len(pages) == PAGES_AT_ONCE or blocks >= BLOCKS_AT_ONCE:
            yield first, pages
            pages, first, blocks = [], i + 1, 0
    if pages:
        yield first, pages


class BlockLabeller:
    """Tells article text from other blocks. One that found no page to learn from takes all that isn't marked as another part."""

    def __init__(self, seed: int = 6):
        self.learned = False
        rng = np.random.default_rng(seed)
        self.recurrent = Both(Lstm, 2 * VECTOR, STATE, rng)
        self.params = self.recurrent.params | {
            "paths": rng.normal(0, 0.3, (PATH_SLOTS, VECTOR)).astype(np.float32),
            "words": rng.normal(0, 0.1, (WORD_SLOTS, VECTOR)).astype(np.float32),
            "decide": rng.normal(0, 0.3, 2 * STATE).astype(np.float32),
            "prior": np.zeros(1, np.float32),
        }

    def _forward(self, p: _Pages, traces=None):
        x = np.zeros((len(p.path_lengths) + 1, 2 * VECTOR), np.float32)
        if len(p.path_lengths):
            x[:-1, :VECTOR] = np.add.reduceat(self.params["paths"][p.paths], np.cumsum(p.path_lengths) - p.path_lengths)
            words = np.add.reduceat(self.params["words"][p.words], np.cumsum(p.word_lengths) - p.word_lengths)
            x[:-1, VECTOR:] = words / np.sqrt(p.word_lengths)[:, None]
        states = self.recurrent.forward(x, p.places, p.mask[:, :, None].astype(np.float32), traces)
        return states @ self.params["decide"] + self.params["prior"][0], states, x

    def main_blocks(self, pages: list) -> list[list[bool]]:
        """For every block of every page whether it is article text."""
        if not self.learned:
            return [[not marked_as_other(path) for path, _ in page] for page in pages]
        chosen: list[list[bool]] = [[]] * len(pages)
        for step in _steps([len(page) for page in pages]):
            found = self._forward(_Pages([pages[i] for i in step]))[0] > 0
            for place, i in enumerate(step):
                chosen[i] = found[: len(pages[i]), place].tolist()
        return chosen

    def fit(self, pages: list, seed: int = 8) -> None:
        """Learn from pages with at least one block that is marked as article text."""
        pages = [p for p in pages if marks_its_article(p)]
        self.learned = self.learned or bool(pages)
        rng, adam = np.random.default_rng(seed), Adam(self.params)
        for _ in range(EPOCHS if pages else 0):
            for batch in np.array_split(rng.permutation(len(pages)), -(-len(pages) // PAGES_PER_STEP)):
                picked = [pages[i] for i in batch]
                p, traces = _Pages(picked), ([], [])
                logits, states, x = self._forward(p, traces)
                truth = np.zeros_like(p.mask)
                for i, page in enumerate(picked):
                    truth[: len(page), i] = [marked_as_main(path) for path, _ in page]
                error = ((sigmoid(logits) - truth) * p.mask / p.mask.sum()).astype(np.float32)
                d_states = error[:, :, None] * self.params["decide"]
                d_x, grads = self.recurrent.backward(d_states, x, p.places, p.mask[:, :, None].astype(np.float32), traces)
                grads |= {"decide": np.einsum("tb,tbs->s", error, states), "prior": error.sum(keepdims=True)[0]}
                grads |= {name: np.zeros_like(self.params[name]) for name in ("paths", "words")}
                np.add.at(grads["paths"], p.paths, np.repeat(d_x[:-1, :VECTOR], p.path_lengths, axis=0))
                d_words = d_x[:-1, VECTOR:] / np.sqrt(p.word_lengths)[:, None]
                np.add.at(grads["words"], p.words, np.repeat(d_words, p.word_lengths, axis=0))
                adam.step(grads)


def _marked_pages(pages: DataFrame) -> DataFrame:
    """The rows of ``pages`` (page_id, html) whose markup names article text."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([marks_its_article(text_blocks(html.as_py())) for html in batch.column("html")], pa.bool_()))

    tags = "|".join(sorted(MAIN_TAGS))
    return pages.where(F.rlike("html", F.lit(rf"(?i)<({tags})[\s/>]"))).mapInArrow(marked, pages.schema)


def train(pages: DataFrame, n_pages: int = TRAINING_PAGES) -> BlockLabeller:
    """A labeller of about ``n_pages`` of the ``pages`` (page_id, html) that mark their article, chosen by a hash of the page_id."""
    pages = pages.select("page_id", F.col("html").cast("string").alias("html"))
    draw = F.pmod(F.xxhash64(F.lit("main text"), "page_id"), F.lit(1_000_000)) / 1_000_000
    rows = _marked_pages(pages.where(draw < n_pages / max(_marked_pages(pages).count(), 1))).collect()
    model = BlockLabeller()
    model.fit([text_blocks(row.html) for row in sorted(rows, key=lambda r: (r.page_id is None, r.page_id, r.html))])
    return model


def extract_main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """page_id, url, text and n_chars of each row of ``pages``: its article's blocks, one per line.

    White space inside a block is one space and character references are
    decoded. A null or empty page, or one without article text, gives an empty text.
    Where no page of the training table marks its article, a page's text is all
    that its markup doesn't put into a menu, footer or other part around it.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    source = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    kinds = {name: kind for name, kind in source.dtypes}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first, pages in _parsed(whole.column("html")):
                batch = whole.slice(first, len(pages))
                chosen = shared.value.main_blocks(pages)
                texts = ["\n".join(text for (_, text), main in zip(p, c, strict=True) if main) for p, c in zip(pages, chosen, strict=True)]
                columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return source.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")

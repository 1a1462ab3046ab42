"""Main text of web pages from a conditional random field over the leaf blocks of the page's tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talad.llm.arrow_text import text_slices
from talad.llm.crf import LinearChain, fit
from talad.llm.layout_examples import MARK, labelled_pages

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript svg iframe object title textarea select".split())
#: What can begin inside a head without ending it.
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: A new one of these ends an open one of the same kind inside the same parent.
SIBLINGS = {t: frozenset(g.split()) for g in ("p", "li", "dt dd", "tr", "td th", "option") for t in g.split()}
NAME = re.compile(r"[a-z]+")
SPACE = re.compile(r"[\s\x00]+")


@dataclass(slots=True)
class Block:
    """Text between two block borders, with the names of all elements around it."""

    text: str
    around: frozenset[str]
    linked: int


class BlockReader(HTMLParser):
    """Collects the leaf blocks of a page in order. Works on broken pages: what is not closed ends with its parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.parts: list[str] = []
        self.linked = self.links = self.unseen = 0

    def _end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append(Block(text, self.open[-1][1] if self.open else frozenset(), self.linked))
        self.parts, self.linked = [], 0

    def _leave(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[depth:]

    def _end_head(self) -> None:
        """The end tag of a head may be left out: what cannot stand in the head ends it."""
        while self.open and self.open[-1][0] == "head":
            self._leave(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self._end_block()
            ends = SIBLINGS.get(tag) or (SIBLINGS["p"] if tag not in UNSEEN else ())
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] in ends:
                    self._leave(depth)
                    break
                if self.open[depth][0] not in INLINE:
                    break
        if tag in EMPTY:
            return
        names = {tag}
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names.update("." + n for n in NAME.findall(value.lower()))
            elif key == MARK:
                names.add(MARK)
        self.open.append((tag, (self.open[-1][1] | names) if self.open else frozenset(names)))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._leave(depth)
                break
            if tag in INLINE and self.open[depth][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.unseen and data.strip():
            self._end_head()
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def read(self, html: str) -> list[Block]:
        self.feed(html)
        self.close()
        self._end_block()
        return self.blocks


def blocks_of(html: str) -> list[Block]:
    """The leaf blocks of a page: text with character references decoded and white space made single."""
    return BlockReader().read(html)


@dataclass
class LayoutModel:
    """A chain over blocks with the names it knows as features."""

    names: dict[str, int]
    chain: LinearChain

    def select(self, pages: list[list[Block]]) -> list[list[str]]:
        """The blocks of each page that are its main text."""
        blocks = [b for page in pages for b in page]
        if not blocks:
            return [[] for _ in pages]
        counts = np.array([len(page) for page in pages])
        states = iter(self.chain.best_path(block_features(blocks, self.names), counts).tolist())
        return [[block.text for block in page if next(states)] for page in pages]


def block_features(blocks: list[Block], names: dict[str, int]) -> np.ndarray:
    """Names of the elements around a block, and length, links and sentence marks of its text."""
    out = np.zeros((len(blocks), len(names) + 4))
    known: dict[frozenset[str], list[int]] = {}
    for row, block in zip(out, blocks, strict=True):
        if block.around not in known:
            known[block.around] = [names[n] for n in block.around if n in names]
        row[known[block.around]] = 1
        size = len(block.text)
        row[-4:] = 1, min(size, 1000) ** 0.5 / 30, min(1, block.linked / size), "©" in block.text
    return out


@cache
def layout_model() -> LayoutModel:
    """Learn which blocks are main text from the labelled pages."""
    pages = [blocks_of(page) for page in labelled_pages()]
    blocks = [b for page in pages for b in page]
    names = {n: i for i, n in enumerate(sorted({n for b in blocks for n in b.around} - {MARK}))}
    states = np.array([MARK in b.around for b in blocks], int)
    counts = np.array([len(page) for page in pages])
    return LayoutModel(names, fit(block_features(blocks, names), states, counts, steps=300, decay=1e-4))


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add `text`, the main text of every whole page, and drop the html.

    Blocks are joined in page order by one line feed. A page that is null, empty or holds no main text gets an empty
    text. Other columns are kept; one named text is replaced.
    """
    model = layout_model()
    kept = pages.withColumnRenamed(html_column, "html").drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                found = model.select([blocks_of(h or "") for h in part.column("html").to_pylist()])
                texts = pa.array(["\n".join(t) for t in found], pa.string())
                place = part.schema.get_field_index("html")
                yield part.set_column(place, "text", texts)

    schema = kept.withColumnRenamed("html", "text").schema
    return kept.mapInArrow(run, schema)

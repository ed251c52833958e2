"""Main text of web pages, by a conditional random field over the leaf blocks of the DOM.

A page is parsed into leaf blocks: runs of text between block-level tags. Each
block's features are its ancestors' tags, the words in their class, id and role
attributes, and properties of its text. A linear-chain model trained on labelled
pages then tells content from menus, headers, footers, sidebars, notices,
adverts, forms and reader comments, and Viterbi decoding picks the most likely
labelling of the whole page.

A null page is empty. Unclosed, misnested and unknown tags are tolerated. Very
long pages are read whole. Repeated rows give equal texts. An empty table gives
an empty result.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm import crf
from sirenflow.llm.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
UNSEEN = frozenset("script style noscript template head title svg iframe object textarea select".split())
SPACES = re.compile(r"\s+")
NAME = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class Block:
    text: str
    context: frozenset[str]  # ancestors' tags and attribute words
    linked: int  # characters inside links


class BlockParser(HTMLParser):
    """Collects the leaf blocks of one page in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.text: list[str] = []
        self.linked = self.unseen = self.links = 0

    def end_block(self) -> None:
        text = SPACES.sub(" ", "".join(self.text)).strip()
        if text:
            self.blocks.append(Block(text, self.open[-1][1], self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            if next((t for t, _ in reversed(self.open) if t not in INLINE), "") == "p":
                self.leave("p")  # a paragraph ends where the next block begins
        words = {f"in {tag}"} if tag not in INLINE else set()
        for name, value in attrs:
            if value and name in ("class", "id", "role", "aria-label"):
                words.update(f"named {w}" for w in NAME.findall(value.lower()))
        context = self.open[-1][1]
        self.open.append((tag, context if words <= context else context | words))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in VOID:
            self.end_block()
        self.leave(tag)

    def leave(self, tag: str) -> None:
        depth = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), None)
        if depth is not None:
            for closed, _ in self.open[depth:]:
                self.unseen -= closed in UNSEEN
                self.links -= closed == "a"
            del self.open[depth:]

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def leaf_blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(block: Block) -> frozenset[str]:
    text = block.text
    return block.context | {
        "any", f"length {min(4, len(text) // 60)}", f"linked {2 * block.linked // len(text)}",
        "sentence" if text[-1] in ".!?:\"" else "no sentence", "rights" if "\u00a9" in text else "no rights"}


# Markup of labelled training pages; each {} takes made-up text.
CONTENT_FRAMES = (
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", "<div class='content'>{}</div>",
    "<div id='post'>{}</div>", "<div class='entry-content'>{}</div>", "<section class='story'>{}</section>",
    "<div class='article-body'>{}</div>", "<div>{}</div>", "{}",
)
CONTENT = (
    "<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p><b>{}</b></p>", "<h1>{}</h1>", "<h2>{}</h2>", "<h3>{}</h3>", "<ul><li>{}</li></ul>",
    "<ol><li>{}</li></ol>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>",
    "<figure><figcaption>{}</figcaption></figure>", "<header><h1>{}</h1></header>", "<div>{}</div>",
    "<p><a href='/'>{}</a></p>", "<dl><dd>{}</dd></dl>",
)
OTHER = (
    "<nav><ul><li><a href='/'>{}</a></li></ul></nav>", "<div class='menu'><a href='/'>{}</a></div>",
    "<ul id='navigation'><li><a href='/'>{}</a></li></ul>", "<div class='nav navbar'>{}</div>", "<div class='breadcrumb breadcrumbs'>{}</div>",
    "<header>{}</header>", "<header><p>{}</p></header>", "<div id='header'>{}</div>", "<div class='masthead top'>{}</div>",
    "<footer>{}</footer>", "<footer><p>{}</p></footer>", "<div id='footer'><p>{}</p></div>", "<div class='copyright legal'>{}</div>",
    "<aside>{}</aside>", "<aside><p>{}</p></aside>", "<aside><ul><li>{}</li></ul></aside>", "<div class='sidebar side'><p>{}</p></div>",
    "<div class='widget'><h3>{}</h3></div>", "<div class='related recommended'><a href='/'>{}</a></div>",
    "<div class='notice'>{}</div>", "<div class='cookie cookies consent'><p>{}</p></div>", "<div role='alert'>{}</div>",
    "<div class='banner'>{}</div>", "<div class='popup modal overlay'>{}</div>", "<dialog>{}</dialog>", "<div class='warning message alert'>{}</div>",
    "<div class='ad'>{}</div>", "<div class='ads'><p>{}</p></div>", "<div class='advert advertisement'>{}</div>",
    "<div class='sponsored sponsor'>{}</div>", "<div class='promo promotion'><p>{}</p></div>",
    "<form><label>{}</label></form>", "<form><p>{}</p><button>{}</button></form>", "<div class='newsletter subscribe signup'>{}</div>",
    "<div class='search login'>{}</div>", "<div class='comment'><p>{}</p></div>", "<section class='comments'><p>{}</p></section>",
    "<ol id='comments'><li>{}</li></ol>", "<div class='responses replies reply'><p>{}</p></div>", "<div id='disqus discussion'>{}</div>",
    "<div class='share social'>{}</div>", "<div class='tags meta'>{}</div>",
)


def labelled_pages(count: int, seed: int = 7) -> list[tuple[list[Block], list[int]]]:
    """Made-up training pages: their leaf blocks, and 1 for each block of the main text."""
    rng = random.Random(seed)

    def text(mark: str, words: int) -> str:
        said = " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(words))
        return mark + said + rng.choice([".", ".", ""])

    def fill(markup: str, mark: str, most: int) -> str:
        return markup.format(*(text(mark, rng.randint(1, most)) for _ in range(markup.count("{}"))))

    pages = []
    for _ in range(count):
        inside = [fill(rng.choice(CONTENT), "+", 60) for _ in range(rng.randint(1, 9))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            inside.insert(rng.randint(0, len(inside)), fill(rng.choice(OTHER), "-", 30))
        around = [[fill(rng.choice(OTHER), "-", 30) for _ in range(rng.randint(0, 4))] for _ in range(2)]
        html = "".join(around[0]) + rng.choice(CONTENT_FRAMES).format("".join(inside)) + "".join(around[1])
        blocks = leaf_blocks(f"<html><body>{html}</body></html>")
        pages.append(([Block(b.text[1:], b.context, b.linked) for b in blocks], [int(b.text[0] == "+") for b in blocks]))
    return pages


def fit(pages: list[tuple[list[Block], list[int]]]) -> crf.ChainModel:
    """Train on pages given as leaf blocks and their labels."""
    return crf.train([[block_features(b) for b in blocks] for blocks, _ in pages], [labels for _, labels in pages])


def main_text(html: str, model: crf.ChainModel) -> str:
    """The page's content blocks in order, one a line."""
    blocks = leaf_blocks(html)
    labels = model.best_labels([model.score(block_features(b)) for b in blocks])
    return "\n".join(b.text for b, label in zip(blocks, labels) if label)


def with_main_text(pages: DataFrame, model: crf.ChainModel) -> DataFrame:
    """Columns page_id, url and text of each page."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", shared.value) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder."""
    texts = with_main_text(read_table(spark, folder, "pages"), fit(labelled_pages(600)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is cut into blocks of text. What a block gains as content comes from a classifier: from the
nearest element around it that names its purpose, and from how long, how linked and how finished its
text is, weighed by what pages with such elements show. Blocks that follow each other, or lie under one
parent, are tied, so that a doubtful block goes with its surroundings. The labelling of least cost is a
minimum cut of this graph.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infra_analytics.llm.min_cut import min_cut

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
UNSEEN = "script|style|title|textarea|noscript|template|iframe|svg|select|object|canvas|audio|video|noframes"
#: Elements, and words in their class, id or role, that say what is inside them.
CONTENT_TAGS, CONTENT_WORDS = frozenset(["article", "main"]), frozenset("article content entry post story".split())
OTHER_TAGS = frozenset("nav footer aside form menu dialog button fieldset search".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright dialog discussion "
    "disqus footer form gdpr login menu modal nav navbar navigation newsletter notice notification overlay pager pagination popup promo promotion recommended "
    "related replies reply search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar widget".split())
#: A header names the page's purpose only outside of the content: an article's own one holds its title.
HEADER = "header"

#: Markup that is cut off runs to the end of the page, which also keeps every search linear.
TAG = re.compile(
    rf"<!--.*?(?:--!?>|\Z)|<({UNSEEN})(?=[\s/>])[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Gains of content in hundredths of a natural logarithm of odds: a named purpose, and the most that text may say.
PURPOSE, MOST = 600, 300
#: What separating two tied blocks costs: neighbours, neighbours under one parent, and the next under one parent.
FOLLOWS, BESIDE, SIBLING = 50, 100, 50
FEATURES = "feature string, value int, content boolean, n long"


class Block(NamedTuple):
    """A run of text between two block elements: what it lies in (1 content, -1 something else, 0 unnamed), and its parent."""

    text: str
    linked: int
    purpose: int
    parent: int


def _purpose(tag: str, attributes: str, around: int) -> int:
    names = {w.lower() for value in NAMED.findall(attributes) for w in WORD.findall(value)} if attributes and tag not in ("html", "body") else set()
    if tag in OTHER_TAGS or names & OTHER_WORDS or (attributes and HIDDEN.search(attributes)):
        return -1
    if tag in CONTENT_TAGS or (names & CONTENT_WORDS and around >= 0):
        return 1
    return -1 if around == 0 and (tag == HEADER or HEADER in names) else around


def blocks_of(html: str) -> list[Block]:
    """The page's blocks in order, with character references decoded and white space made single spaces."""
    found: list[Block] = []
    text: list[str] = []
    linked = links = 0
    elements = [("", 0, 0)]  # open elements: name, number of its nearest block element, purpose
    open_tags: Counter[str] = Counter()
    parents = [0]  # the block element around each block element

    def end_block() -> None:
        nonlocal linked
        whole = " ".join(unescape("".join(text)).split())
        if whole:
            found.append(Block(whole, min(linked, len(whole)), elements[-1][2], parents[elements[-1][1]]))
        text.clear()
        linked = 0

    def close(tag: str) -> None:
        while open_tags[tag]:
            name = elements.pop()[0]
            open_tags[name] -= 1
            if name == tag:
                break

    at = 0
    for m in TAG.finditer(html):
        if m.start() > at:
            text.append(html[at:m.start()])
            if open_tags["a"]:
                linked += m.start() - at
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in BLOCKS:
            end_block()
            if not m[2]:
                close("p")
        elif tag == "br":
            text.append(" ")
        if m[2]:
            close(tag)
        elif tag not in EMPTY:
            _, block, around = elements[-1]
            if tag in BLOCKS:
                parents.append(block)
                block = len(parents) - 1
            elements.append((tag, block, _purpose(tag, m[4], around)))
            open_tags[tag] += 1
    text.append(html[at:])
    end_block()
    return found


def features(block: Block) -> tuple[tuple[str, int], ...]:
    """What the classifier sees of a text: its length, how much of it is linked, whether it ends a sentence."""
    return (("words", min(len(block.text.split()).bit_length(), 8)), ("linked", 4 * block.linked // len(block.text)), ("ends", int(block.text[-1] in ".!?…:\"”»")))


def learn_weights(pages: DataFrame, sample_pages: int = 2000, html_col: str = "html") -> dict[tuple[str, int], int]:
    """The gain that each feature value speaks for, learnt from blocks whose elements name their purpose.

    About ``sample_pages`` pages are read for this, those with the least hashes. Without any such block the
    weights are empty.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, int, bool]] = Counter()
        for batch in batches:
            for html in batch.column(0):
                seen.update((*f, b.purpose > 0) for b in blocks_of(html.as_py()) if b.purpose for f in features(b))
        columns = list(zip(*((*key, n) for key, n in seen.items()), strict=True)) or [()] * 4
        kinds = (pa.string(), pa.int32(), pa.bool_(), pa.int64())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["feature", "value", "content", "n"])

    drawn = pages.select(F.xxhash64("page_id", "url").alias("drawn"), F.col(html_col).alias("html")).filter("html <> ''")
    last = drawn.orderBy("drawn").limit(sample_pages).agg(F.max("drawn")).first()[0]
    rows = drawn.filter(F.col("drawn") <= F.lit(last)).select("html").mapInArrow(count, FEATURES).groupBy("feature", "value", "content").agg(F.sum("n").alias("n")).collect()
    seen = {(r.feature, r.value, r.content): r.n for r in rows}
    whole = {side: sum(n for (f, _, c), n in seen.items() if f == "words" and c == side) for side in (True, False)}
    if not all(whole.values()):
        return {}
    return {(f, v): round(100 * math.log((seen.get((f, v, True), 0) + 1) / (whole[True] + 2) / (seen.get((f, v, False), 0) + 1) * (whole[False] + 2)))
            for f, v in {key[:2] for key in seen}}


def main_text(html: str, weights: dict[tuple[str, int], int]) -> str:
    """The page's content blocks, joined by an empty line."""
    blocks = blocks_of(html)
    gains = [PURPOSE * b.purpose + max(-MOST, min(MOST, sum(weights.get(f, 0) for f in features(b)))) for b in blocks]
    ties, last = [], {}
    for i, block in enumerate(blocks):
        before = last.get(block.parent)
        if i:
            ties.append((i - 1, i, BESIDE if before == i - 1 else FOLLOWS))
        if before is not None and before < i - 1:
            ties.append((before, i, SIBLING))
        last[block.parent] = i
    return "\n\n".join(b.text for b, keep in zip(blocks, min_cut(gains, ties), strict=True) if keep)


def extract_main_text(pages: DataFrame, weights: dict[tuple[str, int], int] | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; ``n_chars`` counts code points.

    Blocks are joined in page order; white space inside a block is one space. A null or empty page, and
    one without content, has an empty text. Pages are read whole, each by itself, so repeated rows get equal
    texts. Broken markup is read as browsers do: unclosed elements end with the element around them.
    """
    weights = learn_weights(pages) if weights is None else weights

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", weights) for html in batch.column("html")]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                  names=["page_id", "url", "text", "n_chars"])

    wanted = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return wanted.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))

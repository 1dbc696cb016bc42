"""Extract the main text of web pages by classifying their blocks.

A block is the text between two block-level tags. The first pass decides what is
clear. Blocks inside navigation, footers and the like, made of links, or long with
hardly any function word outside an article are not main text; longer blocks with enough
function words are. The second pass gives each undecided block, mostly headings and short
paragraphs, the label of the nearest decided block in the same article, or of the page if
it has no article.

Forms and elements named after adverts, notices, comments and so on are weaker signs.
They speak for the text and paragraphs of the element itself, not for further sections
inside, and for nothing if the page has no clear main text without them.

Defined results for odd input: a null or empty page has an empty text; tags that are
never closed end with their parent; a page whose blocks are all undecided keeps those
inside an article, or all if there is none; repeated rows are extracted each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.languages import COMMON_WORDS

#: A quote only opens a value behind an equals sign. Every alternative ends at the end of the page at the latest, so no part is read twice.
_TOKENS = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|math|iframe|object|select|title)\b[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)"
                     r"|<(/?)([a-zA-Z][\w:-]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)|[^<]++|<", re.S | re.I)
_ATTRIBUTES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|\S+)", re.I)
_TARGET = re.compile(r"(?:^|\s)href\s*=", re.I)
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
              "time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
_BESIDE = set("nav footer aside button dialog menu".split())
#: Words in class, id or role attributes that hint at such parts of a page.
_BESIDE_NAMES = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent "
                    "disqus footer form gdpr header menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted "
                    "promotion related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_ARTICLES = {"article", "main"}
#: Elements that belong to the section they are in; others begin a section.
_PARTS = _ARTICLES | set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th caption figure figcaption".split())
_COMMON = frozenset(w for own in COMMON_WORDS.values() for w in own)


@dataclass(frozen=True)
class BlockRules:
    """Limits of the first pass, as shares of a block's words or characters."""

    min_words: int = 10
    min_common: float = 0.15
    max_links: float = 0.5
    min_words_foreign: int = 20
    max_common_foreign: float = 0.05


@dataclass(frozen=True)
class Block:
    """A block's text, share of linked characters, and place in the page."""

    text: str
    links: float
    beside: bool
    hinted: bool
    article: int  # 0: none


def _blocks(page: str) -> Iterator[Block]:
    open_tags: list[tuple[str, bool, bool, int]] = []  # name, beside, hinted, article
    n_open: Counter[str] = Counter()
    parts: list[str] = []
    linked = articles = 0
    link: int | None = None  # elements that were open when the current link began

    def close() -> Iterator[Block]:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            yield Block(text, linked / len(text), *(open_tags[-1][1:] if open_tags else (False, False, 0)))
        parts, linked = [], 0

    for token in _TOKENS.finditer(page):
        name = token[3]
        if name is None:
            if token[1] or token[0].startswith(("<!", "<?")):
                continue
            words = unescape(token[0])
            parts.append(words)
            linked += len(words.strip()) if link is not None else 0
            continue
        name = name.lower()
        if name == "a":
            link = None if token[2] or not _TARGET.search(token[4]) else len(open_tags)
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            continue
        yield from close()
        if token[2]:
            while n_open[name]:
                closed = open_tags.pop()[0]
                n_open[closed] -= 1
                if closed == name:
                    break
            if link is not None and link > len(open_tags):  # a link ends with the element around it
                link = None
            continue
        if name in _VOID:
            continue
        if name == "p" and open_tags and open_tags[-1][0] == "p":
            open_tags.pop()
            n_open["p"] -= 1
        _, beside, hinted, article = open_tags[-1] if open_tags else ("", False, False, 0)
        if name in _ARTICLES and not beside:
            articles += 1
            article = article or articles
        labels = {w for a in _ATTRIBUTES.findall(token[4]) for w in re.split(r"[^a-z]+", a.lower())}
        beside = beside or name in _BESIDE or name == "header" and not article
        hinted = hinted and name in _PARTS or name == "form" or name not in ("html", "head", "body", "main") and bool(labels & _BESIDE_NAMES)
        open_tags.append((name, beside, hinted, article))
        n_open[name] += 1
    yield from close()


def _first_labels(blocks: list[Block], common: list[float], rules: BlockRules, hints: bool) -> list[bool | None]:
    """Whether each block is main text, or None if that is not clear."""
    beside = [b.beside or hints and b.hinted for b in blocks]
    has_article = any(b.article and not away for b, away in zip(blocks, beside))
    known = any(len(b.text.split()) >= rules.min_words and c >= rules.min_common for b, c in zip(blocks, common))  # else the language may be another
    labels: list[bool | None] = []
    for block, share, away in zip(blocks, common, beside):
        n_words = len(block.text.split())
        if away or block.links > rules.max_links or has_article and not block.article:
            labels.append(False)
        elif known and not block.article and n_words >= rules.min_words_foreign and share < rules.max_common_foreign:
            labels.append(False)
        else:
            labels.append(True if n_words >= rules.min_words and share >= rules.min_common else None)
    return labels


def extract_main_text(page: str | None, rules: BlockRules = BlockRules()) -> str:
    """The main text's blocks, joined by line breaks."""
    blocks = list(_blocks(page or ""))
    common = [sum(w in _COMMON for w in words) / len(words) for words in (b.text.lower().split() for b in blocks)]
    labels, hints = _first_labels(blocks, common, rules, True), True
    if True not in labels and True in (others := _first_labels(blocks, common, rules, False)):
        labels, hints = others, False
    nearest: list[list[tuple[int, bool]]] = [[] for _ in blocks]  # distance and label of the next decided block on either side
    for order in (range(len(blocks)), reversed(range(len(blocks)))):
        last: dict[int, int] = {}
        for i in order:
            block = blocks[i]
            if labels[i] is None:
                if (near := last.get(block.article)) is not None:
                    nearest[i].append((abs(i - near), not labels[near]))
            elif not (block.beside or hints and block.hinted):
                last[block.article] = i
    # ties go to main text
    return "\n".join(b.text for b, label, near in zip(blocks, labels, nearest) if (label if label is not None else not near or not min(near)[1]))


def extract_pages(pages: DataFrame, body: str = "html", rules: BlockRules = BlockRules()) -> DataFrame:
    """The other columns of ``pages`` with ``text`` and its length ``n_chars``."""
    others = [c for c in pages.columns if c not in (body, "text", "n_chars")]
    rows = pages.select(*others, F.col(body).cast("string").alias(body))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract_main_text(p, rules) for p in batch.column(len(others)).to_pylist()]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*others, "text", "n_chars"])

    return rows.mapInArrow(extract, rows.drop(body).schema.add("text", "string").add("n_chars", "long"))


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet")).select("page_id", "url", "text", "n_chars")

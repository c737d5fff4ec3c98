"""Main text of web pages by tag-path ratios.

A page is a sequence of text blocks, each with the path of tags from the root
to it. Per path, the text length and the punctuation of its blocks are summed:
prose has long, punctuated blocks, menus and link lists have neither. The two
ratios are smoothed over neighbouring paths, multiplied, and compared with a
threshold. The element that holds the text of the paths above it is the
article; its headings, lists and short paragraphs belong to it as well.

Elements whose tag, role or class says what they are (menus, adverts, comments
and so on) are left out before any ratio is taken, unless they hold the page's main
heading: a form or a "sidebar layout" around everything is no form or sidebar.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from statistics import pstdev

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# A comment, a tag whose quoted attributes may hold ">", or a tag or comment that never ends.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*+(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_MARKS = re.compile(r"[.,;:!?…。、，！？।؟]")

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not parsed as markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements that stand within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold the article's text.
ASIDE = frozenset(
    "nav footer aside form button select menu dialog template noscript svg canvas object audio video map head".split())
#: Words in a class, id or role that say the same.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promotion recommended related replies search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: A class like has-sidebar tells what is inside or missing, not what the element is.
_STATE = re.compile(r"(?:\S*--?|\b)(?:has|with|without|no|show|hide|is)[-_]\S+", re.I)
#: Elements of which a page, or its article, has one.
MAIN = frozenset("main h1".split())
#: Those that are a page's own only outside its article.
HEADER_NAMES = frozenset("header masthead".split())
#: An open element is ended by the start of these.
ENDS = {
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
        "header hr main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]), "option": frozenset(["option", "optgroup"]),
}
HEADING = re.compile("h[1-6]")
#: Part of the text on content paths that the article holds.
MOST = 0.9
_SCOPES = frozenset("ul ol dl table body html".split())


@dataclass
class Element:
    tag: str
    path: str
    parent: Element | None
    #: None of its text is the article's, unless it turns out to wrap the page.
    aside: bool = False
    may_wrap: bool = False
    article: bool = False


@dataclass
class Block:
    element: Element
    parts: list[tuple[Element, str]] = field(default_factory=list)
    text: str = ""


def _opened(tag: str, attributes: str, parent: Element | None) -> Element:
    within = parent is not None and parent.article
    names: set[str] = set()
    if attributes:
        for m in _NAMES.finditer(attributes):
            names.update(w.lower() for w in _WORD.findall(_STATE.sub(" ", m[1] or m[2] or m[3] or "")))
    named = tag not in ("html", "body", "article", "main") and bool(names & ASIDE_NAMES)
    header = not within and (tag == "header" or tag != "body" and bool(names & HEADER_NAMES))
    path = f"{parent.path if parent else ''}/{tag}"
    element = Element(tag, path, parent, tag in ASIDE or named or header, (named or tag == "form") and tag not in ASIDE - {"form"} and not header,
                      within or tag in ("article", "main") or "main" in names)
    if tag in MAIN:
        _unwrap(parent)
    return element


def _unwrap(e: Element | None) -> None:
    """What holds the main heading wraps the page, up to anything that surely is
    no part of the article."""
    around = []
    while e is not None:
        if e.aside and not e.may_wrap:
            return
        around.append(e)
        e = e.parent
    for e in around:
        e.aside = False


def _is_aside(e: Element | None) -> bool:
    while e is not None and not e.aside:
        e = e.parent
    return e is not None


def text_blocks(page: str) -> list[Block]:
    """The blocks of running text, in page order, without those set aside."""
    root = Element("", "", None)
    stack, blocks, at = [root], [Block(root)], 0

    def add(text: str) -> None:
        if text:
            blocks[-1].parts.append((stack[-1], html.unescape(text)))

    def new_block() -> None:
        holder = stack[-1]
        while holder.tag in INLINE and holder.parent is not None:
            holder = holder.parent
        if blocks[-1].parts:
            blocks.append(Block(holder))
        else:
            blocks[-1].element = holder

    while m := _MARKUP.search(page, at):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        elif m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                inline = all(e.tag in INLINE for e in stack[depth:])
                del stack[depth:]
                if not inline:
                    new_block()
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in VOID:
            if tag not in INLINE:
                new_block()
        else:
            for i in range(len(stack) - 1, 0, -1):
                if tag in ENDS.get(stack[i].tag, ()):
                    del stack[i:]
                    break
                if stack[i].tag in _SCOPES:
                    break
            if not m[3].endswith("/") or tag not in ("svg", "path"):
                stack.append(_opened(tag, m[3], stack[-1]))
            if tag not in INLINE:
                new_block()
    add(page[at:])
    for block in blocks:
        block.text = " ".join("".join(text for e, text in block.parts if not _is_aside(e)).split())
    return [b for b in blocks if b.text]


def content_paths(blocks: list[Block], threshold: float) -> set[str]:
    """The paths whose ratios are at least ``threshold`` standard deviations."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for b in blocks:
        length[b.element.path] += len(b.text)
        marks[b.element.path] += len(_SENTENCE_MARKS.findall(b.text))
        count[b.element.path] += 1
    paths = list(length)

    def smooth(values: list[float]) -> list[float]:
        padded = [values[0], *values, values[-1]]
        return [(padded[i] + 2 * padded[i + 1] + padded[i + 2]) / 4 for i in range(len(values))]

    by_length = smooth([length[p] / count[p] for p in paths])
    by_marks = smooth([(1 + marks[p]) / count[p] for p in paths])
    fused = [a * b for a, b in zip(by_length, by_marks)]
    least = min(max(fused), threshold * pstdev(fused))
    return {p for p, f in zip(paths, fused) if f >= least}


def article_of(blocks: list[Block], paths: set[str]) -> Element:
    """The smallest element that holds nearly all text on the given paths; an
    article or main element around it, if there is one."""
    held, order = defaultdict(int), {}
    total = 0
    for b in blocks:
        if b.element.path in paths:
            total += len(b.text)
            e = b.element
            while e is not None:
                held[id(e)] += len(b.text)
                order[id(e)] = e
                e = e.parent
    best = min((e for k, e in order.items() if held[k] >= MOST * total), key=lambda e: -e.path.count("/"))
    e = best
    while e is not None and e.article:
        best, e = e, e.parent
    # A lone block belongs to the element around it, with its headings.
    if not best.article and best.parent is not None and best.tag in ("p", "pre", "blockquote", "td", "li"):
        best = best.parent
    return best


def main_text(page: str | None, threshold: float = 0.5) -> str:
    """The article's blocks, two line breaks between them; empty if there is none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    article = article_of(blocks, content_paths(blocks, threshold))

    def inside(e: Element | None) -> bool:
        while e is not None and e is not article:
            e = e.parent
        return e is not None

    held = [inside(b.element) for b in blocks]
    # Headings right before the element stand over it.
    first = held.index(True)
    while first and HEADING.fullmatch(blocks[first - 1].element.tag):
        first -= 1
        held[first] = True
    return "\n\n".join(b.text for b, kept in zip(blocks, held) if kept)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """page_id, url, text and n_chars of every page. Null and empty pages have
    an empty text; ids and urls are passed on as they are."""

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, threshold) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select(pages["page_id"].cast("long").alias("page_id"), "url", "html").mapInArrow(
        extracted, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))

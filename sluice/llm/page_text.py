"""Extract the main text of web pages by rules on their text blocks.

A page is cut into blocks at its block-level tags. The first pass decides the
clear cases: blocks in menus, footers, adverts and the like, and blocks that are
mostly links, are boilerplate; blocks with enough text and stop words are
content. A form or a name such as "sidebar" marks nothing where it wraps the page's
own article or most of its text. The second pass gives every undecided short block the label of its
nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.store import with_fields

MAX_LINK_DENSITY = 0.5
MIN_STOP_WORDS = 0.1
MIN_WORDS = 8

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his i in is it its not of on or our she that the their
they this to was we were which who will with you
als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich im ist mit nach
nicht noch nur oder sich sie sind so über um und vom von war wie wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils la le les leur mais ne nous on ou où par pas plus pour que
qui sa se ses son sont sur un une vous
al como con del el ella ellos era esta este fue ha han hay lo los las más no para pero por que se sin sobre son su sus
también un una unos y ya
""".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|object|canvas|math)\b.*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE)
_BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section summary table tbody
td tfoot th thead title tr ul
""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer head header menu nav".split())
_CONTENT_TAGS = frozenset(("article", "main"))
# Names in class, id and role attributes that mark boilerplate.
_BOILERPLATE_NAMES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|"""
    r"""cookies?|disclaimer|disqus|footer|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|"""
    r"""pager|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|"""
    r"""toolbar|widget|complementary|contentinfo|search)(?![a-z])""", re.IGNORECASE)


_VALUES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def _marks(tag: str, attributes: str) -> frozenset[str]:
    """What may mark an element as boilerplate: being a form, and the words of its names that say so."""
    found = {"<form>"} if tag == "form" else set()
    if "=" in attributes and tag not in ("html", "body", *_CONTENT_TAGS) and _BOILERPLATE_NAMES.search(attributes):
        words = {word for value in _VALUES.findall(attributes) for word in "".join(value).split()}
        found |= {word for word in words if _BOILERPLATE_NAMES.search(f'class="{word}"')} or {attributes}
    return frozenset(found)


class Block(NamedTuple):
    """Text between two block-level tags, its share in links, and where it stands."""

    text: str
    link_density: float
    boilerplate: bool
    content: int


def split_blocks(page: str) -> list[Block]:
    """The text blocks of a page, in order; markup, scripts and comments are gone.

    ``content`` numbers the article or main element around a block, 0 for none.
    """
    blocks: list[Block] = []
    parts: list[str] = []
    linked = links = contents = at = 0
    open_tags: list[tuple[str, bool, int]] = [("", False, 0)]
    marks: list[frozenset[str]] = [frozenset()]
    marked_by: list[frozenset[str]] = []

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            size = sum(len(part.strip()) for part in parts)
            blocks.append(Block(text, linked / max(1, size), *open_tags[-1][1:]))
            marked_by.append(marks[-1])
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(html.unescape(text))
            linked += len(parts[-1].strip()) if links else 0

    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag == "a":
            links = int(not token["end"])
        elif tag == "br":
            parts.append(" ")
        if tag in _BLOCKS:
            flush()
            links = 0
        if tag in _VOID:
            continue
        if token["end"]:
            for depth in range(len(open_tags) - 1, 0, -1):
                if open_tags[depth][0] == tag:
                    if tag not in _BLOCKS:
                        flush()
                    del open_tags[depth:], marks[depth:]
                    break
            continue
        if tag in _BLOCKS and open_tags[-1][0] == "p":
            open_tags.pop()
            marks.pop()
        if tag == "body":
            del open_tags[1:], marks[1:]
        marked, names = tag in _BOILERPLATE_TAGS, _marks(tag, token["attributes"])
        if tag in _BLOCKS or marked or names:
            if (marked or names) and tag not in _BLOCKS:
                flush()
            _, inside, content = open_tags[-1]
            if tag in _CONTENT_TAGS and not content:
                contents += 1
                content = contents
            open_tags.append((tag, inside or marked, content))
            marks.append(marks[-1] | names if names else marks[-1])
    add(page[at:])
    flush()
    return _without_marked(blocks, marked_by) if any(marked_by) else blocks


def _without_marked(blocks: list[Block], marked_by: list[frozenset[str]]) -> list[Block]:
    """Make blocks boilerplate by the marks around them, except by marks that wrap the page's own text.

    Such a mark holds an article or main element or most of the page's dense
    text, while no such element stands outside all marks. Marks are judged in
    the order of their dense text, the largest first.
    """
    inside = [(len(block.text) if first_pass(block) else 0, block.content > 0, marks)
              for block, marks in zip(blocks, marked_by) if not block.boilerplate]
    sizes: dict[str, int] = {}
    for size, _, marks in inside:
        for mark in sorted(marks):
            sizes[mark] = sizes.get(mark, 0) + size
    total, free = sum(size for size, _, _ in inside), set()
    for mark in sorted(sizes, key=lambda m: (-sizes[m], m)):
        if any(content and marks <= free for _, content, marks in inside):
            break
        if 2 * sizes[mark] > total or any(content and mark in marks for _, content, marks in inside):
            free.add(mark)
    return [block._replace(boilerplate=block.boilerplate or not marks <= free) for block, marks in zip(blocks, marked_by)]


def first_pass(block: Block) -> bool | None:
    """Whether a block is content, or None where only its neighbours can tell."""
    if block.boilerplate or block.link_density > MAX_LINK_DENSITY:
        return False
    words = block.text.split()
    if len(words) < MIN_WORDS:
        return None
    stops = sum(word.strip(".,;:!?()\"'*$%&#").lower() in STOP_WORDS for word in words)
    return True if stops >= MIN_STOP_WORDS * len(words) else None


def second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Give each undecided block the label of the nearest decided one before or after it.

    Inside an article or main element only its own blocks count, and equal
    distances or no decided neighbour mean content. Elsewhere, equal distances
    with different labels mean boilerplate.
    """
    size = len(blocks)

    def nearest(order: range) -> list[tuple[int, bool]]:
        found: list[tuple[int, bool]] = [(size, True)] * size
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            group = blocks[i].content
            if labels[i] is not None and not (group and blocks[i].boilerplate):
                last[group] = last[0] = (i, bool(labels[i]))
            elif group in last:
                found[i] = (abs(i - last[group][0]), last[group][1])
        return found

    result = []
    for block, label, before, after in zip(blocks, labels, nearest(range(size)), nearest(range(size - 1, -1, -1))):
        if label is None:
            if before[0] == after[0]:
                label = before[1] or after[1] if block.content else before[1] and after[1]
            else:
                label = min(before, after)[1]
        result.append(label)
    return result


def main_text(page: str | None) -> str:
    """The content blocks of a page, one per line; empty for a null or empty page."""
    blocks = split_blocks(page or "")
    kept = second_pass(blocks, [first_pass(block) for block in blocks])
    return "\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [c for c in batch.schema.names if c != "html"]
        texts = pa.array((main_text(page.as_py()) for page in batch.column("html")), pa.string())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), texts], [*names, "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text.

    White space inside a block becomes one space, and blocks are joined by line
    breaks. Null and empty pages give an empty text. Other columns are kept,
    except one named ``text``.
    """
    pages = pages.drop("text")
    return pages.mapInArrow(_extract, with_fields(pages.drop("html"), "text string"))


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))

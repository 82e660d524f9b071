"""Main text of web pages, found where the pages of a host agree that it stands.

Each page's containers are scored by how much of its text they hold and how
deep they are. The page votes for the path of its best one, written in tags and
classes without digits, so that pages from one template vote alike. Spark adds
up the votes by host. Every page is then read again: the text comes from the
containers on the host's winning path, or from the page's own best container
where that path holds nothing.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.texts import slices
from landfall.sources.tables import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)?+)*+)>|<[!?/][^>]*+>""", re.S)
CLASSES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
NAME = re.compile(r"[A-Za-z][a-z]*|[A-Z]+(?![a-z])")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template iframe textarea title svg math xmp".split())
DROPPED = RAW | frozenset("head nav header footer aside form menu button select dialog object audio video canvas".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements that an element of the same list ends, up to the nearest element that can hold both.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
HOLDERS = frozenset("ul ol dl table select".split())
CONTAINERS = frozenset("html body main article section div td center blockquote".split())
# Words in a class, id or role by which elements are suspected of not being part of an article.
NOISE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar aside widget widgets complementary "
    "header masthead footer contentinfo copyright legal cookie cookies consent notice notices alert newsletter subscribe signup login search "
    "share sharing social related recommended".split()
)
READERS = frozenset("comment comments respond disqus reply replies".split())  # what readers add may be longer than the article
WINNERS = 0.1  # share of a host's votes from which on a path counts


@dataclass
class Element:
    tag: str
    path: str
    depth: int
    dropped: bool
    parent: int
    suspect: bool = False  # by its class, id or role
    readers: bool = False  # suspected of holding readers' comments
    chars: int = 0  # of the text within it, links apart
    inside: list[int] = field(default_factory=list)  # its blocks, in page order


def clear_suspects(elements: list[Element]) -> None:
    """Take the blocks of suspected elements out of the page, but for those that hold its headline, or most of its text unless readers wrote it.

    A name proves little: an article may be about social studies, and a post's header holds its title.
    """
    total, headlines = elements[0].chars, {k for e in elements if e.tag == "h1" for k in e.inside}
    for e in elements:
        inside = {*e.inside}
        if not e.suspect or not inside or e.tag in ("article", "main") or inside & headlines or 2 * e.chars > total and not e.readers:
            continue
        chars, above = e.chars, e
        while above.parent >= 0:
            above = elements[above.parent]
            above.inside = [k for k in above.inside if k not in inside]
            above.chars -= chars
        e.inside, e.chars, e.dropped = [], 0, True
    for e in elements:  # parents come first
        if e.parent >= 0 and elements[e.parent].dropped:
            e.inside, e.chars, e.dropped = [], 0, True


def parse(page: str) -> tuple[list[Element], list[str]]:
    """The containers of a page and its text blocks, without anything that isn't content."""
    elements, blocks = [Element("", "", 0, False, -1)], []
    open_: list[int] = [0]
    text: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            above = open_[-1]
            while above >= 0:
                elements[above].chars += max(0, len(block) - linked)
                elements[above].inside.append(len(blocks))
                above = elements[above].parent
            blocks.append(block)
        linked = 0

    def close(upto: int) -> None:
        del open_[upto:]

    while at <= len(page):
        found = TOKEN.search(page, at)
        piece = page[at:found.start() if found else len(page)]
        if piece and not elements[open_[-1]].dropped:
            text.append(piece)
            if any(elements[k].tag == "a" for k in open_[-3:]):
                linked += len(piece)
        if not found:
            break
        at = found.end()
        ends, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            text.append(" ")
        if ends:
            match = next((k for k in range(len(open_) - 1, 0, -1) if elements[open_[k]].tag == tag), 0)
            if match:
                close(match)
            continue
        if tag in VOID:
            continue
        if tag in RAW:  # its content isn't markup
            stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = stop.end() if stop else len(page)
            continue
        if tag not in INLINE:
            ended = ENDED_BY.get(tag, ())
            for k in range(len(open_) - 1, 0, -1):
                other = elements[open_[k]].tag
                if other == "p" or other in ended:
                    close(k)
                elif other in HOLDERS or other in CONTAINERS:
                    break
        marks = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in CLASSES.finditer(found[3])] if found[3] else []
        above = elements[open_[-1]]
        noisy = tag in DROPPED or bool(found[3] and HIDDEN.search(found[3]))
        named_by = {w.lower() for _, value in marks for w in NAME.findall(value)} if tag not in ("html", "body") else set()
        readers = bool(named_by & READERS)
        named = next((re.sub(r"\d+", "", value.split()[0]) for kind, value in marks if kind == "class" and value.split()), "")
        path = f"{above.path}>{tag}.{named}" if tag in CONTAINERS else above.path
        elements.append(Element(tag, path, above.depth + (tag in CONTAINERS), above.dropped or noisy, open_[-1], readers or bool(named_by & NOISE), readers))
        open_.append(len(elements) - 1)
    flush()
    clear_suspects(elements)
    return elements, blocks


def best_container(elements: list[Element]) -> tuple[Element, float]:
    """The container with the highest score: its share of the page's text, squared, more for deeper ones and articles."""
    total = max(1, elements[0].chars)
    score = lambda e: (e.chars / total) ** 2 * (1 + 0.1 * e.depth + 0.5 * (e.tag in ("article", "main")))
    best = max((e for e in elements if e.tag in CONTAINERS or not e.tag), key=score)
    return best, score(best)


def main_text(page: str, paths: list[str]) -> str:
    """The blocks of the page's main text, joined by blank lines."""
    elements, blocks = parse(page)
    for path in paths:
        inside = sorted({k for e in elements if e.tag in CONTAINERS and e.path == path for k in e.inside})
        if inside:
            break
    else:
        inside = best_container(elements)[0].inside
    return "\n\n".join(blocks[k] for k in inside)


def host_paths(pages: DataFrame) -> DataFrame:
    """host and its winning paths, at most ten, those with most votes first. ``pages`` has host and html."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            best = [best_container(parse(page)[0]) if page else None for page in part.column("html").to_pylist()]
            path = pa.array([b[0].path if b and b[0].chars else None for b in best], pa.string())
            score = pa.array([b[1] if b else 0.0 for b in best], pa.float64())
            yield pa.RecordBatch.from_arrays([part.column("host"), path, score], names=["host", "path", "score"])

    votes = pages.mapInArrow(vote, "host string, path string, score double").where("path IS NOT NULL")
    sums = votes.groupBy("host", "path").agg(F.sum("score").alias("votes"))
    ranked = sums.withColumn("all", F.sum("votes").over(Window.partitionBy("host"))).where(F.col("votes") >= WINNERS * F.col("all"))
    order = F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)
    return ranked.groupBy("host").agg(F.transform(order, lambda x: x["path"]).alias("paths"))


def extract_text(pages: DataFrame, *, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``text`` of every page; a page without html or main text has an empty one.

    ``pages`` has url and html. Pages whose url is NULL or names no host count as one host.
    """
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")).alias("_host")
    paths = host_paths(pages.select(host.alias("host"), "html"))
    read = pages.select(*keep, F.col("html").alias("_html"), host).join(paths, F.col("_host") == F.col("host"), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_html"):
            found = zip(part.column("_html").to_pylist(), part.column("paths").to_pylist(), strict=True)
            text = pa.array([main_text(page or "", paths or []) for page, paths in found], pa.string())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), text], names=[*keep, "text"])

    schema = T.StructType([*(pages.schema[c] for c in keep), T.StructField("text", T.StringType())])
    return read.select(*keep, "_html", "paths").mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    found = extract_text(read_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.char_length("text").cast("long"))

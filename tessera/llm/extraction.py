"""Main text of web pages, by consensus of the pages of a host.

1. Every page scores its containers by their text outside links and boilerplate. The smallest one with
   most of it, widened to the article around it, votes with its generalised path (tags and classes
   without digits).
2. Spark counts these votes per host and path.
3. Every page is read again and its text taken from the containers on its host's winning path. A
   page that has none uses its own choice.

The winning paths are one short row per host. Spark joins them to the pages by size: broadcast while
they are few, else by a sort-merge join that splits hosts with very many pages.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from tessera.runtime import new_dir
from tessera.sources.tables import read_table

MOST = 2 / 3  # of the page's text outside links: what holds it is no boilerplate, whatever its name
#: A comment, an element whose content isn't page text, a declaration, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>/]|/(?!>))*+/>"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)/?>",
    re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
#: Elements and words of class, id or role that mark what isn't the article.
BOILERPLATE_TAGS = frozenset("aside button datalist dialog footer head menu nav object select".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split())
#: Names of readers' comments, which can be longer than the article.
COMMENTS = re.compile(r"(?:comments?|disqus|replies|respond)(?:[-_]*(?:area|block|body|box|container|content|form|holder|list|section|template|thread|wrap|wrapper|\d+))*")
#: Elements that hold a passage of text. Their whole name must mark boilerplate, not just a word of it.
PASSAGES = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
#: An open element that the start of another one ends.
ENDED_BY = {"p": frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section "
    "table ul".split()), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}


class Container:
    """An open or closed block element: its generalised path and the number of its parent.

    The path is a digest of the elements above and the element's own tag and classes, so that it stays
    short at any depth.
    """

    __slots__ = ("tag", "path", "parent", "boilerplate", "doubtful", "in_article")

    def __init__(self, tag: str, attributes: str, parent: int, above: Container | None):
        words: list[str] = []
        names: list[str] = []
        classes = ""
        for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
            value = "".join(values).lower()
            words += re.split(r"[^a-z]+", value)
            names += value.split()
            if name.lower() == "class":
                classes = ".".join(sorted(re.sub(r"\d+", "", value).split()))
        self.tag, self.parent = tag, parent
        own = f"{tag}.{classes}" if classes else tag
        self.path = f"{xxh64_hexdigest(above.path)}>{own}" if above else own
        self.in_article = tag in ("article", "main") or bool(above and above.in_article)
        named = tag not in ("html", "body")
        self.boilerplate = (bool(above and above.boilerplate) or tag in BOILERPLATE_TAGS or (tag == "header" and not self.in_article)
                            or (named and any(COMMENTS.fullmatch(name) for name in names)))
        self.doubtful = tag == "form" or (named and not BOILERPLATE_WORDS.isdisjoint(names if tag in PASSAGES else words))


def read_page(page: str) -> tuple[list[Container], list[tuple[int, str, int]]]:
    """The page's containers, and its text blocks as (container, text, characters in links).

    A block is the text between two block-level tags. Boilerplate gives no blocks. Forms and containers
    with a word of boilerplate in their names are boilerplate unless they hold most of the page's text,
    as layout wrappers do.
    """
    containers = [Container("", "", -1, None)]
    blocks: list[tuple[int, str, int]] = []
    current, pieces, linked, in_link, last = 0, [], 0, False, 0
    opened: defaultdict[str, int] = defaultdict(int)

    def end_block() -> None:
        nonlocal pieces, linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append((current, text, linked))
            pieces, linked = [], 0

    for found in MARKUP.finditer(page):
        start = found.start()
        if start > last and not containers[current].boilerplate:
            pieces.append(page[last:start])
            linked += (start - last) * in_link
        last = found.end()
        tag = found["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not found["close"]
            elif tag == "br" and pieces:
                pieces.append(" ")
            continue
        end_block()
        if found["close"]:
            while opened[tag]:  # a closing tag without an open element means nothing
                closed, current = containers[current].tag, containers[current].parent
                opened[closed] -= 1
                if closed == tag:
                    break
        elif tag not in VOID:
            while tag in ENDED_BY.get(containers[current].tag, ()):
                opened[containers[current].tag] -= 1
                current = containers[current].parent
            opened[tag] += 1
            containers.append(Container(tag, found["attributes"], current, containers[current]))
            current = len(containers) - 1
    if not containers[current].boilerplate:
        pieces.append(page[last:])
    end_block()
    return containers, _without_boilerplate(containers, blocks)


def _scores(containers: list[Container], blocks: list[tuple[int, str, int]]) -> list[int]:
    """Characters outside links in each container, those of the containers inside it included."""
    held = [0] * len(containers)
    for at, text, linked in blocks:
        held[at] += max(0, len(text) - linked)
    for at in range(len(containers) - 1, 0, -1):  # parents come first
        held[containers[at].parent] += held[at]
    return held


def _without_boilerplate(containers: list[Container], blocks: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    if not any(c.doubtful for c in containers):
        return blocks
    held = _scores(containers, blocks)
    for at, container in enumerate(containers[1:], 1):
        container.boilerplate |= containers[container.parent].boilerplate or (container.doubtful and held[at] <= MOST * held[0])
    return [block for block in blocks if not containers[block[0]].boilerplate]


def main_container(containers: list[Container], blocks: list[tuple[int, str, int]]) -> int:
    """The smallest container with most of the page's text outside links, widened to its article.

    An ``article`` or ``main`` element around it is the article. Else its parent is, again and again, as long as
    that only adds passages of its own, such as a headline and a lead; the page's body must add a headline.
    """
    held = _scores(containers, blocks)
    if not held[0]:  # nothing but links
        blocks = [(at, text, 0) for at, text, _ in blocks]
        held = _scores(containers, blocks)
    main = max((at for at, score in enumerate(held) if score > MOST * held[0]), default=0)
    for tag in ("article", "main"):
        at = main
        while at > 0 and containers[at].tag != tag:
            at = containers[at].parent
        if at > 0:
            return at
    passages = [0] * len(containers)  # characters that are in no smaller container than a passage
    headlines = set()
    for at, text, linked in blocks:
        own = _layout(containers, at)
        passages[own] += max(0, len(text) - linked)
        if containers[at].tag in ("h1", "h2"):
            headlines.add(own)
    main = at = _layout(containers, main)
    while at > 0:
        parent = containers[at].parent
        added = held[parent] - held[at]
        if added > passages[parent] or (containers[parent].tag in ("body", "html", "") and parent not in headlines):
            break
        at = parent
        main = at if added else main
    return main


def _layout(containers: list[Container], at: int) -> int:
    """The container, or the one around it if it is a passage: a single long paragraph isn't a layout."""
    while containers[at].tag in PASSAGES:
        at = containers[at].parent
    return at


def vote(page: str | None) -> str | None:
    """Path of the page's main container; null if the page has no text."""
    containers, blocks = read_page(page or "")
    if not blocks:
        return None
    return containers[main_container(containers, blocks)].path


def main_text(page: str | None, path: str | None) -> str:
    """Text blocks below the containers on ``path``, or below the page's own choice if it has none."""
    containers, blocks = read_page(page or "")
    if not blocks:
        return ""
    inside = [c.path == path for c in containers]
    if not any(inside):
        inside[main_container(containers, blocks)] = True
    for at, container in enumerate(containers):  # parents come first
        inside[at] = inside[at] or (container.parent >= 0 and inside[container.parent])
    return "\n".join(text for at, text, _ in blocks if inside[at])


def host(url: Column) -> Column:
    """Lower-case host of a URL, empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [vote(page) for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], names=["host", "path"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(*x) for x in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])


def winning_paths(pages: DataFrame) -> DataFrame:
    """``host, path``: the path that most of the host's pages vote for, ties to the first by code point."""
    votes = (pages.select(host(F.col("url")).alias("host"), "html").mapInArrow(_vote, "host string, path string")
             .filter("path IS NOT NULL").groupBy("host", "path").count())
    return votes.groupBy("host").agg(F.min(F.struct((-F.col("count")).alias("n"), "path")).getField("path").alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``row, text`` for every row of ``pages`` (``url, html``); ``row`` holds its columns other than ``html``.

    White space inside a block becomes one space and blocks are joined by a line feed. A null or
    empty page, or one without text, gives an empty text. Pages without a URL vote together.
    Repeated rows vote and are extracted one by one. An empty table gives no rows.
    """
    rows = pages.select(F.struct(*(F.col(c) for c in pages.columns if c != "html")).alias("row"), host(F.col("url")).alias("host"), "html")
    stored = new_dir(pages.sparkSession, "page-paths")
    winning_paths(pages).write.parquet(stored)  # Spark knows its size then, and leaves the pages in place while it is small
    joined = rows.join(pages.sparkSession.read.parquet(stored), "host", "left").select("row", "html", "path")
    return joined.mapInArrow(_extract, f"row {rows.schema['row'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page and its length in code points."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("bigint").alias("n_chars"))

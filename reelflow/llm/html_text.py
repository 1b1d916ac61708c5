"""Main text of web pages: the article without the frame that a site puts around all its pages.

Every element's subtree is hashed, once with its text and, if it consists of
links, once by its shape and place alone, since menus keep these while their words
change.  Spark counts on how many different pages of its
host each hash occurs; subtrees that recur on most pages are the site's template
and are deleted; within an article only link lists whose words recur are, as a paragraph may
well be on many pages.  Elements that declare themselves as something else than text
(scripts, menus, forms, ...) go on hosts with few pages, too; a name alone never
removes most of a page's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import cut_lineage, slices
from .url_filter import host_and_path

# A subtree is part of the template if it is on so many pages of its host, and on this share of them.
LEAST_PAGES = 10
SHARE = 0.6
# Hosts with a template that are sent to every task; above it pages and hosts are joined by a shuffle.
SENT_HOSTS = 100_000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*|[^>]*)(?:>|\Z)", re.S
)
FRAME_NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

# Elements without an end tag, and those whose content is no markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that are never part of the text, and whole names of such parts in class, id or role.
NO_TEXT = frozenset(
    "head script style noscript template nav footer aside form button select datalist textarea iframe object svg canvas audio video "
    "menu dialog".split()
)
NO_TEXT_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsored promo cookie cookies consent notice alert popup modal overlay nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar widget related share social newsletter subscribe signup login search footer "
    "header masthead comment comments disqus pagination pager complementary contentinfo dialog".split()
)
# An element that ends when one of these begins.
ENDED_BY = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
}


# Elements nested deeper than this lie side by side, as in browsers.
DEEPEST = 512


class Element:
    __slots__ = ("tag", "names", "inside", "size", "kept")

    def __init__(self, tag: str, names: tuple[str, ...] = ()):
        self.tag, self.names, self.inside = tag, names, []
        self.size = 0  # letters outside links and elements without text
        self.kept = tag in ("html", "body")  # whatever its names say

    def is_text(self) -> bool:
        return self.tag not in NO_TEXT and (self.kept or NO_TEXT_NAMES.isdisjoint(self.names))

    def measure(self) -> int:
        """Sets the sizes in this subtree and returns its own."""
        for part in self.inside:
            self.size += sum(map(len, part.split())) if isinstance(part, str) else part.measure()
        if self.tag == "a" or self.tag in NO_TEXT:
            self.size = 0
        return self.size


def parse(page: str) -> Element:
    """The elements of a page, strings between them; end tags may be missing."""
    root = Element("html")
    open_, at, named = [root], 0, []
    # Elements that began at the greatest depth and have not ended; they end with the one around them.
    deeper: Counter[str] = Counter()

    def close_from(i: int) -> None:
        del open_[i:]
        deeper.clear()

    while found := MARKUP.search(page, at):
        if found.start() > at:
            open_[-1].inside.append(page[at : found.start()])
        at = found.end()
        end, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if end:
            if deeper[tag]:
                deeper[tag] -= 1
                continue
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag == tag:
                    close_from(i)
                    break
            continue
        if tag in ("article", "main"):  # whatever frame element is still open lacks its end tag
            for i, element in enumerate(open_[1:], 1):
                if not element.is_text():
                    close_from(i)
                    break
        for i in range(len(open_) - 1, 0, -1):
            if tag in ENDED_BY.get(open_[i].tag, ()):
                close_from(i)
                break
            if open_[i].tag in BLOCKS:
                break
        names = " ".join(n.strip("\"'") for n in FRAME_NAME.findall(attributes)).lower() if attributes else ""
        element = Element(tag, tuple(names.split()))
        if not element.is_text():
            named.append(element)
        open_[-1].inside.append(element)
        if tag in RAW:
            close = re.compile(rf"</{tag}[^>]*(?:>|\Z)", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif tag not in VOID:
            if len(open_) < DEEPEST:
                open_.append(element)
            else:
                deeper[tag] += 1
    open_[-1].inside.append(page[at:])
    root.measure()
    for element in named:
        element.kept = 2 * element.size > root.size
    return root


def hashes(element: Element, found: dict[int, list[int]], place: str = "") -> tuple[str, str, int]:
    """Text and shape of a subtree and the length of its links; ``place`` names the elements around it.

    ``found`` gets the hashes of its blocks by identity: that of the text, then that of the shape and place of link lists.
    """
    name = f"{element.tag}.{'.'.join(element.names)}"
    inner = place if element.tag in ("html", "body") else f"{place}/{name}"
    text, shape, linked = [], [], 0
    for part in element.inside:
        if isinstance(part, str):
            text.append(part)
            continue
        t, s, n = hashes(part, found, inner)
        text.append(t)
        linked += len(t) if part.tag == "a" else n
        if not shape or shape[-1] != s:  # a menu stays the same with more entries
            shape.append(s)
    whole, frame = "".join(text), f"{name}({','.join(shape)})"
    if element.tag in BLOCKS and element.tag not in ("html", "body"):
        own = found[id(element)] = []
        if words := " ".join(whole.split()):
            own.append(xxhash.xxh3_64_intdigest(f"{name} {words}") - 2**63)
            if 2 * linked > len(whole):
                own.append(xxhash.xxh3_64_intdigest(f"{place} {frame}") - 2**63)
    return whole, frame, linked


def articles(element: Element) -> list[Element]:
    """The outermost article and main elements that are text."""
    out = []
    for part in element.inside:
        if isinstance(part, Element) and part.is_text():
            out += [part] if part.tag in ("article", "main") else articles(part)
    return out


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The page's blocks of text, one a line, without the subtrees whose hash is in ``template``."""
    root = parse(page)
    found: dict[int, list[int]] = {}
    if template:
        hashes(root, found)
    blocks: list[str] = []
    line: list[str] = []

    def flush() -> None:
        if words := " ".join(html.unescape("".join(line)).split()):
            blocks.append(words)
        line.clear()

    outermost = articles(root)

    def recurs(element: Element) -> bool:
        own = found.get(id(element), ())
        # The sources of an article may have the shape of those of others, but not their words.
        return len(own) == 2 and template.issuperset(own) if outermost else not template.isdisjoint(own)

    def walk(element: Element) -> None:
        if not element.is_text() or recurs(element):
            return
        if element.tag == "br":
            line.append(" ")
        block = element.tag in BLOCKS
        if block:
            flush()
        for part in element.inside:
            if isinstance(part, str):
                line.append(part)
            else:
                walk(part)
        if block:
            flush()

    for part in outermost or [root]:
        walk(part)
        flush()
    return "\n".join(blocks)


def templates(pages: DataFrame) -> DataFrame:
    """``host`` and the array ``template`` of the hashes that recur on most of its pages (at most a few for each element of a page)."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for some in slices(frame):
                rows = []
                for host, page in zip(some["host"], some["html"]):
                    root, found = parse(page), {}
                    whole, _, _ = hashes(root, found)
                    main = [h for a in articles(root) for h in found[id(a)][:1]] or whole.split()
                    rows.append((host, xxhash.xxh3_64_intdigest(repr(main)) - 2**63, sorted({0, *(h for own in found.values() for h in own)})))
                yield pd.DataFrame(rows, columns=["host", "page", "hashes"])

    # Pages with the same article, or without one the same text, count once, whatever their addresses and adverts.
    distinct = pages.mapInPandas(run, "host string, page long, hashes array<long>").groupBy("host", "page").agg(F.min("hashes").alias("hashes"))
    # Hash 0 stands for the page itself.
    counts = distinct.select("host", F.explode("hashes").alias("hash")).groupBy("host", "hash").agg(F.count("*").alias("n"))
    sites = counts.filter((F.col("hash") == 0) & (F.col("n") >= LEAST_PAGES)).select("host", F.col("n").alias("pages"))
    often = counts.filter((F.col("hash") != 0) & (F.col("n") >= LEAST_PAGES)).join(sites, "host").filter(F.col("n") >= SHARE * F.col("pages"))
    return often.groupBy("host").agg(F.collect_list("hash").alias("template"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, with its length ``n_chars`` in code points.

    White space within a block is one space, blocks stand on lines of their own.
    Pages without text (null or empty html among them) have the empty text.
    Repeated rows stay.
    """
    host, _ = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    sites = cut_lineage(templates(pages))
    if sites.count() <= SENT_HOSTS:
        sites = F.broadcast(sites)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for some in slices(frame):
                text = [main_text(p, frozenset(() if t is None else t)) for p, t in zip(some["html"], some["template"])]
                yield some[["page_id", "url"]].assign(text=text, n_chars=[len(t) for t in text])

    return pages.join(sites, "host", "left").select("page_id", "url", "html", "template").mapInPandas(
        run, "page_id long, url string, text string, n_chars long"
    )

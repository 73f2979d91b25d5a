"""Main text of web pages by wrapper induction.

Pages of one host share a few layouts. Every page's DOM tree is aligned with that
of a reference page of its host and layout by simple tree matching, which pairs as
many nodes as it can while it keeps their order and depth. A text that stands in
the same place on most different pages belongs to the template; all others are
content. Places are nodes of the reference page and also, for what that page
doesn't have, paths of elements. Menus, forms, adverts and the like hold varying
text too, so elements that say what they are by tag or class are left out in any
case.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style noscript template textarea title iframe".split())
#: Elements that run within a line; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open paragraph.
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements that never hold main text, and names in class, id or role that say the same.
ASIDE = frozenset("head nav aside footer form script style noscript template iframe button select textarea svg canvas dialog menu object".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "related reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that only say where such an element stands; names with other words, such as "no-sidebar", say something else.
PLACE_WORDS = frozenset("area bar block bottom box container global inner left links list main page primary right secondary section site top wrap wrapper".split())
MAIN = frozenset(("article", "main"))
#: A text is template if it stands in its place on this share of the different pages that have the place ...
TEMPLATE_SHARE = 0.5
#: ... and on so many of them. A layout needs as many pages for a reference of its own.
TEMPLATE_PAGES = 4
#: Elements whose names and classes tell layouts apart.
_LAYOUT = r"(?i)<(?:main|article|section|div|nav|header|footer|aside|table)\b"

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
#: The same for pages with a quote that never ends.
_TOKEN_UNQUOTED = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _names_aside(name: str) -> bool:
    """Whether a whole class name, id or role says that an element holds no main text."""
    words = set(re.split(r"[^a-z]+", name.lower())) - {""}
    return not ASIDE_WORDS.isdisjoint(words) and words <= ASIDE_WORDS | PLACE_WORDS


class Node:
    """An element; ``parts`` holds its texts and child nodes in order."""

    __slots__ = ("label", "tag", "aside", "parts")

    def __init__(self, tag: str, attributes: str = ""):
        names = [name for found in _NAMES.findall(attributes) for name in "".join(found).split()] if "=" in attributes else []
        self.tag, self.label, self.parts = tag, " ".join((tag, *names)), []
        self.aside = tag in ASIDE or tag != "body" and any(map(_names_aside, names))

    def children(self) -> list[Node]:
        return [part for part in self.parts if type(part) is Node]


def parse(page: str) -> Node:
    """The page's tree; open elements end where their parent does, stray end tags count for nothing.

    What follows the last ``>`` is text. Takes time in proportion to the page.
    """
    root = Node("page")
    stack, at, last = [root], 0, page.rfind(">")
    is_open: Counter[str] = Counter()
    lower, token, hidden, shown = None, _TOKEN, [], False

    def close(depth: int) -> None:
        while len(stack) > depth:
            is_open[stack.pop().tag] -= 1

    while at <= last:
        found = token.search(page, at)
        if token is _TOKEN and (quote := page.find("<", at, found.start() if found else last)) >= 0 and page[quote + 1 : quote + 2].isalpha():
            # A tag that didn't match has a quote without an end.
            token = _TOKEN_UNQUOTED
            continue
        if not found:
            break
        if found.start() > at:
            stack[-1].parts.append(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if is_open[tag]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag))
            continue
        if tag in ENDS_P or tag == "li":
            ended = "li" if tag == "li" else "p"
            for depth in range(len(stack) - 1, 0, -1) if is_open[ended] else ():
                if stack[depth].tag == ended:
                    close(depth)
                    break
                if stack[depth].tag not in INLINE:
                    break
        node = Node(tag, found[3])
        stack[-1].parts.append(node)
        if tag in MAIN and not node.aside and not shown:
            around = [other for other in stack if other.aside]
            shown = not around
            hidden += around
        if tag in RAW:
            lower = page.lower() if lower is None or len(lower) != len(page) else lower
            end = lower.find(f"</{tag}", at)
            at = len(page) if end < 0 else end
        if tag in RAW or tag not in VOID and not found[3].endswith("/"):
            stack.append(node)
            is_open[tag] += 1
    if at < len(page):
        stack[-1].parts.append(page[at:])
    if not shown:
        # The only main elements stand in others that seem to be asides, so these aren't.
        for node in hidden:
            node.aside = False
    return root


class Place(NamedTuple):
    """Where a block stands: its element, a hash of the path to it, and what it lies in."""

    node: Node
    path: int
    in_header: bool
    in_main: bool

    def within(self, node: Node) -> Place:
        return Place(node, zlib.crc32(node.label.encode(), self.path), self.in_header or node.tag == "header", self.in_main or node.tag in MAIN)


def blocks(root: Node) -> list[tuple[Place, str]]:
    """Text blocks outside of aside elements, in page order: place and text."""
    out: list[tuple[Place, str]] = []
    run: list[str] = []

    def close(place: Place) -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            out.append((place, text))

    # An explicit stack, as pages may nest deeper than Python calls may. Inline
    # elements belong to the block that they stand in.
    top = Place(root, 0, False, False)
    todo = [(top, root, iter(root.parts))]
    while todo:
        block, node, parts = todo[-1]
        part = next(parts, None)
        if part is None:
            todo.pop()
            if node.tag not in INLINE:
                close(block)
        elif type(part) is str:
            run.append(part)
        elif part.tag in INLINE and not part.aside:
            todo.append((block, part, iter(part.parts)))
        else:
            close(block)
            if not part.aside and part.tag not in VOID:
                todo.append((block.within(part), part, iter(part.parts)))
    if not any(place.in_main for place, _ in out):
        return out
    # Beside an article or main element, a header outside of it is the site's.
    return [(place, text) for place, text in out if place.in_main or not place.in_header]


def align(left: Node, right: Node) -> dict[int, int]:
    """Simple tree matching: which child of which node pairs with which, by ``id``.

    Children of paired nodes are paired in order, by label, as many as possible;
    the longest common subsequence is found among what equal beginnings and
    endings leave, so long pages of one template take linear time.
    """
    paired, todo = {id(left): id(right)}, [(left, right)]
    while todo:
        a, b = todo.pop()
        a, b = a.children(), b.children()
        first = 0
        while first < min(len(a), len(b)) and a[first].label == b[first].label:
            first += 1
        last = 0
        while last < min(len(a), len(b)) - first and a[-1 - last].label == b[-1 - last].label:
            last += 1
        both = list(zip(a[:first], b[:first], strict=True))
        if last:
            both += zip(a[-last:], b[-last:], strict=True)
        both += _common(a[first : len(a) - last], b[first : len(b) - last])
        for x, y in both:
            paired[id(x)] = id(y)
            todo.append((x, y))
    return paired


def _common(a: list[Node], b: list[Node]) -> list[tuple[Node, Node]]:
    """A longest common subsequence by label."""
    if not a or not b:
        return []
    lengths = [[0] * (len(b) + 1)]
    for x in a:
        row, above = [0], lengths[-1]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x.label == y.label else max(above[j + 1], row[j]))
        lengths.append(row)
    i, j, out = len(a), len(b), []
    while i and j:
        if a[i - 1].label == b[j - 1].label:
            i, j = i - 1, j - 1
            out.append((a[i], b[j]))
        elif lengths[i - 1][j] >= lengths[i][j - 1]:
            i -= 1
        else:
            j -= 1
    return out


def _skeleton(page: str) -> str:
    """A page's tree as lines of depth and label; small, whatever the page says."""
    lines, todo = [], [(0, parse(page))]
    while todo:
        depth, node = todo.pop()
        lines.append(f"{depth}\t{node.label}")
        todo += [(depth + 1, child) for child in reversed(node.children())]
    return "\n".join(lines)


def _rebuilt(skeleton: str) -> tuple[Node, dict[int, int]]:
    """The tree of a skeleton and a number for each node."""
    path: list[Node] = []
    numbers: dict[int, int] = {}
    for number, line in enumerate(skeleton.split("\n")):
        depth, label = line.split("\t")
        node = Node(label)
        node.label = label
        del path[int(depth) :]
        if path:
            path[-1].parts.append(node)
        path.append(node)
        numbers[id(node)] = number
    return path[0], numbers


def _skeletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = [_skeleton(page.as_py()) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(own, pa.string())], ["host", "layout", "reference"])


_BLOCK = "array<struct<slot:int,path:long,text:string>>"


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of each page with the reference node that they pair with (-1: none) and a hash of their path."""
    kind = pa.list_(pa.struct([("slot", pa.int32()), ("path", pa.int64()), ("text", pa.string())]))
    held: tuple[str | None, tuple] = (None, ())
    for batch in batches:
        out = []
        for page, other in zip(batch.column("page"), batch.column("reference"), strict=True):
            own, slots = parse(page.as_py() or ""), {}
            if (other := other.as_py()) is not None:
                if other != held[0]:
                    held = (other, _rebuilt(other))
                root, numbers = held[1]
                slots = {node: numbers[pair] for node, pair in align(own, root).items()}
            found = []
            for place, text in blocks(own):
                found.append({"slot": slots.get(id(place.node), -1), "path": place.path, "text": text})
            out.append(found)
        keep = [batch.column(name) for name in ("key", "url", "host", "layout")]
        yield pa.RecordBatch.from_arrays([*keep, pa.array(out, kind)], ["key", "url", "host", "layout", "blocks"])


def _layout(page: Column) -> Column:
    """A hash of the kinds of sections that a page has, however often it has each."""
    tags = F.regexp_extract_all(page, F.lit(_LAYOUT), F.lit(0))
    classes = F.regexp_extract_all(page, F.lit(_LAYOUT + r"[^>]*?\sclass\s*=\s*[\"']?([^\"'>]*)"), F.lit(1))
    return F.xxhash64(F.array_sort(F.array_distinct(F.transform(F.concat(tags, classes), lambda name: F.lower(name)))))


def _places(layout: Column, block: Column) -> list[Column]:
    """The places of a block among its host's pages: its reference node, if any, and its path."""
    return [F.when(block.slot >= 0, F.xxhash64(layout, block.slot)), F.xxhash64(block.path)]


def _templates(found: DataFrame) -> DataFrame:
    """For each host, hashes of the places and texts that make its template.

    Pages of equal text count once, so that an article isn't template for its copies.
    """
    page = F.xxhash64(F.transform("blocks", lambda b: b.text)).alias("page")
    own = F.transform("blocks", lambda b: F.transform(F.array(*_places(F.col("layout"), b)), lambda p: F.struct(p.alias("place"), F.xxhash64(b.text).alias("text"))))
    votes = found.select("host", page, F.explode(F.array_distinct(F.flatten(own))).alias("v")).select("host", "page", "v.*").where("place is not null")
    texts = votes.distinct().groupBy("host", "place", "text").agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
    texts = stored(texts, "html_text", "texts")
    # Only places with a text on several pages can hold template.
    pages = votes.join(texts.select("host", "place").distinct(), ["host", "place"], "left_semi").select("host", "place", "page").distinct()
    pages = pages.groupBy("host", "place").agg(F.count("*").alias("pages"))
    constant = texts.join(pages, ["host", "place"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    return constant.groupBy("host").agg(F.collect_list(F.xxhash64("place", "text")).alias("template"))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The main text of every page: ``key``, ``url``, ``text`` and ``n_chars`` (its code points).

    White space within a block becomes one space, and blocks are joined by one
    space. Text in aside elements goes, and so does the host's template, whether it
    stands within an article or main element or outside. One row per input row; a
    null or empty page has an empty text, and pages without a url count as one
    host. Hosts with few different pages have no template. An empty table gives an
    empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), _layout(F.col(page)).alias("layout"), F.col(page).alias("page"))
    # Of each common layout of a host, the page with the smallest key is the reference.
    digest = F.xxhash64("page")
    some = rows.where(F.contains("page", F.lit("<"))).select("host", "layout", "key", digest.alias("digest"))
    first = some.groupBy("host", "layout").agg(F.min(F.struct("key", "digest")).alias("first"), F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
    # Both tables are stored: where the hosts are few, Spark then sends them to the pages, not the pages to them.
    first = stored(first.select(F.col("host").alias("of"), F.col("layout").alias("like"), F.col("first.key").alias("first_key"), F.col("first.digest").alias("first_digest")), "html_text", "first")
    same = (F.col("host") == F.col("of")) & (F.col("layout") == F.col("like")) & F.col("key").eqNullSafe(F.col("first_key")) & (digest == F.col("first_digest"))
    reference = rows.join(first, same, "left_semi").groupBy("host", "layout").agg(F.min("page").alias("reference"))
    reference = stored(reference.mapInArrow(_skeletons, "host string, layout long, reference string"), "html_text", "references")
    kind = pages.schema[key].dataType.simpleString()
    found = rows.join(reference, ["host", "layout"], "left").mapInArrow(_aligned, f"key {kind}, url string, host string, layout long, blocks {_BLOCK}")
    found = stored(found, "html_text", "blocks")
    template = stored(_templates(found), "html_text", "templates")

    def is_template(b: Column) -> Column:
        known = [F.coalesce(F.array_contains("template", F.xxhash64(place, F.xxhash64(b.text))), F.lit(False)) for place in _places(F.col("layout"), b)]
        return (b.slot >= 0) & known[0] | known[1]

    kept = F.filter("blocks", lambda b: ~is_template(b))
    text = F.array_join(F.transform(kept, lambda b: b.text), " ")
    out = found.join(template, "host", "left").select(F.col("key").alias(key), F.col("url").alias(url), text.alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))

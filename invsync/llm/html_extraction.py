"""Main text of web pages by wrapper induction over the pages of each host.

1. Each page's block structure becomes a small tree in which equal neighbours
   (paragraphs, list items) are folded into one node.  The commonest tree of a host is
   its reference.
2. Simple tree matching aligns every page with the reference of its host.  A block
   whose text recurs in the same slot on most of the host's distinct pages belongs to
   the template; all others are varying content.
3. The wrapper of a host is the article that holds most of the varying text or, where no
   element names it, the smallest container that holds all of it.
   A page's main text is what fills that container, without parts whose element or
   class names mark them as navigation, notices, adverts, forms or comments.  A marked
   part is kept where it holds the page's article or most of the host's varying text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import md5
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 5
CONTENT_SHARE = 0.5
# Elements nested deeper than this are read as part of the one at this depth, as browsers do.
MAX_DEPTH = 200
# One wrapper takes a few hundred bytes; more hosts than this are joined by a shuffle.
BROADCAST_HOSTS = 20_000

# Elements without readable text, and elements that are skipped unless they hold the page's content.
DROPPED = frozenset("head title script style noscript template svg math iframe object canvas button select textarea".split())
SKIPPED = frozenset("nav aside footer form dialog menu".split())
RAW_TEXT = frozenset("script style textarea title iframe noscript".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
# An opening tag ends the open elements in the second set, up to the nearest element in the third.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
CONTAINERS = frozenset("html body main article section div table tbody tr td".split())
CONTENT_TAGS = frozenset(("article", "main"))


def _whole_names(words: str) -> re.Pattern:
    """Finds names made of these words alone: "cookie-notice", but not "no-sidebar" or "content-sidebar-wrap"."""
    return re.compile(rf"(?<!\S)(?:{words})(?:[_-]+(?:{words}))*(?!\S)", re.I)


_BOILERPLATE = (
    "ads?|advert(?:s|isements?|ising)?|sponsor(?:s|ed)?|promo(?:s|ted|tions?)?|nav(?:s|bar|igation)?|menu|breadcrumbs?|sidebar|side|footer|comments?|discussion|replies|"
    "respond|disqus|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|"
    "social|related|recommended|widget|pagination|pager|toolbar|skip(?:links?|nav)?"
)
# Inside an article a header holds its headline.
ARTICLE_BOILERPLATE_NAME = _whole_names(_BOILERPLATE)
BOILERPLATE_NAME = _whole_names(f"{_BOILERPLATE}|banner|header|masthead")

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Node:
    """An element of the block structure; ``parts`` holds child nodes and text blocks in page order."""

    __slots__ = ("tag", "parts", "skipped", "open_text")

    def __init__(self, tag: str, skipped: bool = False):
        self.tag, self.parts, self.skipped, self.open_text = tag, [], skipped, []

    def end_block(self) -> None:
        if self.open_text:
            if text := " ".join(html.unescape("".join(self.open_text)).split()):
                self.parts.append(text)
            self.open_text = []


def _is_skipped(tag: str, attributes: str, inside_content: bool) -> bool:
    if tag in SKIPPED or (tag == "header" and not inside_content):
        return True
    names = [" ".join(filter(None, m.groups())) for m in _NAMES.finditer(attributes)] if "=" in attributes else ()
    boilerplate = ARTICLE_BOILERPLATE_NAME if inside_content else BOILERPLATE_NAME
    return tag not in CONTENT_TAGS and tag != "body" and any(boilerplate.search(n) for n in names)


def parse(page: str) -> Node:
    """The block tree of a page.  Unclosed and stray tags are tolerated; inline tags leave their text in place.

    An element around the page's articles or its main element is not skipped, nor is inline text
    within them or within a sentence."""
    root, deeper = Node("html"), _Deeper()
    around: dict[str, list[list[Node]]] = {tag: [] for tag in CONTENT_TAGS}
    stack, position, inline_skips = [root], 0, []
    while token := _TOKEN.match(page, position) if position < len(page) else None:
        position = token.end()
        closing, tag, attributes, text = token.groups()
        top = stack[-1]
        if text == "<" and page[position : position + 1].isalpha():
            # A tag that is never finished, or whose quotes are not closed.
            position = page.find(">", position) + 1 or len(page)
            continue
        if text is not None:
            if not inline_skips:
                top.open_text.append(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br" or tag == "hr":
            top.open_text.append(" ")
        elif tag in INLINE:
            if not closing and not attributes.endswith("/") and (inline_skips or _is_skipped(tag, attributes, True)):
                if inline_skips or not (_is_within(stack) or "".join(top.open_text).strip()):
                    inline_skips.append(tag)
            elif closing and inline_skips and tag in inline_skips:
                del inline_skips[len(inline_skips) - 1 - inline_skips[::-1].index(tag) :]
        elif tag in VOID or tag == "html":
            pass
        elif closing:
            inline_skips.clear()
            if deeper.close(tag):
                top.end_block()
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    if depth < MAX_DEPTH:
                        deeper.clear()
                    _close(stack, depth)
                    break
        else:
            inline_skips.clear()
            if not deeper.tags:
                _end_implied(stack, tag)
            top = stack[-1]
            top.end_block()
            node = Node(tag, _is_skipped(tag, attributes, _is_within(stack)))
            # Below the greatest depth only an element without main text of its own gets a node.
            apart = len(stack) < MAX_DEPTH or (len(stack) == MAX_DEPTH and (node.skipped or tag in DROPPED))
            if tag not in DROPPED and apart:
                top.parts.append(node)
            if tag in CONTENT_TAGS:
                around[tag].append([n for n in stack if n.skipped])
            if tag in RAW_TEXT:
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, position)
                position = end.end() if end else len(page)
            elif not attributes.endswith("/"):
                if apart:
                    stack.append(node)
                else:
                    deeper.open(tag)
    _close(stack, 0)
    for skipped in around.values():
        # Where one article stands free, those in skipped elements are links to others or comments.
        if all(skipped):
            for node in chain(*skipped):
                node.skipped = False
    return root


class _Deeper:
    """Open elements below the greatest depth, which have no nodes."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.tags, self.counts = [], Counter()

    def open(self, tag: str) -> None:
        self.tags.append(tag)
        self.counts[tag] += 1

    def close(self, tag: str) -> bool:
        """Ends the innermost such element of this name and those within it, if there is one."""
        if not self.counts[tag]:
            return False
        while (last := self.tags.pop()) != tag:
            self.counts[last] -= 1
        self.counts[tag] -= 1
        return True


def _is_within(stack: list[Node]) -> bool:
    """Whether an article or main element is open."""
    return any(node.tag in CONTENT_TAGS for node in stack)


def _end_implied(stack: list[Node], tag: str) -> None:
    """Closes the element that an opening tag ends."""
    ended, scope = IMPLIED_ENDS.get(tag, ({"p"}, CONTAINERS))
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in scope:
            return
        if stack[depth].tag in ended:
            _close(stack, depth)
            return


def _close(stack: list[Node], depth: int) -> None:
    while len(stack) > depth:
        stack.pop().end_block()


Shape = tuple[str, tuple["Shape", ...]]


def fold(node: Node) -> tuple[Shape, list]:
    """The folded shape of a tree, and for each node in order (page nodes, folded children).

    The names of skipped elements end in an exclamation mark."""
    children: list[tuple[Shape, list]] = []
    for part in node.parts:
        if isinstance(part, Node):
            shape, slots = fold(part)
            if children and children[-1][0] == shape:
                _merge(children[-1][1], slots)
            else:
                children.append((shape, slots))
    return (node.tag + "!" * node.skipped, tuple(c[0] for c in children)), [[node], *[slot for _, slots in children for slot in slots]]


def _merge(slots: list, more: list) -> None:
    for slot, other in zip(slots, more):
        slot += other


def write_shape(shape: Shape) -> str:
    return f"{shape[0]}({' '.join(map(write_shape, shape[1]))})"


@lru_cache(1024)
def read_shape(text: str) -> Shape:
    stack: list[list] = [[]]
    for name, end in re.findall(r"([^\s()]+)\(|(\))", text):
        if name:
            stack.append([name])
        else:
            tag, *children = stack.pop()
            stack[-1].append((tag, tuple(children)))
    return stack[0][0]


def _size(shape: Shape) -> int:
    return 1 + sum(map(_size, shape[1]))


@lru_cache(4096)
def match(page: Shape, reference: Shape) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Simple tree matching: the most node pairs that keep order and ancestry, with the pairs by place."""
    if page[0] != reference[0]:
        return 0, ()
    rows, columns = page[1], reference[1]
    best = [[(0, ())] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    at = 1
    for i, a in enumerate(rows):
        there = 1
        for j, b in enumerate(columns):
            count, pairs = match(a, b)
            choice = max(best[i][j + 1], best[i + 1][j], key=lambda x: x[0])
            if count and best[i][j][0] + count > choice[0]:
                moved = tuple((x + at, y + there) for x, y in pairs)
                choice = (best[i][j][0] + count, best[i][j][1] + moved)
            best[i + 1][j + 1] = choice
            there += _size(b)
        at += _size(a)
    count, pairs = best[-1][-1]
    return count + 1, ((0, 0), *pairs)


def blocks(node: Node) -> Iterator[str]:
    """The text blocks below a node in page order, without skipped parts."""
    for part in node.parts:
        if isinstance(part, str):
            yield part
        elif not part.skipped:
            yield from blocks(part)


def main_text(page: str, reference: str | None, region: int | None, kept: list[int] | None, template: frozenset[str]) -> str:
    """The page's blocks inside the region of its host's wrapper; the whole body's where that cannot be aligned."""
    root = parse(page)
    shape, slots = fold(root)
    nodes = [root]
    if reference is not None and region is not None:
        places = {there: here for here, there in match(shape, read_shape(reference))[1]}
        nodes = slots[places[region]] if region in places else nodes
        for node in chain(*[slots[places[k]] for k in kept or () if k in places]):
            node.skipped = False
    if not any(True for n in nodes for _ in blocks(n)):
        nodes = [root]
    own = [b for n in nodes for b in blocks(n)]
    if nodes[0].tag not in CONTENT_TAGS:
        own = [b for b in own if md5(b.encode()).hexdigest() not in template]
    return " ".join(own)


def _places(shape: Shape, place: int = 0, skipped: frozenset[int] = frozenset()) -> Iterator[tuple[int, Shape]]:
    """Each node with its place, without the subtrees at the skipped places."""
    if place not in skipped:
        yield place, shape
        at = place + 1
        for child in shape[1]:
            yield from _places(child, at, skipped)
            at += _size(child)


def _mass(varying: dict[int, int], place: int, shape: Shape) -> int:
    return sum(varying.get(k, 0) for k in range(place, place + _size(shape)))


def read_places(shape: Shape, varying: dict[int, int]) -> tuple[list[int], set[int]]:
    """The skipped elements to keep, as they hold most of the varying text of a host without articles, and all places that are read."""
    skipped = {k: node for k, node in _places(shape) if node[0].endswith("!")}
    read = dict(_places(shape, skipped=frozenset(skipped)))
    if any(node[0] in CONTENT_TAGS and _mass(varying, k, node) for k, node in read.items()):
        return [], set(read)
    least = CONTENT_SHARE * sum(varying.values())
    kept = [k for k, node in skipped.items() if _mass(varying, k, node) > least]
    return kept, {k for k, _ in _places(shape, skipped=frozenset(skipped) - set(kept))}


def choose_region(shape: Shape, varying: dict[int, int]) -> int:
    """The place of the article that holds most of the varying characters, or else of the smallest container that holds them all."""
    whole = _mass(varying, 0, shape)
    for place, node in _places(shape):
        if node[0] in CONTENT_TAGS and _mass(varying, place, node) > CONTENT_SHARE * whole:
            return place
    region = 0
    for place, node in _places(shape):
        if whole and node[0].rstrip("!") in CONTAINERS and _mass(varying, place, node) == whole:
            region = place
    return region


def _host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _write_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = [write_shape(fold(parse(page.as_py()))[0]) for page in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shapes, pa.string())], ["host", "shape"])


def _write_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of a page that aligns with the reference: its slot there, and its text."""
    for batch in batches:
        rows = []
        for host, page, digest, reference in zip(*map(pa.Array.to_pylist, batch.columns)):
            shape, slots = fold(parse(page))
            for here, there in match(shape, read_shape(reference))[1]:
                rows += [(host, digest, there, part) for node in slots[here] for part in node.parts if isinstance(part, str)]
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.string(), batch.column(2).type, pa.int32(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "digest", "slot", "block"])


def _choose_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for reference, slots in zip(batch.column("reference").to_pylist(), batch.column("slots").to_pylist()):
            shape, slots = read_shape(reference), slots or []
            kept, read = read_places(shape, {s["slot"]: s["varying"] for s in slots})
            slots = [s for s in slots if s["slot"] in read]
            region = choose_region(shape, {s["slot"]: s["varying"] for s in slots})
            rows.append((region, kept, sorted({block for s in slots for block in s["template"]})))
        kinds = (pa.int32(), pa.list_(pa.int32()), pa.list_(pa.string()))
        columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 3, kinds)]
        yield pa.RecordBatch.from_arrays([*batch.select(["host", "reference"]).columns, *columns], ["host", "reference", "region", "kept", "template"])


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """(host, reference, region, kept, template) for each host of the pages (host, html).

    Equal pages count once when blocks are compared.  A host's template is bounded: a
    block belongs to it only if it recurs on at least half of the distinct pages."""
    shapes = pages.select("host", "html").mapInArrow(_write_shapes, "host string, shape string").groupBy("host", "shape").count()
    references = _bounded(shapes.groupBy("host").agg(F.max(F.struct("count", "shape"))["shape"].alias("reference")).checkpoint())
    aligned = pages.select("host", "html", F.xxhash64("html").alias("digest")).join(references, "host")
    slots = aligned.mapInArrow(_write_slots, "host string, digest bigint, slot int, block string")
    texts = slots.select("host", "slot", "digest", F.md5(F.col("block").cast("binary")).alias("block"), F.length("block").alias("n_chars"))
    recurring = texts.groupBy("host", "slot", "block").agg(
        F.approx_count_distinct("digest").alias("pages"), F.sum("n_chars").alias("n_chars")
    )
    distinct = pages.groupBy("host").agg(F.approx_count_distinct(F.xxhash64("html")).alias("host_pages"))
    is_template = (F.col("pages") >= TEMPLATE_PAGES) & (F.col("pages") >= TEMPLATE_SHARE * F.col("host_pages"))
    judged = recurring.join(distinct, "host").withColumn("is_template", is_template)
    by_slot = judged.groupBy("host", "slot").agg(
        F.sum(F.when(~F.col("is_template"), F.col("n_chars")).otherwise(0)).alias("varying"),
        F.collect_set(F.when(F.col("is_template"), F.col("block"))).alias("template"),
    )
    by_host = by_slot.groupBy("host").agg(F.collect_list(F.struct("slot", "varying", "template")).alias("slots"))
    return references.join(by_host, "host", "left").select("host", "reference", "slots").mapInArrow(
        _choose_regions, "host string, reference string, region int, kept array<int>, template array<string>"
    )


def _bounded(by_host: DataFrame) -> DataFrame:
    """Marks a counted table of hosts for broadcast where it is small enough."""
    return F.broadcast(by_host) if by_host.count() <= BROADCAST_HOSTS else by_host


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for each page; the text is empty where there is none.

    A null page is an empty one; pages without a host share one wrapper; repeated rows
    are returned each."""
    rows = pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), _host(url).alias("host"), F.coalesce(F.col(page), F.lit("")).alias("html")
    )
    wrappers = _bounded(induce_wrappers(rows.select("host", "html")).checkpoint())
    kind = dict(rows.dtypes)["page_id"]
    joined = rows.join(wrappers, "host").select("page_id", "url", "html", "reference", "region", "kept", "template")
    return joined.mapInArrow(_extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text(page.as_py(), reference.as_py(), region.as_py(), kept.as_py(), frozenset(template.as_py()))
            for page, reference, region, kept, template in zip(*batch.columns[2:])
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

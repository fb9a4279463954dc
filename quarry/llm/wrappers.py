"""Main text of web pages by wrappers inferred from each host's pages.

A wrapper is a union-free regular expression over the elements of a page, kept as a
tree: an element holds elements and text slots in order, and each may be repeated or
optional. Pages of a host are aligned with its wrapper one after another; what
differs becomes a text slot, an optional or a repeated group.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import broadcast_if_small, checkpoint, text_batches
from quarry.llm.tokens import text_slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|select|textarea|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>?|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"(?:\s|\A)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
WORDS = re.compile(r"[a-z]+")

INLINE = set("a abbr b big cite code del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
             "time tt u var wbr".split())
EMPTY = set("area base br col embed hr input link meta param source track".split())
# Elements, and words in their class, id or role, that hint at text beside the article.
# Layouts and articles have such words too ("has-sidebar"), so the host's wrapper decides.
ASIDE = set("head nav footer aside form dialog menu".split())
ASIDE_WORDS = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies dialog disqus footer header menu modal nav navbar navigation newsletter notice "
                  "popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
                  "widget".split())
MAIN = ("article", "main")

# [label, repeated, optional, children]. A text slot has the label "#" and, instead of children, the hash of
# the text that all pages have there, None if the text changes, or a list of these for a repeated slot.
# An article element starts with a slot for all its texts, since those between paragraphs shift from page to page.
Node = list[Any]
ALL = "#all"
MANY = (list, set)
# Wrappers keep this many levels of elements. Deeper ones count as parts of the last; their text is read all the same.
LEVELS = 100
# Longer lists of neighbours than this product are aligned in one pass instead of by the best of all ways.
TABLE_CELLS = 10_000


def hinted(name: str) -> bool:
    """Whether an element's label hints at text beside the article."""
    tag, *words = name.split(".")
    return tag in ASIDE or tag not in ("html", "body") and not ASIDE_WORDS.isdisjoint(words)


@lru_cache(maxsize=4096)
def label(name: str, attributes: str) -> tuple[str, bool]:
    """An element's name with its class, and whether that hints at text beside the article.

    Article elements go by their name alone, since their classes tell posts apart.
    """
    if name in MAIN:
        return name, False
    words = WORDS.findall(" ".join("".join(m) for m in NAMES.findall(attributes)).lower())
    full = ".".join([name, *words])
    return full, hinted(full)


def blocks(page: str | None) -> Iterator[tuple[str, Any]]:
    """("open", (label, aside)), ("close", depth) and ("text", block) events of a page.

    Inline markup stays inside its block. Paragraphs and list items that aren't
    closed end where the next one or an outer element ends.
    """
    stack: list[str] = []
    text: list[str] = []

    def flush() -> Iterator[tuple[str, Any]]:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            yield "text", block

    for m in TOKEN.finditer(page or ""):
        name = m[3]
        if name is None:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
            continue
        name = name.lower()
        if name in INLINE:
            continue
        if name == "br":
            text.append(" ")
            continue
        yield from flush()
        if name in EMPTY:
            continue
        if m[2]:
            if name in stack:
                depth = len(stack) - 1 - stack[::-1].index(name)
                del stack[depth:]
                yield "close", depth
            continue
        if stack and (stack[-1] == "p" or stack[-1] == name in ("li", "dt", "dd", "tr", "td", "th", "option")):
            stack.pop()
            yield "close", len(stack)
        stack.append(name)
        yield "open", label(name, m[4])
    yield from flush()


# --------------------------------------------------------------------- alignment

def slot(a: Any, b: Any, one_page: bool) -> Any:
    """Contents of a text slot that covers two: all texts of one page, or what two pages share."""
    if a == b:
        return a
    if one_page and (isinstance(a, set) or isinstance(b, set)):
        # The longer set takes in the other, so that a list of many texts is put together in one pass.
        x, y = sorted((v if isinstance(v, set) else set(v) if isinstance(v, list) else {v} for v in (a, b)), key=len)
        y |= x
        return y
    x, y = (set(v) if isinstance(v, MANY) else {v} for v in (a, b))
    found = x | y if one_page else x & y | {None}
    return found.pop() if len(found) == 1 else found if one_page else listed(found)


def listed(found: set[int | None]) -> list[int | None]:
    return sorted(found, key=lambda v: -1 if v is None else v)


def unify(a: Node, b: Node, one_page: bool = False) -> Node:
    """One node that covers both; they have the same label."""
    inside = slot(a[3], b[3], one_page) if a[0] in ("#", ALL) else align(a[3], b[3], one_page)
    return [a[0], a[1] or b[1], a[2] or b[2], inside]


def align(a: list[Node], b: list[Node], one_page: bool = False) -> list[Node]:
    """Align two sequences of nodes; nodes that only one has become optional.

    ``one_page`` says that both repeat each other on the same pages.
    """
    if len(a) == len(b) and all(x[0] == y[0] for x, y in zip(a, b)):
        return [unify(x, y, one_page) for x, y in zip(a, b)]
    if len(a) * len(b) > TABLE_CELLS:
        return fold(list(align_once(a, b, one_page)))
    n, m = len(a), len(b)
    best = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(n - 1, -1, -1):
        for j in range(m - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i][0] == b[j][0] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < n or j < m:
        if i < n and j < m and a[i][0] == b[j][0]:
            out.append(unify(a[i], b[j], one_page))
            i, j = i + 1, j + 1
        elif j == m or i < n and best[i + 1][j] >= best[i][j + 1]:
            out.append(optional(a[i]))
            i += 1
        else:
            out.append(optional(b[j]))
            j += 1
    return fold(out)


def optional(node: Node) -> Node:
    return [node[0], node[1], True, node[3]]


def align_once(a: list[Node], b: list[Node], one_page: bool) -> Iterator[Node]:
    """Align two long sequences: where they differ, skip to the nearer of the two next equal nodes."""
    places: tuple[dict[str, list[int]], ...] = ({}, {})
    for own, nodes in zip(places, (a, b), strict=True):
        for i in range(len(nodes) - 1, -1, -1):
            own.setdefault(nodes[i][0], []).append(i)

    def next_place(own: dict[str, list[int]], name: str, start: int, end: int) -> int:
        later = own.get(name, [])
        while later and later[-1] < start:
            later.pop()
        return later[-1] if later else end

    i = j = 0
    while i < len(a) and j < len(b):
        if a[i][0] != b[j][0]:
            in_a, in_b = next_place(places[0], b[j][0], i, len(a)), next_place(places[1], a[i][0], j, len(b))
            if in_a == len(a) and in_b == len(b):
                yield optional(a[i])
                yield optional(b[j])
                i, j = i + 1, j + 1
            elif in_b == len(b) or in_a < len(a) and in_a - i <= in_b - j:
                yield from map(optional, a[i:in_a])
                i = in_a
            else:
                yield from map(optional, b[j:in_b])
                j = in_b
            continue
        yield unify(a[i], b[j], one_page)
        i, j = i + 1, j + 1
    yield from map(optional, a[i:])
    yield from map(optional, b[j:])


def fold(nodes: list[Node], longest: int = 4) -> list[Node]:
    """Turn neighbouring repeats of up to ``longest`` nodes into repeated ones."""
    out: list[Node] = []
    for node in nodes:
        out.append(node)
        for k in range(1, longest + 1):
            if len(out) >= 2 * k and all(x[0] == y[0] for x, y in zip(out[-2 * k:-k], out[-k:])):
                group = [[x[0], True, x[2] or y[2], unify(x, y, one_page=True)[3]]
                         for x, y in zip(out[-2 * k:-k], out[-k:])]
                del out[-2 * k:]
                out += group
                break
    return out


def text_key(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass"))


def page_tree(page: str | None) -> list[Node]:
    """A page as a wrapper that matches only pages like it."""
    stack: list[list[Node]] = [[]]
    labels: list[str] = []
    texts: list[int] = []
    starts: list[int] = []

    def close(depth: int) -> None:
        while len(labels) > depth:
            inside, name, start = fold(stack.pop()), labels.pop(), starts.pop()
            if name in MAIN and (own := sorted(set(texts[start:]))):
                inside.insert(0, [ALL, False, False, own if len(own) > 1 else own[0]])
            stack[-1].append([name, False, False, inside])

    for kind, value in blocks(page):
        if kind == "text":
            texts.append(text_key(value))
            stack[-1].append(["#", False, False, texts[-1]])
        elif kind == "close":
            close(value)
        elif len(labels) < LEVELS:
            labels.append(value[0])
            starts.append(len(texts))
            stack.append([])
    close(0)
    return fold(stack[0])


def holds(nodes: list[Node], tag: str) -> bool:
    return any(n[0] not in ("#", ALL) and (n[0].split(".")[0] == tag or holds(n[3], tag)) for n in nodes)


def changes(nodes: list[Node]) -> bool:
    """Whether pages differ in a text of these nodes."""
    return any(n[3] is None or isinstance(n[3], MANY) and None in n[3] if n[0] in ("#", ALL) else changes(n[3])
               for n in nodes)


def fixed(nodes: list[Node]) -> Iterator[int]:
    """Hashes of the texts that all pages with these nodes have."""
    for name, _, optional, inside in nodes:
        if name not in ("#", ALL):
            yield from () if optional else fixed(inside)
        elif not optional:
            yield from (v for v in (inside if isinstance(inside, MANY) else [inside]) if v is not None)


def template_texts(nodes: list[Node], root: str) -> set[int]:
    """Hashes of the texts that all ``root`` elements of a host have.

    Where nothing changes, the pages are copies, and none of their text is a template's.
    """
    found: set[int] = set()
    for name, _, _, inside in nodes:
        if name == root and changes(inside):
            found.update(fixed(inside))
        elif name not in ("#", ALL):
            found |= template_texts(inside, root)
    return found


def rule(wrapper: list[Node]) -> tuple[str, list[int], list[str]]:
    """(label of the element that holds the article, hashes of texts that all pages have, labels of asides).

    The article element is an ``article`` or ``main`` if the wrapper has one, or else
    the element with most changing text slots of its own; "" stands for the page.
    Elements around the running text are no asides, whatever they are called. Inside
    the article element, only one that every page has and that holds no title can be.
    """
    scores: dict[str, float] = {}
    paths: dict[str, tuple[str, ...]] = {}
    named: list[tuple[int, int, str]] = []
    asides: set[str] = set()
    copies = not changes(wrapper)

    def count(path: tuple[str, ...], slots: int) -> None:
        # Each hint around a text makes it less likely to be the article's.
        scores[path[-1]] = scores.get(path[-1], 0) + slots / 4 ** sum(map(hinted, path))
        paths.setdefault(path[-1], path)

    def walk(nodes: list[Node], path: tuple[str, ...], inside_main: bool, everywhere: bool) -> None:
        for name, repeated, optional, inside in nodes:
            if name == ALL:
                continue
            if name == "#":
                if copies or changes([["#", repeated, optional, inside]]):
                    # Text in a paragraph counts for the element around the paragraph.
                    count(path[:-1] if re.match(r"(p|h\d|li|blockquote|pre)\b", path[-1]) else path, 1)
                continue
            tag, always = name.split(".")[0], everywhere and not optional
            if tag == "head":
                asides.add(name)
                continue
            if hinted(name) and (not inside_main or tag in ASIDE or always and not holds(inside, "h1")):
                asides.add(name)
            if tag in MAIN:
                named.append((sum(map(hinted, path)), MAIN.index(tag), name))
            walk(inside, (*path, name), inside_main or tag in MAIN, always or tag in MAIN and not inside_main)
            if repeated and tag == "p":
                count(path, 3)

    walk(wrapper, ("",), False, False)
    best = max(scores, key=lambda k: scores[k], default="")
    around = paths.get(best, ("",))
    asides.difference_update(around)
    if named and min(named)[0] <= sum(map(hinted, around)):
        root = min(named)[2]
    else:
        root = best if not copies or scores.get(best, 0) >= 3 else ""
    # Pages without the article element are read whole, so texts around it count as well.
    template = template_texts([["", False, False, wrapper]], "") | template_texts(wrapper, root)
    return root, sorted(template), sorted(asides - {root})


def main_text(page: str | None, root: str = "", template: Iterable[int] = (), asides: Iterable[str] = ()) -> str:
    """Text blocks of the page's ``root`` elements, without ``asides`` and template texts.

    Of several such elements, those with the fewest hinted elements around them count:
    the others are teasers. A page without such an element is read whole.
    """
    inside: dict[int, list[str]] = {}
    everything: list[str] = []
    labels: list[str] = []
    hints: list[int] = []
    dropped: list[int] = []
    roots: list[int] = []
    template, asides = set(template), set(asides)
    for kind, value in blocks(page):
        if kind == "open":
            name, hint = value
            if name == root and not roots:
                # What holds the article is no aside.
                roots.append(len(labels))
                around, outer, dropped = len(hints), dropped, []
            elif name in asides or name.split(".")[0] == "header" and "article" not in {x.split(".")[0] for x in labels}:
                dropped.append(len(labels))
            if hint:
                hints.append(len(labels))
            labels.append(name)
        elif kind == "close":
            del labels[value:]
            if roots and roots[-1] >= value:
                roots.pop()
                dropped = outer
            for depths in (hints, dropped):
                while depths and depths[-1] >= value:
                    depths.pop()
        elif not dropped and text_key(value) not in template:
            if roots:
                inside.setdefault(around, []).append(value)
            everything.append(value)
    return "\n".join(inside[min(inside)] if inside else everything)


# ------------------------------------------------------------------ distribution

def infer_wrappers(pages: DataFrame, host: Column, html_col: str = "html", held_hosts: int = 5_000) -> DataFrame:
    """(host, root, template, asides): where the pages of each host hold their article.

    Every page takes part. A task aligns its pages host by host and passes on one
    wrapper for each host (and starts anew after ``held_hosts`` hosts), so a host has
    as many wrappers to merge as there are tasks, whatever its number of pages.
    """
    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, list[Node]] = {}
        for batch in batches:
            for part in text_slices(batch):
                for name, page in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    # A page without text says nothing about the others.
                    if tree := page_tree(page):
                        held[name] = align(held[name], tree) if name in held else tree
            if len(held) > held_hosts:
                yield rows(held)
                held = {}
        yield rows(held)

    def rows(held: dict[str | None, list[Node]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.string()), pa.array([json.dumps(w, default=listed) for w in held.values()], pa.string())],
            ["host", "wrapper"])

    def merge(table: pa.Table) -> pa.Table:
        merged: list[Node] | None = None
        for wrapper in sorted(table.column("wrapper").to_pylist()):
            merged = json.loads(wrapper) if merged is None else align(merged, json.loads(wrapper))
        return table.slice(0, 1).set_column(
            table.schema.get_field_index("wrapper"), "wrapper", pa.array([json.dumps(merged, default=listed)]))

    schema = "host string, wrapper string"
    found = text_batches(pages).select(host.cast("string").alias("host"), F.col(html_col).cast("string")).mapInArrow(infer, schema)
    part = F.pmod(F.xxhash64("wrapper"), F.lit(32)).cast("int")
    found = (found.withColumn("part", part).groupBy("host", "part").applyInArrow(merge, f"{schema}, part int")
             .drop("part").groupBy("host").applyInArrow(merge, schema))

    @F.arrow_udf("struct<root: string, template: array<bigint>, asides: array<string>>")
    def rules(wrappers: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("root", "template", "asides"), rule(json.loads(w.as_py())))) for w in wrappers],
                        pa.struct([("root", pa.string()), ("template", pa.list_(pa.int64())),
                                   ("asides", pa.list_(pa.string()))]))

    return found.select("host", rules("wrapper").alias("rule")).select("host", "rule.*")


def extract_text(pages: DataFrame, host: Column, html_col: str = "html") -> DataFrame:
    """``pages`` with ``_text``: the main text of every page, empty if it has none.

    Character references are decoded, white space in a block becomes one space, and
    blocks are joined by line ends. A null page is empty, and pages with a null host
    share a wrapper.
    """
    wrappers = broadcast_if_small(checkpoint(infer_wrappers(pages, host, html_col)).toDF(
        "_host", "_root", "_template", "_asides"))

    @F.arrow_udf("string")
    def text(page: pa.Array, root: pa.Array, template: pa.Array, asides: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), r.as_py() or "", t.as_py() or (), a.as_py() or ())
                         for p, r, t, a in zip(page, root, template, asides)], pa.string())

    return (pages.join(wrappers, host.cast("string").eqNullSafe(F.col("_host")), "left")
            .select(*[pages[c] for c in pages.columns],
                    text(pages[html_col].cast("string"), F.col("_root"), F.col("_template"), F.col("_asides")).alias("_text")))

"""Main text of web pages by wrapper induction.

Pages of one host are made by a few templates. Each page becomes a small tree of
element labels, and pages whose containers nest alike form a group. Simple tree
matching aligns each page with the first one of its group. Where aligned nodes
read the same on all pages they are template, where they differ or stand on one
page only they are slots; the element that holds the varying text is the group's
wrapper, and its pages are read through it. Menus, forms, adverts and
reader comments vary too, so elements with such a role never count as slots.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.llm.frames import read_text_table, without
from newsloom.sources.tables import output_dir, write_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>|<[a-z/!][^<>]*\Z", re.I | re.S)
_NAMES = re.compile(r"(?<![^\s\"'/])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements without content of their own.
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start a block of text.
_BLOCKS = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that are never part of an article.
_ASIDE = set("aside button dialog footer form head menu nav".split())
#: Elements that hold text of the article itself: what they are named never makes them part of something else.
_TEXTS = set("a abbr b blockquote body caption code dd dt em figcaption h1 h2 h3 h4 h5 h6 html i li main mark p pre q small strong td th u".split())
#: Words in class, id or role of other elements that mark menus, adverts, notices, comments and the like.
_ROLES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related "
    "respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Elements a wrapper may lead through.
_FRAMES = set("html body main article section div center table tbody tr td".split())
#: Levels among which a wrapper is looked for; what lies deeper counts as text of its ancestor there.
_LEVELS = 60


class Node:
    """An element: its label, whether it is a block or never content, and its texts and elements in order."""

    __slots__ = ("aside", "block", "items", "label", "tag")

    def __init__(self, tag: str, names: dict[str, str] | None = None, inside_article: bool = False):
        names = names or {}
        if tag == "section":
            # Names its place in the text, as for headings.
            names = {k: v for k, v in names.items() if k != "id"}
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(names.values())).lower())
        self.tag, self.block = tag, tag in _BLOCKS
        self.label = f"{tag}.{words[0]}" if words else tag
        self.aside = (tag in _ASIDE or tag == "header" and not inside_article
                      or tag not in _TEXTS and tag != "article" and not _ROLES.isdisjoint(words))
        self.items: list = []

    def elements(self) -> list[Node]:
        return [x for x in self.items if isinstance(x, Node)]


def parse(page: str) -> Node:
    """The element tree of a page, however broken: open elements end with their parent."""
    root = Node("")
    stack, at = [root], 0
    opened: Counter = Counter()

    def close(i: int) -> None:
        opened.subtract(x.tag for x in stack[i:])
        del stack[i:]

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            stack[-1].items.append(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            for i in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[i].tag == tag:
                    close(i)
                    break
        elif tag == "br":
            stack[-1].items.append(" ")
        elif tag not in _VOID:
            if tag in _BLOCKS:
                # A new block ends an open paragraph; a new list item ends the one before.
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag == "p" or stack[i].tag == tag == "li":
                        close(i)
                        break
                    if stack[i].block:
                        break
            names = {n[0].lower(): "".join(n[1:]) for n in _NAMES.findall(m[4])} if m[4] else None
            node = Node(tag, names, opened["article"] > 0)
            stack[-1].items.append(node)
            stack.append(node)
            opened[tag] += 1
    stack[-1].items.append(page[at:])
    return root


def blocks(nodes: list[Node]) -> list[str]:
    """The text blocks below ``nodes``: white space within one is a single space, empty ones are left out."""
    found: list[list[str]] = [[]]
    todo: list[Node | str | None] = nodes[::-1]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            found[-1].append(x)
        elif x is None:
            found.append([])
        else:
            if x.block:
                found.append([])
                todo.append(None)
            todo += [y for y in reversed(x.items) if isinstance(y, str) or not y.aside]
    lines = (" ".join(html.unescape("".join(b)).split()) for b in found)
    return [x for x in lines if x]


def skeleton(nodes: list[Node], levels: int = _LEVELS) -> list:
    """``[label, text hash, text length, children]``; siblings with one label are one repeated node."""
    groups: dict[str, list[Node]] = {}
    if levels:
        text = " ".join("".join(x for n in nodes for x in n.items if isinstance(x, str)).split())
        for n in nodes:
            for x in n.elements():
                if not x.aside:
                    groups.setdefault(x.label if x.block else "text", []).append(x)
    else:
        text = " ".join(blocks(nodes))
    return [nodes[0].label, zlib.crc32(text.encode("utf-8", "replace")), len(text),
            [skeleton(g, levels - 1) for g in groups.values()]]


def shape(tree: list) -> str:
    """A hash of how the containers of a page nest, down to its article."""
    def outline(node: list) -> list:
        if node[0].split(".")[0] in ("article", "main"):
            return [node[0]]
        return [node[0], *(outline(x) for x in node[3] if x[0].split(".")[0] in _FRAMES)]

    return hashlib.blake2b(json.dumps(outline(tree)).encode(), digest_size=8).hexdigest()


def tree_match(a: list, b: list) -> tuple[int, list]:
    """Simple tree matching: the most nodes two trees can share in order, and which ones."""
    if a[0] != b[0]:
        return 0, []
    best = [[(0, [])] * (len(b[3]) + 1) for _ in range(len(a[3]) + 1)]
    for i, x in enumerate(a[3], 1):
        for j, y in enumerate(b[3], 1):
            n, pairs = tree_match(x, y)
            both = (best[i - 1][j - 1][0] + n, best[i - 1][j - 1][1] + [pairs])
            best[i][j] = max(best[i - 1][j], best[i][j - 1], both, key=lambda t: t[0])
    n, pairs = best[-1][-1]
    return n + 1, [a, b, pairs]


def _varying(pairs: list, path: tuple, out: Counter, alike: bool) -> None:
    """Adds up, by path, the text of the second tree that its aligned node lacks; of ``alike`` pages, that of the first too."""
    def add(node: list, path: tuple) -> None:
        path = (*path, node[0])
        out[path] += node[2]
        for x in node[3]:
            add(x, path)

    a, b, below = pairs
    below = [p for p in below if p]
    here = (*path, a[0])
    out[here] += b[2] + alike * a[2] if a[1:3] != b[1:3] else 0
    for side, node in enumerate((a, b)):
        met = {id(p[side]) for p in below}
        for x in node[3]:
            if id(x) not in met and (side or alike):
                add(x, here)
    for p in below:
        _varying(p, here, out, alike)


def choose_slot(varying: dict[tuple, int]) -> tuple:
    """The path to the article: down from the root as long as one element holds all varying text."""
    total: Counter = Counter()
    for path, n in varying.items():
        for i in range(1, len(path) + 1):
            total[path[:i]] += n
    at = ("",)
    while total[at] and at[-1].split(".")[0] not in ("article", "main"):
        best = next((p for p in total if len(p) == len(at) + 1 and p[:-1] == at and total[p] == total[at]), None)
        if best is None or best[-1].split(".")[0] not in _FRAMES:
            break
        at = best
    return at if total[at] else ()


def extract(page: str, slot: tuple) -> str:
    """The text of a page's article, one line a block; without a slot that fits, of ``article``, ``main`` or the body."""
    root = parse(page)
    nodes = [root] if len(slot) > 1 else []
    for label in slot[1:]:
        nodes = [x for n in nodes for x in n.elements() if x.label == label and not x.aside]
    if not nodes:
        todo, named = [root], {"article": [], "main": []}
        while todo:
            n = todo.pop()
            if n.tag in named:
                named[n.tag].append(n)
            else:
                todo += [x for x in reversed(n.elements()) if not x.aside]
        nodes = named["article"] or named["main"] or [root]
    return "\n".join(blocks(nodes))


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\s*[A-Za-z][\w+.-]*://([^/?#]*)", 1))


@F.pandas_udf(T.StringType())
def _shape(pages: pd.Series) -> pd.Series:
    return pages.map(lambda page: shape(skeleton([parse(page or "")])))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``host, shape, slot`` from ``host, page_id, html``: the path to the element whose text varies between pages.

    A page that is alone with its shape is aligned with one of another shape.
    """
    spark = pages.sparkSession
    kind = pages.schema["page_id"].dataType.simpleString()

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [skeleton([parse(x.as_py() or "")]) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(shape, trees), pa.string()),
                 pa.array(map(json.dumps, trees), pa.string())], ["host", "page_id", "shape", "tree"])

    # Written as tables, so that Spark knows their sizes when it plans the joins.
    trees = write_table(pages.select("host", "page_id", "html")
                        .mapInArrow(outline, f"host string, page_id {kind}, shape string, tree string"),
                        output_dir(spark, "page_trees"))
    groups = write_table(trees.groupBy("host", "shape").agg(F.min(F.struct("page_id", "tree")).alias("first"), F.count("*").alias("n")),
                         output_dir(spark, "page_groups"))
    # The host's most common shape, and another one for pages of that shape.
    rank = F.struct(-F.col("n"), "shape", "first.tree")
    common = groups.groupBy("host").agg(F.min(rank).alias("most"), F.max(rank).alias("least"))
    other = F.when(F.col("most.shape") == F.col("shape"), F.col("least.tree")).otherwise(F.col("most.tree"))
    first = write_table(groups.join(common, "host").select(
        "host", "shape", F.when(F.col("n") > 1, F.col("first.tree")).otherwise(other).alias("model"), (F.col("n") > 1).alias("alike")),
        output_dir(spark, "host_trees"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple, Counter] = {}
            for host, form, tree, model, alike in zip(*(c.to_pylist() for c in batch.columns)):
                _varying(tree_match(json.loads(model), json.loads(tree))[1], (), votes.setdefault((host, form), Counter()), alike)
            rows = [(*k, json.dumps(p), n) for k, v in votes.items() for p, n in v.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.string(), pa.string(), pa.string(), pa.int64()))], ["host", "shape", "path", "n"])

    votes = (trees.join(first, ["host", "shape"]).select("host", "shape", "tree", "model", "alike")
             .mapInArrow(align, "host string, shape string, path string, n bigint")
             .groupBy("host", "shape", "path").agg(F.sum("n").alias("n"))
             .groupBy("host", "shape").agg(F.collect_list(F.struct("path", "n")).alias("votes")))

    @F.udf("string")
    def slot(found: list) -> str:
        return json.dumps(choose_slot({tuple(json.loads(v.path)): v.n for v in found}))

    return write_table(votes.select("host", "shape", slot("votes").alias("slot")), output_dir(spark, "host_wrappers"))


def add_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id, url, html``) with ``text``: the article, one line a block.

    NULL or empty pages, and pages without an article, give an empty text.
    Pages without a readable host count as one host.
    """
    base = without(pages, ["text", "page_host", "page_shape", "page_slot"])
    wrappers = (induce_wrappers(base.select(_host("url").alias("host"), "page_id", "html"))
                .select(F.col("host").alias("page_host"), F.col("shape").alias("page_shape"), F.col("slot").alias("page_slot")))
    joined = (base.select("*", _host("url").alias("page_host"), _shape("html").alias("page_shape"))
              .join(wrappers, ["page_host", "page_shape"], "left").select(*base.columns, "page_slot"))
    at, names = base.columns.index("html"), [*base.columns, "text"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page.as_py() or "", tuple(json.loads(slot.as_py() or "[]")))
                     for page, slot in zip(batch.column(at), batch.column(len(names) - 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names)

    return joined.mapInArrow(read, T.StructType([*base.schema.fields, T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length: ``page_id, url, text, n_chars``."""
    pages = add_main_text(read_text_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))

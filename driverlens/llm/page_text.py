"""Main text of web pages by a site style tree.

The pages of a host are laid over each other: elements on the same path, of
the same tag and class, form one node of the host's style tree.  A node matters
when pages differ there, in how they present it (which elements follow each
other inside) or in what they say; a node that looks and reads the same on every page is part of the site's
frame.  Nodes of low importance are cut from each page with all they contain.
Pages that present and say the same are copies and count once, so that a page
stored many times does not make its own article look like part of the frame.

A host with few pages says little about its nodes, so a node's importance is
drawn towards that of the same path over all hosts.  Elements whose tag, role
or a whole word of their class or id names them as page furniture (menus, footers, adverts, forms, reader
comments and so on) count as unimportant whatever they contain.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.session import materialize, ship_package

MIN_IMPORTANCE = 0.2
PRIOR_PAGES = 10

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
_FURNITURE_TAGS = frozenset("head nav header footer aside form button select dialog menu".split())
_FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
# whole words only; the header of an article, a post or the main part holds its headline
_FURNITURE_NAMES = re.compile(
    r"(?!(?:page|main|article|post)[-_]?header)(?:(?:site|page|main|top|bottom|left|right|global|user|reader|article|post)[-_]?)?"
    r"(?:ads?|adverts?|advertisements?|advertising|sponsored|sponsor|promo|promotion|banner|cookies?|consent|gdpr|notices?|popup|modal"
    r"|overlay|alert|nav|navbar|navigation|menus?|breadcrumbs?|header|masthead|footer|sidebar|aside|widgets?|related|recommended"
    r"|share|sharing|social|newsletter|subscribe|subscription|login|signup|search|comments?|disqus|replies|pagination|pager|toolbar)",
    re.IGNORECASE,
)
# An opening tag ends these when they are open and nothing but inline elements lies between.
_ENDED_BY = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
    "th": ("td", "th"), "option": ("option",), "a": ("a",),
}  # fmt: off
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)


def _describe(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's name in the style tree, and whether it is page furniture."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    names = f"{found.get('class', '')} {found.get('id', '')}".split()
    furniture = (
        tag in _FURNITURE_TAGS
        or "hidden" in found
        or found.get("role", "").lower() in _FURNITURE_ROLES
        or (tag not in ("html", "body", "main", "article") and any(map(_FURNITURE_NAMES.fullmatch, names)))
    )
    return ".".join([tag, *sorted(found.get("class", "").lower().split())]), furniture


class Node:
    """An element of a page: its path in the style tree, its texts, and the elements in it.

    A path is a hash of the parent's path and the element's name, so it takes
    the same room at any depth.
    """

    __slots__ = ("tag", "path", "furniture", "parts")

    def __init__(self, tag: str, path: int, furniture: bool):
        self.tag, self.path, self.furniture = tag, path, furniture
        self.parts: list[str | Node] = []


def parse_page(source: str | None) -> Node:
    """The tree of a page's elements.  Missing and stray closing tags are forgiven, as browsers do."""
    source = source or ""
    root = Node("", 0, False)
    open_nodes, done = [root], 0
    count = Counter()  # of open elements by tag, so that none is looked for in vain
    forms: list[Node] = []

    def end_from(at: int) -> None:
        count.subtract(node.tag for node in open_nodes[at:])
        del open_nodes[at:]

    def close(tags: tuple[str, ...], through: frozenset[str]) -> None:
        for at in range(len(open_nodes) - 1, 0, -1) if any(count[tag] for tag in tags) else ():
            if open_nodes[at].tag in tags:
                end_from(at)
                return
            if open_nodes[at].tag not in through:
                return

    for m in _MARKUP.finditer(source):
        if m.start() > done:
            open_nodes[-1].parts.append(html.unescape(source[done : m.start()]))
        done = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            if count[tag]:
                end_from(next(at for at in range(len(open_nodes) - 1, 0, -1) if open_nodes[at].tag == tag))
            continue
        if tag in _ENDED_BY:
            close(_ENDED_BY[tag], _INLINE | {"p"} | set(_ENDED_BY[tag]))
        if tag in _ENDS_PARAGRAPH:
            close(("p",), _INLINE)
        name, furniture = _describe(tag, m[4])
        if tag == "header" and (count["article"] or count["main"]):
            furniture = False  # it holds the article's headline
        parent = open_nodes[-1]
        # inline and empty elements belong to their block
        own = tag not in _INLINE and tag not in _VOID
        path = _digest(f"{parent.path}/{name}") if own else parent.path
        node = Node(tag, path, furniture)
        parent.parts.append(node)
        if tag == "form":
            forms.append(node)
        if tag not in _VOID and not m[4].endswith("/"):
            open_nodes.append(node)
            count[tag] += 1
    if done < len(source):
        open_nodes[-1].parts.append(html.unescape(source[done:]))
    _free_page_wrappers(forms)
    return root


def _free_page_wrappers(forms: list[Node]) -> None:
    """A form around the headline or the article wraps the page, as on many older sites, and is no furniture."""
    for form in forms:
        waiting = [form]
        while waiting:
            inner = [part for part in waiting.pop().parts if isinstance(part, Node)]
            if any(node.tag in ("h1", "article", "main") for node in inner):
                form.furniture = False
                break
            waiting += inner


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def describe_nodes(root: Node) -> list[tuple[int, int | None, int, int | None]]:
    """``(path, parent, style, text)`` of a page's nodes, furniture left out.

    ``style`` stands for the sequence of elements in a node, ``text`` for what
    it says outside inner blocks, if anything.  The root has no parent.
    """
    found: dict[int, tuple[int | None, list[str], list[str]]] = {root.path: (None, [], [])}
    open_nodes = [(root.path, iter(root.parts))]  # not recursive: pages may be nested deeper than Python's stack
    while open_nodes:
        path, parts = open_nodes[-1]
        _, styles, texts = found[path]
        for part in parts:
            if isinstance(part, str):
                texts.append(part)
            elif not part.furniture:
                if part.path != path:
                    styles.append(str(part.path))
                    found.setdefault(part.path, (path, [], []))
                open_nodes.append((part.path, iter(part.parts)))
                break
        else:
            open_nodes.pop()
    rows = []
    for path, (parent, styles, texts) in found.items():
        words = " ".join("".join(texts).split())
        rows.append((path, parent, _digest(",".join(styles)), _digest(words) if words else None))
    return rows


def page_text(root: Node, unimportant: frozenset[int] | set[int]) -> str:
    """Text of the page without furniture and unimportant nodes: blocks joined by one space."""
    pieces: list[str] = []
    open_nodes = [(root, iter(root.parts))]
    while open_nodes:
        node, parts = open_nodes[-1]
        for part in parts:
            if isinstance(part, str):
                pieces.append(part)
            elif not part.furniture and (part.path == node.path or part.path not in unimportant):
                pieces.append("" if part.tag in _INLINE else " ")
                open_nodes.append((part, iter(part.parts)))
                break
        else:
            pieces.append("" if node.tag in _INLINE else " ")
            open_nodes.pop()
    return " ".join("".join(pieces).split())


def _host() -> Column:
    """Host of ``url`` in lower case; pages without one are a host of their own."""
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _importance(pages: DataFrame, *key: str) -> DataFrame:
    """Per node: the pages that have it, and how far they differ there.

    The difference is the entropy of the node's values over pages, as a share
    of the highest possible; style and text each count, the larger decides.
    """
    nodes = pages.select(*key, F.explode(F.arrays_zip("path", "parent", "style", "text")).alias("node"))
    aspects = F.create_map(F.lit("style"), "node.style", F.lit("text"), "node.text")
    values = nodes.select(*key, "node.path", "node.parent", F.explode(aspects).alias("aspect", "value")).where("value is not null")
    node = [*key, "path", "parent", "aspect"]
    values = values.groupBy(*node, "value").agg(F.count("*").alias("pages"))
    total = values.groupBy(*node).agg(
        F.sum("pages").alias("pages"), F.sum(F.col("pages") * F.ln("pages")).alias("same")
    )
    entropy = F.when(F.col("pages") > 1, 1 - F.col("same") / (F.col("pages") * F.ln("pages"))).otherwise(1.0)
    return total.withColumn("entropy", entropy).groupBy(*key, "path", "parent").agg(
        F.max("pages").alias("pages"), F.max("entropy").alias("importance")
    )


def unneeded_nodes(paths: Iterable[int], parents: Iterable[int], needed: Iterable[bool]) -> list[int]:
    """The ``paths`` that are not needed, nor have a needed node anywhere in them."""
    above = dict(zip(map(int, paths), map(int, parents), strict=True))
    for path in [path for path, is_needed in zip(list(above), needed, strict=True) if is_needed]:
        while path in above:
            path = above.pop(path)
    return list(above)


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """``(host, paths)``: the nodes of every host's style tree that its pages can do without.

    A node is as important as the most important node in it.  Copies of a page
    count once per host, and once in what is usual over all hosts.
    """

    columns = ["host", "page", "path", "parent", "style", "text"]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {}
            for host, source in zip(batch["host"], batch["html"], strict=True):
                nodes = describe_nodes(parse_page(source))
                rows[host, _digest(repr(nodes))] = [list(column) for column in zip(*nodes, strict=True)]
            yield pd.DataFrame([(*page, *nodes) for page, nodes in rows.items()], columns=columns)

    described = pages.select(_host().alias("host"), "html").mapInPandas(
        describe, "host string, page long, path array<long>, parent array<long>, style array<long>, text array<long>"
    )
    distinct = materialize(described.dropDuplicates(["host", "page"]), "distinct_pages")
    everywhere = _importance(distinct.dropDuplicates(["page"])).select("path", F.col("importance").alias("usual"))
    own = _importance(distinct, "host").join(everywhere, "path")
    blended = (F.col("pages") * F.col("importance") + PRIOR_PAGES * F.col("usual")) / (F.col("pages") + PRIOR_PAGES)
    own = own.select("host", "path", "parent", blended.alias("importance"))
    # every important node tells its parent; above that, only unimportant nodes are left to pass it on
    itself = F.struct("path", "parent", "importance", F.lit(False).alias("needed"))
    above = F.struct(F.col("parent").alias("path"), F.lit(None).cast("long"), F.lit(None).cast("double"), F.col("importance") >= MIN_IMPORTANCE)
    told = own.select("host", F.inline(F.array(itself, above.cast("struct<path: long, parent: long, importance: double, needed: boolean>"))))
    told = told.groupBy("host", "path").agg(*(F.max(c).alias(c) for c in ("parent", "importance", "needed")))
    low = told.where(F.col("importance") < MIN_IMPORTANCE).groupBy("host").agg(F.collect_list(F.struct("path", "parent", "needed")).alias("nodes"))

    @F.pandas_udf("array<long>")
    def without_needed(paths: pd.Series, parents: pd.Series, needed: pd.Series) -> pd.Series:
        return pd.Series([unneeded_nodes(*nodes) for nodes in zip(paths, parents, needed, strict=True)], dtype=object)

    parents = F.transform("nodes", lambda n: F.coalesce(n.parent, F.lit(0)))
    return low.select("host", without_needed("nodes.path", parents, "nodes.needed").alias("paths"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html, ...)``.

    Null and empty pages give an empty text, and whole pages are read at any length.  Pages without a url form one
    site.  Repeated rows give repeated results; other columns are not read.
    """
    ship_package(pages.sparkSession)
    low = materialize(unimportant_nodes(pages), "unimportant_nodes")

    @F.pandas_udf("string")
    def text(sources: pd.Series, paths: pd.Series) -> pd.Series:
        cut = [frozenset(p.tolist()) if p is not None else frozenset() for p in paths]
        return pd.Series([page_text(parse_page(s), c) for s, c in zip(sources, cut, strict=True)], dtype=object)

    named = pages.select("page_id", "url", "html", _host().alias("host")).join(low, "host", "left")
    return named.select("page_id", "url", text("html", "paths").alias("text"))


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages: menus, asides and footers go, and so do a site's templates.

Each page is parsed once into blocks of text. A block remembers the hashes of the containers
around it. A container whose exact content stands on a good share of one host's pages is part of
that site's template, and its blocks are removed. So are elements whose class or id speaks of a
sidebar, an advert, comments and the like, inside articles too. As such names may also stand on
wrappers of the article, each is judged over the pages of all hosts: one that mostly holds the
better part of a page's prose is kept everywhere. Copies of one article count as one page, even with another title or date, so
republished text is not taken for a template; nor is single prose inside an article, which may
repeat freely.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import id_or_none, identified, stored

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not part of the page's prose.
DROPPED = frozenset("script style noscript template head title select textarea button iframe object svg canvas".split())
#: Elements beside the article, and elements that may also wrap the whole page.
BESIDE, WRAPPING = frozenset("nav aside footer menu".split()), frozenset("form dialog header".split())
CONTAINERS = frozenset("div section header ul ol dl table figure details center fieldset".split())
BLOCKS = CONTAINERS | frozenset(
    "html body main article p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption blockquote pre address hr summary legend".split()
)
#: Tags that end an open element of the second set when they start.
CLOSES = {t: {"p"} for t in BLOCKS - {"html", "body", "td", "th"}} | {
    "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "tr", "td", "th"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "body": {"head"},
}
#: An end tag or an implied end never reaches beyond these.
LIMITS = frozenset("article main section div ul ol dl table body html blockquote nav aside footer header form".split())
BESIDE_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog menu menubar".split())
#: Words in a class or id that may name a part as something other than the article.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar widget widgets footer masthead comment "
    "comments disqus respond replies share sharing social related recommended newsletter subscribe subscription signup login search pagination pager commentlist".split()
)
#: Beside one of these, such a word tells how a page is laid out, as in "has-sidebar".
STATES = frozenset("has with without no".split())
PARSED = "page_id long, url string, body long, blocks array<struct<text:string,prose:int,within:array<long>,names:array<long>>>, wide array<long>"


class Block(NamedTuple):
    """A text, its characters outside links, and hashes of the containers around it and of their telling names."""

    text: str
    prose: int
    within: list[int]
    names: list[int]


class Node:
    """An element that is open or closed, with its text pieces and child elements in order."""

    __slots__ = ("tag", "drop", "name", "above", "parts", "prose", "article")

    def __init__(self, tag: str, drop: bool = False, name: int | None = None, above: Node | None = None):
        self.tag, self.drop, self.name, self.above, self.parts = tag, drop, name, above, []
        self.prose, self.article = 0, tag in ("article", "main")


class Tree(HTMLParser):
    """Parses a page leniently: unclosed and stray tags never lose text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.nodes: list[Node] = []

    def beside(self, tag: str, given: dict[str, str]) -> bool:
        """Whether an element's tag or role sets it apart from the article."""
        if tag in ("html", "body", "main", "article"):
            return False
        if tag == "header":
            return not any(n.article for n in self.open)
        role = given.get("role")
        hidden = "hidden" in given or given.get("aria-hidden") == "true"
        return tag in BESIDE or tag in WRAPPING or role in BESIDE_ROLES or role in WRAPPING or hidden

    def settle(self) -> None:
        """Keep what was set apart but holds most of the page's prose, or wraps its article."""
        for node in reversed(self.nodes):
            if node.tag not in DROPPED:
                node.above.article |= node.article
                node.above.prose += 0 if node.tag == "a" else node.prose
        for node in self.nodes:
            if node.drop and node.tag not in DROPPED:
                node.drop = 2 * node.prose <= self.root.prose and (node.tag in BESIDE or not node.article)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in CLOSES.get(tag, ()):
                del self.open[i:]
                break
            if self.open[i].tag in LIMITS:
                break
        given = {k: (v or "").lower() for k, v in attributes}
        node = Node(tag, tag in DROPPED or self.beside(tag, given), named(tag, given), self.open[-1])
        self.open[-1].parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in LIMITS and tag not in LIMITS:
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)
        self.open[-1].prose += len(data.strip())


def number(*parts: str) -> int:
    """A signed 64-bit hash."""
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def named(tag: str, given: dict[str, str]) -> int | None:
    """A hash of the names of a block element that may be no part of the article; numbers in them do not matter.

    Ids of headings and sections often repeat a title. Those of headings are not read; those of sections must hold such names only.
    """
    if tag not in BLOCKS or not ("class" in given or "id" in given):
        return None
    parts = lambda name: {w for w in re.split(r"[^a-z]+", name) if w}
    speaks = lambda name: not NAMES.isdisjoint(parts(name)) and STATES.isdisjoint(parts(name))
    ids = [] if re.fullmatch("h[1-6]", tag) else given.get("id", "").split()
    if tag == "section":
        ids = [w for w in ids if parts(w) <= NAMES]
    words = [w for w in given.get("class", "").split() + ids if speaks(w)]
    return number("named", tag, *(re.sub("[0-9]+", "", w) for w in words)) if words else None


def found(node: Node, tag: str) -> list[Node]:
    """Outermost kept elements with a tag, in page order."""
    out, left = [], [node]
    while left:
        one = left.pop()
        if one.tag == tag and not one.drop:
            out.append(one)
        elif not one.drop:
            left += [p for p in reversed(one.parts) if isinstance(p, Node)]
    return out


def blocks(node: Node) -> list[Block]:
    """An element's blocks in page order."""
    out: list[Block] = []
    line: list[str] = []
    links = linked = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            out.append(Block(text, max(0, len(text) - linked), [], []))
        linked = 0

    # The stack holds what is still to be read; a tuple marks where a block element or a link ends.
    left: list = [node]
    while left:
        one = left.pop()
        if isinstance(one, str):
            line.append(one)
            linked += len(one) if links else 0
        elif isinstance(one, tuple):
            tag, start, name = one
            if tag == "a":
                links -= 1
                continue
            finish()
            around = number(tag, *(b.text for b in out[start:])) if tag in CONTAINERS and len(out) > start else None
            for block in out[start:] if around is not None or name is not None else ():
                block.within.extend([around] if around is not None else [])
                block.names.extend([name] if name is not None else [])
        elif one.tag in ("br", "wbr"):
            line.append(" " if one.tag == "br" else "")
        elif not one.drop:
            if one.tag in BLOCKS:
                finish()
                left.append((one.tag, len(out), one.name))
            elif one.tag == "a":
                links += 1
                left.append(("a", 0, None))
            left += reversed(one.parts)
    finish()
    above = node.above
    while above:
        for block in out if above.name is not None else ():
            block.names.append(above.name)
        above = above.above
    return out


def parse(html: str) -> tuple[int, list[Block], list[int]]:
    """Blocks of a page's articles; without any, of its main part; else of the whole page.

    The number before them is the same for pages that share the container with most of their
    prose. Containers that hold most of it are left out of the blocks' hashes; names that do
    are listed last.
    """
    tree = Tree()
    tree.feed(html)
    tree.close()
    tree.settle()
    roots = found(tree.root, "article") or found(tree.root, "main") or [tree.root]
    parts = [b for root in roots for b in blocks(root)]
    held: Counter[int] = Counter()
    length: Counter[int] = Counter()
    for block in parts:
        for h in {*block.within, *block.names}:
            held[h] += block.prose
            length[h] += 1
    total = sum(b.prose for b in parts)
    most = {h for h, prose in held.items() if 2 * prose > total}
    wide = most & {name for b in parts for name in b.names}
    # Containers with most of the prose lie inside each other; the innermost has the fewest blocks.
    body = min(most - wide, key=lambda h: (length[h], h), default=None)
    if body is None:
        body = number(*(b.text for b in parts))
    return body, [b._replace(within=[h for h in b.within if h not in most]) for b in parts], sorted(wide)


def main_text(pages: DataFrame, many: int = 5, share: float = 0.1) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the article of every page, its blocks joined by line ends.

    A container counts as template once it stands on ``many`` pages of a host whose texts
    differ, and on a ``share`` of all such pages. Templates that make up most of a page's prose
    together lose only their links there. An element named as a sidebar, advert, notice, comment
    or the like goes from any page, unless its name holds most of the prose on over half of the
    pages that use it, or nothing else has prose. Null and empty pages give an empty text; a null url is a host of its own; repeated
    rows are kept each; an empty table gives an empty result; other columns are not read.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parsed = [parse(h) for h in batch["html"]]
            yield pd.DataFrame(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "body": [body for body, _, _ in parsed],
                    "blocks": [[b._asdict() for b in p] for _, p, _ in parsed],
                    "wide": [wide for _, _, wide in parsed],
                }
            )

    whole = pages.select(id_or_none("page_id").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)", 1))
    parsed = whole.mapInPandas(read, PARSED).select(F.monotonically_increasing_id().alias("row"), host.alias("host"), "*")
    parsed = stored(identified(parsed, "page_id"), "pages")
    prose = lambda blocks: F.aggregate(blocks, F.lit(0), lambda n, b: n + b["prose"])
    hashes = lambda rows, column, field: rows.withColumn(column, F.explode(F.array_distinct(F.flatten(F.transform("blocks", lambda b: b[field])))))
    outside = lambda field, removed: lambda b: ~F.arrays_overlap(b[field], F.coalesce(F.col(removed), F.array().cast("array<long>")))

    used = hashes(parsed, "name", "names").select("row", "name", F.array_contains("wide", F.col("name")).cast("int").alias("wide"))
    beside = used.groupBy("name").agg(F.avg("wide").alias("wide")).where("wide <= 0.5").select("name")
    named_so = used.join(beside, "name").groupBy("row").agg(F.collect_set("name").alias("beside"))
    parsed = parsed.join(stored(named_so, "names"), "row", "left").withColumn("article", F.filter("blocks", outside("names", "beside")))
    parsed = parsed.withColumn("blocks", F.when((prose(F.col("article")) > 0) | (prose(F.col("blocks")) == 0), F.col("article")).otherwise(F.col("blocks")))

    around = hashes(parsed, "subtree", "within").select("row", "host", "body", "subtree")
    counts = around.select("host", "subtree", "body").distinct().groupBy("host", "subtree").count()
    # Only hosts with so many pages that the share asks for more than ``many``.
    large = parsed.select("host", "body").distinct().groupBy("host").agg((F.count("*") * share).alias("least")).where(F.col("least") > many)
    often = counts.where(F.col("count") >= many).join(stored(large, "hosts"), "host", "left")
    templates = often.where(F.col("count") >= F.coalesce("least", F.lit(0.0))).select("host", "subtree")
    removed = around.join(templates, ["host", "subtree"]).groupBy("row").agg(F.collect_set("subtree").alias("removed"))
    marked = parsed.join(stored(removed, "templates"), "row", "left")
    own = outside("within", "removed")
    marked = marked.withColumn("kept", F.filter("blocks", own))
    most = 2 * prose(F.col("kept")) < prose(F.col("blocks"))
    kept = F.when(most, F.filter("blocks", lambda b: own(b) | (2 * b["prose"] > F.length(b["text"])))).otherwise(F.col("kept"))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return marked.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))

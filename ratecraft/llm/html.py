"""Main text of web pages, found where most pages of the same host keep it.

Each page scores its containers and votes for the best one's generalised path.
Spark counts the votes per host, and every page is then read again at its
host's winning paths.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratecraft.llm.tables import read, stored
from ratecraft.session import ship_package

#: A path is used on a host if at least this share of its voting pages chose it.
LEAST_SHARE = 0.1
#: A longer path is replaced by its digest; bounds memory on pages that nest without end.
PATH_CHARS = 400

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"'<]|\"[^\"<]*\"|'[^'<]*'"
    # A value may hold "<" if its closing quote ends the attribute; else the quote was left open.
    r"|(?<==)\"[^\"<]*<[^\"]*\"(?=[\s/>])|(?<==)'[^'<]*<[^']*'(?=[\s/>]))*+)>"
    r"|</?[a-z!?][^><]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr label".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset("html body div section article main td center".split())
_EXCLUDED = frozenset("nav footer aside button dialog menu head".split())
#: Words in a class, id or role that mark something other than the article.
_OTHER = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|notice|consent|popup|modal|newsletter|subscribe|"
    r"sidebar|complementary|menu|nav|navbar|navigation|breadcrumbs?|footer|contentinfo|share|sharing|social|related|"
    r"recommended|widget|toolbar|pagination|pager|login|signup|alert|dialog|search)(?:$|[^a-z])", re.I)
_COMMENTS = re.compile(r"(?:^|[^a-z])(?:comments?(?:list|area|form|section|box|thread|wrap|wrapper|container)?|repl(?:y|ies)|disqus)(?:$|[^a-z])", re.I)
_HEADER = re.compile(r"(?:^|[^a-z])(?:header|masthead)(?:$|[^a-z])", re.I)
#: A whole class, id or role that names the article; on such elements only a whole one of the words above excludes.
_NAMED_ARTICLE = frozenset("article post entry story content main".split())
_ARTICLE = re.compile(r"(?:^|[^a-z])(?:article|post|entry|story|content|main)(?:$|[^a-z])", re.I)


class Node(NamedTuple):
    """An open or closed element."""

    tag: str
    path: str  # tag.class steps from the root, digits generalised
    parent: int  # the node around it
    excluded: bool  # it or a node around it is not part of an article
    doubtful: int  # the nearest node, itself included, that is part of an article only if it holds most text; else 0
    article: bool  # it or a node around it looks like an article


def is_other(tag: str, marks: str) -> bool:
    """Whether the class, id and role of an element mark something other than the article."""
    if tag in ("html", "body") or not (_OTHER.search(marks) or _COMMENTS.search(marks)):
        return False
    names = marks.lower().split()
    if tag in ("article", "main") or not _NAMED_ARTICLE.isdisjoint(names):
        return any(name.isalpha() and (_OTHER.fullmatch(name) or _COMMENTS.fullmatch(name)) for name in names)
    return True


def marks_of(named: dict[str, str]) -> str:
    """The class, id and role of an element."""
    return " ".join(named[k] for k in ("class", "id", "role") if k in named)


def blocks_of(html: str, marked: bool = False) -> tuple[list[Node], list[tuple[int, str, int]]]:
    """Elements of a page, and its text blocks as (node, text, characters in links).

    A form, or an element marked both as article and as something else, counts
    only if it holds most of the text. ``marked`` includes all elements whose
    class, id or role marks something other than the article.
    """
    nodes, stack, open_tags = [Node("", "", -1, False, 0, False)], [0], defaultdict(int)
    blocks, parts, linked, owner = [], [], 0, 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append((owner, text, min(linked, len(text))))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked, owner
        if text and not nodes[stack[-1]].excluded:
            owner = owner if parts else stack[-1]
            parts.append(text)
            linked += len(text) if in_link else 0

    def pop(tag: str) -> None:
        while stack[-1]:
            gone = nodes[stack.pop()].tag
            open_tags[gone] -= 1
            if gone == tag:
                break

    in_link, at = False, 0
    for token in _TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag, attributes = tag.lower(), token["attributes"]
        named = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes and not token["close"] else {}
        marks = marks_of(named)
        other = bool(marks) and not marked and is_other(tag, marks)
        inline = tag in _INLINE
        if inline and not other and not open_tags[tag]:
            in_link = not token["close"] if tag == "a" else in_link
            continue
        if not inline:
            flush()
        if token["close"]:
            if open_tags[tag]:
                pop(tag)
            continue
        if tag in _VOID:
            continue
        if not inline and open_tags["p"]:
            pop("p")  # a new block ends a paragraph
        if tag in ("li", "td", "th", "tr", "dt", "dd", "option") and nodes[stack[-1]].tag == tag:
            pop(tag)
        around = nodes[stack[-1]]
        named_article = bool(marks and _ARTICLE.search(marks))
        article = around.article or tag in ("article", "main") or named_article
        doubtful = tag == "form" and not other or other and not inline and named_article and not _COMMENTS.search(marks)
        excluded = (around.excluded or tag in _EXCLUDED or other and not doubtful
                    or not around.article and (tag == "header" or bool(marks and _HEADER.search(marks))))
        step = tag + "".join("." + c for c in sorted(re.sub("[0-9]+", "#", named.get("class", "")).lower().split())[:2])
        path = f"{around.path}>{step}" if tag in _CONTAINERS else around.path
        if len(path) > PATH_CHARS:
            path = hashlib.sha256(path.encode("utf-8", "replace")).hexdigest()
        nodes.append(Node(tag, path, stack[-1], excluded, len(nodes) if doubtful else around.doubtful, article))
        stack.append(len(nodes) - 1)
        open_tags[tag] += 1
    add(html[at:])
    flush()
    return nodes, without_minor_parts(nodes, blocks)


def without_minor_parts(nodes: list[Node], blocks: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The blocks outside doubtful elements, and those in doubtful ones with more unlinked text than is kept elsewhere."""
    direct: dict[int, int] = defaultdict(int)
    for node, text, links in blocks:
        direct[nodes[node].doubtful] += len(text) - links
    if not direct.keys() - {0}:
        return blocks
    whole: dict[int, int] = defaultdict(int)
    for k, size in direct.items():
        while k:
            whole[k] += size
            k = nodes[nodes[k].parent].doubtful
    kept, size = {0}, direct[0]
    for k in sorted(whole, key=lambda k: (-whole[k], k)):  # elements before those inside them
        if nodes[nodes[k].parent].doubtful in kept and whole[k] > size:
            kept.add(k)
            size += direct[k]
    return [block for block in blocks if nodes[block[0]].doubtful in kept]


def container_scores(nodes: list[Node], blocks: list[tuple[int, str, int]]) -> dict[int, float]:
    """Text outside links per container: all of its own, half of a container's directly inside it."""
    scores: dict[int, float] = defaultdict(float)
    for node, text, links in blocks:
        gain = len(text) - 2 * links
        for factor in (1.0, 0.5):
            while node > 0 and nodes[node].tag not in _CONTAINERS:
                node = nodes[node].parent
            if node <= 0:
                break
            scores[node] += gain * factor * (2 if nodes[node].tag in ("article", "main") else 1)
            node = nodes[node].parent
    return scores


def widened(nodes: list[Node], blocks: list[tuple[int, str, int]], best: int) -> int:
    """The widest container around ``best`` whose further text is mostly outside links.

    An article may be split over several containers. The search ends at an
    article or main element, and below the page's body.
    """
    size, linked = [0] * len(nodes), [0] * len(nodes)
    for node, text, links in blocks:
        size[node] += len(text)
        linked[node] += links
    for k in range(len(nodes) - 1, 0, -1):
        size[nodes[k].parent] += size[k]
        linked[nodes[k].parent] += linked[k]
    at = best
    while nodes[at].tag not in ("article", "main", "html", "body") and (at := nodes[at].parent) > 0 and nodes[at].tag not in ("html", "body"):
        further, links = size[at] - size[best], linked[at] - linked[best]
        if 2 * links > further:
            break
        if further and nodes[at].tag in _CONTAINERS:
            best = at
    return best


def best_path(html: str) -> tuple[str, float] | None:
    """The generalised path of a page's best container, and its score."""
    nodes, blocks = blocks_of(html)
    scores = container_scores(nodes, blocks)
    if not scores:
        return None
    best = max(scores, key=lambda k: (scores[k], -k))
    return nodes[widened(nodes, blocks, best)].path, scores[best]


def text_at(html: str, paths: list[str]) -> str:
    """The text of all containers at the first of ``paths`` that has text; else at the page's own best one.

    A page without any other text is searched in the elements marked as something else too.
    """
    nodes, blocks = blocks_of(html)
    if not blocks:
        nodes, blocks = blocks_of(html, marked=True)
    scores = container_scores(nodes, blocks)
    own = [nodes[widened(nodes, blocks, max(scores, key=lambda k: (scores[k], -k)))].path] if scores else []
    for path in [*paths, *own]:
        inside = [bool(path) and n.path == path and n.tag in _CONTAINERS for n in nodes]
        for k, node in enumerate(nodes[1:], 1):
            inside[k] = inside[k] or inside[node.parent]
        if found := [text for node, text, _ in blocks if inside[node]]:
            return " ".join(found)
    return " ".join(text for _, text, _ in blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html): page_id, url, text, n_chars.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space in page order. Null and empty
    pages have an empty text; pages without a host vote together; repeated rows
    are extracted each; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], list[float]] = defaultdict(lambda: [0, 0.0])
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                if found := best_path(html.as_py()):
                    votes[host, found[0]][0] += 1
                    votes[host, found[0]][1] += found[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()),
                 pa.array([int(v[0]) for v in votes.values()], pa.int64()), pa.array([v[1] for v in votes.values()], pa.float64())],
                ["host", "path", "votes", "score"])

    counted = rows.select("host", "html").mapInArrow(vote, "host string, path string, votes long, score double")
    counted = counted.groupBy("host", "path").agg(F.sum("votes").alias("votes"), F.sum("score").alias("score"))
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy("host"))
    # At most 1 / LEAST_SHARE paths of a host remain.
    ranked = F.transform(F.reverse(F.array_sort(F.collect_list(F.struct("votes", "score", "path")))), lambda x: x["path"])
    winners = counted.withColumn("share", share).filter(F.col("share") >= LEAST_SHARE).groupBy("host").agg(ranked.alias("paths"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_at(html.as_py(), paths.as_py() or []) for html, paths in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    # Written first, so that Spark plans this join by the table's true size.
    joined = rows.join(stored(winners, "host_paths"), "host", "left").select("page_id", "url", "html", "paths")
    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read(spark, folder, "pages"))

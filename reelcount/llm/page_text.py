"""Main text of web pages by a vote of each host's pages.

Pages of one host mostly share a template.  On every page the containers are
scored by the text they hold outside links, and the best one gives its page's
vote to its path: the tags and classes around it with numbers generalised
(``body/div.post.N``), as a digest.  Spark counts the votes per host; then every page is
read again with its host's winning path.  A page on which a single bad guess
would have won is corrected by its neighbours.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcount.llm.tables import stored

#: A tag; only a quote after an equals sign opens a value that may hold ">".
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements whose content is never text.
_RAW = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "title", "object"}
#: Elements that structure a page; only these are part of a path.
_CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td",
               "th", "ul", "ol", "dl", "nav", "header", "footer", "aside", "form", "figure",
               "blockquote", "head", "center", "details", "dialog", "menu", "fieldset"}
_BLOCKS = _CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "hr",
                         "figcaption", "address", "summary", "caption", "option", "legend"}
#: Elements beside the article, by tag or by a word of their class, id or role.
_BESIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head", "button", "select"}
_BESIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor",
                 "sponsored", "promo", "banner", "nav", "navbar", "navigation", "menu", "breadcrumb",
                 "breadcrumbs", "header", "footer", "sidebar", "aside", "comment", "comments",
                 "disqus", "reply", "replies", "respond", "cookie", "cookies", "consent", "notice",
                 "newsletter", "subscribe", "signup", "share", "sharing", "social", "related",
                 "popup", "modal", "pagination", "search", "login", "complementary", "contentinfo"}
#: Within an article these belong to it: its own header, or a section on some search.
_OWN = {"header", "banner", "search"}


class Container:
    """An element that structures the page, with a digest of the path to it."""

    __slots__ = ("number", "parent", "tag", "path", "depth", "beside", "article")

    def __init__(self, number: int, parent: Container | None, tag: str, words: list[str]):
        self.number, self.parent, self.tag = number, parent, tag
        name = ".".join([tag, *(re.sub(r"\d+", "N", w) for w in words if w)])
        above = parent.path if parent else ""
        self.path = hashlib.blake2b(f"{above}/{name}".encode("utf-8", "replace"), digest_size=8).hexdigest()
        self.depth = parent.depth + 1 if parent else 1
        inside = parent is not None and parent.article is not None
        self.article = self if tag in ("article", "main") else parent.article if parent else None
        found = {tag} & _BESIDE | _BESIDE_WORDS.intersection(words)
        self.beside = bool(found - _OWN if inside else found) or (parent is not None and parent.beside)


class Block:
    """A run of text, the innermost container around it, and how much of it is in links."""

    __slots__ = ("within", "text", "linked", "beside")

    def __init__(self, within: Container | None, text: str, linked: int):
        self.within, self.text, self.linked = within, text, linked
        self.beside = within is not None and within.beside


def page_blocks(page: str) -> tuple[list[Block], list[Container]]:
    """The page's text in order, cut at block elements, references decoded; and its containers.

    The page is read once from left to right.  Elements left open end with
    their container; a tag that never ends is text.
    """
    blocks: list[Block] = []
    containers: list[Container] = []
    stack: list[Container] = []
    is_open: Counter = Counter()
    text: list[str] = []
    linked = links = start = at = 0

    def close_block() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split()) if text else ""
        if joined:
            blocks.append(Block(stack[-1] if stack else None, joined, linked))
        text.clear()
        linked = 0

    while True:
        opened = page.find("<", at)
        tag, end = None, len(page)
        if opened >= 0:
            if page.startswith("<!--", opened):
                end = page.find("-->", opened + 4) + 3
                end = end if end > 2 else len(page)
            elif page[opened + 1:opened + 2] in ("!", "?"):
                end = page.find(">", opened) + 1
            elif re.match(r"/?[a-zA-Z]", page[opened + 1:opened + 3]):
                tag = _TAG.match(page, opened)
                end = tag.end() if tag else 0
            else:
                at = opened + 1
                continue
        piece = page[start:opened] if opened >= 0 and end else page[start:]
        if piece:
            text.append(piece)
            linked += len(piece) if links else 0
        if opened < 0 or not end:
            break
        start = at = end
        if not tag:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if name in _RAW and not closing:
            raw_end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            start = at = raw_end.end() if raw_end else len(page)
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            text.append(" ")
        elif name in _BLOCKS or name in _BESIDE:
            close_block()
            if closing:
                links = 0
                if is_open[name]:
                    while True:
                        last = stack.pop()
                        is_open[last.tag] -= 1
                        if last.tag == name:
                            break
            elif name in _CONTAINERS or name in _BESIDE:
                words = [w for m in _NAMES.finditer(tag[3])
                         for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower())]
                stack.append(Container(len(containers), stack[-1] if stack else None, name, words))
                containers.append(stack[-1])
                is_open[name] += 1
            else:
                links = 0
    close_block()
    return blocks, containers


def best_container(blocks: list[Block], containers: list[Container]) -> Container | None:
    """The container that holds the article, or None without any text in one."""
    scores: dict[int, float] = {}
    size, linked = [0] * len(containers), [0] * len(containers)
    for block in blocks:
        if block.beside or block.within is None:
            continue
        size[block.within.number] += len(block.text)
        linked[block.within.number] += block.linked
        value, around = max(len(block.text) - 2 * block.linked, 0), block.within
        for back in range(3):
            scores[around.number] = scores.get(around.number, 0) + value / (1 << back)
            around = around.parent
            if around is None:
                break
    if not scores:
        return None
    best = containers[max(scores, key=lambda n: (scores[n], containers[n].depth))]
    # An article or main element around the best container marks the whole text.
    if best.article is not None:
        return best.article
    for c in reversed(containers):
        if c.parent is not None:
            size[c.parent.number] += size[c.number]
            linked[c.parent.number] += linked[c.number]
    # Without one, the article goes as far as what surrounds the container is text, not links.
    inner = best
    while inner.parent is not None:
        outer = inner.parent
        more = size[outer.number] - size[inner.number]
        if more and 2 * (linked[outer.number] - linked[inner.number]) >= more:
            break
        best, inner = outer if more else best, outer
    return best


def text_in(blocks: list[Block], containers: list[Container], paths: list[str]) -> str:
    """Text of the first of the paths that the page has, or of its own best container."""
    own = best_container(blocks, containers)
    for path in [*paths, own.path if own else None]:
        inside = []
        for c in containers:
            inside.append(c.path == path or (c.parent is not None and inside[c.parent.number]))
        chosen = [b.text for b in blocks if not b.beside and b.within is not None
                  and inside[b.within.number]]
        if chosen:
            return "\n".join(chosen)
    return "\n".join(b.text for b in blocks if not b.beside)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
              html_col: str = "html", most_paths: int = 5) -> DataFrame:
    """The article text of every page.

    Returns ``id_col``, ``url_col``, ``text`` (blocks joined by a newline,
    white space within a block made single spaces; empty if there is none)
    and ``n_chars``.  NULL pages are empty.  Pages without a URL vote together.
    ``most_paths`` is how many of a host's templates, by votes, are tried
    before a page's own best container.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url_col), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1),
                      F.lit(""))
    read = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"),
                        host.alias("host"), F.col(html_col).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = (best_container(*page_blocks(p or "")) for p in batch.column(1).to_pylist())
            paths = [c.path if c else None for c in best]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())],
                                             ["host", "path"])

    votes = (read.select("host", "html").mapInArrow(vote, "host string, path string")
             .where(F.col("path").isNotNull()).groupBy("host", "path")
             .agg(F.count(F.lit(1)).alias("votes")))
    ranked = votes.withColumn("rank", F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("votes"), "path"))).where(F.col("rank") <= most_paths)
    winners = stored(ranked.groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("rank", "path"))).alias("_r"))
        .select("host", F.col("_r.path").alias("paths")), "paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_in(*page_blocks(p or ""), paths or []) for p, paths in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                ["_id", "_url", "text", "n_chars"])

    kind = read.schema["_id"].dataType.simpleString()
    out = (read.join(winners, "host", "left").select("_id", "_url", "html", "paths")
           .mapInArrow(extract, f"_id {kind}, _url string, text string, n_chars long"))
    return out.select(F.col("_id").alias(id_col), F.col("_url").alias(url_col), "text", "n_chars")

"""Main text of web pages.

Markup decides where it can: the text of a page's article, without the menus, notices, adverts and comments that tags,
roles and class names tell. Of several articles, and of articles inside others, the one that holds most of the text is the
page's. On pages whose markup doesn't tell the article, long word runs that other pages of the same host repeat are taken
for boilerplate, unless they make up nearly all of the page: then both pages carry the same article, and it stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverwatch.llm.frames import compute, keep, pack, values
from riverwatch.llm.text_arrays import NOT_SPACE, SubstringHash, owners, sequence_hash, utf8, word_bounds

# Words that a run must have to count as boilerplate when other pages repeat it.
RUN_WORDS = 10
# Share of its words that a page must have for itself; with fewer, it repeats another page's article.
OWN_SHARE = 0.1

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PART = re.compile(r"[a-z]+")
# Elements whose content is no markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
           "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html",
           "legend", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
           "thead", "tr", "ul"}
# Elements that never belong to the article, and words in class names, ids and roles that tell the same.
_ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "svg", "head", "audio", "video",
          "canvas", "object"}
_ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
                "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer",
                "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
                "pagination", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor",
                "sponsored", "subscribe", "toolbar", "widget"}
# Words that may follow those in one name: an ad-box is an advert too.
_BOX_NAMES = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "icons", "inner",
              "item", "items", "left", "links", "list", "posts", "right", "section", "site", "slot", "top", "unit", "wrap",
              "wrapper"}
# First words of names that tell what an element has or lacks, not what it is: has-sidebar, no-ads.
_TELLING = {"has", "have", "hide", "is", "no", "not", "show", "with", "without"}
# Comments are often articles themselves, so an article among them isn't the page's.
_COMMENT_NAMES = {"comment", "comments", "disqus"}
# Share of the text that articles must hold for the rest of the page to count as surroundings.
_ARTICLE_SHARE = 0.25

# How surely an element lies outside the article: not at all, by a name that an article in it refutes, or in any case.
_INSIDE, _NAMED, _OUTSIDE = range(3)


def _named(value: str) -> int:
    """Whether class names, an id or a role tell that an element lies outside the article.

    The last word of a name that isn't just a box's tells: a page-footer is a footer, a footer-free page is none.
    """
    found = _INSIDE
    for name in value.split():
        parts = _NAME_PART.findall(name)
        while len(parts) > 1 and parts[-1] in _BOX_NAMES:
            parts.pop()
        if parts and parts[-1] in _ASIDE_NAMES and parts[0] not in _TELLING:
            found = max(found, _OUTSIDE if parts[-1] in _COMMENT_NAMES else _NAMED)
    return found


def _role(tag: str, attributes: str) -> tuple[int, bool]:
    """How surely an element lies outside the article, and whether it may be the article."""
    aside, article = _OUTSIDE * (tag in _ASIDE), tag in ("article", "main")
    if attributes and tag not in ("body", "html"):
        for name, a, b, c in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), (a or b or c).lower()
            if name in ("class", "id", "role"):
                aside = max(aside, _named(value))
                article |= name == "role" and value == "main"
            elif name == "itemprop":
                article |= value == "articlebody"
            elif name == "style":
                aside = max(aside, _OUTSIDE * ("display:none" in value.replace(" ", "")))
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                aside = _OUTSIDE
    return aside, article


class _Element(NamedTuple):
    name: str
    outside: int
    region: int  # number of the innermost article around it, 0 for none
    header: bool  # in a header inside an article, where only headlines count


class _Regions:
    """Text blocks of a page by the article that they stand in; number 0 is the page around all articles."""

    def __init__(self):
        self.parent, self.doubted = [0], [False]
        self.blocks: list[tuple[int, str, bool]] = []  # region, text, whether it is a headline

    def add(self, parent: int, doubted: bool) -> int:
        self.parent.append(parent)
        self.doubted.append(doubted or self.doubted[parent])
        return len(self.parent) - 1

    def body(self) -> tuple[list[str], bool]:
        """Blocks of the article with most of the text, or of the whole page if articles hold little of it (then true)."""
        own = [0] * len(self.parent)
        for region, text, _ in self.blocks:
            own[region] += len(text)
        total, largest = own[:], [0] * len(own)
        for k in range(len(own) - 1, 0, -1):
            above = self.parent[k]
            if self.doubted[k] == self.doubted[above]:
                total[above] += total[k]
                if total[k] >= total[largest[above]] or not largest[above]:
                    largest[above] = k
        within, top = total[0] - own[0], 0
        if within < _ARTICLE_SHARE * total[0] or not total[0]:
            # Names may have told wrongly that an article lies outside.
            top = max((k for k in range(len(own)) if self.doubted[k]), key=lambda k: total[k], default=0)
            if not top or total[top] < max(1, _ARTICLE_SHARE * (total[0] + total[top])):
                return [text for region, text, _ in self.blocks if not self.doubted[region]], True
        passed = set()
        # Into the article with most of the text, unless others beside it hold more than half as much.
        while largest[top]:
            most, articles = total[largest[top]], total[top] - own[top]
            if 2 * most < (total[top] if top else within) or 3 * most < 2 * articles:
                break
            passed.add(top)
            top = largest[top]
        # Articles inside one that has most of its text itself are teasers of others.
        alone = top > 0 and 2 * own[top] >= total[top]
        chosen = [k == top for k in range(len(own))]
        for k in range(top + 1, len(own)):
            chosen[k] = not alone and chosen[self.parent[k]] and self.doubted[k] == self.doubted[top]
        chosen[0] = False
        headed = any(chosen[region] and headline for region, _, headline in self.blocks)
        return [text for region, text, headline in self.blocks
                if chosen[region] or headline and not headed and region and region in passed], False


def page_blocks(page: str) -> tuple[list[str], bool]:
    """Text blocks of a page's article, or of the whole page if no markup tells the article (then true).

    The headline of an article may stand in a header of its own or just before it. The page is read once from start to
    end, however deeply its elements are nested.
    """
    regions, pieces = _Regions(), []
    # Open elements that matter, and how many of them have each name.
    stack, opened = [_Element("", _INSIDE, 0, False)], Counter()
    at, headline = 0, False

    def close() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                regions.blocks.append((stack[-1].region, text, headline))

    while at < len(page):
        tag = _TAG.search(page, at)
        if not stack[-1].outside:
            pieces.append(page[at:tag.start() if tag else len(page)])
        if tag is None:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in _BLOCKS:
            close()
            headline = name == "h1" and not tag[1]
            if stack[-1].name == "p" and not (tag[1] and name == "p"):
                opened[stack.pop().name] -= 1
        elif name == "br":
            pieces.append(" ")
        if tag[1]:
            if opened[name]:
                close()
                while True:
                    last = stack.pop().name
                    opened[last] -= 1
                    if last == name:
                        break
        elif name in _RAW:
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
        elif name not in _VOID and not tag[3].endswith("/"):
            aside, article = _role(name, tag[3])
            if aside or article or name in _BLOCKS or opened[name]:
                _, outside, region, header = stack[-1]
                if aside != outside or article:
                    close()
                header = header and not aside or name == "header" and region > 0 and not outside
                if header and name in ("h1", "h2"):
                    outside, header = _INSIDE, False
                elif article and max(outside, aside) < _OUTSIDE:
                    region, outside = regions.add(region, max(outside, aside) == _NAMED), _INSIDE
                else:
                    outside = max(outside, aside)
                stack.append(_Element(name, outside, region, header))
                opened[name] += 1
    close()
    return regions.body()


def _extract(batch: pa.RecordBatch, column: str) -> list[pa.Array]:
    pages = [page_blocks(page or "") for page in values(batch, column).to_pylist()]
    return [pa.array([blocks for blocks, _ in pages], pa.list_(pa.string())), pa.array([open_ for _, open_ in pages], pa.bool_())]


def _runs(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of words in each text, and the text's index."""
    data, offsets = utf8(column)
    starts, ends, first = word_bounds(data, offsets, NOT_SPACE)
    runs = sequence_hash(SubstringHash(data).of(starts, ends), words)
    owner = owners(first)[:len(runs)]
    inside = np.arange(len(runs)) + words <= first[owner + 1]
    return np.where(inside, runs, np.uint64(0)), owner


def _windows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, owner = _runs(batch.column("text"), words)
        rows = np.unique(np.stack([owner.astype(np.uint64), runs]), axis=1) if len(runs) else np.empty((2, 0), np.uint64)
        rows = rows[:, rows[1] != 0]
        yield pa.RecordBatch.from_arrays(
            [batch.column("nr").take(pa.array(rows[0].astype(np.int64))),
             batch.column("host").take(pa.array(rows[0].astype(np.int64))), pa.array(rows[1].view(np.int64))],
            names=["nr", "host", "run"])


def _own_text(blocks: list[str], repeated: set[int], words: int) -> list[str]:
    """Blocks without the words that lie in repeated runs, or as they are if hardly a word would be left."""
    runs, _ = _runs(pa.array([" ".join(blocks)]), words)
    kept = np.ones(len(runs) + words, bool)
    for k in np.flatnonzero(np.isin(runs.view(np.int64), list(repeated))):
        kept[k:k + words] = False
    if kept[:len(runs) + words - 1].mean() < OWN_SHARE:
        return blocks
    rest, at = [], 0
    for block in blocks:
        own = block.split()
        rest.append(" ".join(w for w, k in zip(own, kept[at:at + len(own)], strict=False) if k))
        at += len(own)
    return [text for text in rest if text]


def main_text(pages: DataFrame, page: str = "html", url: str = "url", words: int = RUN_WORDS) -> DataFrame:
    """The main text of every page: the whole pages in column `row`, and `text`.

    Character references are decoded, white space inside a block becomes one blank, and blocks are joined by a line
    break. A null or empty page, or one without text of its own, has an empty text. Unclosed elements and pages cut
    short are read as far as they go. Pages without a host in their `url` are compared with each other.

    Runs of `words` words are counted per host by hash, so a host with most of the pages is spread over all tasks.
    """
    parsed = keep(compute(pack(pages), lambda batch: _extract(batch, page), "blocks array<string>, open boolean")
                  .withColumn("nr", F.monotonically_increasing_id()))
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"row.{url}"), r"^\w+://([^/?#]+)", 1)), F.lit(""))
    loose = parsed.where("open and size(blocks) > 0")
    runs = (loose.select("nr", host.alias("host"), F.array_join("blocks", " ").alias("text"))
            .mapInArrow(lambda batches: _windows(batches, words), "nr long, host string, run long"))
    common = runs.groupBy("host", "run").count().where("count > 1").select("host", "run")
    repeated = runs.join(common, ["host", "run"]).groupBy("nr").agg(F.collect_set("run").alias("runs"))

    def own(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(["\n".join(_own_text(blocks, set(runs or []), words)) for blocks, runs in zip(
            batch.column("blocks").to_pylist(), batch.column("runs").to_pylist(), strict=True)], pa.string())]

    rest = compute(loose.join(repeated, "nr", "left").select("row", "blocks", "runs"), own, "text string")
    return (parsed.where("not open or size(blocks) = 0").select("row", F.array_join("blocks", "\n").alias("text"))
            .union(rest))

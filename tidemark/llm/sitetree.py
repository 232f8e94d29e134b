"""Main text of web pages with a style tree per site.

The DOMs of a site's pages are merged: elements with the same path of tags and
classes become one node of the tree. A node whose content or make-up differs from
page to page carries information, one that repeats is part of the template; the
entropy over the pages measures this. Branches of low importance are removed from
each page. Beside an article, so are branches that consist of the same elements on
every page, like menus, adverts and footers, whatever they say. Branches that name
themselves as navigation, footer, advert or form go without being measured.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import keep
from tidemark.session import read_table

# A comment, an element whose content is no markup, a tag, or a declaration.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe|template|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?>"[^"]*"|'[^']*'|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr td th".split())
#: Elements that hold the main text whatever they are called.
MAIN = {"html", "body", "main", "article"}
#: Elements, and words in class, id or role, that mark what is not main text.
NOISE = set("aside button canvas dialog footer form head menu nav object select".split())
NOISE_WORDS = set("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
                  "contentinfo cookie cookies dialog disqus footer login menu modal nav navbar navigation newsletter notice "
                  "pager pagination popup promo promotion related search share sharing sidebar signup social sponsor sponsored "
                  "subscribe".split())
#: These mark a site's header, but the heading of an article within one.
HEADER = {"header", "masthead"}
#: Containers that may be removed from within an article for repeating on many pages; text elements stay there.
CONTAINERS = set("center details div dl figure ol section table ul".split())
#: These may be removed beside an article for being built alike on every page; headings and paragraphs stay there.
BRANCHES = CONTAINERS | set("aside footer form header menu nav".split())


STYLES = pa.list_(pa.struct([("path", pa.string()), ("content", pa.int64()), ("form", pa.int64()), ("parts", pa.int64())]))


class Element(NamedTuple):
    path: str
    parent: int
    start: int  # where its content begins in the page
    noise: bool
    judged: bool  # whether the style tree decides about it
    beside: bool  # whether it may go for its parts alone, if the page has an article
    tag: str


def parse(page: str, named: bool = True) -> tuple[list[Element], list[int], list[tuple[int, str | None]]]:
    """Elements, where each ends, and the text parts as (element, text); None as text ends a block.

    Unless ``named``, no element counts as noise for its tag or names.
    """
    elements = [Element("", -1, 0, False, False, False, "")]
    ends, parts, stack, at = [len(page)], [], [0], 0

    def close(depth: int, end: int) -> None:
        for element in stack[depth:]:
            ends[element] = end
        del stack[depth:]

    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append((stack[-1], page[at:token.start()]))
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag not in INLINE:
            parts.append((0, None))
        elif tag in ("br", "td", "th"):
            parts.append((stack[-1], " "))
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                own = elements[stack[depth]].tag
                if own == tag:
                    close(depth, token.start())
                    break
                if tag in INLINE and own not in INLINE:
                    break
        elif tag not in VOID:
            if tag not in INLINE:  # a paragraph ends where the next block begins
                for depth in range(len(stack) - 1, 0, -1):
                    own = elements[stack[depth]].tag
                    if own == "p" or own == tag == "li":
                        close(depth, token.start())
                        break
                    if own not in INLINE:
                        break
            names = " ".join(m[1].strip("\"'") for m in NAMES.finditer(token[4])).lower() if token[4] else ""
            words = {tag, *re.split(r"[^a-z]+", names)}
            above = elements[stack[-1]]
            inside = above.path.find("/article") >= 0 or above.path.find("/main") >= 0
            noise = named and tag not in MAIN and (tag in NOISE or not NOISE_WORDS.isdisjoint(words) or (not inside and not HEADER.isdisjoint(words)))
            judged = tag not in MAIN and tag not in INLINE and (not inside or tag in CONTAINERS)
            # Numbers in names count the elements of a page, so they do not tell styles apart.
            path = f"{above.path}/{tag}" + (f".{re.sub(r'[0-9]+', '', names)}" if names else "")
            stack.append(len(elements))
            elements.append(Element(path, stack[-2], token.end(), noise, judged, not inside and tag in BRANCHES, tag))
            ends.append(len(page))
    if at < len(page):
        parts.append((stack[-1], page[at:]))
    return elements, ends, parts


def removed(elements: list[Element], ends: list[int], low: set[str], alike: set[str]) -> list[bool]:
    """Whether each element lies in a branch without main text. A branch that holds an article stays.

    Styles in ``low`` have low importance; those in ``alike`` have the same parts on every page.
    """
    articles = [e.start for e in elements if e.tag in ("article", "main")]
    out = [False]
    for element, end in zip(elements[1:], ends[1:]):
        drop = element.noise or (element.judged and element.path in low) or bool(articles and element.beside and element.path in alike)
        out.append(out[element.parent] or (drop and not any(element.start < at < end for at in articles)))
    return out


def main_text(page: str, low: set[str], alike: set[str] = frozenset(), named: bool = True) -> str:
    """Blocks of the page outside removed branches, one per line."""
    elements, ends, parts = parse(page, named)
    gone = removed(elements, ends, low, alike)
    blocks: list[list[str]] = [[]]
    for element, text in parts:
        if text is None:
            blocks.append([])
        elif not gone[element]:
            blocks[-1].append(text)
    return "\n".join(text for block in blocks if block and (text := " ".join(html.unescape("".join(block)).split())))


def styles(page: str, named: bool = True) -> dict[str, tuple[int, int, int]]:
    """Hashes of the content, the make-up and the kinds of parts of each style outside branches that name themselves."""
    elements, ends, _ = parse(page, named)
    gone = removed(elements, ends, set(), set())
    out: dict[str, tuple[int, int, int]] = {}
    for i, element in enumerate(elements):
        if element.tag not in INLINE and not gone[i] and i:
            content, form, parts = out.get(element.path, (0, 0, 0))
            inner = page[element.start:ends[i]]
            tags = re.findall(r"<\w+", inner)
            # A menu with more entries still has the same kinds of parts.
            out[element.path] = (crc32(inner.encode(), content), crc32("".join(tags).encode(), form),
                                 parts or crc32("".join(sorted(set(tags))).encode()))
    return out


def style_importance(pages: DataFrame, site: str = "site", content_weight: float = 0.7, named: bool = True) -> DataFrame:
    """``importance`` and ``variety`` from 0 to 1 of each ``path`` of each site, with the number of different ``pages`` that have it.

    Captures with the same html are one page, or a page captured often would look like a template.
    Importance is the entropy over the pages of a node's content and make-up, as a
    share of the most that so many pages can have; variety is that of the kinds of
    elements in it. One page alone gives 1.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"path": path, "content": content, "form": form, "parts": parts}
                      for path, (content, form, parts) in styles(page.as_py() or "", named).items()]
                     for page in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], batch[2], pa.array(found, STYLES)], [site, "page", "styles"])

    different = (pages.select(site, "html", F.xxhash64(F.coalesce("html", F.lit(""))).alias("page"))
                 .mapInArrow(scan, f"`{site}` string, page long, styles array<struct<path:string,content:bigint,form:bigint,parts:bigint>>")
                 .dropDuplicates([site, "page"]))
    variants = (different.select(site, F.explode("styles").alias("style"))
                .select(site, "style.path", F.posexplode(F.array("style.content", "style.form", "style.parts")).alias("kind", "seen"))
                .groupBy(site, "path", "kind", "seen").agg(F.count("*").alias("n")))
    count = F.sum("n")
    entropy = F.when(count > 1, 1 - F.sum(F.col("n") * F.log("n")) / (count * F.log(count))).otherwise(1.0)
    weight = F.element_at(F.array(*map(F.lit, (content_weight, 1 - content_weight, 0.0))), F.col("kind") + 1)
    return (variants.groupBy(site, "path", "kind").agg(count.alias("pages"), entropy.alias("entropy"))
            .groupBy(site, "path").agg(F.max("pages").alias("pages"), F.sum(F.col("entropy") * weight).alias("importance"),
                                       F.max(F.when(F.col("kind") == 2, F.col("entropy"))).alias("variety")))


def extract(pages: DataFrame, threshold: float = 0.3, fewest_pages: int = 5, named: bool = True) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): ``page_id``, ``url`` and ``text``, empty if there is none.

    A style is judged once ``fewest_pages`` pages of its site have it. Unless
    ``named``, the style tree alone decides, whatever branches call themselves. A null html
    is empty; pages with a null URL form one site. Repeated rows and null keys come
    out as they went in; other columns are not read.
    """
    pages = pages.select("page_id", "url", "html", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[^:/]*://([^/?#]*)", 1)).alias("site"))
    is_low, is_alike = F.col("importance") < threshold, F.col("variety") < threshold
    low = keep(style_importance(pages, named=named).where((F.col("pages") >= fewest_pages) & (is_low | is_alike))
               .groupBy("site").agg(F.collect_list(F.when(is_low, F.col("path"))).alias("low"),
                                    F.collect_list(F.when(is_alike, F.col("path"))).alias("alike")), "styles")
    kind = pages.schema["page_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", set(low.as_py() or ()), set(alike.as_py() or ()), named)
                     for page, low, alike in zip(batch["html"], batch["low"], batch["alike"])]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.join(low, "site", "left").select("page_id", "url", "html", "low", "alike").mapInArrow(scan, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))

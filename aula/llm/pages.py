"""Main text of web pages: the page's own structure, and a style tree for every host.

The style tree merges the pages of a host: a node is a path of elements with their classes,
and holds the contents and the layouts (sequences of elements) found there. A node is as
important as either varies over its pages. One that hardly varies says little of any one page,
and is taken out of all of them; a branch goes when all of its nodes do. So does a single text
that nearly all pages with the node repeat, such as a notice between the paragraphs of a story.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aula.llm.batches import pieces
from aula.llm.storage import stored

#: Nodes on at least MIN_PAGES pages whose contents and layouts both have less than
#: MIN_IMPORTANCE of the entropy that all-different pages would give are removed, and texts
#: that at least MAX_SPREAD of the pages with their node repeat.
MIN_PAGES = 8
MIN_IMPORTANCE = 0.1
MAX_SPREAD = 0.9

# Elements that never hold the article's text, and names that mark such a branch as a class, id
# or role: by themselves, or as the first or last word of a longer name.
NOISE_ELEMENTS = set("head nav footer aside form script style noscript template button select textarea iframe svg menu dialog".split())
NOISE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice alert menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar complementary footer contentinfo comment comments disqus reply replies respond share sharing social "
    "related newsletter subscribe subscription popup modal login search toolbar pagination pager widget "
    "cookie-notice cookie-banner cookie-consent site-header site-footer page-footer main-nav main-menu nav-menu site-navigation "
    "comment-list comments-area related-posts share-buttons social-links".split()
)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_TAG = re.compile(r"<!--.*?(?:-->|$)|<(script|style|textarea)\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|$)|<[!?][^>]*(?:>|$)", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


# Names with these words tell how a page is set up, not what the element is.
STATES = set("has no not is with without open closed enabled disabled active visible hidden".split())
# Elements whose names say how a page looks, not that it is noise.
FRAMES = {"html", "body", "main", "article"}


def _noisy(name: str) -> bool:
    """Whether a class, id or role marks noise: ``ad-slot`` and ``user-comments`` do, ``has-widget`` does not."""
    if name in NOISE_WORDS:
        return True
    parts = [p for p in re.split("[-_]+", name) if p]
    return len(parts) > 1 and not STATES.intersection(parts) and not NOISE_WORDS.isdisjoint((parts[0], parts[-1]))


def blocks(page: str, layouts: dict[int, list[int]] | None = None) -> list[tuple[str, int]]:
    """The text blocks of a page outside noise branches: (text, style node).

    If article and main elements hold at least half of the text, only blocks inside one
    count. An article in a branch that only its names mark as noise, such as a reader's
    comment, counts if there is no other text. ``layouts`` gets the elements of each node.
    """
    found: list[tuple[str, int, bool, bool]] = []
    # Open elements: name, path hash, noise (1 by name, 2 by element), inside an article, in a branch named as noise.
    root = ("", 0, 0, False, False)
    stack, words, here, at = [root], [], root, 0

    def close() -> None:
        if text := " ".join("".join(words).split()):
            found.append((text, *here[1:2], *here[3:]))
        words.clear()

    def say(text: str) -> None:
        nonlocal here
        if text and not stack[-1][2]:
            if not words:
                here = next(x for x in reversed(stack) if x[0] not in INLINE)
            words.append(html.unescape(text))

    for tag in _TAG.finditer(page):
        say(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            say(" ")
        if tag[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        if name in VOID or tag[4].endswith("/"):
            continue
        if name not in INLINE:  # a paragraph ends where the next block begins
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] not in INLINE:
                    if stack[depth][0] == "p" or stack[depth][0] == name == "li":
                        del stack[depth:]
                    break
        _, path, noise, article, doubt = stack[-1]
        names = " ".join("".join(x) for x in _NAMED.findall(tag[4])).lower()
        marks = set() if name in FRAMES else set(names.split())
        opens = name in ("article", "main")
        if opens and noise == 1:
            noise, doubt = 0, True
        if name in NOISE_ELEMENTS or (name == "header" and not article):
            noise = 2
        elif any(map(_noisy, marks)) or ("header" in marks and not article):
            noise = noise or 1
        node = path if name in INLINE else xxhash.xxh64_intdigest(f"{path} {name} {names}") >> 1
        if layouts is not None and not noise and node != path:
            layouts.setdefault(path, []).append(node)
        stack.append((name, node, noise, article or opens, doubt))
    say(page[at:])
    close()
    found = [x for x in found if not x[3]] or found
    inside = [x for x in found if x[2]]
    held = lambda some: sum(len(x[0]) for x in some)
    return [x[:2] for x in (inside if 2 * held(inside) >= held(found) else found)]


def described(page: str) -> tuple[list[dict], list[dict]]:
    """The blocks of a page, and its parts in the style tree.

    A part is a node with all its blocks as one content, a node with its layout (key below
    zero), or one text of a node by itself (no content).
    """
    found, whole, layouts = [], {}, {}
    for text, node in blocks(page, layouts):
        found.append({"text": text, "node": node, "key": xxhash.xxh64_intdigest(f"{node} {text}") >> 1})
        whole.setdefault(node, []).append(found[-1]["key"])
    parts = [{"node": n, "key": n, "content": xxhash.xxh64_intdigest(repr(keys)) >> 1} for n, keys in whole.items()]
    parts += [{"node": n, "key": ~n, "content": xxhash.xxh64_intdigest(repr(layouts[n])) >> 1} for n in whole if n in layouts]
    return found, parts + [{"node": n, "key": k, "content": None} for n, keys in whole.items() for k in set(keys)]


def main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url and text: blocks in page order, one to a line, character references
    decoded and white space inside a block made one space. A null or empty page, and one
    without main text, gives an empty text. Repeated rows stay repeated. Pages of a host with
    equal blocks count as one in the style tree, so copies of a page do not empty each other.
    Pages without a host share a tree.
    """

    def parsed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_kind = pa.list_(pa.struct([("text", pa.string()), ("node", pa.int64()), ("key", pa.int64())]))
        part_kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("node", "key", "content")]))
        for batch in pieces(source, "html"):
            rows = [described(t.as_py() or "") for t in batch.column("html")]
            page = [xxhash.xxh64_intdigest(repr([b["key"] for b in found])) >> 1 for found, _ in rows]
            columns = [pa.array(page, pa.int64()), pa.array([x for x, _ in rows], text_kind), pa.array([x for _, x in rows], part_kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], [*batch.schema.names[:3], "page", "blocks", "parts"])

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)", 1)), F.lit(""))
    given = pages.select("page_id", F.col("url").cast("string").alias("url"), host.alias("host"), "html")
    kinds = "blocks array<struct<text:string,node:bigint,key:bigint>>, parts array<struct<node:bigint,key:bigint,content:bigint>>"
    found = given.mapInArrow(parsed, f"page_id long, url string, host string, page long, {kinds}")
    trees = stored(found, "page-blocks").withColumn("row", F.monotonically_increasing_id())

    parts = trees.select("row", "host", "page", F.inline("parts"))
    contents = parts.drop("row").distinct().groupBy("host", "node", "key", "content").agg(F.count("*").cast("double").alias("n"))
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    varied = contents.filter(F.col("content").isNotNull()).groupBy("host", "node", "key").agg(total.alias("seen"), F.try_divide(entropy, F.log(total)).alias("importance"))
    # A node is on as many pages as its contents; its layout may make it more important.
    nodes = varied.groupBy("host", "node").agg(F.max("seen").alias("seen"), F.max("importance").alias("importance"))
    nodes = nodes.filter(F.col("seen") >= min_pages)
    texts = contents.filter(F.col("content").isNull() & (F.col("n") >= MAX_SPREAD * min_pages)).join(nodes, ["host", "node"])
    dull = nodes.filter(F.col("importance") < MIN_IMPORTANCE).select("host", F.col("node").alias("key"))
    dull = dull.union(texts.filter(F.col("n") >= MAX_SPREAD * F.col("seen")).select("host", "key"))
    # Written out, so that their size is known before the pages meet them.
    dull = stored(dull, "dull-parts")
    cut = stored(parts.select("row", "host", "key").join(dull, ["host", "key"]).groupBy("row").agg(F.collect_set("key").alias("cut")), "dull-branches")
    gone = lambda key: F.coalesce(F.array_contains("cut", key), F.lit(False))
    kept = F.filter("blocks", lambda b: ~gone(b["node"]) & ~gone(b["key"]))
    return trees.join(cut, "row", "left").select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))

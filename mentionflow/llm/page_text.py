"""Main text of web pages: flat text blocks, told apart by a small decision tree."""

from __future__ import annotations

import csv
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mentionflow.sources.tables import read_table

#: Elements whose content is no text of the page.
DROPPED = "script|style|title|textarea|noscript|template|iframe|select|button|object|canvas"
#: The rest of a tag after its name. Only values after an equals sign are quoted, and these may contain '>'.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""


def markup(attributes: str) -> re.Pattern[str]:
    """Comments, tags, and elements to drop with their content. Of a tag that never ends, only the start is found, as `endless`.

    Drawings and formulas are dropped, too, but have no content if their tag ends in '/>'.
    """
    return re.compile(
        rf"<!--.*?(?:-->|\Z)|<(?P<dropped>{DROPPED})(?=[\s/>]){attributes}>.*?(?:</(?P=dropped)\s*+>|\Z)"
        rf"|<(?P<drawing>svg|math)(?=[\s/>]){attributes}>(?:(?<=/>)|.*?(?:</(?P=drawing)\s*+>|\Z))"
        rf"|<(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?:(?P<attributes>{attributes})>|(?P<endless>))|<[!?][^>]*+>",
        re.DOTALL | re.IGNORECASE,
    )


QUOTED, UNQUOTED = markup(ATTRIBUTES), markup("[^>]*+")
#: Elements inside a block; all others end it.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that may stand around blocks and say what they are.
CONTAINERS = frozenset("article main nav header footer aside form div section ul ol table dialog menu figure body".split())
ASIDES = frozenset("nav footer aside form dialog menu".split())
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))""", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
#: What the names of a part say: it may be about a topic of that name, is not the article, or isn't even if it holds articles.
TOPIC, ASIDE, FOREIGN = 1, 2, 3
#: Words in class names, ids and roles, by what they say.
NAME_WORDS = {
    word: level
    for level, words in {
        TOPIC: "social related recommended search share sharing alert menu subscription login signup",
        ASIDE: "banner promo promotion popup modal notice sidebar nav navbar navigation breadcrumb breadcrumbs footer masthead topbar "
        "newsletter subscribe widget pagination contentinfo complementary toolbar",
        FOREIGN: "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored cookie cookies consent "
        "comment comments reply replies respond disqus",
    }.items()
    for word in words.split()
}
#: Words that may stand beside those, as in `comment-list`; with any other, as in `with-sidebar`, a name says nothing.
GENERAL_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons center container content entry form global group header icons inner item "
    "items left links list main media message outer page panel post posts primary right row secondary section site slot text thread title top "
    "unit wrap wrapper zone".split()
)
FEATURES = ["words", "link_density", "words_before", "density_before", "words_after", "density_after", "aside", "article"]


def name_level(name: str) -> int:
    """What a class name, id or role says about its part, 0 for nothing."""
    words = [word.lower() for word in WORDS.findall(name)]
    levels = [NAME_WORDS.get(word, 0) for word in words]
    return max(levels, default=0) if all(level or word in GENERAL_WORDS or word.isdigit() for word, level in zip(words, levels)) else 0


def page_tags(html: str) -> Iterator[re.Match[str]]:
    """All markup of a page, in time linear in its length. From a tag on whose quotes never close, quotes mean nothing."""
    pattern, at = QUOTED, 0
    while tag := pattern.search(html, at):
        if tag["endless"] is None:
            yield tag
            at = tag.end()
        else:
            pattern, at = UNQUOTED, tag.start()


def page_blocks(html: str) -> list[tuple[str, float, int, bool]]:
    """Text blocks of a page in order: (text, share of words in links, what the names around it say, in an article)."""
    blocks: list[tuple[str, float, int, bool]] = []
    parts: list[tuple[str, bool]] = []
    open_parts: list[tuple[str, int, bool]] = []
    open_names: Counter[str] = Counter()
    end = html.rfind(">") + 1
    html = html[:end] + re.sub("<(?!!--)", "&lt;", html[end:])  # no tag ends there
    linked, at = False, 0

    def end_block() -> None:
        text = " ".join(unescape("".join(part for part, _ in parts)).split())
        if text:
            links = sum(len(unescape(part).split()) for part, link in parts if link)
            _, aside, article = open_parts[-1] if open_parts else ("", 0, False)
            blocks.append((text, min(1.0, links / len(text.split())), aside, article))
        parts.clear()

    for tag in page_tags(html):
        if tag.start() > at:
            parts.append((html[at : tag.start()], linked))
        at = tag.end()
        if not tag["name"]:
            continue
        name, closing = tag["name"].lower(), bool(tag["closing"])
        if name in INLINE:
            if name == "a":
                linked = not closing
            elif name == "br":
                parts.append((" ", False))
            continue
        end_block()
        if name not in CONTAINERS:
            continue
        linked = False
        if closing:
            while open_names[name]:
                last = open_parts.pop()[0]
                open_names[last] -= 1
                if last == name:
                    break
        else:
            _, aside, article = open_parts[-1] if open_parts else ("", 0, False)
            named = [x for found in NAMES.findall(tag["attributes"]) for x in "".join(found).split()] if name != "body" else []
            if name in ("article", "main") and aside < FOREIGN:
                aside = 0  # what stands around an article says nothing about its text, unless it is a comment or advert
            if name in ASIDES or name == "header" and not article:
                aside = max(aside, ASIDE)
            open_parts.append((name, max(aside, *map(name_level, named), 0), article or name in ("article", "main")))
            open_names[name] += 1
    if at < len(html):
        parts.append((html[at:], linked))
    end_block()
    return blocks


def block_features(blocks: list[tuple[str, float, int, bool]]) -> np.ndarray:
    """A row of FEATURES for each block; beyond the ends of the page, neighbours have no words."""
    own = np.array([[len(text.split()), density] for text, density, _, _ in blocks], float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.hstack([own, around[:-2], around[2:], np.array([b[2:] for b in blocks], float).reshape(-1, 2)])


def grow_tree(x: np.ndarray, y: np.ndarray, least: int = 1) -> tuple | bool:
    """A decision tree by Gini impurity: (feature, threshold, tree up to it, tree above it), or a verdict."""
    best = (len(y) * y.mean() * (1 - y.mean()) - 1e-9, None, None)
    for k in range(x.shape[1]):
        values = np.unique(x[:, k])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, k] <= cut
            if least <= low.sum() <= len(y) - least:
                impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
                best = min(best, (impurity, k, cut), key=lambda found: found[0])
    _, k, cut = best
    if k is None:
        return bool(y.mean() > 0.5)
    low = x[:, k] <= cut
    return k, float(cut), grow_tree(x[low], y[low], least), grow_tree(x[~low], y[~low], least)


def labelled_tree() -> tuple | bool:
    """The tree learnt from the table of labelled blocks beside this module."""
    with files("mentionflow.llm").joinpath("page_blocks.csv").open(encoding="utf-8") as file:
        rows = list(csv.DictReader(file))
    return grow_tree(np.array([[float(r[f]) for f in FEATURES] for r in rows]), np.array([float(r["is_text"]) for r in rows]))


def decide(tree: tuple | bool, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        feature, cut, low, high = tree
        tree = low if row[feature] <= cut else high
    return tree


def main_text(html: str | None, tree: tuple | bool) -> str:
    """The blocks of a page that the tree takes for its article, joined by empty lines."""
    blocks = page_blocks(html or "")
    return "\n\n".join(block[0] for block, row in zip(blocks, block_features(blocks)) if decide(tree, row))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; pages without html or article have an empty text."""
    tree = labelled_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), tree) for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, base: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(read_table(spark, base, "pages"))

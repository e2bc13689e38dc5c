"""The main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass decides
blocks by their surroundings (menus, footers, forms and the like are
boilerplate), length, link density and share of stop words.  Short blocks that
these rules leave open take the label of the nearest decided neighbour in the
second pass.  Where a page marks its article, only blocks within it can be
text, and neighbours are looked for within it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to in is that it for was with as on are be this by at from or an not have which but they you
a i he she we his her him hers my me your our us their them its these those there then than so if no nor all any each some such
were been being has had having do does did will would can could may might must shall should
what who whom whose when where why how into onto over under out up down about after before between through during only also
der die das und ist nicht ein eine zu den von mit sich auf für im dem auch als an werden aus er hat dass sie
ich du wir ihr es des einer einem einen eines war waren sind wird wurde wurden haben hatte sein seine ihre bei nach vor über
unter durch um am zum zur wie wenn aber oder so nur noch kann man
le la les des du de et un une en est que qui dans pour pas sur au aux par plus ne se ce il
je tu nous vous elle ils elles son sa ses leur leurs cette ces mais ou où avec sans sont était être avoir ont comme si
el los las y del que una por con no su para es al lo como más pero sus o
yo él ella nos se le les un unos unas este esta estos estas ese esa son era fue ser ha han había muy ya si sin sobre entre cuando
""".split())
SCAN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.DOTALL)
#: Elements whose content is not markup; everything up to their end tag is skipped.
RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "title", "select", "math"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that may stay open; they only separate blocks.
LOOSE = {"p", "li", "dt", "dd", "option", "tr", "td", "th", "thead", "tbody", "tfoot", "html", "body"}
ARTICLE = {"article", "main"}
BOILERPLATE = {"nav", "footer", "aside", "form", "head", "button", "dialog", "menu"}
NAMED = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_KINDS = (r"(?:ads?|advert(?:s|isements?|ising|orials?)?|banners?|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
          r"footer|gdpr|menu|nav(?:bar|box|links|menu|igation)?|newsletter|notices?|popup|promo(?:s|tions?)?|related|repl(?:y|ies)|search|share|sharing|"
          r"sidebar|social|sponsor(?:s|ed)?|subscribe|toolbar|widgets?)")
_PARTS = (r"(?:site|page|main|global|top|bottom|left|right|header|primary|secondary|mobile|sticky|bar|box|area|block|container|"
          r"wrap(?:per)?|inner|outer|section|list|links?|buttons?|icons?|form|items?|posts?|articles?|content|media|slot|unit|"
          r"signup|overlay|modal|thread|respond|\d+(?:x\d+)?)")
#: A whole name made of kinds of boilerplate and words for parts of a page, such as ``cookie-notice`` or ``wp-sidebar_left``.
BOILERPLATE_NAME = re.compile(rf"(?<!\S)(?:(?!no)[a-z]{{1,2}}[_-]+)?(?:{_PARTS}[_-]+)*{_KINDS}(?:[_-]+(?:{_KINDS}|{_PARTS}))*(?!\S)", re.IGNORECASE)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)

LONG_CHARS, SHORT_CHARS = 200, 70
MOST_LINKS, FEW_LINKS, STOP_SHARE = 0.5, 0.2, 0.2
#: Letters of scripts that none of the stop words is written in.
OTHER_SCRIPT = re.compile("[\u0370-\u1dff\u2e80-\ud7ff\uf900-\ufdff\U00020000-\U0003ffff]")


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    linked: int
    boilerplate: bool
    article: bool


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order; character references decoded, white space runs made one space."""
    blocks: list[Block] = []
    parts: list[tuple[str, bool]] = []
    open_tags: list[tuple[str, bool, bool]] = []
    at, links = 0, 0

    def close_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
            if text:
                linked = sum(len(t.strip()) for t, in_link in parts if in_link)
                _, bad, article = open_tags[-1] if open_tags else ("", False, False)
                blocks.append(Block(text, linked, bad, article))
            parts.clear()

    while True:
        tag = SCAN.search(page, at)
        piece = page[at:tag.start() if tag else len(page)]
        if piece:
            parts.append((piece, links > 0))
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "a":
            links = 0 if tag[1] else 1
        if name == "br":
            parts.append((" ", False))
        if name in INLINE and not NAMED.search(tag[3]) or name in VOID and name != "hr":
            continue
        if name in INLINE and not any(t == name for t, _, _ in open_tags) and not _boilerplate(name, tag[3], False):
            continue
        close_block()
        if name in LOOSE or name in VOID:
            continue
        if tag[1]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == name:
                    del open_tags[depth:]
                    break
        elif not tag[3].endswith("/"):
            _, bad, article = open_tags[-1] if open_tags else ("", False, False)
            bad = bad or _boilerplate(name, tag[3], article)
            open_tags.append((name, bad, article or name in ARTICLE and not bad))
    close_block()
    return blocks


def _boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds no text of the page; a header within the article does.

    Ids of headings, and of sections within the article, are often made from the heading's words and say nothing."""
    if name in BOILERPLATE or name == "header" and not in_article:
        return True
    titled = name in HEADINGS or name == "section" and in_article
    return bool(attributes) and (bool(HIDDEN.search(attributes)) or name not in ARTICLE and any(
        BOILERPLATE_NAME.search(next(filter(None, m.groups()[1:]), "")) for m in NAMED.finditer(attributes)
        if not (titled and m[1].lower() == "id")))


def decided(block: Block) -> bool | None:
    """First pass: text, boilerplate, or None where the rules leave it open."""
    if block.boilerplate:
        return False
    size, words = len(block.text), block.text.lower().split()
    density = block.linked / size
    if density > MOST_LINKS and not block.article:
        return False
    if size < SHORT_CHARS or density > MOST_LINKS:
        return None
    if block.article or sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
        return True
    unknown = len(OTHER_SCRIPT.findall(block.text)) > size / 2
    return True if (size >= LONG_CHARS or unknown) and density <= FEW_LINKS else None


def main_text(page: str) -> str:
    """The page's text blocks, joined by an empty line."""
    blocks = page_blocks(page)
    if any(b.article and not b.boilerplate for b in blocks):
        blocks = [b for b in blocks if b.article and not b.boilerplate]
        otherwise = True
    else:
        otherwise = False
    labels = [decided(b) for b in blocks]
    known = [i for i, label in enumerate(labels) if label is not None]
    kept, after = [], 0
    for i, block in enumerate(blocks):
        while after < len(known) and known[after] < i:
            after += 1
        near = [*known[max(0, after - 1):after], *known[after:after + 1]]
        label = labels[min(near, key=lambda j: (abs(j - i), not labels[j]))] if near else otherwise
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` without the markup column, with ``text`` and its length ``n_chars``; a null page has no text."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.fillna("").map(main_text).astype(object)

    rest = [pages[c] for c in pages.columns if c not in (column, "text", "n_chars")]
    return pages.select(*rest, text_of(pages[column]).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, base_dir, "pages")).select("page_id", "url", "text", "n_chars")

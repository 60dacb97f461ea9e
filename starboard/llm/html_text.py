"""Main text of web pages by scoring containers of the element tree.

Paragraphs pass points for their length and commas to their ancestors, less
the further up.  A container's points are discounted by the share of its text
that stands in links.  The best container is kept with those siblings that
score alike, and with the headings and texts around it in its article; menus,
forms, scripts and the like are cut before scoring.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import read_table

#: Elements that never hold article text.
CUT = frozenset(
    "script style noscript template head nav header footer aside form button select textarea "
    "iframe object svg canvas dialog menu".split()
)
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: An open element of the key's group ends when another one of the group begins within ``scope``.
CLOSED_BY = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
    "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}
SCOPE = frozenset("ul ol dl table tbody thead tfoot div article section main body".split())
#: Classes, ids and roles of page parts that are not the article.
CUT_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|"
    r"sidebar|side-bar|comments?|disqus|replies|cookies?|consent|notice|popup|modal|newsletter|"
    r"subscribe|share|social|related|breadcrumbs?|menu|nav|navbar|navigation|pagination|footer|"
    r"masthead|complementary|contentinfo|search)(?:$|[\s_-])"
)
#: Wrappers of a whole page say in such names that a part is there or missing.
_ABOUT_PARTS = re.compile(r"(?i)(?:^|(?<=\s))(?:no|has|with|without|hide|show)[_-]\S+|\S+-free(?=$|\s)")
#: Parts with text of their own kind.  Any other named part stays if nearly all text of a page is in it.
_OTHER_TEXT = re.compile(r"(?i)comments?|disqus|replies|cookies?|consent|notice|popup|modal|footer")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Containers around a block that share its points.
LEVELS = 12
ARTICLE_NAMES = re.compile(r"(?i)(?:^|[\s_-])(?:article|content|entry|main|post|story|text)(?:$|[\s_-])")
_NAMED = re.compile(r"""(?is)\b(class|id|role|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_TAG = re.compile(
    r"""(?s)<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*)(?:>|$)"""
)


class Element:
    """A container with the points, text and link text gathered below it."""

    __slots__ = ("name", "parent", "cut", "points", "chars", "linked", "part", "titled")

    def __init__(self, name: str, parent: Element | None, cut: bool, points: float = 0.0) -> None:
        self.name, self.parent, self.cut, self.points = name, parent, cut, points
        self.chars = self.linked = 0
        #: Where the part begins that is cut for its name and holds this element.
        self.part: int | None = None
        #: Whether this is, or is in, the header of an article, whose headings stay.
        self.titled = False

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


def _describe(name: str, attributes: str) -> tuple[bool, float]:
    """Whether an element is cut, and the points that its name and attributes give it.

    Points below zero mark a part that is cut only for its name.
    """
    points = {"article": 25.0, "main": 25.0}.get(name, 0.0)
    for key, value in _NAMED.findall(attributes) if attributes.strip("/ ") else ():
        value = value.strip("\"'")
        if key.lower() == "hidden":
            return True, 0.0
        if name not in ("body", "html", "article", "main") and CUT_NAMES.search(_ABOUT_PARTS.sub("", value)):
            return True, -1.0 if not _OTHER_TEXT.search(value) else 0.0
        if ARTICLE_NAMES.search(value):
            points += 10.0
    return name in CUT, points


def _in_article(node: Element | None) -> bool:
    while node is not None and node.name not in ("article", "main"):
        node = node.parent
    return node is not None


def extract_text(page: str) -> str:
    """Main text of one page: blocks in page order, joined by two line breaks; may be empty."""
    spared: set[int] = set()
    while True:
        text, parts = _read(page, spared)
        largest = max(parts, key=parts.get, default=None)
        # A named part that holds nearly all text is the wrapper of the article.
        if largest is None or parts[largest] <= 10 * len(text) or parts[largest] < 200:
            return text
        spared.add(largest)


def _read(page: str, spared: set[int]) -> tuple[str, Counter]:
    """Main text of a page, and the characters in each part that was cut for its name, by its position."""
    parts: Counter = Counter()
    root = here = Element("#root", None, False)
    elements, blocks, owners, shares, words = [root], [], [], [], []
    links, linked, position = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        if not words:
            return
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text and not here.cut:
            share, points = min(linked, len(text)), 1 + text.count(",") + min(len(text) / 100, 3)
            blocks.append(text)
            owners.append(here)
            shares.append(share)
            # The nearest container gets all points, the next half, then a third and so on.
            node, level = here if here.name not in ("p", "pre", "td") else here.parent or here, 1
            here.chars += len(text)
            here.linked += share
            while node is not None and level <= LEVELS:
                node.points += points / level
                node, level = node.parent, level + 1
        linked = 0

    def text_to(end: int) -> None:
        nonlocal linked
        if end > position and not here.cut:
            words.append(page[position:end])
            linked += (end - position) if links else 0
        elif end > position and here.part is not None and not links:
            parts[here.part] += len(page[position:end].strip())

    while (tag := _TAG.search(page, position)) is not None:
        text_to(tag.start())
        position = tag.end()
        closing, name, attributes = tag.group(1), (tag.group(2) or "").lower(), tag.group(3) or ""
        if not name:
            continue
        if name == "a":
            links = max(0, links + (-1 if closing else 1))
        elif name == "br":
            words.append(" ")
        if closing:
            if name in BLOCKS or name in CUT:
                node = here
                while node.parent is not None and node.name != name:
                    node = node.parent
                if node.parent is not None:
                    end_block()
                    here = node.parent
            continue
        if name in RAW:
            end = re.compile(rf"(?i)</{re.escape(name)}\s*(?:>|$)").search(page, position)
            position = end.end() if end else len(page)
            continue
        if name in VOID and name != "hr":
            continue
        if name in BLOCKS or name in CUT:
            end_block()
            if here.name == "p":  # a paragraph ends where another block begins
                here = here.parent
            group, node = CLOSED_BY.get(name, ()), here
            while group and node.parent is not None and node.name not in SCOPE:
                if node.name in group:
                    here = node.parent
                    break
                node = node.parent
            if name == "hr":
                continue
            cut, points = _describe(name, attributes)
            named = points < 0 and not here.cut
            if named and tag.start() in spared:
                cut, named = False, False
            outer, titled = here, here.titled or name == "header" and not here.cut and _in_article(here)
            cut = (outer.cut or cut) and not (outer.titled and name in HEADINGS)
            here = Element(name, outer, cut, max(points, 0.0))
            here.titled = titled and name not in ("nav", "form")
            here.part = tag.start() if named else outer.part if name not in CUT else None
            elements.append(here)
    text_to(len(page))
    end_block()
    if not blocks:
        return "", parts
    # Every element stands behind its parent, so sums pass upwards in one go.
    for node in reversed(elements):
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
    best = max(elements, key=Element.score)
    kept = {id(best)}
    for node in elements:
        if node.parent is best.parent and node is not best:
            prose = node.chars > 80 and node.linked < 0.25 * node.chars
            if node.score() >= max(10.0, 0.2 * best.score()) or node.name == "p" and prose:
                kept.add(id(node))
    # The article around the best container: all of it but lists of links and other articles.
    path, node = [], best
    while node is not None:
        path.append(node)
        node = node.parent
    ends = [k for k, node in enumerate(path) if node.name in ("article", "main")]
    around = {id(node) for node in path[1 : ends[-1] + 1]} if ends else set()
    for node in elements:
        if id(node.parent) in around and id(node) not in around and node.name != "article":
            if node.linked < 0.5 * node.chars:
                kept.add(id(node))
    inside: dict[int, bool] = {}

    def within(node: Element | None) -> bool:
        path, found = [], False
        while node is not None and id(node) not in inside:
            path.append(id(node))
            if id(node) in kept:
                found = True
                break
            node = node.parent
        else:
            found = node is not None and inside[id(node)]
        inside.update(dict.fromkeys(path, found))
        return found

    text = "\n\n".join(
        text for text, owner, share in zip(blocks, owners, shares)
        if within(owner) or id(owner) in around and share < 0.5 * len(text)
    )
    return text, parts


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Args:
        pages: ``page_id``, ``url``, ``html``; other columns are ignored.  A null
            or empty html gives an empty text; repeated rows are kept.

    Returns:
        ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract_text(page or "") for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"],
            )

    columns = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")
    )
    texts = columns.mapInArrow(extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extracted_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all staged web pages."""
    return extract_pages(read_table(spark, data_dir, "pages"))

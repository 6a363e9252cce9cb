"""Extract the main text of web pages by classifying flat text blocks."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
DROPPED = "script|style|title|noscript|template|textarea|select|button|iframe|object|svg|canvas"

# Elements that flow inside a line; every other one starts a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)

# Elements that hold nothing and have no end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

# Elements, roles and class or id names that mark what surrounds an article.
SURROUNDING_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu"}
SURROUNDING_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}
SURROUNDING_NAMES = set(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promoted promotion recommended related replies respond share sharing sidebar signup "
    "skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Names may combine these words with the ones above, as in site-footer or comment-list; any other word ends the match.
NAME_PARTS = set(
    "area articles bar block body bottom box button buttons container content global group icons inner item items left link "
    "links list main message outer page panel post posts primary right secondary section site text top wrap wrapper".split()
)
# Reader comments may be longer than the article; other marked regions that hold most of a page's text are wrappers.
COMMENTS = set("comment comments disqus replies respond".split())
WRAPPER_SHARE = 0.6
# These mark the head of a page, but the title of an article when inside one.
HEADERS = {"header", "masthead"}
MAIN_TAGS = {"article", "main"}
# Inside an article only these surround by name: headings and paragraphs often have ids made from their text.
CONTAINERS = set("div section ul ol dl table figure details fieldset".split())

_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(?:{DROPPED})\b[^>]*/>|(?P<dropped>{DROPPED})\b[^>]*>.*?(?:</(?P=dropped)\s*>|\Z)"
    r"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|/?[a-z!?][^>]*(?:>|\Z))",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Labelled blocks to learn from: inside an article element, inside surrounding markup, then word count and share
# of linked words of the block itself, the one before and the one after; last, whether it belongs to the article.
LABELLED_BLOCKS = [
    (1, 0, 9, 0.0, 6, 1.0, 80, 0.0, 1),
    (1, 0, 80, 0.0, 9, 0.0, 60, 0.1, 1),
    (1, 0, 1, 0.0, 70, 0.0, 50, 0.0, 1),
    (1, 0, 2, 0.0, 1, 0.0, 0, 0.0, 1),
    (1, 0, 12, 1.0, 40, 0.0, 45, 0.0, 1),
    (1, 0, 35, 0.2, 2, 0.0, 14, 0.0, 1),
    (1, 0, 4, 0.0, 90, 0.0, 10, 0.0, 1),
    (1, 0, 140, 0.0, 0, 0.0, 0, 0.0, 1),
    (1, 0, 2, 0.0, 2, 1.0, 43, 0.0, 1),
    (1, 0, 3, 0.0, 4, 0.0, 3, 0.0, 1),
    (1, 0, 2, 1.0, 3, 1.0, 2, 1.0, 1),
    (1, 0, 5, 1.0, 6, 0.0, 5, 1.0, 1),
    (1, 0, 6, 0.0, 9, 0.0, 0, 0.0, 1),
    (1, 0, 10, 0.8, 14, 0.9, 7, 0.0, 1),
    (1, 0, 8, 0.0, 3, 1.0, 2, 0.0, 1),
    (1, 0, 30, 0.0, 5, 1.0, 0, 0.0, 1),
    (1, 0, 4, 0.0, 2, 0.9, 3, 1.0, 1),
    (1, 0, 1, 1.0, 7, 0.6, 1, 0.0, 1),
    (1, 1, 14, 0.0, 80, 0.0, 60, 0.0, 0),
    (1, 1, 5, 1.0, 50, 0.0, 6, 1.0, 0),
    (1, 1, 45, 0.0, 90, 0.0, 30, 0.0, 0),
    (1, 1, 70, 0.1, 20, 0.0, 2, 0.0, 0),
    (1, 1, 3, 0.0, 5, 1.0, 4, 1.0, 0),
    (0, 1, 1, 1.0, 0, 0.0, 1, 1.0, 0),
    (0, 1, 2, 1.0, 1, 1.0, 9, 0.0, 0),
    (0, 1, 10, 0.0, 1, 1.0, 12, 0.0, 0),
    (0, 1, 30, 0.0, 1, 1.0, 100, 0.0, 0),
    (0, 1, 60, 0.0, 100, 0.0, 15, 0.0, 0),
    (0, 1, 18, 0.0, 75, 0.0, 0, 0.0, 0),
    (0, 1, 90, 0.1, 40, 0.0, 55, 0.0, 0),
    (0, 0, 95, 0.0, 8, 0.0, 70, 0.0, 1),
    (0, 0, 70, 0.1, 95, 0.0, 40, 0.0, 1),
    (0, 0, 40, 0.0, 70, 0.1, 3, 0.0, 1),
    (0, 0, 25, 0.0, 40, 0.0, 33, 0.0, 1),
    (0, 0, 8, 0.0, 3, 1.0, 95, 0.0, 1),
    (0, 0, 3, 0.0, 40, 0.0, 55, 0.0, 1),
    (0, 0, 2, 0.0, 2, 1.0, 43, 0.0, 1),
    (0, 0, 7, 0.0, 1, 1.0, 26, 0.0, 1),
    (0, 0, 6, 0.0, 30, 0.0, 28, 0.0, 1),
    (0, 0, 55, 0.0, 3, 0.0, 4, 1.0, 1),
    (0, 0, 28, 0.3, 60, 0.0, 5, 1.0, 1),
    (0, 0, 3, 1.0, 0, 0.0, 4, 1.0, 0),
    (0, 0, 4, 1.0, 3, 1.0, 2, 1.0, 0),
    (0, 0, 2, 1.0, 4, 1.0, 8, 0.0, 0),
    (0, 0, 15, 0.9, 60, 0.0, 12, 0.8, 0),
    (0, 0, 12, 0.8, 15, 0.9, 7, 0.0, 0),
    (0, 0, 26, 0.7, 12, 0.8, 9, 1.0, 0),
    (0, 0, 7, 0.0, 12, 0.8, 0, 0.0, 0),
    (0, 0, 5, 0.0, 4, 1.0, 3, 1.0, 0),
    (0, 0, 9, 0.0, 6, 0.0, 0, 0.0, 0),
    (0, 0, 9, 0.0, 48, 0.0, 0, 0.0, 1),
    (0, 0, 5, 0.0, 62, 0.0, 0, 0.0, 1),
    (0, 0, 12, 0.0, 30, 0.0, 0, 0.0, 1),
]


@dataclass(eq=False)
class Region:
    """An open or closed element that matters: an article's own, or one that may surround it."""

    tag: str
    names: set[str] | None  # what marks it as surrounding; None for the article's own elements
    depth: int = 1  # open elements of this tag inside it, itself included
    words: int = 0  # unlinked words inside
    holds_main: bool = False


@dataclass
class Block:
    """A stretch of text between block-level tags."""

    regions: list[Region]
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    surrounding: bool = False

    @property
    def in_main(self) -> bool:
        return any(region.names is None for region in self.regions)

    def close(self) -> Block | None:
        self.text = " ".join("".join(self.parts).split())
        self.words = self.text.count(" ") + 1
        return self if self.text else None


def _surrounding_names(tag: str, attributes: str, in_main: bool) -> set[str]:
    """What marks an element as surrounding the article; nothing for most elements."""
    if tag in SURROUNDING_TAGS or (tag in HEADERS and not in_main):
        return {tag}
    if tag in MAIN_TAGS or tag in ("html", "body") or "=" not in attributes:
        return set()
    marks = SURROUNDING_NAMES if in_main else SURROUNDING_NAMES | HEADERS
    for kind, value in _ATTRIBUTE.findall(attributes):
        for name in value.strip("\"'").split():
            words = {word.lower() for word in _NAME.findall(name)}
            if kind.lower() == "role":
                if not in_main and name.lower() in SURROUNDING_ROLES:
                    return {name.lower()}
            elif (not in_main or tag in CONTAINERS) and words & marks and words <= marks | NAME_PARTS:
                return words & marks
    return set()


def _is_wrapper(region: Region, total: int, has_main: bool) -> bool:
    """Whether a marked region holds the article instead of lying beside it."""
    if region.names & COMMENTS or region.words <= WRAPPER_SHARE * total:
        return False
    return region.holds_main or not has_main


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, with white space collapsed and references decoded."""
    blocks: list[Block | None] = []
    regions: list[Region] = []  # open ones
    block, links, position = Block([]), 0, 0

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            block.parts.append(text)
            block.linked += len(text.split()) if links else 0

    for markup in _MARKUP.finditer(page):
        add(page[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if markup["end"] else 1
        if tag == "br":
            block.parts.append(" ")
        if markup["end"]:
            for place in range(len(regions) - 1, -1, -1):
                if regions[place].tag == tag:
                    regions[place].depth -= 1
                    if not regions[place].depth:
                        del regions[place:]
                    break
        elif not markup["attributes"].endswith("/"):
            if regions and regions[-1].tag == tag == "p":
                regions.pop()
            in_main = any(region.names is None for region in regions)
            names = set() if tag in VOID else _surrounding_names(tag, markup["attributes"], in_main)
            if names or tag in MAIN_TAGS:
                for region in () if names else regions:
                    region.holds_main = True
                regions.append(Region(tag, names or None))
            elif regions and regions[-1].tag == tag:
                regions[-1].depth += 1
        if tag not in INLINE or regions != block.regions:
            blocks.append(block.close())
            links = links if tag in INLINE else 0
            block = Block(list(regions))
    add(page[position:])
    blocks.append(block.close())
    found = [block for block in blocks if block]
    for block in found:
        for region in block.regions:
            region.words += max(0, block.words - block.linked)
    total = sum(max(0, block.words - block.linked) for block in found)
    has_main = any(block.in_main for block in found)
    for block in found:
        block.surrounding = any(region.names and not _is_wrapper(region, total, has_main) for region in block.regions)
    return found


def features(blocks: list[Block]) -> Iterator[tuple]:
    """What the tree sees of each block: its place, its size and links, and those of its neighbours."""
    sizes = [(0, 0.0), *((b.words, min(1.0, b.linked / b.words)) for b in blocks), (0, 0.0)]
    for place, block in enumerate(blocks):
        yield (float(block.in_main), float(block.surrounding), *sizes[place + 1], *sizes[place], *sizes[place + 2])


def train_tree(spark: SparkSession, labelled: list[tuple] = LABELLED_BLOCKS) -> tuple | float:
    """Fit a decision tree; returns nested ``(feature, threshold, low side, high side)`` with labels as leaves."""
    table = spark.createDataFrame([(Vectors.dense(row[:-1]), float(row[-1])) for row in labelled], ["features", "label"])
    model = DecisionTreeClassifier(maxDepth=6, maxBins=len(labelled), seed=1).fit(table.coalesce(1))

    def nested(node) -> tuple | float:
        if node.subtreeDepth() == 0:
            return node.prediction()
        return node.split().featureIndex(), node.split().threshold(), nested(node.leftChild()), nested(node.rightChild())

    return nested(model._call_java("rootNode"))


def belongs(tree: tuple | float, values: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if values[feature] <= threshold else high
    return tree > 0.5


def main_text(page: str | None, tree: tuple | float) -> str:
    """The blocks that belong to the article, one per line."""
    blocks = text_blocks(page or "")
    return "\n".join(block.text for block, values in zip(blocks, features(blocks)) if belongs(tree, values))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Add the main text of every page: returns ``id_col, url, text``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out.  They are told by elements, roles
    and whole names; a marked region that holds most of the page's text, as a
    form around the whole page does, is no such surrounding.  A null or empty page, or one
    without an article, has an empty text; repeated rows are each returned.
    """
    tree = train_tree(pages.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), tree) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=[id_col, "url", "text"])

    source = pages.select(F.col(id_col).cast("long"), F.col("url").cast("string"), F.col(html_col).cast("string"))
    return source.mapInArrow(run, f"`{id_col}` long, url string, text string")

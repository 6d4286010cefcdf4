"""Parse HTML pages into text blocks and compute a feature vector for each block.

A *block* is a leaf in the page's tree of block-level elements: a run of text containing only inline
markup. Its features are its tag path, hashed word frequencies, and a few numeric text and layout metrics.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np

ARTICLE = "article"
# An element marked as main content may be the article itself or a wrapper around it and its siblings.
CONTENT = "content"
# Maps each page region to the tags and the class, id and role keywords that identify it.
PAGE_REGIONS = {
    ARTICLE: ("article", "article entry post story"),
    CONTENT: ("main", "content main"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    ),
    "header": ("header", "header masthead topbar logo"),
    "footer": ("footer", "footer foot contentinfo copyright legal"),
    "sidebar": (
        "aside",
        "sidebar side aside complementary widget related recommended share sharing social",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr alert modal popup disclaimer",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement banner promo sponsor sponsored",
    ),
    "form": ("form button label", "form login newsletter search signup subscribe"),
    "comments": ("", "comment comments discussion replies reply responses"),
}
_REGION_BY_TAG = {
    tag: region for region, (tags, _) in PAGE_REGIONS.items() for tag in tags.split()
}
_REGION_BY_KEYWORD = {
    word: region
    for region, (_, words) in PAGE_REGIONS.items()
    for word in words.split()
}
# In a name such as `has-sidebar`, the text after the prefix describes the layout, not the element.
_LAYOUT_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_]\S*")
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits; eight significant digits already exceed the Unicode range.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)

# Element categories from the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_IGNORED_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

_FEATURE_TAGS = "a b blockquote dd div dl dt em figcaption figure h1 h2 h3 h4 i li ol p pre section small span strong table td ul"
_FEATURE_INDEX = {
    name: index
    for index, name in enumerate(["other", *_FEATURE_TAGS.split(), *PAGE_REGIONS])
}
_WORD_BUCKETS = 64
_NUM_NUMERIC_FEATURES = 7

REGION_FEATURE_SLICE = slice(
    len(_FEATURE_INDEX) - len(PAGE_REGIONS), len(_FEATURE_INDEX)
)
NUM_FEATURES = len(_FEATURE_INDEX) + _WORD_BUCKETS + _NUM_NUMERIC_FEATURES


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element.

    `path` is a bitmask of the tags and regions from the root to this element. `box` is its nearest
    block-level ancestor.
    """

    tag: str
    box: "Element | None" = None
    depth: int = 0
    path: int = 0
    is_unseen: bool = False
    is_inline: bool = False


class Block(NamedTuple):
    """A text block. `paths` holds its character count per tag path."""

    text: str
    element: Element
    paths: Counter[int]

    def parts(self) -> set[str]:
        """Return the page regions this block belongs to, according to the markup."""
        return {
            region
            for region in PAGE_REGIONS
            if self.element.path >> _FEATURE_INDEX[region] & 1
        }


def blocks_of(html: str | None) -> list[Block]:
    """Return the visible text blocks in page order, with character references decoded and whitespace collapsed.

    As in a browser, an unterminated tag or comment hides the rest of the page.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but Python's parser raises on unrecognized ones.
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html or "").replace("<![", "<! ["))
    # Flush trailing text. Calling close() would also emit unterminated markup as text, in quadratic time.
    parser.feed("<")
    parser.end_block()
    return parser.blocks


def vectors_of(blocks: list[Block]) -> np.ndarray:
    """Build a page's feature matrix, with one row of `NUM_FEATURES` values per block."""
    features = np.zeros((len(blocks), NUM_FEATURES), np.float32)
    if not blocks:
        return features
    rows, paths, weights = np.array(
        [
            (row, path, 1000 * num_chars // block.paths.total())
            for row, block in enumerate(blocks)
            for path, num_chars in block.paths.items()
        ]
    ).T
    path_bits = paths[:, None] >> np.arange(len(_FEATURE_INDEX)) & 1
    block_offsets = np.searchsorted(rows, np.arange(len(blocks)))
    features[:, : len(_FEATURE_INDEX)] = (
        np.add.reduceat(path_bits * weights[:, None], block_offsets) / 1000
    )

    words = [block.text.lower().encode(errors="replace").split() for block in blocks]
    word_counts = np.array(list(map(len, words)))
    buckets = (
        np.fromiter(
            (crc32(word) for block_words in words for word in block_words), np.int64
        )
        % _WORD_BUCKETS
    )
    flat_indices = (
        np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, word_counts) + buckets
    )
    histograms = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(len(blocks), -1)
    features[:, len(_FEATURE_INDEX) : -_NUM_NUMERIC_FEATURES] = histograms / (
        word_counts[:, None] + 4
    )
    features[:, -_NUM_NUMERIC_FEATURES:] = _compute_numeric_features(
        blocks, word_counts.tolist()
    )
    return features


def _compute_numeric_features(
    blocks: list[Block], word_counts: list[int]
) -> list[tuple[float, ...]]:
    """Compute each block's length, end-of-sentence flag, parent word ratios and tree distances to adjacent blocks."""
    words_by_parent = Counter()
    for block, count in zip(blocks, word_counts):
        words_by_parent[block.element.box] += count
    max_parent_words = max(words_by_parent.values())
    ancestor_depths = [
        0,
        *(
            _common_ancestor_depth(a.element, b.element)
            for a, b in zip(blocks, blocks[1:])
        ),
        0,
    ]
    return [
        (
            min(math.log(count), 5) / 3,
            block.text[-1] in ".!?。",
            words_by_parent[block.element.box] / max_parent_words,
            count / words_by_parent[block.element.box],
            min(block.element.depth - prev_depth, 4) / 2,
            min(block.element.depth - next_depth, 4) / 2,
            max(min(next_depth - prev_depth, 2), -2) / 2,
        )
        for block, count, prev_depth, next_depth in zip(
            blocks, word_counts, ancestor_depths, ancestor_depths[1:]
        )
    ]


def _common_ancestor_depth(left: Element, right: Element) -> int:
    while left is not right:
        left, right = (
            (left.box, right) if left.depth >= right.depth else (left, right.box)
        )
    return left.depth


def _detect_regions(tag: str, attributes: dict[str, str | None]) -> set[str]:
    regions = {_REGION_BY_TAG.get(tag)}
    if attributes:
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        regions.update(
            _REGION_BY_KEYWORD.get(word.lower())
            for word in _ATTRIBUTE_WORD_PATTERN.findall(
                _LAYOUT_MODIFIER_PATTERN.sub("", attr_text)
            )
        )
    return regions - {None}


class _BlockParser(HTMLParser):
    """A parser that tracks open elements on a stack and, like a browser, tolerates missing or unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("root")]
        self._open_tags = Counter()
        self._texts, self._paths = [], Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_block()
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            attributes = dict(attrs)
            regions = _detect_regions(tag, attributes)
            is_inline = tag in _INLINE_TAGS or tag in _IGNORED_TAGS
            while not is_inline and (
                (open_tag := self._box().tag) == "p"
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(open_tag)
            is_hidden = "hidden" in attributes or "display:none" in (
                attributes.get("style") or ""
            ).replace(" ", "")
            self._push(
                tag,
                regions,
                is_hidden or tag in _IGNORED_TAGS,
                is_inline and regions <= {ARTICLE, CONTENT},
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._box().tag in _HEADING_TAGS:
            tag = self._box().tag
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            if not self._open[-1].is_inline:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if data and not self._open[-1].is_unseen:
            self._texts.append(data)
            self._paths[self._open[-1].path] += len(data.strip())

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(Block(text, self._box(), self._paths))
            self._texts, self._paths = [], Counter()

    def _push(
        self, tag: str, regions: set[str], is_hidden: bool, is_inline: bool
    ) -> None:
        parent, container = self._open[-1], self._box()
        is_hidden = is_hidden or parent.is_unseen
        if not is_inline:
            self.end_block()
        # Ignore uninformative regions: those wrapping <main>, and a form wrapping an entire article.
        path = (
            parent.path % (1 << REGION_FEATURE_SLICE.start)
            if tag == "main"
            else parent.path
        )
        if ARTICLE in regions:
            path &= ~(1 << _FEATURE_INDEX["form"])
        # An <h1> in an article's header is the headline, not part of the page header.
        if tag == "h1" and path >> _FEATURE_INDEX[ARTICLE] & 1:
            path &= ~(1 << _FEATURE_INDEX["header"])
        for name in (*regions, "div" if tag in _REGION_BY_TAG else tag):
            path |= 1 << _FEATURE_INDEX.get(name, 0)
        self._open.append(
            Element(tag, container, container.depth + 1, path, is_hidden, is_inline)
        )
        self._open_tags[tag] += 1

    def _box(self) -> Element:
        innermost = self._open[-1]
        return innermost.box if innermost.is_inline else innermost

"""Parse a web page into a sequence of text nodes (leaves) and build a feature vector for each one.

The parser is as lenient as a browser: paragraphs, list items and cells close implicitly when the next one starts,
unmatched end tags are ignored, and input may be truncated anywhere. It runs in linear time without recursion.
"""

import html
import math
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import offsets_to_row_indices
from wakeline.llm.texts import Texts

_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]

# Roles implied by a tag or by a token in a class, id or role attribute. All descendants inherit them.
_TAG_ROLES = {
    "article": "article",
    "main": "main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form fieldset",
    "control": "button label legend option",
    "link": "a",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "table": "table",
    "quote": "blockquote pre figure",
    "emphasis": "b strong i em code",
}
_NAME_ROLES = {
    "article": "article articlebody entry post story",
    "main": "main content text body",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager tags links",
    "header": "header head hdr masthead logo top topbar",
    "footer": "footer foot ftr bottom copyright legal contentinfo colophon",
    "sidebar": "sidebar side aside rail widget related recommended trending popular teaser complementary share social",
    "notice": "notice cookie cookies consent gdpr banner alert popup modal overlay dialog disclaimer",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment comments reply replies respond responses discussion disqus",
}
_ROLES = [
    *dict.fromkeys([*_TAG_ROLES, *_NAME_ROLES]),
    "hidden",
    "in content",
    "in furniture",
]
ROLE_BITS = {role: 1 << bit for bit, role in enumerate(_ROLES)}
CONTENT_MASK = ROLE_BITS["article"] | ROLE_BITS["main"]
BOILERPLATE_MASK = sum(
    ROLE_BITS[role]
    for role in "menu header footer sidebar notice advert form control comments hidden".split()
)
# A link's class and id usually describe its target rather than the link itself.
_LINK_MASK = ROLE_BITS["link"] | ROLE_BITS["advert"]
_TAG_BITS = {
    tag: ROLE_BITS[role] for role, tags in _TAG_ROLES.items() for tag in tags.split()
}
_NAME_BITS = {
    name: ROLE_BITS[role]
    for role, names in _NAME_ROLES.items()
    for name in names.split()
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|template|iframe|select|svg)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>"
    r".*?(?:</\1\s*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_OVERLONG_CHARREF_RE = re.compile("&#[0-9]{100,};?")
_NAME_ATTRIBUTE_RE = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_RE = re.compile(r"""\shidden(?![\w"'-])|display:\s*none""", re.IGNORECASE)

_WORD_BUCKETS = 32
_NUMERIC_FEATURE_COUNT = 15
VECTOR_SIZE = len(_ROLES) + _NUMERIC_FEATURE_COUNT + _WORD_BUCKETS


class Element:
    """An HTML element with its own and inherited roles, and statistics for the text it contains.

    ``inset`` is the outermost enclosing inline element in the same block that is marked as boilerplate, if any.
    """

    __slots__ = "tag parent block inset depth roles kind chars link_chars child_chars n_leaves has_title in_densest".split()

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag, self.parent = tag, parent or self
        self.block = parent.block if tag in _INLINE_TAGS else self
        self.depth = parent.depth + (tag not in _INLINE_TAGS) if parent else 0
        own_roles, names = _TAG_BITS.get(tag, 0), ()
        if attributes and tag not in ("html", "body"):
            names = _NAME_WORD_RE.findall(
                " ".join(_NAME_ATTRIBUTE_RE.findall(attributes))
            )
            for name in names:
                own_roles |= _NAME_BITS.get(name.lower(), 0)
            own_roles &= _LINK_MASK if tag == "a" else own_roles
            own_roles |= ROLE_BITS["hidden"] if _HIDDEN_RE.search(attributes) else 0
        self.roles = own_roles | (parent.roles if parent else 0)
        if own_roles & BOILERPLATE_MASK:
            self.roles = (
                self.roles & ~ROLE_BITS["in content"] | ROLE_BITS["in furniture"]
            )
        elif own_roles & CONTENT_MASK:
            self.roles = (
                self.roles & ~ROLE_BITS["in furniture"] | ROLE_BITS["in content"]
            )
        self.inset = (
            (parent.inset or (self if own_roles & BOILERPLATE_MASK else None))
            if tag in _INLINE_TAGS
            else None
        )
        self.kind = (tag, self.depth, *names)
        self.chars = self.link_chars = self.child_chars = self.n_leaves = 0
        self.has_title = tag == "h1"
        self.in_densest = False


class Leaf(NamedTuple):
    """Decoded text between two tags, with its offset in the markup and the index of its block."""

    text: str
    position: int
    block: int
    element: Element
    levels_left: int
    levels_entered: int


class Page:
    """A page parsed into leaves, skipping scripts, styles, comments, similar markup and whitespace-only text."""

    def __init__(self, markup: str):
        self.leaves: list[Leaf] = []
        self._current = Element("", "", None)
        self._elements = [self._current]
        self._open = Counter()
        self._block = self._last_depth = self._least_depth = 0
        self._space = ""
        offset = 0
        for token in _MARKUP_RE.finditer(markup):
            if token.start() > offset:
                self._add_text(markup[offset : token.start()], offset)
            offset = token.end()
            _, closing_slash, tag, attributes = token.groups()
            if tag:
                self._add_tag(tag.lower(), attributes, bool(closing_slash))
        self._add_text(markup[offset:], offset)

    def blocks(self, scores: Sequence[float]) -> list[str]:
        """Return the text of each block whose length-weighted mean leaf score is positive.

        Inline boilerplate, such as an advert within a sentence, is scored separately from the rest of its block.
        """
        weighted_scores: Counter[tuple[int, Element | None]] = Counter()
        for leaf, score in zip(self.leaves, scores, strict=True):
            weighted_scores[leaf.block, leaf.element.inset] += score * len(leaf.text)
        texts_by_block: dict[int, list[str]] = {}
        for leaf in self.leaves:
            is_content = weighted_scores[leaf.block, leaf.element.inset] > 0
            separator = " " if leaf.text[0].isspace() or leaf.text[-1].isspace() else ""
            texts_by_block.setdefault(leaf.block, []).append(
                leaf.text if is_content else separator
            )
        return [
            text
            for parts in texts_by_block.values()
            if (text := " ".join("".join(parts).split()))
        ]

    def measures(self) -> list[tuple[float, ...]]:
        """Compute numeric features for each leaf from its length, its block and the block's parent."""
        self._count_text()
        kind_counts = Counter(
            element.kind for element in self._elements if element.chars
        )
        root, rows = self._elements[0], []
        non_link_chars = root.chars - root.link_chars + 1
        for leaf in self.leaves:
            block = leaf.element.block
            parent = block.parent
            sizes = (
                math.log1p(len(leaf.text)) / 4,
                math.log1p(block.chars) / 4,
                min(parent.n_leaves, 12) / 8,
            )
            link_density = (
                block.link_chars / block.chars,
                parent.link_chars / parent.chars,
            )
            depth_deltas = min(leaf.levels_left, 4) / 2, min(leaf.levels_entered, 4) / 2
            context = (
                block.in_densest,
                parent.has_title,
                block.has_title,
                parent.chars == root.chars,
            )
            kind_flags = (
                kind_counts[block.kind] > 1,
                kind_counts[parent.kind] > 1,
                len(block.kind) > 2,
            )
            rows.append(
                (
                    *sizes,
                    *link_density,
                    *depth_deltas,
                    *context,
                    *kind_flags,
                    (parent.chars - parent.link_chars) / non_link_chars,
                )
            )
        return rows

    def _count_text(self) -> None:
        for leaf in self.leaves:
            element = leaf.element.block
            element.chars += len(leaf.text)
            element.n_leaves += 1
            if leaf.element.roles & ROLE_BITS["link"]:
                element.link_chars += len(leaf.text)
            elif not element.roles & ROLE_BITS["in furniture"]:
                element.parent.child_chars += len(leaf.text)
        for element in self._elements[:0:-1]:
            if element.chars:
                parent = element.parent
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.n_leaves += element.n_leaves
                parent.has_title |= element.has_title
        densest = max(self._elements, key=lambda element: element.child_chars)
        for element in self._elements:
            element.in_densest = element is densest or element.parent.in_densest

    def _add_text(self, raw_text: str, position: int) -> None:
        text = (
            html.unescape(_OVERLONG_CHARREF_RE.sub("\ufffd", raw_text))
            if "&" in raw_text
            else raw_text
        )
        if not text or text.isspace():
            self._space = " " if text else self._space
            return
        depth = self._current.depth
        depth_deltas = self._last_depth - self._least_depth, depth - self._least_depth
        self.leaves.append(
            Leaf(
                self._space + text, position, self._block, self._current, *depth_deltas
            )
        )
        self._space, self._last_depth, self._least_depth = "", depth, depth

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag not in _INLINE_TAGS:
            self._block += 1
        if is_end_tag:
            self._close(tag)
        elif tag not in _VOID_TAGS and not (
            tag not in _INLINE_TAGS and attributes.endswith("/")
        ):
            if tag not in _INLINE_TAGS:
                for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                    if self._current.block.tag == implied_end_tag:
                        self._close(implied_end_tag)
            self._current = Element(tag, attributes, self._current)
            self._elements.append(self._current)
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        target_open_count = max(self._open[tag] - 1, 0)
        while self._open[tag] > target_open_count:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent
        self._least_depth = min(self._least_depth, self._current.depth)


def get_role_class_names(role: str) -> list[str]:
    """Return the CSS class names that map to a role."""
    return _NAME_ROLES[role].split()


def extract_leaf_features(pages: Sequence[Page]) -> np.ndarray:
    """Return one feature row per leaf: role flags for its tag path, numeric features and hashed term frequencies."""
    leaves = [leaf for page in pages for leaf in page.leaves]
    role_flags = (
        np.array([leaf.element.roles for leaf in leaves], np.int64)[:, None]
        >> np.arange(len(_ROLES))
        & 1
    )
    numeric_features = np.array(
        [row for page in pages for row in page.measures()], np.float32
    ).reshape(-1, _NUMERIC_FEATURE_COUNT)
    words = Texts.of(
        pa.array([leaf.text for leaf in leaves], pa.large_string())
    ).words()
    flat_idx = offsets_to_row_indices(words.offsets) * _WORD_BUCKETS + (
        words.hashes.view(np.int64) & (_WORD_BUCKETS - 1)
    )
    counts = np.bincount(flat_idx, minlength=len(leaves) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    return np.hstack(
        [role_flags, numeric_features, counts / (np.diff(words.offsets)[:, None] + 1)],
        dtype=np.float32,
    )

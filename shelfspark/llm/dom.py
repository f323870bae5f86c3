"""Parse possibly malformed HTML into a tree of blocks and compute numeric features for each node.

Block elements are the inner nodes, and the text runs between their tags are the leaves. Inline
markup creates a node only if it is named like an ad or other boilerplate, and anything a browser
would not render as text is skipped. A batch of pages is stored as one array-backed forest in
document order, so a subtree is a contiguous range and its sums are differences of prefix sums.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple
from zlib import crc32

import numpy as np


class NodeKind(IntEnum):
    """Node type, determined by the HTML tag."""

    TEXT, PARAGRAPH, HEADING, HEADLINE, LIST, ITEM, BOX, INLINE = range(8)


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML block-level elements.
_KIND_BY_TAG = {
    tag: kind
    for kind, tags in {
        NodeKind.PARAGRAPH: "p pre blockquote figure figcaption caption address summary legend",
        NodeKind.HEADING: "h2 h3 h4 h5 h6 hgroup",
        NodeKind.HEADLINE: "h1",
        NodeKind.LIST: "ul ol dl table thead tbody tfoot tr",
        NodeKind.ITEM: "li dt dd th",
        NodeKind.BOX: "div section article main td center details fieldset"
        " nav menu aside header footer form dialog search",
    }.items()
    for tag in tags.split()
}
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _word_set(
    "template svg select button object canvas video audio datalist"
)
_FORM_CONTROL_TAGS = _word_set("input select button textarea")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noembed noframes".split()
}

# Elements implicitly closed by each start tag. Any other block closes only an open paragraph.
_IMPLIED_END_TAGS = {
    "li": _word_set("p li"),
    "tr": _word_set("p td th tr"),
    **dict.fromkeys(("dt", "dd"), _word_set("p dt dd")),
    **dict.fromkeys(("td", "th"), _word_set("p td th")),
}

# Tag names and class, id and role keywords that indicate boilerplate or main content.
BOILERPLATE_WORDS = _word_set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar"
    " header masthead banner footer contentinfo colophon copyright legal disclaimer"
    " aside sidebar side rail complementary widget related recommended popular trending tags"
    " notice cookie cookies consent gdpr alert modal popup overlay dialog"
    " ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo"
    " form search login signup subscribe newsletter share sharing social"
    " comment comments reply replies respond responses discussion"
)
# Boilerplate keywords that can also name a section's topic, as in "related-work" or "side-effects".
TOPIC_WORDS = _word_set(
    "navigation copyright legal side rail complementary related recommended popular consent"
    " advertising search sharing social responses discussion"
)
CONTENT_WORDS = _word_set("article main content post entry story body text prose")
_INLINE_BOILERPLATE_WORDS = _word_set(
    "ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo share subscribe"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !--(?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >?
           | \Z )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z0-9]+(?![a-z])")
# A modifier class such as "has-sidebar" describes the layout rather than the element itself.
_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_A-Z]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_BOILERPLATE_PHRASE_PATTERN = re.compile(
    r"©|rights reserved|cookies|advertis|sponsor|subscribe|comments?\b"
)


class _TagInfo(NamedTuple):
    """Metadata derived from a start tag's name and attributes."""

    kind: NodeKind | None
    hidden: bool = False
    furniture_words: int = 0
    topic_words: int = 0
    content_words: int = 0
    look: int = 0


_TEXT_TAG_INFO = _TagInfo(NodeKind.TEXT)


@lru_cache(maxsize=4096)
def _parse_tag(name: str, attribute_text: str) -> _TagInfo:
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    identifiers = " ".join(
        [name, *(attributes.get(key, "") for key in _NAMING_ATTRIBUTES)]
    )
    parts = _NAME_PART_PATTERN.findall(_MODIFIER_PATTERN.sub("", identifiers))
    words = {part.lower().rstrip("0123456789") for part in parts}
    # Section ids usually derive from headings, so a keyword in a multi-word id may just be a topic.
    id_words = [
        part.lower() for part in _NAME_PART_PATTERN.findall(attributes.get("id", ""))
    ]
    topics = TOPIC_WORDS.intersection(id_words if len(id_words) > 1 else ())
    default_kind = (
        NodeKind.BOX
        if "-" in name
        else NodeKind.INLINE if words & _INLINE_BOILERPLATE_WORDS else None
    )
    return _TagInfo(
        kind=_KIND_BY_TAG.get(
            name,
            (
                None
                if name in _VOID_TAGS or name in _RAW_TEXT_END_PATTERNS
                else default_kind
            ),
        ),
        hidden=name in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))),
        furniture_words=len(words & BOILERPLATE_WORDS - topics),
        topic_words=len(topics),
        content_words=len(words & CONTENT_WORDS),
        look=crc32(f"{name} {attributes.get('class', '')}".encode()),
    )


@dataclass
class DomForest:
    """The nodes of several pages in document order. A root is its own ``parent``.

    Text nodes separated only by inline nodes share a ``line`` and keep their surrounding spaces.
    """

    texts: list[str]
    parent: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    furniture_words: np.ndarray
    topic_words: np.ndarray
    content_words: np.ndarray
    look: np.ndarray
    link_chars: np.ndarray
    line: np.ndarray
    controls: np.ndarray

    @property
    def roots(self) -> np.ndarray:
        """The root node index of each page."""
        return np.flatnonzero(self.parent == np.arange(len(self.parent)))

    def lines(self, leaves: Iterable[int]) -> dict[int, str]:
        """Concatenate the text of ``leaves``, given in document order, by line."""
        by_line = groupby(leaves, self.line.__getitem__)
        joined = {
            line: "".join(map(self.texts.__getitem__, group)) for line, group in by_line
        }
        return {line: text.strip().replace("  ", " ") for line, text in joined.items()}

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums_by_end = np.bincount(self.end, values, len(values) + 1)
        return np.cumsum(values - sums_by_end[:-1])


def parse(pages: Iterable[str]) -> DomForest:
    """Parse one or more pages into a forest. Time and memory are linear in the input length."""
    builder = _ForestBuilder()
    for page in pages:
        builder.add_page(page)
    parent, kind, *rest = np.array(builder.nodes, np.int64).T
    controls = np.bincount(np.array(builder.controls, np.int64), minlength=len(parent))
    return DomForest(
        builder.texts, parent, np.array(builder.ends), kind, *rest, controls
    )


class _ForestBuilder:
    def __init__(self):
        self.nodes = []
        self.texts = []
        self.ends = []
        self.controls = []
        # Stack of open (tag name, node) pairs. Hidden elements and their descendants have no node.
        self._open: list[tuple[str, int | None]] = []
        self._open_names = Counter()
        self._run = []
        self._link_chars = 0
        self._link_depth = None
        self._line, self._last_leaf = 0, None

    def add_page(self, page: str) -> None:
        self._push("", self._add_node(len(self.nodes), _TagInfo(NodeKind.BOX)))
        pos = 0
        while markup := _MARKUP_PATTERN.search(page, pos):
            if markup.start() > pos:
                self._add_text(page[pos : markup.start()])
            pos = markup.end()
            closing, name, attributes = markup.groups()
            if closing:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(name := name.lower(), attributes)
                if name in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                    pos = _RAW_TEXT_END_PATTERNS[name].search(page, pos).start()
        self._add_text(page[pos:])
        while self._open:
            self._pop()

    def _start_tag(self, name: str, attributes: str) -> None:
        if name in ("html", "head", "body"):
            return
        tag = (_parse_tag if len(attributes) < 500 else _parse_tag.__wrapped__)(
            name, attributes
        )
        if tag.kind not in (None, NodeKind.INLINE):
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(name, ("p",)):
                self._pop()
        parent = self._open[-1][1]
        if name in _FORM_CONTROL_TAGS and parent is not None:
            self.controls.append(parent)
        if parent is None or tag.hidden:
            if name not in _VOID_TAGS and not attributes.endswith("/"):
                self._push(name, None)
        elif tag.kind is not None:
            self._end_run(tag.kind)
            self._push(name, self._add_node(parent, tag))
        elif self._open_names.get(name) and self._open[-1][0] == name:
            # An element inside a same-named inline node needs its own node to match its end tag.
            self._end_run(NodeKind.INLINE)
            self._push(name, self._add_node(parent, _TagInfo(NodeKind.INLINE)))
        elif name == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else None
        elif name == "br":
            self._run.append(" ")
        elif name == "hr":
            self._end_run()

    def _end_tag(self, name: str) -> None:
        if self._open_names.get(name):
            while self._pop() != name:
                pass
        elif name == "a":
            self._link_depth = None
        elif name == "p" and self._open[-1][1] is not None:
            self._end_run()

    def _push(self, name: str, node: int | None) -> None:
        self._open.append((name, node))
        self._open_names[name] += 1

    def _pop(self) -> str:
        name, node = self._open[-1]
        if node is not None:
            self._end_run(self.nodes[node][1])
            self.ends[node] = len(self.nodes)
        if self._link_depth == len(self._open):
            self._link_depth = None
        self._open.pop()
        self._open_names[name] -= 1
        return name

    def _add_text(self, text: str) -> None:
        if self._open[-1][1] is None:
            return
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._run.append(text)
        if self._link_depth is not None:
            self._link_chars += len(text.strip())

    def _end_run(self, boundary_kind: NodeKind = NodeKind.BOX) -> None:
        if raw := "".join(self._run):
            if text := " ".join(raw.split()):
                padded = " " * raw[0].isspace() + text + " " * raw[-1].isspace()
                link_chars = min(self._link_chars, len(text))
                self._last_leaf = self._add_node(
                    self._open[-1][1], _TEXT_TAG_INFO, padded, link_chars
                )
            elif self._last_leaf is not None and not self.texts[
                self._last_leaf
            ].endswith(" "):
                self.texts[self._last_leaf] += " "
            self._run, self._link_chars = [], 0
        if boundary_kind != NodeKind.INLINE:
            self._line, self._last_leaf = self._line + 1, None

    def _add_node(
        self, parent: int, tag: _TagInfo, text: str = "", link_chars: int = 0
    ) -> int:
        node = len(self.nodes)
        word_counts = tag.furniture_words, tag.topic_words, tag.content_words
        self.nodes.append(
            (parent, int(tag.kind), *word_counts, tag.look, link_chars, self._line)
        )
        self.texts.append(text)
        self.ends.append(node + 1)
        return node


def compute_node_features(forest: DomForest) -> dict[str, np.ndarray]:
    """Return the model's features keyed by name, each with one value per node."""
    node = np.arange(len(forest.parent))
    parent = forest.parent
    kind = forest.kind
    page = np.cumsum(node == parent) - 1
    root = forest.roots[page]
    own_chars = np.fromiter(map(len, map(str.strip, forest.texts)), np.int64)
    chars = forest.below(own_chars)
    blocks = forest.below(kind == NodeKind.TEXT)
    link_density = _share(forest.below(forest.link_chars), chars)
    is_boilerplate = forest.furniture_words > 0
    is_content = forest.content_words > 0
    controls = forest.below(forest.controls)
    headlines = forest.below(kind == NodeKind.HEADLINE)
    depth = forest.above(node != parent)
    has_boilerplate_phrase = np.fromiter(map(_is_boilerplate_text, forest.texts), bool)

    siblings = np.bincount(parent, node != parent, len(node))[parent]
    has_next = forest.end < forest.end[parent]
    next_chars = np.zeros_like(chars)
    previous_chars = np.zeros_like(chars)
    next_chars[has_next] = chars[forest.end[has_next]]
    previous_chars[forest.end[has_next]] = chars[has_next]

    container = _find_nearest_marked_ancestor(forest, kind == NodeKind.BOX)
    main = _find_main_containers(forest, container, own_chars - forest.link_chars)[page]
    contains_main = (node <= main) & (main < forest.end)
    # The node's outermost ancestor that branches off the path from the root to the main container.
    branch = _find_nearest_marked_ancestor(forest, contains_main[parent])
    matches_main = (parent == parent[main]) & (forest.look == forest.look[main])
    return {
        "kind": kind,
        "parent_kind": kind[parent],
        "depth": depth,
        "chars": chars,
        "chars_per_node": chars / (forest.end - node),
        "link_density": link_density,
        "share_of_page": _share(chars, chars[root]),
        "controls": controls,
        "headlines": headlines,
        "furniture_words": forest.furniture_words,
        "content_words": forest.content_words,
        "furniture_above": forest.above(is_boilerplate),
        "furniture_beside_core": forest.above(is_boilerplate & ~contains_main),
        "topic_above": forest.above(forest.topic_words > 0),
        "inline_above": forest.above(kind == NodeKind.INLINE),
        "box_link_density": link_density[container],
        "content_above": forest.above(is_content),
        "content_less_than_core": forest.above(is_content)[main]
        - forest.above(is_content & contains_main),
        "siblings": siblings,
        "share_of_parent": _share(chars, chars[parent]),
        "sibling_link_density": link_density[parent],
        "previous_sibling_chars": previous_chars,
        "next_sibling_chars": next_chars,
        "holds_core": contains_main,
        "levels_outside_core": depth[main] + 1 - forest.above(contains_main),
        "after_core": node >= forest.end[main],
        "in_twin_of_core": forest.above(matches_main),
        "core_furniture": forest.above(is_boilerplate & (headlines == 0))[main],
        "core_content": forest.content_words[main],
        "core_headlines": headlines[main],
        "core_blocks": blocks[main],
        "branch_kind": kind[branch],
        "branch_chars_per_block": _share(chars, blocks)[branch],
        "branch_link_density": link_density[branch],
        "branch_controls": controls[branch],
        "branch_headlines": headlines[branch],
        "branch_boxes": forest.below(kind == NodeKind.BOX)[branch],
        "branch_furniture_phrases": _share(
            forest.below(has_boilerplate_phrase), blocks
        )[branch],
    }


def _is_boilerplate_text(text: str) -> bool:
    return (
        0 < len(text) < 300
        and _BOILERPLATE_PHRASE_PATTERN.search(text.lower()) is not None
    )


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _find_nearest_marked_ancestor(forest: DomForest, marked: np.ndarray) -> np.ndarray:
    """Return each node's nearest marked ancestor, including itself, or its root if none exists."""
    ancestors = np.where(marked, np.arange(len(marked)), forest.parent)
    while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
        ancestors = next_ancestors
    return ancestors


def _find_main_containers(
    forest: DomForest, container: np.ndarray, prose_chars: np.ndarray
) -> np.ndarray:
    """Return each page's most likely article container, used as a reference for the features."""
    size = len(container)
    container_chars = np.bincount(container, prose_chars, size)
    has_headline = np.bincount(container, forest.kind == NodeKind.HEADLINE, size) > 0
    scores = (
        np.where(container_chars > 0, np.log1p(container_chars), -8)
        + 1.5 * has_headline
        + 1.5 * (forest.above(forest.content_words > 0) > 0)
        - 4 * forest.above(forest.furniture_words > 0)
    )
    return np.array(
        [root + scores[root : forest.end[root]].argmax() for root in forest.roots]
    )

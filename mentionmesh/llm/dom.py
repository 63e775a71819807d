"""Parse HTML pages into a flat forest of block elements and text blocks, and extract numeric node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

from mentionmesh.llm.arrays import sizes_to_offsets, run_offsets

# Marks main content in training pages. The value "no" excludes an element from the main content.
LABEL_ATTRIBUTE = "data-main"

# Elements that start a new block, grouped by their typical content.
TAG_KINDS = {
    "root": "html body",
    "container": "div section center details hgroup figure",
    "article": "article main",
    "furniture": "nav aside footer menu dialog address form fieldset legend button label",
    "header": "header",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p blockquote pre figcaption caption summary",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd",
    "cell": "td th",
}
# Tokens in class names, ids and roles, grouped by the page section they usually indicate.
ATTRIBUTE_TOKENS = {
    "content": "article articlebody body content entry main post prose story text",
    "navigation": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination skip tags toolbar",
    "header": "head header masthead topbar logo brand search",
    "footer": "foot footer contentinfo colophon copyright legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget share social",
    "advert": "ad ads adsbygoogle advert advertisement advertising banner promo sponsor sponsored",
    "notice": "alert consent cookie cookies disclaimer gdpr login modal newsletter notice popup signup subscribe",
    "comment": "comment comments discussion replies reply respond responses feedback",
}
TAGS = list(TAG_KINDS)
HINTS = list(ATTRIBUTE_TOKENS)

_KIND_BY_TAG = {
    tag: index for index, tags in enumerate(TAG_KINDS.values()) for tag in tags.split()
}
_HINT_FLAG_BY_TOKEN = {
    token: 1 << bit
    for bit, tokens in enumerate(ATTRIBUTE_TOKENS.values())
    for token in tokens.split()
}
_HIDDEN, _MAIN, _NOT_MAIN = (1 << len(HINTS) + bit for bit in range(3))
_BOILERPLATE_MASK = sum(
    1 << HINTS.index(name)
    for name in ("navigation", "footer", "sidebar", "advert", "notice")
)

# Elements with no readable text: raw text elements, closed only by their own end tag, and embedded markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE)
    for tag in "script style title iframe textarea".split()
}
_EMBEDDED_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s/>])", re.IGNORECASE)
    for tag in "noscript template svg object canvas audio video select".split()
}
_SKIPPED_TAGS = frozenset(_RAW_TEXT_END_PATTERNS | _EMBEDDED_TAG_PATTERNS)
# Void elements, and the elements that each start tag implicitly closes.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")} | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class DomForest:
    """The nodes of a batch of pages in document order. Text blocks are leaves that inherit their parent's kind."""

    def __init__(self, pages: Iterable[str | None]):
        nodes: list[tuple] = []
        roots = []
        for page in pages:
            roots.append(len(nodes))
            _PageParser(nodes).parse(page or "")
        *numeric_columns, self.texts = zip(*nodes) if nodes else [()] * 7
        self.parents, self.depths, self.kinds, self.flags, self.links, self.tags = (
            np.array(numeric_columns, np.int64)
        )
        self.page_offsets = np.array([*roots, len(nodes)])
        self.roots = np.repeat(self.page_offsets[:-1], np.diff(self.page_offsets))
        self.sizes = np.fromiter(map(len, self.texts), np.int64)
        depth_order = np.argsort(self.depths, kind="stable")
        self.levels = np.split(
            depth_order, run_offsets(self.depths[depth_order])[1:-1]
        )[1:]
        """Indices of the non-root nodes, grouped by depth."""

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each node's nearest marked ancestor (including itself), or its root if there is none."""
        ancestors = np.where(is_marked, np.arange(len(is_marked)), self.roots)
        for level in self.levels:
            ancestors[level] = np.maximum(
                ancestors[level], ancestors[self.parents[level]]
            )
        return ancestors

    def labels(self) -> np.ndarray:
        """Return a mask of nodes whose subtree contains text that ``LABEL_ATTRIBUTE`` marks as main content."""
        is_main = (
            self.flags[self.nearest(self.flags & (_MAIN | _NOT_MAIN) > 0)] & _MAIN > 0
        )
        return self.subtree_sums(is_main & (self.sizes > 0)) > 0


def extract_node_features(forest: DomForest) -> np.ndarray:
    """Return the feature matrix, with one row per feature and one column per node."""
    parents = forest.parents
    roots = forest.roots
    depths = forest.depths
    is_text = forest.sizes > 0
    is_kind = {name: (forest.kinds == index) for index, name in enumerate(TAGS)}
    has_hint = {name: (forest.flags >> bit & 1 > 0) for bit, name in enumerate(HINTS)}

    # Subtree density features.
    size = forest.subtree_sums(forest.sizes)
    block_counts = forest.subtree_sums(is_text)
    link_chars = forest.subtree_sums(forest.links)
    link_density = link_chars / np.maximum(size, 1)
    page_share = size / np.maximum(size[roots], 1)
    density = [
        size,
        block_counts,
        link_density,
        page_share,
        size / np.maximum(forest.subtree_sums(forest.tags), 1),
    ]

    # Tag and attribute token features of the node and its ancestors.
    is_boilerplate = (
        is_kind["furniture"]
        | (forest.flags & _BOILERPLATE_MASK > 0)
        | has_hint["comment"]
    )
    is_header = is_kind["header"] | has_hint["header"]
    is_content = (is_kind["article"] | has_hint["content"]) & ~is_boilerplate & ~is_text
    headline_counts = forest.subtree_sums(is_kind["headline"] & is_text)
    content_counts = forest.subtree_sums(is_content)
    boilerplate, header, content = map(
        forest.nearest, (is_boilerplate, is_header, is_content)
    )
    markup = [
        *is_kind.values(),
        *has_hint.values(),
        is_text,
        headline_counts,
        content_counts,
    ]
    markup += [
        boilerplate != roots,
        header != roots,
        content != roots,
        forest.nearest(has_hint["comment"]) != roots,
    ]
    markup += [
        depths - depths[content],
        np.sign(content - boilerplate),
        headline_counts[content],
        content_counts[roots] > 0,
    ]
    markup += [
        page_share[boilerplate],
        headline_counts[boilerplate],
        page_share[content],
    ]

    # Structural features: depth, siblings, and the nearest container, since text blocks rarely have siblings.
    sibling_counts = np.bincount(parents[depths > 0], minlength=len(parents))[parents]
    is_container = (
        is_kind["container"]
        | is_kind["cell"]
        | is_kind["article"]
        | is_boilerplate
        | is_header
    )
    container = forest.nearest(is_container & ~is_text)
    outer_container = container[parents[container]]
    prose_share = np.bincount(
        container, forest.sizes - forest.links, len(container)
    ) / np.maximum((size - link_chars)[roots], 1)
    direct_headlines = np.bincount(
        container, is_kind["headline"] & is_text, len(container)
    )
    headline_cumsum = sizes_to_offsets(
        is_kind["headline"] & is_text & (boilerplate == roots)
    )
    structure = [
        depths,
        sibling_counts,
        size / np.maximum(size[parents], 1),
        size[parents] / np.maximum(sibling_counts, 1),
    ]
    structure += [
        link_density[parents],
        link_density[container],
        block_counts[container],
        direct_headlines[container],
        direct_headlines[outer_container],
    ]
    structure += [
        prose_share[container],
        prose_share[outer_container],
        container == content,
        is_kind["cell"][container],
        headline_cumsum[1:] - headline_cumsum[roots],
    ]
    return np.array(density + markup + structure, np.float32)


class _PageParser:
    """Appends ``(parent, depth, kind, flags, link characters, tags, text)`` per node. Tolerates malformed HTML."""

    def __init__(self, nodes: list[tuple]):
        self._nodes = nodes
        self._open = [("html", len(nodes))]
        self._open_counts: Counter[str] = Counter()
        nodes.append((len(nodes), 0, _KIND_BY_TAG["html"], 0, 0, 1, ""))
        # Open links and flagged inline elements: tag, depth, flags, and the nesting count of the same tag.
        self._inline: list[list] = []
        self._searched_to_end = False
        self._start_block()

    def parse(self, html: str) -> None:
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            is_end_tag, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag in ("br", "hr", "html", "body"):
                self._end_block()
            elif is_end_tag:
                self._close(tag)
            elif tag not in _SKIPPED_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                pos = self._skip(tag, html, pos)
        self._add_text(html[pos:])
        self._end_block()

    def _skip(self, tag: str, html: str, pos: int) -> int:
        """Skip the element whose content starts at ``pos`` and return the offset where parsing resumes."""
        if tag in _RAW_TEXT_END_PATTERNS:
            return (
                end_tag.end()
                if (end_tag := _RAW_TEXT_END_PATTERNS[tag].search(html, pos))
                else len(html)
            )
        match = _EMBEDDED_TAG_PATTERNS[tag].search(html, pos)
        return (
            match.start() if match and match[1] else self._embedded_end(tag, html, pos)
        )

    def _embedded_end(self, tag: str, html: str, pos: int) -> int:
        """Find the end of a nested or unclosed element: its end tag, an ancestor's, or else the next block."""
        nested_counts: Counter[str] = Counter()
        next_block = len(html)
        while match := _MARKUP_PATTERN.search(html, pos):
            pos, name = match.end(), (match[2] or "").lower()
            if match[1]:
                if nested_counts[name]:
                    nested_counts[name] -= 1
                elif name == tag or self._open_counts[name]:
                    return match.start()
            elif not name or name in _VOID_TAGS or match[3].endswith("/"):
                continue
            elif name in _RAW_TEXT_END_PATTERNS and (tag, name) != ("svg", "title"):
                pos = self._skip(name, html, pos)
            else:
                if name in _KIND_BY_TAG:
                    is_nested = any(
                        nested_counts[ancestor]
                        for ancestor in (
                            tag,
                            "foreignobject",
                            "ul",
                            "ol",
                            "dl",
                            "table",
                        )
                    )
                    closes_element = not is_nested and (
                        tag in ("svg", "select") or self._is_ended_by(name)
                    )
                    # Scan to the end of a page at most once, to keep parsing linear.
                    if closes_element or self._searched_to_end:
                        return match.start()
                    next_block = min(next_block, match.start())
                nested_counts[name] += 1
        self._searched_to_end = True
        return next_block

    def _is_ended_by(self, tag: str) -> bool:
        """Return whether opening the block ``tag`` implicitly closes the innermost open block."""
        return self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        )

    def _start(self, tag: str, attributes: str) -> None:
        flags = _parse_attribute_flags(attributes) if attributes else 0
        if tag in _KIND_BY_TAG:
            self._end_block()
            while self._is_ended_by(tag):
                self._pop()
            parent = self._open[-1][1]
            flags |= self._nodes[parent][3] & _HIDDEN
            self._nodes.append(
                (parent, len(self._open), _KIND_BY_TAG[tag], flags, 0, 1, "")
            )
            self._open.append((tag, len(self._nodes) - 1))
            self._open_counts[tag] += 1
        elif tag not in _VOID_TAGS:
            self._tags += 1
            self._open_counts[tag] += 1
            if open_element := next(
                (element for element in self._inline if element[0] == tag), None
            ):
                open_element[3] += tag != "a"
            elif (flags or tag == "a") and len(self._inline) < 16:
                self._inline.append([tag, len(self._open), flags, 0])

    def _close(self, tag: str) -> None:
        if tag not in _KIND_BY_TAG:
            self._open_counts[tag] -= self._open_counts[tag] > 0
            for element in self._inline:
                element[3] -= element[0] == tag
            self._inline = [element for element in self._inline if element[3] >= 0]
        elif self._open_counts[tag]:
            self._end_block()
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        while self._inline and self._inline[-1][1] > len(self._open):
            self._inline.pop()
        return tag

    def _add_text(self, text: str) -> None:
        flags = self._nodes[self._open[-1][1]][3] & _HIDDEN
        is_link = False
        for tag, _, inline_flags, _ in self._inline:
            flags = flags | inline_flags
            is_link = is_link or tag == "a"
        if not flags & _HIDDEN:
            self._parts.append(text := unescape(text))
            if visible_chars := len(text.strip()):
                self._links += visible_chars * is_link
                self._flags &= flags

    def _start_block(self) -> None:
        # A block's flags are the intersection of the flags of its text fragments.
        self._parts, self._links, self._tags, self._flags = [], 0, 0, -1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            tag, parent = self._open[-1]
            link_chars = min(self._links, len(text))
            self._nodes.append(
                (
                    parent,
                    len(self._open),
                    _KIND_BY_TAG[tag],
                    self._flags,
                    link_chars,
                    self._tags,
                    text,
                )
            )
        self._start_block()


def _parse_attribute_flags(attributes: str) -> int:
    flags = 0
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role", "itemprop"):
            for token in _NAME_PART_PATTERN.findall(
                _STATE_CLASS_PATTERN.sub("", value)
            ):
                flags |= _HINT_FLAG_BY_TOKEN.get(token.lower(), 0)
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.lower().replace(" ", "")
        ):
            flags |= _HIDDEN
        elif name == LABEL_ATTRIBUTE:
            flags |= _NOT_MAIN if value == "no" else _MAIN
    return flags

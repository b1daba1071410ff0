"""Parse an HTML page into text blocks and hashes of the subtrees that contain them."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import xxhash

# HTML tags by their role in text extraction: block-level elements, void elements, elements whose
# content is ignored, and boilerplate around an article.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Open elements, besides <p>, that each start tag implicitly closes when end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate, and modifiers that indicate the element
# only contains some (e.g. "has-sidebar").
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disclaimer foot footer "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_STATE_WORDS = frozenset("category has no tag with without".split())
_ARTICLE_NAME = re.compile(
    r"\b(?:article|entry|post|story)[-_]*(?:body|content|text)\b"
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# An ancestor of the headline qualifies as the article above this fraction of the page's text.
_ARTICLE_SHARE = 1 / 3


@dataclass
class Block:
    """Text between block boundaries. ``objections`` counts the signals marking it as boilerplate."""

    text: str
    objections: int

    @property
    def is_content(self) -> bool:
        return not self.objections


@dataclass
class Subtree:
    """An HTML element spanning the block range ``[first, stop)``.

    Its hash covers its path in the DOM, its tags and its text, but not its attributes.
    """

    tag: str
    first: int
    place: int
    in_article: bool = False
    furniture_depth: int = 0
    in_link: bool = False
    unread: bool = False
    is_article: bool = False
    is_furniture: bool = False
    parts: list[bytes] = field(default_factory=list)
    stop: int = 0
    hash: int = 0


def parse_outline(html: str) -> tuple[list[Block], list[Subtree]]:
    """Return the page's blocks in document order and its block-level subtrees that contain text."""
    parser = _OutlineParser()
    parser.feed(html)
    parser.close()
    _unflag_content_wrappers(parser.blocks, parser.subtrees)
    for block, depth in _with_depth(
        parser.blocks, _find_article_subtrees(parser.blocks, parser.subtrees)
    ):
        block.objections += depth == 0
    return parser.blocks, parser.subtrees


def _unflag_content_wrappers(blocks: list[Block], subtrees: list[Subtree]) -> None:
    """Undo the boilerplate penalty from elements that wrap the headline and most of the text.

    Applies only to forms and to elements not flagged by their tag alone.
    """
    landmarks = [tree for tree in subtrees if tree.tag in ("h1", "main")]
    if not all(tree.furniture_depth for tree in landmarks):
        return
    offsets = list(accumulate((len(block.text) for block in blocks), initial=0))
    landmark_starts = sorted(tree.first for tree in landmarks)
    wrappers = [
        tree
        for tree in subtrees
        if tree.is_furniture
        and (tree.tag == "form" or tree.tag not in _BOILERPLATE_TAGS)
        and 2 * (offsets[tree.stop] - offsets[tree.first]) > offsets[-1]
        and bisect_left(landmark_starts, tree.first)
        < bisect_left(landmark_starts, tree.stop)
    ]
    for block, depth in _with_depth(blocks, wrappers):
        block.objections -= depth


def _with_depth(
    blocks: list[Block], trees: list[Subtree]
) -> Iterator[tuple[Block, int]]:
    """Pair each block with the number of ``trees`` containing it, in one pass for any nesting."""
    deltas = [0] * (len(blocks) + 1)
    for tree in trees:
        deltas[tree.first] += 1
        deltas[tree.stop] -= 1
    return zip(blocks, accumulate(deltas))


def _find_article_subtrees(
    blocks: list[Block], subtrees: list[Subtree]
) -> list[Subtree]:
    """Return the main content subtrees and the headline.

    In order of preference: the article containing the headline, all articles, the smallest element
    containing the headline and enough of the text, the ``<main>`` element, or the whole page.
    """
    offsets = list(
        accumulate((block.is_content * len(block.text) for block in blocks), initial=0)
    )
    non_empty = [tree for tree in subtrees if offsets[tree.stop] > offsets[tree.first]]
    articles = [tree for tree in non_empty if tree.is_article]
    headlines = sorted(
        (t for t in non_empty if t.tag == "h1"), key=lambda t: not t.in_article
    )[:1]
    ancestors = [
        t
        for h in headlines
        for t in non_empty
        if t.first <= h.first and h.stop < t.stop
    ]
    body_candidates = [
        tree
        for tree in ancestors
        if tree.tag not in ("header", "section")
        and offsets[tree.stop] - offsets[tree.first] > _ARTICLE_SHARE * offsets[-1]
    ]
    selected = (
        [tree for tree in ancestors if tree.is_article]
        or articles
        or body_candidates[:1]
        or [tree for tree in non_empty if tree.tag == "main"]
        or non_empty[-1:]
    )
    return selected + headlines


class _OutlineParser(HTMLParser):
    """HTML parser that tracks open elements on a stack to handle deep nesting and missing end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [Subtree("", 0, 0)]
        self._depths: dict[str, list[int]] = {}
        self._block_depths = [0]
        self._pieces: list[tuple[str, Subtree]] = []

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS and not self._open[-1].unread:
            self._end_block()
            while self._open[self._block_depths[-1]].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_to(self._block_depths[-1])
            self._block_depths.append(len(self._open))
        depths = self._depths.setdefault(tag, [])
        element = _make_subtree(
            tag, dict(attributes), self._open[-1], len(self.blocks), bool(depths)
        )
        depths.append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._depths.get(tag):
            depth = self._depths[tag][-1]
            if (
                tag in _BLOCK_TAGS
                or tag in _IGNORED_TAGS
                or depth > self._block_depths[-1]
            ):
                self._close_to(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._pieces.append((data, self._open[-1]))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The inherited method may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._close_to(0)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        container = self._open[self._block_depths[-1]]
        depth = container.furniture_depth
        fragments = [
            (data, tree) for data, tree in fragments if tree.furniture_depth == depth
        ]
        if text := " ".join("".join(data for data, _ in fragments).split()):
            link_chars = sum(
                len(data.strip()) for data, tree in fragments if tree.in_link
            )
            is_menu = (
                2 * link_chars > len(text)
                and not container.in_article
                and container.tag != "h1"
            )
            self.blocks.append(Block(text, depth + is_menu))
            container.parts.append(text.encode())

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._block_depths[-1] == len(self._open) - 1:
                self._end_block()
                self._block_depths.pop()
                self._seal(self._open[-1])
            self._depths.get(self._open.pop().tag, [0]).pop()

    def _seal(self, tree: Subtree) -> None:
        if tree.parts:
            digest = xxhash.xxh3_64_digest(b"\0".join(tree.parts), tree.place)
            tree.hash, tree.stop = int.from_bytes(digest, signed=True), len(self.blocks)
            self.subtrees.append(tree)
            if self._block_depths:
                self._open[self._block_depths[-1]].parts.append(digest)


def _make_subtree(
    tag: str, attributes: dict, parent: Subtree, first_block: int, is_nested: bool
) -> Subtree:
    names = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    )
    names = names and _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
    is_article = tag == "article" or bool(names and _ARTICLE_NAME.search(names))
    is_boilerplate = tag in _BOILERPLATE_TAGS and not (
        tag == "header" and parent.in_article
    )
    if names and tag not in ("html", "body", "main"):
        is_boilerplate |= any(
            _is_boilerplate_name(name, parent.in_article) for name in names.split()
        )
    # By HTML convention, a nested <article> represents a user comment.
    is_boilerplate |= tag == "article" and is_nested
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    return Subtree(
        tag,
        first_block,
        place=xxhash.xxh3_64_intdigest(tag.encode(), parent.place),
        in_article=parent.in_article or is_article,
        furniture_depth=parent.furniture_depth + is_boilerplate,
        in_link=parent.in_link or tag == "a",
        unread=parent.unread or tag in _IGNORED_TAGS or bool(is_hidden),
        is_article=is_article,
        is_furniture=is_boilerplate,
    )


def _is_boilerplate_name(name: str, in_article: bool) -> bool:
    """Check a name for boilerplate keywords. Article headers are exempt, as they hold the headline."""
    words = set(re.findall("[a-z]+", name))
    is_site_header = "header" in words and not in_article
    return not words & _STATE_WORDS and (
        is_site_header or bool(words & _BOILERPLATE_WORDS)
    )

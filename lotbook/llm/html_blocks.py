"""Parse HTML, including malformed markup, into text blocks with their DOM context."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

# Elements whose content is neither rendered as text nor parsed as markup.
_NON_RENDERED_TAGS = frozenset(
    "iframe noscript script style template textarea title".split()
)
# Elements that end one block of text and begin another. All others are inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section select summary svg table tbody td tfoot th thead tr ul""".split()
)
# Elements that group blocks, and elements implicitly closed by their next sibling.
_CONTAINER_TAGS = frozenset("article div main section td".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe
    toolbar widget""".split()
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |[!?][^>]*+>?
        |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Numeric references this long are not valid characters and can exceed Python's int parsing limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{99,};?")
_DIGITS = re.compile(r"\d+")

OUTSIDE, IN_MAIN, IN_ARTICLE = range(3)
PAGE = 0


class ElementContext(NamedTuple):
    """An element's position in the DOM, in a form that is comparable across pages.

    ``slot`` is a hash of its path of tags and classes. ``chrome`` counts the enclosing elements
    that are marked as boilerplate, such as menus, ads and comments.
    """

    tag: str
    classes: str
    slot: int
    landmark: int
    chrome: int


class Block(NamedTuple):
    """A run of text, with character references decoded and whitespace collapsed to single spaces.

    Blocks in a ``group`` have the same classes and container. Container ids are local to the page.
    """

    text: str
    place: ElementContext
    group: tuple[int, str]
    is_links: bool


def _is_boilerplate(tag: str, attributes: dict[str, str], landmark: int) -> bool:
    """Return whether the element is marked as boilerplate. An article's own header is content."""
    class_and_id = _MODIFIER_CLASS.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    words = {word.lower() for word in _NAME_WORD.findall(class_and_id)}
    return (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        or (tag != "main" and not words.isdisjoint(_BOILERPLATE_KEYWORDS))
        or (landmark == OUTSIDE and (tag == "header" or "header" in words))
    )


def _build_child_context(
    parent: ElementContext, tag: str, raw_attributes: str
) -> ElementContext:
    matches = _ATTRIBUTE.findall(raw_attributes)
    attributes = {name.lower(): "".join(value) for name, *value in matches}
    classes = _DIGITS.sub("", attributes.get("class", ""))
    role = attributes.get("role")
    landmark = parent.landmark
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        landmark = IN_ARTICLE
    elif "main" in (tag, role):
        landmark = max(landmark, IN_MAIN)
    path_hash = xxhash.xxh3_64_intdigest(f"{parent.slot}/{tag}.{classes}".encode())
    boilerplate_depth = parent.chrome + _is_boilerplate(tag, attributes, landmark)
    return ElementContext(tag, classes, path_hash, landmark, boilerplate_depth)


def parse_blocks(html: str, context_cache: dict[tuple, ElementContext]) -> list[Block]:
    """Return the visible blocks of ``html`` in order. Pages can share one ``context_cache``."""
    parser, position = _BlockParser(context_cache), 0
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    while markup := _MARKUP.search(html, position):
        if position < markup.start():
            parser.text(html[position : markup.start()])
        is_end_tag, tag, attributes = markup.groups("")
        position, tag = markup.end(), tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag not in _NON_RENDERED_TAGS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _NON_RENDERED_END_PATTERNS[tag].search(html, position).end()
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements and accumulates the text between block boundaries."""

    def __init__(self, context_cache: dict[tuple, ElementContext]):
        self.blocks: list[Block] = []
        self._known_places = context_cache
        self._stack = [ElementContext("", "", 0, OUTSIDE, 0)]
        self._containers = [PAGE]
        self._n_containers = 0
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._link_chars = 0

    def text(self, raw_text: str) -> None:
        self._pieces.append(
            unescape(
                _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
        )
        if self._in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            context = self._stack[-1]
            # A container that has a class and directly contains text is grouped like a paragraph.
            container_id = self._containers[
                -2 if context.classes and context.tag in _CONTAINER_TAGS else -1
            ]
            is_mostly_links = 2 * self._link_chars > len(text)
            self.blocks.append(
                Block(text, context, (container_id, context.classes), is_mostly_links)
            )
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.text(" ")
        elif tag in _BLOCK_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self.end_block()
            if self._stack[-1].tag == "p" and tag not in ("button", "select", "svg"):
                self._pop()
            if self._stack[-1].tag == tag and tag in _IMPLICITLY_CLOSED_TAGS:
                self._pop()
            self._push(tag, attributes)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()
            remaining = max(self._open_tags[tag] - 1, 0)
            while self._open_tags[tag] > remaining:
                self._pop()

    def _push(self, tag: str, attributes: str) -> None:
        cache_key = (self._stack[-1], tag, attributes)
        if cache_key not in self._known_places:
            self._known_places[cache_key] = _build_child_context(*cache_key)
        self._stack.append(self._known_places[cache_key])
        self._open_tags[tag] += 1
        if tag in _CONTAINER_TAGS:
            self._n_containers += 1
            self._containers.append(self._n_containers)

    def _pop(self) -> None:
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        if tag in _CONTAINER_TAGS:
            self._containers.pop()

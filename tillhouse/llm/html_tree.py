"""Parse an HTML page into a tree of block-level elements and their text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import xxhash

# Deeper elements are merged into their ancestor at this depth. Their text is preserved.
MAX_DEPTH = 48

# HTML tags by category: containers, text blocks, and void elements (no end tag).
_CONTAINERS = set(
    "address article aside center details dialog div fieldset footer form header hgroup main menu "
    "nav section table td th".split()
)
_HEADINGS = {f"h{level}" for level in range(1, 7)}
_TEXT_BLOCK_TAGS = _HEADINGS | set(
    "blockquote caption dd dl dt figcaption figure legend li ol p pre summary tr ul".split()
)
_BLOCK_TAGS = _CONTAINERS | _TEXT_BLOCK_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}

# Tags, ARIA roles and class or id names that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside button dialog footer form menu nav select".split())
_BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog navigation search".split()
)
_BOILERPLATE_NAME = re.compile(
    r"(?!(?:has|with|no|tag|category)[-_])(?:.*[-_])?(?:ads?|advert\w*|aside|banner|breadcrumbs?|"
    r"comments?|consent|cookies?|copyright|discussion|foot|footer|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|pager|pagination|popup|promo|related|replies|reply|share|side|"
    r"sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar)(?:[-_].*)?"
)
_NON_TEXT_TAGS = set("audio canvas object svg template video".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_DIGITS = re.compile(r"\d+")
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True)
class Node:
    """A node in a site's layout tree. ``key`` is stable across the site's pages.

    Sibling containers are distinguished by position. Sibling text elements with the same label,
    such as the paragraphs of an article, share one node.
    """

    key: int
    parent: "Node | None" = None
    is_running_text: bool = False
    children: list[str] = field(default_factory=list)
    containers: dict[str, int] = field(default_factory=dict)

    def lineage(self) -> list[int]:
        """Return the keys on the path from this node to the root."""
        return [self.key, *self.parent.lineage()] if self.parent else [self.key]


@dataclass(slots=True)
class Element:
    """An open element with its own and inherited flags; ``furniture`` is its boilerplate depth."""

    tag: str
    node: Node
    is_hidden: bool = False
    furniture: int = 0
    in_main: bool = False
    in_article: bool = False


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    is_mostly_links: bool


class Page:
    """A page parsed into layout ``nodes`` and text ``blocks``. Tolerates any malformed markup."""

    def __init__(self, site: int, markup: str | None):
        root = Node(site)
        self.nodes = {site: root}
        self.blocks: list[Block] = []
        self._open = [Element("", root)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder = self._open[0]
        self._in_link = False
        self._link_chars = 0

        markup, position = markup or "", 0
        for match in _MARKUP.finditer(markup):
            if match.start() > position:
                self._text(markup[position : match.start()])
            position, (_, is_end_tag, tag, attributes) = match.end(), match.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(markup[position:])
        self._end_block()

    def _text(self, text: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
            self._pieces.append(text)
            self._holder = element
            self._link_chars += len(text.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._holder, 3 * self._link_chars > 2 * len(text))
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._close()
        if tag == "br":
            self._text(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open_element(tag, attributes)

    def _open_element(self, tag: str, attributes: str) -> None:
        label, role = _get_label_and_role(tag, attributes)
        parent = self._open[-1]
        is_block = tag in _BLOCK_TAGS
        if not is_block and (
            attributes.endswith("/") or not (role or self._open_tags[tag])
        ):
            return
        too_deep = len(self._open) > MAX_DEPTH
        is_boilerplate = role == "furniture" or role == "header" and not parent.in_main
        self._open_tags[tag] += 1
        self._open.append(
            Element(
                tag,
                (
                    self._child(parent.node, tag, label)
                    if is_block and not too_deep
                    else parent.node
                ),
                parent.is_hidden or role == "hidden" or is_boilerplate and not is_block,
                0 if role == "main" else parent.furniture + is_boilerplate,
                parent.in_main or role in ("main", "article"),
                parent.in_article or role == "article",
            )
        )

    def _child(self, parent: Node, tag: str, label: str) -> Node:
        parent.children.append(label)
        if tag in _CONTAINERS:
            parent.containers[label] = parent.containers.get(label, 0) + 1
        key = digest(f"{parent.key}/{label}/{parent.containers.get(label)}")
        if key not in self.nodes:
            self.nodes[key] = Node(key, parent, tag in _TEXT_BLOCK_TAGS)
        return self.nodes[key]

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if tag in _BLOCK_TAGS:
            self._end_block()
        return tag


def digest(text: str) -> int:
    """Return a 63-bit hash of the text."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def normalize_numbers(text: str) -> str:
    """Strip digits so that templated text matches across different dates, counts and ids."""
    return _DIGITS.sub("", text)


@lru_cache(maxsize=4096)
def _get_label_and_role(tag: str, attributes: str) -> tuple[str, str | None]:
    """Return an element's layout label and the role indicated by its markup."""
    matches = _ATTRIBUTE.findall(_CAMEL_CASE_BOUNDARY.sub("-", attributes).lower())
    attrs = {name: "".join(value) for name, *value in matches}
    names = normalize_numbers(f"{attrs.get('id', '')} {attrs.get('class', '')}").split()
    label = ".".join([tag, *names])
    role = attrs.get("role")
    style = attrs.get("style", "").replace(" ", "")
    if tag in _NON_TEXT_TAGS or "hidden" in attrs or "display:none" in style:
        return label, "hidden"
    if "main" in (tag, role):
        return label, "main"
    has_boilerplate_name = any(map(_BOILERPLATE_NAME.fullmatch, names))
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or has_boilerplate_name
        and tag not in _HEADINGS
    ):
        return label, "furniture"
    if "article" in (tag, role):
        return label, "article"
    return label, (
        "header" if any(name.endswith("header") for name in [tag, *names]) else None
    )

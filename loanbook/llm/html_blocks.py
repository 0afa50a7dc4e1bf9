"""Parse HTML, including malformed markup, into blocks of visible text."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Content zones inferred from markup, ordered from definite boilerplate to definite article content.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# Tag names from the HTML standard.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rb ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = "script|style|title|textarea|noscript|iframe"
_BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer menu nav object select svg template".split()
)
_PROSE_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
_CLOSED_BY_SIBLING = frozenset("a dd dt li option p td th tr".split())
# Keywords commonly used in classes, ids and roles to identify page sections.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
_CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())
# Containers nested beyond this depth inherit the enclosing slot.
_MAX_SLOT_DEPTH = 32

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_RAW_TEXT})(?![\w-]).*?(?:</\1\s*>|\Z)|[!?][^>]*+>?"
    rf"|(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES})(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+")


class Element(NamedTuple):
    """An HTML element with its tag ``name``, content ``zone`` and ``path`` of container slots from the root.

    A slot is a hash of a container's tag, classes and parent slot, so it is stable across pages that share
    a template. ``is_sealed`` means no descendant can be article content, regardless of its tag or attributes.
    """

    name: str
    zone: int
    path: tuple[int, ...]
    parent_path: tuple[int, ...]
    is_sealed: bool


class Block(NamedTuple):
    """A block of ``text`` with its containing element (``holder``) and the number of characters inside links."""

    text: str
    holder: Element
    link_chars: int


class BlockParser:
    """HTML block parser that caches parsed elements, since pages from one host share most of their tags."""

    def __init__(self):
        self._elements: dict[tuple, Element] = {}

    def blocks(self, html: str) -> list[Block]:
        """Return non-empty blocks in page order, with character references decoded and whitespace collapsed.

        A ``<br>`` is treated as whitespace within its block. Unmatched end tags are ignored.
        """
        parts = _MARKUP.split(f"<html>{html}")
        stack = [Element("", UNMARKED, (0,), (), False)]
        open_counts = Counter()
        blocks = []
        text_buffer = []
        link_chars = 0
        container = stack[0]
        for i in range(1, len(parts), 5):
            _, closing, name, attributes, tail_text = parts[i : i + 5]
            if name and (name := name.lower()) == "br":
                text_buffer.append(" ")
            elif name:
                if name not in _INLINE and text_buffer:
                    blocks += _build_block(text_buffer, container, link_chars)
                    text_buffer, link_chars = [], 0
                if open_counts.get(name) and (
                    closing
                    or name in _CLOSED_BY_SIBLING
                    and _is_open_sibling(stack, name)
                ):
                    while (closed_name := stack.pop().name) != name:
                        open_counts[closed_name] -= 1
                    open_counts[name] -= 1
                if (
                    not closing
                    and name not in _VOID
                    and not (name == "svg" and attributes.endswith("/"))
                ):
                    key = (stack[-1], name, attributes)
                    stack.append(
                        self._elements.get(key)
                        or self._elements.setdefault(key, _build_element(*key))
                    )
                    open_counts[name] += 1
                if name not in _INLINE:
                    container = stack[-1]
            # Exclude inline boilerplate, such as a hidden span, from the enclosing block.
            if tail_text and (
                stack[-1].zone != FURNITURE or container.zone == FURNITURE
            ):
                text_buffer.append(
                    unescape(_OVERLONG_REFERENCE.sub(r"&#\1", tail_text))
                    if "&" in tail_text
                    else tail_text
                )
                link_chars += len(tail_text.strip()) if open_counts.get("a") else 0
        return blocks + _build_block(text_buffer, container, link_chars)


def _build_block(
    text_buffer: list[str], container: Element, link_chars: int
) -> list[Block]:
    text = " ".join("".join(text_buffer).split())
    return [Block(text, container, link_chars)] if text else []


def _is_open_sibling(stack: list[Element], name: str) -> bool:
    open_tags = (element.name for element in reversed(stack))
    return next(tag for tag in open_tags if tag == name or tag not in _INLINE) == name


def _build_element(parent: Element, name: str, attributes: str) -> Element:
    attr_values = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    labels = " ".join(
        attr_values.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    label_tokens = [
        re.findall("[a-z]+", label) for label in labels if name not in ("html", "body")
    ]
    keywords = {
        token
        for tokens in label_tokens
        if _MODIFIER_KEYWORDS.isdisjoint(tokens)
        for token in tokens
    }
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    is_sealed = (
        parent.is_sealed
        or is_hidden
        or name in _BOILERPLATE_TAGS
        or not keywords.isdisjoint(("comment", "comments"))
    )
    is_page_header = (
        (name == "header" or "header" in keywords)
        and parent.zone < MAIN
        and _CONTENT_KEYWORDS.isdisjoint(keywords)
    )

    if (
        is_sealed
        or is_page_header
        or name == "form"
        or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    ):
        zone = FURNITURE
    elif name == "article":
        # An article inside boilerplate is a teaser, unless a page-level wrapper's class is a false positive.
        zone = UNMARKED if parent.zone == FURNITURE else ARTICLE
    elif (
        name == "main"
        or name not in _INLINE
        and parent.zone != FURNITURE
        and not _CONTENT_KEYWORDS.isdisjoint(keywords)
    ):
        zone = max(parent.zone, MAIN)
    else:
        zone = parent.zone
    is_container = name not in _INLINE and (
        name not in _PROSE_TAGS or "class" in attr_values
    )
    path = parent.path
    if is_container and len(path) < _MAX_SLOT_DEPTH:
        path += (crc32(" ".join([name, *sorted(keywords)]).encode(), path[-1]),)
    return Element(name, zone, path, parent.path, is_sealed)

"""Strip HTML markup, producing one line of text per block and blank lines at container boundaries."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Raw text elements: their content is not parsed as markup and is never displayed as part of an article.
_RAW_TEXT_TAGS = "script|style|title|textarea|iframe|noembed|noframes"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<({_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside body dialog div footer form header html main menu nav section".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        "address blockquote br caption center dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre "
        "summary table tbody td tfoot th thead tr ul".split()
    )
)
# Elements that are implicitly closed when a sibling with the same tag opens.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav noscript object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# A class with one of these prefixes, such as "has-sidebar", is a modifier and does not identify the element's role.
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())

# Content levels, in increasing order of confidence that an element contains the main text.
UNMARKED, NAMED, MAIN, ARTICLE = range(4)


@dataclass(slots=True)
class Line:
    """The text of one block, with its link text length (``linked``) and content level (``mark``)."""

    text: str = ""
    linked: int = 0
    mark: int = UNMARKED


@dataclass(slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    mark: int = UNMARKED
    hidden: bool = False
    furniture: bool = False
    header: bool = False
    in_link: bool = False
    in_heading: bool = False
    holds_title: bool = False
    size: int = 0
    blocks: int = 0


def strip_markup(html: str) -> list[Line]:
    """Return a page's visible text as lines, excluding boilerplate. Malformed HTML is parsed on a best-effort basis."""
    elements, events = _parse(html)
    _propagate_element_properties(elements)
    lines = []
    fragments = []
    link_chars = 0
    content_level = UNMARKED
    for element, text in events:
        if text is not None:
            if (
                not (element.hidden or element.furniture)
                or element.header
                and element.in_heading
            ):
                fragments.append(text)
                link_chars = link_chars + len(text.strip()) * element.in_link
                content_level = max(content_level, element.mark)
            continue
        if words := "".join(fragments).split():
            lines.append(Line(" ".join(words), link_chars, content_level))
        fragments = []
        link_chars = 0
        content_level = UNMARKED
        if element.tag in _CONTAINER_TAGS and not (
            element.parent and element.parent.furniture
        ):
            lines += [Line()] * (2 if element.blocks > 1 else 1)
    return lines


def _parse(html: str) -> tuple[list[_Element], list[tuple[_Element, str | None]]]:
    """Parse HTML into elements (parents first) and events in document order: text, or None for a block boundary."""
    current = _Element("html", None)
    elements, events, open_tags, position = [current], [], Counter(), 0

    def close_tag(tag: str) -> None:
        nonlocal current
        while open_tags[tag]:
            closed, current = current, current.parent
            open_tags[closed.tag] -= 1
            if closed.tag == tag:
                events.extend([(closed, None)] if tag in _BLOCK_TAGS else [])
                return
        events.extend([(_Element("p", current), None)] if tag in _BLOCK_TAGS else [])

    def add_text(text: str) -> None:
        events.append((current, unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))))
        current.size += len(text.strip())

    for match in _MARKUP.finditer(html):
        if match.start() > position:
            add_text(html[position : match.start()])
        position, (_, is_end_tag, tag, attributes) = match.end(), match.groups()
        if not tag:
            continue
        if is_end_tag:
            close_tag(tag.lower())
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS and tag != "br" and open_tags["p"]:
            close_tag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and (current.tag == tag or tag == "a"):
            close_tag(tag)
        elements.append(element := _build_element(tag, attributes, current))
        events.extend([(element, None)] if tag in _BLOCK_TAGS else [])
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            current = element
            open_tags[tag] += 1
    add_text(html[position:])
    return elements, [*events, (elements[0], None)]


def _build_element(tag: str, attributes: str, parent: _Element) -> _Element:
    """Build an element from its own tag and attributes, without inherited properties."""
    content_level = ARTICLE if tag == "article" else MAIN if tag == "main" else UNMARKED
    element = _Element(
        tag,
        parent,
        content_level,
        furniture=tag in _BOILERPLATE_TAGS,
        header=tag == "header",
    )
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if (
            name == "hidden"
            or (name, value) == ("aria-hidden", "true")
            or name == "style"
            and _HIDDEN_STYLE.search(value)
        ):
            element.hidden = tag not in ("html", "body")
        elif name in (
            "class",
            "id",
            "role",
            "itemprop",
        ) and tag not in _HEADING_TAGS | {"html", "body", "main"}:
            for words in (
                [part.lower() for part in _NAME_PART.findall(token)]
                for token in value.split()
            ):
                if not words or words[0] in _MODIFIER_WORDS:
                    continue
                if boilerplate_words := _BOILERPLATE_WORDS.intersection(words):
                    element.furniture, element.header = True, boilerplate_words == {
                        "header"
                    }
                elif _CONTENT_WORDS.intersection(words) and tag in _CONTAINER_TAGS | {
                    "td"
                }:
                    element.mark = max(
                        element.mark, MAIN if name in ("role", "itemprop") else NAMED
                    )
    return element


def _propagate_element_properties(elements: list[_Element]) -> None:
    """Aggregate subtree statistics bottom-up, then propagate inherited properties top-down."""
    root = elements[0]
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.blocks += element.blocks or (
            element.tag in _BLOCK_TAGS and element.size > 0
        )
        element.parent.holds_title |= element.holds_title or element.tag in (
            "h1",
            "main",
        )
    for element in elements[1:]:
        parent = element.parent
        # Some sites wrap the whole page in a form or a container named after its sidebar. These are not boilerplate.
        wraps_page = (
            element.holds_title
            and element.blocks > 1
            and 3 * element.size > 2 * root.size
        )
        element.furniture &= not (
            wraps_page
            and element.tag in ("div", "form", "section")
            and not element.header
        )
        element.hidden |= parent.hidden
        # Headings inside an article's own header count as article content.
        is_article_header = (
            element.header and parent.mark > UNMARKED and not parent.furniture
        )
        element.header = (
            is_article_header or parent.header and not element.furniture
        ) and not element.hidden
        element.furniture |= parent.furniture
        element.mark = max(element.mark, parent.mark)
        element.in_link = parent.in_link or element.tag == "a"
        element.in_heading = parent.in_heading or element.tag in _HEADING_TAGS

"""Lenient HTML parser that extracts the containers and text blocks needed for a site style tree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Container weights for explicitly marked boilerplate, and for names that only suggest boilerplate.
FURNITURE, HINTED = 0.05, 0.8

# How specifically the markup identifies an element as article content.
UNMARKED, IN_MAIN, IN_ARTICLE = range(3)

# Matches comments, non-text elements, declarations, and tags. Any of them may be unterminated on a truncated page.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |[!?][^>]*+>?
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier names like "has-sidebar" or "tag-cookies" describe an element without identifying its role.
_MODIFIER_NAME = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Block-level elements: headings, other prose, lists and tables, page boilerplate, and other containers.
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_PROSE_TAGS = frozenset(
    [
        *HEADINGS,
        *"p li dt dd blockquote pre figcaption caption summary thead tbody tr th".split(),
    ]
)
_LIST_TAGS = frozenset("ul ol dl table td figure".split())
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog form".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _LIST_TAGS
    | _BOILERPLATE_TAGS
    | set("div section article main header center details address".split())
)

# Controls and media, whose text is not prose, and tags that never suppress the text that follows them.
_IGNORED_TAGS = frozenset(
    "button select template svg video audio canvas object".split()
)
_VOID_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in class names, ids and ARIA roles that indicate adverts, any boilerplate, articles, and generic layout.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    discussion feedback foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup
    recommended related replies reply responses search share sharing side sidebar signup social subscribe thread
    toolbar topbar trending""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons container content form icons inner item items left links list
    outer panel posts right section slot stories text tools top unit widget wrap wrapper""".split()
)


class Element(NamedTuple):
    """Properties parsed from a start tag. ``plain`` is true for lists, tables and prose not named as boilerplate."""

    label: str
    weight: float
    marked: int
    plain: bool
    page_header: bool
    silent: bool


@dataclass(slots=True)
class ContainerNode:
    """A container element. ``style`` lists its children's labels, and ``links`` counts the links directly in it."""

    parent: int
    label: str
    tag: str
    weight: float = 1.0
    marked: int = UNMARKED
    plain: bool = False
    links: int = 0
    style: list[str] = field(default_factory=list)


class TextBlock(NamedTuple):
    """A line of text, with its container's index and the tag of its nearest enclosing block element."""

    branch: int
    tag: str
    link_chars: int
    text: str


class _OpenElement(NamedTuple):
    tag: str
    branch: int
    block_tag: str
    silent: bool


class PageParser:
    """Parses pages one at a time, caching parsed start tags across pages."""

    def __init__(self) -> None:
        self._element = lru_cache(4096)(_element)

    def read(self, html: str) -> tuple[list[ContainerNode], list[TextBlock]]:
        """Return a page's containers, parents first, and its visible text blocks in document order.

        Prose elements without attributes, such as paragraphs and headings, count as content of the enclosing container.
        """
        self._branches, self._blocks, self._pending, self._link_chars = (
            [ContainerNode(-1, "body", "body")],
            [],
            [],
            0,
        )
        self._stack, self._open_tags, in_link = (
            [_OpenElement("", 0, "body", False)],
            Counter(),
            False,
        )
        parts = _MARKUP.split(html)
        self._pending.append(unescape(parts[0].removeprefix("\ufeff")))
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            tag = tag and tag.lower()
            if tag in _BLOCK_TAGS or tag in ("br", "hr") and not self._stack[-1].silent:
                self._end_block()
            elif tag == "a":
                in_link = not closing
                self._branches[self._stack[-1].branch].links += in_link
            if closing:
                self._close(tag)
            elif tag in _BLOCK_TAGS:
                self._open_block(tag, attributes)
            elif tag:
                self._open_inline(tag, attributes)
            if text and not self._stack[-1].silent:
                self._pending.append(unescape(text))
                self._link_chars += in_link and len(" ".join(self._pending[-1].split()))
        self._end_block()
        return self._branches, self._blocks

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self._blocks.append(
                TextBlock(
                    self._stack[-1].branch,
                    self._stack[-1].block_tag,
                    self._link_chars,
                    text,
                )
            )
        self._pending, self._link_chars = [], 0

    def _open_block(self, tag: str, attributes: str) -> None:
        self._close("p")
        while (
            tag in _IMPLIED_END_TAGS
            and self._stack[-1].block_tag in _IMPLIED_END_TAGS[tag].split()
        ):
            self._close(self._stack[-1].block_tag)
        (_, node_idx, _, suppressed), element = self._stack[-1], self._element(
            tag, attributes
        )
        if not (suppressed := suppressed or element.silent):
            parent = self._branches[node_idx]
            parent.style.append(element.label)
            if tag not in _PROSE_TAGS or attributes:
                content_level = max(parent.marked, element.marked)
                weight = (
                    FURNITURE
                    if element.page_header and not content_level
                    else element.weight
                )
                self._branches.append(
                    ContainerNode(
                        node_idx,
                        element.label,
                        tag,
                        weight,
                        content_level,
                        element.plain,
                    )
                )
                node_idx = len(self._branches) - 1
        self._push(_OpenElement(tag, node_idx, tag, suppressed))

    def _open_inline(self, tag: str, attributes: str) -> None:
        """Track an inline element only if it suppresses its text or is nested in a tracked element with the same tag."""
        if (
            tag in _IGNORED_TAGS
            or self._open_tags[tag]
            or attributes
            and _RELEVANT_ATTRIBUTE.search(attributes)
        ):
            has_content = (
                tag not in _VOID_TAGS
                and tag not in ("br", "hr")
                and not attributes.endswith("/")
            )
            if has_content and (
                self._open_tags[tag] or self._element(tag, attributes).silent
            ):
                self._push(self._stack[-1]._replace(tag=tag, silent=True))

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open_tags[element.tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1


def _element(tag: str, attributes: str) -> Element:
    """Classify a start tag, using the last non-layout word of each class, id or role name as its keyword.

    For example, "reader-comments-box" is boilerplate, while "social-behaviour" only suggests it. Section and heading
    ids are generated from their titles, so the only keyword accepted from them is "comments".
    """
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    words, keywords = set(), set()
    for attribute in ("class", "id", "role"):
        for name in _MODIFIER_NAME.sub("", attrs.get(attribute, "")).split():
            words.update(
                name_words := [word.lower() for word in _NAME_WORD.findall(name)]
            )
            keyword = [word for word in name_words if word not in _LAYOUT_WORDS][-1:]
            if (
                attribute != "id"
                or tag not in ("section", *HEADINGS)
                or keyword == ["comments"]
            ):
                keywords.update(keyword)
    if tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_WORDS:
        weight = FURNITURE
    else:
        weight = HINTED if words & _BOILERPLATE_WORDS else 1.0
    hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    return Element(
        label=".".join([tag, *sorted(words)]),
        weight=weight,
        marked=(
            IN_ARTICLE
            if tag == "article"
            else IN_MAIN if "main" in (tag, attrs.get("role")) else UNMARKED
        ),
        plain=weight > FURNITURE and (tag in _LIST_TAGS or tag in _PROSE_TAGS),
        page_header=(tag == "header" or "header" in keywords)
        and words.isdisjoint(_ARTICLE_WORDS),
        silent=hidden
        or tag in _IGNORED_TAGS
        or tag not in _BLOCK_TAGS
        and bool(keywords & _ADVERT_WORDS),
    )

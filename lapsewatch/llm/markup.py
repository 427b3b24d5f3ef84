"""Extract text lines from HTML, with blank lines marking layout boundaries."""

import re
from collections.abc import Set
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text extraction.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section".split())
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6"
    " header hgroup li ol p pre summary table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_PAGE_WRAPPER_TAGS = frozenset("article div form section".split())
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS | _BOILERPLATE_TAGS

# Class, id and role keywords that commonly mark boilerplate.
_BOILERPLATE_LABELS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " commentlist comments complementary consent contentinfo cookie cookies copyright dialog"
    " disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo related replies share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget".split()
)
# Modifiers that make a label describe the page rather than the element, e.g. "has-sidebar".
_LABEL_MODIFIERS = frozenset("category has no tag with without".split())
# Headings that identify an unlabelled section as boilerplate, e.g. "12 comments".
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*+(?:(?:readers?'? |user )?comments?|replies|leave a (?:comment|reply)|advertisement"
    r"|related (?:articles|posts|stories)|kommentare|commentaires|comentarios)[\W\d]*+",
    re.IGNORECASE,
)

_TAG = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/<>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CLOSING_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
# Allow one trailing digit, e.g. "sidebar2". Letters between digits indicate a generated name.
_LABEL_WORD = re.compile(
    r"([A-Z]{2,}|[A-Z][a-z]+|(?<![A-Za-z0-9])[a-z]+)[0-9]?(?![a-z0-9])"
)
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Container(NamedTuple):
    """A container element. `layout` hashes its structure and is a weak signal for a plain `div`."""

    number: int = 0
    layout: int = 0
    is_plain: bool = False


class Line(NamedTuple):
    """A text block and its innermost container. `length` excludes link text."""

    text: str
    length: int
    box: Container
    is_headline: bool


BLANK_LINE = Line("", 0, Container(), False)


@dataclass
class Page:
    lines: list[Line] = field(default_factory=list)
    title: str = ""
    links: list[str] = field(default_factory=list)

    @property
    def body_length(self) -> int:
        return sum(line.length for line in self.lines if not line.is_headline)


class _Element(NamedTuple):
    """An open element and the state its descendants inherit."""

    name: str
    number: int
    texts_before: int
    hidden: bool
    in_link: bool
    in_headline: bool
    box: Container
    is_container: bool = False


def strip_markup(html: str, keep_furniture: bool = False) -> Page:
    """Extract a page's text lines, title and link targets, tolerating malformed HTML.

    Scripts, styles and controls are always dropped. Boilerplate (elements marked as menus, ads,
    etc.) is dropped unless `keep_furniture` is set. Every other container emits blank lines at its
    start and end, unless it only subdivides an `article` element.

    Some sites wrap the whole page in a form, or name a wrapper after the sidebar it contains. A
    wrapper with the only headline and most of the text is therefore kept despite such markers.
    """
    first_pass = _parse_html(html, _Reader(keep_furniture))
    if first_pass.around_hidden_headlines and not any(
        line.is_headline for line in first_pass.page.lines
    ):
        second_pass = _parse_html(
            html, _Reader(keep_furniture, wrappers=first_pass.around_hidden_headlines)
        )
        if second_pass.page.body_length > 2 * first_pass.page.body_length:
            return second_pass.page
    return first_pass.page


def _parse_html(html: str, reader: "_Reader") -> "_Reader":
    position = 0
    while tag := _TAG.search(html, position):
        if tag.start() > position:
            reader.add_text(html[position : tag.start()])
        position = tag.end()
        closing, name, attributes = tag.groups("")
        name = name.lower()
        if closing:
            reader.close(name)
        elif name in _RAW_TEXT_TAGS:
            end_tag = _CLOSING_TAG_PATTERNS[name].search(html, position)
            if name == "title" and not reader.page.title:
                reader.page.title = " ".join(
                    _decode_entities(html[position : end_tag.start()]).split()
                )
            position = end_tag.end()
        elif name:
            reader.open(name, attributes)
    reader.add_text(html[position:])
    reader.end_line()
    return reader


class _Reader:
    def __init__(self, keep_furniture: bool, wrappers: Set[int] = frozenset()) -> None:
        self.page = Page()
        self.around_hidden_headlines: set[int] = set()
        self._keep_furniture = keep_furniture
        self._wrappers = wrappers
        self._n_elements = self._n_texts = 0
        self._open = [_Element("", 0, 0, False, False, False, Container())]
        self._depths: dict[str, int] = {}
        self._parts: list[str] = []
        self._link_length = 0

    def add_text(self, raw_text: str) -> None:
        parent = self._open[-1]
        if not parent.hidden:
            text = _decode_entities(raw_text)
            self._parts.append(text)
            self._link_length += len(text.strip()) if parent.in_link else 0

    def end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            parent = self._open[-1]
            length = max(len(text) - self._link_length, 0)
            self.page.lines.append(Line(text, length, parent.box, parent.in_headline))
            self._n_texts += 1
        self._parts, self._link_length = [], 0

    def open(self, name: str, attributes: str) -> None:
        if name in _VOID_TAGS:
            if name in ("br", "hr"):
                self.add_text(" ")
            return
        if name == "a":
            self.close("a")
        elif name in _BLOCK_TAGS:
            self.close("p")
        if name in _IMPLICITLY_CLOSED_TAGS and self._open[-1].name == name:
            self.close(name)

        href = _parse_attributes(attributes).get("href") if name == "a" else None
        if href:
            self.page.links.append(_decode_entities(href))
        parent = self._open[-1]
        self._n_elements += 1
        hidden = name != "main" and (
            parent.hidden or self._is_left_out(name, attributes)
        )
        if name == "h1" and parent.hidden:
            self._note_hidden_headline()
        if name in _BLOCK_TAGS and not parent.hidden:
            self.end_line()
        if name in ("h1", "p") and parent.name == "td" and not parent.is_container:
            # A cell containing paragraphs belongs to a layout table, not a data table.
            self._make_container(len(self.page.lines))
        in_link = parent.in_link or bool(href)
        in_headline = parent.in_headline or name == "h1"
        position = (self._n_elements, self._n_texts)
        container = self._open[-1].box
        self._open.append(
            _Element(name, *position, hidden, in_link, in_headline, container)
        )
        if name in _CONTAINER_TAGS:
            # Articles are self-contained, so each gets a unique layout hash.
            self._make_container(
                self._n_elements if name == "article" else _get_style_key(attributes)
            )
        self._depths[name] = self._depths.get(name, 0) + 1
        if name not in _BLOCK_TAGS and name != "a" and attributes.endswith("/"):
            self.close(name)

    def close(self, name: str) -> None:
        """Close the innermost open element with this tag name and any unclosed descendants."""
        while self._depths.get(name):
            element = self._open[-1]
            if element.name in _BLOCK_TAGS and not element.hidden:
                self.end_line()
                if element.is_container:
                    self._add_gap()
            self._open.pop()
            self._depths[element.name] -= 1
            if element.name == name:
                if name in _SUBHEADING_TAGS and self._announces_furniture(element):
                    self._hide_rest()
                return

    def _note_hidden_headline(self) -> None:
        for element in reversed(self._open):
            if element.number in self.around_hidden_headlines:
                return
            self.around_hidden_headlines.add(element.number)

    def _announces_furniture(self, heading: _Element) -> bool:
        """Return whether the heading is its section's first text and marks it as boilerplate."""
        section = self._open[-1]
        return (
            not self._keep_furniture
            and section.name in ("div", "section", "td")
            and section.texts_before == heading.texts_before == self._n_texts - 1
            and _BOILERPLATE_HEADING.fullmatch(self.page.lines[-1].text) is not None
        )

    def _hide_rest(self) -> None:
        """Blank the last line and skip the rest of the innermost open element."""
        self.page.lines[-1] = BLANK_LINE
        self._open[-1] = self._open[-1]._replace(hidden=True)

    def _make_container(self, style_key: object) -> None:
        element = self._open[-1]
        if element.hidden or (
            self._depths.get("article") and element.name != "article"
        ):
            return
        layout = hash((element.box.layout, element.name, style_key))
        container = Container(
            element.number, layout, is_plain=element.name == "div" and not style_key
        )
        self._open[-1] = element._replace(box=container, is_container=True)
        self._add_gap()

    def _add_gap(self) -> None:
        """Mark a container boundary with one blank line, or two for a main section of the page."""
        parent, container = self._open[-2:]
        is_main_section = container.name in ("article", "td") or parent.name in (
            "",
            "body",
        )
        self.page.lines += [BLANK_LINE, BLANK_LINE] if is_main_section else [BLANK_LINE]

    def _is_left_out(self, name: str, attributes: str) -> bool:
        if self._keep_furniture or name in ("html", "body", "main"):
            return name in _CONTROL_TAGS
        if name in _PAGE_WRAPPER_TAGS and self._n_elements in self._wrappers:
            return "hidden" in _extract_labels(attributes)
        if name in _BOILERPLATE_TAGS or name in _CONTROL_TAGS:
            return True
        labels = _extract_labels(attributes)
        if name == "header" or (
            name == "div" and labels in ({"header"}, {"site", "header"})
        ):
            # Keep headers inside an article because they contain the headline.
            return not (self._depths.get("article") or self._depths.get("main"))
        return "hidden" in labels or not labels.isdisjoint(_BOILERPLATE_LABELS)


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference too long for `int` cannot be a valid code point.
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))


def _parse_attributes(source: str) -> dict[str, str]:
    return {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)}


@lru_cache(maxsize=4096)
def _get_style_key(source: str) -> str:
    """Return the element's class, or else its id without digits so numbered sections match."""
    attributes = _parse_attributes(source)
    return attributes.get("class") or re.sub(r"\d+", "", attributes.get("id", ""))


@lru_cache(maxsize=4096)
def _extract_labels(source: str) -> frozenset[str]:
    """Return the keywords in an element's attributes, plus "hidden" if it is not displayed."""
    attributes = _parse_attributes(source)
    # `aria-label` is free text, so only match its entire value.
    labels = {attributes.get("aria-label", "").lower()} & _BOILERPLATE_LABELS
    for name in ("class", "id", "itemprop", "role"):
        for label in attributes.get(name, "").split():
            words = {word.lower() for word in _LABEL_WORD.findall(label)}
            if words.isdisjoint(_LABEL_MODIFIERS):
                labels |= words if label == "hidden" else words - {"hidden"}
    if "hidden" in attributes or _DISPLAY_NONE.search(attributes.get("style", "")):
        labels.add("hidden")
    return frozenset(labels)

"""Parse a web page into containers and text blocks, tolerating malformed HTML as browsers do."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile

# HTML element categories: void, raw text and inline.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_INLINE_TAGS = set(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture q"
    " rp rt ruby s samp small span strike strong sub sup svg time tt u var".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Non-semantic tags used for page layout.
_LAYOUT_TAGS = {"div", "td"}
# Boilerplate indicators (tags, roles, and words in classes and ids), then content indicators.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies discussion foot footer header masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related replies reply share"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = set("article body content entry main post story text".split())
# Classes with these prefixes describe a page's layout or subject, not the element's purpose.
_MODIFIER_CLASS_PREFIXES = ("has-", "no-", "with-", "tag-", "category-", "author-")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|!(?=--).*?(?:-->|\Z)"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_NUMERIC_SUFFIX = re.compile(r"(?<=[-_])\d++(?!\S)")

# Weights of a block's score for its container and that container's two nearest ancestors.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 3)
_ARTICLE_BONUS, _CONTENT_BONUS = 3.5, 1.5
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element. `box` is the element itself or, if inline, its nearest block ancestor."""

    tag: str
    parent: "_Element | None" = None
    path: int = 0
    is_furniture: bool = False
    bonus: float = 1.0
    is_container: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    bare_children: int = 0
    box: "_Element" = field(init=False)


class Outline:
    """A page's text blocks, and its elements indexed by normalised path.

    A path lists the tags from the body down, each with its classes and id, minus numeric suffixes
    such as in `post-17`. A layout tag without a class or id is identified by its position among
    such siblings. Equal paths share an integer id.
    """

    def __init__(self, html: str):
        root = _Element("body", is_container=True)
        root.box = root
        self._elements = [root]
        self._open = [root]
        self._open_tags: Counter = Counter()
        self._paths: dict[tuple[int, str], int] = {}
        self._blocks: list[tuple[_Element, str, int]] = []
        self._pieces: list[str] = []
        self._link_chars = 0
        self._title = ""
        self._reached_story = False
        offset = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > offset:
                self._add_text(html[offset : markup.start()])
            offset = markup.end()
            raw_tag, raw_text, is_end_tag, tag, attributes = markup.groups()
            if tag and is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self._title = self._title or " ".join(unescape(raw_text).split())
        self._add_text(html[offset:])
        self._end_block()

    def best_path(self) -> str | None:
        """Return the path of the container scoring highest on nearby non-link text, or None."""
        scores: dict[_Element, float] = defaultdict(float)
        for box, text, link_chars in self._blocks_below(0):
            container = box if box.is_container else box.parent.box
            for weight in _ANCESTOR_SCORE_WEIGHTS:
                scores[container] += (len(text) - link_chars) * weight * container.bonus
                if container.parent is None:
                    break
                container = container.parent.box
        if not any(scores.values()):
            return None
        path_id = max(scores, key=scores.get).path
        segments = []
        path_entries = list(self._paths)
        while path_id:
            path_id, segment = path_entries[path_id - 1]
            segments.append(segment)
        return " ".join(["body", *reversed(segments)])

    def text_at(self, path: str) -> str | None:
        """Return the non-boilerplate text of all elements at `path`, or None if none match."""
        path_id = 0
        for segment in path.split(" ")[1:]:
            if (path_id := self._paths.get((path_id, segment))) is None:
                return None
        return "\n\n".join(text for _, text, _ in self._blocks_below(path_id))

    def _blocks_below(self, path_id: int) -> Iterator[tuple[_Element, str, int]]:
        included = set()
        for element in self._elements:
            matches_path = element.path == path_id and element.box is element
            if (
                matches_path or element.parent in included
            ) and not element.is_furniture:
                included.add(element)
        return (block for block in self._blocks if block[0] in included)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            if tag == "br":
                self._add_text(" ")
                self._open[-1].box.is_container |= (
                    self._open[-1].box.tag in _LAYOUT_TAGS
                )
            elif tag == "hr":
                self._end_block()
            return
        is_block_level = tag not in _INLINE_TAGS and not self._open_tags["svg"]
        if is_block_level:
            self._end("p")
            while self._open[-1].box.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1].box.tag)
            self._end_block()
        parent = self._open[-1]
        segment, is_boilerplate, bonus = _classify_element(tag, attributes)
        element = _Element(tag, parent, parent.path, is_boilerplate, bonus)
        if is_block_level:
            element.box, parent.box.is_container = element, True
            element.is_container = bonus > 1 or (tag in _LAYOUT_TAGS and segment != tag)
            if segment in _LAYOUT_TAGS:
                parent.box.bare_children += 1
                segment = f"{segment}:{parent.box.bare_children}"
            element.path = self._paths.setdefault(
                (parent.path, segment), len(self._paths) + 1
            )
        else:
            element.box = parent.box
            element.is_furniture |= parent.is_furniture and parent is not parent.box
        if tag == "main" or (tag == "h1" and self._open_tags["article"]):
            self._clear_wrappers()
        if tag == "h1" and parent.tag == "header" and self._open_tags["article"]:
            # A header at the start of an article contains the headline, so it is not boilerplate.
            parent.is_furniture = parent.parent.chars > 0
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate flag on divs and forms around the first main element or article.

        Wrappers such as a "sidebar-layout" div would otherwise exclude the main content.
        """
        if not self._reached_story:
            self._reached_story = True
            for wrapper in takewhile(
                lambda element: element.tag != "article", self._open
            ):
                wrapper.is_furniture &= wrapper.tag not in ("div", "form")

    def _end(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        while True:
            if self._open[-1].box is self._open[-1]:
                self._end_block()
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            closed.parent.chars += closed.chars
            closed.parent.link_chars += closed.link_chars
            closed.parent.links += closed.links + (closed.tag == "a")
            if (
                closed.links >= _MENU_LINKS
                and closed.link_chars > _MENU_LINK_SHARE * closed.chars
            ):
                self._mark_menu(closed)
            if closed.tag == tag:
                return

    @staticmethod
    def _mark_menu(element: _Element) -> None:
        """Mark a menu as boilerplate and subtract its text from the parent's character counts.

        Otherwise the menu would dominate the link density of a parent with a short article.
        """
        if element.tag != "p" and element.bonus == 1:
            element.is_furniture = True
            element.parent.chars -= element.chars
            element.parent.link_chars -= element.link_chars

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.box is element or not element.is_furniture:
            self._pieces.append(unescape(text))
            self._link_chars += len(text) if self._open_tags["a"] else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            box = self._open[-1].box
            link_chars = min(self._link_chars, len(text))
            self._blocks.append((box, text, link_chars))
            box.chars += len(text)
            box.link_chars += link_chars
            # Treat the parent of a headline that matches the page title as the article.
            if box.tag == "h1" and self._title.startswith(text) and box.parent.parent:
                box.parent.bonus = _ARTICLE_BONUS
        self._pieces, self._link_chars = [], 0


def _classify_element(tag: str, attribute_text: str) -> tuple[str, bool, float]:
    """Return an element's path segment, boilerplate flag and container score multiplier."""
    bonus = {"article": _ARTICLE_BONUS, "main": _CONTENT_BONUS}.get(tag, 1.0)
    if not attribute_text:
        return tag, tag in _BOILERPLATE_TAGS, bonus
    pairs = _ATTRIBUTE.findall(attribute_text)
    attributes = {name.lower(): "".join(value) for name, *value in pairs}
    # Ignore heading and paragraph ids: they are link targets named after the text's topic.
    html_id = (
        ""
        if tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6")
        else attributes.get("id", "")
    )
    classes = f"{attributes.get('class', '')} {html_id}"
    classes = _CAMEL_CASE_BOUNDARY.sub("-", _NUMERIC_SUFFIX.sub("", classes)).lower()
    names = {
        name
        for name in classes.split()
        if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    }
    words = {word for name in names for word in re.split("[-_]", name)}
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or (tag != "main" and not words.isdisjoint(_BOILERPLATE_WORDS))
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
    if attributes.get("role") == "main" or not words.isdisjoint(_CONTENT_WORDS):
        bonus = max(bonus, _CONTENT_BONUS)
    return ".".join([tag, *sorted(names)]), is_boilerplate, bonus

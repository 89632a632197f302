"""Parse an HTML page into a tree of its visible content, inferring omitted optional tags."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape
from itertools import pairwise
from typing import NamedTuple

from cartloom.llm.html_styles import SelectorMatches, StyleIndex

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
# Block-level elements per the HTML standard. SPACED_BLOCKS are those that also have a margin.
SPACED_BLOCKS = (
    HEADINGS | LISTS | frozenset("blockquote dl figure hr p pre table xmp".split())
)
BLOCKS = SPACED_BLOCKS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form "
    "header hgroup legend li main nav search section summary".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_EMBEDDED_TAGS = frozenset("audio canvas datalist svg template video".split())
_NON_RENDERED_TAGS = _EMBEDDED_TAGS | (_RAW_TEXT_TAGS - {"textarea", "xmp"})
# A misnested end tag for one of these doesn't close a block element opened inside it.
_FORMATTING_TAGS = frozenset(
    "a b big code em font i s small span strike strong tt u".split()
)
_SCOPE = CELLS | {"caption", "table", "template"}
_TABLE_SCOPE = frozenset({"table", "template"})
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "table", "tr"}
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCKS | _SCOPE),
    "li": ({"li"}, LISTS | _SCOPE),
    "option": ({"option"}, {"select"} | _SCOPE),
    "tr": (CELLS | {"caption", "tr"}, _TABLE_SCOPE),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, {"dl"} | _SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, BLOCKS | _SCOPE)),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS, (_TABLE_PARTS - {"table"}, _TABLE_SCOPE)),
}
# As in browsers, elements nested deeper than this are flattened into siblings. No text is lost.
_MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Eight digits already exceed the Unicode range, and int() raises on thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_VISIBILITY = {"visible": True, "hidden": False, "collapse": False}
_BLOCK_DISPLAYS = frozenset("block flex flow-root grid list-item table".split())


class Element(NamedTuple):
    """An HTML element. Descendants can override ``visible=False``, but not ``displayed=False``."""

    tag: str
    attributes: dict[str, str]
    children: list
    displayed: bool = True
    visible: bool = True
    styled_as_block: bool = False
    matches: SelectorMatches = SelectorMatches()


def parse_visible_tree(html: str) -> Element:
    """Return the page body as a tree of elements and text nodes, even for malformed markup."""
    tokens = list(_tokenize(re.sub("\r\n?", "\n", html).removeprefix("\ufeff")))
    builder = _TreeBuilder(StyleIndex(_iter_screen_style_sheets(tokens)))
    for is_end, tag, content in tokens:
        if not tag:
            builder.add_text(content)
        elif is_end:
            builder.end(tag)
        else:
            builder.start(tag, content)
    return builder.open[0]


def _tokenize(html: str) -> Iterator[tuple[bool, str, str]]:
    """Yield ``(is_end, tag, attribute_text)`` for tags and ``(False, "", text)`` for text."""
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield False, "", html[position : markup.start()]
        position = markup.end()
        tag = (markup[2] or "").lower()
        if tag:
            yield bool(markup[1]), tag, markup[3]
        if tag in ("pre", "textarea") and not markup[1]:
            position += html.startswith("\n", position)
        if tag in _RAW_TEXT_TAGS and not markup[1]:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(html, position)
                .start()
            )
            yield False, "", html[position:end]
            position = end
    yield False, "", html[position:]


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value for duplicate names."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(text))
    }


def _iter_screen_style_sheets(tokens: list[tuple[bool, str, str]]) -> Iterator[str]:
    for (is_end, tag, attribute_text), (_, _, content) in pairwise(tokens):
        if tag == "style" and not is_end:
            media = (
                _parse_attributes(attribute_text).get("media", "").lower().split(",")
            )
            if {"", "all", "screen"}.intersection(map(str.strip, media)):
                yield content


class _TreeBuilder:
    def __init__(self, styles: StyleIndex):
        self.open = [Element("body", {}, [])]
        self._depths = defaultdict(list)
        self._styles = styles
        self._match_root("html", "")
        self._match_root("body", "")

    def add_text(self, text: str) -> None:
        parent = self.open[-1]
        if parent.visible and self._shows_child(parent, ""):
            self._container().append(
                text if parent.tag == "xmp" else _decode_entities(text)
            )

    def start(self, tag: str, attribute_text: str) -> None:
        # These tags are always implied, and head content is already hidden by its own tags.
        if tag in ("html", "head", "body", "colgroup"):
            if tag in ("html", "body"):
                self._match_root(tag, attribute_text)
            return
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag], outermost=True)
        if tag in CELLS and self.open[-1].tag in ROW_GROUPS | {"table"}:
            self.start("tr", "")

        element = self._styled(tag, _parse_attributes(attribute_text))
        if element.displayed:
            self._container().append(element)
        is_foreign = tag in ("math", "svg") or self._depths["svg"]
        if tag not in _VOID_TAGS and not (is_foreign and attribute_text.endswith("/")):
            self._depths[tag].append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._depths["p"]):
            self.start(tag, "")
        if tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif (
            tag in _FORMATTING_TAGS
            and self.open[-1].displayed
            and self.open[-1].visible
        ):
            self._close({tag}, () if self.open[-1].tag == tag else BLOCKS | _SCOPE)
        else:
            self._close(
                HEADINGS if tag in HEADINGS else {tag},
                () if tag == "template" else _SCOPE,
            )

    def _styled(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self.open[-1]
        style, matches = self._styles.of(tag, attributes, parent.matches)
        display = style.get("display")
        hidden = (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or display == "none"
            or (tag == "dialog" and "open" not in attributes)
        )
        displayed = self._shows_child(parent, tag) and not hidden
        visible = _VISIBILITY.get(style.get("visibility"), parent.visible)
        return Element(
            tag, attributes, [], displayed, visible, display in _BLOCK_DISPLAYS, matches
        )

    def _match_root(self, tag: str, attribute_text: str) -> None:
        """Match selectors against the root but never hide it, as pages only do so while loading."""
        root = self.open[0]
        _, matches = self._styles.of(
            tag, _parse_attributes(attribute_text), root.matches
        )
        step_ids = matches.own if tag == "body" else matches.own | root.matches.own
        self.open[0] = root._replace(
            matches=SelectorMatches(step_ids, matches.inherited)
        )

    def _container(self) -> list:
        return self.open[min(len(self.open) - 1, _MAX_DEPTH)].children

    @staticmethod
    def _shows_child(parent: Element, tag: str) -> bool:
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        return parent.displayed and (tag == "summary" or not is_collapsed)

    def _close(
        self, tags: Collection[str], scope: Collection[str], outermost: bool = False
    ) -> None:
        """Close the innermost or outermost in-scope element in ``tags``, and its descendants."""
        depths = self._innermost(tags)
        scope_depth = max(self._innermost(scope) if depths else [], default=0)
        in_scope = [depth for depth in depths if depth >= scope_depth]
        target_depth = (min if outermost else max)(in_scope, default=len(self.open))
        while len(self.open) > target_depth:
            self._depths[self.open.pop().tag].pop()

    def _innermost(self, tags: Collection[str]) -> list[int]:
        """Return the depth of the innermost open element for each of ``tags``."""
        return [self._depths[tag][-1] for tag in tags if self._depths[tag]]

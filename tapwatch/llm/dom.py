"""Parse HTML into a tree of layout boxes and a list of text blocks, with browser-like recovery from malformed markup."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import xxhash

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HUGE_REFERENCE = re.compile("&#0*+[0-9]{8,};?|&#0{8,}")
DIGITS = re.compile("[0-9]+")

# HTML elements grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption summary address".split()
)
_TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog search".split())
_CONTAINER_TAGS = frozenset(
    "main article section div ul ol dl figure details fieldset center hgroup".split()
)
_CONTROL_TAGS = frozenset(
    "button select datalist svg template object video audio canvas".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _TABLE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS

# Elements with optional end tags: start tag -> (open tags it implicitly closes, tags that bound its scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar header masthead topbar banner
    footer contentinfo copyright sidebar aside complementary widget related recommended share social byline
    notice alert cookie cookies consent popup modal dialog ad ads advert adverts advertisement sponsor sponsored
    promo newsletter subscribe signup login search comment comments reply replies discussion""".split()
)
# Class names such as "has-sidebar" that describe a state or topic rather than the element itself.
_MODIFIER = re.compile(r"(?:^|[-_])(?:has|with|without|no|and|tag|category)[-_]")


@dataclass(slots=True, eq=False)
class Box:
    """A layout element. ``node`` is a hash of its DOM path, stable across the pages of a site.

    ``style`` lists the labels of its child elements, and ``is_furniture`` flags boilerplate. Paragraphs
    and headings without a class, id or role get no box: their text goes into the enclosing box's ``blocks``.
    """

    node: int
    label: str
    parent: "Box | None" = None
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False
    has_title: bool = False
    style: list[str] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    link_chars: int = 0


@dataclass(frozen=True, slots=True)
class _TagInfo:
    """Element properties derived from a start tag."""

    label: str
    is_hidden: bool
    is_article: bool
    furniture_words: frozenset[str]


def _classify_tag(tag: str, attribute_text: str) -> _TagInfo:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    names = [
        name
        for key in ("class", "id", "role")
        for name in DIGITS.sub("", attributes.get(key, "")).split()
    ]
    non_modifier_names = " ".join(name for name in names if not _MODIFIER.search(name))
    words = {
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", non_modifier_names)
    }
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    return _TagInfo(
        label=".".join([tag, *names[:1]]),
        is_hidden=is_hidden or tag in _CONTROL_TAGS,
        is_article=tag in ("article", "main")
        or attributes.get("role") in ("article", "main"),
        furniture_words=_BOILERPLATE_KEYWORDS & words | _BOILERPLATE_TAGS & {tag},
    )


class Page:
    """A parsed page: its ``boxes``, parents first, and its ``blocks`` as (box, text) pairs in document order.

    ``kinds`` caches start tag classifications across pages, since the pages of a site share most of their tags.
    """

    def __init__(self, site: int, markup: str, kinds: dict):
        self.boxes, self.blocks = [Box(site, "body")], []
        self._kinds, self._pieces = kinds, []
        self._open = [("body", self.boxes[0], False)]
        self._depths = defaultdict(list)
        self._siblings = defaultdict(int)
        position = 0
        for match in _MARKUP.finditer(markup):
            if match.start() > position:
                self._text(markup[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(markup[position:])
        self._end_block()

    def _text(self, text: str) -> None:
        _, box, is_hidden = self._open[-1]
        if not is_hidden:
            self._pieces.append(_unescape(text) if "&" in text else text)
            if self._depths["a"]:
                box.link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            block = " ".join("".join(self._pieces).split())
            box = self._open[-1][1]
            self._pieces.clear()
            if block:
                box.blocks.append(block)
                self.blocks.append((box, block))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "hr":
            self._end_block()
        elif tag == "br":
            self._text(" ")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        tag_info = self._kinds.get((tag, attributes)) or self._kinds.setdefault(
            (tag, attributes), _classify_tag(tag, attributes)
        )
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
        _, box, is_hidden = self._open[-1]
        if is_hidden or tag_info.is_hidden:
            is_hidden = True
        elif tag in _BLOCK_TAGS:
            self._end_block()
            box = self._box_for(tag, tag_info, box)
            box.has_title |= tag == "h1"
        else:
            is_hidden = bool(tag_info.furniture_words) and not (
                self._depths["pre"] or self._depths["code"]
            )
        self._depths[tag].append(len(self._open))
        self._open.append((tag, box, is_hidden))

    def _box_for(self, tag: str, tag_info: _TagInfo, parent: Box) -> Box:
        if parent.style[-1:] != [tag_info.label]:
            parent.style.append(tag_info.label)
        if tag_info.label == tag and (
            tag in _PROSE_TAGS or (tag in _TABLE_TAGS and parent.in_article)
        ):
            return parent
        self._siblings[parent, tag_info.label] += 1
        path_key = (
            f"{parent.node} {tag_info.label} {self._siblings[parent, tag_info.label]}"
        )
        # A header inside an article holds its title, so it is not boilerplate.
        is_boilerplate = bool(
            tag_info.furniture_words - {"header"}
            if parent.in_article
            else tag_info.furniture_words
        )
        in_article = parent.in_article or tag_info.is_article
        self.boxes.append(
            Box(
                fingerprint(path_key),
                tag_info.label,
                parent,
                is_boilerplate,
                tag_info.is_article,
                in_article,
            )
        )
        return self.boxes[-1]

    def _close_implied(self, tag: str) -> None:
        self._close(self._innermost(("p",)))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close(close_depth)

    def _end(self, tag: str) -> None:
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            if tag in _BLOCK_TAGS or self._open[depth][1] is self._open[-1][1]:
                self._close(depth)
        elif tag == "p":
            self._end_block()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close(self, depth: int) -> None:
        """Close the open element at ``depth`` and its descendants. The body is never closed."""
        while 0 < depth < len(self._open):
            tag, _, is_hidden = self._open[-1]
            if tag in _BLOCK_TAGS and not is_hidden:
                self._end_block()
            self._depths[tag].pop()
            self._open.pop()


def _unescape(text: str) -> str:
    """Decode character references, including those that exceed Python's digit limit for integer parsing."""
    return html.unescape(
        _HUGE_REFERENCE.sub(lambda match: "�" if match[0].strip("&#0") else "&#0", text)
    )


def fingerprint(text: str) -> int:
    """Return a hash of ``text`` that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1

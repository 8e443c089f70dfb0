"""Parse HTML, including malformed markup, into leaf text blocks in a single linear pass."""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

# Element categories inferred from markup: unmarked, main region, article, form, ambiguous (DOUBTFUL) or boilerplate
# (FURNITURE). A name such as "social-policy", which combines a boilerplate word with another word, is ambiguous.
UNMARKED, REGION, ARTICLE, FORM, DOUBTFUL, FURNITURE = range(6)

BLOCK_TAGS = (
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header legend li main menu nav ol p pre section summary table td th tr ul"
).split()
_TAG_NUMBERS = {tag: index for index, tag in enumerate(BLOCK_TAGS)}
_NAME_BITS = 24
# A path bitmask encodes every tag on the path, the leaf tag, each hashed class word and the leaf's category.
PATH_BITS = 2 * len(BLOCK_TAGS) + _NAME_BITS + FURNITURE + 1

_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
_NON_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script select style svg template textarea title".split()
}

# Tags, and words in classes, ids and ARIA roles, that identify the sections of a page.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement alert banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split()
)
# Words that describe only an element's position or shape.
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box container inner left link links list main page post posts primary right section site "
    "slot top unit wrap wrapper".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_REGION_WORDS = frozenset("content main".split())
_HEADINGS = frozenset("h1 h2 h3".split())

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# State or topic classes, such as "has-sidebar" or "tag-social", do not indicate the element's role.
_MODIFIER = re.compile(r"(?<![a-zA-Z])(?:has|with|no|tag|category)[-_]\S*")


@dataclass(slots=True)
class Element:
    tag: str = ""
    parent: "Element | None" = None
    depth: int = 0
    path: int = 0
    marking: int = UNMARKED
    in_article_header: bool = False
    # Total text length of this element's blocks and those of its direct children.
    characters: int = 0


class Block(NamedTuple):
    text: str
    element: Element
    link_share: float
    # Depth of the lowest common ancestor of this block and the previous one.
    shared_depth: int
    in_title: bool

    def path_bits(self) -> int:
        leaf_tag_bit = 1 << len(BLOCK_TAGS) + _TAG_NUMBERS.get(
            self.element.tag, _TAG_NUMBERS["div"]
        )
        return (
            self.element.path | leaf_tag_bit | 1 << PATH_BITS - 1 - self.element.marking
        )


def extract_leaf_blocks(page: str | None) -> list[Block]:
    """Split visible text at block tags and line breaks, in page order, decoding entities and collapsing whitespace."""
    page = (page or "").removeprefix("\ufeff")
    parser = _BlockParser()
    position = 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in ("br", "hr"):
            parser.end_block()
        elif closing:
            parser.close(tag)
        elif tag in _NON_TEXT_END_PATTERNS:
            if not attributes.endswith("/"):
                end_tag = _NON_TEXT_END_PATTERNS[tag].search(page, position)
                if tag == "title" and not parser.title:
                    parser.title = " ".join(
                        _decode_entities(page[position : end_tag.start()]).split()
                    )
                position = end_tag.end()
        elif tag and tag not in _IGNORED_TAGS:
            parser.open(tag, attributes)
    parser.add_text(page[position:])
    parser.end_all_blocks()
    return parser.blocks


class _BlockParser:
    """Builds text blocks using a stack of open tags, each with its enclosing block element and a hidden flag."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.title = ""
        self._stack = [("", Element(), False)]
        self._open = Counter()
        self._parts = []
        self._linked = 0
        self._shared_depth = 0
        # An inline ad gets its own leaf block. Maps stack height to the interrupted block, which resumes after the ad.
        self._interrupted: dict[int, tuple[list[str], int] | None] = {}

    def add_text(self, raw: str) -> None:
        if not self._stack[-1][2]:
            self._parts.append(_decode_entities(raw))
            self._linked += len(self._parts[-1].strip()) if self._open["a"] else 0

    def end_block(self, element: Element | None = None) -> None:
        element = element or self._stack[-1][1]
        if self._parts and (text := " ".join("".join(self._parts).split())):
            in_title = self.title.startswith(text) or self.title.endswith(text)
            self.blocks.append(
                Block(
                    text,
                    element,
                    min(self._linked / len(text), 1),
                    self._shared_depth,
                    in_title,
                )
            )
            element.characters += len(text)
            (element.parent or Element()).characters += len(text)
            self._shared_depth = element.depth
        self._parts, self._linked = [], 0

    def end_all_blocks(self) -> None:
        """Flush any interrupted blocks before the current one to preserve page order."""
        current = self._parts, self._linked
        for height, (self._parts, self._linked) in reversed(self._waiting()):
            self.end_block(self._stack[height - 1][1])
            self._interrupted[height] = None
        self._parts, self._linked = current
        self.end_block()

    def _waiting(self) -> list[tuple[int, tuple[list[str], int]]]:
        """Return the interrupted blocks that have not been flushed yet, innermost first."""
        return list(
            takewhile(lambda entry: entry[1], reversed(self._interrupted.items()))
        )

    def open(self, tag: str, attributes: str) -> None:
        names, hidden = _parse_attributes(attributes) if attributes else ((), False)
        if tag in _TAG_NUMBERS:
            self.end_all_blocks()
            self.close("p")
            while self._stack[-1][1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._stack[-1][1].tag)
        elif tag == "a":
            self.close("a")
        _, element, parent_hidden = self._stack[-1]
        if tag in _TAG_NUMBERS:
            element = _create_child_element(element, tag, names)
        elif any(
            _ADVERT_WORDS.intersection(name) and _is_boilerplate_name(name)
            for name in names
        ):
            self._interrupted[len(self._stack)] = self._parts, self._linked
            element, self._parts, self._linked = (
                _create_child_element(element, "div", names),
                [],
                0,
            )
        self._stack.append((tag, element, hidden or parent_hidden))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close a tag and any unclosed tags nested inside it. Unmatched end tags are ignored."""
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if self._stack[-1][0] in _TAG_NUMBERS:
                self.end_block()
            elif len(self._stack) - 1 in self._interrupted:
                self.end_block()
                self._parts, self._linked = self._interrupted.pop(
                    len(self._stack) - 1
                ) or ([], 0)
            closed_tag = self._stack.pop()[0]
            self._open[closed_tag] -= 1
            self._shared_depth = min(self._shared_depth, self._stack[-1][1].depth)


def _decode_entities(raw: str) -> str:
    """Decode HTML character references. Decimal references of 20 or more digits become U+FFFD."""
    return (
        html.unescape(re.sub(r"&#[0-9]{20,};?", "\ufffd", raw)) if "&" in raw else raw
    )


def _parse_attributes(attributes: str) -> tuple[list[list[str]], bool]:
    """Return the tokens of each class, id, role and itemprop name, and whether the element is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    tokenised_names = (
        re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
        for name in _MODIFIER.sub("", names).split()
    )
    hidden = "hidden" in values or bool(_HIDING_STYLE.search(values.get("style", "")))
    return [[word.lower() for word in name] for name in tokenised_names], hidden


def _is_boilerplate_name(name: list[str]) -> bool:
    return (
        not _BOILERPLATE_WORDS.isdisjoint(name)
        and set(name) - _BOILERPLATE_WORDS <= _LAYOUT_WORDS
    )


def _create_child_element(parent: Element, tag: str, names: list[list[str]]) -> Element:
    words = [word for name in names for word in name]
    path = parent.path | 1 << _TAG_NUMBERS[tag]
    for word in words:
        path |= 1 << 2 * len(BLOCK_TAGS) + zlib.crc32(word.encode()) % _NAME_BITS
    tokens = {tag, *words}
    boilerplate_tokens = _BOILERPLATE_WORDS.intersection(
        words
    ) | _BOILERPLATE_TAGS.intersection([tag])
    in_article = parent.marking == ARTICLE or (
        parent.marking != FURNITURE and not _ARTICLE_WORDS.isdisjoint(tokens)
    )
    in_header = (boilerplate_tokens == {"header"} and in_article) or (
        parent.in_article_header and not boilerplate_tokens
    )

    if tag == "main":
        category = REGION
    elif in_header and tag in _HEADINGS:
        category = ARTICLE
    elif (
        parent.marking == FURNITURE
        or tag in boilerplate_tokens
        or any(map(_is_boilerplate_name, names))
    ):
        category = FURNITURE
    elif boilerplate_tokens or parent.marking == DOUBTFUL:
        category = DOUBTFUL
    elif tag == "form":
        category = FORM
    elif in_article:
        category = ARTICLE
    else:
        category = parent.marking if _REGION_WORDS.isdisjoint(words) else REGION
    return Element(tag, parent, parent.depth + 1, path, category, in_header)

"""Parse a web page into a list of text blocks, each annotated with metadata from its markup."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML element categories. Every visible, non-inline element starts and ends a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Words in a class, id or role that commonly identify boilerplate and article content, respectively.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
# Words indicating that a class name describes an element's state or topic, as in "has-sidebar", rather than its type.
MODIFIER_WORDS = frozenset("category has is no tag with without".split())

ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class TemplateSlots:
    """Assigns ids to the slots of a site's template. A slot is a path of elements and their classes from the root."""

    ROOT = 0

    def __init__(self):
        self._numbers: dict[tuple, int] = {}
        self._parents, self._tags = [self.ROOT], [""]

    def child(self, parent: int, tag: str, attr_words: tuple[str, ...]) -> int:
        slot = self._numbers.setdefault((parent, tag, attr_words), len(self._tags))
        if slot == len(self._tags):
            self._parents.append(parent)
            self._tags.append(tag)
        return slot

    def digests(self) -> list[int]:
        """Return the hash of each slot's path, indexed by slot. Hashes do not depend on which pages were parsed."""
        digests = [0]
        for parent, tag, attr_words in self._numbers:
            digests.append(
                xxh3_64_intdigest(repr((digests[parent], tag, attr_words)).encode())
            )
        return digests

    def container(self, slot: int) -> int:
        """Return the slot's nearest enclosing ``article`` element, falling back to its parent."""
        ancestor = slot
        while ancestor != self.ROOT and self._tags[ancestor] != "article":
            ancestor = self._parents[ancestor]
        return ancestor or self._parents[slot]

    def inside(self, container: int, slots: Iterable[int]) -> set[int]:
        """Return the container, plus any of the given slots and their ancestors that descend from it."""
        in_container = {self.ROOT: False} | {container: True}
        for slot in slots:
            path = []
            while slot not in in_container:
                path.append(slot)
                slot = self._parents[slot]
            in_container |= dict.fromkeys(path, in_container[slot])
        return {slot for slot, is_inside in in_container.items() if is_inside}


class Block(NamedTuple):
    """The words between two block boundaries, with their template slot and markup context."""

    words: list[str]
    slot: int
    in_article: bool
    in_furniture: bool
    is_headline: bool
    is_link: bool


class _Element(NamedTuple):
    """An open element. ``furniture`` is the slot of the outermost enclosing boilerplate element, if any."""

    tag: str = ""
    slot: int = TemplateSlots.ROOT
    furniture: int | None = None
    in_article: bool = False
    in_headline: bool = False
    in_link: bool = False
    unseen: bool = False


def parse_blocks(html: str, slots: TemplateSlots) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded."""
    parser = _BlockParser(html, slots)
    # An element containing the headline and most of the prose is a layout wrapper rather than boilerplate,
    # even if it is a form or is named after its sidebar.
    for wrapper_slot in (
        () if None in parser.headline_holders else parser.headline_holders
    ):
        if 2 * parser.prose_words[wrapper_slot] > parser.prose_words.total():
            return _BlockParser(html, slots, layout=wrapper_slot).blocks
    return parser.blocks


class _BlockParser(HTMLParser):
    """Collects text blocks, and tracks headlines and non-link word counts by outermost boilerplate element."""

    def __init__(self, html: str, slots: TemplateSlots, layout: int | None = None):
        super().__init__()
        self.blocks: list[Block] = []
        self.headline_holders: set[int | None] = set()
        self.prose_words: Counter[int | None] = Counter()
        self._slots = slots
        self._layout = layout
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        # Treat marked sections as comments, as browsers do. Some HTMLParser versions reject unknown ones.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in INLINE_TAGS and tag not in HIDDEN_TAGS
        if is_block and not self._open[-1].unseen:
            self._end_block()
        if tag in VOID_TAGS:
            return
        open_tag = self._open[-1].tag
        if (open_tag == "p" and is_block) or (
            open_tag == tag and tag in SIBLING_CLOSED_TAGS
        ):
            self.handle_endtag(open_tag)
        self._open.append(self._element(tag, dict(attrs), self._open[-1]))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in HIDDEN_TAGS
            and not self._open[-1].unseen
        ):
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        content_fragments = [
            (text, element) for text, element in fragments if element.furniture is None
        ]
        fragments = (
            content_fragments
            if any(text.strip() for text, _ in content_fragments)
            else fragments
        )
        if text_elements := [element for text, element in fragments if text.strip()]:
            words = "".join([text for text, _ in fragments]).split()
            element = text_elements[0]
            in_boilerplate = element.furniture is not None
            is_link = all(el.in_link for el in text_elements)
            self.blocks.append(
                Block(
                    words,
                    element.slot,
                    element.in_article,
                    in_boilerplate,
                    element.in_headline,
                    is_link,
                )
            )
            if element.in_headline:
                self.headline_holders.add(element.furniture)
            elif not is_link:
                self.prose_words[element.furniture] += len(words)

    def _element(
        self, tag: str, attrs: dict[str, str | None], parent: _Element
    ) -> _Element:
        attr_words = (
            _extract_attribute_words(attrs)
            if attrs and tag not in ("html", "body")
            else ()
        )
        # Paragraphs cannot nest, so an apparently nested <p> is really the sibling of an unclosed one.
        shares_slot = tag in INLINE_TAGS or (
            tag == "p" and self._open_tags[tag] and not attr_words
        )
        slot = (
            parent.slot
            if shares_slot
            else self._slots.child(parent.slot, tag, attr_words)
        )
        is_main = (
            tag == "main"
            or attrs.get("role") == "main"
            or attrs.get("itemprop") == "articleBody"
        )
        is_page_header = (
            "header" in (tag, *attr_words)
            and not parent.in_article
            and ARTICLE_WORDS.isdisjoint(attr_words)
        )
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or is_page_header
            or not BOILERPLATE_WORDS.isdisjoint(attr_words)
        )
        boilerplate_slot = (
            slot if is_boilerplate and parent.furniture is None else parent.furniture
        )
        is_hidden = bool(attrs) and (
            "hidden" in attrs
            or bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
        )
        return _Element(
            tag,
            slot,
            # A wrapper around the main content is layout rather than boilerplate, regardless of its name.
            None if is_main or slot == self._layout else boilerplate_slot,
            parent.in_article or is_main or tag == "article",
            parent.in_headline or tag == "h1",
            parent.in_link or tag == "a",
            parent.unseen or tag in HIDDEN_TAGS or is_hidden,
        )


def _extract_attribute_words(attrs: dict[str, str | None]) -> tuple[str, ...]:
    """Return the lowercase words in an element's classes, id and role, skipping digits and names with modifiers."""
    names = " ".join([attrs.get(key) or "" for key in ("class", "id", "role")]).split()
    words_per_name = (
        [word.lower() for word in ATTRIBUTE_WORD_PATTERN.findall(name)]
        for name in names
    )
    return tuple(
        word
        for words in words_per_name
        if MODIFIER_WORDS.isdisjoint(words[:-1])
        for word in words
    )

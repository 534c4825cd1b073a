"""Parse an HTML page into elements and text blocks, and extract its main content."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from enum import IntEnum
from html import unescape

import xxhash

from reeltrail.llm.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tags, grouped by their role in text extraction.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTAINER_TAGS = frozenset("article body center div html main section td".split())
TEXT_BLOCK_TAGS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup li ol p pre summary table tbody tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav object select svg template".split()
)
LIKELY_BOILERPLATE_TAGS = frozenset(("form", "header"))
# Open elements that each start tag implicitly closes, in addition to a paragraph.
IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate user comments or other boilerplate.
COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related share sharing
    sidebar signup social sponsor sponsored subscribe toolbar""".split()
)
# Keywords that only describe position or layout, such as "bar" in "cookie-bar".
LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box buttons container content entry form inner
    item left links list main page post posts primary reader right secondary section site slot text
    thread top unit user widget wrap wrapper""".split()
)
# Keywords in a class that describe an article setting, such as "open" in "comments-open".
SETTING_WORDS = frozenset("allowed closed disabled enabled off on open".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")
_WORD_CHAR_PATTERN = re.compile(r"\w")
_COPYRIGHT_PATTERN = re.compile(
    r"(?:copyright\W*)?(?:©|\(c\))|copyright \d", re.IGNORECASE
)

# Scoring weights used to locate the article. They do not decide which of its blocks are kept.
_ARTICLE_BONUS = 5
_STATIC_TEXT_WEIGHT = 1e-3
_HINTED_WEIGHT = 0.5
_NAMED_WEIGHT = 0.05


class BoilerplateLevel(IntEnum):
    """How strongly an element's own markup indicates that it is boilerplate."""

    NONE = 0
    WIDGET = 1  # ambiguous: page builders also use "widget" for parts of an article
    HINTED = 2  # a boilerplate keyword among other words, e.g. "story-promo-layout"
    NAMED = 3  # only boilerplate and layout keywords, e.g. "sidebar-right", or a form or header
    COMMENTS = 4
    CERTAIN = 5  # hidden, or a tag such as nav


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the text blocks ``start:end``.

    ``token`` is a hash of its DOM path, ``mark`` is its boilerplate level, and ``furniture`` is
    whether it is finally classified as boilerplate. ``slot`` is the nearest container and ``zone``
    the nearest element with a boilerplate level; either may be the element itself.
    """

    tag: str
    token: int
    parent: Element | None
    start: int
    end: int = 0
    mark: BoilerplateLevel = BoilerplateLevel.NONE
    furniture: bool = False
    in_article: bool = False
    slot: Element | None = None
    zone: Element | None = None

    def lineage(self) -> Iterator[Element]:
        """Yield this element and then its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class TextBlock:
    """A contiguous run of text. ``token`` is a hash of the text and its element's DOM path."""

    text: str
    token: int
    element: Element
    linked: int
    only_links: bool

    @property
    def prose(self) -> int:
        """Number of characters that are neither link text nor boilerplate."""
        return 0 if self.element.furniture else max(len(self.text) - self.linked, 0)

    @property
    def is_trimming(self) -> bool:
        """Whether this is a link-only block or copyright notice to trim from an article's ends."""
        is_item_or_container = (
            self.element.tag == "li" or self.element.tag in CONTAINER_TAGS
        )
        copyright_match = not self.element.in_article and _COPYRIGHT_PATTERN.match(
            self.text
        )
        return bool(copyright_match) or (is_item_or_container and self.only_links)


class Page:
    """A parsed HTML page, with elements and text blocks in document order. Accepts any string."""

    def __init__(self, html: str):
        self.root = self._open = Element("html", 0, None, 0)
        self.root.slot = self.root.zone = self.root
        self.elements: list[Element] = []
        self.blocks: list[TextBlock] = []
        self.title = ""
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False
        self._has_plain = False
        self._depths: Counter[str] = Counter()
        self._read(html)
        self._settle_furniture((), {})

    def identity(self) -> int:
        """Hash the title and content, using only the ``article`` if it contains the headline."""
        content_blocks = [
            b
            for b in self.blocks
            if b.prose or b.element.zone.mark == BoilerplateLevel.HINTED
        ]
        article_blocks = [
            block
            for block in content_blocks
            if block.prose and block.element.in_article
        ]
        blocks_to_hash = (
            article_blocks
            if any(block.element.tag == "h1" for block in article_blocks)
            else content_blocks
        )
        return _hash_token(
            "\n".join([self.title, *(block.text for block in blocks_to_hash)]), 0
        )

    def main_text(
        self,
        static_tokens: Collection[int],
        record_tokens: Collection[int],
        slot_sizes: Mapping[int, float],
    ) -> str:
        """Extract the article text using the host's template. All three arguments may be empty.

        The template is only used to find the article's boundaries. Every non-boilerplate block
        between them is kept, even if it is short or frequently repeated.

        Args:
            static_tokens: Tokens of the static text blocks that belong to the template.
            record_tokens: Tokens of repeated, structured containers, such as comments.
            slot_sizes: Typical content length of each template container, keyed by token.
        """
        if static_tokens or slot_sizes:
            self._settle_furniture(static_tokens, slot_sizes)
        main_token = self._main_slot(static_tokens, slot_sizes)
        main_indices = [
            i
            for i, block in enumerate(self.blocks)
            if block.element.slot.token == main_token and not block.element.furniture
        ]
        if not main_indices:
            return ""
        container, start, headline = self._bounds(main_indices, static_tokens)
        last_idx = max(i for i in main_indices if i < container.end)
        trailing = self._trailing_records(last_idx, record_tokens)
        blocks = [
            block
            for block in self.blocks[start : container.end]
            if not (block.element.furniture or block.element in trailing)
        ]
        content_slots = {main_token} | {
            block.element.slot.token
            for block in blocks
            if block.token not in static_tokens
        }
        content_indices = [
            i
            for i, block in enumerate(blocks)
            if (container.in_article or block.element.slot.token in content_slots)
            and not block.is_trimming
        ]
        article = (
            blocks[content_indices[0] : content_indices[-1] + 1]
            if content_indices
            else []
        )
        return " ".join(block.text for block in (*headline, *article))

    def _main_slot(
        self, static_tokens: Collection[int], slot_sizes: Mapping[int, float]
    ) -> int | None:
        """Return the token of the container with the most content, host-wide if known."""
        counts = Counter(element.token for element in (self.root, *self.elements))
        dynamic_sizes = Counter()
        static_sizes = Counter()
        signal_counts = {}
        body_slots = set()
        for block in self.blocks:
            element, slot = block.element, block.element.slot
            if block.prose:
                (static_sizes if block.token in static_tokens else dynamic_sizes)[
                    slot.token
                ] += block.prose
                num_signals = slot.in_article + (
                    element.tag == "h1" and slot.tag != "body"
                )
                signal_counts[slot.token] = max(
                    signal_counts.get(slot.token, 0), num_signals
                )
                if slot.in_article or element.tag not in HEADING_TAGS:
                    body_slots.add(slot.token)

        def score_slot(token: int) -> tuple[bool, float]:
            # The article's container in one of a host's layouts may be fully static in another.
            typical_size = dynamic_sizes[token] and (
                slot_sizes.get(token) or dynamic_sizes[token] / counts[token]
            )
            size = typical_size + _STATIC_TEXT_WEIGHT * static_sizes[token]
            return token in body_slots, size * _ARTICLE_BONUS ** signal_counts[token]

        return max(signal_counts, key=score_slot, default=None)

    def _bounds(
        self, main_indices: list[int], static_tokens: Collection[int]
    ) -> tuple[Element, int, list[TextBlock]]:
        """Return the article's container, its first block index and any headline preceding it.

        The container is the ``article`` or layout cell enclosing the main slot's blocks, given by
        ``main_indices``. If there is none, it is the smallest element containing both those blocks
        and the headline, so that slots adjacent to the main one are included.
        """
        sizes = Counter()
        for block in map(self.blocks.__getitem__, main_indices):
            sizes[block.element.slot] += block.prose * _STATIC_TEXT_WEIGHT ** (
                block.token in static_tokens
            )
        largest_slot = max(sizes, key=sizes.get)
        ancestors = list(largest_slot.lineage())
        article_element = next((e for e in ancestors if e.tag == "article"), None)
        if article_element or largest_slot.tag == "td":
            container = article_element or largest_slot
            headline_idx = self._headline(container.end, ("h1",), static_tokens)
            precedes_container = (
                headline_idx is not None and headline_idx < container.start
            )
            return (
                container,
                container.start,
                [self.blocks[headline_idx]] if precedes_container else [],
            )

        body_indices = (
            i for i in main_indices if self.blocks[i].element.tag not in HEADING_TAGS
        )
        first_body_idx = next(
            (i for i in body_indices if i >= largest_slot.start), main_indices[-1]
        )
        headline_idx = self._headline(main_indices[-1] + 1, ("h1",), static_tokens)
        headline_idx = (
            self._headline(first_body_idx + 1, ("h2", "h3"), static_tokens)
            if headline_idx is None
            else headline_idx
        )
        start_idx = min(
            main_indices[0], first_body_idx if headline_idx is None else headline_idx
        )
        candidates = [
            e for e in ancestors if e.start <= start_idx and main_indices[-1] < e.end
        ]
        if headline_idx is None:
            candidates = [
                e for e in candidates if e.end - e.start > len(main_indices)
            ] or candidates
        container = next((e for e in candidates if e.tag == "main"), candidates[0])
        starts_in_page_root = (
            container.tag in ("body", "html") and headline_idx is not None
        )
        return container, start_idx if starts_in_page_root else container.start, []

    def _trailing_records(
        self, last_idx: int, record_tokens: Collection[int]
    ) -> set[Element]:
        """Return the user comment elements after block ``last_idx``, with their descendants.

        Inside an ``article``, comments are nested articles. Elsewhere they are the template's
        repeated records, except for sections, table cells and records with headings, which are
        likely to be parts of the article.
        """
        slots_with_headings = {
            b.element.slot.token for b in self.blocks if b.element.tag in ("h2", "h3")
        }
        trailing = set()
        for element in self.elements:
            if element.parent.in_article:
                is_record = element.tag == "article"
            else:
                is_article_part = (
                    element.tag in ("section", "td")
                    or element.token in slots_with_headings
                )
                is_record = element.token in record_tokens and not is_article_part
            if (is_record and element.start > last_idx) or element.parent in trailing:
                trailing.add(element)
        return trailing

    def _headline(
        self, end_idx: int, tags: Collection[str], static_tokens: Collection[int]
    ) -> int | None:
        """Return the index of the last non-static heading in ``tags`` before ``end_idx``."""
        for i in reversed(range(end_idx)):
            block = self.blocks[i]
            if (
                block.element.tag in tags
                and block.prose
                and block.token not in static_tokens
            ):
                return i
        return None

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                if tag == "title":
                    self.title = self.title or html[position : end_match.start()]
                position = end_match.end()
            else:
                self._start_tag(tag, attributes)
        self._add_text(html[position:])
        self._flush()
        while self._open is not self.root:
            self._close()
        self.root.end = len(self.blocks)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        if text:
            self._parts.append(text)
            self._linked += len(text) * self._in_link
            self._has_plain = self._has_plain or not (
                self._in_link or _WORD_CHAR_PATTERN.search(text) is None
            )

    def _flush(self) -> None:
        if self._parts and (
            text := " ".join("".join(self._parts).lstrip("\ufeff").split())
        ):
            only_links = self._linked > 0 and not self._has_plain
            token = _hash_token(text, self._open.token)
            self.blocks.append(
                TextBlock(text, token, self._open, self._linked, only_links)
            )
        self._parts, self._linked, self._in_link, self._has_plain = [], 0, False, False

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in ("html", "head"):
            self._add_text(" " * (tag in ("br", "hr")))
            return
        name, attr_level = (
            _classify_element(tag, attributes)
            if attributes and tag != "body"
            else ("", BoilerplateLevel.NONE)
        )
        tag_level = (
            BoilerplateLevel.CERTAIN
            if tag in BOILERPLATE_TAGS
            else BoilerplateLevel.NAMED * (tag in LIKELY_BOILERPLATE_TAGS)
        )
        is_block = tag in CONTAINER_TAGS or tag in TEXT_BLOCK_TAGS or tag_level
        if is_block or attr_level or self._depths[tag]:
            self._flush()
            tags_to_close = IMPLICIT_END_TAGS.get(tag, ())
            closes_paragraph = is_block and tag not in (
                "button",
                "object",
                "select",
                "svg",
            )
            while (
                self._open.tag == "p" and closes_paragraph
            ) or self._open.tag in tags_to_close:
                self._close()
            parent = self._open
            token = _hash_token(f"<{tag} {name}>", parent.token)
            self._open = Element(
                tag, token, parent, len(self.blocks), mark=max(attr_level, tag_level)
            )
            self._open.zone = self._open if self._open.mark else parent.zone
            self._open.in_article = parent.in_article or tag == "article"
            self._open.slot = self._open if tag in CONTAINER_TAGS else parent.slot
            self.elements.append(self._open)
            self._depths[tag] += 1
            if tag == "svg" and attributes.endswith("/"):
                self._close()
        self._in_link = self._in_link or tag == "a"

    def _end_tag(self, tag: str) -> None:
        self._in_link = self._in_link and tag != "a"
        if self._depths[tag]:
            self._flush()
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self._add_text(" ")

    def _close(self) -> str:
        element, self._open = self._open, self._open.parent
        element.end = len(self.blocks)
        self._depths[element.tag] -= 1
        return element.tag

    def _settle_furniture(
        self, static_tokens: Collection[int], slot_sizes: Mapping[int, float]
    ) -> None:
        """Classify flagged elements as boilerplate, unless they contain the article or headline.

        The boilerplate level is only a heuristic: ``class="sidebar-right"`` may describe the layout
        of the whole page, and a form may wrap the whole page.
        """
        exempt_tokens = {
            element.token
            for element in self._article_zone(static_tokens, slot_sizes).lineage()
        }
        content_elements = [
            block.element
            for block in self.blocks
            if block.element.zone.token in exempt_tokens
        ]
        body_slots = {
            element.slot
            for element in content_elements
            if element.slot.tag not in ("body", "html")
        }
        tags = [element.tag for element in content_elements]
        lacks_headline = "h1" not in tags and HEADING_TAGS.isdisjoint(tags[:1])
        for block in self.blocks:
            tag, zone = block.element.tag, block.element.zone
            if (
                tag == "h1" or (tag, zone.tag) == ("h2", "header")
            ) and zone.mark < BoilerplateLevel.COMMENTS:
                in_body_slot = zone.parent and zone.parent.slot in body_slots
                if zone.in_article or (
                    in_body_slot and lacks_headline and block.token not in static_tokens
                ):
                    exempt_tokens.add(zone.token)
        exempt_tokens |= {
            e.token
            for e in self.elements
            if e.mark == BoilerplateLevel.WIDGET and e.parent.in_article
        }
        for element in self.elements:
            is_boilerplate = element.mark == BoilerplateLevel.CERTAIN or (
                element.mark and element.token not in exempt_tokens
            )
            element.furniture = bool(is_boilerplate) or element.parent.furniture

    def _article_zone(
        self, static_tokens: Collection[int], slot_sizes: Mapping[int, float]
    ) -> Element:
        """Return the flagged element most likely to contain the article, or else the root.

        Each zone is scored by its content length, excluding nested zones. The template takes
        precedence over single-page evidence: static text is heavily down-weighted, and slots count
        for at least their typical content length.
        """
        zone_levels = {self.root: BoilerplateLevel.NONE}
        for element in self.elements:
            if element.mark:
                zone_levels[element] = max(
                    element.mark, zone_levels[element.parent.zone]
                )
        sizes = Counter()
        typical_sizes = Counter()
        tags_by_zone = {zone.token: set() for zone in zone_levels}
        for block in self.blocks:
            element = block.element
            zone_token = block.element.zone.token
            if (
                block.only_links
                or zone_levels[element.zone] == BoilerplateLevel.CERTAIN
            ):
                continue
            is_static = block.token in static_tokens
            if not is_static:
                tags_by_zone[zone_token].add(element.tag)
            if element.tag not in HEADING_TAGS:
                tags_by_zone[zone_token].add(
                    "article" if element.in_article else element.slot.tag
                )
                sizes[zone_token] += (
                    max(len(block.text) - block.linked, 1)
                    * _STATIC_TEXT_WEIGHT**is_static
                )
                typical_sizes[zone_token] = max(
                    typical_sizes[zone_token],
                    slot_sizes.get(element.slot.token, 0) * (not is_static),
                )

        root_tags = tags_by_zone[self.root.token] if sizes[self.root.token] else set()

        def score_zone(zone: Element) -> float:
            size = max(sizes[zone.token], typical_sizes[zone.token])
            zone_tags = tags_by_zone[zone.token]
            wraps_page = zone.tag == "form" and zone.end - zone.start == len(
                self.blocks
            )
            if zone.tag == "header":
                return 0
            return size * (
                1
                if wraps_page
                else _zone_weight(zone_levels[zone], zone_tags, root_tags)
            )

        return max(zone_levels, key=score_zone)


def _zone_weight(
    level: BoilerplateLevel, zone_tags: set[str], root_tags: set[str]
) -> float:
    """Return the weight of a zone's content, given its tags and those of the unflagged content."""
    if level == BoilerplateLevel.NONE:
        return 1
    if root_tags & {"article", "main"} and not (
        level == BoilerplateLevel.WIDGET and zone_tags & {"article", "main"}
    ):
        return 0
    if level == BoilerplateLevel.WIDGET:
        return _HINTED_WEIGHT
    if level >= BoilerplateLevel.COMMENTS:
        return "h1" in zone_tags
    has_article_tags = bool(zone_tags & {"article", "h1", "h2", "main"})
    if root_tags & {"h1", "h2"}:
        return _NAMED_WEIGHT * has_article_tags
    if not has_article_tags:
        return _HINTED_WEIGHT * (level == BoilerplateLevel.HINTED)
    # Any sidebar may have an h2, so an h2 alone is weak evidence if there are paragraphs outside.
    has_strong_signal = (
        level == BoilerplateLevel.HINTED
        or zone_tags & {"article", "h1", "main"}
        or "p" not in root_tags
    )
    return _ARTICLE_BONUS * (1 if has_strong_signal else _NAMED_WEIGHT)


def _hash_token(text: str, parent_token: int) -> int:
    return xxhash.xxh64_intdigest(text.encode(errors="replace"), parent_token) >> 1


def _classify_element(tag: str, attributes: str) -> tuple[str, BoilerplateLevel]:
    """Return the name that distinguishes an element from its siblings and its boilerplate level."""
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    }
    # Classes such as "tag-ads" or "has-comments" are article metadata, not boilerplate markers.
    tokenized_names = [
        (attr_name, _NAME_WORD_PATTERN.findall(name))
        for attr_name in ("class", "id", "role")
        for name in attr_values.get(attr_name, "").split()
        if not name.startswith(("category-", "has-", "no-", "tag-", "with-"))
    ]
    is_hidden = (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    )
    levels = (
        _get_boilerplate_level(tag, attr_name, set(map(str.lower, words)))
        for attr_name, words in tokenized_names
    )
    name = "-".join(tokenized_names[0][1]) if tokenized_names else ""
    return name, (
        BoilerplateLevel.CERTAIN
        if is_hidden
        else max(levels, default=BoilerplateLevel.NONE)
    )


def _get_boilerplate_level(
    tag: str, attr_name: str, words: set[str]
) -> BoilerplateLevel:
    matched_words = words & BOILERPLATE_WORDS
    other_words = words - BOILERPLATE_WORDS - LAYOUT_WORDS
    if not matched_words:
        return BoilerplateLevel.WIDGET if "widget" in words else BoilerplateLevel.NONE
    # The id of a heading or section is usually a link anchor generated from its title.
    is_anchor = attr_name == "id" and (
        tag in HEADING_TAGS or (tag == "section" and other_words)
    )
    if is_anchor or (tag in HEADING_TAGS and matched_words == {"header"}):
        return BoilerplateLevel.NONE
    if matched_words & COMMENT_WORDS and not other_words & SETTING_WORDS:
        return BoilerplateLevel.COMMENTS
    return BoilerplateLevel.HINTED if other_words else BoilerplateLevel.NAMED

"""Parse an HTML page into a flat list of text blocks and their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Matches a comment, declaration or tag. Possessive quantifiers prevent backtracking, so matching
# takes linear time even on malformed markup.
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?
      |<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", re.I
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe an element's state or topic rather than its purpose.
MODIFIER_PATTERN = re.compile(
    r"(?<![\w-])(?:has|with|without|no|is|category|tag|topic)[-_A-Z][\w-]*"
)
QUOTED_PATTERN = re.compile(r"""(?:"[^"]*"|'[^']*')""")
HIDDEN_PATTERN = re.compile(r"(?:^|\s)hidden(?![^\s=/])", re.I)
DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.I)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{20,};?")

# HTML tags grouped by how they affect text extraction.
NON_TEXT_TAGS = set(
    "script style title textarea noscript template svg iframe select button".split()
)
HEADING_RANKS = {"h1": 3, "h2": 2, "h3": 1, "h4": 1, "h5": 1, "h6": 1}
PARAGRAPH_TAGS = set(HEADING_RANKS) | set(
    """p ul ol li dl dt dd blockquote pre figure figcaption address caption table thead tbody
    tfoot tr th summary legend""".split()
)
BOILERPLATE_TAGS = set("nav footer aside form menu dialog".split())
CONTAINER_TAGS = set(
    "html body main article section div td center details fieldset".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS | {"header"}
IMPLICITLY_CLOSED_TAGS = set("li dt dd td th tr".split())

# Keywords found in class names, ids and roles. The second set is ambiguous: its keywords are also
# used for article wrappers and sections.
BOILERPLATE_NAMES = set(
    """ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal
    nav navbar newsletter notice pager pagination popup promo replies share signup sponsor sponsored
    subscribe toolbar topbar""".split()
)
POSSIBLE_BOILERPLATE_NAMES = set(
    """alert banner dialog header navigation recommended related reply search sharing sidebar
    social widget""".split()
)
ARTICLE_NAMES = set("article entry post story".split())

# Boilerplate scores, in order: the tag or name sometimes indicates boilerplate, it usually does,
# or the element is hidden. Higher scores mean the element is less likely to hold main content.
SOME_DOUBT, STRONG_DOUBT, UNSEEN = 1, 3, 5


@dataclass
class Element:
    """A block-level element and the range of text blocks it contains."""

    tag: str
    first: int
    doubt: int = 0
    is_article: bool = False
    end: int = 0


class Page:
    """A parsed HTML page: its text blocks, and its non-empty elements in post-order."""

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.link_densities: list[float] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_pieces = []
        self._link_depth = None
        self._read(html)
        while self._open:
            self._close()

    def _read(self, html: str) -> None:
        pos, unclosed_tags = 0, set()
        while markup := MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos, tag = markup.end(), (markup[2] or "").lower()
            if markup[1]:
                self._end_tag(tag)
            elif tag not in NON_TEXT_TAGS:
                self._start_tag(tag, markup[3])
            elif tag not in unclosed_tags and not markup[3].endswith("/"):
                if end_match := re.compile(rf"</{tag}(?=[\s/>])", re.I).search(
                    html, pos
                ):
                    pos = end_match.start()
                elif tag in ("script", "style"):
                    return
                else:
                    unclosed_tags.add(tag)
        self._add_text(html[pos:])

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            text = unescape(OVERLONG_CHAR_REF_PATTERN.sub("�", raw_text))
            self._pieces.append(text)
            if self._link_depth is not None:
                self._link_pieces.append(text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else None
        elif tag == "hr" or (tag == "br" and self._follows_break()):
            self._end_block()
        elif tag == "br":
            self._pieces.append(None)
        elif tag in BLOCK_TAGS:
            self._end_block()
            if self._open[-1].tag == "p":
                self._close()
            if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
                self._close()
            self._open.append(_describe(tag, attributes, len(self.texts)))
            self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        elif tag in BLOCK_TAGS:
            self._end_block()
            while self._open_tags[tag] and self._close().tag != tag:
                pass

    def _follows_break(self) -> bool:
        """Return whether the buffered text ends with a line break, which is stored as None.

        A single line break becomes a space; two consecutive breaks end the block.
        """
        trailing_pieces = [
            piece for piece in self._pieces[-2:] if piece is None or piece.strip()
        ]
        return bool(trailing_pieces) and trailing_pieces[-1] is None

    def _close(self) -> Element:
        self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end = len(self.texts)
        if element.end > element.first:
            self.elements.append(element)
        if self._link_depth is not None and self._link_depth > len(self._open):
            self._link_depth = None
        return element

    def _end_block(self) -> None:
        if not self._pieces:
            return
        words = "".join(
            " " if piece is None else piece for piece in self._pieces
        ).split()
        if words:
            self.texts.append(" ".join(words))
            n_link_words = len(" ".join(self._link_pieces).split())
            # Separators between menu links, such as pipes and dots, don't count as words.
            n_words = n_link_words and sum(
                any(map(str.isalnum, word)) for word in words
            )
            self.link_densities.append(n_link_words / max(n_words, n_link_words, 1))
        self._pieces, self._link_pieces = [], []


def _describe(tag: str, attributes: str, first_block: int) -> Element:
    boilerplate_score = (
        STRONG_DOUBT if tag in BOILERPLATE_TAGS else SOME_DOUBT * (tag == "header")
    )
    is_article = tag in ("article", "main")
    if attributes and tag not in ("html", "body"):
        attribute_values = MODIFIER_PATTERN.sub(
            "", " ".join(NAME_ATTRIBUTE_PATTERN.findall(attributes))
        )
        names = {part.lower() for part in NAME_PART_PATTERN.findall(attribute_values)}
        if HIDDEN_PATTERN.search(
            QUOTED_PATTERN.sub("", attributes)
        ) or DISPLAY_NONE_PATTERN.search(attributes):
            boilerplate_score = UNSEEN
        elif names & BOILERPLATE_NAMES:
            boilerplate_score = STRONG_DOUBT
        elif names & POSSIBLE_BOILERPLATE_NAMES:
            boilerplate_score = max(boilerplate_score, SOME_DOUBT)
        elif tag in CONTAINER_TAGS and names & ARTICLE_NAMES:
            is_article = True
    return Element(tag, first_block, boilerplate_score, is_article)

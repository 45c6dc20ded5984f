"""Tokenize an HTML page into tags and text runs, annotated with the context used to score them."""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

#: Inline HTML elements, and void elements (those without an end tag).
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s "
    "samp select small span strike strong sub sup svg time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
#: HTML elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": frozenset(
        "address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer form "
        "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table td th tr ul".split()
    ),
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

#: Tags and class/id/role keywords that indicate boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav noscript object select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply "
    "share sidebar signup social sponsor sponsored subscribe toolbar topbar trending".split()
)

#: Token zones: in boilerplate, inside the article element, outside it, or on a page with no article element.
FURNITURE = "furniture"
ARTICLE = "article"
BESIDE = "beside"
UNMARKED = "unmarked"
#: Names for text tokens. They cannot collide with tag names.
WORDS, LINK_WORDS = "#words", "#link"

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)>?|[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE,
)
_LABEL_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
#: Labels such as ``has-sidebar`` and ``tag-social`` describe an element's surroundings or topic, not its role.
_MODIFIER_LABEL = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+", re.IGNORECASE)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A decimal character reference far outside the Unicode range. Python rejects integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass
class Token:
    name: str
    #: The decoded text; empty for a tag.
    text: str = ""
    #: Multiplier for the token's weight: 1 for a tag, or the word count for text.
    count: int = 1
    zone: str = UNMARKED
    #: Block index, shared by tokens in the same paragraph, heading, list item, etc.
    block: int = 0


@dataclass
class _Element:
    name: str
    #: The element's own tag name or, for an inline element, that of its nearest block-level ancestor.
    container: str
    start: int
    end: int | None = None
    signs: frozenset[str] = frozenset()


def tokenize(page: str) -> list[Token]:
    """Tokenize a page in linear time, dropping scripts, styles and comments. Malformed markup is tolerated."""
    tokens, elements = _parse_html(page)
    boilerplate_end = 0
    for element in _find_boilerplate(tokens, elements):
        for token in tokens[max(element.start, boilerplate_end) : element.end]:
            token.zone = FURNITURE
        # Count a boilerplate element as a single tag, regardless of how much markup it contains.
        for token in tokens[max(element.start + 1, boilerplate_end) : element.end]:
            token.count *= bool(token.text)
        boilerplate_end = max(boilerplate_end, element.end)
    if article := _find_article_element(tokens, elements):
        for index, token in enumerate(tokens):
            in_article = article.start < index < article.end
            if token.zone != FURNITURE:
                token.zone = ARTICLE if in_article else BESIDE
            elif in_article:
                # Boilerplate inside the article, such as an ad, does not indicate the end of the article.
                token.count = 0
    return tokens


def _parse_html(page: str) -> tuple[list[Token], list[_Element]]:
    tokens = []
    elements = []
    stack = []
    depth = Counter()
    position = block = 0

    def add_text(raw: str) -> None:
        if raw:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw)
            )
            tokens.append(
                Token(
                    LINK_WORDS if depth["a"] else WORDS,
                    text,
                    len(text.split()),
                    block=block,
                )
            )

    def get_container() -> str:
        return stack[-1].container if stack else ""

    def close_element(name: str) -> None:
        # Also closes any unclosed descendants.
        target_depth = depth[name] - 1
        while depth[name] > target_depth:
            stack[-1].end = len(tokens)
            depth[stack.pop().name] -= 1

    for markup in _MARKUP.finditer(page):
        add_text(page[position : markup.start()])
        position = markup.end()
        _, is_end, name, attributes = markup.groups()
        if not name:
            continue
        name = name.lower()
        while not is_end and name in IMPLICITLY_CLOSED_BY.get(get_container(), ()):
            close_element(get_container())
        block += name not in INLINE_TAGS
        tokens.append(Token(name, block=block))
        if (
            not is_end
            and name not in VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            # Syntax highlighters emit spans with classes such as "comment", which are not boilerplate.
            is_code_span = name == "span" and (depth["pre"] or depth["code"])
            signals = (
                frozenset()
                if is_code_span
                else _boilerplate_signals(name, attributes, depth["article"])
            )
            elements.append(
                _Element(
                    name,
                    get_container() if name in INLINE_TAGS else name,
                    len(tokens) - 1,
                    signs=signals,
                )
            )
            stack.append(elements[-1])
            depth[name] += 1
        elif is_end and depth[name]:
            close_element(name)
    add_text(page[position:])
    for element in stack:
        element.end = len(tokens)
    return tokens, elements


def _boilerplate_signals(
    name: str, attributes: str, article_depth: int
) -> frozenset[str]:
    signals = BOILERPLATE_TAGS & {name}
    if attributes and name not in ("html", "body", "main", "h1", "h2", "h3", "h4"):
        words = _LABEL_WORD.findall(
            _MODIFIER_LABEL.sub("", " ".join(_LABEL_ATTRIBUTES.findall(attributes)))
        )
        signals |= BOILERPLATE_WORDS.intersection(map(str.lower, words))
        if _NO_DISPLAY.search(attributes) or {"hidden", "hidden="} & set(
            _QUOTED.sub("", attributes).split()
        ):
            signals |= {"hidden"}
    # A header inside an article contains the headline, so it is not boilerplate.
    return signals - {"header"} if article_depth else signals


def _prefix_sums(counts: Iterable[int]) -> list[int]:
    return list(itertools.accumulate(counts, initial=0))


def _find_boilerplate(tokens: list[Token], elements: list[_Element]) -> list[_Element]:
    """Elements that look like furniture, unless they hold the headline and most of the text, like a page-wide form."""
    word_sums = _prefix_sums(token.count * (token.name == WORDS) for token in tokens)
    h2_sums = _prefix_sums(token.name == "h2" for token in tokens)

    def has_most_words(element: _Element) -> bool:
        return 2 * (word_sums[element.end] - word_sums[element.start]) > word_sums[-1]

    # Many sites reserve h1 for the site name and use h2 for the article headline.
    articles = (
        element
        for element in elements
        if element.name == "article" and has_most_words(element)
    )
    article_starts = {
        article.start
        for article in articles
        if h2_sums[article.end] > h2_sums[article.start]
    }
    headline_sums = _prefix_sums(
        token.name in ("h1", "main") or i in article_starts
        for i, token in enumerate(tokens)
    )

    def is_page_wrapper(element: _Element) -> bool:
        if (
            element.signs & {"header", "masthead", "banner"}
            or headline_sums[element.end] == headline_sums[element.start]
        ):
            return False
        return has_most_words(element)

    return [
        element
        for element in elements
        if element.signs and not is_page_wrapper(element)
    ]


def _find_article_element(
    tokens: list[Token], elements: list[_Element]
) -> _Element | None:
    """Return the ``article`` element with the most words, falling back to ``main``.

    To exclude teasers, it must contain at least a fifth of the page's non-link, non-boilerplate words.
    """
    word_sums = _prefix_sums(
        token.count * (token.name == WORDS and token.zone != FURNITURE)
        for token in tokens
    )

    def count_words(element: _Element) -> int:
        return word_sums[element.end] - word_sums[element.start]

    for name in ("article", "main"):
        best = max(
            (element for element in elements if element.name == name),
            key=count_words,
            default=None,
        )
        if best and 5 * count_words(best) >= word_sums[-1] > 0:
            return best
    return None

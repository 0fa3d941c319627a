"""Tokenize an HTML page into tags and text runs, each labelled with its page zone.

A token's *zone* is inferred from the surrounding markup:

- ``article`` and ``outside``: inside and outside the page's main ``<article>``, if it has one;
- ``dense`` and ``sparse``: otherwise, inside and outside the element with the most body text,
  although everything outside the page's ``<main>`` is still ``outside``;
- ``headline``: in the last ``<h1>`` before that article or element;
- ``furniture``: in boilerplate (menus, adverts, comments, etc.), detected by tag, role, class or id;
- ``inset``: in boilerplate nested within the article or the dense element.

A link list belongs to the article or dense element only if other content precedes and follows it.
"""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from nudgescan.functions.markup import (
    MARKUP_FLAGS,
    NON_ELEMENT,
    SELF_CLOSING_REST,
    TAG_REST,
    decode_references,
    parse_tag_attributes,
)

BOILERPLATE_ZONES = ("furniture", "inset")

_TEXT_BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre caption figcaption summary".split()
)
_GROUPING_BLOCKS = frozenset("blockquote dl figure ol ul".split())
_BLOCKS = (
    _TEXT_BLOCKS
    | _GROUPING_BLOCKS
    | frozenset(
        "address article aside body br center details dialog div fieldset footer form header hgroup hr "
        "html main menu nav section table tbody td tfoot th thead tr".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that a start tag implicitly closes; any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
_BOILERPLATE_NAME = re.compile(
    r"""(?<![a-z]) (?<!has[-_]) (?<!with[-_]) (?<!no[-_])
    (?: ad | advert(?:isement|ising)? | alert | banner | brand | breadcrumb | comment(?:list)?
      | complementary | consent | contentinfo | cookie | dialog | foot(?:er)? | gdpr | header
      | logo | masthead | menu(?:bar)? | modal | nav(?:bar|igation)? | newsletter | notice | pager
      | pagination | popup | promo | related | repl(?:y|ie) | search | share | side(?:bar)?
      | signup | site[-_](?:name|title) | social | sponsor(?:ed)? | subscribe | toolbar | topbar
      | widget
    ) s? (?![a-z])""",
    re.VERBOSE,
)
# Blogs add a post's topics to its CSS classes, and a topic can match a boilerplate keyword.
_TOPIC_CLASS = re.compile(r"(?<!\S)(?:category|tag)-\S+")
# A comment section heading in English, French, German or Spanish, with an optional count.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*+(?:comments?|commentaires?|kommentare?|comentarios?|replies)[\W\d]*+",
    re.IGNORECASE,
)
_ARTICLE_NAME = re.compile("article|entry|post|story")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|iframe|template|svg)(?=[\s/>])
        (?: {SELF_CLOSING_REST} | {TAG_REST} .*? (?: </\1(?=[\s/>]) [^>]*+>? | \Z))
      | (/?) ([a-z][^\s/>]*+) ({TAG_REST})
      | {NON_ELEMENT}
    )""",
    MARKUP_FLAGS,
)
# Text score multiplier for an element that contains the page's headline.
_HEADLINE_BONUS = 3
# An article without a headline is a teaser if the densest text exceeds its words by this factor.
_TEASER_RATIO = 3
# A container is a link list if at least this fraction of its words is inside links.
_LINK_DENSITY_THRESHOLD = 0.6


class Token(NamedTuple):
    """A tag, or a ``text`` run of ``words`` words. Runs with the same ``block`` form one line."""

    zone: str
    # "<div>" for a tag, "p" for paragraph text, and "p a" for link text within a paragraph.
    kind: str
    block: int
    words: int = 0
    text: str = ""


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None" = None
    # The nearest enclosing block element, which may be the element itself.
    block: "_Element | None" = None
    classes: str = ""
    words_before: int = 0
    in_link: bool = False
    in_link_list: bool = False
    in_main: bool = False
    furniture: bool = False
    # Aggregates over the element's entire subtree.
    words: int = 0
    linked_words: int = 0
    has_headline: bool = False
    has_main: bool = False
    has_menu: bool = False
    # Aggregates excluding nested boilerplate: non-link word count and presence of an <h1> or <h2>.
    own_words: int = 0
    has_own_heading: bool = False
    running_text: float = 0
    zone: str = ""
    is_whole_text: bool = False


def page_tokens(html: str) -> list[Token]:
    """Tokenize a page in document order and linear time, skipping scripts, styles and comments."""
    elements, raw_tokens = _parse(html)
    _mark_boilerplate(elements)
    _assign_zones(elements, raw_tokens)
    return _build_zoned_tokens(raw_tokens)


def _parse(html: str) -> tuple[list[_Element], list[tuple]]:
    """Return the elements in document order, and raw tokens with an element in place of a zone."""
    current = root = _Element("")
    root.block = root
    elements, raw_tokens, open_counts, block_id, total_words = (
        [root],
        [],
        Counter(),
        0,
        0,
    )

    def close_element(name: str) -> _Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    parts = [None] * 4 + _MARKUP.split(html)
    for slash, name, raw_attrs, text in zip(
        *(parts[group::5] for group in range(1, 5)), strict=True
    ):
        if name:
            name = name.lower()
            is_block = name in _BLOCKS
            block_id += is_block
            if slash:
                element = close_element(name) if open_counts[name] else current
            elif name in _VOID_TAGS:
                element = current
            else:
                while is_block and current.block.name in (
                    "p",
                    *_IMPLIED_END_TAGS.get(name, ()),
                ):
                    close_element(current.block.name)
                current = element = _open_element(name, raw_attrs, current, is_block)
                element.words_before = total_words
                elements.append(element)
                open_counts[name] += 1
            kind = f"<{name}>" if is_block or name == "a" else "<inline>"
            raw_tokens.append((element, kind, block_id, 0, ""))
        if text:
            text = decode_references(text)
            word_count = len(text.split())
            current.words += word_count
            current.linked_words += word_count * current.in_link
            current.own_words += word_count * (not current.in_link)
            if current.block.name in ("h2", "h3", "h4") and _COMMENTS_HEADING.fullmatch(
                text
            ):
                section = current.block.parent
                if (
                    section.name in ("div", "section")
                    and section.words_before == total_words
                ):
                    section.furniture = True
            total_words += word_count
            kind = f"{current.block.name} a" if current.in_link else current.block.name
            raw_tokens.append((current, kind, block_id, word_count, text))
    return elements, raw_tokens


def _open_element(
    name: str, raw_attrs: str, parent: _Element, is_block: bool
) -> _Element:
    element = _Element(name, parent, parent.block, in_link=parent.in_link)
    if is_block:
        element.block = element
    element.furniture = name in _BOILERPLATE_TAGS
    element.has_headline, element.has_main = name == "h1", name == "main"
    element.has_own_heading = name in ("h1", "h2")
    if len(raw_attrs) > 1 and name not in ("html", "body"):
        attributes = parse_tag_attributes(raw_attrs)
        element.in_link |= name == "a" and "href" in attributes
        element.has_main |= attributes.get("role") == "main"
        element.classes = _TOPIC_CLASS.sub("", attributes.get("class", ""))
        names = f"{element.classes} {attributes.get('role', '')}"
        # Skip the ids of text blocks: a heading's id is usually derived from its text.
        if name not in _TEXT_BLOCKS:
            names += f" {attributes.get('id', '')}"
        element.furniture |= (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or "display:none" in attributes.get("style", "").replace(" ", "")
            or bool(
                names.strip()
                and _BOILERPLATE_NAME.search(
                    _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
                )
            )
        )
    element.in_main = parent.in_main or element.has_main
    return element


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag to descendants, exempting article headers and wrappers."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.has_main |= element.name == "article" and element.has_headline
        parent = element.parent
        parent.words += element.words
        parent.linked_words += element.linked_words
        parent.has_headline |= element.has_headline
        parent.has_main |= element.has_main
        parent.has_menu |= element.has_menu or element.name in ("aside", "nav")
        if not element.furniture:
            parent.own_words += element.own_words
            parent.has_own_heading |= element.has_own_heading
    for element in descendants:
        if element.name == "header" or "header" in element.classes:
            is_content = _ARTICLE_NAME.search(
                f"{element.parent.name} {element.classes}"
            )
        else:
            is_content = element.furniture and _is_page_wrapper(element, root)
        element.furniture &= not (is_content or element.has_main)
        element.furniture |= element.parent.furniture


def _is_page_wrapper(element: _Element, root: _Element) -> bool:
    """Return whether apparent boilerplate wraps the main content, e.g. a page-wide form."""
    if element.has_headline:
        return 2 * element.words > root.words
    has_only_heading = element.has_own_heading and not (
        root.has_own_heading or root.has_main
    )
    has_most_text = 2 * element.own_words > root.words - root.linked_words
    return element.has_menu and has_only_heading and has_most_text


def _assign_zones(elements: list[_Element], raw_tokens: list[tuple]) -> None:
    candidates = [element for element in elements if not element.furniture]
    articles = [
        element for element in candidates if element.name == "article" and element.words
    ]
    article = max(articles, key=lambda x: (x.has_headline, x.words), default=None)
    inner_zone, outer_zone, content_roots = "article", "outside", {article}
    if not (article and article.has_headline):
        densest = _find_densest_elements(candidates, raw_tokens)
        if not article or _TEASER_RATIO * article.words < sum(
            x.running_text for x in densest
        ):
            inner_zone, outer_zone, content_roots = "dense", "sparse", densest

    headline = None
    for element in candidates:
        if element in content_roots:
            break
        if element.name == "h1":
            headline = element
    if any(element.has_headline for element in content_roots):
        headline = None

    has_main = any(element.in_main for element in content_roots)
    for element in elements:
        parent_zone = element.parent.zone if element.parent else outer_zone
        # Per the HTML standard, a nested article represents a comment on the outer article.
        if element.furniture or element.name == parent_zone == "article":
            element.zone = (
                "inset" if parent_zone in (inner_zone, "inset") else "furniture"
            )
        elif element in content_roots:
            element.zone, element.is_whole_text = (
                inner_zone,
                len(content_roots) == 1 and headline is None,
            )
        elif element is headline:
            element.zone = "headline"
        elif parent_zone in ("outside", "sparse"):
            element.zone = "outside" if has_main and not element.in_main else outer_zone
        else:
            element.zone = parent_zone
            if parent_zone == inner_zone:
                element.in_link_list = element.parent.in_link_list or _is_link_list(
                    element
                )


def _is_link_list(element: _Element) -> bool:
    is_container = element.block is element and element.name not in _TEXT_BLOCKS
    is_link_dense = element.linked_words >= _LINK_DENSITY_THRESHOLD * element.words > 0
    return (
        is_container
        and is_link_dense
        and not (element.has_headline or element.has_own_heading)
    )


def _build_zoned_tokens(raw_tokens: list[tuple]) -> list[Token]:
    """Give each token its element's zone, marking leading and trailing link lists as ``sparse``.

    Tags that wrap the whole text are also ``sparse``, so the model does not learn that nested tags
    of the same name mark the end of the text.
    """
    tokens = [
        Token(
            "sparse" if x.is_whole_text and kind == f"<{x.name}>" else x.zone,
            kind,
            *rest,
        )
        for x, kind, *rest in raw_tokens
    ]
    link_list_indices = {
        i for i, raw_token in enumerate(raw_tokens) if raw_token[0].in_link_list
    }
    content_indices = (
        i for i, x in enumerate(tokens) if x.words and x.zone in ("article", "dense")
    )
    if link_list_indices and (
        prose_indices := [i for i in content_indices if i not in link_list_indices]
    ):
        for i in link_list_indices:
            if not prose_indices[0] < i < prose_indices[-1]:
                tokens[i] = tokens[i]._replace(zone="sparse")
    return tokens


def _find_densest_elements(
    candidates: list[_Element], raw_tokens: list[tuple]
) -> set[_Element]:
    """Return the element whose own paragraphs have the most words, plus its similar siblings.

    The search is restricted to the page's ``<main>`` if it contains any paragraph text.
    """
    for element, _, _, word_count, _ in raw_tokens:
        if word_count and not element.in_link and not element.furniture:
            container = element.block
            if container.name in _TEXT_BLOCKS:
                container = container.parent.block
            elif container.parent:
                container.parent.block.running_text += word_count / 2
            if container.name in _GROUPING_BLOCKS:
                container = container.parent.block
            container.running_text += word_count
    h1_parents = {
        element.parent.block for element in candidates if element.name == "h1"
    }
    eligible = [x for x in candidates if x.in_main and x.running_text] or candidates
    best = max(
        eligible,
        key=lambda x: x.running_text * (_HEADLINE_BONUS if x in h1_parents else 1),
    )
    siblings = {
        x for x in candidates if x.parent is best.parent and x.classes == best.classes
    }
    if best.classes:
        return siblings
    # With no CSS class to match on, include siblings only if they share the headline's container.
    if best.parent in h1_parents and best.parent.name not in ("", "html", "body"):
        return {best} | {x for x in siblings if x.name == best.name and x.running_text}
    return {best}

"""Per-block features for the extraction model, derived from DOM ancestry, text and position."""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from typing import NamedTuple

from laneledger.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Keywords in tags, classes, ids and roles that commonly identify each page section.
SECTION_KEYWORDS = {
    "advert": "ad ads adsbygoogle adslot advert advertisement advertising adverts promo promoted"
    " promotion sponsor sponsored",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond"
    " responses",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice"
    " notification overlay paywall popup",
    "form": "button fieldset form label login newsletter search signup subscribe subscription",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar"
    " social tags teaser trending widget widgets",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination skip"
    " toc toolbar",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "byline": "author byline date dateline meta",
    "header": "banner brand head header logo masthead top topbar",
    "article": "article content entry main post prose story text",
}
# Captions that introduce a section, in English, French, German and Spanish, with numbers stripped.
SECTION_CAPTIONS = {
    "comments": "comment, comments, leave a comment, leave a reply, reader comments, replies,"
    " responses, user comments, commentaires, kommentare, comentarios",
    "sidebar": "more stories, most read, popular posts, read next, recent posts, related,"
    " related articles, related posts, related stories, you may also like, à lire aussi,"
    " mehr zum thema, artículos relacionados",
}
# Relationships between adjacent blocks: same container, same section, or different sections.
NUM_LINK_KINDS = 3

_SECTION_BY_KEYWORD = {
    word: section
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}
_SECTION_BY_CAPTION = {
    caption: section
    for section, captions in SECTION_CAPTIONS.items()
    for caption in captions.split(", ")
}
_MAX_CAPTION_CHARS = 40
_SECTION_PRECEDENCE = list(SECTION_KEYWORDS)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HEADING_NAME_PATTERN = re.compile("title|headline|heading", re.IGNORECASE)
_NOTICE_PATTERN = re.compile(
    r"cookie|rights reserved|privacy|subscribe|sponsored|advertis|sign "
)
_MAX_NOTICE_CHARS = 300
# Weight given to text in the headline's container when selecting the main container.
_HEADLINE_WEIGHT = 4
_LENGTH_BIN_EDGES = (15, 40, 100, 300)
_RATIO_BIN_EDGES = (0.01, 0.3, 0.7)
# Tags that structure body text, as opposed to page layout tags.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)


class PageFeatures(NamedTuple):
    """The features of each block on a page, and the kind of its link to the previous block."""

    features: list[list[str]]
    links: list[int]


class _Ancestry(NamedTuple):
    """Summary of an element and its ancestors.

    `marks` holds their tag and section features, and `part` is the nearest section type. `named`,
    `story` and `container` are the nearest section, article and layout elements, respectively.
    """

    marks: frozenset[str]
    part: str
    named: Element | None
    story: Element | None
    container: Element


def infer_section(tag: str, names: str) -> str | None:
    """Infer the page section from an element's tag and names, or return None if none matches."""
    if not names or tag in ("body", "html"):
        return _SECTION_BY_KEYWORD.get(tag)
    sections = {
        _SECTION_BY_KEYWORD.get(word.lower())
        for word in (tag, *_NAME_WORD_PATTERN.findall(names))
    }
    return next(
        (section for section in _SECTION_PRECEDENCE if section in sections), None
    )


def extract_features(page: Page) -> PageFeatures:
    """Extract features for every block, in time linear in the page size."""
    chars, link_chars = _count_subtree_chars(page)
    headline = _find_headline(page)
    ancestry = _build_ancestry(page, chars, headline)
    headline_ancestry = ancestry[headline.element] if headline else None
    headline_subtree = _subtree(page, headline and headline_ancestry.container)
    article_subtree = _subtree(page, headline and headline_ancestry.story)
    caption_sections = _infer_caption_sections(page, ancestry, headline)
    uncaptioned_blocks = [
        block for block, section in zip(page.blocks, caption_sections) if not section
    ]
    main = _find_main_container(
        uncaptioned_blocks, ancestry, headline, [headline_subtree, article_subtree]
    )
    main_subtree = _subtree(page, main)
    interactive_containers = {
        ancestry[block.element].container for block in page.blocks if _is_control(block)
    }
    body_style = _find_body_style(
        uncaptioned_blocks,
        headline,
        article_subtree or headline_subtree or main_subtree,
    )
    continuations = _find_continuation_elements(
        page, [main, headline and headline_ancestry.container]
    )

    features = []
    links = []
    prev_ancestry = None
    before_headline = headline is not None
    for block, caption_section in zip(page.blocks, caption_sections):
        block_ancestry = ancestry[block.element]
        container = block_ancestry.container
        tag = block.element.tag
        before_headline = before_headline and block is not headline
        position = (
            "main"
            if container is main
            else "below" if container in main_subtree else "outside"
        )
        link_density_bin = bisect(
            _RATIO_BIN_EDGES, link_chars[container] / chars[container]
        )
        features.append(
            [
                *block_ancestry.marks,
                f"tag={tag}",
                f"tag={tag},part={block_ancestry.part}",
                f"part={block_ancestry.part}",
                f"part={block_ancestry.part},place={position}",
                f"place={position}",
                f"place={position},tag={tag}",
                f"place={position},body_style={(tag, block.element.names) == body_style}",
                f"container={container.tag}",
                f"container_links={link_density_bin}",
                f"place={position},interactive={container in interactive_containers}",
                f"by_headline={container in headline_subtree}",
                f"by_headline={container in headline_subtree},place={position},tag={tag}",
                f"in_story={container in article_subtree if article_subtree else None}",
                f"place={position},continues={container in continuations}",
                f"place={position},opens_with_link={block.opens_with_link}",
                f"announced={caption_section}",
                f"before_headline={before_headline}",
                f"is_headline={block is headline}",
                *_text_features(block, page.title),
            ]
        )
        links.append(_link_kind(prev_ancestry or block_ancestry, block_ancestry))
        prev_ancestry = block_ancestry
    return PageFeatures(features, links)


def _infer_caption_sections(
    page: Page, ancestry: dict[Element, _Ancestry], headline: Block | None
) -> list[str | None]:
    """Return each block's section as indicated by a caption such as "3 comments", or None.

    A caption applies until the end of its container, or until the next heading of the same or
    higher rank in that container.
    """
    element_index = {element: index for index, element in enumerate(page.elements)}
    subtree_end = dict(element_index)
    for element in reversed(page.elements[1:]):
        subtree_end[element.parent] = max(
            subtree_end[element.parent], subtree_end[element]
        )

    sections = []
    section = None
    scope = page.elements[0]
    caption_tag = ""
    for block in page.blocks:
        container = ancestry[block.element].container
        tag = block.element.tag
        in_scope = (
            element_index[scope] <= element_index[block.element] <= subtree_end[scope]
        )
        if (
            block is headline
            or not in_scope
            or (container is scope and "h1" <= tag <= caption_tag)
        ):
            section = None
        if (
            len(block.text) <= _MAX_CAPTION_CHARS
            and not block.link_chars
            and tag in HEADING_TAGS - {"h1"}
        ):
            if matched_section := _SECTION_BY_CAPTION.get(
                block.text.lower().strip("0123456789():. ")
            ):
                section = matched_section
                scope = container
                caption_tag = tag
        sections.append(section)
    return sections


def _find_continuation_elements(
    page: Page, containers: list[Element | None]
) -> set[Element]:
    """Find elements with the same parent, tag and names as any of `containers` that has names."""
    styles = {
        (elem.parent, elem.tag, elem.names)
        for elem in containers
        if elem and elem.names
    }
    return {
        elem for elem in page.elements if (elem.parent, elem.tag, elem.names) in styles
    }


def _find_paragraph_divs(page: Page) -> set[Element]:
    """Find `div`s used as paragraphs: leaves that share their names with a sibling leaf `div`."""
    parents = {element.parent for element in page.elements}
    leaves = [
        elem for elem in page.elements if elem.tag == "div" and elem not in parents
    ]
    sibling_counts = Counter((leaf.parent, leaf.names) for leaf in leaves)
    return {leaf for leaf in leaves if sibling_counts[leaf.parent, leaf.names] > 1}


def _find_main_container(
    blocks: list[Block],
    ancestry: dict[Element, _Ancestry],
    headline: Block | None,
    regions: list[set[Element]],
) -> Element | None:
    """Find the container with the most non-link text in the first region that has a sentence."""
    scores: Counter[Element] = Counter()
    sentence_containers = set()
    for block in blocks:
        block_ancestry = ancestry[block.element]
        if block_ancestry.part in ("article", "none") and block is not headline:
            in_headline_container = (
                headline
                and block_ancestry.container is ancestry[headline.element].container
            )
            weight = _HEADLINE_WEIGHT if in_headline_container else 1
            scores[block_ancestry.container] += weight * (
                len(block.text) - block.link_chars
            )
            if _ends_sentence(block.text):
                sentence_containers.add(block_ancestry.container)
    region = next(
        (region for region in regions if region & sentence_containers), scores
    )
    return max(
        (element for element in scores if element in region),
        key=scores.get,
        default=None,
    )


def _find_body_style(
    blocks: list[Block], headline: Block | None, region: set[Element]
) -> tuple[str, str] | None:
    """Find the (tag, names) pair that accounts for the most text in `region`."""
    chars_by_style: Counter[tuple[str, str]] = Counter()
    for block in blocks:
        if block.element in region and block is not headline:
            chars_by_style[block.element.tag, block.element.names] += len(block.text)
    return max(chars_by_style, key=chars_by_style.get, default=None)


def _is_control(block: Block) -> bool:
    return block.element.tag in ("button", "label") or block.link_chars >= len(
        block.text
    )


def _ends_sentence(text: str) -> bool:
    return text[-1] in '.!?…。"”'


def _text_features(block: Block, title: str) -> list[str]:
    text = block.text
    features = [
        f"length={bisect(_LENGTH_BIN_EDGES, len(text))}",
        f"links={bisect(_RATIO_BIN_EDGES, block.link_chars / len(text))}",
        f"sentence={_ends_sentence(text)}",
    ]
    if "©" in text:
        features.append("copyright")
    if len(text) <= _MAX_NOTICE_CHARS and _NOTICE_PATTERN.search(text.lower()):
        features.append("notice_wording")
    if block.element.tag in HEADING_TAGS and text in title:
        features.append("in_title")
    if block.inline_names:
        features.append(f"inline={infer_section('', block.inline_names)}")
    return features


def _count_subtree_chars(page: Page) -> tuple[Counter[Element], Counter[Element]]:
    """Count the total characters and link characters in each element's subtree."""
    chars: Counter[Element] = Counter()
    link_chars: Counter[Element] = Counter()
    for block in page.blocks:
        chars[block.element] += len(block.text)
        link_chars[block.element] += block.link_chars
    for element in reversed(page.elements[1:]):
        chars[element.parent] += chars[element]
        link_chars[element.parent] += link_chars[element]
    return chars, link_chars


def _find_headline(page: Page) -> Block | None:
    """Find the candidate heading followed by the most non-link text.

    Candidates are all `h1`s and any heading whose text is a prefix of the page title.
    """
    headings: list[Block] = []
    scores: Counter[int] = Counter()
    for block in page.blocks:
        tag = block.element.tag
        is_heading = tag in HEADING_TAGS or _HEADING_NAME_PATTERN.search(
            block.element.names
        )
        if tag == "h1" or (is_heading and page.title.startswith(block.text)):
            headings.append(block)
        if headings:
            scores[len(headings) - 1] += len(block.text) - block.link_chars
    # Down-weight the first candidate: it is often the site name, followed by notices and adverts.
    scores[0] //= 4
    return headings[max(scores, key=scores.get)] if headings else None


def _build_ancestry(
    page: Page, chars: Counter[Element], headline: Block | None
) -> dict[Element, _Ancestry]:
    root = page.elements[0]
    # Treat elements enclosing the headline's article, or the headline and most of the text, as
    # layout wrappers, even if they have a name like "has-sidebar".
    wrappers = set()
    element = headline and headline.element
    while element:
        has_most_text = 2 * chars[element] > chars[root] and element.tag in (
            "div",
            "form",
        )
        if wrappers or has_most_text or element.tag in ("article", "main"):
            wrappers.add(element)
        element = element.parent

    paragraphs = _find_paragraph_divs(page) | {headline and headline.element}
    ancestry = {root: _Ancestry(frozenset(["bias"]), "none", None, None, root)}
    for element in page.elements[1:]:
        features, section, section_root, article_root, container = ancestry[
            element.parent
        ]
        own_section = infer_section(element.tag, element.names)
        is_text = element.tag in _TEXT_TAGS or (
            element in paragraphs and own_section in (None, "article")
        )
        if element in wrappers and own_section != "article":
            own_section = "article" if element.tag in ("article", "main") else None
        # An article-like element nested in comments or a sidebar inherits the enclosing section.
        if own_section and (
            own_section != "article" or section in ("none", "article", "header")
        ):
            features = features | {f"within={own_section}"}
            section = own_section
            section_root = element
            article_root = (
                element if own_section == "article" and not is_text else article_root
            )
        if (
            own_section and element.tag in _SECTION_BY_KEYWORD
        ) or element.tag in _TEXT_TAGS:
            features |= {f"in={element.tag}"}
        container = container if is_text else element
        ancestry[element] = _Ancestry(
            features, section, section_root, article_root, container
        )
    return ancestry


def _subtree(page: Page, root: Element | None) -> set[Element]:
    subtree = {root} if root else set()
    for element in page.elements[1:]:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _link_kind(previous: _Ancestry, current: _Ancestry) -> int:
    if previous.named is not current.named:
        return 2
    return 0 if previous.container is current.container else 1

"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

An element's density is its number of characters per tag, penalized by its link ratio. The element with the highest
sum of child densities is the main container. The minimum density on its path to the body is the threshold that other
branches must meet for their best subtree to be included.

Density is first computed over the whole page. Tags and class, id and role names are then used to remove boilerplate,
except for elements that enclose the main container or hold most of the text. Markup overrides density only where
density cannot tell the difference: a long user comment or ad is as dense as an article, so an element explicitly
marked as one cannot be the main container.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from gridflow.llm.batches import Texts, with_text_fields

# HTML tags grouped by role.
VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
CONTAINER_TAGS = {
    *"article aside body center details div fieldset footer form header main nav section td".split()
}
BLOCK_TAGS = CONTAINER_TAGS | {
    *"address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li menu ol p pre summary".split(),
    *"table tbody tfoot th thead tr ul".split(),
}
HEADING_TAGS = {*"h1 h2 h3 h4 h5 h6".split()}
NON_CONTENT_TAGS = {
    *"button canvas iframe noscript object script select style svg template textarea title".split()
}
BOILERPLATE_TAGS = {*"aside dialog footer header menu nav".split()}
# Keywords in a class, id or role that indicate user comments, the site header, and other boilerplate.
COMMENT_KEYWORDS = {*"comment comments discussion replies reply responses".split()}
SITE_HEADER_KEYWORDS = {*"banner header masthead nav navbar navigation".split()}
BOILERPLATE_KEYWORDS = (
    COMMENT_KEYWORDS
    | SITE_HEADER_KEYWORDS
    | {
        *"ad ads advert advertisement breadcrumb breadcrumbs complementary consent contentinfo cookie cookies".split(),
        *"copyright footer login menu modal newsletter notice pagination popup promo related share sidebar".split(),
        *"signup social sponsor sponsored subscribe toolbar".split(),
    }
)
# Inside an article, these keywords refer to its sections rather than to boilerplate.
ARTICLE_PART_KEYWORDS = {"discussion", "header"}
# A list or container with several links is a menu if its link text ratio exceeds this value. Lists inside the main
# container need more links to qualify.
MENU_LINK_RATIO = 0.8
MENU_LINKS, MENU_LINKS_IN_STORY = 2, 5
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: "Element | None"
    block: "Element | None" = None
    article: "Element | None" = None
    in_link: bool = False
    in_code: bool = False
    hidden: bool = False
    # The matched boilerplate keywords, and whether any exactly matches the tag or a class, id or role name.
    marks: frozenset[str] = frozenset()
    plainly_marked: bool = False
    follows_text: bool = False
    holds_main: bool = False
    holds_title: bool = False
    holds_content: bool = False
    in_content: bool = False
    barred: bool = False
    in_heart: bool = False
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    best: "Element | None" = None
    reached: bool = False
    chosen: bool = False


@lru_cache(maxsize=4096)
def _match_boilerplate_keywords(
    tag: str, names: str, in_article: bool
) -> tuple[frozenset[str], bool]:
    """Return the boilerplate keywords in an element's tag and names, and whether any is an exact match.

    Partial matches within longer names are ignored for inline elements, headings, sections and articles, because
    these tend to be named after their topics.
    """
    keywords = (
        BOILERPLATE_KEYWORDS - ARTICLE_PART_KEYWORDS
        if in_article
        else BOILERPLATE_KEYWORDS
    )
    exact_matches = keywords.intersection(names.lower().split())
    if tag in BOILERPLATE_TAGS and not (in_article and tag in ARTICLE_PART_KEYWORDS):
        exact_matches.add(tag)
    partial_matches = {tag} & {"form"}
    if tag in BLOCK_TAGS and tag not in {"article", "main", "section", *HEADING_TAGS}:
        filtered_names = re.sub(
            r"\b(?:has|with|no)-\S+|(?<!\S)\S+-(?:open|closed|enabled)\b", "", names
        )
        partial_matches |= keywords.intersection(
            map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", filtered_names))
        )
    return frozenset(exact_matches | partial_matches), bool(exact_matches)


class PageParser(HTMLParser):
    """Collects a page's elements (parents before children) and text runs. A None run marks a block boundary."""

    def __init__(self):
        super().__init__()
        body = Element("body", None)
        body.block = body
        self.elements = [body]
        self.runs: list[tuple[Element, str | None]] = []
        self._current = body
        self._open: Counter[str] = Counter()
        self._open_marked = 0
        self._had_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            if self._current.block.tag == "p":
                self._close("p")
            if self._current.block.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._current.block.tag)
            self.runs.append((self._current, None))
        parent = self._current
        if tag == "br":
            self.runs.append((parent, " "))
        element = Element(
            tag,
            parent,
            in_link=parent.in_link or tag == "a",
            follows_text=self._had_text,
        )
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.article = parent.article or (element if tag == "article" else None)
        element.in_code = parent.in_code or tag in ("pre", "code")
        element.hidden, names = parent.hidden or tag in NON_CONTENT_TAGS, []
        for name, value in attrs:
            if name == "hidden" or (
                name == "style" and "display:none" in (value or "").replace(" ", "")
            ):
                element.hidden = True
            elif name in ("class", "id", "role") and value and not parent.in_code:
                names.append(value)
        element.marks, element.plainly_marked = _match_boilerplate_keywords(
            tag, " ".join(names), bool(parent.article)
        )
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self._current = element
            self._open[tag] += 1
            self._open_marked += element.plainly_marked

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        self.runs.append((self._current, data))
        self._current.own_chars += (chars := len(data.strip()))
        if chars and not (
            self._current.in_link or self._current.hidden or self._open_marked
        ):
            self._had_text = True

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # The standard parser raises on a malformed <![...]>, which browsers skip as a comment.
        return self.parse_bogus_comment(start)

    def _close(self, tag: str) -> None:
        while True:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            self._open_marked -= closed.plainly_marked
            if closed.tag in BLOCK_TAGS:
                self.runs.append((closed, None))
            if closed.tag == tag:
                return


def _composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    tags = max(tags, 1)
    if not chars:
        return 0.0
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    # Clamp the log base to at least 2, since it would be 1 on a page without links.
    return chars / tags * math.log(inverse_link_ratio, max(base, 2.0))


def compute_densities(elements: list[Element]) -> None:
    """Set the character and tag counts, density, and sum of child densities on each visible element."""
    visible = [element for element in reversed(elements) if not element.hidden]
    for element in visible:
        element.chars, element.link_chars, element.tags, element.link_tags = (
            element.own_chars,
            0,
            0,
            0,
        )
        element.density_sum = 0.0
    for element in visible:
        if element.in_link:
            element.link_chars = element.chars
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.link_tags += element.link_tags + (element.tag == "a")
    page_link_ratio = elements[0].link_chars / max(elements[0].chars, 1)
    for element in visible:
        counts = element.chars, element.link_chars, element.tags, element.link_tags
        element.density = _composite_density(*counts, page_link_ratio)
        # Treat an element's direct text as an additional child.
        if not element.in_link:
            element.density_sum += _composite_density(
                element.own_chars, 0, 1, 0, page_link_ratio
            )
        if element.parent:
            element.parent.density_sum += element.density


def _find_main_container(elements: list[Element]) -> Element:
    """Set each element's `best` to the container with the highest density sum in its subtree, and return the body's.

    Only containers are candidates, so that a paragraph is never separated from its siblings. Ties go to the innermost
    container, and among siblings to the first.
    """
    for element in elements:
        element.best = None
    for element in reversed(elements):
        if element.hidden or element.barred:
            continue
        if element.tag in CONTAINER_TAGS and (
            not element.best or element.density_sum > element.best.density_sum
        ):
            element.best = element
        parent = element.parent
        if (
            parent
            and element.best
            and (not parent.best or element.best.density_sum >= parent.best.density_sum)
        ):
            parent.best = element.best
    return elements[0].best


def _is_layout_wrapper(element: Element) -> bool:
    """Return whether a keyword-matched element wraps `<main>` or the title, so its name only describes the layout."""
    wraps_title = (
        element.holds_title
        and element.tag not in BOILERPLATE_TAGS
        and SITE_HEADER_KEYWORDS.isdisjoint(element.marks)
    )
    return element.holds_main or wraps_title


def _flag_boilerplate(elements: list[Element]) -> None:
    """Set `barred` on exact keyword matches, comments that follow text, and matches outside `<article>` or `<main>`."""
    for element in reversed(elements[1:]):
        element.parent.holds_main |= element.holds_main or element.tag == "main"
        element.parent.holds_title |= element.holds_title or element.tag == "h1"
    for element in elements[1:]:
        is_comment = element.follows_text and not COMMENT_KEYWORDS.isdisjoint(
            element.marks
        )
        element.barred = element.parent.barred or (
            (element.plainly_marked or is_comment) and not _is_layout_wrapper(element)
        )
        element.holds_content = element.tag in ("article", "main") and not (
            element.barred or element.hidden
        )
        element.in_content = element.parent.in_content or element.holds_content
    for element in reversed(elements[1:]):
        element.parent.holds_content |= element.holds_content
    if elements[0].holds_content:
        for element in elements[1:]:
            is_outside_content = element.marks and not (
                element.holds_content
                or element.in_content
                or _is_layout_wrapper(element)
            )
            element.barred |= element.parent.barred or bool(is_outside_content)


def _is_menu(element: Element) -> bool:
    if (
        element.link_tags < MENU_LINKS
        or element.link_chars <= MENU_LINK_RATIO * element.chars
    ):
        return False
    if element.tag in ("ul", "ol"):
        return not element.article and (
            not element.in_heart or element.link_tags >= MENU_LINKS_IN_STORY
        )
    return element.tag in CONTAINER_TAGS and not (
        element.article and element.tag in ("article", "section")
    )


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _count_content_chars(elements: list[Element]) -> int:
    """Count the page's characters, excluding links and elements flagged as boilerplate."""
    flagged_roots = (
        element for element in elements if element.barred and not element.parent.barred
    )
    return (
        elements[0].chars
        - elements[0].link_chars
        - sum(root.chars - root.link_chars for root in flagged_roots)
    )


def _hide_boilerplate(elements: list[Element]) -> None:
    """Hide flagged elements, menus, and keyword matches that don't enclose the main container or hold most of the text."""
    _flag_boilerplate(elements)
    if not elements[0].holds_content and not _count_content_chars(elements):
        # If all text is flagged, the keyword matches are unreliable, so fall back to tags only.
        for element in elements[1:]:
            element.barred = element.parent.barred or element.tag in BOILERPLATE_TAGS
    main_container = _find_main_container(elements)
    n_chars = _count_content_chars(elements)
    main_container.in_heart, enclosing = True, set(_path_to_body(main_container))
    for element in elements[1:]:
        element.in_heart |= element.parent.in_heart
        if element not in enclosing:
            is_minor = 2 * (element.chars - element.link_chars) <= n_chars
            is_boilerplate = element.barred or (
                bool(element.marks) and is_minor and not _is_layout_wrapper(element)
            )
            element.hidden |= (
                element.parent.hidden or is_boilerplate or _is_menu(element)
            )


def _select_content(elements: list[Element]) -> None:
    """Select the main container's subtree, and the best subtree of every branch that meets the density threshold."""
    main_container = _find_main_container(elements)
    threshold = min(element.density for element in _path_to_body(main_container))
    # Titles, captions and short sections fall below any threshold. If the selected subtree is inside an <article>,
    # expand the selection to the whole article to keep them, and exclude content outside articles.
    (main_container.article or main_container).chosen = elements[0].reached = True
    for element in elements[1:]:
        element.reached = (
            element.parent.reached
            and not element.hidden
            and element.density >= threshold
        )
        if (
            element.reached
            and element.best
            and (element.best.article or not main_container.article)
        ):
            (element.best.article or element.best).chosen = True
        element.chosen |= element.parent.chosen


def parse_html(html: str) -> PageParser:
    # Python rejects integers with thousands of digits, so truncate long numeric character references. Nine digits are
    # still outside the Unicode range.
    html = re.sub(
        r"&#([0-9]{10,})", lambda match: f"&#0{match[1].lstrip('0')[:9]}", html
    )
    parser = PageParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser


def html_to_main_text(html: str) -> str:
    parser = parse_html(html)
    compute_densities(parser.elements)
    _hide_boilerplate(parser.elements)
    compute_densities(parser.elements)
    if not _is_menu(parser.elements[0]):
        _select_content(parser.elements)
    blocks: list[list[str]] = [[]]
    for element, run in parser.runs:
        if run is None:
            blocks.append([])
        elif element.chosen and not element.hidden:
            blocks[-1].append(run)
    return "\n\n".join(
        filter(None, (" ".join("".join(runs).split()) for runs in blocks))
    )


def extract_main_text(pages_df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add or replace `text` with each page's main content, as blocks in document order separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Unclosed and unmatched tags are
    tolerated at any depth, and long pages are not truncated. If subtrees tie on density sum, the first becomes the
    main container. Null pages and pages without content produce an empty string. All rows are preserved, including
    duplicates, and empty input produces empty output. Runs in a single pass with no shuffle.
    """

    def extract(sources: Texts) -> list[list[str]]:
        return [
            [
                html_to_main_text(source.decode(errors="replace"))
                for source in sources.to_arrow().to_pylist()
            ]
        ]

    return with_text_fields(pages_df, html_col, extract, "text string")

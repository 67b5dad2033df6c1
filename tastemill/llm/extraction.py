"""Extract the main text of web pages by scoring the DOM tree.

Paragraphs are scored by length and comma count, and their scores are propagated to their ancestors. Each ancestor's
total is discounted by its link density. The highest-scoring container is kept, along with similar siblings.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.batches import map_slices
from tastemill.operators.blocks import ensure_parallelism

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "p pre li dd dt caption figcaption address summary".split()
)
_COMPOUND_TAGS = set(
    "ul ol dl blockquote figure table thead tbody tfoot tr hgroup details".split()
)
_CONTAINER_TAGS = set(
    "html body main article section div center td th form fieldset header footer nav aside".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _COMPOUND_TAGS | _CONTAINER_TAGS | {"hr"}
_BOILERPLATE_TAGS = set(
    "title script style noscript template svg canvas iframe object video audio "
    "nav menu header footer aside dialog form button select textarea".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
# Keywords in class, id and role attributes that indicate boilerplate, layout (likely boilerplate) and content.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog modal newsletter notice pagination popup promo related replies reply share "
    "social sponsor sponsored subscribe".split()
)
_LAYOUT_NAMES = set(
    "footer header masthead menu nav navbar navigation sidebar widget".split()
)
_CONTENT_NAMES = set("article body content entry main post story text".split())

_MIN_PARAGRAPH_CHARS = 25
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SIBLING_SCORE_RATIO = 0.2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every ``page_id, url, html`` row, including duplicates.

    Text blocks are joined with blank lines in document order. Null HTML and pages without content produce empty text.
    """

    def extract_batch(batch: pa.RecordBatch) -> tuple:
        return (
            batch["page_id"],
            batch["url"],
            [extract_page_text(html or "") for html in batch["html"].to_pylist()],
        )

    pages = ensure_parallelism(
        pages.select(F.col("page_id").cast("long"), "url", "html"), "page_id"
    )
    texts = map_slices(pages, extract_batch, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    hidden: bool = False
    in_link: bool = False
    content: bool = False
    block: "_Element | None" = None
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    kept: bool = False

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return self.points * (3 if self.content else 1) * (1 - self.link_density)


class _Page(HTMLParser):
    """HTML parser that collects a page's elements and visible text blocks in document order."""

    def __init__(self, html: str):
        super().__init__()
        root = _Element("")
        root.block = root
        self.elements = [root]
        self.open = [root]
        self.n_open = Counter()
        self.blocks: list[tuple[_Element, str]] = []
        self.pending, self.pending_links = [], 0
        # Browsers treat marked sections as comments, but HTMLParser rejects unknown ones, so rewrite them first.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!_["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
            self._end_block()
            if (current_tag := self.open[-1].block.tag) in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(current_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self.open[-1], dict(attrs)
        is_hidden, is_content = _classify(tag, attributes)
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element = _Element(tag, parent, parent.hidden or is_hidden, in_link, is_content)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        self.elements.append(element)
        self.open.append(element)
        self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self.n_open[tag] and closed_tag != tag:
            if self.open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self.open.pop().tag
            self.n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.pending.append(data)
            if self.open[-1].in_link:
                self.pending_links += len(data.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self.pending).split()):
            block_element = self.open[-1].block
            block_element.chars += len(text)
            block_element.link_chars += min(self.pending_links, len(text))
            self.blocks.append((block_element, text))
        self.pending, self.pending_links = [], 0


def extract_page_text(html: str) -> str:
    """Extract the main text of one page, tolerating malformed or deeply nested markup."""
    page = _Page(html)
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
    for block_element, text in page.blocks:
        _propagate_score(block_element, text)
    best = max(page.elements, key=lambda element: element.score)
    if best.score <= 0:
        return ""
    min_sibling_score = _SIBLING_SCORE_RATIO * best.score
    best = _expand_to_article(best)
    for element in page.elements:
        is_selected = element is best or (
            element.parent is best.parent
            and _is_content_sibling(element, best, min_sibling_score)
        )
        is_link_list = (
            element.tag in _BLOCK_TAGS - _PARAGRAPH_TAGS - {"td", "th"}
            and element.link_density > 0.8
        )
        element.kept = is_selected or (
            element.parent is not None and element.parent.kept and not is_link_list
        )
    return "\n\n".join(
        text for block_element, text in page.blocks if block_element.kept
    )


def _classify(tag: str, attributes: dict[str, str | None]) -> tuple[bool, bool]:
    """Return whether an element is boilerplate or invisible, and whether it is marked as content."""
    is_semantic = tag in ("article", "main")
    if not attributes or tag in ("html", "body"):
        return tag in _BOILERPLATE_TAGS, is_semantic
    names = set(
        re.findall(
            "[a-z]+",
            " ".join(
                attributes.get(key) or "" for key in ("class", "id", "role")
            ).lower(),
        )
    )
    is_content = is_semantic or bool(names & _CONTENT_NAMES)
    is_layout = (
        names & _LAYOUT_NAMES
        and not is_semantic
        and not names & {"has", "with", "no", "content"}
    )
    has_boilerplate_name = tag != "main" and (is_layout or names & _BOILERPLATE_NAMES)
    is_invisible = "hidden" in attributes or re.search(
        r"display\s*:\s*none", attributes.get("style") or ""
    )
    return (
        bool(tag in _BOILERPLATE_TAGS or has_boilerplate_name or is_invisible),
        is_content,
    )


def _propagate_score(element: _Element, text: str) -> None:
    points = min(len(text) / _MIN_PARAGRAPH_CHARS, 1) ** 2 * (
        1 + text.count(",") + min(len(text) / 100, 3)
    )
    while element.parent and element.tag not in _CONTAINER_TAGS:
        element = element.parent.block
    for weight in _ANCESTOR_WEIGHTS:
        element.points += weight * points
        if not element.parent:
            break
        element = element.parent.block


def _expand_to_article(best: _Element) -> _Element:
    """Expand a container to its enclosing ``<article>``, or else to the outermost wrapper that adds no text."""
    ancestor = best
    while ancestor:
        if ancestor.tag == "article":
            return ancestor
        ancestor = ancestor.parent
    while best.parent and best.parent.chars == best.chars:
        best = best.parent
    return best


def _is_content_sibling(sibling: _Element, best: _Element, min_score: float) -> bool:
    if best.tag in ("article", "main"):
        return sibling.tag == best.tag and sibling.score >= min_score
    if sibling.tag in _PARAGRAPH_TAGS or sibling.tag in _COMPOUND_TAGS:
        return sibling.link_density < 0.25 and (
            sibling.tag in _HEADING_TAGS or sibling.chars >= 80
        )
    return sibling.score >= min_score and sibling.link_density < 0.25

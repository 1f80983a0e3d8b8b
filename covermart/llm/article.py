"""Classify a wrapper's text slots as article content or boilerplate, using statistics from a host's pages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from covermart.llm.markup import tag_of
from covermart.llm.recursion import Call, run_trampoline
from covermart.llm.wrappers import GROUP, TEXT, Term

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer form header hidden masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe widget""".split()
)
ARTICLE_TAGS = frozenset({"article", "main"})
CONTAINER_TAGS = ARTICLE_TAGS | {
    "center",
    "div",
    "form",
    "section",
    "table",
    "td",
    "tr",
}
HEADING_TAGS = frozenset("caption dt h2 h3 h4 h5 h6 th".split())
PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre", GROUP}

# Minimum number of pages before a slot with constant text is treated as part of the template.
TEMPLATE_PAGES = 3
# A container with at least this share of its parent's weight is assumed to contain the whole article.
DOMINANT_SHARE = 0.6
# Weight multiplier for containers with an article tag or title, and divisor for repeated records.
HINT_FACTOR = 4


@dataclass(frozen=True, slots=True)
class SlotStats:
    """Slot statistics aggregated over pages. Equal min and max digests mean all values were identical."""

    pages: int
    chars: int
    linked: int
    least_text: int
    greatest_text: int
    least_page: int
    greatest_page: int

    def __add__(self, other: SlotStats) -> SlotStats:
        return SlotStats(
            self.pages + other.pages,
            self.chars + other.chars,
            self.linked + other.linked,
            min(self.least_text, other.least_text),
            max(self.greatest_text, other.greatest_text),
            min(self.least_page, other.least_page),
            max(self.greatest_page, other.greatest_page),
        )

    @property
    def varies(self) -> bool:
        return self.least_text != self.greatest_text

    @property
    def fixed(self) -> bool:
        """Whether the text is part of the template. Requires at least two distinct pages."""
        return (
            not self.varies
            and self.pages >= TEMPLATE_PAGES
            and self.least_page != self.greatest_page
        )


class _SubtreeTotals(NamedTuple):
    """Content statistics aggregated over a term and its descendants."""

    # Characters per page, excluding template and link text.
    weight: float
    # The weight with repeated records, such as comments and teasers, discounted.
    promise: float
    # Article and ``h1`` tags present in the subtree.
    hints: frozenset[str]


def article_slots(page: Term) -> list[bool]:
    """Return a mask of the slots that contain article text, for a page bound to its host's wrapper."""
    totals = _compute_subtree_totals(page)
    body = run_trampoline(
        _remove_boilerplate(page, totals, totals[page].weight, in_article=False)
    )
    selected_slots = set(_find_article(body)) if body else set()
    return [slot in selected_slots for slot in page.slots()]


def title_slots(term: Term) -> list[Term]:
    titles, stack = [], [term]
    while stack:
        node = stack.pop()
        if tag_of(node) == "h1":
            titles += node.slots()
        else:
            stack += reversed(node.children)
    return titles


def _compute_subtree_totals(root: Term) -> dict[Term, _SubtreeTotals]:
    """Compute totals for every term bottom-up, so deep subtrees are not traversed repeatedly."""
    totals = {}
    for term in reversed(list(root.walk())):
        if term.label == TEXT:
            weight = (
                0
                if term.seen.fixed
                else (term.seen.chars - term.seen.linked) / term.seen.pages
            )
            totals[term] = _SubtreeTotals(weight, weight, frozenset())
            continue
        tag, child_totals = tag_of(term), [totals[child] for child in term.children]
        is_record = term.repeated and tag in CONTAINER_TAGS | {"li"}
        totals[term] = _SubtreeTotals(
            sum(subtotal.weight for subtotal in child_totals),
            sum(subtotal.promise for subtotal in child_totals)
            / (HINT_FACTOR if is_record else 1),
            ((ARTICLE_TAGS | {"h1"}) & {tag}).union(
                *(subtotal.hints for subtotal in child_totals)
            ),
        )
    return totals


def _remove_boilerplate(
    term: Term, totals: dict[Term, _SubtreeTotals], page_weight: float, in_article: bool
) -> Call[Term | None]:
    if term.label == TEXT:
        return term
    tag = tag_of(term)
    words = set(term.label.split("."))
    if tag in BOILERPLATE_TAGS or (
        words & BOILERPLATE_WORDS and not _wraps_article(totals[term], page_weight)
    ):
        titles = [slot for slot in title_slots(term) if in_article or slot.seen.varies]
        return Term("h1", titles) if titles and "header" in words else None
    in_article |= tag in ARTICLE_TAGS
    children = []
    for child in term.children:
        if cleaned_child := (
            yield _remove_boilerplate(child, totals, page_weight, in_article)
        ):
            children.append(cleaned_child)
    return Term(term.label, children, repeated=term.repeated) if children else None


def _wraps_article(totals: _SubtreeTotals, page_weight: float) -> bool:
    """Check whether a subtree contains the article, to distinguish e.g. ``has-sidebar`` from a sidebar."""
    tags = totals.hints
    return "main" in tags or (
        "h1" in tags and ("article" in tags or 2 * totals.weight > page_weight)
    )


def _find_article(region: Term) -> Iterator[Term]:
    """Descend to the smallest article container, yielding titles along the path and then its content slots."""
    totals = _compute_subtree_totals(region)
    first_by_outline = {}
    nesting_root = None
    while tag_of(region) != "article":
        child_hints = {child: totals[child].hints for child in region.children}
        scores = {
            child: totals[child].promise
            * HINT_FACTOR ** (bool(hints & ARTICLE_TAGS) + ("h1" in hints))
            for child, hints in child_hints.items()
        }
        best_child = max(scores, key=scores.get)
        has_prose_sibling = any(
            tag_of(child) in PROSE_TAGS and scores[child] for child in scores
        )
        if tag_of(best_child) not in CONTAINER_TAGS or scores[
            best_child
        ] < DOMINANT_SHARE * sum(scores.values()):
            break
        if (has_prose_sibling or best_child.repeated) and not child_hints[
            best_child
        ] & ARTICLE_TAGS:
            break
        # Repeated blocks with unclosed tags parse as nested, so descending would drop text at each level.
        if not child_hints[best_child] and scores[best_child] < sum(scores.values()):
            first_match = first_by_outline.setdefault(region.outline(), region)
            nesting_root = nesting_root or (
                first_match if first_match is not region else None
            )
            if (
                nesting_root
                and totals[best_child].promise
                < DOMINANT_SHARE * totals[nesting_root].promise
            ):
                region = nesting_root
                break
        if "h1" in totals[region].hints - child_hints[best_child]:
            yield from (slot for slot in title_slots(region) if not slot.seen.fixed)
        region = best_child

    # Keep template headings, such as "Ingredients", only if article content follows them.
    content_slots = list(_iter_content_slots(region))
    titles = set(title_slots(region))
    while (
        content_slots
        and content_slots[-1].seen.fixed
        and content_slots[-1] not in titles
    ):
        content_slots.pop()
    yield from content_slots


def _iter_content_slots(term: Term) -> Iterator[Term]:
    """Yield the slots under ``term`` in order, skipping link lists and template notices."""
    parents = {child: node for node in term.walk() for child in node.children}
    for slot in term.slots():
        tag = tag_of(parents[slot])
        is_notice = slot.seen.fixed and tag not in HEADING_TAGS
        is_link_list = 2 * slot.seen.linked > slot.seen.chars and tag not in PROSE_TAGS
        if tag == "h1" or not (is_notice or is_link_list):
            yield slot

"""Single-page heuristics for classifying article text. Templates aggregate these predictions across a host."""

from __future__ import annotations

from collections import Counter

from headrace.llm.pages.markup import Element, Page, TextBlock

# If the markup declares no article, use the innermost container with at least this fraction of the page's prose.
PROSE_FRACTION = 2 / 3

_CONTAINER_TAGS = frozenset("body center div form main td".split())


def classify_text_blocks(page: Page) -> list[bool | None]:
    """Predict whether each text block belongs to the article, returning `None` for blocks the markup rules out."""
    excluded = _find_excluded_elements(page)
    candidates = [text for text in page.texts if text.element not in excluded]
    max_priority = max((text.element.standing for text in candidates), default=0)
    if max_priority:
        content_positions = {
            text.place
            for text in candidates
            if text.element.standing == max_priority and not _is_link_list(text)
        }
    else:
        subtree = _expand_to_descendants(
            page, {_find_densest_container(page, candidates)}
        )
        prose_blocks = (
            text for text in candidates if 2 * text.linked <= len(text.content)
        )
        content_positions = {
            text.place
            for text in prose_blocks
            if text.element in subtree or text.element.tag == "h1"
        }
    return [
        None if text.element in excluded else text.place in content_positions
        for text in page.texts
    ]


def _find_excluded_elements(page: Page) -> set[Element]:
    """Return boilerplate elements and forms, except for a form that wraps most of the page."""
    excluded = {element for element in page.elements if element.is_furniture}
    if forms := [element for element in page.elements if element.tag == "form"]:
        prose_lengths = _count_subtree_prose(page, page.texts)
        excluded |= _expand_to_descendants(
            page,
            {
                form
                for form in forms
                if prose_lengths[form]
                < PROSE_FRACTION * prose_lengths[page.elements[0]]
            },
        )
    return excluded


def _is_link_list(text: TextBlock) -> bool:
    return text.element.tag in ("li", "div") and text.linked >= 0.8 * len(text.content)


def _find_densest_container(page: Page, texts: list[TextBlock]) -> Element:
    """Find the innermost container with at least `PROSE_FRACTION` of the prose, falling back to the root.

    Elements that share a role are skipped, because each holds only part of the article.
    """
    prose_lengths = _count_subtree_prose(page, texts)
    role_counts = Counter(element.role for element in page.elements)
    min_length = PROSE_FRACTION * prose_lengths[page.elements[0]]
    containers = (
        element for element in reversed(page.elements) if element.tag in _CONTAINER_TAGS
    )
    matches = (
        element
        for element in containers
        if prose_lengths[element] >= min_length and role_counts[element.role] == 1
    )
    return next(matches, page.elements[0])


def _count_subtree_prose(page: Page, texts: list[TextBlock]) -> Counter[Element]:
    prose_lengths = Counter()
    for text in texts:
        prose_lengths[text.element] += max(len(text.content) - text.linked, 0)
    for element in reversed(page.elements):
        prose_lengths[element.parent] += prose_lengths[element]
    return prose_lengths


def _expand_to_descendants(page: Page, elements: set[Element]) -> set[Element]:
    for element in page.elements:
        if element.parent in elements:
            elements.add(element)
    return elements

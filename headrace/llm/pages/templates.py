"""Match a page's tokens against its host's equivalence classes (Arasu and Garcia-Molina, 2003).

An equivalence class is a set of tokens that have the same occurrence count in each page. A class is valid if its tokens
always appear in the same order and its occurrences nest properly with those of the other classes. The valid classes
form the template, and a slot is the gap that follows a template token.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

_OUTSIDE = 0


class Template:
    """A host's page template, loaded from JSON.

    `members` lists (token, class id, class page count) entries, and `slots` lists (slot, is content) labels.
    """

    def __init__(self, template_json: str | None) -> None:
        spec = json.loads(template_json or "{}")
        members = spec.get("members", ())
        self._class_of = {token: class_id for token, class_id, _ in members}
        self._sizes = Counter(self._class_of.values())
        self._strength = {
            class_id: (page_count, self._sizes[class_id], class_id)
            for _, class_id, page_count in members
        }
        self._is_content = {
            slot: bool(is_content) for slot, is_content in spec.get("slots", ())
        }

    def orders(self, tokens: Sequence[int]) -> Iterator[tuple[int, int | None]]:
        """Yield (class id, hash of its token order) for each class in the page.

        The hash is `None` if the order is inconsistent, or if the class overlaps a higher-ranked class without nesting.
        Classes are ranked by page count, then size, then id.
        """
        tokens_by_class = defaultdict(list)
        stack = []
        overlapping_classes = set()
        for token in filter(self._class_of.__contains__, tokens):
            class_id = self._class_of[token]
            seen = tokens_by_class[class_id]
            class_size = self._sizes[class_id]
            if len(seen) % class_size == 0:
                stack.append(class_id)
            elif stack[-1] != class_id:
                inner_classes = stack[stack.index(class_id) + 1 :]
                overlapping_classes.update(
                    min(class_id, other_id, key=self._strength.get)
                    for other_id in inner_classes
                )
            seen.append(token)
            if len(seen) % class_size == 0:
                stack.remove(class_id)
        for class_id, seen in tokens_by_class.items():
            order = seen[: self._sizes[class_id]]
            is_valid = (
                seen == order * (len(seen) // len(order))
                and class_id not in overlapping_classes
            )
            yield class_id, hash(tuple(order)) if is_valid else None

    def slots(self, tokens: Iterable[int]) -> list[int | None]:
        """Return the innermost slot containing each token, or `None` for tokens that are part of the template."""
        token_slots, open_classes = [], {}
        for token in tokens:
            if (class_id := self._class_of.get(token)) is None:
                token_slots.append(
                    next(reversed(open_classes.values()))[0]
                    if open_classes
                    else _OUTSIDE
                )
                continue
            token_slots.append(None)
            _, remaining = open_classes.pop(class_id, (None, self._sizes[class_id]))
            if remaining > 1:
                open_classes[class_id] = token, remaining - 1
        return token_slots

    def votes(
        self,
        tokens: Sequence[int],
        content_indices: Sequence[int],
        boilerplate_indices: Sequence[int],
    ) -> Iterator[tuple[int, int]]:
        """Yield (slot, vote) for each slot containing a text block at one of the given token indices.

        The vote is 1 if all of those blocks look like content, -1 if none do, and 0 otherwise.
        """
        slots = self.slots(tokens)
        positive, negative = (
            {slots[index] for index in indices}
            for indices in (content_indices, boilerplate_indices)
        )
        return (
            (slot, (slot in positive) - (slot in negative))
            for slot in positive | negative
            if slot is not None
        )

    def keeps(self, slot: int | None, page_prediction: bool) -> bool:
        """Return whether to keep the text in `slot`.

        Template text is always dropped. Slots with no consensus across the host's pages fall back to `page_prediction`.
        """
        return slot is not None and self._is_content.get(slot, page_prediction)

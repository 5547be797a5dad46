"""Select the elements that make up a page's article, using scores from the site style tree."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class ExtractionSettings:
    """Article extraction settings. An element is pruned if nothing in it reaches ``min_importance`` (0 to 1).

    A node's entropy is used only if it appears on at least ``min_pages`` pages or half of its host's pages, so a few
    duplicates of an article are not mistaken for a template. ``attenuation`` raised to a node's style count weights its
    descendants against its own presentation. A sibling with the same label as the article is a template slot, with
    zero importance, if its presentation entropy is below ``max_slot_entropy`` times the article's.

    Entropy cannot distinguish articles from comments, which also vary in content and presentation. The importance of
    elements marked up as boilerplate (navigation, ads, comments and so on) is therefore multiplied by ``frame_weight``.
    Set it to 1 to ignore these markers.
    """

    min_importance: float = 0.4
    min_pages: int = 10
    attenuation: float = 0.9
    max_slot_entropy: float = 0.1
    frame_weight: float = 0.25


@dataclass
class ScoredElement:
    """A page's ``LayoutElement`` with the statistics of its node in the site style tree."""

    parent: int
    twin: int
    frame: bool
    landmark: bool
    headline: bool
    chars: int
    link_chars: int
    pages: int
    styles: int
    presentation: float
    content: float

    @property
    def prose(self) -> int:
        """The number of non-link characters in the element's own text."""
        return max(self.chars - self.link_chars, 0)


def _aggregate_subtrees(
    elements: list[ScoredElement], values: list, combine: Callable = operator.add
) -> list:
    for index in range(len(elements) - 1, 0, -1):
        parent = elements[index].parent
        values[parent] = combine(values[parent], values[index])
    return values


def _get_self_and_ancestors(elements: list[ScoredElement], index: int) -> set[int]:
    """Return the indices of an element and its ancestors."""
    ancestors = set()
    while index >= 0:
        ancestors.add(index)
        index = elements[index].parent
    return ancestors


def _compute_boilerplate_weights(
    elements: list[ScoredElement], sizes: list[int], boilerplate_weight: float
) -> list[float]:
    """Return per-element weights that penalize boilerplate subtrees. Wrappers around the article itself are exempt."""
    headline_counts = _aggregate_subtrees(
        elements, [element.headline for element in elements]
    )
    landmark_counts = _aggregate_subtrees(
        elements, [element.landmark for element in elements]
    )
    weights = [1.0]
    for index, element in enumerate(elements[1:], 1):
        has_sole_article = (
            landmark_counts[index] and headline_counts[index] == headline_counts[0]
        )
        is_wrapper = headline_counts[index] and (
            has_sole_article or 2 * sizes[index] > sizes[0]
        )
        weights.append(
            boilerplate_weight
            if element.frame and not is_wrapper
            else weights[element.parent]
        )
    return weights


def _find_template_slots(
    elements: list[ScoredElement], sizes: list[int], settings: ExtractionSettings
) -> set[int]:
    """Return the indices of template slots: elements, such as ads, with varying content but a fixed structure.

    Their content varies as much as an article's. When they also share a label with the element containing the headline,
    only presentation entropy distinguishes them. A slot never contains more than half of a page's text.
    """
    headline_counts = _aggregate_subtrees(
        elements, [element.headline for element in elements]
    )
    # Convert to nats, since importance is normalized by page count, which differs between nodes.
    entropies = _aggregate_subtrees(
        elements,
        [element.presentation * math.log(element.pages) for element in elements],
        max,
    )
    article_entropies = {
        element.twin: entropies[index]
        for index, element in enumerate(elements)
        if headline_counts[index]
    }
    slots = set()
    for index, element in enumerate(elements):
        is_low_entropy = entropies[
            index
        ] < settings.max_slot_entropy * article_entropies.get(element.twin, 0)
        is_secondary = not headline_counts[index] and 2 * sizes[index] <= sizes[0]
        if (
            element.parent in slots
            or is_low_entropy
            and is_secondary
            and element.pages >= settings.min_pages
        ):
            slots.add(index)
    return slots


def _compute_importances(
    elements: list[ScoredElement], sizes: list[int], settings: ExtractionSettings
) -> list[float]:
    """Return the greater of each element's own text importance and its composite importance.

    The composite combines the presentation score with the character-weighted mean of its own text and its children.
    """
    child_totals = [0.0] * len(elements)
    importances = [0.0] * len(elements)
    for index, element in reversed(list(enumerate(elements))):
        has_enough_pages = element.pages >= min(
            settings.min_pages, elements[0].pages / 2
        )
        text_score = (element.content if has_enough_pages else 1.0) * element.prose
        content_weight = (
            settings.attenuation**element.styles
            if sizes[index] > element.chars
            else 1.0
        )
        composite = (1 - content_weight) * element.presentation + content_weight * (
            text_score + child_totals[index]
        ) / max(sizes[index], 1)
        importances[index] = max(text_score / max(element.chars, 1), composite)
        if index:
            child_totals[element.parent] += composite * sizes[index]
    return importances


def select_content_elements(
    elements: list[ScoredElement], settings: ExtractionSettings
) -> set[int]:
    """Return the indices of elements whose own text belongs to the article. Parents must precede their children."""
    sizes = _aggregate_subtrees(elements, [element.chars for element in elements])
    weights = _compute_boilerplate_weights(elements, sizes, settings.frame_weight)
    for index in _find_template_slots(elements, sizes, settings):
        weights[index] = 0.0
    importances = [
        weight * value
        for weight, value in zip(
            weights, _compute_importances(elements, sizes, settings)
        )
    ]
    with_text = [index for index, element in enumerate(elements) if element.chars]
    important = {
        index for index in with_text if importances[index] >= settings.min_importance
    }

    nearest_landmark = [0]
    for index, element in enumerate(elements[1:], 1):
        nearest_landmark.append(
            index if element.landmark else nearest_landmark[element.parent]
        )
    in_landmark = {
        index for index in with_text if nearest_landmark[index] and weights[index] == 1
    }
    candidates = sorted(
        important | {index for index in in_landmark if elements[index].prose}
    )
    if not candidates:
        return set()

    # Content that varies across pages may also be comments or teasers. Restrict the article to the landmark enclosing
    # the headline or top-scoring candidate, falling back to their lowest common ancestor.
    top_candidate = max(
        candidates,
        key=lambda index: (
            importances[index] * elements[index].prose,
            elements[index].prose,
        ),
    )
    headlines = (index for index in candidates if elements[index].headline)
    title_indices = sorted(headlines, key=lambda index: not nearest_landmark[index])[:1]
    article_root = next(
        filter(
            None, (nearest_landmark[index] for index in (*title_indices, top_candidate))
        ),
        0,
    )
    if title_indices and not article_root:
        article_root = max(
            _get_self_and_ancestors(elements, top_candidate)
            & _get_self_and_ancestors(elements, title_indices[0])
        )
    in_article = set()
    for index, element in enumerate(elements):
        if element.parent in in_article or element.twin == elements[article_root].twin:
            in_article.add(index)

    # Keep an article body inside a landmark even if the site repeats it across many pages.
    if body_candidates := sorted(in_landmark & in_article):
        body_group = elements[
            max(body_candidates, key=lambda index: elements[index].prose)
        ].twin
        important |= {
            index for index in body_candidates if elements[index].twin == body_group
        }
    return important & in_article | set(title_indices)

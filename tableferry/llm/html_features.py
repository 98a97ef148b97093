"""Block-level features used by the decision tree to separate content from boilerplate.

Most features count words and links in the block, its two neighbours, its group (blocks in the
same container) and its heading section (``stretch`` in ``FEATURES``). Markup alone never decides
the label. An element that looks like a menu or an advert only down-weights the words in it, so a
misleading class or id on a wrapper around the whole text cancels out.
"""

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import accumulate

from tableferry.llm.html_blocks import HEADING_RANKS, PARAGRAPH_TAGS, Element, Page

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "group_words",
    "group_link_density",
    "group_share",
    "group_heading_rank",
    "stretch_share",
    "article_share",
    "best_article_share",
    "heading_rank",
    "added_doubt",
    "doubt",
)
# A word's weight is divided by this per boilerplate score point and multiplied by it per heading rank.
STEP = 4
MAX_BOILERPLATE_SCORE = 20
TOP_RANK = max(HEADING_RANKS.values())

# Start block index, end block index (exclusive), and a value for every block in that range.
Span = tuple[int, int, float]


def page_blocks(html: str) -> list[tuple[str, tuple[float, ...]]]:
    """Return the text and ``FEATURES`` values of each block, in page order.

    Shares are ratios of weighted word counts: the block's group or section relative to the
    highest-weighted one, and an enclosing article or main element relative to the page. ``doubt``
    is the boilerplate score summed over the block's elements, and ``added_doubt`` is that score
    minus the score of the highest-weighted section.
    """
    page = Page(html)
    if not (n_blocks := len(page.texts)):
        return []
    elements = page.elements
    word_counts = [len(text.split()) for text in page.texts]
    non_link_counts = [
        count * (1 - density)
        for count, density in zip(word_counts, page.link_densities)
    ]
    boilerplate_scores = _sum_span_values(
        n_blocks, ((e.first, e.end, e.doubt) for e in elements)
    )
    weights = [
        count / STEP ** min(score, MAX_BOILERPLATE_SCORE)
        for count, score in zip(non_link_counts, boilerplate_scores)
    ]
    cum_weights = [0, *accumulate(weights)]

    ranks = _max_span_values(
        n_blocks, ((e.first, e.end, HEADING_RANKS.get(e.tag, 0)) for e in elements)
    )
    article_spans = (
        (e.first, e.end, cum_weights[e.end] - cum_weights[e.first])
        for e in elements
        if e.is_article
    )
    article_shares = [
        weight / (cum_weights[-1] or 1)
        for weight in _max_span_values(n_blocks, article_spans)
    ]

    groups = list(
        _groups(e for e in elements if _is_container(e, article_shares[e.first] > 0))
    )
    group_weights = [0.0] * n_blocks
    group_features = [()] * n_blocks
    for _, block_indices in groups:
        sums = (
            sum(values[i] for i in block_indices)
            for values in (word_counts, non_link_counts, weights)
        )
        n_words, n_non_link_words, weight = sums
        for i in block_indices:
            group_weights[i] = weight
            group_features[i] = (
                n_non_link_words,
                1 - n_non_link_words / n_words,
                ranks[block_indices[0]],
            )

    section_weights = map(
        max,
        _max_span_values(n_blocks, _heading_spans(groups, ranks, cum_weights)),
        group_weights,
    )
    section_shares = _normalize_weights(list(section_weights))
    _, _, baseline_score = max(zip(section_shares, weights, boilerplate_scores))
    group_words, group_link_densities, group_ranks = zip(*group_features)
    columns = (
        *(word_counts, page.link_densities),
        *([0, *word_counts], [0, *page.link_densities]),
        *([*word_counts[1:], 0], [*page.link_densities[1:], 0]),
        *(
            group_words,
            group_link_densities,
            _normalize_weights(group_weights),
            group_ranks,
        ),
        *(section_shares, article_shares, [max(article_shares)] * n_blocks),
        *(
            ranks,
            [score - baseline_score for score in boilerplate_scores],
            boilerplate_scores,
        ),
    )
    return list(zip(page.texts, zip(*columns)))


def _is_container(element: Element, is_in_article: bool) -> bool:
    """Check if an element forms a group. Plain single-block wrappers and article headers don't."""
    if element.tag == "header" or element.tag in HEADING_RANKS:
        return element.tag == "header" and not is_in_article
    if element.doubt or element.is_article or not element.tag:
        return True
    return element.tag not in PARAGRAPH_TAGS and element.end - element.first > 1


def _groups(containers: Iterable[Element]) -> Iterator[tuple[Element, list[int]]]:
    """Yield each container with its block indices outside nested containers, if it has any."""
    stack: list[Element] = []
    for container in containers:
        block_indices, end = [], container.end
        while stack and stack[-1].first >= container.first:
            child = stack.pop()
            block_indices += reversed(range(child.end, end))
            end = child.first
        block_indices += reversed(range(container.first, end))
        stack.append(container)
        if block_indices:
            yield container, block_indices[::-1]


def _heading_spans(
    groups: list, ranks: list[float], cum_weights: list[float]
) -> Iterator[Span]:
    """Yield spans from each group's highest heading to its container's end or the next top-level heading."""
    top_headings = [i for i, rank in enumerate(ranks) if rank == TOP_RANK]
    next_top_heading = dict(zip(top_headings, top_headings[1:]))
    for container, block_indices in groups:
        start = max(block_indices, key=ranks.__getitem__)
        if ranks[start]:
            last_heading = max(i for i in block_indices if ranks[i] == ranks[start])
            end = min(container.end, next_top_heading.get(last_heading, container.end))
            yield start, end, (cum_weights[end] - cum_weights[start]) * STEP ** ranks[
                start
            ]


def _sum_span_values(n_blocks: int, spans: Iterable[Span]) -> list[float]:
    deltas = [0] * (n_blocks + 1)
    for start, end, value in spans:
        deltas[start] += value
        deltas[end] -= value
    return list(accumulate(deltas[:-1]))


def _max_span_values(n_blocks: int, spans: Iterable[Span]) -> list[float]:
    """Return the maximum value of the spans covering each block, or 0 if there are none."""
    pending_spans = sorted((span for span in spans if span[2]), reverse=True)
    active_heap, values = [(0, n_blocks)], []
    for i in range(n_blocks):
        while pending_spans and pending_spans[-1][0] == i:
            _, end, value = pending_spans.pop()
            heappush(active_heap, (-value, end))
        while active_heap[0][1] <= i:
            heappop(active_heap)
        values.append(-active_heap[0][0])
    return values


def _normalize_weights(weights: list[float]) -> list[float]:
    """Divide by the maximum weight, floored at 1 so that boilerplate-only pages still score low."""
    max_weight = max(*weights, 1)
    return [weight / max_weight for weight in weights]

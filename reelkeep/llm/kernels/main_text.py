"""Select a page's main content blocks based on their markup and their frequency across the host."""

import math

import numpy as np

from reelkeep.llm.kernels.html_blocks import Block, Zone

MAX_PAGE_SHARE = 0.75
MIN_PAGES_IN_ARTICLE = 4

_HEADLINE = "<h1>"
_MIN_UNIQUE_SHARE = 0.2


def select_candidate_blocks(page: list[Block]) -> list[int]:
    """Return the indices of blocks in the page's most specific zone, plus headlines in lower zones."""
    zone = max(
        (block.zone for block in page if block.zone < Zone.FURNITURE),
        default=Zone.UNMARKED,
    )
    return [
        idx
        for idx, block in enumerate(page)
        if (block.zone == zone and (zone == Zone.ARTICLE or not block.is_links))
        or (block.zone < zone and _HEADLINE in block.tags and not block.is_links)
    ]


def main_text(
    page: list[Block], spread: np.ndarray, host_pages: int
) -> tuple[str, int, int, int]:
    """Return the main text and the block counts: total, dropped as repeated, and kept.

    `spread` is the number of pages, out of `host_pages`, on which each block occurs.
    """
    candidates = select_candidate_blocks(page)
    host_threshold = max(math.ceil(MAX_PAGE_SHARE * host_pages), 2)
    in_article = any(page[idx].zone == Zone.ARTICLE for idx in candidates)
    thresholds = (
        (max(host_threshold, MIN_PAGES_IN_ARTICLE), math.inf)
        if in_article
        else (2, host_threshold)
    )
    strict, lenient = (
        [idx for idx in candidates if spread[idx] < threshold]
        for threshold in thresholds
    )
    is_near_duplicate = _length(page, strict) < _MIN_UNIQUE_SHARE * _length(
        page, lenient
    )
    unique_indices = lenient if is_near_duplicate else strict
    main_indices = (
        unique_indices
        if in_article
        else _select_blocks_under_headline(page, unique_indices)
    )
    text = "\n".join(page[idx].text for idx in main_indices)
    return text, len(page), len(candidates) - len(unique_indices), len(main_indices)


def _select_blocks_under_headline(
    page: list[Block], unique_indices: list[int]
) -> list[int]:
    """Select unique blocks in the smallest element containing the headline and most other text.

    This excludes unmarked comments and teasers. If there is no headline, all blocks are kept.
    """
    headline_idx = next(
        (idx for idx in unique_indices if _HEADLINE in page[idx].tags), None
    )
    if headline_idx is None or len(unique_indices) == 1:
        return unique_indices
    depths = np.array([block.shared_depth for block in page])
    before, after = map(
        np.minimum.accumulate, (depths[headline_idx:0:-1], depths[headline_idx + 1 :])
    )
    ancestor_depths = np.concatenate([before[::-1], [depths.max()], after])
    body_indices = sorted(
        set(unique_indices) - {headline_idx}, key=lambda idx: -ancestor_depths[idx]
    )
    cumulative_lengths = np.cumsum([len(page[idx].text) for idx in body_indices])
    min_depth = ancestor_depths[
        body_indices[
            np.searchsorted(
                cumulative_lengths, cumulative_lengths[-1] / 2, side="right"
            )
        ]
    ]
    return [idx for idx in unique_indices if ancestor_depths[idx] >= min_depth]


def _length(page: list[Block], indices: list[int]) -> int:
    return sum(len(page[idx].text) for idx in indices)

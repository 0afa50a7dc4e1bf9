"""Find long token runs shared by distinct pages, using a suffix array."""

import numpy as np
import pandas as pd

from loanbook.llm.arrays import change_mask


def find_repeated_suffixes(
    tokens: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes that share a prefix of at least ``depth`` tokens with another suffix.

    Returns their positions in suffix array order and their interval ids, where an interval groups suffixes with
    the same prefix. Sorting uses prefix doubling (Manber and Myers, SODA 1990). A suffix is pruned once its
    prefix is unique, and sorting stops at ``depth``, since any longer repeat is a chain of repeats of that length.
    """
    rank = np.concatenate([pd.factorize(tokens)[0], np.full(depth, -1)])
    suffixes = np.arange(len(tokens))
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        suffixes = suffixes[rank[suffixes + step] >= 0]
        rank_pairs = rank[suffixes] * (len(tokens) + 1) + rank[suffixes + step]
        order = np.argsort(rank_pairs)
        is_interval_start = change_mask(rank_pairs[order])
        is_repeated = ~(is_interval_start & np.roll(is_interval_start, -1))
        suffixes = suffixes[order[is_repeated]]
        interval_ids = np.cumsum(is_interval_start[is_repeated]) - 1
        prefix_length += step
        if prefix_length == depth:
            return suffixes, interval_ids
        rank[:] = -1
        rank[suffixes] = interval_ids


def sharing_pages(
    tokens: np.ndarray, page_ids: np.ndarray, run_tokens: int
) -> np.ndarray:
    """Return the max page count of the ``run_tokens``-long runs covering each token, or 0 if none repeats.

    ``tokens`` holds the concatenated tokens of all pages, and ``page_ids`` the ascending page index of each token.
    """
    suffixes, interval_ids = find_repeated_suffixes(tokens, run_tokens)
    within_page = page_ids[suffixes] == page_ids[suffixes + run_tokens - 1]
    suffixes = suffixes[within_page]
    interval_ids = interval_ids[within_page]
    n_pages = page_ids.max(initial=0) + 1
    counts_by_start = np.zeros(len(tokens), np.int32)
    counts_by_start[suffixes] = np.bincount(
        pd.unique(interval_ids * n_pages + page_ids[suffixes]) // n_pages
    )[interval_ids]
    return max_covering_run_count(counts_by_start, run_tokens)


def max_covering_run_count(counts_by_start: np.ndarray, run_tokens: int) -> np.ndarray:
    """Return the max count of the runs covering each token, given run counts indexed by start position."""
    max_counts = counts_by_start.copy()
    for offset in range(1, run_tokens):
        np.maximum(
            max_counts[offset:], counts_by_start[:-offset], out=max_counts[offset:]
        )
    return max_counts

"""Count the pages that share each token run (n-gram) when the corpus is too large for one suffix array.

Each run is identified by a 64-bit hash. Most runs occur in only one shard, and a few bits are enough to detect
that: hashes are bucketed into cells, and each shard first emits only its occupied cells. It then emits full
hashes and local page counts only for cells that other shards also occupy. Both outputs are partitioned by cell
range, and one task aggregates each range. A shard emits each run once, regardless of its frequency.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanbook.llm.arrays import (
    change_mask,
    combine_hashes,
    deflated,
    deflated_steps,
    inflated,
    inflated_steps,
    counts_to_offsets,
    pack_binary,
    mix_hashes,
    unpack_binary,
)
from loanbook.llm.suffix_array import max_covering_run_count

OCCUPIED_CELLS_SCHEMA = "shard long, range long, cells binary"
RUN_COUNTS_SCHEMA = "shard long, range long, places binary, runs binary, pages binary"

# At roughly ten bytes per token, about one run in twenty collides with another in the same cell.
_CELLS_PER_BYTE = 2
_SHARDS_PER_RANGE = 4


class HashCells(NamedTuple):
    """An ordered partitioning of the hash space into ``n_ranges`` ranges of ``per_range`` cells each."""

    n_ranges: int
    per_range: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the cell index of each hash."""
        return (
            hashes // np.uint64(2**64 // (self.n_ranges * self.per_range) + 1)
        ).astype(np.int64)


def plan_hash_cells(n_shards: int, shard_bytes: int) -> HashCells:
    """Choose the cell layout for ``n_shards`` shards. Fewer cells would shuffle more hashes for the same result."""
    return HashCells(
        n_shards // _SHARDS_PER_RANGE + 1,
        _SHARDS_PER_RANGE * _CELLS_PER_BYTE * shard_bytes,
    )


class ShardRuns:
    """An index of the runs of ``run_tokens`` tokens within the pages of one shard.

    ``token_hashes`` holds the concatenated token hashes of all pages, and ``page_ids`` the ascending page index
    of each token. ``host_hashes`` has one hash per page, so runs from different hosts are counted separately.
    """

    def __init__(
        self,
        token_hashes: np.ndarray,
        page_ids: np.ndarray,
        host_hashes: np.ndarray,
        run_tokens: int,
    ):
        end_page_ids = page_ids[run_tokens - 1 :]
        starts = np.flatnonzero(page_ids[: len(end_page_ids)] == end_page_ids)
        hashes = mix_hashes(
            combine_hashes(
                host_hashes[page_ids[starts]],
                *(token_hashes[starts + offset] for offset in range(run_tokens))
            )
        )
        order = np.argsort(hashes, kind="stable")
        self._starts = starts[order]
        self._page = page_ids[starts[order]]
        hashes = hashes[order]
        is_new_hash = change_mask(hashes)
        self._hashes = hashes[is_new_hash]
        self._run = np.cumsum(is_new_hash) - 1
        self._n_tokens = len(token_hashes)
        self._run_tokens = run_tokens

    def filled(self, shard: int, cells: HashCells) -> pa.RecordBatch:
        """Return the shard's occupied cells as ``OCCUPIED_CELLS_SCHEMA`` rows."""
        cell_ids = cells.of(self._hashes)
        cell_ids = cell_ids[change_mask(cell_ids)]
        ranges, sizes = np.unique(cell_ids // cells.per_range, return_counts=True)
        packed_cells = pa.array(
            map(deflated_steps, _split_by_sizes(cell_ids % cells.per_range, sizes)),
            pa.binary(),
        )
        return pa.record_batch(
            {
                "shard": np.full(len(ranges), shard, np.int64),
                "range": ranges,
                "cells": packed_cells,
            }
        )

    def counts(
        self,
        shard: int,
        is_counted: np.ndarray,
        cells: HashCells,
        shared_cells: pa.Table,
    ) -> pa.Table:
        """Return the shard's ``RUN_COUNTS_SCHEMA`` rows, given its rows from :func:`find_shared_cells`.

        Runs on pages excluded by ``is_counted`` are still emitted, but those pages don't contribute to the counts.
        """
        cell_ids = cells.of(self._hashes)
        is_shared = np.concatenate(
            [
                np.zeros(0, np.int64),
                *map(inflated, shared_cells.sort_by("range")["is_shared"]),
            ]
        )
        run_ids = np.flatnonzero(is_shared[np.cumsum(change_mask(cell_ids)) - 1])
        ranges, sizes = np.unique(
            cell_ids[run_ids] // cells.per_range, return_counts=True
        )
        packed_columns = {
            "places": pa.array(
                map(deflated_steps, _split_by_sizes(run_ids, sizes)), pa.binary()
            ),
            "runs": pack_binary(self._hashes[run_ids], sizes),
            "pages": pa.array(
                map(
                    deflated,
                    _split_by_sizes(self._own_pages(is_counted)[run_ids], sizes),
                ),
                pa.binary(),
            ),
        }
        return pa.table(
            {"shard": np.full(len(ranges), shard, np.int64), "range": ranges}
            | packed_columns
        )

    def sharing_pages(self, is_counted: np.ndarray, totals: pa.Table) -> np.ndarray:
        """Return the max page count of the runs covering each token, given the shard's :func:`aggregate_run_counts` rows."""
        page_counts = self._own_pages(is_counted)
        counts_by_start = np.zeros(self._n_tokens, np.int64)
        for packed_run_ids, packed_totals in zip(totals["places"], totals["pages"]):
            page_counts[inflated_steps(packed_run_ids)] = inflated(packed_totals)
        counts_by_start[self._starts] = page_counts[self._run]
        return max_covering_run_count(counts_by_start, self._run_tokens)

    def _own_pages(self, is_counted: np.ndarray) -> np.ndarray:
        should_count = change_mask(self._run, self._page) & is_counted[self._page]
        return np.bincount(self._run[should_count], minlength=len(self._hashes))


def find_shared_cells(occupied_cells: DataFrame) -> DataFrame:
    """Flag cells occupied by multiple shards, as ``shard``, ``range`` and ``is_shared`` per ``OCCUPIED_CELLS_SCHEMA`` row."""

    def flag_shared_cells(rows: pa.Table) -> pa.Table:
        cells_by_shard = list(map(inflated_steps, rows["cells"]))
        cells = np.sort(np.concatenate(cells_by_shard))
        # Append a sentinel larger than every cell so that searchsorted always returns a valid index.
        duplicates = np.append(cells[~change_mask(cells)], cells[-1] + 1)
        flags = [
            deflated(
                (duplicates[np.searchsorted(duplicates, cell_ids)] == cell_ids).astype(
                    np.int8
                )
            )
            for cell_ids in cells_by_shard
        ]
        return rows.select(["shard", "range"]).append_column(
            "is_shared", pa.array(flags, pa.binary())
        )

    return occupied_cells.groupBy("range").applyInArrow(
        flag_shared_cells, "shard long, range long, is_shared binary"
    )


def aggregate_run_counts(run_counts: DataFrame) -> DataFrame:
    """Sum page counts across shards, as ``shard``, ``places`` and total ``pages`` per ``RUN_COUNTS_SCHEMA`` row."""

    def sum_page_counts(rows: pa.Table) -> pa.Table:
        hashes, sizes = unpack_binary(rows["runs"], np.uint64)
        run_ids = np.unique(hashes, return_inverse=True)[1]
        totals = np.bincount(
            run_ids, np.concatenate(list(map(inflated, rows["pages"])))
        ).astype(np.int64)
        packed_totals = pa.array(
            map(deflated, _split_by_sizes(totals[run_ids], sizes)), pa.binary()
        )
        return rows.select(["shard", "places"]).append_column("pages", packed_totals)

    return run_counts.groupBy("range").applyInArrow(
        sum_page_counts, "shard long, places binary, pages binary"
    )


def _split_by_sizes(values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    return np.split(values, counts_to_offsets(sizes)[1:])[:-1]

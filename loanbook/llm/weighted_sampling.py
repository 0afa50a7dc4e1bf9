"""Weighted MinHash using improved consistent weighted sampling (Ioffe, ICDM 2010).

Two sets produce the same sample with a probability equal to their weighted Jaccard similarity.
"""

import numpy as np

from loanbook.llm.arrays import (
    bounded_slices,
    combine_hashes,
    counts_to_offsets,
    mix_hashes,
)

_ENTRIES_PER_BATCH = 1 << 14


def weighted_samples(
    keys: np.ndarray, weights: np.ndarray, sizes: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return one row of hashed samples per set. Sets are concatenated and must be non-empty, with positive weights."""
    samples = np.empty((len(sizes), n_samples), np.uint64)
    offsets = counts_to_offsets(sizes)
    seeds = mix_hashes(np.arange(n_samples, dtype=np.uint64))
    for set_slice in bounded_slices(sizes, _ENTRIES_PER_BATCH):
        entry_slice = slice(offsets[set_slice.start], offsets[set_slice.stop])
        batch_keys = keys[entry_slice]
        log_weights = np.log(weights[entry_slice], dtype=np.float64)
        starts = offsets[set_slice] - offsets[set_slice.start]
        for sample_index, seed in enumerate(seeds):
            # As in the paper: r and c are Gamma(2, 1) and beta is uniform, all determined by the key and the seed.
            uniform = _hash_to_uniforms(batch_keys ^ seed)
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            t = np.floor(log_weights / r + beta)
            a = c * np.exp(r * (beta - t - 1))
            min_indices = np.flatnonzero(
                a == np.repeat(np.minimum.reduceat(a, starts), sizes[set_slice])
            )
            selected = min_indices[min_indices.searchsorted(starts)]
            samples[set_slice, sample_index] = combine_hashes(
                batch_keys[selected],
                mix_hashes(t[selected].astype(np.int64).view(np.uint64) + seed),
            )
    return samples


def band_hashes(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each set's samples into ``n_bands`` equal-sized LSH bands and return one hash per band."""
    return combine_hashes(*np.split(samples, samples.shape[1] // n_bands, axis=1)).view(
        np.int64
    )


def _hash_to_uniforms(keys: np.ndarray) -> list[np.ndarray]:
    """Derive five independent uniform values in the open interval (0, 1) from each key."""
    hash_halves = []
    while len(hash_halves) < 5:
        keys = mix_hashes(keys)
        hash_halves += list(keys.view(np.uint32).reshape(-1, 2).T)
    return [(half + 0.5) * 2.0**-32 for half in hash_halves[:5]]
